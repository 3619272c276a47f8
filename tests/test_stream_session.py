from onwing.streaming.runtime import TRACK_STATE_ROWS_SETTING, create_streaming_session


def test_state_row_tracking_is_opt_in(spark):
    assert create_streaming_session(spark).conf.get(TRACK_STATE_ROWS_SETTING) == "false"
    tracking_session = spark.newSession()
    tracking_session.conf.set(TRACK_STATE_ROWS_SETTING, "true")
    assert (
        create_streaming_session(tracking_session).conf.get(TRACK_STATE_ROWS_SETTING)
        == "true"
    )
