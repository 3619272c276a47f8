import pytest

from onwing.operators import profiling, skew
from tests.support import list_shuffle_files, size_limits


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def assert_finds_duplicates(spark):
    sensor_exprs = [f"double(xxhash64(id % 4950, {i})) AS x{i}" for i in range(20)]
    with size_limits(spark, task_rows=32_768, broadcast_rows=3):
        duplicates_df = profiling.find_duplicate_readings(
            spark.range(5000).selectExpr("id AS reading_id", *sensor_exprs)
        )
    actual = sorted(
        duplicates_df.select("reading_id", "first_reading_id", "copy_no").collect()
    )
    assert actual == [(4950 + i, i, 1) for i in range(50)]


def test_duplicates_over_broadcast_limit_do_not_trigger_full_shuffle(
    spark, no_automatic_broadcast
):
    files_before = list_shuffle_files(spark)
    assert_finds_duplicates(spark)
    assert (
        sum(path.stat().st_size for path in list_shuffle_files(spark) - files_before)
        < 50 * 5000
    )


def test_saturated_filter_does_not_affect_duplicate_detection(spark, monkeypatch):
    monkeypatch.setattr(skew, "_FILTER_ADDRESS_BITS", 1)
    assert_finds_duplicates(spark)
