from onwing.plans import exploration
from tests.support import (
    collect_column,
    read_pandas_readings,
    get_physical_plan,
    read_json,
)


def test_exploration_reports_duplicate_and_complete_row_counts(
    spark, odd_dir, tmp_path
):
    exploration.explore_telemetry(spark, odd_dir, tmp_path)
    readings_pdf = read_pandas_readings(odd_dir).drop(columns="reading_id")
    assert read_json(tmp_path / "row_quality.json") == {
        "n_readings": len(readings_pdf),
        "n_repeated": readings_pdf.duplicated().sum(),
        "n_complete": len(readings_pdf.dropna()),
    }


def test_single_engine_trace_uses_predicate_pushdown(spark, odd_dir):
    trace_df = exploration.engine_traces(spark, odd_dir, engine_id=41)
    assert collect_column(trace_df, "flight_cycle_number", order="seq_no") == [-3, 0, 0]
    assert "EqualTo(engine_id,41)" in get_physical_plan(trace_df)


def test_engine_summary_prunes_sensor_columns(spark, small_dir):
    assert "temperature" not in get_physical_plan(
        exploration.engine_summary(spark, small_dir)
    )
