import numpy as np
import pytest
from onwing.operators.features import FeatureSettings, build_engine_history
from onwing.plans import preprocessing
from onwing.schema import FAN_MARGIN, SENSORS
from onwing.sources.tables import read_readings
from tests.support import assert_same_rows, read_json, run_sql, write_tables

MINIMAL_FEATURE_SETTINGS = FeatureSettings(sensors=[FAN_MARGIN], windows=[3])


def make_values_df(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "reading_id long, x double")


@pytest.fixture(scope="module")
def narrow(spark, small_dir):
    columns = [
        "reading_id",
        "engine_id",
        "flight_cycle_number",
        "rul",
        "health_state",
        FAN_MARGIN,
        "press_ratio_fan",
    ]
    return read_readings(spark, small_dir).select(columns)


def test_clipping_reports_outlier_counts_per_column(spark, small_dir, tmp_path):
    clipped = preprocessing.clip_iqr(spark, small_dir, tmp_path).toPandas()
    outlier_counts = read_json(tmp_path / "report.json")["outliers"]
    assert list(outlier_counts) == list(SENSORS)
    assert sum(outlier_counts.values()) == clipped.n_clipped.sum() > 0


def test_causal_features_do_not_leak_labels_or_future_readings_from_held_out_engines(
    spark, small_dir, tmp_path
):
    is_held_out = (
        "engine_id IN (SELECT engine_id FROM split_lists WHERE split_name != 'train')"
    )
    truncated_sql = f"""SELECT * REPLACE (IF({is_held_out}, 500 - rul, rul) AS rul) FROM readings
        WHERE NOT {is_held_out} OR flight_cycle_number < 80"""
    readings, split_lists = (
        run_sql(small_dir, query).to_pylist()
        for query in (truncated_sql, "FROM split_lists")
    )
    data_dirs = small_dir, write_tables(
        tmp_path, readings=readings, split_lists=split_lists
    )
    full_df, truncated_df = (
        preprocessing.causal_preprocess(spark, data_dir).drop("rul")
        for data_dir in data_dirs
    )
    assert len(readings) < full_df.count()
    assert_same_rows(
        truncated_df, full_df.join(truncated_df, "reading_id", "left_semi").toArrow()
    )


def test_preprocessing_raises_on_missing_input_or_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        preprocessing.run_preprocessing(spark, tmp_path / "absent.csv", tmp_path)
    (tmp_path / "in.csv").write_text("engine_id,x\n1,2\n")
    with pytest.raises(ValueError, match="Missing required columns: rul"):
        preprocessing.run_preprocessing(spark, tmp_path / "in.csv", tmp_path)
