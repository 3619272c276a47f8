import re

import numpy as np
import pytest

from onwing.operators import features
from onwing.operators.features import FeatureSettings
from onwing.plans.features import feature_table
from onwing.schema import KEY_SENSORS
from onwing.sources.tables import read_readings
from tests.support import (
    assert_same_rows,
    collect_column,
    read_pandas_readings,
    get_physical_plan,
    size_limits,
)

SCHEMA = "reading_id long, engine_id long, flight_cycle_number long, x double"


def make_single_engine_df(spark, values):
    return spark.createDataFrame(
        [(index, 1, index, value) for index, value in enumerate(values)][::-1], SCHEMA
    )


def derive_test_features(readings_df, **settings):
    return features.derive_features(
        readings_df, FeatureSettings(sensors=["x"], windows=[3], **settings)
    ).result()


def test_features_match_hand_computed_values(spark):
    features_pdf = (
        derive_test_features(
            make_single_engine_df(spark, [10.0, 12.0, None, 18.0, 17.0])
        )
        .toPandas()
        .sort_values("reading_id")
    )
    expected = {
        "x_rolling_mean_3": [10, 11, 11, 15, 17.5],
        "x_rolling_std_3": [np.nan, 1.414214, 1.414214, 4.242641, 0.707107],
        "x_trend_1st": [np.nan, 2, np.nan, np.nan, -1],
        "x_ema": [10, 11.176471, 11.176471, 14.899073, 15.819281],
        "x_cumsum": [10, 22, np.nan, 40, 57],
        "x_cummax": [10, 12, np.nan, 18, 18],
        "x_deviation_from_engine_mean": [-4.25, -2.25, np.nan, 3.75, 2.75],
    }
    for column, values in expected.items():
        np.testing.assert_allclose(
            features_pdf[column], values, atol=1e-6, err_msg=column
        )


def test_constant_sensor_produces_exactly_constant_features(spark):
    features_pdf = derive_test_features(
        make_single_engine_df(spark, [0.1] * 400)
    ).toPandas()
    for column in ("x_rolling_mean_3", "x_ema", "x_engine_mean"):
        assert set(features_pdf[column]) == {0.1}
    for column in ("x_rolling_std_3", "x_engine_std", "x_deviation_from_engine_mean"):
        assert set(features_pdf[column].dropna()) == {0.0}


def test_ema_handles_weight_underflow_over_long_null_gap(spark):
    history = features.build_recent_history(
        make_single_engine_df(spark, [3.0, *[None] * 2500, 9.0]), ["x"], smoothing=0.3
    )
    assert collect_column(history.result(), "x_ema") == [3.0] * 2501 + [9.0]


@pytest.mark.parametrize("smoothing", [0.02, 0.9])
def test_ema_matches_pandas_for_custom_smoothing_factors(
    spark, odd_dir, tight_limits, smoothing
):
    smoothed_df = features.build_recent_history(
        read_readings(spark, odd_dir), smoothing=smoothing
    ).result()
    actual = smoothed_df.toPandas().sort_values("reading_id")
    readings_by_engine = (
        read_pandas_readings(odd_dir)
        .sort_values(["flight_cycle_number", "reading_id"])
        .groupby("engine_id")
    )
    for sensor in KEY_SENSORS:
        expected = (
            readings_by_engine[sensor]
            .transform(lambda x: x.ewm(alpha=smoothing).mean())
            .sort_index()
        )
        np.testing.assert_allclose(actual[f"{sensor}_ema"], expected, rtol=1e-12)


def test_online_features_do_not_leak_future_readings(spark):
    readings_df = make_single_engine_df(
        spark, np.random.default_rng(0).normal(size=60).tolist()
    )
    early_features_df = derive_test_features(
        readings_df.where("reading_id < 30"), whole_life=False
    )
    assert_same_rows(
        derive_test_features(readings_df, whole_life=False).where("reading_id < 30"),
        early_features_df.toArrow(),
    )


def test_composite_key_separates_subsets_with_same_engine_id(spark):
    readings_df = make_single_engine_df(spark, [1.0, 10.0, 2.0, 20.0]).selectExpr(
        "*", "string(reading_id % 2) AS fd_set"
    )
    assert collect_column(
        derive_test_features(readings_df, engine_keys=["fd_set", "engine_id"]),
        "x_cumsum",
    ) == [1, 10, 3, 30]


def test_falls_back_to_file_order_without_cycle_column(spark):
    features_df = derive_test_features(
        make_single_engine_df(spark, [1.0, 2.0, 4.0]).drop("flight_cycle_number")
    )
    assert collect_column(features_df, "x_trend_1st") == [None, 1, 2]
    assert "cycle_log" not in features_df.columns


def test_feature_table_uses_one_shuffle_and_no_python_udfs(spark, small_dir):
    features_df = feature_table(spark, small_dir)
    assert len(features_df.columns) == 2 + 87
    assert get_physical_plan(features_df).count("Exchange") == 1
    assert "Python" not in get_physical_plan(features_df)


def test_segmented_engines_use_one_scan_and_partition_count_scales_with_rows(
    spark, medium_dir
):
    n_partitions = -(-len(read_pandas_readings(medium_dir)) // (16 * 100))
    with size_limits(spark, task_rows=100, broadcast_rows=1000):
        plan = get_physical_plan(feature_table(spark, medium_dir))
    assert plan.count("FileScan") == 1
    assert n_partitions > 8 and re.search(
        rf"_segment#\d+, {n_partitions}\), REPARTITION_BY_NUM", plan
    )
