"""Compute derived features for each reading, by feature group or as a full feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from onwing.functions import sql
from onwing.functions.telemetry import lifecycle_stage, with_health_code
from onwing.operators import features
from onwing.schema import CYCLE, ENGINE, KEY_SENSORS, ROW_ID
from onwing.sources.tables import read_readings


def _select_added_columns(
    readings: DataFrame, features_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    return features_df.drop(
        *[
            name
            for name in readings.columns
            if name not in (ROW_ID, ENGINE, *passthrough_columns)
        ]
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 87 derived features for each reading, before imputation."""
    readings = read_readings(spark, data_dir)
    return _select_added_columns(readings, features.derive_features(readings).result())


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key sensor's rolling mean, standard deviation, max and min over the last 3, 5 and 10 readings."""
    readings = read_readings(spark, data_dir)
    return _select_added_columns(
        readings,
        features.build_recent_history(
            readings, windows=features.ROLLING_WINDOWS
        ).result(),
    )


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's per-engine sequence number and the key sensors' first and second differences."""
    readings = read_readings(spark, data_dir)
    trends = (
        features.build_recent_history(readings, trends=True).numbered("seq_no").result()
    )
    return trends.select(
        ROW_ID, ENGINE, "seq_no", trends.colRegex("`.*_trend_(1st|2nd)`")
    )


def ema_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key sensor's exponential moving average."""
    readings = read_readings(spark, data_dir)
    return _select_added_columns(
        readings,
        features.build_recent_history(readings, smoothing=features.SMOOTHING).result(),
    )


def cumulative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key sensor's cumulative sum and maximum."""
    readings = read_readings(spark, data_dir)
    return _select_added_columns(
        readings,
        features.with_cumulative(features.build_engine_history(readings)).result(),
    )


def engine_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key sensor's lifetime mean and standard deviation per engine, and its deviation from that mean."""
    readings = read_readings(spark, data_dir)
    baselines = features.with_baselines(
        features.build_engine_history(readings)
    ).result()
    return baselines.select(
        ROW_ID,
        ENGINE,
        *[baselines.colRegex(f"`{name}_.*engine_.*`") for name in KEY_SENSORS],
    )


def lifecycle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's cycle features, fraction of observed engine life and lifecycle stage."""
    readings = read_readings(spark, data_dir)
    history = features.with_life_fraction(
        features.build_engine_history(readings).assign(features.cycle_terms())
    )
    lifecycle_df = history.result().withColumn(
        "lifecycle_stage", lifecycle_stage(col("cycle_percentage"))
    )
    return _select_added_columns(readings, lifecycle_df, CYCLE)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's health code and its temperature and pressure interaction terms."""
    readings = read_readings(spark, data_dir)
    interactions = features.interaction_terms(readings.columns)
    return _select_added_columns(
        readings, sql.assign(with_health_code(readings), interactions)
    )
