"""Exploratory analysis and data profiling of the raw telemetry."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from onwing.functions.telemetry import HEALTH_CODES
from onwing.operators import density, profiling
from onwing.schema import (
    CYCLE,
    ENGINE,
    FAN_MARGIN,
    HPT_TEMPERATURE,
    LABEL,
    ROW_ID,
    SENSORS,
    STATE,
)
from onwing.sources import files
from onwing.sources.scratch import resolve_output_dir
from onwing.sources.tables import read_readings

logger = logging.getLogger(__name__)

PLOTTED_FEATURES = (
    LABEL,
    HPT_TEMPERATURE,
    FAN_MARGIN,
    "temp_ratio_hpt_lpc",
    "press_ratio_fan",
    "fuel_flow_per_speed",
)


def explore_telemetry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """A profile of each column. The counts of repeated and complete readings go to ``row_quality.json``."""
    readings = read_readings(spark, data_dir)
    quality_report = profiling.row_quality(readings)
    logger.info(
        "Of %(n_readings)d readings, %(n_repeated)d are repeats and %(n_complete)d have no null",
        quality_report,
    )
    folder = resolve_output_dir(spark, output_dir, "explore_telemetry")
    files.write_json(spark, files.join(folder, "row_quality.json"), quality_report)
    return profiling.profile_columns(readings)


def approx_sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's range, distinct count, quartiles and clipping bounds in a single pass."""
    return profiling.profile_columns_approx(read_readings(spark, data_dir), SENSORS)


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate reading with the ID of its first occurrence."""
    duplicates = profiling.find_duplicate_readings(read_readings(spark, data_dir))
    return duplicates.select(ROW_ID, ENGINE, CYCLE, "first_reading_id", "copy_no")


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, fill null trend signals with 0 (no drift) and drop rows that still contain nulls."""
    trend_defaults = {name: 0.0 for name in SENSORS if name.endswith("_trend")}
    return profiling.select_complete_cases(
        read_readings(spark, data_dir), trend_defaults
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each engine's dead (all-null) and stuck (constant) sensors."""
    return profiling.find_faulty_sensors(read_readings(spark, data_dir), SENSORS)


def engine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's label statistics, last cycle and first non-null health state."""
    return profiling.summarise_engines(read_readings(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the dataset size and label distribution."""
    return profiling.summarise_dataset(read_readings(spark, data_dir))


def health_state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per raw health state, flagging values that are missing from ``HEALTH_CODES``."""
    state_counts = profiling.compute_category_distribution(
        read_readings(spark, data_dir), STATE
    )
    is_known = coalesce(col(STATE).isin(*HEALTH_CODES), lit(False)).alias("is_known")
    return state_counts.select(
        col("rank_no").cast("int"), STATE, "n_readings", "pct", is_known
    )


def pairwise_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms for a pair plot of the label and five sensors, by health state."""
    return density.compute_pair_grid(
        read_readings(spark, data_dir), PLOTTED_FEATURES, STATE
    )


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates for the diagonal of the :func:`pairwise_density` pair plot."""
    return density.compute_density_curves(
        read_readings(spark, data_dir), PLOTTED_FEATURES, STATE
    )


def engine_traces(
    spark: SparkSession, data_dir: str, engine_id: int | None = None, n_engines: int = 5
) -> DataFrame:
    """Return raw and smoothed sensor time series for ``engine_id`` if given, else the file's first ``n_engines``."""
    readings = read_readings(spark, data_dir)
    if engine_id is None:
        return profiling.build_traces(profiling.first_engines(readings, n_engines))
    return profiling.build_traces(readings.where(col(ENGINE) == engine_id))
