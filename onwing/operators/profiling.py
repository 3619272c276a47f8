"""Telemetry profiling before modelling: nulls, duplicates, faulty sensors and label statistics.

Non-finite values in the inputs must already be replaced with null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from onwing.functions import sql
from onwing.operators.arrays import COLUMN_NO, VALUE, stack_columns
from onwing.operators.clipping import IQR_FACTOR
from onwing.operators.features import build_recent_history, time_order
from onwing.operators.imputation import fill_constants
from onwing.operators.ordered import OrderedGroups, Running, with_rank
from onwing.operators.quantiles import QUARTILE_LEVELS, compute_quantiles
from onwing.operators.skew import LookupTable, key_hash, literal_table
from onwing.schema import (
    CYCLE,
    ENGINE,
    FAN_MARGIN,
    HPT_TEMPERATURE,
    LABEL,
    ROW_ID,
    STATE,
)
from onwing.sources.scratch import materialize

# The relative rank error of approximate quantiles is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# HyperLogLog distinct counts use 2 ** 14 registers, for a standard error under 1%.
_DISTINCT_PRECISION = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, null and non-null counts, and exact distinct count.

    Columns are unpivoted into a struct with one field per data type, so values keep their type and one
    shuffle of the distinct (column, value) pairs covers all columns.
    """
    field_by_type = {
        data_type: f"slot_{index}"
        for index, data_type in enumerate(sorted({t for _, t in df.dtypes}))
    }
    struct_exprs = []
    for name, data_type in df.dtypes:
        fields = [
            f"{sql.quote(name) if field_type == data_type else f'CAST(NULL AS {field_type})'} AS {field}"
            for field_type, field in field_by_type.items()
        ]
        struct_exprs.append(f"struct({', '.join(fields)})")
    stacked_df = df.selectExpr(
        f"posexplode(array({', '.join(struct_exprs)})) AS ({COLUMN_NO}, cell)"
    )
    counts_df = (
        stacked_df.select(COLUMN_NO, "cell.*")
        .groupBy(COLUMN_NO, *field_by_type.values())
        .count()
    )

    is_not_null = " OR ".join(
        f"{field} IS NOT NULL" for field in field_by_type.values()
    )
    agg_exprs = {
        "n_rows": "sum(count)",
        "n_filled": f"sum(IF({is_not_null}, count, 0))",
        "n_null": f"sum(IF({is_not_null}, 0, count))",
        "n_distinct": f"count_if({is_not_null})",
    }
    columns_df = literal_table(
        df.sparkSession,
        [(index, name, data_type) for index, (name, data_type) in enumerate(df.dtypes)],
        f"{COLUMN_NO} int, column_name string, data_type string",
    )
    profile_df = columns_df.join(
        counts_df.groupBy(COLUMN_NO).agg(*sql.alias_expressions(agg_exprs)),
        COLUMN_NO,
        "left",
    ).fillna(0)
    return profile_df.selectExpr(
        "column_name", "data_type", *agg_exprs, "n_distinct = 1 AS is_constant"
    )


def profile_columns_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile numeric columns in one pass: exact count, min and max, approximate distinct count and quartiles."""
    agg_exprs = {
        "n": "count(*)",
        "min_value": f"min({VALUE})",
        "max_value": f"max({VALUE})",
        "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg(xxhash64({VALUE}), {_DISTINCT_PRECISION}))",
        "quartiles": f"percentile_approx({VALUE}, {sql.numbers(QUARTILE_LEVELS)}, {QUANTILE_ACCURACY})",
    }
    values_df = stack_columns(df, columns).where(f"{VALUE} IS NOT NULL")
    names_df = literal_table(
        df.sparkSession, list(enumerate(columns)), f"{COLUMN_NO} int, feature string"
    )
    return names_df.join(
        values_df.groupBy(COLUMN_NO).agg(*sql.alias_expressions(agg_exprs)),
        COLUMN_NO,
        "left",
    ).selectExpr(
        "feature",
        "coalesce(n, 0) AS n",
        "min_value",
        "max_value",
        "coalesce(approx_distinct, 0) AS approx_distinct",
        *[f"quartiles[{index}] AS q{index + 1}" for index in range(3)],
        f"quartiles[0] - {IQR_FACTOR} * (quartiles[2] - quartiles[0]) AS lower_bound",
        f"quartiles[2] + {IQR_FACTOR} * (quartiles[2] - quartiles[0]) AS upper_bound",
    )


def _content_columns(readings: DataFrame) -> list[str]:
    return [name for name in readings.columns if name != ROW_ID]


def row_quality(readings: DataFrame) -> dict[str, int]:
    """Count total readings, duplicates of an earlier reading, and readings without nulls."""
    content_cols = [sql.quote(name) for name in _content_columns(readings)]
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in content_cols)
    agg_exprs = {
        "n_readings": "coalesce(sum(_copies), 0)",
        "n_repeated": "coalesce(sum(_copies - 1), 0)",
        "n_complete": f"coalesce(sum(IF({is_complete}, _copies, 0)), 0)",
    }
    distinct_df = readings.groupBy(*content_cols).agg(expr("count(*) AS _copies"))
    return distinct_df.agg(*sql.alias_expressions(agg_exprs)).first().asDict()


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Return readings that duplicate an earlier one, ignoring the id, with ``first_reading_id`` and ``copy_no``."""
    content_cols = _content_columns(readings)
    # The hash only prefilters candidates so that few full rows are shuffled; equality is checked on the actual columns.
    hashed_df = readings.withColumn("_content_hash", key_hash(content_cols))
    duplicate_hashes = LookupTable.of_growing(
        hashed_df.groupBy("_content_hash").count().where("count > 1").drop("count")
    )
    candidates_df = materialize(duplicate_hashes.screen(hashed_df, "_content_hash"))
    groups = OrderedGroups.of(
        candidates_df, ["_content_hash", *content_cols], [ROW_ID]
    ).running(
        {"first_reading_id": (Running.MIN, ROW_ID), "copy_no": (Running.COUNT, None)}
    )
    return (
        sql.assign(groups.result(), {"copy_no": "copy_no - 1"})
        .where("copy_no > 0")
        .drop("_content_hash")
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings on all columns except the id, keeping the lowest id."""
    deduplicated_df = readings.groupBy(*map(sql.quote, _content_columns(readings))).agg(
        F.min(ROW_ID).alias(ROW_ID)
    )
    return deduplicated_df.select(*map(sql.quote, readings.columns))


def select_complete_cases(
    readings: DataFrame, fill_values: Mapping[str, float]
) -> DataFrame:
    """Deduplicate, fill nulls in the given columns with constants, and drop rows that still have a null."""
    # Duplicates have nulls in the same columns, so incomplete rows can be dropped before the shuffle.
    complete_df = readings.dropna(
        subset=[sql.quote(name) for name in readings.columns if name not in fill_values]
    )
    return fill_constants(deduplicate_readings(complete_df), fill_values)


def find_faulty_sensors(readings: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Find each engine's dead (all null) and stuck (constant) sensors, among those that vary across the dataset."""
    sensor_stats_df = (
        stack_columns(readings, sensors, keep=[ENGINE])
        .groupBy(ENGINE, COLUMN_NO)
        .agg(
            expr("count(*) AS n_readings"),
            expr(f"count({VALUE}) AS n_values"),
            expr(f"min({VALUE}) AS lowest"),
            expr(f"max({VALUE}) AS highest"),
        )
    )
    constant_flags = readings.selectExpr(
        *[sql.is_constant(sql.quote(name)) for name in sensors]
    ).first()
    varying_sensors = [
        (index, name)
        for index, name in enumerate(sensors)
        if constant_flags[index] is False
    ]
    names_df = broadcast(
        literal_table(
            readings.sparkSession, varying_sensors, f"{COLUMN_NO} int, sensor string"
        )
    )
    faulty_df = sensor_stats_df.where(
        "n_values = 0 OR (n_values > 1 AND lowest = highest)"
    ).join(names_df, COLUMN_NO)
    return faulty_df.selectExpr(
        ENGINE,
        "sensor",
        "IF(n_values = 0, 'dead', 'stuck') AS fault",
        "n_readings",
        "n_values",
        "lowest AS stuck_value",
    )


def summarise_engines(readings: DataFrame) -> DataFrame:
    """Return each engine's reading count, label statistics, last cycle and first non-null health state."""
    state_sort_key = (
        f"IF({STATE} IS NULL, NULL, struct({', '.join(time_order(readings))}))"
    )
    agg_exprs = {
        "n_readings": "count(*)",
        "n_labels": f"count({LABEL})",
        "min_rul": f"min({LABEL})",
        "max_rul": f"max({LABEL})",
        "mean_rul": f"avg({LABEL})",
        "last_cycle": f"max({CYCLE})",
        "first_state": f"min_by({STATE}, {state_sort_key})",
    }
    return readings.groupBy(ENGINE).agg(*sql.alias_expressions(agg_exprs))


def summarise_dataset(readings: DataFrame) -> DataFrame:
    """Return a single row with the engine count, reading count and label distribution."""
    q1, median, q3 = compute_quantiles(readings, LABEL, QUARTILE_LEVELS) or [None] * 3
    agg_exprs = {
        "n_engines": f"count(DISTINCT {ENGINE})",
        "n_readings": "count(*)",
        "readings_per_engine": f"try_divide(count(*), count(DISTINCT {ENGINE}))",
        "n_labels": f"count({LABEL})",
        "mean_rul": f"avg({LABEL})",
        "std_rul": f"stddev_samp({LABEL})",
        "min_rul": f"min({LABEL})",
        "q1_rul": sql.number(q1),
        "median_rul": sql.number(median),
        "q3_rul": sql.number(q3),
        "max_rul": f"max({LABEL})",
    }
    return readings.agg(*sql.alias_expressions(agg_exprs))


def compute_category_distribution(df: DataFrame, column: str) -> DataFrame:
    """Return the count and percentage of each value in a column, including null, ranked by descending frequency."""
    quoted_col = sql.quote(column)
    counts_df = LookupTable.of(
        df.groupBy(quoted_col).agg(expr("count(*) AS n_readings"))
    ).table
    distribution_df = counts_df.withColumn(
        "pct", 100.0 * col("n_readings") / counts_df.agg(F.sum("n_readings")).scalar()
    )
    return with_rank(
        distribution_df, ["-n_readings", f"{quoted_col} IS NULL", quoted_col]
    )


def first_engines(readings: DataFrame, n_engines: int) -> DataFrame:
    """Return all readings of the first ``n_engines`` engines, ranked by their lowest reading id."""
    first_ids_df = readings.groupBy(ENGINE).agg(F.min(ROW_ID).alias("first_id"))
    return readings.join(
        broadcast(first_ids_df.orderBy("first_id").limit(n_engines)),
        ENGINE,
        "left_semi",
    )


def build_traces(readings: DataFrame, window_size: int = 5) -> DataFrame:
    """Return readings numbered in time order, with the raw turbine temperature and its rolling mean."""
    history = build_recent_history(
        readings, [HPT_TEMPERATURE], windows=[window_size]
    ).numbered("seq_no")
    smoothed_expr = f"{HPT_TEMPERATURE}_rolling_mean_{window_size} AS hpt_smoothed"
    return history.result().selectExpr(
        ROW_ID,
        ENGINE,
        "seq_no",
        CYCLE,
        LABEL,
        HPT_TEMPERATURE,
        FAN_MARGIN,
        smoothed_expr,
    )
