"""Engine-level train/validation/test splitting and split audits."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from onwing.functions import sql
from onwing.functions.telemetry import (
    HEALTH_CODES,
    UNKNOWN_HEALTH_CODE,
    lifecycle_stage,
    with_health_code,
)
from onwing.operators.features import (
    build_engine_history,
    time_order,
    with_life_fraction,
)
from onwing.operators.ordered import OrderedGroups
from onwing.operators.quantiles import bin_index_expr, compute_bin_edges
from onwing.operators.skew import LookupTable, null_safe_join, literal_table
from onwing.schema import CYCLE, ENGINE, HEALTH_CODE, LABEL, SPLIT
from onwing.sources.scratch import materialize

logger = logging.getLogger(__name__)

TRAIN, VALIDATION, TEST = SPLIT_NAMES = ("train", "validation", "test")
HELD_OUT = "held_out"

LABEL_BINS = 5
ENGINES_PER_BIN = 10
MIN_TRAINING_READINGS = 50

_STRATIFY_COLUMNS = (HEALTH_CODE, "rul_bin")


@dataclass(frozen=True)
class SplitSettings:
    """Fractions of engines assigned to training and validation; the remainder goes to the test set."""

    train_fraction: float = 0.7
    validation_fraction: float = 0.15
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.train_fraction <= 0
            or self.validation_fraction < 0
            or self.test_share < 0
        ):
            raise ValueError(
                "Fractions must leave something to train on and sum to at most 1"
            )

    @property
    def test_share(self) -> Fraction:
        """The exact test fraction. In floating point, 1 - 0.7 - 0.15 of 260 engines would round up to 40, not 39."""
        return (
            1
            - Fraction(str(self.train_fraction))
            - Fraction(str(self.validation_fraction))
        )

    @property
    def validation_share_of_rest(self) -> Fraction:
        return Fraction(str(self.validation_fraction)) / (1 - self.test_share)


def add_label_strata(readings: DataFrame, n_bins: int = LABEL_BINS) -> DataFrame:
    """Add ``rul_bin``, the label's quantile bin, and ``stratum``, that bin prefixed with the health code if present."""
    encoded = with_health_code(readings)
    binned = sql.assign(
        encoded,
        {"rul_bin": bin_index_expr(LABEL, compute_bin_edges(readings, LABEL, n_bins))},
    )
    stratum = (
        f"concat({HEALTH_CODE}, '_', rul_bin)"
        if HEALTH_CODE in encoded.columns
        else "string(rul_bin)"
    )
    return sql.assign(binned, {"stratum": stratum})


def add_lifecycle_strata(readings: DataFrame) -> DataFrame:
    """Add ``stratum``, the engine's observed lifecycle stage. Falls back to label strata without a cycle column."""
    if CYCLE not in readings.columns:
        return add_label_strata(readings)
    life_fraction_df = with_life_fraction(build_engine_history(readings)).result()
    return life_fraction_df.withColumn(
        "stratum", lifecycle_stage(col("cycle_percentage"))
    )


def split_engines(
    readings: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return one row per engine with its ``split_name``, stratified by first health code and mean label.

    Engines are sampled in seeded hash order, so the result is independent of row order
    and partitioning. Only the stratum sizes, at most 18 rows, are collected to the driver.
    """
    encoded = with_health_code(readings)
    first_code = f"min_by({HEALTH_CODE}, struct({', '.join(time_order(readings))}))"
    engine_aggs = {
        "n_readings": "count(*)",
        "mean_rul": f"avg({LABEL})",
        HEALTH_CODE: (
            first_code if HEALTH_CODE in encoded.columns else str(UNKNOWN_HEALTH_CODE)
        ),
    }
    engines = materialize(
        encoded.groupBy(ENGINE).agg(*sql.alias_expressions(engine_aggs))
    )
    n_bins = max(1, min(LABEL_BINS, engines.count() // ENGINES_PER_BIN))
    bin_edges = compute_bin_edges(engines, "mean_rul", n_bins)
    engines = sql.assign(engines, {"rul_bin": bin_index_expr("mean_rul", bin_edges)})

    sample_order = [f"xxhash64({ENGINE}, {settings.seed})", ENGINE]
    ranked = (
        OrderedGroups.of(engines, _STRATIFY_COLUMNS, sample_order)
        .numbered("draw_no")
        .result()
    )
    with_quotas = null_safe_join(
        ranked,
        broadcast(_compute_stratum_quotas(engines, settings)),
        _STRATIFY_COLUMNS,
        "inner",
    )
    split_expr = (
        f"CASE WHEN draw_no <= n_test THEN '{TEST}' WHEN draw_no <= n_test + n_validation THEN '{VALIDATION}' "
        f"ELSE '{TRAIN}' END AS {SPLIT}"
    )
    return with_quotas.selectExpr(*engines.columns, split_expr)


def _compute_stratum_quotas(engines: DataFrame, settings: SplitSettings) -> DataFrame:
    """Return the number of test and validation engines per stratum, allocating the test set first."""
    strata = sorted(engines.groupBy(*_STRATIFY_COLUMNS).count().collect(), key=str)
    sizes = [stratum["count"] for stratum in strata]
    test_quotas = allocate_proportionally(
        math.ceil(settings.test_share * sum(sizes)), sizes
    )
    remaining = [size - n_test for size, n_test in zip(sizes, test_quotas)]
    validation_quotas = allocate_proportionally(
        math.ceil(settings.validation_share_of_rest * sum(remaining)), remaining
    )
    return literal_table(
        engines.sparkSession,
        [
            (*stratum[:2], *quota)
            for stratum, *quota in zip(strata, test_quotas, validation_quotas)
        ],
        f"{HEALTH_CODE} int, rul_bin int, n_test bigint, n_validation bigint",
    )


def allocate_proportionally(total: int, sizes: Sequence[int]) -> list[int]:
    """Allocate ``total`` in proportion to ``sizes`` using the largest remainder method."""
    exact_shares = [Fraction(total * size, max(sum(sizes), 1)) for size in sizes]
    shares = [math.floor(share) for share in exact_shares]
    by_remainder = sorted(
        range(len(sizes)), key=lambda index: shares[index] - exact_shares[index]
    )
    for index in by_remainder[: total - sum(shares)]:
        shares[index] += 1
    return shares


def get_split_memberships(split_lists: DataFrame) -> DataFrame:
    return split_lists.select(ENGINE, SPLIT).distinct()


def with_split(readings: DataFrame, split_lists: DataFrame) -> DataFrame:
    """Add ``split_name``, returning each reading once per split that its engine belongs to."""
    return LookupTable.of_growing(get_split_memberships(split_lists)).attach_for_passes(
        readings, [ENGINE]
    )


def with_strictest_split(readings: DataFrame, split_lists: DataFrame) -> DataFrame:
    """Add one ``split_name`` per engine. Test takes precedence over validation, and the default is train."""
    strictest_split = expr(
        f"IF(bool_or({SPLIT} = '{TEST}'), '{TEST}', '{VALIDATION}') AS {SPLIT}"
    )
    held_out = (
        split_lists.where(col(SPLIT).isin(VALIDATION, TEST))
        .groupBy(ENGINE)
        .agg(strictest_split)
    )
    return (
        LookupTable.of_growing(held_out)
        .attach_for_passes(readings, [ENGINE], "left")
        .fillna(TRAIN, [SPLIT])
    )


def with_holdout_flag(readings: DataFrame, split_lists: DataFrame) -> DataFrame:
    """Add ``held_out``, which is true if the reading's engine is in the validation or test split."""
    engines = split_lists.where(col(SPLIT).isin(VALIDATION, TEST)).selectExpr(
        ENGINE, f"true AS {HELD_OUT}"
    )
    flagged = LookupTable.of_growing(engines.distinct()).attach_for_passes(
        readings, [ENGINE], "left"
    )
    return sql.assign(flagged, {HELD_OUT: f"{HELD_OUT} IS NOT NULL"})


def split_train_holdout(
    readings: DataFrame, split_lists: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the training readings and the holdout readings."""
    flagged = with_holdout_flag(readings, split_lists)
    return flagged.where(f"NOT {HELD_OUT}").drop(HELD_OUT), flagged.where(
        HELD_OUT
    ).drop(HELD_OUT)


def summarise_splits(readings: DataFrame, split_lists: DataFrame) -> DataFrame:
    """Return size and label statistics for each split. Logs a warning if the training set is too small.

    Readings are pre-aggregated to one row per engine before the join with the split lists.
    """
    engine_aggs = {
        "n_rows": "count(*)",
        "n": f"count({LABEL})",
        "total": f"sum(double({LABEL}))",
        "scatter": f"var_pop({LABEL}) * count({LABEL})",
        "lowest": f"min({LABEL})",
        "highest": f"max({LABEL})",
    }
    between_sum_squares = "sum(try_divide(total * total, n)) - try_divide(sum(total) * sum(total), sum(n))"
    total_sum_squares = f"IF(min(lowest) = max(highest), 0, sum(scatter) + greatest(0, {between_sum_squares}))"
    split_aggs = {
        "n_engines": "count(*)",
        "n_readings": "sum(n_rows)",
        "readings_per_engine": "avg(n_rows)",
        "mean_rul": "try_divide(sum(total), sum(n))",
        "std_rul": f"sqrt(try_divide({total_sum_squares}, sum(n) - 1))",
        "min_rul": "min(lowest)",
        "max_rul": "max(highest)",
    }
    engines = (
        readings.groupBy(ENGINE)
        .agg(*sql.alias_expressions(engine_aggs))
        .join(get_split_memberships(split_lists), ENGINE)
    )
    split_stats = LookupTable.of(
        engines.groupBy(SPLIT).agg(*sql.alias_expressions(split_aggs))
    ).table

    train_stats = split_stats.where(col(SPLIT) == TRAIN).first()
    n_training = train_stats.n_readings if train_stats else 0
    if n_training < MIN_TRAINING_READINGS:
        logger.warning(
            "Only %d training readings; at least %d are advised",
            n_training,
            MIN_TRAINING_READINGS,
        )
    return split_stats


def compute_health_distribution(
    readings: DataFrame, split_lists: DataFrame
) -> DataFrame:
    """Return the count and proportion of each health code per split, including zero counts."""
    codes = sorted(HEALTH_CODES.values())
    engine_aggs = {f"n_{code}": f"count_if({HEALTH_CODE} = {code})" for code in codes}
    engines = (
        with_health_code(readings)
        .groupBy(ENGINE)
        .agg(*sql.alias_expressions(engine_aggs))
    )
    map_entries = ", ".join(f"{code}, sum(n_{code})" for code in codes)
    splits = engines.join(get_split_memberships(split_lists), ENGINE).groupBy(SPLIT)
    splits = splits.agg(
        expr(f"map({map_entries}) AS counts"),
        expr(f"sum({' + '.join(engine_aggs)}) AS total"),
    )
    distribution = splits.selectExpr(
        SPLIT, "total", f"explode(counts) AS ({HEALTH_CODE}, n_readings)"
    )
    return distribution.selectExpr(
        SPLIT, HEALTH_CODE, "n_readings", "n_readings / total AS proportion"
    )


def audit_leakage(readings: DataFrame, split_lists: DataFrame) -> DataFrame:
    """Count the engines and readings shared by each pair of standard splits. Logs a warning for any overlap."""
    pairs = [(TRAIN, VALIDATION), (VALIDATION, TEST), (TRAIN, TEST)]
    flags = {f"in_{name}": f"bool_or({SPLIT} = '{name}')" for name in SPLIT_NAMES}
    overlaps = [f"(in_{split_a} AND in_{split_b})" for split_a, split_b in pairs]
    leaked_engines = (
        split_lists.groupBy(ENGINE)
        .agg(*sql.alias_expressions(flags))
        .where(" OR ".join(overlaps))
    )
    count_exprs = [
        f"struct(count_if({overlap}), coalesce(sum(IF({overlap}, count, 0)), 0))"
        for overlap in overlaps
    ]
    overlap_counts = (
        readings.groupBy(ENGINE)
        .count()
        .join(leaked_engines, ENGINE)
        .selectExpr(*count_exprs)
        .first()
    )

    rows = []
    for (split_a, split_b), (n_engines, n_readings) in zip(pairs, overlap_counts):
        if n_engines:
            logger.warning(
                "%d engines are in both the %s and the %s split",
                n_engines,
                split_a,
                split_b,
            )
        rows.append((split_a, split_b, n_engines, n_readings, n_engines > 0))
    schema = "split_a string, split_b string, n_engines bigint, n_readings bigint, leaks boolean"
    return literal_table(readings.sparkSession, rows, schema)
