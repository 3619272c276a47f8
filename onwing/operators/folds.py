"""Fold assignment for k-fold cross-validation and walk-forward validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from onwing.functions import sql
from onwing.operators.features import build_engine_history
from onwing.operators.ordered import OrderedGroups
from onwing.operators.skew import LookupTable
from onwing.schema import CYCLE, ENGINE, ROW_ID
from onwing.sources.tables import require_columns

FOLD = "fold_no"
TESTED_IN = "tested_in"
NEVER_TESTED = -1
N_FOLDS = 5


def with_consecutive_folds(df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add ``fold_no`` for contiguous folds in id order. The first ``n mod n_folds`` folds get one extra row.

    Only the id column is ranked. Full rows are assigned by comparing their id with the first id of each fold.
    """
    fold_size, remainder = divmod(df.count(), n_folds)
    if n_folds < 2 or fold_size == 0:
        raise ValueError(
            f"Cannot make {n_folds} folds of {fold_size * n_folds + remainder} rows"
        )
    start_ranks = [
        fold * fold_size + min(fold, remainder) + 1 for fold in range(1, n_folds)
    ]
    ranked_ids = (
        OrderedGroups.of(df.select(ROW_ID), (), [ROW_ID]).numbered("place").result()
    )
    start_ids = sorted(
        row[ROW_ID]
        for row in ranked_ids.where(col("place").isin(start_ranks)).collect()
    )
    return sql.assign(
        df,
        {FOLD: " + ".join(f"int({ROW_ID} >= {start_id}L)" for start_id in start_ids)},
    )


def with_engine_folds(
    df: DataFrame, n_folds: int = N_FOLDS, seed: int = 42
) -> DataFrame:
    """Add ``fold_no`` by hashing the engine id, so that no engine appears in both the training and test sets."""
    return sql.assign(df, {FOLD: f"int(pmod(xxhash64({ENGINE}, {seed}), {n_folds}))"})


def assign_engine_folds(readings: DataFrame, n_folds: int = N_FOLDS) -> LookupTable:
    """Assign each engine a ``fold_no`` round-robin by ascending id, so fold sizes differ by at most one engine."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, got {n_folds}")
    engines = (
        OrderedGroups.of(readings.select(ENGINE).distinct(), (), [ENGINE])
        .numbered("place")
        .result()
    )
    return LookupTable.of_growing(
        engines.selectExpr(ENGINE, f"int((place - 1) % {n_folds}) AS {FOLD}")
    )


def with_test_fold(readings: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add ``tested_in``, the expanding-window fold whose test set contains the reading. Later folds train on it.

    Each engine's last readings form ``n_folds`` test blocks of ``n // (n_folds + 1)`` readings. Earlier
    readings get ``NEVER_TESTED``. Engines with at most ``n_folds`` readings are dropped.
    """
    require_columns(readings, (ENGINE, CYCLE))
    numbered = (
        build_engine_history(readings)
        .numbered("_place")
        .overall({"_size": "count(*)"})
        .result()
    )
    blocks_from_end = f"(_size - _place) DIV greatest(1, _size DIV {n_folds + 1})"
    fold_expr = f"int(greatest({NEVER_TESTED}, {n_folds - 1} - {blocks_from_end}))"
    return sql.assign(
        numbered.where(f"_size > {n_folds}"), {TESTED_IN: fold_expr}
    ).drop("_place", "_size")


def build_expanding_folds(readings: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Explode each reading into one row per fold that uses it, with ``fold_no`` and ``fold_role`` (train or test)."""
    fold_numbers = expr(f"explode(sequence(greatest(0, {TESTED_IN}), {n_folds - 1}))")
    folds = with_test_fold(readings, n_folds).withColumn(FOLD, fold_numbers)
    return sql.assign(
        folds, {"fold_role": f"IF({FOLD} = {TESTED_IN}, 'test', 'train')"}
    ).drop(TESTED_IN)
