"""Training data, prepared once and shared by every model that is fitted to it."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from onwing import cluster
from onwing.functions import sql
from onwing.operators.arrays import to_matrix
from onwing.operators.column_stats import (
    CrossProducts,
    compute_column_statistics,
    compute_cross_products,
)
from onwing.operators.folds import FOLD
from onwing.schema import LABEL, ROW_ID

INPUTS = "inputs"
ROW_KEY = "row_key"
NO_FOLD = -1

# Block boundaries depend only on the data and the session's size limits, not on the cluster size.
_BLOCK_ROWS = 65_536
_MIN_ROWS_PER_TASK = 2_500
_SMALL_DATASET_TASKS = 8
# Shard size, as a multiple of the largest group that the session processes without splitting.
_GROUPS_PER_SHARD = 8

Item = TypeVar("Item")


def labelled(readings: DataFrame) -> DataFrame:
    return readings.where(f"{LABEL} IS NOT NULL")


@dataclass(frozen=True)
class InputScaler:
    """Mean-imputes each input, then standardises it using the imputed column's standard deviation.

    Constant inputs are divided by 1. Inputs that were entirely null during fitting always map to 0.
    """

    names: list[str]
    means: list[float | None]
    deviations: list[float]
    n_rows: int

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str]) -> InputScaler:
        agg_exprs = {
            "n": "count(*)",
            "mean": sql.mean("value"),
            "std": sql.population_std("value"),
        }
        stats = compute_column_statistics(
            df.withColumn("_every_row", lit(0)), [*names, "_every_row"], agg_exprs
        )
        n_rows = stats["_every_row"].n if stats else 0
        means = [stats[name].mean if name in stats else None for name in names]
        stds = {
            name: row.std * math.sqrt(row.n / n_rows) for name, row in stats.items()
        }
        return cls(
            list(names), means, [stds.get(name) or 1.0 for name in names], n_rows
        )

    @classmethod
    def neutral(cls, names: Sequence[str], n_rows: int) -> InputScaler:
        """Return a scaler that only replaces nulls with 0, for inputs that are already scaled."""
        return cls(list(names), [0.0] * len(names), [1.0] * len(names), n_rows)

    def expressions(self, centred: bool = True) -> list[str]:
        scaled_exprs = []
        for name, mean, std in zip(
            self.names, map(sql.number, self.means), self.deviations
        ):
            imputed = f"coalesce({sql.quote(name)}, {mean})"
            scaled_exprs.append(
                f"coalesce(({imputed} - {mean if centred else 0}) / {sql.number(std)}, 0D)"
            )
        return scaled_exprs

    def with_inputs(self, df: DataFrame, centred: bool = True) -> DataFrame:
        """Add an ``inputs`` array column holding the scaled values."""
        return sql.assign(
            df, {INPUTS: f"array({', '.join(self.expressions(centred))})"}
        )


@dataclass(frozen=True)
class Block:
    """A block of training rows as NumPy arrays. ``keys`` are uniformly distributed hashes of the row ids."""

    keys: np.ndarray
    folds: np.ndarray
    inputs: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Block:
        keys = table[ROW_KEY].to_numpy().view(np.uint64)
        folds = table[FOLD].to_numpy().astype(np.int16)
        return cls(keys, folds, to_matrix(table[INPUTS]), table[LABEL].to_numpy())

    def training_rows(self, held_out_fold: int) -> np.ndarray | slice:
        return (
            slice(None)
            if held_out_fold == NO_FOLD
            else np.flatnonzero(self.folds != held_out_fold)
        )


@dataclass(frozen=True)
class LabelSummary:
    n_rows: int
    mean: float
    std: float
    lowest: float
    highest: float

    @classmethod
    def of(cls, folds: Iterable[Row]) -> LabelSummary:
        *sums, minima, maxima = zip(*folds)
        n, total, sum_squares = map(sum, sums)
        return cls(
            n,
            total / n,
            math.sqrt(max(0.0, sum_squares / n - (total / n) ** 2)),
            min(minima),
            max(maxima),
        )


class TrainingSet:
    """The labelled rows of a table, with imputed and standardised inputs and any fold assignments.

    Models request the view of the data they need. Each view is computed lazily, and persisted views are
    unpersisted when the ``with`` block exits.
    """

    def __init__(
        self, readings: DataFrame, inputs: Sequence[str], standardise: bool = True
    ):
        df = labelled(
            readings if FOLD in readings.columns else readings.withColumn(FOLD, lit(0))
        )
        self.spark = readings.sparkSession
        self.scaler = (
            InputScaler.fit(df, inputs)
            if standardise
            else InputScaler.neutral(inputs, df.count())
        )
        self.n_rows = self.scaler.n_rows
        if self.n_rows == 0:
            raise ValueError("There are no labelled readings to train on")
        self._source = self._scaled(df)
        self.shard_rows = _GROUPS_PER_SHARD * cluster.task_rows(self.spark)
        self._given, self._standardise = df, standardise
        self._views: dict[Hashable, Any] = {}
        self._lock = threading.RLock()

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_: object) -> None:
        for name in [
            name
            for name, view in self._views.items()
            if isinstance(view, RDD | DataFrame)
        ]:
            self._views.pop(name).unpersist()

    @property
    def n_inputs(self) -> int:
        return len(self.scaler.names)

    @property
    def folds(self) -> list[int]:
        return sorted(self._label_sums)

    @property
    def n_shards(self) -> int:
        """The minimum number of tasks needed to hold all rows."""
        return math.ceil(self.n_rows / self.shard_rows)

    @property
    def n_tasks(self) -> int:
        """The number of tasks for compute-heavy passes, where even a single shard is worth parallelising."""
        return max(
            self.n_shards,
            min(_SMALL_DATASET_TASKS, math.ceil(self.n_rows / _MIN_ROWS_PER_TASK)),
        )

    @property
    def fingerprint(self) -> str:
        """A content hash of the inputs, rows and folds, independent of row order and file layout."""

        def compute_fingerprint() -> str:
            values = f"array({sql.quote_all([LABEL, *self.scaler.names])})"
            # xxhash64 skips nulls, so replace them with NaN to make their positions affect the hash.
            row_hash = f"xxhash64({ROW_ID}, {FOLD}, transform(CAST({values} AS array<double>), x -> nvl(x, double('NaN'))))"
            config_hash = xxhash64(lit(self.scaler.names), lit(self._standardise))
            return self._given.select(
                F.hex(
                    xxhash64(expr(f"sum(CAST({row_hash} AS decimal(28)))"), config_hash)
                )
            ).first()[0]

        return self.view("fingerprint", compute_fingerprint)

    def label_summary(self, held_out_fold: int = NO_FOLD) -> LabelSummary:
        return LabelSummary.of(
            self._label_sums[fold] for fold in self.folds if fold != held_out_fold
        )

    def fold_summary(self, fold: int) -> LabelSummary:
        return LabelSummary.of([self._label_sums[fold]])

    @property
    def rows(self) -> DataFrame:
        """The cached rows, evenly partitioned and in a pseudo-random order that depends only on their ids."""
        return self.view("rows", lambda: self._arranged().persist())

    def rows_for_one_pass(self) -> DataFrame:
        """Return :attr:`rows` for a single scan, without triggering caching if the data spans multiple shards."""
        return (
            self.rows
            if self.n_shards == 1 or "rows" in self._views
            else self._arranged()
        )

    def _arranged(self) -> DataFrame:
        """Repartition and sort the rows, scaling after the shuffle because raw values compress better."""
        projected_df = self._given.select(
            *map(sql.quote, dict.fromkeys([ROW_ID, FOLD, LABEL, *self.scaler.names]))
        )
        return self._scaled(
            projected_df.repartition(self.n_tasks, ROW_ID).sortWithinPartitions(
                xxhash64(ROW_ID)
            )
        )

    def _scaled(self, df: DataFrame) -> DataFrame:
        return self.scaler.with_inputs(df).selectExpr(
            ROW_ID, FOLD, INPUTS, f"double({LABEL}) AS {LABEL}"
        )

    @property
    def blocks(self) -> RDD[Block]:
        """The rows as cached NumPy blocks, for iterative models.

        This is an RDD because each pass runs imperative code per block, and query planning would take
        longer than the pass itself.
        """
        return self.view(
            "blocks",
            lambda: self._packed()
            .map(_deserialise_block)
            .persist(StorageLevel.MEMORY_AND_DISK),
        )

    def _packed(self) -> RDD[Row]:
        cluster.ship_package(self.spark)
        keyed_df = (
            self.rows_for_one_pass().withColumn(ROW_KEY, xxhash64(ROW_ID)).drop(ROW_ID)
        )
        return keyed_df.mapInArrow(
            _serialise_blocks, "keys binary, folds binary, inputs binary, labels binary"
        ).rdd

    def shards(
        self, cache_key: Hashable, prepare: Callable[[Block], Item]
    ) -> RDD[Item]:
        """Return one prepared block per shard, cached under a key that identifies the preparation step.

        The intermediate raw blocks are not cached, as that would need an extra Python worker per task.
        """

        def concat_and_prepare(blocks: Iterable[Block]) -> list[Item]:
            fields = list(zip(*(vars(block).values() for block in blocks)))
            return [prepare(Block(*map(np.concatenate, fields)))] if fields else []

        def build_shards() -> RDD[Item]:
            blocks = self._packed().coalesce(self.n_shards).map(_deserialise_block)
            return blocks.mapPartitions(concat_and_prepare).persist(
                StorageLevel.MEMORY_AND_DISK
            )

        return self.view(cache_key, build_shards)

    @property
    def products(self) -> dict[int, CrossProducts]:
        """The per-fold cross products of the inputs and the label, with the label as the last column."""
        return self.view(
            "products",
            lambda: compute_cross_products(
                self._source, f"array_append({INPUTS}, {LABEL})", FOLD
            ),
        )

    def training_products(self, held_out_fold: int = NO_FOLD) -> CrossProducts:
        return reduce(
            add,
            [
                products
                for fold, products in self.products.items()
                if fold != held_out_fold
            ],
        )

    def sample_inputs(self, size: int, seed: int = 0) -> np.ndarray:
        """Sample input vectors by row id hash, which avoids having to repartition or cache the rows."""
        return sample_inputs(self._source, self.n_rows, size, seed)

    @property
    def _label_sums(self) -> dict[int, Row]:
        label_stats = expr(
            f"struct(count(*), sum({LABEL}), sum({LABEL} * {LABEL}), min({LABEL}), max({LABEL}))"
        )
        return self.view(
            "label_sums",
            lambda: dict(self._source.groupBy(FOLD).agg(label_stats).collect()),
        )

    def view(self, cache_key: Hashable, compute: Callable[[], Item]) -> Item:
        """Return a memoised value derived from the rows, computing it on first access."""
        with self._lock:
            if cache_key not in self._views:
                self._views[cache_key] = compute()
            return self._views[cache_key]


def sample_inputs(df: DataFrame, n_rows: int, size: int, seed: int = 0) -> np.ndarray:
    """Return a reproducible random sample of at most ``size`` input vectors, for choosing landmarks and cells."""
    hashed_df = df.selectExpr(
        ROW_ID, INPUTS, f"pmod(xxhash64({ROW_ID}, {seed}), {n_rows}L) AS draw"
    )
    return to_matrix(
        hashed_df.where(f"draw < {2 * size + 20}")
        .orderBy("draw", ROW_ID)
        .limit(size)
        .toArrow()[INPUTS]
    )


def _serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = (
        pa.Table.from_batches(batch_list)
        if (batch_list := list(batches))
        else pa.table({})
    )
    for start in range(0, table.num_rows, _BLOCK_ROWS):
        arrays = vars(Block.of(table.slice(start, _BLOCK_ROWS)))
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def _deserialise_block(packed: Row) -> Block:
    keys = np.frombuffer(packed["keys"], np.uint64)
    inputs = np.frombuffer(packed["inputs"]).reshape(len(keys), -1)
    return Block(
        keys,
        np.frombuffer(packed["folds"], np.int16),
        inputs,
        np.frombuffer(packed["labels"]),
    )
