"""Nearest-neighbour search implemented as a spatial join, and k-NN regression built on it.

The input space is partitioned into cells with roughly equal numbers of training rows. Each query first searches its
home cell (the one containing it), which gives an upper bound on the distance to its true neighbours. It is then
shuffled only to the other cells within that radius. Neither side is broadcast, and each search covers a single cell
of training rows.

In high dimensions a query is close to most cells, so cells are processed in batches to keep only a few copies of
the queries on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64

from onwing import cluster
from onwing.functions import sql
from onwing.models.base import Predictor, Regressor, Trial, build_estimates_df, grouped
from onwing.models.data import INPUTS, TrainingSet, sample_inputs
from onwing.models.kd_tree import KDTree, PointIndex
from onwing.operators.arrays import to_matrix
from onwing.operators.folds import FOLD
from onwing.operators.skew import MAX_PIECES, SALT, LookupTable, salt_skewed_keys
from onwing.schema import LABEL, PREDICTION, ROW_ID
from onwing.sources import files, scratch, tables
from onwing.sources.scratch import materialize_step

NEIGHBOURS = "neighbours"

# Fraction of a query's current search radius within which other k-d tree leaves are searched. In high dimensions,
# a leaf near the edge of that radius almost never contains a neighbour, so a small fraction costs little recall.
EXACT_REACH = 1.0
APPROXIMATE_REACH = 0.27

_NEIGHBOURS_TYPE = (
    f"array<struct<squared_distance: double, {ROW_ID}: bigint, {LABEL}: double>>"
)
_FOUND_SCHEMA = f"{ROW_ID} bigint, {NEIGHBOURS} {_NEIGHBOURS_TYPE}"
_ONWARD_SCHEMA = (
    f"{_FOUND_SCHEMA}, {INPUTS} array<double>, limit double, other_cells array<bigint>"
)

_FEWEST_CELL_ROWS, _MOST_CELL_ROWS = 4096, 250_000
_SAMPLES_PER_CELL = 32
_QUERY_CHUNK_ROWS = 32_768
# Limits on the (query, cell) pairs per batch, as multiples of the query count and of the maximum size of an
# unsalted group. The larger limit applies.
_VISITS_PER_QUERY, _GROUPS_PER_WAVE = 2, 128


def find_nearest_neighbours(
    query_df: DataFrame, train_df: DataFrame, k: int, reach: float = EXACT_REACH
) -> DataFrame:
    """Add a ``neighbours`` column with each query's ``k`` nearest training rows, ordered by distance and then id.

    Both DataFrames need ``inputs`` and a unique ``reading_id``; ``train_df`` also needs ``rul``.
    """
    spark = query_df.sparkSession
    n_training = train_df.count()
    if n_training == 0:
        return sql.assign(
            query_df, {NEIGHBOURS: f"CAST(array() AS {_NEIGHBOURS_TYPE})"}
        )
    cluster.ship_package(spark)

    parallelism = min(
        2 * cluster.task_slots(spark),
        n_training / min(_FEWEST_CELL_ROWS, cluster.task_rows(spark)),
    )
    n_cells = math.ceil(min(MAX_PIECES, max(parallelism, n_training / _MOST_CELL_ROWS)))
    cell_tree = KDTree.around(
        sample_inputs(train_df, n_training, n_cells * _SAMPLES_PER_CELL),
        _SAMPLES_PER_CELL,
    )
    search = _CellSearch(cell_tree, k, reach)
    cell_col = arrow_udf(search.cell_of, "bigint")(INPUTS).alias("cell")
    points_df = materialize_step(
        _drop_excess_duplicates(train_df, k).select("*", cell_col)
    )

    def cogroup_by_cell(
        left_df: DataFrame,
        right_df: DataFrame,
        func: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        # Both sides may come from the same table, so re-alias the columns to avoid ambiguous self-join references.
        salted_dfs = salt_skewed_keys(
            left_df, right_df.toDF(*right_df.columns), ["cell"], xxhash64(ROW_ID)
        )
        left, right = (
            df.repartition(n_cells, "cell", SALT).groupBy("cell", SALT)
            for df in salted_dfs
        )
        # Wrap in a lambda: Spark would count a method's ``self`` as a third argument and also pass the grouping key.
        return left.cogroup(right).applyInArrow(
            lambda queries, points: func(queries, points), schema
        )

    def search_other_cells(cell_ids: list[int]) -> DataFrame:
        exploded_df = home_df.selectExpr(
            ROW_ID, INPUTS, "limit", "explode(other_cells) AS cell"
        )
        batch_dfs = (
            df.where(f"cell IN ({', '.join(map(str, cell_ids)) or 'NULL'})")
            for df in (exploded_df, points_df)
        )
        return cogroup_by_cell(*batch_dfs, search.elsewhere, _FOUND_SCHEMA).where(
            f"size({NEIGHBOURS}) > 0"
        )

    assigned_df = query_df.select(ROW_ID, INPUTS, cell_col)
    home_df = materialize_step(
        cogroup_by_cell(assigned_df, points_df, search.at_home, _ONWARD_SCHEMA)
    )
    other_cells_df = scratch.compute_in_batches(
        _waves_of_cells(home_df), search_other_cells
    )

    top_k = expr(
        f"slice(sort_array(flatten(collect_list({NEIGHBOURS}))), 1, {k}) AS {NEIGHBOURS}"
    )
    return query_df.join(
        home_df.select(ROW_ID, NEIGHBOURS)
        .union(other_cells_df)
        .groupBy(ROW_ID)
        .agg(top_k),
        ROW_ID,
    )


def _waves_of_cells(at_home: DataFrame) -> list[list[int]]:
    """Group the cells that remain to be searched into batches with a bounded number of (query, cell) pairs."""
    counts = dict(
        at_home.selectExpr("explode(array_append(other_cells, NULL))")
        .groupBy("col")
        .count()
        .collect()
    )
    capacity = max(
        _VISITS_PER_QUERY * counts.pop(None, 0),
        _GROUPS_PER_WAVE * cluster.task_rows(at_home.sparkSession),
    )
    batches, remaining = [[]], capacity
    for cell, n_queries in sorted(counts.items()):
        if n_queries > remaining:
            batches.append([])
            remaining = capacity
        batches[-1].append(cell)
        remaining -= n_queries
    return batches


def _drop_excess_duplicates(train_df: DataFrame, k: int) -> DataFrame:
    """Keep only the ``k`` lowest ids among rows with identical inputs.

    The other duplicates can never be neighbours, and no tree split can separate them. Counting by input hash first
    identifies the few rows that need a full shuffle. Spark also applies the ``row_number`` limit before the shuffle,
    so a very large group of duplicates never ends up in one task.
    """
    df = train_df.selectExpr(
        ROW_ID, INPUTS, f"double({LABEL}) AS {LABEL}", f"xxhash64({INPUTS}) AS point"
    )

    def limit_duplicates(source_df: DataFrame) -> DataFrame:
        ranked_df = source_df.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY point, {INPUTS} ORDER BY {ROW_ID}) AS copy",
        )
        return ranked_df.where(f"copy <= {k}").drop("copy")

    hot_keys = LookupTable.of_growing(
        df.groupBy("point").count().where(f"count > {k}").drop("count")
    )
    if not hot_keys.is_light:
        df = limit_duplicates(df)
    elif hot_keys.local is None or hot_keys.local.num_rows:
        other_df, duplicates_df = (
            hot_keys.attach_to(df, ["point"], how) for how in ("left_anti", "left_semi")
        )
        df = other_df.unionByName(limit_duplicates(duplicates_df))
    return df.drop("point")


@dataclass(frozen=True)
class _CellSearch:
    """Executor-side search for a group of queries against the training rows of one cell."""

    cells: KDTree
    k: int
    reach: float

    def cell_of(self, vectors: pa.Array) -> pa.Array:
        return pa.array(self.cells.containing(to_matrix(vectors)), pa.int64())

    def at_home(self, queries: pa.Table, points: pa.Table) -> pa.Table:
        """Return each query's neighbours in its home cell, and the other cells that may contain closer ones."""
        neighbours, sq_radii = self._search(
            queries, points, np.full(queries.num_rows, np.inf)
        )
        other_cells = [[] for _ in range(queries.num_rows)]
        for cell, rows in self.cells.others_near(
            self._vectors(queries), sq_radii, self.reach
        ):
            for row in rows.tolist():
                other_cells[row].append(cell)
        return pa.table(
            {
                ROW_ID: queries[ROW_ID],
                NEIGHBOURS: neighbours,
                INPUTS: queries[INPUTS].cast(pa.list_(pa.float64())),
                "limit": sq_radii,
                "other_cells": pa.array(other_cells, pa.list_(pa.int64())),
            }
        )

    def elsewhere(self, queries: pa.Table, points: pa.Table) -> pa.Table:
        """Return each query's neighbours in another cell, within the search radius found in its home cell."""
        neighbours, _ = self._search(queries, points, queries["limit"].to_numpy())
        return pa.table({ROW_ID: queries[ROW_ID], NEIGHBOURS: neighbours})

    def _vectors(self, rows: pa.Table) -> np.ndarray:
        return to_matrix(rows[INPUTS]).reshape(rows.num_rows, len(self.cells.centre))

    def _search(
        self, queries: pa.Table, points: pa.Table, sq_radii: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return each query's neighbours within its search radius, and the squared distance to the k-th."""
        shape = (queries.num_rows, self.k)
        distances = np.full(shape, np.inf)
        indices = np.zeros(shape, dtype=int)
        points = points.sort_by(ROW_ID)
        if queries.num_rows and points.num_rows:
            index = PointIndex(self._vectors(points))
            vectors = self._vectors(queries)
            for start in range(0, len(vectors), _QUERY_CHUNK_ROWS):
                chunk = slice(start, start + _QUERY_CHUNK_ROWS)
                distances[chunk], indices[chunk] = index.nearest(
                    vectors[chunk], self.k, sq_radii[chunk], self.reach
                )

        is_valid = np.isfinite(distances)
        fields = [
            distances[is_valid],
            *(points[name].to_numpy()[indices[is_valid]] for name in (ROW_ID, LABEL)),
        ]
        entries = pa.StructArray.from_arrays(
            fields, ["squared_distance", ROW_ID, LABEL]
        )
        offsets = np.append(0, is_valid.sum(axis=1).cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, entries), distances[:, -1]


def _weighted_mean_label(neighbours: str, weight: str) -> str:
    def build_sum_expr(term: str) -> str:
        return f"aggregate({neighbours}, 0D, (so_far, neighbour) -> so_far + {term})"

    return f"try_divide({build_sum_expr(f'{weight} * neighbour.{LABEL}')}, {build_sum_expr(weight)})"


def uniform_estimate(neighbours: str = NEIGHBOURS) -> str:
    """Return a SQL expression for the neighbours' mean label, which is null if there are no neighbours."""
    return _weighted_mean_label(neighbours, "1")


def distance_estimate(neighbours: str = NEIGHBOURS) -> str:
    """Return a SQL expression for the inverse-distance weighted mean label.

    If any neighbours are at distance 0, only those are averaged.
    """
    has_exact_match = f"get({neighbours}, 0).squared_distance = 0"
    weight = f"IF({has_exact_match}, double(neighbour.squared_distance = 0), 1 / sqrt(neighbour.squared_distance))"
    return _weighted_mean_label(neighbours, weight)


ESTIMATES = {"uniform": uniform_estimate, "distance": distance_estimate}


@dataclass(frozen=True)
class NeighbourPredictor(Predictor):
    """A fitted k-NN model, which keeps its training rows in a distributed DataFrame."""

    settings: NearestNeighbours
    training: DataFrame

    @property
    def estimate(self) -> str:
        return ESTIMATES[self.settings.weighting](
            f"slice({NEIGHBOURS}, 1, {self.settings.k})"
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        neighbours_df = find_nearest_neighbours(
            rows, self.training, self.settings.k, self.settings.reach
        )
        return sql.assign(neighbours_df, {PREDICTION: self.estimate}).drop(NEIGHBOURS)

    def save(self, spark: SparkSession, folder: str) -> None:
        tables.write_parquet(self.training, folder, "training")
        files.write_json(
            spark, files.join(folder, "search.json"), asdict(self.settings)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        settings = NearestNeighbours(
            **files.read_json(spark, files.join(folder, "search.json"))
        )
        return cls(settings, spark.read.parquet(files.join(folder, "training")))

    @classmethod
    def estimates(
        cls, data: TrainingSet, predictors: Sequence[Self], folds: Sequence[int]
    ) -> DataFrame:
        """Compute predictions for all predictors, sharing one search per fold and reach at the largest ``k``."""

        def predict_group(indices: list[int]) -> DataFrame:
            group = [predictors[index] for index in indices]
            k = max(predictor.settings.k for predictor in group)
            neighbours_df = find_nearest_neighbours(
                data.rows, group[0].training, k, group[0].settings.reach
            )
            predictions = expr(
                f"array({', '.join(predictor.estimate for predictor in group)})"
            )
            return build_estimates_df(
                neighbours_df, predictions, indices, [folds[index] for index in indices]
            )

        def predict_and_clean_up(indices: list[int]) -> DataFrame:
            with scratch.short_lived_checkpoints():
                return tables.write_parquet(
                    materialize_step(predict_group(indices)),
                    scratch.create_temp_dir(data.spark),
                    "estimates",
                )

        groups = grouped(
            range(len(predictors)),
            lambda index: (folds[index], predictors[index].settings.reach),
        )
        if data.n_shards > 1:
            # Run sequentially: one search saturates the cluster, and its temporary files are far larger than its output.
            return reduce(DataFrame.union, map(predict_and_clean_up, groups))
        return reduce(
            DataFrame.union, cluster.map_concurrently(data.spark, predict_group, groups)
        )


@dataclass(frozen=True)
class NearestNeighbours(Regressor):
    """Predicts from the ``k`` nearest training rows. A ``reach`` below 1 makes the search approximate."""

    k: int = 5
    weighting: str = "uniform"
    reach: float = EXACT_REACH

    predictor_type = NeighbourPredictor

    def __post_init__(self) -> None:
        if self.weighting not in ESTIMATES:
            raise ValueError(
                f"Unknown weighting {self.weighting!r}; choose from {', '.join(ESTIMATES)}"
            )

    @classmethod
    def fit_trials(
        cls, data: TrainingSet, trials: Sequence[Trial[Self]]
    ) -> list[Predictor]:
        return [
            NeighbourPredictor(
                trial.settings,
                data.rows.where(col(FOLD) != trial.held_out_fold).drop(FOLD),
            )
            for trial in trials
        ]
