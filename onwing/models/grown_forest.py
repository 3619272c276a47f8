"""A fitted forest of any size: small in-memory top trees (``crowns``) and a distributed subtree table (``branches``).

A top tree holds the upper levels of a tree, down to the nodes whose training rows fit in one task. It has about one
node per 50,000 rows, whereas a tree with no depth limit has two nodes per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode

from onwing import cluster
from onwing.functions import sql
from onwing.models.base import Predictor, load_arrays, save_arrays
from onwing.models.data import INPUTS
from onwing.models.parts import PART, TOTAL, sum_part_predictions
from onwing.models.trees import Tree, TreeEnsemble
from onwing.operators.arrays import to_matrix
from onwing.schema import PREDICTION, ROW_ID
from onwing.sources import files, scratch, tables

# Each row holds the subtrees below a set of top-tree leaves. ``gains`` is their error reduction per input.
BRANCH_SCHEMA = (
    f"{PART} int, leaves array<int>, n_nodes bigint, gains array<double>, nodes binary"
)
NO_PART = -1

_BRANCHES_FOLDER = "branches"
# A wave shuffles rows to the parts of about this many trees, or to this many parts per task slot if that is more.
_TREES_PER_WAVE = 4


@dataclass(frozen=True)
class TopTrees:
    """The upper levels of ``n_trees`` trees in shared arrays, and the part holding each node's subtree, if any."""

    nodes: Tree
    n_trees: int
    parts: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        return self.nodes.walk(self.n_trees)[0]

    @property
    def n_parts(self) -> int:
        return int(self.parts.max()) + 1

    def waves(self, size: int) -> list[range]:
        """Split the part ids into ranges of ``size``, or return one empty range if there are no parts.

        Consecutive parts hold subtrees of the same trees.
        """
        return [
            range(self.n_parts)[start : start + size]
            for start in range(0, max(self.n_parts, 1), size)
        ]

    def visit(
        self, spark: SparkSession, inputs: Column | str, wave: range | None = None
    ) -> Column:
        """Route each row through the top trees, returning a struct column of ``total`` and ``parts``.

        ``total`` is the sum of the terminal leaf values reached, and ``parts`` lists the parts holding the subtrees
        reached. If ``wave`` is given, only its parts and the trees that lead to them are considered.
        """
        cluster.ship_package(spark)
        top_trees_broadcast = spark.sparkContext.broadcast(self)

        @arrow_udf("struct<total: double, parts: array<int>>")
        def route_top_trees(vectors: pa.Array) -> pa.Array:
            return top_trees_broadcast.value._visit(to_matrix(vectors), wave)

        # The UDF is deterministic. The flag only stops the optimiser from re-evaluating it for each reference.
        return route_top_trees.asNondeterministic()(inputs)

    def below(self, subtrees_table: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that sums the given subtrees' predictions. Subtrees a row does not reach contribute 0."""
        subtrees = list(_deserialise_subtrees(subtrees_table))
        merged_trees = replace(self.nodes, value=np.zeros(len(self.nodes))).grafted(
            subtrees
        )
        roots = np.unique(
            self.owners[np.concatenate([leaves for leaves, _ in subtrees])]
        )

        def predict(inputs: np.ndarray) -> np.ndarray:
            columns = np.ascontiguousarray(inputs.T)
            return sum(merged_trees.predict(columns, root) for root in roots)

        return predict

    def _visit(self, inputs: np.ndarray, wave: range | None) -> pa.Array:
        columns, roots, active_parts = (
            np.ascontiguousarray(inputs.T),
            range(self.n_trees),
            self.parts,
        )
        if wave:
            active_parts = np.where(
                (self.parts >= wave.start) & (self.parts < wave.stop),
                self.parts,
                NO_PART,
            )
            roots = np.unique(self.owners[active_parts != NO_PART])
        leaves = np.column_stack([self.nodes.route(columns, root) for root in roots])
        totals = np.where(
            self.parts[leaves] == NO_PART, self.nodes.value[leaves], 0
        ).sum(axis=1)
        parts = np.sort(active_parts[leaves], axis=1)
        is_distinct = np.diff(parts, axis=1, prepend=NO_PART) > 0
        offsets = np.append(0, is_distinct.sum(axis=1).cumsum()).astype(np.int32)
        parts_per_row = pa.ListArray.from_arrays(
            offsets, parts[is_distinct].astype(np.int32)
        )
        return pa.StructArray.from_arrays([totals, parts_per_row], ["total", "parts"])


def serialise_subtrees(
    part: int, leaves: np.ndarray, subtrees: Tree, n_inputs: int
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            PART: pa.array([part], pa.int32()),
            "leaves": pa.array([leaves], pa.list_(pa.int32())),
            "n_nodes": [len(subtrees) - len(leaves)],
            "gains": [np.bincount(subtrees.feature, subtrees.gain, n_inputs)],
            "nodes": [subtrees.to_bytes()],
        }
    )


def _deserialise_subtrees(
    subtrees_table: pa.Table,
) -> Iterator[tuple[np.ndarray, Tree]]:
    for leaves, nodes in zip(subtrees_table["leaves"], subtrees_table["nodes"]):
        yield leaves.values.to_numpy(), Tree.from_bytes(nodes.as_py())


@dataclass(frozen=True)
class ForestPredictor(Predictor):
    """Predicts the mean of its trees, clipped to ``label_range`` to guard against rounding error.

    A forest within the session's model node limit is assembled in memory and broadcast. A larger one stays
    distributed, and each row is shuffled to the subtrees that it reaches. Both paths give the same predictions.
    """

    crowns: TopTrees
    branches: DataFrame
    label_range: tuple[float, float]

    @cached_property
    def n_nodes(self) -> int:
        return len(self.crowns.nodes) + (
            self.branches.agg(F.sum("n_nodes")).first()[0] or 0
        )

    @property
    def is_small(self) -> bool:
        return self.n_nodes <= cluster.model_nodes(self.branches.sparkSession)

    @cached_property
    def ensemble(self) -> TreeEnsemble:
        """The full trees, collected to the driver. Raises ``ValueError`` if they exceed the model node limit."""
        if not self.is_small:
            raise ValueError(
                f"A forest of {self.n_nodes} nodes exceeds {cluster.MODEL_NODES_SETTING}"
            )
        full_trees = self.crowns.nodes.grafted(
            _deserialise_subtrees(self.branches.select("leaves", "nodes").toArrow())
        )
        n_trees = self.crowns.n_trees
        return TreeEnsemble(
            0.0, replace(full_trees, value=full_trees.value / n_trees).separate(n_trees)
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        scored_df = (
            self.ensemble.predict(rows)
            if self.is_small
            else self._predict_in_parts(rows)
        )
        label_min, label_max = map(sql.number, self.label_range)
        return sql.assign(
            scored_df,
            {PREDICTION: f"least(greatest({PREDICTION}, {label_min}), {label_max})"},
        )

    def _predict_in_parts(self, rows: DataFrame) -> DataFrame:
        spark, top_trees = rows.sparkSession, self.crowns
        top_trees_broadcast = spark.sparkContext.broadcast(top_trees)

        def sum_wave_predictions(wave: range) -> DataFrame:
            wave_routed_df = rows.withColumn(
                "_crowns", top_trees.visit(spark, INPUTS, wave)
            )
            row_parts_df = wave_routed_df.select(
                ROW_ID, INPUTS, explode("_crowns.parts").alias(PART)
            )
            subtrees_df = self.branches.where(
                col(PART).between(wave.start, wave.stop - 1)
            )
            model_parts_df = subtrees_df.select(PART, "leaves", "nodes")
            return sum_part_predictions(
                row_parts_df,
                model_parts_df,
                len(wave),
                lambda part: top_trees_broadcast.value.below(part),
            )

        waves = top_trees.waves(
            _TREES_PER_WAVE
            * max(top_trees.n_parts // top_trees.n_trees, cluster.task_slots(spark))
        )
        totals_df = (
            scratch.compute_in_batches(waves, sum_wave_predictions)
            .groupBy(ROW_ID)
            .agg(F.sum(TOTAL).alias(TOTAL))
        )
        routed_df = rows.withColumn("_crowns", top_trees.visit(spark, INPUTS))
        mean_expr = f"(_crowns.total + coalesce({TOTAL}, 0D)) / {top_trees.n_trees}"
        scored_df = sql.assign(
            routed_df.join(totals_df, ROW_ID, "left"), {PREDICTION: mean_expr}
        )
        return scored_df.select(
            *map(sql.quote, dict.fromkeys([*rows.columns, PREDICTION]))
        )

    def importances(self, n_inputs: int) -> np.ndarray:
        subtree_gains = self.branches.selectExpr(
            *[f"coalesce(sum(gains[{index}]), 0D)" for index in range(n_inputs)]
        ).first()
        gains = (
            np.bincount(self.crowns.nodes.feature, self.crowns.nodes.gain, n_inputs)
            + subtree_gains
        )
        return gains / (gains.sum() or 1.0)

    def save(self, spark: SparkSession, folder: str) -> None:
        tables.write_parquet(self.branches, folder, _BRANCHES_FOLDER, large_rows=True)
        top_tree_arrays = {
            "nodes": np.frombuffer(self.crowns.nodes.to_bytes(), np.uint8),
            "parts": self.crowns.parts,
        }
        save_arrays(
            spark,
            folder,
            {
                **top_tree_arrays,
                "n_trees": self.crowns.n_trees,
                "label_range": self.label_range,
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        arrays = load_arrays(spark, folder)
        top_trees = TopTrees(
            Tree.from_bytes(arrays["nodes"].tobytes()),
            arrays["n_trees"],
            arrays["parts"],
        )
        path = files.require_path(spark, files.join(folder, _BRANCHES_FOLDER))
        return cls(
            top_trees,
            spark.read.schema(BRANCH_SCHEMA).parquet(path),
            tuple(arrays["label_range"]),
        )
