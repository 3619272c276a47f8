"""Models stored as rows of the ``model_terms`` and ``model_nodes`` tables.

Typically a model is collected and applied to the readings map-side, without a join or a shuffle. There is no limit on
model size. For linear models, only the terms with a matching column in the readings are collected. A tree ensemble
above the session's node limit stays in its table and is split into parts whose predictions are summed.
"""

from __future__ import annotations

import logging
import math
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from onwing import cluster
from onwing.functions import sql
from onwing.models.base import grouped
from onwing.models.data import INPUTS
from onwing.models.parts import PART, TOTAL, sum_part_predictions
from onwing.models.trees import Tree, TreeEnsemble
from onwing.schema import MODEL, PREDICTION, ROW_ID

logger = logging.getLogger(__name__)

MODEL_KIND = "model_kind"
INTERCEPT = "intercept"

# Maximum number of unknown features reported per model.
_MAX_REPORTED_FEATURES = 1000


@dataclass(frozen=True)
class StoredModel(ABC):
    """Base class for stored models. ``unknown_features`` lists the model's features missing from the readings."""

    name: str
    unknown_features: Sequence[str]

    kind: ClassVar[str]

    @abstractmethod
    def with_prediction(self, readings: DataFrame, column: str) -> DataFrame:
        """Add a prediction column. Non-finite values in ``readings`` must already be replaced with null."""

    @abstractmethod
    def importances(self) -> dict[str, float]:
        """Return the importance of each feature."""


@dataclass(frozen=True)
class StoredLinearModel(StoredModel):
    terms: Sequence[Row]

    kind = "linear"

    @property
    def expression(self) -> str:
        """The prediction as a SQL expression. Terms with a null value or an unknown feature contribute zero."""
        terms = [
            sql.number(
                sum(term.weight for term in self.terms if term.feature == INTERCEPT)
            )
        ]
        for term in self.terms:
            if term.feature != INTERCEPT:
                weight, center, scale = map(
                    sql.number, (term.weight, term.center, term.spread or 1.0)
                )
                terms.append(
                    f"coalesce({weight} * ({sql.quote(term.feature)} - {center}) / {scale}, 0D)"
                )
        return " + ".join(terms)

    def with_prediction(self, readings: DataFrame, column: str) -> DataFrame:
        return sql.assign(readings, {column: self.expression})

    def importances(self) -> dict[str, float]:
        return {
            term.feature: abs(term.weight)
            for term in self.terms
            if term.feature != INTERCEPT
        }


@dataclass(frozen=True)
class StoredTreeModel(StoredModel):
    """A stored tree ensemble. ``gains`` is the total squared error reduction from splits on each known feature."""

    nodes: DataFrame
    n_nodes: int
    gains: Counter[str]

    kind = "trees"

    def with_prediction(self, readings: DataFrame, column: str) -> DataFrame:
        """Add a prediction column. Null values or thresholds go left; missing nodes and null contributions add zero."""
        spark = readings.sparkSession
        features = sorted(self.gains)
        inputs = expr(f"array({sql.quote_all(features) or '0D'})")
        max_nodes = cluster.model_nodes(spark)
        if self.n_nodes <= max_nodes:
            return readings.withColumn(
                column,
                _build_ensemble(self.nodes.collect(), features).as_column(
                    spark, inputs
                ),
            )
        n_parts = math.ceil(2 * self.n_nodes / max_nodes)
        part_col = expr(f"explode(sequence(0, {n_parts - 1}))").alias(PART)
        inputs_df = readings.select(ROW_ID, inputs.alias(INPUTS), part_col)
        totals_df = sum_part_predictions(
            inputs_df,
            self._parts(n_parts, max_nodes),
            n_parts,
            partial(_load_part, features),
        )
        return readings.join(totals_df.withColumnRenamed(TOTAL, column), ROW_ID)

    def importances(self) -> dict[str, float]:
        return {
            feature: gain / (self.gains.total() or 1.0)
            for feature, gain in self.gains.most_common()
        }

    def _parts(self, n_parts: int, max_nodes: int) -> DataFrame:
        """Split the trees into shallow subtrees and hash-partition them into parts, each with its ancestor splits.

        Every leaf is in exactly one part and missing nodes contribute zero, so the parts sum to the full prediction.
        """
        subtree_levels = max(1, max_nodes.bit_length() - 3)
        subtree_root_expr = (
            f"shiftright(node_no, (length(bin(node_no)) - 1) % {subtree_levels})"
        )
        assigned_df = sql.assign(
            self.nodes.where("node_no > 0"),
            {PART: f"int(pmod(xxhash64(tree_no, {subtree_root_expr}), {n_parts}))"},
        )
        ancestors_expr = "explode(transform(sequence(1, length(bin(node_no))), up -> shiftright(node_no, up))) AS node_no"
        ancestors_df = (
            assigned_df.where(f"node_no = {subtree_root_expr}")
            .selectExpr(PART, "tree_no", ancestors_expr)
            .distinct()
        )
        return assigned_df.unionByName(
            ancestors_df.join(
                self.nodes.where("feature IS NOT NULL"), ["tree_no", "node_no"]
            )
        )


def _load_part(
    features: Sequence[str], part: pa.Table
) -> Callable[[np.ndarray], np.ndarray]:
    return _build_ensemble(
        (Row(**node) for node in part.to_pylist()), features
    ).predict_array


def _build_ensemble(nodes: Iterable[Row], features: Sequence[str]) -> TreeEnsemble:
    feature_indices = {name: index for index, name in enumerate(features)}
    nodes_by_tree = grouped(nodes, itemgetter("tree_no"))
    return TreeEnsemble(
        0.0,
        [
            _build_tree({node.node_no: node for node in tree_nodes}, feature_indices)
            for tree_nodes in nodes_by_tree
        ],
    )


def _build_tree(nodes: Mapping[int, Row], feature_indices: Mapping[str, int]) -> Tree:
    """Build a tree from nodes in binary heap numbering: the root is 1 and the children of n are 2n and 2n + 1."""

    def get_contribution(node_no: int) -> float:
        return (nodes[node_no].contribution or 0.0) if node_no in nodes else 0.0

    tree, level = Tree.leaf(get_contribution(1)), [1]
    while level:
        indexed_level = enumerate(level, len(tree) - len(level))
        splits = {
            index: nodes[node_no]
            for index, node_no in indexed_level
            if node_no in nodes and nodes[node_no].feature is not None
        }
        level = [
            2 * split.node_no + side for split in splits.values() for side in (0, 1)
        ]
        tree = tree.split(
            list(splits),
            [feature_indices[split.feature] for split in splits.values()],
            [
                np.inf if split.threshold is None else split.threshold
                for split in splits.values()
            ],
            [get_contribution(node_no) for node_no in level],
        )
    return tree


def read_linear_models(
    model_terms: DataFrame, columns: Sequence[str]
) -> list[StoredLinearModel]:
    """Load the linear models, sorted by name, for readings with the given sensor columns."""
    known_features = [INTERCEPT, *columns]
    unknown_features = _find_unknown_features(model_terms, known_features)
    rows = sorted(
        model_terms.where(col("feature").isin(known_features)).distinct().collect()
    )
    terms = {
        model_rows[0][MODEL]: model_rows
        for model_rows in grouped(rows, itemgetter(MODEL))
    }
    return [
        StoredLinearModel(name, unknown_features.get(name, []), terms.get(name, []))
        for name in sorted(terms | unknown_features)
    ]


def read_tree_models(
    model_nodes: DataFrame, columns: Sequence[str]
) -> list[StoredTreeModel]:
    """Load the tree models, sorted by name, for the given sensor columns. Collects node counts and gains, not nodes."""
    unknown_features = _find_unknown_features(model_nodes, columns)
    models = []
    known_feature_col = when(col("feature").isin(list(columns)), col("feature")).alias(
        "known"
    )
    stats_df = model_nodes.groupBy(MODEL, known_feature_col).agg(
        *sql.alias_expressions(
            {"n_nodes": "count(*)", "gain": "coalesce(sum(gain), 0D)"}
        )
    )
    for model_rows in grouped(
        sorted(stats_df.collect(), key=lambda row: (row[MODEL], row.known or "")),
        itemgetter(MODEL),
    ):
        name = model_rows[0][MODEL]
        gains = Counter({row.known: row.gain for row in model_rows if row.known})
        nodes_df = model_nodes.where(col(MODEL) == name)
        models.append(
            StoredTreeModel(
                name,
                unknown_features.get(name, []),
                nodes_df,
                sum(row.n_nodes for row in model_rows),
                gains,
            )
        )
    return models


def _find_unknown_features(
    df: DataFrame, known_features: Sequence[str]
) -> dict[str, list[str]]:
    unknown_df = df.where(
        col("feature").isNotNull() & ~col("feature").isin(list(known_features))
    ).select(MODEL, "feature")
    ranked_df = sql.assign(
        unknown_df.distinct(),
        {"place": f"row_number() OVER (PARTITION BY {MODEL} ORDER BY feature)"},
    )
    reported_df = (
        ranked_df.where(f"place <= {_MAX_REPORTED_FEATURES}")
        .groupBy(MODEL)
        .agg(sort_array(collect_list("feature")))
    )
    return dict(reported_df.collect())


def get_unusable_reason(model: StoredModel) -> str | None:
    """Log and return the reason a model cannot score the readings, or return None if it can."""
    if not model.unknown_features:
        return None
    reason = f"Unknown features: {', '.join(model.unknown_features)}"
    logger.warning("Skipping %s model %s. %s", model.kind, model.name, reason)
    return reason


def score(
    readings: DataFrame, models: Sequence[StoredModel], keep: Sequence[str]
) -> DataFrame:
    """Return one prediction per model and reading, with the ``keep`` columns. Collected models share a single scan."""
    structs = []
    struct_fields = f"{MODEL_KIND}: string, {MODEL}: string, {PREDICTION}: double"
    for index, model in enumerate(models):
        readings = model.with_prediction(readings, f"_prediction_{index}")
        structs.append(
            struct(
                lit(model.kind),
                lit(model.name),
                col(f"_prediction_{index}").alias(PREDICTION),
            )
        )
    return readings.select(
        *keep, inline(array(*structs).cast(f"array<struct<{struct_fields}>>"))
    )
