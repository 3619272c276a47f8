"""Candidate generation for set similarity joins with chosen-path trees (Christiani, Pagh and Sivertsen, ICDE 2018).

All sets start at the root of each tree. A node samples on average 1 / threshold positions of the MinHash
signature and routes each set to one child per position, keyed by the set's token at that position. A pair at the
threshold therefore shares one child on average, while less similar pairs are quickly separated.

A small node stops branching, and its signatures are compared pairwise. A dense node, whose sets have high average
similarity, also stops, since branching would replicate its sets without separating them; they all become candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, expr, struct

from onwing.llm import shingles, texts
from onwing.llm.workspace import MaterialisedTable, Workspace
from onwing.operators.arrays import to_matrix

# Number of tree levels expanded per pass, before node sizes are recomputed.
_LEVELS_PER_ITERATION = 3
# A node is dense if its sets' mean similarity to the leader set is at least this fraction of the threshold.
_DENSE_NODE_FRACTION = 0.7
# Fraction of the false-negative budget allocated to signature comparison. The rest is allocated to the trees.
_SIGNATURE_MISS_RATE = 0.01


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized so that a pair exactly at ``threshold`` becomes a candidate with probability ``recall``.

    This bound applies at maximum depth. Most pairs reach a leaf much earlier and have far higher recall.
    """

    threshold: float
    recall: float = 0.999
    n_tokens: int = 128
    leaf_size: int = 256

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.n_tokens > 0
            and self.leaf_size > 1
        ):
            raise ValueError(f"Invalid settings: {self}")

    def passes(self, n_sets: int) -> int:
        """Return the number of passes needed to reduce a node of ``n_sets`` sets to leaf size, unless it is dense."""
        n_levels = math.log(max(n_sets / self.leaf_size, 1)) / -math.log(
            _DENSE_NODE_FRACTION * self.threshold
        )
        return max(1, math.ceil(n_levels / _LEVELS_PER_ITERATION))

    def trees(self, n_sets: int) -> int:
        """Return the number of trees needed to reach ``recall``.

        Models a pair's shared nodes as a branching process and uses its survival probability at maximum depth.
        """
        min_children, p_extra_child = divmod(1 / self.threshold, 1)
        p_survival = 1.0
        for _ in range(self.passes(n_sets) * _LEVELS_PER_ITERATION):
            p_child_miss = 1 - self.threshold * p_survival
            p_survival = 1 - p_child_miss**min_children * (
                1 - p_extra_child + p_extra_child * p_child_miss
            )
        max_miss_rate = (1 - self.recall) * (1 - _SIGNATURE_MISS_RATE)
        return (
            math.ceil(math.log(max_miss_rate) / math.log(1 - p_survival))
            if p_survival < 1
            else 1
        )

    @property
    def min_agreement(self) -> int:
        """The minimum number of matching signature tokens that a pair at the threshold has with high probability."""
        n, p = self.n_tokens, self.threshold
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(prob <= (1 - self.recall) * _SIGNATURE_MISS_RATE for prob in cdf)


def generate_candidate_edges(
    sets: MaterialisedTable, forest: ChosenPathForest, workspace: Workspace
) -> DataFrame:
    """Return edges (``node``, ``a``, ``b``) covering every candidate pair in ``sets`` (``set_id``, ``tokens``).

    Within a node, all sets in a candidate group link to the same ``a``, so each node emits at most one edge per set.
    """
    signatures = sets.table.select("set_id", "tokens")
    root_members = signatures.withColumn(
        "node", expr(f"explode(sequence(1L, {forest.trees(sets.n_rows)}L))")
    )
    members = _find_multi_member_nodes(_expand_nodes(root_members, forest), workspace)
    # By now most sets appear only in singleton nodes, so their signatures are no longer needed.
    signatures = _materialize_member_signatures(members, signatures, workspace)

    is_leaf = col("size") <= forest.leaf_size
    leaf_dfs = [members.where(is_leaf)]
    large_members = members.where(~is_leaf)
    dense_dfs = []
    for _ in range(forest.passes(sets.n_rows) - 1):
        if large_members.isEmpty():
            break
        large_signatures = _materialize_member_signatures(
            large_members, signatures, workspace
        )
        if not (
            sparse_nodes := workspace.store(
                _find_sparse_nodes(large_members, large_signatures, forest, workspace)
            )
        ).n_rows:
            break
        dense_dfs.append(
            sparse_nodes.attach_to(large_members, "node", ["set_id"], "anti")
        )
        sparse_members = sparse_nodes.attach_to(
            large_members, "node", ["set_id"], "semi"
        ).join(large_signatures, "set_id")
        members = _find_multi_member_nodes(
            _expand_nodes(sparse_members, forest), workspace
        )
        leaf_dfs.append(members.where(is_leaf))
        large_members = members.where(~is_leaf)
    leader_edges = reduce(DataFrame.unionByName, dense_dfs, large_members).selectExpr(
        "node", "leader AS a", "set_id AS b"
    )
    return _compare_leaves(
        reduce(DataFrame.unionByName, leaf_dfs), signatures, forest
    ).union(leader_edges)


def build_root_edges(
    ids: np.ndarray, roots: np.ndarray, **labels: np.ndarray
) -> pa.RecordBatch:
    """Return an edge to each non-root item from its root, with the item's ``labels``. ``roots`` indexes into ``ids``."""
    return pa.record_batch({**labels, "a": ids[roots], "b": ids}).filter(
        roots != np.arange(len(roots))
    )


def _expand_nodes(members: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return the nodes that each set reaches after one pass. Branching is determined by the hash of the node id."""
    n_children = f"int({1 / forest.threshold!r}D + pmod(xxhash64(node), 65536) / 65536)"
    for _ in range(_LEVELS_PER_ITERATION):
        branches = members.selectExpr(
            "set_id", "tokens", "node", f"explode(sequence(1, {n_children})) AS branch"
        )
        token = f"tokens[int(pmod(xxhash64(node, branch), {forest.n_tokens}))]"
        members = branches.selectExpr(
            "set_id", "tokens", f"xxhash64(node, branch, {token}) AS node"
        )
    return members.select("node", "set_id")


def _materialize_member_signatures(
    members: DataFrame, signatures: DataFrame, workspace: Workspace
) -> DataFrame:
    """Materialize the signatures of ``members``, so that later joins shuffle only those rows."""
    member_ids = workspace.store(members.select("set_id").distinct())
    return workspace.store(
        signatures.join(member_ids.join_side, "set_id", "semi")
    ).table


def _find_multi_member_nodes(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the members of non-singleton nodes, with the node's ``size`` and its minimum set id as ``leader``.

    Most of these nodes have two members, given by the min and max set id, so only larger nodes need a join.
    """
    min_max_aggs = F.min("set_id").alias("leader"), F.max("set_id").alias("largest")
    nodes = workspace.store(
        members.groupBy("node")
        .agg(count("*").alias("size"), *min_max_aggs)
        .where("size > 1")
    ).table
    pair_members = nodes.where("size = 2").selectExpr(
        "node", "explode(array(leader, largest)) AS set_id", "size", "leader"
    )
    larger_nodes = workspace.store(nodes.where("size > 2").drop("largest"))
    return workspace.store(
        larger_nodes.attach_to(members, "node", ["set_id"]).unionByName(pair_members)
    ).table


def _find_sparse_nodes(
    large_members: DataFrame,
    signatures: DataFrame,
    forest: ChosenPathForest,
    workspace: Workspace,
) -> DataFrame:
    """Return the large nodes that should keep branching because their sets have low mean similarity to the leader."""
    leader_rows = large_members.where("set_id = leader").join(signatures, "set_id")
    leader_signatures = workspace.store(
        leader_rows.selectExpr("node", "tokens AS leader_tokens")
    )
    joined = leader_signatures.attach_to(
        large_members.join(signatures, "set_id"), "node", ["set_id"]
    )
    agreement = expr(
        "aggregate(zip_with(tokens, leader_tokens, (x, y) -> int(x = y)), 0, (sum, one) -> sum + one)"
    )
    mean_agreement = joined.groupBy("node").agg(avg(agreement).alias("agreement"))
    return mean_agreement.where(
        col("agreement") < _DENSE_NODE_FRACTION * forest.threshold * forest.n_tokens
    ).select("node")


def _compare_leaves(
    leaves: DataFrame, signatures: DataFrame, forest: ChosenPathForest
) -> DataFrame:
    """Compare the signatures within each leaf. Most leaves recur in many trees, so they are deduplicated first."""
    unique_leaves = (
        leaves.groupBy("node")
        .agg(expr("sort_array(collect_list(set_id)) AS ids"))
        .select("ids")
        .distinct()
    )
    members = unique_leaves.selectExpr(
        "xxhash64(ids) AS leaf", "explode(ids) AS set_id"
    ).join(signatures, "set_id")
    leaf_signatures = members.groupBy("leaf").agg(
        collect_list(struct("set_id", "tokens")).alias("sets")
    )
    min_agreement = forest.min_agreement

    def compare_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tokens = batch["sets"].flatten().flatten()
            offsets = texts.counts_to_offsets(batch["sets"].value_lengths().to_numpy())
            roots = shingles.cluster_by_token_agreement(
                to_matrix(tokens), offsets, min_agreement
            )
            yield build_root_edges(
                ids.to_numpy(),
                roots,
                node=np.repeat(batch["leaf"].to_numpy(), np.diff(offsets)),
            )

    return leaf_signatures.mapInArrow(
        compare_signatures, "node bigint, a bigint, b bigint"
    )
