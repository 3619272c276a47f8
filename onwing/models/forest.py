"""Random forests (Breiman, 2001) and extremely randomised trees (Geurts, Ernst and Wehenkel, 2006).

Both are trained as in PLANET (Panda et al., VLDB 2009). Near the roots, distributed passes split the nodes of many
trees at once, using split statistics aggregated by Spark. These nodes form the top trees (``crowns``). Once a node's
rows fit in one task and are cheaper to shuffle than its statistics, the rows are shuffled by node instead, and tasks
grow the subtrees (``branches``) locally. Subtrees are written directly to a table, so no process ever holds a large
forest, or even a large tree, in memory.

That shuffle replicates each row once per tree. A forest whose depth limit keeps it within the model size limit is
therefore trained with distributed passes only, unless all rows fit in one task. Deeper forests are finished in waves
of a few trees.

All randomness derives from a hash of the node's path or the row's id, so a tree is identical whether its nodes are
split locally or in distributed passes. For the same reason, a tree with a lower ``max_depth`` or a higher
``min_split`` is a pruned version of a deeper one. A hyperparameter search therefore trains each distinct forest once,
and scores its pruned variants in the tasks that grow the subtrees.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import ClassVar, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr, lit, xxhash64

from onwing import cluster
from onwing.models import cuts
from onwing.models.base import (
    FoldScore,
    Predictor,
    Regressor,
    Trial,
    build_estimates_df,
    grouped,
)
from onwing.models.cuts import Columns, Splits, NodeMembers, OpenNodes
from onwing.models.data import INPUTS, ROW_KEY, Block, TrainingSet
from onwing.models.grown_forest import (
    BRANCH_SCHEMA,
    NO_PART,
    TopTrees,
    ForestPredictor,
    serialise_subtrees,
)
from onwing.models.passes import DistributedBlockStore, LocalBlockStore
from onwing.models.trees import Bins, Tree
from onwing.operators.arrays import to_matrix, to_vectors
from onwing.operators.folds import FOLD
from onwing.operators.skew import SALT, salt_skewed_keys
from onwing.schema import LABEL, ROW_ID
from onwing.sources import scratch, tables

# Feature subset strategies: each maps the number of inputs to the number a random forest tries per split.
SPLIT_INPUTS = {
    "all": float,
    "onethird": lambda n_inputs: n_inputs / 3,
    "sqrt": math.sqrt,
    "log2": math.log2,
}

_NODES_PER_PASS = 8192
# Approximate size of one node's split statistics from one shard, measured in rows.
_ROWS_PER_NODE_SUMS = 128
# Approximate total rows in a batch of subtrees grown together, and the maximum number of batches per node group.
_THICKET_ROWS = 32_768
_MOST_THICKETS_PER_LOT = 128
# A wave shuffles about this many copies of the data, or this many node groups per task slot if that is more.
_COPIES_PER_WAVE = 4
# Rows routed through a tree at a time during a pass, chosen to keep the working arrays in the CPU cache.
_ROWS_TOGETHER = 65_536
# Labels are quantised to this many bits, so their sums within a task are exact regardless of order.
_LABEL_BITS = 34
# Poisson(1) CDF of the number of times a row is drawn into a bootstrap sample.
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


class _Forest(Regressor):
    """Base class for averaging ensembles of ``n_trees`` trees.

    A ``max_depth`` of None means unlimited depth, so tree size grows with the data. Split thresholds lie between
    ``n_bins`` quantile bins of each input, or among the raw values if ``n_bins`` is None.
    """

    n_trees: int
    max_depth: int | None
    min_split: int
    min_leaf: int
    seed: int
    n_bins: int | None

    predictor_type = ForestPredictor
    bootstrap: ClassVar[bool]

    @abstractmethod
    def choose(
        self, nodes: OpenNodes, frontier: _Frontier, is_varying: np.ndarray
    ) -> tuple[Splits, np.ndarray | bool]:
        """Return each node's best split among its random candidates, and whether it has candidates left to retry."""

    @property
    def depth_limit(self) -> float:
        return math.inf if self.max_depth is None else self.max_depth

    @property
    def kinship(self) -> Hashable:
        return self.min_leaf, self.seed, self.n_bins

    def unpruned(self, n_inputs: int) -> Hashable:
        """Return a grouping key shared by candidates whose trees are pruned versions of the same trees."""
        return self.kinship

    @classmethod
    def fit_trials(
        cls, data: TrainingSet, trials: Sequence[Trial[Self]]
    ) -> list[Predictor]:
        return cluster.map_concurrently(
            data.spark,
            lambda trial: _fit_subtrees(data, _grow_top_trees(data, trial)),
            trials,
        )

    @classmethod
    def score_trials(
        cls, data: TrainingSet, trials: Sequence[Trial[Self]], with_mae: bool = False
    ) -> list[FoldScore]:
        return FoldScore.of_estimates(cls.estimate_trials(data, trials))

    @classmethod
    def estimate_trials(
        cls, data: TrainingSet, trials: Sequence[Trial[Self]]
    ) -> DataFrame:
        def estimate_group(trial_ids: list[int]) -> DataFrame:
            variants = [trials[trial_id].settings for trial_id in trial_ids]
            fold = trials[trial_ids[0]].held_out_fold
            unpruned_settings = replace(
                max(variants, key=lambda settings: settings.depth_limit),
                n_trees=max(settings.n_trees for settings in variants),
                min_split=min(settings.min_split for settings in variants),
            )
            estimates_df = _compute_estimates(
                data, _grow_top_trees(data, Trial(unpruned_settings, fold)), variants
            )
            return build_estimates_df(
                estimates_df, col("estimates"), trial_ids, [fold] * len(trial_ids)
            )

        group_keys = [
            (trial.settings.unpruned(data.n_inputs), trial.held_out_fold)
            for trial in trials
        ]
        trial_groups = grouped(range(len(trials)), group_keys.__getitem__)
        return reduce(
            DataFrame.union,
            cluster.map_concurrently(data.spark, estimate_group, trial_groups),
        )


@dataclass(frozen=True)
class RandomForest(_Forest):
    """Trains each tree on a bootstrap sample, choosing each node's best split from a random subset of the inputs.

    ``split_inputs`` selects the subset size from ``SPLIT_INPUTS``. A node with no valid split retries with the next
    subset until all inputs have been tried.
    """

    n_trees: int = 100
    max_depth: int | None = 10
    min_split: int = 2
    min_leaf: int = 1
    split_inputs: str = "onethird"
    seed: int = 42
    n_bins: int | None = 32

    bootstrap = True

    def inputs_per_try(self, n_inputs: int) -> int:
        return max(1, int(SPLIT_INPUTS[self.split_inputs](n_inputs)))

    def unpruned(self, n_inputs: int) -> Hashable:
        return self.kinship, self.inputs_per_try(n_inputs)

    def choose(
        self, nodes: OpenNodes, frontier: _Frontier, is_varying: np.ndarray
    ) -> tuple[Splits, np.ndarray]:
        usable_inputs = np.flatnonzero(is_varying)
        subset_size = min(self.inputs_per_try(len(is_varying)), len(usable_inputs))
        permuted_inputs = usable_inputs[
            np.argsort(frontier.draws(len(usable_inputs)).T, axis=1)
        ]
        subset_indices = (
            subset_size * frontier.tries[:, None] + np.arange(subset_size)
        ) % len(usable_inputs)
        best_splits = cuts.find_best_splits(
            nodes,
            np.take_along_axis(permuted_inputs, subset_indices, axis=1),
            self.n_bins,
        )
        return best_splits, subset_size * (frontier.tries + 1) < len(usable_inputs)


@dataclass(frozen=True)
class ExtraTrees(_Forest):
    """Trains each tree on all rows, choosing each node's best split from one random threshold per input."""

    n_trees: int = 100
    max_depth: int | None = 10
    min_split: int = 2
    min_leaf: int = 1
    seed: int = 42
    n_bins: int | None = 256

    bootstrap = False

    def choose(
        self, nodes: OpenNodes, frontier: _Frontier, is_varying: np.ndarray
    ) -> tuple[Splits, bool]:
        return cuts.find_random_splits(nodes, frontier.draws(len(is_varying))), False


def _murmur3_mix(values: np.ndarray) -> np.ndarray:
    """Apply the MurmurHash3 finaliser to 64-bit values."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ (values >> 33)) * np.uint64(factor)
    return values ^ (values >> 33)


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (_murmur3_mix(hashes) >> 11) * 2.0**-53


def _bootstrap_counts(hashes: np.ndarray) -> np.ndarray:
    return (_hash_to_uniform(hashes) > _POISSON[:, None]).sum(axis=0, dtype=np.uint8)


class _Frontier(NamedTuple):
    """Nodes awaiting a split, as parallel arrays of node ids, tree ids, path hashes and failed attempt counts."""

    nodes: np.ndarray
    owners: np.ndarray
    paths: np.ndarray
    tries: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> _Frontier:
        return _Frontier(*(array[indexer] for array in self))

    def joined(self, other: _Frontier) -> _Frontier:
        return _Frontier(*map(np.concatenate, zip(self, other)))

    def by_owner(self) -> _Frontier:
        return self.take(np.argsort(self.owners, kind="stable"))

    def draws(self, count: int) -> np.ndarray:
        """Return ``count`` rows of uniform random numbers in [0, 1), with one column per node."""
        return _hash_to_uniform(self.paths - np.arange(count, dtype=np.uint64)[:, None])

    def slots(self, n_nodes: int) -> np.ndarray:
        """Map each node id to its index in the frontier, or -1 if absent."""
        slots = np.full(n_nodes, -1)
        slots[self.nodes] = np.arange(len(self.nodes))
        return slots


@dataclass(frozen=True)
class _TreeBatchBuilder:
    """Trees or subtrees that are grown together, with each node's weighted row count and depth in its full tree."""

    tree: Tree
    sizes: np.ndarray
    depths: np.ndarray

    def split(
        self, frontier: _Frontier, best_splits: Splits, can_retry: np.ndarray | bool
    ) -> tuple[_TreeBatchBuilder, _Frontier]:
        """Apply the valid splits, returning the updated builder and a frontier of new leaves and nodes to retry."""
        split_slots = np.flatnonzero(best_splits.gain >= 0)
        child_stats = best_splits.children(split_slots)
        parents = frontier.take(np.repeat(split_slots, 2))
        means = child_stats.imag / child_stats.real
        tree = self.tree.split(
            frontier.nodes[split_slots],
            best_splits.feature[split_slots],
            best_splits.threshold[split_slots],
            means,
            best_splits.gain[split_slots],
        )
        sizes = np.append(self.sizes, child_stats.real)
        depths = np.append(self.depths, self.depths[parents.nodes] + 1)
        path_hashes = _murmur3_mix(
            parents.paths + np.tile(np.array([1, 2], np.uint64), len(split_slots))
        )
        children = _Frontier(
            len(self.tree) + np.arange(len(path_hashes)),
            parents.owners,
            path_hashes,
            0 * parents.tries,
        )
        retry_nodes = frontier.take((best_splits.gain == cuts.NO_CUT) & can_retry)
        return _TreeBatchBuilder(tree, sizes, depths), children.joined(
            retry_nodes._replace(tries=retry_nodes.tries + 1)
        )

    def may_split(
        self, settings: _Forest, nodes: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        large_enough = self.sizes[nodes] >= max(
            settings.min_split, 2 * settings.min_leaf
        )
        return large_enough & (self.depths[nodes] < settings.depth_limit)

    def pruned_values(self, variants: Sequence[_Forest]) -> np.ndarray:
        """Return the prediction for each node (rows) when the tree is pruned to each variant's settings (columns)."""
        settings_by_limits = {
            (settings.max_depth, settings.min_split): settings for settings in variants
        }
        values = {
            limits: self.tree.value[self.tree.ends_of(self.may_split(settings))]
            for limits, settings in settings_by_limits.items()
        }
        return np.column_stack(
            [values[settings.max_depth, settings.min_split] for settings in variants]
        )


@dataclass(frozen=True)
class _PartialForest:
    """A forest with only its top trees grown. ``waiting`` holds the roots of the pending subtrees, sorted by tree."""

    trial: Trial[_Forest]
    bins: Bins
    row_salts: np.ndarray
    label_step: float
    crowns: _TreeBatchBuilder
    waiting: _Frontier

    @cached_property
    def thickets(self) -> np.ndarray:
        """The id of the subtree batch that each waiting node is assigned to."""
        sizes = self.crowns.sizes[self.waiting.nodes]
        return ((np.cumsum(sizes) - sizes) // _THICKET_ROWS).astype(int)

    def signposts(self, batches_per_part: int) -> TopTrees:
        """Return the top trees with unbinned thresholds, routing rows to parts of consecutive subtree batches."""
        parts = np.full(len(self.crowns.tree), NO_PART, np.int32)
        parts[self.waiting.nodes] = np.unique_inverse(
            self.thickets // batches_per_part
        ).inverse_indices
        return TopTrees(
            self.bins.decode(self.crowns.tree), self.trial.settings.n_trees, parts
        )

    def visitors(
        self, frontier: _Frontier, block: Block
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each tree's id, the rows of an encoded block that reach its frontier nodes, and those nodes' slots."""
        slot_by_node = frontier.slots(len(self.crowns.tree))
        for tree_id in np.unique(frontier.owners):
            slots = slot_by_node.take(self.crowns.tree.route(block.inputs, tree_id))
            rows = np.flatnonzero(slots >= 0)
            yield tree_id, rows, slots.take(rows)

    def members(self, frontier: _Frontier, block: Block) -> Iterator[NodeMembers]:
        """Yield each tree's training rows that reach the frontier, excluding held-out and out-of-bag rows."""
        label_stats = 1 + 1j * self.label_step * np.rint(block.labels / self.label_step)
        slot_by_node = frontier.slots(len(self.crowns.tree))
        train_rows = np.flatnonzero(block.folds != self.trial.held_out_fold)
        for chunk in np.split(
            train_rows, range(_ROWS_TOGETHER, len(train_rows), _ROWS_TOGETHER)
        ):
            keys = block.keys.take(chunk)
            for tree_id in np.unique(frontier.owners):
                rows = chunk
                weights = np.ones(len(chunk), np.uint8)
                if self.trial.settings.bootstrap:
                    weights = _bootstrap_counts(keys ^ self.row_salts[tree_id])
                    in_bag = np.flatnonzero(weights > 0)
                    rows = rows.take(in_bag)
                    weights = weights.take(in_bag)
                slots = slot_by_node.take(self._reach(frontier, tree_id, block, rows))
                in_frontier = np.flatnonzero(slots >= 0)
                rows = rows.take(in_frontier)
                slots = slots.take(in_frontier)
                weights = weights.take(in_frontier)
                yield NodeMembers(
                    Columns(block.inputs), rows, slots, weights * label_stats.take(rows)
                )

    def _reach(
        self, frontier: _Frontier, tree_id: int, block: Block, rows: np.ndarray
    ) -> np.ndarray:
        """Route rows down a tree to the depth of its deepest frontier node."""
        nodes = np.full(len(rows), tree_id)
        for _ in range(
            self.crowns.depths[frontier.nodes[frontier.owners == tree_id]].max()
        ):
            nodes = self.crowns.tree.step(block.inputs, nodes, rows)
        return nodes

    def branches(
        self, waiting_indices: np.ndarray, block: Block
    ) -> Iterator[tuple[_Frontier, _TreeBatchBuilder]]:
        """Grow the subtrees of the given waiting nodes one batch at a time. ``block`` must hold all their rows."""
        columns = Columns(block.inputs)
        batch_ids = self.thickets[waiting_indices]
        for batch_indices in np.split(
            waiting_indices, np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            roots = self.waiting.take(batch_indices)
            _, *arrays = zip(*self.members(roots, block))
            yield roots, self._finish(
                roots, NodeMembers(columns, *map(np.concatenate, arrays))
            )

    def _finish(self, roots: _Frontier, members: NodeMembers) -> _TreeBatchBuilder:
        settings = self.trial.settings
        top_trees = self.crowns
        means, sizes, depths = (
            values[roots.nodes]
            for values in (top_trees.tree.value, top_trees.sizes, top_trees.depths)
        )
        subtrees = _TreeBatchBuilder(Tree.leaves(means), sizes, depths)
        frontier = roots._replace(nodes=np.arange(len(means)))
        while len(frontier.nodes):
            nodes = OpenNodes(
                LocalBlockStore(members),
                lambda node_members: [node_members],
                len(frontier.nodes),
                settings.min_leaf,
            )
            node_ids = frontier.nodes.take(members.slots)
            subtrees, frontier = subtrees.split(
                frontier, *settings.choose(nodes, frontier, self.bins.varies)
            )
            frontier = frontier.take(subtrees.may_split(settings, frontier.nodes))
            node_ids = subtrees.tree.step(
                members.columns.values, node_ids, members.rows
            )
            slots = frontier.slots(len(subtrees.tree)).take(node_ids)
            active = np.flatnonzero(slots >= 0)
            members = NodeMembers(
                members.columns,
                members.rows.take(active),
                slots.take(active),
                members.tallies.take(active),
            )
        return subtrees


def _grow_top_trees(data: TrainingSet, trial: Trial[_Forest]) -> _PartialForest:
    """Split nodes in distributed passes until every open node is cheaper to finish locally in a task."""
    settings = trial.settings
    label_summary = data.label_summary(trial.held_out_fold)
    bins = Bins.of(data, settings.n_bins)
    tree_ids = np.arange(settings.n_trees)
    seeds = [
        np.random.default_rng([settings.seed, tree_id]).integers(
            2**64, size=2, dtype=np.uint64
        )
        for tree_id in tree_ids
    ]
    path_hashes, row_salts = np.array(seeds).T
    roots = _TreeBatchBuilder(
        Tree.leaves(np.full(len(tree_ids), label_summary.mean)),
        np.full(len(tree_ids), float(label_summary.n_rows)),
        0 * tree_ids,
    )
    pending = _Frontier(tree_ids, tree_ids, path_hashes, 0 * tree_ids).take(
        roots.may_split(settings) & bins.varies.any()
    )
    label_step = 2.0 ** (
        math.frexp(max(-label_summary.lowest, label_summary.highest))[1] - _LABEL_BITS
    )
    forest = _PartialForest(
        trial, bins, row_salts, label_step, roots, pending.take(np.s_[:0])
    )
    max_nodes = settings.n_trees * 2.0 ** min(settings.depth_limit + 1, 64)
    avoid_row_shuffle = (
        data.n_shards > 1
        and settings.n_bins
        and max_nodes <= cluster.model_nodes(data.spark)
    )

    while True:
        sizes = forest.crowns.sizes[pending.nodes]
        depths = forest.crowns.depths[pending.nodes]
        remaining_stats_cost = (
            _ROWS_PER_NODE_SUMS
            * data.n_tasks
            * 2.0 ** np.minimum(settings.depth_limit - depths, 64)
        )
        grow_locally = sizes <= np.minimum(
            0 if avoid_row_shuffle else data.shard_rows, remaining_stats_cost
        )
        forest = replace(
            forest, waiting=forest.waiting.joined(pending.take(grow_locally)).by_owner()
        )
        pending = pending.take(~grow_locally).by_owner()
        if not len(pending.nodes):
            return forest
        frontier = pending.take(np.s_[:_NODES_PER_PASS])
        pending = pending.take(np.s_[_NODES_PER_PASS:])
        # Each task pre-aggregates its own shards, so the shuffled statistics do not grow with the row count.
        shards = DistributedBlockStore(
            data.spark, bins.shards(data).coalesce(cluster.task_slots(data.spark))
        )
        nodes = OpenNodes(
            shards,
            partial(forest.members, frontier),
            len(frontier.nodes),
            settings.min_leaf,
        )
        top_trees, next_frontier = forest.crowns.split(
            frontier, *settings.choose(nodes, frontier, bins.varies)
        )
        forest = replace(forest, crowns=top_trees)
        pending = pending.joined(
            next_frontier.take(top_trees.may_split(settings, next_frontier.nodes))
        )


_NodeGroupFunction = Callable[[np.ndarray, pa.Table], Iterator[pa.RecordBatch]]


def _map_node_groups(
    data: TrainingSet,
    forest: _PartialForest,
    func: _NodeGroupFunction,
    schema: str,
    with_held_out: bool,
) -> tuple[list[range], Callable[[range], DataFrame]]:
    """Shuffle rows to groups of waiting nodes, and call ``func`` with each group's ``waiting`` indices and rows.

    The ``lot`` column holds the group id. A row is sent to a group once, however many trees route it there. A group
    therefore has at most about one shard of rows, and can have any number of nodes if the whole table fits in one
    shard. Held-out rows do not count towards node sizes, so a group that they skew is salted across several replicas.

    Returns the group ids split into waves, and a function that processes one wave.
    """
    spark = data.spark
    batches_per_group = math.ceil(data.shard_rows / _THICKET_ROWS)
    if data.n_shards == 1:
        n_batches = forest.thickets.max(initial=0) + 1
        batches_per_group = min(
            _MOST_THICKETS_PER_LOT, math.ceil(n_batches / cluster.task_slots(spark))
        )
    top_trees = forest.signposts(batches_per_group)
    group_ids = top_trees.parts[forest.waiting.nodes]

    def explode_to_groups(rows: DataFrame, wave: range) -> DataFrame:
        routed_df = rows.withColumn("crowns", top_trees.visit(spark, INPUTS, wave))
        return routed_df.select(
            *rows.columns,
            xxhash64(ROW_ID).alias(ROW_KEY),
            explode("crowns.parts").alias("lot"),
        )

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        return func(np.flatnonzero(group_ids == table["lot"][0].as_py()), table)

    def process_wave(wave: range) -> DataFrame:
        is_held_out = col(FOLD) == forest.trial.held_out_fold
        source_df = data.rows.where(lit(len(wave) > 0))
        if with_held_out and data.n_shards > 1:
            held_out_and_train_dfs = explode_to_groups(
                source_df.where(is_held_out), wave
            ), explode_to_groups(source_df.where(~is_held_out), wave)
            salted_df = DataFrame.unionByName(
                *salt_skewed_keys(*held_out_and_train_dfs, ["lot"], col(ROW_KEY))
            )
        else:
            salted_df = explode_to_groups(
                source_df.where(~is_held_out | lit(with_held_out)), wave
            ).withColumn(SALT, lit(0))
        n_groups = max(1, len(wave))
        partitioned_df = salted_df.withColumn(
            "task", expr(f"(lot + {SALT}) % {n_groups}")
        ).repartitionById(n_groups, "task")
        return partitioned_df.groupBy("task", "lot", SALT).applyInArrow(
            process_group, schema
        )

    return (
        top_trees.waves(
            _COPIES_PER_WAVE * max(data.n_shards, cluster.task_slots(spark))
        ),
        process_wave,
    )


def _fit_subtrees(data: TrainingSet, forest: _PartialForest) -> ForestPredictor:
    """Grow the subtrees and write them to a table in the shared folder, in parts of about the model node limit."""
    top_trees = forest.signposts(
        math.ceil(cluster.model_nodes(data.spark) / (2 * _THICKET_ROWS))
    )
    parts, n_inputs = top_trees.parts, data.n_inputs

    def grow_and_serialise(
        waiting_indices: np.ndarray, rows: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        for roots, subtrees in forest.branches(
            waiting_indices, forest.bins.encode(Block.of(rows))
        ):
            yield serialise_subtrees(
                parts[roots.nodes[0]],
                roots.nodes,
                forest.bins.decode(subtrees.tree),
                n_inputs,
            )

    waves, process_wave = _map_node_groups(
        data, forest, grow_and_serialise, BRANCH_SCHEMA, with_held_out=False
    )
    output_dir = scratch.create_temp_dir(data.spark)
    for wave in waves:
        with scratch.short_lived_checkpoints():
            wave_df = (
                scratch.materialize_step(process_wave(wave))
                if len(waves) > 1
                else process_wave(wave)
            )
            tables.write_parquet(
                wave_df, output_dir, f"from-{wave.start:09d}", large_rows=True
            )
    subtrees_df = data.spark.read.schema(BRANCH_SCHEMA).parquet(
        output_dir, recursiveFileLookup=True
    )
    label_summary = data.label_summary(forest.trial.held_out_fold)
    return ForestPredictor(
        top_trees, subtrees_df, (label_summary.lowest, label_summary.highest)
    )


def _compute_estimates(
    data: TrainingSet, forest: _PartialForest, variants: Sequence[_Forest]
) -> DataFrame:
    """Return each row's fold, label and ``estimates``, with one estimate per pruned variant.

    An estimate is the top trees' prediction plus each subtree's delta from its root value. Subtrees are scored in
    the task that grows them, so they are never shuffled or stored.
    """
    tree_counts = np.array([settings.n_trees for settings in variants])
    tree_weights = (np.arange(tree_counts.max())[:, None] < tree_counts) / tree_counts
    top_trees_broadcast = data.spark.sparkContext.broadcast(
        (forest.signposts(1).nodes, forest.crowns.pruned_values(variants))
    )

    @arrow_udf("array<double>")
    def predict_top_trees(vectors: pa.Array) -> pa.Array:
        (top_trees, values), columns = top_trees_broadcast.value, np.ascontiguousarray(
            to_matrix(vectors).T
        )
        is_split = top_trees.is_split[: len(tree_weights)]
        totals = np.tile(
            (tree_weights * values[: len(tree_weights)])[~is_split].sum(axis=0),
            (len(vectors), 1),
        )
        for root in np.flatnonzero(is_split):
            totals += tree_weights[root] * values[top_trees.route(columns, root)]
        return to_vectors(totals)

    def compute_subtree_deltas(
        waiting_indices: np.ndarray, rows: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        block = forest.bins.encode(Block.of(rows))
        deltas = np.zeros((rows.num_rows, len(variants)))
        for roots, subtrees in forest.branches(waiting_indices, block):
            values = subtrees.pruned_values(variants)
            for tree_id, row_indices, slots in forest.visitors(roots, block):
                leaf_values = values.take(
                    subtrees.tree.descend(block.inputs, slots, row_indices), axis=0
                )
                deltas[row_indices] += tree_weights[tree_id] * (
                    leaf_values - subtrees.tree.value[slots, None]
                )
        is_primary_copy = (block.folds == forest.trial.held_out_fold) | (
            rows[SALT].to_numpy() == 0
        )
        deltas_table = rows.select([ROW_ID, FOLD, LABEL]).append_column(
            "own", to_vectors(deltas)
        )
        return iter(deltas_table.filter(is_primary_copy).to_batches())

    base_df = data.rows.select(
        ROW_ID, FOLD, LABEL, predict_top_trees(INPUTS).alias("own")
    )
    deltas_df = scratch.compute_in_batches(
        *_map_node_groups(
            data,
            forest,
            compute_subtree_deltas,
            base_df.schema.toDDL(),
            with_held_out=True,
        )
    )
    sum_exprs = ", ".join(f"sum(own[{index}])" for index in range(len(variants)))
    return (
        base_df.union(deltas_df)
        .groupBy(ROW_ID, FOLD, LABEL)
        .agg(expr(f"array({sum_exprs}) AS estimates"))
    )
