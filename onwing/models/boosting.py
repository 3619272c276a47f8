"""Gradient-boosted trees with squared-error loss, trained on state cached on the executors.

MLlib's GBT implementation has no leaf limit, minimum split size or per-tree feature subsampling, and it fits one
model at a time. Here all folds of a candidate are trained together, one tree level per pass. Each shard stores every
row's residual and current node, plus its histograms for the open nodes. A pass moves the rows down one level and
builds a histogram only for the smaller sibling; the other is derived by subtracting it from the parent's. Histogram
aggregation and split selection run on the executors, so only the splits are transferred between passes.

Candidates that differ only in their number of trees share one fit, and their scores are computed from the residuals.
Candidates that also differ in minimum node sizes share the fit until the first tree that violates their own limits,
then continue separately. The larger the dataset, the later they diverge.
"""

from __future__ import annotations

import heapq
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import islice
from operator import or_
from typing import NamedTuple, Self

import numpy as np

from onwing import cluster
from onwing.models import cuts
from onwing.models.base import FoldScore, Predictor, Regressor, Trial, grouped
from onwing.models.cuts import Columns, Splits, NodeMembers, OpenNodes
from onwing.models.data import Block, TrainingSet
from onwing.models.passes import BlockStore, run_iterative
from onwing.models.trees import Bins, Tree, TreeEnsemble


@dataclass(frozen=True)
class GradientBoosting(Regressor):
    """``max_leaves`` grows trees best leaf first. The two fractions are drawn anew for each tree.

    Cuts lie between ``n_bins`` equally filled bins of each input. None tries every midpoint between two values.
    """

    n_trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    max_leaves: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    row_fraction: float = 1.0
    input_fraction: float = 1.0
    seed: int = 42
    n_bins: int | None = 32

    predictor_type = TreeEnsemble

    @property
    def recipe(self) -> Self:
        """The hyperparameters that determine the tree sequence, with redundant limits normalized away."""
        max_leaves = (
            self.max_leaves
            if self.max_leaves and self.max_leaves < 2**self.max_depth
            else None
        )
        return replace(
            self,
            n_trees=0,
            min_split=max(self.min_split, 2 * self.min_leaf),
            max_leaves=max_leaves,
        )

    @property
    def kinship(self) -> Hashable:
        """The grouping key for shared fits: ``recipe`` without node size limits, which only matter once violated."""
        return replace(self.recipe, min_split=2, min_leaf=1)

    @classmethod
    def fit_trials(
        cls, data: TrainingSet, trials: Sequence[Trial[Self]]
    ) -> list[Predictor]:
        def fit_group(group_trials: list[Trial]) -> dict[Trial, Predictor]:
            group = _BoosterGroup.of(data, group_trials)
            return run_iterative(data.spark, group.bins.shards(data), group.fit)

        return _order_trial_results(
            trials,
            cluster.map_concurrently(data.spark, fit_group, _group_by_recipe(trials)),
        )

    @classmethod
    def score_trials(
        cls, data: TrainingSet, trials: Sequence[Trial[Self]], with_mae: bool = False
    ) -> list[FoldScore]:
        max_concurrency = max(1, cluster.task_slots(data.spark) // data.n_shards)

        def score_group(group: _BoosterGroup) -> dict[Trial, FoldScore]:
            scores, subgroups = run_iterative(
                data.spark, group.bins.shards(data), group.score
            )
            return reduce(
                or_,
                cluster.map_concurrently(
                    data.spark, score_group, subgroups, max_concurrency
                ),
                scores,
            )

        groups = [
            _BoosterGroup.of(data, group_trials)
            for group_trials in grouped(trials, lambda trial: trial.settings.kinship)
        ]
        return _order_trial_results(
            trials, cluster.map_concurrently(data.spark, score_group, groups)
        )


def _group_by_recipe(trials: Iterable[Trial]) -> list[list[Trial]]:
    return grouped(trials, lambda trial: trial.settings.recipe)


def _order_trial_results[Result](
    trials: Sequence[Trial], group_results: Iterable[dict[Trial, Result]]
) -> list[Result]:
    results = reduce(or_, group_results, {})
    return [results[trial] for trial in trials]


class _BoostingRoundResult(NamedTuple):
    """One new tree per model, stored in shared arrays, with the row counts of the smallest split node and child."""

    trees: Tree
    smallest_split: float
    smallest_child: float

    def suits(self, settings: GradientBoosting) -> bool:
        """Check whether stricter size limits yield the same trees, since a best split that meets them is still best."""
        return (
            settings.min_split <= self.smallest_split
            and settings.min_leaf <= self.smallest_child
        )


@dataclass(frozen=True)
class _BoosterGroup:
    """One model per fold, all with the same settings, and the trials that each use a prefix of their trees.

    ``inherited`` holds the initial trees already trained by a parent group.
    """

    settings: GradientBoosting
    trials: Sequence[Trial[GradientBoosting]]
    folds: list[int]
    bases: np.ndarray
    bins: Bins
    inherited: Sequence[Tree] = ()

    @classmethod
    def of(
        cls, data: TrainingSet, trials: Sequence[Trial[GradientBoosting]]
    ) -> _BoosterGroup:
        """Create a group for trials with the same ``kinship`` key, using their least restrictive node size limits."""
        recipes = [trial.settings.recipe for trial in trials]
        folds = sorted({trial.held_out_fold for trial in trials})
        min_split = min(recipe.min_split for recipe in recipes)
        min_leaf = min(recipe.min_leaf for recipe in recipes)
        settings = replace(recipes[0], min_split=min_split, min_leaf=min_leaf)
        base_predictions = np.array([data.label_summary(fold).mean for fold in folds])
        return cls(
            settings, trials, folds, base_predictions, Bins.of(data, settings.n_bins)
        )

    def fit(self, shards: BlockStore) -> dict[Trial, Predictor]:
        """Return a fitted model for each trial. All trials must share the group's ``recipe``."""
        trees_by_fold = list(
            zip(
                *(
                    self.bins.decode(result.trees).separate(len(self.folds))
                    for result in self._boost(shards)
                )
            )
        )
        fold_indices = {
            trial: self.folds.index(trial.held_out_fold) for trial in self.trials
        }
        return {
            t: TreeEnsemble(self.bases[i], trees_by_fold[i][: t.settings.n_trees])
            for t, i in fold_indices.items()
        }

    def score(
        self, shards: BlockStore
    ) -> tuple[dict[Trial, FoldScore], list[_BoosterGroup]]:
        """Score the trials compatible with this group's trees, and return subgroups that resume those that diverge."""
        scores, subgroups, fitted_trees, pending = (
            {},
            [],
            list(self.inherited),
            self.trials,
        )
        for result in self._boost(shards):
            for diverged in _group_by_recipe(
                trial for trial in pending if not result.suits(trial.settings)
            ):
                subgroups.append(
                    replace(
                        self,
                        settings=diverged[0].settings.recipe,
                        trials=diverged,
                        inherited=fitted_trees[:],
                    )
                )
            fitted_trees.append(result.trees)
            compatible = [trial for trial in pending if result.suits(trial.settings)]
            if completed := [
                trial
                for trial in compatible
                if trial.settings.n_trees == len(fitted_trees)
            ]:
                error_sums = dict(
                    zip(
                        self.folds,
                        shards.add_up(partial(_ShardState.errors, folds=self.folds)),
                    )
                )
                scores |= {
                    trial: FoldScore.from_sums(error_sums[trial.held_out_fold])
                    for trial in completed
                }
            if not (
                pending := [
                    trial
                    for trial in compatible
                    if trial.settings.n_trees > len(fitted_trees)
                ]
            ):
                break
        return scores, subgroups

    def _boost(self, shards: BlockStore) -> Iterator[_BoostingRoundResult]:
        """Resume boosting after the inherited trees, yielding each round once the shards' residuals are updated."""
        settings = self.settings
        n_features = len(self.bins.varies)
        shards.apply(
            partial(
                _ShardState.start, bases=self.bases, keep_keys=settings.row_fraction < 1
            )
        )
        if self.inherited:
            shards.apply(partial(_ShardState.catch_up, grown=self.inherited))
        for tree_idx in range(
            len(self.inherited), max(trial.settings.n_trees for trial in self.trials)
        ):
            rng = np.random.default_rng([settings.seed, tree_idx])
            features = np.sort(
                rng.permutation(n_features)[
                    : max(1, round(settings.input_fraction * n_features))
                ]
            )
            multiplier = rng.integers(2**64, dtype=np.uint64) | np.uint64(1)
            shards.apply(
                partial(
                    _ShardState.draw,
                    folds=self.folds,
                    multiplier=multiplier,
                    fraction=settings.row_fraction,
                )
            )
            non_constant = features[self.bins.varies[features]]
            yield _TreeBatchBuilder(
                settings,
                len(self.folds),
                non_constant if len(non_constant) else features,
            ).grow(shards)


@dataclass(frozen=True)
class _ShardState:
    """A shard's rows plus, per model and row, the residual, the current node and the current tree's sample mask.

    Every pass reads and re-caches this state, so it stores only what is required, in the smallest dtypes.
    """

    block: Block
    columns: Columns
    residuals: np.ndarray
    nodes: np.ndarray | None = None
    drawn: np.ndarray | None = None
    histograms: np.ndarray | None = None

    @classmethod
    def start(
        cls, block: Block, bases: np.ndarray, keep_keys: bool = True
    ) -> _ShardState:
        pruned_block = replace(
            block,
            keys=block.keys if keep_keys else block.keys[:0],
            labels=block.labels[:0],
        )
        return cls(pruned_block, Columns(block.inputs), block.labels - bases[:, None])

    def catch_up(self, grown: Sequence[Tree]) -> _ShardState:
        """Subtract already fitted trees' predictions from the residuals. Requires no histograms or extra pass."""
        residuals = self.residuals.copy()
        for model_idx, model_residuals in enumerate(residuals):
            for trees in grown:
                model_residuals -= trees.predict(self.block.inputs, model_idx)
        return replace(self, residuals=residuals)

    def draw(
        self, folds: Sequence[int], multiplier: np.uint64, fraction: float
    ) -> _ShardState:
        """Sample training rows and reset all rows to the roots. Unsampled rows are still routed but not aggregated."""
        sample_mask = self.block.folds != np.array(folds, np.int16)[:, None]
        if fraction < 1:
            sample_mask &= (self.block.keys * multiplier) >> 11 < fraction * 2**53
        roots = np.broadcast_to(
            np.arange(len(folds), dtype=np.min_scalar_type(len(folds)))[:, None],
            sample_mask.shape,
        )
        return replace(self, nodes=roots, drawn=sample_mask)

    def descend(self, trees: Tree) -> _ShardState:
        """Route rows in newly split nodes to their children. Deep in a leaf-limited tree, few rows are affected."""
        features = self.block.inputs
        in_split_node = trees.is_split.take(self.nodes)
        node_dtype = np.min_scalar_type(len(trees))
        if 2 * np.count_nonzero(in_split_node) > in_split_node.size:
            return replace(
                self,
                nodes=trees.step(
                    features, self.nodes, np.arange(features.shape[1])
                ).astype(node_dtype),
            )
        flat_idx = np.flatnonzero(in_split_node)
        nodes = self.nodes.astype(node_dtype, order="C")
        nodes.put(
            flat_idx,
            trees.step(features, nodes.take(flat_idx), self._rows_of(flat_idx)),
        )
        return replace(self, nodes=nodes)

    def _rows_of(self, flat_idx: np.ndarray) -> np.ndarray:
        # In NumPy, floor division by a constant is several times faster than modulo.
        n_rows = self.residuals.shape[1]
        return flat_idx - flat_idx // n_rows * n_rows

    def settle(self, steps: np.ndarray) -> _ShardState:
        return _ShardState(
            self.block, self.columns, self.residuals - steps.take(self.nodes)
        )

    def members(self, slot_of_node: np.ndarray) -> list[NodeMembers]:
        flat_idx = np.flatnonzero((slot_of_node >= 0).take(self.nodes) & self.drawn)
        stats = np.ones(len(flat_idx), complex)
        stats.imag = self.residuals.take(flat_idx)
        return [
            NodeMembers(
                self.columns,
                self._rows_of(flat_idx),
                slot_of_node.take(self.nodes.take(flat_idx)),
                stats,
            )
        ]

    def measure(
        self,
        slot_of_node: np.ndarray,
        parents: np.ndarray | None,
        inputs: np.ndarray,
        n_bins: int,
    ) -> _ShardState:
        """Build histograms for nodes with a slot. Given ``parents``, append their siblings' by subtraction."""
        (members,) = self.members(slot_of_node)
        n_slots = slot_of_node.max() + 1
        histograms = np.zeros(
            (n_slots if parents is None else 2 * n_slots, len(inputs), n_bins), complex
        )
        node_hists = histograms[:n_slots]
        sibling_hists = histograms[n_slots:]
        offsets = members.slots * (len(inputs) * n_bins)
        for feature_pos, feature in enumerate(inputs):
            bin_idx = offsets + self.block.inputs[feature].take(members.rows)
            np.add.at(
                node_hists.ravel()[feature_pos * n_bins :], bin_idx, members.tallies
            )
        if parents is not None:
            np.subtract(self.histograms[parents], node_hists, out=sibling_hists)
            sibling_hists.imag *= sibling_hists.real > 0
        return replace(self, histograms=histograms)

    def errors(self, folds: Sequence[int]) -> list[np.ndarray]:
        return [
            FoldScore.sums(residuals, self.block.folds == fold)
            for residuals, fold in zip(self.residuals, folds)
        ]


class _TreeBatchBuilder:
    """Builds the next tree for several models in shared arrays, with ``owners`` mapping each node to its model.

    A node's priority is the minimum gain along the path from its root to its own split.
    """

    def __init__(self, settings: GradientBoosting, n_models: int, inputs: np.ndarray):
        self.settings = settings
        self.n_models = n_models
        self.inputs = inputs
        self.trees = Tree.leaves(np.zeros(n_models))
        self.owners = np.arange(n_models)
        self.priorities = np.full(n_models, np.inf, np.float32)

    def grow(self, shards: BlockStore) -> _BoostingRoundResult:
        """Grow the trees one level per pass, subtract their predictions from the residuals, and return them."""
        leaves, parents = np.arange(self.n_models), None
        smallest_split = smallest_child = np.inf
        while len(leaves) and self.trees.depth < self.settings.max_depth:
            best = self._best_cuts(shards, leaves, parents)
            if parents is None:
                self.trees = Tree.leaves(self._steps(best.left + best.right))
            split_idx = np.flatnonzero(
                (best.gain > 0)
                & ((best.left + best.right).real >= self.settings.min_split)
            )
            self._split(leaves[split_idx], best, split_idx)
            smallest_split = (
                (best.left + best.right).real[split_idx].min(initial=smallest_split)
            )
            smallest_child = best.children(split_idx).real.min(initial=smallest_child)
            shards.apply(partial(_ShardState.descend, trees=self.trees))
            has_splittable_child = (
                np.maximum(best.left.real, best.right.real)[split_idx]
                >= self.settings.min_split
            )
            parents = split_idx[
                has_splittable_child & self._may_be_kept(leaves[split_idx])
            ]
            left_children = self.trees.left[leaves[parents]]
            right_is_smaller = (best.right.real < best.left.real)[parents]
            leaves = np.concatenate(
                [left_children + right_is_smaller, left_children + ~right_is_smaller]
            )
        keep_mask = self._kept_splits()
        shards.apply(
            partial(
                _ShardState.settle,
                steps=self.trees.value[self.trees.ends_of(keep_mask)],
            )
        )
        return _BoostingRoundResult(
            self.trees.pruned(keep_mask), smallest_split, smallest_child
        )

    def _steps(self, stats: np.ndarray) -> np.ndarray:
        return self.settings.learning_rate * stats.imag / np.maximum(stats.real, 1)

    def _best_cuts(
        self, shards: BlockStore, leaves: np.ndarray, parents: np.ndarray | None
    ) -> Splits:
        features = self.inputs
        n_bins = self.settings.n_bins
        min_leaf = self.settings.min_leaf
        leaves_to_scan = (
            leaves if parents is None or not n_bins else leaves[: len(parents)]
        )
        slots = np.full(len(self.trees), -1)
        slots[leaves_to_scan] = np.arange(len(leaves_to_scan))
        if not n_bins:
            nodes = OpenNodes(
                shards,
                partial(_ShardState.members, slot_of_node=slots),
                len(leaves),
                min_leaf,
            )
            return cuts.find_best_splits(
                nodes, np.tile(features, (len(leaves), 1)), None
            )
        shards.apply(
            partial(
                _ShardState.measure,
                slot_of_node=slots,
                parents=parents,
                inputs=features,
                n_bins=n_bins,
            )
        )
        return shards.add_up(
            lambda shard: [shard.histograms],
            16 * len(leaves) * len(features) * n_bins,
            lambda sums: cuts.find_histogram_splits(sums[0], features, min_leaf),
        )

    def _split(self, nodes: np.ndarray, best: Splits, split_idx: np.ndarray) -> None:
        leaf_values = self._steps(best.children(split_idx))
        self.trees = self.trees.split(
            nodes,
            best.feature[split_idx],
            best.threshold[split_idx],
            leaf_values,
            best.gain[split_idx],
        )
        self.owners = np.append(self.owners, np.repeat(self.owners[nodes], 2))
        self.priorities[nodes] = np.minimum(
            self.priorities[nodes], self.trees.gain[nodes]
        )
        self.priorities = np.append(
            self.priorities, np.repeat(self.priorities[nodes], 2)
        )

    def _may_be_kept(self, split_nodes: np.ndarray) -> np.ndarray:
        """Flag splits worth expanding. Best-first growth follows priority, so those ranked too low can be ruled out."""
        is_expandable = np.ones(len(split_nodes), bool)
        if self.settings.max_leaves:
            internal_nodes = np.flatnonzero(self.trees.is_split)
            for model_idx in range(self.n_models):
                ranked = np.sort(
                    -self.priorities[
                        internal_nodes[self.owners[internal_nodes] == model_idx]
                    ]
                )
                in_model = self.owners[split_nodes] == model_idx
                is_expandable[in_model] = (
                    np.searchsorted(ranked, -self.priorities[split_nodes[in_model]])
                    < self.settings.max_leaves - 2
                )
        return is_expandable

    def _kept_splits(self) -> np.ndarray:
        """Return a mask of the splits that best-first growth would make before reaching the leaf limit."""
        if not self.settings.max_leaves:
            return self.trees.is_split
        keep_mask = np.zeros(len(self.trees), bool)
        gains = self.trees.gain.tolist()
        left_children = self.trees.left.tolist()
        for root in range(self.n_models):
            keep_mask[
                list(
                    islice(
                        _traverse_best_first(root, gains, left_children),
                        self.settings.max_leaves - 1,
                    )
                )
            ] = True
        return keep_mask


def _traverse_best_first(
    root: int, gains: Sequence[float], left_children: Sequence[int]
) -> Iterator[int]:
    frontier = [(0.0, root)]
    while frontier:
        _, node = heapq.heappop(frontier)
        if (left := left_children[node]) != node:
            yield node
            heapq.heappush(frontier, (-gains[left], left))
            heapq.heappush(frontier, (-gains[left + 1], left + 1))
