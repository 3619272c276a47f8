"""Array-backed regression trees and the input binning used to train them."""

from __future__ import annotations

import io
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
from pyspark import RDD

from onwing.functions import sql
from onwing.models.base import ArrayPredictor
from onwing.models.data import INPUTS, Block, TrainingSet
from onwing.sources.scratch import collect_and_free_shuffle

_NODE_FIELDS = {
    "feature": np.int32,
    "threshold": float,
    "left": np.int32,
    "value": float,
    "gain": np.float32,
}
# Number of quantiles per input used to compute bin edges. Their relative rank error is at most 1 / _SKETCH_ACCURACY.
_SKETCH_QUANTILES = 1025
_SKETCH_ACCURACY = 2000
_MAX_BINS = 256
# Number of vectorized traversal steps to run before filtering out the rows that have reached a leaf.
_LOCKSTEP_DEPTH = 10


@dataclass(frozen=True)
class Tree:
    """Node ``i`` routes a row to ``left[i] + 1`` if its ``feature[i]`` exceeds ``threshold[i]``, else to ``left[i]``.

    Node 0 is the root; trees trained together share the arrays, with their roots first. A leaf has an infinite
    threshold and is its own left child, so all rows can be traversed in ``depth`` vectorized steps. ``gain`` is the
    squared error reduction of a split.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    depth: int

    @classmethod
    def leaves(cls, values: Sequence[float], start_index: int = 0) -> Tree:
        """Create unconnected leaves, indexed from ``start_index``."""
        fill_values = 0, np.inf, start_index + np.arange(len(values)), values, 0
        return cls(
            *(
                np.full(len(values), fill_value, dtype)
                for fill_value, dtype in zip(fill_values, _NODE_FIELDS.values())
            ),
            0,
        )

    @classmethod
    def leaf(cls, value: float = 0.0) -> Tree:
        return cls.leaves([value])

    def __len__(self) -> int:
        return len(self.left)

    def split(
        self,
        nodes: Sequence[int],
        features: Sequence[int],
        thresholds: Sequence[float],
        child_values: Sequence[float] | float = 0.0,
        gains: Sequence[float] | float = 0.0,
    ) -> Tree:
        """Add a level by splitting the given leaves. Their children are appended in pairs, left then right."""
        if len(nodes) == 0:
            return self
        children = Tree.leaves(np.broadcast_to(child_values, 2 * len(nodes)), len(self))
        feature, threshold, left, value, gain = (
            np.concatenate([getattr(self, field), getattr(children, field)])
            for field in _NODE_FIELDS
        )
        feature[nodes], threshold[nodes], left[nodes], gain[nodes] = (
            features,
            thresholds,
            children.left[::2],
            gains,
        )
        return Tree(feature, threshold, left, value, gain, self.depth + 1)

    def grafted(self, replacements: Iterable[tuple[np.ndarray, Tree]]) -> Tree:
        """Replace each group of leaves with subtrees that share arrays, one per leaf, appending the non-root nodes."""
        chunks_by_field = {
            field: [getattr(self, field).copy()] for field in _NODE_FIELDS
        }
        n_nodes, depth = len(self), self.depth
        for leaves, subtrees in replacements:
            new_indices = np.concatenate(
                [leaves, n_nodes + np.arange(len(subtrees) - len(leaves))]
            ).astype(np.int32)
            subtrees = replace(subtrees, left=new_indices[subtrees.left])
            for field, chunks in chunks_by_field.items():
                chunks[0][leaves], descendants = np.split(
                    getattr(subtrees, field), [len(leaves)]
                )
                chunks.append(descendants)
            n_nodes = n_nodes + len(subtrees) - len(leaves)
            depth = max(depth, self.depth + subtrees.depth)
        return Tree(*map(np.concatenate, chunks_by_field.values()), depth)

    @cached_property
    def is_split(self) -> np.ndarray:
        return self.left != np.arange(len(self))

    @cached_property
    def parents(self) -> np.ndarray:
        """The parent index of each node. A root is its own parent."""
        parents = np.arange(len(self))
        splits = np.flatnonzero(self.is_split)
        parents[self.left[splits]] = parents[self.left[splits] + 1] = splits
        return parents

    def ends_of(self, split_mask: np.ndarray) -> np.ndarray:
        """Map each node to the node holding its rows after pruning to ``split_mask``, which must include ancestors."""
        targets = np.arange(len(self))
        pending = np.flatnonzero(
            ~split_mask.take(self.parents) & (self.parents != targets)
        )
        targets[pending] = self.parents[pending]
        while len(pending):
            next_targets = targets.take(current_targets := targets.take(pending))
            targets[pending] = next_targets
            pending = pending[next_targets != current_targets]
        return targets

    def pruned(self, split_mask: np.ndarray) -> Tree:
        """Return a copy of the tree in which only the nodes in ``split_mask`` are split."""
        threshold = np.where(split_mask, self.threshold, np.inf)
        left = np.where(split_mask, self.left, np.arange(len(self)))
        return replace(
            self,
            threshold=threshold,
            left=left.astype(np.int32),
            gain=self.gain * split_mask,
        )

    def walk(self, n_roots: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the root and depth of each node, or -1 for unreachable nodes."""
        node_roots, depths = np.full((2, len(self)), -1, np.int32)
        nodes = roots = np.arange(n_roots)
        for depth in range(self.depth + 1):
            node_roots[nodes], depths[nodes] = roots, depth
            splits = nodes[self.is_split[nodes]]
            nodes = np.append(self.left[splits], self.left[splits] + 1)
            roots = np.tile(node_roots[splits], 2)
        return node_roots, depths

    def separate(self, n_roots: int) -> list[Tree]:
        """Split the shared arrays into one standalone tree per root."""
        node_roots, depths = self.walk(n_roots)
        order = np.argsort(node_roots, kind="stable")
        trees = []
        for nodes in np.split(
            order, np.searchsorted(node_roots[order], np.arange(n_roots))
        )[1:]:
            tree = Tree(
                *(getattr(self, field)[nodes] for field in _NODE_FIELDS),
                int(depths[nodes].max()),
            )
            trees.append(
                replace(tree, left=np.searchsorted(nodes, tree.left).astype(np.int32))
            )
        return trees

    def step(
        self, columns: np.ndarray, nodes: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Move rows down one level from the given nodes. ``columns`` has one contiguous row per input."""
        nodes = nodes.astype(np.intp, copy=False)
        flat_indices = np.multiply(
            self.feature.take(nodes), columns.shape[1], dtype=np.intp
        )
        flat_indices += rows
        return self.left.take(nodes) + (
            columns.take(flat_indices) > self.threshold.take(nodes)
        )

    def descend(
        self, columns: np.ndarray, nodes: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the leaf that each row reaches from the given nodes. NaN values go left."""
        leaves = nodes.astype(np.intp)
        active = slice(None)
        for steps_taken in range(0, self.depth, _LOCKSTEP_DEPTH):
            if steps_taken:
                active = np.flatnonzero(self.left.take(leaves) != leaves)
            nodes, active_rows = leaves[active], rows[active]
            for _ in range(
                min(_LOCKSTEP_DEPTH, self.depth - steps_taken) if len(nodes) else 0
            ):
                nodes = self.step(columns, nodes, active_rows)
            leaves[active] = nodes
        return leaves

    def route(self, columns: np.ndarray, root: int = 0) -> np.ndarray:
        """Return the leaf index of every row."""
        return self.descend(
            columns, np.full(columns.shape[1], root), np.arange(columns.shape[1])
        )

    def predict(self, columns: np.ndarray, root: int = 0) -> np.ndarray:
        return self.value.take(self.route(columns, root))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        for field in (*_NODE_FIELDS, "depth"):
            np.save(buffer, getattr(self, field))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Tree:
        buffer = io.BytesIO(content)
        return cls(*(np.load(buffer) for _ in _NODE_FIELDS), int(np.load(buffer)))


@dataclass(frozen=True)
class TreeEnsemble(ArrayPredictor):
    """An additive ensemble: a base value plus the sum of trees whose leaf values are already weighted."""

    base: float
    trees: Sequence[Tree]

    def predict_array(self, inputs: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(inputs.T)
        return sum(
            (tree.predict(columns) for tree in self.trees),
            np.full(len(inputs), self.base),
        )

    def importances(self, n_inputs: int) -> np.ndarray:
        gains = sum(
            np.bincount(tree.feature, tree.gain, n_inputs) for tree in self.trees
        )
        return gains / (gains.sum() or 1.0)

    def to_arrays(self) -> dict[str, np.ndarray]:
        nodes = {
            field: np.concatenate([getattr(tree, field) for tree in self.trees])
            for field in _NODE_FIELDS
        }
        shapes = {
            "sizes": [len(tree) for tree in self.trees],
            "depths": [tree.depth for tree in self.trees],
        }
        return {"base": self.base, **shapes, **nodes}

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> Self:
        nodes = [
            np.split(arrays[field], np.cumsum(arrays["sizes"])[:-1])
            for field in _NODE_FIELDS
        ]
        return cls(
            arrays["base"],
            [Tree(*tree_fields) for tree_fields in zip(*nodes, arrays["depths"])],
        )


@dataclass(frozen=True)
class Bins:
    """Approximately equal-frequency bin edges for each input. A value's bin index is the number of edges below it.

    If ``n_bins`` is None, trees are trained on the raw values and the edges only identify non-constant inputs.
    """

    n_bins: int | None
    edges: list[np.ndarray]

    @classmethod
    def of(cls, data: TrainingSet, n_bins: int | None) -> Bins:
        """Compute bin edges from a quantile sketch of all rows that includes each input's exact min and max.

        Edges are midpoints between adjacent quantiles. The min and max always get their own bins,
        so any non-constant input can be split on, however few rows differ.
        """
        if n_bins is not None and not 3 <= n_bins <= _MAX_BINS:
            raise ValueError(
                f"n_bins must be None or from 3 to {_MAX_BINS}, got {n_bins}"
            )
        edges, max_bins = [], n_bins or 3
        for quantiles in data.view("quantiles", lambda: _sketch_inputs(data)):
            distinct, counts = np.unique(quantiles, return_counts=True)
            midpoints = (distinct[:-1] + distinct[1:]) / 2
            is_bin_edge = (
                np.diff(
                    np.cumsum(counts) * (max_bins - 2) // len(quantiles), prepend=0
                )[:-1]
                > 0
            )
            edges.append(
                midpoints
                if len(distinct) <= max_bins
                else np.union1d(midpoints[is_bin_edge], midpoints[[0, -1]])
            )
        return cls(n_bins, edges)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of edges of each input, which is also its highest bin index."""
        return np.array([len(edges) for edges in self.edges])

    @property
    def varies(self) -> np.ndarray:
        return self.counts > 0

    def shards(self, data: TrainingSet) -> RDD[Block]:
        """Return the training set's shards, encoded and cached."""
        return data.shards(("binned", self.n_bins), self.encode)

    def encode(self, block: Block) -> Block:
        """Transpose the block's inputs to one row per input, converting values to bin indices if binning is enabled."""
        if not self.n_bins:
            return replace(block, inputs=np.ascontiguousarray(block.inputs.T))
        binned = [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, block.inputs.T)
        ]
        return replace(block, inputs=np.array(binned, dtype=np.uint8))

    def decode(self, tree: Tree) -> Tree:
        """Convert the tree's thresholds from bin indices to input values."""
        if not self.n_bins:
            return tree
        threshold = tree.threshold.copy()
        is_split = np.isfinite(tree.threshold)
        edge_indices = (np.cumsum(self.counts) - self.counts)[
            tree.feature[is_split]
        ] + threshold[is_split].astype(int)
        threshold[is_split] = np.concatenate(self.edges)[edge_indices]
        return replace(tree, threshold=threshold)


def _sketch_inputs(data: TrainingSet) -> list[list[float]]:
    probabilities_expr = (
        f"from_json('{np.linspace(0, 1, _SKETCH_QUANTILES).tolist()}', 'array<double>')"
    )
    quantiles_expr = f"concat(array(min(x), max(x)), percentile_approx(x, {probabilities_expr}, {_SKETCH_ACCURACY}))"
    values_df = data.rows_for_one_pass().selectExpr(
        f"posexplode({INPUTS}) AS (input_no, x)"
    )
    return [
        quantiles
        for _, quantiles in sorted(
            collect_and_free_shuffle(
                values_df.groupBy("input_no").agg(
                    *sql.alias_expressions({"points": quantiles_expr})
                )
            )
        )
    ]
