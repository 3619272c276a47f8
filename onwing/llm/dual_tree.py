"""Exact top-k inner product search between two sets of sparse non-negative vectors (Ram and Gray, KDD 2012).

Each set is indexed as a tree in which every node stores the element-wise maximum of its descendants. The inner
product of an item node and a document node is therefore an upper bound on the score of every pair in their subtrees.
If that bound is below the lowest k-th best score among the node's items, all of those pairs are pruned at once.
For two leaves, the bound is the exact score. All arithmetic uses 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from onwing.llm import texts

FAN_OUT = 4

_PAIRS_AT_ONCE = 4096
_PRODUCT_TERMS_AT_ONCE = 1 << 17
_TABLE_CELLS = 1 << 20
_SKETCH_WIDTH, _POWER_STEPS = 16, 3
# An item node contains the terms of all its items, so its bounds are looser. Expand it this many levels earlier.
_ITEM_HEAD_START = 2


class SparseVectors(NamedTuple):
    """Sparse vectors in compressed sparse row (CSR) format, with sorted coordinates and positive values."""

    bounds: np.ndarray
    coordinates: np.ndarray
    values: np.ndarray

    @classmethod
    def of_cells(
        cls, flat_indices: np.ndarray, values: np.ndarray, n_vectors: int, width: int
    ) -> SparseVectors:
        """Build vectors from values and their sorted flat indices in a row-major ``(n_vectors, width)`` matrix."""
        return cls(
            np.searchsorted(flat_indices, width * np.arange(n_vectors + 1)),
            flat_indices % width,
            values,
        )

    @classmethod
    def joined(cls, parts: Sequence[SparseVectors]) -> SparseVectors:
        sizes, coordinates, values = map(
            np.concatenate, zip(*((part.sizes, *part[1:]) for part in parts))
        )
        return cls(texts.counts_to_offsets(sizes), coordinates, values)

    @property
    def n_vectors(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> SparseVectors:
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        positions = texts.concat_ranges(self.bounds[indices], sizes)
        return SparseVectors(
            texts.counts_to_offsets(sizes),
            self.coordinates.take(positions),
            self.values.take(positions),
        )

    def maxima(self, width: int) -> SparseVectors:
        """Return the element-wise maximum of each group of ``FAN_OUT`` consecutive vectors."""
        flat_indices = (
            np.repeat(np.arange(self.n_vectors) // FAN_OUT * width, self.sizes)
            + self.coordinates
        )
        order = np.argsort(flat_indices, kind="stable")
        group_starts = np.flatnonzero(np.diff(flat_indices.take(order), prepend=-1))
        max_values = np.maximum.reduceat(self.values.take(order), group_starts)
        return SparseVectors.of_cells(
            flat_indices.take(order.take(group_starts)),
            max_values,
            -(-self.n_vectors // FAN_OUT),
            width,
        )


@dataclass(frozen=True)
class VectorTree:
    """A tree stored as ``levels`` from leaves to root. Node ``i``'s children start at ``FAN_OUT * i`` one level down.

    ``order`` maps each leaf to the index of its input vector.
    """

    order: np.ndarray
    levels: list[SparseVectors]
    width: int

    @classmethod
    def of(cls, vectors: SparseVectors, width: int) -> VectorTree:
        order = _order_by_similarity(vectors)
        levels = [vectors.take(order)]
        while levels[-1].n_vectors > 1:
            levels.append(levels[-1].maxima(width))
        return cls(order, levels, width)


class TopKScores:
    """Tracks the top ``k`` scores for each leaf of an item tree across any number of document batches."""

    def __init__(self, items: VectorTree, k: int):
        self._items = items
        self._best = np.zeros((len(items.order), k), np.int64)
        self._needed = self._weakest_per_node()
        self._table = np.zeros(max(_TABLE_CELLS, items.width), np.int64)
        self.n_bounds = 0

    def search(
        self, documents: VectorTree
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (item, document, score) arrays for positive scores that match or exceed the item's current k-th best.

        Node pairs are expanded depth-first in bounded batches, so later batches are pruned with higher thresholds.
        """
        root = np.zeros(1, np.int64)
        stack = [(len(self._items.levels) - 1, len(documents.levels) - 1, root, root)]
        while stack:
            item_level, document_level, items, docs = stack.pop()
            upper_bounds = self._products(
                self._items.levels[item_level],
                documents.levels[document_level],
                items,
                docs,
            )
            is_candidate = upper_bounds >= self._needed[item_level][items]
            items = items[is_candidate]
            docs = docs[is_candidate]
            upper_bounds = upper_bounds[is_candidate]
            if item_level and item_level + _ITEM_HEAD_START > document_level:
                item_level -= 1
                items, docs = _expand_child_pairs(
                    items, docs, self._items.levels[item_level].n_vectors
                )
            elif document_level:
                document_level -= 1
                docs, items = _expand_child_pairs(
                    docs, items, documents.levels[document_level].n_vectors
                )
            else:
                in_top_k = self._admit(items, upper_bounds)
                yield self._items.order[items[in_top_k]], documents.order[
                    docs[in_top_k]
                ], upper_bounds[in_top_k]
                continue
            doc_order = np.argsort(docs, kind="stable")
            for start in range(0, len(docs), _PAIRS_AT_ONCE):
                batch = doc_order[start : start + _PAIRS_AT_ONCE]
                stack.append((item_level, document_level, items[batch], docs[batch]))

    def _products(
        self,
        items: SparseVectors,
        documents: SparseVectors,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Compute inner products for pairs sorted by document, scattering each document batch into a dense buffer."""
        self.n_bounds += len(left)
        width = self._items.width
        products = np.empty(len(left), np.int64)
        is_new_doc = np.diff(right, prepend=-1) > 0
        unique_docs = right[is_new_doc]
        rows = np.cumsum(is_new_doc) - 1
        cumulative_terms = np.cumsum(items.bounds[left + 1] - items.bounds[left])
        batch_ids = (
            rows // (len(self._table) // width)
            + cumulative_terms // _PRODUCT_TERMS_AT_ONCE
        )
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(left)]
        ):
            doc_batch = documents.take(unique_docs[rows[start] : rows[stop - 1] + 1])
            item_batch = items.take(left[start:stop])
            flat_indices = (
                np.repeat(width * np.arange(doc_batch.n_vectors), doc_batch.sizes)
                + doc_batch.coordinates
            )
            self._table[flat_indices] = doc_batch.values
            row_starts = np.repeat(
                width * (rows[start:stop] - rows[start]), item_batch.sizes
            )
            doc_values = self._table.take(row_starts + item_batch.coordinates)
            products[start:stop] = texts.reduce_segments(
                np.add, doc_values * item_batch.values, item_batch.bounds
            )
            self._table[flat_indices] = 0
        return products

    def _admit(self, items: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Merge new scores into each item's top k and return a mask of those at or above the updated k-th best."""
        if len(items):
            affected = np.unique(items)
            k = self._best.shape[1]
            merged_items = np.append(np.repeat(affected, k), items)
            merged_scores = np.append(self._best[affected], scores)
            order = np.lexsort([-merged_scores, merged_items])
            self._best[affected] = merged_scores[
                order[
                    np.searchsorted(merged_items[order], affected)[:, None]
                    + np.arange(k)
                ]
            ]
            self._needed = self._weakest_per_node()
        return scores >= self._best[items, -1]

    def _weakest_per_node(self) -> list[np.ndarray]:
        levels = [np.maximum(self._best[:, -1], 1)]
        while len(levels[-1]) > 1:
            levels.append(
                np.minimum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN_OUT))
            )
        return levels


def _expand_child_pairs(
    nodes: np.ndarray, paired_nodes: np.ndarray, child_level_size: int
) -> tuple[np.ndarray, np.ndarray]:
    children = (FAN_OUT * nodes[:, None] + np.arange(FAN_OUT)).ravel()
    return (
        children[children < child_level_size],
        np.repeat(paired_nodes, FAN_OUT)[children < child_level_size],
    )


def _order_by_similarity(vectors: SparseVectors) -> np.ndarray:
    """Return an ordering that groups vectors with shared coordinates. This tightens bounds without affecting results.

    Progressively smaller aligned ranges are sorted along their first principal component in a small random sketch.
    """
    n_vectors = vectors.n_vectors
    hashes = texts.mix64(vectors.coordinates.astype(np.uint64)).view(np.int64)
    flat_indices = np.repeat(_SKETCH_WIDTH * np.arange(n_vectors), vectors.sizes) + (
        hashes & (_SKETCH_WIDTH - 1)
    )
    sketch = np.bincount(
        flat_indices, np.sign(hashes), n_vectors * _SKETCH_WIDTH
    ).reshape(n_vectors, _SKETCH_WIDTH)
    sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)
    order = np.arange(n_vectors)
    for size in 2 ** np.arange((n_vectors - 1).bit_length(), 2, -1):
        starts = np.arange(0, n_vectors, size)
        range_ids = np.arange(n_vectors) // size
        points = sketch[order]
        points -= (np.add.reduceat(points, starts) / np.bincount(range_ids)[:, None])[
            range_ids
        ]
        projection = points[:, 0]
        for _ in range(_POWER_STEPS):
            projection = np.einsum(
                "ij,ij->i",
                points,
                np.add.reduceat(points * projection[:, None], starts)[range_ids],
            )
        order = order[np.lexsort([projection, range_ids])]
    return order
