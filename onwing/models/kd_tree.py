"""K-d tree used by the neighbour search to partition rows across tasks and to index them within each task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from onwing.models.trees import Tree

# Relative tolerance for squared distance comparisons, so that rounding errors can add candidates but never drop them.
_DISTANCE_TOLERANCE = 1e-9
_POINTS_PER_LEAF = 256


@dataclass(frozen=True)
class KDTree:
    """A k-d tree aligned with the points' principal axes, which keeps leaves compact for correlated inputs."""

    centre: np.ndarray
    axes: np.ndarray
    tree: Tree

    @classmethod
    def around(cls, points: np.ndarray, leaf_size: int) -> KDTree:
        """Split at the median of the highest-variance axis until each leaf has at most ``leaf_size`` distinct points."""
        centre = points.mean(axis=0)
        axes = np.linalg.eigh((points - centre).T @ (points - centre))[1].T
        tree = Tree.leaf()
        level = [axes @ (points - centre).T]
        while level:
            nodes = []
            features = []
            thresholds = []
            next_level = []
            for node, coords in enumerate(level, len(tree) - len(level)):
                feature = coords.var(axis=1).argmax()
                values = np.unique(coords[feature])
                if coords.shape[1] > leaf_size and len(values) > 1:
                    threshold = values[(len(values) - 1) // 2]
                    nodes.append(node)
                    features.append(feature)
                    thresholds.append(threshold)
                    next_level += [
                        coords[:, coords[feature] <= threshold],
                        coords[:, coords[feature] > threshold],
                    ]
            tree = tree.split(nodes, features, thresholds)
            level = next_level
        return cls(centre, axes, tree)

    def containing(self, points: np.ndarray) -> np.ndarray:
        return self.tree.route(self.axes @ (points - self.centre).T)

    def others_near(
        self, points: np.ndarray, sq_radii: np.ndarray, reach: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points outside it but within ``reach * sqrt(sq_radii)`` of it.

        The caller may reduce ``sq_radii`` in place between iterations.
        """
        coords = self.axes @ (points - self.centre).T
        home_leaves = self.tree.route(coords)
        root_bounds = np.tile([[-np.inf], [np.inf]], len(coords))
        stack = [(0, root_bounds, np.arange(len(points)), np.zeros(len(points)))]
        while stack:
            node, bounds, rows, sq_distances = stack.pop()
            in_range = (
                sq_distances
                <= (reach**2 + _DISTANCE_TOLERANCE) * sq_radii[rows]
                + _DISTANCE_TOLERANCE**2
            )
            rows = rows[in_range]
            sq_distances = sq_distances[in_range]
            if len(rows) == 0:
                continue
            if self.tree.left[node] == node:
                yield node, rows[home_leaves[rows] != node]
                continue
            feature = self.tree.feature[node]
            x = coords[feature].take(rows)
            off_axis_sq_distances = (
                sq_distances - (x - x.clip(*bounds[:, feature])) ** 2
            )
            for side in (0, 1):
                child_bounds = bounds.copy()
                child_bounds[1 - side, feature] = self.tree.threshold[node]
                child_sq_distances = (
                    off_axis_sq_distances + (x - x.clip(*child_bounds[:, feature])) ** 2
                )
                stack.append(
                    (
                        self.tree.left[node] + side,
                        child_bounds,
                        rows,
                        child_sq_distances,
                    )
                )


class PointIndex:
    """An in-memory nearest-neighbour index over the points of one task."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.boxes = KDTree.around(points, _POINTS_PER_LEAF)
        self.members = _group_rows_by_leaf(self.boxes.containing(points))

    def nearest(
        self, queries: np.ndarray, k: int, sq_radii: np.ndarray, reach: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances and indices of each query's ``k`` nearest points within its search radius.

        Ties are broken by the lower index. Missing neighbours are padded with an infinite distance.
        """
        distances = np.full((len(queries), k), np.inf)
        indices = np.zeros((len(queries), k), dtype=int)
        sq_radii = sq_radii.copy()

        def search_leaf(leaf: int, rows: np.ndarray) -> None:
            row_positions, point_indices = self._candidates(
                leaf, queries[rows], k, sq_radii[rows]
            )
            matched_rows = rows[row_positions]
            exact_distances = (
                (queries[matched_rows] - self.points[point_indices]) ** 2
            ).sum(axis=1)
            updated_rows = np.unique(matched_rows)
            all_rows = np.concatenate([np.repeat(updated_rows, k), matched_rows])
            all_distances = np.concatenate(
                [distances[updated_rows].ravel(), exact_distances]
            )
            all_indices = np.concatenate([indices[updated_rows].ravel(), point_indices])
            order = np.lexsort((all_indices, all_distances, all_rows))
            top_k = order[
                np.searchsorted(all_rows[order], updated_rows)[:, None] + np.arange(k)
            ]
            distances[updated_rows], indices[updated_rows] = (
                all_distances[top_k],
                all_indices[top_k],
            )
            sq_radii[updated_rows] = np.minimum(
                sq_radii[updated_rows], distances[updated_rows, -1]
            )

        for leaf, rows in _group_rows_by_leaf(self.boxes.containing(queries)).items():
            search_leaf(leaf, rows)
        for leaf, rows in self.boxes.others_near(queries, sq_radii, reach):
            search_leaf(leaf, rows)
        return distances, indices

    def _candidates(
        self, leaf: int, queries: np.ndarray, k: int, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and point indices of a leaf's candidate pairs, prefiltered with one matrix product."""
        point_indices = self.members.get(leaf, np.zeros(0, dtype=int))
        if len(point_indices) == 0:
            return point_indices, point_indices
        origin = self.points[point_indices[0]]
        queries = queries - origin
        points = self.points[point_indices] - origin
        query_norms = (queries**2).sum(axis=1)
        point_norms = (points**2).sum(axis=1)
        partial_distances = np.column_stack(
            [queries, np.ones(len(queries))]
        ) @ np.vstack([-2 * points.T, point_norms])
        bounds = sq_radii - query_norms
        if len(point_indices) > k and np.isinf(sq_radii).any():
            bounds = np.minimum(
                bounds, np.partition(partial_distances, k - 1, axis=1)[:, k - 1]
            )
        bounds += _DISTANCE_TOLERANCE * (query_norms + point_norms.max())
        rows, cols = np.divmod(
            np.flatnonzero(partial_distances <= bounds[:, None]), len(point_indices)
        )
        return rows, point_indices[cols]


def _group_rows_by_leaf(leaf_ids: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(leaf_ids, kind="stable")
    unique_ids, starts = np.unique(leaf_ids[order], return_index=True)
    return dict(zip(unique_ids.tolist(), np.split(order, starts[1:])))
