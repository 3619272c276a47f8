"""A generalized additive classifier with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

The log-odds of a row are an intercept plus one entry from each lookup table. A table is indexed by the bin
of one feature, or by the bins of a feature pair, so the model can be inspected and edited term by term.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for cyclic boosting. Each cycle adds one shallow tree per term, scaled by ``learning_rate``.

    A split must reduce the deviance by at least ``min_gain``. Boosting stops early when no split does.
    """

    n_bins: int = 32
    n_pairs: int = 6
    max_cycles: int = 200
    learning_rate: float = 0.05
    min_gain: float = 6.0
    leaf_penalty: float = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. ``edges`` holds each feature's bin edges; ``tables`` is keyed by each term's feature indices."""

    intercept: float
    edges: Sequence[np.ndarray]
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> AdditiveModel:
        """Fit the main effects, then the pairwise interactions that best explain the residuals. Labels are in [0, 1]."""
        edges = [_compute_bin_edges(column, params.n_bins) for column in features.T]
        intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        booster = _Booster(
            _bin_features(features, edges),
            [len(cuts) + 1 for cuts in edges],
            labels,
            intercept,
            params,
        )
        non_constant_features = [
            feature for feature, cuts in enumerate(edges) if len(cuts)
        ]
        tables = booster.boost(
            [(feature,) for feature in non_constant_features], booster.interval_tree
        )
        tables |= booster.boost(
            booster.strongest(list(combinations(non_constant_features, 2))),
            booster.quadrant_tree,
        )
        return cls(intercept, edges, tables)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place edges midway between adjacent values, at the quantiles and in the widest gaps to isolate rare clusters."""
    unique_values, counts = np.unique(values.astype(np.float64), return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts), len(values) * np.arange(1, n_bins) / n_bins
    )
    edge_indices = np.union1d(
        quantile_indices,
        np.argsort(-np.diff(unique_values), kind="stable")[: n_bins // 4],
    )
    edge_indices = edge_indices[edge_indices < len(unique_values) - 1]
    return (unique_values[edge_indices] + unique_values[edge_indices + 1]) / 2


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [np.searchsorted(cuts, column) for cuts, column in zip(edges, features.T)]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))


class _Booster:
    """Newton boosting on the logistic loss. Trees are fit to per-term histograms of (residual, Hessian) sums."""

    def __init__(
        self,
        bins: list[np.ndarray],
        sizes: list[int],
        labels: np.ndarray,
        start: float,
        params: BoostingParams,
    ):
        self._bins = bins
        self._sizes = sizes
        self._labels = labels
        self._boosting = params
        self._log_odds = np.zeros(len(labels))
        self._advance(start)

    def boost(
        self, terms: list[Term], fit_tree: Callable[[np.ndarray], np.ndarray | None]
    ) -> dict[Term, np.ndarray]:
        cell_indices = {term: self._cells(term) for term in terms}
        tables: dict[Term, np.ndarray] = {}
        for _ in range(self._boosting.max_cycles):
            converged = True
            for term in terms:
                if (tree := fit_tree(self._sums(term, cell_indices[term]))) is not None:
                    step = self._boosting.learning_rate * tree
                    tables[term] = tables.get(term, 0) + step
                    self._advance(step.take(cell_indices[term]))
                    converged = False
            if converged:
                break
        return tables

    def strongest(self, pairs: list[Term]) -> list[Term]:
        gains = {
            pair: self._best_cross(self._sums(pair, self._cells(pair)))[0]
            for pair in pairs
        }
        return sorted(pairs, key=gains.get, reverse=True)[: self._boosting.n_pairs]

    def interval_tree(self, histogram: np.ndarray, depth: int = 2) -> np.ndarray | None:
        """Fit a tree on one feature and return each bin's leaf value, or None if no split reaches ``min_gain``."""
        total = histogram.sum(axis=1, keepdims=True)
        left = np.cumsum(histogram, axis=1)[:, :-1]
        gains = self._merit(left) + self._merit(total - left) - self._merit(total)
        if not depth or gains.max(initial=0) < self._boosting.min_gain:
            return None
        children = [
            (child, self.interval_tree(child, depth - 1))
            for child in np.split(histogram, [gains.argmax() + 1], axis=1)
        ]
        return np.concatenate(
            [
                self._leaf(child) if subtree is None else subtree
                for child, subtree in children
            ]
        )

    def quadrant_tree(self, histogram: np.ndarray) -> np.ndarray | None:
        """Split each of two features once and return each cell's leaf value, or None if the gain is too small."""
        gain, row, column = self._best_cross(histogram)
        if gain < 3 * self._boosting.min_gain:
            return None
        halves = np.split(histogram, [row + 1], axis=1)
        return np.block(
            [
                [
                    self._leaf(quadrant)
                    for quadrant in np.split(half, [column + 1], axis=2)
                ]
                for half in halves
            ]
        )

    def _best_cross(self, histogram: np.ndarray) -> tuple[float, int, int]:
        top_left = histogram.cumsum(axis=1).cumsum(axis=2)
        top = top_left[:, :, -1:]
        left = top_left[:, -1:, :]
        total = top_left[:, -1:, -1:]
        quadrants = (
            top_left,
            top - top_left,
            left - top_left,
            total - top - left + top_left,
        )
        gains = sum(map(self._merit, quadrants)) - self._merit(total)
        return gains.max(), *np.unravel_index(gains.argmax(), gains.shape)

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + self._boosting.leaf_penalty)

    def _leaf(self, histogram: np.ndarray) -> np.ndarray:
        return np.full(
            histogram.shape[1:],
            histogram[0].sum() / (histogram[1].sum() + self._boosting.leaf_penalty),
        )

    def _cells(self, term: Term) -> np.ndarray:
        return np.ravel_multi_index(
            [self._bins[feature] for feature in term], [self._sizes[f] for f in term]
        )

    def _sums(self, term: Term, cell_indices: np.ndarray) -> np.ndarray:
        shape = [self._sizes[feature] for feature in term]
        return np.stack(
            [
                np.bincount(cell_indices, weights, np.prod(shape)).reshape(shape)
                for weights in self._slopes
            ]
        )

    def _advance(self, delta: np.ndarray | float) -> None:
        self._log_odds += delta
        probs = _sigmoid(self._log_odds)
        self._slopes = self._labels - probs, probs * (1 - probs)
