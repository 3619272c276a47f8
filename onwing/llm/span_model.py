"""Gradient-boosted trees that estimate the probability that a candidate span is PII, with per-kind decision thresholds.

Boosting takes Newton steps on the logistic loss (Friedman, 2001). The trees are fitted on a bounded table of labelled
candidates and then compiled to a single SQL expression, so Spark can score the corpus without a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from onwing.functions import sql
from onwing.llm.span_candidates import FEATURE_LEVELS, PII_KINDS

_CALIBRATION_STEPS = 50


@dataclass(frozen=True)
class Training:
    """Boosting hyperparameters. ``miss_cost`` is the cost of a false negative relative to a false positive."""

    n_trees: int = 60
    max_depth: int = 4
    learning_rate: float = 0.3
    l2: float = 1.0
    miss_cost: float = 2.0


@dataclass(frozen=True)
class SplitNode:
    """A split that routes candidates whose ``feature`` is at most ``level`` to ``low``. Each child is a node or a leaf value."""

    feature: int
    level: int
    low: SplitNode | float
    high: SplitNode | float


@dataclass(frozen=True)
class SpanModel:
    """A calibrated tree ensemble that predicts ``sigmoid(slope * margin + intercept)``, where the margin is the sum over trees."""

    trees: Sequence[SplitNode | float]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        kinds: np.ndarray,
        labels: np.ndarray,
        holdout_mask: np.ndarray,
        config: Training,
    ) -> SpanModel:
        """Fit the trees on the training split, then calibrate them and tune per-kind thresholds on the holdout split."""
        trees = []
        margins = np.zeros(len(labels))
        train_mask = ~holdout_mask
        for _ in range(config.n_trees):
            probs = _sigmoid(margins[train_mask])
            residuals = labels[train_mask] - probs
            hessians = probs * (1 - probs)
            trees.append(
                _grow_tree(
                    features[train_mask], residuals, hessians, config.max_depth, config
                )
            )
            margins += _predict_tree(trees[-1], features)
        slope, intercept = _fit_platt_scaling(
            margins[holdout_mask], labels[holdout_mask]
        )
        probs, kind_masks = _sigmoid(slope * margins + intercept), {
            kind: holdout_mask & (kinds == kind) for kind in PII_KINDS
        }
        thresholds = {
            kind: _find_min_cost_threshold(probs[mask], labels[mask], config)
            for kind, mask in kind_masks.items()
        }
        return cls(trees, slope, intercept, thresholds)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            self.slope * sum(_predict_tree(tree, features) for tree in self.trees)
            + self.intercept
        )

    def probability(self, features: str) -> str:
        """Build the SQL equivalent of :meth:`probabilities` for a feature array expression."""
        tree_exprs = ", ".join(_tree_to_sql(tree, features) for tree in self.trees)
        margin = f"aggregate(array({tree_exprs}), 0D, (total, leaf) -> total + leaf)"
        return f"1 / (1 + exp(-({sql.number(self.slope)} * {margin} + {sql.number(self.intercept)})))"

    def threshold(self, kind: str) -> str:
        return f"map({', '.join(f'{name!r}, {sql.number(value)}' for name, value in self.thresholds.items())})[{kind}]"


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    config: Training,
) -> SplitNode | float:
    """Grow a tree from each candidate's negative loss gradient (``residuals``) and second derivative (``hessians``)."""
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    if depth and len(residuals):
        bins = (features + FEATURE_LEVELS * np.arange(features.shape[1])).ravel()
        n_features = features.shape[1]
        histograms = (
            np.bincount(
                bins, np.repeat(values, n_features), n_features * FEATURE_LEVELS
            )
            for values in (residuals, hessians)
        )
        low_residual, low_hessian = (
            histogram.reshape(n_features, FEATURE_LEVELS).cumsum(axis=1)
            for histogram in histograms
        )
        gains = low_residual**2 / (low_hessian + config.l2) + (
            residual_sum - low_residual
        ) ** 2 / (hessian_sum - low_hessian + config.l2)
        feature, level = divmod(int(gains.argmax()), FEATURE_LEVELS)
        if gains[feature, level] > residual_sum**2 / (hessian_sum + config.l2) + 1e-6:
            low_mask = features[:, feature] <= level
            children = (
                _grow_tree(
                    features[mask], residuals[mask], hessians[mask], depth - 1, config
                )
                for mask in (low_mask, ~low_mask)
            )
            return SplitNode(feature, level, *children)
    return float(config.learning_rate * residual_sum / (hessian_sum + config.l2))


def _predict_tree(tree: SplitNode | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, SplitNode):
        return np.full(len(features), tree)
    low_mask = features[:, tree.feature] <= tree.level
    return np.where(
        low_mask, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: SplitNode | float, features: str) -> str:
    if not isinstance(tree, SplitNode):
        return sql.number(tree)
    low = _tree_to_sql(tree.low, features)
    high = _tree_to_sql(tree.high, features)
    return f"IF({features}[{tree.feature}] <= {tree.level}, {low}, {high})"


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a slope and intercept by Platt scaling (1999). Label smoothing keeps the slope finite for separable classes."""
    if labels.all() or not labels.any():
        return [1.0, 0.0]
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        probs = _sigmoid(design @ coefficients)
        coefficients += np.linalg.lstsq(
            (design.T * probs * (1 - probs)) @ design, design.T @ (targets - probs)
        )[0]
    return coefficients.tolist()


def _find_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, config: Training
) -> float:
    """Return the threshold with the lowest misclassification cost, breaking ties by distance to the Bayes-optimal one."""
    bayes_threshold = 1 / (1 + config.miss_cost)
    unique_probs = np.unique(np.append(probs, [0, 1]))
    thresholds = np.append((unique_probs[1:] + unique_probs[:-1]) / 2, bayes_threshold)
    false_negatives = np.searchsorted(np.sort(probs[labels]), thresholds)
    false_positives = (~labels).sum() - np.searchsorted(
        np.sort(probs[~labels]), thresholds
    )
    return float(
        thresholds[
            np.lexsort(
                [
                    np.abs(thresholds - bayes_threshold),
                    config.miss_cost * false_negatives + false_positives,
                ]
            )[0]
        ]
    )
