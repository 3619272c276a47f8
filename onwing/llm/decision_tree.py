"""A binary decision tree classifier for small labelled datasets, trained greedily using Gini impurity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node. Rows with ``feature`` <= ``cut`` go to ``low``. Each child is a split or a leaf prediction."""

    feature: int
    cut: float
    low: Tree
    high: Tree


Tree = Split | bool


def grow(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf_rows: int
) -> Tree:
    """Fit a tree to boolean labels. Each leaf predicts its majority class, or True if it is tied or empty."""
    majority_label = bool(2 * labels.sum() >= len(labels))
    if (
        not max_depth
        or len(labels) < 2 * min_leaf_rows
        or labels.all()
        or not labels.any()
    ):
        return majority_label
    candidates = [
        (*_find_best_split(column, labels, min_leaf_rows), index)
        for index, column in enumerate(features.T)
    ]
    impurity, threshold, feature = min(candidates, key=lambda candidate: candidate[0])
    if np.isinf(impurity):
        return majority_label
    left_mask = features[:, feature] <= threshold
    left, right = (
        grow(features[mask], labels[mask], max_depth - 1, min_leaf_rows)
        for mask in (left_mask, ~left_mask)
    )
    return left if left == right else Split(feature, threshold, left, right)


def classify(tree: Tree, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool) or not len(features):
        return np.full(len(features), tree is True)
    left_mask = features[:, tree.feature] <= tree.cut
    predictions = np.empty(len(features), bool)
    predictions[left_mask] = classify(tree.low, features[left_mask])
    predictions[~left_mask] = classify(tree.high, features[~left_mask])
    return predictions


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf_rows: int
) -> tuple[float, float]:
    """Return (impurity, threshold) for a feature's best split. The impurity is infinite if no split is valid."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    n_left = np.arange(1, len(values))
    positives_left = np.cumsum(labels[order])[:-1]
    n_right = len(values) - n_left
    positives_right = labels.sum() - positives_left
    impurity = positives_left * (1 - positives_left / n_left) + positives_right * (
        1 - positives_right / n_right
    )
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(n_left, n_right) < min_leaf_rows)
    ] = np.inf
    best = impurity.argmin()
    return float(impurity[best]), float(values[best] + values[best + 1]) / 2
