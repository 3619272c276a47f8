"""Ridge, lasso and elastic net regression.

Spark aggregates the rows into cross products in one pass. All fits and fold scores are computed from these
sufficient statistics, so a full grid search costs no more than a single fit.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from onwing.functions import sql
from onwing.models.base import ArrayPredictor, FoldScore, Predictor, Regressor, Trial
from onwing.models.data import INPUTS, TrainingSet
from onwing.operators.column_stats import CrossProducts
from onwing.schema import PREDICTION

MAX_ITERATIONS = 2000

_MIN_VARIANCE = 1e-14
_MIN_STEP = 1e-10


@dataclass(frozen=True)
class LinearPredictor(ArrayPredictor):
    intercept: float
    weights: np.ndarray

    def expression(self, inputs: Sequence[str]) -> str:
        terms = [
            f"{sql.number(weight)} * {value}"
            for weight, value in zip(self.weights, inputs, strict=True)
        ]
        return " + ".join([sql.number(self.intercept), *terms])

    def predict(self, df: DataFrame) -> DataFrame:
        input_exprs = [f"{INPUTS}[{index}]" for index in range(len(self.weights))]
        return sql.assign(df, {PREDICTION: self.expression(input_exprs)})

    def predict_array(self, inputs: np.ndarray) -> np.ndarray:
        return self.intercept + inputs @ self.weights

    def importances(self, n_inputs: int) -> np.ndarray:
        return np.abs(self.weights)

    def mean_squared_error(self, products: CrossProducts) -> float:
        residual_weights = np.append(self.weights, -1.0)
        bias = self.intercept + residual_weights @ products.means
        return max(
            0.0,
            float(residual_weights @ products.covariance @ residual_weights + bias**2),
        )

    @classmethod
    def score_folds(
        cls,
        data: TrainingSet,
        predictors: Sequence[Self],
        folds: Sequence[int],
        with_mae: bool = False,
    ) -> list[FoldScore]:
        if with_mae:
            return super().score_folds(data, predictors, folds)
        return [
            FoldScore(
                data.products[fold].n_rows,
                predictor.mean_squared_error(data.products[fold]),
                predictor.mean_squared_error(data.training_products(fold)),
            )
            for predictor, fold in zip(predictors, folds)
        ]


class LinearRegressor(Regressor):
    predictor_type = LinearPredictor

    @abstractmethod
    def penalties(self, n_rows: int) -> tuple[float, float]:
        """Return ``(l1, l2)`` for the objective ``MSE / 2 + l1 * sum(abs(w)) + l2 / 2 * sum(w ** 2)``."""

    def solve(self, products: CrossProducts) -> LinearPredictor:
        """Fit the model from cross products whose last column is the label. The intercept is not penalised."""
        l1, l2 = self.penalties(products.n_rows)
        covariance = products.covariance
        non_constant = np.flatnonzero(np.diag(covariance)[:-1] > _MIN_VARIANCE)
        hessian = covariance[np.ix_(non_constant, non_constant)] + l2 * np.eye(
            len(non_constant)
        )
        weights = np.zeros(len(covariance) - 1)
        weights[non_constant] = _solve_coordinate_descent(
            hessian, covariance[non_constant, -1], l1
        )
        return LinearPredictor(
            float(products.means[-1] - weights @ products.means[:-1]), weights
        )

    @classmethod
    def fit_trials(
        cls, data: TrainingSet, trials: Sequence[Trial[Self]]
    ) -> list[Predictor]:
        return [
            trial.settings.solve(data.training_products(trial.held_out_fold))
            for trial in trials
        ]


@dataclass(frozen=True)
class Ridge(LinearRegressor):
    """Minimises the sum (not the mean) of squared errors plus ``alpha * sum(w ** 2)``."""

    alpha: float = 1.0

    def penalties(self, n_rows: int) -> tuple[float, float]:
        return 0.0, self.alpha / n_rows


@dataclass(frozen=True)
class Lasso(LinearRegressor):
    """Minimises half the mean squared error plus ``alpha * sum(abs(w))``."""

    alpha: float = 1.0

    def penalties(self, n_rows: int) -> tuple[float, float]:
        return self.alpha, 0.0


@dataclass(frozen=True)
class ElasticNet(LinearRegressor):
    """Minimises half the mean squared error plus a penalty split between L1 (``l1_ratio``) and L2 (the rest)."""

    alpha: float = 1.0
    l1_ratio: float = 0.5

    def penalties(self, n_rows: int) -> tuple[float, float]:
        return self.alpha * self.l1_ratio, self.alpha * (1 - self.l1_ratio)


def _solve_coordinate_descent(
    hessian: np.ndarray, label_cov: np.ndarray, l1: float
) -> np.ndarray:
    """Minimise ``w @ hessian @ w / 2 - label_cov @ w + l1 * sum(abs(w))``.

    The signs of the weights converge long before their values. After each sweep, the linear system for the
    current active set and signs is therefore solved directly, and accepted if it satisfies the KKT conditions.
    """
    if l1 == 0:
        return np.linalg.lstsq(hessian, label_cov)[0]
    weights = np.zeros(len(label_cov))
    for _ in range(MAX_ITERATIONS):
        previous_weights = weights.copy()
        for index, row in enumerate(hessian):
            residual_cov = (
                label_cov[index] - row @ weights + row[index] * weights[index]
            )
            weights[index] = (residual_cov - min(max(residual_cov, -l1), l1)) / row[
                index
            ]

        signs = np.sign(weights)
        active = np.flatnonzero(signs)
        candidate = np.zeros(len(label_cov))
        candidate[active] = np.linalg.lstsq(
            hessian[np.ix_(active, active)], (label_cov - l1 * signs)[active]
        )[0]
        if (np.sign(candidate) == signs).all() and (
            np.abs(label_cov - hessian @ candidate) <= l1 + _MIN_STEP
        ).all():
            return candidate
        if np.abs(weights - previous_weights).max() < _MIN_STEP:
            break
    return weights
