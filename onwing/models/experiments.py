"""Backtesting and feature set comparison for validating a linear model's accuracy.

Each experiment fits all of its models from cross products in one pass, and scores them in another.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, explode, expr, lit

from onwing.functions import sql
from onwing.models.data import InputScaler, TrainingSet, labelled
from onwing.models.linear import LinearPredictor, LinearRegressor, Ridge
from onwing.operators import metrics
from onwing.operators.column_stats import CrossProducts, compute_cross_products
from onwing.operators.folds import (
    FOLD,
    N_FOLDS,
    NEVER_TESTED,
    TESTED_IN,
    with_test_fold,
)
from onwing.operators.skew import literal_table
from onwing.schema import LABEL, PREDICTION
from onwing.sources.scratch import materialize

# A variance below this fraction of the mean square is rounding error, so the input is treated as constant.
_CONSTANT_TOLERANCE = 1e-12


def backtest(
    readings: DataFrame,
    inputs: Sequence[str],
    regressor: LinearRegressor = Ridge(),
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Return test errors per expanding-window fold, imputing, scaling and fitting on earlier readings only."""
    df = materialize(
        with_test_fold(labelled(readings), n_folds).select(TESTED_IN, LABEL, *inputs)
    )
    scaled_exprs = InputScaler.fit(df, inputs).expressions()
    feature_exprs = [
        *scaled_exprs,
        *(f"double({sql.quote(name)} IS NULL)" for name in inputs),
    ]
    products_by_fold = compute_cross_products(
        df, f"array({', '.join(feature_exprs)}, {LABEL})", TESTED_IN
    )

    prior_products = [
        products_by_fold.get(fold, CrossProducts.empty(len(feature_exprs) + 1))
        for fold in range(NEVER_TESTED, n_folds - 1)
    ]
    when_clauses, train_sizes = [], []
    for fold, train_products in enumerate(accumulate(prior_products)):
        when_clauses.append(
            f"WHEN {fold} THEN {_fit_with_local_scaling(train_products, len(inputs), regressor).expression(feature_exprs)}"
        )
        train_sizes.append((fold, train_products.n_rows))
    test_df = df.where(col(TESTED_IN) != NEVER_TESTED)
    scored_df = sql.assign(
        test_df,
        {FOLD: TESTED_IN, PREDICTION: f"CASE {TESTED_IN} {' '.join(when_clauses)} END"},
    )
    folds_df = literal_table(
        df.sparkSession, train_sizes, f"{FOLD} int, n_train bigint"
    )
    return _join_test_errors(folds_df, scored_df, FOLD, "rmse", "mae", "bias")


def _join_test_errors(
    models_df: DataFrame, scored_df: DataFrame, join_key: str, *metric_names: str
) -> DataFrame:
    errors_df = (
        metrics.with_residual(scored_df)
        .groupBy(join_key)
        .agg(expr("count(*) AS n_test"), *metrics.metric_columns(*metric_names))
    )
    return models_df.join(errors_df, join_key, "left").fillna(0, ["n_test"])


def _fit_with_local_scaling(
    products: CrossProducts, n_inputs: int, regressor: LinearRegressor
) -> LinearPredictor:
    """Fit as if the rows had been imputed and standardised with their own means and standard deviations.

    The columns of ``products`` are the zero-filled inputs, a null indicator for each input, and the label.
    Mean imputation adds the mean times the indicator, so the standardised inputs are linear in these columns,
    and so is the returned model.
    """
    zero_filled_means, null_fractions = products.means[:-1].reshape(2, n_inputs)
    means = np.divide(
        zero_filled_means,
        1 - null_fractions,
        out=np.zeros(n_inputs),
        where=null_fractions < 1,
    )
    centring_matrix = np.column_stack(
        [-means, np.eye(n_inputs), np.diag(means), np.zeros(n_inputs)]
    )
    variances = np.diag(products.combine(centring_matrix).covariance)
    is_varying = variances > _CONSTANT_TOLERANCE * (variances + means**2)
    scaling_matrix = (
        centring_matrix
        * (is_varying / np.sqrt(np.where(is_varying, variances, 1)))[:, None]
    )

    label_selector = np.eye(len(products.sums))[-1]
    model = regressor.solve(
        products.combine(np.vstack([scaling_matrix, label_selector]))
    )
    offset, *weights, _ = model.weights @ scaling_matrix
    return LinearPredictor(model.intercept + offset, np.array(weights))


def compare_input_sets(
    train_df: DataFrame,
    test_df: DataFrame,
    input_sets: Mapping[str, Sequence[str]],
    regressor: LinearRegressor = Ridge(),
) -> DataFrame:
    """Fit one model per named set of inputs and return the test errors of each."""
    all_inputs = list(
        dict.fromkeys(name for names in input_sets.values() for name in names)
    )
    with TrainingSet(train_df, all_inputs) as data:
        products = data.training_products()
        scaled_exprs = data.scaler.expressions()

    predictions = []
    for set_name, names in input_sets.items():
        indices = [all_inputs.index(name) for name in names]
        model = regressor.solve(products.select([*indices, len(all_inputs)]))
        predictions += [
            lit(set_name),
            expr(model.expression([scaled_exprs[index] for index in indices])),
        ]
    scored_df = test_df.select(
        LABEL, explode(create_map(*predictions)).alias("input_set", PREDICTION)
    )
    set_sizes = [(set_name, len(names)) for set_name, names in input_sets.items()]
    input_sets_df = literal_table(
        train_df.sparkSession, set_sizes, "input_set string, n_inputs int"
    )
    return _join_test_errors(input_sets_df, scored_df, "input_set", "rmse", "mae")
