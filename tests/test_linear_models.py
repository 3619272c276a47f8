"""Test linear models and related experiments against NumPy reference implementations on the raw data."""

import numpy as np
import pandas as pd
import pytest

from onwing.functions.telemetry import with_health_code
from onwing.models.catalog import load_model
from onwing.plans import training
from onwing.schema import MODEL_INPUTS, SENSORS
from onwing.sources.tables import read_readings
from tests.support import (
    collect_column,
    read_pandas_readings,
    read_json,
    ridge_predictions,
    rmse,
    standardise,
)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_design_matrix(data_dir):
    readings = read_pandas_readings(data_dir).dropna(subset="rul")
    return standardise(readings, readings), readings.rul.to_numpy()


def make_consecutive_folds(n_rows):
    return [
        (np.setdiff1d(range(n_rows), test), test)
        for test in np.array_split(np.arange(n_rows), 5)
    ]


def reference_elastic_net(x, y, l1, l2):
    centred = x - x.mean(axis=0)
    hessian = centred.T @ centred / len(y) + l2 * np.eye(x.shape[1])
    xy_cov = centred.T @ y / len(y)
    step = 1 / np.linalg.eigvalsh(hessian)[-1]
    weights = np.zeros(x.shape[1])
    for _ in range(4000):
        updated = weights - step * (hessian @ weights - xy_cov)
        weights = np.sign(updated) * np.maximum(np.abs(updated) - step * l1, 0)
    return y.mean() - x.mean(axis=0) @ weights, weights


@pytest.mark.parametrize(
    ("query", "l1", "l2"),
    [
        (training.fit_ridge, 0, None),
        (training.fit_lasso, 1, 0),
        (training.fit_elastic_net, 0.5, 0.5),
    ],
)
def test_coefficients_and_reloaded_model_match_reference(
    spark, data_dir, tmp_path, query, l1, l2
):
    x, y = load_design_matrix(data_dir)
    intercept, weights = reference_elastic_net(
        x, y, l1, 1 / len(y) if l2 is None else l2
    )
    coefficients = dict(query(spark, data_dir, tmp_path).collect())
    assert coefficients == pytest.approx(
        {"intercept": intercept, **dict(zip(MODEL_INPUTS, weights))}, abs=1e-6
    )
    assert coefficients["fan_speed_demand_pct"] == 0

    readings = with_health_code(read_readings(spark, data_dir)).dropna(subset="rul")
    predictions = collect_column(
        load_model(spark, tmp_path / "model").transform(readings), "predicted_rul"
    )
    np.testing.assert_allclose(predictions, intercept + x @ weights, atol=1e-5)


def test_ridge_cross_validation(spark, data_dir, tmp_path):
    x, y = load_design_matrix(data_dir)
    splits = make_consecutive_folds(len(y))
    fold_mses = [
        rmse(ridge_predictions(x[train], y[train], x[test]) - y[test]) ** 2
        for train, test in splits
    ]
    refit_errors = ridge_predictions(x, y, x) - y
    expected = [
        (
            fold,
            len(test),
            fold_mses[fold],
            np.mean(fold_mses),
            np.std(fold_mses),
            rmse(refit_errors),
        )
        for fold, (_, test) in enumerate(splits)
    ]
    np.testing.assert_allclose(
        sorted(training.cross_validate_ridge(spark, data_dir, tmp_path).collect()),
        expected,
    )
    report = read_json(tmp_path / "refit.json")
    assert (report["mae"], report["n_over"]) == (
        pytest.approx(np.abs(refit_errors).mean()),
        (refit_errors > 0).sum(),
    )


def test_elastic_net_grid_search(spark, data_dir, tmp_path):
    x, y = load_design_matrix(data_dir)
    grid = training.grid_search_elastic_net(spark, data_dir, tmp_path).collect()
    (best,) = [row for row in grid if row.is_best]
    assert len({row[:2] for row in grid}) == 25
    assert best.cv_mse == min(row.cv_mse for row in grid)
    for row in sorted(grid)[::6]:
        fold_mses = []
        for train, test in make_consecutive_folds(len(y)):
            penalties = row.alpha * row.l1_ratio, row.alpha * (1 - row.l1_ratio)
            intercept, weights = reference_elastic_net(x[train], y[train], *penalties)
            fold_mses.append(
                [
                    rmse(intercept + x[split] @ weights - y[split]) ** 2
                    for split in (test, train)
                ]
            )
        np.testing.assert_allclose(
            [row.cv_mse, row.train_mse], np.mean(fold_mses, axis=0)
        )

    assert [
        len(entry["folds"])
        for entry in read_json(tmp_path / "search.json")["candidates"]
    ] == [5] * 25
    saved_settings = load_model(spark, tmp_path / "model").settings
    assert (saved_settings.alpha, saved_settings.l1_ratio) == best[:2]


def test_backtest_imputes_and_scales_each_fold_using_only_past_data(spark, data_dir):
    pdf = (
        read_pandas_readings(data_dir)
        .dropna(subset="rul")
        .sort_values(["flight_cycle_number", "reading_id"])
    )
    row_idx = pdf.groupby("engine_id").cumcount()
    size = pdf.groupby("engine_id").rul.transform("size")
    expected = []
    for fold in range(5):
        n_train = size - (5 - fold) * (size // 6)
        train = pdf[(size >= 6) & (row_idx < n_train)]
        test = pdf[(row_idx >= n_train) & (row_idx < n_train + size // 6)]
        errors = (
            ridge_predictions(
                standardise(train, train), train.rul, standardise(test, train)
            )
            - test.rul
        )
        expected.append(
            (
                fold,
                len(train),
                len(test),
                rmse(errors),
                errors.abs().mean(),
                errors.mean(),
            )
        )
    np.testing.assert_allclose(
        sorted(training.backtest_expanding_folds(spark, data_dir).collect()), expected
    )


def test_lookahead_ablation(spark, data_dir):
    pdf = read_pandas_readings(data_dir)
    pdf["life"] = pdf.groupby("engine_id").flight_cycle_number.transform("max")
    pdf["fraction"] = pdf.flight_cycle_number / pdf.life.replace(0, np.nan)
    pdf = pdf.dropna(subset="rul")
    train = pdf[~pdf.held_out]
    test = pdf[pdf.held_out]
    extra_features_by_set = {
        "sensors": [],
        "with_state": ["health_code"],
        "with_lookahead": ["life", "fraction"],
        "with_both": ["health_code", "life", "fraction"],
    }
    actual = (
        training.lookahead_ablation(spark, data_dir).toPandas().set_index("input_set")
    )
    for name, extra_features in extra_features_by_set.items():
        feature_cols = [*SENSORS, "flight_cycle_number", *extra_features]
        train_x = standardise(train, train, feature_cols)
        test_x = standardise(test, train, feature_cols)
        errors = pd.Series(ridge_predictions(train_x, train.rul, test_x) - test.rul)
        np.testing.assert_allclose(
            actual.loc[name],
            [len(feature_cols), len(test), rmse(errors), errors.abs().mean()],
        )


def test_training_without_labels_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="no labelled readings"):
        training.fit_ridge(spark, empty_dir)
