"""Tests for hyperparameter searches with custom scorers and for resuming interrupted searches."""

import json

import numpy as np
import pytest
from onwing.models.boosting import GradientBoosting
from onwing.models.catalog import load_model
from onwing.models.linear import Ridge
from onwing.models.neighbours import NearestNeighbours
from onwing.models.tuning import SearchSpace
from onwing.plans import scorer_search, training
from tests.support import (
    read_pandas_readings,
    read_json,
    ridge_predictions,
    standardise,
)

REFERENCE_SCORERS = {
    "rul_score": lambda errors: np.where(
        errors < 0, np.exp(-errors / 13), np.exp(errors / 10)
    ).mean()
    - 1,
    "p95_error": lambda errors: np.quantile(np.abs(errors), 0.95),
}


@pytest.fixture(scope="module")
def rows(spark):
    columns = (
        "id AS reading_id",
        "int(id % 3) AS fold_no",
        "sin(id) AS x",
        "round(50 + 40 * sin(id)) AS rul",
    )
    return spark.range(90).selectExpr(*columns)


def test_both_scorers_match_brute_force_on_every_fold(
    spark, odd_dir, tmp_path, tight_limits
):
    cv_results = scorer_search.search_with_scorer(spark, odd_dir, tmp_path).toPandas()
    labelled = read_pandas_readings(odd_dir).dropna(subset="rul")
    x = standardise(labelled, labelled)
    y = labelled.rul.to_numpy()
    folds = np.array_split(np.arange(len(labelled)), 5)
    assert (
        len(cv_results.drop_duplicates(["scorer", "alpha", "fold_no"]))
        == len(cv_results)
        == 50
    )
    for row in cv_results.itertuples():
        is_test = np.isin(np.arange(len(y)), folds[row.fold_no])
        errors = ridge_predictions(x[~is_test], y[~is_test], x, row.alpha) - y
        expected = (
            is_test.sum(),
            REFERENCE_SCORERS[row.scorer](errors[is_test]),
            REFERENCE_SCORERS[row.scorer](errors[~is_test]),
        )
        assert (row.n_test, row.test_score, row.train_score) == pytest.approx(expected)
    scores_by_candidate = cv_results.groupby(["scorer", "alpha"]).test_score
    np.testing.assert_allclose(
        cv_results.cv_mean, scores_by_candidate.transform("mean")
    )
    np.testing.assert_allclose(
        cv_results.cv_std, scores_by_candidate.transform("std", ddof=0)
    )
    for scorer_name, scorer_results in cv_results.groupby("scorer"):
        best_alpha = scorer_results.sort_values(["cv_mean", "alpha"]).alpha.iloc[0]
        assert scorer_results.is_best.equals(scorer_results.alpha == best_alpha)
        assert load_model(spark, tmp_path / "models" / scorer_name).settings == Ridge(
            best_alpha
        )
