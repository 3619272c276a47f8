"""Tests for evaluation queries that use t or normal quantiles (checked against pandas) and for query output files."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from onwing.functions.risk import RiskCurve
from onwing.operators import metrics
from onwing.plans import evaluation
from onwing.plans.shared_sql import LABELLED_PREDICTIONS
from tests.support import read_csv_folder, read_json, run_sql, student_t_critical_value


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(request.param)


def load_pairs_by_model(data_dir):
    predictions = run_sql(
        data_dir,
        f"SELECT model_name, reading_id, rul, predicted_rul, e FROM {LABELLED_PREDICTIONS} ORDER BY reading_id",
    )
    return dict(list(predictions.to_pandas().groupby("model_name")))


def compute_interval_margin(errors):
    return (
        student_t_critical_value(len(errors) - 1)
        * errors.std(ddof=0)
        * np.sqrt(1 + 1 / len(errors))
    )


def assert_close(actual, expected):
    np.testing.assert_allclose(
        np.asarray(actual, float), np.asarray(expected, float), rtol=1e-9, atol=1e-9
    )


def test_metrics_match_hand_computed_values(spark):
    rows = [(100, 87.0), (50, 60.0), (20, 20.0), (10, 15.0), (80, 78.0)]
    predictions_df = metrics.with_residual(
        spark.createDataFrame(rows, "rul long, predicted_rul double")
    )
    expected = {
        "rmse": 7.720104,
        "mae": 6,
        "r2": 0.949320,
        "mape": 17.1,
        "rul_score": 0.850319,
        "within_5_pct": 60,
        "n_exact": 1,
        "bias": 0,
        "residual_skewness": -0.469445,
        "residual_kurtosis": -0.792780,
    }
    assert predictions_df.agg(
        *metrics.metric_columns(*expected)
    ).first().asDict() == pytest.approx(expected, abs=1e-6)


def test_leaderboard(spark, data_dir, tmp_path):
    expected = {}
    for name, predictions in load_pairs_by_model(data_dir).items():
        e, y = predictions.e, predictions.rul
        expected[name] = {
            "n": len(e),
            "rmse": np.sqrt((e**2).mean()),
            "mae": e.abs().mean(),
            "r2": 1 - (e**2).mean() / y.var(ddof=0) if y.nunique() > 1 else np.nan,
            "mape": 100 * (e.abs() / np.maximum(y.abs(), 2.0**-52)).mean(),
            "mape_nonzero": 100 * (e.abs() / y.abs())[y != 0].mean(),
            "rul_score": (np.exp(np.where(e < 0, -e / 13, e / 10)) - 1).mean(),
            "within_5_pct": 100 * (e.abs() <= 5).mean(),
            "over_pct": 100 * (e > 0).mean(),
            "under_pct": 100 * (e < 0).mean(),
            "bias": e.mean(),
            "coverage_pct": (
                100 * (e.abs() <= compute_interval_margin(e)).mean()
                if len(e) > 1
                else np.nan
            ),
            "p95_error": e.abs().quantile(0.95),
            "residual_std": e.std(ddof=0),
        }
    ranking = sorted(
        expected, key=lambda name: (round(expected[name]["rmse"], 4), name)
    )

    leaderboard_pdf = (
        evaluation.evaluation_leaderboard(spark, data_dir, tmp_path)
        .toPandas()
        .sort_values("rank_no")
    )
    assert list(leaderboard_pdf.model_name) == ranking
    assert_close(leaderboard_pdf.iloc[:, 1:-1], pd.DataFrame(expected).T.loc[ranking])
    saved_pdf = read_csv_folder(tmp_path / "leaderboard.csv")
    assert list(saved_pdf.model_name) == ranking
    assert_close(saved_pdf.rmse, leaderboard_pdf.rmse.round(4))


def test_residual_statistics(spark, data_dir):
    stats_pdf = (
        evaluation.residual_statistics(spark, data_dir)
        .toPandas()
        .set_index("model_name")
    )
    for name, predictions in load_pairs_by_model(data_dir).items():
        n, mean = len(predictions), predictions.e.mean()
        m2, m3, m4 = (((predictions.e - mean) ** power).mean() for power in (2, 3, 4))
        skewness_and_kurtosis = (
            (m3 / m2**1.5, m4 / m2**2 - 3) if m2 else (np.nan, np.nan)
        )
        margin = student_t_critical_value(n - 1) * np.sqrt(m2 / n)
        assert_close(
            stats_pdf.loc[name],
            [
                n,
                mean,
                np.sqrt(m2),
                *skewness_and_kurtosis,
                mean - margin,
                mean + margin,
            ],
        )


def test_prediction_intervals(spark, data_dir):
    intervals_pdf = (
        evaluation.prediction_intervals(spark, data_dir)
        .toPandas()
        .sort_values("reading_id")
    )
    for name, predictions in load_pairs_by_model(data_dir).items():
        model_pdf = intervals_pdf[intervals_pdf.model_name == name]
        margin = compute_interval_margin(predictions.e)
        covered = (
            predictions.e.abs() <= margin
            if len(predictions) > 1
            else np.array([np.nan])
        )
        assert_close(model_pdf.interval_low, predictions.predicted_rul - margin)
        assert_close(model_pdf.interval_high, predictions.predicted_rul + margin)
        assert_close(model_pdf.covered, covered)
        assert_close(model_pdf.coverage_pct, 100 * covered.mean())


def test_residual_qq_plot(spark, data_dir):
    qq_pdf = evaluation.residual_qq(spark, data_dir).toPandas().sort_values("seq_no")
    for name, predictions in load_pairs_by_model(data_dir).items():
        model_pdf = qq_pdf[qq_pdf.model_name == name]
        n = len(predictions)
        residuals = np.sort(predictions.e)
        positions = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
        positions[0], positions[-1] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
        quantiles = np.array([NormalDist().inv_cdf(position) for position in positions])
        assert list(model_pdf.seq_no) == list(range(1, n + 1))
        assert_close(model_pdf.residual, residuals)
        assert_close(model_pdf.normal_quantile, quantiles)
        assert_close(
            model_pdf.fitted,
            (
                np.polyval(np.polyfit(quantiles, residuals, 1), quantiles)
                if n > 1
                else np.nan
            ),
        )


@pytest.mark.parametrize(
    "query",
    [
        evaluation.evaluation_leaderboard,
        evaluation.prediction_intervals,
        evaluation.residual_qq,
    ],
)
def test_empty_predictions_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_failure_risk_matches_curve_and_writes_csv_and_report(
    spark, small_dir, tmp_path
):
    risks_pdf = evaluation.label_failure_risk(
        spark, small_dir, tmp_path, RiskCurve(120, 0.05)
    ).toPandas()
    assert_close(
        risks_pdf.failure_risk, 1 / (1 + np.exp(0.05 * (risks_pdf.predicted_rul - 120)))
    )
    assert len(read_csv_folder(tmp_path / "failure_risk.csv")) == len(risks_pdf)
    report = read_json(tmp_path / "risk_report.json")
    assert report["status_counts"]["Good"] == (risks_pdf.predicted_rul > 120).sum()
    assert [row["reading_id"] for row in report["first_rows"]] == sorted(
        risks_pdf.reading_id
    )[:10]
