"""Tests for approximate queries, checked against exact brute-force or theoretical values."""

import numpy as np
import pyarrow as pa
import pytest
from onwing.plans import evaluation, exploration, preprocessing
from onwing.plans.shared_sql import HEALTH_CODE, LABELLED_PREDICTIONS
from tests.support import read_pandas_readings, run_sql


def assert_within_rank_error(estimate, values, probability):
    tolerance = 0.001 + 2 / len(values)
    low, high = np.quantile(
        values, [max(0, probability - tolerance), min(1, probability + tolerance)]
    )
    assert low <= estimate <= high


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approximate_sensor_profile(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    readings_pdf = read_pandas_readings(data_dir)
    profile = exploration.approx_sensor_profile(spark, data_dir).collect()
    assert len(profile) == 14
    for row in profile:
        values = readings_pdf[row.feature].dropna()
        assert row.n == len(values)
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.03)
        if values.empty:
            assert {row.min_value, row.q2, row.upper_bound} == {None}
            continue
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        assert row.upper_bound == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
        for estimate, probability in ((row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)):
            assert_within_rank_error(estimate, values, probability)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approximate_error_percentiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    errors_pdf = run_sql(
        data_dir,
        f"SELECT model_name, {HEALTH_CODE} AS code, abs(e) AS error FROM {LABELLED_PREDICTIONS}",
    ).to_pandas()
    grouped_errors = errors_pdf.groupby(["model_name", "code"]).error
    estimates = evaluation.approx_error_percentiles(spark, data_dir).collect()
    assert {
        (row.model_name, row.health_code): row.n for row in estimates
    } == grouped_errors.size().to_dict()
    for row in estimates:
        for percentile in (50, 75, 90, 95, 99):
            assert_within_rank_error(
                row[f"p{percentile}_error"],
                grouped_errors.get_group(row[:2]),
                percentile / 100,
            )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_kernel_density_matches_exact_gaussian_kde(
    spark, request, tight_limits, tables
):
    data_dir = request.getfixturevalue(tables)
    melted_pdf = (
        read_pandas_readings(data_dir)
        .melt("health_state", exploration.PLOTTED_FEATURES, "feature")
        .dropna()
    )
    samples = {
        key: x.to_numpy()
        for key, x in melted_pdf.groupby(["feature", "health_state"]).value
        if x.nunique() > 1
    }
    curves_pdf = (
        exploration.kernel_density(spark, data_dir).toPandas().sort_values("point_no")
    )
    assert len(curves_pdf) == 200 * len(samples)
    for key, curve in curves_pdf.groupby(["feature", "health_state"]):
        values = samples[key]
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        x = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
        kernels = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2)
        density = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(curve.x, x, rtol=1e-9, atol=1e-9)
        np.testing.assert_allclose(curve.density, density, atol=1e-4 * density.max())


def test_neighbour_mutual_information_ranks_all_candidate_features(spark, small_dir):
    scores_pdf = (
        preprocessing.neighbour_mutual_information(spark, small_dir)
        .toPandas()
        .set_index("feature")
    )
    assert sorted(scores_pdf.rank_no) == list(range(1, 102))
    mutual_info = scores_pdf.mutual_info
    assert (
        mutual_info["cycle_percentage"]
        > 0.4
        > 0.05
        > mutual_info["fan_stall_margin_trend"]
    )
    assert mutual_info["fan_speed_demand_pct"] == 0
