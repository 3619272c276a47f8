"""Test nearest neighbour search against a brute-force reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from onwing.models import neighbours
from onwing.models.base import Trial
from onwing.models.data import TrainingSet
from onwing.models.kd_tree import PointIndex
from onwing.plans import training
from onwing.schema import KEY_SENSORS
from onwing.sources import scratch
from tests.support import (
    assert_same_rows,
    collect_column,
    read_pandas_readings,
    get_physical_plan,
    read_json,
    list_shuffle_files,
    size_limits,
    standardise,
    write_tables,
)


def brute_force_distances(data_dir, inputs):
    readings = read_pandas_readings(data_dir)
    train = readings[~readings.held_out].dropna(subset="rul")
    test = readings[readings.held_out]
    points = standardise(train, train, inputs)
    return (
        train,
        test,
        (
            np.sqrt(((points - query) ** 2).sum(axis=1))
            for query in standardise(test, train, inputs)
        ),
    )


@settings(deadline=None, max_examples=40)
@given(
    st.integers(1, 1500),
    st.integers(1, 5),
    st.sampled_from([2, 7, 1000]),
    st.integers(1, 6),
)
def test_point_index_is_exact_with_many_ties(n_points, n_features, n_values, k):
    rng = np.random.default_rng(n_points)
    points = rng.integers(0, n_values, (n_points, n_features)).astype(float)
    queries = rng.integers(-n_values, 2 * n_values, (40, n_features)).astype(float)
    distances, indices = PointIndex(points).nearest(
        queries, k, np.full(40, np.inf), reach=1.0
    )
    expected = np.argsort(
        ((queries[:, None] - points) ** 2).sum(axis=2), axis=1, kind="stable"
    )[:, :k]
    np.testing.assert_array_equal(indices[:, :n_points], expected)
    assert np.isinf(distances[:, n_points:]).all()


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_exact_knn_matches_brute_force(spark, request, tight_limits, tables):
    data_dir = request.getfixturevalue(tables)
    train, test, distances_per_query = brute_force_distances(data_dir, KEY_SENSORS)
    expected = []
    for distances in distances_per_query:
        candidates = np.flatnonzero(distances <= np.partition(distances, 4)[4])
        nearest = candidates[np.argsort(distances[candidates], kind="stable")[:5]]
        knn_distances = distances[nearest]
        labels = train.rul.to_numpy()[nearest]
        weights = knn_distances == 0 if knn_distances[0] == 0 else 1 / knn_distances
        expected.append(
            (knn_distances.max(), labels.mean(), np.average(labels, weights=weights))
        )
    actual = training.knn_predict(spark, data_dir).toPandas().sort_values("reading_id")
    assert list(actual.reading_id) == list(test.reading_id)
    np.testing.assert_allclose(actual.iloc[:, 2:], expected, atol=1e-8)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approximate_knn_distances_are_close_to_exact(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train, test, distances_per_query = brute_force_distances(
        data_dir, training.MODEL_INPUTS
    )
    actual = (
        training.approx_knn_predict(spark, data_dir)
        .toPandas()
        .sort_values("reading_id")
    )
    assert list(actual.reading_id) == list(test.reading_id)
    within_tolerance = []
    for distances, ids, prediction in zip(
        distances_per_query, actual.neighbour_ids, actual.predicted_rul
    ):
        indices = train.reading_id.searchsorted(ids)
        assert len(set(ids)) == 5 and (np.diff(distances[indices]) > -1e-9).all()
        assert prediction == pytest.approx(train.rul.to_numpy()[indices].mean())
        within_tolerance.extend(
            distances[indices] <= 1.1 * np.partition(distances, 4)[4]
        )
    assert np.mean(within_tolerance) > 0.97


@pytest.mark.parametrize(
    ("labels", "expected"), [([], (None, None, None)), ([10, 20], (2.0, 15.0, 10.0))]
)
def test_fewer_than_five_training_readings(spark, tmp_path, labels, expected):
    train = [
        {"reading_id": i, "engine_id": 1, "rul": rul, "fan_stall_margin": i}
        for i, rul in enumerate(labels)
    ]
    test_row = {"reading_id": 9, "engine_id": 2, "fan_stall_margin": 0.0}
    data_dir = write_tables(
        tmp_path,
        readings=[*train, test_row],
        split_lists=[{"engine_id": 2, "split_name": "test"}],
    )
    assert training.knn_predict(spark, data_dir).collect() == [(9, 2, *expected)]


def test_grid_search_matches_brute_force_cross_validation(spark, odd_dir, tmp_path):
    grid = (
        training.grid_search_knn(spark, odd_dir, tmp_path)
        .toPandas()
        .sort_values("rank_no")
    )
    assert (
        len(grid[["k", "weighting"]].drop_duplicates()) == grid.cv_mse.nunique() == 10
    )
    assert grid.cv_mse.is_monotonic_increasing
    readings = read_pandas_readings(odd_dir).dropna(subset="rul")
    points = standardise(readings, readings)
    labels = readings.rul.to_numpy()
    mses_by_params = {(row.k, row.weighting): [] for row in grid.itertuples()}
    for test_idx in np.array_split(np.arange(len(points)), 5):
        distances = np.linalg.norm(points[test_idx, None] - points, axis=2)
        distances[:, test_idx] = np.inf
        for (k, weighting), fold_mses in mses_by_params.items():
            nearest = np.argsort(distances, axis=1, kind="stable")[:, :k]
            knn_distances = np.take_along_axis(distances, nearest, 1)
            weights = (
                np.ones_like(knn_distances)
                if weighting == "uniform"
                else 1 / np.maximum(knn_distances, 1e-100)
            )
            fold_mses.append(
                np.mean(
                    (np.average(labels[nearest], 1, weights) - labels[test_idx]) ** 2
                )
            )
    np.testing.assert_allclose(
        grid.cv_mse, np.mean(list(mses_by_params.values()), axis=1)
    )
    assert read_json(tmp_path / "model/model.json")["settings"]["k"] == grid.k.iloc[0]


def make_scattered_points(spark):
    feature_exprs = [f"xxhash64(id, {i}) / 1e19 AS x{i}" for i in range(8)]
    return spark.range(100).selectExpr(
        "id AS reading_id", "int(id % 2) AS fold_no", "id % 9 AS rul", *feature_exprs
    )


def test_queries_spanning_all_cells_run_in_batches_without_leaking_shuffle_files(
    spark, monkeypatch
):
    df = make_scattered_points(spark).selectExpr(
        "reading_id", "rul", "array(x0, x1, x2, x3, x4, x5, x6, x7) AS inputs"
    )
    batches = []
    plan_batches = neighbours._waves_of_cells
    monkeypatch.setattr(neighbours, "_GROUPS_PER_WAVE", 1)
    monkeypatch.setattr(
        neighbours,
        "_waves_of_cells",
        lambda results: batches.extend(plan_batches(results)) or batches,
    )
    with size_limits(spark, task_rows=20, broadcast_rows=3):
        actual = collect_column(
            neighbours.find_nearest_neighbours(df, df, 5), "neighbours"
        )
    points = np.array(collect_column(df, "inputs"))
    expected = ((points[:, None] - points) ** 2).sum(axis=2).argsort(axis=1)[:, :5]
    assert (
        len(batches) > 1
        and [[row.reading_id for row in nearest] for nearest in actual]
        == expected.tolist()
    )

    files_before = list_shuffle_files(spark)
    materialised_df = scratch.compute_in_batches(
        [5, 6], lambda size: spark.range(size).repartition(3)
    )
    assert list_shuffle_files(spark) <= files_before and materialised_df.count() == 11


def test_sharded_fold_predictions_are_materialised_and_match_single_shard(spark):
    df = make_scattered_points(spark)
    knn = neighbours.NearestNeighbours(3)
    with TrainingSet(df, df.columns[3:]) as training_set:
        expected = knn.estimate_trials(training_set, [Trial(knn, 1)]).toArrow()
    with size_limits(spark, task_rows=10, broadcast_rows=3):
        sharded = TrainingSet(df, df.columns[3:])
    with sharded:
        predictions_df = knn.estimate_trials(sharded, [Trial(knn, 1)])
    assert "Exchange" not in get_physical_plan(predictions_df)
    assert_same_rows(predictions_df, expected)
