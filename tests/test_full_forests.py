"""Tests that unlimited-depth forests are trained, saved and scored without collecting the full model."""

import numpy as np
import pytest

from onwing import cluster
from onwing.models import forest, grown_forest
from onwing.models.base import Trial
from onwing.models.catalog import load_model
from onwing.models.data import TrainingSet
from onwing.models.forest import ExtraTrees, RandomForest
from onwing.plans import training
from onwing.sources import scratch
from tests.support import (
    collect_column,
    read_pandas_readings,
    ridge_predictions,
    rmse,
    size_limits,
    standardise,
)

INPUTS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data in which all rows of fold 2 (a third of the total) have identical features."""
    feature_exprs = [
        f"IF(id % 3 = 2, 0.25, xxhash64(id, '{name}') / 1e19) AS {name}"
        for name in INPUTS
    ]
    features_df = spark.range(1500).selectExpr(
        "id AS reading_id", "int(id % 3) AS fold_no", *feature_exprs
    )
    return features_df.selectExpr(
        "*", "round(200 + 90 * a * b + 40 * c + reading_id % 7) AS rul"
    )


@pytest.mark.parametrize(
    "settings",
    [RandomForest(3, None, split_inputs="all", n_bins=None), ExtraTrees(3, None)],
    ids=["exact", "binned"],
)
def test_forest_exceeding_size_limits_matches_unpartitioned_forest(
    spark, rows, tmp_path, monkeypatch, settings
):
    with TrainingSet(rows, INPUTS, standardise=False) as data:
        baseline_model, (baseline_score,) = settings.fit(data), settings.score_trials(
            data, [Trial(settings, 2)]
        )
    expected = collect_column(baseline_model.transform(rows), "predicted_rul")

    monkeypatch.setattr(forest, "_THICKET_ROWS", 200)
    with size_limits(spark, task_rows=50, broadcast_rows=3, model_nodes=800):
        with TrainingSet(rows, INPUTS, standardise=False) as data:
            settings.fit(data).save(spark, tmp_path)
            (partitioned_score,) = settings.score_trials(data, [Trial(settings, 2)])
        reloaded = load_model(spark, tmp_path)
        with pytest.raises(ValueError, match="exceeds"):
            reloaded.predictor.ensemble
        np.testing.assert_allclose(
            collect_column(reloaded.transform(rows), "predicted_rul"), expected
        )

    partition_sizes = dict(
        reloaded.predictor.branches.groupBy(grown_forest.PART).sum("n_nodes").collect()
    )
    assert (
        len(reloaded.predictor.crowns.nodes) < 200
        and len(partition_sizes) > 4
        and max(partition_sizes.values()) < 1600
    )
    assert reloaded.predictor.n_nodes == baseline_model.predictor.n_nodes
    assert reloaded.importances() == pytest.approx(baseline_model.importances())
    assert partitioned_score.n_test == 500
    assert (partitioned_score.test_mse, partitioned_score.train_mse) == pytest.approx(
        (baseline_score.test_mse, baseline_score.train_mse)
    )


def test_nodes_split_even_when_gain_is_zero(spark):
    xor_df = spark.range(40).selectExpr(
        "id reading_id", "id % 2 a", "id div 2 % 2 b", "9 * ((id + id div 2) % 2) rul"
    )
    with TrainingSet(xor_df, ["a", "b"]) as data:
        predictions_df = ExtraTrees(2, None, n_bins=None).fit(data).transform(xor_df)
    assert collect_column(predictions_df, "predicted_rul") == collect_column(
        xor_df, "rul"
    )


def test_predicts_label_mean_for_constant_features(spark):
    constant_df = spark.range(5).selectExpr("id AS reading_id", "1D AS a", "id AS rul")
    with TrainingSet(constant_df, ["a"]) as data:
        assert (
            collect_column(
                RandomForest(2, None).fit(data).transform(constant_df), "predicted_rul"
            )
            == [2] * 5
        )


def test_full_forests_fit_training_data_and_generalise(spark, medium_dir, tmp_path):
    predictions_pdf = training.grow_full_forests(spark, medium_dir, tmp_path).toPandas()
    assert not load_model(spark, tmp_path / "extra_trees").predictor.is_small
    readings_pdf = read_pandas_readings(medium_dir)
    train_pdf = readings_pdf[~readings_pdf.held_out].dropna(subset="rul")
    ols_predictions = ridge_predictions(
        standardise(train_pdf, train_pdf),
        train_pdf.rul,
        standardise(readings_pdf, train_pdf),
        alpha=1e-9,
    )
    predictions_by_model = {
        name: model_pdf.sort_values("reading_id", ignore_index=True)
        for name, model_pdf in predictions_pdf.groupby("model_name")
    }
    assert set(predictions_by_model) == {"random_forest", "extra_trees"}
    for model_pdf in predictions_by_model.values():
        assert model_pdf.reading_id.equals(
            readings_pdf.reading_id
        ) and model_pdf.held_out.equals(readings_pdf.held_out)
        assert model_pdf.predicted_rul.between(
            train_pdf.rul.min(), train_pdf.rul.max()
        ).all()
        for mask, max_rmse_ratio in (
            (~model_pdf.held_out, 0.5),
            (model_pdf.held_out, 1.0),
        ):
            assert rmse(
                (model_pdf.predicted_rul - model_pdf.rul)[mask]
            ) < max_rmse_ratio * rmse((ols_predictions - model_pdf.rul)[mask])
    mean_rul_by_features = train_pdf.rul.groupby(
        [vector.tobytes() for vector in standardise(train_pdf, train_pdf)]
    ).transform("mean")
    np.testing.assert_allclose(
        predictions_by_model["extra_trees"].predicted_rul[train_pdf.index],
        mean_rul_by_features,
        atol=1e-6,
    )


def test_deep_forest_is_trained_and_scored_in_tree_batches(spark, rows, monkeypatch):
    settings = ExtraTrees(3, None, n_bins=None)
    steps = []
    materialize_step = scratch.materialize_step
    with TrainingSet(rows, INPUTS, standardise=False) as data:
        expected = collect_column(settings.fit(data).transform(rows), "predicted_rul")

    monkeypatch.setattr(forest, "_THICKET_ROWS", 400)
    monkeypatch.setattr(forest, "_COPIES_PER_WAVE", 1)
    monkeypatch.setattr(grown_forest, "_TREES_PER_WAVE", 1)
    monkeypatch.setattr(cluster, "task_slots", lambda _: 1)
    monkeypatch.setattr(
        scratch, "materialize_step", lambda df: steps.append(df) or materialize_step(df)
    )
    with size_limits(spark, task_rows=100, broadcast_rows=3, model_nodes=800):
        with TrainingSet(rows, INPUTS, standardise=False) as data:
            model = settings.fit(data)
        n_training_steps = len(steps)
        np.testing.assert_allclose(
            collect_column(model.transform(rows), "predicted_rul"), expected
        )
    assert n_training_steps > 1 and len(steps) - n_training_steps > 1
