"""Tests for model tuning, comparison and evaluation, and the end-to-end telemetry-to-worklist pipeline."""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest

from onwing.models import tuning
from onwing.models.boosting import GradientBoosting
from onwing.models.catalog import FAMILIES, ModelFamily, load_model
from onwing.models.data import TrainingSet
from onwing.models.linear import Ridge
from onwing.models.tuning import SearchSpace
from onwing.plans import training, worklist
from tests.support import (
    read_pandas_readings,
    read_csv_folder,
    read_json,
    rmse,
)


@dataclass(frozen=True)
class FailingRidge(Ridge):
    """Ridge test double that raises for any non-default alpha."""

    def penalties(self, n_rows):
        if self.alpha != 1:
            raise ArithmeticError("made to fail")
        return super().penalties(n_rows)


def get_input_paths(data_dir):
    return f"{data_dir}/readings.parquet", f"{data_dir}/split_lists.parquet"


def make_archive_df(spark, run_kind, path):
    schema = "run_id long, run_kind string, written_at timestamp_ntz, body string"
    return spark.createDataFrame([(1, run_kind, None, path.read_text())], schema)


@pytest.mark.parametrize("name", FAMILIES)
def test_sampled_candidates_are_unique_and_deterministic(name):
    family = FAMILIES[name]
    candidates = family.space.candidates(family.default)
    assert (
        len(set(candidates))
        == len(candidates)
        == min(50, np.prod([len(values) for values in family.space.options.values()]))
    )
    assert candidates == family.space.candidates(family.default)


def test_failed_search_falls_back_to_default_settings(spark):
    df = spark.range(20).selectExpr(
        "id AS reading_id", "int(id % 2) AS fold_no", "id AS rul", "id / 2 AS x"
    )
    with TrainingSet(df, ["x"]) as training_set:
        result = tuning.tune(
            training_set,
            FailingRidge(),
            SearchSpace({"alpha": (1, 2)}, exhaustive=True),
        )
    assert (result.model.settings, result.report()["error"]) == (
        FailingRidge(),
        "ArithmeticError: made to fail",
    )


def test_random_search_ranks_fifty_candidates_and_saves_best_model(
    spark, odd_dir, tmp_path, monkeypatch
):
    family = FAMILIES["gradient_boosting"]
    reduced_space = SearchSpace({**family.space.options, "n_trees": (4, 8, 12)})
    monkeypatch.setitem(
        FAMILIES, "gradient_boosting", replace(family, space=reduced_space)
    )
    cv_results = (
        training.random_search_boosting(spark, odd_dir, tmp_path)
        .toPandas()
        .sort_values("rank_no")
    )
    labels = read_pandas_readings(odd_dir).rul.dropna()
    assert (
        list(cv_results.rank_no) == list(range(1, 51))
        and cv_results.cv_mse.is_monotonic_increasing
    )
    assert cv_results.cv_mse.iloc[0] < labels.var() / 2 and set(
        cv_results.n_readings
    ) == {len(labels)}
    assert load_model(spark, tmp_path / "model").settings == GradientBoosting(
        **cv_results.iloc[0, 1:6]
    )
    candidates = read_json(tmp_path / "search.json")["candidates"]
    assert [
        np.mean([fold["test_mse"] for fold in entry["folds"]]) for entry in candidates
    ] == list(cv_results.cv_mse)


def test_failing_model_family_does_not_abort_tuning_of_others(
    spark, small_dir, tmp_path
):
    families = {
        "fussy": ModelFamily(FailingRidge(2), SearchSpace({})),
        "ridge": FAMILIES["ridge"],
        "lasso": FAMILIES["lasso"],
    }
    readings_path, _ = get_input_paths(small_dir)
    leaderboard = training.run_model_comparison(
        spark, readings_path, None, tmp_path, families, tune=True, fold_by_engine=True
    )
    leaderboard = leaderboard.toPandas().set_index("model_name")
    assert leaderboard.error_text.dropna().to_dict() == {
        "fussy": "ArithmeticError: made to fail"
    }
    assert leaderboard.val_rmse.isna().all() and leaderboard.rank_no.equals(
        leaderboard.cv_mean.rank()
    )
    results = read_json(tmp_path / "training_results.json")["results"]
    assert len(results["ridge"]["tuning_results"]["candidates"]) == 5


def test_model_comparison_can_exclude_test_engines(spark, odd_dir, tmp_path):
    leaderboard = training.run_model_comparison(
        spark, *get_input_paths(odd_dir), tmp_path, ["ridge"], spare_test_engines=True
    )
    readings = read_pandas_readings(odd_dir).dropna(subset="rul")
    test_engines = (
        pd.read_parquet(get_input_paths(odd_dir)[1])
        .query("split_name == 'test'")
        .engine_id
    )
    assert (
        leaderboard.first().n_val
        == (readings.held_out & ~readings.engine_id.isin(test_engines)).sum()
    )


def test_rejects_unknown_model_families(spark, small_dir, tmp_path):
    with pytest.raises(ValueError, match="Unknown model families: oracle"):
        training.run_model_comparison(
            spark, *get_input_paths(small_dir), tmp_path, ["ridge", "oracle"]
        )


def test_worklist_ranks_each_engine_by_latest_reading(spark, medium_dir, tmp_path):
    ranked = (
        worklist.telemetry_to_worklist(spark, medium_dir, tmp_path)
        .toPandas()
        .sort_values("rank_no")
    )
    readings = read_pandas_readings(medium_dir).sort_values(
        ["flight_cycle_number", "reading_id"], na_position="first"
    )
    assert sorted(ranked.reading_id) == sorted(
        readings.groupby("engine_id").tail(1).reading_id
    )
    assert (
        list(ranked.rank_no) == list(range(1, len(ranked) + 1))
        and ranked.predicted_rul.is_monotonic_increasing
    )
    np.testing.assert_allclose(
        ranked.risk_pct, 100 / (1 + np.exp(0.1 * (ranked.predicted_rul - 50)))
    )

    train_df = readings[
        readings.engine_id.isin(ranked.engine_id[ranked.split_name == "train"])
    ]
    test_df = ranked[ranked.split_name == "test"]
    assert rmse(test_df.predicted_rul - test_df.rul) < 0.8 * rmse(
        train_df.rul.mean() - test_df.rul
    )
    assert read_json(tmp_path / "preprocessor.json")["state"]["n_rows"] == len(train_df)
    leaderboard = read_csv_folder(tmp_path / "leaderboard.csv")
    best_model_names = {leaderboard.model_name[leaderboard.val_rmse.idxmin()]}
    assert (
        set(ranked.model_name)
        == set(read_json(tmp_path / "test_metrics.json"))
        == best_model_names
    )
