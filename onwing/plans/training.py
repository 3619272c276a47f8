"""Train, validate and tune remaining useful life (RUL) models.

The queries use the raw sensors and the health code as features. Those that predict on unseen engines hold out
every engine assigned to validation or test in ``split_lists``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from onwing import cluster
from onwing.functions.telemetry import with_health_code
from onwing.models import comparison, experiments, neighbours, tuning
from onwing.models.base import Model, Regressor
from onwing.models.boosting import GradientBoosting
from onwing.models.catalog import FAMILIES, ModelFamily, select_families, load_model
from onwing.models.data import InputScaler, TrainingSet, labelled
from onwing.models.forest import ExtraTrees, RandomForest
from onwing.models.journal import Journal
from onwing.models.neighbours import NEIGHBOURS
from onwing.models.tuning import SearchSettings
from onwing.operators import features, splitting
from onwing.operators.folds import N_FOLDS, with_consecutive_folds, with_engine_folds
from onwing.operators.preprocessor import Preprocessor
from onwing.operators.skew import literal_table
from onwing.plans.preprocessing import PREPROCESSOR_FILE
from onwing.schema import (
    CYCLE,
    ENGINE,
    HEALTH_CODE,
    KEY_SENSORS,
    LABEL,
    MODEL,
    MODEL_INPUTS,
    PREDICTION,
    ROW_ID,
    SENSORS,
    SPLIT,
)
from onwing.sources import files, split_files, tables
from onwing.sources.scratch import resolve_output_dir, short_lived_checkpoints

logger = logging.getLogger(__name__)

MODEL_FOLDER = "model"
MODELS_FOLDER = "models"
BEST_MODEL_FOLDER = "best_model"
JOURNAL_FOLDER = "journal"
RESULTS_FILE = "training_results.json"

N_NEIGHBOURS = 5
MIN_SEARCH_DRAWS = 3

FULL_FORESTS = {
    "random_forest": RandomForest(max_depth=None, split_inputs="all", n_bins=None),
    "extra_trees": ExtraTrees(max_depth=None, n_bins=None),
}


def run_training(
    spark: SparkSession,
    readings_path: str,
    split_lists_path: str | None,
    model_dir: str,
    model: Regressor | str = "random_forest",
) -> DataFrame:
    """Train and save a model on raw or processed telemetry. ``model`` is a configured regressor or a family name.

    Returns the reloaded model's predictions for the held-out engines. The result is empty without split lists.
    """
    regressor = (
        select_families([model])[model].default if isinstance(model, str) else model
    )
    train_df, holdout_df = _read_train_and_holdout(
        spark, readings_path, split_lists_path
    )
    with TrainingSet(train_df, split_files.get_feature_columns(train_df)) as data:
        regressor.fit(data).save(spark, model_dir)
    return (
        load_model(spark, model_dir)
        .transform(holdout_df)
        .select(ROW_ID, ENGINE, LABEL, PREDICTION)
    )


def run_forest_growing(
    spark: SparkSession,
    readings_path: str,
    split_lists_path: str | None,
    models_dir: str,
    forests: Mapping[str, Regressor] = FULL_FORESTS,
) -> DataFrame:
    """Grow forests until each leaf has constant labels or features, and score every reading with the saved models.

    Split thresholds use exact feature values rather than bins. Each forest is saved in full to ``models_dir/NAME``,
    regardless of size. Returns one row per forest and reading, with ``held_out`` marking engines not used in training.
    """
    train_df, holdout_df = _read_train_and_holdout(
        spark, readings_path, split_lists_path
    )
    readings = train_df.withColumn("held_out", lit(False)).unionByName(
        holdout_df.withColumn("held_out", lit(True))
    )

    def fit_and_score(name: str) -> DataFrame:
        forests[name].fit(data).save(spark, files.join(models_dir, name))
        predictions = load_model(spark, files.join(models_dir, name)).transform(
            readings
        )
        return predictions.select(
            lit(name).alias(MODEL), ROW_ID, ENGINE, LABEL, "held_out", PREDICTION
        )

    with TrainingSet(train_df, split_files.get_feature_columns(train_df)) as data:
        return reduce(
            DataFrame.union, cluster.map_concurrently(spark, fit_and_score, forests)
        )


def run_model_comparison(
    spark: SparkSession,
    readings_path: str,
    split_lists_path: str | None,
    output_dir: str,
    families: Sequence[str] | Mapping[str, ModelFamily] | None = None,
    tune: bool = False,
    search: SearchSettings = SearchSettings(),
    n_folds: int = N_FOLDS,
    fold_by_engine: bool = False,
    spare_test_engines: bool = False,
) -> DataFrame:
    """Train the given model families (all by default) and compare them on the held-out engines.

    ``spare_test_engines`` excludes the test engines from the comparison to allow an unbiased final evaluation.
    Without split lists, families are compared by cross-validation. See :func:`train_and_save` for the output files.
    """
    selected_families = (
        families if isinstance(families, Mapping) else select_families(families)
    )
    train_df, holdout_df = _read_train_and_holdout(
        spark, readings_path, split_lists_path
    )
    if spare_test_engines and split_lists_path:
        split_lists = tables.read_with_schema(spark, split_lists_path, "split_lists")
        holdout_df, _ = splitting.split_train_holdout(
            holdout_df, split_lists.where(f"{SPLIT} = '{splitting.TEST}'")
        )
    with_folds = partial(
        with_engine_folds if fold_by_engine else with_consecutive_folds, n_folds=n_folds
    )
    return train_and_save(
        train_df,
        holdout_df,
        output_dir,
        selected_families,
        search if tune else None,
        with_folds,
    ).leaderboard(spark)


def run_file_training(
    spark: SparkSession,
    features_path: str,
    labels_path: str,
    output_dir: str,
    validation_paths: Sequence[str] | None = None,
    families: Sequence[str] | Mapping[str, ModelFamily] | None = None,
    tune: bool = False,
    search: SearchSettings = SearchSettings(),
    n_folds: int = N_FOLDS,
    sensors: Sequence[str] | None = None,
) -> DataFrame:
    """Train or tune the given model families (all by default) on separate feature and label files, and rank them.

    ``validation_paths`` holds the validation feature and label paths. If omitted, families are ranked by
    cross-validation, which ``n_folds=0`` skips. Columns in ``sensors`` are treated as features regardless of how
    many values can be parsed, as is every training feature in the validation files. See :func:`train_and_save`
    for the output files.
    """
    selected_families = (
        families if isinstance(families, Mapping) else select_families(families)
    )
    with_folds = (
        partial(with_consecutive_folds, n_folds=n_folds) if n_folds or tune else None
    )
    with short_lived_checkpoints():
        train_df = split_files.read_features_with_labels(
            spark, features_path, labels_path, sensors=sensors
        )
        validation_df = train_df.where("false")
        if validation_paths:
            validation_df = split_files.read_features_with_labels(
                spark,
                *validation_paths,
                sensors=split_files.get_feature_columns(train_df),
            )
        result = train_and_save(
            train_df,
            validation_df,
            output_dir,
            selected_families,
            search if tune else None,
            with_folds,
        )
    return result.leaderboard(spark)


def run_preprocessed_training(
    spark: SparkSession, readings_path: str, output_dir: str, model: str = "ridge"
) -> None:
    """Fit preprocessing and then a model of its features, and save them as ``preprocessor.json`` and ``model``."""
    regressor = select_families([model])[model].default
    preprocessor = Preprocessor()
    processed_df = preprocessor.fit_transform(
        tables.read_telemetry(spark, readings_path)
    )
    with TrainingSet(
        processed_df, split_files.get_feature_columns(processed_df), standardise=False
    ) as data:
        regressor.fit(data).save(spark, files.join(output_dir, MODEL_FOLDER))
    preprocessor.save(spark, files.join(output_dir, PREPROCESSOR_FILE))


def train_and_save(
    train_df: DataFrame,
    validation_df: DataFrame,
    output_dir: str,
    families: Mapping[str, ModelFamily],
    search: SearchSettings | None = None,
    with_folds: Callable[[DataFrame], DataFrame] | None = None,
) -> comparison.Comparison:
    """Train and compare model families on all feature columns.

    ``search`` enables hyperparameter tuning, and ``with_folds`` assigns the cross-validation folds.

    Writes each model to ``models/NAME``, a copy of the best to ``best_model``, the settings, fold scores and
    timings to ``training_results.json``, and the ranking to ``leaderboard.csv``. A search checkpoints completed trials
    and refits to ``journal``, so rerunning with the same output directory resumes it.
    """
    spark = train_df.sparkSession
    inputs = split_files.get_feature_columns(train_df)
    n_rows, non_null_counts = tables.count_non_null(train_df, [*inputs, LABEL])
    tables.warn_on_nulls(n_rows, {LABEL: non_null_counts.pop(LABEL)}, "labels")
    tables.warn_on_nulls(n_rows, non_null_counts, "features")

    with TrainingSet(
        with_folds(labelled(train_df)) if with_folds else train_df, inputs
    ) as data:
        journal = Journal(data, files.join(output_dir, JOURNAL_FOLDER))
        result = comparison.compare_families(
            data, validation_df, families, search, journal
        )
        for name, family in result.trained.items():
            family.model.save(spark, files.join(output_dir, MODELS_FOLDER, name))
        if result.winner:
            result.trained[result.winner].model.save(
                spark, files.join(output_dir, BEST_MODEL_FOLDER)
            )
    files.write_json(spark, files.join(output_dir, RESULTS_FILE), result.document())
    tables.write_csv(
        result.leaderboard(spark).coalesce(1), output_dir, "leaderboard.csv"
    )
    return result


def _read_train_and_holdout(
    spark: SparkSession, readings_path: str, split_lists_path: str | None
) -> tuple[DataFrame, DataFrame]:
    readings = with_health_code(tables.read_telemetry(spark, readings_path))
    if split_lists_path is None:
        return readings, readings.where("false")
    return splitting.split_train_holdout(
        readings, tables.read_with_schema(spark, split_lists_path, "split_lists")
    )


def _get_input_paths(data_dir: str) -> tuple[str, str]:
    return tables.table_path(data_dir, "readings"), tables.table_path(
        data_dir, "split_lists"
    )


def _read_readings_with_health_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_health_code(tables.read_readings(spark, data_dir))


def _build_cv_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet(
        with_consecutive_folds(
            labelled(_read_readings_with_health_code(spark, data_dir))
        ),
        MODEL_INPUTS,
    )


def train_all_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train all eleven families with default settings and rank them by holdout error. See :func:`train_and_save`."""
    resolved_dir = resolve_output_dir(spark, output_dir, "train_all_models")
    leaderboard = run_model_comparison(spark, *_get_input_paths(data_dir), resolved_dir)
    return leaderboard.drop(
        "train_mape",
        "val_mape",
        "cv_train_mse",
        "n_candidates",
        "training_seconds",
        "n_over",
        "n_under",
    )


def _predict_held_out(
    spark: SparkSession, data_dir: str, output_dir: str | None, family: str
) -> DataFrame:
    model_dir = files.join(resolve_output_dir(spark, output_dir, family), MODEL_FOLDER)
    return run_training(spark, *_get_input_paths(data_dir), model_dir, family)


def train_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit 100 bootstrapped trees of depth 10, save them as ``model`` and return holdout predictions."""
    return _predict_held_out(spark, data_dir, output_dir, "random_forest")


def fit_extra_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit 100 trees of depth 10 with random split thresholds, save them as ``model`` and return holdout predictions."""
    return _predict_held_out(spark, data_dir, output_dir, "extra_trees")


def grow_full_forests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit both forest families with 100 full-depth trees and score every reading. See :func:`run_forest_growing`."""
    return run_forest_growing(
        spark,
        *_get_input_paths(data_dir),
        resolve_output_dir(spark, output_dir, "full_forests"),
    )


def fit_exact_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit 100 boosted trees with exact split finding, save them as ``model`` and return holdout predictions.

    Every midpoint between adjacent feature values is a candidate threshold.
    """
    model_dir = files.join(
        resolve_output_dir(spark, output_dir, "exact_boosting"), MODEL_FOLDER
    )
    return run_training(
        spark, *_get_input_paths(data_dir), model_dir, GradientBoosting(n_bins=None)
    )


def fit_gradient_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit 100 boosted trees of depth 3, save them as ``model`` and return holdout predictions."""
    return _predict_held_out(spark, data_dir, output_dir, "gradient_boosting")


def fit_subsampled_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit 100 boosted trees with subsampling, save them as ``model`` and return holdout predictions.

    Each tree samples 80% of the rows and features.
    """
    return _predict_held_out(spark, data_dir, output_dir, "subsampled_boosting")


def fit_leaf_limited_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Held-out predictions of 100 boosted trees grown best leaf first to 31 leaves, saved as ``model``."""
    return _predict_held_out(spark, data_dir, output_dir, "leaf_limited_boosting")


def fit_svr(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a support vector regressor with an RBF kernel, save it as ``model`` and return holdout predictions."""
    return _predict_held_out(spark, data_dir, output_dir, "svr")


def fit_mlp(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a multilayer perceptron with 100 hidden units, save it as ``model`` and return holdout predictions."""
    return _predict_held_out(spark, data_dir, output_dir, "mlp")


def _fit_linear_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None, family: str
) -> DataFrame:
    with TrainingSet(
        _read_readings_with_health_code(spark, data_dir), MODEL_INPUTS
    ) as data:
        model = FAMILIES[family].default.fit(data)
    model.save(
        spark, files.join(resolve_output_dir(spark, output_dir, family), MODEL_FOLDER)
    )
    terms = [
        ("intercept", model.predictor.intercept),
        *zip(MODEL_INPUTS, model.predictor.weights.tolist()),
    ]
    return literal_table(spark, terms, "term string, coefficient double")


def fit_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear model with an L2 penalty, save it as ``model`` and return its standardised coefficients."""
    return _fit_linear_coefficients(spark, data_dir, output_dir, "ridge")


def fit_lasso(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a sparse linear model with an L1 penalty, save it as ``model`` and return its standardised coefficients."""
    return _fit_linear_coefficients(spark, data_dir, output_dir, "lasso")


def fit_elastic_net(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear model with L1 and L2 penalties, save it as ``model`` and return its standardised coefficients."""
    return _fit_linear_coefficients(spark, data_dir, output_dir, "elastic_net")


def _find_holdout_neighbours(
    spark: SparkSession, data_dir: str, inputs: Sequence[str], search_reach: float
) -> DataFrame:
    split_lists = tables.read_table(spark, data_dir, "split_lists")
    train_df, holdout_df = splitting.split_train_holdout(
        _read_readings_with_health_code(spark, data_dir), split_lists
    )
    scaler = InputScaler.fit(labelled(train_df), inputs)
    query_df, reference_df = (
        scaler.with_inputs(df, centred=False) for df in (holdout_df, labelled(train_df))
    )
    return neighbours.find_nearest_neighbours(
        query_df, reference_df, N_NEIGHBOURS, search_reach
    )


def knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uniform and distance-weighted holdout predictions using exact k-NN (k=5) on the key sensors."""
    return _find_holdout_neighbours(
        spark, data_dir, KEY_SENSORS, neighbours.EXACT_REACH
    ).selectExpr(
        ROW_ID,
        ENGINE,
        f"sqrt(array_max({NEIGHBOURS}.squared_distance)) AS farthest_distance",
        f"{neighbours.uniform_estimate()} AS uniform_rul",
        f"{neighbours.distance_estimate()} AS weighted_rul",
    )


def approx_knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions using approximate k-NN (k=5) on all features."""
    return _find_holdout_neighbours(
        spark, data_dir, MODEL_INPUTS, neighbours.APPROXIMATE_REACH
    ).selectExpr(
        ROW_ID,
        ENGINE,
        f"{NEIGHBOURS}.{ROW_ID} AS neighbour_ids",
        f"{neighbours.uniform_estimate()} AS {PREDICTION}",
    )


def cross_validate_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a ridge model's test MSE on each of five folds, along with the refitted model's training RMSE.

    Writes the refitted model's full training metrics to ``refit.json``.
    """
    with _build_cv_training_set(spark, data_dir) as data:
        model, cv_result = tuning.fit_and_validate(data, FAMILIES["ridge"].default)
    refit_metrics = comparison.accuracy(
        model.transform(_read_readings_with_health_code(spark, data_dir))
    )
    logger.info("Errors of the refitted ridge model: %s", refit_metrics)
    files.write_json(
        spark,
        files.join(
            resolve_output_dir(spark, output_dir, "cross_validate_ridge"), "refit.json"
        ),
        refit_metrics,
    )
    summary_metrics = (cv_result.mean_mse, cv_result.std_mse, refit_metrics["rmse"])
    return literal_table(
        spark,
        [
            (fold_no, fold.n_test, fold.test_mse, *summary_metrics)
            for fold_no, fold in enumerate(cv_result.folds)
        ],
        "fold_no int, n_test bigint, mse double, cv_mean double, cv_std double, refit_rmse double",
    )


def _search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    family: str,
    n_draws: int = tuning.DEFAULT_DRAWS,
) -> list[tuning.CrossValidationResult]:
    """Tune a family on all labelled readings, saving the best model as ``model`` and all scores as ``search.json``.

    Rerunning with the same output directory resumes from the trials in ``journal``.
    """
    resolved_dir = resolve_output_dir(spark, output_dir, f"{family}_search")
    with _build_cv_training_set(spark, data_dir) as data:
        journal = Journal(data, files.join(resolved_dir, JOURNAL_FOLDER))
        search_result = tuning.tune(
            data,
            FAMILIES[family].default,
            FAMILIES[family].space,
            SearchSettings(n_draws),
            journal,
        )
        search_result.model.save(spark, files.join(resolved_dir, MODEL_FOLDER))
    files.write_json(
        spark, files.join(resolved_dir, "search.json"), search_result.report()
    )
    return search_result.candidates


def grid_search_elastic_net(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate every ``alpha`` and ``l1_ratio`` pair. Saves the best model and ``search.json``."""
    rows = []
    for rank, result in enumerate(_search(spark, data_dir, output_dir, "elastic_net")):
        train_mse = float(np.mean([fold.train_mse for fold in result.folds]))
        rows.append(
            (
                result.settings.alpha,
                result.settings.l1_ratio,
                result.mean_mse,
                train_mse,
                rank == 0,
            )
        )
    schema = "alpha double, l1_ratio double, cv_mse double, train_mse double, is_best boolean"
    return literal_table(spark, rows, schema)


def _build_candidate_ranking(
    spark: SparkSession,
    results: Sequence[tuning.CrossValidationResult],
    setting_types: Mapping[str, str],
) -> DataFrame:
    rows = []
    for rank, result in enumerate(results, 1):
        settings = [getattr(result.settings, name) for name in setting_types]
        rows.append(
            (
                rank,
                *settings,
                sum(fold.n_test for fold in result.folds),
                result.mean_mse,
            )
        )
    fields = ", ".join(
        f"{name} {data_type}" for name, data_type in setting_types.items()
    )
    return literal_table(
        spark, rows, f"rank_no int, {fields}, n_readings bigint, cv_mse double"
    )


def random_search_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_draws: int = tuning.DEFAULT_DRAWS,
) -> DataFrame:
    """Rank randomly sampled boosting hyperparameters by cross-validation. Saves the best model and ``search.json``."""
    if n_draws < MIN_SEARCH_DRAWS:
        raise ValueError(
            f"A search needs at least {MIN_SEARCH_DRAWS} draws, got {n_draws}"
        )
    setting_types = {
        "n_trees": "int",
        "learning_rate": "double",
        "max_depth": "int",
        "min_split": "int",
        "min_leaf": "int",
    }
    return _build_candidate_ranking(
        spark,
        _search(spark, data_dir, output_dir, "gradient_boosting", n_draws),
        setting_types,
    )


def grid_search_knn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank every ``k`` and ``weighting`` pair by cross-validation. Saves the best model and ``search.json``."""
    return _build_candidate_ranking(
        spark,
        _search(spark, data_dir, output_dir, "knn"),
        {"k": "int", "weighting": "string"},
    )


def backtest_expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a ridge model on five expanding-window folds of each engine's readings."""
    return experiments.backtest(
        _read_readings_with_health_code(spark, data_dir), MODEL_INPUTS
    )


def lookahead_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy gained from the health state and lookahead features, which are unavailable at inference."""
    inference_cols = [*SENSORS, CYCLE]
    lookahead_cols = ["engine_max_cycle", "cycle_percentage"]
    feature_sets = {
        "sensors": inference_cols,
        "with_state": [*inference_cols, HEALTH_CODE],
        "with_lookahead": [*inference_cols, *lookahead_cols],
        "with_both": [*inference_cols, HEALTH_CODE, *lookahead_cols],
    }
    readings = _read_readings_with_health_code(spark, data_dir).select(
        ROW_ID, ENGINE, LABEL, *feature_sets["with_state"]
    )
    features_df = features.with_life_fraction(
        features.build_engine_history(readings), for_passes=True
    ).result()
    train_df, holdout_df = splitting.split_train_holdout(
        labelled(features_df), tables.read_table(spark, data_dir, "split_lists")
    )
    return experiments.compare_input_sets(train_df, holdout_df, feature_sets)


def write_feature_importance(
    spark: SparkSession, models: Mapping[str, Model], output_dir: str
) -> DataFrame:
    """Each model's inputs ranked by importance. Also written as ``feature_importance.json``."""
    importances_by_model = {
        name: dict(
            sorted(model.importances().items(), key=lambda item: (-item[1], item[0]))
        )
        for name, model in models.items()
    }
    files.write_json(
        spark, files.join(output_dir, "feature_importance.json"), importances_by_model
    )
    rows = [
        (name, *item, rank)
        for name, importances in importances_by_model.items()
        for rank, item in enumerate(importances.items(), 1)
    ]
    return literal_table(
        spark, rows, "model_name string, feature string, importance double, rank_no int"
    )


def feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return feature importances for a random forest and a ridge model fitted on all labelled readings."""
    with TrainingSet(
        _read_readings_with_health_code(spark, data_dir), MODEL_INPUTS
    ) as data:
        models = {
            name: FAMILIES[name].default.fit(data)
            for name in ("random_forest", "ridge")
        }
    return write_feature_importance(
        spark, models, resolve_output_dir(spark, output_dir, "feature_importance")
    )
