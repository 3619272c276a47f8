"""Hyperparameter tuning with custom scorers."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from onwing.functions.telemetry import with_health_code
from onwing.models import tuning
from onwing.models.catalog import select_families
from onwing.models.data import TrainingSet, labelled
from onwing.models.journal import Journal
from onwing.models.scorers import ASYMMETRIC_SCORE, TAIL_ERROR, Scorer, as_scorer
from onwing.operators.folds import FOLD, N_FOLDS, with_consecutive_folds
from onwing.operators.skew import literal_table
from onwing.plans.training import JOURNAL_FOLDER, MODELS_FOLDER
from onwing.sources import files, split_files, tables
from onwing.sources.scratch import resolve_output_dir

_SCORES_SCHEMA = (
    f"scorer string, settings string, {FOLD} int, n_test bigint, test_score double, train_score double, "
    "cv_mean double, cv_std double, is_best boolean"
)


def run_scorer_search(
    spark: SparkSession,
    readings_path: str,
    output_dir: str,
    scorers: Sequence[str | Scorer],
    family: str = "ridge",
    grid: Mapping[str, Sequence] | None = None,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Cross-validate a model family's candidates once and select the best candidate for each scorer.

    Candidates are all combinations of the values in ``grid``, which defaults to the family's search space. Returns one
    row per scorer, candidate and fold, with the test and training scores, the mean and standard deviation of the test
    scores, and an ``is_best`` flag. Each scorer's best candidate is refitted on all labelled readings and saved to
    ``models/SCORER``. A failed scorer produces no rows: its model uses the default settings and its error is recorded
    in ``search.json``. Rerunning with the same output directory resumes from the trials in ``journal``.
    """
    (model_family,) = select_families([family]).values()
    space = tuning.SearchSpace(grid, exhaustive=True) if grid else model_family.space
    resolved_scorers = list(map(as_scorer, scorers))
    rows = []
    readings = labelled(with_health_code(tables.read_telemetry(spark, readings_path)))
    with TrainingSet(
        with_consecutive_folds(readings, n_folds),
        split_files.get_feature_columns(readings),
    ) as data:
        journal = Journal(data, files.join(output_dir, JOURNAL_FOLDER))
        search_results = tuning.tune_per_scorer(
            data,
            model_family.default,
            space.candidates(model_family.default),
            resolved_scorers,
            journal,
        )
        for scorer in resolved_scorers:
            search_results[scorer.name].model.save(
                spark, files.join(output_dir, MODELS_FOLDER, scorer.name)
            )
            for rank, result in enumerate(search_results[scorer.name].candidates):
                candidate_key = scorer.name, json.dumps(
                    {name: getattr(result.settings, name) for name in space.options}
                )
                test_scores = tuning.get_held_out_scores(data, scorer, result)
                cv_summary = (
                    float(test_scores.mean()),
                    float(test_scores.std()),
                    rank == 0,
                )
                for fold, fold_result in zip(data.folds, result.folds):
                    scores = (
                        fold_result.test_scores[scorer.name],
                        fold_result.train_scores[scorer.name],
                    )
                    rows.append(
                        (*candidate_key, fold, fold_result.n_test, *scores, *cv_summary)
                    )
    reports = {
        name: search_result.report() for name, search_result in search_results.items()
    }
    files.write_json(spark, files.join(output_dir, "search.json"), reports)
    return literal_table(spark, rows, _SCORES_SCHEMA)


def search_with_scorer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the ridge penalty separately for the asymmetric score and the tail error. See :func:`run_scorer_search`."""
    resolved_dir = resolve_output_dir(spark, output_dir, "search_with_scorer")
    scores = run_scorer_search(
        spark,
        tables.table_path(data_dir, "readings"),
        resolved_dir,
        [ASYMMETRIC_SCORE, TAIL_ERROR],
    )
    return scores.selectExpr(
        "scorer",
        "from_json(settings, 'alpha double').alpha AS alpha",
        *scores.columns[2:],
    )
