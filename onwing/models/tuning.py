"""Cross-validation and hyperparameter search."""

from __future__ import annotations

import logging
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cache, partial
from itertools import batched, product

import numpy as np

from onwing import cluster
from onwing.models.base import (
    TESTED,
    TRIAL,
    FoldScore,
    Model,
    Regressor,
    Trial,
    grouped,
)
from onwing.models.data import TrainingSet
from onwing.models.journal import Journal
from onwing.models.scorers import FROM_SUMS, SCORE, Scorer, name_of, resolve
from onwing.operators.metrics import with_residual
from onwing.operators.skew import collect_at_most
from onwing.sources.scratch import materialize_as_parquet, short_lived_checkpoints

logger = logging.getLogger(__name__)

DEFAULT_DRAWS = 50

_MAX_CANDIDATES_PER_BATCH = 64
_FEWEST_BATCHES_AT_ONCE = 2
_MOST_BATCHES_AT_ONCE = 64


@dataclass(frozen=True)
class SearchSettings:
    """The maximum number of candidates to sample in a random search, and the scorer used to rank them.

    See :func:`onwing.models.scorers.resolve` for the ways to specify a scorer.
    """

    n_draws: int = DEFAULT_DRAWS
    scorer: str | Scorer = "mse"
    seed: int = 42

    def __post_init__(self) -> None:
        resolve(self.scorer)


@dataclass(frozen=True)
class SearchSpace:
    """The values to try for each hyperparameter, using grid search if ``exhaustive`` and random search otherwise."""

    options: Mapping[str, Sequence]
    exhaustive: bool = False

    def candidates(
        self, base: Regressor, n_draws: int = DEFAULT_DRAWS, seed: int = 42
    ) -> list[Regressor]:
        combinations = list(product(*self.options.values()))
        if not self.exhaustive and n_draws < len(combinations):
            combinations = random.Random(seed).sample(combinations, n_draws)
        return [
            replace(base, **dict(zip(self.options, values))) for values in combinations
        ]


@dataclass(frozen=True)
class CrossValidationResult:
    """The per-fold scores of one candidate."""

    settings: Regressor
    folds: list[FoldScore]

    @property
    def mean_mse(self) -> float:
        return float(np.mean([fold.test_mse for fold in self.folds]))

    @property
    def std_mse(self) -> float:
        return float(np.std([fold.test_mse for fold in self.folds]))

    @property
    def mean_train_mse(self) -> float:
        return float(np.mean([fold.train_mse for fold in self.folds]))

    def report(self) -> dict:
        return {**asdict(self), "cv_mean": self.mean_mse, "cv_std": self.std_mse}


@dataclass(frozen=True)
class Tuning:
    """The refitted best model and the candidates from best to worst; on failure, a default model and the error."""

    model: Model
    candidates: list[CrossValidationResult]
    error: str | None = None

    def report(self) -> dict:
        candidates = [candidate.report() for candidate in self.candidates]
        return {
            "best_settings": asdict(self.model.settings),
            "candidates": candidates,
            "error": self.error,
        }


def cross_validate(
    data: TrainingSet,
    candidates: Sequence[Regressor],
    scorers: Sequence[str | Scorer] = (),
    journal: Journal | None = None,
) -> list[CrossValidationResult]:
    """Score candidates of one model family on each fold of the training set, after fitting on the other folds.

    Candidates that share computation are batched, and batches run concurrently up to the cluster's capacity. With a
    ``journal``, each batch is persisted as soon as it completes, and trials already recorded are skipped.
    """
    custom_scorers = [scorer for scorer in scorers if isinstance(scorer, Scorer)]
    with_mae = "mae" in scorers
    trials = _build_trials(data, candidates)

    def has_required_metrics(score: FoldScore) -> bool:
        has_custom_scores = all(
            scorer.name in score.test_scores for scorer in custom_scorers
        )
        return has_custom_scores and (score.test_mae is not None or not with_mae)

    def run_batch(batch: Sequence[Trial]) -> dict[Trial, FoldScore]:
        regressor_cls = type(batch[0].settings)
        batch_scores = (
            _apply_scorers(data, batch, custom_scorers)
            if custom_scorers
            else regressor_cls.score_trials(data, batch, with_mae)
        )
        if journal:
            journal.record(dict(zip(batch, batch_scores)))
        return dict(zip(batch, batch_scores))

    scores = (
        {
            trial: score
            for trial, score in journal.scores(trials)
            if has_required_metrics(score)
        }
        if journal
        else {}
    )
    if scores:
        logger.info("%d of %d trials are finished already", len(scores), len(trials))
    trial_groups = grouped(
        (trial for trial in trials if trial not in scores),
        lambda trial: trial.settings.kinship,
    )
    batches = [
        batch
        for group in trial_groups
        for batch in batched(group, _MAX_CANDIDATES_PER_BATCH * len(data.folds))
    ]
    parallelism = max(
        _FEWEST_BATCHES_AT_ONCE,
        min(cluster.task_slots(data.spark) // data.n_shards, _MOST_BATCHES_AT_ONCE),
    )
    for batch_scores in cluster.map_concurrently(
        data.spark, run_batch, batches, parallelism
    ):
        scores |= batch_scores
    return [
        CrossValidationResult(
            candidate, [scores[Trial(candidate, fold)] for fold in data.folds]
        )
        for candidate in candidates
    ]


def _apply_scorers(
    data: TrainingSet, trials: Sequence[Trial], scorers: Sequence[Scorer]
) -> list[FoldScore]:
    """Temporarily materialize the trials' predictions and evaluate every scorer on them."""
    with short_lived_checkpoints():
        predictions_df = materialize_as_parquet(
            trials[0].settings.estimate_trials(data, trials)
        )
        base_scores = FoldScore.of_estimates(predictions_df)
        custom_scores = {}
        for scorer in scorers:
            scores_df = scorer.measure(with_residual(predictions_df), [TRIAL, TESTED])
            scores_df = scores_df.selectExpr(
                f"struct({TRIAL}, {TESTED})", f"double({SCORE})"
            )
            custom_scores[scorer.name] = dict(
                collect_at_most(scores_df, 2 * len(trials), f"rows from {scorer.name}")
            )

    def get_scores(trial_no: int, is_test: bool) -> dict[str, float | None]:
        return {
            name: scores.get((trial_no, is_test))
            for name, scores in custom_scores.items()
        }

    return [
        replace(
            score,
            test_scores=get_scores(trial_no, True),
            train_scores=get_scores(trial_no, False),
        )
        for trial_no, score in enumerate(base_scores)
    ]


def fit_and_validate(
    data: TrainingSet, settings: Regressor
) -> tuple[Model, CrossValidationResult]:
    """Cross-validate one candidate and fit it on the full training set in the same passes."""
    *fold_predictors, final_predictor = settings.fit_trials(
        data, [*_build_trials(data, [settings]), Trial(settings)]
    )
    scores = settings.predictor_type.score_folds(data, fold_predictors, data.folds)
    return Model(settings, data.scaler, final_predictor), CrossValidationResult(
        settings, scores
    )


def _build_trials(data: TrainingSet, candidates: Sequence[Regressor]) -> list[Trial]:
    if len(data.folds) < 2:
        raise ValueError(
            "Cross-validation needs a training set with at least two folds"
        )
    return [Trial(settings, fold) for settings in candidates for fold in data.folds]


def tune(
    data: TrainingSet,
    default: Regressor,
    space: SearchSpace,
    search: SearchSettings = SearchSettings(),
    journal: Journal | None = None,
) -> Tuning:
    """Run a hyperparameter search with a single scorer. See :func:`tune_per_scorer`."""
    candidates = space.candidates(default, search.n_draws, search.seed)
    (result,) = tune_per_scorer(
        data, default, candidates, [search.scorer], journal
    ).values()
    return result


def tune_per_scorer(
    data: TrainingSet,
    default: Regressor,
    candidates: Sequence[Regressor],
    scorers: Sequence[str | Scorer],
    journal: Journal | None = None,
) -> dict[str, Tuning]:
    """Cross-validate the candidates once, then refit the one with the lowest mean score per scorer, keyed by name.

    Ties go to the earliest candidate, and null or NaN means rank last. If a scorer's search fails, it falls back to
    the default settings and the error is recorded; the other scorers are not affected.
    """
    scorers_by_name = {name_of(scorer): scorer for scorer in map(resolve, scorers)}
    if len(scorers_by_name) < len(scorers):
        raise ValueError("Every scorer needs a name of its own")

    @cache
    def refit(settings: Regressor) -> Model:
        return journal.refit(settings) if journal else settings.fit(data)

    def tune_with_fallback(names: Sequence[str]) -> dict[str, Tuning]:
        try:
            results = cross_validate(
                data, candidates, [scorers_by_name[name] for name in names], journal
            )
            rankings = {
                name: sorted(
                    results,
                    key=partial(_candidate_sort_key, data, scorers_by_name[name]),
                )
                for name in names
            }
            return {
                name: Tuning(refit(ranked[0].settings), ranked)
                for name, ranked in rankings.items()
            }
        except Exception as error:
            if len(names) > 1:
                return {name: tune_with_fallback([name])[name] for name in names}
            logger.exception(
                "Tuning %s by %s failed; fitting its default settings",
                type(default).__name__,
                *names,
            )
            return {names[0]: Tuning(refit(default), [], describe_error(error))}

    return tune_with_fallback(list(scorers_by_name))


def get_held_out_scores(
    data: TrainingSet, scorer: str | Scorer, result: CrossValidationResult
) -> np.ndarray:
    """Return a candidate's held-out score on each fold for the given scorer, with NaN for null."""
    if isinstance(scorer, Scorer):
        return np.array([fold.test_scores[scorer.name] for fold in result.folds], float)
    variances = [data.fold_summary(fold).std ** 2 for fold in data.folds]
    return np.array(list(map(FROM_SUMS[scorer], result.folds, variances)), float)


def _candidate_sort_key(
    data: TrainingSet, scorer: str | Scorer, result: CrossValidationResult
) -> tuple[bool, float]:
    mean = get_held_out_scores(data, scorer, result).mean()
    return math.isnan(mean), mean


def describe_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"
