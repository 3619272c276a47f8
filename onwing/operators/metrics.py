"""Evaluation metrics for remaining useful life (RUL) predictions.

Most functions take prediction-label *pairs*: rows with ``model_name``, ``reading_id``, ``rul``,
``predicted_rul`` and ``residual`` (prediction minus label). A positive residual overestimates RUL,
which is the unsafe direction. All models are evaluated together by grouping on the model name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, expr, lit, try_divide

from onwing.functions import sql
from onwing.functions.distributions import t_critical_value
from onwing.functions.telemetry import lifecycle_stage
from onwing.functions.text import UNKNOWN
from onwing.operators.ordered import with_rank
from onwing.operators.profiling import QUANTILE_ACCURACY
from onwing.operators.quantiles import compute_grouped_quantiles
from onwing.operators.skew import LookupTable
from onwing.schema import CYCLE, ENGINE, LABEL, MODEL, PREDICTION, ROW_ID

RESIDUAL = "residual"
CONFIDENCE = 0.95
ERROR_QUANTILE_LEVELS = {
    "p50_error": 0.5,
    "p75_error": 0.75,
    "p90_error": 0.9,
    "p95_error": 0.95,
    "p99_error": 0.99,
}

# Rank models by RMSE rounded to four decimals, so that floating-point noise cannot break a tie.
RANKING_ERROR = "round(rmse, 4)"


@dataclass(frozen=True)
class ErrorSettings:
    """Error tolerance in cycles, scale factors for :func:`asymmetric_score`, and the interval confidence level."""

    tolerance: float = 5.0
    under_scale: float = 13.0
    over_scale: float = 10.0
    confidence: float = CONFIDENCE

    def __post_init__(self) -> None:
        if (
            self.tolerance < 0
            or min(self.under_scale, self.over_scale) <= 0
            or not 0 < self.confidence < 1
        ):
            raise ValueError(f"Invalid error settings: {self}")


def percent_of(condition: str) -> str:
    """Return a SQL aggregate for the percentage of rows matching a condition, ignoring rows where it is null."""
    return f"100D * avg(int({condition}))"


def percent_within(tolerance: float) -> str:
    return percent_of(f"abs({RESIDUAL}) <= {sql.number(tolerance)}")


def asymmetric_score(under_scale: float, over_scale: float) -> str:
    """Return a SQL aggregate for the mean exponential penalty, which grows faster for overestimates."""
    return f"avg(expm1({RESIDUAL} / IF({RESIDUAL} < 0, -{sql.number(under_scale)}, {sql.number(over_scale)})))"


_MSE = f"avg({RESIDUAL} * {RESIDUAL})"

METRIC_EXPRS = {
    "n": "count(*)",
    "mse": _MSE,
    "rmse": f"sqrt({_MSE})",
    "mae": f"avg(abs({RESIDUAL}))",
    "r2": f"IF({sql.is_constant(LABEL)}, NULL, 1 - try_divide({_MSE}, var_pop({LABEL})))",
    # Standard MAPE divides by machine epsilon where the label is 0, which hugely inflates the result.
    "mape": f"100 * avg(abs({RESIDUAL}) / greatest(abs(double({LABEL})), {sql.number(2.0**-52)}))",
    "mape_nonzero": f"100 * avg(try_divide(abs({RESIDUAL}), abs(double({LABEL}))))",
    "n_zero_labels": f"count_if({LABEL} = 0)",
    "rul_score": asymmetric_score(ErrorSettings.under_scale, ErrorSettings.over_scale),
    "within_5_pct": percent_within(5),
    "n_over": f"count_if({RESIDUAL} > 0)",
    "n_under": f"count_if({RESIDUAL} < 0)",
    "n_exact": f"count_if({RESIDUAL} = 0)",
    "over_pct": percent_of(f"{RESIDUAL} > 0"),
    "under_pct": percent_of(f"{RESIDUAL} < 0"),
    "bias": sql.mean(RESIDUAL),
    "residual_std": sql.population_std(RESIDUAL),
    "residual_skewness": f"IF({sql.is_constant(RESIDUAL)}, NULL, skewness({RESIDUAL}))",
    "residual_kurtosis": f"IF({sql.is_constant(RESIDUAL)}, NULL, kurtosis({RESIDUAL}))",
}


def metric_columns(*names: str) -> list[Column]:
    """Return aggregate columns over pairs for the named metrics in ``METRIC_EXPRS``."""
    return sql.alias_expressions({name: METRIC_EXPRS[name] for name in names})


def with_residual(predictions: DataFrame) -> DataFrame:
    """Filter to labelled rows and add ``residual``."""
    return sql.assign(
        predictions.where(f"{LABEL} IS NOT NULL"), {RESIDUAL: f"{PREDICTION} - {LABEL}"}
    )


def filter_finite_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.where(f"abs({PREDICTION}) < {sql.INFINITY}")


def join_readings(
    predictions: DataFrame, readings: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join deduplicated, finite predictions to their readings, adding the label and the columns in ``keep``."""
    deduplicated = (
        filter_finite_predictions(predictions)
        .select(MODEL, ROW_ID, PREDICTION)
        .distinct()
    )
    return deduplicated.join(readings.select(ROW_ID, LABEL, *keep), ROW_ID)


def pair_predictions(
    predictions: DataFrame, readings: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    return with_residual(join_readings(predictions, readings, keep))


def best_model(pairs: DataFrame) -> str | None:
    """Return the model with the lowest RMSE, breaking ties by name, or None if ``pairs`` is empty."""
    best_row = (
        pairs.groupBy(MODEL)
        .agg(*metric_columns("rmse"))
        .orderBy(expr(RANKING_ERROR), MODEL)
        .first()
    )
    return best_row[MODEL] if best_row else None


def compute_directional_accuracy(pairs: DataFrame) -> DataFrame:
    """Compute each model's overestimate, underestimate and within-tolerance rates, and its bias direction."""
    aggregates = metric_columns(
        "n",
        "n_over",
        "n_under",
        "n_exact",
        "over_pct",
        "under_pct",
        "within_5_pct",
        "bias",
    )
    bias_label = "CASE WHEN bias > 0 THEN 'Optimistic' WHEN bias < 0 THEN 'Pessimistic' ELSE 'Neutral' END"
    return sql.assign(pairs.groupBy(MODEL).agg(*aggregates), {"bias_label": bias_label})


def compute_error_quantiles(
    pairs: DataFrame,
    keys: Sequence[str] = (MODEL,),
    names: Sequence[str] = tuple(ERROR_QUANTILE_LEVELS),
) -> DataFrame:
    """Compute ``n`` and exact absolute error quantiles per group. ``names`` are keys of ``ERROR_QUANTILE_LEVELS``."""
    errors = pairs.selectExpr(*keys, f"abs({RESIDUAL}) AS error")
    quantiles = compute_grouped_quantiles(
        errors, keys, "error", {name: ERROR_QUANTILE_LEVELS[name] for name in names}
    )
    return quantiles.withColumnRenamed("n_values", "n")


def approximate_error_quantiles(
    pairs: DataFrame, keys: Sequence[str] = (MODEL,)
) -> DataFrame:
    """Approximate :func:`compute_error_quantiles` in a single pass, with a rank error of at most 0.01%."""
    levels = sql.numbers(ERROR_QUANTILE_LEVELS.values())
    sketch = expr(
        f"percentile_approx(abs({RESIDUAL}), {levels}, {QUANTILE_ACCURACY}) AS quantiles"
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}"
        for index, name in enumerate(ERROR_QUANTILE_LEVELS)
    ]
    return (
        pairs.groupBy(*keys)
        .agg(*metric_columns("n"), sketch)
        .selectExpr(*keys, "n", *quantile_exprs)
    )


def with_intervals(pairs: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Add a prediction interval based on each model's residuals, and a ``covered`` flag if it contains the label."""
    residual_stats = pairs.groupBy(MODEL).agg(*metric_columns("n", "residual_std"))
    margin = f"{t_critical_value('n - 1', confidence)} * residual_std * sqrt(1 + 1 / n) AS _margin"
    low = f"{PREDICTION} - _margin"
    high = f"{PREDICTION} + _margin"
    interval_exprs = {
        "interval_low": low,
        "interval_high": high,
        "covered": f"{LABEL} >= {low} AND {LABEL} <= {high}",
    }
    with_margin = LookupTable.of(residual_stats.selectExpr(MODEL, margin)).attach_to(
        pairs, [MODEL]
    )
    return sql.assign(with_margin, interval_exprs).drop("_margin")


def with_coverage(intervals: DataFrame) -> DataFrame:
    """Add ``coverage_pct``, the percentage of each model's intervals that contain the label."""
    coverage = intervals.groupBy(MODEL).agg(
        expr(f"{percent_of('covered')} AS coverage_pct")
    )
    return LookupTable.of(coverage).attach_to(intervals, [MODEL])


def rank_models(scores: DataFrame, tie_breakers: Sequence[str] = (MODEL,)) -> DataFrame:
    return sql.assign(
        with_rank(scores, [RANKING_ERROR, *tie_breakers]), {"rank_no": "int(rank_no)"}
    )


def leaderboard(
    pairs: DataFrame, settings: ErrorSettings = ErrorSettings()
) -> DataFrame:
    """Return one ranked row per model with the full set of error metrics. Scans ``pairs`` four times."""
    accuracy_metrics = ("n", "rmse", "mae", "r2", "mape", "mape_nonzero", "rul_score")
    direction_metrics = ("within_pct", "over_pct", "under_pct", "bias")
    all_exprs = METRIC_EXPRS | {
        "rul_score": asymmetric_score(settings.under_scale, settings.over_scale),
        "within_pct": percent_within(settings.tolerance),
        "coverage_pct": percent_of("covered"),
    }
    agg_exprs = {
        name: all_exprs[name]
        for name in (
            *accuracy_metrics,
            *direction_metrics,
            "residual_std",
            "coverage_pct",
        )
    }
    scores = (
        with_intervals(pairs, settings.confidence)
        .groupBy(MODEL)
        .agg(*sql.alias_expressions(agg_exprs))
    )
    ranked = rank_models(
        scores.join(
            compute_error_quantiles(pairs, names=["p95_error"]).drop("n"), MODEL
        )
    )
    return ranked.select(
        MODEL,
        *accuracy_metrics,
        *direction_metrics,
        "coverage_pct",
        "p95_error",
        "residual_std",
        "rank_no",
    )


def compute_errors_by_stage(predictions: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute error metrics per model and lifecycle stage, relative to each engine's last observed cycle."""
    pairs = pair_predictions(predictions, readings, keep=[ENGINE, CYCLE])
    last_cycles = LookupTable.of_growing(
        readings.groupBy(ENGINE).agg(F.max(CYCLE).alias("last_cycle"))
    )
    stage = coalesce(lifecycle_stage(try_divide(CYCLE, "last_cycle")), lit(UNKNOWN))
    return (
        last_cycles.attach_to(pairs, [ENGINE])
        .groupBy(MODEL, stage.alias("lifecycle_stage"))
        .agg(
            *metric_columns("n"),
            count_distinct(ENGINE).alias("n_engines"),
            *metric_columns("rmse", "mae", "bias", "rul_score"),
        )
    )


def audit_alignment(predictions: DataFrame, readings: DataFrame) -> DataFrame:
    """Count each model's predictions by join outcome, and the readings that only other models scored."""
    flagged = predictions.selectExpr(
        MODEL, ROW_ID, f"{sql.finite_or_null(PREDICTION)} IS NOT NULL AS has_value"
    )
    deduplicated = flagged.groupBy(MODEL, ROW_ID, "has_value").agg(
        expr("count(*) AS copies")
    )
    joined = deduplicated.join(
        readings.selectExpr(ROW_ID, f"{LABEL} IS NOT NULL AS has_label"), ROW_ID, "left"
    )
    n_scored = readings.join(
        predictions.select(ROW_ID).distinct(), ROW_ID, "left_semi"
    ).count()
    count_exprs = {
        "n_rows": "sum(copies)",
        "n_repeated": "sum(copies - 1)",
        "n_orphans": "count_if(has_label IS NULL)",
        "n_no_value": "count_if(has_label IS NOT NULL AND NOT has_value)",
        "n_no_label": "count_if(has_value AND NOT has_label)",
        "n_usable": "count_if(has_value AND has_label)",
        "n_unscored": f"{n_scored}L - count(has_label)",
    }
    audit = joined.groupBy(MODEL).agg(*sql.alias_expressions(count_exprs))
    return sql.assign(audit, {"aligned": "n_orphans = 0 AND n_unscored = 0"})
