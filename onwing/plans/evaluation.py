"""Evaluate models from their stored predictions and label failure risk using the best model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit

from onwing.functions.risk import RiskCurve
from onwing.functions.telemetry import with_health_code
from onwing.operators import density, fleet, metrics, residuals
from onwing.schema import CYCLE, ENGINE, HEALTH_CODE, LABEL, MODEL, PREDICTION, ROW_ID
from onwing.sources import files, run_archive, tables
from onwing.sources.scratch import materialize, resolve_output_dir
from onwing.sources.tables import read_table

logger = logging.getLogger(__name__)

RESULTS_FILE = "evaluation_results.json"
RISK_FILE = "failure_risk.csv"

REPORTED_DECIMALS = 4
PREVIEW_ROWS = 10


def _read_predictions_and_readings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "predictions"), read_table(
        spark, data_dir, "readings"
    )


def _load_prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pair_predictions(*_read_predictions_and_readings(spark, data_dir))


def _materialize_prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the prediction-label pairs so that queries that reuse them run the large join only once."""
    return materialize(_load_prediction_pairs(spark, data_dir))


def write_leaderboard(leaderboard: DataFrame, folder: str) -> None:
    """Write ``leaderboard.csv`` in rank order, with the scores rounded for reading."""
    rounded = leaderboard.withColumns(
        {
            name: F.round(name, REPORTED_DECIMALS)
            for name in tables.get_double_columns(leaderboard)
        }
    )
    tables.write_csv(
        rounded.orderBy(asc_nulls_last("rank_no")), folder, "leaderboard.csv"
    )


def write_risk_table(
    model_predictions: DataFrame, folder: str, curve: RiskCurve = RiskCurve()
) -> DataFrame:
    """Write one model's predictions with their risk to ``failure_risk.csv``, and a preview to ``risk_report.json``."""
    risk_table = fleet.label_risk(
        model_predictions.select(ROW_ID, ENGINE, CYCLE, LABEL, MODEL, PREDICTION), curve
    )
    tables.write_csv(risk_table, folder, RISK_FILE)
    report = {
        "status_counts": dict(risk_table.groupBy("health_status").count().collect()),
        "first_rows": [
            row.asDict() for row in risk_table.orderBy(ROW_ID).take(PREVIEW_ROWS)
        ],
    }
    logger.info("Readings per health status: %s", report["status_counts"])
    files.write_json(
        model_predictions.sparkSession, files.join(folder, "risk_report.json"), report
    )
    return risk_table


def get_best_model_predictions(
    predictions: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return all valid predictions, labelled or not, from the model with the lowest error."""
    matched = materialize(
        metrics.join_readings(predictions, readings, keep=[ENGINE, CYCLE])
    )
    return matched.where(
        col(MODEL) == lit(metrics.best_model(metrics.with_residual(matched)))
    )


def label_failure_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    curve: RiskCurve = RiskCurve(),
) -> DataFrame:
    """Label the best model's predictions with a failure risk, health status and risk category."""
    best_predictions = get_best_model_predictions(
        *_read_predictions_and_readings(spark, data_dir)
    )
    return write_risk_table(
        best_predictions,
        resolve_output_dir(spark, output_dir, "label_failure_risk"),
        curve,
    )


def prediction_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each model's predictions align with the readings; metrics are only comparable if they do."""
    return metrics.audit_alignment(*_read_predictions_and_readings(spark, data_dir))


def evaluation_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The models ranked by error, with every measure. Also written as ``leaderboard.csv``."""
    leaderboard = metrics.leaderboard(
        _materialize_prediction_pairs(spark, data_dir)
    ).withColumnRenamed("within_pct", "within_5_pct")
    write_leaderboard(
        leaderboard, resolve_output_dir(spark, output_dir, "evaluation_leaderboard")
    )
    return leaderboard


def directional_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each model overestimates, underestimates and is within five cycles of the label."""
    return metrics.compute_directional_accuracy(_load_prediction_pairs(spark, data_dir))


def residual_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's residual distribution, with a 95% confidence interval for its bias."""
    return residuals.describe_residuals(_load_prediction_pairs(spark, data_dir))


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 95% prediction intervals, whether each covers its label, and each model's coverage rate."""
    intervals = metrics.with_coverage(
        metrics.with_intervals(_materialize_prediction_pairs(spark, data_dir))
    )
    return intervals.select(
        MODEL,
        ROW_ID,
        LABEL,
        PREDICTION,
        "interval_low",
        "interval_high",
        "covered",
        "coverage_pct",
    )


def error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles of each model's absolute error."""
    return metrics.compute_error_quantiles(
        _materialize_prediction_pairs(spark, data_dir)
    )


def approx_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate absolute error percentiles per model and health code in a single pass."""
    predictions, readings = _read_predictions_and_readings(spark, data_dir)
    pairs = metrics.pair_predictions(
        predictions, with_health_code(readings), keep=[HEALTH_CODE]
    )
    return metrics.approximate_error_quantiles(pairs, [MODEL, HEALTH_CODE])


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each model's residuals."""
    return density.compute_histogram(
        _materialize_prediction_pairs(spark, data_dir), [MODEL], metrics.RESIDUAL
    )


def residual_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of each model's residuals against predicted and actual remaining useful life (RUL)."""
    return residuals.residual_grid(_materialize_prediction_pairs(spark, data_dir))


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot data per model; normally distributed residuals lie on the fitted line."""
    return residuals.normal_plot(_materialize_prediction_pairs(spark, data_dir))


def errors_by_lifecycle_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics and bias by stage of the engine's observed lifecycle."""
    return metrics.compute_errors_by_stage(
        *_read_predictions_and_readings(spark, data_dir)
    )


def training_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The successful models of each archived training run, ranked. Also written as ``training_leaderboard.csv``."""
    results = run_archive.training_results(read_table(spark, data_dir, "run_archive"))
    folder = resolve_output_dir(spark, output_dir, "training_leaderboard")
    path = tables.write_csv(results, folder, "training_leaderboard.csv")
    return tables.read_csv(spark, path, results.schema, multi_line=True)


def evaluation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's test metrics per archived evaluation run, to track accuracy over time."""
    return run_archive.evaluation_results(
        read_table(spark, data_dir, "run_archive")
    ).drop("entry_no")
