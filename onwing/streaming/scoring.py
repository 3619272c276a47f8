"""Streaming risk scoring and model error monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from onwing.functions import sql
from onwing.functions.risk import RiskCurve
from onwing.models.stored import read_linear_models
from onwing.operators import fleet, metrics
from onwing.operators.metrics import RESIDUAL
from onwing.schema import ENGINE, LABEL, MODEL, PREDICTION, ROW_ID, SENSORS
from onwing.sources import files, tables
from onwing.sources.scratch import cached, resolve_output_dir
from onwing.sources.tables import table_path
from onwing.streaming.runtime import (
    StreamSettings,
    create_streaming_session,
    read_stream,
    run_foreach_batch,
    run_stream,
)
from onwing.streaming.upserts import UpsertTable

DEPLOYED_MODEL = "ridge_v2"

_DAILY_MODEL_KEY = [MODEL, "score_date"]
_ERROR_AGGREGATES = {
    "n": "count(*)",
    "squared_error": f"sum({RESIDUAL} * {RESIDUAL})",
    "absolute_error": f"sum(abs({RESIDUAL}))",
    "error": f"sum({RESIDUAL})",
    "n_over": metrics.METRIC_EXPRS["n_over"],
}


def run_risk_scoring(
    spark: SparkSession,
    readings_path: str,
    terms_path: str,
    output_dir: str,
    model_name: str = DEPLOYED_MODEL,
    curve: RiskCurve = RiskCurve(),
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Score each incoming reading with a saved linear model and append it to the ``risk`` table exactly once.

    Raises ``LookupError`` before the stream starts if the model has no saved terms.
    """
    spark = create_streaming_session(spark)
    terms = tables.read_with_schema(spark, terms_path, "model_terms").where(
        col(MODEL) == model_name
    )
    (model,) = read_linear_models(terms, SENSORS) or [None]
    if model is None:
        raise LookupError(f"Cannot use model {model_name}: {terms_path} lacks it")
    readings = tables.nullify_non_finite(
        read_stream(spark, readings_path, "readings", settings)
    )
    scored_df = model.with_prediction(readings, PREDICTION)
    risk_df = fleet.label_risk(scored_df, curve).withColumn(
        "risk_pct", curve.percent(col(PREDICTION))
    )
    output_df = risk_df.select(
        ROW_ID, ENGINE, PREDICTION, "risk_pct", "risk_category", "health_status"
    )

    path = files.join(output_dir, "risk")
    run_stream(
        output_df.writeStream.format("parquet").option("path", path),
        output_dir,
        settings,
    )
    return spark.read.schema(output_df.schema).parquet(path)


def run_error_monitor(
    spark: SparkSession,
    predictions_path: str,
    readings_path: str,
    output_dir: str,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain error sums per model and day in the ``daily_errors`` table and return the derived metrics.

    The stream-stream join emits each prediction-label pair once, as soon as both sides arrive, so a batch only
    increments the stored sums. There is no watermark, since a label may arrive arbitrarily late.
    """
    spark = create_streaming_session(spark)
    predictions = metrics.filter_finite_predictions(
        read_stream(spark, predictions_path, "predictions", settings)
    )
    predictions = predictions.selectExpr(
        MODEL, ROW_ID, PREDICTION, "date(scored_at) AS score_date"
    )
    labels = (
        read_stream(spark, readings_path, "readings", settings)
        .select(ROW_ID, LABEL)
        .dropna()
    )
    residuals = metrics.with_residual(
        predictions.dropDuplicates([MODEL, ROW_ID]).join(labels, ROW_ID)
    )
    daily_table = UpsertTable(
        spark,
        files.join(output_dir, "daily_errors"),
        _aggregate_daily_errors(residuals).schema,
        _DAILY_MODEL_KEY,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_daily_errors(batch_df)) as batch_sums:
            partial_sums = daily_table.read(
                before=batch_id, only=batch_sums.select(*_DAILY_MODEL_KEY)
            ).unionByName(batch_sums)
            daily_table.upsert(
                partial_sums.groupBy(*_DAILY_MODEL_KEY).agg(
                    *[F.sum(name).alias(name) for name in _ERROR_AGGREGATES]
                ),
                batch_id,
            )

    run_foreach_batch(residuals, process_batch, output_dir, settings)
    return daily_table.read().selectExpr(
        *_DAILY_MODEL_KEY,
        "n",
        "sqrt(squared_error / n) AS rmse",
        "absolute_error / n AS mae",
        "error / n AS bias",
        "n_over",
    )


def _aggregate_daily_errors(residuals: DataFrame) -> DataFrame:
    return residuals.groupBy(*_DAILY_MODEL_KEY).agg(
        *sql.alias_expressions(_ERROR_AGGREGATES)
    )


def stream_score_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every reading's failure risk with the deployed model. See :func:`run_risk_scoring`."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_score_risk")
    return run_risk_scoring(
        spark,
        table_path(data_dir, "readings"),
        table_path(data_dir, "model_terms"),
        job_dir,
    )


def stream_model_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's daily errors from all available predictions and labels. See :func:`run_error_monitor`."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_model_errors")
    return run_error_monitor(
        spark,
        table_path(data_dir, "predictions"),
        table_path(data_dir, "readings"),
        job_dir,
    )
