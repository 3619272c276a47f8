"""Streaming jobs that maintain the fleet table and daily alert counts from the forecast feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from onwing.functions import sql
from onwing.operators import fleet
from onwing.schema import ENGINE, PREDICTION
from onwing.sources import files
from onwing.sources.scratch import cached, resolve_output_dir
from onwing.sources.tables import table_path
from onwing.streaming.runtime import (
    StreamSettings,
    create_streaming_session,
    read_stream,
    run_foreach_batch,
)
from onwing.streaming.upserts import UpsertTable

_DAILY_ALERT_KEY = ["alert_date", "alert_name"]


def run_fleet_upsert(
    spark: SparkSession,
    forecasts_path: str,
    output_dir: str,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Upsert each engine's latest forecast into the ``fleet`` table, regardless of arrival order."""
    spark = create_streaming_session(spark)
    assessed_df = fleet.with_urgency(
        fleet.with_risk(read_stream(spark, forecasts_path, "forecasts", settings))
    )
    updates_df = assessed_df.select(
        ENGINE,
        "forecast_id",
        "issued_at",
        "cycles",
        PREDICTION,
        "risk_pct",
        "risk_category",
        "priority",
        "days_until_failure",
    )
    table = UpsertTable(
        spark,
        files.join(output_dir, "fleet"),
        updates_df.schema,
        [ENGINE],
        fleet.FORECAST_VERSION,
    )
    run_foreach_batch(updates_df, table.upsert, output_dir, settings)
    return table.read()


def run_daily_alerts(
    spark: SparkSession,
    forecasts_path: str,
    output_dir: str,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain the ``daily_alerts`` table: daily counts of the forecasts and engines that triggered each rule.

    Structured Streaming does not support distinct counts, so the job aggregates per engine into ``engine_alerts``
    and recomputes the days affected by each batch from there. There is no watermark, since late rows always count.
    """
    spark = create_streaming_session(spark)
    risk_df = fleet.with_risk(read_stream(spark, forecasts_path, "forecasts", settings))
    alerts = fleet.evaluate_alert_rules(risk_df).selectExpr(
        "forecast_id", "date(issued_at) AS alert_date", "alert_name", ENGINE, PREDICTION
    )
    engine_alerts = alerts.dropDuplicates(["forecast_id", "alert_name"]).groupBy(
        *_DAILY_ALERT_KEY, ENGINE
    )
    engine_alerts = engine_alerts.agg(
        expr("count(*) AS n_forecasts"), F.min(PREDICTION).alias("lowest_rul")
    )

    engine_table = UpsertTable(
        spark,
        files.join(output_dir, "engine_alerts"),
        engine_alerts.schema,
        [*_DAILY_ALERT_KEY, ENGINE],
    )
    daily_table = UpsertTable(
        spark,
        files.join(output_dir, "daily_alerts"),
        _aggregate_daily_alerts(engine_alerts).schema,
        _DAILY_ALERT_KEY,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            engine_table.upsert(batch_df, batch_id)
            daily_table.upsert(
                _aggregate_daily_alerts(
                    engine_table.read(
                        before=batch_id + 1, only=batch_df.select(*_DAILY_ALERT_KEY)
                    )
                ),
                batch_id,
            )

    run_foreach_batch(
        engine_alerts, process_batch, output_dir, settings, output_mode="update"
    )
    return daily_table.read()


def _aggregate_daily_alerts(engine_alerts: DataFrame) -> DataFrame:
    agg_exprs = {
        "n_forecasts": "sum(n_forecasts)",
        "n_engines": "count(*)",
        "lowest_rul": "min(lowest_rul)",
    }
    return engine_alerts.groupBy(*_DAILY_ALERT_KEY).agg(
        *sql.alias_expressions(agg_exprs)
    )


def stream_fleet_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available forecasts and return the fleet table. See :func:`run_fleet_upsert`."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_fleet_upsert")
    return run_fleet_upsert(spark, table_path(data_dir, "forecasts"), job_dir)


def stream_daily_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available forecasts and return the daily alert counts. See :func:`run_daily_alerts`."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_daily_alerts")
    return run_daily_alerts(spark, table_path(data_dir, "forecasts"), job_dir)
