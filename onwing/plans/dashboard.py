"""Jobs and queries that build the fleet dashboard tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from onwing.functions import sql
from onwing.functions.text import UNKNOWN
from onwing.operators import fleet
from onwing.operators.fleet import FleetFilter
from onwing.operators.skew import LookupTable
from onwing.plans.evaluation import RESULTS_FILE, RISK_FILE, get_best_model_predictions
from onwing.schema import CYCLE, ENGINE, MODEL, PREDICTION, ROW_ID
from onwing.sources import csv_files, files, run_archive, tables, versions
from onwing.sources.scratch import materialize, resolve_output_dir
from onwing.sources.tables import read_table

# Decimal places for each metric in the JSON summaries.
SUMMARY_DECIMALS = {
    "mean_rul": 2,
    "mean_risk_pct": 2,
    "completeness_pct": 2,
    "rmse": 4,
    "mae": 4,
    "r2": 4,
}

RECORDS_FILE = "engines.json"
SUMMARY_FILE = "summary.json"

_COMPARED_FIELDS = f"{ENGINE} bigint, display_id string, {PREDICTION} double, risk_category string, priority string"
_RISK_TYPES = {
    ROW_ID: "bigint",
    ENGINE: "bigint",
    CYCLE: "double",
    PREDICTION: "double",
    "health_status": "string",
}


def _load_current_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.build_current_fleet(read_table(spark, data_dir, "forecasts"))


def _load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.snapshot(
        _load_current_fleet(spark, data_dir),
        read_table(spark, data_dir, "advice_texts"),
    )


def _to_rounded_dict(single_row_df: DataFrame) -> dict:
    return {
        name: (
            round(value, SUMMARY_DECIMALS[name])
            if name in SUMMARY_DECIMALS and value is not None
            else value
        )
        for name, value in single_row_df.first().asDict().items()
    }


def run_snapshot(
    spark: SparkSession,
    forecasts_path: str,
    advice_path: str,
    output_dir: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build and publish the fleet records, superseding any previous snapshot in ``output_dir``.

    Writes the records to ``engines.json``, and counts, means and completeness to ``summary.json``. The summary is
    timestamped with ``as_of``, which defaults to the current time. Both files are committed as one version, resolved
    by :func:`onwing.sources.versions.current`, so a failed refresh leaves the previous snapshot intact.
    """
    forecasts = tables.read_with_schema(spark, forecasts_path, "forecasts")
    return _publish_snapshot(
        forecasts,
        tables.read_with_schema(spark, advice_path, "advice_texts"),
        output_dir,
        as_of,
    )


def _publish_snapshot(
    forecasts: DataFrame,
    advice_texts: DataFrame,
    output_dir: str,
    as_of: datetime | None,
) -> DataFrame:
    records = materialize(
        fleet.snapshot(fleet.build_current_fleet(forecasts), advice_texts)
    )
    _write_dashboard(records, fleet.summarise_fleet(records), output_dir, as_of)
    return records


def run_snapshot_comparison(spark: SparkSession, dashboard_dir: str) -> DataFrame:
    """Return per-engine changes between the last two snapshots. If there is only one, every engine is marked new."""
    version_dirs = versions.history(spark, dashboard_dir) or [
        versions.current(spark, dashboard_dir)
    ]
    *previous, latest = (
        spark.read.json(files.join(path, RECORDS_FILE), _COMPARED_FIELDS)
        for path in version_dirs[-2:]
    )
    return fleet.changes(previous[0] if previous else latest.where("false"), latest)


def run_evaluation_dashboard(
    spark: SparkSession,
    results_dir: str,
    advice_path: str,
    output_dir: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the dashboard from an evaluation's ``evaluation_results.json`` and ``failure_risk.csv``.

    Each engine is shown by its latest reading in the risk table. A missing file is an error. Unreadable or absent
    numbers count as 0, and failed models are passed over. Writes the same files as :func:`run_snapshot`, and
    returns the records, each with the best model's scores and the headline figures.
    """
    best_model_cols = _get_best_model_columns(
        files.read_json(spark, files.join(results_dir, RESULTS_FILE))
    )
    raw_df = csv_files.read_raw_csv(
        spark,
        files.require_path(spark, files.join(results_dir, RISK_FILE)),
        number_as=ROW_ID,
    )
    raw_df = sql.assign(
        raw_df, dict.fromkeys(_RISK_TYPES.keys() - raw_df.columns, "NULL")
    )
    cast_exprs = {
        name: f"try_cast({name} AS {dtype})" for name, dtype in _RISK_TYPES.items()
    }
    engines = fleet.fleet_from_risk_table(
        raw_df.select(*sql.alias_expressions(cast_exprs)).fillna(0, [ENGINE])
    )
    records = fleet.snapshot(
        engines, tables.read_with_schema(spark, advice_path, "advice_texts")
    )
    records = materialize(records.withColumnRenamed("forecast_id", ROW_ID))
    metrics = LookupTable.of_bounded(fleet.summarise_fleet(records)).table
    _write_dashboard(records, metrics.withColumns(best_model_cols), output_dir, as_of)
    metric_cols = {
        name: lit(value).cast(dtype)
        for (name, dtype), value in zip(metrics.dtypes, metrics.first())
    }
    return records.withColumns(best_model_cols | metric_cols)


def _get_best_model_columns(results: Mapping[str, dict]) -> dict[str, Column]:
    """Return the top-ranked model's name and scores as literal columns, falling back to the lowest-RMSE model."""
    entries = [
        {MODEL: name} | entry
        for name, entry in results.items()
        if isinstance(entry, dict)
    ]
    scored = [
        entry
        for entry in entries
        if "error" not in entry and isinstance(entry.get("rmse"), int | float)
    ]
    best = min(
        scored,
        key=lambda entry: (entry.get("rank_no") != 1, entry["rmse"]),
        default={MODEL: UNKNOWN},
    )
    raw_scores = {name: best.get(name, 0) for name in run_archive.EVALUATION_METRICS}
    scores = {
        name: score if isinstance(score, int | float | None) else 0
        for name, score in raw_scores.items()
    }
    return {"best_model": lit(best[MODEL])} | {
        name: lit(score).cast("double") for name, score in scores.items()
    }


def _write_dashboard(
    records: DataFrame, metrics: DataFrame, output_dir: str, as_of: datetime | None
) -> None:
    with versions.publish(records.sparkSession, output_dir) as version_dir:
        tables.write_json_lines(records, version_dir, RECORDS_FILE)
        summary = {
            "as_of": (as_of or datetime.now(UTC)).isoformat(),
            "fleet": _to_rounded_dict(metrics),
            "data_quality": _to_rounded_dict(fleet.compute_completeness(records)),
        }
        files.write_json(
            records.sparkSession, files.join(version_dir, SUMMARY_FILE), summary
        )


def build_fleet_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each engine's current risk, diagnosis, priority and days until failure. See :func:`run_snapshot`."""
    forecasts_path, advice_path = (
        tables.table_path(data_dir, name) for name in ("forecasts", "advice_texts")
    )
    return run_snapshot(
        spark,
        forecasts_path,
        advice_path,
        resolve_output_dir(spark, output_dir, "fleet_snapshot"),
    )


def fleet_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: int = 7
) -> DataFrame:
    """Compare each engine's risk now and ``days`` days before the latest forecast, flagging it as escalated or eased.

    Both snapshots are published in order, then read back and compared.
    """
    dashboard_dir = resolve_output_dir(spark, output_dir, "fleet_changes")
    forecasts, advice_texts = (
        read_table(spark, data_dir, name) for name in ("forecasts", "advice_texts")
    )
    max_issued_at = forecasts.agg(F.max("issued_at")).first()[0]
    for as_of in (
        (max_issued_at - timedelta(days), max_issued_at) if max_issued_at else [None]
    ):
        forecasts_as_of = (
            forecasts.where(f"issued_at <= TIMESTAMP_NTZ '{as_of}'")
            if as_of
            else forecasts
        )
        _publish_snapshot(forecasts_as_of, advice_texts, dashboard_dir, as_of)
    return run_snapshot_comparison(spark, dashboard_dir)


def fleet_from_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fleet records from the best model's prediction for each engine's latest scored reading."""
    predictions = get_best_model_predictions(
        read_table(spark, data_dir, "predictions"),
        read_table(spark, data_dir, "readings"),
    )
    engines = fleet.fleet_from_risk_table(fleet.label_risk(predictions))
    records = fleet.snapshot(engines, read_table(spark, data_dir, "advice_texts"))
    return records.withColumnRenamed("forecast_id", "reading_id")


def export_fleet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    category: str | None = "critical",
    term: str | None = "1",
    as_of: datetime | None = None,
) -> DataFrame:
    """Export the records in ``category`` whose display id contains ``term`` to CSV, and return the exported rows."""
    filtered_df = _load_snapshot(spark, data_dir).where(
        FleetFilter(category, term, search_in=["display_id"]).condition()
    )
    filename = f"engine_data_{as_of or datetime.now(UTC):%Y%m%d_%H%M%S}.csv"
    path = tables.write_csv(
        filtered_df, resolve_output_dir(spark, output_dir, "export_fleet"), filename
    )
    return tables.read_csv(spark, path, filtered_df.schema, multi_line=True)


def search_fleet(
    spark: SparkSession,
    data_dir: str,
    selection: FleetFilter = FleetFilter("critical", "BoreScope", 5, 40),
) -> DataFrame:
    """Return the engines that match a risk category, a search term and a remaining useful life (RUL) range."""
    filtered_df = _load_snapshot(spark, data_dir).where(selection.condition())
    return filtered_df.select(
        ENGINE,
        "display_id",
        PREDICTION,
        "risk_pct",
        "risk_category",
        "failure_reason",
        "action_required",
    )


def filtered_fleet_summary(
    spark: SparkSession,
    data_dir: str,
    selection: FleetFilter = FleetFilter("all", None, 30, 120),
) -> DataFrame:
    """Return summary metrics for the engines that match the filter, along with the total fleet size."""
    load_fleet = _load_snapshot if selection.term else _load_current_fleet
    return fleet.summarise_filtered(load_fleet(spark, data_dir), selection)


def fleet_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The headline figures with the latest evaluation's best model. Also written, rounded, as ``summary.json``."""
    best_model = run_archive.get_best_evaluated_model(
        read_table(spark, data_dir, "run_archive")
    )
    metrics = LookupTable.of_bounded(
        fleet.summarise_fleet(_load_current_fleet(spark, data_dir))
    ).table
    summary = metrics.withColumns(
        {name: lit(value) for name, value in best_model.items()}
    )
    summary_dir = resolve_output_dir(spark, output_dir, "fleet_summary")
    files.write_json(
        spark, files.join(summary_dir, SUMMARY_FILE), _to_rounded_dict(summary)
    )
    return summary


def engine_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail page fields for every engine. Use :func:`look_up_engine` for a single engine."""
    return fleet.with_details(
        _load_current_fleet(spark, data_dir),
        read_table(spark, data_dir, "advice_texts"),
    ).select(
        ENGINE,
        "display_id",
        "cycles",
        "risk_pct",
        "risk_category",
        "priority",
        "priority_score",
        "days_until_failure",
        "confidence",
        "recommended_actions",
    )


def look_up_engine(spark: SparkSession, data_dir: str, display_id: str) -> dict:
    """Return one engine's details, including its failure reason and risk factors. Raises if the id is unknown."""
    forecasts, advice_texts = (
        read_table(spark, data_dir, name) for name in ("forecasts", "advice_texts")
    )
    return fleet.look_up_engine(forecasts, advice_texts, display_id)


def fleet_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per currently triggered rule, with the number of affected engines."""
    return fleet.alerts(_load_current_fleet(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the engines in each risk category."""
    return fleet.count_by_risk_category(_load_current_fleet(spark, data_dir))


def rul_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the engines in each of six predicted RUL bins."""
    return fleet.count_by_life_band(_load_current_fleet(spark, data_dir))


def risk_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one point per engine for the scatter plot of failure risk against RUL."""
    return fleet.build_scatter_points(_load_current_fleet(spark, data_dir))


def health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the engines in each risk category for each of the last 31 days."""
    return fleet.count_daily_by_risk_category(read_table(spark, data_dir, "forecasts"))


def forecast_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completeness metrics for the full forecast feed and for the rows currently shown on the dashboard."""
    return fleet.compute_feed_completeness(read_table(spark, data_dir, "forecasts"))
