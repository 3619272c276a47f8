"""The fleet table (one row per engine) and the dashboard reports derived from it."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    format_string,
    greatest,
    lit,
    sequence,
    sort_array,
    transform,
    when,
)

from onwing.functions import risk, sql, text
from onwing.functions.risk import CRITICAL, RISK_CATEGORIES, RiskCurve
from onwing.operators.ordered import get_latest_per_key
from onwing.operators.skew import literal_table
from onwing.schema import CYCLE, ENGINE, PREDICTION, ROW_ID

FORECAST_VERSION = ("issued_at", "forecast_id")

SNAPSHOT_COLUMNS = (
    ENGINE,
    "display_id",
    "forecast_id",
    "cycles",
    PREDICTION,
    "risk_pct",
    "risk_category",
    "health_status",
    "failure_reason",
    "action_required",
    "priority",
    "days_until_failure",
)
SEARCHED_COLUMNS = (
    "display_id",
    "health_status",
    "risk_category",
    "action_required",
    "failure_reason",
)

# Upper bounds, in cycles, of the remaining useful life (RUL) bands. The last band is unbounded.
LIFE_BAND_UPPER_BOUNDS = (50, 100, 150, 200, 250)
TREND_DAYS = 31
MAX_ENGINES_PER_ALERT = 3


@dataclass(frozen=True)
class AlertRule:
    name: str
    severity: str
    action_code: str
    condition: str
    names_engines: bool = False


ALERT_RULES = (
    AlertRule(
        "critical_category",
        "critical",
        "immediate",
        f"risk_category = '{CRITICAL}'",
        names_engines=True,
    ),
    AlertRule("low_rul", "warning", "schedule_maintenance", f"{PREDICTION} < 50"),
    AlertRule("high_risk", "critical", "immediate_inspection", "risk_pct > 80"),
)


class EngineNotFoundError(LookupError):
    """Raised when no engine has the requested id."""


@dataclass(frozen=True)
class FleetFilter:
    """Dashboard filter criteria. Criteria that are None or empty, and the category ``all``, are ignored.

    Matching is case-insensitive, the search term is matched literally, and the RUL bounds are inclusive.
    """

    category: str | None = None
    term: str | None = None
    min_rul: float | None = None
    max_rul: float | None = None
    search_in: Sequence[str] = SEARCHED_COLUMNS

    def condition(self) -> Column:
        predicate = lit(True)
        if self.category and self.category.lower() != "all":
            predicate &= F.lower("risk_category") == self.category.lower()
        if self.term:
            predicate &= reduce(
                or_,
                [
                    text.contains_ignoring_case(col(name), self.term)
                    for name in self.search_in
                ],
            )
        if self.min_rul is not None:
            predicate &= col(PREDICTION) >= self.min_rul
        if self.max_rul is not None:
            predicate &= col(PREDICTION) <= self.max_rul
        return predicate


def label_risk(predictions: DataFrame, curve: RiskCurve = RiskCurve()) -> DataFrame:
    """Add ``failure_risk`` (0 to 1), ``health_status`` and ``risk_category`` to a model's predictions."""
    rul = col(PREDICTION)
    return predictions.withColumns(
        {
            "failure_risk": curve.probability(rul),
            "health_status": curve.health_status(rul),
            "risk_category": risk.risk_category(curve.percent(rul)),
        }
    )


def with_risk(
    estimates: DataFrame, curve: RiskCurve = RiskCurve(), default_rul: float = 0.0
) -> DataFrame:
    """Add ``risk_pct`` and ``risk_category``, filling null or non-finite estimates with ``default_rul``."""
    filled = sql.assign(
        estimates,
        {
            PREDICTION: f"coalesce({sql.finite_or_null(PREDICTION)}, {sql.number(default_rul)})"
        },
    )
    risk_df = filled.withColumn("risk_pct", curve.percent(col(PREDICTION)))
    return risk_df.withColumn("risk_category", risk.risk_category(col("risk_pct")))


def with_urgency(risk_df: DataFrame) -> DataFrame:
    """Add ``cycles`` (0 if the typed counter is unreadable), ``priority`` and ``days_until_failure``."""
    risk_pct = col("risk_pct")
    rul = col(PREDICTION)
    with_cycles = sql.assign(
        risk_df, {"cycles": f"coalesce({sql.parse_double(f'string({CYCLE})')}, 0D)"}
    )
    return with_cycles.withColumns(
        {
            "priority": risk.maintenance_priority(risk_pct, rul, col("cycles")),
            "days_until_failure": risk.days_until_failure(risk_pct, rul),
        }
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    return get_latest_per_key(forecasts, [ENGINE], FORECAST_VERSION)


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return each engine's reading with the highest non-null cycle, breaking ties by highest id."""
    return get_latest_per_key(readings, [ENGINE], [CYCLE, ROW_ID])


def assess_estimates(estimates: DataFrame, curve: RiskCurve = RiskCurve()) -> DataFrame:
    """Add risk, urgency and display id columns to each RUL estimate, and clean its health status."""
    labels = {
        "display_id": text.display_id(col(ENGINE)),
        "health_status": text.clean_label(col("health_status")),
    }
    return with_urgency(with_risk(estimates, curve)).withColumns(labels)


def build_current_fleet(
    forecasts: DataFrame, curve: RiskCurve = RiskCurve()
) -> DataFrame:
    """Build the fleet table from each engine's latest forecast."""
    return assess_estimates(get_latest_forecasts(forecasts), curve)


def fleet_from_risk_table(
    risk_table: DataFrame, curve: RiskCurve = RiskCurve()
) -> DataFrame:
    """Build the fleet table from a model's risk table, with null crew notes and the reading id as ``forecast_id``."""
    missing_cols = {
        "forecast_id": ROW_ID,
        "failure_reason": "string(NULL)",
        "action_required": "string(NULL)",
    }
    return assess_estimates(
        sql.assign(get_latest_readings(risk_table), missing_cols), curve
    )


def with_advice(fleet: DataFrame, advice_texts: DataFrame) -> DataFrame:
    """Fill null crew notes with default text and add the risk category's ``recommended_actions``."""
    # Tiers are unique, so at most three rows are broadcast.
    tiers = advice_texts.where(col("tier").isin(*RISK_CATEGORIES))
    actions = tiers.selectExpr(
        "tier AS risk_category", "advice", "checklist AS recommended_actions"
    )
    enriched = (
        fleet.withColumn("tier", risk.diagnosis_tier(col("risk_pct")))
        .join(broadcast(tiers.select("tier", "reason")), "tier", "left")
        .join(broadcast(actions), "risk_category", "left")
    )
    note_exprs = {
        "failure_reason": "coalesce(failure_reason, reason)",
        "action_required": "coalesce(action_required, advice)",
    }
    return sql.assign(enriched, note_exprs).select(
        *fleet.columns, "recommended_actions"
    )


def snapshot(fleet: DataFrame, advice_texts: DataFrame) -> DataFrame:
    """Return the fleet snapshot displayed on the dashboard."""
    return with_advice(fleet, advice_texts).select(*SNAPSHOT_COLUMNS)


def changes(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Diff two snapshots, labelling each engine's risk category ``change`` as new, gone, escalated, eased or same."""
    join_keys = [ENGINE, "display_id"]
    renames = {
        PREDICTION: "previous_rul",
        "risk_category": "previous_category",
        "priority": "previous_priority",
    }
    old_df, new_df = (
        df.select(*join_keys, *renames) for df in (old_snapshot, new_snapshot)
    )
    joined = old_df.withColumnsRenamed(renames).join(new_df, join_keys, "full")
    severity_order = lit(list(RISK_CATEGORIES))
    old_rank, new_rank = (
        array_position(severity_order, col(name))
        for name in ("previous_category", "risk_category")
    )
    direction = (
        when(new_rank > old_rank, "escalated")
        .when(new_rank < old_rank, "eased")
        .otherwise("same")
    )
    return joined.withColumn(
        "change",
        when(old_rank.isNull(), "new")
        .when(new_rank.isNull(), "gone")
        .otherwise(direction),
    )


def with_details(fleet: DataFrame, advice_texts: DataFrame) -> DataFrame:
    """Add the columns for the engine detail page: advice, ``priority_score`` and ``confidence``."""
    risk_pct = col("risk_pct")
    return with_advice(fleet, advice_texts).withColumns(
        {
            "priority_score": risk.priority_score(risk_pct, col(PREDICTION)),
            "confidence": risk.confidence(risk_pct),
        }
    )


def filter_by_engine(df: DataFrame, display_id: str) -> DataFrame:
    """Filter to the engine with exactly this display id. The numeric id predicate is pushed down to the scan."""
    engine_id = lit(display_id.removeprefix(text.ID_PREFIX)).try_cast("bigint")
    return df.where(
        (col(ENGINE) == engine_id) & (text.display_id(engine_id) == display_id)
    )


def look_up_engine(
    forecasts: DataFrame, advice_texts: DataFrame, display_id: str
) -> dict:
    """Return one engine's details, including descriptions of its priority and risk factors."""
    risk_text = format_string("%.1f%% risk of failure", "risk_pct")
    cycles_text = format_string("%.0f cycles flown", "cycles")
    rul_text = format_string("%.1f cycles of life remaining", PREDICTION)
    factors = {
        "priority_factors": array(risk_text, rul_text),
        "risk_factors": array(risk_text, cycles_text, rul_text),
    }
    engine = (
        with_details(
            build_current_fleet(filter_by_engine(forecasts, display_id)), advice_texts
        )
        .withColumns(factors)
        .first()
    )
    if engine is None:
        raise EngineNotFoundError(f"Engine not found: {display_id}")
    return engine.asDict()


def _category_count_exprs(condition: str = "true") -> dict[str, str]:
    return {
        f"n_{name.lower()}": f"count_if({condition} AND risk_category = '{name}')"
        for name in RISK_CATEGORIES
    }


def summarise_fleet(fleet: DataFrame) -> DataFrame:
    """Return a single row of fleet-wide summary metrics."""
    metric_exprs = {
        "n_engines": "count(*)",
        **_category_count_exprs(),
        "n_high_priority": "count_if(priority = 'High')",
        "mean_rul": f"avg({PREDICTION})",
        "mean_risk_pct": "avg(risk_pct)",
    }
    return fleet.agg(*sql.alias_expressions(metric_exprs))


def summarise_filtered(fleet: DataFrame, fleet_filter: FleetFilter) -> DataFrame:
    """Return a single row with the count of matching engines and their metrics, which are null if none is excluded."""
    metric_exprs = {
        **_category_count_exprs("shown"),
        "mean_rul": f"coalesce(avg(IF(shown, {PREDICTION}, NULL)), 0)",
    }
    count_exprs = {
        "n_total": "count(*)",
        "n_showing": "count_if(shown)",
        "is_filtered": "count_if(shown) < count(*)",
    }
    totals = fleet.withColumn("shown", fleet_filter.condition()).agg(
        *sql.alias_expressions(count_exprs | metric_exprs)
    )
    return sql.assign(
        totals, {name: f"IF(is_filtered, {name}, NULL)" for name in metric_exprs}
    )


def count_missing(df: DataFrame) -> Column:
    """Return a column that counts the null or non-finite values in each row."""
    col_exprs = [
        sql.finite_or_null(sql.quote(name)) if dtype == "double" else sql.quote(name)
        for name, dtype in df.dtypes
    ]
    return F.expr(" + ".join(f"int({expr} IS NULL)" for expr in col_exprs))


def _aggregate_completeness(missing_counts: DataFrame, n_columns: int) -> DataFrame:
    metric_exprs = {
        "n_records": "count(*)",
        "n_missing_cells": "coalesce(sum(n_missing), 0)",
        "completeness_pct": f"100 * (1 - try_divide(sum(n_missing), {n_columns} * count(*)))",
    }
    return missing_counts.agg(*sql.alias_expressions(metric_exprs))


def compute_completeness(df: DataFrame) -> DataFrame:
    """Return a single row with the record count, missing cell count and percentage of populated cells."""
    return _aggregate_completeness(
        df.select(count_missing(df).alias("n_missing")), len(df.columns)
    )


def compute_feed_completeness(forecasts: DataFrame) -> DataFrame:
    """Report :func:`compute_completeness` metrics for ``all`` distinct forecasts and each engine's ``latest``.

    Missing values are counted first to avoid shuffling the long free-text crew notes.
    """
    missing_counts = forecasts.select(
        ENGINE, *FORECAST_VERSION, count_missing(forecasts).alias("n_missing")
    )
    row_sets = {
        "all": missing_counts.distinct(),
        "latest": get_latest_forecasts(missing_counts),
    }
    reports = [
        _aggregate_completeness(df, len(forecasts.columns)).select(
            lit(name).alias("row_set"), "*"
        )
        for name, df in row_sets.items()
    ]
    return reduce(DataFrame.union, reports)


def evaluate_alert_rules(
    risk_df: DataFrame, rules: Sequence[AlertRule] = ALERT_RULES
) -> DataFrame:
    """Explode each row into one row per matching rule, identified by ``alert_name``."""
    matched_rules = array(*[when(F.expr(rule.condition), rule.name) for rule in rules])
    return risk_df.withColumn("alert_name", explode(matched_rules)).where(
        "alert_name IS NOT NULL"
    )


def alerts(fleet: DataFrame, rules: Sequence[AlertRule] = ALERT_RULES) -> DataFrame:
    """Return one row per triggered rule with its engine count and, if ``names_engines`` is set, the first few ids."""
    first_engines = lit(None).cast("string")
    for rule in rules:
        if rule.names_engines:
            lowest_ids = (
                fleet.where(rule.condition)
                .select(ENGINE)
                .orderBy(ENGINE)
                .limit(MAX_ENGINES_PER_ALERT)
            )
            display_ids = lowest_ids.agg(
                array_join(
                    transform(sort_array(collect_list(ENGINE)), text.display_id), ", "
                )
            )
            first_engines = when(
                col("alert_name") == rule.name, display_ids.scalar()
            ).otherwise(first_engines)
    rules_df = literal_table(
        fleet.sparkSession,
        [(rule.name, rule.severity, rule.action_code) for rule in rules],
        "alert_name string, severity string, action_code string",
    )
    counts = (
        evaluate_alert_rules(fleet, rules)
        .groupBy("alert_name")
        .agg(F.expr("count(*) AS n_engines"))
    )
    return rules_df.join(counts, "alert_name").withColumn(
        "first_engines", first_engines
    )


def _count_per_class(classes: DataFrame, engines: DataFrame, key: str) -> DataFrame:
    counts = engines.groupBy(key).agg(F.expr("count(*) AS n_engines"))
    return classes.join(counts, key, "left").fillna(0, ["n_engines"])


def count_by_risk_category(fleet: DataFrame) -> DataFrame:
    """Count engines per risk category, including empty ones. ``sort_no`` orders them from safe to critical."""
    rows = [(name, sort_no) for sort_no, name in enumerate(RISK_CATEGORIES, 1)]
    categories = literal_table(
        fleet.sparkSession, rows, "risk_category string, sort_no int"
    )
    return _count_per_class(categories, fleet, "risk_category")


def count_by_life_band(
    fleet: DataFrame, upper_bounds: Sequence[int] = LIFE_BAND_UPPER_BOUNDS
) -> DataFrame:
    """Count engines per RUL band, including empty ones. Upper bounds are inclusive."""
    lower_bounds = [0, *[upper + 1 for upper in upper_bounds]]
    labels = [
        *[f"{lower}-{upper}" for lower, upper in zip(lower_bounds, upper_bounds)],
        f"{lower_bounds[-1]}+",
    ]
    bands = literal_table(
        fleet.sparkSession, list(enumerate(labels, 1)), "bin_no int, bin_label string"
    )
    band_expr = " + ".join(
        ["1", *[f"int({PREDICTION} > {upper})" for upper in upper_bounds]]
    )
    return _count_per_class(bands, sql.assign(fleet, {"bin_no": band_expr}), "bin_no")


def build_scatter_points(fleet: DataFrame) -> DataFrame:
    """Return one point per engine for the risk vs. RUL scatter plot. Marker size increases with risk."""
    marker_size = "8 + risk_pct / 10 AS marker_size"
    return fleet.selectExpr(
        ENGINE, "display_id", PREDICTION, "risk_pct", "risk_category", marker_size
    )


def count_daily_by_risk_category(
    forecasts: DataFrame, days: int = TREND_DAYS
) -> DataFrame:
    """Count engines per risk category for the feed's last ``days`` days, using the latest forecast as of each day.

    Older forecasts are clamped to the first day, then deduplicated to one row per engine and day. Each row is
    valid until the engine's next one, and identical validity intervals are counted before being exploded into days.
    """
    last_day = forecasts.selectExpr("date(max(issued_at))").first()[0]
    dates = (
        [last_day - datetime.timedelta(days=offset) for offset in range(days)]
        if last_day
        else []
    )
    calendar = literal_table(
        forecasts.sparkSession, [(date,) for date in dates], "trend_date date"
    )

    first_day = lit(min(dates, default=None)).cast("date")
    clamped = forecasts.withColumn(
        "since", greatest(col("issued_at").cast("date"), first_day)
    )
    daily = with_risk(get_latest_per_key(clamped, [ENGINE, "since"], FORECAST_VERSION))
    valid_to = F.expr(
        f"date_sub(lead(since) OVER (PARTITION BY {ENGINE} ORDER BY since), 1)"
    )
    intervals = daily.withColumn(
        "through", coalesce(valid_to, lit(last_day).cast("date"))
    )
    interval_counts = intervals.groupBy("risk_category", "since", "through").count()

    count_exprs = {
        f"n_{name.lower()}": f"sum(IF(risk_category = '{name}', count, 0))"
        for name in RISK_CATEGORIES
    }
    per_day = interval_counts.withColumn(
        "trend_date", explode(sequence("since", "through"))
    )
    trend = calendar.join(
        per_day.groupBy("trend_date").agg(*sql.alias_expressions(count_exprs)),
        "trend_date",
        "left",
    ).fillna(0)
    return trend.selectExpr(
        "trend_date", "date_format(trend_date, 'MM/dd') AS day_label", *count_exprs
    )
