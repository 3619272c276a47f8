"""DuckDB SQL reference implementations of the queries in :mod:`onwing.plans.dashboard`."""

from onwing.plans.evaluation_sql import EVALUATION_ENTRIES, LABEL_FAILURE_RISK
from onwing.plans.shared_sql import RISK_CATEGORY, RISK_PCT, repeat_template

_NEWEST_FIRST = "ORDER BY issued_at DESC, forecast_id DESC"
_LATEST = f"(SELECT * FROM forecasts QUALIFY row_number() OVER (PARTITION BY engine_id {_NEWEST_FIRST}) = 1)"
_CATEGORIES = ("safe", "warning", "critical")
_CATEGORY_COUNTS = repeat_template(
    "count(*) FILTER (lower(risk_category) = '{c}') AS n_{c}", _CATEGORIES
)


def risk_assessment_sql(forecasts: str) -> str:
    """Return a subquery that adds risk, priority, days until failure and normalised labels to RUL forecasts."""
    return rf"""(
    SELECT * EXCLUDE (health_status), printf('ENG-%04d', engine_id) AS display_id,
           coalesce(list_aggregate(
               ['', ''] || [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(
                   regexp_replace(coalesce(health_status, 'Unknown'), '^\s+|\s+$', '', 'g'), '\pL+|\PL+')],
               'string_agg', ''), '') AS health_status,
           CASE WHEN risk_pct > 70 OR predicted_rul < 50 THEN 'High'
                WHEN risk_pct > 40 OR predicted_rul < 100 OR cycles > 400 THEN 'Medium' ELSE 'Low' END AS priority,
           greatest(1, trunc(predicted_rul / 2 * (1 - risk_pct / 200)))::BIGINT AS days_until_failure
    FROM (
        SELECT *, {RISK_PCT} AS risk_pct, {RISK_CATEGORY} AS risk_category,
               CASE WHEN regexp_full_match(counter, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(try_cast(counter AS DOUBLE)) THEN counter::DOUBLE ELSE 0 END AS cycles
        FROM (
            SELECT * REPLACE (CASE WHEN isfinite(predicted_rul) THEN predicted_rul ELSE 0 END AS predicted_rul),
                   flight_cycle_number::VARCHAR AS counter
            FROM {forecasts}
        )
    )
    )"""


def _snapshot_sql(engines: str) -> str:
    return f"""
    SELECT engine_id, display_id, forecast_id, cycles, predicted_rul, risk_pct, risk_category, health_status,
           coalesce(failure_reason, diagnosis.reason) AS failure_reason,
           coalesce(action_required, stock.advice) AS action_required, priority, days_until_failure
    FROM {engines}
    LEFT JOIN advice_texts stock ON stock.tier = risk_category
    LEFT JOIN advice_texts diagnosis
        ON diagnosis.tier = CASE WHEN risk_pct > 70 THEN 'Critical' WHEN risk_pct > 40 THEN 'Warning' ELSE 'Safe' END
    """


FLEET = risk_assessment_sql(_LATEST)

BUILD_FLEET_SNAPSHOT = _snapshot_sql(FLEET)

_LAST_SCORED = f"""(
    SELECT *, reading_id AS forecast_id, NULL::VARCHAR AS failure_reason, NULL::VARCHAR AS action_required
    FROM ({LABEL_FAILURE_RISK})
    QUALIFY row_number() OVER (PARTITION BY engine_id ORDER BY flight_cycle_number DESC NULLS LAST, reading_id DESC) = 1
)"""

FLEET_FROM_PREDICTIONS = f"SELECT * RENAME (forecast_id AS reading_id) FROM ({_snapshot_sql(risk_assessment_sql(_LAST_SCORED))})"

EXPORT_FLEET = f"SELECT * FROM ({BUILD_FLEET_SNAPSHOT}) WHERE risk_category = 'Critical' AND contains(display_id, '1')"

_SEARCHED = (
    "display_id",
    "health_status",
    "risk_category",
    "action_required",
    "failure_reason",
)

SEARCH_FLEET = f"""
SELECT engine_id, display_id, predicted_rul, risk_pct, risk_category, failure_reason, action_required
FROM ({BUILD_FLEET_SNAPSHOT})
WHERE risk_category = 'Critical' AND predicted_rul BETWEEN 5 AND 40
  AND ({repeat_template("contains(lower({c}), 'borescope')", _SEARCHED, " OR ")})
"""

_SHOWN_FIGURES = ("n_safe", "n_warning", "n_critical", "mean_rul")
_IF_FILTERED = repeat_template(
    "CASE WHEN n_showing < n_total THEN {c} END AS {c}", _SHOWN_FIGURES
)

FILTERED_FLEET_SUMMARY = f"""
SELECT n_total, n_showing, n_showing < n_total AS is_filtered, {_IF_FILTERED} FROM (
    SELECT (SELECT count(DISTINCT engine_id) FROM forecasts) AS n_total, count(*) AS n_showing, {_CATEGORY_COUNTS},
           coalesce(avg(predicted_rul), 0) AS mean_rul
    FROM {FLEET} WHERE predicted_rul BETWEEN 30 AND 120
)
"""

FLEET_SUMMARY = f"""
WITH best AS (SELECT * FROM {EVALUATION_ENTRIES} ORDER BY written_at DESC, run_id DESC, rmse, entry_no LIMIT 1)
SELECT count(*) AS n_engines, {_CATEGORY_COUNTS}, count(*) FILTER (priority = 'High') AS n_high_priority,
       avg(predicted_rul) AS mean_rul, avg(risk_pct) AS mean_risk_pct,
       coalesce((SELECT model_name FROM best), 'Unknown') AS best_model,
       {repeat_template("coalesce((SELECT {c} FROM best), 0) AS {c}", ("rmse", "mae", "r2"))}
FROM {FLEET}
"""

ENGINE_DETAILS = f"""
SELECT engine_id, display_id, cycles, risk_pct, risk_category, priority,
       trunc(risk_pct + (100 - predicted_rul / 3))::BIGINT AS priority_score, days_until_failure,
       least(100, 60 + risk_pct / 2) AS confidence, checklist AS recommended_actions
FROM {FLEET} LEFT JOIN advice_texts ON tier = risk_category
"""

FLEET_ALERTS = f"""
SELECT * FROM (
    SELECT 'critical_category' AS alert_name, 'critical' AS severity, 'immediate' AS action_code,
           count(*) AS n_engines, array_to_string(list(display_id ORDER BY engine_id)[:3], ', ') AS first_engines
    FROM {FLEET} WHERE risk_category = 'Critical'
    UNION ALL
    SELECT 'low_rul', 'warning', 'schedule_maintenance', count(*), NULL FROM {FLEET} WHERE predicted_rul < 50
    UNION ALL
    SELECT 'high_risk', 'critical', 'immediate_inspection', count(*), NULL FROM {FLEET} WHERE risk_pct > 80
)
WHERE n_engines > 0
"""

RISK_DISTRIBUTION = f"""
SELECT risk_category, sort_no, count(engine_id) AS n_engines
FROM (VALUES ('Safe', 1), ('Warning', 2), ('Critical', 3)) categories(risk_category, sort_no)
LEFT JOIN {FLEET} USING (risk_category) GROUP BY ALL
"""

RUL_HISTOGRAM = f"""
SELECT bin_no, bin_label, count(engine_id) AS n_engines
FROM (VALUES (1, '0-50'), (2, '51-100'), (3, '101-150'), (4, '151-200'), (5, '201-250'), (6, '251+'))
    bands(bin_no, bin_label)
LEFT JOIN {FLEET} ON bin_no = greatest(1, least(6, ceil(predicted_rul / 50))) GROUP BY ALL
"""

RISK_SCATTER = f"""
SELECT engine_id, display_id, predicted_rul, risk_pct, risk_category, 8 + risk_pct / 10 AS marker_size FROM {FLEET}
"""

HEALTH_TREND = f"""
WITH days AS (SELECT max(issued_at)::DATE - unnest(range(31))::INT AS trend_date FROM forecasts),
standing AS (
    SELECT trend_date, risk_category FROM days JOIN {risk_assessment_sql("forecasts")} ON issued_at::DATE <= trend_date
    QUALIFY row_number() OVER (PARTITION BY trend_date, engine_id {_NEWEST_FIRST}) = 1
)
SELECT trend_date, strftime(trend_date, '%m/%d') AS day_label, {_CATEGORY_COUNTS}
FROM days LEFT JOIN standing USING (trend_date) WHERE trend_date IS NOT NULL GROUP BY trend_date
"""

_NULLABLE_TEXT = (
    "flight_cycle_number",
    "health_status",
    "failure_reason",
    "action_required",
)
_MISSING_CELLS = (
    repeat_template("({c} IS NULL)::INT + ", _NULLABLE_TEXT, "")
    + "coalesce(NOT isfinite(predicted_rul), true)::INT"
)

FORECAST_COMPLETENESS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS row_set, count(*) AS n_records, coalesce(sum({_MISSING_CELLS}), 0)::BIGINT AS n_missing_cells,
           100 * (1 - n_missing_cells / nullif(8 * n_records, 0)) AS completeness_pct
    FROM {subquery}
    """
    for name, subquery in (
        ("all", "(SELECT DISTINCT * FROM forecasts)"),
        ("latest", _LATEST),
    )
)

FLEET_CHANGES = f"""
WITH week_old AS (FROM forecasts WHERE issued_at <= (SELECT max(issued_at) - INTERVAL 7 DAY FROM forecasts)),
earlier AS (WITH forecasts AS (FROM week_old) FROM ({BUILD_FLEET_SNAPSHOT})),
later AS ({BUILD_FLEET_SNAPSHOT})
SELECT engine_id, later.display_id, earlier.predicted_rul AS previous_rul, earlier.risk_category AS previous_category,
    earlier.priority AS previous_priority, later.predicted_rul, later.risk_category, later.priority,
    CASE WHEN earlier.risk_category IS NULL THEN 'new' WHEN earlier.risk_category = later.risk_category THEN 'same'
        WHEN later.risk_pct > earlier.risk_pct THEN 'escalated' ELSE 'eased' END AS change
FROM later LEFT JOIN earlier USING (engine_id)
"""
