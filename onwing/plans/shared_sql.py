"""Shared DuckDB subqueries and expressions for the SQL versions of the queries."""

from __future__ import annotations

from collections.abc import Iterable

from onwing.schema import SENSORS


def repeat_template(
    template: str, names: Iterable = SENSORS, separator: str = ", "
) -> str:
    """Repeat a template with ``{c}`` replaced by each name."""
    return separator.join(template.format(c=name) for name in names)


READINGS = f"""(
    SELECT * REPLACE ({repeat_template("CASE WHEN isfinite({c}) THEN {c} END AS {c}")}) FROM readings
)"""

HEALTH_CODE = (
    "CASE health_state WHEN 'critical' THEN 0 WHEN 'healthy' THEN 2 ELSE 1 END"
)

ENGINE_CYCLE_WINDOW = (
    "PARTITION BY engine_id ORDER BY flight_cycle_number NULLS LAST, reading_id"
)

LIFE_FRACTION = "flight_cycle_number / nullif(max(flight_cycle_number) OVER (PARTITION BY engine_id), 0)"

LIFECYCLE_STAGE = """CASE
    WHEN cycle_percentage <= 0 THEN NULL
    WHEN cycle_percentage <= 0.25 THEN 'Early'
    WHEN cycle_percentage <= 0.5 THEN 'Mid_Early'
    WHEN cycle_percentage <= 0.75 THEN 'Mid_Late'
    WHEN cycle_percentage <= 1 THEN 'Late'
END"""

IS_HELD_OUT = "engine_id IN (SELECT engine_id FROM split_lists WHERE split_name IN ('validation', 'test'))"

MATCHED_PREDICTIONS = """(
    SELECT *, predicted_rul - rul AS e
    FROM (SELECT DISTINCT * FROM predictions WHERE isfinite(predicted_rul)) JOIN readings USING (reading_id)
)"""

LABELLED_PREDICTIONS = f"(SELECT * FROM {MATCHED_PREDICTIONS} WHERE rul IS NOT NULL)"

RUL_SCORE = "avg(CASE WHEN e < 0 THEN exp(-e / 13) - 1 ELSE exp(e / 10) - 1 END)"

RISK_PCT = "100 / (1 + exp(0.1 * (predicted_rul - 50)))"

RISK_CATEGORY = f"CASE WHEN {RISK_PCT} <= 33 THEN 'Safe' WHEN {RISK_PCT} <= 66 THEN 'Warning' ELSE 'Critical' END"

HEALTH_STATUS = "CASE WHEN predicted_rul > 50 THEN 'Good' ELSE 'Bad' END"


def bin_index_sql(value: str, window: str) -> str:
    """Build an expression assigning a value to one of 30 equal-width bins between the window's min and max."""
    min_expr = f"min({value}) OVER ({window})"
    max_expr = f"max({value}) OVER ({window})"
    return f"CASE WHEN {min_expr} = {max_expr} THEN 15 ELSE least(29, floor(30 * ({value} - {min_expr}) / ({max_expr} - {min_expr})))::INT END"


def histogram_sql(source: str, group_by: str, value: str, count_alias: str) -> str:
    """Build a query for a 30-bin histogram per group, including empty bins."""
    return f"""
    WITH binned AS (
        SELECT {group_by}, {value}::DOUBLE AS v, {bin_index_sql(f"{value}::DOUBLE", f"PARTITION BY {group_by}")} AS bin_no
        FROM {source} WHERE {value} IS NOT NULL
    ),
    ranges AS (
        SELECT {group_by}, min(v) - 0.5 * (min(v) = max(v))::INT AS lo, max(v) + 0.5 * (min(v) = max(v))::INT AS hi
        FROM binned GROUP BY {group_by}
    )
    SELECT {group_by}, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 30 AS bin_low,
           lo + (bin_no + 1) * (hi - lo) / 30 AS bin_high, count(v) AS {count_alias}
    FROM (SELECT *, unnest(range(30)) AS bin_no FROM ranges) LEFT JOIN binned USING ({group_by}, bin_no)
    GROUP BY ALL
    """
