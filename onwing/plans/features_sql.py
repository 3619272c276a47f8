"""DuckDB SQL equivalents of the :mod:`onwing.plans.features` queries."""

from onwing.plans.shared_sql import (
    HEALTH_CODE,
    ENGINE_CYCLE_WINDOW,
    LIFE_FRACTION,
    LIFECYCLE_STAGE,
    READINGS,
    repeat_template,
)
from onwing.schema import KEY_SENSORS

_ROLLING = ", ".join(
    f"{agg_func}({{c}}) OVER ({ENGINE_CYCLE_WINDOW} ROWS {window_size - 1} PRECEDING) AS {{c}}_rolling_{stat}_{window_size}"
    for window_size in (3, 5, 10)
    for stat, agg_func in (
        ("mean", "avg"),
        ("std", "stddev_samp"),
        ("max", "max"),
        ("min", "min"),
    )
)

ROLLING_FEATURES = f"SELECT reading_id, engine_id, {repeat_template(_ROLLING, KEY_SENSORS)} FROM {READINGS}"

TREND_FEATURES = f"""
SELECT reading_id, engine_id, row_number() OVER in_time AS seq_no,
       {repeat_template("{c}_trend_1st, {c}_trend_1st - lag({c}_trend_1st) OVER in_time AS {c}_trend_2nd", KEY_SENSORS)}
FROM (SELECT *, {repeat_template(f"{{c}} - lag({{c}}) OVER ({ENGINE_CYCLE_WINDOW}) AS {{c}}_trend_1st", KEY_SENSORS)} FROM {READINGS})
WINDOW in_time AS ({ENGINE_CYCLE_WINDOW})
"""

# Limit the window to 200 preceding rows, where the EMA weight is already below 1e-30.
_RECENT = f"list_reverse(list({{c}}) OVER ({ENGINE_CYCLE_WINDOW} ROWS 200 PRECEDING)) AS {{c}}_recent"
_WEIGHTED_MEAN = """CASE WHEN {c} IS NOT NULL THEN
    list_sum([x * pow(0.7, i) FOR x, i IN {c}_recent]) / list_sum([0 * x + pow(0.7, i) FOR x, i IN {c}_recent])
END"""

EMA_FEATURES = f"""
SELECT reading_id, engine_id,
       {repeat_template(f"last_value({_WEIGHTED_MEAN} IGNORE NULLS) OVER ({ENGINE_CYCLE_WINDOW}) AS {{c}}_ema", KEY_SENSORS)}
FROM (SELECT *, {repeat_template(_RECENT, KEY_SENSORS)} FROM {READINGS})
"""

_RUNNING = ", ".join(
    f"CASE WHEN {{c}} IS NOT NULL THEN {agg_func}({{c}}) OVER ({ENGINE_CYCLE_WINDOW}) END AS {{c}}_cum{agg_func}"
    for agg_func in ("sum", "max")
)

CUMULATIVE_FEATURES = f"SELECT reading_id, engine_id, {repeat_template(_RUNNING, KEY_SENSORS)} FROM {READINGS}"

_BASELINE = """
    avg({c}) OVER engine AS {c}_engine_mean, stddev_samp({c}) OVER engine AS {c}_engine_std,
    {c} - avg({c}) OVER engine AS {c}_deviation_from_engine_mean"""

ENGINE_BASELINES = f"""
SELECT reading_id, engine_id, {repeat_template(_BASELINE, KEY_SENSORS)} FROM {READINGS} WINDOW engine AS (PARTITION BY engine_id)
"""

LIFECYCLE_FEATURES = f"""
SELECT *, {LIFECYCLE_STAGE} AS lifecycle_stage FROM (
    SELECT reading_id, engine_id, flight_cycle_number, pow(flight_cycle_number, 2) AS cycle_squared,
           CASE WHEN flight_cycle_number >= 0 THEN ln(1 + flight_cycle_number) END AS cycle_log,
           max(flight_cycle_number) OVER (PARTITION BY engine_id) AS engine_max_cycle,
           {LIFE_FRACTION} AS cycle_percentage
    FROM readings
)
"""

INTERACTION_FEATURES = f"""
SELECT reading_id, engine_id, {HEALTH_CODE} AS health_code,
       hpt_outlet_temperature_r / nullif(hpc_outlet_temperature_r + 1e-8, 0) AS temp_ratio_hpt_hpc,
       hpt_outlet_temperature_r - hpc_outlet_temperature_r AS temp_diff_hpt_hpc,
       press_ratio_hpc * hpc_outlet_temperature_r AS press_temp_interaction
FROM {READINGS}
"""

_OTHER_FAMILIES = (
    TREND_FEATURES,
    EMA_FEATURES,
    CUMULATIVE_FEATURES,
    ENGINE_BASELINES,
    LIFECYCLE_FEATURES,
    INTERACTION_FEATURES,
)

FEATURE_TABLE = f"""
SELECT * EXCLUDE (seq_no, flight_cycle_number, lifecycle_stage, health_code)
FROM ({ROLLING_FEATURES}) {repeat_template("JOIN ({c}) USING (reading_id, engine_id)", _OTHER_FAMILIES, " ")}
"""
