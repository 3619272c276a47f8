"""DuckDB SQL equivalents of the :mod:`onwing.plans.exploration` queries."""

from onwing.plans.exploration import PLOTTED_FEATURES
from onwing.plans.shared_sql import (
    ENGINE_CYCLE_WINDOW,
    READINGS,
    bin_index_sql,
    repeat_template,
)
from onwing.schema import SENSORS, TELEMETRY_TYPES

_TYPES = {"reading_id": "bigint", **TELEMETRY_TYPES, "recorded_at": "timestamp_ntz"}
_COPIES = f"PARTITION BY {', '.join(list(_TYPES)[1:])} ORDER BY reading_id"
_TRENDS = [name for name in SENSORS if name.endswith("_trend")]

EXPLORE_TELEMETRY = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows, count({name}) AS n_filled,
           count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct,
           count(DISTINCT {name}) = 1 AS is_constant
    FROM {READINGS}
    """ for name, data_type in _TYPES.items())

DUPLICATE_READINGS = f"""
SELECT reading_id, engine_id, flight_cycle_number, min(reading_id) OVER ({_COPIES}) AS first_reading_id,
       row_number() OVER ({_COPIES}) - 1 AS copy_no
FROM {READINGS} QUALIFY copy_no > 0
"""

CLEAN_READINGS = f"""
SELECT * FROM (
    SELECT * REPLACE ({repeat_template("coalesce({c}, 0) AS {c}", _TRENDS)})
    FROM (SELECT * FROM {READINGS} QUALIFY row_number() OVER ({_COPIES}) = 1)
)
WHERE {repeat_template("{c} IS NOT NULL", _TYPES, " AND ")}
"""

STUCK_SENSORS = f"""
WITH cells AS (SELECT * FROM {READINGS} UNPIVOT INCLUDE NULLS (v FOR sensor IN ({repeat_template("{c}")})))
SELECT engine_id, sensor, CASE WHEN count(v) = 0 THEN 'dead' ELSE 'stuck' END AS fault,
       count(*) AS n_readings, count(v) AS n_values, min(v) AS stuck_value
FROM cells WHERE sensor IN (SELECT sensor FROM cells GROUP BY sensor HAVING count(DISTINCT v) > 1)
GROUP BY engine_id, sensor HAVING count(v) = 0 OR (count(v) > 1 AND count(DISTINCT v) = 1)
"""

ENGINE_SUMMARY = """
SELECT engine_id, count(*) AS n_readings, count(rul) AS n_labels, min(rul) AS min_rul, max(rul) AS max_rul,
       avg(rul) AS mean_rul, max(flight_cycle_number) AS last_cycle,
       first(health_state ORDER BY flight_cycle_number NULLS LAST, reading_id)
           FILTER (health_state IS NOT NULL) AS first_state
FROM readings GROUP BY engine_id
"""

DATASET_SUMMARY = """
SELECT count(DISTINCT engine_id) AS n_engines, count(*) AS n_readings,
       count(*) / nullif(count(DISTINCT engine_id), 0) AS readings_per_engine, count(rul) AS n_labels,
       avg(rul) AS mean_rul, stddev_samp(rul) AS std_rul, min(rul) AS min_rul, quantile_cont(rul, 0.25) AS q1_rul,
       quantile_cont(rul, 0.5) AS median_rul, quantile_cont(rul, 0.75) AS q3_rul, max(rul) AS max_rul
FROM readings
"""

HEALTH_STATE_DISTRIBUTION = """
SELECT row_number() OVER (ORDER BY count(*) DESC, health_state NULLS LAST)::INT AS rank_no, health_state,
       count(*) AS n_readings, 100 * count(*) / sum(count(*)) OVER () AS pct,
       coalesce(health_state IN ('critical', 'degraded', 'healthy'), false) AS is_known
FROM readings GROUP BY health_state
"""

PAIRWISE_DENSITY = f"""
WITH cells AS (
    SELECT reading_id, health_state, feature, list_position({list(PLOTTED_FEATURES)}, feature) AS place,
           {bin_index_sql("v", "PARTITION BY feature")} AS bin
    FROM (SELECT * REPLACE (rul::DOUBLE AS rul) FROM {READINGS})
    UNPIVOT (v FOR feature IN ({repeat_template("{c}", PLOTTED_FEATURES)}))
)
SELECT x.feature AS feature_x, y.feature AS feature_y, x.health_state, x.bin AS bin_x, y.bin AS bin_y,
       count(*) AS n_readings
FROM cells x JOIN cells y USING (reading_id) WHERE x.place < y.place AND x.health_state IS NOT NULL GROUP BY ALL
"""

ENGINE_TRACES = f"""
SELECT reading_id, engine_id, row_number() OVER ({ENGINE_CYCLE_WINDOW}) AS seq_no, flight_cycle_number, rul,
       hpt_outlet_temperature_r, fan_stall_margin,
       avg(hpt_outlet_temperature_r) OVER ({ENGINE_CYCLE_WINDOW} ROWS 4 PRECEDING) AS hpt_smoothed
FROM {READINGS}
WHERE engine_id IN (SELECT engine_id FROM readings GROUP BY engine_id ORDER BY min(reading_id) LIMIT 5)
"""
