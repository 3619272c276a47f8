"""DuckDB SQL equivalents of the queries in :mod:`onwing.plans.preprocessing`."""

from onwing.plans.features_sql import FEATURE_TABLE
from onwing.plans.shared_sql import (
    HEALTH_CODE,
    IS_HELD_OUT,
    ENGINE_CYCLE_WINDOW,
    READINGS,
    repeat_template,
)
from onwing.schema import SENSORS

_TRENDS = [name for name in SENSORS if name.endswith("_trend")]
_LEVELS = [name for name in SENSORS if name not in _TRENDS]

_CELLS = f"""(
    SELECT reading_id, engine_id, rul, {IS_HELD_OUT} AS held_out, feature, v
    FROM {READINGS} UNPIVOT INCLUDE NULLS (v FOR feature IN ({repeat_template("{c}")}))
)"""
_SENSOR_COLUMNS = repeat_template("any_value(result) FILTER (feature = '{c}') AS {c}")
_QUARTILES = "quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3"
_FENCES = f"{_QUARTILES}, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi"
_CLIPPED = "CASE WHEN v < lo THEN lo WHEN v > hi THEN hi ELSE v END"
_SCALED = "(v - center) / CASE WHEN spread < 1e-12 THEN 1 ELSE spread END"

IMPUTE_FORWARD_FILL = f"""
SELECT reading_id, engine_id,
       {repeat_template(f"coalesce(last_value(r.{{c}} IGNORE NULLS) OVER ({ENGINE_CYCLE_WINDOW}), 0) AS {{c}}", _TRENDS)},
       {repeat_template("(r.{c} IS NULL)::INT", _TRENDS, " + ")} AS n_filled
FROM {READINGS} r
"""

IMPUTE_MEDIAN = f"""
WITH by_engine AS (
    SELECT *, coalesce(v, median(v) OVER (PARTITION BY feature, engine_id)) AS partly
    FROM {_CELLS} WHERE feature NOT LIKE '%trend'
),
filled AS (SELECT *, coalesce(partly, median(partly) OVER (PARTITION BY feature)) AS result FROM by_engine)
SELECT reading_id, engine_id, {repeat_template("any_value(result) FILTER (feature = '{c}') AS {c}", _LEVELS)},
       (count(result) - count(v))::INT AS n_filled
FROM filled GROUP BY ALL
"""

CLIP_IQR = f"""
WITH fences AS (SELECT feature, {_FENCES} FROM {_CELLS} GROUP BY feature)
SELECT reading_id, {_SENSOR_COLUMNS}, (count(*) FILTER (abs(result - v) > 1e-9))::INT AS n_clipped
FROM (SELECT *, {_CLIPPED} AS result FROM {_CELLS} JOIN fences USING (feature)) GROUP BY ALL
"""

CLIP_ZSCORE = f"""
WITH moments AS (
    SELECT feature, avg(v) AS mean, stddev_pop(v) AS deviation, min(v) < max(v) AS varies,
           mean - 3 * stddev_samp(v) AS lo, mean + 3 * stddev_samp(v) AS hi
    FROM {_CELLS} GROUP BY feature
),
flagged AS (SELECT *, varies AND abs(v - mean) > 3 * deviation AS outlier FROM {_CELLS} JOIN moments USING (feature))
SELECT reading_id, {_SENSOR_COLUMNS}, (count(*) FILTER (outlier))::INT AS n_outliers
FROM (
    SELECT *, CASE WHEN bool_or(outlier) OVER (PARTITION BY feature) THEN {_CLIPPED} ELSE v END AS result FROM flagged
)
GROUP BY ALL
"""


def _scaled(statistics: str, keys: str = "reading_id", fitted_on: str = "true") -> str:
    return f"""
    WITH fitted AS (SELECT feature, {statistics} FROM {_CELLS} WHERE {fitted_on} GROUP BY feature)
    SELECT {keys}, {_SENSOR_COLUMNS}
    FROM (SELECT *, {_SCALED} AS result FROM {_CELLS} LEFT JOIN fitted USING (feature)) GROUP BY ALL
    """


SCALE_STANDARD = _scaled("avg(v) AS center, stddev_pop(v) AS spread")

SCALE_ROBUST = _scaled(f"{_QUARTILES}, q2 AS center, q3 - q1 AS spread")

SCALE_MINMAX = _scaled(
    "min(v) AS center, max(v) - min(v) AS spread",
    "reading_id, held_out",
    "NOT held_out",
)

FEATURE_RELEVANCE = f"""
WITH binned AS (
    SELECT feature, v, rul,
           10 * (rank() OVER (PARTITION BY feature ORDER BY v) - 1) // count(*) OVER (PARTITION BY feature) AS x,
           10 * (rank() OVER (PARTITION BY feature ORDER BY rul) - 1) // count(*) OVER (PARTITION BY feature) AS y
    FROM {_CELLS} WHERE v IS NOT NULL AND rul IS NOT NULL
),
shares AS (
    SELECT feature, x, y, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS p FROM binned GROUP BY feature, x, y
),
terms AS (
    SELECT feature, p * ln(p / sum(p) OVER (PARTITION BY feature, x) / sum(p) OVER (PARTITION BY feature, y)) AS term
    FROM shares
),
linear AS (
    SELECT feature, count(*) AS n,
           CASE WHEN min(v) < max(v) AND min(rul) < max(rul) AND count(*) > 2 THEN pow(corr(v, rul), 2) END AS r2
    FROM binned GROUP BY feature
),
scores AS (
    SELECT feature, coalesce(n, 0) AS n, r2 / nullif(1 - r2, 0) * (n - 2) AS f_score, mutual_info
    FROM (SELECT unnest({list(SENSORS)}) AS feature) LEFT JOIN linear USING (feature)
    LEFT JOIN (SELECT feature, sum(term) AS mutual_info FROM terms GROUP BY feature) USING (feature)
)
SELECT *, f_score IS NOT NULL AND row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature) <= 5
       OR mutual_info IS NOT NULL AND row_number() OVER (ORDER BY mutual_info DESC NULLS LAST, feature) <= 5
       AS shortlisted
FROM scores
"""


def _preprocessing_steps_sql(fitted_on: str) -> str:
    """Build the CTEs for all preprocessing steps, fitting fleet-wide statistics on rows matching ``fitted_on``."""
    return f"""
    WITH candidates AS MATERIALIZED (
        SELECT *, {fitted_on} AS fits FROM (
            SELECT reading_id, engine_id, rul, {HEALTH_CODE} AS health_code, flight_cycle_number, {repeat_template("{c}")},
                   f.* EXCLUDE (reading_id, engine_id) REPLACE (engine_max_cycle::DOUBLE AS engine_max_cycle)
            FROM {READINGS} JOIN ({FEATURE_TABLE}) f USING (reading_id, engine_id)
        ) UNPIVOT INCLUDE NULLS (
            raw FOR feature IN (COLUMNS(* EXCLUDE (reading_id, engine_id, rul, health_code, flight_cycle_number)))
        )
    ),
    by_engine AS MATERIALIZED (
        SELECT *, CASE WHEN regexp_matches(feature, 'trend|diff')
            THEN coalesce(last_value(raw IGNORE NULLS) OVER (
                PARTITION BY feature, engine_id ORDER BY flight_cycle_number NULLS LAST, reading_id), 0)
            ELSE coalesce(raw, median(raw) OVER (PARTITION BY feature, engine_id)) END AS partly
        FROM candidates
    ),
    medians AS (SELECT feature, median(partly) FILTER (fits) AS fallback FROM by_engine GROUP BY feature),
    filled AS MATERIALIZED (SELECT *, coalesce(partly, fallback) AS v FROM by_engine JOIN medians USING (feature)),
    fences AS (SELECT feature, {_FENCES} FROM filled WHERE fits GROUP BY feature),
    clipped AS MATERIALIZED (SELECT filled.* REPLACE ({_CLIPPED} AS v) FROM filled JOIN fences USING (feature)),
    fitted AS (
        SELECT feature, {_QUARTILES}, q2 AS center, q3 - q1 AS spread, count(rul) AS n,
               CASE WHEN count(DISTINCT v) FILTER (rul IS NOT NULL) > 1 AND min(rul) < max(rul)
                    THEN pow(corr(v, rul), 2) END AS r_squared
        FROM clipped WHERE fits GROUP BY feature
    ),
    ranked AS (
        SELECT *, row_number() OVER (ORDER BY round(r_squared, 9) DESC NULLS LAST, feature)::INT AS rank_no FROM fitted
    )
    """


def _processed_readings_sql(fitted_on: str, applied_to: str) -> str:
    return f"""
    {_preprocessing_steps_sql(fitted_on)},
    chosen AS (SELECT *, row_number() OVER (ORDER BY feature) AS place FROM ranked WHERE rank_no <= 20)
    SELECT reading_id, engine_id, rul, health_code, flight_cycle_number,
           {repeat_template(f"any_value({_SCALED}) FILTER (place = {{c}}) AS feature_{{c:02d}}", range(1, 21))}
    FROM clipped JOIN chosen USING (feature) WHERE {applied_to} GROUP BY ALL
    """


PREPROCESS_TELEMETRY = _processed_readings_sql(fitted_on="true", applied_to="true")

APPLY_PREPROCESSOR = _processed_readings_sql(
    fitted_on=f"NOT {IS_HELD_OUT}", applied_to="NOT fits"
)

PREPROCESSING_REPORT = f"""
{_preprocessing_steps_sql("true")}
SELECT feature, count(*) AS n_rows, count(v) - count(raw) AS n_filled, lo AS lower_bound, hi AS upper_bound,
       count(*) FILTER (v < lo - 1e-9 OR v > hi + 1e-9) AS n_clipped
FROM filled JOIN fences USING (feature) GROUP BY ALL
"""

SELECT_FEATURES = f"""
{_preprocessing_steps_sql("true")}
SELECT feature, r_squared, CASE WHEN r_squared < 1 AND n > 2 THEN r_squared / (1 - r_squared) * (n - 2) END AS f_score,
       rank_no, rank_no <= 20 AS selected
FROM ranked
"""
