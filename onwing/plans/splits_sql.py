"""DuckDB SQL equivalents of the queries in :mod:`onwing.plans.splits`."""

from onwing.plans.shared_sql import (
    HEALTH_CODE,
    ENGINE_CYCLE_WINDOW,
    READINGS,
    repeat_template,
    histogram_sql,
)

_LISTED = f"""(
    SELECT *, {HEALTH_CODE} AS health_code FROM {READINGS} JOIN (SELECT DISTINCT * FROM split_lists) USING (engine_id)
)"""

RUL_STRATA = f"""
WITH quantiles AS (
    SELECT round(unnest(quantile_cont(rul, [0.2, 0.4, 0.6, 0.8])), 6) AS cut, min(rul) AS lo, max(rul) AS hi
    FROM readings
),
cuts AS (SELECT DISTINCT cut FROM quantiles WHERE cut > lo AND cut < hi)
SELECT *, health_code || '_' || rul_bin AS stratum FROM (
    SELECT reading_id, rul, {HEALTH_CODE} AS health_code,
           CASE WHEN rul IS NOT NULL THEN (SELECT count(*) FROM cuts WHERE cut <= rul)::INT END AS rul_bin
    FROM readings
)
"""

EXPANDING_FOLDS = f"""
WITH placed AS (
    SELECT reading_id, engine_id, row_number() OVER ({ENGINE_CYCLE_WINDOW}) AS place, count(*) OVER (PARTITION BY engine_id) AS n
    FROM readings
)
SELECT fold_no::INT AS fold_no, reading_id, engine_id,
       CASE WHEN place <= n - (5 - fold_no) * (n // 6) THEN 'train' ELSE 'test' END AS fold_role
FROM (SELECT *, unnest(range(5)) AS fold_no FROM placed) WHERE n >= 6 AND place <= n - (4 - fold_no) * (n // 6)
"""

SPLIT_STATISTICS = f"""
SELECT split_name, count(DISTINCT engine_id) AS n_engines, count(*) AS n_readings,
       n_readings / n_engines AS readings_per_engine, avg(rul) AS mean_rul, stddev_samp(rul) AS std_rul,
       min(rul) AS min_rul, max(rul) AS max_rul
FROM {_LISTED} GROUP BY split_name
"""

SPLIT_STATE_MIX = f"""
SELECT split_name, code AS health_code, count(*) FILTER (health_code = code) AS n_readings,
       n_readings / count(*) AS proportion
FROM (SELECT *, unnest([0, 1, 2]) AS code FROM {_LISTED}) GROUP BY split_name, code
"""

SPLIT_LABEL_HISTOGRAM = histogram_sql(_LISTED, "split_name", "rul", "n_readings")

SPLIT_LEAKAGE = " UNION ALL ".join(
    f"""
    SELECT '{split_a}' AS split_a, '{split_b}' AS split_b, count(DISTINCT engine_id) AS n_engines,
           count(*) AS n_readings, count(*) > 0 AS leaks
    FROM readings
    WHERE engine_id IN (SELECT engine_id FROM split_lists WHERE split_name = '{split_a}')
      AND engine_id IN (SELECT engine_id FROM split_lists WHERE split_name = '{split_b}')
    """
    for split_a, split_b in (
        ("train", "validation"),
        ("validation", "test"),
        ("train", "test"),
    )
)

WRITE_SPLIT_FILES = f"SELECT split_name, reading_id, health_code, {repeat_template('{c}')}, rul FROM {_LISTED}"
