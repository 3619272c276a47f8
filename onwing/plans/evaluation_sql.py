"""DuckDB SQL equivalents of the :mod:`onwing.plans.evaluation` queries, except those needing t or normal quantiles."""

from onwing.plans.shared_sql import (
    HEALTH_STATUS,
    LIFE_FRACTION,
    LIFECYCLE_STAGE,
    MATCHED_PREDICTIONS,
    LABELLED_PREDICTIONS,
    RISK_CATEGORY,
    RUL_SCORE,
    bin_index_sql,
    repeat_template,
    histogram_sql,
)

LABEL_FAILURE_RISK = f"""
SELECT reading_id, engine_id, flight_cycle_number, rul, model_name, predicted_rul,
       1 / (1 + exp(0.1 * (predicted_rul - 50))) AS failure_risk, {HEALTH_STATUS} AS health_status,
       {RISK_CATEGORY} AS risk_category
FROM {MATCHED_PREDICTIONS}
WHERE model_name = (
    SELECT model_name FROM {LABELLED_PREDICTIONS} GROUP BY model_name ORDER BY round(sqrt(avg(e * e)), 4), model_name LIMIT 1
)
"""

PREDICTION_ALIGNMENT_AUDIT = """
WITH matched AS (
    SELECT *, engine_id IS NOT NULL AS found, coalesce(isfinite(predicted_rul), false) AS has_value
    FROM (SELECT model_name, reading_id, predicted_rul, count(*) AS copies FROM predictions GROUP BY ALL)
    LEFT JOIN readings USING (reading_id)
)
SELECT *, n_orphans = 0 AND n_unscored = 0 AS aligned FROM (
    SELECT model_name, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_repeated,
           count(*) FILTER (NOT found) AS n_orphans, count(*) FILTER (found AND NOT has_value) AS n_no_value,
           count(*) FILTER (found AND has_value AND rul IS NULL) AS n_no_label,
           count(*) FILTER (has_value AND rul IS NOT NULL) AS n_usable,
           (SELECT count(DISTINCT reading_id) FROM matched WHERE found) - count(*) FILTER (found) AS n_unscored
    FROM matched GROUP BY model_name
)
"""

DIRECTIONAL_ACCURACY = f"""
SELECT model_name, count(*) AS n, count(*) FILTER (e > 0) AS n_over, count(*) FILTER (e < 0) AS n_under,
       count(*) FILTER (e = 0) AS n_exact, 100 * n_over / n AS over_pct, 100 * n_under / n AS under_pct,
       100 * count(*) FILTER (abs(e) <= 5) / n AS within_5_pct, avg(e) AS bias,
       CASE WHEN bias > 0 THEN 'Optimistic' WHEN bias < 0 THEN 'Pessimistic' ELSE 'Neutral' END AS bias_label
FROM {LABELLED_PREDICTIONS} GROUP BY model_name
"""

ERROR_PERCENTILES = f"""
SELECT model_name, count(*) AS n, {repeat_template("quantile_cont(abs(e), 0.{c}) AS p{c}_error", (50, 75, 90, 95, 99))}
FROM {LABELLED_PREDICTIONS} GROUP BY model_name
"""

RESIDUAL_HISTOGRAM = histogram_sql(LABELLED_PREDICTIONS, "model_name", "e", "n")

RESIDUAL_GRID = f"""
SELECT *, count(*) AS n FROM (
    SELECT model_name, x_axis, {bin_index_sql("x", "PARTITION BY model_name, x_axis")} AS x_bin,
           {bin_index_sql("e", "PARTITION BY model_name")} AS e_bin
    FROM (SELECT model_name, e, predicted_rul AS predicted, rul::DOUBLE AS actual FROM {LABELLED_PREDICTIONS})
    UNPIVOT (x FOR x_axis IN (predicted, actual))
)
GROUP BY ALL
"""

ERRORS_BY_LIFECYCLE_STAGE = f"""
SELECT model_name, coalesce({LIFECYCLE_STAGE}, 'Unknown') AS lifecycle_stage, count(*) AS n,
       count(DISTINCT engine_id) AS n_engines, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(e) AS bias,
       {RUL_SCORE} AS rul_score
FROM {LABELLED_PREDICTIONS} JOIN (SELECT reading_id, {LIFE_FRACTION} AS cycle_percentage FROM readings) USING (reading_id)
GROUP BY ALL
"""


def _number(json_path: str) -> str:
    is_number = f"json_type(entry, '$.{json_path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN (entry->'$.{json_path}')::DOUBLE END"


def _archive_entries_sql(kind: str, json_path: str) -> str:
    return f"""(
        SELECT run_id, written_at, unnest(names) AS model_name, unnest(json_extract(document, '$.*')) AS entry,
               generate_subscripts(names, 1) AS entry_no
        FROM (
            SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '{json_path}') AS document,
                   json_keys(document) AS names
            FROM run_archive WHERE run_kind = '{kind}'
        )
    )"""


_SCORES = ", ".join(
    f"{_number(f'{split}_results.{metric}')} AS {split}_{metric}"
    for split in ("train", "val")
    for metric in ("rmse", "mae", "r2", "mape")
)

TRAINING_LEADERBOARD = f"""
WITH results AS (
    SELECT run_id, model_name, {_SCORES}, -list_avg(folds) AS cv_mean, list_stddev_pop(folds) AS cv_std,
           {_number("training_time_seconds")} AS training_seconds,
           ({_number("train_results.early_predictions")})::BIGINT AS n_over,
           ({_number("train_results.late_predictions")})::BIGINT AS n_under
    FROM (
        SELECT *, try_cast(entry->'$.train_results.cv_scores' AS DOUBLE[]) AS folds
        FROM {_archive_entries_sql("training", "$.results")}
    )
    WHERE train_rmse IS NOT NULL AND NOT json_exists(entry, '$.error')
)
SELECT * EXCLUDE (validated), row_number() OVER (
    PARTITION BY run_id ORDER BY CASE WHEN validated THEN val_rmse ELSE cv_mean END NULLS LAST, model_name
)::INT AS rank_no
FROM (SELECT *, count(val_rmse) OVER (PARTITION BY run_id) > 0 AS validated FROM results)
"""

EVALUATION_ENTRIES = f"""(
    SELECT * EXCLUDE (entry), {repeat_template(_number("{c}") + " AS {c}", ("rmse", "mae", "r2"))}
    FROM {_archive_entries_sql("evaluation", "$")} WHERE rmse IS NOT NULL
)"""

EVALUATION_HISTORY = f"SELECT * EXCLUDE (entry_no) FROM {EVALUATION_ENTRIES}"
