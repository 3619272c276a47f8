"""DuckDB SQL equivalents of the queries in :mod:`onwing.plans.scoring`."""

from onwing.plans.shared_sql import READINGS, RUL_SCORE, repeat_template
from onwing.schema import SENSORS

_SENSOR_NAMES = repeat_template("'{c}'")
_FEATURE_VALUE = f"sensor_values[list_position({list(SENSORS)}, feature)]"


def linear_predictions_sql(model_names_sql: str) -> str:
    """Build a query that scores every reading with each linear model named by the ``model_names_sql`` subquery."""
    return f"""
    SELECT model_name, reading_id, engine_id,
           sum(CASE WHEN feature = 'intercept' THEN weight
                    ELSE coalesce(weight * ({_FEATURE_VALUE} - center) / coalesce(nullif(spread, 0), 1), 0) END)
               AS predicted_rul
    FROM (
        SELECT *, [{repeat_template("{c}")}] AS sensor_values, unnest((SELECT list(model_name) FROM ({model_names_sql}))) AS model_name
        FROM {READINGS}
    ) JOIN model_terms USING (model_name)
    GROUP BY ALL
    """


SCORE_LINEAR_MODELS = linear_predictions_sql(
    f"SELECT model_name FROM model_terms GROUP BY model_name HAVING bool_and(feature IN ('intercept', {_SENSOR_NAMES}))"
)

SCORE_TREE_MODELS = f"""
WITH RECURSIVE trees AS (
    SELECT DISTINCT model_name, tree_no FROM model_nodes
    WHERE model_name NOT IN (SELECT model_name FROM model_nodes WHERE feature NOT IN ({_SENSOR_NAMES}))
),
inputs AS (SELECT reading_id, engine_id, [{repeat_template("{c}")}] AS sensor_values FROM {READINGS}),
visits AS (
    SELECT tree.model_name, tree.tree_no, 1::BIGINT AS node_no, reading_id
    FROM (SELECT reading_id, unnest((SELECT list(trees) FROM trees)) AS tree FROM inputs)
    UNION ALL
    SELECT model_name, tree_no, 2 * node_no + coalesce({_FEATURE_VALUE} > threshold, false)::INT, reading_id
    FROM visits JOIN model_nodes USING (model_name, tree_no, node_no) JOIN inputs USING (reading_id)
    WHERE feature IS NOT NULL
)
SELECT model_name, reading_id, engine_id, coalesce(sum(contribution) FILTER (feature IS NULL), 0) AS predicted_rul
FROM visits JOIN inputs USING (reading_id) LEFT JOIN model_nodes USING (model_name, tree_no, node_no)
GROUP BY ALL
"""

EVALUATE_SAVED_MODELS = f"""
WITH models AS (
    SELECT 'linear' AS model_kind, model_name, bool_or(feature NOT IN ('intercept', {_SENSOR_NAMES})) AS failed
    FROM model_terms GROUP BY ALL
    UNION ALL
    SELECT 'trees', model_name, coalesce(bool_or(feature NOT IN ({_SENSOR_NAMES})), false) FROM model_nodes GROUP BY ALL
),
errors AS (
    SELECT model_kind, model_name, rul, predicted_rul - rul AS e
    FROM (
        SELECT 'linear' AS model_kind, * FROM ({SCORE_LINEAR_MODELS})
        UNION ALL SELECT 'trees', * FROM ({SCORE_TREE_MODELS})
    ) JOIN readings USING (reading_id, engine_id)
    WHERE rul IS NOT NULL AND engine_id IN (SELECT engine_id FROM split_lists WHERE split_name = 'test')
),
scores AS (
    SELECT model_kind, model_name, failed, CASE WHEN NOT failed THEN count(e) END AS n, sqrt(avg(e * e)) AS rmse,
           avg(abs(e)) AS mae, 1 - avg(e * e) / nullif(var_pop(rul), 0) AS r2, {RUL_SCORE} AS rul_score,
           100 * avg((abs(e) <= 5)::INT) AS within_5_pct, avg(e) AS bias, quantile_cont(abs(e), 0.95) AS p95_error
    FROM models LEFT JOIN errors USING (model_kind, model_name) GROUP BY model_kind, model_name, failed
)
SELECT *, CASE WHEN rmse IS NOT NULL
    THEN row_number() OVER (ORDER BY round(rmse, 4) NULLS LAST, model_name, model_kind)::INT END AS rank_no
FROM scores
"""
