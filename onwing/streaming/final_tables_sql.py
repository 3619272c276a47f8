"""DuckDB reference queries for each streaming job's expected output after all input is processed."""

from onwing.plans.dashboard_sql import FLEET, risk_assessment_sql
from onwing.plans.features_sql import EMA_FEATURES, ROLLING_FEATURES, TREND_FEATURES
from onwing.plans.ingestion_sql import PARSED_LINES
from onwing.plans.scoring_sql import linear_predictions_sql
from onwing.plans.shared_sql import (
    HEALTH_STATUS,
    LABELLED_PREDICTIONS,
    READINGS,
    RISK_CATEGORY,
    RISK_PCT,
    repeat_template,
)
from onwing.schema import KEY_SENSORS

MERGED_UPLOADS = f"""
SELECT engine_id, flight_cycle_number, upload_id, line_no, fd_set, rul, health_state, {repeat_template("{c}")}
FROM {PARSED_LINES} WHERE reason IS NULL AND flight_cycle_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY engine_id, flight_cycle_number ORDER BY received_at DESC, upload_id DESC, line_no DESC
) = 1
"""

CURRENT_ENGINE_FEATURES = f"""
WITH lifetimes AS (
    SELECT engine_id, count(*) AS seq_no, {repeat_template("sum({c}) AS {c}_total, max({c}) AS {c}_peak", KEY_SENSORS)}
    FROM {READINGS} GROUP BY engine_id
)
SELECT engine_id, seq_no AS n_readings, reading_id AS last_reading_id,
       {repeat_template("{c}_rolling_mean_10, {c}_rolling_std_10, {c}_trend_1st, {c}_ema, {c}_total, {c}_peak", KEY_SENSORS)}
FROM lifetimes JOIN ({TREND_FEATURES}) USING (engine_id, seq_no)
JOIN ({ROLLING_FEATURES}) USING (engine_id, reading_id) JOIN ({EMA_FEATURES}) USING (engine_id, reading_id)
"""

SCORED_READINGS = f"""
SELECT reading_id, engine_id, predicted_rul, {RISK_PCT} AS risk_pct, {RISK_CATEGORY} AS risk_category,
       {HEALTH_STATUS} AS health_status
FROM ({linear_predictions_sql("SELECT 'ridge_v2' AS model_name")})
"""

DAILY_MODEL_ERRORS = f"""
SELECT model_name, scored_at::DATE AS score_date, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       avg(e) AS bias, count(*) FILTER (e > 0) AS n_over
FROM {LABELLED_PREDICTIONS} GROUP BY ALL
"""

CURRENT_FLEET = f"""
SELECT engine_id, forecast_id, issued_at, cycles, predicted_rul, risk_pct, risk_category, priority, days_until_failure
FROM {FLEET}
"""

DAILY_ALERTS = f"""
SELECT issued_at::DATE AS alert_date, alert_name, count(DISTINCT forecast_id) AS n_forecasts,
       count(DISTINCT engine_id) AS n_engines, min(predicted_rul) AS lowest_rul
FROM (
    SELECT *, risk_pct > 66 AS critical_category, predicted_rul < 50 AS low_rul, risk_pct > 80 AS high_risk
    FROM {risk_assessment_sql("forecasts")}
) UNPIVOT (set_off FOR alert_name IN (critical_category, low_rul, high_risk))
WHERE set_off GROUP BY ALL
"""
