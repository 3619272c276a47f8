"""Column names and the declared schemas of the input tables."""

ROW_ID = "reading_id"
ENGINE = "engine_id"
SUBSET = "fd_set"
CYCLE = "flight_cycle_number"
LABEL = "rul"
STATE = "health_state"
HEALTH_CODE = "health_code"
PREDICTION = "predicted_rul"
MODEL = "model_name"
SPLIT = "split_name"

HPT_TEMPERATURE = "hpt_outlet_temperature_r"
HPC_TEMPERATURE = "hpc_outlet_temperature_r"
LPC_TEMPERATURE = "lpc_outlet_temperature_r"
FAN_MARGIN = "fan_stall_margin"
HPC_PRESSURE_RATIO = "press_ratio_hpc"

# Sensors used to derive time-series features.
KEY_SENSORS = (HPT_TEMPERATURE, HPC_TEMPERATURE, LPC_TEMPERATURE, FAN_MARGIN)

SENSORS = (
    *KEY_SENSORS,
    "lpc_stall_margin",
    HPC_PRESSURE_RATIO,
    "press_ratio_fan",
    "fuel_flow_per_speed",
    "temp_ratio_hpt_lpc",
    "temp_ratio_hpc_lpc",
    "fan_speed_demand_pct",
    "hpt_outlet_temperature_r_trend",
    "hpc_outlet_temperature_r_trend",
    "fan_stall_margin_trend",
)

# Input features for models trained on raw telemetry.
MODEL_INPUTS = (*SENSORS, HEALTH_CODE)

# The columns that a telemetry file may contain, with their data types.
TELEMETRY_TYPES = {
    ENGINE: "bigint",
    SUBSET: "string",
    CYCLE: "bigint",
    LABEL: "bigint",
    STATE: "string",
    **dict.fromkeys(SENSORS, "double"),
}
REQUIRED_COLUMNS = (ENGINE, LABEL)

_TELEMETRY_FIELDS = ", ".join(
    f"{name} {data_type}" for name, data_type in TELEMETRY_TYPES.items()
)

TABLE_SCHEMAS = {
    "readings": f"reading_id bigint, {_TELEMETRY_FIELDS}, recorded_at timestamp_ntz",
    "csv_uploads": "upload_id bigint, file_name string, received_at timestamp_ntz, body string",
    "split_lists": "engine_id bigint, split_name string",
    "predictions": "reading_id bigint, model_name string, predicted_rul double, scored_at timestamp_ntz",
    "forecasts": (
        "forecast_id bigint, engine_id bigint, issued_at timestamp_ntz, flight_cycle_number string, "
        "predicted_rul double, health_status string, failure_reason string, action_required string"
    ),
    "run_archive": "run_id bigint, run_kind string, written_at timestamp_ntz, body string",
    "model_terms": "model_name string, feature string, center double, spread double, weight double",
    "model_nodes": (
        "model_name string, tree_no bigint, node_no bigint, feature string, threshold double, "
        "gain double, contribution double"
    ),
    "advice_texts": "tier string, reason string, advice string, checklist array<string>",
}
