"""Incrementally maintain per-engine features from readings that may arrive out of order.

Counts, totals and peaks are order-independent and are merged incrementally. The other features need the engine's
*tail*: the readings within one smoothing horizon before its latest reading, and before each sensor's latest non-null
value. The tail stays bounded regardless of how long a sensor outage lasts, and is stored with the engine's features.

Every reading is also appended once to a history table. An engine's history is read only when a late reading becomes
a sensor's latest non-null value at a position where the tail has a gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline
from pyspark.sql.types import StructType

from onwing.functions import sql
from onwing.operators.features import SMOOTHING, build_engine_history, smoothing_horizon
from onwing.operators.skew import LookupTable
from onwing.schema import CYCLE, ENGINE, KEY_SENSORS, ROW_ID
from onwing.sources import files, tables
from onwing.sources.scratch import materialize, resolve_output_dir
from onwing.streaming.runtime import (
    StreamSettings,
    create_streaming_session,
    read_stream,
    run_foreach_batch,
)
from onwing.streaming.upserts import UpsertTable, read_batches, write_batch

WINDOW = 10

_REACH = max(WINDOW, smoothing_horizon())
_ENDS = ("last_place", *(f"{sensor}_place" for sensor in KEY_SENSORS))
# ``follows_gap`` marks a reading whose predecessor was excluded from the tail.
_TAIL_FIELDS = {
    CYCLE: "bigint",
    ROW_ID: "bigint",
    **dict.fromkeys(KEY_SENSORS, "double"),
    "follows_gap": "boolean",
}
_TAIL = f"array<struct<{', '.join(f'{name} {dtype}' for name, dtype in _TAIL_FIELDS.items())}>>"
_SUFFIXES = (
    f"rolling_mean_{WINDOW}",
    f"rolling_std_{WINDOW}",
    "trend_1st",
    "ema",
    "total",
    "peak",
)
_FEATURES = ", ".join(
    f"{sensor}_{suffix} double" for sensor in KEY_SENSORS for suffix in _SUFFIXES
)
_STORED_SCHEMA = f"{ENGINE} bigint, n_readings bigint, last_reading_id bigint, {_FEATURES}, tail {_TAIL}"


def run_engine_features(
    spark: SparkSession,
    readings_path: str,
    output_dir: str,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain the ``engine_features`` table. Each micro-batch reads and upserts only the affected engines."""
    spark = create_streaming_session(spark)
    stream = read_stream(spark, readings_path, "readings", settings)
    readings = tables.nullify_non_finite(
        stream.select(ENGINE, CYCLE, ROW_ID, *KEY_SENSORS)
    )
    table = UpsertTable(
        spark,
        files.join(output_dir, "engine_features"),
        StructType.fromDDL(_STORED_SCHEMA),
        [ENGINE],
    )
    history_path = files.join(output_dir, "history")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_readings = write_batch(batch_df, history_path, batch_id)
        stored_features = materialize(
            table.read(before=batch_id, only=new_readings.select(ENGINE))
        )
        indexed_df = _add_row_positions(
            stored_features.select(ENGINE, inline("tail")).unionByName(
                new_readings, allowMissingColumns=True
            )
        )
        if (
            batch_id
            and not (
                engines_to_rebuild := _find_engines_needing_history(indexed_df)
            ).isEmpty()
        ):
            rebuild_lookup = LookupTable.of(engines_to_rebuild)
            history = read_batches(
                spark, history_path, readings.schema, range(batch_id + 1)
            )
            full_history = rebuild_lookup.attach_to(
                history, [ENGINE], "left_semi"
            ).selectExpr(*readings.columns, "false follows_gap")
            indexed_df = rebuild_lookup.attach_to(
                indexed_df, [ENGINE], "left_anti"
            ).unionByName(_add_row_positions(full_history))
        table.upsert(
            _compute_recent_features(indexed_df).join(
                _update_lifetime_features(stored_features, new_readings), ENGINE
            ),
            batch_id,
        )

    run_foreach_batch(readings, process_batch, output_dir, settings)
    return table.read().drop("tail")


def _add_row_positions(readings: DataFrame) -> DataFrame:
    """Add a per-engine row number (``place``) and the positions of the last reading and each sensor's last value."""
    numbered_df = materialize(build_engine_history(readings).numbered("place").result())
    position_exprs = [
        "place",
        *(f"IF({sensor} IS NULL, 0, place)" for sensor in KEY_SENSORS),
    ]
    end_positions = numbered_df.groupBy(ENGINE).agg(
        *sql.alias_expressions(
            {end_col: f"max({expr})" for end_col, expr in zip(_ENDS, position_exprs)}
        )
    )
    return LookupTable.of(end_positions).attach_to(numbered_df, [ENGINE])


def _find_engines_needing_history(indexed_df: DataFrame) -> DataFrame:
    """Return engines where a new reading is a sensor's last value but is not a full horizon past the tail's last gap."""
    earliest_new_end = (
        f"min(IF(follows_gap IS NULL AND place IN ({', '.join(_ENDS)}), place, NULL))"
    )
    needs_history = F.expr(
        f"{earliest_new_end} - {_REACH} < max(IF(follows_gap, place, NULL)) AS is_short"
    )
    return (
        indexed_df.groupBy(ENGINE).agg(needs_history).where("is_short").select(ENGINE)
    )


def _in_tail_condition(place: str) -> str:
    return f"({' OR '.join(f'{place} BETWEEN {end_col} - {_REACH} AND {end_col}' for end_col in _ENDS)})"


def _compute_recent_features(indexed_df: DataFrame) -> DataFrame:
    """Compute each engine's updated ``tail`` and the rolling, trend and EMA features derived from it."""
    follows_gap = (
        f"follows_gap IS TRUE OR (place > 1 AND NOT {_in_tail_condition('place - 1')})"
    )
    tail_df = sql.assign(
        indexed_df.where(_in_tail_condition("place")), {"follows_gap": follows_gap}
    )
    feature_exprs = {"last_reading_id": f"max_by({ROW_ID}, place)"}
    feature_exprs["tail"] = f"collect_list(struct({', '.join(_TAIL_FIELDS)}))"
    for sensor in KEY_SENSORS:
        window_value = f"IF(place > last_place - {WINDOW}, {sensor}, NULL)"
        last, previous = (
            f"max(IF(place = last_place - {lag}, {sensor}, NULL))" for lag in (0, 1)
        )
        # Measure age from the sensor's last non-null value so that weights do not underflow during a long outage.
        weight = f"IF({sensor} IS NULL, NULL, pow({sql.number(1 - SMOOTHING)}, {sensor}_place - place))"
        feature_exprs |= {
            f"{sensor}_rolling_mean_{WINDOW}": f"avg({window_value})",
            f"{sensor}_rolling_std_{WINDOW}": f"IF({sql.is_constant(window_value)}, 0, 1) * stddev_samp({window_value})",
            f"{sensor}_trend_1st": f"{last} - {previous}",
            f"{sensor}_ema": f"sum({sensor} * {weight}) / sum({weight})",
        }
    return tail_df.groupBy(ENGINE).agg(*sql.alias_expressions(feature_exprs))


def _update_lifetime_features(
    stored_features: DataFrame, new_readings: DataFrame
) -> DataFrame:
    """Update the stored counts, totals and peaks, treating each new reading as a single-row partial aggregate."""
    row_exprs = {"n_readings": "1L"}
    merge_exprs = {"n_readings": "sum(n_readings)"}
    for sensor in KEY_SENSORS:
        for name, agg_func in ((f"{sensor}_total", "sum"), (f"{sensor}_peak", "max")):
            row_exprs[name], merge_exprs[name] = sensor, f"{agg_func}({name})"
    partial_aggs = stored_features.select(ENGINE, *merge_exprs).unionByName(
        new_readings.select(ENGINE, *sql.alias_expressions(row_exprs))
    )
    return partial_aggs.groupBy(ENGINE).agg(*sql.alias_expressions(merge_exprs))


def stream_engine_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available readings and return each engine's features. See :func:`run_engine_features`."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_engine_features")
    return run_engine_features(spark, tables.table_path(data_dir, "readings"), job_dir)
