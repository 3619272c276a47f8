"""Time-series features derived from each engine's reading history.

Each ``with_*`` function takes and returns an engine history (see :func:`build_engine_history`), so any
combination of them shares one shuffle. Non-finite input values must already be replaced with null.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from onwing.functions import sql
from onwing.operators.ordered import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    OrderedGroups,
    Running,
)
from onwing.schema import (
    CYCLE,
    ENGINE,
    HPC_PRESSURE_RATIO,
    HPC_TEMPERATURE,
    HPT_TEMPERATURE,
    KEY_SENSORS,
    ROW_ID,
)

ROLLING_WINDOWS = (3, 5, 10)
SMOOTHING = 0.3
TREND_LOOKBACK = 2

# EMA weight cutoff, far below double precision relative to the latest value's weight of 1.
_NEGLIGIBLE_WEIGHT = 1e-24

# Maps each interaction feature to its required sensors and SQL expression.
_INTERACTIONS = {
    "temp_ratio_hpt_hpc": (
        (HPT_TEMPERATURE, HPC_TEMPERATURE),
        f"try_divide({HPT_TEMPERATURE}, {HPC_TEMPERATURE} + 1e-8)",
    ),
    "temp_diff_hpt_hpc": (
        (HPT_TEMPERATURE, HPC_TEMPERATURE),
        f"{HPT_TEMPERATURE} - {HPC_TEMPERATURE}",
    ),
    "press_temp_interaction": (
        (HPC_PRESSURE_RATIO, HPC_TEMPERATURE),
        f"{HPC_PRESSURE_RATIO} * {HPC_TEMPERATURE}",
    ),
}


@dataclass(frozen=True)
class FeatureSettings:
    """Configuration of the features to derive.

    ``engine_keys`` can include the subset tag when merged subsets reuse engine ids. ``whole_life`` features
    use an engine's future readings, which are not available at inference time.
    """

    sensors: Sequence[str] = KEY_SENSORS
    windows: Sequence[int] = ROLLING_WINDOWS
    smoothing: float = SMOOTHING
    interactions: bool = True
    whole_life: bool = True
    engine_keys: Sequence[str] = (ENGINE,)


def time_order(readings: DataFrame) -> tuple[str, ...]:
    """Return the sort keys: cycle (nulls last) then row id, or only row id if there is no cycle column."""
    return (
        (f"{CYCLE} IS NULL", CYCLE, ROW_ID) if CYCLE in readings.columns else (ROW_ID,)
    )


def build_engine_history(
    readings: DataFrame, lookback: int = 0, keys: Sequence[str] = (ENGINE,)
) -> OrderedGroups:
    """Group readings by engine and order them chronologically."""
    return OrderedGroups.of(readings, keys, time_order(readings), lookback)


def smoothing_horizon(smoothing: float = SMOOTHING) -> int:
    """Return the number of preceding rows that can still affect the exponential moving average (EMA)."""
    if not 0 < smoothing < 1:
        raise ValueError(f"smoothing must lie between 0 and 1, got {smoothing}")
    return math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log(1 - smoothing))


def build_recent_history(
    readings: DataFrame,
    sensors: Sequence[str] = KEY_SENSORS,
    windows: Sequence[int] = (),
    trends: bool = False,
    smoothing: float | None = None,
    keys: Sequence[str] = (ENGINE,),
) -> OrderedGroups:
    """Build an engine history with trailing-window features for each sensor ``S``.

    ``windows`` adds ``S_rolling_{mean,std,max,min}_n`` over the last ``n`` rows. ``trends`` adds
    ``S_trend_1st`` and ``S_trend_2nd``, the first and second differences.
    ``smoothing`` adds ``S_ema``, the exponential moving average in which the value at lag ``i`` has weight
    ``(1 - smoothing) ** i``; the average is forward-filled on rows where the sensor is null.
    """
    lookbacks = [window_size - 1 for window_size in windows]
    lookbacks.append(TREND_LOOKBACK if trends else 0)
    lookbacks.append(0 if smoothing is None else smoothing_horizon(smoothing))
    history = build_engine_history(readings, max(lookbacks), keys)

    def add_trailing_features(df: DataFrame) -> DataFrame:
        if smoothing is not None:
            df = _with_exponential_means(df, history, sensors, smoothing)
        diff_exprs = _trend_exprs(history, sensors) if trends else {}
        return sql.assign(
            _with_rolling_statistics(df, history, sensors, windows), diff_exprs
        )

    history = history.trailing(add_trailing_features)
    if smoothing is None:
        return history
    return history.running(
        {f"{sensor}_ema": (Running.LAST, f"{sensor}_ema") for sensor in sensors}
    )


def _with_rolling_statistics(
    df: DataFrame,
    history: OrderedGroups,
    sensors: Sequence[str],
    windows: Sequence[int],
) -> DataFrame:
    stat_exprs, exact_mean_exprs = {}, {}
    for sensor in sensors:
        for window_size in windows:
            over_clause = history.over(
                f"ROWS BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW"
            )
            names = [
                f"{sensor}_rolling_{statistic}_{window_size}"
                for statistic in ("mean", "std", "max", "min")
            ]
            for name, agg_func in zip(names, ("avg", "stddev_samp", "max", "min")):
                stat_exprs[name] = f"{agg_func}({sql.quote(sensor)}) {over_clause}"
            # Use the exact value for a constant window, or rounding error would make a stuck sensor appear to vary.
            mean_col, _, max_col, min_col = map(sql.quote, names)
            exact_mean_exprs[names[0]] = (
                f"IF({min_col} = {max_col}, {min_col}, {mean_col})"
            )
    return sql.assign(sql.assign(df, stat_exprs), exact_mean_exprs)


def _trend_exprs(history: OrderedGroups, sensors: Sequence[str]) -> dict[str, str]:
    diff_exprs = {}
    for sensor in sensors:
        x = sql.quote(sensor)
        lag_1, lag_2 = (f"lag({x}, {offset}) {history.over()}" for offset in (1, 2))
        diff_exprs[f"{sensor}_trend_1st"] = f"{x} - {lag_1}"
        diff_exprs[f"{sensor}_trend_2nd"] = f"({x} - {lag_1}) - ({lag_1} - {lag_2})"
    return diff_exprs


def _with_exponential_means(
    df: DataFrame, history: OrderedGroups, sensors: Sequence[str], smoothing: float
) -> DataFrame:
    """Add ``S_ema`` on rows where the sensor is non-null, in constant time per row.

    The EMA is a ratio of two running sums whose weights grow with the row number. The weights would
    overflow on a long history, so they reset in each block of :func:`smoothing_horizon` rows. A row then
    needs only the running sum within its own block and the total of the previous block.
    """
    block_size = smoothing_horizon(smoothing)
    decay = 1 - smoothing
    block_order = ["_block", "_place"]
    block_window = history.over(CUMULATIVE_FRAME, within=["_block"], order=["_place"])
    preceding_window = history.over(PRECEDING_ROWS_FRAME, order=block_order)

    block_sums, total_sums, ema_exprs = {}, {}, {}
    for index, sensor in enumerate(sensors):
        x = sql.quote(sensor)
        value_sum_col = f"_values_{index}"
        weight_sum_col = f"_weights_{index}"
        block_sums[value_sum_col] = f"sum(coalesce({x} * _weight, 0)) {block_window}"
        block_sums[weight_sum_col] = f"sum(IF({x} IS NULL, 0, _weight)) {block_window}"
        ema = f"{value_sum_col} / {weight_sum_col}"
        # Use the current value when the EMA is within rounding error of it, so a constant series stays constant.
        ema_exprs[f"{sensor}_ema"] = (
            f"IF({x} IS NULL OR abs({ema} - {x}) <= 1e-14 * abs({x}), {x}, {ema})"
        )
    for name in block_sums:
        previous_block_sum = f"last(IF(_place % {block_size} = {block_size - 1}, {name}, NULL), true) {preceding_window}"
        total_sums[name] = (
            f"{name} + coalesce({previous_block_sum}, 0) * {sql.number(decay**block_size)}"
        )

    block_exprs = {
        "_block": f"_place DIV {block_size}",
        "_weight": f"pow({sql.number(decay)}, -(_place % {block_size}))",
    }
    for exprs in (
        {"_place": f"row_number() {history.over()} - 1"},
        block_exprs,
        block_sums,
        total_sums,
        ema_exprs,
    ):
        df = sql.assign(df, exprs)
    return df.drop("_place", *block_exprs, *block_sums)


def with_cumulative(
    history: OrderedGroups, sensors: Sequence[str] = KEY_SENSORS
) -> OrderedGroups:
    """Add ``S_cumsum`` and ``S_cummax``. Both are null where the sensor is null and resume on later rows."""
    aggregates = {
        f"{sensor}_{suffix}": (agg_type, sensor)
        for sensor in sensors
        for suffix, agg_type in (("cumsum", Running.SUM), ("cummax", Running.MAX))
    }
    null_mask_exprs = {
        name: f"IF({sql.quote(sensor)} IS NULL, NULL, {sql.quote(name)})"
        for name, (_, sensor) in aggregates.items()
    }
    return history.running(aggregates).assign(null_mask_exprs)


def with_baselines(
    history: OrderedGroups, sensors: Sequence[str] = KEY_SENSORS
) -> OrderedGroups:
    """Add each sensor's per-engine mean and sample standard deviation, and the reading's deviation from the mean."""
    moments = {}
    bounds = {}
    exact_moments = {}
    deviations = {}
    for index, sensor in enumerate(sensors):
        x = sql.quote(sensor)
        mean_col = f"{sensor}_engine_mean"
        std_col = f"{sensor}_engine_std"
        min_col = f"_lowest_{index}"
        max_col = f"_highest_{index}"
        moments |= {mean_col: f"avg({x})", std_col: f"stddev_samp({x})"}
        bounds |= {min_col: f"min({x})", max_col: f"max({x})"}
        exact_moments[mean_col] = (
            f"IF({min_col} = {max_col}, {min_col}, {sql.quote(mean_col)})"
        )
        exact_moments[std_col] = (
            f"IF({min_col} = {max_col}, 0, 1) * {sql.quote(std_col)}"
        )
        deviations[f"{sensor}_deviation_from_engine_mean"] = (
            f"{x} - {sql.quote(mean_col)}"
        )
    return (
        history.overall(moments | bounds)
        .assign(exact_moments)
        .assign(deviations)
        .drop(*bounds)
    )


def with_life_fraction(
    history: OrderedGroups, for_passes: bool = False
) -> OrderedGroups:
    """Add ``engine_max_cycle`` and ``cycle_percentage``, the elapsed fraction of the engine's observed life.

    Set ``for_passes`` when no other window function is applied to the history and it is scanned many times.
    """
    add_aggregates = history.overall_for_passes if for_passes else history.overall
    with_max_cycle = add_aggregates({"engine_max_cycle": f"max({CYCLE})"})
    return with_max_cycle.assign(
        {"cycle_percentage": f"try_divide({CYCLE}, engine_max_cycle)"}
    )


def with_full_history_features(
    history: OrderedGroups, sensors: Sequence[str], whole_life: bool
) -> OrderedGroups:
    """Add cumulative features and, if ``whole_life`` is set, features that also depend on future rows."""
    history = with_cumulative(history, sensors)
    if not whole_life:
        return history
    history = with_baselines(history, sensors)
    return with_life_fraction(history) if CYCLE in history.rows.columns else history


def cycle_terms() -> dict[str, str]:
    """Return SQL expressions for the non-linear transforms of the cycle counter."""
    cycle = f"double({CYCLE})"
    return {
        "cycle_squared": f"{cycle} * {cycle}",
        "cycle_log": f"IF({cycle} < 0, NULL, log1p({cycle}))",
    }


def interaction_terms(columns: Sequence[str]) -> dict[str, str]:
    """Return SQL expressions for the temperature and pressure interactions whose sensors are all in ``columns``."""
    return {
        name: expr
        for name, (required_cols, expr) in _INTERACTIONS.items()
        if set(required_cols) <= set(columns)
    }


def derive_features(
    readings: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> OrderedGroups:
    """Derive all configured features (87 by default), skipping those whose input column is missing."""
    sensors = [sensor for sensor in settings.sensors if sensor in readings.columns]
    history = build_recent_history(
        readings,
        sensors,
        settings.windows,
        trends=True,
        smoothing=settings.smoothing,
        keys=settings.engine_keys,
    )
    history = with_full_history_features(history, sensors, settings.whole_life)
    if CYCLE in readings.columns:
        history = history.assign(cycle_terms())
    return (
        history.assign(interaction_terms(readings.columns))
        if settings.interactions
        else history
    )
