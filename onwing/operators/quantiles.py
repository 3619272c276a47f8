"""Exact quantiles of groups and columns of any size.

Spark's ``percentile`` collects all of a group's distinct values in one task. Here a first pass builds a
fixed-size sketch with a bounded rank error, which brackets every target value. A second pass counts
the values, clamping each one outside the brackets down to the upper bound of the bracket below it. This
preserves their order, and leaves under one percent of them per quantile to be shuffled. Cumulative
counts then give the exact values.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onwing import cluster
from onwing.functions import sql
from onwing.operators.arrays import COLUMN_NO, VALUE, WideRows, iter_chunks
from onwing.operators.ordered import OrderedGroups, Running
from onwing.operators.skew import LookupTable
from onwing.sources.scratch import materialize

QUARTILE_LEVELS = (0.25, 0.5, 0.75)
GROUP_NO = "_group_no"

_GRID_STEPS = 1000
# The sketch's rank error is at most half a grid step.
_SKETCH_ACCURACY = 2 * _GRID_STEPS

_CHUNK_ROWS = 65_536
_DOWNSAMPLE_STRIDE = 64


@dataclass(frozen=True)
class Quantile:
    """A quantile linearly interpolated by ``fraction`` between two adjacent sorted values."""

    below: float
    above: float
    fraction: float

    @property
    def value(self) -> float:
        return self.below + (self.above - self.below) * self.fraction

    def clipped(self, lower: float, upper: float) -> Quantile:
        """Return the same quantile of the clipped column. This is exact because clipping preserves order."""
        below, above = (
            min(max(value, lower), upper) for value in (self.below, self.above)
        )
        return Quantile(below, above, self.fraction)


@dataclass(frozen=True)
class ColumnOrderStatistics:
    """A column's row count, non-null count and requested order statistics."""

    n_rows: int
    n_values: int
    points: tuple[Quantile, ...]


def quantile_position(level: float | Fraction, count_expr: str = "n_values") -> str:
    """Return SQL for a quantile's 0-based position among ``count_expr`` values. Integer positions are exact."""
    ratio = Fraction(str(level))
    return f"(double({count_expr} - 1) * {ratio.numerator}D / {ratio.denominator}D)"


def compute_order_statistics(
    df: DataFrame, keys: Sequence[str], value_col: str, positions: Sequence[str]
) -> DataFrame:
    """Return, per group, the sorted non-null values on either side of each 0-based position.

    ``positions`` are SQL expressions over ``n_values`` and ``n_rows``, the group's non-null and total
    counts. An out-of-range position gives the nearest value. The result has the keys, the two counts
    and ``points``, an array of (below, above, fraction). Keys must not be null, and values must not be NaN.
    """
    value_expr = f"double({sql.quote(value_col)})"
    count_exprs = {
        "n_rows": "count(*)",
        "n_values": f"count({value_expr})",
        "_doubt": "0L",
    }
    brackets = LookupTable.of(
        _bracket_positions(
            df.groupBy(*keys).agg(
                *sql.alias_expressions(count_exprs | _sketch_exprs(value_expr))
            ),
            positions,
            stride=1,
        )
    )

    clamp_exprs = [
        f"IF({value_expr} >= _from[{i}], least({value_expr}, _to[{i}]), NULL)"
        for i in range(len(positions))
    ]
    clamped_value = F.expr(
        f"greatest(-{sql.INFINITY}, {', '.join(clamp_exprs)}) AS {VALUE}"
    )
    counts_df = (
        brackets.attach_to(df, keys)
        .groupBy(*keys, clamped_value)
        .agg(F.expr(f"count({value_expr}) AS copies"))
    )
    return _resolve_positions(counts_df, keys, brackets, positions)


def compute_grouped_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, levels: dict[str, float]
) -> DataFrame:
    """Return, per group, ``n_values`` and one linearly interpolated quantile for each ``{name: level}``."""
    stats_df = compute_order_statistics(
        df, keys, value_col, [quantile_position(level) for level in levels.values()]
    )
    quantile_exprs = {
        name: _interpolation_expr(f"points[{i}]") for i, name in enumerate(levels)
    }
    return stats_df.select(*keys, "n_values", *sql.alias_expressions(quantile_exprs))


def compute_grouped_column_medians(rows: WideRows) -> DataFrame:
    """Return the exact median ``value`` per ``GROUP_NO`` and ``column_no``. The number of groups must be bounded."""
    stats_df = _wide_order_statistics(rows, [quantile_position(0.5)])
    return stats_df.selectExpr(
        GROUP_NO, COLUMN_NO, f"{_interpolation_expr('points[0]')} AS {VALUE}"
    )


def _interpolation_expr(point: str) -> str:
    return f"{point}.below + ({point}.above - {point}.below) * {point}.fraction"


def compute_column_order_statistics(
    df: DataFrame, columns: Sequence[str], positions: Sequence[str]
) -> dict[str, ColumnOrderStatistics]:
    """Like :func:`compute_order_statistics`, for several ungrouped columns at once. All-null columns are omitted."""
    return collect_wide_order_statistics(WideRows.of(df, columns), positions)


def collect_wide_order_statistics(
    rows: WideRows, positions: Sequence[str]
) -> dict[str, ColumnOrderStatistics]:
    stats_df = _wide_order_statistics(rows, positions)
    return {
        rows.columns[column_no]: ColumnOrderStatistics(
            n_rows, n_values, tuple(Quantile(*point) for point in points)
        )
        for column_no, n_rows, n_values, points in sorted(
            stats_df.where("n_values > 0").drop(GROUP_NO).collect()
        )
    }


def compute_column_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float | Fraction]
) -> dict[str, tuple[Quantile, ...]]:
    """Compute exact quantiles of several ungrouped columns in two passes. All-null columns are omitted."""
    stats_by_column = compute_column_order_statistics(
        df, columns, [quantile_position(level) for level in levels]
    )
    return {name: stats.points for name, stats in stats_by_column.items()}


def compute_quantiles(
    df: DataFrame, column: str, levels: Sequence[float | Fraction]
) -> list[float]:
    """Return exact quantiles of one column, or an empty list if it has no non-null values.

    A low-cardinality column, such as a cycle count, is resolved directly from its value counts.
    """
    max_rows = cluster.task_rows(df.sparkSession)
    counts_df = (
        df.selectExpr(f"double({sql.quote(column)}) AS {VALUE}")
        .dropna()
        .groupBy(VALUE)
        .count()
    )
    local_counts = counts_df.limit(max_rows + 1).toArrow().sort_by(VALUE)
    if local_counts.num_rows > max_rows:
        return [
            point.value
            for point in compute_column_quantiles(df, [column], levels)[column]
        ]
    if local_counts.num_rows == 0:
        return []
    values = local_counts[VALUE].to_pylist()
    cumulative_counts = list(accumulate(local_counts["count"].to_pylist()))

    def interpolate_at(position: Fraction) -> float:
        below, above = (
            values[bisect(cumulative_counts, rank)]
            for rank in (math.floor(position), math.ceil(position))
        )
        return Quantile(below, above, float(position % 1)).value

    return [
        interpolate_at(Fraction(str(level)) * (cumulative_counts[-1] - 1))
        for level in levels
    ]


def compute_bin_edges(df: DataFrame, column: str, n_bins: int) -> list[float]:
    """Return the distinct edges of ``n_bins`` equal-frequency bins that lie strictly inside the column's range."""
    edges = compute_quantiles(
        df, column, [Fraction(step, n_bins) for step in range(n_bins + 1)]
    )
    return sorted({edge for edge in edges if edges[0] < edge < edges[-1]})


def bin_index_expr(value_expr: str, edges: Sequence[float]) -> str:
    """Return SQL for a value's bin index: the number of edges at or below it, or null for a null value."""
    index_expr = (
        " + ".join(f"int({value_expr} >= {sql.number(edge)})" for edge in edges) or "0"
    )
    return f"IF({value_expr} IS NULL, NULL, {index_expr})"


def _sketch_exprs(value_expr: str) -> dict[str, str]:
    grid = ",".join(str(step / _GRID_STEPS) for step in range(_GRID_STEPS + 1))
    levels = f"CAST(split('{grid}', ',') AS array<double>)"
    return {
        "_n_sketched": f"count({value_expr})",
        "_grid": f"percentile_approx({value_expr}, {levels}, {_SKETCH_ACCURACY})",
    }


def _clamp_rank(rank: str) -> str:
    return f"greatest(0, least({rank}, n_values - 1))"


def _bracket_positions(
    sketches_df: DataFrame, positions: Sequence[str], stride: int
) -> DataFrame:
    """Add ``_from`` and ``_to``, the bounds of a closed interval guaranteed to contain the value at each position.

    Each sketched value represents ``stride`` values, and its true rank may be up to ``_doubt`` higher.
    """
    steps_per_sample = f"{_GRID_STEPS} / greatest(_n_sketched, 1)"
    lower_bounds, upper_bounds = [], []
    for position in positions:
        lower_rank = f"floor(({_clamp_rank(f'floor({position})')} - _doubt) / {stride})"
        upper_rank = f"ceil(({_clamp_rank(f'ceil({position})')} + 1) / {stride})"
        lower_bounds.append(
            f"coalesce(get(_grid, try_cast(floor({lower_rank} * {steps_per_sample}) - 1 AS int)), -{sql.INFINITY})"
        )
        upper_bounds.append(
            f"coalesce(get(_grid, try_cast(ceil({upper_rank} * {steps_per_sample}) + 1 AS int)), {sql.INFINITY})"
        )
    bracket_exprs = {
        "_from": f"array({', '.join(lower_bounds)})",
        "_to": f"array({', '.join(upper_bounds)})",
        "_most_inside": f"{len(positions)} * (5 * n_values / {_GRID_STEPS} + 2 * (_doubt + {stride}))",
    }
    return sql.assign(sketches_df, bracket_exprs).drop("_grid", "_n_sketched", "_doubt")


def _resolve_positions(
    counts_df: DataFrame,
    keys: Sequence[str],
    brackets: LookupTable,
    positions: Sequence[str],
) -> DataFrame:
    """Find the values at each position from the cumulative counts of each group's (``value``, ``copies``) rows."""
    max_rows = cluster.task_rows(counts_df.sparkSession)
    if (
        brackets.local is not None
        and (pc.max(brackets.local["_most_inside"]).as_py() or 0) <= max_rows
    ):
        groups = OrderedGroups.uncut(counts_df, keys, [VALUE])
    else:
        groups = OrderedGroups.of(materialize(counts_df), keys, [VALUE])
    cumulative_df = groups.running({"_values_so_far": (Running.SUM, "copies")}).result()

    def value_at(rank: str) -> str:
        return f"min(IF(_values_so_far > {_clamp_rank(rank)}, {VALUE}, NULL))"

    point_exprs = [
        f"struct({value_at(f'floor({position})')} AS below, {value_at(f'ceil({position})')} AS above, "
        f"double({position} - floor({position})) AS fraction)"
        for position in positions
    ]
    grouped = brackets.attach_to(cumulative_df, keys).groupBy(
        *keys, "n_rows", "n_values"
    )
    return grouped.agg(F.expr(f"array({', '.join(point_exprs)}) AS points"))


def _wide_order_statistics(rows: WideRows, positions: Sequence[str]) -> DataFrame:
    """Compute order statistics for many columns at once, several times faster than unpivoting them into rows.

    In both passes, each task sorts its chunks with NumPy and emits only a small fraction of the values.
    """
    width = len(rows.columns)
    keys = [GROUP_NO, COLUMN_NO]
    key_schema = f"{GROUP_NO} bigint, {COLUMN_NO} bigint"
    downsampled_df = rows.scan(
        partial(_downsample_batches, width),
        f"{key_schema}, n_rows bigint, n_values bigint, kept array<double>",
    )
    samples_df = downsampled_df.selectExpr(
        *keys, "n_rows", "n_values", f"posexplode_outer(kept) AS (place, {VALUE})"
    )
    chunk_exprs = {
        "n_rows": "n_rows",
        "n_values": "n_values",
        "_doubt": f"least(n_values, {_DOWNSAMPLE_STRIDE - 1})",
    }
    count_exprs = {
        name: f"sum(IF(place > 0, 0, {expr}))" for name, expr in chunk_exprs.items()
    }
    sketches_df = samples_df.groupBy(*keys).agg(
        *sql.alias_expressions(count_exprs | _sketch_exprs(VALUE))
    )
    brackets = LookupTable.of_bounded(
        _bracket_positions(sketches_df, positions, _DOWNSAMPLE_STRIDE)
    )
    ranges = {
        (row[GROUP_NO], row[COLUMN_NO]): [*zip(row["_from"], row["_to"])]
        for row in brackets.local.to_pylist()
    }

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_no, _, columns in _iter_sorted_chunks(width, batches):
            values, counts = zip(
                *(
                    _count_clamped_values(column, ranges[group_no, i])
                    for i, column in enumerate(columns)
                )
            )
            column_nos = np.repeat(
                np.arange(len(values)), [len(column) for column in values]
            )
            key_arrays = {
                GROUP_NO: np.full_like(column_nos, group_no),
                COLUMN_NO: column_nos,
            }
            yield pa.record_batch(
                key_arrays | {VALUE: np.hstack(values), "copies": np.hstack(counts)}
            )

    partial_counts_df = rows.scan(
        count_values, f"{key_schema}, {VALUE} double, copies bigint"
    )
    counts_df = partial_counts_df.groupBy(*keys, VALUE).agg(
        F.expr("sum(copies) AS copies")
    )
    return _resolve_positions(counts_df, keys, brackets, positions)


def _iter_sorted_chunks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, int, Iterator[np.ndarray]]]:
    """Yield (group number, row count, sorted non-null values per column) for each group in each chunk."""
    for chunk in iter_chunks(batches, _CHUNK_ROWS):
        is_grouped = GROUP_NO in chunk.column_names
        for group_no in chunk[GROUP_NO].unique().to_pylist() if is_grouped else [0]:
            group_rows = (
                chunk.filter(pc.equal(chunk[GROUP_NO], group_no))
                if is_grouped
                else chunk
            )
            yield group_no, group_rows.num_rows, map(
                _sorted_values, group_rows.columns[:width]
            )


def _sorted_values(column: pa.ChunkedArray) -> np.ndarray:
    values = np.concatenate(
        [chunk.to_numpy(zero_copy_only=False) for chunk in column.chunks]
    )
    values.sort()
    return values[: np.searchsorted(values, np.nan)]


def _downsample_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group_no, n_rows, columns in _iter_sorted_chunks(width, batches):
        n_values, samples = zip(
            *(
                (
                    len(column),
                    column[_DOWNSAMPLE_STRIDE - 1 :: _DOWNSAMPLE_STRIDE].copy(),
                )
                for column in columns
            )
        )
        yield pa.record_batch(
            {
                GROUP_NO: [group_no] * width,
                COLUMN_NO: range(width),
                "n_rows": [n_rows] * width,
                "n_values": n_values,
                "kept": pa.array(samples, pa.list_(pa.float64())),
            }
        )


def _count_clamped_values(
    values: np.ndarray, ranges: Sequence[tuple[float, float]]
) -> tuple[np.ndarray, np.ndarray]:
    """Clamp sorted values to ``ranges`` and count them. An empty column gets a count of 0 so it stays in the result."""
    if not len(values):
        return np.array([-np.inf]), np.array([0])
    # Sorted values between two ranges all clamp to the same value, so only the first needs to be evaluated.
    lower_bounds, upper_bounds = np.array(ranges).T
    is_candidate = np.zeros(len(values), bool)
    for start, stop in zip(
        np.searchsorted(values, lower_bounds),
        np.searchsorted(values, upper_bounds, "right"),
    ):
        is_candidate[start : stop + 1] = True
    indices = np.append(
        0, 1 + np.flatnonzero(is_candidate[1:] & (values[1:] != values[:-1]))
    )
    candidates = values.take(indices)
    clamped = np.where(
        candidates >= lower_bounds[:, None],
        np.minimum(candidates, upper_bounds[:, None]),
        -np.inf,
    ).max(axis=0)
    is_run_start = np.append(True, clamped[1:] != clamped[:-1])
    return clamped[is_run_start], np.diff(indices[is_run_start], append=len(values))
