"""Aggregations for histograms, scatter plots and kernel density curves."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from onwing.functions import sql
from onwing.operators.arrays import COLUMN_NO, VALUE, stack_columns
from onwing.operators.column_stats import compute_column_statistics
from onwing.operators.skew import LookupTable

BINS = 30

# A density curve extends this many bandwidths past the data.
_CURVE_MARGIN = 3
# Cell width for pre-binning values, as a fraction of the bandwidth. Binning changes a density by under 0.01%.
_CELL_WIDTH = 1 / 128
# Beyond this many bandwidths a Gaussian kernel is below 1e-17 of its peak.
_KERNEL_CUTOFF = 9


def compute_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, bins: int = BINS
) -> DataFrame:
    """Return the count ``n`` per equal-width bin over each group's own range, including empty bins.

    A zero-width range is padded by 0.5 on both sides.
    """
    values = df.selectExpr(*keys, f"double({sql.quote(value_col)}) AS {VALUE}").where(
        f"{VALUE} IS NOT NULL"
    )
    padding = f"IF({sql.is_constant(VALUE)}, 0.5D, 0D)"
    range_exprs = {
        "lowest": f"min({VALUE}) - {padding}",
        "highest": f"max({VALUE}) + {padding}",
    }
    ranges = LookupTable.of(
        values.groupBy(*keys).agg(*sql.alias_expressions(range_exprs))
    )

    bin_no = sql.alias_expressions(
        {"bin_no": sql.equal_width_bin(VALUE, "lowest", "highest", bins)}
    )
    counts = ranges.attach_to(values, keys).groupBy(*keys, *bin_no).count()
    all_bins = ranges.table.withColumn(
        "bin_no", expr(f"explode(sequence(0, {bins - 1}))")
    )
    return all_bins.join(counts, [*keys, "bin_no"], "left").selectExpr(
        *keys,
        "bin_no",
        f"lowest + bin_no * (highest - lowest) / {bins} AS bin_low",
        f"lowest + (bin_no + 1) * (highest - lowest) / {bins} AS bin_high",
        "coalesce(count, 0) AS n",
    )


def compute_pair_grid(
    df: DataFrame, features: Sequence[str], category_col: str, bins: int = BINS
) -> DataFrame:
    """Compute a 2D histogram per feature pair and non-null category, binned over each feature's global range."""
    ranges = compute_column_statistics(
        df, features, {"lowest": f"min({VALUE})", "highest": f"max({VALUE})"}
    )
    bin_exprs = []
    for name in features:
        bounds = (
            (ranges[name].lowest, ranges[name].highest)
            if name in ranges
            else (None, None)
        )
        bin_exprs.append(
            sql.equal_width_bin(sql.quote(name), *map(sql.number, bounds), bins)
        )
    binned = df.where(col(category_col).isNotNull()).selectExpr(
        category_col, f"array({', '.join(bin_exprs)}) AS bins"
    )

    pairs = ", ".join(
        f"struct({x} AS x, {y} AS y)" for x, y in combinations(range(len(features)), 2)
    )
    cells = binned.selectExpr("*", f"inline(array({pairs}))")
    cells = cells.selectExpr(
        "x", "y", category_col, "bins[x] AS bin_x", "bins[y] AS bin_y"
    ).dropna()
    feature_names = lit(list(features))
    return (
        cells.groupBy(*cells.columns)
        .count()
        .select(
            feature_names[col("x")].alias("feature_x"),
            feature_names[col("y")].alias("feature_y"),
            category_col,
            "bin_x",
            "bin_y",
            col("count").alias("n_readings"),
        )
    )


def compute_density_curves(
    df: DataFrame, features: Sequence[str], category_col: str, n_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per feature and non-null category, using Scott's bandwidth.

    A curve requires at least two distinct values. Values are pre-aggregated to the centroids of narrow cells,
    and each cell contributes only to nearby grid points, which avoids a cross join of values and points.
    """
    curve_keys = [COLUMN_NO, category_col]
    values = stack_columns(df, features, keep=[category_col]).dropna()
    stat_exprs = {
        "n": "count(*)",
        "bandwidth": f"stddev_samp({VALUE}) * pow(count(*), -0.2D)",
        "lowest": f"min({VALUE})",
        "highest": f"max({VALUE})",
    }
    margin = f"{_CURVE_MARGIN} * bandwidth"
    grid_exprs = {
        "first_x": f"lowest - {margin}",
        "step": f"(highest - lowest + 2 * {margin}) / {n_points - 1}",
    }
    stats = (
        values.groupBy(*curve_keys)
        .agg(*sql.alias_expressions(stat_exprs))
        .where("lowest < highest AND bandwidth > 0")
    )
    curve_params = LookupTable.of(sql.assign(stats, grid_exprs))

    cell_index = expr(
        f"floor(({VALUE} - lowest) / (bandwidth * {sql.number(_CELL_WIDTH)})) AS cell"
    )
    cells = curve_params.attach_to(values, curve_keys).groupBy(*curve_keys, cell_index)
    cells = cells.agg(
        expr("count(*) AS mass"), expr(f"avg({VALUE} - first_x) AS centre")
    )

    kernel_radius = f"{_KERNEL_CUTOFF} * bandwidth"
    nearby_points = (
        f"sequence(int(greatest(0, floor((centre - {kernel_radius}) / step))), "
        f"int(least({n_points - 1}, ceil((centre + {kernel_radius}) / step))))"
    )
    contributions = curve_params.attach_to(cells, curve_keys).withColumn(
        "point_no", expr(f"explode({nearby_points})")
    )
    kernel = "exp(-pow((point_no * step - centre) / bandwidth, 2) / 2)"
    kernel_sums = contributions.groupBy(*curve_keys, "point_no").agg(
        expr(f"sum(mass * {kernel}) AS total")
    )

    all_points = curve_params.table.withColumn(
        "point_no", expr(f"explode(sequence(0, {n_points - 1}))")
    )
    return all_points.join(kernel_sums, [*curve_keys, "point_no"], "left").select(
        lit(list(features))[col(COLUMN_NO)].alias("feature"),
        category_col,
        "point_no",
        "n",
        "bandwidth",
        expr("first_x + point_no * step AS x"),
        expr(
            f"coalesce(total, 0) / (n * bandwidth * {sql.number(math.sqrt(math.tau))}) AS density"
        ),
    )
