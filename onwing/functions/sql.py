"""Builders for numeric expressions as Spark SQL strings.

Most of these are applied to as many as a hundred columns. A SQL string costs one JVM call per expression
instead of one per operator, which saves seconds when building a wide plan. Arguments are SQL strings too.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INFINITY = "double('inf')"

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    return ", ".join(map(quote, names))


def number(value: float | None) -> str:
    """Format ``value`` as a double literal without loss of precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def numbers(values: Iterable[float | None]) -> str:
    """Format ``values`` as an ``array<double>`` literal."""
    return f"CAST(array({', '.join(map(number, values))}) AS array<double>)"


def alias_expressions(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from a mapping of output names to SQL expressions."""
    return [F.expr(f"{expr} AS {quote(name)}") for name, expr in expressions.items()]


def assign(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like ``withColumns``, using SQL expression strings."""
    if not expressions:
        return df
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def with_columns_no_pushdown(
    df: DataFrame, expressions: Mapping[str, str]
) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown, so that later filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions, once per reference.
    It cannot do that with the output of a generator, so the columns are generated from a one-element array.
    """
    fields = ", ".join(f"{expr} AS {quote(name)}" for name, expr in expressions.items())
    return df.selectExpr("*", f"inline_outer(array(struct({fields})))")


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({value}) < {INFINITY}, {value}, NULL)"


def clip(value: str, lower: str, upper: str) -> str:
    """Clip a value to a range. Null values stay null, and a null bound is ignored."""
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def equal_width_bin(value: str, lower: str, upper: str, n_bins: int) -> str:
    """Return the 0-based bin index of a value in a closed range, or the middle bin if the range has zero width."""
    return (
        f"CASE WHEN {value} IS NULL THEN NULL WHEN {upper} = {lower} THEN {n_bins // 2} "
        f"ELSE int(least({n_bins - 1}, floor({n_bins}D * ({value} - {lower}) / ({upper} - {lower})))) END"
    )


def is_constant(value: str) -> str:
    """Aggregate: whether all non-null values are equal."""
    return f"(min({value}) = max({value}))"


def mean(value: str) -> str:
    """Aggregate: the mean, without floating-point error when all values are equal."""
    return f"IF({is_constant(value)}, double(min({value})), avg({value}))"


def population_std(value: str) -> str:
    """Aggregate: the population standard deviation, exactly 0 when all values are equal."""
    return f"IF({is_constant(value)}, 0D, stddev_pop({value}))"


def squared_correlation(x: str, y: str) -> str:
    """Aggregate: Pearson's r squared over rows where both values are non-null, or null if either is constant."""
    return f"IF({is_constant(x)} OR {is_constant(y)}, NULL, {clip(f'regr_r2({y}, {x})', '0D', '1D')})"


def parse_integer(text: str) -> str:
    """Parse optionally signed ASCII digits as a 64-bit integer, or return null. Surrounding spaces are allowed."""
    return f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS bigint), NULL)"


def parse_double(text: str) -> str:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces, or return null."""
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null(f'try_cast({text} AS double)')}, NULL)"
