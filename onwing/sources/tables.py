"""Batch table readers and writers."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct
from pyspark.sql.types import NumericType, StringType, StructType

from onwing.functions import sql
from onwing.schema import (
    ENGINE,
    HEALTH_CODE,
    REQUIRED_COLUMNS,
    ROW_ID,
    TABLE_SCHEMAS,
    TELEMETRY_TYPES,
)
from onwing.sources import csv_files, files
from onwing.sources.scratch import materialize

logger = logging.getLogger(__name__)

# RFC 4180 quoting without whitespace trimming, so any string round-trips unchanged.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# By default, Parquet checks the row group size only every 100 rows, which is too infrequent for multi-megabyte rows.
_LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.block.size": 32 << 20,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
}


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared schema of table ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        files.require_path(spark, path)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_with_schema(spark, table_path(data_dir, name), name)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``readings`` table, replacing NaN and infinite sensor values with null."""
    return nullify_non_finite(read_table(spark, data_dir, "readings"))


def read_telemetry(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = REQUIRED_COLUMNS,
    number_as: str = ROW_ID,
    sensors: Iterable[str] | None = None,
    texts: Iterable[str] = (),
) -> DataFrame:
    """Read telemetry with any set of sensors from a file or directory, in Parquet or CSV with headers.

    Column names are lowercased, and CSV files are merged by column name. If the ``number_as`` column is missing, rows
    are numbered in file order. Labels and cycles are integers unless they contain fractional values. Raises an error
    if the path or a required column is missing, or if an ID is not an integer.

    Standard sensors and those listed in ``sensors`` are cast to double. Unparseable and non-finite values become null,
    regardless of how few valid values remain. Columns in ``texts`` stay strings. Any other string column is cast to
    bigint, double or boolean if all its values parse as that type. Additional sensors are inferred only if ``sensors``
    is None, in which case any column with at least half of its values numeric is treated as a sensor instead.
    """
    if files.is_csv_data(spark, path):
        telemetry_df = csv_files.read_raw_csv(spark, str(path), number_as)
    else:
        raw_df = spark.read.parquet(str(path))
        telemetry_df = raw_df.toDF(*[name.lower() for name in raw_df.columns])
    require_columns(telemetry_df, required)
    declared_types = {
        name.lower(): dtype
        for dtype, names in (("double", sensors or ()), ("string", texts))
        for name in names
    }
    declared_types |= {
        **TELEMETRY_TYPES,
        ROW_ID: "bigint",
        number_as: "bigint",
        HEALTH_CODE: "int",
    }
    telemetry_df = nullify_non_finite(
        _cast_columns(telemetry_df, declared_types, guess_sensors=sensors is None)
    )
    if number_as in telemetry_df.columns:
        return telemetry_df
    return materialize(
        telemetry_df.select(monotonically_increasing_id().alias(number_as), "*")
    )


def _cast_columns(
    df: DataFrame, declared_types: Mapping[str, str], guess_sensors: bool
) -> DataFrame:
    """Cast columns to their declared or inferred types after profiling their values in a single pass."""
    inferable_types = (StringType, NumericType) if guess_sensors else StringType
    target_types = {
        field.name: declared_types.get(field.name, "double")
        for field in df.schema
        if field.name in declared_types or isinstance(field.dataType, inferable_types)
    }
    target_types = {
        name: dtype
        for name, dtype in target_types.items()
        if dtype != dict(df.dtypes)[name]
    }
    casts = {
        name: f"string({sql.quote(name)})"
        for name, dtype in target_types.items()
        if dtype == "string"
    }
    sensors = {name for name, dtype in declared_types.items() if dtype == "double"}
    for name, stats in _profile_column_types(
        df, [name for name in target_types if name not in casts], sensors
    ).items():
        n_unparseable = stats.n_values - stats.n_numbers
        is_string = dict(df.dtypes)[name] == "string"
        bigint_expr = _cast_to_bigint(name, is_string)
        double_expr = _cast_to_double(name, is_string)
        if name in (ENGINE, ROW_ID) and stats.n_integers < stats.n_rows:
            raise ValueError(
                f"{stats.n_rows - stats.n_integers} rows have no integer as {name}"
            )
        if name in declared_types or (
            guess_sensors and stats.n_numbers >= max(n_unparseable, 1)
        ):
            if n_unparseable:
                logger.warning(
                    "%s has %d unreadable values, which become null",
                    name,
                    n_unparseable,
                )
            is_integral = (
                target_types[name] != "double" and stats.n_integers == stats.n_finite
            )
            casts[name] = (
                f"CAST({bigint_expr} AS {target_types[name]})"
                if is_integral
                else double_expr
            )
        elif stats.n_values and not n_unparseable:
            casts[name] = (
                bigint_expr if stats.n_without_point == stats.n_values else double_expr
            )
        elif stats.n_values and stats.n_booleans == stats.n_values:
            casts[name] = f"try_cast({sql.quote(name)} AS boolean)"
        elif guess_sensors and stats.n_numbers:
            logger.warning(
                "%s has %d unreadable values, so it stays text unless declared a sensor",
                name,
                n_unparseable,
            )
    return sql.assign(df, casts)


def _cast_to_double(column: str, is_string: bool = True) -> str:
    """Build a SQL expression that casts ``column`` to double, yielding null for unparseable values.

    Each failed cast incurs an internal exception, so alphabetic strings are skipped unless they could be NaN or infinity.
    """
    quoted = sql.quote(column)
    double_expr = f"try_cast({quoted} AS double)"
    is_non_numeric = f"{quoted} BETWEEN 'A' AND '~' AND NOT contains({quoted}, 'n') AND NOT contains({quoted}, 'N')"
    return f"IF({is_non_numeric}, NULL, {double_expr})" if is_string else double_expr


def _cast_to_bigint(column: str, is_string: bool = True) -> str:
    """Build a SQL expression for an exact cast to bigint. Fractional values become null; ``212.0`` becomes 212."""
    quoted = sql.quote(column)
    double_expr = _cast_to_double(column, is_string)
    return f"IF({double_expr} % 1 = 0, coalesce(try_cast({quoted} AS bigint), try_cast({double_expr} AS bigint)), NULL)"


def _profile_column_types(
    df: DataFrame, columns: Sequence[str], sensors: set[str]
) -> dict[str, Row]:
    """Count the values in each column that parse as each type. Columns are unpivoted so one plan covers them all.

    ``sensors`` are always cast to double, so only their non-empty and numeric values are counted.
    """
    columns = sorted(columns, key=sensors.__contains__)
    is_non_sensor = f"place < {len(set(columns) - sensors)}"
    count_exprs = {
        "n_rows": "count(*)",
        "n_values": "count_if(cell != '')",
        "n_numbers": f"count({_cast_to_double('cell')})",
        "n_finite": f"count_if({is_non_sensor} AND {sql.finite_or_null(_cast_to_double('cell'))} IS NOT NULL)",
        "n_integers": f"count_if({is_non_sensor} AND {_cast_to_bigint('cell')} IS NOT NULL)",
        "n_without_point": f"count_if({is_non_sensor} AND {_cast_to_bigint('cell')} IS NOT NULL AND NOT contains(cell, '.'))",
        "n_booleans": f"count_if({is_non_sensor} AND lower(cell) IN ('true', 'false'))",
    }
    unpivoted_df = df.selectExpr(
        f"posexplode(array({', '.join(f'string({sql.quote(name)})' for name in columns)}))"
    )
    grouped_by_column = unpivoted_df.toDF("place", "cell").groupBy("place")
    stats = (
        grouped_by_column.agg(struct(*sql.alias_expressions(count_exprs))).collect()
        if columns
        else []
    )
    return {
        name: dict(stats).get(index, Row(**dict.fromkeys(count_exprs, 0)))
        for index, name in enumerate(columns)
    }


def get_double_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "double"]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    return sql.assign(
        df,
        {name: sql.finite_or_null(sql.quote(name)) for name in get_double_columns(df)},
    )


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")


def count_non_null(df: DataFrame, columns: Sequence[str]) -> tuple[int, dict[str, int]]:
    """Return the row count and each column's non-null count, computed in a single pass."""
    n_rows, *counts = df.selectExpr(
        "count(*)", *[f"count({sql.quote(name)})" for name in columns]
    ).first()
    return n_rows, dict(zip(columns, counts))


def warn_on_empty_columns(df: DataFrame) -> list[str]:
    """Log and return the columns that are entirely null."""
    _, counts = count_non_null(df, df.columns)
    empty_columns = [name for name, count in counts.items() if count == 0]
    if empty_columns:
        logger.warning("Columns without any value: %s", ", ".join(empty_columns))
    return empty_columns


def warn_on_nulls(n_rows: int, non_null_counts: dict[str, int], role: str) -> None:
    """Log a warning with the null count of each column that contains nulls."""
    null_counts = {
        name: n_rows - count
        for name, count in non_null_counts.items()
        if count < n_rows
    }
    if null_counts:
        logger.warning("Null %s in %d rows: %s", role, n_rows, null_counts)


def write_parquet(
    df: DataFrame, output_dir: str, name: str, large_rows: bool = False
) -> DataFrame:
    """Write ``df`` to ``output_dir/name`` as Parquet and return a DataFrame backed by the written files."""
    path = files.join(output_dir, name)
    df.write.options(**_LARGE_ROW_OPTIONS if large_rows else {}).parquet(
        path, mode="overwrite"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_lines(df: DataFrame, output_dir: str, name: str) -> str:
    """Write ``df`` to ``output_dir/name`` as JSON Lines and return the path."""
    path = files.join(output_dir, name)
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return path


def write_csv(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Write ``df`` to ``output_dir/name`` as CSV with headers and return the path."""
    path = files.join(output_dir, name)
    df.write.options(**_CSV_DIALECT).partitionBy(*partition_by).csv(
        path, mode="overwrite"
    )
    return path


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read CSV files written by :func:`write_csv`. Set ``multi_line`` if values contain line breaks."""
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(
        files.require_path(spark, path),
        nullValue=csv_files.UNUSED_NULL_MARKER,
        multiLine=multi_line,
        mode="FAILFAST",
    )
