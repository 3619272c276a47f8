"""Reader for CSV files with headers that supports per-file column layouts and multiline records.

Spark's built-in reader applies one header to every file by position and must be told in advance whether quoted
fields can contain line breaks. This module first runs a distributed pass to find each file's header and detect
multiline fields. Only the distinct headers are collected. Files without multiline fields are then read in parallel
splits. The others are read by one task each, since record boundaries cannot be located from an arbitrary split offset.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when, xxhash64

from onwing.functions import sql
from onwing.operators.ordered import OrderedGroups
from onwing.operators.skew import LookupTable, collect_at_most
from onwing.sources.scratch import materialize

MAX_HEADERS = 1000
# A null marker that never occurs in the data lets the reader distinguish an empty field (null) from "" (empty string).
UNUSED_NULL_MARKER = "\0null\0"

_FILE_PATH_EXPR = "_metadata.file_path AS _file"
# Rows within a file split are read in order.
_ROW_POSITION_EXPR = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()) AS _place"
# Match a line that ends inside a quoted field. A quote only opens a quoted field when it is the first character.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A\uFEFF?+(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
# Sentinel record separator: every line is one record, regardless of its line ending.
_EVERY_LINE = ""


def read_raw_csv(spark: SparkSession, path: str, number_as: str) -> DataFrame:
    """Read a file or directory into string columns with lowercase names. Columns missing from a file are null.

    Values are returned verbatim: an empty field is null, whereas ``""`` is an empty string. If the files have no
    ``number_as`` column, it is added as a zero-based row number, ordered by file name and then position in the file.
    """
    headers_df = _scan_file_headers(spark, path)
    formats_df = headers_df.groupBy("header", "_layout", "_record_end").agg(
        F.min("_file").alias("first_file")
    )
    formats = sorted(
        collect_at_most(formats_df, MAX_HEADERS, "different headers"),
        key=lambda row: row.first_file,
    )
    if not formats:
        raise ValueError(f"No file in {path} has a header")
    layouts = {row["_layout"]: _parse_column_names(row.header) for row in formats}
    n_columns = max(map(len, layouts.values()))
    scans = {
        sep: _scan(spark, path, n_columns, sep)
        for sep in sorted({row["_record_end"] for row in formats})
    }
    if len(formats) > 1:
        lookup = LookupTable.of(headers_df.drop("header"))
        scans = {
            sep: lookup.attach_to(df, ["_file"]).where(col("_record_end") == sep)
            for sep, df in scans.items()
        }
    records_df = reduce(DataFrame.unionByName, scans.values()).select(
        *sql.alias_expressions(_build_column_exprs(layouts)), "_place"
    )
    if number_as in records_df.columns:
        return records_df.drop("_place")
    numbered_df = (
        OrderedGroups.of(materialize(records_df), (), ["_place"])
        .numbered("_number")
        .result()
    )
    return materialize(
        numbered_df.selectExpr(
            f"_number - 1 AS {number_as}", "* EXCEPT (_number, _place)"
        )
    )


def _scan_file_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per non-blank ``_file`` with its ``header`` line, header hash and record separator."""

    def summarize_files(**options: str) -> DataFrame:
        position_expr = "IF(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS place"
        lines_df = (
            spark.read.text(path, **options)
            .where("trim(value) != ''")
            .selectExpr(_FILE_PATH_EXPR, "value", position_expr)
        )
        has_unclosed_quote = col("value").contains('"') & col("value").rlike(
            _UNCLOSED_QUOTE_PATTERN
        )
        return lines_df.groupBy("_file").agg(
            min_by("value", "place").alias("header"),
            F.max(has_unclosed_quote).alias("spans"),
        )

    headers_df = materialize(
        summarize_files().withColumn("_layout", xxhash64("header"))
    )
    if headers_df.where("spans").isEmpty():
        return headers_df.withColumn("_record_end", lit(_EVERY_LINE))
    line_endings_df = summarize_files(lineSep="\n").select(
        "_file", col("header").endswith("\r").alias("has_return")
    )
    record_sep = (
        when(~col("spans"), _EVERY_LINE).when(col("has_return"), "\r\n").otherwise("\n")
    )
    return materialize(
        headers_df.join(line_endings_df, "_file").withColumn("_record_end", record_sep)
    )


def _scan(spark: SparkSession, path: str, n_columns: int, record_sep: str) -> DataFrame:
    """Read each file's records into positional string columns, skipping the header."""
    reader = spark.read.options(header=True, escape='"', nullValue=UNUSED_NULL_MARKER)
    if record_sep != _EVERY_LINE:
        reader = reader.options(multiLine=True, lineSep=record_sep)
    records_df = reader.csv(
        path, ", ".join(f"_c{index} string" for index in range(n_columns))
    )
    return records_df.selectExpr("*", _FILE_PATH_EXPR, _ROW_POSITION_EXPR)


def _parse_column_names(header: str) -> list[str]:
    """Parse a header line into lowercase column names. Unnamed columns become ``_c<index>``."""
    (raw_names,) = csv.reader([header.removeprefix("\N{BYTE ORDER MARK}") + "\n"])
    names = [
        name.strip().lower() or f"_c{index}" for index, name in enumerate(raw_names)
    ]
    if len(set(names)) < len(names) or raw_names[-1].endswith("\n"):
        raise ValueError(f"A header must name each column once, on one line: {header}")
    return names


def _build_column_exprs(layouts: Mapping[int, Sequence[str]]) -> dict[str, str]:
    """Map each column name to a SQL expression that selects its positional column based on the row's ``_layout``."""
    column_exprs = {}
    for name in dict.fromkeys(name for names in layouts.values() for name in names):
        source_columns = {
            layout: f"_c{names.index(name)}"
            for layout, names in layouts.items()
            if name in names
        }
        when_clauses = " ".join(
            f"WHEN {layout}L THEN {column}" for layout, column in source_columns.items()
        )
        column_exprs[name] = (
            f"CASE _layout {when_clauses} END"
            if len(layouts) > 1
            else next(iter(source_columns.values()))
        )
    return column_exprs
