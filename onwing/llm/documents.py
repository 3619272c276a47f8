"""Helpers for building document keys and joining per-document results back to their source rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, struct, xxhash64

from onwing.llm.workspace import MaterialisedTable

DOCUMENT_KEY = "document"


def document_key(id_column: str, text_column: str) -> Column:
    """Return a non-null join key shared only by duplicates of a document. It sorts by id, with null ids last."""
    return struct(
        col(id_column).isNull().alias("anonymous"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("text_hash"),
    ).alias(DOCUMENT_KEY)


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_name = unique_column_name(df, "_record")
    extended_df = df.withColumn(temp_name, struct_col)
    fields = extended_df.schema[temp_name].dataType.names
    return extended_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def apply_document_results(
    docs: DataFrame,
    key: Column,
    results: MaterialisedTable,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and apply ``transform(joined_df, result_col)``.

    ``result_col`` holds each row's matching record as a struct, or null if there is none. ``results`` must have at
    most one row per ``document`` value, and ``key`` computes that join key for ``docs``.
    """
    temp_name = unique_column_name(docs, "_finding")
    results_df = results.join_side.select(struct("*").alias(temp_name))
    return transform(
        docs.join(results_df, key == col(temp_name)[DOCUMENT_KEY], "left"),
        col(temp_name),
    ).drop(temp_name)
