"""Readers and writers for training data: each split's full rows, features and labels as CSV with headers.

Files are stored in ``full``, ``features``, ``labels`` and ``metadata`` directories, each partitioned by
``split_name``. Row order is not consistent across distributed files, so they all include ``reading_id`` as a join key.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextvars import copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, StructType

from onwing import cluster
from onwing.functions import sql
from onwing.schema import CYCLE, ENGINE, LABEL, ROW_ID, SPLIT, SUBSET
from onwing.sources import files, tables
from onwing.sources.scratch import materialize_step

# Excluded from features: keys, the label and the time axis, plus generic ID and time names (case-insensitive).
NON_FEATURE_COLUMNS = (ROW_ID, ENGINE, SUBSET, CYCLE, LABEL)
IDENTIFIER_NAMES = ("index", "id", "timestamp", "date", "time")

_SCHEMAS_FILE = "schemas.json"
_METADATA_COLUMNS = (ENGINE, CYCLE)
_LINE = "_line"


def get_feature_columns(
    df: DataFrame, exclude: Sequence[str] = NON_FEATURE_COLUMNS
) -> list[str]:
    """Return the numeric columns usable as model features. Raises ``ValueError`` if there are none."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    feature_columns = [
        name
        for name in numeric_columns
        if name not in exclude and name.lower() not in IDENTIFIER_NAMES
    ]
    if not feature_columns:
        raise ValueError(
            "No feature column remains after leaving out keys, times and the label"
        )
    return feature_columns


def save_splits(df: DataFrame, splits_dir: str) -> None:
    """Write ``df`` partitioned by ``split_name``, along with the schemas needed to read it back."""
    spark = df.sparkSession
    parts = {
        "full": df,
        "features": df.select(SPLIT, ROW_ID, *map(sql.quote, get_feature_columns(df))),
        "labels": df.select(SPLIT, ROW_ID, LABEL),
        "metadata": df.select(
            SPLIT, ROW_ID, *[name for name in _METADATA_COLUMNS if name in df.columns]
        ),
    }
    cluster.map_concurrently(
        spark,
        lambda name: tables.write_csv(parts[name], splits_dir, name, [SPLIT]),
        parts,
    )
    schemas = {name: part_df.schema.jsonValue() for name, part_df in parts.items()}
    files.write_json(spark, files.join(splits_dir, _SCHEMAS_FILE), schemas)


def get_split_paths(splits_dir: str, split: str) -> list[str]:
    """Return the features, labels and metadata paths that :func:`save_splits` writes for a split."""
    return [
        files.join(splits_dir, part, f"{SPLIT}={split}")
        for part in ("features", "labels", "metadata")
    ]


def read_features_with_labels(
    spark: SparkSession,
    features_path: str,
    labels_path: str,
    metadata_path: str | None = None,
    sensors: Sequence[str] | None = None,
) -> DataFrame:
    """Read features from any CSV with a header and join them with labels and optional engine and cycle metadata.

    The join key is ``reading_id`` if all files have it, otherwise the row number. Raises an error if a file is
    missing, row counts differ or the join is not one-to-one. Engine and cycle are null if no file provides them.
    See :func:`onwing.sources.tables.read_telemetry` for ``sensors``.
    """
    paths = [
        files.require_path(spark, path)
        for path in (features_path, labels_path, metadata_path)
        if path is not None
    ]
    has_row_id = [
        ROW_ID in map(str.lower, spark.read.csv(path, header=True).columns)
        for path in paths
    ]
    join_key = ROW_ID if all(has_row_id) else _LINE
    # Run the readers in the caller's context so their checkpoints share the caller's cleanup scope.
    readers = [
        partial(
            copy_context().run,
            tables.read_telemetry,
            spark,
            path,
            (),
            join_key,
            sensors,
        )
        for path in paths
    ]
    parts = cluster.run_concurrently(spark, *readers)
    tables.require_columns(parts[1], [LABEL])

    joined_df = parts[0].drop(LABEL)
    for part_df in parts[1:]:
        new_columns = [
            name
            for name in (ROW_ID, LABEL, *_METADATA_COLUMNS)
            if name in part_df.columns and name not in joined_df.columns
        ]
        joined_df = joined_df.join(part_df.select(join_key, *new_columns), join_key)
    defaults = {ROW_ID: _LINE, **dict.fromkeys(_METADATA_COLUMNS, "bigint(NULL)")}
    joined_df = materialize_step(
        sql.assign(
            joined_df,
            {
                name: expr
                for name, expr in defaults.items()
                if name not in joined_df.columns
            },
        )
    )
    *input_counts, n_joined = cluster.map_concurrently(
        spark, lambda df: df.count(), [*parts, joined_df]
    )
    if set(input_counts) != {n_joined}:
        raise ValueError(
            f"The files do not pair up: {dict(zip(paths, input_counts))} rows give {n_joined} pairs"
        )
    return joined_df.drop(_LINE)


def load_part(
    spark: SparkSession, splits_dir: str, part: str, split: str | None = None
) -> DataFrame:
    """Read the ``full``, ``features`` or ``labels`` files for one split, or for all splits by default."""
    schema = StructType.fromJson(
        files.read_json(spark, files.join(splits_dir, _SCHEMAS_FILE))[part]
    )
    df = tables.read_csv(
        spark, files.join(splits_dir, part), schema, multi_line=part == "full"
    )
    # Spark stores an empty partition value as null.
    df = sql.assign(df, {SPLIT: f"coalesce({SPLIT}, '')"})
    return df if split is None else df.where(col(SPLIT) == split)


def load_labelled(
    spark: SparkSession, splits_dir: str, split: str | None = None
) -> DataFrame:
    """Read features joined with their labels. Raises on missing files or mismatched row counts, and warns on nulls."""
    features_df, labels_df = (
        load_part(spark, splits_dir, part, split) for part in ("features", "labels")
    )
    n_feature_rows, feature_counts = tables.count_non_null(
        features_df, get_feature_columns(features_df)
    )
    n_label_rows, label_counts = tables.count_non_null(labels_df, [LABEL])
    if n_feature_rows != n_label_rows:
        raise ValueError(
            f"{splits_dir} has {n_feature_rows} feature rows but {n_label_rows} label rows"
        )
    if split is not None and n_feature_rows == 0:
        raise FileNotFoundError(f"{splits_dir} has no files of split {split!r}")
    tables.warn_on_nulls(n_feature_rows, feature_counts, "features")
    tables.warn_on_nulls(n_label_rows, label_counts, "labels")
    return features_df.join(labels_df, [SPLIT, ROW_ID])
