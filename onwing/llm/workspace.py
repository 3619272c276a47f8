"""Intermediate tables materialised in shared cluster storage, with join strategies chosen by measured table size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from onwing.operators.skew import SALT, salt_skewed_keys
from onwing.sources import files, scratch

BROADCAST_BYTES_CONF_KEY = "spark.onwing.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 48 << 20


class MaterialisedTable:
    """A DataFrame written to Parquet and read back, which truncates its lineage and survives executor loss."""

    def __init__(self, df: DataFrame, path: str):
        # These tables hold mostly hashes, for which Parquet would build a dictionary only to discard it.
        df.write.option("parquet.enable.dictionary", False).parquet(path)
        self.table = df.sparkSession.read.schema(df.schema).parquet(path)

    @cached_property
    def _size(self) -> Row:
        row_bytes = _estimate_bytes(struct("*"), self.table.schema)
        return self.table.agg(
            F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
        ).first()

    @property
    def n_rows(self) -> int:
        return self._size.rows

    @property
    def is_small(self) -> bool:
        """Whether the estimated in-memory size is within the session's broadcast threshold."""
        threshold = self.table.sparkSession.conf.get(
            BROADCAST_BYTES_CONF_KEY, str(_DEFAULT_BROADCAST_BYTES)
        )
        return (self._size.bytes or 0) <= int(threshold)

    @property
    def join_side(self) -> DataFrame:
        """The table, with a broadcast hint if it is small."""
        return broadcast(self.table) if self.is_small else self.table

    def attach_to(
        self,
        left_df: DataFrame,
        join_key: str,
        salt_columns: Sequence[str],
        how: str = "inner",
        names: Sequence[str] = (),
    ) -> DataFrame:
        """Join this table onto a possibly skewed ``left_df``, renaming this table's columns to ``names`` if given.

        A small table is broadcast. Otherwise skewed join keys are salted with a hash of ``salt_columns``.
        """
        right_df = self.join_side.toDF(*(names or self.table.columns))
        if self.is_small:
            return left_df.join(right_df, join_key, how)
        salted_left, salted_right = salt_skewed_keys(
            left_df, right_df, [join_key], xxhash64(*salt_columns)
        )
        return salted_left.join(salted_right, [join_key, SALT], how).drop(SALT)


class Workspace:
    """A temporary directory for one operator's intermediate tables, deleted when the context manager exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch.create_temp_dir(spark)
        self._numbers = count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        file_system, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)

    def store(self, df: DataFrame) -> MaterialisedTable:
        return MaterialisedTable(
            df, files.join(self._folder, f"table-{next(self._numbers)}")
        )


def materialise_result(df: DataFrame) -> MaterialisedTable:
    """Materialise a table that backs a returned DataFrame. Its files are kept until the application exits."""
    return Workspace(df.sparkSession).store(df)


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in an in-memory row."""
    slot_bytes = lit(8).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return slot_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        total = aggregate(
            value,
            3 * slot_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return coalesce(total, slot_bytes)
    return slot_bytes
