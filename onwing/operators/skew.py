"""Size-checked broadcast joins and salting for skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from onwing import cluster
from onwing.functions import sql
from onwing.sources.scratch import materialize, materialize_step

SALT = "_salt"
KEY_HASH = "_key_hash"

MAX_PIECES = 65_536
_PIECES_PER_PARTITION = 4
_MAX_BROADCAST_BYTES = 32 << 20
# Bloom filter sizing: log2 of the number of words, and the number of bits each hash sets within one word.
_FILTER_ADDRESS_BITS = 19
_FILTER_BITS_PER_HASH = 3
_UNBOUNDED_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals, embedded in the query plan so that reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return _from_arrow(
        spark, pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _from_arrow(spark: SparkSession, rows: pa.Table, schema: StructType) -> DataFrame:
    if rows.num_rows == 0:
        return spark.range(0).select(
            *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
    return spark.createDataFrame(rows.combine_chunks(), schema)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` above ``limit`` rows rather than running out of memory."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def key_hash(keys: Sequence[str]) -> Column:
    return expr(f"xxhash64({sql.quote_all(keys) or 0})")


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with null-safe key equality, keeping the key columns of ``rows``."""
    # Structs compare null fields as equal, and one renamed column is far cheaper to plan than many.
    join_key = (
        sql.quote(keys[0]) if len(keys) == 1 else f"struct({sql.quote_all(keys)})"
    )
    right_df = sql.assign(other, {"_other_key": join_key}).drop(*keys)
    return rows.join(right_df, expr(f"{join_key} <=> _other_key"), how).drop(
        "_other_key"
    )


@dataclass(frozen=True)
class SkewedKeys:
    """Keys that have too many rows for a single task.

    ``piece_rows``, the target size of a salt bucket, is a quarter of the average partition size, or more if that
    would exceed ``MAX_PIECES`` buckets. There are thus fewer than ``MAX_PIECES`` skewed keys at any table size.
    ``all_small`` is true if no key exceeds the session's per-task row limit, and ``n_partitions``
    is the shuffle partition count for the table's size.
    """

    piece_rows: int
    rows_by_hash: dict[int, int]
    all_small: bool
    n_partitions: int

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> SkewedKeys:
        spark = df.sparkSession
        min_bucket_rows = cluster.task_rows(spark)
        counts = df.select(key_hash(keys).alias(KEY_HASH)).rollup(KEY_HASH).count()
        sizes = dict(
            counts.where(f"count > {min_bucket_rows}")
            .orderBy(desc("count"))
            .take(MAX_PIECES + 1)
        )
        n_rows = sizes.pop(None, 0)
        n_partitions = cluster.get_shuffle_partitions(spark, n_rows)
        bucket_rows = max(
            min_bucket_rows,
            math.ceil(n_rows / min(MAX_PIECES, _PIECES_PER_PARTITION * n_partitions)),
        )
        return cls(
            bucket_rows,
            {
                hash_value: size
                for hash_value, size in sizes.items()
                if size > bucket_rows
            },
            not sizes,
            n_partitions,
        )

    def __bool__(self) -> bool:
        return bool(self.rows_by_hash)

    def with_piece_counts(
        self, df: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the number of salt buckets for each row's key, which is 1 for non-skewed keys."""
        counts = [
            (hash_value, math.ceil(size / self.piece_rows))
            for hash_value, size in self.rows_by_hash.items()
        ]
        counts_df = broadcast(
            literal_table(
                df.sparkSession, counts, f"{KEY_HASH} bigint, {output_col} int"
            )
        )
        joined = df.join(counts_df, key_hash(keys) == col(KEY_HASH), "left")
        return sql.assign(
            joined.drop(KEY_HASH), {output_col: f"coalesce({output_col}, 1)"}
        )


def salt_skewed_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], salt_source: Column
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT`` to both sides of a join to limit how many of ``rows`` share a (key, salt) pair.

    Rows with a skewed key are bucketed by the integer ``salt_source``. Matching rows of ``other`` are
    replicated once per salt value, so no join matches are lost.
    """
    skewed_keys = SkewedKeys.find(rows, keys)
    if not skewed_keys:
        return rows.withColumn(SALT, lit(0)), other.withColumn(SALT, lit(0))
    salt = pmod(salt_source, col("_pieces")).cast("int")
    exploded_salts = expr("explode(sequence(0, _pieces - 1))")
    return (
        skewed_keys.with_piece_counts(rows, keys, "_pieces")
        .withColumn(SALT, salt)
        .drop("_pieces"),
        skewed_keys.with_piece_counts(other, keys, "_pieces")
        .withColumn(SALT, exploded_salts)
        .drop("_pieces"),
    )


def _variable_width_bytes(df: DataFrame) -> str:
    """Return SQL for the byte size of a row's variable-width columns, or an empty string if there are none."""
    variable_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _UNBOUNDED_TYPES)
    ]
    return " + ".join(
        f"coalesce(octet_length(string({sql.quote(name)})), 0L)"
        for name in variable_cols
    )


def _broadcast_row_bytes(df: DataFrame) -> str:
    """Return a SQL aggregate that estimates the broadcast size in bytes.

    Besides its variable-width data, a row takes one word per field, one for its null bitmap and one for its
    hash table entry.
    """
    return f"coalesce(sum({8 * (len(df.columns) + 2)}L + {_variable_width_bytes(df) or 0}), 0)"


def _head_within_bytes(df: DataFrame, n_rows: int) -> pa.Table | None:
    """Collect the first ``n_rows`` rows, or return None if their variable-width data exceeds the broadcast limit.

    The size check runs on an executor.
    """
    head = df.limit(n_rows)
    size_expr = _variable_width_bytes(df)
    if not size_expr:
        return head.toArrow()
    # Spark optimises the limit away when it knows the table has fewer rows, so force a single partition explicitly.
    single_partition = head.repartition(1)
    indexed = sql.assign(
        single_partition,
        {"_part": "spark_partition_id()", "_place": "monotonically_increasing_id()"},
    )
    window = "OVER (PARTITION BY _part)"
    flags = {
        "_fits": f"sum({size_expr}) {window} <= {_MAX_BROADCAST_BYTES}",
        "_is_first": f"_place = min(_place) {window}",
    }
    rows = (
        sql.assign(indexed, flags)
        .where("_fits OR _is_first")
        .drop("_part", "_place", "_is_first")
        .toArrow()
    )
    return rows.drop_columns("_fits") if all(rows["_fits"].to_pylist()) else None


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table whose size determines the join strategy.

    A table within the broadcast limits is embedded in the query plan, and ``local`` holds its rows. A larger one is
    written to shared storage, and ``local`` is None. It is still broadcast from there if ``is_light`` is true, since
    shuffling the wide rows on the other side of the join would move far more data.
    """

    table: DataFrame
    local: pa.Table | None
    is_light: bool = True

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        """Build from a table that is usually small, such as one row per model. A large table is computed twice."""
        return cls._if_small(df) or cls._weighed(materialize(df))

    @classmethod
    def of_growing(cls, df: DataFrame) -> LookupTable:
        """Build from a table that grows with the data, such as one row per engine. Materializes it before sizing it."""
        materialized = materialize(df)
        return cls._if_small(materialized) or cls._weighed(materialized)

    @classmethod
    def of_bounded(cls, df: DataFrame) -> LookupTable:
        """Build from a table whose size is bounded by construction, regardless of the input size."""
        rows = df.toArrow()
        return cls(_from_arrow(df.sparkSession, rows, df.schema), rows)

    @classmethod
    def _if_small(cls, df: DataFrame) -> LookupTable | None:
        limit = cluster.broadcast_rows(df.sparkSession)
        head = _head_within_bytes(df, limit + 1)
        if head is None or head.num_rows > limit or head.nbytes > _MAX_BROADCAST_BYTES:
            return None
        return cls(_from_arrow(df.sparkSession, head, df.schema), head)

    @classmethod
    def _weighed(cls, materialized: DataFrame) -> LookupTable:
        n_rows, n_bytes = materialized.selectExpr(
            "count(*)", _broadcast_row_bytes(materialized)
        ).first()
        return cls(
            materialized,
            None,
            cluster.can_broadcast(materialized.sparkSession, n_rows, n_bytes),
        )

    def attach_to(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the table to ``rows`` on non-null keys, using a broadcast join if it is small and a salted join if not."""
        if self.is_light:
            return rows.join(broadcast(self.table), list(keys), how)
        # Salts must be deterministic across task retries, so they are derived from the row's content.
        salted_rows, salted_lookup = salt_skewed_keys(
            rows, self.table, keys, key_hash(rows.columns)
        )
        return salted_rows.join(salted_lookup, [*keys, SALT], how).drop(SALT)

    def screen(self, rows: DataFrame, hash_col: str) -> DataFrame:
        """Filter ``rows`` to those whose 64-bit hash is in the table, without shuffling them.

        A table too large to broadcast is replaced by a Bloom filter of bounded size, so false positives are possible.
        """
        if self.is_light:
            return self.attach_to(rows, [hash_col], "left_semi")
        word_index = (
            f"shiftrightunsigned({sql.quote(hash_col)}, {64 - _FILTER_ADDRESS_BITS})"
        )
        bit_offsets = [
            f"int(shiftright({sql.quote(hash_col)}, {6 * i}) & 63)"
            for i in range(_FILTER_BITS_PER_HASH)
        ]
        mask = " | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets)
        bloom_filter = self.table.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({mask}) AS _bits")
        )
        return rows.join(
            broadcast(bloom_filter),
            expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0"),
            "left_semi",
        )

    def attach_for_passes(
        self, rows: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Like :meth:`attach_to`, for a result that is read repeatedly. A shuffle join is materialized to run once."""
        if self.is_light:
            return self.attach_to(rows, keys, how)
        bitmap_join = (
            self._attach_as_bitmaps(rows, keys[0], how)
            if len(keys) == 1 and how in ("inner", "left")
            else None
        )
        return (
            materialize_step(self.attach_to(rows, keys, how))
            if bitmap_join is None
            else bitmap_join
        )

    def _attach_as_bitmaps(
        self, rows: DataFrame, key: str, how: str
    ) -> DataFrame | None:
        """Broadcast-join the table as bitmaps, each covering up to 64 adjacent integer keys with the same values.

        Return None if the key is not an integer, the bitmaps are still too large to broadcast, or the table has
        duplicate rows, which a bitmap cannot represent.
        """
        if not all(
            isinstance(side.schema[key].dataType, IntegralType)
            for side in (rows, self.table)
        ):
            return None
        key_expr = f"bigint({sql.quote(key)})"
        value_cols = [sql.quote(name) for name in self.table.columns if name != key]
        word_index = f"shiftright({key_expr}, 6)"
        mask = f"shiftleft(1L, int({key_expr} & 63))"
        by_word = self.table.groupBy(expr(f"{word_index} AS _word"), *value_cols)
        bitmaps = materialize(by_word.agg(expr(f"bit_or({mask}) AS _bits")))
        n_keys, n_bytes = bitmaps.selectExpr(
            "sum(bit_count(_bits))", _broadcast_row_bytes(bitmaps)
        ).first()
        if n_keys != self.table.count() or not cluster.can_broadcast(
            rows.sparkSession, n_keys, n_bytes
        ):
            return None
        joined = rows.join(
            broadcast(bitmaps),
            expr(f"{word_index} = _word AND ({mask} & _bits) != 0"),
            how,
        )
        return joined.select(
            *map(sql.quote, dict.fromkeys([key, *rows.columns])), *value_cols
        )
