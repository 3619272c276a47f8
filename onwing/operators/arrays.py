"""Helpers for packing numeric columns into an array column and converting between Arrow arrays and NumPy matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from onwing import cluster
from onwing.functions import sql

COLUMN_NO = "column_no"
VALUE = "value"

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class WideRows:
    """A row source read through ``scan``, which works like ``mapInArrow``. Batches start with ``columns`` as doubles.

    When tasks compute those columns themselves, this avoids a round trip through Spark's internal row format.
    """

    columns: Sequence[str]
    scan: Callable[[BatchFunction, str], DataFrame]

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
    ) -> WideRows:
        cluster.ship_package(df.sparkSession)
        value_exprs = [
            f"double({sql.quote(name)}) AS _value_{index}"
            for index, name in enumerate(columns)
        ]
        return cls(
            columns, df.selectExpr(*value_exprs, *map(sql.quote, keep)).mapInArrow
        )


def vector_expr(columns: Sequence[str]) -> str:
    return f"CAST(array({sql.quote_all(columns)}) AS array<double>)"


def stack_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into (``column_no``, ``value``) rows, so that one query plan handles all of them."""
    passthrough_cols = [sql.quote(name) for name in keep]
    # Project first so that the explode has few input columns, which keeps it inside whole-stage code generation.
    vectors_df = df.selectExpr(*passthrough_cols, f"{vector_expr(columns)} AS _vector")
    return vectors_df.selectExpr(
        *passthrough_cols, f"posexplode_outer(_vector) AS ({COLUMN_NO}, {VALUE})"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array and NaN for null."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. The inverse of :func:`to_matrix`."""
    return pa.ListArray.from_arrays(
        matrix.shape[1] * np.arange(len(matrix) + 1, dtype=np.int32), matrix.ravel()
    )


def iter_chunks(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Buffer a task's record batches into tables of about ``n_rows`` rows."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= n_rows:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)
