"""Single-pass statistics over many columns. The result size depends only on the number of columns."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from onwing import cluster
from onwing.functions import sql
from onwing.operators.arrays import COLUMN_NO, VALUE, to_matrix, stack_columns


def compute_column_statistics(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, str],
    keep: Sequence[str] = (),
) -> dict[str, Row]:
    """Apply the same aggregates to the non-null values of each column. All-null columns are omitted.

    Aggregate expressions refer to the column as ``value`` and may also reference the columns in ``keep``.
    """
    values_df = stack_columns(df, columns, keep).where(f"{VALUE} IS NOT NULL")
    rows = (
        values_df.groupBy(COLUMN_NO).agg(*sql.alias_expressions(aggregates)).collect()
    )
    return {columns[row[COLUMN_NO]]: row for row in sorted(rows)}


@dataclass(frozen=True)
class CrossProducts:
    """The Gram matrix (sums of pairwise products) of an intercept column followed by the data columns.

    These are sufficient statistics for least squares and PCA.
    """

    sums: np.ndarray

    @classmethod
    def empty(cls, n_columns: int) -> CrossProducts:
        return cls(np.zeros((n_columns + 1, n_columns + 1)))

    @property
    def n_rows(self) -> int:
        return round(self.sums[0, 0])

    @property
    def means(self) -> np.ndarray:
        return self.sums[0, 1:] / max(self.n_rows, 1)

    @property
    def covariance(self) -> np.ndarray:
        """Population covariance. Numerically accurate when the columns are already roughly centred."""
        return self.sums[1:, 1:] / max(self.n_rows, 1) - np.outer(
            self.means, self.means
        )

    def __add__(self, other: CrossProducts) -> CrossProducts:
        return CrossProducts(self.sums + other.sums)

    def combine(self, weights: np.ndarray) -> CrossProducts:
        """Return the cross products of linear combinations of the intercept and columns, one per row of ``weights``."""
        transform = np.vstack([np.eye(1, len(self.sums)), weights])
        return CrossProducts(transform @ self.sums @ transform.T)

    def select(self, columns: Sequence[int]) -> CrossProducts:
        return self.combine(np.eye(len(self.sums))[[column + 1 for column in columns]])


def compute_cross_products(
    df: DataFrame, array_expr: str, group: str = "0"
) -> dict[int, CrossProducts]:
    """Compute the cross products of a null-free array expression, grouped by a low-cardinality integer expression."""
    cluster.ship_package(df.sparkSession)
    vectors_df = df.selectExpr(
        f"int({group}) AS part", f"CAST({array_expr} AS array<double>) AS vector"
    )
    partial_sums_df = vectors_df.mapInArrow(
        _sum_partition_products, "part int, cell int, total double"
    )
    totals = partial_sums_df.groupBy("part", "cell").agg(F.sum("total")).collect()
    cells_by_group: dict[int, list[float]] = {}
    for group_id, _, total in sorted(totals):
        cells_by_group.setdefault(group_id, []).append(total)
    return {
        group_id: CrossProducts(np.reshape(cells, (round(len(cells) ** 0.5), -1)))
        for group_id, cells in cells_by_group.items()
    }


def _sum_partition_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        group_ids = batch["part"].to_numpy()
        rows = np.column_stack([np.ones(len(group_ids)), to_matrix(batch["vector"])])
        for group_id in np.unique(group_ids):
            group_rows = rows[group_ids == group_id]
            sums[group_id] = sums.get(group_id, 0) + group_rows.T @ group_rows
    for group_id, matrix in sums.items():
        cell_indices = np.arange(matrix.size, dtype=np.int32)
        yield pa.record_batch(
            {
                "part": np.full_like(cell_indices, group_id),
                "cell": cell_indices,
                "total": matrix.ravel(),
            }
        )
