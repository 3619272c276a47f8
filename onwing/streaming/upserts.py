"""An idempotent upsert sink on plain Parquet, for ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from onwing.operators.ordered import get_latest_per_key
from onwing.operators.skew import LookupTable, literal_table
from onwing.sources import files, tables

BATCH_ID = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a batch to its own partition directory and return its rows. A replay overwrites that partition."""
    return tables.write_parquet(df, path, f"{BATCH_ID}={batch_id}")


def read_batches(
    spark: SparkSession, path: str, schema: StructType, batch_ids: Sequence[int]
) -> DataFrame:
    """Read batches written by :func:`write_batch`, including ``batch_id``, without listing other partitions."""
    partitioned_schema = StructType([*schema, StructField(BATCH_ID, LongType())])
    if not batch_ids:
        return literal_table(spark, [], partitioned_schema.toDDL())
    partition_paths = [
        files.join(path, f"{BATCH_ID}={batch_id}") for batch_id in batch_ids
    ]
    return (
        spark.read.schema(partitioned_schema)
        .option("basePath", path)
        .parquet(*partition_paths)
    )


def _is_batch_committed(spark: SparkSession, path: str, batch_id: int) -> bool:
    return files.exists(spark, files.join(path, f"{BATCH_ID}={batch_id}", "_SUCCESS"))


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per key, chosen by highest ``version``, then latest batch.

    Each batch writes only changed rows. Every ``compact_every`` batches the current rows are compacted into a
    snapshot, so a reader merges one snapshot and a few batches. Nothing is deleted; partitions older than the
    latest snapshot are no longer read and can be left to a retention policy.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    version: Sequence[str] = ()
    compact_every: int = 20

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the next batch (IDs start at 0). Without ``version`` columns, keys must be unique within the batch."""
        changes = (
            get_latest_per_key(df, self.keys, self.version) if self.version else df
        )
        write_batch(changes.select(*self.schema.names), self._changes, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            write_batch(
                self._merge(self._last_snapshot(before=batch_id), batch_id + 1),
                self._snapshots,
                batch_id,
            )

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally limited to batch IDs below ``before`` and the key values in ``only``.

        A batch that depends on stored rows passes its own ID as ``before``, which makes replays idempotent.
        """
        before = self._n_batches() if before is None else before
        return self._merge(self._last_snapshot(before), before, only)

    @property
    def _changes(self) -> str:
        return files.join(self.path, "changes")

    @property
    def _snapshots(self) -> str:
        return files.join(self.path, "snapshots")

    def _n_batches(self) -> int:
        n_started = sum(
            name.startswith(BATCH_ID)
            for name in files.list_names(self.spark, self._changes)
        )
        return (
            n_started
            if not n_started
            or _is_batch_committed(self.spark, self._changes, n_started - 1)
            else n_started - 1
        )

    def _last_snapshot(self, before: int) -> int | None:
        candidate_ids = reversed(
            range(self.compact_every - 1, before, self.compact_every)
        )
        return next(
            (
                batch_id
                for batch_id in candidate_ids
                if _is_batch_committed(self.spark, self._snapshots, batch_id)
            ),
            None,
        )

    def _merge(
        self, snapshot_id: int | None, before: int, only: DataFrame | None = None
    ) -> DataFrame:
        change_batch_ids = range(0 if snapshot_id is None else snapshot_id + 1, before)
        df = read_batches(self.spark, self._changes, self.schema, change_batch_ids)
        if snapshot_id is not None:
            df = df.unionByName(
                read_batches(self.spark, self._snapshots, self.schema, [snapshot_id])
            )
        if only is not None:
            df = LookupTable.of(only.distinct()).attach_to(
                df, only.columns, "left_semi"
            )
        return get_latest_per_key(df, self.keys, [*self.version, BATCH_ID]).select(
            *self.schema.names
        )
