"""Balanced, stable shard assignment using Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own preference list, a permutation of a prime number of slots. The lookup table is populated
round-robin, with each shard taking its most preferred free slot. As a result, slot counts differ by at most one,
and adding or removing a shard reassigns few slots among the other shards.

Assignment uses only DataFrame operations: the key is hashed to a slot, and a broadcast join with the lookup table
maps the slot to a shard. No shuffle occurs until the shards are written.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    posexplode,
    split,
    struct,
    xxhash64,
)

from onwing.llm.documents import unique_column_name

DEFAULT_SLOTS = 65_537
# Caps the size of the broadcast table, regardless of data volume.
MAX_SLOTS = 1 << 22


@dataclass(frozen=True)
class ShardTable:
    """Lookup table that maps each slot to a shard id."""

    owners: tuple[int, ...]

    @classmethod
    def fill(
        cls, shards: int | Sequence[int], n_slots: int = DEFAULT_SLOTS
    ) -> ShardTable:
        """Build a table of ``n_slots`` slots from a sequence of shard ids, or a count of shards numbered from 0.

        With 100 slots per shard, the imbalance is at most 1%. Keep ``n_slots`` fixed when adding or removing shards.
        """
        shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
        if not 2 <= n_slots <= MAX_SLOTS or any(
            n_slots % factor == 0 for factor in range(2, math.isqrt(n_slots) + 1)
        ):
            raise ValueError(f"The number of slots must be a prime up to {MAX_SLOTS}")
        if not 0 < len(shard_ids) <= n_slots:
            raise ValueError("There must be at least one shard, and a slot for each")
        owners: list[int | None] = [None] * n_slots
        round_robin = cycle(
            [(shard_id, _preferences(shard_id, n_slots)) for shard_id in shard_ids]
        )
        for shard_id, preferences in islice(round_robin, n_slots):
            owners[next(slot for slot in preferences if owners[slot] is None)] = (
                shard_id
            )
        return cls(tuple(owners))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the table as a DataFrame with columns ``slot`` and ``shard``."""
        owners = split(lit(",".join(map(str, self.owners))), ",").cast("array<int>")
        return spark.range(1, numPartitions=1).select(
            posexplode(owners).alias("slot", "shard")
        )


def _preferences(shard_id: int, n_slots: int) -> Iterator[int]:
    """Return the shard's slot permutation. ``n_slots`` is prime, so any step is coprime to it and visits every slot."""
    digest = hashlib.sha256(str(shard_id).encode()).digest()
    offset = int.from_bytes(digest[:16]) % n_slots
    step = 1 + int.from_bytes(digest[16:]) % (n_slots - 1)
    return ((offset + i * step) % n_slots for i in range(n_slots))


def assign_shards(
    df: DataFrame, table: ShardTable, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, which depend only on each row's ``keys``.

    Rows with equal keys, including null keys, go to the same shard, so keys should be nearly unique to avoid skew.
    """
    entry_column = unique_column_name(df, "_entry")
    lookup_df = broadcast(
        table.to_frame(df.sparkSession).select(struct("*").alias(entry_column))
    )
    slot = pmod(xxhash64(*keys), lit(len(table.owners))).cast("int")
    joined_df = df.join(lookup_df, slot == col(entry_column)["slot"])
    return joined_df.withColumns(
        {name: col(entry_column)[name] for name in ("slot", "shard")}
    ).drop(entry_column)


def write_shards(
    df: DataFrame,
    table: ShardTable,
    path: str,
    keys: Sequence[str] = ("doc_id",),
    rows_per_file: int = 1_000_000,
) -> None:
    """Write one Parquet partition directory ``shard=N`` per shard under ``path``, which must not already exist.

    Oversized shards are split across multiple tasks. Rows within a file are sorted by slot, which gives a
    deterministic pseudorandom ordering of their keys.
    """
    rebalanced_df = (
        assign_shards(df, table, keys)
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard", "slot")
    )
    rebalanced_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
