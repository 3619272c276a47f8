"""Training passes over row blocks, with training state colocated with the rows between passes.

A pass computes partial aggregates for each block locally and then merges them. Algorithms written against
:class:`BlockStore` are independent of how the rows are partitioned.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import Protocol

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from onwing import cluster
from onwing.sources.scratch import checkpoint_rdd

# Limits on the number and total size of the partial aggregates merged by a single reducer.
_DIRECT_FAN_IN = 32
_FAN_IN_BYTES = 256 << 20
# Clean up shuffle files eagerly for aggregates this large. Spark would keep them until garbage collection.
_LARGE_SUMS_BYTES = 1 << 20
_CHANGES_PER_CHECKPOINT = 32
# Task startup takes about as long as a short pass over a shard, so each task processes up to this many shards.
_SHARDS_PER_TASK = 8


@dataclass(frozen=True)
class MaxAccumulator:
    """A pass aggregate for maxima: adding two instances returns their element-wise maximum."""

    values: np.ndarray

    def __add__(self, other: MaxAccumulator) -> MaxAccumulator:
        return MaxAccumulator(np.maximum(self.values, other.values))


PassAggregates = list[np.ndarray | MaxAccumulator]


def sum_over[Item](
    items: RDD[Item], aggregate_fn: Callable[[Item], PassAggregates], n_bytes: int = 1
) -> PassAggregates:
    """Run one pass and return the element-wise sums of the arrays that ``aggregate_fn`` returns for each block.

    ``n_bytes`` is the approximate size of those arrays. Larger sizes lower the fan-in of the reduction.
    """
    partial_sums = _aggregate_partitions(items, aggregate_fn)
    n_partitions = items.getNumPartitions()
    if n_partitions <= _choose_fan_in(n_bytes):
        return partial_sums.reduce(_merge_aggregates)
    return partial_sums.treeReduce(
        _merge_aggregates,
        depth=math.ceil(math.log(n_partitions, _choose_fan_in(n_bytes))),
    )


def conclude_from[Item, Result](
    items: RDD[Item],
    aggregate_fn: Callable[[Item], PassAggregates],
    finalize_fn: Callable[[PassAggregates], Result],
    n_bytes: int = 1,
) -> Result:
    """Run one pass, reducing entirely on the executors. Only the result of ``finalize_fn`` is sent to the driver."""
    sums = _aggregate_partitions(items, aggregate_fn)
    while True:
        n_reducers = math.ceil(sums.getNumPartitions() / _choose_fan_in(n_bytes))
        sums = (
            sums.mapPartitionsWithIndex(partial(_key_by_reducer, n_reducers))
            .reduceByKey(_merge_aggregates, n_reducers, int)
            .values()
        )
        if n_reducers == 1:
            (result,) = sums.map(finalize_fn).collect()
            if n_bytes >= _LARGE_SUMS_BYTES:
                sums.cleanShuffleDependencies(blocking=True)
            return result


class BlockStore[Item](Protocol):
    """A collection of row blocks, each with its algorithm-specific state."""

    def apply(self, transform_fn: Callable[[Item], Item]) -> None:
        """Replace every item with a transformed copy."""

    def add_up[Result](
        self,
        aggregate_fn: Callable[[Item], PassAggregates],
        n_bytes: int = 1,
        finalize_fn: Callable[[PassAggregates], Result] | None = None,
    ) -> Result | PassAggregates:
        """Run a pass and return its aggregates, or the result of applying ``finalize_fn`` to them if it is given."""


@dataclass
class LocalBlockStore[Item]:
    """A block store held by a single task. Passes need no synchronization, so they run without a Spark job."""

    item: Item

    def apply(self, transform_fn: Callable[[Item], Item]) -> None:
        self.item = transform_fn(self.item)

    def add_up(
        self,
        aggregate_fn: Callable[[Item], PassAggregates],
        n_bytes: int = 1,
        finalize_fn: Callable | None = None,
    ) -> object:
        return (
            finalize_fn(aggregate_fn(self.item))
            if finalize_fn
            else aggregate_fn(self.item)
        )


class DistributedBlockStore[Item]:
    """An RDD-backed block store. Transformations are lazy: the next pass evaluates them and caches the result.

    Periodic reliable checkpoints truncate the lineage, which bounds the recomputation after an executor is lost.
    Exiting the ``with`` block releases the cache and the checkpoint.
    """

    def __init__(self, spark: SparkSession, items: RDD[Item]):
        self._spark, self._items = spark, items
        self._cached: RDD[Item] | None = None
        self._is_changed, self._n_changes = False, 0
        self._remove_checkpoint: Callable[[], None] = lambda: None

    def __enter__(self) -> DistributedBlockStore[Item]:
        return self

    def __exit__(self, *_: object) -> None:
        if self._cached is not None:
            self._cached.unpersist()
        self._remove_checkpoint()

    def apply(self, transform_fn: Callable[[Item], Item]) -> None:
        self._items, self._is_changed = self._items.map(transform_fn), True

    def add_up(
        self,
        aggregate_fn: Callable[[Item], PassAggregates],
        n_bytes: int = 1,
        finalize_fn: Callable | None = None,
    ) -> object:
        stale_rdd = self._cached if self._is_changed else None
        try:
            if self._is_changed:
                self._keep()
            if finalize_fn:
                return conclude_from(self._items, aggregate_fn, finalize_fn, n_bytes)
            return sum_over(self._items, aggregate_fn, n_bytes)
        finally:
            if stale_rdd is not None:
                stale_rdd.unpersist()

    def _keep(self) -> None:
        self._cached, self._is_changed = (
            self._items.persist(StorageLevel.MEMORY_AND_DISK),
            False,
        )
        self._n_changes += 1
        if self._n_changes % _CHANGES_PER_CHECKPOINT == 0:
            remove_previous_checkpoint, self._remove_checkpoint = (
                self._remove_checkpoint,
                checkpoint_rdd(self._spark, self._items),
            )
            remove_previous_checkpoint()


def run_iterative[Item, Result](
    spark: SparkSession, shards: RDD[Item], algorithm: Callable[[BlockStore], Result]
) -> Result:
    """Run a multi-pass algorithm over size-bounded shards, one per partition.

    The control loop needs the aggregates of all shards, so it runs on the driver, or inside the shard's task if
    there is only one shard. The algorithm and its result are the same either way.
    """
    if shards.getNumPartitions() == 1:
        (result,) = shards.map(
            lambda shard: algorithm(LocalBlockStore(shard))
        ).collect()
        return result
    slots = cluster.task_slots(spark)
    n_tasks = slots * math.ceil(shards.getNumPartitions() / (slots * _SHARDS_PER_TASK))
    if n_tasks < shards.getNumPartitions():
        # Materialize the cache first so that coalesce groups shards located on the same executor.
        shards.count()
        shards = shards.coalesce(n_tasks)
    with DistributedBlockStore(spark, shards) as store:
        return algorithm(store)


def _aggregate_partitions[Item](
    items: RDD[Item], aggregate_fn: Callable[[Item], PassAggregates]
) -> RDD[PassAggregates]:
    def aggregate_blocks(blocks: Iterator[Item]) -> Iterator[PassAggregates]:
        _freeze_gc()
        return map(aggregate_fn, blocks)

    return items.mapPartitions(aggregate_blocks)


def _choose_fan_in(n_bytes: int) -> int:
    return min(_DIRECT_FAN_IN, max(2, _FAN_IN_BYTES // max(n_bytes, 1)))


def _key_by_reducer(
    width: int, partition: int, sums: Iterable[PassAggregates]
) -> Iterator[tuple[int, PassAggregates]]:
    return ((partition % width, aggregates) for aggregates in sums)


def _merge_aggregates(left: PassAggregates, right: PassAggregates) -> PassAggregates:
    return [first + second for first, second in zip(left, right, strict=True)]


@cache
def _freeze_gc() -> None:
    """Exclude existing objects from GC: PySpark runs it after every task, and scanning modules outlasts a short pass."""
    gc.collect()
    gc.freeze()
