"""Spark session helpers for size limits, parallelism and distributing this package to the executors."""

from __future__ import annotations

import io
import math
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from onwing.sources import files, scratch

TASK_ROWS_SETTING = "spark.onwing.taskRows"
BROADCAST_ROWS_SETTING = "spark.onwing.broadcastRows"
MODEL_NODES_SETTING = "spark.onwing.modelNodes"
# Target partition size, as a multiple of the largest group that is never split across tasks (``task_rows``).
_GROUPS_PER_TASK = 16
# Building a broadcast takes several times its size in memory, and concurrent jobs each build their own.
_MOST_BROADCAST_BYTES = 128 << 20
_BROADCASTS_PER_HEAP = 24

Item = TypeVar("Item")
Result = TypeVar("Result")

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def task_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is always processed by a single task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "32768"))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count of a table that may be collected and embedded in a query plan."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, "100000"))


def can_broadcast(spark: SparkSession, n_rows: int, n_bytes: int) -> bool:
    """Return whether a materialized table is small enough to broadcast. The row limit applies only if configured."""
    max_heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    max_rows = int(spark.conf.get(BROADCAST_ROWS_SETTING, str(n_rows)))
    return n_rows <= max_rows and n_bytes <= min(
        _MOST_BROADCAST_BYTES, max_heap_bytes // _BROADCASTS_PER_HEAP
    )


def model_nodes(spark: SparkSession) -> int:
    """Return the maximum number of tree nodes per process. Larger models stay in a table and are scored in chunks."""
    return int(spark.conf.get(MODEL_NODES_SETTING, "1000000"))


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession, n_rows: int = 0) -> int:
    """Return the configured shuffle partition count, increased if the task slots or ``n_rows`` require more."""
    min_partitions = math.ceil(n_rows / (_GROUPS_PER_TASK * task_rows(spark)))
    return max(
        task_slots(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
        min_partitions,
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan with fewer partitions than task slots, to parallelize expensive per-row work."""
    n_slots = task_slots(df.sparkSession)
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() >= n_slots
        else df.repartition(n_slots)
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _contexts_with_package:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for source_file in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        source_file.relative_to(package_dir.parent).as_posix(),
                        source_file.read_bytes(),
                    )
            zip_path = files.join(
                scratch.create_temp_dir(spark), f"{package_dir.name}-workers.zip"
            )
            files.write_bytes(spark, zip_path, buffer.getvalue())
            sc.addPyFile(zip_path)
        _contexts_with_package.add(sc)


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Result], at_once: int = 4
) -> list[Result]:
    """Run independent Spark jobs concurrently to make use of idle task slots.

    Once a failure is detected, jobs that have not started are cancelled.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 4,
) -> list[Result]:
    return run_concurrently(
        spark, *[partial(job, item) for item in items], at_once=at_once
    )
