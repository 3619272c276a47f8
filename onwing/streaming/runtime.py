"""Helpers for reading tables as streams and running streaming jobs."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from onwing import cluster
from onwing.schema import TABLE_SCHEMAS
from onwing.sources import files
from onwing.sources.scratch import short_lived_checkpoints

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
TRACK_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and batch size settings for a streaming job.

    With a trigger ``interval``, such as ``"1 minute"``, the job runs until stopped; without one, it processes the
    available data and exits. ``files_per_batch`` limits the batch size, and therefore the rows per key in a batch.
    """

    interval: str | None = None
    files_per_batch: int = 256


def read_stream(
    spark: SparkSession, path: str, table_name: str, settings: StreamSettings
) -> DataFrame:
    """Stream a Parquet directory or a single Parquet file using the declared schema of ``table_name``."""
    path = files.require_path(spark, path)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so pass a glob that matches only this file.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", settings.files_per_batch).parquet(path)


def create_streaming_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session with streaming defaults applied to any unset configs.

    State is stored in RocksDB, since it grows with the input and must not fill the heap. Each partition of a stateful
    operator has its own state files, so there is one shuffle partition per task slot rather than Spark's 200. State
    row counts are disabled in progress reports, since tracking them costs a read before every write.
    """
    session = spark.newSession()
    defaults = {
        "spark.sql.shuffle.partitions": cluster.task_slots(spark),
        STATE_STORE_SETTING: _ROCKSDB_PROVIDER,
    }
    defaults[TRACK_STATE_ROWS_SETTING] = "false"
    for name, value in (
        defaults | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def run_stream(
    writer: DataStreamWriter, output_dir: str, settings: StreamSettings
) -> None:
    """Run a streaming query, checkpointing under ``output_dir`` so that the next run can resume."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = writer.option(
        "checkpointLocation", files.join(output_dir, "checkpoint")
    ).trigger(**trigger)
    writer.start().awaitTermination()


def run_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    settings: StreamSettings,
    output_mode: str = "append",
) -> None:
    """Call :func:`run_stream` with a ``foreachBatch`` sink, deleting each batch's DataFrame checkpoints afterwards."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_checkpoints():
            process_batch(batch_df, batch_id)

    run_stream(
        df.writeStream.outputMode(output_mode).foreachBatch(process_with_cleanup),
        output_dir,
        settings,
    )
