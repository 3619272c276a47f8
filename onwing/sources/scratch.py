"""Checkpoints and temporary storage in the cluster's shared directory, which survives executor loss."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession

from onwing.sources import files

logger = logging.getLogger(__name__)

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_checkpoints: ContextVar[list | None] = ContextVar(
    "short_lived_checkpoints", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="onwing-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return the job's output directory: ``chosen`` if given, otherwise a unique path retained after the run."""
    output_dir = str(
        chosen
        or files.join(
            get_checkpoint_dir(spark), "onwing-output", f"{job}-{uuid.uuid4().hex}"
        )
    )
    logger.info("%s writes to %s", job, output_dir)
    return output_dir


def create_temp_dir(spark: SparkSession) -> str:
    """Create a temporary directory that is deleted when the application exits."""
    temp_dir = files.join(get_checkpoint_dir(spark), "onwing-scratch", uuid.uuid4().hex)
    fs, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so that it can be reused without recomputation.

    Unlike caching, this truncates the lineage and survives executor loss. The checkpoint files are
    deleted when the application exits.
    """
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _register_checkpoint_cleanup(
        df.sparkSession,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )
    return checkpointed_df


def materialize_step(df: DataFrame) -> DataFrame:
    """Run :func:`materialize` and delete its shuffle files, which Spark otherwise keeps until garbage collection."""
    checkpointed_df = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def collect_and_free_shuffle(summary_df: DataFrame) -> list[Row]:
    """Collect a small aggregate of a large dataset and delete its shuffle files."""
    rows = summary_df.collect()
    summary_df.rdd.cleanShuffleDependencies(blocking=True)
    return rows


def compute_in_batches[Wave](
    batches: Sequence[Wave], compute_batch: Callable[[Wave], DataFrame]
) -> DataFrame:
    """Compute batches sequentially and union the results, keeping only one batch's shuffle files on disk at a time."""
    if len(batches) == 1:
        return compute_batch(batches[0])
    return reduce(
        DataFrame.union, [materialize_step(compute_batch(batch)) for batch in batches]
    )


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which reads back much faster than :func:`materialize` for many narrow rows."""
    temp_dir = create_temp_dir(df.sparkSession)
    _register_checkpoint_cleanup(df.sparkSession, temp_dir)
    df.write.parquet(files.join(temp_dir, "rows"))
    return df.sparkSession.read.schema(df.schema).parquet(files.join(temp_dir, "rows"))


def checkpoint_rdd(spark: SparkSession, cached_rdd: RDD) -> Callable[[], None]:
    """Checkpoint a cached RDD that no job has used yet, and return a callback that deletes the checkpoint early."""
    get_checkpoint_dir(spark)
    cached_rdd.checkpoint()
    cached_rdd.count()
    return _register_checkpoint_cleanup(spark, cached_rdd.getCheckpointFile())


def _register_checkpoint_cleanup(
    spark: SparkSession, own_checkpoint: str
) -> Callable[[], None]:
    fs, hadoop_path = files.resolve_hadoop_path(spark, own_checkpoint)
    fs.deleteOnExit(hadoop_path)

    def delete_checkpoint() -> None:
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    if (cleanup_callbacks := _scoped_checkpoints.get()) is not None:
        cleanup_callbacks.append(delete_checkpoint)
    return delete_checkpoint


@contextmanager
def short_lived_checkpoints() -> Iterator[None]:
    """Track the checkpoints that this thread creates inside the block and delete them on exit."""
    token = _scoped_checkpoints.set(cleanup_callbacks := [])
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for cleanup in cleanup_callbacks:
            cleanup()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query that the session runs during the block as soon as that query finishes.

    Use this for steps that materialize their results. Spark otherwise keeps all the files until garbage collection.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block. Lost partitions are recomputed from its lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
