"""I/O helpers for small files (settings, reports, model parameters) on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import math
import uuid
from typing import Any

from pyspark.sql import SparkSession


def join(directory: str, *names: str) -> str:
    return "/".join([str(directory).rstrip("/"), *names])


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    return str(path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def is_csv_data(spark: SparkSession, path: str) -> bool:
    """Return whether the data at ``path`` is CSV rather than Parquet. Listing stops at the first data file.

    A file without a recognized extension is treated as Parquet if it starts with the Parquet magic number.
    """

    def find_first_format(hadoop_path: Any) -> str | None:
        statuses = file_system.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            name = status.getPath().getName().lower()
            if name.startswith(("_", ".")):
                continue
            if file_format := (
                find_first_format(status.getPath())
                if status.isDirectory()
                else detect_format(status, name)
            ):
                return file_format
        return None

    def detect_format(status: Any, name: str) -> str | None:
        matching_extensions = [
            extension for extension in (".parquet", ".csv") if extension in name
        ]
        if matching_extensions or not status.getLen():
            return next(iter(matching_extensions), None)
        stream = file_system.open(status.getPath())
        try:
            return ".parquet" if bytes(stream.readNBytes(4)) == b"PAR1" else ".csv"
        finally:
            stream.close()

    file_system, root_path = resolve_hadoop_path(spark, require_path(spark, path))
    return find_first_format(root_path) == ".csv"


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_file_atomically(
    spark: SparkSession, directory: str, name: str, content: bytes
) -> None:
    """Create a new file in ``directory`` atomically, so readers never see a partial write.

    The content is written to a hidden temporary file, which Spark's readers skip, and then renamed.
    """
    temp_path = join(directory, f".{uuid.uuid4().hex}.partial")
    write_bytes(spark, temp_path, content)
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_path)
    if not file_system.rename(
        hadoop_path, resolve_hadoop_path(spark, join(directory, name))[1]
    ):
        raise FileExistsError(f"Could not create {join(directory, name)}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = resolve_hadoop_path(spark, require_path(spark, path))
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document. JSON cannot represent infinity or NaN, so these are written as null."""
    text = json.dumps(_replace_non_finite(document), indent=2, ensure_ascii=False)
    write_bytes(spark, path, text.encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def _replace_non_finite(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _replace_non_finite(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_replace_non_finite(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value
