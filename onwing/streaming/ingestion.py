"""Streaming ingestion of telemetry uploads into a single deduplicated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onwing.schema import CYCLE, ENGINE, TELEMETRY_TYPES
from onwing.sources import files, uploads
from onwing.sources.scratch import resolve_output_dir
from onwing.sources.tables import table_path
from onwing.streaming.runtime import (
    StreamSettings,
    create_streaming_session,
    read_stream,
    run_foreach_batch,
)
from onwing.streaming.upserts import UpsertTable, write_batch

_FLIGHT_KEY = (ENGINE, CYCLE)
_VERSION_COLUMNS = ("received_at", "upload_id", "line_no")


def run_upload_merge(
    spark: SparkSession,
    uploads_path: str,
    output_dir: str,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Upsert the most recently received line for each flight into the ``telemetry`` table.

    Invalid lines and rejected files are written to ``quarantine`` with a reason. Rejected files have no line number.
    """
    spark = create_streaming_session(spark)
    upload_stream = read_stream(spark, uploads_path, "csv_uploads", settings)
    schema = _select_valid_flights(
        uploads.parse_lines(upload_stream, _FLIGHT_KEY)
    ).schema
    telemetry_table = UpsertTable(
        spark,
        files.join(output_dir, "telemetry"),
        schema,
        _FLIGHT_KEY,
        _VERSION_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_lines = uploads.parse_lines(batch_df, _FLIGHT_KEY)
        reason_expr = "IF(verdict = 'empty', 'empty file', concat('missing columns: ', missing_columns)) AS reason"
        rejected_files = uploads.refused_files(batch_df).selectExpr(
            "upload_id", "file_name", reason_expr
        )
        quarantine_df = uploads.quarantined_lines(parsed_lines).unionByName(
            rejected_files, allowMissingColumns=True
        )
        write_batch(quarantine_df, files.join(output_dir, "quarantine"), batch_id)
        telemetry_table.upsert(_select_valid_flights(parsed_lines), batch_id)

    run_foreach_batch(upload_stream, process_batch, output_dir, settings)
    return telemetry_table.read().drop("received_at")


def _select_valid_flights(parsed_lines: DataFrame) -> DataFrame:
    value_columns = [name for name in TELEMETRY_TYPES if name not in _FLIGHT_KEY]
    return uploads.good_lines(parsed_lines).select(
        *_FLIGHT_KEY, *_VERSION_COLUMNS, *value_columns
    )


def stream_ingest_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all available uploads and return one row per engine and cycle. See :func:`run_upload_merge`."""
    job_dir = resolve_output_dir(spark, output_dir, "stream_ingest_uploads")
    return run_upload_merge(spark, table_path(data_dir, "csv_uploads"), job_dir)
