"""Ingest telemetry from a merged dataset or from station uploads."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from onwing.cluster import run_concurrently
from onwing.functions import sql
from onwing.schema import TELEMETRY_TYPES
from onwing.sources import files, tables, uploads
from onwing.sources.scratch import materialize, resolve_output_dir

logger = logging.getLogger(__name__)


def run_csv_loading(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    sensors: Sequence[str] = (),
    texts: Sequence[str] = (),
) -> DataFrame:
    """Load a merged dataset from a CSV file or folder with headers into a typed table, keeping all columns.

    Multiline records are supported and text is preserved verbatim. Columns in ``sensors`` are cast to double regardless
    of how many values parse, ``texts`` remain strings, and other column types are inferred from all their values.
    A missing input, engine column or label column raises an error. Writes ``telemetry`` and ``load_report.json``,
    which lists the row and column counts, all-null columns and declared sensors missing from every file.
    """
    folder = resolve_output_dir(spark, output_dir, "load_telemetry")
    typed_df = tables.read_telemetry(spark, input_path, sensors=sensors, texts=texts)
    telemetry = tables.write_parquet(typed_df, folder, "telemetry")
    report = {
        "n_rows": telemetry.count(),
        "n_columns": len(telemetry.columns),
        "empty_columns": tables.warn_on_empty_columns(telemetry),
        "absent_sensors": [
            name for name in sensors if name.lower() not in telemetry.columns
        ],
    }
    logger.info("Loaded %s: %s", input_path, report)
    files.write_json(spark, files.join(folder, "load_report.json"), report)
    return telemetry


def run_ingestion(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Ingest uploads from a table or a folder of CSV files into one typed table.

    Writes ``telemetry``, ``quarantine`` (invalid lines with their rejection reason) and ``refused`` (files that are
    empty or lack a required column), and warns about all-null columns.
    """
    raw_uploads = uploads.read_uploads(spark, input_path)
    parsed_lines = materialize(
        sql.assign(
            uploads.parse_lines(raw_uploads), {"line": "IF(reason IS NULL, NULL, line)"}
        )
    )
    valid_df = uploads.good_lines(parsed_lines).select(
        "upload_id", "line_no", *TELEMETRY_TYPES
    )
    telemetry, *_ = run_concurrently(
        spark,
        lambda: tables.write_parquet(valid_df, output_dir, "telemetry"),
        lambda: tables.write_parquet(
            uploads.quarantined_lines(parsed_lines), output_dir, "quarantine"
        ),
        lambda: tables.write_parquet(
            uploads.refused_files(raw_uploads), output_dir, "refused"
        ),
    )
    tables.warn_on_empty_columns(telemetry)
    return telemetry


def ingest_telemetry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the valid lines of all accepted uploads as typed rows. See :func:`run_ingestion`."""
    folder = resolve_output_dir(spark, output_dir, "ingest_telemetry")
    return run_ingestion(spark, tables.table_path(data_dir, "csv_uploads"), folder)


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation status and errors, for reporting back to its station."""
    return uploads.inspect_uploads(tables.read_table(spark, data_dir, "csv_uploads"))


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that ingestion quarantines, with their file, line number and rejection reason."""
    return uploads.quarantined_lines(
        uploads.parse_lines(tables.read_table(spark, data_dir, "csv_uploads"))
    )
