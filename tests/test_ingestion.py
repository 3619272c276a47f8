import pandas as pd
import pytest

from onwing.plans import ingestion, ingestion_sql
from tests import odd_tables
from tests.support import assert_same_rows, run_sql


def test_directory_ingestion_matches_table_ingestion(spark, odd_dir, tmp_path, caplog):
    (tmp_path / "in").mkdir()
    for upload in odd_tables.csv_uploads():
        (tmp_path / f"in/{upload['upload_id']}.csv").write_bytes(
            (upload["body"] or "").encode()
        )
    telemetry_df = ingestion.run_ingestion(spark, tmp_path / "in", tmp_path / "out")
    assert_same_rows(
        telemetry_df.drop("upload_id"),
        run_sql(odd_dir, ingestion_sql.INGEST_TELEMETRY).drop("upload_id"),
    )

    rejected_pdf = pd.read_parquet(tmp_path / "out/refused").query(
        "verdict == 'refused'"
    )
    assert dict(zip(rejected_pdf.file_name, rejected_pdf.missing_columns)) == {
        "10.csv": "engine_id",
        "11.csv": "engine_id,rul",
        "12.csv": "engine_id,rul",
    }
    quarantine_pdf = pd.read_parquet(tmp_path / "out/quarantine").query(
        "reason == 'broken quoting'"
    )
    assert sorted(zip(quarantine_pdf.file_name, quarantine_pdf.line_no)) == [
        ("6.csv", 2),
        ("6.csv", 3),
        ("6.csv", 4),
    ]
    assert "Columns without any value: fd_set, hpt_outlet_temperature_r" in caplog.text


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    note = 'a,"b" ' * 50_000
    escaped = note.replace('"', '""')
    (tmp_path / "long.csv").write_text(f'engine_id,rul,health_state\n1,2,"{escaped}"\n')
    assert (
        ingestion.run_ingestion(spark, tmp_path / "long.csv", tmp_path / "out")
        .first()
        .health_state
        == note
    )


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingestion.run_ingestion(spark, tmp_path / "absent", tmp_path)
