"""Check that each streaming job's final table matches its reference SQL regardless of batching, order or restarts."""

import os
import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from onwing.sources.scratch import get_checkpoint_dir
from onwing.streaming import (
    engine_features,
    final_tables_sql,
    fleet,
    ingestion,
    scoring,
)
from onwing.streaming.runtime import STATE_STORE_SETTING, StreamSettings
from onwing.streaming.upserts import UpsertTable
from tests.support import (
    assert_same_rows,
    run_sql,
    size_limits,
    write_rows,
    write_tables,
)

SINGLE_FILE_BATCH_SETTINGS = StreamSettings(files_per_batch=1)

JOBS = {
    "uploads": (
        ingestion.run_upload_merge,
        ["csv_uploads"],
        [],
        final_tables_sql.MERGED_UPLOADS,
    ),
    "features": (
        engine_features.run_engine_features,
        ["readings"],
        [],
        final_tables_sql.CURRENT_ENGINE_FEATURES,
    ),
    "risk": (
        scoring.run_risk_scoring,
        ["readings"],
        ["model_terms"],
        final_tables_sql.SCORED_READINGS,
    ),
    "errors": (
        scoring.run_error_monitor,
        ["predictions", "readings"],
        [],
        final_tables_sql.DAILY_MODEL_ERRORS,
    ),
    "fleet": (
        fleet.run_fleet_upsert,
        ["forecasts"],
        [],
        final_tables_sql.CURRENT_FLEET,
    ),
    "alerts": (
        fleet.run_daily_alerts,
        ["forecasts"],
        [],
        final_tables_sql.DAILY_ALERTS,
    ),
}


def write_input_batch(data_dir, input_dir, table_names, batch_index):
    """Write one of three disjoint random subsets of each table to the stream's input directory."""
    for name in table_names:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        shuffled_indices = random.Random(name).sample(
            range(table.num_rows), table.num_rows
        )
        (input_dir / name).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(shuffled_indices[batch_index::3]),
            input_dir / name / f"{batch_index}.parquet",
        )


@pytest.mark.parametrize(
    ("query", "job"),
    [
        (ingestion.stream_ingest_uploads, "uploads"),
        (engine_features.stream_engine_features, "features"),
        (scoring.stream_score_risk, "risk"),
        (scoring.stream_model_errors, "errors"),
        (fleet.stream_fleet_upsert, "fleet"),
        (fleet.stream_daily_alerts, "alerts"),
    ],
)
def test_single_batch_matches_sql(spark, small_dir, query, job):
    assert_same_rows(query(spark, small_dir), run_sql(small_dir, JOBS[job][-1]))


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_batches_match_sql_after_crash_and_restart(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    job, stream_tables, static_tables, expected_sql = JOBS[name]
    paths = [
        *(tmp_path / "in" / table for table in stream_tables),
        *(f"{odd_dir}/{table}.parquet" for table in static_tables),
    ]
    original_upsert = UpsertTable.upsert

    def upsert_then_crash(table, rows, batch_id):
        original_upsert(table, rows, batch_id)
        if batch_id == 1:
            raise OSError("made to fail after writing, before the batch is committed")

    write_input_batch(odd_dir, tmp_path / "in", stream_tables, 0)
    write_input_batch(odd_dir, tmp_path / "in", stream_tables, 1)
    with monkeypatch.context() as patch:
        patch.setattr(UpsertTable, "upsert", upsert_then_crash)
        if name == "risk":
            job(spark, *paths, tmp_path / "out", settings=SINGLE_FILE_BATCH_SETTINGS)
        else:
            with pytest.raises(StreamingQueryException, match="made to fail"):
                job(
                    spark, *paths, tmp_path / "out", settings=SINGLE_FILE_BATCH_SETTINGS
                )

    write_input_batch(odd_dir, tmp_path / "in", stream_tables, 2)
    with size_limits(spark, task_rows=200, broadcast_rows=3):
        assert_same_rows(
            job(spark, *paths, tmp_path / "out", settings=SINGLE_FILE_BATCH_SETTINGS),
            run_sql(odd_dir, expected_sql),
        )


def test_handles_late_readings_within_long_outage_and_older_than_retained_state(
    spark, tmp_path
):
    def make_reading(engine_id, cycle, value):
        keys = {
            "reading_id": 10_000 * engine_id + cycle,
            "engine_id": engine_id,
            "flight_cycle_number": cycle,
        }
        return keys | dict.fromkeys(engine_features.KEY_SENSORS, value)

    outage_rows = [
        make_reading(1, cycle, 1.0 if cycle == 0 else None)
        for cycle in range(0, 2000, 2)
    ]
    healthy_rows = [make_reading(2, cycle, cycle % 7) for cycle in range(0, 2000, 2)]
    batches = [
        outage_rows + healthy_rows,
        [make_reading(1, 1001, 5.0), make_reading(2, 3, 900.0)],
        [make_reading(1, 1007, 9.0)],
    ]
    for batch_index, rows in enumerate(batches):
        write_rows(tmp_path / f"in/{batch_index}.parquet", "readings", rows)
        result_df = engine_features.run_engine_features(
            spark, tmp_path / "in", tmp_path / "out"
        )

    full_data_dir = write_tables(tmp_path / "all", readings=sum(batches, []))
    assert_same_rows(
        result_df, run_sql(full_data_dir, final_tables_sql.CURRENT_ENGINE_FEATURES)
    )


def test_batch_cost_is_bounded_with_dead_sensors_and_checkpoints_are_cleaned_up(
    spark, tmp_path, monkeypatch
):
    """One sensor is always null and another goes null early. Each batch also includes a very late reading."""

    def make_reading(cycle):
        values = {
            "hpc_outlet_temperature_r": cycle % 7 if cycle < 90 else None,
            "fan_stall_margin": cycle % 5,
        }
        return {
            "reading_id": cycle,
            "engine_id": 1,
            "flight_cycle_number": cycle,
        } | values

    batches = [
        [
            *map(make_reading, range(2000 * n, 2000 * n + 2000, 2)),
            make_reading(71 + 500 * n),
        ]
        for n in range(3)
    ]
    batches[2].append(make_reading(81))
    for batch_index, rows in enumerate(batches):
        write_rows(tmp_path / f"in/{batch_index}.parquet", "readings", rows)
        os.utime(
            tmp_path / f"in/{batch_index}.parquet", (batch_index + 1, batch_index + 1)
        )
    monkeypatch.setattr(
        engine_features, "read_batches", lambda *_: pytest.fail("The history was read")
    )
    checkpoint_dir = Path(
        urlparse(
            spark.sparkContext.getCheckpointDir() or get_checkpoint_dir(spark)
        ).path
    )
    checkpoints_before = set(checkpoint_dir.rglob("rdd-*"))
    with size_limits(spark, task_rows=500, broadcast_rows=0):
        result_df = engine_features.run_engine_features(
            spark, tmp_path / "in", tmp_path / "out", SINGLE_FILE_BATCH_SETTINGS
        )

    assert set(checkpoint_dir.rglob("rdd-*")) <= checkpoints_before
    full_data_dir = write_tables(tmp_path / "all", readings=sum(batches, []))
    assert_same_rows(
        result_df, run_sql(full_data_dir, final_tables_sql.CURRENT_ENGINE_FEATURES)
    )
    changes = pq.read_table(tmp_path / "out/engine_features/changes").to_pandas()
    assert list(changes["tail"].map(len)) == [202, 202, 203]
    assert pq.read_table(tmp_path / "out/history").num_rows == sum(map(len, batches))


@pytest.mark.parametrize(
    "query", [fleet.stream_daily_alerts, scoring.stream_model_errors]
)
def test_uses_rocksdb_state_store_without_modifying_caller_session(
    spark, odd_dir, tmp_path, query
):
    query(spark, odd_dir, tmp_path)
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_rejected_files_and_malformed_lines_are_quarantined_with_reason(
    spark, odd_dir, tmp_path
):
    ingestion.stream_ingest_uploads(spark, odd_dir, tmp_path)
    assert set(pq.read_table(tmp_path / "quarantine")["reason"].to_pylist()) == {
        "empty file",
        "missing columns: engine_id",
        "missing columns: engine_id,rul",
        "broken quoting",
        "field count differs from the header",
        "engine_id is not an integer",
        "flight_cycle_number is not an integer",
    }


def test_missing_model_fails_before_stream_starts(spark, odd_dir, tmp_path):
    paths = f"{odd_dir}/readings.parquet", f"{odd_dir}/model_terms.parquet"
    with pytest.raises(LookupError, match="model absent"):
        scoring.run_risk_scoring(spark, *paths, tmp_path, "absent")
    assert not list(tmp_path.iterdir())


def test_compaction_preserves_rows_and_supersedes_older_batches(spark, tmp_path):
    schema = "key int, version int, note string"
    batches = [
        [(1, 5, "kept"), (2, 1, "old")],
        [(1, 4, "late")],
        [(2, 2, "new")],
        [(3, 1, None)],
        [(2, 1, "old")],
    ]
    table = UpsertTable(
        spark,
        str(tmp_path),
        spark.createDataFrame([], schema).schema,
        ["key"],
        ["version"],
        2,
    )
    assert table.read().count() == 0
    for batch_id, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows, schema), batch_id)
    assert sorted(table.read(before=2).collect()) == [(1, 5, "kept"), (2, 1, "old")]

    # Deliberately corrupt the old batch files to verify that they are no longer read.
    for part_file in tmp_path.glob("changes/batch_id=[0-3]/*.parquet"):
        part_file.write_text("spoiled")
    assert sorted(table.read().collect()) == [
        (1, 5, "kept"),
        (2, 2, "new"),
        (3, 1, None),
    ]
