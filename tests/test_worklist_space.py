from onwing.plans import worklist
from tests.support import list_checkpoint_files, write_tables


def test_preprocess_stage_writes_output_and_cleans_up_checkpoints(spark, tmp_path):
    readings = [
        {
            "reading_id": n,
            "engine_id": n // 5,
            "flight_cycle_number": n % 5,
            "rul": 9 - n % 5,
            "fan_stall_margin": n,
        }
        for n in range(100)
    ]
    paths = f"{write_tables(tmp_path / 'in', readings=readings)}/readings.parquet", str(
        tmp_path / "out"
    )
    worklist.run_worklist(spark, *paths, stage="split")
    checkpoints_before = list_checkpoint_files(spark)
    worklist.run_worklist(spark, *paths, stage="preprocess")
    assert list_checkpoint_files(spark) <= checkpoints_before
    assert spark.read.parquet(str(tmp_path / "out/processed")).count() == 100
