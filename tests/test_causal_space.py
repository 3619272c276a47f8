from onwing.plans import preprocessing
from tests.support import list_checkpoint_files, size_limits, write_tables


def test_split_lists_too_large_to_broadcast_are_joined_before_feature_generation(
    spark, tmp_path
):
    readings = [
        {
            "reading_id": n,
            "engine_id": n // 5,
            "flight_cycle_number": n % 5,
            "rul": 9 - n % 5,
            "fan_stall_margin": n,
        }
        for n in range(1000)
    ]
    splits = [{"engine_id": engine_id, "split_name": "test"} for engine_id in range(20)]
    data_dir = write_tables(tmp_path, readings=readings, split_lists=splits)
    before = list_checkpoint_files(spark)
    with size_limits(spark, task_rows=32_768, broadcast_rows=3):
        assert (
            preprocessing.causal_preprocess(
                spark, data_dir, str(tmp_path / "out")
            ).count()
            == 1000
        )
    assert sum(
        path.stat().st_size for path in list_checkpoint_files(spark) - before
    ) < 500 * len(readings)
