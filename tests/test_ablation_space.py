import numpy as np
import pytest

from onwing.operators import features
from onwing.plans import training
from onwing.schema import SENSORS
from tests.support import (
    assert_same_rows,
    list_checkpoint_files,
    list_shuffle_files,
    size_limits,
    write_tables,
)


@pytest.mark.parametrize(
    "task_rows, broadcast_rows", [(32_768, 100), (32_768, 1), (20, 100), (20, 1)]
)
def test_multi_pass_life_fraction_matches_window_implementation(
    spark, task_rows, broadcast_rows
):
    readings = spark.range(200).selectExpr(
        "id AS reading_id",
        "nullif(id % 4, 0) AS engine_id",
        "IF(id % 4 = 1, NULL, id) AS flight_cycle_number",
    )
    expected = (
        features.with_life_fraction(features.build_engine_history(readings))
        .result()
        .toArrow()
    )
    with size_limits(spark, task_rows, broadcast_rows):
        actual = features.with_life_fraction(
            features.build_engine_history(readings), for_passes=True
        )
    assert_same_rows(actual.result(), expected)


def test_ablation_does_not_shuffle_or_checkpoint_sensor_columns(spark, tmp_path):
    readings = [
        {
            "reading_id": n,
            "engine_id": n % 10,
            "flight_cycle_number": n,
            "rul": n % 90,
            **dict(zip(SENSORS, values)),
        }
        for n, values in enumerate(
            np.random.default_rng(0).random((5000, len(SENSORS)))
        )
    ]
    data_dir = write_tables(
        tmp_path,
        readings=readings,
        split_lists=[{"engine_id": 1, "split_name": "test"}],
    )
    before = list_shuffle_files(spark) | list_checkpoint_files(spark)
    assert [
        row.n_test for row in training.lookahead_ablation(spark, data_dir).collect()
    ] == [500] * 4
    assert (
        sum(
            path.stat().st_size
            for path in (list_shuffle_files(spark) | list_checkpoint_files(spark))
            - before
        )
        < 20 * 5000
    )
