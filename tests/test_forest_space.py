import numpy as np

from onwing import cluster
from onwing.models.data import TrainingSet
from onwing.models.passes import conclude_from
from onwing.models.trees import Bins
from tests.support import list_shuffle_files, size_limits


def test_binning_multiple_shards_leaves_no_cached_rdds_or_shuffle_files(spark):
    readings_df = spark.range(400).selectExpr(
        "id AS reading_id", "id % 7 AS rul", "double(id * id) AS x"
    )
    with TrainingSet(readings_df, ["x"]) as unsharded_data:
        expected = Bins.of(unsharded_data, 8).edges
    with size_limits(spark, task_rows=20, broadcast_rows=3), TrainingSet(
        readings_df, ["x"]
    ) as sharded_data:
        cached_rdds_before = set(spark._jsc.getPersistentRDDs())
        shuffle_files_before = list_shuffle_files(spark)
        np.testing.assert_array_equal(Bins.of(sharded_data, 8).edges, expected)
        assert (
            set(spark._jsc.getPersistentRDDs()) <= cached_rdds_before
            and list_shuffle_files(spark) <= shuffle_files_before
        )


def test_aggregating_large_partial_sums_leaves_no_shuffle_files(spark):
    cluster.ship_package(spark)
    numbers_rdd = spark.sparkContext.parallelize(range(8), 4)
    shuffle_files_before = list_shuffle_files(spark)
    assert (
        conclude_from(
            numbers_rdd,
            lambda number: [np.array(number)],
            lambda sums: int(sums[0]),
            4 << 20,
        )
        == 28
    )
    assert list_shuffle_files(spark) <= shuffle_files_before
