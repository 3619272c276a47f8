import numpy as np

from onwing.models.data import TrainingSet, sample_inputs
from onwing.models.kernel import SupportVectorRegression
from tests.support import size_limits


def test_landmark_sampling_and_fitting_cache_no_extra_rdds(spark):
    readings_df = spark.range(400).selectExpr(
        "id AS reading_id", "id % 7 AS rul", "double(id) AS x"
    )
    with size_limits(spark, task_rows=25, broadcast_rows=3), TrainingSet(
        readings_df, ["x"]
    ) as data:
        cached_rdds_before = set(spark._jsc.getPersistentRDDs())
        sample = data.sample_inputs(30)
        assert set(spark._jsc.getPersistentRDDs()) <= cached_rdds_before
        SupportVectorRegression(n_landmarks=4, max_passes=2).fit(data)
        assert set(spark._jsc.getPersistentRDDs()) - cached_rdds_before == {
            data.blocks.id()
        }
        np.testing.assert_array_equal(sample, sample_inputs(data.rows, data.n_rows, 30))
