from onwing.models.data import TrainingSet
from onwing.models.network import MultilayerPerceptron
from tests.support import size_limits


def test_sharded_mlp_caches_only_mini_batches(spark):
    readings = spark.range(400).selectExpr(
        "id AS reading_id", "id % 7 AS rul", "double(id) AS x"
    )
    with size_limits(spark, task_rows=25, broadcast_rows=3), TrainingSet(
        readings, ["x"]
    ) as training_set:
        cached_before = set(spark._jsc.getPersistentRDDs())
        MultilayerPerceptron(n_batches=2, max_epochs=1).fit(training_set)
        assert len(set(spark._jsc.getPersistentRDDs()) - cached_before) == 1
