import numpy as np
from pyspark import TaskContext

from onwing import cluster
from onwing.models.passes import MaxAccumulator, run_iterative


def test_run_iterative_processes_multiple_shards_per_task(spark):
    def increment_and_aggregate(shards):
        shards.apply(lambda shard: shard + 1)
        return shards.add_up(
            lambda shard: [
                np.array(shard),
                MaxAccumulator(np.array(TaskContext.get().partitionId())),
            ]
        )

    cluster.ship_package(spark)
    n_shards = 3 * cluster.task_slots(spark)
    total, max_partition_id = run_iterative(
        spark,
        spark.sparkContext.parallelize(range(n_shards), n_shards),
        increment_and_aggregate,
    )
    assert total == n_shards * (n_shards + 1) / 2
    assert max_partition_id.values == cluster.task_slots(spark) - 1
