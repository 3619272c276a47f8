from onwing.models.data import TrainingSet


def test_shards_are_cached_without_caching_raw_blocks(spark):
    readings = spark.range(100).selectExpr(
        "id AS reading_id", "id % 7 AS rul", "double(id) AS x"
    )
    with TrainingSet(readings, ["x"]) as training_set:
        training_set.rows.count()
        cached_ids_before = set(spark.sparkContext._jsc.getPersistentRDDs())
        shards = training_set.shards("sizes", lambda block: len(block.labels))
        assert shards.collect() == [100]
        assert set(spark.sparkContext._jsc.getPersistentRDDs()) - cached_ids_before == {
            shards.id()
        }
