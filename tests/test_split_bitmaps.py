import pytest

from onwing import cluster
from onwing.operators import splitting
from onwing.operators.skew import LookupTable
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def little_room(monkeypatch):
    monkeypatch.setattr(cluster, "broadcast_rows", lambda _: 3)
    monkeypatch.setattr(cluster, "_MOST_BROADCAST_BYTES", 2000)


def make_readings(spark):
    return spark.range(1500).selectExpr(
        "id AS reading_id", "nullif(id % 500 - 250, 7) AS engine_id"
    )


def test_split_lists_over_broadcast_row_limit_do_not_shuffle_readings(
    spark, little_room
):
    split_expr = "explode(array(IF(id % 3 = 0, 'test', 'train'), IF(id % 5 = 0, 'validation', 'train'))) AS split_name"
    readings = make_readings(spark)
    split_lists = spark.range(-200, 200).selectExpr("id AS engine_id", split_expr)
    split_df = splitting.with_split(readings, split_lists)
    flagged_df = splitting.with_holdout_flag(readings, split_lists)
    assert_same_rows(
        split_df, readings.join(split_lists.distinct(), "engine_id").toArrow()
    )
    holdout_expr = "(engine_id BETWEEN -200 AND 199 AND (engine_id % 3 = 0 OR engine_id % 5 = 0)) IS TRUE AS held_out"
    assert_same_rows(flagged_df, readings.selectExpr("*", holdout_expr).toArrow())
    assert split_df.columns == ["engine_id", "reading_id", "split_name"]
    assert all(
        "BroadcastHashJoin" in get_physical_plan(df)
        and "Range" in get_physical_plan(df)
        for df in (split_df, flagged_df)
    )


@pytest.mark.parametrize(
    "key", ["id * 64", "id DIV 2"], ids=["scattered keys", "repeated rows"]
)
def test_falls_back_to_regular_join_when_bitmaps_are_unsuitable(
    spark, little_room, key
):
    readings = make_readings(spark)
    lookup_df = spark.range(400).selectExpr(f"{key} AS engine_id", "1 AS mark")
    joined_df = LookupTable.of_growing(lookup_df).attach_for_passes(
        readings, ["engine_id"]
    )
    assert_same_rows(joined_df, readings.join(lookup_df, "engine_id").toArrow())
