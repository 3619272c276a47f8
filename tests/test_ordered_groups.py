"""Test that splitting skewed groups redistributes work without changing results."""

import re

import numpy as np
import pandas as pd
import pytest

from onwing.functions import sql
from onwing.operators.ordered import (
    SEGMENT,
    OrderedGroups,
    Running,
    get_latest_per_key,
    with_rank,
)
from onwing.operators.skew import (
    SALT,
    SkewedKeys,
    LookupTable,
    collect_at_most,
    key_hash,
    salt_skewed_keys,
)
from tests.support import assert_same_rows, collect_column, get_physical_plan

N_ROWS = 3000


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed data: key 1 has about half the rows, the null key a quarter, and `x` has long runs of nulls."""
    rng = np.random.default_rng(1)
    position = rng.permutation(N_ROWS)
    pdf = pd.DataFrame(
        {
            "key": pd.array(
                rng.choice([1] * 20 + [None] * 10 + list(range(2, 12)), N_ROWS), "Int64"
            ),
            "place": position,
            "x": np.where(
                (position > 400) & (position < 1900) | (position < 150),
                np.nan,
                rng.normal(size=N_ROWS),
            ),
        }
    )
    return spark.createDataFrame(
        pdf.astype(object).where(pdf.notna(), None), "key long, place long, x double"
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "global"])
def test_segmented_groups_match_plain_window_functions(rows, tight_limits, keys):
    def apply_window_aggs(groups):
        rolling_aggs = {
            "recent": f"sum(x) {groups.over('ROWS BETWEEN 70 PRECEDING AND CURRENT ROW')}"
        }
        running_aggs = {agg.name.lower(): (agg, "x") for agg in Running}
        windowed = groups.trailing(lambda df: sql.assign(df, rolling_aggs)).running(
            running_aggs
        )
        return (
            windowed.running({"last_recent": (Running.LAST, "recent")})
            .overall({"mean": "avg(x)"})
            .result()
        )

    segmented = OrderedGroups.of(rows, keys, ["place"], lookback=70)
    assert segmented.is_cut
    assert_same_rows(
        apply_window_aggs(segmented),
        apply_window_aggs(OrderedGroups.uncut(rows, keys, ["place"])).toArrow(),
    )


def test_skewed_groups_are_split_into_small_segments(rows, tight_limits):
    sizes = (
        OrderedGroups.of(rows, ["key"], ["place"])
        .rows.groupBy("key", SEGMENT)
        .count()
        .toPandas()
    )
    assert sizes["count"].max() < N_ROWS / 15


def test_unsegmented_groups_use_one_shuffle_and_one_sort(rows):
    groups = OrderedGroups.of(rows, ["key"], ["place IS NULL", "place"])
    plan = get_physical_plan(
        groups.numbered("n")
        .running({"total": (Running.SUM, "n")})
        .overall({"mean": "avg(x)"})
        .result()
    )
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_ranking_large_table_avoids_single_partition(rows, tight_limits):
    ranked_df = with_rank(rows, ["-place"])
    assert re.search(
        r"row_number\(\) windowspecdefinition\(_in_cut_group#\d+, _segment#",
        get_physical_plan(ranked_df),
    )
    assert collect_column(ranked_df, "rank_no", order="place") == list(
        range(N_ROWS, 0, -1)
    )


def test_skew_detection_flags_only_hot_keys(rows, tight_limits):
    assert len(SkewedKeys.find(rows, ["key"]).rows_by_hash) == 2


def test_salting_distributes_skewed_keys_and_preserves_join_results(
    spark, rows, tight_limits
):
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c")], "key long, partner string"
    )
    left, right = salt_skewed_keys(rows, lookup_df, ["key"], key_hash(["place"]))
    assert left.groupBy("key", SALT).count().toPandas()["count"].max() < N_ROWS / 15
    assert_same_rows(
        left.join(right, ["key", SALT]).drop(SALT),
        rows.join(lookup_df, "key").toArrow(),
    )


def test_lookup_is_broadcast_only_within_row_limit(spark, tight_limits):
    assert LookupTable.of(spark.range(3)).local is not None
    assert LookupTable.of(spark.range(4)).local is None


def test_lookup_exceeding_byte_limit_is_not_collected(spark, monkeypatch):
    monkeypatch.setattr("onwing.operators.skew._MAX_BROADCAST_BYTES", 1000)
    small, large = (
        spark.range(0, 10, numPartitions=3).selectExpr(f"repeat('x', {n}) AS note")
        for n in (50, 150)
    )
    assert LookupTable.of(small).local.num_rows == 10
    assert LookupTable.of(large).local is None


def test_lookup_with_oversized_partition_preserves_all_rows(spark, monkeypatch):
    monkeypatch.setattr("onwing.operators.skew._MAX_BROADCAST_BYTES", 1000)
    lookup = LookupTable.of(
        spark.range(0, 4, numPartitions=2).selectExpr(
            "repeat('x', IF(id < 2, 1, 900)) AS note"
        )
    )
    assert lookup.local is None and lookup.table.count() == 4


def test_collect_at_most_raises_above_limit(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_at_most(spark.range(4), 3, "things")


def test_get_latest_per_key_returns_entire_row_including_nulls(spark):
    notes = spark.createDataFrame(
        [(1, 1, "old"), (1, 2, None), (1, None, "undated")],
        "key int, at int, note string",
    )
    assert get_latest_per_key(notes, ["key"], ["at"]).collect() == [(1, 2, None)]


def test_lookup_with_many_rows_within_byte_limit_uses_broadcast_join(
    spark, monkeypatch
):
    lookup_df = spark.range(150_000).selectExpr("id AS key", "id % 3 AS tag")
    df = spark.range(0, 300_000, 10).selectExpr("id AS key")
    broadcast_lookup = LookupTable.of_growing(lookup_df)
    joined = broadcast_lookup.attach_to(df, ["key"], "left")
    assert (
        broadcast_lookup.local is None
        and "BroadcastHashJoin" in get_physical_plan(joined)
        and "hashpartitioning" not in get_physical_plan(joined)
    )
    monkeypatch.setattr("onwing.cluster._MOST_BROADCAST_BYTES", 1 << 20)
    shuffled_lookup = LookupTable.of_growing(lookup_df)
    assert broadcast_lookup.is_light and not shuffled_lookup.is_light
    assert_same_rows(joined, shuffled_lookup.attach_to(df, ["key"], "left").toArrow())


def test_shuffled_lookup_join_is_materialised_for_reuse(spark, tight_limits):
    lookup = LookupTable.of_growing(
        spark.range(9).selectExpr("id AS key", "id % 3 AS tag")
    )
    df = spark.range(30).selectExpr("id", "id % 10 AS key")
    joined = lookup.attach_for_passes(df, ["key"])
    assert "Join" not in get_physical_plan(joined)
    assert_same_rows(joined, df.join(lookup.table, "key").toArrow())
