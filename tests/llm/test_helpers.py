"""Tests for word hashing, intermediate tables and the distributed union-find."""

import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from onwing.llm import texts, union_find
from onwing.llm.workspace import BROADCAST_BYTES_CONF_KEY, Workspace
from tests.llm.support import brute_force_components, table, without_broadcasts
from tests.support import get_physical_plan


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAb é\0", max_size=40), max_size=8),
    st.integers(1, 60),
)
def test_hashes_are_equal_iff_words_are_equal(values, slice_bytes):
    word_bytes = texts.byte_class(set(range(256)) - {ord(" ")})
    chunks = [
        texts.HashedWords.of(chunk, word_bytes)
        for chunk in texts.iter_slices(pa.array(values, pa.string()), slice_bytes)
    ]
    expected = [
        re.findall(rb"[^ ]+", (value or "").encode().lower()) for value in values
    ]
    assert [count for chunk in chunks for count in chunk.counts] == [
        len(words) for words in expected
    ]
    hashes = [value for chunk in chunks for value in chunk.hashes]
    words = sum(expected, [])
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


def test_workspace_is_deleted_on_context_exit(spark):
    with Workspace(spark) as workspace:
        data_file = Path(
            urlparse(workspace.store(spark.range(3)).table.inputFiles()[0]).path
        )
        assert data_file.exists()
    assert not data_file.parent.parent.exists()


def test_broadcasts_under_byte_threshold_and_salts_hot_keys_otherwise(spark):
    skewed_df = spark.range(400).selectExpr("id", "if(id < 200, 0, id) AS key")
    with Workspace(spark) as workspace, without_broadcasts(spark):
        spark.conf.set(BROADCAST_BYTES_CONF_KEY, 1000)
        small_table = workspace.store(
            spark.range(1).selectExpr("id AS key", "array('x') AS notes")
        )
        large_table = workspace.store(
            spark.range(1).selectExpr("id AS key", "array(repeat('x', 1000)) AS notes")
        )
        assert (small_table.is_small, large_table.is_small) == (True, False)
        joined_df = large_table.attach_to(skewed_df, "key", ["id"])
        assert "_salt" in get_physical_plan(joined_df) and joined_df.count() == 200


def test_connected_components_handles_chains_stars_self_loops_and_duplicate_edges(
    spark,
):
    shuffled_nodes = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((299, n) for n in range(200, 299)),
    ]
    edges += [(50, 50), (60, 61), (61, 60), (60, 61)]
    expected = brute_force_components(
        300, lambda a, b, edge_set=set(edges): (a, b) in edge_set or (b, a) in edge_set
    )
    with Workspace(spark) as workspace:
        components = union_find.connected_components(
            table(spark, [*edges, (None, 5)], "a bigint, b bigint"), workspace
        )
        assert dict(components.table.collect()) == {
            node: root for node, root in enumerate(expected) if node != root
        }
