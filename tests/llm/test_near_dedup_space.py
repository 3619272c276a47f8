"""Tests for shuffle volume and shuffle file cleanup in near-duplicate detection. All texts are synthetic."""

import time
from pathlib import Path

from onwing.llm import chosen_path, near_dedup
from onwing.llm.workspace import MaterialisedTable, Workspace
from onwing.sources.scratch import SHUFFLE_CLEANUP_SETTING
from tests.llm.support import generate_text, table

NEAR_DUPLICATE_TEXTS = [f"{generate_text(10_000, i // 2)} {i}" for i in range(40)]


def get_shuffle_write_bytes(spark):
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def list_shuffle_files(spark):
    local_dirs = spark._jsc.env().blockManager().diskBlockManager().localDirsString()
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_unique_text_is_shuffled_once(spark):
    bytes_before = get_shuffle_write_bytes(spark)
    rows = near_dedup.find_near_duplicates(
        table(spark, [*enumerate(NEAR_DUPLICATE_TEXTS), (0, NEAR_DUPLICATE_TEXTS[0])])
    ).collect()
    assert sorted(row.component_id for row in rows) == [
        0,
        *(doc_id // 2 * 2 for doc_id in range(40)),
    ]
    assert get_shuffle_write_bytes(spark) - bytes_before < 1.5 * sum(
        map(len, NEAR_DUPLICATE_TEXTS)
    )


def test_two_member_nodes_skip_member_join(spark, monkeypatch):
    joined_row_counts = []
    original_attach = MaterialisedTable.attach_to
    monkeypatch.setattr(
        MaterialisedTable,
        "attach_to",
        lambda self, *args: joined_row_counts.append(self.n_rows)
        or original_attach(self, *args),
    )
    nodes = {1: [7], 2: [9, -3], 3: [5, 7, 9], 4: [5, 9]}
    members = table(
        spark,
        [(node, set_id) for node, set_ids in nodes.items() for set_id in set_ids],
        "node long, set_id long",
    )
    with Workspace(spark) as workspace:
        actual = (
            chosen_path._find_multi_member_nodes(members, workspace)
            .select("node", "set_id", "size", "leader")
            .collect()
        )
    expected = [
        (node, set_id, len(set_ids), min(set_ids))
        for node, set_ids in nodes.items()
        if len(set_ids) > 1
        for set_id in set_ids
    ]
    assert sorted(actual) == sorted(expected) and joined_row_counts == [1]


def test_shuffle_files_are_deleted_without_waiting_for_gc(spark):
    files_before = list_shuffle_files(spark)
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    result = near_dedup.find_near_duplicates(
        table(spark, enumerate(NEAR_DUPLICATE_TEXTS[:4]))
    )
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
    assert sorted(row.component_id for row in result.collect()) == [0, 0, 2, 2]
