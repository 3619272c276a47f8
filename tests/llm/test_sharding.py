import hashlib
from collections import Counter

import pytest
import xxhash

from onwing.llm import queries
from onwing.llm.sharding import ShardTable, assign_shards, write_shards
from tests.llm.support import PYTHON_NODES, table, with_conflicting_columns
from tests.support import get_physical_plan


def reference_slot_owners(n_shards, n_slots):
    """Build a Maglev lookup table: shards claim slots round-robin, each probing for a free one with its own stride."""
    digests = [
        int(hashlib.sha256(b"%d" % shard).hexdigest(), 16) for shard in range(n_shards)
    ]
    positions = [(digest >> 128) % n_slots for digest in digests]
    owners = {}
    while len(owners) < n_slots:
        shard = len(owners) % n_shards
        while positions[shard] in owners:
            positions[shard] = (
                positions[shard] + 1 + digests[shard] % 2**128 % (n_slots - 1)
            ) % n_slots
        owners[positions[shard]] = shard
    return owners


def reference_hash_slot(doc_id, n_slots):
    """Return the slot for a document ID. Spark's xxhash64 is signed, uses seed 42 and returns the seed for null."""
    hashed = (
        42
        if doc_id is None
        else xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), seed=42)
    )
    return int.from_bytes(hashed.to_bytes(8), signed=True) % n_slots


def test_query_assignments_match_python_reference(spark, medium_dir):
    owners = reference_slot_owners(64, 65_537)
    actual = (
        queries.shard_assignments(spark, medium_dir)
        .select("doc_id", "slot", "shard")
        .collect()
    )
    slots = [reference_hash_slot(row.doc_id, 65_537) for row in actual]
    assert actual and [(row.slot, row.shard) for row in actual] == [
        (slot, owners[slot]) for slot in slots
    ]


def test_write_preserves_null_keys_duplicates_and_conflicting_columns(spark, tmp_path):
    docs = with_conflicting_columns(
        table(
            spark,
            [(1, None), (None, "a"), (None, "a"), (-(2**63), ""), (7, "x" * 10**6)],
        )
    )
    write_shards(docs, ShardTable.fill(5, 101), str(tmp_path / "shards"))
    owners = reference_slot_owners(5, 101)
    rows = docs.collect()
    expected = [
        (
            *row,
            reference_hash_slot(row.doc_id, 101),
            owners[reference_hash_slot(row.doc_id, 101)],
        )
        for row in rows
    ]
    assert Counter(spark.read.parquet(str(tmp_path / "shards")).collect()) == Counter(
        expected
    )


def test_slots_are_balanced_across_shards():
    slot_counts = Counter(ShardTable.fill(100).owners)
    assert set(slot_counts) == set(range(100)) and set(slot_counts.values()) == {
        655,
        656,
    }


def test_shards_claim_slots_round_robin_in_preference_order(monkeypatch):
    preferences = {
        0: [3, 0, 4, 1, 5, 2, 6],
        1: [0, 2, 4, 6, 1, 3, 5],
        2: [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        "onwing.llm.sharding._preferences", lambda shard, _: iter(preferences[shard])
    )
    assert ShardTable.fill(3, 7).owners == (1, 0, 1, 0, 2, 2, 0)


def test_removing_a_shard_moves_few_slots_between_remaining_shards():
    before = ShardTable.fill(50).owners
    after = ShardTable.fill([n for n in range(50) if n != 7]).owners
    assert sum(old not in (7, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "n_slots"), [(3, 9), (0, 7), (8, 7), (3, 15_485_863)]
)
def test_rejects_invalid_shard_and_slot_counts(shards, n_slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, n_slots)


def test_query_assigns_every_document_without_shuffle_or_python_udfs(spark, medium_dir):
    result = queries.shard_assignments(spark, medium_dir)
    assert not PYTHON_NODES.search(
        get_physical_plan(result)
    ) and "hashpartitioning" not in get_physical_plan(result)
    rows = result.collect()
    owners = ShardTable.fill(queries.N_SHARDS).owners
    n_documents = spark.read.parquet(f"{medium_dir}/documents.parquet").count()
    assert len({row.doc_id for row in rows}) == len(rows) == n_documents
    assert all(row.shard == owners[row.slot] for row in rows)
    assert (
        max(Counter(row.shard for row in rows).values())
        < 2.5 * len(rows) / queries.N_SHARDS
    )


def test_shard_lookup_avoids_shuffle_and_python_udfs(spark, medium_dir):
    plan = get_physical_plan(
        assign_shards(
            spark.read.parquet(f"{medium_dir}/documents.parquet"), ShardTable.fill(64)
        )
    )
    assert not PYTHON_NODES.search(plan) and "hashpartitioning" not in plan


def test_query_reads_complete_documents_from_shard_partitions(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    result = queries.shard_assignments(spark, medium_dir)
    assert result.columns == [*docs.columns, "slot", "shard"]
    assert Counter(result.select(docs.columns).collect()) == Counter(docs.collect())
    assert all(
        f"/shard={shard}/" in file
        for shard, file in result.selectExpr("shard", "input_file_name()").collect()
    )


def test_query_handles_empty_corpus(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.shard_assignments(spark, str(tmp_path), str(tmp_path / "shards"))
    assert (result.columns, result.collect()) == (
        ["doc_id", "text", "slot", "shard"],
        [],
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    docs = with_conflicting_columns(
        table(
            spark,
            [(1, None), (1, ""), (None, "a"), (None, "b"), (-(2**63), "x" * 10**6)],
        )
    )
    assigned = assign_shards(
        docs.selectExpr("*", "'old' AS shard"), ShardTable.fill(5, 101)
    )
    assert assigned.columns == [*docs.columns, "shard", "slot"]
    assert (
        assigned.count(),
        assigned.select("doc_id", "shard").distinct().where("shard < 5").count(),
    ) == (5, 3)
    assert assign_shards(table(spark, []), ShardTable.fill(5, 101)).collect() == []


def test_written_shards_match_assignments(spark, tmp_path):
    docs = spark.range(500).selectExpr("id AS doc_id")
    lookup = ShardTable.fill(4, 101)
    write_shards(docs, lookup, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written.collect()) == sorted(assign_shards(docs, lookup).collect())
