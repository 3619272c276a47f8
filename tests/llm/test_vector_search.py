import numpy as np
import pandas as pd
import pytest

from onwing.llm import pruned_graph, queries
from onwing.llm.pruned_graph import GraphParams
from onwing.llm.vector_search import build_index, search
from tests.llm.support import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def recall(results, vectors, query_ids):
    """Validate scores and ranking, and return the mean recall@20 against exact search."""
    vectors, recalls = vectors.astype(float), []
    for query_id in query_ids:
        hits = results[results.query_id == query_id].sort_values("rank")
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        assert list(hits["rank"]) == list(range(1, 21)) and list(hits.score) == list(
            scores[hits.vec_id]
        )
        assert list(hits.vec_id) == sorted(
            hits.vec_id, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        recalls.append(
            np.isin(np.argsort(-scores, kind="stable")[:20], hits.vec_id).mean()
        )
    return np.mean(recalls)


def test_query_recall(spark, medium_dir):
    vectors = np.stack(
        pd.read_parquet(f"{medium_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    )
    assert (
        recall(
            queries.nearest_vectors(spark, medium_dir).toPandas(),
            vectors,
            range(0, len(vectors), 20),
        )
        > 0.99
    )


@pytest.mark.parametrize("kind", ["unequal lengths", "copies and tight clusters"])
def test_saved_index_recall_across_multiple_shards_and_blocks(spark, tmp_path, kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 32)).astype(np.float32)
    if kind == "unequal lengths":
        vectors *= rng.lognormal(0, 0.7, (6000, 1))
    else:
        vectors[::3] = vectors[0]
        vectors[1::3] = vectors[rng.integers(5, size=2000)] + 1e-3 * vectors[1::3]
    df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    build_index(df, shard_rows=3000).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    assert index.selectExpr(
        "sum(size(ids))", "max(size(neighbours))", "max(shard)"
    ).first() == (6000, 32, 1)
    results = search(index, df.where("vec_id % 50 = 0"), block_rows=50).toPandas()
    assert recall(results, vectors, range(0, 6000, 50)) > 0.95


def test_multi_shard_task_matches_one_task_per_shard(spark, monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(900, 8)).astype(np.float32)
    df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = build_index(df, shard_rows=150)
    query_df = df.where("vec_id % 10 = 0")
    monkeypatch.setattr("onwing.cluster.task_slots", lambda spark: 1)
    multi_shard = search(index, query_df, block_rows=7)
    per_shard = search(index, query_df, task_bytes=1)
    # Force Arrow batches that end mid-shard and contain both nodes and queries.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    try:
        assert sorted(multi_shard.collect()) == sorted(per_shard.collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert recall(multi_shard.toPandas(), vectors, range(0, 900, 10)) > 0.99


def test_pruning_prefers_diverse_neighbours_over_redundant_edges():
    angles = np.array([0, 0.1, 0.11, 0.12, -0.5])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    neighbours = pruned_graph.robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 4, -1]]), GraphParams(degree=3)
    )
    assert neighbours.tolist() == [[1, 4, -1]]


def test_handles_edge_case_rows_ties_and_too_few_candidates(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [-np.inf, 1.0]]
    valid = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (5, [2.0, 0.0]),
        (3, [0.0, 2.0]),
        (4, [2.0, 0.0]),
        (2, [-1.0]),
    ]
    df = with_conflicting_columns(
        table(
            spark, [*valid, *enumerate(invalid, 10), (None, [9.0, 9.0])], VECTORS_SCHEMA
        )
    )
    results = sorted(search(build_index(df), df).collect())
    assert results[:4] == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 5, 2.0),
        (1, 4, 2, -1.0),
    ]
    assert [row.query_id for row in results] == sorted([1, 2, 3, 4, 5] * 4)


def test_empty_tables_and_a_single_vector(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    index = build_index(single_row_df)
    assert search(build_index(empty_df), single_row_df).collect() == []
    assert (
        search(index, empty_df).collect()
        == search(index, single_row_df).collect()
        == []
    )
