"""Approximate maximum inner product search over a sharded, robust-pruned graph index.

Vectors are hash-partitioned by id into shards of bounded size, so clustered vectors do not cause skew.
Each shard's graph is built by a single task. The index is an ordinary DataFrame that can be saved and reloaded.
A search loads each shard once: a task holds as many shards as fit its byte budget and streams all queries through
them in bounded blocks. Only each task's top-k matches are shuffled and merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from onwing import cluster
from onwing.llm import pruned_graph, texts
from onwing.llm.pruned_graph import GraphParams
from onwing.llm.workspace import Workspace, materialise_result

_INDEX_SCHEMA = "shard int, node int, ids array<bigint>, vector array<double>, neighbours array<int>, is_entry boolean"
_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
# Shard id assigned to query rows so that they sort after all index nodes.
_QUERY_SHARD_SENTINEL = 2**31 - 1


def build_index(
    vectors: DataFrame,
    graph_params: GraphParams = GraphParams(),
    shard_rows: int = 10_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Index all valid rows. The result has one row per graph node; identical vectors in a shard share a node.

    A row is invalid if its id is null, or if its vector is null, zero, or has a null or non-finite component.
    Valid rows are deduplicated by id, keeping the vector that sorts last. Ids must be integers.
    """
    spark = vectors.sparkSession
    cluster.ship_package(spark)
    with Workspace(spark) as workspace:
        valid_vectors = workspace.store(
            _select_valid_vectors(vectors, id_column, vector_column)
        )
        n_shards = max(1, math.ceil(valid_vectors.n_rows / shard_rows))
        sharded_df = valid_vectors.table.withColumn(
            "shard", expr(f"int(pmod(xxhash64(id), {n_shards}))")
        )
        shards = sharded_df.repartitionById(n_shards, "shard").groupBy("shard")
        return materialise_result(
            shards.applyInArrow(
                lambda rows: _build_shard(rows, graph_params), _INDEX_SCHEMA
            )
        ).table


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int = 128,
    block_rows: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    task_bytes: int = 128 << 20,
) -> DataFrame:
    """Return (``query_id``, ``rank``, ``vec_id``, ``score``) for the top ``k`` matches found for each valid query.

    The score is the double-precision inner product of the original vectors, with the shorter one zero-padded.
    Ranks start at 1, and ties are broken by ascending id. A query never matches its own id, and returns all
    candidates if there are fewer than ``k``. A wider ``beam`` improves recall.

    Each task loads up to roughly ``task_bytes`` of the index and processes ``block_rows`` queries at a time.
    """
    spark = index.sparkSession
    texts.prepare_workers(spark)
    node_bytes = "8 * (size(ids) + size(vector)) + 4 * size(neighbours)"
    n_shards, n_bytes = index.selectExpr(
        "nvl(max(shard), 0) + 1", f"nvl(sum({node_bytes}), 0)"
    ).first()
    n_tasks = min(
        n_shards, max(cluster.task_slots(spark), math.ceil(n_bytes / task_bytes))
    )
    nodes = index.withColumn("task", col("shard") % n_tasks)
    valid_queries = materialise_result(
        _select_valid_vectors(queries, id_column, vector_column)
    ).table
    replicated_queries = valid_queries.selectExpr(
        "*",
        f"{_QUERY_SHARD_SENTINEL} AS shard",
        f"explode(sequence(0, {n_tasks - 1})) AS task",
    )
    partitioned_df = nodes.unionByName(
        replicated_queries, allowMissingColumns=True
    ).repartitionById(n_tasks, "task")

    search_shards = partial(
        _search_shards, k=k, beam=max(beam, k + 1), block_rows=block_rows
    )
    sorted_df = partitioned_df.sortWithinPartitions("shard", "node", "id")
    matches = sorted_df.mapInArrow(
        search_shards, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _select_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed_df = vectors.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    # NaN sorts above infinity, so checking the largest absolute component detects both.
    is_finite = "array_size(array_compact(vector)) = array_size(vector) AND largest < double('inf')"
    max_abs_df = typed_df.withColumn(
        "largest", expr("greatest(array_max(vector), -array_min(vector))")
    )
    valid_df = max_abs_df.where(f"id IS NOT NULL AND largest > 0 AND {is_finite}")
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _pad_to_matrix(
    lists: pa.ChunkedArray, fill_value: float, min_width: int = 1
) -> np.ndarray:
    """Convert a list array to a padded matrix with one row per list and at least ``min_width`` columns."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.full(
        (len(lists), max(min_width, lengths.max())), fill_value, values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _build_shard(rows: pa.Table, graph_params: GraphParams) -> pa.Table:
    vectors, row_to_node, id_counts = np.unique(
        _pad_to_matrix(rows["vector"], 0),
        axis=0,
        return_inverse=True,
        return_counts=True,
    )
    ids = rows["id"].to_numpy()
    edges, entry_points = pruned_graph.build_graph(vectors, graph_params)
    nodes = np.arange(len(vectors), dtype=np.int32)
    return pa.table(
        {
            "shard": pa.repeat(rows["shard"][0], len(nodes)),
            "node": nodes,
            "ids": texts.to_list_array(
                ids[np.lexsort([ids, row_to_node.ravel()])],
                texts.counts_to_offsets(id_counts),
            ),
            "vector": texts.to_list_array(
                vectors.ravel(), vectors.shape[1] * np.arange(len(nodes) + 1)
            ),
            "neighbours": texts.to_list_array(
                edges[edges >= 0], texts.counts_to_offsets((edges >= 0).sum(axis=1))
            ),
            "is_entry": np.isin(nodes, entry_points),
        }
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], k: int, beam: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Load the partition's shards, whose rows sort first, then yield each query's top ``k`` matches across them."""
    shards = []
    for shard_id, shard_batches in groupby(
        _split_batches_by_shard(batches), lambda batch: batch["shard"][0].as_py()
    ):
        if shard_id != _QUERY_SHARD_SENTINEL:
            shards.append(_ShardIndex(pa.Table.from_batches(shard_batches)))
        elif shards:
            for block in (
                batch.slice(start, block_rows)
                for batch in shard_batches
                for start in range(0, len(batch), block_rows)
            ):
                shard_matches = zip(
                    *(shard.best_matches(pa.table(block), k, beam) for shard in shards)
                )
                rows, ids, scores = map(np.concatenate, shard_matches)
                top_k = _top_k_per_row(rows, ids, scores, k)
                yield pa.record_batch(
                    [block["id"].take(rows[top_k]), ids[top_k], scores[top_k]],
                    _MATCH_SCHEMA,
                )


def _split_batches_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(
            np.diff(batch["shard"].to_numpy().astype(np.int64), prepend=-1)
        )
        yield from (
            batch[start:stop]
            for start, stop in pairwise([*starts.tolist(), len(batch)])
        )


def _top_k_per_row(
    rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's ``k`` highest scores, breaking ties by ascending id."""
    return np.lexsort([ids, -scores, rows])[
        texts.concat_ranges(0, np.bincount(rows)) < k
    ]


class _ShardIndex:
    """In-memory graph for one shard, built from its index rows sorted by node."""

    def __init__(self, nodes: pa.Table):
        self.vectors = _pad_to_matrix(nodes["vector"], 0)
        self.edges = _pad_to_matrix(nodes["neighbours"], -1)
        self.entries = np.flatnonzero(nodes["is_entry"].to_numpy())
        ids = nodes["ids"].combine_chunks()
        self.ids = np.array(ids.flatten())
        self.id_bounds = texts.counts_to_offsets(ids.value_lengths().to_numpy())

    def best_matches(
        self, query_block: pa.Table, k: int, beam: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` matches as parallel arrays of query row index, matched id and score."""
        query_ids = query_block["id"].to_numpy()
        n_dims = self.vectors.shape[1]
        queries = _pad_to_matrix(query_block["vector"], 0, n_dims)[:, :n_dims]
        nodes, scores = pruned_graph.beam_search(
            self.vectors, self.edges, self.entries, queries, beam
        )
        rows, cols = np.nonzero(nodes >= 0)
        n_ids = np.minimum(np.diff(self.id_bounds)[nodes[rows, cols]], k + 1)
        match_ids = self.ids[
            texts.concat_ranges(self.id_bounds[nodes[rows, cols]], n_ids)
        ]
        not_self = match_ids != np.repeat(query_ids[rows], n_ids)
        rows = np.repeat(rows, n_ids)[not_self]
        cols = np.repeat(cols, n_ids)[not_self]
        match_ids = match_ids[not_self]
        top_k = _top_k_per_row(rows, match_ids, scores[rows, cols], k)
        # Sum strictly left to right so that identical vectors get exactly the same score in every shard.
        exact_scores = np.cumsum(
            queries[rows[top_k]] * self.vectors[nodes[rows[top_k], cols[top_k]]], axis=1
        )[:, -1]
        return rows[top_k], match_ids[top_k], exact_scores
