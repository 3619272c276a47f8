"""Exact top-k BM25 retrieval for many query items, using integer arithmetic.

The corpus is never shuffled or indexed. The first scan computes the corpus statistics needed to weight the query
terms. The second builds trees over each partition's documents and searches them with :mod:`onwing.llm.dual_tree`.
Only each partition's top ``k`` results per query are shuffled. Queries are broadcast in blocks of bounded size, and
each block requires both scans. Terms are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_letters, digits

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    lit,
    row_number,
    size,
    xxhash64,
)

from onwing.llm import texts
from onwing.llm.dual_tree import VectorTree, SparseVectors, TopKScores
from onwing.llm.texts import HashedWords
from onwing.llm.workspace import Workspace, materialise_result
from onwing.operators.ordered import OrderedGroups, Running

_TERM_BYTES = texts.byte_class(
    [*(ascii_letters + digits).encode(), *range(0x80, 0x100)]
)
# Start a new document tree once the number of documents plus non-zero term entries reaches this limit.
_MAX_ENTRIES_PER_TREE = 1 << 18


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters, with ``k1`` in tenths and ``b`` in hundredths so that scores are integers.

    Given N documents with at least one term and L terms in total, a document with n terms has length normalisation
    ``m = 100 - b + (b * n * N) div L``. A term with document frequency df has IDF weight
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. Each occurrence of the term in the query adds that weight times
    ``(10^9 * tf) div (1000 * tf + k1 * m)`` to the score.

    ``block_terms`` limits the number of query terms searched in one block. A block may exceed it by one query's terms.
    """

    k: int = 10
    k1_tenths: int = 8
    b_hundredths: int = 75
    block_terms: int = 1 << 20

    def __post_init__(self):
        if (
            min(self.k, self.block_terms) < 1
            or self.k1_tenths < 0
            or not 0 <= self.b_hundredths <= 100
        ):
            raise ValueError(f"Invalid settings: {self}")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    params: BM25Params = BM25Params(),
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Return each item's top ``k`` documents with a positive score, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with only A to Z lower-cased. Texts are never
    truncated; a null or empty text has no terms and produces no rows. Ties are broken by ascending document id, nulls
    last. ``docs`` is not deduplicated, so duplicate rows are counted and ranked separately. Duplicate items are
    searched once, and different texts that share an item id are ranked separately.
    """
    corpus = docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
    queries_df = items.select(
        col(item_id_column).alias("item_id"), col(item_text_column).alias("text")
    ).distinct()
    terms = texts.make_text_udf(docs.sparkSession, _hash_terms, "array<bigint>")(
        "text"
    ).alias("terms")
    with Workspace(docs.sparkSession) as workspace:
        tokenised_df = queries_df.select(
            "item_id", xxhash64("item_id", "text").alias("place"), terms
        )
        non_empty_df = workspace.store(
            tokenised_df.withColumn("size", size("terms")).where("size > 0")
        ).table
        cumulative_df = (
            OrderedGroups.of(non_empty_df, (), ["place"])
            .running({"so_far": (Running.SUM, "size")})
            .result()
        )
        block_expr = f"(so_far - size) div {params.block_terms} AS block"
        blocks_df = workspace.store(
            cumulative_df.selectExpr("item_id", "terms", block_expr)
        ).table
        results = []
        for block_id in range((blocks_df.agg(F.max("block")).first()[0] or 0) + 1):
            results.append(
                _search_block(corpus, blocks_df.where(col("block") == block_id), params)
            )
    return reduce(DataFrame.union, results)


def _hash_terms(batch: pa.Array) -> pa.Array:
    words = HashedWords.of(batch, _TERM_BYTES)
    return texts.to_list_array(words.hashes.view(np.int64), words.bounds)


def _count_terms(
    vocabulary: pd.Index, hashes: np.ndarray, offsets: np.ndarray
) -> SparseVectors:
    """Return each text's term frequencies as a sparse vector over the vocabulary."""
    term_ids = vocabulary.get_indexer(hashes.view(np.int64))
    flat_idx, counts = np.unique_counts(
        (texts.owners(offsets) * len(vocabulary) + term_ids)[term_ids >= 0]
    )
    return SparseVectors.of_cells(flat_idx, counts, len(offsets) - 1, len(vocabulary))


def _iter_term_counts(
    vocabulary: pd.Index, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield the ids, lengths in terms, and vocabulary term frequencies for each slice of documents."""
    for batch in batches:
        start = 0
        for text_slice in texts.iter_slices(batch["text"]):
            words = HashedWords.of(text_slice, _TERM_BYTES)
            # Copy the ids, since a zero-copy slice would keep the whole batch of texts in memory.
            doc_ids = batch["doc_id"].take(start + np.arange(len(text_slice)))
            start = start + len(text_slice)
            yield doc_ids, words.counts, _count_terms(
                vocabulary, words.hashes, words.bounds
            )


@dataclass(frozen=True)
class _CorpusStats:
    n_documents: int
    n_terms: int
    holders: np.ndarray

    @classmethod
    def of(cls, corpus: DataFrame, vocabulary: pd.Index) -> _CorpusStats:
        vocabulary_bc = corpus.sparkSession.sparkContext.broadcast(vocabulary)
        n_counters = len(vocabulary) + 2

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(n_counters, np.int64)
            for _, doc_lengths, term_freqs in _iter_term_counts(
                vocabulary_bc.value, batches
            ):
                totals[:2] += np.count_nonzero(doc_lengths), doc_lengths.sum()
                np.add.at(totals[2:], term_freqs.coordinates, 1)
            yield pa.record_batch(
                {"cell": np.flatnonzero(totals), "n": totals[totals > 0]}
            )

        counts = (
            corpus.mapInArrow(count_partition, "cell bigint, n bigint")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        vocabulary_bc.destroy()
        totals = np.zeros(n_counters, np.int64)
        totals[counts["cell"].to_numpy()] = counts["n"].to_numpy()
        return cls(*totals[:2].tolist(), totals[2:])

    def weights(self) -> np.ndarray:
        idf_ratios = (2 * self.n_documents + 2) / (2 * self.holders + 1)
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in idf_ratios.tolist()],
            np.int64,
        )

    def impacts(
        self, term_freqs: SparseVectors, doc_lengths: np.ndarray, params: BM25Params
    ) -> SparseVectors:
        # Use Python integers to avoid overflow on large corpora.
        b = params.b_hundredths
        total_terms = max(self.n_terms, 1)
        length_norms = np.array(
            [
                100 - b + b * n * self.n_documents // total_terms
                for n in doc_lengths.tolist()
            ],
            np.int64,
        )
        denominators = 1000 * term_freqs.values + params.k1_tenths * np.repeat(
            length_norms, term_freqs.sizes
        )
        return term_freqs._replace(values=10**9 * term_freqs.values // denominators)


def _search_block(
    corpus: DataFrame, queries_df: DataFrame, params: BM25Params
) -> DataFrame:
    """Search the corpus for one block of queries, materialising the result so the block can be released from memory."""
    block = queries_df.toArrow().combine_chunks()
    id_type = corpus.schema["doc_id"].dataType
    empty_df = queries_df.limit(0).select(
        lit(0).cast("long").alias("item"),
        lit(None).cast(id_type).alias("doc_id"),
        expr("0L score"),
        "item_id",
    )
    if not block.num_rows:
        return materialise_result(_top_k_per_item(empty_df, params.k)).table

    (terms,) = block["terms"].chunks
    vocabulary = pd.Index(np.unique(hashes := terms.flatten().to_numpy()))
    query_tf = _count_terms(
        vocabulary, hashes, texts.counts_to_offsets(terms.value_lengths().to_numpy())
    )
    stats = _CorpusStats.of(corpus, vocabulary)
    query_tree = VectorTree.of(
        query_tf._replace(
            values=query_tf.values * stats.weights()[query_tf.coordinates]
        ),
        len(vocabulary),
    )
    context = _SearchContext(block["item_id"], query_tree, vocabulary, stats, params)
    context_bc = corpus.sparkSession.sparkContext.broadcast(context)
    candidates_df = corpus.mapInArrow(
        lambda batches: context_bc.value.best_in(batches), empty_df.schema
    )
    top_k_df = materialise_result(_top_k_per_item(candidates_df, params.k)).table
    context_bc.destroy()
    return top_k_df


def _top_k_per_item(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("score"), asc_nulls_last("doc_id"))
    )
    return candidates_df.select("item_id", rank.alias("rank"), "doc_id", "score").where(
        col("rank") <= k
    )


@dataclass(frozen=True)
class _SearchContext:
    """Broadcast state that each task uses to search its partition for one block of queries."""

    item_ids: pa.ChunkedArray
    items: VectorTree
    vocabulary: pd.Index
    counts: _CorpusStats
    ranking: BM25Params

    def best_in(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = TopKScores(self.items, self.ranking.k)
        candidates = []
        n_buffered = 0
        for doc_ids, doc_tree in self._hierarchies(batches):
            for query_idx, doc_idx, scores in searcher.search(doc_tree):
                if len(query_idx):
                    candidates.append(
                        pa.table(
                            {
                                "item": query_idx,
                                "doc_id": doc_ids.take(doc_idx),
                                "score": scores,
                            }
                        )
                    )
                if (
                    n_buffered := n_buffered + len(query_idx)
                ) > 4 * self.ranking.k * len(self.item_ids):
                    candidates = [self._first_k(candidates)]
                    n_buffered = 0
        if candidates:
            top_k = self._first_k(candidates)
            yield from top_k.append_column(
                "item_id", self.item_ids.take(top_k["item"])
            ).to_batches()

    def _hierarchies(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, VectorTree]]:
        slices = _iter_term_counts(self.vocabulary, batches)
        while True:
            doc_ids, vectors = [], []
            for slice_ids, doc_lengths, term_freqs in slices:
                doc_ids.append(slice_ids)
                vectors.append(
                    self.counts.impacts(term_freqs, doc_lengths, self.ranking)
                )
                if (
                    sum(v.n_vectors + len(v.values) for v in vectors)
                    >= _MAX_ENTRIES_PER_TREE
                ):
                    break
            if not doc_ids:
                return
            yield pa.concat_arrays(doc_ids), VectorTree.of(
                SparseVectors.joined(vectors), len(self.vocabulary)
            )

    def _first_k(self, candidates: Iterable[pa.Table]) -> pa.Table:
        sort_keys = [
            ("item", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        ranked = pa.concat_tables(candidates).sort_by(sort_keys)
        query_idx = ranked["item"].to_numpy()
        return ranked.filter(
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            < self.ranking.k
        )
