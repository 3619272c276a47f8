"""The documents and items in these tests are synthetic, except in the comparison with SQL."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from onwing.llm import dual_tree, queries, queries_sql
from onwing.llm.dual_tree import VectorTree, SparseVectors, TopKScores
from onwing.llm.lexical_search import BM25Params, rank_documents
from tests.llm.support import (
    lower_ascii,
    generate_words,
    run_corpus_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id string, text string"


def build_hierarchy(matrix):
    cells = np.flatnonzero(matrix)
    return VectorTree.of(
        SparseVectors.of_cells(cells, matrix.flat[cells], *matrix.shape),
        matrix.shape[1],
    )


def generate_clustered_vectors(n_vectors, density, seed):
    """Generate sparse vectors with many tied values, each restricted to one of eight groups of dimensions."""
    rng = np.random.default_rng(seed)
    cluster_mask = rng.integers(0, 8, (n_vectors, 1)) == np.arange(320) % 8
    return rng.integers(1, 4, cluster_mask.shape) * (
        cluster_mask & (rng.random(cluster_mask.shape) < density)
    )


def brute_force_search(docs, items, k):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text)
        )

    doc_terms = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_terms)
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)

    def compute_bm25(text, term_freqs):
        length_norm = 100 - 75 + 75 * term_freqs.total() * len(doc_terms) // total_terms
        idf_ratios = [
            ((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1), term_freqs[term])
            for term in tokenize(text)
        ]
        weights = [(math.floor(1000 * math.log(ratio)), tf) for ratio, tf in idf_ratios]
        return sum(
            idf * (10**9 * tf // (1000 * tf + 8 * length_norm)) for idf, tf in weights
        )

    rows = []
    for item_id, text in set(items):
        scores = [
            (doc_id, score)
            for doc_id, term_freqs in doc_terms
            if (score := compute_bm25(text, term_freqs)) > 0
        ]
        scores.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0]))
        rows += [(item_id, rank, *pair) for rank, pair in enumerate(scores[:k], 1)]
    return Counter(rows)


@pytest.mark.parametrize(
    "table_cells", [1 << 20, 700], ids=["one table", "many tables"]
)
def test_search_finds_all_top_k_pairs_and_prunes_most_others(monkeypatch, table_cells):
    monkeypatch.setattr(dual_tree, "_TABLE_CELLS", table_cells)
    monkeypatch.setattr(dual_tree, "_PAIRS_AT_ONCE", 300)
    items = generate_clustered_vectors(70, 0.1, seed=1)
    docs = generate_clustered_vectors(1501, 0.3, seed=2)
    items[0], docs[:3] = 0, 0
    expected = items @ docs.T
    actual = np.zeros((70, 1501), int)
    top_k = TopKScores(build_hierarchy(items), k=3)
    for start in range(0, len(docs), 500):
        for item, doc, score in top_k.search(
            build_hierarchy(docs[start : start + 500])
        ):
            actual[item, start + doc] += score
    in_top_k = expected >= np.sort(expected)[:, -3:-2]
    assert (actual[in_top_k] == expected[in_top_k]).all() and (
        actual[actual > 0] == expected[actual > 0]
    ).all()
    assert top_k.n_bounds < expected.size / 3


def test_query_matches_sql_without_shuffling_text(spark, medium_dir, stored_plans):
    expected = run_corpus_sql(medium_dir, queries_sql.RANKED_DOCUMENTS)
    assert_same_rows(queries.ranked_documents(spark, medium_dir), expected)
    assert "Exchange" not in stored_plans[-1].partition("MapInArrow")[2]


@pytest.mark.parametrize(
    "block_terms", [1 << 20, 25], ids=["one block", "several blocks"]
)
def test_edge_case_rows_match_brute_force(spark, block_terms):
    rng = random.Random(0)
    words = [*generate_words(30, 0), "Émile", "émile", "X9", "x9", "a_b", "语言"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(60)]
    duplicates = [
        (doc_id, texts[0]) for doc_id in (None, 100, 100, -5, *range(200, 230))
    ]
    edge_cases = [
        (61, None),
        (62, ""),
        (63, "?!"),
        (None, "lonely"),
        (64, "lonely " * 120_000 + "end"),
    ]
    docs = [*enumerate(texts), *duplicates, *edge_cases]
    items = [(str(n), " ".join(rng.choices(words, k=6))) for n in range(5)]
    items += [
        items[0],
        ("0", "END"),
        ("copy", texts[0]),
        (None, "lonely lonely"),
        ("none", None),
        ("new", "unheard"),
    ]
    input_dfs = with_conflicting_columns(
        table(spark, docs).repartition(3)
    ), with_conflicting_columns(table(spark, items, ITEMS_SCHEMA))
    ranked_df = rank_documents(*input_dfs, BM25Params(k=4, block_terms=block_terms))
    assert Counter(map(tuple, ranked_df.collect())) == brute_force_search(
        docs, items, k=4
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [("a", "x")]), ([(1, "x")], []), ([(1, None)], [("a", "x")])],
)
def test_inputs_without_terms_return_empty_result(spark, docs, items):
    ranked_df = rank_documents(table(spark, docs), table(spark, items, ITEMS_SCHEMA))
    assert ranked_df.collect() == []
    assert ranked_df.dtypes == [
        ("item_id", "string"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
