import random
from contextlib import nullcontext

import pytest

from onwing.llm import near_dedup, queries, queries_sql
from onwing.llm.near_dedup import (
    DocumentSimilarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    brute_force_components,
    generate_text,
    generate_words,
    run_corpus_sql,
    table,
    with_conflicting_columns,
    apply_random_edits,
    without_broadcasts,
)
from tests.support import assert_same_rows

LONG_TEXT = generate_text(200_000, "long")
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two Words"),
    (5, "two\n\twords "),
    (6, "two words more"),
    (7, "É b"),
    (8, "é b"),
    (9, LONG_TEXT),
    (10, f"{LONG_TEXT} tail"),
    (11, "a repeated row"),
    (11, "a repeated row"),
    (None, "two words"),
    (None, "alone without an id"),
]


def get_word_shingles(text):
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def test_query_matches_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, queries_sql.NEAR_DUPLICATE_COMPONENTS)
    assert_same_rows(queries.near_duplicate_components(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "huge",
    [False, True],
    ids=["one tile per group", "deep trees, salts and many tiles"],
)
def test_components_match_brute_force_on_skewed_groups(spark, huge):
    rng = random.Random(2)
    documents = [generate_text(50, "copied")] * 150
    documents += [
        apply_random_edits(generate_words(150, "edited"), rng.randint(1, 4), rng)
        for _ in range(150)
    ]
    documents += [
        f"{generate_text(60, 'passage')} {generate_text(rng.randint(1, 90), seed)}"
        for seed in range(150)
    ]
    documents += [
        " ".join(generate_words(400, "chain")[start : start + 100])
        for start in range(0, 300, 6)
    ]
    rng.shuffle(documents)
    shingles = [get_word_shingles(text) for text in documents]
    roots = brute_force_components(
        len(shingles),
        lambda a, b: 100 * len(shingles[a] & shingles[b])
        >= 85 * len(shingles[a] | shingles[b]),
    )

    similarity = (
        DocumentSimilarity(leaf_size=8, block_documents=16)
        if huge
        else DocumentSimilarity()
    )
    with without_broadcasts(spark) if huge else nullcontext():
        actual = sorted(
            find_near_duplicates(
                table(spark, enumerate(documents)), similarity
            ).collect()
        )
    assert actual == [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def test_candidate_chain_is_verified_per_node(spark, monkeypatch):
    """Consecutive excerpts have Jaccard similarity 0.82 (0.90 for every tenth pair) and form one candidate group."""
    n_excerpts = 2000
    pair_counts = []
    original_compare = near_dedup._links_in_tiles
    words = generate_words(10 * n_excerpts + 104, "excerpts")
    starts = [10 * i - 5 * (i // 10) for i in range(n_excerpts)]

    def count_and_compare(tiled_df, similarity):
        pair_counts.append(
            tiled_df.groupBy("tile")
            .count()
            .selectExpr("sum(count * (count - 1) / 2)")
            .first()[0]
        )
        return original_compare(tiled_df, similarity)

    monkeypatch.setattr(near_dedup, "_links_in_tiles", count_and_compare)
    docs = table(
        spark, enumerate(" ".join(words[start : start + 104]) for start in starts)
    )
    duplicates_df = find_near_duplicates(
        docs, DocumentSimilarity(block_documents=16)
    ).where("NOT kept")
    assert sorted(duplicates_df.select("doc_id", "component_id").collect()) == [
        (n, n - 1) for n in range(10, n_excerpts, 10)
    ]
    assert len(pair_counts) == 2 and sum(pair_counts) < 50 * n_excerpts


def test_drops_intact_and_trimmed_duplicates_if_canonical_document_remains(spark):
    shared = generate_text(100, "shared")
    orphaned = generate_text(100, "orphaned")
    versions = [
        (1, f"{shared} menu", shared),
        (2, f"{shared} edit", "edit"),
        (2, f"{shared} edit", "edit"),
        (3, shared, shared),
        (4, f"menu {generate_text(9, 4)}", generate_text(9, 4)),
        (6, f"{orphaned} menu", orphaned),
        (7, f"{orphaned} edit", None),
        (8, shared, "one id"),
        (8, orphaned, "for two texts"),
        (9, None, ""),
        (None, shared, "nameless"),
    ]
    originals = table(spark, [(5, orphaned), *(row[:2] for row in versions)])
    docs = with_conflicting_columns(
        table(spark, [*(row[::2] for row in versions), (10, "new")])
    )
    deduped_df = drop_near_duplicates(
        docs, originals=with_conflicting_columns(originals)
    )
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id or 99 for row in deduped_df.collect()) == [
        1,
        4,
        6,
        8,
        8,
        9,
        10,
        99,
    ]


def test_detects_pairs_at_threshold_but_not_below(spark):
    """A 104-word text has 100 shingles, and its 89-word prefix shares 85 of them."""
    rows = []
    for doc_id in range(600):
        words = generate_words(104, doc_id)
        rows += [
            (doc_id, " ".join(words)),
            (1000 + doc_id, " ".join(words[: 89 if doc_id < 500 else 88])),
        ]
    duplicates_df = (
        find_near_duplicates(table(spark, rows))
        .where("NOT kept")
        .select("doc_id", "component_id")
    )
    assert sorted(duplicates_df.collect()) == [
        (1000 + doc_id, doc_id) for doc_id in range(500)
    ]


def test_handles_edge_case_rows(spark):
    actual = find_near_duplicates(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    ).collect()
    assert sorted(actual, key=lambda row: (row.doc_id or 99, row.kept)) == [
        *[(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)],
        (4, 1, 4, True),
        (5, 1, 4, False),
        *[(doc_id, 1, doc_id, True) for doc_id in (6, 7, 8)],
        (9, 199_996, 9, True),
        (10, 199_997, 9, False),
        *[(11, 1, 11, True)] * 2,
        (None, 1, 4, False),
        (None, 1, None, True),
    ]


def test_deduplication_keeps_one_full_row_per_component(spark):
    docs = with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id or 99 for row in deduped_df.collect()) == [
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        11,
        99,
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_tree_count_increases_with_corpus_size_and_recall():
    default = DocumentSimilarity()
    high_recall = DocumentSimilarity(recall=0.99999)
    assert (
        default.trees(10**3) < default.trees(10**10) < high_recall.trees(10**10) < 100
    )
