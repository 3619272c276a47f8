import random
import re
from contextlib import nullcontext

import pyarrow as pa
import pytest

from onwing.llm import queries, queries_sql, texts
from onwing.llm.decontamination import drop_contaminated, measure_contamination, winnow
from tests.llm.support import (
    lower_ascii,
    generate_text,
    run_corpus_sql,
    table,
    with_conflicting_columns,
    without_broadcasts,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_contamination(text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1 if ngram_size else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


def to_result_tuple(row):
    hit_positions = [
        position for start, stop in row.hit_spans for position in range(start, stop)
    ]
    return row.n_words, row.n_hit, hit_positions, row.item_ids, row.contaminated


def test_benchmark_overlap_matches_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(medium_dir, queries_sql.BENCHMARK_OVERLAP)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, medium_dir), expected)


@pytest.mark.parametrize("huge", [False, True], ids=["broadcast", "salted"])
def test_matches_brute_force_with_ties_and_partial_matches(spark, huge):
    rng = random.Random(3)

    def generate_small_vocab_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é1"]) + rng.choice([" ", "_", ".\n"])
            for _ in range(n_words)
        )

    items = list(
        enumerate(
            generate_small_vocab_text(n_words)
            for n_words in (6, 7, 8, 9, 10, 11, 14, 20, 30)
        )
    )
    documents = [generate_small_vocab_text(rng.randint(0, 60)) for _ in range(300)] + [
        items[-1][1]
    ] * 150
    with without_broadcasts(spark) if huge else nullcontext():
        actual = measure_contamination(
            table(spark, enumerate(documents)), table(spark, items, ITEMS_SCHEMA)
        ).collect()
    assert [to_result_tuple(row) for row in sorted(actual)] == [
        brute_force_contamination(document, items) for document in documents
    ]


def test_winnowing_covers_every_window_with_under_half_of_ngrams():
    words = texts.HashedWords.of(
        pa.array([generate_text(5000, 0)]),
        texts.byte_class(range(ord("a"), ord("z") + 1)),
    )
    positions, _ = winnow(words, 10, words.remaining() >= 10)
    assert max(positions[1:] - positions[:-1]) == 4 and len(positions) < 2200


def test_handles_null_empty_duplicate_and_long_inputs(spark):
    passage = generate_text(12, "passage")
    items = [
        (1, passage),
        (1, passage),
        (2, None),
        (3, " ... "),
        (4, "Solo"),
        (None, "no id"),
    ]
    long_text = f"{generate_text(200_000, 'long')} {passage}"
    rows = [
        (1, None),
        (2, ""),
        (3, "SOLO!"),
        (3, "SOLO!"),
        (4, "solos"),
        (5, long_text),
        (None, "has no id"),
    ]
    docs, benchmark = (
        with_conflicting_columns(df)
        for df in (table(spark, rows), table(spark, items, ITEMS_SCHEMA))
    )
    actual = sorted(
        measure_contamination(docs, benchmark).collect(),
        key=lambda row: row.doc_id or 99,
    )
    assert [to_result_tuple(row) for row in actual] == [
        brute_force_contamination(text, items) for _, text in rows
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [1, 2, 4]


def test_empty_tables(spark):
    assert (
        measure_contamination(
            table(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    empty_benchmark_result = measure_contamination(
        table(spark, [(1, "a")]), table(spark, [], ITEMS_SCHEMA)
    )
    assert empty_benchmark_result.collect() == [(1, 1, 0, [], [], False)]
