"""Tests for spelling variant grouping. All words and misspellings are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from onwing.llm import spelling_variants
from onwing.llm.sorted_scan import CodePoints, FrontCodedLists
from onwing.llm.spelling_variants import (
    VariantRules,
    group_variants,
    extract_word_occurrences,
)
from onwing.llm.workspace import Workspace
from tests.llm.support import table, with_conflicting_columns, without_broadcasts


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def brute_force_variants(occurrences, rules):
    counts = Counter(
        word for word in occurrences if word and len(word) >= rules.min_length
    )
    counts = {word: n for word, n in counts.items() if n >= rules.min_count}
    neighbours = {
        word: [other for other in counts if edit_distance(word, other) == 1]
        for word in counts
    }
    best = {
        word: min(matches, key=lambda other: (-counts[other], other))
        for word, matches in neighbours.items()
        if matches
    }
    forms = {
        word: form
        for word, form in best.items()
        if counts[form] >= rules.form_ratio * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def collect_variants(spark, occurrences, rules=VariantRules()):
    df = with_conflicting_columns(
        table(
            spark,
            [(word, 1, 2) for word in occurrences],
            "word string, n int, root int",
        )
    )
    return sorted(group_variants(df, rules).collect())


def sized_lists(size):
    return st.tuples(
        st.just(size),
        st.sets(st.text("ab\0🙂", min_size=size, max_size=size + 1), min_size=1),
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.integers(1, 5).flatmap(sized_lists))
def test_scan_finds_exactly_the_words_at_edit_distance_one(example):
    size, words = example[0], sorted(example[1])
    lists = FrontCodedLists.of(
        CodePoints.of(pa.array(words * 2)), np.array([0, len(words), 2 * len(words)])
    )
    actual = zip(*lists.one_edit_from(np.flatnonzero(lists.words.lengths == size)))
    query_words = [(a, word) for a, word in enumerate(words) if len(word) == size]
    expected = [
        (a, b)
        for a, word in query_words
        for b, other in enumerate(words)
        if edit_distance(word, other) == 1
    ]
    assert sorted(actual) == expected + [
        (a + len(words), b + len(words)) for a, b in expected
    ]


def test_shared_prefixes_are_stored_once_with_skip_pointers():
    lists = FrontCodedLists.of(
        CodePoints.of(pa.array(["abc", "abd", "abde", "axy", "b"])), np.array([0, 5])
    )
    assert "".join(map(chr, lists.characters)) == "abcdexyb"
    assert lists.skips.tolist() == [7, 5, 3, 5, 5, 7, 7, 8]


@pytest.mark.parametrize(
    "list_words", [16_384, 12], ids=["whole lists", "divided lists"]
)
def test_groups_match_brute_force_on_dense_vocabulary(spark, list_words):
    rng = random.Random(0)
    rules = VariantRules(4, min_count=2, form_ratio=2, list_words=list_words)
    words = ["".join(rng.choices("aaabbé🙂￮", k=rng.randint(3, 6))) for _ in range(350)]
    occurrences = [
        word for word in words for _ in range(rng.choice([1, 2, 2, 4, 8, 16]))
    ] + [None, ""] * 9
    expected = brute_force_variants(occurrences, rules)
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    with without_broadcasts(spark):
        assert collect_variants(spark, occurrences, rules) == expected


def test_lists_stay_bounded_when_all_words_share_a_prefix_and_a_suffix(spark):
    vocabulary = spark.range(1000, 1600).selectExpr(
        "concat('pre', id, 'ing') AS word", "5L AS n"
    )
    with Workspace(spark) as workspace:
        lists = spelling_variants._build_sorted_lists(
            vocabulary, VariantRules(list_words=100), workspace
        )
        assert 1 < lists.selectExpr("max(size(members))").first()[0] <= 100


def test_ties_thresholds_and_very_long_words(spark):
    long = "ab" * 1500
    counts = {
        "colour": 5,
        "colours": 25,
        "bolour": 25,
        "colouf": 4,
        "color": 99,
        long: 25,
        long[:999] + long[1000:]: 5,
    }
    assert collect_variants(spark, Counter(counts).elements()) == [
        (long[:999] + long[1000:], long, long, 5, 1, 25),
        (long, None, long, 25, 1, None),
        ("bolour", None, "bolour", 25, 1, None),
        ("colour", "bolour", "bolour", 5, 2, 25),
        ("colours", None, "colours", 25, 1, None),
    ]


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    rows = [(1, "ÉCOLIER short Straße7über_lang ŒUVRES")] * 2 + [
        (None, "x" * 50_000),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    assert extract_word_occurrences(docs).collect() == [
        (1, "Écolier"),
        (1, "straße"),
    ] * 2 + [(None, "x" * 50_000)]


def test_empty_table(spark):
    result = group_variants(extract_word_occurrences(table(spark, [])))
    assert result.collect() == [] and result.columns == [
        "word",
        "form",
        "root",
        "n",
        "n_near",
        "form_n",
    ]
