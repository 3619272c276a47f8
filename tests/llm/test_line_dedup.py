import math
import random
import string
from collections import Counter
from contextlib import nullcontext

import pytest

from onwing.llm import queries
from onwing.llm.line_dedup import (
    LineSimilarity,
    _is_similar_pair,
    remove_duplicate_lines,
)
from tests.llm.support import (
    PYTHON_NODES,
    brute_force_components,
    generate_text,
    generate_words,
    table,
    with_conflicting_columns,
    apply_random_edits,
    without_broadcasts,
)
from tests.support import get_physical_plan


def get_char_shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def brute_force_line_dedup(documents):
    line_rows = [
        (doc_id, line)
        for doc_id, text in enumerate(documents)
        for line in text.split("\n")
    ]
    shingles = [get_char_shingles(line.strip()) for _, line in line_rows]
    roots = brute_force_components(
        len(shingles),
        lambda a, b: 5 * len(shingles[a] & shingles[b])
        >= 4 * len(shingles[a] | shingles[b]),
    )
    deduped_rows = [
        row
        for index, row in enumerate(line_rows)
        if roots[index] == index or not row[1].strip()
    ]
    return [
        "\n".join(line for line_doc_id, line in deduped_rows if line_doc_id == doc_id)
        for doc_id in range(len(documents))
    ]


@pytest.mark.parametrize(
    "huge", [False, True], ids=["broadcast", "salted and in blocks"]
)
def test_near_duplicate_line_removal_matches_brute_force(
    spark, stored_plans, monkeypatch, huge
):
    rng = random.Random(1)
    lines = [generate_text(rng.randint(1, 40), seed) for seed in range(60)] + [
        "",
        "  ",
        "Share this",
    ] * 30
    for cluster in range(6):
        original = generate_words(20 + 12 * cluster, f"family {cluster}")
        lines += [
            apply_random_edits(original, rng.randint(cluster % 2, 4), rng)
            for _ in range(45)
        ]
    rng.shuffle(lines)
    documents = [
        "\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)
    ]

    monkeypatch.setattr("onwing.llm.line_dedup._BLOCK_LINES", 8 if huge else 256)
    with without_broadcasts(spark) if huge else nullcontext():
        result = remove_duplicate_lines(
            table(spark, enumerate(documents)),
            LineSimilarity(band_rows=2, recall=0.9999),
        )
        assert [row.text for row in sorted(result.collect())] == brute_force_line_dedup(
            documents
        )
    assert not PYTHON_NODES.search("".join([*stored_plans, get_physical_plan(result)]))


def test_query_matches_brute_force_within_tolerance(spark, small_dir):
    """The search is randomised, so it may miss 1% of duplicate lines. False positives are never allowed."""
    documents = [
        row.text
        for row in sorted(
            spark.read.parquet(f"{small_dir}/documents.parquet").collect()
        )
    ]
    rows = sorted(queries.deduplicated_lines(spark, small_dir).collect())
    actual, expected = (
        Counter(
            (doc_index, line)
            for doc_index, text in enumerate(texts)
            for line in text.split("\n")
            if line.strip()
        )
        for texts in ([row.text for row in rows], brute_force_line_dedup(documents))
    )
    assert expected <= actual and 100 * (actual - expected).total() < sum(
        row.n_removed for row in rows
    )


def test_detects_pairs_at_threshold_but_not_below(spark):
    """A 107-character line has 100 shingles, and its 87-character prefix shares 80 of them."""
    originals = [
        generate_text(60, seed).replace(" ", "é")[:107] for seed in range(1000)
    ]
    documents = [
        f"{line}\n{line[: 87 if doc_id < 800 else 86]}"
        for doc_id, line in enumerate(originals)
    ]
    removed_counts = [
        row.n_removed
        for row in sorted(
            remove_duplicate_lines(table(spark, enumerate(documents))).collect()
        )
    ]
    assert sum(removed_counts[:800]) >= 0.98 * 800 and sum(removed_counts[800:]) == 0


def test_short_lines_meet_target_recall(spark):
    """Pair each synthetic line of 12 to 40 letters with its shortest prefix that meets the threshold (e.g. 11 of 12)."""
    rng, lengths, n_pairs, documents = random.Random(3), range(12, 41), 500, []
    for length in lengths:
        lines = [
            "".join(rng.choices(string.ascii_lowercase, k=length))
            for _ in range(n_pairs)
        ]
        documents += [
            f"{line}\n{line[: 7 + math.ceil(4 * (length - 7) / 5)]}" for line in lines
        ]
    removed_counts = [
        row.n_removed
        for row in sorted(
            remove_duplicate_lines(table(spark, enumerate(documents))).collect()
        )
    ]
    removed_by_length = {
        length: sum(removed_counts[i * n_pairs : (i + 1) * n_pairs])
        for i, length in enumerate(lengths)
    }
    assert sum(removed_by_length.values()) >= LineSimilarity().recall * len(
        documents
    ), removed_by_length
    assert min(removed_by_length.values()) >= 0.97 * n_pairs, removed_by_length


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similarity_from_leader_diffs_matches_jaccard(spark, threshold):
    rng, rows = random.Random(2), []
    for _ in range(3000):
        leader = set(range(-1, rng.randint(0, 30)))
        left, right = (
            leader ^ set(rng.sample(range(0, 36, 3), rng.randint(0, 9)))
            for _ in range(2)
        )
        is_similar = len(left & right) / len(left | right) >= threshold
        rows.append(
            (
                len(left),
                list(left ^ leader),
                len(right),
                list(right ^ leader),
                is_similar,
            )
        )
    schema = "size int, changes array<bigint>, stray_size int, stray_changes array<bigint>, similar boolean"
    result = spark.createDataFrame(rows, schema).select(
        "similar", _is_similar_pair(LineSimilarity(threshold))
    )
    assert set(result.collect()) == {(True, True), (False, False)}


def test_handles_edge_case_rows(spark):
    long_line = generate_text(40_000, "long")
    cases = [
        (1, "menu\r\n\n menu \nown", "menu\r\n\nown", 1),
        (2, "menu", "", 1),
        (3, None, None, 0),
        (4, "", "", 0),
        (5, "twice\nmenu", "twice", 1),
        (5, "twice\nmenu", "twice", 1),
        (6, long_line, long_line, 0),
        (7, f"{long_line} and more\n日本語 🙂", "日本語 🙂", 1),
        (None, "own\nnameless", "nameless", 1),
    ]
    docs = with_conflicting_columns(table(spark, [row[:2] for row in cases]))
    result = remove_duplicate_lines(docs)
    assert result.columns == [*docs.columns, "n_removed"]
    actual = sorted(
        result.select("doc_id", "text", "n_removed").collect(),
        key=lambda row: row.doc_id or 99,
    )
    assert actual == [(doc_id, *expected) for doc_id, _, *expected in cases]


def test_handles_empty_input(spark):
    assert remove_duplicate_lines(table(spark, [])).collect() == []


def test_bands_share_at_most_one_position_and_invalid_config_raises():
    bands = LineSimilarity().bands
    assert all(
        len(set(first) & set(second)) <= 1
        for first in bands
        for second in bands
        if first != second
    )
    with pytest.raises(ValueError, match="too few columns"):
        LineSimilarity(grid_columns=2).bands
    with pytest.raises(ValueError, match="Invalid"):
        LineSimilarity(threshold=0)
