import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from onwing.llm import packing, queries, tokenizing
from onwing.llm.configuration_lp import (
    best_fit_decreasing,
    plan_packing,
    price_patterns,
    solve,
)
from onwing.llm.vocabularies import vocabulary_path
from tests.llm.support import generate_text, table, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    *"aZ9.'é日🙂 \n\t\r\xa0\u2003\u3000\x85\x1c\0",
    "'s",
    "'ll",
    "  ",
    "\n\n",
    "<|endoftext|>",
    "word",
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return vocabulary_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return tokenizing.Encoder(tokenizer_path.read_text())


def assert_contiguous(packed, capacity):
    packed = packed.sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (packed.offset == ends - packed.length).all() and ends.max() <= capacity


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_cached_encoder_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        ids_of(text) for text in texts
    ]


def test_cache_resets_when_full(tokenizer_path, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_SLOTS", 256)
    monkeypatch.setattr(tokenizing, "_CACHE_IDS", 2000)
    small_cache_encoder = tokenizing.Encoder(tokenizer_path.read_text())
    for text in (
        generate_text(n_words, n_words % 7) for n_words in (*range(30, 60), 3000)
    ):
        assert small_cache_encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_pricing_finds_highest_value_pattern_per_anchor():
    rng = np.random.default_rng(0)
    pieces = rng.integers(1, 30, 10)
    prices = rng.random(51)
    anchors = np.arange(1, 51)
    subsets = (np.arange(1024)[:, None] >> np.arange(10)) & 1
    expected = [
        prices[anchor]
        + (subsets @ prices[pieces])[subsets @ pieces <= 50 - anchor].max()
        for anchor in anchors
    ]
    np.testing.assert_allclose(
        price_patterns(anchors, pieces, prices).totals(prices), expected
    )


@settings(deadline=None, max_examples=15)
@given(
    st.dictionaries(
        st.integers(1, 40), st.sampled_from([1, 2, 7, 1000, 10**11]), max_size=12
    )
)
def test_plan_covers_histogram_exactly(counts):
    histogram = np.array([counts.get(length, 0) for length in range(41)])
    packed_counts = Counter()
    for pattern, n_bins in plan_packing(histogram, 40).items():
        assert 0 < sum(length * copies for length, copies in pattern) <= 40
        for length, copies in pattern:
            packed_counts[length] += copies * n_bins
    assert packed_counts == counts


def test_lp_approaches_lower_bound_and_outperforms_best_fit():
    lengths = np.random.default_rng(1).integers(400, 900, 100_000)
    histogram = np.bincount(lengths, minlength=2049)
    lower_bound = lengths.sum() / 2048
    assert (
        plan_packing(histogram, 2048).total()
        < 1.001 * lower_bound
        < 1.05 * lower_bound
        < best_fit_decreasing(Counter(), histogram).total()
    )


def test_lp_finds_optimum_when_waste_is_unavoidable():
    """Each length-60 piece needs its own bin, with room for one length-30 piece. The other 600 pack three per bin."""
    histogram = np.bincount([60] * 900 + [30] * 1500, minlength=101)
    patterns, bin_counts = solve(histogram, np.random.default_rng(0))
    np.testing.assert_allclose(patterns.coverage(bin_counts, 100), histogram, rtol=1e-3)
    assert bin_counts.sum() == pytest.approx(1100, rel=1e-3)


def test_query_splits_checksums_and_packs_documents(spark, small_dir, ids_of):
    packed = queries.packed_pieces(spark, small_dir).toPandas()
    assert_contiguous(packed, 2048)
    assert packed.sequence_id.nunique() <= np.ceil(packed.length.sum() / 2048) + 1
    documents = (
        pd.read_parquet(f"{small_dir}/documents.parquet").set_index("doc_id").text
    )
    assert set(packed.doc_id) == set(documents.index)
    for doc_id, doc_pieces in packed.sort_values("piece").groupby("doc_id"):
        ids = np.array([*ids_of(documents[doc_id]), 0], "<u4")
        assert list(doc_pieces.piece) == list(range(-(-len(ids) // 2048))) and set(
            doc_pieces.length[1:]
        ) <= {2048}
        assert [
            zlib.crc32(part) for part in np.split(ids, doc_pieces.start[1:])
        ] == list(doc_pieces.ids_crc32)


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer_path, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 15),
        (4, " a" * 16),
        (5, generate_text(3000, 5)),
    ]
    rows += [(None, "né"), (6, "x"), (6, "x")]
    pieces = packing.tokenize_into_pieces(
        with_conflicting_columns(table(spark, rows)), tokenizer_path, capacity=16
    )
    packed = packing.pack_pieces(with_conflicting_columns(pieces), capacity=16)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed).collect()
    }
    restored, expected = {}, {}
    for piece in packed.orderBy("piece").collect():
        restored.setdefault(piece.doc_id, []).extend(
            sequences[piece.sequence_id][piece.offset :][: piece.length]
        )
    for doc_id, text in rows:
        expected.setdefault(doc_id, []).extend([*ids_of(text), 0])
    assert restored == expected
    assert sorted(
        pieces.where("doc_id IN (3, 4)").select("doc_id", "start", "length").collect()
    ) == [
        (3, 0, 16),
        (4, 0, 1),
        (4, 1, 16),
    ]


def test_skewed_piece_length_is_ranked_in_groups(spark, tight_limits):
    pieces = spark.range(3000).selectExpr("if(id < 2000, 7, id % 20 + 1) AS length")
    packed = packing.pack_pieces(pieces, capacity=20).toPandas()
    assert len(packed) == 3000
    assert_contiguous(packed, 20)


def test_handles_empty_input_and_rejects_invalid_lengths(spark, tokenizer_path):
    assert (
        packing.pack_pieces(
            packing.tokenize_into_pieces(table(spark, []), tokenizer_path)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces have no length"):
        packing.pack_pieces(
            table(spark, [(5,), (21,), (None,)], "length int"), capacity=20
        )


@pytest.mark.parametrize("seed", range(4))
def test_plan_is_never_worse_than_best_fit(seed):
    histogram = np.bincount(
        np.random.default_rng(seed).integers(1, 2049, 1500), minlength=2049
    )
    assert (
        plan_packing(histogram, 2048).total()
        <= best_fit_decreasing(Counter(), histogram).total()
    )


def test_packing_of_equal_lengths_is_independent_of_partitioning(spark, tight_limits):
    rows = [(doc_id, 1 + doc_id % 3, {"part": 1}) for doc_id in range(200)] + [
        (None, 2, None)
    ] * 400
    pieces = table(spark, rows, "doc_id bigint, length int, notes map<string, int>")
    first, second = (
        sorted(
            packing.pack_pieces(df, 8)
            .select("sequence_id", "offset", "length", "doc_id")
            .collect()
        )
        for df in (pieces.coalesce(1), pieces.repartition(3))
    )
    assert first == second and Counter(row.doc_id for row in first) == Counter(
        row[0] for row in rows
    )
    ends = {(row.sequence_id, row.offset + row.length) for row in first}
    assert len({row[:2] for row in first}) == len(rows) and all(
        row[:2] in ends for row in first if row.offset
    )
