"""Detect benchmark passages in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are both fingerprinted with the minimum word n-gram hash of each sliding window.
The selection depends only on the words in the window, so a shared window yields the same fingerprint at the same
offset on both sides. Fingerprints are joined, and each hit is extended left and right to verify a full window.

A bounded-size Bloom filter removes nearly all corpus fingerprints before the join, with no false negatives.
There is no limit on the size of the benchmark.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline

from onwing.llm import texts
from onwing.llm.documents import DOCUMENT_KEY, apply_document_results, document_key
from onwing.llm.texts import HashedWords
from onwing.llm.workspace import MaterialisedTable, Workspace, materialise_result

WINDOW_WORDS = 10

# Digits, lower-case letters and all non-ASCII bytes.
_WORD_BYTES = texts.byte_class(
    [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]
)
# N-gram size as a fraction of the window. Longer n-grams give fewer spurious matches but more fingerprints.
_NGRAM_WINDOW_RATIO = 0.7
_FINGERPRINTS_SCHEMA = "array<struct<fingerprint:bigint,position:int,span:int,before:array<bigint>,after:array<bigint>>>"
# Sentinels for out-of-bounds positions. They differ so that a match cannot extend past either end of a text.
_BEYOND_ITEM, _BEYOND_DOCUMENT = 0, 1

_FILTER_BITS_PER_FINGERPRINT = 256
_MAX_FILTER_BITS = 1 << 27
_FILTER_SHIFTS = (0, 18, 36)


def measure_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` for each document row.

    ``items`` must have ``item_id`` and ``text`` columns. Words are runs of digits, ASCII letters and non-ASCII
    characters, with A-Z lower-cased. A window is ``window_words`` consecutive words of an item, or the whole item
    if it is shorter. A document word is a hit if it is part of a matching window. ``hit_spans`` lists the runs of
    hits as zero-based (start, stop) ranges, and ``item_ids`` lists the distinct items with a matching window.

    Null texts have no words, and items without words match nothing. An item with a null id produces hits but is
    omitted from ``item_ids``. Duplicate items count once, while duplicate documents each produce an output row.
    """
    scanned_df, overlaps = _find_overlaps(
        docs, items, window_words, id_column, text_column
    )
    return (
        scanned_df.select(DOCUMENT_KEY, "n_words")
        .join(overlaps.join_side, DOCUMENT_KEY, "left")
        .select(
            col(DOCUMENT_KEY)["id"].alias(id_column),
            "n_words",
            expr("coalesce(n_hit, 0L) AS n_hit"),
            expr("coalesce(hit_spans, array()) AS hit_spans"),
            expr("coalesce(item_ids, array()) AS item_ids"),
            expr("n_hit IS NOT NULL AS contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`measure_contamination` flags as contaminated, preserving all columns."""
    _, overlaps = _find_overlaps(docs, items, window_words, id_column, text_column)
    return apply_document_results(
        docs,
        document_key(id_column, text_column),
        overlaps,
        lambda df, overlap: df.where(overlap.isNull()),
    )


def get_ngram_size(span: int) -> int:
    return math.ceil(_NGRAM_WINDOW_RATIO * span)


def winnow(
    words: HashedWords, span: int, window_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and hashes of the rightmost minimum n-gram in each ``span``-word window in ``window_starts``."""
    ngrams = words.grams(get_ngram_size(span))
    min_hashes = ngrams.copy()
    min_offsets = np.zeros(len(ngrams), np.int32)
    for offset in range(1, span - get_ngram_size(span) + 1):
        min_offsets[:-offset] = np.maximum(
            min_offsets[:-offset],
            (ngrams[offset:] <= min_hashes[:-offset]) * np.int32(offset),
        )
        np.minimum(min_hashes[:-offset], ngrams[offset:], out=min_hashes[:-offset])
    starts = np.flatnonzero(window_starts)
    selected = np.zeros(len(ngrams), bool)
    selected[starts + min_offsets[starts]] = True
    positions = np.flatnonzero(selected)
    return positions, texts.mix64(ngrams[positions] + np.uint64(span))


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter that uses three bit slices of a fingerprint as its hash functions."""

    cells: np.ndarray

    @classmethod
    def of(cls, fingerprints: MaterialisedTable) -> _BloomFilter:
        target_bits = _FILTER_BITS_PER_FINGERPRINT * max(fingerprints.n_rows, 1)
        n_bits = min(_MAX_FILTER_BITS, 1 << target_bits.bit_length())
        probes = ", ".join(
            f"shiftrightunsigned(fingerprint, {shift}) & {n_bits - 1}"
            for shift in _FILTER_SHIFTS
        )
        bits_df = fingerprints.table.selectExpr(f"explode(array({probes})) AS bit")
        nonzero_cells = bits_df.groupBy(expr("bit DIV 64 AS cell")).agg(
            expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
        )
        nonzero_cells = nonzero_cells.toArrow()
        cells = np.zeros(n_bits // 64, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells)

    def passing(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the indices of the fingerprints that may be in the set."""
        indices = np.arange(len(fingerprints))
        for shift in _FILTER_SHIFTS:
            bits = (fingerprints.view(np.int64)[indices] >> shift) & (
                64 * len(self.cells) - 1
            )
            indices = indices[(self.cells[bits >> 6] >> (bits & 63)) & 1 == 1]
        return indices


def _build_fingerprint_lists(
    words: HashedWords,
    spans: Sequence[int],
    select_fn: Callable[[int], tuple[np.ndarray, np.ndarray]],
    sentinel: int,
) -> pa.Array:
    """Return each text's fingerprints for every window length, with the context words needed to extend a match."""
    records, text_indices_per_span = [], []
    for span in spans:
        positions, hashes = select_fn(span)
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        context_offsets = np.arange(span - get_ngram_size(span))
        records.append(
            texts.to_struct_array(
                fingerprint=hashes.view(np.int64),
                position=positions - words.bounds[text_indices],
                span=np.full(len(positions), span),
                before=_gather_context_words(
                    words,
                    text_indices,
                    positions[:, None] - 1 - context_offsets,
                    sentinel,
                ),
                after=_gather_context_words(
                    words,
                    text_indices,
                    positions[:, None] + get_ngram_size(span) + context_offsets,
                    sentinel,
                ),
            )
        )
        text_indices_per_span.append(text_indices)
    text_indices = np.concatenate(text_indices_per_span)
    list_offsets = texts.counts_to_offsets(
        np.bincount(text_indices, minlength=len(words.counts))
    )
    return texts.to_list_array(
        pa.concat_arrays(records).take(np.argsort(text_indices, kind="stable")),
        list_offsets,
    )


def _gather_context_words(
    words: HashedWords, text_indices: np.ndarray, positions: np.ndarray, sentinel: int
) -> pa.Array:
    in_bounds = (positions >= words.bounds[text_indices, None]) & (
        positions < words.bounds[text_indices + 1, None]
    )
    values = np.where(
        in_bounds,
        words.hashes.view(np.int64)[np.where(in_bounds, positions, 0)],
        sentinel,
    )
    return texts.to_list_array(
        values.ravel(), positions.shape[1] * np.arange(len(positions) + 1)
    )


def _fingerprint_items(items: DataFrame, window_words: int) -> DataFrame:
    def fingerprint_batch(batch: pa.Array) -> pa.Array:
        words = HashedWords.of(batch, _WORD_BYTES)
        item_span = np.repeat(np.minimum(words.counts, window_words), words.counts)
        window_fits = words.remaining() >= item_span
        spans = sorted({window_words, *item_span.tolist()})
        return _build_fingerprint_lists(
            words,
            spans,
            lambda n: winnow(words, n, window_fits & (item_span == n)),
            _BEYOND_ITEM,
        )

    fingerprints_col = texts.make_text_udf(
        items.sparkSession, fingerprint_batch, _FINGERPRINTS_SCHEMA
    )("text")
    exploded_df = items.select("item_id", fingerprints_col.alias("listed")).select(
        "item_id", inline("listed")
    )
    return exploded_df.selectExpr(
        "fingerprint",
        "item_id",
        "span item_span",
        "before item_before",
        "after item_after",
    )


def _scan(
    docs: DataFrame,
    item_fingerprints: MaterialisedTable,
    window_words: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``n_words`` and the fingerprints that pass the benchmark's Bloom filter."""
    spans = sorted(
        {
            window_words,
            *(
                span
                for (span,) in item_fingerprints.table.select("item_span")
                .distinct()
                .collect()
            ),
        }
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _BloomFilter.of(item_fingerprints)
    )

    def scan_batch(batch: pa.Array) -> pa.Array:
        words = HashedWords.of(batch, _WORD_BYTES)

        def select_candidates(span: int) -> tuple[np.ndarray, np.ndarray]:
            positions, hashes = winnow(words, span, words.remaining() >= span)
            candidate_indices = bloom_filter.value.passing(hashes)
            return positions[candidate_indices], hashes[candidate_indices]

        probes = _build_fingerprint_lists(
            words, spans, select_candidates, _BEYOND_DOCUMENT
        )
        return texts.to_struct_array(n_words=words.counts, probes=probes)

    scan_udf = texts.make_text_udf(
        docs.sparkSession,
        scan_batch,
        f"struct<n_words:bigint,probes:{_FINGERPRINTS_SCHEMA}>",
    )
    return docs.select(
        document_key(id_column, text_column), scan_udf(text_column).alias("scan")
    ).select(DOCUMENT_KEY, "scan.*")


def _find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    window_words: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, MaterialisedTable]:
    """Return the scanned rows and an overlap summary with one row per contaminated document."""
    if window_words < 1:
        raise ValueError("A window must have at least one word")
    with Workspace(docs.sparkSession) as workspace:
        item_fingerprints = workspace.store(
            _fingerprint_items(items, window_words).distinct()
        )
        scanned_df = materialise_result(
            _scan(docs, item_fingerprints, window_words, id_column, text_column)
        ).table
        hits_df = item_fingerprints.attach_to(
            scanned_df.select(DOCUMENT_KEY, inline("probes")),
            "fingerprint",
            [DOCUMENT_KEY, "position"],
        )
        return scanned_df, materialise_result(
            _summarise_overlaps(_extend_matches(hits_df))
        )


def _extend_matches(hits_df: DataFrame) -> DataFrame:
    """Extend each hit to its matching word range [start, stop), keeping ranges that cover at least a full window."""
    match_length_sql = "array_position(array_append(zip_with({0}, item_{0}, (own, other) -> own = other), false), false) - 1"
    matches_df = hits_df.withColumns(
        {
            "start": expr(f"position - ({match_length_sql.format('before')})"),
            "stop": expr(
                f"position + span - size(after) + {match_length_sql.format('after')}"
            ),
        }
    )
    return matches_df.where("stop - start >= span")


def _summarise_overlaps(matches_df: DataFrame) -> DataFrame:
    aggregated_df = matches_df.groupBy(DOCUMENT_KEY).agg(
        expr(
            "sort_array(array_distinct(flatten(collect_set(sequence(start, stop - 1))))) AS hit"
        ),
        expr("sort_array(collect_set(item_id)) AS item_ids"),
    )
    starts_sql = "filter(hit, (word, n) -> NOT get(hit, n - 1) <=> word - 1)"
    ends_sql = "filter(hit, (word, n) -> NOT get(hit, n + 1) <=> word + 1)"
    spans_sql = f"zip_with({starts_sql}, {ends_sql}, (low, high) -> named_struct('start', low, 'stop', high + 1))"
    return aggregated_df.selectExpr(
        DOCUMENT_KEY,
        "bigint(size(hit)) AS n_hit",
        f"{spans_sql} AS hit_spans",
        "item_ids",
    )
