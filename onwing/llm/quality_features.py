"""Language-agnostic, document-level features that distinguish prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from onwing.llm import texts
from onwing.llm.texts import HashedWords

_WHITESPACE = string.whitespace.encode()
_WORD_BYTES = texts.byte_class(set(range(256)) - set(_WHITESPACE))
_LINE_BYTES = texts.byte_class(set(range(256)) - set(b"\r\n"))
_SENTENCE_END_BYTES = texts.byte_class(b".!?\"')")
_CHARACTER_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "stop_share": b".",
    "pause_share": b",;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "control_share": set(range(0x20)) - set(_WHITESPACE),
    "non_ascii_share": range(0x80, 0x100),
}
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_SHORT_LINE_BYTES = 30

FEATURES = (
    *_CHARACTER_CLASSES,
    "n_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_trigram_share",
    "mean_line_length",
    "short_line_share",
    "finished_line_share",
    "distinct_line_share",
)


def measure(batch: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per non-null text. Lengths are in bytes; ratios with a zero denominator are 0."""
    data, offsets = texts.flatten_bytes(batch)
    features = {
        name: _segment_mean(
            texts.translate_bytes(data, texts.byte_class(byte_values), bool), offsets
        )
        for name, byte_values in _CHARACTER_CLASSES.items()
    }
    features |= _compute_word_features(
        HashedWords.of(batch, _WORD_BYTES)
    ) | _compute_line_features(data, offsets)
    return np.stack([features[name] for name in FEATURES], axis=1).astype(np.float32)


def _compute_word_features(words: HashedWords) -> dict[str, np.ndarray]:
    distinct_share, top_share = _compute_diversity(words.hashes, words.bounds)
    equals_next = (words.hashes == np.roll(words.hashes, -1)) & (words.remaining() > 1)
    return {
        "n_words": words.counts,
        "mean_word_length": _segment_mean(words.lengths, words.bounds),
        "short_word_share": _segment_mean(
            words.lengths <= _SHORT_WORD_BYTES, words.bounds
        ),
        "long_word_share": _segment_mean(
            words.lengths >= _LONG_WORD_BYTES, words.bounds
        ),
        "distinct_word_share": distinct_share,
        "top_word_share": top_share,
        "doubled_word_share": _segment_mean(equals_next, words.bounds),
        "distinct_trigram_share": _compute_diversity(words.grams(3), words.bounds)[0],
    }


def _compute_line_features(
    data: np.ndarray, text_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    starts, lengths = texts.find_runs(
        texts.translate_bytes(data, _LINE_BYTES, bool), text_offsets
    )
    offsets = np.searchsorted(starts, text_offsets)
    return {
        "mean_line_length": _segment_mean(lengths, offsets),
        "short_line_share": _segment_mean(lengths <= _SHORT_LINE_BYTES, offsets),
        "finished_line_share": _segment_mean(
            texts.translate_bytes(
                data[starts + lengths - 1], _SENTENCE_END_BYTES, bool
            ),
            offsets,
        ),
        "distinct_line_share": _compute_diversity(
            texts.hash_runs(data, starts, lengths), offsets
        )[0],
    }


def _segment_mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return texts.reduce_segments(np.add, values, offsets) / np.maximum(
        np.diff(offsets), 1
    )


def _compute_diversity(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's fraction of distinct hashes and the relative frequency of its most common hash."""
    segment_bits = np.uint64(len(offsets).bit_length())
    keys = np.sort(
        (texts.owners(offsets).astype(np.uint64) << (np.uint64(64) - segment_bits))
        | (hashes >> segment_bits)
    )
    is_run_start = np.ones(len(keys) + 1, bool)
    is_run_start[1:-1] = keys[1:] != keys[:-1]
    run_starts = np.flatnonzero(is_run_start)
    distinct_offsets = np.searchsorted(run_starts, offsets)
    sizes = np.maximum(np.diff(offsets), 1)
    return (
        np.diff(distinct_offsets) / sizes,
        texts.reduce_segments(np.maximum, np.diff(run_starts), distinct_offsets)
        / sizes,
    )
