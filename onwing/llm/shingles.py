"""Word shingling, MinHash signatures and similarity clustering for the texts within a single task."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from onwing.llm import texts
from onwing.llm.texts import HashedWords

_WORD_BYTES = texts.byte_class(set(range(256)) - set(b" \t\n\v\f\r"))
# Maximum number of cells of the set-by-shingle incidence matrix held in memory at once.
_MAX_MATRIX_CELLS = 1 << 22


def compute_shingle_sets(
    batch: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes in one flat array, along with the per-text offsets."""
    words = HashedWords.of(batch, _WORD_BYTES)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = words.grams(shingle_words)[
        texts.concat_ranges(words.bounds[:-1], counts)
    ]
    offsets = texts.counts_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return shingles[run_starts[:-1]], np.searchsorted(run_starts, offsets)


def sketch(batch: pa.Array, shingle_words: int, n_tokens: int) -> pa.Array:
    """Return each text's shingle count, shingle set hash, and ``n_tokens`` MinHash values truncated to 16 bits."""
    shingles, offsets = compute_shingle_sets(batch, shingle_words)
    hashes32 = shingles.astype(np.uint32)
    multipliers = texts.mix64(np.arange(1, n_tokens + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    tokens = np.stack(
        [
            texts.reduce_segments(np.minimum, hashes32 * multiplier, offsets)
            for multiplier in multipliers
        ],
        axis=1,
    )
    return texts.to_struct_array(
        n_shingles=np.diff(offsets),
        set_id=texts.reduce_segments(np.add, shingles, offsets).view(np.int64),
        tokens=texts.to_list_array(
            tokens.astype(np.int16).ravel(), n_tokens * np.arange(len(batch) + 1)
        ),
    )


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the updated union-find roots after merging the components of each pair ``(a[i], b[i])``."""
    roots = roots.copy()
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def cluster_by_token_agreement(
    tokens: np.ndarray, offsets: np.ndarray, min_agreement: int
) -> np.ndarray:
    """Cluster rows within each segment of ``offsets`` that agree on at least ``min_agreement`` tokens."""
    roots = np.arange(len(tokens))
    segment_ends = np.repeat(offsets[1:], np.diff(offsets))
    rows = np.arange(len(tokens))
    for distance in range(1, np.diff(offsets).max(initial=0)):
        rows = rows[rows + distance < segment_ends[rows]]
        candidates = rows[roots[rows] != roots[rows + distance]]
        matches = candidates[
            np.count_nonzero(
                tokens[candidates] == tokens[candidates + distance], axis=1
            )
            >= min_agreement
        ]
        roots = union_components(roots, matches, matches + distance)
    return roots


def cluster_by_jaccard(
    batch: pa.Array, shingle_words: int, threshold: Fraction
) -> np.ndarray:
    """Cluster non-empty texts whose full shingle sets meet the Jaccard threshold, using exact integer arithmetic."""
    shingles, offsets = compute_shingle_sets(batch, shingle_words)
    order = np.argsort(shingles)
    adjacent_equal = shingles[order[1:]] == shingles[order[:-1]]
    equals_previous = np.append(False, adjacent_equal)
    is_shared = equals_previous | np.append(adjacent_equal, False)
    rows = texts.owners(offsets)[order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    intersections = np.zeros((len(batch), len(batch)), np.int64)
    block_width = max(1, _MAX_MATRIX_CELLS // len(batch))
    for first_column in range(0, columns.max(initial=-1) + 1, block_width):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + block_width]
        )
        incidence = np.zeros(
            (len(batch), columns[stop - 1] + 1 - first_column), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - first_column] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    sizes = np.diff(offsets)
    is_similar = threshold.denominator * intersections >= threshold.numerator * (
        sizes[:, None] + sizes - intersections
    )
    return union_components(np.arange(len(batch)), *np.nonzero(np.triu(is_similar, 1)))
