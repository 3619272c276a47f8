"""Find word pairs at edit distance 1 by scanning sorted lists with a banded edit distance matrix.

Each query word is compared against an entire sorted list. Row ``i`` of the matrix depends only on the candidate's
first ``i`` characters, so the rows for the prefix shared with the previous candidate are reused. Only the three cells
around the diagonal can be within one edit. Once all three exceed that, no word with the current prefix can match, and
the scan skips them all. Queries are scanned in lockstep, each with its own cursor, so every operation is vectorized.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from onwing.llm import texts

_SCAN_BATCH_SIZE = 8192
_DISTANCE_CAP = 2
_NO_CHARACTER = _NO_WORD = -1


@dataclass(frozen=True)
class CodePoints:
    """Words stored as a flat array of Unicode code points, with per-word start offsets and lengths."""

    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> CodePoints:
        strings = words.to_pylist()
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        return cls(
            np.frombuffer("".join(strings).encode("utf-32-le"), "<i4"),
            texts.counts_to_offsets(lengths)[:-1],
            lengths,
        )

    def common_prefixes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix for each pair of word indices."""
        prefix_lengths = np.minimum(self.lengths[a], self.lengths[b])
        pair_ids = np.repeat(np.arange(len(a)), prefix_lengths)
        positions = texts.concat_ranges(0, prefix_lengths)
        is_mismatch = (
            self.values[self.starts[a][pair_ids] + positions]
            != self.values[self.starts[b][pair_ids] + positions]
        )
        np.minimum.at(prefix_lengths, pair_ids[is_mismatch], positions[is_mismatch])
        return prefix_lengths


@dataclass(frozen=True)
class FrontCodedLists:
    """Front-coded sorted lists of distinct words, with one entry per character after the prefix shared with the previous word.

    For each entry, ``rows`` holds its 1-based position in the word, ``completes`` holds the index of the word that ends
    there, if any, and ``skips`` points to the next entry whose word does not share the prefix ending there.
    """

    words: CodePoints
    characters: np.ndarray
    rows: np.ndarray
    completes: np.ndarray
    skips: np.ndarray
    list_of_word: np.ndarray
    first_entries: np.ndarray

    @classmethod
    def of(cls, words: CodePoints, list_offsets: np.ndarray) -> FrontCodedLists:
        """Front-code ``words``, split into lists at ``list_offsets``. Every list must be non-empty."""
        word_ids = np.arange(len(words.lengths))
        prefix_lengths = words.common_prefixes(word_ids, word_ids - 1)
        prefix_lengths[list_offsets[:-1]] = 0
        suffix_lengths = words.lengths - prefix_lengths
        entry_offsets = texts.counts_to_offsets(suffix_lengths)
        rows = np.append(texts.concat_ranges(prefix_lengths + 1, suffix_lengths), 0)
        completes = np.full(entry_offsets[-1], _NO_WORD)
        completes[entry_offsets[1:] - 1] = word_ids

        unresolved = np.arange(entry_offsets[-1])
        skips = unresolved + 1
        while len(unresolved := unresolved[rows[skips[unresolved]] > rows[unresolved]]):
            skips[unresolved] = skips[skips[unresolved]]
        characters = words.values[
            texts.concat_ranges(words.starts + prefix_lengths, suffix_lengths)
        ]
        return cls(
            words,
            characters,
            rows,
            completes,
            skips,
            texts.owners(list_offsets),
            entry_offsets[list_offsets],
        )

    def one_edit_from(self, query_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, match) pairs of word indices from the same list that differ by one substitution or insertion.

        Every word in a list must be the same length as that list's query words, or one character longer.
        """
        matches = [
            self._scan(query_ids[start : start + _SCAN_BATCH_SIZE])
            for start in range(0, len(query_ids), _SCAN_BATCH_SIZE)
        ]
        return tuple(np.concatenate([np.empty((2, 0), int), *matches], axis=1))

    def _scan(self, query_ids: np.ndarray) -> np.ndarray:
        # Each query has a slice of ``query_chars`` and the band arrays: index i holds character i (1-based) and matrix row i.
        lengths = self.words.lengths[query_ids]
        *_, buffer_size = offsets = texts.counts_to_offsets(lengths + 3)
        offsets, query_chars = offsets[:-1], np.full(
            buffer_size, _NO_CHARACTER, np.int32
        )
        query_chars[texts.concat_ranges(offsets + 1, lengths)] = self.words.values[
            texts.concat_ranges(self.words.starts[query_ids], lengths)
        ]
        band_left, band_middle, band_right = np.full(
            (3, buffer_size), _DISTANCE_CAP, np.uint8
        )
        band_middle[offsets], band_right[offsets] = 0, 1

        cursors, stops = (
            self.first_entries[self.list_of_word[query_ids] + step] for step in (0, 1)
        )
        matches = []
        while len(cursors):
            char = self.characters.take(cursors)
            row = self.rows.take(cursors)
            pos = offsets + row
            prev_pos = pos - 1
            prev_middle = band_middle.take(prev_pos)
            prev_right = band_right.take(prev_pos)
            left = np.minimum(
                band_left.take(prev_pos) + (char != query_chars.take(prev_pos)),
                prev_middle + 1,
            )
            middle = np.minimum(
                prev_middle + (char != query_chars.take(pos)),
                np.minimum(prev_right, left) + 1,
            )
            right = np.minimum(
                prev_right + (char != query_chars.take(pos + 1)), middle + 1
            )
            band_left[pos], band_middle[pos], band_right[pos] = left, middle, right

            viable = np.flatnonzero(
                np.minimum(np.minimum(left, middle), right) < _DISTANCE_CAP
            )
            terminal = viable[self.completes.take(cursors.take(viable)) != _NO_WORD]
            matched = terminal[
                np.where(
                    row[terminal] > self.words.lengths[query_ids[terminal]],
                    left[terminal],
                    middle[terminal],
                )
                == 1
            ]
            matches.append([query_ids[matched], self.completes[cursors[matched]]])

            next_cursors = self.skips.take(cursors)
            next_cursors[viable] = cursors.take(viable) + 1
            cursors, active = next_cursors, np.flatnonzero(next_cursors < stops)
            if len(active) < len(cursors):
                cursors, stops, offsets, query_ids = (
                    values.take(active)
                    for values in (cursors, stops, offsets, query_ids)
                )
        return np.concatenate(matches, axis=1)
