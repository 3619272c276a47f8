"""Vectorised sums over all segmentations of words into vocabulary pieces, for words of any length.

Each word is split into short chunks (``legs``), whose boundaries a piece may span. An entry point (``post``) is a
position at which a segmentation can enter a chunk. The forward algorithm sums the paths from each entry point to
the entry points of later chunks, for all chunks of all words at once. These transitions (``crossings``) are then
combined in log space, which avoids underflow without pruning any segmentation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from onwing.llm import texts

WORD_START = b" "

# Chunk size. A product of this many piece probabilities does not underflow a double, provided none is below 1e-10.
_LEG_BYTES = 28
# Maximum number of lattices (entry points times languages) held in memory at once.
_BLOCK_CELLS = 1 << 15


class WordBuffer(NamedTuple):
    """Words stored as non-empty slices of a byte array."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class _Arcs(NamedTuple):
    """Lattice arcs spanning byte offsets ``[start, stop)``: the entry points with a match, and the matched piece ids."""

    start: int
    stop: int
    posts: np.ndarray
    pieces: np.ndarray


class PieceTrie:
    """A vocabulary trie. Nodes are numbered breadth-first, so a child's id is the rank of its bit in the edge bitmap.

    Words are prefixed with ``WORD_START`` before segmentation. Every byte of a word must be a piece and non-zero.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted(set(pieces))
        prefixes = {
            piece[:length] for piece in self.pieces for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        edges = np.array(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix],
            np.uint64,
        )
        self._edge_bits = np.zeros(4 * len(nodes), np.uint64)
        np.bitwise_or.at(self._edge_bits, edges >> 6, np.uint64(1) << (edges & 63))
        self._edges_through = np.cumsum(
            np.bitwise_count(self._edge_bits), dtype=np.int64
        )
        self._piece_at = np.full(len(nodes), -1, np.int64)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def log_likelihoods(
        self, words: WordBuffer, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over segmentations, for each column of ``probabilities``."""
        layout = _LatticeLayout(self, words)
        return layout.chained(layout.firsts, *layout.crossings(probabilities))[
            layout.lasts
        ]

    def expected_counts(
        self, words: WordBuffer, counts: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighting the words by ``counts``."""
        layout = _LatticeLayout(self, words)
        expected = np.zeros(len(probabilities))
        origins, targets, log_weights, chunk_ids = layout.crossings(
            probabilities[:, None]
        )
        log_alpha = layout.chained(
            layout.firsts, origins, targets, log_weights, chunk_ids
        )[:, 0]
        log_beta = layout.chained(
            layout.lasts, targets, origins, log_weights, -chunk_ids
        )[:, 0]
        log_alpha -= log_alpha[layout.lasts][layout.words]
        for block in layout.blocks(probabilities[:, None]):
            alpha = block.totals[:, :, 0]
            beta = np.zeros(block.totals.shape[:2])
            origins = block.origins
            beta[block.exits] = counts[layout.words[origins]] * np.exp(
                log_alpha[origins] + log_beta[block.targets]
            )
            for start, stop, entry_idx, piece_ids in reversed(block.arcs):
                arc_beta = probabilities[piece_ids] * beta[stop, entry_idx]
                beta[start, entry_idx] += arc_beta
                np.add.at(expected, piece_ids, alpha[start, entry_idx] * arc_beta)
        return expected

    def arcs(
        self, data: np.ndarray, positions: np.ndarray, n_starts: np.ndarray
    ) -> Iterator[_Arcs]:
        """Yield arcs for all pieces that start in the first ``n_starts`` bytes at each position, ordered by start."""
        for start in range(n_starts.max(initial=0)):
            entry_idx = np.flatnonzero(n_starts > start)
            nodes = np.zeros(len(entry_idx), np.int64)
            stop = start
            while len(entry_idx):
                next_bytes = data[stop:].take(positions.take(entry_idx))
                bitmap_idx = 4 * nodes + (next_bytes >> 6)
                shifted_bits = self._edge_bits.take(bitmap_idx) >> (next_bytes & 63)
                active = np.flatnonzero((shifted_bits & 1).astype(bool))
                nodes = (
                    self._edges_through.take(bitmap_idx)
                    + 1
                    - np.bitwise_count(shifted_bits)
                ).take(active)
                entry_idx, stop = entry_idx.take(active), stop + 1
                piece_ids = self._piece_at.take(nodes)
                if len(matches := np.flatnonzero(piece_ids >= 0)):
                    yield _Arcs(
                        start, stop, entry_idx.take(matches), piece_ids.take(matches)
                    )


class _LatticeBlock(NamedTuple):
    """Lattices for a block of entry points: forward weights per byte offset, and the indices where paths exit a chunk."""

    arcs: list[_Arcs]
    totals: np.ndarray
    exits: tuple[np.ndarray, np.ndarray]
    origins: np.ndarray
    targets: np.ndarray


class _LatticeLayout:
    """Concatenated words, each between ``WORD_START`` and a zero byte. ``places`` holds the entry point positions."""

    def __init__(self, trie: PieceTrie, words: WordBuffer):
        offsets = texts.counts_to_offsets(words.lengths + 2)
        starts, ends = offsets[:-1], offsets[1:] - 1
        self.trie = trie
        self.data = np.zeros(offsets[-1], np.uint8)
        self.data[starts] = ord(WORD_START)
        self.data[texts.concat_ranges(starts + 1, words.lengths)] = words.data[
            texts.concat_ranges(words.starts, words.lengths)
        ]

        is_entry = np.zeros(len(self.data), bool)
        is_entry[starts] = is_entry[ends] = True
        n_inner_chunks = words.lengths // _LEG_BYTES
        chunk_starts = np.repeat(
            starts, n_inner_chunks
        ) + _LEG_BYTES * texts.concat_ranges(0, n_inner_chunks)
        for arcs in trie.arcs(
            self.data, chunk_starts, np.full(len(chunk_starts), _LEG_BYTES)
        ):
            if arcs.stop >= _LEG_BYTES:
                is_entry[chunk_starts[arcs.posts] + arcs.stop] = True
        self.places = np.flatnonzero(is_entry)
        self.post_at = np.cumsum(is_entry, dtype=np.int32) - 1
        self.firsts, self.lasts = self.post_at[starts], self.post_at[ends]
        self.words = np.repeat(np.arange(len(starts)), self.lasts - self.firsts + 1)
        self.legs, offset_in_chunk = np.divmod(
            self.places - starts[self.words], _LEG_BYTES
        )
        self.left_in_leg = np.minimum(
            _LEG_BYTES - offset_in_chunk, ends[self.words] - self.places
        )

    def blocks(self, probabilities: np.ndarray) -> Iterator[_LatticeBlock]:
        """Run the forward algorithm from every entry point except word ends, batched by bytes left in the chunk."""
        order = np.argsort(self.left_in_leg.astype(np.uint8), kind="stable")[
            len(self.lasts) :
        ]
        block_size = max(1, _BLOCK_CELLS // probabilities.shape[1])
        for block_start in range(0, len(order), block_size):
            entries = order[block_start : block_start + block_size]
            positions = self.places[entries]
            bytes_left = self.left_in_leg[entries]
            arcs = list(self.trie.arcs(self.data, positions, bytes_left))
            alpha = np.zeros(
                (
                    max(arc.stop for arc in arcs) + 1,
                    len(entries),
                    probabilities.shape[1],
                )
            )
            alpha[0] = 1
            for start, stop, entry_idx, piece_ids in arcs:
                arc_alpha = alpha[start].take(entry_idx, axis=0) * probabilities.take(
                    piece_ids, axis=0
                )
                alpha[stop, entry_idx] = alpha[stop].take(entry_idx, axis=0) + arc_alpha
            offsets, entry_idx = exits = np.nonzero(
                (np.arange(len(alpha))[:, None] >= bytes_left) & (alpha[:, :, 0] > 0)
            )
            yield _LatticeBlock(
                arcs,
                alpha,
                exits,
                entries[entry_idx],
                self.post_at[positions[entry_idx] + offsets],
            )

    def crossings(self, probabilities: np.ndarray) -> list[np.ndarray]:
        """Return the origin and target entry points, log weights and chunk index of every transition out of a chunk."""
        transitions = [(self.firsts[:0], self.lasts[:0], probabilities[:0])]
        transitions += [
            (b.origins, b.targets, np.log(b.totals[b.exits]))
            for b in self.blocks(probabilities)
        ]
        origins, targets, log_weights = map(np.concatenate, zip(*transitions))
        return [origins, targets, log_weights, self.legs[origins]]

    def chained(
        self,
        sources: np.ndarray,
        origins: np.ndarray,
        targets: np.ndarray,
        log_weights: np.ndarray,
        levels: np.ndarray,
    ) -> np.ndarray:
        """Return the log total weight of all paths from a source to each entry point, applying transitions by level."""
        log_totals = np.full((len(self.places), log_weights.shape[1]), -np.inf)
        log_totals[sources] = 0
        order = np.argsort(levels, kind="stable")
        origins = origins[order]
        targets = targets[order]
        log_weights = log_weights[order]
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(levels[order])) + 1, len(order)]
        ):
            np.logaddexp.at(
                log_totals,
                targets[start:stop],
                log_totals[origins[start:stop]] + log_weights[start:stop],
            )
        return log_totals
