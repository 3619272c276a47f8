"""Bin packing over a length histogram using the Gilmore-Gomory configuration linear program (LP).

A pattern is a multiset of lengths that fits in one bin. The LP chooses a usage count for each pattern so that
the demand for every length is met with the minimum number of bins.

The LP is solved with multiplicative weight updates. Each length has a weight, and a pattern's usage is
proportional to the product of its items' weights. A weight increases while its length is under-covered and
decreases while it is over-covered. The log-weights are the dual prices scaled by an inverse temperature
(sharpness), which is raised until only the best patterns are used. New patterns come from column generation,
using a knapsack dynamic program over the prices.

The fractional solution is rounded to integer counts and the process repeats on the remaining items. Best-fit
decreasing packs whatever is left. The cost depends only on the capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np

# (length, copies) pairs, sorted by descending length.
Pattern = tuple[tuple[int, int], ...]

_SHARPNESS_SCHEDULE = np.geomspace(30, 6000, 24)
_UPDATES_PER_ROUND = 12
_KNAPSACKS_PER_ROUND = 6
_KNAPSACK_PIECES = 96
_MAX_PATTERNS = 20_000
_ROUNDING_PASSES = 4
# Clip log-usage to this range to prevent overflow and underflow.
_LOG_RANGE = 300.0


def plan_packing(histogram: np.ndarray, capacity: int) -> Counter[Pattern]:
    """Return bin counts per pattern that pack exactly ``histogram[length]`` items of each length up to ``capacity``."""
    rng = np.random.default_rng(0)
    remaining = np.pad(histogram.astype(np.int64), (0, capacity + 1 - len(histogram)))
    lower_bound = -(-int(remaining @ np.arange(capacity + 1)) // capacity)
    fixed = Counter()
    best = None
    greedy = best_fit_decreasing(Counter(), remaining)
    for _ in range(_ROUNDING_PASSES):
        if not remaining.any() or (best is not None and best.total() == lower_bound):
            break
        patterns, usage = solve(remaining, rng)
        # Rounding down is safe, but carrying fractional parts across patterns leaves far fewer items unpacked.
        for rounded_usage in (
            np.floor(usage),
            np.diff(np.floor(np.cumsum(usage)), prepend=0),
        ):
            applied, residual = _apply_patterns(patterns, rounded_usage, remaining)
            candidate = best_fit_decreasing(fixed + applied, residual)
            best = (
                candidate if best is None or candidate.total() <= best.total() else best
            )
        fixed, remaining = fixed + applied, residual
    # With few items per length, rounding error can make the LP solution worse than the greedy one.
    return min(best or fixed, greedy, key=Counter.total)


@dataclass(frozen=True)
class PatternBatch:
    """Patterns stored as parallel arrays with one entry per item: its pattern index (ascending) and its length."""

    numbers: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, patterns: list[Pattern]) -> PatternBatch:
        entries = np.array(
            [
                (index, *entry)
                for index, pattern in enumerate(patterns)
                for entry in pattern
            ]
        )
        return cls(*np.repeat(entries[:, :2], entries[:, 2], axis=0).T)

    def __len__(self) -> int:
        return int(self.numbers[-1]) + 1 if len(self.numbers) else 0

    def __getitem__(self, index: int) -> Pattern:
        start, stop = np.searchsorted(self.numbers, [index, index + 1])
        return tuple(
            sorted(Counter(self.lengths[start:stop].tolist()).items(), reverse=True)
        )

    def __add__(self, other: PatternBatch) -> PatternBatch:
        return PatternBatch(
            np.append(self.numbers, other.numbers + len(self)),
            np.append(self.lengths, other.lengths),
        )

    def totals(self, value_by_length: np.ndarray) -> np.ndarray:
        return np.bincount(self.numbers, value_by_length.take(self.lengths))

    def coverage(self, usage: np.ndarray, capacity: int) -> np.ndarray:
        return np.bincount(self.lengths, usage.take(self.numbers), capacity + 1)

    def where(self, mask: np.ndarray) -> PatternBatch:
        item_mask = mask[self.numbers]
        return PatternBatch(
            (np.cumsum(mask) - 1)[self.numbers[item_mask]], self.lengths[item_mask]
        )


def solve(
    histogram: np.ndarray, rng: np.random.Generator
) -> tuple[PatternBatch, np.ndarray]:
    """Return patterns and fractional usage counts covering a non-empty histogram whose last index is the capacity."""
    capacity = len(histogram) - 1
    has_demand = histogram > 0
    length_hashes = rng.integers(1 << 36, size=capacity + 1).astype(float)
    # The initial patterns are never pruned, so an exact cover of the histogram always exists.
    feasible = patterns = PatternBatch.of(
        list(best_fit_decreasing(Counter(), histogram))
    )
    log_scale = np.log(histogram[has_demand].mean() / 20)
    prices = np.arange(capacity + 1) / capacity

    for sharpness in _SHARPNESS_SCHEDULE:
        for anchors in np.array_split(
            rng.permutation(np.flatnonzero(has_demand)), _KNAPSACKS_PER_ROUND
        ):
            candidates = price_patterns(anchors, _sample_pieces(histogram, rng), prices)
            patterns += candidates.where(
                sharpness * (candidates.totals(prices) - 1) > -2
            )
        first_seen = np.zeros(len(patterns), bool)
        first_seen[np.unique(patterns.totals(length_hashes), return_index=True)[1]] = (
            True
        )
        patterns = patterns.where(first_seen)

        sizes = patterns.totals(np.ones(capacity + 1))
        for _ in range(
            _UPDATES_PER_ROUND * (8 if sharpness == _SHARPNESS_SCHEDULE[-1] else 1)
        ):
            usage = np.exp(
                log_scale
                + np.clip(
                    sharpness * (patterns.totals(prices) - 1), -_LOG_RANGE, _LOG_RANGE
                )
            )
            coverage = patterns.coverage(usage, capacity)[has_demand]
            # All prices in a pattern are updated simultaneously, so damp each step by the mean pattern size.
            step_sizes = (
                coverage / patterns.coverage(usage * sizes, capacity)[has_demand]
            )
            prices[has_demand] += (
                step_sizes * np.log(histogram[has_demand] / coverage) / sharpness
            )

        importance = usage * patterns.totals(1 / np.maximum(histogram, 1))
        keep_mask = importance >= max(
            1e-4, np.sort(importance)[-min(_MAX_PATTERNS, len(importance))]
        )
        keep_mask[: len(feasible)] = True
        patterns = patterns.where(keep_mask)
        usage = usage[keep_mask]
    return patterns, usage


def price_patterns(
    anchors: np.ndarray, item_lengths: np.ndarray, prices: np.ndarray
) -> PatternBatch:
    """Return the highest-priced pattern for each anchor length plus a subset of the items, using one 0/1 knapsack table."""
    best = np.zeros(len(prices))
    decisions = np.zeros((len(item_lengths), len(prices)), bool)
    for row, length in zip(decisions, item_lengths.tolist()):
        with_item = best[:-length] + prices[length]
        np.greater(with_item, best[length:], out=row[length:])
        np.maximum(with_item, best[length:], out=best[length:])
    free_space = len(prices) - 1 - anchors
    selected = np.ones((len(item_lengths) + 1, len(anchors)), bool)
    for i in reversed(range(len(item_lengths))):
        selected[i] = decisions[i, free_space]
        free_space = free_space - item_lengths[i] * selected[i]
    pattern_idx, item_idx = np.nonzero(selected.T)
    return PatternBatch(
        pattern_idx,
        np.where(
            item_idx < len(item_lengths),
            item_lengths.take(item_idx, mode="clip"),
            anchors[pattern_idx],
        ),
    )


def _sample_pieces(histogram: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample item lengths. A knapsack over all items would fill every pattern with the same few high-priced lengths."""
    lengths = np.flatnonzero(histogram)
    weights = np.sqrt(histogram[lengths])
    counts = rng.multinomial(_KNAPSACK_PIECES, weights / weights.sum())
    return np.repeat(lengths, np.minimum(counts, histogram[lengths]))


def _apply_patterns(
    patterns: PatternBatch, usage: np.ndarray, histogram: np.ndarray
) -> tuple[Counter[Pattern], np.ndarray]:
    """Apply each pattern up to its usage count, longest items first. Return the bins and the residual histogram."""
    residual, applied = histogram.tolist(), Counter()
    for pattern, requested in sorted(
        ((patterns[n], int(usage[n])) for n in np.flatnonzero(usage)), reverse=True
    ):
        if count := min(
            requested, *(residual[length] // copies for length, copies in pattern)
        ):
            applied[pattern] += count
            for length, copies in pattern:
                residual[length] -= count * copies
    return applied, np.array(residual)


def best_fit_decreasing(
    bins: Counter[Pattern], histogram: np.ndarray
) -> Counter[Pattern]:
    """Add the histogram's items to ``bins``, longest first, placing each in the fullest bin it fits or in a new bin."""
    capacity = len(histogram) - 1
    bins_by_free_space: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    free_space_bitset = 0

    def add_bins(pattern: Pattern, count: int, free_space: int) -> None:
        nonlocal free_space_bitset
        if count:
            bins_by_free_space[free_space].append((pattern, count))
            free_space_bitset |= 1 << free_space

    add_bins((), int(histogram.sum()), capacity)
    for pattern, count in bins.items():
        add_bins(
            pattern,
            count,
            capacity - sum(length * copies for length, copies in pattern),
        )
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            candidate_bits = free_space_bitset >> length
            free_space = length + (candidate_bits & -candidate_bits).bit_length() - 1
            pattern, count = bins_by_free_space[free_space].pop()
            free_space_bitset ^= (
                0 if bins_by_free_space[free_space] else 1 << free_space
            )
            copies = min(free_space // length, remaining)
            bins_used = min(count, remaining // copies)
            add_bins(pattern, count - bins_used, free_space)
            add_bins(
                (*pattern, (length, copies)), bins_used, free_space - copies * length
            )
            remaining -= bins_used * copies

    packed = Counter()
    for pattern, count in (
        entry
        for entries in bins_by_free_space.values()
        for entry in entries
        if entry[0]
    ):
        packed[tuple(sorted(pattern, reverse=True))] += count
    return packed
