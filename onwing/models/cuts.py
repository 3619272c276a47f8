"""Vectorized search for the split that most reduces squared error in each of many tree nodes.

Label statistics (``tallies``) are packed into complex numbers: the real part is the total row weight and the
imaginary part is the weighted label sum, so a single scatter-add updates both.

Every search breaks ties by the first feature, then the lowest threshold. A node therefore gets the same split
whether its rows are in one task or distributed across many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np

from onwing.models.passes import (
    BlockStore,
    LocalBlockStore,
    MaxAccumulator,
    PassAggregates,
)

# Sentinel gains: no candidate feature has a valid split, or the node's labels are constant.
NO_CUT, EQUAL_LABELS = -1.0, -2.0

# Base number of cells into which the next pass divides an interval that may contain a better split.
_CELLS_PER_SPAN = 64
# Passes with few intervals multiply the cell count by up to this factor, leaving fewer cells to refine.
_MOST_FINENESS = 16
_SPANS_PER_PASS = 16_384
_ROUNDING_SLACK = 1e-9
# Approximate number of histogram bins searched per batch, so that the working arrays fit in the CPU cache.
_BINS_TOGETHER = 16_384
# Minimum rows per node at which sorting by node is cheaper than a scatter operation for every feature.
_ROWS_PER_RUN = 16


@dataclass(frozen=True)
class Columns:
    """Feature values in columnar layout, one contiguous array row per feature. Integer values are bin indices."""

    values: np.ndarray

    @cached_property
    def ranks(self) -> np.ndarray:
        """Small integer ranks that preserve each feature's order and can be sorted in linear time."""
        if self.values.dtype.kind == "u":
            return self.values
        return np.array(
            [np.unique_inverse(column).inverse_indices for column in self.values],
            np.uint32,
        )


class NodeMembers(NamedTuple):
    """Rows assigned to open nodes, with one entry per row and tree. ``slots`` holds zero-based node indices."""

    columns: Columns
    rows: np.ndarray
    slots: np.ndarray
    tallies: np.ndarray

    @property
    def labels(self) -> np.ndarray:
        return self.tallies.imag / self.tallies.real

    def cells(self, feature_by_slot: np.ndarray) -> np.ndarray:
        """Return each member's flat index into the columns for the feature selected for its node."""
        return (feature_by_slot.astype(np.intp) * self.columns.values.shape[1]).take(
            self.slots
        ) + self.rows


@dataclass(frozen=True)
class OpenNodes:
    """A batch of nodes to split, with a function that extracts their members from each block in the store."""

    holder: BlockStore
    members_of: Callable[[object], Iterable[NodeMembers]]
    count: int
    min_leaf: int

    def add_up(
        self,
        aggregate_fn: Callable[[Iterable[NodeMembers]], PassAggregates],
        n_bytes: int,
        finalize_fn: Callable | None = None,
    ):
        members_of = self.members_of
        return self.holder.add_up(
            lambda block: aggregate_fn(members_of(block)), n_bytes, finalize_fn
        )


class Splits(NamedTuple):
    """Each node's best split, its reduction in squared error (negative if no split), and its children's statistics."""

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def children(self, split_idx: np.ndarray) -> np.ndarray:
        """Return the interleaved left and right child statistics of the selected splits."""
        return np.column_stack([self.left[split_idx], self.right[split_idx]]).ravel()

    def unless_equal(self, label_ranges: np.ndarray) -> Splits:
        return self._replace(
            gain=np.where(_is_non_constant(label_ranges), self.gain, EQUAL_LABELS)
        )


def find_histogram_splits(
    histograms: np.ndarray, inputs: np.ndarray, min_leaf: int
) -> Splits:
    """Find the best splits in histograms indexed by (node, position in ``inputs``, bin). Thresholds are last left bins."""
    inputs, batch_size = np.broadcast_to(inputs, histograms.shape[:2]), max(
        1, _BINS_TOGETHER // histograms[0].size
    )
    batches = [
        slice(start, start + batch_size)
        for start in range(0, len(histograms), batch_size)
    ]
    batch_splits = [
        _find_bin_splits(histograms[batch], inputs[batch], min_leaf)
        for batch in batches
    ]
    return Splits(*map(np.concatenate, zip(*batch_splits)))


def _find_bin_splits(
    histograms: np.ndarray, inputs: np.ndarray, min_leaf: int
) -> Splits:
    nodes = np.arange(len(histograms))
    left = histograms.cumsum(axis=-1)
    total = left[:, :1, -1:]
    gains = _compute_split_gains(left, total.real, _mean_label(total), min_leaf)
    feature_pos, last_left_bin = np.divmod(
        gains.reshape(len(nodes), -1).argmax(axis=1), histograms.shape[-1]
    )
    best_idx = nodes, feature_pos, last_left_bin
    return _cuts(
        inputs[nodes, feature_pos],
        last_left_bin,
        gains[best_idx],
        left[best_idx],
        left[nodes, feature_pos, -1],
    )


def find_best_splits(
    nodes: OpenNodes, inputs: np.ndarray, n_bins: int | None
) -> Splits:
    """Find each node's best split over its candidate features in ``inputs``. Nodes with constant labels get no split.

    Without ``n_bins`` the features are raw values, and every midpoint between adjacent values is a candidate.
    """
    if isinstance(nodes.holder, LocalBlockStore):
        (members,) = nodes.members_of(nodes.holder.item)
        if not n_bins or n_bins * nodes.count > len(members.rows):
            return _find_splits_by_sorting(members, inputs, nodes.min_leaf)
    if not n_bins:
        return _find_splits_by_refinement(nodes, inputs)

    def select_splits(sums: PassAggregates, min_leaf: int = nodes.min_leaf) -> Splits:
        return find_histogram_splits(sums[0], inputs, min_leaf).unless_equal(
            sums[1].values
        )

    return nodes.add_up(
        partial(_build_histograms, inputs, n_bins),
        16 * inputs.size * n_bins,
        select_splits,
    )


def find_random_splits(nodes: OpenNodes, fractions: np.ndarray) -> Splits:
    """Find each node's best split from one threshold per feature, placed at the given fraction of its value range."""
    ranges, total = nodes.add_up(
        partial(_compute_node_ranges, *fractions.shape), 16 * fractions.size
    )
    thresholds = _interpolate_threshold(
        -ranges.values[:-1, 0], ranges.values[:-1, 1], fractions
    )
    (left,) = nodes.add_up(
        partial(_compute_left_stats, thresholds), 16 * fractions.size
    )
    gains = _compute_split_gains(left, total.real, _mean_label(total), nodes.min_leaf)
    best_idx = gains.argmax(axis=0), np.arange(nodes.count)
    return _cuts(
        best_idx[0], thresholds[best_idx], gains[best_idx], left[best_idx], total
    ).unless_equal(ranges.values[-1])


def _mean_label(stats: np.ndarray) -> np.ndarray:
    return stats.imag / np.maximum(stats.real, 1)


def _compute_split_gains(
    left: np.ndarray, n_rows: np.ndarray, mean: np.ndarray, min_leaf: int
) -> np.ndarray:
    """Return each split's per-row reduction in squared error, or ``NO_CUT`` where a child would be too small."""
    n_left = np.ascontiguousarray(left.real)
    n_right = n_rows - n_left
    gains = left.imag - n_left * mean
    gains *= gains
    too_small = (n_left < max(min_leaf, 1)) | (n_right < max(min_leaf, 1))
    n_right *= n_left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains /= n_right
    np.putmask(gains, too_small, NO_CUT)
    return gains


def _cuts(
    feature: np.ndarray,
    threshold: np.ndarray,
    gain_per_row: np.ndarray,
    left: np.ndarray,
    total: np.ndarray,
) -> Splits:
    return Splits(
        feature,
        threshold,
        np.where(gain_per_row < 0, NO_CUT, gain_per_row * total.real),
        left,
        total - left,
    )


def _interpolate_threshold(
    low: np.ndarray, high: np.ndarray, fraction: np.ndarray | float = 0.5
) -> np.ndarray:
    """Return a threshold that separates two values, even if they are adjacent doubles."""
    threshold = low + fraction * (high - low)
    return np.where(threshold < high, threshold, low)


def _init_ranges(*shape: int) -> np.ndarray:
    """Create empty ranges, stored as (max of negated values, max of values) along the second-to-last axis."""
    return np.full((*shape[:-1], 2, shape[-1]), -np.inf)


def _update_ranges(ranges: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    np.maximum.at(ranges[0], indices, -values)
    np.maximum.at(ranges[1], indices, values)


def _is_non_constant(ranges: np.ndarray) -> np.ndarray:
    return ranges[1] > -ranges[0]


def _group_by_node(
    members: NodeMembers,
) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Return the order that sorts members by node, with each run's slot and start offset, or None if runs are short."""
    if len(members.slots) == 0 or len(members.slots) < _ROWS_PER_RUN * (
        np.ptp(members.slots) + 1
    ):
        return None
    min_slot = members.slots.min()
    sizes = np.bincount(relative_slots := members.slots - min_slot)
    non_empty = np.flatnonzero(sizes)
    return (
        np.lexsort(_radix_sort_keys(relative_slots)),
        min_slot + non_empty,
        (sizes.cumsum() - sizes)[non_empty],
    )


def _compute_node_ranges(
    n_inputs: int, n_nodes: int, groups: Iterable[NodeMembers]
) -> PassAggregates:
    """Compute each node's value ranges (every feature, then the label) and its label statistics."""
    ranges = _init_ranges(n_inputs + 1, n_nodes)
    totals = np.zeros(n_nodes, complex)
    for members in groups:
        np.add.at(totals, members.slots, members.tallies)
        _update_ranges(ranges[-1], members.slots, members.labels)
        if runs := _group_by_node(members):
            order, slots, starts = runs
            values = members.columns.values[:n_inputs].take(
                members.rows.take(order), axis=1
            )
            mins, maxs = (
                ufunc.reduceat(values, starts, axis=1).astype(float)
                for ufunc in (np.minimum, np.maximum)
            )
            ranges[:-1, :, slots] = np.maximum(
                ranges[:-1, :, slots], np.stack([-mins, maxs], axis=1)
            )
            continue
        for feature_ranges, column in zip(ranges[:-1], members.columns.values):
            _update_ranges(
                feature_ranges,
                members.slots,
                column.take(members.rows).astype(float, copy=False),
            )
    return [MaxAccumulator(ranges), totals]


def _compute_left_stats(
    thresholds: np.ndarray, groups: Iterable[NodeMembers]
) -> PassAggregates:
    child_stats = np.zeros((len(thresholds), 2 * thresholds.shape[1]), complex)
    for members in groups:
        if runs := _group_by_node(members):
            order, slots, starts = runs
            values = members.columns.values.take(members.rows.take(order), axis=1)
            run_thresholds = thresholds[:, slots].astype(values.dtype)
            goes_left = values <= run_thresholds.repeat(
                np.diff(starts, append=len(order)), axis=1
            )
            weights, sums = members.tallies.real[order], members.tallies.imag[order]
            for feature_stats, left_mask in zip(child_stats, goes_left):
                left_mask = left_mask.astype(float)
                left_weights, left_sums = (
                    np.add.reduceat(left_mask * component, starts)
                    for component in (weights, sums)
                )
                feature_stats[2 * slots] += left_weights + 1j * left_sums
            continue
        left_idx = 2 * members.slots
        for feature_stats, feature_thresholds, column in zip(
            child_stats, thresholds, members.columns.values
        ):
            np.add.at(
                feature_stats,
                left_idx
                + (column.take(members.rows) > feature_thresholds.take(members.slots)),
                members.tallies,
            )
    return [child_stats[:, ::2]]


def _build_histograms(
    inputs: np.ndarray, n_bins: int, groups: Iterable[NodeMembers]
) -> PassAggregates:
    histograms = np.zeros(inputs.size * n_bins, complex)
    label_ranges = _init_ranges(len(inputs))
    for members in groups:
        _update_ranges(label_ranges, members.slots, members.labels)
        offsets = members.slots * (inputs.shape[1] * n_bins)
        for feature_pos, feature_by_slot in enumerate(inputs.T):
            bins = members.columns.values.take(members.cells(feature_by_slot))
            np.add.at(
                histograms[feature_pos * n_bins :], offsets + bins, members.tallies
            )
    return [histograms.reshape(*inputs.shape, n_bins), MaxAccumulator(label_ranges)]


def _radix_sort_keys(keys: np.ndarray) -> list[np.ndarray]:
    """Split non-negative integers into 8- or 16-bit sort keys, least significant first."""
    max_key = int(keys.max(initial=0))
    if max_key < 1 << 16:
        return [keys.astype(np.min_scalar_type(max_key), copy=False)]
    return [keys.astype(np.uint16), *_radix_sort_keys(keys >> 16)]


def _find_splits_by_sorting(
    members: NodeMembers, inputs: np.ndarray, min_leaf: int
) -> Splits:
    """Find splits for nodes whose rows are all local by sorting on node and value and evaluating every boundary."""
    counts = np.bincount(members.slots, minlength=len(inputs))
    total = np.zeros(len(inputs), complex)
    np.add.at(total, members.slots, members.tallies)
    _update_ranges(
        label_ranges := _init_ranges(len(inputs)), members.slots, members.labels
    )
    per_node = (
        np.arange(len(inputs)),
        total.cumsum() - total,
        total.real,
        _mean_label(total),
    )
    slots, prefix_stats, n_rows, mean = (
        np.repeat(values, counts) for values in per_node
    )
    slot_keys = _radix_sort_keys(members.slots)
    values = members.columns.values

    best_feature = np.zeros(len(inputs), int)
    best_gain = np.full(len(inputs), NO_CUT)
    left_max = np.zeros(len(inputs))
    right_min = np.zeros(len(inputs))
    best_left = np.zeros_like(total)
    for feature_by_slot in inputs.T:
        flat_idx = members.cells(feature_by_slot)
        ranks = members.columns.ranks.take(flat_idx)
        order = np.lexsort([*_radix_sort_keys(ranks), *slot_keys])
        ranks = ranks.take(order)
        left = members.tallies.take(order).cumsum() - prefix_stats
        gains = _compute_split_gains(left, n_rows, mean, min_leaf)
        split_idx = np.flatnonzero(
            (gains > best_gain.take(slots))[:-1] & (ranks[1:] != ranks[:-1])
        )
        np.maximum.at(
            best_gain,
            candidate_slots := slots.take(split_idx),
            candidate_gains := gains.take(split_idx),
        )
        split_idx = split_idx[candidate_gains == best_gain.take(candidate_slots)]
        split_idx = split_idx[np.diff(slots.take(split_idx), prepend=-1) > 0]
        improved = slots.take(split_idx)
        best_feature[improved], best_left[improved] = feature_by_slot[
            improved
        ], left.take(split_idx)
        left_max[improved], right_min[improved] = (
            values.take(flat_idx.take(order.take(split_idx + side))) for side in (0, 1)
        )
    threshold = (
        left_max
        if values.dtype.kind == "u"
        else _interpolate_threshold(left_max, right_min)
    )
    return _cuts(best_feature, threshold, best_gain, best_left, total).unless_equal(
        label_ranges
    )


class _CandidateIntervals(NamedTuple):
    """Closed feature intervals that may contain a node's split with a per-row gain of up to ``merit``.

    ``before`` holds the statistics of the rows below the interval. For an actual split, the interval is the gap
    between two adjacent values and ``before`` describes the left child.
    """

    slot: np.ndarray
    place: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    before: np.ndarray
    merit: np.ndarray

    @property
    def n_cells(self) -> int:
        """The number of cells each interval is divided into during a pass."""
        return _CELLS_PER_SPAN * min(
            _MOST_FINENESS, max(1, _SPANS_PER_PASS // (_MOST_FINENESS * len(self.slot)))
        )

    def take(self, index: np.ndarray | slice) -> _CandidateIntervals:
        return _CandidateIntervals(*(array[index] for array in self))

    def joined(self, other: _CandidateIntervals) -> _CandidateIntervals:
        return _CandidateIntervals(*map(np.concatenate, zip(self, other)))

    def best_per_node(self) -> _CandidateIntervals:
        order = np.lexsort([self.lowest, self.place, -self.merit, self.slot])
        return self.take(order[np.diff(self.slot[order], prepend=-1) > 0])


def _find_splits_by_refinement(nodes: OpenNodes, inputs: np.ndarray) -> Splits:
    """Find exact splits for nodes of any size by branch and bound, without sorting or shuffling rows.

    Each pass divides value intervals into cells. The gaps between cells are candidate splits, and each cell's
    statistics bound the gain of any split inside it. Only cells whose bound reaches the current best gain are refined.
    """
    ranges, total = nodes.add_up(
        partial(_compute_node_ranges, inputs.max() + 1, nodes.count),
        16 * (inputs.max() + 2) * nodes.count,
    )
    slot, feature_pos = np.divmod(np.arange(inputs.size), inputs.shape[1])
    neg_mins, maxs = ranges.values[inputs.ravel(), :, slot].T
    full_ranges = _CandidateIntervals(
        slot,
        feature_pos,
        -neg_mins,
        maxs,
        np.zeros(len(slot), complex),
        np.full(len(slot), np.inf),
    )
    pending = full_ranges.take(
        (maxs > -neg_mins) & _is_non_constant(ranges.values[-1])[slot]
    )
    zeros = np.zeros(nodes.count)
    best = _CandidateIntervals(
        np.arange(nodes.count),
        zeros.astype(int),
        zeros,
        zeros,
        zeros.astype(complex),
        zeros + NO_CUT,
    )
    while len(pending.slot):
        spans = pending.take(np.s_[:_SPANS_PER_PASS])
        pending = pending.take(np.s_[_SPANS_PER_PASS:])
        spans = spans.take(np.lexsort([spans.lowest, spans.slot, spans.place]))
        evaluate = partial(_evaluate_cells, spans, total, best.merit, nodes.min_leaf)
        batch_best, subintervals = nodes.add_up(
            partial(_compute_cell_stats, spans, inputs),
            40 * spans.n_cells * len(spans.slot),
            evaluate,
        )
        best = best.joined(batch_best).best_per_node()
        pending = pending.joined(subintervals)
        pending = pending.take(pending.merit >= best.merit[pending.slot])
    return _cuts(
        inputs[best.slot, best.place],
        _interpolate_threshold(best.lowest, best.highest),
        best.merit,
        best.before,
        total,
    )


def _compute_cell_stats(
    spans: _CandidateIntervals, inputs: np.ndarray, groups: Iterable[NodeMembers]
) -> PassAggregates:
    """Compute the label statistics, sum of squared labels and value range for each cell of each interval."""
    n_cells = len(spans.slot) * spans.n_cells
    stats = np.zeros(n_cells, complex)
    sum_squares = np.zeros(n_cells)
    ranges = _init_ranges(n_cells)
    # Complex numbers sort by real part first, so one binary search finds both the node and the interval.
    search_keys = spans.slot + 1j * spans.lowest
    widths = spans.highest - spans.lowest
    spans_by_feature = np.split(
        np.arange(len(search_keys)), np.flatnonzero(np.diff(spans.place)) + 1
    )
    for members in groups:
        squared_labels = members.tallies.imag**2 / members.tallies.real
        for feature_spans in spans_by_feature:
            node_bounds = _init_ranges(len(inputs))
            _update_ranges(
                node_bounds,
                np.tile(spans.slot[feature_spans], 2),
                np.append(spans.lowest[feature_spans], spans.highest[feature_spans]),
            )
            values = members.columns.values.take(
                members.cells(inputs[:, spans.place[feature_spans[0]]])
            )
            member_idx = np.flatnonzero(
                (-values <= node_bounds[0].take(members.slots))
                & (values <= node_bounds[1].take(members.slots))
            )
            if np.diff(spans.slot[feature_spans]).all():
                # Each node has at most one interval, so no per-row search is needed.
                member_idx = (
                    slice(None) if len(member_idx) == len(values) else member_idx
                )
                span_idx = (
                    feature_spans[0]
                    + np.searchsorted(spans.slot[feature_spans], np.arange(len(inputs)))
                ).take(members.slots[member_idx])
            else:
                span_idx = (
                    feature_spans[0]
                    - 1
                    + np.searchsorted(
                        search_keys[feature_spans],
                        members.slots[member_idx] + 1j * values[member_idx],
                        "right",
                    )
                )
                in_span = values[member_idx] <= spans.highest[span_idx]
                span_idx = span_idx[in_span]
                member_idx = member_idx[in_span]
            values = values[member_idx]
            cell_offsets = (
                (values - spans.lowest.take(span_idx))
                / widths.take(span_idx)
                * spans.n_cells
            ).astype(int)
            cell_idx = span_idx * spans.n_cells + np.minimum(
                cell_offsets, spans.n_cells - 1
            )
            np.add.at(stats, cell_idx, members.tallies[member_idx])
            np.add.at(sum_squares, cell_idx, squared_labels[member_idx])
            _update_ranges(ranges, cell_idx, values)
    return [stats, sum_squares, MaxAccumulator(ranges)]


def _evaluate_cells(
    spans: _CandidateIntervals,
    total: np.ndarray,
    so_far: np.ndarray,
    min_leaf: int,
    sums: PassAggregates,
) -> list[_CandidateIntervals]:
    """Return each node's best split between cells, and the cells that may still contain one at least as good."""
    stats, sum_squares, ranges = sums
    non_empty = np.flatnonzero(stats.real)
    cum_stats = (
        spans.before[:, None] + stats.reshape(-1, spans.n_cells).cumsum(axis=1)
    ).ravel()[non_empty]
    span_idx, cell_stats, (neg_mins, maxs) = (
        non_empty // spans.n_cells,
        stats[non_empty],
        ranges.values[:, non_empty],
    )
    slot = spans.slot[span_idx]
    feature_pos = spans.place[span_idx]

    gains = _compute_split_gains(
        cum_stats, total.real[slot], _mean_label(total)[slot], min_leaf
    )
    gaps = _CandidateIntervals(
        slot, feature_pos, maxs, np.roll(-neg_mins, -1), cum_stats, gains
    )
    best = gaps.take(np.flatnonzero(span_idx[1:] == span_idx[:-1])).best_per_node()
    min_gain = np.maximum(so_far, 0)
    np.maximum.at(min_gain, best.slot, best.merit)
    bounds = _gain_upper_bound(
        cum_stats - cell_stats,
        cell_stats,
        sum_squares[non_empty],
        total[slot],
        min_leaf,
    )
    cells = _CandidateIntervals(
        slot, feature_pos, -neg_mins, maxs, cum_stats - cell_stats, bounds
    )
    return [best, cells.take((maxs > -neg_mins) & (bounds >= min_gain[slot]))]


def _gain_upper_bound(
    before: np.ndarray,
    cell: np.ndarray,
    sum_squares: np.ndarray,
    total: np.ndarray,
    min_leaf: int,
) -> np.ndarray:
    """Return the tighter of two upper bounds on the per-row gain of any split inside a cell, for any row order.

    First, no split reduces the error more than putting each of the cell's rows in its own leaf. Second, the
    Cauchy-Schwarz inequality limits how far the cumulative label sum deviates from the line between the cell's ends.
    """
    segments = (before, cell, total - before - cell)
    n_rows = total.real
    centered_sums = [
        segment.imag - segment.real * _mean_label(total) for segment in segments
    ]
    cell_sse = (
        np.maximum(sum_squares - cell.imag**2 / cell.real, 0)
        + _ROUNDING_SLACK * sum_squares
    )
    leaf_bound = reduce(
        np.add,
        [
            centered**2 / np.maximum(segment.real, 1)
            for centered, segment in zip(centered_sums, segments)
        ],
        cell_sse,
    )

    min_left = np.maximum(before.real + 1, min_leaf)
    max_left = np.minimum(before.real + cell.real - 1, n_rows - min_leaf)
    max_deviation = (
        np.maximum(np.abs(centered_sums[0]), np.abs(centered_sums[2]))
        + np.sqrt(cell.real * cell_sse) / 2
    )
    deviation_bound = max_deviation**2 / np.maximum(
        np.minimum(min_left * (n_rows - min_left), max_left * (n_rows - max_left)), 1
    )
    return np.where(
        min_left <= max_left,
        np.minimum(leaf_bound / n_rows, deviation_bound) * (1 + _ROUNDING_SLACK),
        NO_CUT,
    )
