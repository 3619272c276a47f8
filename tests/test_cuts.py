"""Tests for tree node split search, checked against a brute-force search over the raw rows."""

from functools import reduce
from operator import add

import numpy as np
import pytest

from onwing.models import cuts
from onwing.models.cuts import Columns, NodeMembers, OpenNodes
from onwing.models.passes import LocalBlockStore

N_NODES = 6


class FakePartitionedRows:
    """In-memory fake of a partitioned dataset that counts aggregation passes."""

    def __init__(self, members):
        self.pieces = [
            NodeMembers(members.columns, *(array[start::3] for array in members[1:]))
            for start in range(3)
        ]
        self.n_passes = 0

    def add_up(self, map_fn, n_bytes=1, finalize_fn=None):
        self.n_passes += 1
        sums = [
            reduce(add, partial_sums) for partial_sums in zip(*map(map_fn, self.pieces))
        ]
        return finalize_fn(sums) if finalize_fn else sums


def generate_node_rows(seed, n_rows=900):
    """Generate normal, heavy-tailed, tied and constant features. Node 0 has constant labels; node 1 has one row."""
    rng = np.random.default_rng(seed)
    normal = rng.normal(size=n_rows)
    heavy_tailed = rng.standard_cauchy(n_rows)
    tied = rng.integers(0, 4, n_rows)
    x = np.array([normal, heavy_tailed, tied, np.ones(n_rows)])
    node_indices = np.append(1, rng.choice([0, 2, 3, 4, 5], n_rows - 1))
    labels = (
        np.rint(seed % 2 * 20 * np.sin(3 * x[0]) + 9 * rng.standard_t(3, n_rows))
        * (node_indices > 0)
        + 500
    )
    return NodeMembers(
        Columns(x),
        np.arange(n_rows),
        node_indices,
        rng.integers(1, 4, n_rows) * (1 + 1j * labels),
    )


def brute_force_best_split(members, node, min_leaf):
    node_mask = members.slots == node
    best_split = (-1, 0, 0)
    weights = members.tallies.real[node_mask]
    labels = members.labels[node_mask]

    def weighted_sse(mask):
        return (
            weights[mask]
            @ (labels[mask] - np.average(labels[mask], weights=weights[mask])) ** 2
        )

    for feature, x in enumerate(
        members.columns.values[:, node_mask] if np.ptp(labels) else ()
    ):
        for threshold in np.convolve(np.unique(x), [0.5, 0.5])[1:-1]:
            if (
                min(weights[x <= threshold].sum(), weights[x > threshold].sum())
                >= min_leaf
            ):
                best_split = max(
                    best_split,
                    (
                        weighted_sse(slice(None))
                        - weighted_sse(x <= threshold)
                        - weighted_sse(x > threshold),
                        feature,
                        threshold,
                    ),
                )
    return best_split


def search(store, min_leaf=1, n_bins=None):
    nodes = OpenNodes(store, lambda block: [block], N_NODES, min_leaf)
    return cuts.find_best_splits(nodes, np.tile(range(4), (N_NODES, 1)), n_bins)


@pytest.mark.parametrize(("seed", "min_leaf"), [(0, 1), (1, 1), (2, 25), (3, 7)])
def test_sort_and_refinement_searches_match_brute_force(monkeypatch, seed, min_leaf):
    monkeypatch.setattr(cuts, "_CELLS_PER_SPAN", 4)
    monkeypatch.setattr(cuts, "_SPANS_PER_PASS", 20)
    members = generate_node_rows(seed)
    expected = [
        brute_force_best_split(members, node, min_leaf) for node in range(2, N_NODES)
    ]
    for store in (LocalBlockStore(members), FakePartitionedRows(members)):
        splits = search(store, min_leaf)
        assert (splits.gain[:2] < 0).all()
        np.testing.assert_allclose(
            np.column_stack([splits.gain, splits.feature, splits.threshold])[2:],
            expected,
        )


def test_refinement_converges_in_few_passes_on_large_input():
    members = generate_node_rows(1, n_rows=100_000)
    refined_splits, sort_splits = search(store := FakePartitionedRows(members)), search(
        LocalBlockStore(members)
    )
    np.testing.assert_array_equal(
        refined_splits.threshold[2:], sort_splits.threshold[2:]
    )
    assert store.n_passes <= 7


@pytest.mark.parametrize("bins_together", [1, 200, 16_384])
def test_histogram_and_sort_searches_match_on_binned_features(
    monkeypatch, bins_together
):
    monkeypatch.setattr(cuts, "_BINS_TOGETHER", bins_together)
    members = generate_node_rows(1)
    members = members._replace(
        columns=Columns(np.clip(2 * members.columns.values + 8, 0, 15).astype(np.uint8))
    )
    for histogram_result, sort_result in zip(
        search(FakePartitionedRows(members), 3, 16),
        search(LocalBlockStore(members), 3, 256),
    ):
        np.testing.assert_array_equal(histogram_result[2:], sort_result[2:])


def test_split_threshold_separates_adjacent_doubles():
    x = np.array([[np.nextafter(1, 0), 1.0]])
    members = NodeMembers(
        Columns(x), np.arange(2), np.zeros(2, int), 1 + 1j * np.arange(2)
    )
    nodes = OpenNodes(LocalBlockStore(members), lambda block: [block], 1, 1)
    for splits in (
        cuts.find_best_splits(nodes, np.zeros((1, 1), int), None),
        cuts.find_random_splits(nodes, np.array([[0.99]])),
    ):
        assert (x[0] > splits.threshold).tolist() == [
            False,
            True,
        ] and splits.gain == 0.5


@pytest.mark.parametrize("kind", [np.uint8, float])
def test_random_splits_match_with_and_without_grouping_by_node(monkeypatch, kind):
    rng = np.random.default_rng(1)
    columns = cuts.Columns(rng.uniform(0, 256, (3, 900)).astype(kind))
    members = cuts.NodeMembers(
        columns,
        np.arange(900),
        rng.integers(0, 5, 900),
        1 + 1j * rng.integers(0, 99, 900),
    )
    nodes = cuts.OpenNodes(cuts.LocalBlockStore(members), lambda block: [block], 5, 1)
    fractions = rng.random((3, 5))
    assert cuts._group_by_node(members)
    grouped_splits = cuts.find_random_splits(nodes, fractions)
    monkeypatch.setattr(cuts, "_ROWS_PER_RUN", 1000)
    np.testing.assert_array_equal(
        grouped_splits, cuts.find_random_splits(nodes, fractions)
    )


def test_refinement_saves_passes_with_finer_bins_when_few_ranges_remain():
    search(store := FakePartitionedRows(generate_node_rows(1, n_rows=100_000)))
    assert store.n_passes <= 3
