"""Batched construction and search of a per-shard Vamana graph index (Subramanya et al., NeurIPS 2019)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Number of searches per batch, and number of nodes each search expands per step.
_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
_NO_NODE = -1
# Vectors whose norm is at this quantile are projected onto the sphere's equator.
_EQUATOR_QUANTILE = 0.1


@dataclass(frozen=True)
class GraphParams:
    """Graph construction parameters.

    Each node keeps at most ``degree`` edges, selected from the results of a beam search of width ``build_beam``.
    An edge is pruned if an already selected neighbour is ``relaxation`` times closer to its target than the node is.
    """

    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2


def build_graph(
    vectors: np.ndarray, params: GraphParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the adjacency lists, padded with -1, and the entry points from which every node is reachable.

    Distances are computed after a stereographic projection onto a sphere. Like the Möbius transformation of Zhou et al.
    (NeurIPS 2019), this clusters the high-norm vectors, which yield the largest inner products, and preserves the
    geometry of equal-norm vectors. Nodes are inserted in batches that double in size up to ``_BATCH_SIZE``.
    """
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    equator_norm = np.quantile(norms, _EQUATOR_QUANTILE)
    points = (
        np.hstack([2 * equator_norm * vectors, norms**2 - equator_norm**2])
        / (norms**2 + equator_norm**2)
    ).astype(np.float32)
    start_node = norms.argmax(axis=0)
    insert_order = np.random.default_rng(0).permutation(
        np.delete(np.arange(len(points)), start_node)
    )
    # The extra columns buffer reverse edges to new nodes, which amortizes the cost of pruning.
    edges = np.full((len(points), 3 * params.degree), _NO_NODE, np.int32)
    n_inserted = 0
    while n_inserted < len(insert_order):
        new_nodes = insert_order[
            n_inserted : n_inserted + min(n_inserted + 1, _BATCH_SIZE)
        ]
        candidates, _ = beam_search(
            points,
            edges[:, : 2 * params.degree],
            start_node,
            points[new_nodes],
            params.build_beam,
        )
        edges[new_nodes, : params.degree] = robust_prune(
            points, new_nodes, candidates, params
        )
        _prune_overfull_nodes(
            points,
            edges,
            _add_reverse_edges(points, edges, new_nodes, params.degree),
            2 * params.degree,
            params,
        )
        n_inserted += len(new_nodes)
    _prune_overfull_nodes(points, edges, np.arange(len(points)), params.degree, params)
    edges = edges[:, : params.degree]
    return edges, _find_entry_points(edges, start_node)


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``beam_width`` nodes, padded with -1, and their inner products in descending order.

    Each search expands the best unexpanded nodes in its beam until none remain.
    """
    nodes = np.full((len(queries), beam_width), _NO_NODE, np.int32)
    scores = np.full(nodes.shape, -np.inf, points.dtype)
    unexpanded = np.zeros(nodes.shape, bool)
    # The last column is a sentinel for the -1 padding, which always counts as visited.
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, entry_points] = visited[:, _NO_NODE] = True

    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    candidate_scores = queries @ points[entry_points].T
    while len(active):
        merged_scores = np.hstack([scores[active], candidate_scores])
        top_k = np.argsort(-merged_scores, axis=1, kind="stable")[:, :beam_width]
        scores[active] = np.take_along_axis(merged_scores, top_k, 1)
        nodes[active] = np.take_along_axis(
            np.hstack([nodes[active], candidates]), top_k, 1
        )
        unexpanded[active] = np.take_along_axis(
            np.hstack([unexpanded[active], candidates != _NO_NODE]), top_k, 1
        )
        active = active[unexpanded[active].any(axis=1)]

        rows, neighbours = _expand_frontier(edges, nodes, unexpanded, visited, active)
        inner_products = np.einsum(
            "ij,ij->i",
            points.take(neighbours, axis=0),
            queries.take(active[rows], axis=0),
        )
        is_better = inner_products > scores[active, -1][rows]
        candidates = _to_padded_rows(
            rows[is_better], neighbours[is_better], len(active), _NO_NODE
        )
        candidate_scores = _to_padded_rows(
            rows[is_better], inner_products[is_better], len(active), -np.inf
        )
    return nodes, scores


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> np.ndarray:
    """Select each node's neighbours from its candidates, nearest first, skipping any occluded by a selected one.

    The first pass applies the strict rule, so that a dense cluster cannot use up all edges. The second pass applies
    the relaxed rule to fill the remaining slots.
    """
    candidate_points = points[candidates]
    sq_dists = np.maximum(
        2 - 2 * np.einsum("ncd,nd->nc", candidate_points, points[nodes]), 1e-12
    )
    pairwise_sq_dists = np.maximum(
        2 - 2 * candidate_points @ candidate_points.transpose(0, 2, 1), 1e-12
    )
    rows = np.arange(len(nodes))
    selected = np.full((len(nodes), params.degree), _NO_NODE, np.int32)
    n_selected = np.zeros(len(nodes), int)
    occlusion = np.where(candidates == _NO_NODE, np.inf, 0).astype(np.float32)
    for threshold in (1, params.relaxation**2):
        while True:
            nearest = np.where(occlusion < threshold, sq_dists, np.inf).argmin(axis=1)
            active = rows[
                (occlusion[rows, nearest] < threshold) & (n_selected < params.degree)
            ]
            if not len(active):
                break
            nearest = nearest[active]
            selected[active, n_selected[active]] = candidates[active, nearest]
            n_selected[active] += 1
            occlusion[active] = np.maximum(
                occlusion[active], sq_dists[active] / pairwise_sq_dists[active, nearest]
            )
            occlusion[active, nearest] = np.inf
    return selected


def _expand_frontier(
    edges: np.ndarray,
    nodes: np.ndarray,
    unexpanded: np.ndarray,
    visited: np.ndarray,
    active: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the best nodes of each active search and return (indices into ``active``, unvisited neighbours)."""
    neighbours, unvisited = [], []
    for _ in range(_EXPANSIONS_PER_STEP):
        beam_positions = unexpanded[active].argmax(axis=1)
        unexpanded[active, beam_positions] = False
        neighbours.append(edges[nodes[active, beam_positions]])
        flat_indices = neighbours[-1] + visited.shape[1] * active[:, None]
        unvisited.append(~visited.take(flat_indices))
        visited.put(flat_indices, True)
    unvisited = np.hstack(unvisited)
    return (
        np.repeat(np.arange(len(active)), unvisited.sum(axis=1)),
        np.hstack(neighbours)[unvisited],
    )


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. ``groups`` must be sorted."""
    counts = np.bincount(groups)
    return np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


def _to_padded_rows(
    rows: np.ndarray, values: np.ndarray, n_rows: int, fill_value: float
) -> np.ndarray:
    columns = _rank_within_groups(rows)
    padded = np.full((n_rows, columns.max(initial=0) + 1), fill_value, values.dtype)
    padded[rows, columns] = values
    return padded


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, new_nodes: np.ndarray, degree: int
) -> np.ndarray:
    """Add up to ``degree`` reverse edges to each neighbour of the new nodes, nearest first. Return the updated nodes."""
    rows, columns = np.nonzero(edges[new_nodes] != _NO_NODE)
    sources = new_nodes[rows]
    targets = edges[new_nodes[rows], columns]
    order = np.lexsort(
        [-np.einsum("ij,ij->i", points[sources], points[targets]), targets]
    )
    sources, targets = sources[order], targets[order]
    ranks = _rank_within_groups(targets)
    keep = ranks < degree
    updated_nodes, inverse = np.unique(targets[keep], return_inverse=True)
    edges[
        targets[keep],
        (edges[updated_nodes] != _NO_NODE).sum(axis=1)[inverse] + ranks[keep],
    ] = sources[keep]
    return updated_nodes


def _prune_overfull_nodes(
    points: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    max_degree: int,
    params: GraphParams,
) -> None:
    overfull_nodes = nodes[edges[nodes, max_degree] != _NO_NODE]
    for start in range(0, len(overfull_nodes), _BATCH_SIZE):
        batch = overfull_nodes[start : start + _BATCH_SIZE]
        edges[batch, : params.degree] = robust_prune(
            points, batch, edges[batch], params
        )
        edges[batch, params.degree :] = _NO_NODE


def _find_entry_points(edges: np.ndarray, start_node: np.ndarray) -> np.ndarray:
    """Return the start node, plus one entry point for each subgraph that pruning has left unreachable."""
    visited = np.zeros(len(edges) + 1, bool)
    visited[_NO_NODE] = True
    entry_points, frontier = [], start_node
    while len(frontier):
        entry_points.append(frontier[0])
        while len(frontier):
            visited[frontier] = True
            neighbours = np.unique(edges[frontier])
            frontier = neighbours[~visited[neighbours]]
        frontier = np.flatnonzero(~visited)[:1]
    return np.array(entry_points)
