"""A directed proximity graph with robust pruning, as in the Vamana algorithm.

Points are inserted in batches of increasing size. A greedy search finds the candidate neighbours
of each new point. Pruning drops a candidate if a selected neighbour is ``alpha`` times closer to it
than the point is, which leaves edges in diverse directions and a few long-range ones. The reverse
of every edge is also considered. Searching and pruning are vectorized across each batch.
"""

import numpy as np

from segmentry.llm.batches import concat_ranges, run_starts

NO_NODE = -1

_BATCH_SIZE = 256
_ENTRY_NODES = 8
_EMPTY_SLOT = np.iinfo(np.int64).max


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return row-wise squared Euclidean distances. Overwrites ``points`` in place."""
    points -= others
    return np.einsum("...d,...d->...", points, points)


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam_width`` nearest nodes found for each query, and all expanded nodes.

    The search expands the nearest unexpanded node in the beam until none is left. Each beam entry
    is packed into one sortable integer: the distance bits, the node id, then an expanded flag.
    """
    active = np.arange(len(queries))
    beam = np.full((len(queries), beam_width), _EMPTY_SLOT)
    visited = np.zeros((len(queries), len(edges) + 1), bool)
    visited[:, NO_NODE] = True
    frontier = np.tile(np.arange(min(_ENTRY_NODES, len(edges))), (len(queries), 1))
    expanded = []
    while len(active):
        rows, columns = np.nonzero(~visited[active[:, None], frontier])
        nodes = frontier[rows, columns].astype(np.int64)
        visited[active[rows], nodes] = True
        distances = _squared_distances(
            points.take(nodes, 0), queries.take(active[rows], 0)
        )
        new_entries = np.full(frontier.shape, _EMPTY_SLOT)
        new_entries[rows, columns] = (
            distances.view(np.int32).astype(np.int64) << 32 | nodes << 1
        )
        beam[active] = merged = np.sort(np.hstack([beam[active], new_entries]))[
            :, :beam_width
        ]

        is_unexpanded = merged & 1 == 0
        is_active = is_unexpanded.any(axis=1)
        active = active[is_active]
        nearest = is_unexpanded.argmax(axis=1)[is_active]
        beam[active, nearest] |= 1
        expanded.append(np.full(len(queries), NO_NODE))
        expanded[-1][active] = (beam[active, nearest] & 0xFFFFFFFF) >> 1
        frontier = edges[expanded[-1][active]]
    return np.where(
        beam == _EMPTY_SLOT, NO_NODE, (beam & 0xFFFFFFFF) >> 1
    ), np.column_stack(expanded)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select at most ``degree`` diverse neighbours for each node from its row of ``candidates``.

    Candidates closer to the node than to any selected neighbour take priority, nearest first. Those
    that only pass the test relaxed by ``alpha`` fill the remaining slots, so a dense cluster cannot
    displace the edges leading out of it.
    """
    offsets = points[candidates] - points[nodes][:, None]
    gram = offsets @ offsets.transpose(0, 2, 1)
    distances = np.einsum("bii->bi", gram).copy()
    remaining = np.where(candidates == NO_NODE, np.inf, distances)
    dist_to_selected = np.full_like(distances, np.inf)
    selected = np.full((len(nodes), degree), NO_NODE)
    rows = np.arange(len(nodes))
    for slot in range(degree):
        strict = np.where(dist_to_selected > distances, remaining, np.inf)
        best = strict.argmin(axis=1)
        best = np.where(strict[rows, best] < np.inf, best, remaining.argmin(axis=1))
        selected[:, slot] = np.where(
            remaining[rows, best] < np.inf, candidates[rows, best], NO_NODE
        )
        dist_to_best = distances + distances[rows, best][:, None] - 2 * gram[rows, best]
        np.minimum(dist_to_selected, dist_to_best, out=dist_to_selected)
        remaining[alpha**2 * dist_to_selected <= distances] = np.inf
    return selected


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the out-edges of randomly ordered points, one row per point, padded with ``NO_NODE``.

    A node is pruned back to ``degree`` edges once it exceeds 1.5 times that many. An extra edge
    links each node to the next, so that the graph is strongly connected.
    """
    capacity = degree + degree // 2
    edges = np.full((len(points), capacity), NO_NODE, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        batch = np.arange(
            n_inserted,
            min(len(points), n_inserted + min(n_inserted // 4 + 1, _BATCH_SIZE)),
        )
        _, candidates = beam_search(
            points, edges[:n_inserted], points[batch], beam_width
        )
        edges[batch, :degree] = robust_prune(points, batch, candidates, degree, alpha)
        n_inserted += len(batch)

        rows, columns = np.nonzero(edges[batch] != NO_NODE)
        sources = batch[rows]
        targets = edges[batch[rows], columns]
        order = np.lexsort(
            (_squared_distances(points[sources], points[targets]), targets)
        )
        group_starts = run_starts(targets[order])
        n_reverse = np.minimum(np.diff(group_starts, append=len(order)), degree)
        targets = targets[order[group_starts]]
        reverse_edges = np.full((len(targets), n_reverse.max()), NO_NODE)
        reverse_edges[np.arange(reverse_edges.shape[1]) < n_reverse[:, None]] = sources[
            order
        ][concat_ranges(group_starts, n_reverse)]
        merged = -np.sort(-np.hstack([edges[targets], reverse_edges]))
        edges[targets] = merged[:, :capacity]
        over_capacity = np.flatnonzero(merged[:, capacity] != NO_NODE)
        for start in range(0, len(over_capacity), _BATCH_SIZE):
            chunk = over_capacity[start : start + _BATCH_SIZE]
            edges[targets[chunk]] = NO_NODE
            neighbours = robust_prune(
                points, targets[chunk], merged[chunk], degree, alpha
            )
            edges[targets[chunk], :degree] = neighbours
    next_nodes = np.roll(np.arange(len(points), dtype=np.int32), -1)[:, None]
    has_next_edge = (edges == next_nodes).any(axis=1, keepdims=True)
    return np.hstack([edges, np.where(has_next_edge, NO_NODE, next_nodes)])
