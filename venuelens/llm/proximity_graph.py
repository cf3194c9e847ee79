"""Proximity graph construction and range search for a single shard of unit vectors.

Implements the flat, robust-pruned graph of Subramanya et al., "DiskANN", 2019. Adjacency lists are
stored as matrix rows, padded with the number of points as a sentinel. Pruning and search are
vectorized over batches of nodes and queries.
"""

import numpy as np

_ROWS_PER_BATCH = 256

# Search runs in float32, so points within this tolerance of the threshold are also returned as
# candidates for verification.
_EPSILON = 1e-4


def build_graph(points: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Build the graph: prune nearest and random neighbors, add reverse edges, then prune again."""
    n_points = len(points)
    chunks = chunk_row_indices(n_points)
    random_neighbors = np.random.default_rng(0).integers(
        n_points, size=(n_points, degree // 2)
    )

    def prune(candidates: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                _robust_prune(points, rows, candidates[rows], degree, alpha)
                for rows in chunks
            ]
        )

    forward = prune(
        np.hstack(
            [find_nearest_neighbors(points, points, 2 * degree), random_neighbors]
        )
    )
    sources, ranks = np.nonzero(forward < n_points)
    by_rank = np.argsort(ranks, kind="stable")
    backward = build_padded_adjacency(
        forward[sources, ranks][by_rank], sources[by_rank], n_points
    )
    return prune(np.hstack([forward, backward[:, : 2 * degree]]))


def build_padded_adjacency(
    sources: np.ndarray, targets: np.ndarray, n_points: int
) -> np.ndarray:
    """Convert an edge list to padded adjacency lists, preserving the edge order."""
    order = np.argsort(sources, kind="stable")
    degrees = np.bincount(sources, minlength=n_points)
    adjacency = np.full((n_points, degrees.max(initial=1)), n_points)
    adjacency[np.arange(adjacency.shape[1]) < degrees[:, None]] = targets[order]
    return adjacency


def find_medoid(points: np.ndarray) -> int:
    """Return the index of the point with the highest mean similarity to all points."""
    return int((points @ points.mean(axis=0)).argmax())


def range_search(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    min_cosine: float,
    beam: int,
) -> np.ndarray:
    """Search from each query's entry points and return a (query, point) mask of candidates.

    A query whose matches fill at least half the beam is retried with twice the beam width. Once
    that search would visit nearly every point, it falls back to a brute-force scan of the shard,
    so dense clusters are found in full.
    """
    matches = _greedy_search(
        points, adjacency, queries, entry_points, min_cosine - _EPSILON, beam
    )
    needs_retry = matches.sum(axis=1) >= beam / 2
    if 2 * beam * adjacency.shape[1] >= len(points):
        matches[needs_retry] = queries[needs_retry] @ points.T >= min_cosine - _EPSILON
    elif needs_retry.any():
        retry_args = (
            queries[needs_retry],
            entry_points[needs_retry],
            min_cosine,
            2 * beam,
        )
        matches[needs_retry] |= range_search(points, adjacency, *retry_args)
    return matches


def find_nearest_neighbors(
    queries: np.ndarray, points: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of up to ``k`` nearest points for each query, nearest first."""
    k, neighbors = min(k, len(points)), []
    for rows in chunk_row_indices(len(queries)):
        distances = -queries[rows] @ points.T
        top_k = np.argpartition(distances, k - 1)[:, :k]
        neighbors.append(
            np.take_along_axis(
                top_k, np.take_along_axis(distances, top_k, 1).argsort(), 1
            )
        )
    return np.vstack(neighbors)


def chunk_row_indices(n_rows: int) -> list[np.ndarray]:
    """Split row indices into chunks small enough to compare against a whole shard at once."""
    return np.array_split(np.arange(n_rows), n_rows // _ROWS_PER_BATCH + 1)


def _robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbors per node by repeatedly taking the nearest unoccluded one.

    A candidate is occluded if a selected neighbor is at least ``alpha`` times closer to it than
    the node is. Candidates that are unoccluded even at a factor of 1 take priority, which
    preserves the edges leading out of a tight cluster.
    """
    rows = np.arange(len(nodes))
    vectors = points.take(candidates, axis=0, mode="clip")
    # For unit vectors, one minus the cosine is half the squared distance.
    node_dist = np.maximum(1 - (vectors @ points[nodes, :, None])[:, :, 0], 1e-9)
    pairwise_dist = np.maximum(1 - vectors @ vectors.swapaxes(1, 2), 1e-9)
    occlusion = np.where(
        (candidates == nodes[:, None]) | (candidates == len(points)), np.inf, 0
    )
    neighbors = np.full((len(nodes), degree), len(points))
    for rank in range(degree):
        cost = np.where(occlusion < alpha**2, node_dist + 4 * (occlusion >= 1), np.inf)
        best = cost.argmin(axis=1)
        neighbors[:, rank] = np.where(
            cost[rows, best] < np.inf, candidates[rows, best], len(points)
        )
        occlusion = np.maximum(occlusion, node_dist / pairwise_dist[rows, best])
        occlusion[candidates == neighbors[:, rank, None]] = np.inf
    return neighbors


def _greedy_search(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    min_cosine: float,
    beam: int,
) -> np.ndarray:
    """Run a beam search, expanding the best unexpanded node in the beam until none remain."""
    visited, matches = np.zeros((2, len(queries), len(points) + 1), bool)
    visited[:, -1] = True
    active, neighbors = np.arange(len(queries))[:, None], entry_points
    nodes = np.zeros((len(queries), beam), np.intp)
    cosines, is_open = np.full(nodes.shape, -np.inf, np.float32), np.zeros(
        nodes.shape, bool
    )
    while len(active):
        is_new = ~visited[active, neighbors]
        visited[active, neighbors] = True
        neighbor_cosines = (
            points.take(neighbors, axis=0, mode="clip") @ queries[active[:, 0], :, None]
        )
        matches[active, neighbors] = neighbor_cosines[:, :, 0] >= min_cosine
        cosines = np.hstack(
            [cosines, np.where(is_new, neighbor_cosines[:, :, 0], -np.inf)]
        )
        top_k = (
            np.arange(len(active))[:, None],
            np.argpartition(-cosines, beam - 1)[:, :beam],
        )
        nodes, is_open = (
            np.hstack([nodes, neighbors])[top_k],
            np.hstack([is_open, is_new])[top_k],
        )
        has_open_nodes = is_open.any(axis=1)
        active, nodes, cosines, is_open = (
            state[has_open_nodes] for state in (active, nodes, cosines[top_k], is_open)
        )
        to_expand = np.arange(len(active)), np.where(is_open, cosines, -np.inf).argmax(
            axis=1
        )
        is_open[to_expand] = False
        neighbors = adjacency[nodes[to_expand]]
    return matches[:, :-1]
