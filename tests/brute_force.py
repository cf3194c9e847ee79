"""Brute-force reference implementations used to validate the distributed algorithms."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence

import numpy as np


def build_adjacency_sets(edges: Iterable[tuple]) -> dict[object, set]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def strong_components(
    vertices: Iterable[str], edges: Sequence[tuple]
) -> dict[str, str]:
    """Map each vertex to the smallest vertex in its strongly connected component."""

    def find_reachable(start: str, adjacency: Mapping[str, set]) -> set[str]:
        visited, frontier = {start}, {start}
        while frontier:
            frontier = {
                neighbor for vertex in frontier for neighbor in adjacency[vertex]
            } - visited
            visited |= frontier
        return visited

    forward = build_adjacency_sets(edges)
    backward = build_adjacency_sets((dst, src) for src, dst in edges)
    components = {}
    for vertex in sorted(vertices):
        if vertex not in components:
            members = find_reachable(vertex, forward) & find_reachable(vertex, backward)
            components |= dict.fromkeys(members, vertex)
    return components


def pagerank(vertices: Sequence[str], edges: Iterable[tuple]) -> dict[str, float]:
    """Compute PageRank over ``(src, dst, weight)`` edges, normalized to a mean of 1."""
    index = {vertex: i for i, vertex in enumerate(vertices)}
    src, dst, weight = np.array(
        [(index[a], index[b], w) for a, b, w in edges if w > 0]
    ).T
    transition_prob = weight / np.bincount(src, weight)[src]
    ranks = np.ones(len(vertices))
    for _ in range(300):
        ranks = 0.15 + 0.85 * np.bincount(
            dst, ranks[src] * transition_prob, len(vertices)
        )
    return dict(zip(vertices, ranks / ranks.mean()))


def two_hop(
    first_hop: Iterable[tuple],
    second_hop: Sequence[tuple],
    excluded: Collection,
    k: int,
) -> list:
    weights = defaultdict(lambda: defaultdict(list))
    for subject, via in first_hop:
        for src, target, weight in second_hop:
            if src == via and (subject, target) not in excluded:
                weights[subject][target].append(weight)
    top_k = []
    for subject, targets in weights.items():
        scored = [
            (key, len(values), sum(values) / len(values))
            for key, values in targets.items()
        ]
        scored.sort(key=lambda entry: (-entry[1], -round(entry[2], 6), entry[0]))
        top_k += [
            (subject, rank, *entry) for rank, entry in enumerate(scored[:k], start=1)
        ]
    return top_k


def best_targets(
    subjects: Mapping, targets: Mapping, k: int, excluded: Collection = ()
) -> list:
    """Return the top-k ``(subject, rank, target, score)`` rows per subject by dot product.

    ``subjects`` and ``targets`` map ids to vectors. Every pair is scored.
    """
    ids = sorted(targets)
    matrix = np.array([targets[target] for target in ids], dtype=float)
    top_k = []
    for subject, vector in subjects.items():
        scores = matrix @ np.array(vector, dtype=float)
        order = (
            i
            for i in np.argsort(-scores, kind="stable")
            if (subject, ids[i]) not in excluded
        )
        top_k += [
            (subject, n, ids[i], float(scores[i]))
            for n, i in zip(range(1, k + 1), order)
        ]
    return top_k


def solve_als_vectors(
    ratings: Iterable[tuple], fixed_factors: Mapping, implicit: bool = True
) -> dict:
    """Solve for each subject's least-squares factors from ``(subject, item, stars)`` ratings."""
    factor_matrix = np.array(list(fixed_factors.values()))
    ratings_by_subject = defaultdict(list)
    for subject, item, stars in ratings:
        if item in fixed_factors:
            ratings_by_subject[subject].append((fixed_factors[item], stars))
    vectors = {}
    for subject, pairs in ratings_by_subject.items():
        y, stars = (np.array(column) for column in zip(*pairs))
        lhs = (
            factor_matrix.T @ factor_matrix + (y.T * stars) @ y if implicit else y.T @ y
        )
        rhs = y.T @ (1 + stars if implicit else stars)
        vectors[subject] = np.linalg.solve(
            lhs + 0.01 * len(y) * np.eye(y.shape[1]), rhs
        )
    return vectors


class DenseSvd:
    """Untruncated SVD of a dense matrix built from ``(user, business, rating)`` entries."""

    def __init__(self, entries: Sequence[tuple]):
        self.users = {
            key: i for i, key in enumerate(sorted({entry[0] for entry in entries}))
        }
        self.businesses = {
            key: i for i, key in enumerate(sorted({entry[1] for entry in entries}))
        }
        self.matrix = np.zeros((len(self.users), len(self.businesses)))
        for user, business, rating in entries:
            self.matrix[self.users[user], self.businesses[business]] = rating
        self._left, self.sigma, self._right = np.linalg.svd(
            self.matrix, full_matrices=False
        )

    def row(self, user: str, k: int) -> np.ndarray:
        """Return the user's row of the best rank-``k`` approximation."""
        return (self._left[self.users[user], :k] * self.sigma[:k]) @ self._right[:k]

    def predict(self, user: str, business: str, k: int) -> float:
        if user not in self.users or business not in self.businesses:
            return 0.0
        user_factors = self._left[self.users[user], :k] * self.sigma[:k]
        return float(user_factors @ self._right[:k, self.businesses[business]])

    def rmse(self, entries: Iterable[tuple], k: int) -> float:
        return rmse(
            (rating, self.predict(user, business, k))
            for user, business, rating in entries
        )


def rmse(pairs: Iterable[tuple[float, float]]) -> float:
    return float(
        np.sqrt(np.mean([(label - prediction) ** 2 for label, prediction in pairs]))
    )
