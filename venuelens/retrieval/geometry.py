"""Upper bounds on the dot product between a query and any target in a region.

A vector's index coordinates concatenate its direction, its log norm and the original vector. A
region is a bounding box in those coordinates. Boxes separate the few high-norm vectors that
dominate most top-k results from the many low-norm ones (Teflioudi, Gemulla and Mykytiuk, 2015),
and separate vectors of equal norm by direction.
"""

import numpy as np

# Lower limit on norms, to avoid log(0).
_MIN_NORM = 1e-150
# Tolerance for floating-point error in the bounds.
_MARGIN = 1e-9
# Log norms more than this far below the maximum are not worth splitting on and are clipped.
_LENGTH_RANGE = 8.0
_SPLIT_SAMPLE_SIZE = 4_096


class SpaceTransform:
    """Whitens targets and applies the inverse scaling to queries, preserving dot products.

    A very popular business concentrates learned vectors along one axis, and whitening them gives
    tighter bounding boxes. Targets of equal norm are left unchanged, since that already gives the
    tightest bounds.
    """

    def __init__(self, targets: np.ndarray):
        norms = np.linalg.norm(targets, axis=1)
        self._axes = np.eye(targets.shape[1])
        self._stretch = 1.0
        if not np.allclose(norms[norms > 0], norms.max()):
            eigenvalues, self._axes = np.linalg.eigh(targets.T @ targets)
            self._stretch = np.maximum(eigenvalues / eigenvalues[-1], 1e-6) ** -0.5

    def place_targets(self, vectors: np.ndarray) -> np.ndarray:
        """Map target vectors to index coordinates."""
        return np.hstack([_to_log_polar(vectors @ self._axes * self._stretch), vectors])

    def place_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Map query vectors to index coordinates."""
        return np.hstack([_to_log_polar(vectors @ self._axes / self._stretch), vectors])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit norm. Zero rows map to the first basis vector, as any direction works."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    first_axis = np.tile(np.eye(1, vectors.shape[1]), (len(vectors), 1))
    return np.divide(vectors, norms, out=first_axis, where=norms > 0)


def find_best_split(coords: np.ndarray) -> tuple[int, float]:
    """Return the axis and split value that give the largest variance reduction.

    Unlike a median split, this falls in the gaps between clusters, keeping bounding boxes tight.
    """
    polar = coords[:: 1 + len(coords) // _SPLIT_SAMPLE_SIZE, : coords.shape[1] // 2 + 1]
    ordered = np.sort(polar, axis=0)
    ordered[:, -1] = np.maximum(ordered[:, -1], ordered[-1, -1] - _LENGTH_RANGE)
    n_below = np.arange(1, len(ordered))[:, None]
    centered_cumsum = np.cumsum(ordered - ordered.mean(axis=0), axis=0)[:-1]
    gains = centered_cumsum**2 / (n_below * (len(ordered) - n_below))
    row, axis = np.unravel_index(gains.argmax(), gains.shape)
    return int(axis), float(ordered[row : row + 2, axis].mean())


def score_upper_bounds(
    query_coords: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return, per query, an upper bound on the score of any target in the bounding box."""
    dim = len(low) // 2
    gaps = query_coords[:, :dim] - np.clip(query_coords[:, :dim], low[:dim], high[:dim])
    cosines = 1 + _MARGIN - np.einsum("ij,ij->i", gaps, gaps) / 2
    log_norms = query_coords[:, dim] + np.where(cosines > 0, high[dim], low[dim])
    angular_bounds = cosines * np.exp(log_norms) + _MIN_NORM**0.5

    vectors = query_coords[:, -dim:]
    midpoint = (high + low)[-dim:] / 2
    half_widths = ((high - low) / 2 + _MARGIN * (abs(high) + abs(low)))[-dim:]
    return np.minimum(angular_bounds, vectors @ midpoint + abs(vectors) @ half_widths)


def _to_log_polar(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.hstack([normalize_rows(vectors), np.log(np.maximum(norms, _MIN_NORM))])
