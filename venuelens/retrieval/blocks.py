"""Search kernel: score a chunk of subjects against a block of targets and select the top k."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from venuelens.functions.vectors import to_matrix
from venuelens.operators.ranking import RANKING_SCALE

# Scores are computed in tiles of this size so that they fit in the CPU cache.
_SCORES_PER_TILE = 1 << 18


def compute_score_thresholds(
    queries: np.ndarray, depths: np.ndarray, vectors: np.ndarray, rounded: bool
) -> np.ndarray:
    """Return, per query, a lower bound on the score needed for its top ``depth`` of ``vectors``."""
    tiles = _split_into_tiles(len(queries), len(vectors))
    return np.concatenate(
        [_top_k_thresholds(queries[t] @ vectors.T, depths[t], rounded) for t in tiles]
    )


def top_k_in_block(
    subjects: pa.StructArray,
    thresholds: np.ndarray,
    targets: pa.StructArray,
    rounded: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield each subject's top ``depth`` targets that meet its score threshold.

    Ties are broken by position in ``targets``. Candidates come from a matrix product, whose
    floating-point rounding depends on the chunk shape, so they are rescored pairwise to make each
    pair's score deterministic.
    """
    queries, vectors = (
        to_matrix(records.field("features")) for records in (subjects, targets)
    )
    depths = subjects.field("depth").to_numpy()
    for tile in _split_into_tiles(len(queries), len(vectors)):
        products = queries[tile] @ vectors.T
        is_candidate = products >= thresholds[tile, None]
        overflow_rows = np.flatnonzero(is_candidate.sum(axis=1) > depths[tile])
        cutoffs = _top_k_thresholds(
            products[overflow_rows], depths[tile[overflow_rows]], rounded
        )
        is_candidate[overflow_rows] = products[overflow_rows] >= cutoffs[:, None]
        rows, columns = np.divmod(np.flatnonzero(is_candidate), len(vectors))
        rows = tile[rows]
        scores = (queries[rows] * vectors[columns]).sum(axis=1)
        order = np.lexsort(
            (-(np.rint(scores * RANKING_SCALE) if rounded else scores), rows)
        )
        top_indices = order[
            np.arange(len(rows)) - np.searchsorted(rows, rows) < depths[rows]
        ]
        yield pa.record_batch(
            {
                "subject_id": subjects.field("subject_id").take(rows[top_indices]),
                "target_id": targets.field("target_id").take(columns[top_indices]),
                "score": scores[top_indices],
            }
        )


def tie_safe_thresholds(scores: np.ndarray, rounded: bool) -> np.ndarray:
    """Return thresholds slightly below ``scores`` so that potential ties are not pruned."""
    return scores - 1e-11 * abs(scores) - (1 / RANKING_SCALE if rounded else 0.0)


def _split_into_tiles(n_queries: int, n_vectors: int) -> list[np.ndarray]:
    return np.array_split(
        np.arange(n_queries), 1 + n_queries * n_vectors // _SCORES_PER_TILE
    )


def _top_k_thresholds(
    scores: np.ndarray, depths: np.ndarray, rounded: bool
) -> np.ndarray:
    """Return a threshold just below each row's ``depth``-th highest score, or -inf if too few."""
    n_scores = scores.shape[1]
    kth_scores = np.sort(scores)[np.arange(len(scores)), -np.minimum(depths, n_scores)]
    return np.where(
        depths <= n_scores, tie_safe_thresholds(kth_scores, rounded), -np.inf
    )
