"""Learns n-gram interpolation weights per context-frequency bucket by expectation-maximization (EM).

The mixture components are the uniform distribution and the estimate of each order. A token's
bucket encodes the count of each of its contexts, quantized to powers of four. Held-out tokens are
aggregated by bucket and by their estimates, quantized to half steps on a log2 scale, so EM runs on
a histogram whose size is independent of the corpus size.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_SCHEMA = "bucket long, estimates long, n long"

# An estimate p is quantized to one byte as round(-2 * log2(p)). The maximum value represents zero.
_STEPS_PER_OCTAVE, _ZERO = 2, 255
_MAX_ITERATIONS, _TOLERANCE = 200, 1e-6

Weights = Mapping[int, list[float]]


def count_held_out_events(
    estimates: np.ndarray, context_counts: np.ndarray
) -> pa.Table:
    """Count tokens by bucket and quantized estimates. Both arguments have one row per order."""
    steps = -_STEPS_PER_OCTAVE * np.log2(np.maximum(estimates, np.finfo(float).tiny))
    quantized = _digits_to_number(np.rint(steps).clip(0, _ZERO).astype(np.int64))
    events = pa.table(
        {"bucket": _compute_buckets(context_counts), "estimates": quantized}
    )
    event_counts = events.group_by(events.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return event_counts.rename_columns({"count_all": "n"})


def learn_weights(events: DataFrame, order: int, uniform_prob: float) -> Weights:
    """Run EM for every bucket in parallel, with a pseudocount of one per component."""

    def fit_bucket(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("estimates")
        steps = histogram["estimates"].to_numpy() >> 8 * np.arange(order)[:, None] & 255
        estimates = np.where(steps == _ZERO, 0, 2 ** (-steps / _STEPS_PER_OCTAVE))
        components = np.vstack([np.full(len(histogram), uniform_prob), estimates])
        n_tokens = histogram["n"].to_numpy()
        weights = np.full(order + 1, 1 / (order + 1))
        for _ in range(_MAX_ITERATIONS):
            expected_counts = 1 + weights * (
                components @ (n_tokens / (weights @ components))
            )
            weights, previous_weights = expected_counts / expected_counts.sum(), weights
            if np.abs(weights - previous_weights).max() < _TOLERANCE:
                break
        return pa.table({"bucket": histogram["bucket"][:1], "weights": [weights]})

    histogram_df = events.groupBy("bucket", "estimates").agg(F.sum("n").alias("n"))
    weights_df = histogram_df.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket long, weights array<double>"
    )
    return dict(weights_df.collect())


def interpolate_probabilities(
    estimates: np.ndarray,
    context_counts: np.ndarray,
    uniform_prob: float,
    weights: Weights,
) -> np.ndarray:
    """Return each token's interpolated probability. Orders with an unseen context get zero weight."""
    buckets, inverse = np.unique(_compute_buckets(context_counts), return_inverse=True)
    equal_weights = [1.0] * (len(context_counts) + 1)
    token_weights = np.array(
        [weights.get(bucket, equal_weights) for bucket in buckets.tolist()]
    ).T.take(inverse, 1)
    token_weights[1:] *= context_counts > 0
    return (
        token_weights[0] * uniform_prob + (token_weights[1:] * estimates).sum(axis=0)
    ) / token_weights.sum(axis=0)


def _compute_buckets(context_counts: np.ndarray) -> np.ndarray:
    n_bits = np.frexp(context_counts[1:])[1].astype(np.int64)
    return _digits_to_number((n_bits + 1) // 2)


def _digits_to_number(digits: np.ndarray) -> np.ndarray:
    return (digits << 8 * np.arange(len(digits))[:, None]).sum(axis=0)
