"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete and stored in level order, so the children of node ``i`` are ``2i + 1`` and
``2i + 2``, and traversal is vectorized over rows and trees. An unsplit node sends all rows left.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. Each tree samples a random ``feature_share`` of the features."""

    n_trees: int = 80
    depth: int = 4
    n_bins: int = 128
    learning_rate: float = 0.15
    l2: float = 1.0
    min_gain: float = 0.5
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Split features, thresholds and leaf values with one row per tree, and the prior log odds."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        n_trees, n_splits = self.features.shape
        tree_indices = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return _sigmoid(
            self.prior + self.leaves[tree_indices, nodes - n_splits].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> Forest:
    """Fit a forest to the logistic loss by Newton boosting. With no samples, it predicts 0.5."""
    n_samples, n_features = samples.shape
    bin_edges = np.array(
        [_compute_bin_edges(column, params.n_bins) for column in samples.T]
    )
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    prior = float(np.log((labels.sum() + 1) / (n_samples - labels.sum() + 1)))
    log_odds = np.full(n_samples, prior)
    rng = np.random.default_rng(params.seed)
    trees = []
    for _ in range(params.n_trees):
        feature_subset = rng.permutation(n_features)[
            : max(1, int(n_features * params.feature_share))
        ]
        probs = _sigmoid(log_odds)
        gradient, hessian = probs - labels, probs * (1 - probs)
        split_features, split_bins, leaf_indices = _grow_tree(
            bins[feature_subset], gradient, hessian, params
        )
        grad_sum, hess_sum = (
            np.bincount(leaf_indices, w, 2**params.depth) for w in (gradient, hessian)
        )
        leaf_values = -params.learning_rate * grad_sum / (hess_sum + params.l2)
        log_odds += leaf_values[leaf_indices]
        trees.append(
            (
                feature_subset[split_features],
                bin_edges[feature_subset[split_features], split_bins],
                leaf_values,
            )
        )
    return Forest(*map(np.array, zip(*trees)), prior)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges: midpoints at the quantiles and widest gaps, ending with inf."""
    distinct_values = np.unique(values)
    edges = np.full(n_bins, np.inf)
    gap_indices = np.arange(len(distinct_values) - 1)
    if len(gap_indices) >= n_bins:
        n_widest = n_bins // 8
        quantiles = np.quantile(
            values, np.linspace(0, 1, n_bins - n_widest)[:-1], method="lower"
        )
        widest_gaps = np.argsort(-np.diff(distinct_values), kind="stable")[:n_widest]
        gap_indices = np.union1d(
            np.searchsorted(distinct_values, quantiles).clip(max=gap_indices[-1]),
            widest_gaps,
        )
    edges[: len(gap_indices)] = (
        distinct_values[gap_indices] + distinct_values[gap_indices + 1]
    ) / 2
    return edges


def _grow_tree(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's split feature and highest left-child bin, and each sample's leaf index."""
    n_bins = params.n_bins
    sample_indices = np.arange(bins.shape[1])
    node_indices = np.zeros(len(sample_indices), np.intp)
    split_features, split_bins = [], []
    for level in range(params.depth):
        histogram_indices, n_nodes = node_indices * n_bins + bins, 2**level
        histograms = [
            [
                np.bincount(indices, weights, n_nodes * n_bins)
                for indices in histogram_indices
            ]
            for weights in (gradient, hessian)
        ]
        left = np.reshape(histograms, (2, len(bins), n_nodes, n_bins)).cumsum(axis=-1)
        total = left[..., -1:]
        scores = [
            grad_sum**2 / (hess_sum + params.l2)
            for grad_sum, hess_sum in (left, total - left, total)
        ]
        gains = (scores[0] + scores[1] - scores[2]).swapaxes(0, 1).reshape(n_nodes, -1)
        best_feature, best_bin = np.divmod(gains.argmax(axis=1), n_bins)
        best_bin[gains.max(axis=1) < params.min_gain] = n_bins - 1
        node_indices = 2 * node_indices + (
            bins[best_feature[node_indices], sample_indices] > best_bin[node_indices]
        )
        split_features.append(best_feature)
        split_bins.append(best_bin)
    return np.concatenate(split_features), np.concatenate(split_bins), node_indices


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
