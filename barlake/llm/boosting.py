"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Each tree is complete and stored in level order, so node ``i`` has children ``2i + 1`` and ``2i + 2``. An unsplit
node has an infinite threshold and routes all rows left. This lets inference be vectorized across rows and trees.
"""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 64


class BoostingParams(NamedTuple):
    """Training hyperparameters. ``ridge`` is the L2 penalty that shrinks low-support leaf values towards 0."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_rows: int = 3
    feature_share: float = 0.5


class Forest(NamedTuple):
    """A tree ensemble with a ``feature`` and ``threshold`` per internal node and a log-odds contribution per leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    prior: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of ``features``."""
        num_trees, num_internal_nodes = self.feature.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(features), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                features, self.feature[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.threshold[tree_ids, node_ids])
        return _sigmoid(
            self.prior + self.leaf[tree_ids, node_ids - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit the ensemble by minimizing logistic loss with Newton steps. With no training rows, it always predicts 0.5."""
    num_internal_nodes = 2**params.depth - 1
    forest = Forest(
        np.zeros((params.trees, num_internal_nodes), np.int64),
        np.full((params.trees, num_internal_nodes), np.inf),
        np.zeros((params.trees, num_internal_nodes + 1)),
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    if not len(features):
        return forest
    bins = np.array([_compute_bin_edges(values) for values in features.T])
    log_odds = np.full(len(features), forest.prior)
    rng = np.random.default_rng(0)
    for tree_id in range(params.trees):
        probabilities = _sigmoid(log_odds)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        sampled_features = rng.permutation(len(bins))[
            : max(1, round(params.feature_share * len(bins)))
        ]
        node_ids = np.zeros(len(features), np.int64)
        for level in range(params.depth):
            gains = np.stack(
                [
                    _compute_split_gains(
                        node_ids, 2**level, bins[i], gradients, hessians, params
                    )
                    for i in sampled_features
                ],
                1,
            )
            goes_right = np.zeros(len(features), bool)
            for node_id in np.flatnonzero(gains.max(axis=(1, 2)) > 0):
                best_candidate, split_bin = np.unravel_index(
                    gains[node_id].argmax(), gains[node_id].shape
                )
                feature_id = sampled_features[best_candidate]
                in_node = node_ids == node_id
                goes_right |= in_node & (bins[feature_id] > split_bin)
                # Split at the midpoint between the two sides to minimize the risk of misrouting unseen rows.
                threshold = (
                    features[in_node & ~goes_right, feature_id].max()
                    + features[in_node & goes_right, feature_id].min()
                ) / 2
                split_index = tree_id, 2**level - 1 + node_id
                forest.feature[split_index], forest.threshold[split_index] = (
                    feature_id,
                    threshold,
                )
            node_ids = 2 * node_ids + goes_right
        gradient_sums, hessian_sums = (
            np.bincount(node_ids, values, num_internal_nodes + 1)
            for values in (gradients, hessians)
        )
        forest.leaf[tree_id] = (
            -params.learning_rate * gradient_sums / (hessian_sums + params.ridge)
        )
        log_odds += forest.leaf[tree_id, node_ids]
    return forest


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute bin edges for one feature and return the bin index of each value.

    Half of the edges are quantiles. The rest are evenly spaced, so that gaps between classes also get an edge.
    """
    fractions = np.linspace(0, 1, _NUM_BINS // 2 + 1)[1:-1]
    edges = np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )
    return np.searchsorted(edges, values).astype(np.uint8)


def _compute_split_gains(
    node_ids: np.ndarray,
    num_nodes: int,
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> np.ndarray:
    """Compute the loss reduction from splitting each node after each bin, using one feature's histograms."""
    flat_indices = node_ids * _NUM_BINS + bins
    histograms = np.array(
        [
            np.bincount(flat_indices, weights, num_nodes * _NUM_BINS)
            for weights in (gradients, hessians, None)
        ]
    )
    left = histograms.reshape(3, num_nodes, _NUM_BINS).cumsum(axis=2)
    parent = left[:, :, -1:]
    right = parent - left
    left_score, right_score, parent_score = (
        stats[0] ** 2 / (stats[1] + params.ridge) for stats in (left, right, parent)
    )
    is_valid_split = np.minimum(left[2], right[2]) >= max(1, params.min_leaf_rows)
    return np.where(is_valid_split, left_score + right_score - parent_score, 0)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
