"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``min_gain`` is the log loss reduction that a split must exceed."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    min_leaf_rows: int = 3
    min_gain: float = 1.0
    l2: float = 2.0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row, in which node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature value exceeds the node's threshold. Unsplit nodes have an
    infinite threshold, so all paths have the same length and traversal can be vectorised across trees.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each sample."""
        tree_count, internal_node_count = self.features.shape
        trees = np.arange(tree_count)
        nodes = np.zeros((len(samples), tree_count), np.int64)
        for _ in range(internal_node_count.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.prior + self.leaves[trees, nodes - internal_node_count].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit trees to 0/1 labels using Newton steps on the log loss. With no samples, the model always predicts 0.5."""
    edges = np.stack([_bin_edges(column, params.bins) for column in samples.T])
    binned = np.stack(
        [
            np.searchsorted(edge, column)
            for edge, column in zip(edges, samples.T, strict=True)
        ]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), prior)
    trees = []
    for _ in range(params.trees):
        probabilities = _sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        features, split_bins, leaf_ids = _grow_tree(binned, gradients, hessians, params)
        grad_sums, hess_sums = (
            np.bincount(leaf_ids, weights, 2**params.depth)
            for weights in (gradients, hessians)
        )
        leaf_values = -params.learning_rate * grad_sums / (hess_sums + params.l2)
        margins += leaf_values[leaf_ids]
        trees.append((features, edges[features, split_bins], leaf_values))
    return Forest(prior, *map(np.stack, zip(*trees, strict=True)))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(values: np.ndarray, bin_count: int) -> np.ndarray:
    """Return each quantile bin's upper edge, midway between adjacent distinct values. The last edge is infinite."""
    distinct, counts = np.unique(values.astype(np.float64), return_counts=True)
    indices = np.unique(
        np.searchsorted(
            np.cumsum(counts), np.arange(1, bin_count) * len(values) / bin_count
        )
    )
    indices = indices[indices < len(distinct) - 1]
    return np.concatenate(
        [
            (distinct[indices] + distinct[indices + 1]) / 2,
            np.full(bin_count - len(indices), np.inf),
        ]
    )


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level by level. Return each node's split feature and highest left bin, and each row's leaf."""
    row_indices = np.arange(len(gradients))
    bin_count = params.bins
    node_ids = np.zeros(len(gradients), np.int64)
    levels = []
    for node_count in 2 ** np.arange(params.depth):
        # Gradient sums, hessian sums and row counts by node, feature and bin.
        histograms = np.empty((3, node_count, len(binned), bin_count))
        for feature, column in enumerate(binned):
            flat_indices = node_ids * bin_count + column
            for stat, weights in enumerate((gradients, hessians, None)):
                histograms[stat, :, feature] = np.bincount(
                    flat_indices, weights, node_count * bin_count
                ).reshape(node_count, bin_count)
        left = histograms.cumsum(axis=-1)
        parent = left[..., -1:]
        right = parent - left

        left_score, right_score, parent_score = (
            sums[0] ** 2 / (sums[1] + params.l2) for sums in (left, right, parent)
        )
        is_valid_split = np.minimum(left[2], right[2]) >= params.min_leaf_rows
        gains = np.where(
            is_valid_split, (left_score + right_score - parent_score) / 2, 0
        ).reshape(node_count, -1)
        features, split_bins = np.divmod(gains.argmax(axis=1), bin_count)
        split_bins[gains.max(axis=1) <= params.min_gain] = bin_count - 1
        levels.append((features, split_bins))
        node_ids = 2 * node_ids + (
            binned[features[node_ids], row_indices] > split_bins[node_ids]
        )
    features, split_bins = map(np.concatenate, zip(*levels, strict=True))
    return features, split_bins, node_ids
