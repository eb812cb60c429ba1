"""Histogram-based gradient-boosted trees for binary classification."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. A leaf's weight is the sum of its rows' Hessians, p(1 - p)."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_weight: float = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees stored as arrays, one row per tree; node n has children 2n+1 and 2n+2.

    A sample goes right if its feature exceeds the threshold. Nodes where no split improves the
    loss have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's positive-class probability, vectorized over samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        node_ids = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return _sigmoid(
            self.bias + self.leaves[tree_ids, node_ids - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit trees by Newton boosting on log loss. With no samples, the model always predicts 0.5."""
    num_internal_nodes = 2**params.depth - 1
    model = BoostedTrees(
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, num_internal_nodes), np.int64),
        thresholds=np.full((params.trees, num_internal_nodes), np.inf),
        leaves=np.zeros((params.trees, num_internal_nodes + 1)),
    )
    if not len(labels):
        return model
    bin_edges = np.stack(
        [_compute_bin_edges(column, params.bins) for column in samples.T]
    )
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins = np.full(len(labels), model.bias)
    sample_ids = np.arange(len(labels))
    for tree in range(params.trees):
        probs = _sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        node_ids = np.zeros(len(labels), np.int64)
        for num_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                binned, node_ids, num_nodes, residuals, hessians, params
            )
            model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            model.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                feature, split_bin
            ]
            node_ids = 2 * node_ids + (
                binned[feature[node_ids], sample_ids] > split_bin[node_ids]
            )
        residual_sums, hessian_sums = (
            np.bincount(node_ids, values, num_internal_nodes + 1)
            for values in (residuals, hessians)
        )
        model.leaves[tree] = (
            params.learning_rate * residual_sums / (hessian_sums + params.l2)
        )
        margins += model.leaves[tree, node_ids]
    return model


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each bin's upper edge, midway between two observed values; the last is infinite.

    Most edges are quantiles. The rest fall in the widest gaps, which tend to separate classes.
    """
    unique_values, counts = np.unique(values, return_counts=True)
    num_gap_edges = num_bins // 8
    quantile_ranks = np.linspace(0, len(values), num_bins - num_gap_edges + 1)[1:-1]
    gap_indices = np.argsort(-np.diff(unique_values), kind="stable")[:num_gap_edges]
    lower_indices = np.union1d(
        np.searchsorted(np.cumsum(counts), quantile_ranks), gap_indices
    )
    lower_indices = lower_indices[lower_indices < len(unique_values) - 1]
    edges = np.full(num_bins, np.inf)
    edges[: len(lower_indices)] = (
        unique_values[lower_indices] + unique_values[lower_indices + 1]
    ) / 2
    return edges


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a tree level."""
    histogram_indices = binned + node_ids * params.bins

    def compute_split_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        histograms = [
            np.bincount(indices, values, num_nodes * params.bins)
            for indices in histogram_indices
        ]
        left = np.stack(
            [sums.reshape(num_nodes, params.bins) for sums in histograms], axis=1
        ).cumsum(2)
        return left, left[..., -1:] - left

    left_residual, right_residual = compute_split_sums(residuals)
    left_hessian, right_hessian = compute_split_sums(hessians)
    gains = (
        left_residual**2 / (left_hessian + params.l2)
        + right_residual**2 / (right_hessian + params.l2)
        - (left_residual + right_residual) ** 2
        / (left_hessian + right_hessian + params.l2)
    )
    gains[np.minimum(left_hessian, right_hessian) < params.min_leaf_weight] = 0
    gains = gains.reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(gains.max(axis=1) > 1e-9, split_bin, params.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))
