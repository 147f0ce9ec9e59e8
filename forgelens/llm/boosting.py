"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass
from math import ceil

import numpy as np

from forgelens.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. ``ridge`` is the L2 penalty on leaf values.

    Each tree is trained on a random ``feature_share`` fraction of the features, so that the model
    does not rely on whichever feature happens to separate the examples first.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_rows: int = 2
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature value exceeds the threshold. Nodes without a split have an
    infinite threshold, so every sample traverses every tree in the same number of steps.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base_margin: float

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each sample."""
        n_trees, n_internal_nodes = self.features.shape
        tree_ids = np.arange(n_trees)
        node_ids = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return sigmoid(
            self.base_margin
            + self.leaves[tree_ids, node_ids - n_internal_nodes].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> TreeEnsemble:
    """Fit an ensemble by Newton boosting on the logistic loss. With no samples, it predicts 0.5."""
    bin_edges = np.stack(
        [_compute_bin_edges(column, config.bins) for column in samples.T]
    )
    binned = np.stack([np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)])
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), base_margin)
    trees = []
    rng = np.random.default_rng(config.seed)
    features_per_tree = ceil(config.feature_share * len(bin_edges))
    for _ in range(config.trees):
        probabilities = sigmoid(margins)
        feature_subset = rng.permutation(len(bin_edges))[:features_per_tree]
        derivatives = probabilities - labels, probabilities * (1 - probabilities)
        split_features, split_bins, leaf_values, leaf_ids = _grow_tree(
            binned[feature_subset], *derivatives, config
        )
        margins += leaf_values[leaf_ids]
        trees.append((feature_subset[split_features], split_bins, leaf_values))
    split_features, split_bins, leaf_values = map(np.stack, zip(*trees))
    return TreeEnsemble(
        split_features, bin_edges[split_features, split_bins], leaf_values, base_margin
    )


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each bin's upper edge, midway between adjacent values and padded with infinity.

    Most edges are placed at quantiles. The widest gaps also get an edge, as rare values would
    otherwise share a bin with distant common ones.
    """
    distinct, counts = np.unique(values, return_counts=True)
    quantile = (
        np.cumsum(counts)[:-1] * (n_bins - n_bins // 8 - 1) // max(len(values), 1)
    )
    is_edge = np.diff(quantile, prepend=-1) > 0
    is_edge[np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 8]] = True
    edges = ((distinct[:-1] + distinct[1:]) / 2)[is_edge]
    return np.pad(edges, (0, n_bins - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
):
    """Grow a tree level-wise; return split features, split bins, leaf values and sample leaf IDs."""
    sample_ids = np.arange(len(gradients))
    node_ids, split_features, split_bins = np.zeros_like(sample_ids), [], []
    for level in range(config.depth):
        histogram_indices = node_ids * config.bins + binned
        histograms = [
            [
                np.bincount(column, weights, config.bins << level)
                for column in histogram_indices
            ]
            for weights in (gradients, hessians, None)
        ]
        # After the axis swap, indexed by statistic, node, feature and bin.
        shape = (3, len(binned), 1 << level, config.bins)
        left = np.reshape(histograms, shape).swapaxes(1, 2).cumsum(axis=-1)
        total = left[..., -1:]
        scores = [
            stats[0] ** 2 / (stats[1] + config.ridge)
            for stats in (left, total - left, total)
        ]
        is_valid_split = np.minimum(left[2], total[2] - left[2]) >= config.min_leaf_rows
        gains = ((scores[0] + scores[1] - scores[2]) * is_valid_split).reshape(
            1 << level, -1
        )
        best_feature, best_bin = np.divmod(gains.argmax(axis=1), config.bins)
        best_bin[gains.max(axis=1) <= 0] = config.bins - 1
        node_ids = 2 * node_ids + (
            binned[best_feature[node_ids], sample_ids] > best_bin[node_ids]
        )
        split_features.append(best_feature)
        split_bins.append(best_bin)
    gradient_sums, hessian_sums = (
        np.bincount(node_ids, w, 1 << config.depth) for w in (gradients, hessians)
    )
    leaf_values = -config.learning_rate * gradient_sums / (hessian_sums + config.ridge)
    return (
        np.concatenate(split_features),
        np.concatenate(split_bins),
        leaf_values,
        node_ids,
    )
