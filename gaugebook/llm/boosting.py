"""Gradient-boosted trees for binary classification, with probability calibration."""

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Full binary trees of equal depth, in heap order. A sample goes right if its feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds of each sample."""
        tree_ids = np.arange(len(self.leaves))
        n_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - n_internal_nodes].sum(axis=1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_reg: float = 1.0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the log loss, finding splits in histograms of quantile-binned features."""
    n_features = samples.shape[1]
    n_internal_nodes = 2**depth - 1
    bin_edges = np.full((n_features, BINS), np.inf)
    for feature, column in enumerate(samples.T):
        unique_values = np.unique(column)
        split_points = (
            unique_values
            if len(unique_values) < BINS
            else np.quantile(column, np.arange(1, BINS) / BINS, method="lower")
        )
        bin_edges[feature, : len(split_points)] = split_points
    bin_indices = np.stack(
        [
            np.searchsorted(bin_edges[f], samples[:, f]) + f * BINS
            for f in range(n_features)
        ],
        axis=1,
    )

    model = BoostedTrees(
        np.zeros((n_trees, n_internal_nodes), np.intp),
        np.zeros((n_trees, n_internal_nodes)),
        np.zeros((n_trees, 2**depth)),
    )
    margins = np.zeros(len(samples))
    sample_indices = np.arange(len(samples))
    for tree in range(n_trees):
        probabilities = sigmoid(margins)
        derivatives = (labels - probabilities, probabilities * (1 - probabilities))
        histogram_weights = [
            np.repeat(derivative, n_features) for derivative in derivatives
        ]
        nodes = np.zeros(len(samples), np.intp)
        for level in range(depth):
            n_nodes = 2**level
            histogram_indices = (
                bin_indices + nodes[:, None] * n_features * BINS
            ).ravel()
            neg_grad, hess = (
                np.bincount(histogram_indices, derivative, n_nodes * n_features * BINS)
                .reshape(n_nodes, n_features, BINS)
                .cumsum(axis=2)
                for derivative in histogram_weights
            )
            gains = neg_grad**2 / (hess + l2_reg) + (
                neg_grad[..., -1:] - neg_grad
            ) ** 2 / (hess[..., -1:] - hess + l2_reg)
            features, bins = np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), BINS)
            model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                features, bins
            ]
            nodes = 2 * nodes + (
                samples[sample_indices, features[nodes]]
                > bin_edges[features, bins][nodes]
            )
        neg_grad, hess = (
            np.bincount(nodes, derivative, 2**depth) for derivative in derivatives
        )
        model.leaves[tree] = learning_rate * neg_grad / (hess + l2_reg)
        margins += model.leaves[tree, nodes]
    return model


def fit_calibration(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression by pooling adjacent violators. Return ``np.interp`` knots from margin to probability."""
    # Sentinel negative and positive examples at extreme margins keep the curve defined where there is no data.
    unique_margins, group_ids = np.unique(
        np.append(margins, [-20.0, 20.0]), return_inverse=True
    )
    counts = np.bincount(group_ids)
    positives = np.bincount(group_ids, np.append(labels, [0.0, 1.0]))
    pools = []
    for pool in np.stack([counts, positives, counts * unique_margins], axis=1):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, positives, margin_sums = np.transpose(pools)
    return margin_sums / counts, positives / counts


def find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the decision threshold with the lowest cost on these samples, where a false positive costs 1.

    Ties go to the threshold closest to the optimum for perfectly calibrated probabilities.
    """
    bayes_threshold = 1 / (1 + false_negative_cost)
    candidates = np.append(np.linspace(0.2, 0.8, 13), bayes_threshold)
    predictions = probabilities >= candidates[:, None]
    costs = predictions @ (1 - labels) + false_negative_cost * (~predictions @ labels)
    return float(
        candidates[np.lexsort((np.abs(candidates - bayes_threshold), costs))[0]]
    )
