"""Gradient-boosted trees and lasso logistic regression for bounded, in-memory samples."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BINS = 64
LEAF_PENALTY = 1.0
MIN_LEAF_ROWS = 3

# A split condition: (feature index, whether the value must exceed the threshold, threshold).
Condition = tuple[int, bool, float]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(margins / 2))


def prior_margin(labels: np.ndarray) -> float:
    """Return the log-odds of the positive class, smoothed to stay finite for single-class or empty input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


@dataclass(frozen=True)
class Tree:
    """A complete binary tree: node ``i`` routes a row to ``2i + 2`` if above its threshold, else ``2i + 1``.

    A node that doesn't split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaf_values: np.ndarray

    def values(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted leaf value for each sample."""
        node = np.zeros(len(samples), np.int64)
        row_indices = np.arange(len(samples))
        for _ in range(len(self.features).bit_length()):
            node = (
                2 * node
                + 1
                + (samples[row_indices, self.features[node]] > self.thresholds[node])
            )
        return self.leaf_values[node - len(self.features)]

    def paths(
        self, node: int = 0, path: tuple[Condition, ...] = ()
    ) -> Iterator[tuple[Condition, ...]]:
        """Yield the decision path from the root to each non-root node."""
        if node < len(self.features) and np.isfinite(self.thresholds[node]):
            for above in (False, True):
                child_path = (
                    *path,
                    (int(self.features[node]), above, float(self.thresholds[node])),
                )
                yield child_path
                yield from self.paths(2 * node + 1 + above, child_path)


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble that predicts the log-odds of the positive class."""

    start: float
    trees: tuple[Tree, ...]

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each sample."""
        return sum(
            (tree.values(samples) for tree in self.trees),
            np.full(len(samples), self.start),
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rate: float,
    feature_share: float = 1.0,
) -> BoostedTrees:
    """Fit an ensemble by Newton boosting on the logistic loss, subsampling features for each tree."""
    bin_edges = [_compute_bin_edges(column) for column in samples.T]
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    base_margin = prior_margin(labels)
    fitted_trees = []
    rng = np.random.default_rng(0)
    margins = np.full(len(samples), base_margin)
    for _ in range(trees):
        probs = sigmoid(margins)
        features = rng.permutation(len(bin_edges))[
            : max(round(feature_share * len(bin_edges)), 1)
        ]
        fitted_trees.append(
            _grow_tree(
                bins,
                bin_edges,
                features,
                rate * (labels - probs),
                probs * (1 - probs),
                depth,
            )
        )
        margins += fitted_trees[-1].values(samples)
    return BoostedTrees(base_margin, tuple(fitted_trees))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return at most ``BINS - 1`` bin edges, each the midpoint of two adjacent quantiles."""
    quantiles = np.unique(values)
    if len(quantiles) > BINS:
        quantiles = np.unique(
            np.quantile(values, np.linspace(0, 1, BINS), method="nearest")
        )
    return (quantiles[1:] + quantiles[:-1]) / 2


def _grow_tree(
    bins: np.ndarray,
    bin_edges: list,
    feature_subset: np.ndarray,
    neg_gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    """Grow one tree level by level, using histograms to find the best split for each node."""
    features, thresholds = [], []
    node = np.zeros(bins.shape[1], np.int64)
    for n_nodes in 2 ** np.arange(depth):
        gains = np.hstack(
            [
                _split_gains(node * BINS + bins[f], n_nodes, neg_gradients, hessians)
                for f in feature_subset
            ]
        )
        best_index, split_bin = np.divmod(gains.argmax(axis=1), BINS)
        feature, should_split = feature_subset[best_index], gains.max(axis=1) > 0
        features += feature.tolist()
        thresholds += [
            bin_edges[f][b] if split else np.inf
            for f, b, split in zip(feature, split_bin, should_split)
        ]
        node = 2 * node + (
            should_split[node]
            & (bins[feature[node], np.arange(len(node))] > split_bin[node])
        )
    neg_gradient_sum, hessian_sum = (
        np.bincount(node, weights, 2**depth) for weights in (neg_gradients, hessians)
    )
    return Tree(
        np.array(features),
        np.array(thresholds),
        neg_gradient_sum / (hessian_sum + LEAF_PENALTY),
    )


def _split_gains(
    node_bins: np.ndarray, n_nodes: int, neg_gradients: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Return the loss reduction from splitting each node after each bin of one feature."""
    histograms = [
        np.bincount(node_bins, weights, n_nodes * BINS)
        for weights in (neg_gradients, hessians, None)
    ]
    left = np.array(histograms).reshape(3, n_nodes, BINS).cumsum(axis=2)
    parent = left[:, :, -1:]
    right = parent - left
    left_score, right_score, parent_score = (
        sums[0] ** 2 / (sums[1] + LEAF_PENALTY) for sums in (left, right, parent)
    )
    return np.where(
        np.minimum(left[2], right[2]) >= MIN_LEAF_ROWS,
        left_score + right_score - parent_score,
        0,
    )


def fit_lasso_logistic(
    samples: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    tolerance: float = 1e-3,
    max_iterations: int = 30,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the mean logistic loss plus ``penalty * sum(|weights|)``.

    Each Newton step solves a weighted lasso problem by coordinate descent (Friedman, Hastie and
    Tibshirani, "Regularization paths for generalized linear models", 2010).
    """
    design = np.column_stack([np.ones(len(samples)), samples])
    weights = np.append(prior_margin(labels), np.zeros(samples.shape[1]))
    penalties = np.append(0, np.full(samples.shape[1], penalty * len(samples)))
    for _ in range(max_iterations if len(set(labels)) > 1 else 0):
        probs = sigmoid(design @ weights)
        weighted = design * np.sqrt(np.maximum(probs * (1 - probs), 1e-5))[:, None]
        step = _lasso_step(
            weighted.T @ weighted,
            design.T @ (labels - probs),
            weights,
            penalties,
            tolerance,
        )
        weights = weights + step
        if np.abs(design @ step).max() < tolerance:
            break
    return float(weights[0]), weights[1:]


def _lasso_step(
    hessian: np.ndarray,
    neg_gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    weights = initial_weights.copy()
    for _ in range(100):
        previous_weights = weights.copy()
        active_set = ((weights != 0) | (np.abs(neg_gradient) > penalties)) & (
            hessian.diagonal() > 0
        )
        for j in np.flatnonzero(active_set):
            residual_corr = neg_gradient[j] + hessian[j, j] * weights[j]
            new_weight = (
                np.sign(residual_corr)
                * max(abs(residual_corr) - penalties[j], 0)
                / hessian[j, j]
            )
            neg_gradient = neg_gradient - (new_weight - weights[j]) * hessian[j]
            weights[j] = new_weight
        if np.abs(weights - previous_weights).max() < tolerance:
            break
    return weights - initial_weights
