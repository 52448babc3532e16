"""Gradient-boosted trees for binary classification (Friedman, 2001), with Newton-step leaf values.

The trees are oblivious: all nodes at a level use the same split. Prediction therefore takes one
vectorized comparison per level and one table lookup per tree.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32


class Tree(NamedTuple):
    """An oblivious tree with one feature and threshold per level, and one value per leaf."""

    features: list[int]
    thresholds: list[float]
    values: np.ndarray

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf index of each example."""
        leaves = np.zeros(features.shape[1], dtype=np.int16)
        for feature, threshold in zip(self.features, self.thresholds, strict=True):
            leaves += leaves + (features[feature] > threshold)
        return leaves


def log_odds(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Predict the log-odds for each column of a (features, examples) matrix."""
    return sum(
        (tree.values[tree.leaves(features)] for tree in trees),
        np.zeros(features.shape[1]),
    )


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    depth: int,
    learning_rate: float,
    examples_per_tree: int = 6000,
    seed: int = 0,
) -> list[Tree]:
    """Fit trees with logistic loss, choosing splits on examples sampled by gradient magnitude."""
    rng = np.random.default_rng(seed)
    bin_edges = [_compute_bin_edges(feature) for feature in features]
    binned = np.array(
        [edges.searchsorted(feature) for edges, feature in zip(bin_edges, features)]
    )
    trees, scores = [], np.zeros(len(labels))
    for _ in range(num_trees):
        predicted = 1 / (1 + np.exp(-scores))
        gradients, hessians = labels - predicted, predicted * (1 - predicted)
        abs_gradients = np.abs(gradients) + 1e-9
        sample_probs = np.minimum(
            abs_gradients * examples_per_tree / abs_gradients.sum(), 1
        )
        sampled = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        weighted = (
            values[sampled] / sample_probs[sampled] for values in (gradients, hessians)
        )
        splits = _find_best_splits(binned[:, sampled], *weighted, depth)
        tree = Tree(
            [f for f, _ in splits],
            [bin_edges[f][b] for f, b in splits],
            np.zeros(1 << depth),
        )
        leaves = tree.leaves(features)
        grad_sum, hess_sum = (
            np.bincount(leaves, v, 1 << depth) for v in (gradients, hessians)
        )
        tree.values[:] = learning_rate * grad_sum / (hess_sum + 1)
        scores += tree.values[leaves]
        trees.append(tree)
    return trees


def _compute_bin_edges(feature: np.ndarray) -> np.ndarray:
    """Return the upper bounds of `BINS` quantile bins, padding unused bins with infinity."""
    bounds = np.unique(np.quantile(feature, np.linspace(0, 1, BINS), method="lower"))
    return np.pad(bounds, (0, BINS - len(bounds)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> list[tuple[int, int]]:
    """Return, for each level, the feature and bin with the highest total gain across leaves."""
    splits = []
    leaves = np.zeros(binned.shape[1], dtype=np.int64)
    tiled_weights = [np.tile(values, len(binned)) for values in (gradients, hessians)]
    for level in range(depth):
        shape = (len(binned), 1 << level, BINS)
        histogram_indices = (
            (np.arange(len(binned))[:, None] << level) + leaves
        ) * BINS + binned
        grad_sum, hess_sum = (
            np.bincount(histogram_indices.ravel(), values, np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in tiled_weights
        )
        gains = grad_sum**2 / (hess_sum + 1)
        gains += (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + 1
        )
        feature, split_bin = divmod(int(gains.sum(axis=1).argmax()), BINS)
        splits.append((feature, split_bin))
        leaves += leaves + (binned[feature] > split_bin)
    return splits
