"""Histogram-based gradient boosting on a bounded sample, with the trees stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class FlatTrees:
    """An ensemble of complete binary trees, one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a level-wise traversal vectorised over rows and trees."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        rows = np.arange(len(matrix))[:, None]
        nodes = np.zeros((len(matrix), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    matrix[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return _sigmoid(self.prior + self.leaves[trees, nodes - n_internal].sum(axis=1))


@dataclass(frozen=True)
class HistogramBoosting:
    """Second-order gradient boosting with log loss, choosing splits from histograms over quantile bins."""

    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    l2: float = 1.0
    n_bins: int = 64

    def fit(
        self, matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> FlatTrees:
        """Fit on weighted samples with 0/1 labels. A model fitted on empty input always predicts 0.5."""
        edges = np.array([self._edges(values) for values in matrix.T])
        bins = np.array(
            [
                np.searchsorted(feature_edges, values)
                for feature_edges, values in zip(edges, matrix.T)
            ]
        )
        prior = float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
        margins = np.full(len(labels), prior)
        trees = []
        for _ in range(self.n_trees):
            p = _sigmoid(margins)
            gradients, hessians = weights * (p - labels), weights * p * (1 - p)
            features, split_bins, leaf_ids = self._grow(bins, gradients, hessians)
            g, h = (
                np.bincount(leaf_ids, values, 2**self.depth)
                for values in (gradients, hessians)
            )
            leaf_values = -self.learning_rate * g / (h + self.l2)
            margins += leaf_values[leaf_ids]
            trees.append((features, edges[features, split_bins], leaf_values))
        return FlatTrees(prior, *map(np.array, zip(*trees)))

    def _edges(self, values: np.ndarray) -> np.ndarray:
        """Compute upper bin edges as midpoints between adjacent values, at quantiles and in the widest gaps."""
        distinct, counts = np.unique(values.astype(np.float64), return_counts=True)
        gaps = np.arange(len(distinct) - 1)
        if len(gaps) >= self.n_bins:
            widest = np.argsort(-np.diff(distinct), kind="stable")[: self.n_bins // 8]
            ranks = np.linspace(0, len(values), self.n_bins - len(widest) + 1)[1:-1]
            gaps = np.union1d(
                widest, np.searchsorted(np.cumsum(counts), ranks).clip(max=gaps[-1])
            )
        edges = np.full(self.n_bins, np.inf)
        edges[: len(gaps)] = (distinct[gaps] + distinct[gaps + 1]) / 2
        return edges

    def _grow(
        self, bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree. Return each internal node's split feature and last left bin, and each row's leaf index."""
        rows = np.arange(len(gradients))
        node_ids = np.zeros(len(rows), np.intp)
        features, split_bins = [], []
        for level in range(self.depth):
            hist_indices = bins + node_ids * self.n_bins
            g, h = (
                self._left_sums(hist_indices, values, 2**level)
                for values in (gradients, hessians)
            )
            left_score = g**2 / (h + self.l2)
            right_score = (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + self.l2)
            gains = (left_score + right_score - left_score[..., -1:]).reshape(
                2**level, -1
            )
            feature, split_bin = np.divmod(gains.argmax(axis=1), self.n_bins)
            split_bin[gains.max(axis=1) <= 1e-9] = self.n_bins - 1
            node_ids = 2 * node_ids + (
                bins[feature[node_ids], rows] > split_bin[node_ids]
            )
            features.append(feature)
            split_bins.append(split_bin)
        return np.concatenate(features), np.concatenate(split_bins), node_ids

    def _left_sums(
        self, hist_indices: np.ndarray, values: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Compute cumulative histograms of ``values`` by node, feature and bin."""
        histograms = [
            np.bincount(row, values, n_nodes * self.n_bins).reshape(n_nodes, -1)
            for row in hist_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)
