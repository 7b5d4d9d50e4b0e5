"""Decision tree split finding and traversal.

Trees are arrays indexed by ``[..., node]``. A row at ``node`` descends to ``left[node]`` if its value of
``feature[node]`` is at most ``threshold[node]``, and otherwise to ``left[node] + 1``. A leaf has ``left == 0``.
Boosting uses histogram-based split finding with the second-order gain of Chen and Guestrin (2016).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

MAX_BINS = 256
MIN_HESSIAN = 1e-3
_CELLS_PER_CHUNK = 1 << 15


class TreeConstraints(NamedTuple):
    """Size limits and regularisation parameters for a single tree."""

    max_leaves: int
    max_depth: int
    min_leaf_rows: int
    min_leaf_hessian: float
    l1: float
    l2: float


def soft_threshold(gradient: np.ndarray, l1: float) -> np.ndarray:
    """Shrink ``gradient`` towards zero by ``l1``, without crossing zero."""
    return gradient - gradient.clip(-l1, l1) if l1 else gradient


def stack_trees(trees: Sequence[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Stack the trees' corresponding arrays into zero-padded arrays indexed by ``[tree, node]``."""
    stacked = []
    for arrays in zip(*trees):
        sizes = np.array([len(array) for array in arrays])
        values = np.concatenate(arrays)
        padded = np.zeros((len(sizes), sizes.max()), values.dtype)
        padded[np.arange(sizes.max()) < sizes[:, None]] = values
        stacked.append(padded)
    return stacked


def find_leaves(
    values: np.ndarray, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray
) -> np.ndarray:
    """Return the leaf node that each row of ``values`` reaches in each tree, indexed by ``[..., row]``."""
    n_rows, n_features = values.shape
    batch_shape = left.shape[:-1]
    n_nodes = left.shape[-1]
    roots = np.arange(0, left.size, n_nodes)[:, None]
    is_internal = left.reshape(-1, n_nodes) > 0
    # Leaves point to themselves so that all rows can take the same number of steps.
    next_node = (
        np.where(is_internal, left.reshape(-1, n_nodes), np.arange(n_nodes)) + roots
    ).ravel()
    feature = feature.ravel()
    threshold = threshold.ravel()
    is_internal = is_internal.ravel()
    flat_values = values.ravel()
    row_offsets = np.arange(n_rows) * n_features
    leaves = np.empty((len(roots), n_rows), np.min_scalar_type(n_nodes))
    trees_per_chunk = max(1, _CELLS_PER_CHUNK // max(n_rows, 1))
    for start in range(0, len(roots), trees_per_chunk):
        root = roots[start : start + trees_per_chunk]
        node = root
        while (active := is_internal[node]).any():
            node = next_node[node] + (
                active & (flat_values[row_offsets + feature[node]] > threshold[node])
            )
        leaves[start : start + trees_per_chunk] = node - root
    return leaves.reshape(*batch_shape, n_rows)


def find_leaves_columnar(
    columns: np.ndarray, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray
) -> np.ndarray:
    """Variant of ``find_leaves`` for one small tree and many rows, with input indexed by ``[feature, row]``.

    Splits are evaluated bottom-up on whole columns, which is far cheaper than per-row lookups.
    """
    dtype, leaves = np.min_scalar_type(len(left)), {}
    for node in np.flatnonzero(left)[::-1].tolist():
        child = int(left[node])
        left_leaf, right_leaf = (
            leaves.pop(n) if n in leaves else np.array([n], dtype)
            for n in (child, child + 1)
        )
        # The unsigned subtraction may wrap around, but the addition wraps it back.
        leaves[node] = (columns[feature[node]] > threshold[node]).view(np.uint8) * (
            right_leaf - left_leaf
        ) + left_leaf
    return leaves[0] if leaves else np.zeros(columns.shape[1], dtype)


def grow_by_gain(
    histogram_fn: Callable, bin_offsets: np.ndarray, limits: TreeConstraints
) -> tuple[np.ndarray, np.ndarray]:
    """Split the highest-gain leaves first. Return ``[feature, threshold, left]`` and ``[gradient, hessian, count]``.

    ``histogram_fn(partial_tree, nodes)`` returns those three sums over the rows at or below each bin, indexed by
    ``[node, statistic, bin_offsets[feature] + bin]``. It is called once per level and may aggregate across a cluster.
    """
    max_nodes = 2 * limits.max_leaves - 1
    feature, threshold, left = tree = np.zeros((3, max_nodes), np.int32)
    [root_histogram] = histogram_fn(tree[:, :1], [0])
    histograms, totals, depths, gains, best_bins = (
        {0: root_histogram},
        [root_histogram[:, -1].tolist()],
        [0],
        {},
        {},
    )

    def can_split(node: int) -> bool:
        _, hessian, count = totals[node]
        is_large_enough = (
            count >= 2 * limits.min_leaf_rows and hessian >= 2 * limits.min_leaf_hessian
        )
        return (
            is_large_enough
            and depths[node] < limits.max_depth
            and len(totals) < max_nodes
        )

    level_start = 0
    while True:
        for node in filter(can_split, range(level_start, len(totals))):
            gain, best_bins[node] = _best_split(histograms[node], totals[node], limits)
            if gain > 0:
                gains[node] = gain
        level_start = len(totals)
        split_budget = (max_nodes - len(totals)) // 2
        # Reserve half the split budget, in case the new children have higher gains than the remaining leaves.
        max_splits = (
            split_budget
            if limits.max_leaves >= 2**limits.max_depth
            else (split_budget + 1) // 2
        )
        parents = sorted(gains, key=gains.get, reverse=True)[:max_splits]
        if not parents:
            return tree[:, :level_start], np.array(totals).T

        splits = []
        for parent in parents:
            del gains[parent]
            left_totals, child = histograms[parent][:, best_bins[parent]].tolist(), len(
                totals
            )
            feature[parent] = bin_offsets.searchsorted(best_bins[parent], "right") - 1
            threshold[parent], left[parent] = (
                best_bins[parent] - bin_offsets[feature[parent]],
                child,
            )
            totals += [
                left_totals,
                [
                    total - left_total
                    for total, left_total in zip(totals[parent], left_totals)
                ],
            ]
            depths += [depths[parent] + 1] * 2
            if can_split(child) or can_split(child + 1):
                splits.append(
                    (
                        parent,
                        *sorted([child, child + 1], key=lambda node: totals[node][2]),
                    )
                )
        # Histogram subtraction: scan only the smaller child's rows and derive its sibling from the parent.
        child_histograms = (
            histogram_fn(tree[:, : len(totals)], [smaller for _, smaller, _ in splits])
            if splits
            else []
        )
        for (parent, smaller, larger), histogram in zip(splits, child_histograms):
            histograms[smaller], histograms[larger] = histogram, histograms.pop(parent)
            histograms[larger] -= histograms[smaller]


def _best_split(
    histogram: np.ndarray, totals: Sequence[float], limits: TreeConstraints
) -> tuple[float, int]:
    """Return a node's highest gain and the first bin that achieves it, given its cumulative ``histogram``."""
    (gradients, hessians, counts), (gradient, hessian, count), l2 = (
        histogram,
        totals,
        limits.l2 + 1e-15,
    )
    is_valid = (counts >= limits.min_leaf_rows) & (
        counts <= count - limits.min_leaf_rows
    )
    is_valid &= (hessians >= limits.min_leaf_hessian) & (
        hessians <= hessian - limits.min_leaf_hessian
    )
    [valid_bins] = is_valid.nonzero()
    if not len(valid_bins):
        return 0.0, 0
    gradients = gradients[valid_bins]
    hessians = hessians[valid_bins]
    left_denominator = hessians + l2
    right_denominator = hessian - hessians + l2
    # Put both children's scores over a common denominator, since division is the slowest step.
    scores = np.square(soft_threshold(gradients, limits.l1)) * right_denominator
    scores += (
        np.square(soft_threshold(gradient - gradients, limits.l1)) * left_denominator
    )
    scores /= left_denominator * right_denominator
    best = scores.argmax()
    parent_score = max(abs(gradient) - limits.l1, 0) ** 2 / (hessian + l2)
    # The relative tolerance prevents rounding errors from counting as gains.
    return scores[best] - parent_score * (1 + 1e-9), valid_bins[best]


def grow_by_gini(
    bins: np.ndarray, labels: np.ndarray, rows: np.ndarray, max_depth: int, rng
) -> list[np.ndarray]:
    """Grow a tree level-wise until pure or at ``max_depth``. Return ``[feature, threshold, left, positive_rate]``.

    ``bins`` is indexed by ``[feature, row]``, and ``rows`` holds the sampled row indices, including repeats. Each
    node considers sqrt(n_features) candidate features, sampled with ``rng``.
    """
    n_candidates = math.isqrt(len(bins))
    feature, threshold, left = tree = np.zeros((3, 2 * len(rows) - 1), np.int32)
    positive_rate, node, n_nodes = np.zeros(len(left)), np.zeros(len(rows), np.intp), 1
    for depth in range(max_depth + 1):
        sizes = np.bincount(node)
        positives = np.bincount(node, labels[rows])
        np.divide(positives, sizes, out=positive_rate[: len(sizes)], where=sizes > 0)
        is_impure = (positives > 0) & (positives < sizes)
        rows = rows[is_impure[node]]
        node = node[is_impure[node]]
        nodes = np.flatnonzero(is_impure)
        if not len(rows) or depth == max_depth:
            break
        candidates = rng.random((len(nodes), len(bins)), np.float32).argpartition(
            n_candidates - 1
        )[:, :n_candidates]
        group = (np.cumsum(is_impure) - 1)[node]
        purity, thresholds = _best_gini_splits(
            bins[candidates[group].T, rows],
            labels[rows],
            group,
            sizes[nodes],
            positives[nodes],
        )
        best = purity.argmax(axis=0)
        # A node with no valid split is retried with newly sampled features at the next level.
        splittable = np.flatnonzero(purity.max(axis=0) > 0)
        parents = nodes[splittable]
        feature[parents], threshold[parents] = (
            candidates[splittable, best[splittable]],
            thresholds[best[splittable], splittable],
        )
        left[parents], n_nodes = n_nodes + 2 * np.arange(
            len(parents)
        ), n_nodes + 2 * len(parents)
        node = np.where(
            left[node] > 0,
            left[node] + (bins[feature[node], rows] > threshold[node]),
            node,
        )
    return [array[:n_nodes].copy() for array in (*tree, positive_rate)]


def _best_gini_splits(
    bins: np.ndarray,
    labels: np.ndarray,
    group: np.ndarray,
    sizes: np.ndarray,
    positives: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best Gini split's purity score (0 if there is none) and threshold per ``[feature, group]``."""
    sorted_keys = np.sort(
        (group * (2 * MAX_BINS) + labels).astype(np.int32)
        + 2 * bins.astype(np.int32, order="C")
    )
    offsets = np.cumsum(sizes) - sizes
    group = np.repeat(np.arange(len(sizes)), sizes)
    n_left = np.arange(1, len(group) + 1) - offsets[group]
    n_right = sizes[group] - n_left
    left_positives = (
        np.cumsum(sorted_keys & 1, axis=1, dtype=np.int32)
        - (np.cumsum(positives) - positives)[group]
    )
    purity = left_positives**2 * (1 / n_left) + (
        positives[group] - left_positives
    ) ** 2 * (1 / np.maximum(n_right, 1))
    current_bin = (sorted_keys >> 1) & (MAX_BINS - 1)
    next_bin = np.roll(current_bin, -1, axis=1)
    # Pack the score and threshold into one integer so that a single max per group finds both.
    packed = (purity * 2**24).astype(np.int64) * MAX_BINS + (
        current_bin + next_bin
    ) // 2
    can_split = (current_bin < next_bin) & (n_right > 0)
    return np.divmod(np.maximum.reduceat(packed * can_split, offsets, axis=1), MAX_BINS)
