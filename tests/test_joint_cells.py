"""Tests for wide-table histograms: marginalising joint histograms and serialising task results."""

import pickle

import numpy as np

from riskloom.learners.gradients import GradientBlock, LogLoss


def test_joint_histograms_of_any_shape_marginalise_exactly():
    rng = np.random.default_rng(2)
    bins_per_feature = [32, 19, 9, 16, 12, 5] * 9 + [1, 2, 200]
    n_rows = 40_000
    bins = rng.integers(0, np.c_[bins_per_feature], (len(bins_per_feature), n_rows))
    labels = rng.integers(0, 2, n_rows)
    loss = LogLoss.of(np.bincount(labels).tolist(), True)
    block = GradientBlock(
        bins.astype(np.uint8), labels, np.r_[0, np.cumsum(bins_per_feature)], loss
    )
    [histogram], node_mask = (
        block.histograms(np.array([[0, 0, 0], [15, 0, 0], [1, 0, 0]]), [1]),
        bins[0] <= 15,
    )
    for actual, row_stats in zip(
        histogram,
        [block.derivatives.real, block.derivatives.imag, np.ones(n_rows)],
        strict=True,
    ):
        expected = [
            np.bincount(values[node_mask], row_stats[node_mask], size).cumsum()
            for values, size in zip(bins, bins_per_feature)
        ]
        assert np.array_equal(actual, np.hstack(expected))


def test_small_node_sums_are_serialised_sparsely():
    bins = np.random.default_rng(0).integers(0, 32, (200, 600)).astype(np.uint8)
    bins[0] = np.arange(600) >= 3
    block = GradientBlock(
        bins, np.arange(600) % 2, 32 * np.arange(201), LogLoss.of([300, 300], False)
    )
    sparse_sums, dense_sums = block.cell_sums(
        np.array([[0, 0, 0], [0, 0, 0], [1, 0, 0]]), [1, 2]
    )
    assert len(pickle.dumps(sparse_sums)) < 3 * len(sparse_sums.counts)
    actual = pickle.loads(pickle.dumps(sparse_sums)) + pickle.loads(
        pickle.dumps(dense_sums)
    )
    expected = sparse_sums + dense_sums
    assert np.array_equal(actual.derivatives, expected.derivatives) and np.array_equal(
        actual.counts, expected.counts
    )
