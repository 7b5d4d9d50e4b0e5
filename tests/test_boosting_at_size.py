"""Tests that boosting optimisations for large tables match the unoptimised code paths."""

import pickle
from dataclasses import replace

import numpy as np
import pytest

from riskloom.learners import gradients, trees
from riskloom.learners.boosting import BoostedTrees
from riskloom.learners.gradients import GradientBlock, GradientBlocks, LogLoss
from tests.support import make_learner_df, make_imbalanced_data


def random_block(bins_per_feature, n_rows):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, np.c_[bins_per_feature], (len(bins_per_feature), n_rows))
    labels = rng.integers(0, 2, n_rows)
    loss = LogLoss.of(np.bincount(labels).tolist(), True)
    return GradientBlock(
        bins.astype(np.uint8), labels, np.r_[0, np.cumsum(bins_per_feature)], loss
    )


def test_unpickled_block_has_canonical_dtype_for_numpy_fast_path():
    block = random_block([4, 9], 50)
    root = np.zeros((3, 1), int)
    unpickled = pickle.loads(pickle.dumps(block, pickle.HIGHEST_PROTOCOL))
    assert unpickled.derivatives.dtype is np.dtype(complex)
    assert np.array_equal(unpickled.histograms(root, [0]), block.histograms(root, [0]))


def test_cached_blocks_hold_current_margins_and_are_rebuilt_after_eviction(
    spark, monkeypatch
):
    df = make_learner_df(spark, *make_imbalanced_data(400))
    learner = BoostedTrees(n_trees=4, max_depth=2)
    original_add = GradientBlocks.add
    distinct_margin_counts = []

    def add_after_eviction(self, *tree):
        distinct_margin_counts.append(
            len(
                set(
                    self.blocks.held.flatMap(
                        lambda block: block[1]["rows"].margins
                    ).collect()
                )
            )
        )
        self.blocks.held.unpersist(blocking=True)
        original_add(self, *tree)

    monkeypatch.setattr(GradientBlocks, "add", add_after_eviction)
    monkeypatch.setattr(gradients, "TREES_PER_CHECKPOINT", 2)
    assert np.array_equal(
        replace(learner, task_values=1_000).fit(df).value, learner.fit(df).value
    )
    assert (
        1
        == distinct_margin_counts[0]
        < distinct_margin_counts[1]
        < distinct_margin_counts[3]
    )


def test_joint_histograms_of_large_nodes_exactly_match_per_feature_histograms(
    monkeypatch,
):
    block = random_block([32, 1, 2, 256, 32, 5, 17, 32], 12_000)
    tree = np.array([[0, 0, 0], [19, 0, 0], [1, 0, 0]])
    block.add(tree, np.array([0.0, -0.3, 0.7]))
    block_copy = pickle.loads(pickle.dumps(block))
    joint_histograms = [
        *block.histograms(np.zeros((3, 1), int), [0]),
        *block.histograms(tree, [1, 2]),
    ]
    monkeypatch.setattr(gradients, "_JOINT_ROWS", 12_001)
    assert np.array_equal(
        joint_histograms,
        [
            *block_copy.histograms(np.zeros((3, 1), int), [0]),
            *block_copy.histograms(tree, [1, 2]),
        ],
    )
    assert len(block._groups) == 3


@pytest.mark.parametrize("n_splits", [0, 1, 30, 200])
def test_columnar_traversal_matches_rowwise_traversal(n_splits):
    rng = np.random.default_rng(n_splits)
    left = np.zeros(2 * n_splits + 3, np.int32)
    leaves = [0]
    for child in range(1, 2 * n_splits, 2):
        left[leaves.pop(rng.integers(len(leaves)))] = child
        leaves += [child, child + 1]
    features = rng.integers(0, 6, (500, 7)).astype(float)
    tree = (
        rng.integers(0, 7, len(left)),
        rng.integers(0, 5, len(left)).astype(float),
        left,
    )
    assert np.array_equal(
        trees.find_leaves_columnar(features.T, *tree),
        trees.find_leaves(features, *tree),
    )


def test_block_pickles_to_under_one_byte_per_value_and_updates_identically():
    block = random_block([32] * 14 + [2] * 14, 20_000)
    tree = np.array([[0, 0, 0], [19, 0, 0], [1, 0, 0]])
    pickled = pickle.dumps(block, pickle.HIGHEST_PROTOCOL)
    assert len(pickled) < 28 * 20_000
    unpickled = pickle.loads(pickled)
    for current_block in (block, unpickled):
        current_block.add(tree, np.array([0.0, -0.3, 0.7]))
    assert np.array_equal(
        unpickled.histograms(tree, [1, 2]), block.histograms(tree, [1, 2])
    )


def test_row_routing_is_correct_when_node_ids_exceed_one_byte():
    block = random_block([32] * 9, 3_000)
    rng = np.random.default_rng(1)
    tree = np.zeros((3, 601), np.int32)
    values = rng.normal(size=601)
    for node in range(300):
        tree[:, node] = rng.integers(9), rng.integers(8, 24), 2 * node + 1
        block.histograms(tree[:, : 2 * node + 3], [2 * node + 1])
    block.add(tree, values)
    assert np.array_equal(block.margins, values[trees.find_leaves(block.by_row, *tree)])
