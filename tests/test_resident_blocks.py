"""Test data transfer per boosting pass and recovery when an executor's local copy of a block is missing."""

import pickle
from contextlib import closing
from dataclasses import replace

import numpy as np
import pytest

from riskloom.learners import gradients
from riskloom.learners.boosting import BoostedTrees
from riskloom.learners.gradients import GradientBlocks, LogLoss
from tests.support import make_learner_df, make_imbalanced_data


def test_pass_transfers_margins_without_features_and_close_clears_local_cache(spark):
    features_expr = (
        "transform(sequence(1, 100), n -> double(pmod(hash(id, n), 32))) AS features"
    )
    df = spark.range(8_000).selectExpr("id", "int(id % 2) AS label", features_expr)
    bin_edges = np.tile(np.r_[np.arange(31) + 0.5, np.finfo(float).max], (100, 1))
    with closing(
        GradientBlocks(df, 8_000, bin_edges, LogLoss.of([4_000, 4_000], False), 1)
    ) as blocks:
        [histogram], cache = (
            blocks.histograms(np.zeros((3, 1), int), [0]),
            blocks._copies,
        )
        is_cached_rdd = spark.sparkContext.parallelize([0], 1).map(
            lambda block_id: cache.get(block_id) is not None
        )
        assert histogram[2, -1] == 8_000 and is_cached_rdd.first()
        assert (
            blocks.blocks.held.map(lambda block: len(pickle.dumps(block))).sum()
            < 20 * 8_000
        )
    assert not is_cached_rdd.first()


@pytest.mark.parametrize("replayed_rows", [1, 1_000_000])
def test_model_is_unchanged_by_executor_cache_misses(spark, monkeypatch, replayed_rows):
    df = make_learner_df(spark, *make_imbalanced_data(400))
    learner = BoostedTrees(n_trees=5, max_depth=2)
    original_histograms = GradientBlocks.histograms
    original_sum_restored = GradientBlocks._sum_restored
    miss_counts = []

    def histograms_with_eviction(self, tree, nodes):
        if nodes == [0] and self._n_trees:
            cache = self._copies
            evicted_ids_rdd = spark.sparkContext.parallelize(
                range(0, self.blocks.count, 2), 1
            )
            evicted_ids_rdd.foreach(
                lambda block_id: (cache._folder() / f"{block_id}.npy").unlink()
            )
        return original_histograms(self, tree, nodes)

    def sum_restored_spy(self, tree, nodes, keys):
        miss_counts.append(len(keys))
        return original_sum_restored(self, tree, nodes, keys)

    monkeypatch.setattr(GradientBlocks, "histograms", histograms_with_eviction)
    monkeypatch.setattr(GradientBlocks, "_sum_restored", sum_restored_spy)
    monkeypatch.setattr(gradients, "MAX_BLOCK_ROWS", 1)
    monkeypatch.setattr(gradients, "TREES_PER_CHECKPOINT", 3)
    monkeypatch.setattr(gradients, "_REPLAYED_ROWS", replayed_rows)
    model = replace(learner, task_values=1_000).fit(df)
    expected = learner.fit(df)
    assert np.array_equal(model.value, expected.value) and np.array_equal(
        model.n_rows, expected.n_rows
    )
    assert miss_counts == [10] * 4
