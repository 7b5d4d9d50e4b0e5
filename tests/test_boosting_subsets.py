"""Tests for boosting on multiple subsets when only some are too large for a single task."""

from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from riskloom.learners import boosting
from riskloom.learners.blocks import Blocks
from tests.support import make_learner_df, make_imbalanced_data


def test_only_subsets_exceeding_task_limit_use_distributed_fit(spark, monkeypatch):
    features, labels = make_imbalanced_data(400)
    df = make_learner_df(spark, features, labels)
    learner = boosting.BoostedTrees(n_trees=2, max_depth=2)
    subsets = [F.col("id") < 300, F.lit(True), F.col("id") < 200]
    original_fit = boosting._fit_over_blocks
    subset_sizes = []

    def fit_spy(df, learners, subset):
        subset_sizes.append(subset.n_rows)
        return original_fit(df, learners, subset)

    monkeypatch.setattr(boosting, "_fit_over_blocks", fit_spy)
    models = replace(learner, task_values=features[:300].size).fit_subsets(df, subsets)
    assert subset_sizes == [400]
    for model, expected in zip(models, learner.fit_subsets(df, subsets), strict=True):
        assert np.array_equal(model.value, expected.value) and np.array_equal(
            model.n_rows, expected.n_rows
        )


def test_large_subset_is_binned_once_across_search_trials(spark, monkeypatch):
    df = make_learner_df(spark, *make_imbalanced_data(400))
    subsets = [F.col("id") < 300]
    original_pack = Blocks.pack
    pack_calls = []
    base_learner = boosting.BoostedTrees(n_trees=2, max_depth=2)
    trials = [
        base_learner,
        replace(base_learner, balanced=True, l1=0.5),
        replace(base_learner, learning_rate=0.3),
    ]
    monkeypatch.setattr(
        Blocks, "pack", lambda *args: pack_calls.append(1) or original_pack(*args)
    )
    [models] = boosting._fit_all(
        df, [replace(trial, task_values=1_700) for trial in trials], subsets
    )
    assert len(pack_calls) == 1
    for model, expected in zip(
        models, boosting._fit_all(df, trials, subsets)[0], strict=True
    ):
        assert model.start == expected.start and np.array_equal(
            model.value, expected.value
        )
