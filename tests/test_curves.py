"""Tests for log loss and AUC per boosting round, verified against brute-force results."""

import numpy as np
import pytest

from riskloom.learners import curves
from riskloom.learners.boosting import BoostedTrees
from riskloom.learners.trees import find_leaves
from tests.support import (
    executed_plan,
    make_learner_df,
    pairwise_auc,
    make_imbalanced_data,
)


@pytest.mark.parametrize("range_rows", [70, curves.RANGE_ROWS])
def test_per_round_metrics_are_exact_without_exploding_margins(
    spark, range_rows, monkeypatch
):
    monkeypatch.setattr(curves, "RANGE_ROWS", range_rows)
    features, labels = make_imbalanced_data(600)
    df = make_learner_df(spark, features, labels).repartition(3)
    model = BoostedTrees(n_trees=12, max_leaves=4).fit(df)
    leaves = find_leaves(features, model.feature, model.threshold, model.left)
    margins = model.start + np.take_along_axis(
        model.value, leaves.astype(int), axis=1
    ).cumsum(axis=0)

    loss_df = curves.log_loss_by_round(model, df)
    auc_df = curves.auc_by_round(model, df)
    expected = np.logaddexp(0, margins * (1 - 2 * labels)).mean(axis=1)
    assert dict(loss_df.collect()) == pytest.approx(
        dict(enumerate(expected, 1)), abs=1e-12
    )
    expected = [pairwise_auc(labels, scores) for scores in margins]
    assert dict(auc_df.collect()) == pytest.approx(
        dict(enumerate(expected, 1)), abs=1e-12
    )
    assert "Generate" not in executed_plan(loss_df) + executed_plan(auc_df)
    assert dict(
        curves.auc_by_round(model, df.filter("label = 0")).collect()
    ) == dict.fromkeys(range(1, 13))
    assert curves.auc_by_round(model, df.filter("id < 0")).count() == 0
