"""Tests that a fitted forest is stored compactly and scores identically to the original trees."""

import pickle

import numpy as np
import pytest

from riskloom.learners.binned import to_bins
from riskloom.learners.forest import RandomForest, RandomForestModel
from riskloom.learners.trees import grow_by_gini, find_leaves
from tests.support import collect_column_by_id, make_learner_df


@pytest.mark.parametrize(
    ("n_rows", "width", "n_values"),
    [(4_000, 6, 1_000), (1_500, 300, 3), (40_000, 2, 25)],
)
def test_forest_serialises_losslessly_in_under_four_bytes_per_node(
    spark, tmp_path, n_rows, width, n_values
):
    rng = np.random.default_rng(3)
    features = rng.integers(0, n_values, (n_rows, width)).astype(float)
    labels = (rng.random(n_rows) < (features[:, 0] + 0.5) / n_values).astype(np.uint8)
    df = make_learner_df(spark, features, labels)
    RandomForest(n_trees=12).fit(df).save(str(tmp_path / "forest"))
    model = RandomForestModel.load(str(tmp_path / "forest"))

    bins = to_bins(model.edges, features.T)
    probability_sum = 0
    n_nodes = 0
    for tree_index in range(12):
        rng = np.random.default_rng([42, tree_index])
        *tree, positive_rates = grow_by_gini(
            bins, labels, np.sort(rng.integers(n_rows, size=n_rows)), 64, rng
        )
        probability_sum = probability_sum + positive_rates[find_leaves(bins.T, *tree)]
        n_nodes = n_nodes + len(positive_rates)
    assert np.array_equal(
        collect_column_by_id(model.transform(df), "probability"), probability_sum / 12
    )
    assert (
        len(pickle.dumps(model)) - model.edges.nbytes - model.leaf_shares.nbytes
        < 4 * n_nodes
    )
