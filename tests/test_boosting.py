"""Tests for boosted trees, verified against a tree-by-tree recomputation."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.learners import blocks, gradients
from riskloom.learners.binned import (
    compute_distributed_bin_edges,
    build_training_subsets,
)
from riskloom.learners.boosted_model import BoostedTreesModel
from riskloom.learners.boosting import BoostedTrees, score_out_of_fold
from riskloom.learners.gradients import GradientBlock, IndexedBlock, LogLoss
from riskloom.learners.trees import TreeConstraints, grow_by_gain, find_leaves
from tests.support import (
    audit_trees,
    collect_column_by_id,
    make_learner_df,
    pairwise_auc,
    make_imbalanced_data,
)

REGULARISED_LEARNER = BoostedTrees(40, 0.08, 57, 3, l1=0.86, l2=0.62, balanced=True)
FEATURE_NAMES = list("abcdef")


@pytest.fixture(scope="module")
def sample(spark):
    features, labels = make_imbalanced_data(1_500)
    features[:, 4], features[:, 5] = features[:, 4].round(), 1.0
    return features, labels, make_learner_df(spark, features, labels)


@pytest.fixture(scope="module")
def model(sample):
    return REGULARISED_LEARNER.fit(sample[2])


def test_leaf_values_match_sequential_fit_on_all_rows(spark, sample, model):
    features, labels, df = sample
    margins = audit_trees(
        model.node_table(spark, FEATURE_NAMES).collect(),
        dict(zip(FEATURE_NAMES, features.T)),
        labels,
        REGULARISED_LEARNER,
    )
    assert collect_column_by_id(model.transform(df), "margin") == pytest.approx(
        margins, abs=1e-9
    )


def assert_same_trees(model_a, model_b, n_trees=None):
    for name in ("feature", "threshold", "left", "value", "n_rows"):
        assert np.array_equal(
            getattr(model_a, name)[:n_trees], getattr(model_b, name)[:n_trees]
        )


def test_distributed_histograms_give_same_model_after_cache_eviction(
    spark, sample, model, monkeypatch
):
    original_total = blocks.Blocks.total
    block_counts = set()

    def total_after_eviction(self, *args):
        spark.catalog.clearCache()
        block_counts.add(self.count)
        return original_total(self, *args)

    monkeypatch.setattr(blocks.Blocks, "total", total_after_eviction)
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    monkeypatch.setattr(gradients, "TREES_PER_CHECKPOINT", 2)
    assert_same_trees(
        replace(REGULARISED_LEARNER, n_trees=4, task_values=8_999).fit(sample[2]),
        model,
        4,
    )
    assert block_counts == {9}


def test_root_split_is_optimal_and_leaves_meet_min_size(sample, model):
    features, labels, df = sample
    weights = len(labels) / (2 * np.bincount(labels)[labels])

    def score_node(mask):
        thresholded_gradient = max(
            abs((weights * (0.5 - labels))[mask].sum()) - REGULARISED_LEARNER.l1, 0
        )
        return (
            thresholded_gradient**2 / (weights[mask].sum() / 4 + REGULARISED_LEARNER.l2)
            if mask.sum() >= 20
            else -np.inf
        )

    edges = compute_distributed_bin_edges(
        df,
        build_training_subsets(df, [F.lit(True)], None, 0)[0],
        REGULARISED_LEARNER.max_bins,
    )
    split_masks = [
        values <= edge
        for values, feature_edges in zip(features.T, edges)
        for edge in feature_edges
    ]
    best_mask = max(split_masks, key=lambda mask: score_node(mask) + score_node(~mask))
    assert np.array_equal(
        features[:, model.feature[0, 0]] <= model.threshold[0, 0], best_mask
    )
    assert model.n_rows[model.n_rows > 0].min() >= 20 and set(model.n_rows[:, 0]) == {
        1_500
    }


def test_max_rows_caps_large_subsets_exactly_and_preserves_small_ones(sample):
    models = replace(REGULARISED_LEARNER, n_trees=1, max_rows=700).fit_subsets(
        sample[2], [F.lit(True), F.col("id") < 300]
    )
    assert [model.n_rows[0, 0] for model in models] == [700, 300]


def test_learns_signal_and_never_splits_on_constant_feature(spark, model):
    features, labels = make_imbalanced_data(2_000, seed=1)
    assert (
        pairwise_auc(
            labels,
            collect_column_by_id(
                model.transform(make_learner_df(spark, features, labels)), "probability"
            ),
        )
        > 0.88
    )
    counts = model.split_counts()
    assert min(counts[:2]) > max(counts[2:]) and counts[5] == 0


def test_model_is_unchanged_by_repartitioning_and_save_load(sample, model, tmp_path):
    REGULARISED_LEARNER.fit(sample[2].repartition(5)).save(str(tmp_path / "trees"))
    loaded_model = BoostedTreesModel.load(str(tmp_path / "trees"))
    assert np.array_equal(loaded_model.threshold, model.threshold) and np.array_equal(
        loaded_model.value, model.value
    )


def test_subset_model_is_independent_of_excluded_rows_and_other_fits(sample):
    df, in_subset = sample[2], F.col("id") < 1_000
    perturbed_df = df.filter(~in_subset).selectExpr(
        "id", "1 - label", "transform(features, x -> 1.5 * x)"
    )
    learner = replace(REGULARISED_LEARNER, n_trees=16)
    baseline_model = learner.fit(df.filter(in_subset))
    assert_same_trees(
        baseline_model,
        learner.fit_subsets(
            df.filter(in_subset).union(perturbed_df), [in_subset, F.lit(True)]
        )[0],
    )

    out_of_fold_df = score_out_of_fold(
        df, [replace(learner, max_depth=5), learner], [in_subset]
    ).filter("learner = 1")
    expected = np.sort(
        collect_column_by_id(baseline_model.transform(df.filter(~in_subset)), "margin")
    )
    assert sorted(row.margin for row in out_of_fold_df.collect()) == expected.tolist()


@pytest.mark.parametrize("labels", [[0, 0, 0], [1], [0, 1]])
def test_predicts_probabilities_for_tiny_and_single_class_inputs(spark, labels):
    df = make_learner_df(
        spark, np.arange(len(labels), dtype=float)[:, None], np.array(labels)
    )
    probabilities = collect_column_by_id(
        BoostedTrees(n_trees=8).fit(df).transform(df), "probability"
    )
    assert abs(probabilities.mean() - np.mean(labels)) < 0.2


def test_rejects_missing_feature_values(spark):
    with pytest.raises(ValueError, match="finite"):
        BoostedTrees().fit(
            make_learner_df(spark, np.array([[1.0], [np.nan]]), np.array([0, 1]))
        )


@pytest.mark.parametrize(("max_leaves", "max_depth"), [(31, 30), (8, 3), (11, 6)])
def test_every_split_is_optimal_within_tree_constraints(max_leaves, max_depth):
    rng = np.random.default_rng(4)
    bins = rng.integers(0, 16, (30, 3_000)).astype(np.uint8)
    labels = (rng.normal(size=3_000) + (bins[:3] > 8).sum(axis=0) > 1.5).astype(
        np.uint8
    )
    block = GradientBlock(
        bins, labels, 16 * np.arange(31), LogLoss.of(np.bincount(labels).tolist(), True)
    )
    tree, totals = grow_by_gain(
        block.histograms,
        block.starts,
        TreeConstraints(max_leaves, max_depth, 20, 0, 0, 0),
    )

    def score_node(rows):
        total = block.derivatives[rows].sum()
        return total.real**2 / total.imag if len(rows) >= 20 else -np.inf

    rows_by_node = {0: np.arange(3_000)}
    for node, (feature, split_bin, left) in enumerate(tree.T):
        rows = rows_by_node[node]
        assert totals[2, node] == len(rows) >= 20
        if left:
            rows_by_node[left], rows_by_node[left + 1] = (
                rows[bins[feature, rows] <= split_bin],
                rows[bins[feature, rows] > split_bin],
            )
            best_score = max(
                score_node(rows[v <= c]) + score_node(rows[v > c])
                for v in bins[:, rows]
                for c in range(15)
            )
            assert score_node(rows_by_node[left]) + score_node(
                rows_by_node[left + 1]
            ) == pytest.approx(best_score)
    leaves, leaf_sizes = np.unique(find_leaves(bins.T, *tree), return_counts=True)
    assert len(leaves) == max_leaves and np.array_equal(leaf_sizes, totals[2, leaves])


@pytest.mark.parametrize("kind", [GradientBlock, IndexedBlock])
@pytest.mark.parametrize(
    ("width", "n_bins", "n_rows"),
    [(1, 2, 500), (128, 256, 500), (300, 32, 500), (600, 256, 500), (40, 32, 9_000)],
)
def test_histograms_match_per_node_sums_for_any_feature_count(
    kind, width, n_bins, n_rows
):
    rng = np.random.default_rng(5)
    bins_per_feature = np.append(rng.integers(1, n_bins + 1, width - 1), n_bins)
    bins, labels = rng.integers(
        0, bins_per_feature[:, None], (width, n_rows)
    ), rng.integers(0, 2, n_rows)
    # Fill a varying fraction of each row's values, from none to all, with the middle bin.
    bins = np.where(
        rng.random(bins.shape) < 1.2 * rng.random(n_rows),
        bins_per_feature[:, None] // 2,
        bins,
    )
    loss = LogLoss.of(np.bincount(labels).tolist(), True)
    block = kind(
        bins.astype(np.uint8), labels, np.append(0, bins_per_feature.cumsum()), loss
    )
    assert sorted(zip(*bins.tolist(), labels)) == sorted(
        zip(*block.by_row.T.tolist(), block.labels)
    )
    # The second split sends every row to the left child, as can happen within one block of a large table.
    tree = np.array(
        [
            [width - 1, 0, 0, 0, 0],
            [n_bins // 2 - 1, n_bins - 1, 0, 0, 0],
            [1, 3, 0, 0, 0],
        ]
    )
    block.add(tree, rng.normal(size=5))

    bins, row_stats = block.by_row.T, np.array(
        [block.derivatives.real, block.derivatives.imag, np.ones(n_rows)]
    )
    right_mask = bins[-1] >= n_bins // 2
    histograms = [
        *block.histograms(np.zeros((3, 1), int), [0]),
        *block.histograms(tree, [2, 3, 4]),
    ]
    for histogram, node_mask in zip(
        histograms, [True, right_mask, ~right_mask, False], strict=True
    ):
        cumulative_sums = [
            (row_stats * node_mask) @ (values[:, None] <= np.arange(size))
            for values, size in zip(bins, bins_per_feature)
        ]
        assert np.array_equal(histogram, np.hstack(cumulative_sums))


@pytest.mark.parametrize("kind", [GradientBlock, IndexedBlock])
@pytest.mark.parametrize(
    "class_sizes", [(5_000, 5_000), (34_999, 5_000), (10**9, 5_000), (10**12, 10**12)]
)
def test_counts_are_exact_when_every_row_has_max_hessian(kind, class_sizes):
    bins = np.arange(5_000).astype(np.uint8)[None] % 2
    loss = LogLoss.of(class_sizes, True)
    block = kind(bins, np.ones(5_000, int), np.array([0, 2]), loss)
    [histogram], row_derivatives = (
        block.histograms(np.zeros((3, 1), int), [0]),
        block.derivatives[0],
    )
    assert np.array_equal(
        histogram,
        np.outer([row_derivatives.real, row_derivatives.imag, 1], [2_500, 5_000]),
    )


def test_applying_pending_trees_computes_derivatives_once(monkeypatch):
    rng, logistic_calls = np.random.default_rng(6), []
    bins = rng.integers(0, 8, (5, 400)).astype(np.uint8)
    labels = rng.integers(0, 2, 400)
    loss = LogLoss.of(np.bincount(labels).tolist(), True)
    incremental_block, batch_block = (
        GradientBlock(bins, labels, 8 * np.arange(6), loss) for _ in range(2)
    )
    trees = [
        (np.array([[n % 5, 0, 0], [n % 7, 0, 0], [1, 0, 0]]), rng.normal(size=3))
        for n in range(12)
    ]
    for tree in trees:
        incremental_block.add(*tree)

    original_logistic = gradients.logistic
    monkeypatch.setattr(
        gradients,
        "logistic",
        lambda margins: logistic_calls.append(1) or original_logistic(margins),
    )
    assert np.array_equal(
        gradients._apply_pending_trees(trees, batch_block).derivatives,
        incremental_block.derivatives,
    )
    assert len(logistic_calls) == 1
