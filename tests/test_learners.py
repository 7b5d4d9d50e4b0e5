"""Test the non-boosting learners, stacking and tuning against brute-force references or on holdout data."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from riskloom.learners import cells
from riskloom.learners.boosting import BoostedTrees
from riskloom.learners.examples import squared_distances, standardized
from riskloom.learners.forest import RandomForest
from riskloom.learners.kernel_svm import KernelSvm
from riskloom.learners.mllib import Logistic, MLlibClassifier
from riskloom.learners.naive_bayes import GaussianNaiveBayes
from riskloom.learners.neighbours import NearestNeighbours
from riskloom.learners.stacking import StackingClassifier
from riskloom.learners.trees import grow_by_gini, find_leaves
from riskloom.learners.tuning import (
    Trial,
    select_best_trial,
    grid,
    sample_parameters,
    search,
)
from riskloom.learners.validation import cross_validate
from tests.support import (
    bayes_log_odds,
    collect_column_by_id,
    make_learner_df,
    nearest,
    newton_logistic,
    pairwise_auc,
    make_imbalanced_data,
)

QUICK_LEARNERS = {
    "boosted": BoostedTrees(n_trees=16, learning_rate=0.3),
    "forest": RandomForest(n_trees=10),
    "bayes": standardized(GaussianNaiveBayes()),
    "neighbours": standardized(NearestNeighbours(recall=0.92)),
}


@pytest.fixture(scope="module")
def sample(spark):
    features, labels = make_imbalanced_data(900)
    return features, labels, make_learner_df(spark, features, labels)


@pytest.fixture(scope="module")
def fresh(spark):
    features, labels = make_imbalanced_data(900, seed=1)
    return features, labels, make_learner_df(spark, features, labels)


def test_logistic_regression_converges_to_regularized_optimum(spark, sample):
    features = np.c_[sample[0] * [1, 10, 0.1, 1, 1, 1] + 3, np.zeros(900)]
    model = Logistic().fit(make_learner_df(spark, features, sample[1]))
    assert [*model.coefficients, model.intercept] == pytest.approx(
        newton_logistic(features, sample[1]), abs=1e-4
    )


def test_naive_bayes_matches_reference_and_ignores_constant_feature(
    spark, sample, fresh
):
    scale = sample[0].std(axis=0)
    train_df = make_learner_df(spark, np.c_[sample[0], np.zeros(900)], sample[1])
    test_df = make_learner_df(spark, np.c_[fresh[0], np.full(900, 1e3)], fresh[1])
    margins = collect_column_by_id(
        standardized(GaussianNaiveBayes()).fit(train_df).transform(test_df), "margin"
    )
    assert margins == pytest.approx(
        bayes_log_odds(sample[0] / scale, sample[1], fresh[0] / scale), abs=1e-8
    )


def neighbour_ids(model, df):
    return collect_column_by_id(
        model.neighbours(df).selectExpr("id", "neighbours.id AS ids"), "ids"
    )


@pytest.mark.parametrize("shape", ["spread", "lattice", "copies"])
def test_exact_neighbours_match_brute_force_across_partitions(spark, shape):
    rng = np.random.default_rng(5)
    points = (
        rng.integers(0, 4, (900, 3)).astype(float)
        if shape == "lattice"
        else rng.normal(size=(900, 3))
    )
    if shape == "copies":
        points[::3] = 0.5
    points[-1] = 1e6
    train, queries = points[:700], points[700:]
    model = NearestNeighbours(cell_rows=20, tile_rows=15).fit(
        make_learner_df(spark, train, np.zeros(700))
    )
    assert np.array_equal(
        neighbour_ids(model, make_learner_df(spark, queries, np.zeros(200))),
        nearest(train, queries, 9),
    )


def test_exact_search_on_binary_features_prunes_without_missing_neighbours(monkeypatch):
    rng = np.random.default_rng(8)
    distance_counts = []
    points = np.c_[2.0 * rng.integers(0, 2, (4_200, 10)), rng.normal(size=(4_200, 2))]
    train, queries = points[:4_000], points[4_000:]
    tile = cells._TileIndex(train)

    def squared_distances_spy(left, right):
        distance_counts.append(len(left) * len(right))
        return squared_distances(left, right)

    monkeypatch.setattr(cells, "squared_distances", squared_distances_spy)
    _, actual, _, _ = tile.search(queries, np.full(200, np.inf), 9, None)
    assert np.array_equal(actual.reshape(200, 9), nearest(train, queries, 9))
    assert sum(distance_counts) < len(train) * len(queries) / 3


@pytest.mark.parametrize("recall", [1.0, 0.92])
def test_knn_uses_all_rows_when_k_exceeds_row_count(spark, recall):
    train_df = make_learner_df(
        spark, np.array([[0.0], [1.0], [2.0], [9.0]]), np.array([0, 1, 1, 0])
    )
    query_df = make_learner_df(spark, np.array([[1.2]]), np.zeros(1))
    probabilities = [
        NearestNeighbours(k, recall)
        .fit(train_df)
        .transform(query_df)
        .first()
        .probability
        for k in (3, 9)
    ]
    assert probabilities == pytest.approx([2 / 3, 0.5])


def test_approximate_neighbours_have_high_recall(spark):
    points = np.random.default_rng(6).normal(size=(4_200, 12))
    model = NearestNeighbours(recall=0.92, cell_rows=50).fit(
        make_learner_df(spark, points[:4_000], np.zeros(4_000))
    )
    actual = neighbour_ids(model, make_learner_df(spark, points[4_000:], np.zeros(200)))
    assert (
        np.mean(
            [
                np.isin(a, b)
                for a, b in zip(actual, nearest(points[:4_000], points[4_000:], 9))
            ]
        )
        > 0.85
    )


def test_kernel_svm_learns_circular_boundary_with_calibrated_probabilities(spark):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(1_600, 2))
    labels = (np.hypot(*points.T) + rng.normal(0, 0.2, 1_600) > 1.8).astype(int)
    model = KernelSvm(n_landmarks=64).fit(
        make_learner_df(spark, points[:800], labels[:800])
    )
    scored_df = model.transform(make_learner_df(spark, points[800:], labels[800:]))
    probabilities = collect_column_by_id(scored_df, "probability")
    margins = collect_column_by_id(scored_df, "margin")
    assert pairwise_auc(labels[800:], margins) > 0.95
    assert abs(probabilities.mean() - labels[800:].mean()) < 0.03
    assert (np.diff(probabilities[np.argsort(margins)]) >= 0).all()


@pytest.mark.parametrize(
    "make",
    [
        lambda: RandomForest(n_trees=20),
        lambda: RandomForest(n_trees=5, max_depth=4, max_rows=None),
        lambda: MLlibClassifier(DecisionTreeClassifier()),
    ],
)
def test_forest_and_mllib_classifier_exceed_min_holdout_auc(sample, fresh, make):
    assert (
        pairwise_auc(
            fresh[1],
            collect_column_by_id(
                make().fit(sample[2]).transform(fresh[2]), "probability"
            ),
        )
        > 0.8
    )


def test_forest_bootstraps_from_all_subset_rows_and_no_others(sample):
    df, in_subset = sample[2], F.col("id") < 600
    perturbed_df = df.filter(~in_subset).selectExpr(
        "id", "1 - label", "transform(features, x -> 1.5 * x)"
    )
    baseline = RandomForest(n_trees=200).fit(df.filter(in_subset))
    subset_model = RandomForest(n_trees=200).fit_subsets(
        df.filter(in_subset).union(perturbed_df), [in_subset, F.lit(True)]
    )[0]
    assert np.array_equal(
        baseline.threshold, subset_model.threshold
    ) and np.array_equal(baseline.share, subset_model.share)
    # Each row is in the bootstrap sample of about 63% of the trees, and falls in a pure leaf in each of them.
    assert np.array_equal(
        collect_column_by_id(baseline.transform(df.filter(in_subset)), "probability")
        > 0.5,
        sample[1][:600],
    )


def test_gini_tree_minimizes_split_impurity_and_grows_pure_leaves():
    rng = np.random.default_rng(10)
    bins = rng.permutation(256)[:120, None].astype(np.uint8)
    labels = (rng.random(120) < bins[:, 0] / 255).astype(np.uint8)
    weights = rng.poisson(1.0, 120)

    def impurity(left_mask):
        counts = np.array(
            [
                np.bincount(labels[mask], weights[mask], 2)
                for mask in (left_mask, ~left_mask)
            ]
        )
        return (counts.prod(axis=1) / np.maximum(counts.sum(axis=1), 1)).sum()

    in_bag = np.repeat(np.arange(120), weights)
    feature, threshold, left, positive_rates = grow_by_gini(
        bins.T, labels, in_bag, 64, rng
    )
    assert impurity(bins[:, 0] <= threshold[0]) == pytest.approx(
        min(impurity(bins[:, 0] <= t) for t in range(256))
    )
    leaves = find_leaves(bins, feature, threshold, left)[weights > 0]
    assert (
        len(set(zip(leaves, labels[weights > 0])))
        == len(set(leaves))
        == (left == 0).sum()
    )
    assert np.array_equal(positive_rates[leaves], labels[weights > 0])
    stump_rates = grow_by_gini(bins.T, labels, in_bag, 1, rng)[3]
    assert stump_rates[:2] == pytest.approx(
        [labels[in_bag].mean(), labels[in_bag][bins[in_bag, 0] <= threshold[0]].mean()]
    )


def test_forest_is_independent_of_partitioning(sample, fresh):
    scores = [
        collect_column_by_id(
            QUICK_LEARNERS["forest"].fit(df).transform(fresh[2]), "probability"
        )
        for df in (sample[2], sample[2].repartition(5))
    ]
    assert np.array_equal(*scores)


@pytest.mark.parametrize(
    "learner",
    [Logistic(), GaussianNaiveBayes(), RandomForest(n_trees=3)],
    ids=lambda x: type(x).__name__,
)
def test_training_without_positives_predicts_low_probabilities(spark, sample, learner):
    df = make_learner_df(spark, sample[0][:50], np.zeros(50))
    assert (
        collect_column_by_id(learner.fit(df).transform(df), "probability").max() < 0.05
    )


def test_out_of_fold_scores_have_no_label_leakage(spark, sample):
    labels = np.random.default_rng(8).integers(0, 2, 900)
    scores_df = StackingClassifier(QUICK_LEARNERS).out_of_fold(
        make_learner_df(spark, sample[0], labels)
    )
    assert scores_df.columns == ["id", "label", "fold", *QUICK_LEARNERS]
    assert all(
        0.42 < pairwise_auc(labels, collect_column_by_id(scores_df, name)) < 0.58
        for name in QUICK_LEARNERS
    )


def test_stack_cross_validation_has_no_label_leakage(spark, sample):
    df = make_learner_df(spark, sample[0], np.random.default_rng(9).integers(0, 2, 900))
    fold_metrics = cross_validate(
        df,
        [
            StackingClassifier(
                {name: QUICK_LEARNERS[name] for name in ("boosted", "forest")}, folds=2
            )
        ],
        2,
    ).collect()
    assert (
        sum(row.n_rows for row in fold_metrics) == 900
        and 0.42 < fold_metrics[0].mean_auc < 0.58
    )


def test_grid_search_selects_parameters_with_highest_auc(sample):
    trials = search(
        sample[2],
        lambda **params: BoostedTrees(n_trees=8, **params),
        grid(l1=[1e6, 0.0]),
        folds=3,
    )
    assert trials[0].fold_aucs == [0.5, 0.5, 0.5]
    assert (
        select_best_trial(trials).parameters == {"l1": 0.0}
        and select_best_trial(trials).mean_auc > 0.85
    )


def test_select_best_trial_prefers_earliest_on_tie_and_skips_missing_folds():
    trials = [
        Trial({"k": 1}, [None, None]),
        Trial({"k": 2}, [0.7, None]),
        Trial({"k": 3}, [0.7, 0.7]),
    ]
    assert select_best_trial(trials) is trials[1]


def test_sampled_parameters_are_reproducible_and_in_range():
    ranges = {"depth": (3, 8), "rate": (0.01, 0.21)}
    samples = sample_parameters(ranges, 100, seed=1)
    assert samples == sample_parameters(ranges, 100, seed=1)
    assert {params["depth"] for params in samples} == set(range(3, 9)) and all(
        0.01 <= params["rate"] <= 0.21 for params in samples
    )
