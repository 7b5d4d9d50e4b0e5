"""Test the modelling jobs on sample applications, using brute-force references where possible, else holdout data."""

import numpy as np
import pandas as pd
import pytest

from riskloom.plans import modelling, profiling
from riskloom.plans.presets import MAIN_SEARCH_SPACE, MODELS
from riskloom.streaming.applications import stream_score_applications
from tests.support import (
    audit_trees,
    bayes_log_odds,
    nearest,
    newton_logistic,
    pairwise_auc,
    read_csv_parts,
)

pytestmark = pytest.mark.jobs


@pytest.fixture(scope="module")
def inputs(small_dir):
    """Return the imputed training features, training labels and imputed test features, sorted by id."""
    train, test = (
        pd.read_parquet(f"{small_dir}/application_{split}.parquet")
        .set_index("sk_id_curr")
        .sort_index()
        for split in ("train", "test")
    )
    labels = train.pop("target").to_numpy()
    train, test = (
        pdf.select_dtypes("number").replace({"days_employed": {365243: np.nan}})
        for pdf in (train, test)
    )
    missing_rates = train.isna().mean()
    fill_values = train.median().where(missing_rates < 0.1, train.min() - 1)[
        missing_rates < 0.8
    ]
    return (
        train[fill_values.index].fillna(fill_values),
        labels,
        test[fill_values.index].fillna(fill_values),
    )


def result(job, spark, data_dir, **job_kwargs):
    pdf = job(spark, data_dir, **job_kwargs).toArrow().to_pandas()
    return pdf.sort_values("sk_id_curr") if "sk_id_curr" in pdf else pdf


def standardize_features(train, other):
    train = np.asarray(train)
    other = np.asarray(other)
    std = np.where(np.ptp(train, axis=0) > 0, train.std(axis=0), 1)
    return (train - train.mean(axis=0)) / std, (other - train.mean(axis=0)) / std


def logistic_probabilities(train, labels, other):
    train, other = standardize_features(train, other)
    weights = newton_logistic(train, labels)
    return 1 / (1 + np.exp(-other @ weights[:-1] - weights[-1]))


def bayes_probabilities(train, labels, other):
    train, other = standardize_features(train, other)
    return (1 + np.tanh(bayes_log_odds(train, labels, other) / 2)) / 2


@pytest.mark.parametrize("job", [modelling.logistic_scores, stream_score_applications])
def test_logistic_scores_match_newtons_method(spark, small_dir, inputs, job):
    assert result(job, spark, small_dir).probability.to_numpy() == pytest.approx(
        logistic_probabilities(*inputs), abs=1e-5
    )


def test_reported_coefficients_match_newtons_method(spark, small_dir, inputs, tmp_path):
    modelling.logistic_scores(spark, small_dir, str(tmp_path))
    expected = zip(
        [*inputs[0], "(intercept)"],
        newton_logistic(standardize_features(inputs[0], inputs[2])[0], inputs[1]),
    )
    report = read_csv_parts(tmp_path / "reports" / "coefficients")
    assert dict(zip(report.term, report.coefficient)) == pytest.approx(
        dict(expected), abs=1e-4
    )


def test_approximate_auc_treats_low_scores_as_high_risk(spark, small_dir):
    train = pd.read_parquet(f"{small_dir}/application_train.parquet")
    actual = profiling.approx_roc_auc(spark, small_dir).collect()
    assert len(actual) == 3
    for row in actual:
        non_null = train.dropna(subset=row.column_name)
        assert row.auc == pytest.approx(
            pairwise_auc(non_null.target, -non_null[row.column_name]), abs=0.002
        )


def test_custom_stack_matches_reference_implementation(spark, small_dir, inputs):
    train, labels, test = inputs
    classes = pd.Series(labels).groupby(labels)
    folds = (3 * classes.cumcount() // classes.transform("size")).to_numpy()
    learners = bayes_probabilities, logistic_probabilities
    oof_scores = np.zeros((len(labels), 2))
    for in_fold in (folds == fold for fold in range(3)):
        oof_scores[in_fold] = np.transpose(
            [
                learner(train[~in_fold], labels[~in_fold], train[in_fold])
                for learner in learners
            ]
        )
    expected = logistic_probabilities(
        oof_scores, labels, np.transpose([learner(*inputs) for learner in learners])
    )
    actual = result(modelling.custom_stack_scores, spark, small_dir)
    assert actual.probability.to_numpy() == pytest.approx(expected, abs=1e-5)


def test_exported_trees_can_be_recomputed(spark, small_dir, inputs):
    audit_trees(
        modelling.main_boosted_trees(spark, small_dir).collect(),
        inputs[0],
        inputs[1],
        MODELS.main,
    )


def test_approximate_neighbours_have_high_recall_and_exact_distances(
    spark, small_dir, inputs
):
    train, queries = standardize_features(inputs[0], inputs[2])
    actual = result(modelling.approx_neighbour_scores, spark, small_dir)
    indices = np.searchsorted(inputs[0].index, np.stack(actual.neighbour_ids))
    assert (
        np.mean([np.isin(a, b) for a, b in zip(indices, nearest(train, queries, 9))])
        > 0.9
    )
    assert actual.farthest_distance.to_numpy() == pytest.approx(
        np.linalg.norm(train[indices[:, -1]] - queries, axis=1)
    )
    assert actual.probability.to_numpy() == pytest.approx(
        inputs[1][indices].mean(axis=1)
    )


@pytest.mark.parametrize(
    ("job", "lowest_auc"),
    [
        (modelling.main_boosted_scores, 0.75),
        (modelling.deep_boosted_scores, 0.75),
        (modelling.forest_scores, 0.75),
        (modelling.kernel_svm_scores, 0.65),
        (modelling.stack_scores, 0.75),
    ],
)
def test_models_exceed_min_holdout_auc(spark, small_dir, inputs, job, lowest_auc):
    scores = result(job, spark, small_dir)
    holdout = scores[scores.held_out]
    train = scores[(scores.side == "train") & ~scores.held_out]
    assert (len(holdout), len(train), scores.target.isna().sum()) == (
        400,
        1_600,
        len(inputs[2]),
    )
    assert scores.probability.between(0, 1).all()
    assert lowest_auc < pairwise_auc(holdout.target, holdout.probability) < 0.95
    if job is modelling.main_boosted_scores:
        assert train.groupby("target").probability.mean().mean() == pytest.approx(
            0.5, abs=0.02
        )
    else:
        assert train.probability.mean() == pytest.approx(train.target.mean(), abs=0.03)


def test_out_of_fold_scores_cover_every_row_in_stratified_folds(spark, small_dir):
    scores = result(modelling.out_of_fold_scores, spark, small_dir)
    assert (
        len(scores) == 2_000
        and np.ptp(pd.crosstab(scores.target, scores.fold).to_numpy(), axis=1).max()
        <= 1
    )
    min_aucs = {
        "deep_boosted": 0.75,
        "main_boosted": 0.75,
        "forest": 0.75,
        "naive_bayes": 0.7,
        "neighbours": 0.58,
    }
    assert all(
        min_auc < pairwise_auc(scores.target, scores[name]) < 0.95
        for name, min_auc in min_aucs.items()
    )


def test_stack_weights_sum_to_roughly_one(spark, small_dir):
    weights = result(modelling.stack_weights, spark, small_dir)
    assert (
        len(weights) == 5
        and 0.5 < weights.weight.sum() < 2
        and (weights.intercept < 0).all()
    )


def test_stack_and_main_model_are_cross_validated_on_same_folds(spark, small_dir):
    folds = result(modelling.stack_cross_validation, spark, small_dir)
    assert folds.groupby("model").n_rows.sum().to_dict() == {
        "main_boosted": 2_000,
        "stack": 2_000,
    }
    assert folds.mean_auc.between(0.75, 0.95).all()
    assert folds.std_auc.to_numpy() == pytest.approx(
        folds.groupby("model").auc.transform("std", ddof=0)
    )


def test_learning_curve_has_one_row_per_tree_and_decreasing_loss(spark, small_dir):
    curve = result(modelling.selection_learning_curve, spark, small_dir).sort_values(
        "round_no"
    )
    assert curve.round_no.tolist() == list(range(1, MODELS.selection.n_trees + 1))
    assert (
        curve.fit_log_loss.is_monotonic_decreasing and curve.holdout_auc.iloc[-1] > 0.75
    )


def test_external_scores_rank_among_top_features(spark, small_dir):
    top = result(modelling.top_application_features, spark, small_dir)
    assert (
        top.importance_rank.tolist() == list(range(1, 21))
        and top.importance.is_monotonic_decreasing
    )
    assert {"ext_source_2", "ext_source_3"} <= set(top.feature[:5])


def test_main_model_tuning_samples_within_bounds_and_flags_one_best_trial(
    spark, small_dir
):
    trials = result(modelling.tune_main_model, spark, small_dir)
    assert trials.trial_no.tolist() == list(range(1, 41)) and set(
        trials.fold_aucs.map(len)
    ) == {5}
    assert all(
        trials[name].between(*bounds).all()
        for name, bounds in MAIN_SEARCH_SPACE.items()
    )
    assert (
        trials[trials.is_best].mean_auc.tolist() == [trials.mean_auc.max()]
        and trials.mean_auc.max() > 0.78
    )


def test_svm_cost_tuning_exceeds_min_auc(spark, small_dir):
    trials = result(modelling.tune_kernel_svm, spark, small_dir)
    assert (
        trials.cost.tolist() == [0.1, 1, 10]
        and trials[trials.is_best].mean_auc.item() > 0.75
    )
