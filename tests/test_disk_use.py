"""Tests for checkpoint and shuffle disk usage during and after fitting and hyperparameter search."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from riskloom.learners.boosting import BoostedTrees
from riskloom.learners.kernel_svm import KernelSvm
from riskloom.learners.neighbours import NearestNeighbours
from riskloom.learners.stacking import StackingClassifier
from riskloom.learners.tuning import grid, search, search_neighbours
from riskloom.operators.lineage import checkpoint, temporary_checkpoints
from riskloom.session import run_concurrently
from riskloom.sources.folders import get_shared_folder
from tests.support import make_learner_df, make_imbalanced_data


@pytest.fixture(scope="module")
def rows(spark):
    return make_learner_df(spark, *make_imbalanced_data(300))


@pytest.fixture
def new_checkpoints(spark):
    """Return a function that counts the checkpoints created during the test that are still on disk."""
    get_shared_folder(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    initial_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    return lambda: len(set(checkpoint_dir.glob("rdd-*")) - initial_checkpoints)


@pytest.fixture
def new_shuffles(spark):
    """Return a function that counts the shuffles created during the test whose files Spark still retains."""

    def get_shuffle_ids():
        return set(
            spark.sparkContext._jsc.sc()
            .env()
            .mapOutputTracker()
            .shuffleStatuses()
            .keys()
            .mkString(" ")
            .split()
        )

    initial_shuffle_ids = get_shuffle_ids()
    return lambda: len(get_shuffle_ids() - initial_shuffle_ids)


def test_checkpoint_cleans_up_shuffles_and_leaves_source_usable(spark, new_shuffles):
    source_df = spark.range(100).repartition(3)
    checkpointed_df = checkpoint(source_df)
    assert new_shuffles() == 0
    assert (
        sorted(checkpointed_df.collect())
        == sorted(source_df.collect())
        == spark.range(100).collect()
    )


def test_removes_only_temporary_checkpoints_across_threads(spark, new_checkpoints):
    existing_df = checkpoint(spark.range(5))
    with temporary_checkpoints() as retain:
        first_df, second_df = run_concurrently(
            spark, lambda: checkpoint(existing_df), lambda: checkpoint(spark.range(3))
        )
        result_df = retain(first_df.union(second_df))
        assert new_checkpoints() == 4
    assert new_checkpoints() == 2 and (existing_df.count(), result_df.count()) == (5, 8)


def test_neighbour_search_cleans_up_checkpoints_after_each_fold(
    rows, new_checkpoints, monkeypatch
):
    original_fit = NearestNeighbours._fit
    checkpoint_counts = []
    monkeypatch.setattr(
        NearestNeighbours,
        "_fit",
        lambda *args: checkpoint_counts.append(new_checkpoints())
        or original_fit(*args),
    )
    assert all(
        trial.mean_auc > 0.6 for trial in search_neighbours(rows, [5, 9], folds=2)
    )
    assert checkpoint_counts == [0, 0] and new_checkpoints() == 0


def test_svm_cost_search_limits_concurrent_checkpoints(
    rows, new_checkpoints, monkeypatch
):
    original_minimise = KernelSvm._minimise
    checkpoint_counts = []
    monkeypatch.setattr(
        KernelSvm,
        "_minimise",
        lambda *args: checkpoint_counts.append(new_checkpoints())
        or original_minimise(*args),
    )
    search(
        rows,
        lambda cost: KernelSvm(cost, 16, calibration_folds=0, max_passes=3),
        grid(cost=[0.1, 1.0]),
        folds=3,
    )
    assert len(checkpoint_counts) == 6 and max(checkpoint_counts) <= 4


def test_out_of_fold_scoring_retains_only_model_and_score_checkpoints(
    rows, new_checkpoints
):
    scores_df = StackingClassifier(
        {"neighbours": NearestNeighbours()}, folds=2
    ).out_of_fold(rows)
    assert new_checkpoints() <= 4 and scores_df.count() == 300


def test_neighbour_model_retains_one_checkpoint_of_training_data(rows, new_checkpoints):
    model = NearestNeighbours().fit(rows)
    assert new_checkpoints() == 1 and model.known.count() == 300


def test_boosting_retains_no_training_data_shuffles(
    rows, new_checkpoints, new_shuffles
):
    models = BoostedTrees(n_trees=2).fit_subsets(
        rows, [F.col("id") % 3 != fold for fold in range(3)]
    )
    # Only the shuffle from the row count aggregation may remain.
    assert new_shuffles() <= 1 and new_checkpoints() == 0
    assert [model.n_rows[0, 0] for model in models] == [200] * 3
