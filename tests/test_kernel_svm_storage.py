"""Tests for the data that the kernel SVM checkpoints between training passes."""

import numpy as np
import pytest

from riskloom.learners.blocks import Blocks
from riskloom.learners.kernel_svm import HINGE_SMOOTHING_WIDTH, KernelSvm
from tests.support import make_learner_df, make_imbalanced_data


@pytest.fixture
def stored_bytes(monkeypatch):
    """Record the size in bytes of each set of blocks checkpointed during the test."""
    original_checkpoint, sizes = Blocks.checkpoint, []

    def checkpoint_spy(self):
        blocks = original_checkpoint(self)
        sizes.append(blocks.table.toArrow().nbytes)
        return blocks

    monkeypatch.setattr(Blocks, "checkpoint", checkpoint_spy)
    return sizes


def test_fit_converges_on_all_rows_without_storing_kernel_matrix(spark, stored_bytes):
    features, labels = make_imbalanced_data(5_000)
    model = KernelSvm(calibration_folds=0, n_landmarks=64, tolerance=1e-12).fit(
        make_learner_df(spark, features, labels)
    )
    assert 0 < sum(stored_bytes) < 1.5 * features.nbytes

    def rbf_kernel(points):
        return np.exp(
            -model.gamma * ((points[:, None] - model.landmarks) ** 2).sum(axis=2)
        )

    signed_labels = 2 * labels - 1
    slack = 1 - signed_labels * (rbf_kernel(features) @ model.weights + model.intercept)
    dual_coefs = (
        signed_labels * (1 + slack / np.hypot(slack, HINGE_SMOOTHING_WIDTH)) / 2
    )
    assert dual_coefs @ rbf_kernel(features) == pytest.approx(
        rbf_kernel(model.landmarks) @ model.weights, abs=1e-5
    )
    assert dual_coefs.sum() == pytest.approx(0, abs=1e-5)
