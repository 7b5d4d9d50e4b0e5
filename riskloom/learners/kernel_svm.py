"""A support vector classifier with an RBF kernel that scales linearly with the number of rows.

A Nystroem approximation with a fixed number of landmark rows (Williams and Seeger 2001) makes the
problem linear. It is then solved by Newton's method on a smoothed hinge loss (Chapelle 2007), with each
pass aggregating one small matrix over all rows. Unlike a quasi-Newton method on a non-smooth loss,
this converges in few passes and gives the same model on every run. Probabilities come from Platt scaling.

Kernel values take many times more space than the input rows, so they are recomputed on each pass, not stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from threading import BoundedSemaphore

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.learners.blocks import (
    Arrays,
    Blocks,
    choose_num_blocks,
    repartition_by_id_hash,
)
from riskloom.learners.examples import (
    as_matrix,
    fit_subsets,
    count_rows_and_features,
    margin_to_probability,
    sample_feature_matrix,
    squared_distances,
)
from riskloom.learners.mllib import Logistic
from riskloom.operators.lineage import temporary_checkpoints
from riskloom.operators.splits import fold_number
from riskloom.session import ship_package
from riskloom.stage import Fitted, Unfitted

# Minimum smoothing width for the hinge loss. The width starts at 1 and is halved after each Newton step.
HINGE_SMOOTHING_WIDTH = 0.05
_ROWS_PER_CHUNK = 1 << 10
# Each fit stores its own copy of the data. Limit concurrent fits so storage does not grow with the search size.
_FIT_SEMAPHORE = BoundedSemaphore(4)


@dataclass(eq=False)
class KernelSvm(Unfitted):
    """An SVM with the kernel ``exp(-squared distance / d)``, where ``d`` is the number of non-constant features.

    Probabilities are calibrated on out-of-fold margins from ``calibration_folds`` folds. Set it to 0 to skip
    calibration when only the ranking matters.
    """

    cost: float = 1.0
    n_landmarks: int = 256
    calibration_folds: int = 3
    max_passes: int = 100
    tolerance: float = 1e-5
    seed: int = 42

    def _fit(self, df: DataFrame) -> KernelSvmModel:
        if not self.calibration_folds:
            return self._fit_margins(df)
        fold = fold_number(df, "id", "label", self.calibration_folds, self.seed)
        train_filters = [
            fold != fold_index for fold_index in range(self.calibration_folds)
        ]
        *fold_models, model = fit_subsets(
            replace(self, calibration_folds=0), df, [*train_filters, F.lit(True)]
        )
        out_of_fold_dfs = [
            fold_model.transform(df.filter(~is_train))
            for fold_model, is_train in zip(fold_models, train_filters)
        ]
        margins_df = reduce(DataFrame.unionByName, out_of_fold_dfs).withColumn(
            "features", F.array("margin")
        )
        calibrator = Logistic(cost=1e4).fit(margins_df)
        if calibrator.coefficients[0] < 0:
            calibrator = Logistic().fit(
                margins_df.withColumn("features", F.array(F.lit(0.0)))
            )
        return replace(
            model, slope=calibrator.coefficients[0], offset=calibrator.intercept
        )

    def _fit_margins(self, df: DataFrame) -> KernelSvmModel:
        variation_df = (
            df.select(F.posexplode("features"))
            .groupBy("pos")
            .agg(F.expr("min(col) < max(col) AS varies"))
        )
        gamma = 1 / max(1, variation_df.filter("varies").count())
        landmarks = sample_feature_matrix(df, self.n_landmarks, self.seed)
        eigenvalues, eigenvectors = np.linalg.eigh(
            _rbf_kernel(landmarks, landmarks, gamma)
        )
        above_cutoff = eigenvalues > 1e-8 * eigenvalues[-1]
        whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])

        def to_arrays(batches: Iterator[pa.RecordBatch]) -> Arrays:
            block = pa.Table.from_batches(batches)
            points = as_matrix(block["features"], landmarks.shape[1])
            return {"points": points, "signs": 2.0 * block["label"].to_numpy() - 1}

        n_rows, n_features = count_rows_and_features(df)
        n_blocks = choose_num_blocks(n_rows, 8 * (n_features + 1))
        partitioned_df = repartition_by_id_hash(
            df.select("id", "label", "features"), n_blocks, self.seed
        )
        with _FIT_SEMAPHORE, temporary_checkpoints():
            blocks = (
                Blocks.pack(partitioned_df, n_blocks, to_arrays, ["points", "signs"])
                .checkpoint()
                .persist()
            )
            try:
                weights = self._minimise(blocks, landmarks, gamma, whitening)
            finally:
                blocks.table.unpersist()
        return KernelSvmModel(
            landmarks, gamma, whitening @ weights[:-1], float(weights[-1])
        )

    def _minimise(
        self, blocks: Blocks, landmarks: np.ndarray, gamma: float, whitening: np.ndarray
    ) -> np.ndarray:
        """Solve for the linear classifier's weights. The last is the intercept, which is not penalised."""
        n_weights = whitening.shape[1] + 1
        # Whitening is linear, so it is applied to the weights and the sums instead of to every row.
        basis = np.zeros((len(landmarks) + 1, n_weights))
        basis[:-1, :-1], basis[-1, -1] = whitening, 1.0
        penalty = np.diag(np.r_[np.ones(n_weights - 1), 0.0])
        weights = best_weights = np.zeros(n_weights)
        best_objective, width = np.inf, 1.0
        for _ in range(self.max_passes):
            loss_fn = partial(_loss_terms, landmarks, gamma, basis @ weights, width)
            loss, loss_gradient, loss_hessian = blocks.total(
                loss_fn, ["points", "signs"]
            )
            loss_gradient = loss_gradient @ basis
            loss_hessian = basis.T @ loss_hessian @ basis
            objective = self.cost * loss + weights @ penalty @ weights / 2
            if objective > best_objective:
                weights = (weights + best_weights) / 2
                continue
            gradient = self.cost * loss_gradient + penalty @ weights
            step = np.linalg.solve(self.cost * loss_hessian + penalty, gradient)
            best_weights = weights
            best_objective = objective
            weights = weights - step
            if (
                width == HINGE_SMOOTHING_WIDTH
                and gradient @ step <= self.tolerance * objective
            ):
                return weights
            width = max(HINGE_SMOOTHING_WIDTH, width / 2)
        return best_weights


def _rbf_kernel(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    exponents = squared_distances(points, landmarks)
    exponents *= -gamma
    return np.exp(exponents, out=exponents)


def _loss_terms(
    landmarks: np.ndarray,
    gamma: float,
    weights: np.ndarray,
    width: float,
    block: int,
    points: np.ndarray,
    signs: np.ndarray,
) -> list[np.ndarray]:
    """Return a block's smoothed hinge loss, and its gradient and hessian w.r.t. the landmark weights and intercept."""
    loss = 0.0
    gradient = np.zeros(len(weights))
    hessian = np.zeros((len(weights), len(weights)))
    buffer = np.empty((_ROWS_PER_CHUNK, len(weights)))
    for start in range(0, len(points), _ROWS_PER_CHUNK):
        chunk_points = points[start : start + _ROWS_PER_CHUNK]
        chunk_signs = signs[start : start + _ROWS_PER_CHUNK]
        inputs = buffer[: len(chunk_points)]
        inputs[:, :-1], inputs[:, -1] = _rbf_kernel(chunk_points, landmarks, gamma), 1.0
        slack = 1 - chunk_signs * (inputs @ weights)
        smooth_abs = np.hypot(slack, width)
        loss += np.sum(slack + smooth_abs) / 2
        gradient += (-chunk_signs * (1 + slack / smooth_abs) / 2) @ inputs
        inputs *= (width / np.sqrt(2 * smooth_abs**3))[:, None]
        hessian += inputs.T @ inputs
    return [loss, gradient, hessian]


@dataclass(eq=False)
class KernelSvmModel(Fitted):
    """Adds the signed decision value as ``margin``, and a ``probability`` that is non-decreasing in the margin."""

    landmarks: np.ndarray
    gamma: float
    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    offset: float = 0.0

    def _transform(self, df: DataFrame) -> DataFrame:
        @F.arrow_udf("double")
        def compute_margin(features: pa.Array) -> pa.Array:
            similarity = _rbf_kernel(
                as_matrix(features, self.landmarks.shape[1]), self.landmarks, self.gamma
            )
            return pa.array(similarity @ self.weights + self.intercept)

        ship_package(df.sparkSession)
        scored_df = df.withColumn("margin", compute_margin("features"))
        return scored_df.withColumn(
            "probability",
            margin_to_probability(F.col("margin") * self.slope + self.offset),
        )
