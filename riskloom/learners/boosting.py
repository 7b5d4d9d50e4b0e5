"""Gradient-boosted trees with log loss, adding the leaf constraints and regularization that MLlib's boosting lacks.

Each split is the best one according to histograms over all training rows. Where the histograms are aggregated
depends on the table size and does not affect the model:

* A large table is partitioned into blocks, and each tree level runs as one Spark job over all blocks.
* When a table fits in one task, overhead would dominate a thousand rounds of such jobs. The fits run in
  parallel instead, with one task per fold and hyperparameter search trial.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.learners.binned import (
    BinnedRows,
    TrainingSubset,
    feature_bin_offsets,
    compute_distributed_bin_edges,
    build_training_subsets,
    run_on_binned,
)
from riskloom.learners.blocks import MIN_BLOCK_ROWS, enable_buffer_reuse
from riskloom.learners.boosted_model import BoostedTreesModel
from riskloom.learners.examples import as_list_array
from riskloom.learners.gradients import GradientBlocks, IndexedBlock, LogLoss
from riskloom.learners.trees import (
    MIN_HESSIAN,
    TreeConstraints,
    grow_by_gain,
    soft_threshold,
    stack_trees,
)
from riskloom.operators.lineage import checkpoint, temporary_checkpoints
from riskloom.session import share, run_concurrently
from riskloom.stage import Unfitted

_BLOCKS_PER_TASK_LOAD = 8
# Stop early when no split has positive gain and a single-leaf tree would change the margins by less than this.
_CONVERGENCE_TOLERANCE = 1e-9


@dataclass(eq=False)
class BoostedTrees(Unfitted):
    """Gradient-boosted tree estimator. A leaf's value is ``-learning_rate * soft_threshold(G, l1) / (H + l2)``.

    Trains ``n_trees`` trees, stopping early only if no split has positive gain. ``balanced`` gives both classes
    the same total weight. Training uses all rows, or a random sample of at most ``max_rows`` if that is set.
    Each feature is discretized into at most ``max_bins`` quantile bins, with the same default as MLlib.
    ``task_values`` is the maximum number of values (rows times features) per task.
    """

    n_trees: int = 100
    learning_rate: float = 0.1
    max_leaves: int = 31
    max_depth: int = 30
    l1: float = 0.0
    l2: float = 0.0
    min_leaf_rows: int = 20
    min_leaf_hessian: float = MIN_HESSIAN
    balanced: bool = False
    seed: int = 42
    max_bins: int = 32
    max_rows: int | None = None
    task_values: int = 64_000_000

    def _fit(self, rows: DataFrame) -> BoostedTreesModel:
        return self.fit_subsets(rows, [F.lit(True)])[0]

    def fit_subsets(
        self, rows: DataFrame, subsets: Sequence[Column]
    ) -> list[BoostedTreesModel]:
        """Fit one model per subset of the rows."""
        return [model for [model] in _fit_all(rows, [self], subsets)]

    def _boost(
        self, rows: IndexedBlock | GradientBlocks, edges: np.ndarray, base_margin: float
    ) -> BoostedTreesModel:
        leaf_mins = max(self.min_leaf_rows, 1), self.min_leaf_hessian
        limits = TreeConstraints(
            min(self.max_leaves, 2**self.max_depth),
            self.max_depth,
            *leaf_mins,
            self.l1,
            self.l2,
        )
        trees = []
        bin_offsets = feature_bin_offsets(edges)
        while len(trees) < self.n_trees:
            tree, (gradient, hessian, n_rows) = grow_by_gain(
                rows.histograms, bin_offsets, limits
            )
            feature, split_bin, left = tree
            step = soft_threshold(-gradient, self.l1) / np.maximum(
                hessian + self.l2, MIN_HESSIAN
            )
            leaf_values = np.where(left == 0, self.learning_rate * step, 0.0)
            if (
                trees
                and len(left) == 1
                and abs(leaf_values[0]) < _CONVERGENCE_TOLERANCE
            ):
                break
            rows.add(tree, leaf_values)
            trees.append(
                (
                    feature,
                    edges[feature, split_bin],
                    left,
                    leaf_values,
                    n_rows.astype(np.int64),
                )
            )
        return BoostedTreesModel(len(edges), base_margin, *stack_trees(trees))


def can_share_bins(learners: Sequence[object]) -> bool:
    """Return whether all learners are ``BoostedTrees`` with the same sampling and binning parameters."""
    if not all(isinstance(learner, BoostedTrees) for learner in learners):
        return False
    return (
        len(
            {(learner.max_bins, learner.max_rows, learner.seed) for learner in learners}
        )
        == 1
    )


def score_out_of_fold(
    rows: DataFrame, learners: Sequence[BoostedTrees], subsets: Sequence[Column]
) -> DataFrame:
    """Fit every learner on every subset and score the rows held out from that subset.

    Returns ``(learner, subset, label, margin)``, where ``learner`` and ``subset`` are indices into the arguments.
    """

    def score_fold(subset_index: int, models: list[BoostedTreesModel]) -> DataFrame:
        shared_models = share(rows.sparkSession, models)

        @F.arrow_udf("array<double>")
        def predict_margins(features: pa.Array) -> pa.Array:
            return as_list_array(
                np.stack(
                    [model.margins(features) for model in shared_models.value], axis=1
                )
            )

        scored_df = rows.filter(~subsets[subset_index]).select(
            "label", F.posexplode_outer(predict_margins("features"))
        )
        return scored_df.selectExpr(
            "pos AS learner", f"{subset_index} AS subset", "label", "col AS margin"
        )

    fold_scores = map(
        score_fold, range(len(subsets)), _fit_all(rows, learners, subsets)
    )
    return checkpoint(reduce(DataFrame.unionByName, fold_scores))


def _fit_all(
    rows: DataFrame, learners: Sequence[BoostedTrees], conditions: Sequence[Column]
) -> list[list]:
    """Fit every learner on every subset and return the models indexed by ``[subset][learner]``."""
    if not can_share_bins(learners):
        raise ValueError(
            "learners that are fitted together need the same max_bins, max_rows and seed"
        )
    subsets = build_training_subsets(
        rows, conditions, learners[0].max_rows, learners[0].seed
    )
    small_indices = [
        i
        for i, subset in enumerate(subsets)
        if subset.n_rows * subset.width <= learners[0].task_values
    ]
    large_indices = [i for i in range(len(subsets)) if i not in small_indices]
    single_task_models, *distributed_models = run_concurrently(
        rows.sparkSession,
        partial(_fit_in_tasks, rows, learners, [subsets[i] for i in small_indices]),
        *[partial(_fit_over_blocks, rows, learners, subsets[i]) for i in large_indices],
    )
    models = dict(
        zip(small_indices + large_indices, single_task_models + distributed_models)
    )
    return [models[i] for i in range(len(subsets))]


def _fit_in_tasks(
    rows: DataFrame, learners: Sequence[BoostedTrees], subsets: Sequence[TrainingSubset]
) -> list[list]:
    if not subsets:
        return []
    class_sizes = [subset.class_sizes for subset in subsets]

    def fit(subset: int, learner_index: int, binned: BinnedRows) -> BoostedTreesModel:
        learner = learners[learner_index]
        loss = LogLoss.of(class_sizes[subset], learner.balanced)
        enable_buffer_reuse()
        block = IndexedBlock(
            binned.bins, binned.labels, feature_bin_offsets(binned.edges), loss
        )
        return learner._boost(block, binned.edges, loss.start)

    return run_on_binned(rows, subsets, learners[0].max_bins, len(learners), fit)


def _choose_num_blocks(subset: TrainingSubset, task_values: int, n_cores: int) -> int:
    """Choose enough blocks to cap their size, rounding up to a multiple of ``n_cores`` unless they get too small."""
    min_blocks = math.ceil(
        _BLOCKS_PER_TASK_LOAD * subset.n_rows * subset.width / task_values
    )
    return max(
        min_blocks,
        min(math.ceil(min_blocks / n_cores) * n_cores, subset.n_rows // MIN_BLOCK_ROWS),
    )


def _fit_over_blocks(
    rows: DataFrame, learners: Sequence[BoostedTrees], subset: TrainingSubset
) -> list[BoostedTreesModel]:
    edges = compute_distributed_bin_edges(rows, subset, learners[0].max_bins)
    models = []
    n_blocks = _choose_num_blocks(
        subset,
        learners[0].task_values,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    train_df = rows.filter(subset.condition)
    losses = [LogLoss.of(subset.class_sizes, learner.balanced) for learner in learners]
    with temporary_checkpoints(), closing(
        GradientBlocks(train_df, subset.n_rows, edges, losses[0], n_blocks)
    ) as blocks:
        for learner, loss in zip(learners, losses):
            if models:
                blocks.restart(loss)
            models.append(learner._boost(blocks, edges, loss.start))
    return models
