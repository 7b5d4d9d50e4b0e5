"""A random forest whose trees are trained in parallel, each on its own bootstrap sample of the full training set."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.learners.binned import BinnedRows, build_training_subsets, run_on_binned
from riskloom.learners.examples import as_matrix, fit_subsets
from riskloom.learners.mllib import MLlibClassifier
from riskloom.learners.trees import MAX_BINS, grow_by_gini, find_leaves, stack_trees
from riskloom.session import share
from riskloom.stage import Fitted, Unfitted

_MLLIB_MAX_DEPTH = 30


@dataclass(eq=False)
class RandomForest(Unfitted):
    """Fits trees on bootstrap samples, choosing each split by Gini impurity among ``sqrt(n_features)`` features.

    A fully grown tree scales with its training set, so larger inputs are randomly downsampled to ``max_rows``.
    This bounds both task input and model size. With ``max_rows=None``, MLlib's forest is fitted on all rows
    instead; it shuffles histograms at every level, stops at depth 30, and is far slower on small tables.
    """

    n_trees: int = 100
    max_depth: int = 64
    seed: int = 42
    max_rows: int | None = 500_000

    def _fit(self, df: DataFrame) -> Transformer:
        return self.fit_subsets(df, [F.lit(True)])[0]

    def fit_subsets(
        self, df: DataFrame, subsets: Sequence[Column]
    ) -> list[Transformer]:
        """Fit one forest per filter condition in ``subsets``."""
        if self.max_rows is None:
            depth = min(self.max_depth, _MLLIB_MAX_DEPTH)
            forest = RandomForestClassifier(
                numTrees=self.n_trees, maxDepth=depth, featureSubsetStrategy="sqrt"
            )
            return fit_subsets(
                MLlibClassifier(forest.setSeed(self.seed), self.seed), df, subsets
            )

        training_subsets = build_training_subsets(df, subsets, self.max_rows, self.seed)
        n_tasks = min(
            self.n_trees,
            -(-df.sparkSession.sparkContext.defaultParallelism // len(subsets)),
        )
        tree_ids_by_task = np.array_split(np.arange(self.n_trees), n_tasks)

        def grow_trees(
            _: int, task: int, binned: BinnedRows
        ) -> tuple[np.ndarray | None, list[tuple]]:
            return None if task else binned.edges, [
                self._grow(tree_id, binned) for tree_id in tree_ids_by_task[task]
            ]

        results = (
            zip(*outputs)
            for outputs in run_on_binned(
                df, training_subsets, MAX_BINS, n_tasks, grow_trees
            )
        )
        return [
            RandomForestModel(edges[0], *stack_trees(sum(trees, [])))
            for edges, trees in results
        ]

    def _grow(self, tree_id: int, binned: BinnedRows) -> tuple[np.ndarray, ...]:
        rng = np.random.default_rng([self.seed, tree_id])
        bootstrap_rows = np.sort(
            rng.integers(len(binned.labels), size=len(binned.labels))
        )
        return _compact_tree(
            *grow_by_gini(
                binned.bins, binned.labels, bootstrap_rows, self.max_depth, rng
            ),
            len(binned.bins),
        )


def _compact_tree(
    feature: np.ndarray,
    split_bin: np.ndarray,
    left: np.ndarray,
    probs: np.ndarray,
    n_features: int,
) -> tuple[np.ndarray, ...]:
    """Encode a tree in the compact ``(feature, code, leaf_shares)`` format used by ``RandomForestModel``."""
    levels = [np.zeros(1, np.intp)]
    while len(left_children := left[levels[-1]][left[levels[-1]] > 0]):
        levels.append(np.c_[left_children, left_children + 1].ravel())
    order = np.concatenate(levels)
    is_leaf, code = left[order] == 0, split_bin[order]
    leaf_probs, code[is_leaf] = np.unique(probs[order][is_leaf], return_inverse=True)
    node_arrays = np.where(is_leaf, n_features, feature[order]), code
    return (
        *(values.astype(np.min_scalar_type(values.max())) for values in node_arrays),
        leaf_probs,
    )


@dataclass(eq=False)
class RandomForestModel(Fitted):
    """Adds ``probability``: the fraction of positive labels in a row's leaf, averaged over the trees.

    A forest has millions of nodes, so each is stored as two small integers, indexed by ``[tree, node]``. A split
    stores its ``feature``, and its ``code`` indexes that feature's ``edges``. A leaf uses ``n_features`` as a sentinel,
    and its ``code`` indexes the tree's ``leaf_shares``. Nodes are in breadth-first order, so children are implicit.
    """

    edges: np.ndarray
    feature: np.ndarray
    code: np.ndarray
    leaf_shares: np.ndarray

    @property
    def n_features(self) -> int:
        """The number of features that the forest was fitted on."""
        return len(self.edges)

    @property
    def threshold(self) -> np.ndarray:
        """Split thresholds, indexed by ``[tree, node]``. Values at or below the threshold go left."""
        return np.stack([threshold for _, threshold, _, _ in self.trees()])

    @property
    def share(self) -> np.ndarray:
        """The fraction of positive labels in each leaf, indexed by ``[tree, node]``."""
        return np.stack([probs for *_, probs in self.trees()])

    def trees(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each tree decoded as ``(feature, threshold, left, share)``."""
        for feature, code, leaf_probs in zip(self.feature, self.code, self.leaf_shares):
            is_split = feature < self.n_features
            left = 2 * is_split.cumsum() - 1
            # Padding starts at the first node that is not a child of an earlier split.
            is_split[1:] &= np.logical_and.accumulate(
                left[:-1] >= np.arange(len(left) - 1)
            )
            feature = feature * is_split
            yield feature, self.edges[
                feature, code * is_split
            ], left * is_split, leaf_probs[code * ~is_split]

    def _transform(self, df: DataFrame) -> DataFrame:
        broadcast = share(df.sparkSession, self)

        @F.arrow_udf("double")
        def predict_probability(features: pa.Array) -> pa.Array:
            model = broadcast.value
            points = as_matrix(features, model.n_features)
            return pa.array(
                sum(probs[find_leaves(points, *tree)] for *tree, probs in model.trees())
                / len(model.code)
            )

        return df.withColumn("probability", predict_probability("features"))
