"""Fitted gradient-boosted tree model: score rows and export the trees as a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.learners.examples import as_matrix, with_margin
from riskloom.learners.trees import find_leaves, find_leaves_columnar
from riskloom.session import share
from riskloom.sources.reports import create_small_dataframe
from riskloom.stage import Fitted

# Use columnar traversal when a batch has at least this many rows per tree node.
_ROWS_PER_NODE = 100


@dataclass(eq=False)
class BoostedTreesModel(Fitted):
    """Model that adds ``margin`` (``start`` plus one leaf value per tree) and the corresponding ``probability``.

    The arrays are indexed by ``[tree, node]``, as in the ``trees`` module. ``value`` is only set for leaf nodes.
    """

    n_features: int
    start: float
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    n_rows: np.ndarray

    def _transform(self, df: DataFrame) -> DataFrame:
        shared_model = share(df.sparkSession, self)

        @F.arrow_udf("double")
        def predict_margin(features: pa.Array) -> pa.Array:
            return pa.array(shared_model.value.margins(features))

        return with_margin(df, predict_margin("features"))

    def margins(self, features: pa.Array) -> np.ndarray:
        """Compute the margins for a batch of rows."""
        return sum(self._leaf_values(features), self.start)

    def staged_margins(self, features: pa.Array) -> Iterator[np.ndarray]:
        """Yield the margins for a batch of rows after each boosting iteration."""
        return (self.start + total for total in accumulate(self._leaf_values(features)))

    def split_counts(self) -> list[int]:
        """Return the number of splits on each feature."""
        return np.bincount(
            self.feature[self.left > 0], minlength=self.n_features
        ).tolist()

    def node_table(
        self, spark: SparkSession, feature_names: Sequence[str]
    ) -> DataFrame:
        """Return one row per node. The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``."""
        nodes = [
            node
            for tree in range(len(self.left))
            for node in self._describe(tree, 0, 1, feature_names)
        ]
        schema = "tree_no int, node_no int, feature string, threshold double, n_rows bigint, leaf_value double"
        return create_small_dataframe(spark, nodes, schema)

    def _describe(
        self, tree: int, node: int, node_no: int, names: Sequence[str]
    ) -> list[tuple]:
        """Return the node table rows for a subtree, in preorder."""
        idx = (tree, node)
        left = int(self.left[tree, node])
        if not left:
            return [
                (
                    tree + 1,
                    node_no,
                    None,
                    None,
                    int(self.n_rows[idx]),
                    float(self.value[idx]),
                )
            ]
        left_rows, right_rows = (
            self._describe(tree, left + side, 2 * node_no + side, names)
            for side in (0, 1)
        )
        root = (
            tree + 1,
            node_no,
            names[self.feature[idx]],
            float(self.threshold[idx]),
            int(self.n_rows[idx]),
            None,
        )
        return [root, *left_rows, *right_rows]

    def _leaf_values(self, features: pa.Array) -> Iterator[np.ndarray]:
        matrix = as_matrix(features, self.n_features)
        trees = (self.feature, self.threshold, self.left)
        if len(matrix) < _ROWS_PER_NODE * self.left.shape[1]:
            leaf_indices = find_leaves(matrix, *trees)
        else:
            columns = np.ascontiguousarray(matrix.T)
            leaf_indices = (
                find_leaves_columnar(columns, *tree) for tree in zip(*trees)
            )
        return (values.take(nodes) for values, nodes in zip(self.value, leaf_indices))
