"""The input schema and utilities shared by all learners.

A learner is a ``pyspark.ml.Estimator`` over rows with a unique numeric ``id``, a 0/1 ``label`` and
``features``, an array of finite doubles. Its model adds the ``probability`` of label 1, and
``margin`` if it produces an unbounded raw score. A ``Pipeline`` that ends in a learner is also a learner.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import column
from riskloom.functions.packed import numeric_array
from riskloom.operators.lineage import checkpoint
from riskloom.operators.scale import ArrayStandardizer
from riskloom.session import map_concurrently
from riskloom.stage import Fitted


@dataclass(eq=False)
class FeatureAssembler(Fitted):
    """Assembles named numeric columns into the learner input schema. The label is null if its column is missing."""

    id_column: str
    label_column: str
    feature_names: Sequence[str]
    keep: Sequence[str] = ()

    def _transform(self, df: DataFrame) -> DataFrame:
        label = (
            column(self.label_column)
            if self.label_column in df.columns
            else F.lit(None)
        )
        return df.select(
            *[column(name) for name in self.keep if name in df.columns],
            column(self.id_column).cast("bigint").alias("id"),
            label.cast("int").alias("label"),
            numeric_array(df, self.feature_names).alias("features"),
        )


def materialise(df: DataFrame) -> DataFrame:
    """Repartition the rows evenly by id and checkpoint them, since fitting reads them many times."""
    return checkpoint(df.repartition("id"))


def standardized(learner: Estimator) -> Pipeline:
    """Add feature standardisation before the learner. Each fit learns the scaling from its own training rows only."""
    return Pipeline(stages=[ArrayStandardizer(), learner])


def fit_subsets(
    learner: Estimator, df: DataFrame, subsets: Sequence[Column]
) -> list[Transformer]:
    """Fit one model per filter condition in ``subsets``, on the matching rows.

    A learner with its own ``fit_subsets`` method shares its passes over the data across all fits.
    """
    if hasattr(learner, "fit_subsets"):
        return learner.fit_subsets(df, subsets)
    return map_concurrently(
        df.sparkSession, lambda subset: learner.fit(df.filter(subset)), subsets
    )


def count_rows_and_features(df: DataFrame) -> tuple[int, int]:
    """Return the row and feature counts, raising ``ValueError`` if either is zero."""
    n_rows, n_features = df.agg(F.count("*"), F.max(F.size("features"))).first()
    if not n_rows or not n_features:
        raise ValueError("a learner needs at least one row and one feature")
    return n_rows, n_features


def random_sample(df: DataFrame, n_samples: int, seed: int) -> DataFrame:
    """Sample ``n_samples`` rows deterministically, regardless of input partitioning or order.

    Pre-filtering on the hash keeps the sort input proportional to ``n_samples``, whatever the partition count.
    """
    id_hash = F.xxhash64(F.lit(f"draw {seed}"), "id")
    return (
        df.filter((id_hash / 2.0**64 + 0.5) * df.count() <= 1.5 * n_samples + 100)
        .orderBy(id_hash)
        .limit(n_samples)
    )


def sample_feature_matrix(df: DataFrame, n_samples: int, seed: int) -> np.ndarray:
    """Collect the features of ``n_samples`` random rows as a matrix, for use as centres or landmarks."""
    return as_matrix(
        random_sample(df, n_samples, seed).select("features").toArrow()["features"], -1
    )


def with_margin(df: DataFrame, log_odds: Column) -> DataFrame:
    """Add the log odds as ``margin``, along with the corresponding ``probability``."""
    return df.withColumn("margin", log_odds).withColumn(
        "probability", margin_to_probability(F.col("margin"))
    )


def margin_to_probability(margin: Column) -> Column:
    """Apply the logistic function to a margin column."""
    return 1.0 / (1.0 + F.exp(-margin))


def logistic(margins: np.ndarray) -> np.ndarray:
    """Apply the logistic function, clipping large negative margins to avoid overflow."""
    return 1.0 / (1.0 + np.exp(-np.maximum(margins, -700.0)))


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances indexed by ``[point, other]``, subject to matrix product rounding error."""
    left = np.c_[points, (points**2).sum(axis=1), np.ones(len(points))]
    distances = (
        left @ np.c_[-2 * others, np.ones(len(others)), (others**2).sum(axis=1)].T
    )
    return np.maximum(distances, 0, out=distances)


def as_matrix(features: pa.Array | pa.ChunkedArray, n_features: int) -> np.ndarray:
    """Convert an Arrow column of feature arrays to a matrix with one row per array. Pass -1 to infer ``n_features``."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    return (
        features.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(features), n_features)
    )


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one array per row."""
    n_rows, n_columns = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_columns, matrix.ravel()
    )
