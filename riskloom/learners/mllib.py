"""MLlib-backed learners: logistic regression and an adapter for other MLlib classifiers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import array_literal_sql
from riskloom.learners.blocks import repartition_by_id_hash
from riskloom.learners.examples import count_rows_and_features, with_margin
from riskloom.stage import Fitted, Unfitted

VALUES_PER_PARTITION = 1_000_000
# Log odds used when the training data has a single class; its probability rounds to 1.
SATURATED_MARGIN = 40.0


def _vectors(df: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Return a DataFrame of labels and MLlib feature vectors, along with its row count.

    MLlib draws random numbers per partition, so the data is repartitioned deterministically for reproducibility.
    """
    n_rows, n_features = count_rows_and_features(df)
    partitioned_df = repartition_by_id_hash(
        df.select("id", "label", "features"),
        max(2, n_rows * n_features // VALUES_PER_PARTITION),
        seed,
    )
    return (
        partitioned_df.select("label", array_to_vector("features").alias("_vector")),
        n_rows,
    )


@dataclass(eq=False)
class MLlibClassifier(Unfitted):
    """Wraps any probabilistic MLlib classifier as a learner."""

    classifier: Estimator
    seed: int = 42

    def _fit(self, df: DataFrame) -> MLlibClassifierModel:
        column_params = {
            "featuresCol": "_vector",
            "probabilityCol": "_shares",
            "predictionCol": "",
            "rawPredictionCol": "",
        }
        param_map = {
            self.classifier.getParam(name): value
            for name, value in column_params.items()
        }
        return MLlibClassifierModel(
            self.classifier.fit(_vectors(df, self.seed)[0], param_map)
        )


@dataclass(eq=False)
class MLlibClassifierModel(Fitted):
    """Adds the ``probability`` of label 1, as predicted by a fitted MLlib classifier."""

    model: Transformer

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.model.transform(
            df.withColumn("_vector", array_to_vector("features"))
        )
        probability = F.coalesce(F.get(vector_to_array("_shares"), 1), F.lit(0.0))
        return scored_df.withColumn("probability", probability).drop(
            "_vector", "_shares"
        )


@dataclass(eq=False)
class Logistic(Unfitted):
    """L2-regularised logistic regression: minimises ``cost * sum(log loss) + ||w||^2 / 2``, intercept unpenalised."""

    cost: float = 1.0
    max_iterations: int = 3_000

    def _fit(self, df: DataFrame) -> LogisticModel:
        vectors_df, n_rows = _vectors(df, seed=0)
        model = LogisticRegression(
            featuresCol="_vector",
            regParam=1 / (self.cost * n_rows),
            standardization=False,
            maxIter=self.max_iterations,
            tol=1e-10,
        ).fit(vectors_df)
        intercept = (
            model.intercept
            if math.isfinite(model.intercept)
            else math.copysign(SATURATED_MARGIN, model.intercept)
        )
        return LogisticModel(intercept, model.coefficients.toArray().tolist())


@dataclass(eq=False)
class LogisticModel(Fitted):
    """Adds ``margin`` (log odds) and ``probability`` columns."""

    intercept: float
    coefficients: Sequence[float]

    def _transform(self, df: DataFrame) -> DataFrame:
        terms = F.zip_with(
            "features",
            F.expr(array_literal_sql(self.coefficients)),
            lambda x, coefficient: x * coefficient,
        )
        return with_margin(
            df, F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)
        )
