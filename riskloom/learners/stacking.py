"""Stacked generalisation (Wolpert 1992): a meta-learner that combines the base learners' probabilities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import column
from riskloom.learners.examples import fit_subsets, standardized
from riskloom.learners.mllib import Logistic
from riskloom.operators.lineage import temporary_checkpoints
from riskloom.operators.splits import fold_number
from riskloom.session import map_concurrently
from riskloom.sources.reports import create_small_dataframe
from riskloom.stage import Fitted, Unfitted


@dataclass(eq=False)
class StackingClassifier(Unfitted):
    """Combines named base learners with a logistic regression on their standardised probabilities.

    The regression is trained only on out-of-fold probabilities, so overfitted base models do not
    bias it. The base learners are then refitted on all rows. Folds are stratified, and
    shuffled by ``seed``, or assigned in id order if it is None.
    """

    learners: dict[str, Estimator]
    folds: int = 3
    seed: int | None = 42

    def __post_init__(self) -> None:
        super().__post_init__()
        self.learners = dict(self.learners)

    def out_of_fold(self, df: DataFrame) -> DataFrame:
        """Return ``(id, label, fold)`` and one column of out-of-fold probabilities per learner."""
        fold = fold_number(df, "id", "label", self.folds, self.seed)
        scored_df = self._score_folds(
            df, fold, self._fit_bases(df, [fold != n for n in range(self.folds)])
        )
        probability_cols = [
            F.col("features")[i].alias(name) for i, name in enumerate(self.learners)
        ]
        return scored_df.select("id", "label", "fold", *probability_cols)

    def weights(self, df: DataFrame) -> DataFrame:
        """Return the meta-learner's weights, skipping the final refit of the base learners."""
        scored_df = self.out_of_fold(df).withColumn(
            "features", F.array(*map(column, self.learners))
        )
        return _weights_table(
            df.sparkSession,
            list(self.learners),
            standardized(Logistic()).fit(scored_df),
        )

    def _fit(self, df: DataFrame) -> StackingClassifierModel:
        return self.fit_subsets(df, [F.lit(True)])[0]

    def fit_subsets(
        self, df: DataFrame, subsets: Sequence[Column]
    ) -> list[StackingClassifierModel]:
        """Fit one stacked model per subset, with its own inner folds. Each base learner's fits are batched."""
        spark = df.sparkSession
        inner_folds = map_concurrently(
            spark,
            lambda s: fold_number(df.filter(s), "id", "label", self.folds, self.seed),
            subsets,
        )
        train_filters = [
            subset & (fold != n)
            for subset, fold in zip(subsets, inner_folds)
            for n in range(self.folds)
        ]
        base_models = self._fit_bases(df, [*train_filters, *subsets])

        def fit_stack(index: int) -> StackingClassifierModel:
            fold_models = base_models[index * self.folds : (index + 1) * self.folds]
            scored_df = self._score_folds(
                df.filter(subsets[index]), inner_folds[index], fold_models
            )
            return StackingClassifierModel(
                base_models[len(train_filters) + index],
                standardized(Logistic()).fit(scored_df),
            )

        return map_concurrently(spark, fit_stack, range(len(subsets)))

    def _fit_bases(
        self, df: DataFrame, subsets: Sequence[Column]
    ) -> list[dict[str, Transformer]]:
        fitted = map_concurrently(
            df.sparkSession,
            lambda learner: fit_subsets(learner, df, subsets),
            self.learners.values(),
        )
        return [dict(zip(self.learners, models)) for models in zip(*fitted)]

    def _score_folds(
        self,
        df: DataFrame,
        fold: Column,
        fold_models: Sequence[Mapping[str, Transformer]],
    ) -> DataFrame:
        def score_fold(fold_index: int) -> DataFrame:
            with temporary_checkpoints() as keep:
                scored_df = _with_base_probabilities(
                    df.filter(fold == fold_index), fold_models[fold_index]
                )
                return keep(
                    scored_df.selectExpr(
                        "id",
                        "label",
                        f"{fold_index} AS fold",
                        "base_probabilities AS features",
                    )
                )

        return reduce(
            DataFrame.unionByName,
            map_concurrently(df.sparkSession, score_fold, range(self.folds)),
        )


def _with_model_probability(
    df: DataFrame, model: Transformer, features_col: str
) -> DataFrame:
    """Score ``features_col`` and add ``probability``, discarding any other column changes made by the model."""
    input_df = df.drop("probability").select(
        "id", F.col(features_col).alias("features"), F.struct("*").alias("_row")
    )
    return model.transform(input_df).select("_row.*", "probability")


def _with_base_probabilities(
    df: DataFrame, base_models: Mapping[str, Transformer]
) -> DataFrame:
    scored_df = df.withColumn("base_probabilities", F.array().cast("array<double>"))
    for model in base_models.values():
        scored_df = _with_model_probability(scored_df, model, "features")
        scored_df = scored_df.withColumn(
            "base_probabilities",
            F.array_append("base_probabilities", F.col("probability")),
        )
    return scored_df.drop("probability")


def _weights_table(
    spark: SparkSession, names: Sequence[str], meta_model: PipelineModel
) -> DataFrame:
    regression = meta_model.stages[-1]
    rows = [
        (name, weight, regression.intercept)
        for name, weight in zip(names, regression.coefficients)
    ]
    return create_small_dataframe(
        spark, rows, "learner string, weight double, intercept double"
    )


@dataclass(eq=False)
class StackingClassifierModel(Fitted):
    """Adds the ensemble's ``probability``, and ``base_probabilities`` in the order of ``bases``."""

    bases: dict[str, Transformer]
    meta: PipelineModel

    def _transform(self, df: DataFrame) -> DataFrame:
        return _with_model_probability(
            _with_base_probabilities(df, self.bases), self.meta, "base_probabilities"
        )

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return the meta-learner's coefficient for each base learner as ``(learner, weight, intercept)``."""
        return _weights_table(spark, list(self.bases), self.meta)
