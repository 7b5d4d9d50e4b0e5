"""Cross-validation scored by ROC AUC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import column_name_at
from riskloom.learners.boosting import can_share_bins, score_out_of_fold
from riskloom.learners.examples import fit_subsets
from riskloom.operators.metrics import roc_auc
from riskloom.operators.splits import fold_number
from riskloom.session import map_concurrently


def cross_validate(
    df: DataFrame,
    learners: Sequence[Estimator],
    folds: int,
    seed: int | None = None,
    first: Estimator | None = None,
) -> DataFrame:
    """Evaluate each learner on each stratified fold, fitting and scaling on the other folds only.

    Returns ``(learner, fold, n_rows, n_positive, auc, mean_auc, std_auc)``, where ``learner`` is an index into
    ``learners``. Folds are assigned in id order, or shuffled by ``seed``. ``first`` is an optional preprocessing
    step, such as feature selection, that is fitted once per fold and shared by all learners.
    """
    spark = df.sparkSession
    df = df.withColumn("_outer_fold", fold_number(df, "id", "label", folds, seed))
    train_filters = [F.col("_outer_fold") != fold for fold in range(folds)]
    prepared_dfs = (
        [step.transform(df) for step in fit_subsets(first, df, train_filters)]
        if first
        else [df] * folds
    )

    def score_folds(learner_index: int) -> DataFrame:
        learner = learners[learner_index]
        if first:
            models = map_concurrently(
                spark,
                lambda fold: learner.fit(
                    prepared_dfs[fold].filter(train_filters[fold])
                ),
                range(folds),
            )
        else:
            models = fit_subsets(learner, df, train_filters)
        fold_dfs = map_concurrently(
            spark,
            lambda n: models[n].transform(prepared_dfs[n].filter(~train_filters[n])),
            range(folds),
        )
        scored_df = reduce(DataFrame.unionByName, fold_dfs)
        # Prefer the margin, which still ranks rows whose probabilities have rounded to 0 or 1.
        score_col = "margin" if "margin" in scored_df.columns else "probability"
        return scored_df.selectExpr(
            f"{learner_index} AS learner",
            "_outer_fold AS subset",
            "label",
            f"{score_col} AS margin",
        )

    if can_share_bins(learners) and not first:
        scores_df = score_out_of_fold(df, learners, train_filters)
    else:
        scores_df = reduce(
            DataFrame.unionByName,
            map_concurrently(spark, score_folds, range(len(learners))),
        )
    auc_df = roc_auc(
        scores_df.withColumnRenamed("subset", "fold"),
        "margin",
        "label",
        ["learner", "fold"],
    )
    learner_window = Window.partitionBy("learner").orderBy("fold")
    all_folds_window = learner_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return auc_df.select(
        "learner",
        "fold",
        (F.col("n_positive") + F.col("n_negative")).alias("n_rows"),
        "n_positive",
        "auc",
        F.avg("auc").over(all_folds_window).alias("mean_auc"),
        F.stddev_pop("auc").over(all_folds_window).alias("std_auc"),
    )


def compare_learners(
    df: DataFrame,
    learners: Mapping[str, Estimator],
    folds: int,
    first: Estimator | None = None,
) -> DataFrame:
    """Cross-validate named learners on the same folds, reporting each name in the ``model`` column."""
    auc_df = cross_validate(df, list(learners.values()), folds, first=first)
    return auc_df.select(column_name_at(learners, "learner").alias("model"), "*").drop(
        "learner"
    )
