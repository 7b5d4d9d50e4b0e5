"""ROC AUC, computed as the fraction of positive-negative pairs in which the positive has the higher score.

Ties count as half. Pairs are not enumerated; each distinct score uses the cumulative count of negatives below it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    unpivot_by_position,
    array_literal_sql,
    column_name_at,
    number_sql,
    quote,
)
from riskloom.functions.packed import unpivot_numeric
from riskloom.operators.ordering import with_exclusive_prefix_sum
from riskloom.operators.quantiles import quantiles_by_column


def roc_auc(
    df: DataFrame,
    score: str,
    label: str,
    group_cols: Sequence[str] = (),
    max_distinct_scores: int | None = None,
) -> DataFrame:
    """Return the exact AUC per group as ``(*group_cols, n_positive, n_negative, auc)``.

    Rows with a null or NaN score are ignored, and the AUC is null if either class has no remaining rows.
    ``max_distinct_scores`` is an optional upper bound on the number of distinct scores per group.
    """
    scored = df.selectExpr(
        *map(quote, group_cols),
        f"double({quote(score)}) AS _score",
        f"{quote(label)} AS _label",
    )
    score_counts = scored.groupBy(*group_cols, "_score").agg(
        F.expr("count_if(_label = 1 AND _score < double('nan')) AS _positives"),
        F.expr("count_if(_label = 0 AND _score < double('nan')) AS _negatives"),
    )
    cumulative = with_exclusive_prefix_sum(
        score_counts, group_cols, "_score", "_negatives", max_distinct_scores
    )
    # Pair counts overflow 64-bit integers at a few billion rows, so sum them as decimals.
    totals = cumulative.groupBy(*group_cols).agg(
        F.expr("coalesce(sum(_positives), 0) AS n_positive"),
        F.expr("coalesce(sum(_negatives), 0) AS n_negative"),
        F.expr(
            "sum(cast(_positives AS decimal(18)) * cast(2 * total_before + _negatives AS decimal(18))) AS _wins"
        ),
    )
    return totals.withColumn(
        "auc", F.expr("try_divide(double(_wins), 2D * n_positive * n_negative)")
    ).drop("_wins")


def roc_auc_of_columns(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Return the exact AUC of each column used as a score: ``(column_name, n_positive, n_negative, auc)``."""
    auc_df = roc_auc(
        unpivot_numeric(df, columns, keep=[label]), "value", label, ["position"]
    )
    return auc_df.select(
        column_name_at(columns).alias("column_name"), "n_positive", "n_negative", "auc"
    )


def approximate_roc_auc_of_columns(
    df: DataFrame, columns: Sequence[str], label: str, steps: int = 500
) -> DataFrame:
    """Approximate ``roc_auc_of_columns`` by shuffling a small histogram instead of the distinct scores.

    Scores are bucketed at ``steps`` approximate quantiles of the positive class, and each edge value gets its
    own bucket. Only pairs strictly between two adjacent edges can be misranked, so the worst-case error is
    about ``0.5 / steps`` for any score distribution. Class counts are exact.
    """
    score_cols = [f"_score{i}" for i in range(len(columns))]
    bucket_cols = [f"_bucket{i}" for i in range(len(columns))]
    score_exprs = [
        f"{number_sql(name)} + 0D AS {score}"
        for name, score in zip(columns, score_cols)
    ]
    scored = df.selectExpr(f"{quote(label)} AS _label", *score_exprs)
    quantiles = quantiles_by_column(
        scored.filter("_label = 1"),
        score_cols,
        [i / steps for i in range(steps + 1)],
        True,
    )
    edges = [
        sorted({0.0, *(edge for edge in quantiles[name][1] if edge is not None)})
        for name in score_cols
    ]
    splits = [[float("-inf"), *column_edges, float("inf")] for column_edges in edges]
    bucketed = Bucketizer(
        splitsArray=splits, inputCols=score_cols, outputCols=bucket_cols
    ).transform(scored)
    bucket_exprs = [
        f"2 * {bucket} - int({score} <=> get({array_literal_sql(column_edges)}, int({bucket}) - 1))"
        for score, bucket, column_edges in zip(score_cols, bucket_cols, edges)
    ]
    auc_df = roc_auc(
        unpivot_by_position(bucketed, bucket_exprs, keep=["_label"]),
        "value",
        "_label",
        ["position"],
        2 * steps + 6,
    )
    return auc_df.select(
        column_name_at(columns).alias("column_name"), "n_positive", "n_negative", "auc"
    )
