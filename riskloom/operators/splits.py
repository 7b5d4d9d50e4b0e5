"""Stratified holdout splits, stratified folds and balanced class weights.

Rows are ranked within each class, by id or by a seeded hash of the id, and split at exact ranks. Only the
boundary values are collected. The result is a column expression, so applying it needs no sort, shuffle
or join, and it does not depend on how the input is partitioned into files. Ids must be unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions.columns import column
from riskloom.operators.ordering import order_statistics

SEED = 42
MAX_CLASSES = 1_000


def _collect_class_summaries(summary_df: DataFrame, label: str) -> list[Row]:
    class_rows = summary_df.limit(MAX_CLASSES + 1).collect()
    if len(class_rows) > MAX_CLASSES:
        raise ValueError(
            f"{label} has more than {MAX_CLASSES} values, so it is not a class label"
        )
    return class_rows


def _random_order(id_column: str, salt: str, seed: int) -> Column:
    """Hash the id into a sort key. The salt keeps holdouts and folds with the same seed independent."""
    return F.xxhash64(F.lit(f"{salt} {seed}"), column(id_column))


def _stratified_bucket_index(
    df: DataFrame, label: str, sort_key: Column, ranks_sql: Sequence[str]
) -> Column:
    """Count the split boundaries at or below each row within its class. Boundary ranks are SQL over ``n_values``."""
    values_df = df.select(column(label).alias("label"), sort_key.alias("value"))
    boundaries = F.array(
        *[F.expr(f"try_element_at(value_at, {rank})") for rank in ranks_sql]
    )
    # Include rank 0 to retain classes that are too small to reach any boundary.
    order_stats_df = order_statistics(
        values_df, ["label"], f"array(0, {', '.join(ranks_sql)})"
    )
    bucket_index = F.when(F.lit(False), 0)
    for row in _collect_class_summaries(
        order_stats_df.select("label", boundaries), label
    ):
        boundary_flags = [
            (sort_key >= boundary).cast("int")
            for boundary in row[1]
            if boundary is not None
        ]
        bucket_index = bucket_index.when(
            column(label) == row.label, sum(boundary_flags, F.lit(0))
        )
    return bucket_index


def holdout_flag(
    df: DataFrame, id_column: str, label: str, fraction: float = 0.2, seed: int = SEED
) -> Column:
    """Return an expression that flags a random ``fraction`` of each class in ``df``, rounded to the nearest row."""
    sort_key = _random_order(id_column, "holdout", seed)
    return (
        _stratified_bucket_index(
            df, label, sort_key, [f"bigint(round(n_values * {fraction}BD))"]
        )
        == 0
    )


def fold_number(
    df: DataFrame, id_column: str, label: str, n_folds: int, seed: int | None = None
) -> Column:
    """Return each row's zero-based fold index: ``floor(n_folds * i / n)`` for row ``i`` in a class of size ``n``.

    Rows are ordered randomly if a seed is given, and by numeric id otherwise.
    """
    if n_folds < 2:
        raise ValueError("at least two folds are needed")
    sort_key = (
        column(id_column) if seed is None else _random_order(id_column, "folds", seed)
    )
    start_ranks = [
        f"(n_values * {fold} + {n_folds - 1}) div {n_folds}"
        for fold in range(1, n_folds)
    ]
    return _stratified_bucket_index(df, label, sort_key, start_ranks)


def balanced_weight(df: DataFrame, label: str) -> Column:
    """Return an expression for sample weights that give each class equal total weight and sum to the row count."""
    class_counts = _collect_class_summaries(
        df.groupBy(column(label)).agg(F.count("*")), label
    )
    n_rows = sum(count for _, count in class_counts)
    weight = F.when(F.lit(False), 0.0)
    for label_value, count in class_counts:
        weight = weight.when(
            column(label).eqNullSafe(label_value), n_rows / (len(class_counts) * count)
        )
    return weight
