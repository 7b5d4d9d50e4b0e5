"""Prefix sums and order statistics for groups that are too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.lineage import checkpoint

MAX_WINDOW_ROWS = 2_000_000
BROADCAST_BUCKETS = 100_000

# Logarithmic bucket ID, non-decreasing in the value. Buckets are 4% wide, so there are fewer than 70,000.
# The offset works because no positive double has a logarithm below -746; coalesce handles ln(0), which is null.
_BUCKET_SQL = "coalesce(int(signum(value) * (ln(abs(double(value))) + 746) * 24), 0)"


def _exclusive_prefix_sum(
    value_col: str, group_cols: Sequence[str], order: str
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order: str,
    value_col: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Add ``total_before``: the sum of ``value_col`` over the preceding rows in the group, sorted by ``order``.

    ``order`` must be unique within a group, and the group columns must not be null. Unless
    ``max_group_size`` shows that all groups are small, rows are range-partitioned evenly. Each window
    then covers a single partition, and the totals of preceding partitions are added as offsets.
    """
    if group_cols and max_group_size is not None and max_group_size <= MAX_WINDOW_ROWS:
        return df.withColumn(
            "total_before", _exclusive_prefix_sum(value_col, group_cols, order)
        )
    # Range boundaries are sampled, so checkpoint to ensure both sides of the join see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*group_cols, "_slice"]
    totals = partitioned.groupBy(*partition_keys).agg(F.sum(value_col).alias("_total"))
    offsets = totals.select(
        *partition_keys,
        _exclusive_prefix_sum("_total", group_cols, "_slice").alias("_offset"),
    )
    prefix_sum = F.col("_offset") + _exclusive_prefix_sum(
        value_col, partition_keys, order
    )
    return (
        partitioned.join(offsets, partition_keys)
        .withColumn("total_before", prefix_sum)
        .drop("_slice", "_offset")
    )


def _materialise_buckets(buckets: DataFrame) -> tuple[DataFrame, int | None]:
    """Return broadcast buckets and the maximum bucket size, or a checkpoint and ``None`` if there are too many."""
    collected = buckets.limit(BROADCAST_BUCKETS + 1).toArrow()
    if collected.num_rows > BROADCAST_BUCKETS:
        return checkpoint(buckets), None
    max_bucket_size = max(collected["_size"].to_pylist(), default=0)
    return (
        F.broadcast(buckets.sparkSession.createDataFrame(collected, buckets.schema)),
        max_bucket_size,
    )


def order_statistics(
    df: DataFrame, group_cols: Sequence[str], ranks_sql: str
) -> DataFrame:
    """Select the exact values at the given ranks in each group, without sorting the whole group.

    ``df`` must have the group columns and a finite numeric ``value``; nulls are ignored. ``ranks_sql`` is a SQL
    array of zero-based ranks, expressed in terms of the group's ``n_values``. Returns one row per group
    with a rank in range: ``(*group_cols, n_values, value_at)``, where ``value_at`` maps rank to value.

    The first pass builds a logarithmic histogram to locate the bucket containing each rank.
    The second pass sorts the distinct values of only those buckets. Both aggregate before shuffling.
    """
    bucketed = df.filter("value IS NOT NULL").selectExpr(
        "*", f"{_BUCKET_SQL} AS _bucket"
    )
    bucket_keys = [*group_cols, "_bucket"]
    histogram = bucketed.groupBy(*bucket_keys).agg(F.expr("count(*) AS _size"))
    cumulative = histogram.withColumns(
        {
            "_below": _exclusive_prefix_sum("_size", group_cols, "_bucket"),
            "n_values": F.sum("_size").over(Window.partitionBy(*group_cols)),
        }
    )
    bucket_ranks_sql = f"filter(array_distinct(cast({ranks_sql} AS array<bigint>)), r -> r >= _below AND r < _below + _size)"
    target_buckets, max_bucket_size = _materialise_buckets(
        cumulative.selectExpr("*", f"{bucket_ranks_sql} AS _ranks").filter(
            "size(_ranks) > 0"
        )
    )

    # Prefilter only if the buckets are broadcast. A shuffle join runs after aggregation, when a hot value is one row.
    candidates = (
        bucketed
        if max_bucket_size is None
        else bucketed.join(target_buckets, bucket_keys, "left_semi")
    )
    value_counts = (
        candidates.groupBy(*bucket_keys, "value")
        .agg(F.expr("count(*) AS _ties"))
        .join(target_buckets, bucket_keys)
    )
    ranked = with_exclusive_prefix_sum(
        value_counts, bucket_keys, "value", "_ties", max_bucket_size
    ).selectExpr("*", "explode(_ranks) AS rank")
    selected = ranked.filter("rank - _below - total_before BETWEEN 0 AND _ties - 1")
    value_at = F.expr("map_from_entries(collect_list(struct(rank, value))) AS value_at")
    return selected.groupBy(*group_cols, "n_values").agg(value_at)
