"""Handle data skew by detecting keys with too many rows for one task and isolating their rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import column
from riskloom.operators.lineage import checkpoint

LISTED_KEYS = 1_000
BROADCAST_ROWS = 1_000_000
JOINED_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count is within the limit; larger tables are shuffled."""
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS else df


@dataclass(frozen=True)
class HotKeys:
    """Values of ``key`` that exceed a row count threshold. Falsy when there are none.

    The ``largest`` keys are held in a list, so their rows can be isolated with a filter instead of a shuffle.
    Keys that appear only in ``others`` each have under 0.1% of the rows, which a regular join can handle.
    """

    key: str
    largest: list
    others: DataFrame | None = None

    def __bool__(self) -> bool:
        return bool(self.largest)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into regular-key rows and hot-key rows. Rows with a null key are excluded from both."""
        is_top_key = column(self.key).isin(self.largest)
        regular_df = df.filter(~is_top_key)
        hot_df = df.filter(is_top_key)
        if self.others is None:
            return regular_df, hot_df
        other_hot_df = regular_df.join(self.others, self.key, "left_semi")
        return regular_df.join(self.others, self.key, "left_anti"), hot_df.unionByName(
            other_hot_df
        )


def find_hot_keys(df: DataFrame, key: str, max_rows: int) -> HotKeys:
    """Find the keys with more than ``max_rows`` rows, in one pass over the key column."""
    key_counts_df = (
        df.filter(column(key).isNotNull())
        .groupBy(column(key))
        .agg(F.count("*").alias("_rows"))
    )
    hot_counts_df = key_counts_df.filter(F.col("_rows") > max_rows)
    top_keys = [
        row[0]
        for row in hot_counts_df.orderBy(F.desc("_rows"))
        .limit(LISTED_KEYS + 1)
        .collect()
    ]
    hot_keys_df = (
        checkpoint(hot_counts_df.drop("_rows")) if len(top_keys) > LISTED_KEYS else None
    )
    return HotKeys(key, top_keys[:LISTED_KEYS], hot_keys_df)


def semi_join_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_rows: int = JOINED_ROWS
) -> DataFrame:
    """Semi-join ``df`` with ``keys_df`` on ``key``, filtering hot keys separately to avoid shuffling their rows."""
    distinct_keys_df = keys_df.select(column(key)).distinct()
    hot_keys = find_hot_keys(df, key, max_rows)
    if not hot_keys:
        return df.join(distinct_keys_df, key, "left_semi")
    is_top_key = column(key).isin(hot_keys.largest)
    matched_hot_keys = [row[0] for row in distinct_keys_df.filter(is_top_key).collect()]
    return (
        df.filter(~is_top_key)
        .join(distinct_keys_df, key, "left_semi")
        .unionByName(df.filter(column(key).isin(matched_hot_keys)))
    )
