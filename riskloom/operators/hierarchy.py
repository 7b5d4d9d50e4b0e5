"""Flatten a hierarchy of one-to-many tables to the grain of its root table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from riskloom.functions.columns import column
from riskloom.functions.packed import is_packed, get_element_names, pack_column
from riskloom.operators.lineage import checkpoint
from riskloom.operators.rollup import Rollup
from riskloom.operators.skew import semi_join_keys
from riskloom.session import map_concurrently


@dataclass(frozen=True)
class TableNode:
    """A named child table, the rollup that aggregates it to its parent, and its own child nodes.

    ``parent_key`` is the join key in the parent table, if its name differs from the rollup key.
    """

    name: str
    table: DataFrame
    rollup: Rollup
    children: Sequence[TableNode] = ()
    parent_key: str | None = None

    @property
    def link(self) -> str:
        """The join key column in the parent table."""
        return self.parent_key or self.rollup.key


def aggregate_hierarchy(node: TableNode, pack: bool = False) -> DataFrame:
    """Aggregate a node's table by its rollup key, including aggregates of its children's aggregates.

    Every row of the node's table has equal weight, regardless of its number of child rows. With ``pack``,
    the aggregates are returned as a single packed column.
    """
    flattened = flatten(node.table, node.children, pack=True)
    rollup = replace(
        node.rollup,
        ignore=[*node.rollup.ignore, *(child.link for child in node.children)],
    )
    hot_keys = rollup.hot_keys(flattened, keys_from=node.table)
    if hot_keys and node.children:
        # Hot keys need several passes, so checkpoint to avoid recomputing the child aggregates each time.
        flattened = checkpoint(flattened)
    return rollup.apply(flattened, hot_keys, pack)


def flatten(
    parent: DataFrame, nodes: Sequence[TableNode], pack: bool = False
) -> DataFrame:
    """Left-join each node's aggregates to ``parent``, without adding or removing parent rows.

    Parent rows without children get nulls, even for counts. Orphan child rows are dropped.
    """
    agg_dfs = map_concurrently(
        parent.sparkSession, lambda node: aggregate_hierarchy(node, pack), nodes
    )
    joined = parent
    projection = [column(name) for name in parent.columns]
    for node, agg_df in zip(nodes, agg_dfs):
        # Use a sort-merge join, not a broadcast: the aggregates grow with the data and are already partitioned by key.
        joined = joined.join(
            agg_df.withColumnRenamed(node.rollup.key, node.link).hint("merge"),
            node.link,
            "left",
        )
        projection += map(_fill_unmatched_aggregate, agg_df.schema[1:])
    return joined.select(*projection)


def prune_orphan_rows(node: TableNode, parent: DataFrame) -> TableNode:
    """Return a copy of ``node`` with orphan rows removed at every level. Hot keys bypass the shuffle."""
    key = node.rollup.key
    table = checkpoint(
        semi_join_keys(node.table, parent.select(column(node.link).alias(key)), key)
    )
    return replace(
        node,
        table=table,
        children=[prune_orphan_rows(child, table) for child in node.children],
    )


def _fill_unmatched_aggregate(field: StructField) -> Column:
    if not is_packed(field):
        return column(field.name)
    null_array = F.array_repeat(
        F.lit(None).cast("double"), len(get_element_names(field))
    )
    return pack_column(
        F.coalesce(column(field.name), null_array), field.name, get_element_names(field)
    )


def build_relationship_report(
    parent: DataFrame, nodes: Sequence[TableNode]
) -> DataFrame:
    """Report referential integrity and join key skew, with one row per parent-child relationship.

    Child rows are partially aggregated by key before the shuffle, so the report itself is unaffected by skew.
    """
    reports = [_profile_relationship(parent, node) for node in nodes]
    reports += [
        build_relationship_report(node.table, node.children)
        for node in nodes
        if node.children
    ]
    return reduce(DataFrame.unionByName, reports)


def _profile_relationship(parent: DataFrame, node: TableNode) -> DataFrame:
    child_keys = node.table.select(
        column(node.rollup.key).alias("key"), F.lit(True).alias("is_child")
    )
    parent_keys = parent.select(
        column(node.link).alias("key"), F.lit(False).alias("is_child")
    ).dropna()
    key_stats = (
        child_keys.unionByName(parent_keys)
        .groupBy("key")
        .agg(
            F.count_if("is_child").alias("children"),
            F.bool_or(~F.col("is_child")).alias("known"),
        )
    )
    totals = key_stats.selectExpr(
        "coalesce(sum(children), 0) AS n_rows",
        "coalesce(sum(children) FILTER (WHERE key IS NULL), 0) AS null_key_rows",
        "coalesce(sum(children) FILTER (WHERE key IS NOT NULL AND NOT known), 0) AS orphan_rows",
        "coalesce(sum(children) FILTER (WHERE known), 0) AS matched_rows",
        "count_if(children = 0) AS childless_parents",
        "coalesce(max(children) FILTER (WHERE key IS NOT NULL), 0) AS max_rows_per_key",
    )
    return totals.select(
        F.lit(node.name).alias("child_table"),
        F.lit(node.rollup.key).alias("key_column"),
        "*",
    )
