"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import salting_threshold, checkpoint_to_table


def connected_components(edges_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, identified by the component's smallest node.

    ``edges_df`` has two columns of the same orderable type; self-loops are ignored. Each step rewires edges towards
    smaller nodes without adding any, until only stars remain, so long chains converge in few steps. High-degree nodes
    (hubs) are salted. Edges are checkpointed to ``scratch_dir`` after each pair of steps, so the result reads from it.
    """
    node = F.col("node")
    neighbour = F.col("other")
    min_neighbour = F.col("least")
    degree = F.col("degree")
    edges_df = (
        edges_df.toDF("node", "other")
        .filter(node != neighbour)
        .select(F.greatest(node, neighbour), F.least(node, neighbour))
    )
    both_directions = F.array(
        F.struct(node, neighbour),
        F.struct(neighbour.alias("node"), node.alias("other")),
    )
    while True:
        edges_df = checkpoint_to_table(
            edges_df.toDF("node", "other").distinct(), scratch_dir
        )
        directed_df = edges_df.select(F.inline(both_directions))
        threshold = salting_threshold(edges_df.sparkSession, 2 * edges_df.count())
        node_stats_df = directed_df.groupBy(node).agg(
            F.least(F.min(neighbour), node).alias("least"), F.count("*").alias("degree")
        )
        # A hub has more than one partition's worth of edges, so fewer hubs are collected than there are partitions.
        hub = F.when(
            degree > threshold,
            F.struct(
                node,
                min_neighbour.alias("hub_least"),
                F.ceil(degree / threshold).alias("salts"),
            ),
        )
        n_unconverged = F.count_if((min_neighbour < node) & (degree > 1))
        summary = node_stats_df.agg(
            n_unconverged.alias("n_open"), F.collect_list(hub).alias("hubs")
        ).toArrow()
        if not summary["n_open"][0].as_py():
            return edges_df.union(
                edges_df.select(neighbour, neighbour).distinct()
            ).toDF("node", "component")

        hubs_df = edges_df.sparkSession.createDataFrame(summary).select(
            F.inline("hubs")
        )
        large_star_df = _with_min_neighbour(directed_df, hubs_df).filter(
            neighbour > node
        )
        edges_df = large_star_df.select(
            neighbour, F.least(node, min_neighbour, "hub_least")
        ).toDF("node", "other")
        edges_df = _with_min_neighbour(edges_df, hubs_df).select(
            F.when(neighbour == min_neighbour, node).otherwise(neighbour), min_neighbour
        )


def _with_min_neighbour(edges_df: DataFrame, hubs_df: DataFrame) -> DataFrame:
    """Add each node's smallest neighbour as ``least``, computed per salt bucket for hubs."""
    salted_df = edges_df.join(F.broadcast(hubs_df), "node", "left").withColumn(
        "salt", F.pmod(F.xxhash64("other"), "salts")
    )
    return salted_df.withColumn(
        "least", F.min("other").over(Window.partitionBy("node", "salt"))
    )
