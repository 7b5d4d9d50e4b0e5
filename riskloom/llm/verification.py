"""Candidate verification by exact weighted Jaccard similarity, in bounded tiles and without materialising pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import salted_join
from riskloom.llm.words import from_blobs

# Each text counts as at least this many shingles, which also bounds the number of texts per tile.
_MIN_LOAD = 256


def verified_links(
    candidates: DataFrame, vectors: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Compare each probe with its group's members in other components; return edges between matching components.

    ``candidates`` has one row per ``group`` and ``node``, with the node's ``component``, ``n_shingles`` and
    ``is_probe``. A group's probes and members are each split into blocks of about ``tile_size`` shingles, and
    every (probe block, member block) pair forms one tile. A tile emits fewer edges than it has rows.
    """
    load = F.greatest("n_shingles", F.lit(_MIN_LOAD))
    grid_shapes = candidates.groupBy("group").agg(
        F.count("*").alias("n_rows"),
        F.ceil(F.sum(F.when(F.col("is_probe"), load)) / tile_size).alias("height"),
        F.ceil(F.sum(load) / tile_size).alias("width"),
    )
    height = F.col("height")
    width = F.col("width")
    node_hash = F.xxhash64("node")
    tile_row = F.when(F.col("is_probe"), F.pmod(node_hash, height))
    tile_col = F.pmod(node_hash, width)
    member_tiles = F.transform(
        F.sequence(F.lit(0), height - 1), lambda row: row * width + tile_col
    )
    probe_tiles = F.sequence(tile_row * width, (tile_row + 1) * width - 1)
    tiles = F.when(
        F.col("is_probe"), F.array_union(member_tiles, probe_tiles)
    ).otherwise(member_tiles)
    nodes = salted_join(
        candidates, grid_shapes, "group", F.col("node"), candidates.count()
    )
    nodes = nodes.join(vectors.select("node", "reach", "shingles", "weights"), "node")
    nodes = nodes.withColumn("tile", F.explode(tiles)).select(
        "group",
        "tile",
        "component",
        F.floor(F.col("tile") / width).eqNullSafe(tile_row).alias("is_probe"),
        (F.col("tile") % width == tile_col).alias("is_member"),
        "node.weight",
        "reach",
        "shingles",
        "weights",
    )
    edge_schema = candidates.select("node", "component").schema.toNullable()
    return nodes.groupBy("group", "tile").applyInArrow(
        lambda tile: _link_tile(tile, threshold), edge_schema
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    shingles, offsets = from_blobs(tile["shingles"], np.uint64)
    weights = from_blobs(tile["weights"], np.float32)[0]
    codes, unique_shingles = pd.factorize(shingles)
    totals, max_match_weight, is_member = (
        tile[name].to_numpy() for name in ("weight", "reach", "is_member")
    )
    components = tile["component"].combine_chunks()
    component_ids = components.field("digest").dictionary_encode().indices.to_numpy()
    roots = np.unique(component_ids, return_index=True)[1][component_ids]

    probe_vector = np.zeros(len(unique_shingles), np.float32)
    edges = []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        is_candidate = (
            is_member
            & (roots != roots[probe])
            & (totals <= max_match_weight[probe])
            & (totals[probe] <= max_match_weight)
        )
        if not is_candidate.any():
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_vector[codes[probe_slice]] = weights[probe_slice]
        overlap = np.add.reduceat(
            np.minimum(probe_vector[codes], weights), offsets[:-1], dtype=np.float64
        )
        probe_vector[codes[probe_slice]] = 0
        matched_roots = np.unique(
            roots[
                is_candidate
                & (overlap >= threshold * (totals + totals[probe] - overlap))
            ]
        )
        edges += [(root, roots[probe]) for root in matched_roots]
        roots[np.isin(roots, matched_roots)] = roots[probe]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table(
        {
            "node": components.take(endpoints[:, 0]),
            "component": components.take(endpoints[:, 1]),
        }
    )
