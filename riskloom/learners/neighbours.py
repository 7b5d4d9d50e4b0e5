"""Nearest-neighbour search by Euclidean distance, avoiding an all-pairs comparison.

The training rows are partitioned on two levels: into at most sqrt(n_rows) k-means cells, and within each task
into leaves. A query first probes its nearest cells, which yields candidates and a search radius.
The approximate search probes a fixed number of cells and leaves per cell, calibrated by running the exact
search on a sample. To bound the work per task, large cells are salted into tiles and the queries of a hot cell
are salted into lanes.

The exact search then checks all rows that distance bounds cannot prune for that radius. Those span more cells
as the table grows, so queries are not replicated to each cell. Instead, both sides are stored once, in blocks of
adjacent cells, and each task reads one block from each side.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import array_literal_sql
from riskloom.learners.blocks import MIN_BLOCK_ROWS, Blocks
from riskloom.learners.boxes import KDTreeIndex
from riskloom.learners.cells import (
    CellIndex,
    iter_row_slices,
    nearest_centre,
    search_tile,
    partition_by_features,
)
from riskloom.learners.examples import (
    as_matrix,
    count_rows_and_features,
    sample_feature_matrix,
    random_sample,
    squared_distances,
)
from riskloom.operators.lineage import checkpoint, temporary_checkpoints
from riskloom.session import share, run_concurrently
from riskloom.stage import Fitted, Unfitted

MIN_CELLS = 16
KMEANS_ITERATIONS = 2
MIN_TASKS = 8
DISTANCES_PER_TASK = 200_000_000
SEARCH_BLOCK_VALUES = 3_000_000
_COGROUP_KEYS = ("cell", "tile", "lane")
_PAIR_SCHEMA = "query bigint, distance double, id bigint, label int"
_CANDIDATE_SCHEMA = f"{_PAIR_SCHEMA}, leaf_place bigint"


@dataclass(eq=False)
class NearestNeighbours(Unfitted):
    """Scores a row by the fraction of positives among its ``k`` nearest training rows; ties go to the smaller id.

    A ``recall`` below 1 enables approximate search, which finds roughly that fraction of the true neighbours,
    as measured on a random sample of ``trial_rows`` training rows.
    """

    k: int = 9
    recall: float = 1.0
    cell_rows: int = 1_000
    tile_rows: int = 8_000
    seed: int = 42
    trial_rows: int = 500

    def _fit(self, rows: DataFrame) -> NearestNeighboursModel:
        # Only the first k duplicates of a feature vector can be neighbours. Spark also applies this limit before
        # the shuffle, so a large group of duplicates never ends up in a single task.
        fingerprint = F.xxhash64("features"), F.xxhash64(
            F.lit("second half"), F.reverse("features")
        )
        duplicate_rank = F.row_number().over(
            Window.partitionBy(*fingerprint).orderBy("id")
        )
        rows = rows.select("id", "label", "features", duplicate_rank.alias("copy"))
        with temporary_checkpoints() as keep:
            rows = checkpoint(rows.filter(F.col("copy") <= self.k).drop("copy"))
            n_rows, _ = count_rows_and_features(rows)
            n_cells = min(max(n_rows // self.cell_rows, MIN_CELLS), math.isqrt(n_rows))
            centroids = sample_feature_matrix(rows, n_cells, self.seed)
            for _ in range(KMEANS_ITERATIONS):
                centroids = _update_centroids(rows, centroids)
            assigned_df = keep(_assign_cells(rows, centroids))

        cell_sizes = np.zeros(len(centroids), np.int64)
        cell_radii = np.zeros(len(centroids))
        for cell, size, radius in (
            assigned_df.groupBy("cell").agg(F.count("*"), F.max("reach")).collect()
        ):
            cell_sizes[cell], cell_radii[cell] = size, radius
        exact_model = NearestNeighboursModel(
            self.k,
            self.tile_rows,
            assigned_df.drop("reach"),
            centroids,
            cell_sizes,
            cell_radii,
        )
        return exact_model if self.recall >= 1 else self._calibrated(exact_model)

    def _calibrated(
        self, exact_model: NearestNeighboursModel
    ) -> NearestNeighboursModel:
        """Return the model with the cheapest cell and leaf probe counts that meet the target recall on a sample."""
        sample_df = checkpoint(
            random_sample(exact_model.known, self.trial_rows, self.seed + 1)
        )
        cell_label_model = replace(
            exact_model,
            k=self.k + 1,
            known=exact_model.known.withColumn("label", F.col("cell")),
        )
        matches = cell_label_model._traced(sample_df).filter("id != query")
        matches = matches.join(
            sample_df.selectExpr("id AS query", "features"), "query"
        ).toArrow()
        if not matches.num_rows:
            return exact_model
        sq_distances = squared_distances(
            as_matrix(matches["features"], -1), exact_model.centres
        )
        cell_rank = (
            sq_distances
            < np.take_along_axis(sq_distances, matches["label"].to_numpy()[:, None], 1)
        ).sum(axis=1)
        leaf_rank = matches["leaf_place"].to_numpy()
        n_required = math.ceil(self.recall * matches.num_rows)
        options = []
        for n_cells in np.unique(cell_rank + 1).tolist():
            probed_leaf_ranks = np.sort(leaf_rank[cell_rank < n_cells])
            if len(probed_leaf_ranks) >= n_required:
                options.append((n_cells, int(probed_leaf_ranks[n_required - 1]) + 1))
        # Comparing a query with a tile's leaf centroids costs as much as scanning one extra leaf.
        n_cells, n_leaves = min(options, key=lambda option: option[0] * (option[1] + 1))
        return replace(exact_model, n_visited=n_cells, n_leaves=n_leaves)


def _assign_cells(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each row's nearest ``cell`` and, as ``reach``, its distance to that cell's centroid."""
    shared_centroids = share(rows.sparkSession, centroids)

    @F.arrow_udf("struct<cell: int, reach: double>")
    def assign_cell(features: pa.Array) -> pa.Array:
        points = as_matrix(features, shared_centroids.value.shape[1])
        cell = nearest_centre(points, shared_centroids.value).astype(np.int32)
        distance = np.linalg.norm(points - shared_centroids.value[cell], axis=1)
        return pa.StructArray.from_arrays([cell, distance], ["cell", "reach"])

    return rows.withColumn("place", assign_cell("features")).select(
        *rows.columns, "place.*"
    )


def _update_centroids(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration to make cells more compact. Casting to float masks summation-order differences."""
    exploded_df = _assign_cells(rows, centroids).select(
        "cell", F.posexplode("features")
    )
    means = (
        exploded_df.groupBy("cell", "pos")
        .agg(F.avg("col").cast("float").alias("mean"))
        .toArrow()
    )
    new_centroids = centroids.copy()
    new_centroids[means["cell"].to_numpy(), means["pos"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return new_centroids


@dataclass(eq=False)
class NearestNeighboursModel(Fitted):
    """Adds ``probability``, keeping the training data distributed. The search is exact if ``n_visited`` is None."""

    k: int
    tile_rows: int
    known: DataFrame
    centres: np.ndarray
    sizes: np.ndarray
    reaches: np.ndarray
    n_visited: int | None = None
    n_leaves: int | None = None

    def _transform(self, rows: DataFrame) -> DataFrame:
        scores_df = self.neighbours(rows).select(
            "id", positive_fraction(F.col("neighbours")).alias("probability")
        )
        # Force a sort-merge join: Spark sizes an array as a single element and might otherwise broadcast the input.
        return rows.drop("probability").join(scores_df.hint("merge"), "id")

    def neighbours(self, rows: DataFrame) -> DataFrame:
        """Return ``(id, neighbours)``, with each row's neighbours as ``(distance, id, label)``, nearest first."""
        neighbours = F.sort_array(
            F.collect_list(F.struct("distance", "id", "label"))
        ).alias("neighbours")
        return (
            self.candidates(rows)
            .groupBy("query")
            .agg(neighbours)
            .withColumnRenamed("query", "id")
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return one row per query-neighbour pair, with the query row's id in ``query``."""
        queries_df, candidates_df = self._in_nearest_cells(rows)
        if self.n_visited is not None:
            return candidates_df.drop("leaf_place")
        k = self.k
        assigned_df = queries_df.withColumn("cell", F.get("cells", 0)).drop("cells")
        counts = self._count_by_cell(assigned_df)
        train_blocks, query_blocks = run_concurrently(
            rows.sparkSession,
            lambda: self._in_blocks(
                self.known, "id", self.sizes, 1, "known", KDTreeIndex
            ),
            lambda: self._in_blocks(
                _with_search_radius(assigned_df, candidates_df),
                "query",
                counts,
                MIN_TASKS,
                "asking",
                pa.table,
            ),
        )
        return self._closest(
            train_blocks.map_pairs(
                query_blocks,
                lambda index, queries: index.search(queries, k),
                _PAIR_SCHEMA,
            )
        )

    def _in_nearest_cells(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the queries with their nearest ``cells``, and each query's top-k candidates in those cells."""
        n_probes, k = self.n_visited or 1, self.k
        nearest_cells = self._choose_cells(
            lambda index, sq_distances, radius: index.nearest(sq_distances, n_probes, k)
        )
        queries_df = rows.select(
            F.col("id").alias("query"), "features", F.lit(math.inf).alias("radius")
        )
        queries_df = checkpoint(queries_df.withColumn("cells", nearest_cells))
        return queries_df, self._closest(self._visit(queries_df))

    def _traced(self, sample_df: DataFrame) -> DataFrame:
        """Return the exact neighbours of a small sample, with the probe rank of each one's leaf as ``leaf_place``."""
        queries_df, candidates_df = self._in_nearest_cells(sample_df)
        candidates_df = checkpoint(candidates_df)
        unprobed_cells = F.array_except(self._choose_cells(CellIndex.within), "cells")
        second_pass_df = checkpoint(
            _with_search_radius(queries_df, candidates_df).withColumn(
                "cells", unprobed_cells
            )
        )
        return self._closest(candidates_df.unionByName(self._visit(second_pass_df)))

    def _in_blocks(
        self,
        rows: DataFrame,
        key: str,
        sizes: np.ndarray,
        min_blocks: int,
        name: str,
        factory: Callable[[pa.Table], Any],
    ) -> Blocks:
        """Store the rows in balanced blocks of adjacent cells. A cell spanning blocks is hash-partitioned by ``key``."""
        n_rows = int(sizes.sum())
        values_per_row = self.centres.shape[1] + self.k
        n_blocks = max(
            math.ceil(n_rows * values_per_row / SEARCH_BLOCK_VALUES),
            min(min_blocks, n_rows // MIN_BLOCK_ROWS),
            1,
        )
        order = np.concatenate(list(partition_by_features(self.centres, 1)))
        offsets = np.empty_like(sizes)
        offsets[order] = sizes[order].cumsum() - sizes[order]
        position = _lookup_by_cell(offsets, "bigint") + F.pmod(
            F.xxhash64(key), _lookup_by_cell(sizes, "bigint")
        )
        partitioned_df = rows.withColumn(
            "block", (position * n_blocks / max(n_rows, 1)).cast("int")
        ).repartitionById(n_blocks, "block")

        def build_block(batches: Iterator[pa.RecordBatch]) -> dict[str, Any]:
            return {name: factory(pa.Table.from_batches(batches))}

        return Blocks.pack(partitioned_df, n_blocks, build_block, [name]).checkpoint()

    def _count_by_cell(self, rows: DataFrame) -> np.ndarray:
        counts = np.zeros(len(self.centres), np.int64)
        for cell, count in rows.groupBy("cell").count().dropna().collect():
            counts[cell] = count
        return counts

    def _choose_cells(
        self, selector: Callable[[CellIndex, np.ndarray, np.ndarray], np.ndarray]
    ) -> Column:
        n_cells, n_features = self.centres.shape
        shared_index = share(
            self.known.sparkSession, CellIndex(self.centres, self.sizes, self.reaches)
        )

        @F.arrow_udf("array<int>")
        def select_cells(features: pa.Array, radius: pa.Array) -> pa.Array:
            points = as_matrix(features, n_features)
            radii = radius.to_numpy()
            cell_lists = []
            for chunk in iter_row_slices(len(points), n_cells):
                mask = selector(
                    shared_index.value,
                    squared_distances(points[chunk], shared_index.value.centres),
                    radii[chunk],
                )
                offsets = np.r_[0, mask.sum(axis=1).cumsum()].astype(np.int32)
                cell_lists.append(
                    pa.ListArray.from_arrays(
                        offsets, np.nonzero(mask)[1].astype(np.int32)
                    )
                )
            return pa.concat_arrays(cell_lists)

        return select_cells("features", "radius")

    def _visit(self, queries_df: DataFrame) -> DataFrame:
        """Return each query's best candidates from every tile of its ``cells``."""
        probes_df = queries_df.select(
            "query", "features", "radius", F.explode("cells").alias("cell")
        )
        probe_counts = self._count_by_cell(probes_df)
        n_tiles, n_lanes = (
            _lookup_by_cell(-(-counts // self.tile_rows), "int")
            for counts in (self.sizes, probe_counts)
        )

        def hash_salt(n_salts: Column, key_col: str) -> Column:
            return F.pmod(F.hash(key_col), n_salts)

        def explode_salts(n_salts: Column) -> Column:
            return F.explode(F.sequence(F.lit(0), n_salts - 1))

        query_side = probes_df.withColumn("tile", explode_salts(n_tiles)).withColumn(
            "lane", hash_salt(n_lanes, "query")
        )
        train_side = (
            self.known.filter(n_lanes > 0)
            .withColumn("tile", hash_salt(n_tiles, "id"))
            .withColumn("lane", explode_salts(n_lanes))
        )
        # Set the partition count explicitly, since task time scales with distance computations rather than bytes.
        n_tasks = max(
            MIN_TASKS,
            math.ceil(self.sizes.astype(float) @ probe_counts / DISTANCES_PER_TASK),
        )
        query_side, train_side = (
            side.repartition(n_tasks, *_COGROUP_KEYS).groupBy(*_COGROUP_KEYS)
            for side in (query_side, train_side)
        )
        k, n_leaves = self.k, self.n_leaves
        return query_side.cogroup(train_side).applyInArrow(
            lambda queries, tile: search_tile(queries, tile, k, n_leaves),
            _CANDIDATE_SCHEMA,
        )

    def _closest(self, candidates_df: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy("distance", "id")
        )
        return (
            candidates_df.withColumn("place", rank)
            .filter(F.col("place") <= self.k)
            .drop("place")
        )


def _lookup_by_cell(values: np.ndarray, element_type: str) -> Column:
    return F.expr(array_literal_sql(values.tolist(), element_type))[F.col("cell")]


def _with_search_radius(queries_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Set each query's ``radius`` to its farthest candidate's distance, an upper bound on neighbour distance."""
    radii_df = candidates_df.groupBy("query").agg(F.max("distance").alias("radius"))
    return queries_df.drop("radius").join(radii_df.hint("merge"), "query")


def positive_fraction(neighbours: Column) -> Column:
    """Return the fraction of neighbours in the array that have label 1."""
    return F.size(F.array_remove(neighbours["label"], 0)) / F.size(neighbours)
