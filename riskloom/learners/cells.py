"""Spatial indexing for nearest-neighbour search: Voronoi cell pruning and local search in one task's tile of rows."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.learners.examples import as_matrix, squared_distances

_MAX_DISTANCES_PER_BATCH = 1 << 21
# Allows for floating-point error in distances computed by matrix multiplication.
DISTANCE_TOLERANCE = 1e-9


def iter_row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices sized to limit the memory used per batch of a matrix with ``n_columns`` columns."""
    batch_size = max(1, _MAX_DISTANCES_PER_BATCH // max(n_columns, 1))
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    batches = iter_row_slices(len(points), len(centres))
    return np.concatenate(
        [squared_distances(points[batch], centres).argmin(axis=1) for batch in batches]
    )


@dataclass(frozen=True)
class CellIndex:
    """Per-cell centres, row counts and radii (``reaches``), used to select the cells to search for a query."""

    centres: np.ndarray
    sizes: np.ndarray
    reaches: np.ndarray

    def nearest(self, sq_dists: np.ndarray, count: int, k: int) -> np.ndarray:
        """Return a ``[query, cell]`` mask of the ``count`` nearest cells, extended as needed to cover ``k`` rows."""
        distances = np.where(self.sizes > 0, sq_dists, np.inf)
        max_cells = min(len(self.centres), max(count, k))
        nearest = np.argpartition(distances, max_cells - 1, axis=1)[:, :max_cells]
        nearest = np.take_along_axis(
            nearest,
            np.take_along_axis(distances, nearest, 1).argsort(1, kind="stable"),
            1,
        )
        sizes = self.sizes[nearest]
        is_needed = (np.arange(max_cells) < count) | (sizes.cumsum(axis=1) - sizes < k)
        mask = np.zeros(distances.shape, bool)
        np.put_along_axis(mask, nearest, is_needed & (sizes > 0), 1)
        return mask

    def within(self, sq_dists: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return a ``[query, cell]`` mask of the cells that may contain a row within the query's radius.

        Each cell is bounded by a ball around its centre and by the bisecting hyperplane with every other centre.
        """
        tolerance = DISTANCE_TOLERANCE * (
            1
            + sq_dists.max(axis=1, keepdims=True)
            + (self.centres**2).sum(axis=1).max()
        )
        nearest_cells, inverse = np.unique(sq_dists.argmin(axis=1), return_inverse=True)
        centre_dists = np.sqrt(
            squared_distances(self.centres[nearest_cells], self.centres)[inverse]
            + tolerance
        )
        radius = radius[:, None] * (1 + DISTANCE_TOLERANCE)
        crosses_bisector = (
            sq_dists - sq_dists.min(axis=1, keepdims=True) - tolerance
            <= 2 * radius * centre_dists
        )
        return (
            crosses_bisector
            & (sq_dists - tolerance <= (radius + self.reaches) ** 2)
            & (self.sizes > 0)
        )


def squared_distance_to_box(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return each point's squared distance to the bounding box with corners ``low`` and ``high``."""
    offsets = points - points.clip(low, high)
    return np.einsum("ij,ij->i", offsets, offsets)


def split_on_max_variance(
    points: np.ndarray, rows: np.ndarray
) -> tuple[int, list[np.ndarray]]:
    """Return the highest-variance feature and the rows split at its mean, or in half if one side would be empty."""
    feature = points[rows].var(axis=0).argmax()
    values = points[rows, feature]
    is_left = values <= values.mean()
    return feature, (
        [rows[is_left], rows[~is_left]]
        if 0 < is_left.sum() < len(rows)
        else np.array_split(rows, 2)
    )


def partition_by_features(points: np.ndarray, max_rows: int) -> Iterator[np.ndarray]:
    """Yield groups of at most ``max_rows`` row indices by recursive bisection, depth-first to preserve locality."""
    stack = [np.arange(len(points))]
    while stack:
        rows = stack.pop()
        if len(rows) <= max_rows:
            yield rows
        else:
            stack += split_on_max_variance(points, rows)[1]


def select_k_nearest(
    query: np.ndarray, row: np.ndarray, distance: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the ``k`` nearest pairs per query, sorted by query and distance. Ties go to the lower row index."""
    order = np.lexsort((row, distance, query))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k
    ]
    return query[top_k], row[top_k], distance[top_k]


class _TileIndex:
    """An index that partitions one task's ``n`` training rows into about ``sqrt(n)`` leaves.

    Splits are axis-aligned. Flags, counts and imputed values are therefore often constant within a leaf,
    which makes its bounding box a far tighter bound than a ball around its centre.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.members = list(partition_by_features(points, math.isqrt(2 * len(points))))
        sizes = np.array([len(rows) for rows in self.members])
        self.leaf = np.empty(len(points), np.intp)
        self.leaf[np.concatenate(self.members)] = np.repeat(
            np.arange(len(sizes)), sizes
        )
        centres, self.lows, self.highs = (
            np.array([agg_fn(points[rows], axis=0) for rows in self.members])
            for agg_fn in (np.mean, np.min, np.max)
        )
        centre_dists = np.linalg.norm(points - centres[self.leaf], axis=1)
        self.leaves = CellIndex(
            centres,
            sizes,
            np.array([centre_dists[rows].max() for rows in self.members]),
        )

    def search(
        self, query_points: np.ndarray, radius: np.ndarray, k: int, n_leaves: int | None
    ) -> tuple[np.ndarray, ...]:
        """Return up to ``k`` neighbours per query as ``query, row, distance`` and the distance rank of the row's leaf.

        The nearest leaves are scanned first to tighten the radius, then all other leaves within it, limited to the
        ``n_leaves`` nearest if set. Candidate distances are recomputed exactly so that rounding does not affect ties.
        """
        tolerance = DISTANCE_TOLERANCE * (
            1 + (query_points**2).sum(axis=1) + (self.points**2).sum(axis=1).max()
        )
        centre_sq_dists = squared_distances(query_points, self.leaves.centres)
        leaf_ranks = centre_sq_dists.argsort(axis=1, kind="stable").argsort(axis=1)
        sq_radii = radius**2 + tolerance
        best_sq_dists = np.full((len(query_points), k), np.inf)

        def scan_leaves(leaf_mask: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
            for rows, low, high, queries in zip(
                self.members, self.lows, self.highs, map(np.flatnonzero, leaf_mask.T)
            ):
                queries = queries[
                    squared_distance_to_box(query_points[queries], low, high)
                    <= sq_radii[queries]
                ]
                sq_dists = squared_distances(query_points[queries], self.points[rows])
                has_candidates = (
                    sq_dists.min(axis=1, initial=np.inf) <= sq_radii[queries]
                )
                sq_dists = sq_dists[has_candidates]
                queries = queries[has_candidates]
                best_sq_dists[queries] = np.partition(
                    np.hstack([best_sq_dists[queries], sq_dists]), k - 1, axis=1
                )[:, :k]
                sq_radii[queries] = np.minimum(
                    sq_radii[queries], best_sq_dists[queries, -1] + tolerance[queries]
                )
                query, row = np.nonzero(sq_dists <= sq_radii[queries, None])
                yield queries[query], rows[row], sq_dists[query, row]

        nearest_leaves = self.leaves.nearest(centre_sq_dists, 1, k)
        candidates = list(scan_leaves(nearest_leaves))
        in_range = (
            centre_sq_dists - tolerance[:, None]
            <= (np.sqrt(sq_radii)[:, None] + self.leaves.reaches) ** 2
        )
        candidates += scan_leaves(
            in_range & ~nearest_leaves & (leaf_ranks < (n_leaves or np.inf))
        )
        query, row, sq_dists = map(np.concatenate, zip(*candidates))
        query, row = (values[sq_dists <= sq_radii[query]] for values in (query, row))
        distance = np.sqrt(((query_points[query] - self.points[row]) ** 2).sum(axis=1))
        query, row, distance = select_k_nearest(query, row, distance, k)
        return query, row, distance, leaf_ranks[query, self.leaf[row]]


def search_tile(
    queries: pa.Table, known: pa.Table, k: int, n_leaves: int | None
) -> pa.Table:
    """Return each query's top ``k`` candidates in one tile as ``(query, distance, id, label, leaf_place)``."""
    known = known.sort_by("id")
    empty = np.zeros(0, np.intp)
    results = [(empty, empty, np.zeros(0), empty)]
    if queries.num_rows and known.num_rows:
        query_points = as_matrix(queries["features"], -1)
        radius = queries["radius"].to_numpy()
        tile = _TileIndex(as_matrix(known["features"], -1))
        for batch in iter_row_slices(len(query_points), known.num_rows):
            query, *rest = tile.search(query_points[batch], radius[batch], k, n_leaves)
            results.append((query + batch.start, *rest))
    query, row, distance, leaf_rank = map(np.concatenate, zip(*results))
    columns = (
        queries["query"].take(query),
        distance,
        known["id"].take(row),
        known["label"].take(row),
        leaf_rank,
    )
    return pa.table(
        list(columns), names=["query", "distance", "id", "label", "leaf_place"]
    )
