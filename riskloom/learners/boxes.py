"""Exact radius-bounded nearest-neighbour search over one block of training rows, using a k-d tree."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.learners.cells import (
    DISTANCE_TOLERANCE,
    split_on_max_variance,
    iter_row_slices,
    select_k_nearest,
    squared_distance_to_box,
)
from riskloom.learners.examples import as_matrix

_LEAF_ROWS = 384
_QUERY_BATCH_SIZE = 256
_SHORTLIST_PAIRS = 1 << 20


class _KDTreeNode(NamedTuple):
    """A k-d tree node, with its own bounds (``span``) and inherited bounds (``span_before``) on the split feature.

    Internal nodes store child indices in ``parts``. Leaves store their ``rows`` and bounding box ``corners`` instead.
    """

    feature: int
    span: tuple[float, float]
    span_before: tuple[float, float]
    parts: list[int]
    rows: np.ndarray | None = None
    corners: tuple[np.ndarray, np.ndarray] | None = None


class KDTreeIndex:
    """A k-d tree over training rows sorted by id."""

    def __init__(self, known: pa.Table):
        known = known.sort_by("id")
        unbounded = (-np.inf, np.inf)
        self.points = as_matrix(known["features"], -1)
        self.names = known.select(["id", "label"])
        self.boxes = []
        stack = [(np.arange(known.num_rows), 0, {}, [])]
        while stack:
            rows, feature, spans, siblings = stack.pop()
            values = self.points[rows, feature]
            node = _KDTreeNode(
                feature, (values.min(), values.max()), spans.get(feature, unbounded), []
            )
            if len(rows) <= _LEAF_ROWS:
                node = node._replace(
                    rows=rows,
                    corners=(
                        self.points[rows].min(axis=0),
                        self.points[rows].max(axis=0),
                    ),
                )
            else:
                split_feature, partitions = split_on_max_variance(self.points, rows)
                stack += [
                    (part, split_feature, spans | {feature: node.span}, node.parts)
                    for part in partitions
                ]
            siblings.append(len(self.boxes))
            self.boxes.append(node)

    def search(self, queries: pa.Table, k: int) -> pa.Table:
        """Return ``(query, distance, id, label)`` for up to ``k`` nearest rows within each query's ``radius``."""
        query_points = as_matrix(queries["features"], -1)
        radius = queries["radius"].to_numpy()
        candidates = [(np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0))]
        n_new_pairs = 0
        for query, row in self._pairs_within(
            query_points, radius**2 * (1 + DISTANCE_TOLERANCE) + DISTANCE_TOLERANCE
        ):
            for batch in iter_row_slices(len(query), query_points.shape[1]):
                distance = np.sqrt(
                    ((query_points[query[batch]] - self.points[row[batch]]) ** 2).sum(
                        axis=1
                    )
                )
                candidates.append((query[batch], row[batch], distance))
            n_new_pairs += len(query)
            if n_new_pairs > _SHORTLIST_PAIRS:
                candidates = [
                    select_k_nearest(*map(np.concatenate, zip(*candidates)), k)
                ]
                n_new_pairs = 0
        query, row, distance = select_k_nearest(
            *map(np.concatenate, zip(*candidates)), k
        )
        columns = [
            queries["query"].take(query),
            distance,
            *self.names.take(row).columns,
        ]
        return pa.table(columns, names=["query", "distance", "id", "label"])

    def _pairs_within(
        self, query_points: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all ``(query, row)`` index pairs whose squared distance may be within the query's squared radius."""
        # left @ right gives the squared distance minus the squared radius and the rounding tolerance.
        left = np.c_[
            query_points,
            (1 - DISTANCE_TOLERANCE) * (query_points**2).sum(axis=1) - sq_radii,
            np.ones(len(query_points)),
        ]
        for rows, queries in self._leaves_within(query_points, sq_radii):
            points = self.points[rows]
            right = np.vstack(
                [
                    -2 * points.T,
                    np.ones(len(rows)),
                    (1 - DISTANCE_TOLERANCE) * (points**2).sum(axis=1),
                ]
            )
            for start in range(0, len(queries), _QUERY_BATCH_SIZE):
                batch = queries[start : start + _QUERY_BATCH_SIZE]
                query, row = np.divmod(
                    np.flatnonzero(left.take(batch, axis=0) @ right <= 0), len(rows)
                )
                yield batch[query], rows[row]

    def _leaves_within(
        self, query_points: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf's rows and the queries in range. Each split updates one term of the distance to a node."""
        columns = query_points.T.copy()
        stack = [(0, np.arange(len(query_points)), sq_radii)]
        while stack:
            node_index, queries, sq_budget = stack.pop()
            node = self.boxes[node_index]
            values = columns[node.feature].take(queries)
            sq_budget = (
                sq_budget
                + (values - values.clip(*node.span_before)) ** 2
                - (values - values.clip(*node.span)) ** 2
            )
            in_range = np.flatnonzero(sq_budget >= 0)
            queries, sq_budget = queries.take(in_range), sq_budget.take(in_range)
            if not len(queries):
                continue
            stack += [(child, queries, sq_budget) for child in node.parts]
            if not node.parts:
                yield node.rows, queries[
                    squared_distance_to_box(
                        query_points.take(queries, axis=0), *node.corners
                    )
                    <= sq_radii[queries]
                ]
