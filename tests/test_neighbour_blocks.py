"""Test the results and shuffle volume of exact nearest-neighbour search over block pairs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.learners import boxes, neighbours
from riskloom.learners.examples import as_list_array
from riskloom.learners.neighbours import NearestNeighbours, NearestNeighboursModel
from tests.support import collect_column_by_id, make_learner_df, nearest


@pytest.fixture
def copies_sent(monkeypatch):
    """Record the number of replicated query rows in each shuffle to the cells."""
    original_visit = NearestNeighboursModel._visit
    counts = []

    def visit_spy(self, queries):
        counts.append(queries.select(F.explode("cells")).count())
        return original_visit(self, queries)

    monkeypatch.setattr(NearestNeighboursModel, "_visit", visit_spy)
    return counts


def test_queries_are_not_replicated_to_every_cell_in_search_radius(
    spark, copies_sent, monkeypatch
):
    monkeypatch.setattr(neighbours, "SEARCH_BLOCK_VALUES", 9_000)
    train, queries = np.split(
        np.random.default_rng(1).normal(size=(2_600, 12)), [2_000]
    )
    model = NearestNeighbours().fit(make_learner_df(spark, train, np.zeros(2_000)))
    actual_df = model.neighbours(
        make_learner_df(spark, queries, np.zeros(600))
    ).selectExpr("id", "neighbours.id AS ids")
    assert np.array_equal(
        collect_column_by_id(actual_df, "ids"), nearest(train, queries, 9)
    )
    assert sum(copies_sent) < 1.2 * len(queries)
    assert (
        model.transform(make_learner_df(spark, queries, np.zeros(600)).limit(0)).count()
        == 0
    )


@pytest.mark.parametrize("spare", [0.0, 1e7])
def test_kd_tree_handles_ties_and_outliers_with_tight_or_loose_radius(
    spare, monkeypatch
):
    monkeypatch.setattr(boxes, "_LEAF_ROWS", 16)
    monkeypatch.setattr(boxes, "_SHORTLIST_PAIRS", 5_000)
    rng = np.random.default_rng(2)
    points = np.c_[rng.integers(0, 4, (2_300, 4)), rng.integers(0, 40, 2_300) / 8]
    points[0], points[-1] = -1e6, 1e6
    train, queries = np.split(points, [2_000])
    expected = nearest(train, queries, 9)
    radius = np.linalg.norm(queries - train[expected[:, -1]], axis=1) + spare
    index = boxes.KDTreeIndex(
        pa.table(
            {"id": range(2_000), "label": [0] * 2_000, "features": as_list_array(train)}
        )
    )
    actual = index.search(
        pa.table(
            {"query": range(300), "features": as_list_array(queries), "radius": radius}
        ),
        9,
    )
    assert np.array_equal(actual["id"].to_numpy().reshape(300, 9), expected)
