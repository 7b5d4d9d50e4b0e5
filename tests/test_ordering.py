"""Test prefix sums, exact quantiles and AUC against brute-force references, including the large-data code paths."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.operators import ordering
from riskloom.operators.metrics import (
    approximate_roc_auc_of_columns,
    roc_auc,
    roc_auc_of_columns,
)
from riskloom.operators.quantiles import group_quantiles, quantiles_by_column
from tests.support import is_close, pairwise_auc

QUANTILE_LEVELS = [0, 0.25, 0.33, 0.5, 0.99, 1]


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that groups span multiple partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.mark.parametrize("groups", [["g"], []])
def test_prefix_sums_carry_across_partitions(spark, many_slices, groups):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "g": rng.choice(4, 900, p=[0.7, 0.2, 0.09, 0.01]),
            "o": range(900),
            "n": rng.integers(0, 9, 900),
        }
    )
    actual_df = ordering.with_exclusive_prefix_sum(
        spark.createDataFrame(pdf.sample(frac=1, random_state=1)), groups, "o", "n"
    )
    expected = (pdf.groupby("g").n if groups else pdf.n).cumsum() - pdf.n
    assert [
        row.total_before for row in actual_df.orderBy("o").collect()
    ] == expected.tolist()


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.one_of(st.none(), st.integers(-3, 3).map(float), st.floats(-1e12, 1e12)),
        min_size=1,
        max_size=60,
    )
)
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "x double")
    non_null = [value for value in values if value is not None]
    expected = (
        np.quantile(non_null, QUANTILE_LEVELS).tolist()
        if non_null
        else [None] * len(QUANTILE_LEVELS)
    )
    assert is_close(
        quantiles_by_column(df, ["x"], QUANTILE_LEVELS)["x"],
        (len(non_null), expected),
        tolerance=1e-3,
    )


def test_quantiles_ignore_null_and_non_finite_values(spark):
    values = [1.0, 2.0, 3.0, 10.0, math.nan, math.inf, None]
    df = spark.createDataFrame(zip(values), "x double")
    assert quantiles_by_column(df, ["x"], [0.25, 0.5]) == {"x": (4, [1.75, 2.5])}


def test_quantile_at_integer_rank_has_no_floating_point_error(spark):
    assert 0.57 * 100 != 57
    assert quantiles_by_column(spark.range(101), ["id"], [0.57])["id"] == (101, [57.0])


def test_quantiles_without_broadcast_and_with_buckets_spanning_partitions(
    spark, many_slices, monkeypatch
):
    monkeypatch.setattr(ordering, "BROADCAST_BUCKETS", 2)
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"g": rng.integers(0, 5, 2_000), "value": 1e9 + rng.normal(size=2_000)}
    )
    actual = {
        row.g: row.quantiles
        for row in group_quantiles(
            spark.createDataFrame(pdf), ["g"], QUANTILE_LEVELS
        ).collect()
    }
    for group, values in pdf.groupby("g").value:
        assert actual[group] == pytest.approx(
            np.quantile(values, QUANTILE_LEVELS), abs=1e-6, rel=0
        )


def test_order_statistics_preserve_64_bit_precision(spark):
    df = spark.range(2**62, 2**62 + 50).select(
        F.lit(0).alias("g"), F.col("id").alias("value")
    )
    actual = ordering.order_statistics(df, ["g"], "array(1, n_values - 1)").first()
    assert actual.value_at == {1: 2**62 + 1, 49: 2**62 + 49}


def test_auc_counts_ties_as_half_and_ignores_missing_scores(spark):
    rows = [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9), (1, None), (0, math.nan)]
    assert roc_auc(
        spark.createDataFrame(rows, "y int, s double"), "s", "y"
    ).first() == (2, 2, 0.875)


def test_auc_of_constant_all_null_and_single_class_columns(spark):
    df = spark.createDataFrame(
        [(0, 1.0, None, 0.3), (1, 1.0, None, None)],
        "y int, same double, no double, one double",
    )
    actual = sorted(roc_auc_of_columns(df, ["same", "no", "one"], "y").collect())
    assert actual == [("no", 0, 0, None), ("one", 0, 1, None), ("same", 1, 1, 0.5)]


def test_exact_and_approximate_auc_match_pairwise_reference(spark, many_slices):
    rng = np.random.default_rng(2)
    y = rng.integers(0, 2, 6_000)
    continuous = rng.normal(y, 1.0)
    scores = {
        "smooth": continuous,
        "tied": continuous.round(),
        "crowded": np.where(continuous > 3, 1e9, continuous * 1e-9),
    }
    df = spark.createDataFrame(pd.DataFrame({"y": y, **scores}))
    for auc_fn, tolerance in (
        (roc_auc_of_columns, 1e-12),
        (approximate_roc_auc_of_columns, 0.002),
    ):
        actual = {
            row.column_name: row.auc for row in auc_fn(df, list(scores), "y").collect()
        }
        assert actual == pytest.approx(
            {name: pairwise_auc(y, s) for name, s in scores.items()}, abs=tolerance
        )
