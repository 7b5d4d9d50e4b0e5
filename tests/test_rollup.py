"""Test rollups and table hierarchies, including hot keys with too many values to collect into an array."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions.packed import pack_column, unpack
from riskloom.operators import skew
from riskloom.operators import statistics as stat
from riskloom.operators.hierarchy import TableNode, flatten, build_relationship_report
from riskloom.operators.rollup import Rollup
from tests.support import assert_same_rows, executed_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed synthetic data: key 0 has a third of the rows, and key 1 is a hot key whose `x` is always null."""
    rng = np.random.default_rng(0)
    keys = np.r_[np.zeros(400, int), np.ones(100, int), rng.integers(2, 150, 700)]
    rows = [
        (
            int(key),
            (
                None
                if key == 1
                else rng.choice(
                    [None, math.nan, 0.0, -0.0, *rng.normal(size=2).tolist()]
                )
            ),
            int(rng.integers(-5, 5)),
            rng.choice([None, "", "a", "A", str(rng.integers(100))]),
        )
        for key in keys
    ]
    return spark.createDataFrame(
        [*rows, (None, 1.0, 1, "x")], "k bigint, x double, n int, t string"
    ).cache()


def test_rollup_aggregates_by_column_type_and_handles_all_missing_groups(spark):
    rows = [
        (1, 1.0, "a"),
        (1, 2.0, "a"),
        (1, 3.0, "b"),
        (1, 10.0, None),
        (2, None, None),
        (2, math.nan, None),
        (3, 5.0, ""),
    ]
    actual_df = Rollup("k", "p").apply(
        spark.createDataFrame(
            [*rows, (3, math.inf, None), (None, 1.0, "z")], "k int, x double, t string"
        )
    )
    assert (
        actual_df.columns
        == "k p_x_min p_x_max p_x_mean p_x_sum p_x_std p_x_p25 p_x_p75 p_t_count p_t_nunique".split()
    )
    expected = [
        (1, 1.0, 10.0, 4.0, 16.0, math.sqrt(50 / 3), 1.75, 4.75, 3, 2),
        (2, None, None, None, 0.0, None, None, None, 0, 0),
        (3, 5.0, 5.0, 5.0, 5.0, None, 5.0, 5.0, 1, 1),
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_numeric_categoricals_treat_signed_zeros_as_equal(spark):
    df = spark.createDataFrame(
        [(1, 0.0), (1, -0.0), (1, math.nan), (1, 2.0)], "k int, x double"
    )
    assert Rollup("k", "p", categorical=["x"]).apply(df).collect() == [(1, 3, 2)]


@pytest.mark.parametrize(
    "rollup",
    [
        Rollup("k", "p"),
        Rollup("k", "p", numeric=[], categorical=["x", "n"]),
        Rollup(
            "k",
            "p",
            [],
            [],
            {
                "x": [stat.IQR, stat.MAD],
                "n": [stat.MEDIAN, stat.mergeable_statistic("skew", F.skewness)],
            },
        ),
        Rollup(
            "k",
            "p",
            [],
            [],
            dict.fromkeys(
                "xn", [stat.from_counts("p30", lambda v, n: F.percentile(v, 0.3, n))]
            ),
        ),
        Rollup(
            "k",
            "p",
            [],
            [],
            dict.fromkeys(
                "xn", [stat.from_python("upper", lambda v: v[len(v) // 10 :].mean())]
            ),
        ),
    ],
    ids=["standard", "counts", "custom", "counted", "python"],
)
def test_hot_key_aggregation_matches_regular_aggregation(skewed, rollup):
    hot_key_rollup = replace(rollup, gathered_values=150)
    assert hot_key_rollup.hot_keys(skewed).largest == [0, 1]
    assert_same_rows(
        hot_key_rollup.apply(skewed).collect(), rollup.apply(skewed).collect()
    )


def test_rollup_handles_hot_keys_beyond_listed_keys_limit(skewed, monkeypatch):
    monkeypatch.setattr(skew, "LISTED_KEYS", 1)
    hot_key_rollup = Rollup("k", "p", gathered_values=15)
    regular_df, _ = hot_key_rollup.hot_keys(skewed).split(skewed)
    assert regular_df.groupBy("k").count().agg(F.max("count")).first()[0] <= 5
    assert_same_rows(
        hot_key_rollup.apply(skewed).collect(), Rollup("k", "p").apply(skewed).collect()
    )


@pytest.mark.parametrize("wanted", [[0, 5, 5, 999], [7]])
def test_semi_join_with_hot_keys(spark, skewed, wanted):
    actual_df = skew.semi_join_keys(
        skewed, spark.createDataFrame(zip(wanted), "k bigint"), "k", max_rows=50
    )
    assert_same_rows(
        actual_df.drop("x").collect(),
        skewed.filter(F.col("k").isin(wanted)).drop("x").collect(),
    )


def test_python_statistic_receives_non_null_values(spark):
    rollup = Rollup(
        "k",
        "p",
        [],
        [],
        {"x": [stat.from_python("spread", lambda v: v.max() - v.min()), stat.COUNT]},
    )
    df = spark.createDataFrame([(1, 1.0), (1, 4.0), (2, None)], "k int, x double")
    assert sorted(rollup.apply(df).collect()) == [(1, 3.0, 2), (2, None, 0)]


def test_statistic_without_hot_key_support_raises_on_construction():
    with pytest.raises(ValueError, match="mergeable"):
        stat.Statistic("values", F.collect_list)


def test_rollup_is_independent_of_row_order(skewed):
    rollup = Rollup("k", "p")
    assert sorted(rollup.apply(skewed).collect()) == sorted(
        rollup.apply(skewed.repartition(7)).collect()
    )


@pytest.fixture(scope="module")
def family(spark):
    people_df = spark.createDataFrame([(1,), (2,)], "person int")
    loans_df = spark.createDataFrame(
        [(10, 1), (11, 1), (12, 1), (13, 9), (14, None)], "loan int, owner int"
    )
    months_df = spark.createDataFrame(
        [(10, 1.0), (10, 3.0), (11, 10.0), (99, 7.0)], "loan int, debt double"
    )
    months_node = TableNode("months", months_df, Rollup("loan", "month"))
    return people_df, TableNode(
        "loans", loans_df, Rollup("owner", "loan"), [months_node], parent_key="person"
    )


@pytest.mark.parametrize("gathered_values", [1_000, 7])
def test_means_of_means_are_unweighted_and_childless_parents_get_nulls(
    family, gathered_values
):
    people_df, loans_node = family
    loans_node = replace(
        loans_node, rollup=replace(loans_node.rollup, gathered_values=gathered_values)
    )
    with_loans, without_loans = sorted(flatten(people_df, [loans_node]).collect())
    assert (
        with_loans.loan_month_debt_mean_mean,
        with_loans.loan_month_debt_sum_sum,
    ) == (6.0, 14.0)
    assert set(without_loans[1:]) == {None}


def test_packed_statistics_match_wide_format(family):
    people_df, loans_node = family
    wide_df = flatten(people_df, [loans_node])
    unpacked_df = unpack(flatten(people_df, [loans_node], pack=True))
    assert unpacked_df.columns[1:] == sorted(wide_df.columns[1:])
    assert_same_rows(unpacked_df.select(*wide_df.columns).collect(), wide_df.collect())


def test_custom_statistics_can_reference_child_aggregates(family):
    people_df, loans_node = family
    rollup = Rollup("owner", "loan", [], [], {"month_debt_max": [stat.MEDIAN]})
    assert sorted(
        flatten(people_df, [replace(loans_node, rollup=rollup)]).collect()
    ) == [(1, 6.5), (2, None)]


def test_relationship_report_accounts_for_every_row(family):
    people_df, loans_node = family
    expected = [
        ("loans", "owner", 5, 1, 1, 3, 1, 3),
        ("months", "loan", 4, 0, 1, 3, 3, 2),
    ]
    assert (
        sorted(build_relationship_report(people_df, [loans_node]).collect()) == expected
    )


def test_flatten_plan_has_no_python_udfs_or_broadcasts(spark):
    months_node = TableNode(
        "months",
        spark.range(90).selectExpr("id % 30 AS loan", "id AS debt"),
        Rollup("loan", "month"),
    )
    loans_node = TableNode(
        "loans",
        spark.range(30).selectExpr("id AS loan", "id % 9 AS id"),
        Rollup("id", "loan"),
        [months_node],
    )
    plan = executed_plan(flatten(spark.range(9), [loans_node]))
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Broadcast", "Cartesian")
    )


def test_packing_copies_standard_statistics_with_single_slice(spark):
    df = spark.range(40).selectExpr(
        "id % 4 AS k", *[f"id * {n} AS {name}" for n, name in enumerate("zebra")]
    )
    packed_df = Rollup("k", "p").apply(df, pack=True)
    assert (
        packed_df._jdf.queryExecution().optimizedPlan().toString().count("slice(") == 1
    )
    wide_df = Rollup("k", "p").apply(df)
    expected = [
        (row.k, [row[name] for name in sorted(wide_df.columns[1:])])
        for row in wide_df.collect()
    ]
    assert sorted(packed_df.collect()) == sorted(expected)


def test_packed_columns_are_aggregated_separately_and_match_unpacked_results(spark):
    nulls = [None, None]
    rows = [
        (1, nulls, 1.0, [2.0, math.nan]),
        (1, nulls, None, nulls),
        (2, [0.1, None], 3.0, [1.0, -math.inf]),
        (2, [0.7, 5.0], math.nan, [4.0, 2.0]),
        (2, [0.2, None], 8.0, nulls),
    ]
    df = spark.createDataFrame(
        rows, "k int, u array<double>, c double, v array<double>"
    )
    df = df.select(
        "k", pack_column(F.col("u"), "u", "ab"), "c", pack_column(F.col("v"), "v", "de")
    )
    actual_df = Rollup("k", "p").apply(df)
    assert sorted(actual_df.collect()) == sorted(
        Rollup("k", "p").apply(unpack(df)).collect()
    )
    assert (
        actual_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("partial_collect_list(")
        == 3
    )
