"""Tests for column expressions: undefined arithmetic, row statistics, bands and packed columns."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.functions import rowwise, scalar
from riskloom.functions.bands import band, band_indicators, bounded_band
from riskloom.functions.columns import array_literal_sql, double_sql, nan_as_null
from riskloom.functions.packed import (
    unpacked_column_names,
    unpivot_numeric,
    numeric_array,
    pack_column,
    unpack,
)
from riskloom.operators.lineage import store
from tests.support import is_close


def evaluate(spark, expression, rows):
    return [
        row[0]
        for row in spark.createDataFrame(rows, "x double, y double")
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    ("expression", "rows", "expected"),
    [
        (
            lambda x, y: scalar.ratio(x, y),
            [(1.0, 2.0), (1.0, 0.0), (None, 1.0), (1e308, 1e-9)],
            [0.5, None, None, None],
        ),
        (
            lambda x, y: scalar.smoothed_ratio(x, y),
            [(1.0, 0.0), (1.0, -1.0)],
            [1.0, None],
        ),
        (
            lambda x, y: scalar.log_ratio(x, y),
            [(2.0, 1.0), (-1.0, 0.0), (-5.0, 0.0)],
            [math.log(2), None, None],
        ),
        (lambda x, y: scalar.square_root(x), [(4.0, None), (-1.0, None)], [2.0, None]),
        (
            lambda x, y: scalar.clip(x, 0.0, 1.0),
            [(-1.0, None), (0.5, None), (2.0, None), (None, None)],
            [0, 0.5, 1, None],
        ),
        (
            lambda x, y: scalar.replace_non_finite(x, 0.0),
            [(math.nan, None), (-math.inf, None), (None, None), (3.0, None)],
            [0, 0, 0, 3],
        ),
        (
            lambda x, y: scalar.flag(x > 1),
            [(2.0, None), (1.0, None), (None, None)],
            [1, 0, 0],
        ),
        (
            lambda x, y: scalar.sentinel_as_null(x, 365243),
            [(365243.0, None), (-3.0, None)],
            [None, -3.0],
        ),
        (lambda x, y: scalar.years_ago(x), [(-730.0, None), (None, None)], [2.0, None]),
    ],
)
def test_scalar_functions_return_null_when_undefined(spark, expression, rows, expected):
    assert is_close(evaluate(spark, expression(F.col("x"), F.col("y")), rows), expected)


def test_row_statistics_skip_nulls(spark):
    df = spark.createDataFrame(
        [(0.2, None, 0.6), (None, 0.5, None), (None,) * 3],
        "a double, b double, c double",
    )
    columns = [F.col(name) for name in df.columns]
    functions = (
        rowwise.row_mean,
        rowwise.row_std,
        rowwise.row_min,
        rowwise.row_max,
        rowwise.row_missing,
    )
    expected = [
        (0.4, math.sqrt(0.08), 0.2, 0.6, 1),
        (0.5, None, 0.5, 0.5, 2),
        (None, None, None, None, 3),
    ]
    assert is_close(
        df.select(*[function(columns) for function in functions]).collect(), expected
    )


def test_bands_are_right_closed_and_duplicate_edge_gives_empty_band(spark):
    rows = [(value, None) for value in (0.0, 1.0, 1.5, 2.0, 2.5, None)]
    assert evaluate(spark, band(F.col("x"), [1, 1, 2], "abcd"), rows) == [
        "a",
        "a",
        "c",
        "c",
        "d",
        None,
    ]
    assert evaluate(spark, bounded_band(F.col("x"), [1, 1.5, 2], "ab"), rows) == [
        None,
        "a",
        "a",
        "b",
        None,
        None,
    ]


def test_bands_require_one_more_label_than_edges(spark):
    with pytest.raises(ValueError, match="need 3 labels"):
        band(F.col("x"), [1, 2], "ab")


def test_creates_indicator_column_for_every_band(spark):
    indicators = band_indicators(F.lit("A-0.5"), ["A-0.5", "B"], "is_")
    assert spark.range(1).withColumns(indicators).drop("id").first().asDict() == {
        "is_a_0_5": 1,
        "is_b": 0,
    }


def test_doubles_round_trip_through_sql_literals(spark):
    values = [0.1 + 0.2, -1e-300, 1.7976931348623157e308, 5e-324, 1 / 3]
    actual = (
        spark.range(1)
        .selectExpr(array_literal_sql(values), *map(double_sql, values))
        .first()
    )
    assert actual[0] == list(actual[1:]) == values


def test_nan_as_null_handles_special_characters_in_column_names(spark):
    df = spark.createDataFrame([(math.nan, "NaN")], ["a.b", "c`d"])
    assert nan_as_null(df).first().asDict() == {"a.b": None, "c`d": "NaN"}


def test_column_names_are_unaffected_by_sql_variable_substitution(spark):
    row = {"x": 1.0, "x${y}": 2.0, "x${spark.master} it's `a` \\": 3.0}
    df = spark.createDataFrame([tuple(row.values())], list(row))
    assert nan_as_null(df).first().asDict() == row
    assert df.select(numeric_array(df, list(row))).first()[0] == [1.0, 2.0, 3.0]


def test_packed_elements_behave_as_columns_after_materialisation(spark):
    df = store(
        spark.range(1).select(
            "id",
            pack_column(F.expr("array(1D, null, 3D, 4D)"), "p", ["a", "b", "c.x", "d"]),
        )
    )
    assert unpacked_column_names(df) == ["id", "a", "b", "c.x", "d"]
    assert unpack(df).first().asDict() == {
        "id": 0,
        "a": 1.0,
        "b": None,
        "c.x": 3.0,
        "d": 4.0,
    }
    assert df.select(numeric_array(df, ["c.x", "d", "id", "b", "a"])).first()[0] == [
        3.0,
        4.0,
        0.0,
        None,
        1.0,
    ]
    assert unpivot_numeric(df, ["d", "b"]).collect() == [(0, 4.0), (1, None)]
