"""Tests for detecting rows with missing values without computing a flag per value."""

import math

from pyspark.sql import functions as F

from riskloom.functions.packed import pack_column
from riskloom.operators.profile import has_missing_sql


def test_null_and_nan_count_as_missing_in_scalar_and_packed_columns(spark):
    rows = [
        (0, "a", math.inf, [1.0, math.inf]),
        (1, None, 1.0, [1.0, 2.0]),
        (2, "a", math.nan, [1.0, 2.0]),
        (3, "a", 1.0, [1.0, None]),
        (4, "a", 1.0, [math.nan, 2.0]),
    ]
    df = spark.createDataFrame(
        rows, "id int, text string, x double, pair array<double>"
    )
    df = df.select(
        "id", "text", "x", pack_column(F.col("pair"), "pair", ["first", "second"])
    )
    assert sorted(row.id for row in df.filter(has_missing_sql(df)).collect()) == [
        1,
        2,
        3,
        4,
    ]
