"""Tests for profiling and imputing tables with packed columns."""

import math

from pyspark.sql import functions as F

from riskloom.functions.packed import unpacked_column_names, pack_column
from riskloom.operators import profile
from riskloom.operators.impute import ColumnImputation, ImputerModel
from riskloom.operators.lineage import store
from tests.support import executed_plan


def test_missing_counts_by_stage_uses_single_scan(spark, tmp_path):
    rows = [
        ("a", None, "", [1.0, None]),
        ("a", math.nan, None, [math.nan, math.inf]),
        ("b", 1.0, "x", [2.0, 3.0]),
    ]
    df = spark.createDataFrame(
        rows, "side string, x double, text string, v array<double>"
    )
    df = store(
        df.select("side", "x", "text", pack_column(F.col("v"), "v", ["p", "q"])),
        str(tmp_path / "table"),
    )
    stages = {
        "raw": lambda df: df,
        "filled": ImputerModel(
            [
                ColumnImputation("x", 0.9, "drop"),
                ColumnImputation("q", 0.3, "median", 0.0),
            ]
        ).transform,
        "derived": lambda df: df.withColumn(
            "width", F.nullif(F.lit(len(unpacked_column_names(df))), F.lit(4))
        ),
    }
    actual = profile.missing_counts_by_stage(df, stages, ["side"])
    expected = []
    assert executed_plan(actual).count("ReadSchema") == 1
    for stage, transform in stages.items():
        df = transform(df)
        expected += [
            (row.side, stage, *row[1:4])
            for row in profile.missing_counts(df, ["side"]).collect()
        ]
    assert sorted(actual.collect()) == sorted(expected)


def test_packed_column_is_imputed_without_per_element_function_calls(spark):
    rows = [
        (0, [None, 1.0, math.nan, math.inf]),
        (1, [-math.inf, None, 0.1, 4.0]),
        (2, [5.0, 6.0, None, None]),
    ]
    df = spark.createDataFrame(rows, "id int, v array<double>")
    df = df.select(
        "id",
        pack_column(F.col("v"), "v", "pqrs"),
        pack_column(F.slice("v", 1, 1), "w", "t"),
    )
    imputations = [
        ColumnImputation("p", 0.0, "median", 2.5),
        ColumnImputation("r", 0.5, "min_minus_1", -0.9),
        *(ColumnImputation(n, 0.9, "drop") for n in "qt"),
    ]
    imputed_df = ImputerModel(imputations).transform(df)
    assert unpacked_column_names(imputed_df) == ["id", "p", "r", "s"]
    expected = [
        (0, [2.5, -0.9, None], []),
        (1, [2.5, 0.1, 4.0], []),
        (2, [5.0, -0.9, None], []),
    ]
    assert sorted(imputed_df.collect()) == expected
    assert "zip_with" not in executed_plan(imputed_df)
