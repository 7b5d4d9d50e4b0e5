"""Test imputation, encoding, scaling, downcasting and splitting on small synthetic datasets."""

import math
from collections import Counter

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from riskloom.functions.packed import numeric_array, pack_column, unpack
from riskloom.operators.binning import OutlierFlag, QuantileBands, RelativeBands
from riskloom.operators.encode import (
    IndicatorEncoder,
    LabelEncoder,
    LabelEncoderModel,
    clean_name,
    create_encoder,
    unique_names,
)
from riskloom.operators.impute import TieredImputer
from riskloom.operators.narrow import downcast_columns, narrowest_type
from riskloom.operators.profile import columns_with_gaps, text_cardinality
from riskloom.operators.scale import Standardizer
from riskloom.operators.splits import balanced_weight, fold_number, holdout_flag
from tests.support import assert_same_rows, is_close


def make_single_column_df(spark, values, dtype):
    return spark.createDataFrame(zip(values), f"x {dtype}")


@pytest.fixture(scope="module")
def gappy(spark):
    """Return ten rows with per-column missing rates on either side of each imputation threshold."""
    columns = {
        "whole bigint": [1, 2, 3, 10, 1, 2, 3, 10, 2, 3],
        "tenth double": [math.nan, *[4.0] * 9],
        "most double": [*[None] * 7, 4.0, 5.0, 6.0],
        "gone double": [*[None] * 8, 4.0, 5.0],
        "tied string": [*"bbbbaaaac", None],
        "often string": [*"bbbbaaaa", None, None],
        "never string": [None] * 10,
    }
    return spark.createDataFrame(zip(*columns.values()), ", ".join(columns))


def test_imputation_strategies_at_exact_thresholds(gappy):
    assert TieredImputer().fit(gappy).fills == [
        ("whole", 0.0, "median", 2.5, None),
        ("tenth", 0.1, "min_minus_1", 3.0, None),
        ("most", 0.7, "min_minus_1", 3.0, None),
        ("gone", 0.8, "drop", None, None),
        ("tied", 0.1, "mode", None, "a"),
        ("often", 0.2, "unknown", None, "UNKNOWN"),
        ("never", 1.0, "unknown", None, "UNKNOWN"),
    ]


def test_nulls_only_in_new_data_are_imputed_without_rounding(spark, gappy):
    imputed_df = (
        TieredImputer()
        .fit(gappy)
        .transform(spark.createDataFrame([(None,) * 7], gappy.schema))
    )
    assert imputed_df.first() == (2.5, 3.0, 3.0, "a", "UNKNOWN", "UNKNOWN")
    assert columns_with_gaps(imputed_df).isEmpty()


def test_packed_elements_are_imputed_and_profiled_like_columns(gappy):
    numeric_cols = gappy.columns[:4]
    packed_df = gappy.select(
        pack_column(numeric_array(gappy, numeric_cols), "p", numeric_cols),
        *gappy.columns[4:],
    )
    assert sorted(columns_with_gaps(packed_df).collect()) == sorted(
        columns_with_gaps(gappy).collect()
    )
    actual_df, expected_df = (
        unpack(TieredImputer().fit(df).transform(df)) for df in (packed_df, gappy)
    )
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_imputer_raises_on_missing_column_or_empty_input(gappy):
    with pytest.raises(ValueError, match="whole"):
        TieredImputer(["whole"], approximate=True).fit(gappy).transform(
            gappy.drop("whole")
        )
    with pytest.raises(ValueError, match="empty"):
        TieredImputer().fit(gappy.limit(0))


def test_label_encoder_sorts_by_code_point_and_reserves_code_for_unseen_values(spark):
    model = LabelEncoder().fit(
        make_single_column_df(
            spark,
            ["低密度", "中密度", "高密度", "", "￮", "😀", "it's \\ ${x}"],
            "string",
        )
    )
    encoded_df = model.transform(
        make_single_column_df(
            spark,
            ["低密度", "中密度", "高密度", "😀", "it's \\ ${x}", "new", None],
            "string",
        )
    )
    assert [row.x for row in encoded_df.collect()] == [3, 2, 4, 6, 1, 7, 7]


def test_label_encoder_raises_when_fail_on_unseen_is_set(spark):
    model = LabelEncoder(fail_on_unseen=True).fit(
        make_single_column_df(spark, ["a"], "string")
    )
    with pytest.raises(Exception, match="unseen value in x: b"):
        model.transform(make_single_column_df(spark, ["b"], "string")).collect()


def test_large_vocabulary_uses_lookup_table_with_same_codes(spark, tmp_path):
    df = spark.range(300).selectExpr(
        "id", "if(id < 100, 'hot', string(id % 150)) AS x", "string(id % 3) AS y"
    )
    train_df = df.filter("id < 230")
    LabelEncoder(held_values=5).fit(train_df).save(str(tmp_path / "model"))
    model = LabelEncoderModel.load(str(tmp_path / "model"))
    assert list(model.codes["x"]) == ["hot"]
    assert_same_rows(
        model.transform(df).collect(),
        LabelEncoder().fit(train_df).transform(df).collect(),
    )


def test_indicator_names_are_sanitized_and_unique():
    assert [clean_name("K", value) for value in ("a / b", "c: d-1", "e, f.g")] == [
        "K_a_b",
        "K_c_d_1",
        "K_e__f_g",
    ]
    assert unique_names(["k_a", "k_A", "k_a_2", "k_b"], taken=["K_B"]) == [
        "k_a",
        "k_A_3",
        "k_a_2",
        "k_b_2",
    ]


def test_indicator_encoder_encodes_unseen_values_as_all_zeros(spark):
    model = IndicatorEncoder().fit(
        make_single_column_df(spark, ["b", "B", "a`"], "string")
    )
    encoded_df = model.transform(make_single_column_df(spark, ["b", "z"], "string"))
    assert (encoded_df.columns, encoded_df.collect()) == (
        ["x_B", "x_a`", "x_b_2"],
        [(0, 0, 1), (0, 0, 0)],
    )


def test_rejects_too_many_indicators_and_unknown_encoder(spark):
    with pytest.raises(ValueError, match="over 2 indicators"):
        IndicatorEncoder(max_indicators=2).fit(
            make_single_column_df(spark, "abc", "string")
        )
    with pytest.raises(ValueError, match="unknown encoder"):
        create_encoder("target")


def test_standardizer_uses_population_std_and_only_centres_constant_columns(spark):
    train_df = spark.createDataFrame(
        [(1, 0.1), (2, 0.1), (3, 0.1), (10, 0.1)], "x int, same double"
    )
    scaled_df = (
        Standardizer(["x", "same"])
        .fit(train_df)
        .transform(spark.createDataFrame([(5, 2.1)], train_df.schema))
    )
    assert is_close(scaled_df.first(), (1 / math.sqrt(12.5), 2.0))


def test_relative_bands_compute_bin_edges_per_group(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 5), ("b", 5), ("b", 9), ("c", None)], "part string, x int"
    )
    binned_df = RelativeBands(
        "x", "band", [0.5], ["low", "high"], per="part"
    ).transform(df)
    assert [row.band for row in binned_df.collect()] == [
        "low",
        "high",
        "low",
        "high",
        None,
    ]


def test_no_outliers_are_flagged_when_training_column_is_all_null(spark):
    model = OutlierFlag("x", "flag").fit(make_single_column_df(spark, [None], "double"))
    assert model.transform(
        make_single_column_df(spark, [1.0, math.nan], "double")
    ).select("flag").collect() == [(0,), (0,)]


def test_stages_round_trip_through_pipeline_save_and_load(gappy, tmp_path):
    stages = [
        TieredImputer(),
        QuantileBands("whole", "band", [0.5], ["lo", "hi"]),
        IndicatorEncoder(),
        Standardizer(["most"]),
    ]
    Pipeline(stages=stages).save(str(tmp_path / "unfitted"))
    model = Pipeline.load(str(tmp_path / "unfitted")).fit(gappy)
    model.save(str(tmp_path / "fitted"))
    assert (
        PipelineModel.load(str(tmp_path / "fitted")).transform(gappy).collect()
        == model.transform(gappy).collect()
    )


@pytest.mark.parametrize(
    ("low", "high", "expected"),
    [
        (-127, 126, "tinyint"),
        (0, 127, "smallint"),
        (-128, 0, "smallint"),
        (0, 32767, "int"),
        (0, 2**31 - 1, "bigint"),
    ],
)
def test_integer_downcast_bounds_are_exclusive(low, high, expected):
    assert narrowest_type("bigint", low, high) == expected


def test_doubles_are_downcast_only_when_enabled_and_in_range(gappy):
    assert narrowest_type("double", 0, 1e39, lossy_floats=True) == "double"
    assert narrowest_type("double", 0, 1e38, lossy_floats=True) == "float"
    assert downcast_columns(gappy).dtypes[:2] == [
        ("whole", "tinyint"),
        ("tenth", "double"),
    ]


@pytest.mark.parametrize("approximate", [False, True])
def test_cardinality_counts_null_and_empty_strings_and_categorical_threshold_is_exclusive(
    spark, approximate
):
    for repeats, expected in ((4, False), (5, True)):
        actual = text_cardinality(
            make_single_column_df(spark, [*"a" * repeats, "", None], "string"),
            approximate,
        ).first()
        assert (actual.n_distinct, actual.is_categorical) == (3, expected)


def test_cardinality_lists_string_columns_for_empty_input(spark):
    assert text_cardinality(make_single_column_df(spark, [], "string")).collect() == [
        ("x", 0, 0, None, None)
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.range(2**60, 2**60 + 120).selectExpr("id", "int(id % 4 = 0) AS y")


def test_holdout_is_stratified_and_independent_of_partitioning(labelled):
    input_dfs = labelled, labelled.repartition(5)
    first, second = (
        sorted(df.filter(holdout_flag(df, "id", "y")).collect()) for df in input_dfs
    )
    assert first == second
    assert Counter(row.y for row in first) == {0: 18, 1: 6}
    assert first != sorted(
        labelled.filter(holdout_flag(labelled, "id", "y", seed=1)).collect()
    )


def test_shuffled_folds_are_stratified(labelled):
    folds_df = labelled.select("y", fold_number(labelled, "id", "y", 3, seed=42))
    assert Counter(folds_df.collect()) == {
        (y, fold): (30, 10)[y] for y in (0, 1) for fold in range(3)
    }


def test_ordered_folds_handle_classes_with_fewer_rows_than_folds(spark):
    sizes = {0: 1, 1: 2, 2: 7, 3: 11}
    df = spark.createDataFrame(
        [(100 * y - 150 + i, y) for y, n in sizes.items() for i in range(n)],
        "id bigint, y int",
    )
    actual = [row[0] for row in df.select(fold_number(df, "id", "y", 5)).collect()]
    assert actual == [5 * i // n for n in sizes.values() for i in range(n)]
    assert df.filter(holdout_flag(df, "id", "y").isNull()).isEmpty()


def test_balanced_weights(spark):
    df = spark.range(10).select((F.col("id") < 2).cast("int").alias("y"))
    assert set(df.select("y", balanced_weight(df, "y")).collect()) == {
        (0, 0.625),
        (1, 2.5),
    }


def test_hot_keys_only_in_new_data_are_encoded_outside_lookup_join(spark, monkeypatch):
    model = LabelEncoder(held_values=2).fit(
        spark.createDataFrame(zip("aaaaaabcd"), "t string")
    )
    monkeypatch.setattr("riskloom.operators.encode.JOINED_ROWS", 3)
    encoded_df = model.transform(
        spark.createDataFrame(zip("a" + "b" + "c" * 5 + "z" * 6 + "y"), "t string")
    )
    assert dict(encoded_df.groupBy("t").count().collect()) == {0: 1, 1: 1, 2: 5, 4: 7}
