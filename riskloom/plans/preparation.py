"""Imputation, encoding, scaling and splitting of the applications. Transformers are fit on training rows only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import numeric_columns, quote, text_columns
from riskloom.functions.packed import numeric_array
from riskloom.operators.encode import IndicatorEncoder, LabelEncoder, unseen_values
from riskloom.operators.impute import SentinelsAsNull, TieredImputer
from riskloom.operators.profile import columns_with_gaps
from riskloom.operators.scale import Standardizer
from riskloom.operators.splits import SEED, balanced_weight, fold_number, holdout_flag
from riskloom.plans.tables import (
    APPLICANT_KEY,
    NON_FEATURE_COLUMNS,
    SENTINELS,
    SPLIT_COLUMN,
    TARGET,
    TRAIN,
    load_applications,
    open_catalog,
    filter_split,
    store_sides,
)
from riskloom.session import map_concurrently
from riskloom.sources.folders import new_shared_path
from riskloom.sources.reports import publish_report


def restore_dropped_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, adding dropped ones back as nulls to keep the schema stable."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *[
            quote(c) if c in existing_columns else f"double(null) AS {quote(c)}"
            for c in columns
        ]
    )


def _impute_string_columns(
    applications: DataFrame, train: DataFrame
) -> tuple[DataFrame, list[str]]:
    string_cols = text_columns(applications, NON_FEATURE_COLUMNS)
    return TieredImputer(string_cols).fit(train).transform(applications), string_cols


def impute_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the imputation strategy for each application column, including which columns to drop."""
    return (
        TieredImputer(exclude=NON_FEATURE_COLUMNS)
        .fit(open_catalog(spark, data_dir)[TRAIN])
        .plan(spark)
    )


def approx_impute_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the numeric fill values in a single pass, using approximate medians."""
    train = open_catalog(spark, data_dir)[TRAIN]
    imputer = TieredImputer(
        numeric_columns(train, NON_FEATURE_COLUMNS), approximate=True
    )
    return imputer.fit(train).plan(spark).drop("fill_text")


def impute_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute both splits and write them to ``filled_applications``. Dropped columns are returned as null."""
    output_dir = output_dir or new_shared_path(spark, "filled")
    applications = load_applications(open_catalog(spark, data_dir))
    imputer = TieredImputer(exclude=NON_FEATURE_COLUMNS).fit(
        filter_split(applications, "train")
    )
    imputed = store_sides(
        imputer.transform(applications), f"{output_dir}/filled_applications"
    )
    publish_report(
        columns_with_gaps(imputed.drop(TARGET), [SPLIT_COLUMN]),
        output_dir,
        "missing_after_fill",
    )
    return restore_dropped_columns(imputed, applications.columns)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and label-encode the string columns."""
    applications = load_applications(open_catalog(spark, data_dir))
    imputed, string_cols = _impute_string_columns(
        applications, filter_split(applications, "train")
    )
    return (
        LabelEncoder(string_cols)
        .fit(filter_split(imputed, "train"))
        .transform(imputed)
        .select(SPLIT_COLUMN, APPLICANT_KEY, *string_cols)
    )


def onehot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the one-hot indicators with their row counts and their sanitised, unique names."""
    train = open_catalog(spark, data_dir)[TRAIN]
    imputed, string_cols = _impute_string_columns(train, train)
    return IndicatorEncoder(string_cols).fit(imputed).vocabulary(spark)


def onehot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the string columns and write both splits to ``encoded_applications``."""
    applications = load_applications(open_catalog(spark, data_dir))
    imputed, string_cols = _impute_string_columns(
        applications, filter_split(applications, "train")
    )
    encoder = IndicatorEncoder(string_cols).fit(filter_split(imputed, "train"))
    path = f"{output_dir or new_shared_path(spark, 'encoded')}/encoded_applications"
    encoded = store_sides(encoder.transform(imputed), path)
    indicators = numeric_array(encoded, encoder.feature_names).cast("array<int>")
    return encoded.select(SPLIT_COLUMN, APPLICANT_KEY, indicators.alias("indicators"))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the test categories not seen in training, with the fraction of test rows they affect."""
    applications = load_applications(open_catalog(spark, data_dir))
    imputed, string_cols = _impute_string_columns(
        applications, filter_split(applications, "train")
    )
    test = filter_split(imputed, "test")
    unseen = unseen_values(filter_split(imputed, "train"), test, string_cols)
    return unseen.withColumn("test_share", F.try_divide("n_rows", F.lit(test.count())))


def standardize_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the numeric columns and scale them to zero mean and unit variance on the training rows."""
    applications = SentinelsAsNull(SENTINELS).transform(
        load_applications(open_catalog(spark, data_dir))
    )
    numeric_cols = numeric_columns(applications, NON_FEATURE_COLUMNS)
    imputer = TieredImputer(numeric_cols).fit(filter_split(applications, "train"))
    imputed = imputer.transform(applications)
    scaled = (
        Standardizer(imputer.kept)
        .fit(filter_split(imputed, "train"))
        .transform(imputed)
    )
    return restore_dropped_columns(scaled, [SPLIT_COLUMN, APPLICANT_KEY, *numeric_cols])


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a random 20% of the training rows as a holdout set, stratified by target."""
    train = open_catalog(spark, data_dir)[TRAIN]
    return train.select(
        APPLICANT_KEY,
        TARGET,
        holdout_flag(train, APPLICANT_KEY, TARGET).alias("held_out"),
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to three stratified folds, once in id order and once shuffled."""
    train = open_catalog(spark, data_dir)[TRAIN]
    ordered, shuffled = map_concurrently(
        spark,
        lambda seed: fold_number(train, APPLICANT_KEY, TARGET, 3, seed),
        [None, SEED],
    )
    return train.select(
        APPLICANT_KEY,
        TARGET,
        ordered.alias("ordered_fold"),
        shuffled.alias("shuffled_fold"),
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights, giving defaulters and non-defaulters the same total weight."""
    train = open_catalog(spark, data_dir)[TRAIN]
    return train.select(
        APPLICANT_KEY, TARGET, balanced_weight(train, TARGET).alias("weight")
    )
