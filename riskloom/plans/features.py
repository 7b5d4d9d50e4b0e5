"""Feature tables with one row per training or test application."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalar import years_ago
from riskloom.operators.impute import TieredImputer
from riskloom.plans import formulas
from riskloom.plans.tables import (
    APPLICANT_KEY,
    NON_FEATURE_COLUMNS,
    SPLIT_COLUMN,
    load_applications,
    open_catalog,
    filter_split,
)
from riskloom.stage import Unfitted

_MISSING_FEATURE_NAMES = (
    "days_employed_missing",
    "amt_income_total_missing",
    "total_missing_count",
    "missing_ratio",
)


def _load_raw_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return formulas.prepare_formula_inputs(
        load_applications(open_catalog(spark, data_dir))
    )


def _select_features_with_keys(
    applications_df: DataFrame, features: formulas.Features
) -> DataFrame:
    return applications_df.select(
        SPLIT_COLUMN,
        APPLICANT_KEY,
        *[expr.alias(name) for name, expr in features.items()],
    )


def _fit_transform(stage: Unfitted, applications_df: DataFrame) -> DataFrame:
    return stage.fit(filter_split(applications_df, "train")).transform(applications_df)


def amount_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-scaled ratios between income, credit, annuity and goods price."""
    return _select_features_with_keys(
        _load_raw_applications(spark, data_dir), formulas.amount_ratios()
    )


def external_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interactions and summary statistics of each applicant's three external scores."""
    return _select_features_with_keys(
        _load_raw_applications(spark, data_dir), formulas.external_scores()
    )


def age_tenure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive ages, tenures and related flags from day offsets."""
    return _select_features_with_keys(
        _load_raw_applications(spark, data_dir), formulas.age_and_tenure()
    )


def household_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive household features from asset ownership and number of children."""
    return _select_features_with_keys(
        _load_raw_applications(spark, data_dir), formulas.household()
    )


def debt_stability_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute debt burden and applicant stability scores."""
    applications_df = _load_raw_applications(spark, data_dir).withColumns(
        formulas.amount_ratios() | formulas.external_scores()
    )
    return _select_features_with_keys(applications_df, formulas.debt_and_stability())


def missing_value_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each application before imputation."""
    applications_df = _load_raw_applications(spark, data_dir)
    feature_cols = [
        name for name in applications_df.columns if name not in NON_FEATURE_COLUMNS
    ]
    return _select_features_with_keys(
        applications_df, formulas.missingness_features(feature_cols, len(feature_cols))
    )


def age_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin applicants into six age groups."""
    return _select_features_with_keys(
        _load_raw_applications(spark, data_dir),
        {"age_years": years_ago(F.col("days_birth"))} | formulas.age_band(),
    )


def bounded_age_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin ages by decade and one-hot encode the bins. Out-of-range ages get no bin."""
    return _select_features_with_keys(
        _load_raw_applications(spark, data_dir), formulas.decade_bin()
    )


def income_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin incomes by the training set octiles."""
    return _fit_transform(
        formulas.INCOME_BINNER, _load_raw_applications(spark, data_dir)
    ).select(SPLIT_COLUMN, APPLICANT_KEY, "income_bin")


def approx_income_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign numbered income bins using approximate training set octiles computed in one pass."""
    applications_df = _load_raw_applications(spark, data_dir)
    approx_binner = replace(
        formulas.INCOME_BINNER,
        output="band_no",
        labels=list(range(1, 9)),
        approximate=True,
    )
    model = approx_binner.fit(filter_split(applications_df, "train"))
    edges = F.lit(model.edges).cast("array<double>")
    return model.transform(applications_df).select(
        SPLIT_COLUMN, APPLICANT_KEY, edges.alias("edges"), "band_no"
    )


def bounded_income_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin incomes within the training range and one-hot encode the bins."""
    binned_df = _fit_transform(
        formulas.BOUNDED_INCOME_BINNER, _load_raw_applications(spark, data_dir)
    )
    return _select_features_with_keys(
        binned_df, {"income_bin": F.col("income_bin")} | formulas.income_indicators()
    )


def density_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin regional population density using quantiles computed separately for each split."""
    return formulas.DENSITY_BINNER.transform(
        _load_raw_applications(spark, data_dir)
    ).select(SPLIT_COLUMN, APPLICANT_KEY, "rpr_bin")


def credit_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag credit amounts above the 99th percentile of the training set."""
    applications_df = _load_raw_applications(spark, data_dir)
    model = formulas.CREDIT_OUTLIER_FLAGGER.fit(filter_split(applications_df, "train"))
    threshold = F.lit(model.threshold).cast("double")
    return model.transform(applications_df).select(
        SPLIT_COLUMN,
        APPLICANT_KEY,
        threshold.alias("credit_threshold"),
        "credit_outlier",
    )


def _impute_and_derive_features(
    spark: SparkSession, data_dir: str, recipe: Unfitted
) -> DataFrame:
    applications_df = load_applications(open_catalog(spark, data_dir))
    features_df = _fit_transform(
        recipe,
        _fit_transform(TieredImputer(exclude=NON_FEATURE_COLUMNS), applications_df),
    )
    return features_df.drop(
        *set(applications_df.columns) - {SPLIT_COLUMN, APPLICANT_KEY}
    )


def standard_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing application values and derive the 40 standard features."""
    features_df = _impute_and_derive_features(
        spark, data_dir, formulas.StandardRecipe()
    )
    trailing_cols = ["income_bin", "rpr_bin", "credit_outlier", *_MISSING_FEATURE_NAMES]
    return features_df.select(
        *[name for name in features_df.columns if name not in trailing_cols],
        *trailing_cols,
    )


def extended_features(
    spark: SparkSession, data_dir: str, pack: bool = True
) -> DataFrame:
    """Impute missing application values and derive the 60 extended features.

    External score features and bin indicators are packed into arrays unless ``pack`` is false.
    """
    features_df = _impute_and_derive_features(
        spark, data_dir, formulas.ExtendedRecipe()
    )
    if not pack:
        return features_df
    age_bin, *age_indicators = formulas.decade_bin()
    return features_df.select(
        SPLIT_COLUMN,
        APPLICANT_KEY,
        *formulas.amount_ratios(),
        F.array(*formulas.external_scores()).alias("score_features"),
        *("age_years", "employed_years", "registration_years", "id_change_years"),
        *("id_days_ratio", "employed_age_ratio", "age_outlier"),
        *formulas.household(),
        *formulas.debt_and_stability(),
        "income_bin",
        F.array(*formulas.income_indicators()).alias("income_indicators"),
        age_bin,
        F.array(*age_indicators).alias("age_indicators"),
        "credit_outlier",
        *_MISSING_FEATURE_NAMES,
    )
