"""Derived application features and the two feature engineering recipes that combine them.

The formulas expect the output of ``prepare_formula_inputs`` and work on both imputed and raw applications.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.bands import band, band_indicators, bounded_band
from riskloom.functions.columns import column, number_sql
from riskloom.functions.packed import unpacked_column_names
from riskloom.functions.rowwise import row_max, row_mean, row_min, row_missing, row_std
from riskloom.functions.scalar import (
    clip,
    replace_non_finite,
    flag,
    log_ratio,
    missing_flag,
    ratio,
    smoothed_ratio,
    square_root,
    years_ago,
)
from riskloom.operators.binning import OutlierFlag, QuantileBands, RelativeBands
from riskloom.operators.impute import SentinelsAsNull
from riskloom.plans.tables import (
    EXTERNAL_SCORES,
    NON_FEATURE_COLUMNS,
    SENTINELS,
    SPLIT_COLUMN,
)
from riskloom.session import map_concurrently
from riskloom.stage import Fitted, Unfitted

Features = dict[str, Column]

AMOUNTS = ("amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price")
DAYS = (
    "days_birth",
    "days_employed",
    "days_registration",
    "days_id_publish",
    "days_last_phone_change",
)
FORMULA_INPUTS = (
    *AMOUNTS,
    *DAYS,
    *EXTERNAL_SCORES,
    "cnt_children",
    "cnt_fam_members",
    "region_population_relative",
)

# Age bins in years: too young, young, adult, middle-aged, elderly, too old.
AGE_EDGES = (18, 25, 40, 60, 70)
AGE_LABELS = ("过小", "青年", "成年", "中年", "老年", "过老")
# Bounded age bins by decade.
DECADE_EDGES = (0, 20, 30, 40, 50, 60, 200)
DECADE_LABELS = tuple(f"{low}-{high}" for low, high in pairwise(DECADE_EDGES))
# Income bins by octile, from very low to very high.
OCTILES = (0, 0.125, 0.25, 0.375, 0.5, 0.625, 0.75, 0.875, 1)
INCOME_LABELS = (
    "极低收入",
    "低收入",
    "中低收入",
    "中下收入",
    "中上收入",
    "中高收入",
    "高收入",
    "极高收入",
)
OCTILE_LABELS = tuple(f"INC_{low}_{high}" for low, high in pairwise(OCTILES))
# Population density bins: low, medium, high.
DENSITY_LEVELS = (0.33, 0.66)
DENSITY_LABELS = ("低密度", "中密度", "高密度")

HIGH_INCOME = 50_000

INCOME_BINNER = QuantileBands(
    "amt_income_total", "income_bin", OCTILES[1:-1], INCOME_LABELS
)
BOUNDED_INCOME_BINNER = QuantileBands(
    "amt_income_total", "income_bin", OCTILES, OCTILE_LABELS, bounded=True
)
DENSITY_BINNER = RelativeBands(
    "region_population_relative",
    "rpr_bin",
    DENSITY_LEVELS,
    DENSITY_LABELS,
    per=SPLIT_COLUMN,
)
TRAIN_DENSITY_BINNER = QuantileBands(
    "region_population_relative", "rpr_bin", DENSITY_LEVELS, DENSITY_LABELS
)
CREDIT_OUTLIER_FLAGGER = OutlierFlag("amt_credit", "credit_outlier", 0.99)


def prepare_formula_inputs(df: DataFrame) -> DataFrame:
    """Cast the numeric inputs to double, using null for missing values, sentinels and dropped columns."""
    existing_columns = set(df.columns)
    numeric_exprs = {
        name: F.expr(number_sql(name) if name in existing_columns else "double(null)")
        for name in FORMULA_INPUTS
    }
    return SentinelsAsNull(SENTINELS).transform(df.withColumns(numeric_exprs))


def amount_ratios() -> Features:
    """Return ratios between credit amount, annuity, goods price and income, plus income transforms."""
    income, credit, annuity, goods_price = map(F.col, AMOUNTS)
    income_per_person = log_ratio(income, F.col("cnt_fam_members"))
    return {
        "credit_income_ratio": log_ratio(credit, income),
        "annuity_income_ratio": log_ratio(annuity, income),
        "amt_annuity_goods_ratio": log_ratio(annuity, goods_price),
        # Keep the misspelling: this column name is part of the output schema.
        "income_goods_raito": log_ratio(income, goods_price),
        "credit_goods_ratio": log_ratio(credit, goods_price),
        "credit_annuity_ratio": log_ratio(credit, annuity),
        "income_per_person": income_per_person,
        "income_log": F.log1p(income),
        "income_sqrt": square_root(income),
        "annuity_per_person": smoothed_ratio(annuity, income_per_person),
        "income_employment_ratio": log_ratio(income, F.abs("days_employed")),
    }


def external_scores() -> Features:
    """Return interactions and row-wise statistics of the three external scores."""
    scores = score_1, score_2, score_3 = [F.col(name) for name in EXTERNAL_SCORES]
    return {
        "ext_source_1_2": score_1 + score_2,
        "ext_source_2_3_add": score_2 + score_3,
        "ext_source_2_3_mult": score_2 * score_3,
        "ext_source_mean": row_mean(scores),
        "ext_source_std": row_std(scores),
        "ext_source_min": row_min(scores),
        "ext_source_max": row_max(scores),
        "ext_source_range": row_max(scores) - row_min(scores),
    }


def age_and_tenure() -> Features:
    """Return ages and tenures in years, tenure-to-age ratios and age flags."""
    days_birth, days_employed, days_registration, days_id_publish, _ = map(F.col, DAYS)
    age = years_ago(days_birth)
    work_start_age = clip(years_ago(days_birth - days_employed), lowest=0.0)
    return {
        "age_years": age,
        "employed_years": years_ago(days_employed),
        "registration_years": years_ago(days_registration),
        "id_change_years": years_ago(days_id_publish),
        "id_days_ratio": replace_non_finite(
            ratio(days_id_publish, days_birth), otherwise=0.0
        ),
        "employment_ratio": ratio(days_employed, days_birth),
        "work_start_age": work_start_age,
        "work_start_age_35": flag(work_start_age >= 35),
        "age_years_35": flag(age >= 35),
        "age_outlier": flag(~age.between(AGE_EDGES[0], AGE_EDGES[-1])),
    }


def ownership() -> Features:
    """Return flags for whether the applicant has a car, a home and children."""
    return {
        "has_car": flag(F.col("flag_own_car") == "Y"),
        "has_realty": flag(F.col("flag_own_realty") == "Y"),
        "has_child": flag(F.col("cnt_children") > 0),
    }


def household() -> Features:
    """Return the ownership flags and household features such as credit per child."""
    ownership_flags = ownership()
    n_children = F.col("cnt_children")
    credit_per_child = smoothed_ratio(F.col("amt_credit"), n_children)
    return ownership_flags | {
        "asset_count": sum(ownership_flags.values()),
        "is_high_income_with_child": flag(
            (F.col("amt_income_total") > HIGH_INCOME) & (n_children > 0)
        ),
        "credit_per_child": credit_per_child,
        "credit_density": credit_per_child * F.col("region_population_relative"),
    }


def debt_and_stability() -> Features:
    """Return composite scores. Requires the columns from ``amount_ratios`` and ``external_scores``."""
    debt_ratios = [
        F.col(name)
        for name in (
            "credit_income_ratio",
            "annuity_income_ratio",
            "credit_annuity_ratio",
        )
    ]
    ratios = [*debt_ratios, F.col("amt_annuity_goods_ratio")]
    debt_burden = sum(debt_ratios) / 3
    stability = (
        sum(
            map(F.abs, ("days_employed", "days_registration", "days_last_phone_change"))
        )
        / 3
    )
    return {
        "stability_score": stability,
        "debt_burden_score": debt_burden,
        "ratio_max": row_max(ratios),
        "ratio_min": row_min(ratios),
        "high_risk_score": smoothed_ratio(debt_burden, stability),
        "ext_debt_interaction": F.col("ext_source_mean") * debt_burden,
    }


def age_band() -> Features:
    """Bin the applicant's age into age groups."""
    return {"age_bin": band(years_ago(F.col("days_birth")), AGE_EDGES, AGE_LABELS)}


def decade_bin() -> Features:
    """Bin the applicant's age by decade, returning the bin label and its one-hot indicators."""
    label = bounded_band(years_ago(F.col("days_birth")), DECADE_EDGES, DECADE_LABELS)
    return {"age_bin": label} | band_indicators(label, DECADE_LABELS, "age_")


def income_indicators() -> Features:
    """One-hot encode the bounded income bins."""
    return band_indicators(F.col("income_bin"), OCTILE_LABELS, "income_")


def missingness_features(null_count_columns: Sequence[str], n_columns: int) -> Features:
    """Return two missing-value flags, the null count across ``null_count_columns`` and its ratio to ``n_columns``."""
    n_missing = row_missing([column(name) for name in null_count_columns])
    return {
        "days_employed_missing": missing_flag(F.col("days_employed")),
        "amt_income_total_missing": missing_flag(F.col("amt_income_total")),
        "total_missing_count": n_missing,
        "missing_ratio": n_missing / n_columns,
    }


@dataclass(eq=False)
class _RecipeModel(Fitted):
    """Adds a recipe's features to imputed applications. ``edges`` holds the fitted binning and outlier stages."""

    edges: Sequence[Fitted]

    # Number of derived columns included in the denominator of missing_ratio.
    derived_width = 0

    def _own_features(self) -> tuple[Features, list[str]]:
        """Return the recipe-specific features and the column names to include in the null count."""
        raise NotImplementedError

    def frozen(self, df: DataFrame) -> _RecipeModel:
        """Return a copy with any batch-dependent bin edges fixed to those computed from ``df``."""
        inputs = prepare_formula_inputs(df)
        return replace(
            self,
            edges=[
                stage.frozen(inputs) if isinstance(stage, RelativeBands) else stage
                for stage in self.edges
            ],
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        shared_features, (recipe_features, recipe_null_count_columns) = (
            amount_ratios() | external_scores(),
            self._own_features(),
        )
        # The input is already imputed, so its only nulls come from replacing sentinels.
        null_count_columns = [
            *SENTINELS,
            *(name for name in shared_features if name != "income_employment_ratio"),
            *recipe_null_count_columns,
        ]
        features_df = (
            PipelineModel(list(self.edges))
            .transform(prepare_formula_inputs(df))
            .withColumns(shared_features)
            .withColumns(recipe_features)
        )
        dropped_columns = set(FORMULA_INPUTS).difference(df.columns)
        n_columns = (
            len(unpacked_column_names(df, exclude=NON_FEATURE_COLUMNS))
            + self.derived_width
        )
        return features_df.withColumns(
            missingness_features(
                [name for name in null_count_columns if name not in dropped_columns],
                n_columns,
            )
        ).drop(*dropped_columns)


def _fit_binning_stages(train: DataFrame, stages: Sequence[Unfitted]) -> list[Fitted]:
    inputs = prepare_formula_inputs(
        train.select(*[name for name in FORMULA_INPUTS if name in train.columns])
    )
    return map_concurrently(train.sparkSession, lambda stage: stage.fit(inputs), stages)


@dataclass(eq=False)
class StandardRecipe(Unfitted):
    """Estimator for the main job's 40 features.

    By default, population density is binned using each split's own quantiles. With ``density_from_train``,
    both splits use the training bin edges, so an applicant's features do not depend on the scoring batch.
    """

    density_from_train: bool = False

    def _fit(self, train: DataFrame) -> StandardRecipeModel:
        if self.density_from_train:
            return StandardRecipeModel(
                _fit_binning_stages(
                    train, [INCOME_BINNER, CREDIT_OUTLIER_FLAGGER, TRAIN_DENSITY_BINNER]
                )
            )
        return StandardRecipeModel(
            [
                *_fit_binning_stages(train, [INCOME_BINNER, CREDIT_OUTLIER_FLAGGER]),
                DENSITY_BINNER,
            ]
        )


class StandardRecipeModel(_RecipeModel):
    """Adds the main job's 40 features."""

    derived_width = 25

    def _own_features(self) -> tuple[Features, list[str]]:
        return age_and_tenure() | ownership() | age_band(), [
            "employment_ratio",
            "rpr_bin",
        ]


@dataclass(eq=False)
class ExtendedRecipe(Unfitted):
    """Estimator for the second job's 60 features, including composite scores and one-hot encoded bounded bins."""

    def _fit(self, train: DataFrame) -> ExtendedRecipeModel:
        return ExtendedRecipeModel(
            _fit_binning_stages(train, [BOUNDED_INCOME_BINNER, CREDIT_OUTLIER_FLAGGER])
        )


class ExtendedRecipeModel(_RecipeModel):
    """Adds the second job's 60 features."""

    derived_width = 31

    def _own_features(self) -> tuple[Features, list[str]]:
        age_features = age_and_tenure()
        composite_scores = debt_and_stability()
        age_features["employed_age_ratio"] = age_features.pop("employment_ratio")
        for name in ("work_start_age", "work_start_age_35", "age_years_35"):
            del age_features[name]
        features = (
            age_features
            | household()
            | composite_scores
            | income_indicators()
            | decade_bin()
        )
        return features, [*composite_scores, "credit_per_child", "credit_density"]
