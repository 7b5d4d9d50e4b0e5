"""DuckDB SQL reference implementation of the derived features. Each formula reads from a table named ``forms``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from riskloom.plans.formulas import (
    AGE_LABELS,
    DECADE_LABELS,
    DENSITY_LABELS,
    INCOME_LABELS,
    OCTILE_LABELS,
)
from riskloom.plans.preparation_sql import (
    pivot_applications_sql,
    application_imputation_ctes,
)
from riskloom.plans.tables_sql import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
    APPLICATIONS,
    APPLICATIONS_WITHOUT_SENTINEL,
    format_and_join,
)

Formulas = dict[str, str]


def _ln(value: str) -> str:
    return f"ln(if({value} > 0, {value}, NULL))"


def _log_ratio(numerator: str, denominator: str) -> str:
    return _ln(f"1 + {numerator} / nullif({denominator} + 1, 0)")


def _bin_sql(
    value: str,
    upper_edges: Sequence,
    labels: Sequence[str],
    lower_bound: str = "'-inf'::DOUBLE",
) -> str:
    conditions = [*(f"<= {edge}" for edge in upper_edges), f"> {upper_edges[-1]}"]
    cases = " ".join(
        f"WHEN {value} {condition} THEN '{label}'"
        for condition, label in zip(conditions, labels)
    )
    return f"CASE WHEN {value} < {lower_bound} THEN NULL {cases} END"


def _train_quantile(column: str, probability: float) -> str:
    return f"(SELECT quantile_cont({column}, {probability}) FROM forms WHERE side = 'train')"


def _indicators(prefix: str, column: str, labels: Iterable[str]) -> Formulas:
    translation_table = str.maketrans(".-", "__")
    return {
        prefix
        + label.lower().translate(translation_table): f"if({column} = '{label}', 1, 0)"
        for label in labels
    }


def _missing_value_formulas(
    input_exprs: Iterable[str], column_count_sql: str
) -> Formulas:
    n_missing = format_and_join("({0} IS NULL)::INT", input_exprs, " + ")
    return {
        "days_employed_missing": "(days_employed IS NULL)::INT",
        "amt_income_total_missing": "(amt_income_total IS NULL)::INT",
        "total_missing_count": n_missing,
        "missing_ratio": f"({n_missing}) / {column_count_sql}",
    }


def _without(formulas: Formulas, *names: str) -> Formulas:
    return {name: sql for name, sql in formulas.items() if name not in names}


_RATIOS = {
    "credit_income_ratio": _log_ratio("amt_credit", "amt_income_total"),
    "annuity_income_ratio": _log_ratio("amt_annuity", "amt_income_total"),
    "amt_annuity_goods_ratio": _log_ratio("amt_annuity", "amt_goods_price"),
    "income_goods_raito": _log_ratio("amt_income_total", "amt_goods_price"),
    "credit_goods_ratio": _log_ratio("amt_credit", "amt_goods_price"),
    "credit_annuity_ratio": _log_ratio("amt_credit", "amt_annuity"),
    "income_per_person": _log_ratio("amt_income_total", "cnt_fam_members"),
    "income_log": _ln("1 + amt_income_total"),
    "income_sqrt": "sqrt(if(amt_income_total >= 0, amt_income_total, NULL))",
    "annuity_per_person": "amt_annuity / nullif(income_per_person + 1, 0)",
    "income_employment_ratio": _log_ratio("amt_income_total", "abs(days_employed)"),
}
_ALL_SCORES = "[ext_source_1, ext_source_2, ext_source_3]"
_SCORES = {
    "ext_source_1_2": "ext_source_1 + ext_source_2",
    "ext_source_2_3_add": "ext_source_2 + ext_source_3",
    "ext_source_2_3_mult": "ext_source_2 * ext_source_3",
    "ext_source_mean": f"list_avg({_ALL_SCORES})",
    "ext_source_std": f"list_stddev_samp({_ALL_SCORES})",
    "ext_source_min": f"list_min({_ALL_SCORES})",
    "ext_source_max": f"list_max({_ALL_SCORES})",
    "ext_source_range": "ext_source_max - ext_source_min",
}
_AGES = {
    "age_years": "days_birth / -365",
    "employed_years": "days_employed / -365",
    "registration_years": "days_registration / -365",
    "id_change_years": "days_id_publish / -365",
    "id_days_ratio": "coalesce(days_id_publish / nullif(days_birth, 0), 0)",
    "employment_ratio": "days_employed / nullif(days_birth, 0)",
    "work_start_age": "if(days_birth > days_employed, 0, (days_birth - days_employed) / -365)",
    "work_start_age_35": "if(work_start_age >= 35, 1, 0)",
    "age_years_35": "if(age_years >= 35, 1, 0)",
    "age_outlier": "if(age_years < 18 OR age_years > 70, 1, 0)",
}
_OWNERSHIP = {
    "has_car": "if(flag_own_car = 'Y', 1, 0)",
    "has_realty": "if(flag_own_realty = 'Y', 1, 0)",
    "has_child": "if(cnt_children > 0, 1, 0)",
}
_HOUSEHOLD = _OWNERSHIP | {
    "asset_count": "has_car + has_realty + has_child",
    "is_high_income_with_child": "if(amt_income_total > 50000 AND cnt_children > 0, 1, 0)",
    "credit_per_child": "amt_credit / nullif(cnt_children + 1, 0)",
    "credit_density": "credit_per_child * region_population_relative",
}
_BURDENS = "credit_income_ratio, annuity_income_ratio, credit_annuity_ratio, amt_annuity_goods_ratio"
_COMPOSITE_SCORES = {
    "stability_score": "(abs(days_employed) + abs(days_registration) + abs(days_last_phone_change)) / 3",
    "debt_burden_score": "(credit_income_ratio + annuity_income_ratio + credit_annuity_ratio) / 3",
    "ratio_max": f"greatest({_BURDENS})",
    "ratio_min": f"least({_BURDENS})",
    "high_risk_score": "debt_burden_score / (stability_score + 1)",
    "ext_debt_interaction": "debt_burden_score * ext_source_mean",
}
_OCTILES = [_train_quantile("amt_income_total", octile / 8) for octile in range(9)]
_DENSITY_EDGES_BY_SPLIT = [
    f"quantile_cont(region_population_relative, {q}) OVER (PARTITION BY side)"
    for q in (0.33, 0.66)
]
_AGE_BIN = {"age_bin": _bin_sql("days_birth / -365", [18, 25, 40, 60, 70], AGE_LABELS)}
_DECADE_BIN = {
    "age_bin": _bin_sql(
        "days_birth / -365", [20, 30, 40, 50, 60, 200], DECADE_LABELS, "0"
    )
}
_INCOME_BIN = {
    "income_bin": _bin_sql("amt_income_total", _OCTILES[1:-1], INCOME_LABELS)
}
_OCTILE_BIN = {
    "income_bin": _bin_sql("amt_income_total", _OCTILES[1:], OCTILE_LABELS, _OCTILES[0])
}
_DENSITY_BIN = {
    "rpr_bin": _bin_sql(
        "region_population_relative", _DENSITY_EDGES_BY_SPLIT, DENSITY_LABELS
    )
}
_DECADE_INDICATORS = _indicators("age_", "age_bin", DECADE_LABELS)
_INCOME_INDICATORS = _indicators("income_", "income_bin", OCTILE_LABELS)
_OUTLIER = {
    "credit_outlier": f"if(amt_credit > {_train_quantile('amt_credit', 0.99)}, 1, 0)"
}

_DAYS_EMPLOYED_IF_RETAINED = "if('days_employed' IN (SELECT column_name FROM filled_plan WHERE strategy = 'drop'), 0, days_employed)"
_MISSING_COUNT_INPUTS = [
    *APPLICATION_STRING_COLUMNS,
    _DAYS_EMPLOYED_IF_RETAINED,
    *_without(_RATIOS, "income_employment_ratio"),
    *_SCORES,
]
_COLUMN_COUNT_SQL = "(SELECT count(*) + {0} FROM filled_plan WHERE strategy != 'drop')"
_EXTENDED_AGES = {
    name.replace("employment_ratio", "employed_age_ratio"): sql
    for name, sql in _without(
        _AGES, "work_start_age", "work_start_age_35", "age_years_35"
    ).items()
}

# Each recipe is a list of steps, and a step may reference columns from earlier steps.
STANDARD_STEPS = [
    _RATIOS
    | _SCORES
    | _AGES
    | _OWNERSHIP
    | _AGE_BIN
    | _INCOME_BIN
    | _DENSITY_BIN
    | _OUTLIER,
    _missing_value_formulas(
        [*_MISSING_COUNT_INPUTS, "employment_ratio", "rpr_bin"],
        _COLUMN_COUNT_SQL.format(25),
    ),
]
_EXTENDED_MISSING_FEATURES = _missing_value_formulas(
    [*_MISSING_COUNT_INPUTS, *_COMPOSITE_SCORES, "credit_per_child", "credit_density"],
    _COLUMN_COUNT_SQL.format(31),
)
EXTENDED_STEPS = [
    _RATIOS
    | _SCORES
    | _EXTENDED_AGES
    | _HOUSEHOLD
    | _COMPOSITE_SCORES
    | _OCTILE_BIN
    | _DECADE_BIN
    | _OUTLIER,
    _INCOME_INDICATORS | _DECADE_INDICATORS | _EXTENDED_MISSING_FEATURES,
]

IMPUTED_APPLICATIONS_CTE = f"""forms AS MATERIALIZED (
SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM {pivot_applications_sql("filled_texts", "filled_numbers")})"""


def derived_features_sql(steps: Iterable[Formulas]) -> str:
    """Build a subquery that adds each step's derived columns to ``forms``."""
    source = "forms"
    for step in steps:
        source = f"(SELECT *, {', '.join(f'{sql} AS {name}' for name, sql in step.items())} FROM {source})"
    return source


def _raw_features_query(*steps: Formulas, helpers: Sequence[Formulas] = ()) -> str:
    select_list = ", ".join(name for step in steps for name in step)
    return f"WITH forms AS {APPLICATIONS_WITHOUT_SENTINEL} SELECT side, sk_id_curr, {select_list} FROM {derived_features_sql([*helpers, *steps])}"


AMOUNT_RATIO_FEATURES = _raw_features_query(_RATIOS)
EXTERNAL_SCORE_FEATURES = _raw_features_query(_SCORES)
AGE_TENURE_FEATURES = _raw_features_query(_AGES)
HOUSEHOLD_FEATURES = _raw_features_query(_HOUSEHOLD)
DEBT_STABILITY_FEATURES = _raw_features_query(
    _COMPOSITE_SCORES, helpers=[_RATIOS, _SCORES]
)
MISSING_VALUE_FEATURES = _raw_features_query(
    _missing_value_formulas(
        [*APPLICATION_STRING_COLUMNS, *APPLICATION_NUMERIC_COLUMNS], "29"
    )
)
AGE_BINS = _raw_features_query({"age_years": _AGES["age_years"]}, _AGE_BIN)
BOUNDED_AGE_BINS = _raw_features_query(_DECADE_BIN, _DECADE_INDICATORS)
INCOME_BINS = _raw_features_query(_INCOME_BIN)
BOUNDED_INCOME_BINS = _raw_features_query(_OCTILE_BIN, _INCOME_INDICATORS)
DENSITY_BINS = _raw_features_query(_DENSITY_BIN)
CREDIT_OUTLIER_FLAGS = _raw_features_query(
    {"credit_threshold": _train_quantile("amt_credit", 0.99)}, _OUTLIER
)

STANDARD_FEATURES = f"""
WITH {application_imputation_ctes(APPLICATIONS)}, {IMPUTED_APPLICATIONS_CTE}
SELECT side, sk_id_curr, {", ".join(name for step in STANDARD_STEPS for name in step)}
FROM {derived_features_sql(STANDARD_STEPS)}"""

EXTENDED_FEATURES = f"""
WITH {application_imputation_ctes(APPLICATIONS)}, {IMPUTED_APPLICATIONS_CTE}
SELECT side, sk_id_curr, {", ".join(_RATIOS)}, [{", ".join(_SCORES)}] AS score_features,
       {", ".join([*_EXTENDED_AGES, *_HOUSEHOLD, *_COMPOSITE_SCORES])},
       income_bin, [{", ".join(_INCOME_INDICATORS)}] AS income_indicators,
       age_bin, [{", ".join(_DECADE_INDICATORS)}] AS age_indicators,
       credit_outlier, {", ".join(_EXTENDED_MISSING_FEATURES)}
FROM {derived_features_sql(EXTENDED_STEPS)}"""
