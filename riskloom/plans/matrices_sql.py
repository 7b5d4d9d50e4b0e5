"""DuckDB SQL equivalents of the feature matrix jobs."""

from __future__ import annotations

from riskloom.plans.features_sql import (
    EXTENDED_STEPS,
    IMPUTED_APPLICATIONS_CTE,
    STANDARD_STEPS,
    Formulas,
    derived_features_sql,
)
from riskloom.plans.history_sql import FLAT_APPLICATIONS, HISTORY_COLUMNS
from riskloom.plans.preparation_sql import (
    KEYS,
    encoding_ctes,
    imputation_ctes,
    application_imputation_ctes,
)
from riskloom.plans.tables_sql import APPLICATION_NUMERIC_COLUMNS, unpivot_sql

_INITIAL_IMPUTATION_CTES = f"WITH flat AS MATERIALIZED {FLAT_APPLICATIONS}, {application_imputation_ctes('flat', [*APPLICATION_NUMERIC_COLUMNS, *HISTORY_COLUMNS])}"


def _preparation_ctes(steps: list[Formulas]) -> str:
    feature_names = [name for step in steps for name in step]
    bin_columns = [name for name in feature_names if name.endswith("_bin")]
    updated_columns = [
        "days_employed",
        *(name for name in feature_names if name not in bin_columns),
    ]
    numeric_sql = f"""SELECT * FROM filled_numbers WHERE column_name != 'days_employed'
                  UNION ALL {unpivot_sql("derived", updated_columns, "DOUBLE", KEYS)}"""
    categorical_sql = f"SELECT * FROM filled_texts UNION ALL {unpivot_sql('derived', bin_columns, 'VARCHAR', KEYS)}"
    return f"""{_INITIAL_IMPUTATION_CTES}, {IMPUTED_APPLICATIONS_CTE}, derived AS MATERIALIZED {derived_features_sql(steps)},
{imputation_ctes("refilled", numeric_sql, categorical_sql)}, {encoding_ctes("refilled_texts")}"""


HISTORY_IMPUTE_PLAN = f"{_INITIAL_IMPUTATION_CTES} SELECT * FROM filled_plan"

FEATURE_MATRIX_STANDARD = f"""{_preparation_ctes(STANDARD_STEPS)}
SELECT {KEYS}, list(value ORDER BY column_name) AS features
FROM (SELECT * FROM refilled_numbers UNION ALL SELECT * FROM codes) GROUP BY ALL"""

FEATURE_MATRIX_EXTENDED = f"""{_preparation_ctes(EXTENDED_STEPS)}
SELECT {KEYS}, list(value ORDER BY category IS NOT NULL, column_name, category) AS features
FROM (SELECT * FROM refilled_numbers UNION ALL BY NAME SELECT * FROM indicators) GROUP BY ALL"""
