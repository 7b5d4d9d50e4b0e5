"""DuckDB reference queries for imputation, encoding and scaling, in long format (one row per applicant and column)."""

from __future__ import annotations

from collections.abc import Iterable

from riskloom.plans.tables_sql import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
    APPLICATIONS,
    APPLICATIONS_WITHOUT_SENTINEL,
    format_and_join,
    unpivot_sql,
)

KEYS = "side, sk_id_curr, target"


def imputation_ctes(prefix: str, numeric_query: str, string_query: str) -> str:
    """Build CTEs that impute the unpivoted values from ``numeric_query`` and ``string_query``.

    Defines ``<prefix>_plan``, plus ``<prefix>_numbers`` and ``<prefix>_texts``, which exclude dropped columns.
    """
    return f"""
{prefix}_raw_numbers AS MATERIALIZED ({numeric_query}),
{prefix}_raw_texts AS MATERIALIZED ({string_query}),
{prefix}_plan AS MATERIALIZED (
  SELECT column_name, (count(*) - count(value)) / count(*) AS missing_rate,
         CASE WHEN missing_rate < 0.1 THEN 'median'
              WHEN missing_rate < 0.8 THEN 'min_minus_1'
              ELSE 'drop' END AS strategy,
         CASE strategy WHEN 'median' THEN median(value) WHEN 'min_minus_1' THEN min(value) - 1 END AS fill_number,
         NULL::VARCHAR AS fill_text
  FROM {prefix}_raw_numbers WHERE side = 'train' GROUP BY column_name
  UNION ALL
  SELECT column_name, coalesce(sum(n) FILTER (value IS NULL), 0) / sum(n) AS missing_rate,
         if(missing_rate <= 0.1, 'mode', 'unknown'), NULL,
         if(missing_rate <= 0.1, first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL), 'UNKNOWN')
  FROM (SELECT column_name, value, count(*) AS n FROM {prefix}_raw_texts WHERE side = 'train' GROUP BY ALL)
  GROUP BY column_name),
{prefix}_numbers AS MATERIALIZED (
  SELECT {KEYS}, column_name, coalesce(value, fill_number) AS value
  FROM {prefix}_raw_numbers JOIN {prefix}_plan USING (column_name) WHERE strategy != 'drop'),
{prefix}_texts AS MATERIALIZED (
  SELECT {KEYS}, column_name, coalesce(value, fill_text) AS value
  FROM {prefix}_raw_texts JOIN {prefix}_plan USING (column_name))"""


def application_imputation_ctes(
    source: str, numeric_cols: Iterable[str] = APPLICATION_NUMERIC_COLUMNS
) -> str:
    """Build ``imputation_ctes`` with the prefix ``filled`` for a table with the application schema."""
    return imputation_ctes(
        "filled",
        unpivot_sql(source, numeric_cols, "DOUBLE", KEYS),
        unpivot_sql(source, APPLICATION_STRING_COLUMNS, "VARCHAR", KEYS),
    )


def pivot_sql(source: str, columns: Iterable[str]) -> str:
    """Build a subquery that pivots ``source`` back to wide format. Columns with no rows are null."""
    pivot_exprs = format_and_join(
        "max(value) FILTER (column_name = '{0}') AS {0}", columns
    )
    return f"(SELECT {KEYS}, {pivot_exprs} FROM {source} GROUP BY ALL)"


def pivot_applications_sql(string_source: str, numeric_source: str) -> str:
    """Build a subquery that pivots the string and numeric values back to one row per application."""
    select_list = ", ".join([*APPLICATION_STRING_COLUMNS, *APPLICATION_NUMERIC_COLUMNS])
    joined = f"{pivot_sql(string_source, APPLICATION_STRING_COLUMNS)} t JOIN {pivot_sql(numeric_source, APPLICATION_NUMERIC_COLUMNS)} USING (side, sk_id_curr)"
    return f"(SELECT side, sk_id_curr, t.target, {select_list} FROM {joined})"


def encoding_ctes(string_source: str) -> str:
    """Build the ``vocabulary``, ``indicators`` and ``codes`` CTEs for the unpivoted ``string_source``."""
    return f"""
vocabulary AS (
  SELECT column_name, value AS category, count(*) AS n_rows,
         row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code
  FROM {string_source} WHERE side = 'train' GROUP BY column_name, value),
indicators AS (
  SELECT {KEYS}, column_name, category, code, (value = category)::INT AS value
  FROM {string_source} JOIN vocabulary USING (column_name)),
codes AS (
  SELECT {KEYS}, column_name, coalesce(max(code) FILTER (value = 1), count(*))::INT AS value
  FROM indicators GROUP BY ALL)"""


def standardize_sql(
    source: str, fit_condition: str, partition_by: str = "column_name"
) -> str:
    """Build a query that standardises the unpivoted ``source`` using statistics from rows matching ``fit_condition``."""
    window_clause = f"FILTER ({fit_condition}) OVER (PARTITION BY {partition_by})"
    stddev = f"if(min(value) {window_clause} = max(value) {window_clause}, 1, stddev_pop(value) {window_clause})"
    return f"SELECT * REPLACE ((value - avg(value) {window_clause}) / {stddev} AS value) FROM {source}"


_IMPUTED_CTES = f"WITH {application_imputation_ctes(APPLICATIONS)}"
_ENCODED_CTES = f"{_IMPUTED_CTES}, {encoding_ctes('filled_texts')}"

IMPUTE_PLAN = f"{_IMPUTED_CTES} SELECT * FROM filled_plan"
IMPUTE_APPLICATIONS = f"{_IMPUTED_CTES} SELECT * FROM {pivot_applications_sql('filled_texts', 'filled_numbers')}"
LABEL_ENCODE = f"{_ENCODED_CTES} SELECT * EXCLUDE (target) FROM {pivot_sql('codes', APPLICATION_STRING_COLUMNS)}"

ONEHOT_ENCODE = f"""{_ENCODED_CTES}
SELECT side, sk_id_curr, list(value ORDER BY column_name, category) AS indicators FROM indicators GROUP BY ALL"""

UNSEEN_CATEGORIES = f"""{_ENCODED_CTES}
SELECT column_name, category, count(*) AS n_rows, count(*) / (SELECT count(*) FROM application_test) AS test_share
FROM (SELECT column_name, value AS category FROM filled_texts) ANTI JOIN vocabulary USING (column_name, category)
GROUP BY column_name, category"""

STANDARDIZE_INPUTS = f"""
WITH {application_imputation_ctes(APPLICATIONS_WITHOUT_SENTINEL)}, scaled AS ({standardize_sql("filled_numbers", "side = 'train'")})
SELECT * EXCLUDE (target) FROM {pivot_sql("scaled", APPLICATION_NUMERIC_COLUMNS)}"""

CLASS_WEIGHTS = """
SELECT sk_id_curr, target,
       count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target)) AS weight
FROM application_train"""
