"""DuckDB reference queries for profiling the raw tables."""

from __future__ import annotations

from riskloom.plans.tables import CREDIT_TABLES, TABLE_SPECS, TEST
from riskloom.plans.tables_sql import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATIONS,
    APPLICATIONS_WITHOUT_SENTINEL,
    get_columns,
    union_all,
    unpivot_sql,
    nan_to_null_sql,
)


def roc_auc_sql(source: str, group_by: str) -> str:
    """Build a query for the ROC AUC of ``value`` against ``target`` per group, using the rank-sum formula."""
    return f"""
SELECT {group_by}, count(value) FILTER (target = 1) AS n_positive, count(value) FILTER (target = 0) AS n_negative,
       (sum(mid_rank) FILTER (target = 1 AND value IS NOT NULL) - n_positive * (n_positive + 1) / 2)
         / nullif(n_positive * n_negative, 0) AS auc
FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY value NULLS LAST)
                + (count(*) OVER (PARTITION BY {group_by}, value) - 1) / 2 AS mid_rank
      FROM {source})
GROUP BY {group_by}"""


MISSING_RATES = f"""
SELECT column_name,
       count(*) FILTER (side = 'train' AND value IS NULL) AS train_missing,
       count(*) FILTER (side = 'test' AND value IS NULL) AS test_missing,
       100 * train_missing / count(*) FILTER (side = 'train') AS train_pct,
       100 * test_missing / count(*) FILTER (side = 'test') AS test_pct
FROM ({unpivot_sql(APPLICATIONS, get_columns(TEST), "VARCHAR", "side")}) GROUP BY column_name"""

_UNPIVOTED_TABLES = union_all(
    unpivot_sql(
        nan_to_null_sql(table),
        get_columns(table),
        "VARCHAR",
        f"'{table}' AS table_name",
    )
    for table in CREDIT_TABLES
)
INCOMPLETE_COLUMNS = f"""
SELECT table_name, column_name, count(*) AS n_missing, count(*) OVER (PARTITION BY table_name) AS n_incomplete_columns
FROM ({_UNPIVOTED_TABLES}) WHERE value IS NULL GROUP BY table_name, column_name"""

CATEGORICAL_COLUMNS = union_all(f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
       count(DISTINCT {name}) + (count({name}) < count(*))::INT AS n_distinct,
       n_distinct / nullif(n_rows, 0) AS distinct_ratio, distinct_ratio < 0.5 AS is_categorical
FROM {table}""" for table in CREDIT_TABLES for name in get_columns(table, "string"))

COLUMN_QUANTILES = f"""
WITH sorted AS (
  SELECT column_name, count(value) AS n_values, list(value ORDER BY value) FILTER (value IS NOT NULL) AS v
  FROM ({unpivot_sql(APPLICATIONS, APPLICATION_NUMERIC_COLUMNS, "DOUBLE")}) WHERE side = 'train' GROUP BY column_name),
placed AS (
  SELECT *, (n_values - 1) * level_permille AS position
  FROM (SELECT *, unnest([0, 125, 250, 330, 375, 500, 625, 660, 750, 875, 990, 1000]) AS level_permille FROM sorted))
SELECT column_name, level_permille, n_values,
       v[position // 1000 + 1]
         + (v[(position + 999) // 1000 + 1] - v[position // 1000 + 1]) * (position % 1000 / 1000) AS quantile_value
FROM placed"""

_COLUMN_RANGES = union_all(
    f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, '{TABLE_SPECS[table].types[name]}' AS from_type,
       min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value, count(*) AS n_rows
FROM {nan_to_null_sql(table)}"""
    for table in CREDIT_TABLES
    for name in get_columns(table, "int", "bigint", "double")
)
_TYPE_SIZE_BYTES = (
    "MAP {'tinyint': 1, 'smallint': 2, 'int': 4, 'float': 4, 'bigint': 8, 'double': 8}"
)
NARROW_NUMERIC_TYPES = f"""
SELECT table_name, column_name, from_type,
       CASE WHEN min_value IS NULL THEN from_type
            WHEN from_type = 'double'
              THEN if(greatest(-min_value, max_value) < 3.4028234663852886e38, 'float', 'double')
            WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
            WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
            WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
            ELSE 'bigint' END AS to_type,
       min_value, max_value,
       n_rows * ({_TYPE_SIZE_BYTES})[from_type] AS bytes_before,
       n_rows * ({_TYPE_SIZE_BYTES})[to_type] AS bytes_after,
       100 * (bytes_before - bytes_after) / nullif(bytes_before, 0) AS saved_pct
FROM ({_COLUMN_RANGES})"""

ROC_AUC_BY_COLUMN = roc_auc_sql(
    f"({unpivot_sql(APPLICATIONS_WITHOUT_SENTINEL, APPLICATION_NUMERIC_COLUMNS, 'DOUBLE', 'target')} WHERE side = 'train')",
    "column_name",
)
