"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each table is expected as a view of the same name."""

from __future__ import annotations

from collections.abc import Iterable

from riskloom.plans.tables import TABLE_SPECS, TEST


def get_columns(table: str, *types: str) -> list[str]:
    """Return the table's declared columns of the given types, or all columns if no types are given."""
    return [
        name
        for name, dtype in TABLE_SPECS[table].types.items()
        if not types or dtype in types
    ]


def get_measure_columns(table: str) -> list[str]:
    """Return the table's numeric columns, excluding ids and the target."""
    return [
        name
        for name in get_columns(table, "bigint", "double")
        if not name.startswith("sk_id_")
    ]


def format_and_join(template: str, items: Iterable, separator: str = ", ") -> str:
    """Format ``template`` with each item as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(item) for item in items)


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(queries)


def nan_to_null_sql(table: str) -> str:
    """Build a table expression that replaces NaN with null in the table's double columns."""
    replacements = format_and_join(
        "if(isnan({0}), NULL, {0}) AS {0}", get_columns(table, "double")
    )
    return (
        f"(SELECT * REPLACE ({replacements}) FROM {table})" if replacements else table
    )


def unpivot_sql(
    source: str,
    columns: Iterable[str],
    dtype: str,
    id_columns: str = "side, sk_id_curr",
) -> str:
    """Build a query that unpivots ``columns`` into ``column_name`` and ``value`` rows, retaining ``id_columns``."""
    columns = list(columns)
    values = format_and_join("{0}::" + dtype, columns)
    return f"SELECT {id_columns}, unnest({columns}) AS column_name, unnest([{values}]) AS value FROM {source}"


APPLICATION_NUMERIC_COLUMNS = get_measure_columns(TEST)
APPLICATION_STRING_COLUMNS = get_columns(TEST, "string")

APPLICATIONS = f"""(
SELECT 'train' AS side, * FROM {nan_to_null_sql("application_train")}
UNION ALL BY NAME
SELECT 'test' AS side, * FROM {nan_to_null_sql("application_test")})"""

APPLICATIONS_WITHOUT_SENTINEL = f"(SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM {APPLICATIONS})"
