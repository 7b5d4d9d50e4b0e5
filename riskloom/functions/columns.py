"""Select columns by type and build SQL fragments for expressions over hundreds of columns.

Operators on wide tables build SQL strings because parsing one string is far cheaper than building the
same expression from thousands of ``Column`` calls. Strings taken from the data always go through ``lit``.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any special characters."""
    if "${" not in name:
        return _quote_identifier(name)
    # Spark applies ${...} variable substitution even inside backticks. Escaping the brace prevents it.
    escaped = (
        _quote_identifier(name)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
        .replace("{", "\\u007B")
    )
    return f"IDENTIFIER('{escaped}')"


def column(name: str) -> Column:
    """Return the column named exactly ``name``, even if the name contains dots."""
    return F.col(_quote_identifier(name))


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in exclude
    ]


def is_floating(field: StructField) -> bool:
    """Return whether the field is floating-point and can therefore contain NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def double_sql(value: float) -> str:
    """Format a finite number as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def array_literal_sql(
    values: Iterable[float | None], element_type: str = "double"
) -> str:
    """Format finite numbers as a lossless SQL array that is a single plan node regardless of its length."""
    return f"from_json('{json.dumps(list(values))}', 'array<{element_type}>')"


def finite_or_null_sql(value: str) -> str:
    """Build SQL that replaces a non-finite double with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({value}) < double('inf'), {value}, null)"


def number_sql(name: str) -> str:
    """Build SQL that casts a numeric column to double and replaces non-finite values with null."""
    return finite_or_null_sql(f"double({quote(name)})")


def nan_as_null_sql(field: StructField) -> str:
    """Build SQL that replaces NaN with null in a column of any type, preserving the type."""
    name = quote(field.name)
    return f"if(isnan({name}), null, {name})" if is_floating(field) else name


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all columns, so missing values have a single representation."""
    return df.selectExpr(
        *[f"{nan_as_null_sql(f)} AS {quote(f.name)}" for f in df.schema]
    )


def unpivot_by_position(
    df: DataFrame, values_sql: Iterable[str], keep: Iterable[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and expression: ``(*keep, position, value)``.

    Aggregating these rows by ``position`` profiles any number of columns with one small query plan.
    """
    id_cols = [quote(name) for name in keep]
    array_df = df.selectExpr(*id_cols, f"array({', '.join(values_sql)}) AS _cells")
    return array_df.selectExpr(
        *id_cols, "posexplode_outer(_cells) AS (position, value)"
    )


def column_name_at(names: Iterable[str], position_col: str = "position") -> Column:
    """Look up the column name for a position produced by ``unpivot_by_position``."""
    return F.from_json(F.lit(json.dumps(list(names))), "array<string>")[
        F.col(position_col)
    ]
