"""Parsing and type inference for CSV fields, which are classified as missing, integer, decimal or text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Strings treated as null, whether quoted or not.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")
FIELD_KINDS = ("missing", "integer", "decimal", "text")
INTEGER_TYPES = ("int", "bigint")

# Spark's casts also accept padding, type suffixes, hexadecimal and "Infinity"; these patterns do not.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def null_if_missing_sql(field: str) -> str:
    """Build a SQL expression that returns null if ``field`` is in ``NULL_VALUES``, and its value otherwise."""
    return f"if({field} IN ({', '.join(map(repr, NULL_VALUES))}), null, {field})"


def try_cast_sql(expr: str, type_name: str) -> str:
    """Build SQL that casts ``expr`` to ``int``, ``bigint``, finite ``double`` or ``string``, giving null if invalid."""
    if type_name == "string":
        return expr
    if type_name in INTEGER_TYPES:
        return f"if({expr} RLIKE r'{_INTEGER_PATTERN}', try_cast({expr} AS {type_name}), null)"
    if type_name == "double":
        cast_expr = f"try_cast({expr} AS double)"
        return f"if({expr} RLIKE r'{_DECIMAL_PATTERN}' AND abs({cast_expr}) < double('inf'), {cast_expr}, null)"
    raise ValueError(f"a CSV field cannot be read as {type_name}")


def infer_types(fields: DataFrame) -> DataFrame:
    """Count the values of each kind per column and infer the narrowest type that fits them all.

    ``fields`` has one row per field: its ``position`` in the line and its ``value``, null if missing.
    """
    classified = fields.selectExpr(
        "position",
        f"""CASE WHEN value IS NULL THEN 'missing'
                 WHEN {try_cast_sql("value", "bigint")} IS NOT NULL THEN 'integer'
                 WHEN {try_cast_sql("value", "double")} IS NOT NULL THEN 'decimal'
                 ELSE 'text' END AS kind""",
    )
    counts = classified.groupBy("position").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in FIELD_KINDS]
    )
    is_integer = (F.col("n_integer") > 0) & (F.col("n_decimal") == 0)
    inferred_type = (
        F.when(F.col("n_text") > 0, "string")
        .when(is_integer, "bigint")
        .otherwise("double")
    )
    return counts.withColumn("inferred_type", inferred_type)
