"""Parse CSV exports stored as one text line per row, quarantining invalid lines with a rejection reason.

Spark's CSV reader silently repairs malformed quoting, so lines are validated with a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.columns import quote
from riskloom.sources.csv_fields import (
    FIELD_KINDS,
    infer_types,
    null_if_missing_sql,
    try_cast_sql,
)
from riskloom.sources.reports import create_small_dataframe

OK = "ok"

# A field is either double-quoted, with embedded quotes escaped by doubling, or contains no quotes.
# Possessive quantifiers prevent backtracking on very long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def split_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, returning null if the quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),"), 1)
    return F.when(
        terminated_line.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"),
        F.transform(fields, unquote),
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Add a ``_fields`` array column, with missing values converted to null.

    The generator blocks predicate pushdown. Otherwise, each downstream filter would split the line once per field.
    """
    split_df = lines_df.withColumn("_fields", split_line(F.col("line_text")))
    return split_df.withColumn(
        "_fields",
        F.expr(
            f"explode(array(transform(_fields, field -> {null_if_missing_sql('field')})))"
        ),
    )


def parse_lines(lines_df: DataFrame, schema: StructType, key_column: str) -> DataFrame:
    """Add a ``verdict`` and the parsed schema columns to each data line. Supports batch and streaming input.

    ``lines_df`` must contain ``line_no`` and ``line_text``. Headers and empty lines are skipped. The verdict is
    ``bad_shape``, ``bad_number``, ``no_id`` or ``ok``; the parsed columns are null unless it is ``ok``.
    """
    input_columns = [quote(name) for name in lines_df.columns]
    data_df = _with_fields(
        lines_df.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))
    )
    field_exprs = {
        quote(field.name): f"get(_fields, {position})"
        for position, field in enumerate(schema)
    }
    types = [field.dataType.simpleString() for field in schema]
    typed_df = data_df.selectExpr(
        "*",
        *[
            f"{try_cast_sql(field_exprs[name], dtype)} AS {name}"
            for name, dtype in zip(field_exprs, types)
        ],
    )
    cast_failures_sql = ", ".join(
        f"{expr} IS NOT NULL AND {name} IS NULL" for name, expr in field_exprs.items()
    )
    validated_df = typed_df.selectExpr(
        "*",
        f"""CASE WHEN _fields IS NULL OR size(_fields) != {len(schema)} THEN 'bad_shape'
                 WHEN array_contains(array({cast_failures_sql}), true) THEN 'bad_number'
                 WHEN {quote(key_column)} IS NULL THEN 'no_id'
                 ELSE '{OK}' END AS verdict""",
    )
    return validated_df.selectExpr(
        *input_columns,
        "verdict",
        *[f"if(verdict = '{OK}', {name}, null) AS {name}" for name in field_exprs],
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source location, raw text and rejection reason."""
    rejected_df = parsed_df.filter(F.col("verdict") != OK)
    return rejected_df.select(
        "line_id", "file_name", "line_no", "line_text", F.col("verdict").alias("reason")
    )


def infer_line_schema(lines_df: DataFrame) -> DataFrame:
    """Return one row per field of the earliest header, with its type inferred from all well-formed lines."""
    first_header_df = lines_df.filter(F.col("line_no") == 1).agg(
        F.min_by("line_text", "line_id").alias("line_text")
    )
    column_names = (
        first_header_df.select(split_line(F.lower("line_text"))).first()[0] or []
    )
    data_df = _with_fields(lines_df.filter(F.col("line_no") != 1)).filter(
        F.size("_fields") == len(column_names)
    )
    types_df = infer_types(
        data_df.selectExpr("posexplode(_fields) AS (position, value)")
    )
    columns_df = create_small_dataframe(
        lines_df.sparkSession,
        enumerate(column_names),
        "position int, column_name string",
    )
    return columns_df.join(types_df, "position", "left").select(
        (F.col("position") + 1).alias("field_no"),
        "column_name",
        F.coalesce("inferred_type", F.lit("double")).alias("inferred_type"),
        *[F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in FIELD_KINDS],
    )
