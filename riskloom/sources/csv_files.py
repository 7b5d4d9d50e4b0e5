"""Read and write CSV files with a header row, with validation and type inference on read."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import unpivot_by_position, column, quote
from riskloom.sources.csv_fields import (
    INTEGER_TYPES,
    infer_types,
    null_if_missing_sql,
    try_cast_sql,
)
from riskloom.sources.csv_records import is_one_record_per_line, read_records
from riskloom.sources.folders import StagingFolder, list_names, replace_path

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV file with a header row, or a directory of such files, and lowercase the column names.

    ``types`` declares columns as ``int``, ``bigint``, ``double`` or ``string``; other column types are inferred
    from all values. Common null markers are converted to null, and an unparseable number fails the job.

    Every record is validated first, so malformed quoting or a wrong field count also fails the job instead of
    dropping or padding rows. Large files are split across tasks even if they contain multiline fields.
    """
    raw_df = spark.read.csv(path, enforceSchema=False, **_CSV_OPTIONS)
    if not is_one_record_per_line(spark, path, len(raw_df.columns)):
        raw_df = read_records(spark, path, raw_df.columns)
    text_df = raw_df.selectExpr(
        *[
            f"{null_if_missing_sql(quote(name))} AS {quote(name.lower())}"
            for name in raw_df.columns
        ]
    )
    types = dict(types or {})
    untyped_columns = [name for name in text_df.columns if name not in types]
    if untyped_columns:
        inferred_types = infer_types(
            unpivot_by_position(text_df, map(quote, untyped_columns))
        ).collect()
        types |= {
            untyped_columns[row.position]: row.inferred_type for row in inferred_types
        }
    return text_df.select(
        *[_cast_or_raise(name, types.get(name, "double")) for name in text_df.columns]
    )


def _cast_or_raise(name: str, type_name: str) -> Column:
    quoted_name = quote(name)
    if type_name == "string":
        return column(name)
    # Exports often format integers as "3.0" when the column contains nulls.
    value_sql = (
        rf"regexp_replace({quoted_name}, r'\.0*\z', '')"
        if type_name in INTEGER_TYPES
        else quoted_name
    )
    error = F.raise_error(
        F.concat(
            F.lit(f"column {name} is declared {type_name} but holds "), column(name)
        )
    )
    return F.when(
        column(name).isNotNull(),
        F.coalesce(F.expr(try_cast_sql(value_sql, type_name)), error),
    ).alias(name)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header row, creating the parent directory and overwriting any existing output.

    By default ``path`` is a directory of part files written in parallel; with ``single_file``, it is one file
    written by a single task. Existing output in either layout is replaced only after the write completes.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    with StagingFolder(spark, path.rpartition("/")[0] or ".") as staging_dir:
        staged_path = f"{staging_dir}/parts"
        (df.repartition(1) if single_file else df).write.csv(
            staged_path, **_CSV_OPTIONS
        )
        if single_file:
            [staged_path] = [
                f"{staged_path}/{name}"
                for name in list_names(spark, staged_path)
                if name.startswith("part-")
            ]
        replace_path(spark, staged_path, path)
