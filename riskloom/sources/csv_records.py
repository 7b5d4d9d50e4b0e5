"""Validate CSV files and parse their records in parallel, including multiline quoted fields.

Spark's reader silently pads, truncates or drops malformed rows, and reads a multiline file in a single task. This
module reads files as plain text lines, which can be split across tasks. A line break is inside a field if and only
if an odd number of quotes precede it, which can be computed with a cumulative sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.lineage import checkpoint
from riskloom.sources.csv_lines import split_line

# A multiline record above this size is assumed to result from an unclosed quote and fails the load.
MAX_RECORD_BYTES = 64 << 20


class DamagedCsvError(ValueError):
    """Raised when a file has malformed quoting or a record with the wrong number of fields."""


def _has_odd_quote_count(column_name: str) -> Column:
    return (
        F.octet_length(column_name) - F.octet_length(F.replace(column_name, F.lit('"')))
    ) % 2 == 1


def _split_fields(column_name: str) -> Column:
    return F.when(
        F.contains(column_name, F.lit('"')), split_line(F.col(column_name))
    ).otherwise(F.split(column_name, ","))


def _value_excerpt() -> Column:
    return F.substring("value", 1, 60).alias("value")


def _raise_if_damaged(malformed_df: DataFrame, reason: str) -> None:
    for file, excerpt in malformed_df.select("file", _value_excerpt()).take(1):
        raise DamagedCsvError(f"{file} has {reason}: {excerpt!r}")


def is_one_record_per_line(spark: SparkSession, path: str, n_fields: int) -> bool:
    """Return whether every non-blank line is a complete, well-formed record."""
    is_valid = F.array_size(_split_fields("value")).eqNullSafe(n_fields)
    return (
        spark.read.text(path).filter((F.trim("value") != "") & ~is_valid).count() == 0
    )


def read_records(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame:
    """Read data records as the string columns ``column_names``. Raise ``DamagedCsvError`` on malformed input."""
    lines_df = checkpoint(_read_lines_with_positions(spark, path))
    lines_by_record = lines_df.filter(F.col("record").isNotNull()).groupBy(
        "file", "record"
    )
    record_stats_df = lines_by_record.agg(
        F.count_if("is_odd").alias("n_ends"),
        F.sum(F.octet_length("value")).alias("n_bytes"),
        F.min_by("value", "place").alias("value"),
    )
    _raise_if_damaged(
        record_stats_df.filter(
            (F.col("n_ends") < 2) | (F.col("n_bytes") > MAX_RECORD_BYTES)
        ),
        "an unclosed quote",
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
    multiline_df = lines_by_record.agg(
        F.max("is_header").alias("is_header"),
        F.array_join(sorted_lines, "\n").alias("value"),
    )
    records_df = (
        lines_df.filter(F.col("record").isNull())
        .select(multiline_df.columns)
        .union(multiline_df)
    )
    records_df = records_df.withColumn(
        "value", F.regexp_replace("value", r"\r\z", "")
    ).filter(F.trim("value") != "")
    records_df = checkpoint(
        records_df.select(
            "file",
            "is_header",
            _split_fields("value").alias("fields"),
            _value_excerpt(),
        )
    )
    is_valid = F.array_size("fields").eqNullSafe(len(column_names))
    matches_header = (
        F.lower(F.array_join("fields", ",")) == ",".join(column_names).lower()
    )
    malformed_df = records_df.filter(~is_valid | (F.col("is_header") & ~matches_header))
    _raise_if_damaged(
        malformed_df,
        f"broken quoting, another header, or other than {len(column_names)} fields",
    )
    return records_df.filter(~F.col("is_header")).select(
        *[F.col("fields")[i].alias(name) for i, name in enumerate(column_names)]
    )


def _read_lines_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their file position (``place``) and, for multiline records, a record ID (``record``)."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        _has_odd_quote_count("value").alias("is_odd"),
        "value",
    )
    quote_parity = F.col("is_odd").cast("long")
    split_counts_df = lines_df.groupBy("file", "split").agg(
        F.sum(quote_parity).alias("n_odd")
    )
    preceding_count = F.sum("n_odd").over(
        Window.partitionBy("file").orderBy("split")
    ) - F.col("n_odd")
    split_window = (
        Window.partitionBy("file", "split")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    annotated_df = lines_df.join(
        split_counts_df.select("file", "split", preceding_count.alias("before")),
        ["file", "split"],
    ).withColumns(
        {
            "before": F.col("before")
            + F.sum(quote_parity).over(split_window)
            - quote_parity,
            "is_header": (F.col("split") == 0)
            & (F.row_number().over(split_window) == 1),
        }
    )
    record_id = F.when(
        F.col("is_odd") | (F.col("before") % 2 == 1), F.shiftright("before", 1)
    )
    position = F.struct("split", "line").alias("place")
    return annotated_df.select(
        "file", position, record_id.alias("record"), "is_odd", "is_header", "value"
    )
