"""Split documents into hashed lines and remove selected lines, without running Python on executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import column
from riskloom.llm.frames import NOT_SPACE, text_or_empty, unique_column_name


def hashed_lines(
    docs: DataFrame,
    key: Column,
    site: Column,
    text_col: str,
    normalise: Callable[[Column], Column],
) -> DataFrame:
    """Return a row per non-blank line: ``document``, ``site``, ``position``, ``n_chars`` and the hash ``line``."""
    lines = docs.select(
        key.alias("document"),
        F.xxhash64(site).alias("site"),
        F.split(text_or_empty(text_col), "\n").alias("lines"),
    )
    lines = lines.select(
        "document", "site", F.posexplode_outer("lines").alias("position", "content")
    )
    return lines.filter(F.col("content").rlike(NOT_SPACE)).select(
        "document",
        "site",
        "position",
        F.length("content").alias("n_chars"),
        F.xxhash64(normalise(F.col("content"))).alias("line"),
    )


def join_lines_except(lines: Column, positions: Column) -> Column:
    """Join ``lines`` with newlines, skipping those at ``positions``. Runs in time linear in the number of lines."""

    def join_remaining(line_array: Column) -> Column:
        remaining_positions = F.array_except(
            F.transform(line_array, lambda _, position: position), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: line_array[position]),
            "\n",
        )

    # Bind the lines to a lambda variable so they are evaluated once, wherever the optimizer inlines this expression.
    return F.transform(F.array(lines), join_remaining)[0]


def remove_lines(
    docs: DataFrame, key: Column, text_col: str, lines_to_remove: DataFrame
) -> DataFrame:
    """Remove ``lines_to_remove``, a subset of the rows from ``hashed_lines``, from the texts.

    Adds ``n_removed_lines``, ``n_removed_chars`` and ``n_kept_chars``. These do not depend on the cleaned text,
    so selecting only the counts avoids shuffling the text column.
    """
    key_col, length_col, removals_col = (
        unique_column_name(docs, name) for name in ("document", "length", "cuts")
    )
    removal = F.struct("position", "n_chars")
    removals = lines_to_remove.groupBy(F.col("document").alias(key_col)).agg(
        F.collect_set(removal).alias(removals_col)
    )
    joined = docs.withColumns(
        {key_col: key, length_col: F.length(text_or_empty(text_col))}
    ).join(removals, key_col, "left")
    text = column(text_col).cast("string")
    is_unchanged = F.col(removals_col).isNull()
    n_chars_with_newlines = F.aggregate(
        removals_col, F.lit(0), lambda acc, line: acc + line["n_chars"] + 1
    )
    n_removed_chars = (
        F.when(is_unchanged, 0)
        .otherwise(F.least(n_chars_with_newlines, F.col(length_col)))
        .cast("long")
    )
    output_columns = {
        text_col: F.when(is_unchanged, text).otherwise(
            join_lines_except(F.split(text, "\n"), F.col(removals_col)["position"])
        ),
        "n_removed_lines": F.when(is_unchanged, 0)
        .otherwise(F.size(removals_col))
        .cast("long"),
        "n_removed_chars": n_removed_chars,
        "n_kept_chars": F.col(length_col) - n_removed_chars,
    }
    return joined.withColumns(output_columns).drop(key_col, length_col, removals_col)
