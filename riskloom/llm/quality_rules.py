"""Rule-based filtering of documents that are too short, too repetitive, or mostly host-level boilerplate."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import column
from riskloom.llm.frames import (
    SPACE,
    document_key,
    salted_join,
    checkpoint_to_table,
    text_or_empty,
    expand_struct,
)
from riskloom.llm.lines import remove_lines, hashed_lines
from riskloom.llm.text_statistics import TextCounts
from riskloom.llm.words import chunk_slices
from riskloom.session import ship_package
from riskloom.sources.folders import scratch_folder

COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    chunk_counts = (TextCounts(texts[chunk]) for chunk in chunk_slices(texts))
    return pa.concat_arrays(
        [
            pa.StructArray.from_arrays(
                [getattr(c, n) for n in COUNT_FIELDS], COUNT_FIELDS
            )
            for c in chunk_counts
        ]
    )


def _normalise_line(line: Column) -> Column:
    """Lowercase a line, collapse whitespace and replace each number with 0 to ignore dates and counters."""
    collapsed = F.regexp_replace(F.lower(line), rf"{SPACE}{{2,}}|[\x09-\x0D]", " ")
    return F.regexp_replace(F.trim(collapsed), "[0-9]+", "0")


@dataclass(frozen=True)
class QualityRules:
    """Per-document base rules combined with per-host boilerplate removal.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of them are in repeated 5-grams. A normalised line is removed as boilerplate if it appears in more than
    ``max_line_documents`` distinct documents of a host and in more than ``max_line_share`` of the host's
    non-blank documents. A document is flagged ``depleted`` if fewer than ``min_kept_chars``, or less than
    ``min_kept_share``, of its characters remain.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 4
    max_line_share: float = 0.01
    min_kept_chars: int = 15
    min_kept_share: float = 0.3
    id_col: str = "doc_id"
    text_col: str = "text"
    host_col: str = "source"

    def judge(self, docs: DataFrame) -> DataFrame:
        """Remove boilerplate lines and add text statistics and quality flags to every row.

        Adds or overwrites ``COUNT_FIELDS`` (computed on the original text), ``n_removed_lines``,
        ``n_removed_chars``, ``n_kept_chars``, ``base_failed``, ``depleted`` and ``kept``.

        Texts are never truncated. Null and empty texts have all-zero counts and are rejected. Rows without a host
        are grouped as one host. Ids may be null or duplicated; duplicate rows count as one document and get the
        same result. A value exactly at a threshold passes. Empty input returns an empty DataFrame.
        """
        ship_package(docs.sparkSession)
        doc_key = document_key(
            self.id_col, text_or_empty(self.text_col), column(self.host_col)
        )
        counts = F.arrow_udf(
            _compute_text_counts, ", ".join(f"{name} long" for name in COUNT_FIELDS)
        )(text_or_empty(self.text_col))
        cleaned = remove_lines(
            expand_struct(docs, counts),
            doc_key,
            self.text_col,
            self._recurring(docs, doc_key),
        )
        n_words = F.col("n_words")
        n_kept = F.col("n_kept_chars")
        base_failed = (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        depleted = (n_kept < self.min_kept_chars) | (
            n_kept < self.min_kept_share * (n_kept + F.col("n_removed_chars"))
        )
        return cleaned.withColumns(
            {
                "base_failed": base_failed,
                "depleted": depleted,
                "kept": ~base_failed & ~depleted,
            }
        )

    def _recurring(self, docs: DataFrame, doc_key: Column) -> DataFrame:
        """Return every occurrence of lines that exceed both ``max_line_documents`` and ``max_line_share``."""
        lines = hashed_lines(
            docs, doc_key, column(self.host_col), self.text_col, _normalise_line
        )
        with scratch_folder(docs.sparkSession) as scratch_dir:
            lines = checkpoint_to_table(
                lines.withColumn("line", F.xxhash64("site", "line")), scratch_dir
            )
            host_counts = checkpoint_to_table(
                lines.groupBy("site").agg(F.count_distinct("document").alias("n_rows")),
                scratch_dir,
            )
            frequent_lines = (
                lines.groupBy("site", "line")
                .agg(
                    F.count_distinct("document").alias("n_documents"),
                    F.count("*").alias("occurrences"),
                )
                .filter(F.col("n_documents") > self.max_line_documents)
            )
            frequencies = salted_join(
                frequent_lines, host_counts, "site", F.col("line")
            ).select(
                "line",
                (F.col("n_documents") / F.col("n_rows")).alias("share"),
                F.col("occurrences").alias("n_rows"),
            )
            candidates = salted_join(
                lines,
                checkpoint_to_table(frequencies, scratch_dir),
                "line",
                F.col("document"),
            )
            return checkpoint_to_table(
                candidates.filter(F.col("share") > self.max_line_share).select(
                    "document", "position", "n_chars"
                )
            )
