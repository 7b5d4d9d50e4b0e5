"""Remove boilerplate lines that appear across many sites, such as licence notices and cookie banners."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import column
from riskloom.llm.frames import (
    document_key,
    salted_join,
    checkpoint_to_table,
    text_or_empty,
)
from riskloom.llm.lines import remove_lines, hashed_lines
from riskloom.sources.folders import scratch_folder


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\v\f\r"))


@dataclass(frozen=True)
class CrossSiteLineDeduplicator:
    """Removes boilerplate: lines that, after trimming whitespace, appear on at least ``min_sites`` sites.

    Distinct sites per line hash are estimated with a HyperLogLog sketch of ``2 ** precision`` registers. Sketches
    are merged before and after the shuffle, so very frequent lines do not skew the aggregation. Lines whose
    estimate is within ``doubt`` standard errors of the threshold are then counted exactly. Only built-in Spark
    functions are used.
    """

    min_sites: int = 5
    precision: int = 10
    doubt: float = 6.0
    id_col: str = "doc_id"
    text_col: str = "text"
    site_col: str = "source"

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove boilerplate from each text, preserving the order and whitespace of the remaining lines.

        Adds or overwrites ``n_removed_lines``, ``n_removed_chars`` and ``n_kept_chars``. Blank lines, null texts
        and empty texts are unchanged, and a text containing only boilerplate becomes empty. Texts are not
        truncated. Rows with a null site are treated as one site. Ids may be null or duplicated, and duplicate
        rows are cleaned identically. Empty input returns an empty DataFrame.
        """
        key = document_key(self.id_col, text_or_empty(self.text_col))
        with scratch_folder(docs.sparkSession) as scratch:
            lines = checkpoint_to_table(
                hashed_lines(
                    docs, key, column(self.site_col), self.text_col, _trim_line
                ),
                scratch,
            )
            with_counts = salted_join(
                lines, self._spread(lines, scratch), "line", F.col("document")
            )
            boilerplate = checkpoint_to_table(
                with_counts.filter(F.col("n_sites") >= self.min_sites).select(
                    "document", "position", "n_chars"
                )
            )
        return remove_lines(docs, key, self.text_col, boilerplate)

    def _spread(self, lines: DataFrame, scratch: str) -> DataFrame:
        """Return ``n_rows`` and ``n_sites`` for each line that occurs at least ``min_sites`` times."""
        margin = max(
            1.0, self.min_sites * self.doubt * 1.04 / math.sqrt(2**self.precision)
        )
        estimates = lines.groupBy("line").agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("site", self.precision)).alias(
                "estimate"
            ),
        )
        estimates = checkpoint_to_table(
            estimates.filter(F.col("n_rows") >= self.min_sites), scratch
        )
        is_borderline = F.abs(F.col("estimate") - self.min_sites) <= margin
        borderline_lines = salted_join(
            lines, estimates, "line", F.col("document")
        ).filter(is_borderline)
        exact_counts = borderline_lines.groupBy("line", "n_rows").agg(
            F.count_distinct("site").alias("n_sites")
        )
        approx_counts = estimates.filter(~is_borderline).withColumnRenamed(
            "estimate", "n_sites"
        )
        return checkpoint_to_table(exact_counts.unionByName(approx_counts), scratch)
