"""Exact document deduplication that scales to heavily duplicated texts.

Duplicates are aggregated in three stages: within each batch before any shuffle, within each salted digest group,
and across salts. Every stage compares the full text, so the digest is only used for partitioning and a hash
collision never merges different texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import (
    ascii_lower,
    document_key,
    filter_documents_by_key,
    checkpoint_to_table,
    text_or_empty,
)
from riskloom.llm.words import lengths_to_offsets
from riskloom.session import ship_package


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return F.sha2(content, 256)


def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch to one row per distinct content, with ``members`` sorted by descending id."""
    for batch in batches:
        group_ids = batch["content"].dictionary_encode().indices.to_numpy()
        id_order = pc.array_sort_indices(
            batch["document"].field("id"), order="descending"
        ).to_numpy()
        order = id_order[np.argsort(group_ids[id_order], kind="stable")]
        offsets = lengths_to_offsets(np.bincount(group_ids))
        members = pa.ListArray.from_arrays(offsets, batch["document"].take(order))
        yield batch.take(order[offsets[:-1]]).append_column("members", members)


def _dedup_window_columns(size: Column, *partition_cols: str) -> dict[str, Column]:
    """Build window columns for each group's top-ranked document, its total size, and a flag on its top row."""
    rank_window = Window.partitionBy(*partition_cols).orderBy(F.desc("document"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "winner": F.first("document").over(group_window),
        "size": F.sum(size).over(group_window),
        "won": F.row_number().over(rank_window) == 1,
    }


@dataclass(frozen=True)
class ExactDuplicates:
    """Deduplicate texts that are equal after ``normalise``, keeping the row with the largest id.

    A group with more than ``salted_share`` of all rows is salted across ``salts`` tasks. There are at most
    ``1 / salted_share`` such groups, which bounds the broadcast size. All other groups have a single salt and
    are resolved in the second stage, so their text is shuffled only once.

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids rank last.
    Duplicate rows each count towards the group size, and exactly one row per group is kept. Empty input
    produces empty output.
    """

    id_col: str = "doc_id"
    text_col: str = "text"
    normalise: Callable[[Column], Column] = ascii_lower
    digest: Callable[[Column], Column] = sha256
    salts: int = 64
    salted_share: float = 1e-5

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``digest``. Reads only id and text."""
        return self._decide(docs).select(
            F.col("document.id").alias(self.id_col),
            "keep_id",
            "group_size",
            "kept",
            "digest",
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop duplicates, leaving all columns of the remaining rows unchanged."""
        return filter_documents_by_key(
            docs, self._key(), self._decide(docs).filter("kept")
        )

    def _key(self) -> Column:
        return document_key(self.id_col, text_or_empty(self.text_col))

    def _decide(self, docs: DataFrame) -> DataFrame:
        merged = checkpoint_to_table(self._merge_salted(docs))
        candidates = merged.filter(
            F.col("won") & F.col("salt").isNotNull()
        ).withColumnRenamed("winner", "document")
        window_cols = _dedup_window_columns(F.col("size"), "digest", "content")
        overall = candidates.select(
            "digest",
            "salt",
            F.col("document").alias("winner"),
            *[value.alias(f"overall_{name}") for name, value in window_cols.items()],
        )
        resolved = merged.drop("content").join(
            overall, ["digest", "salt", "winner"], "left"
        )
        return resolved.select(
            "*", F.posexplode("members").alias("place", "document")
        ).select(
            "document",
            F.coalesce("overall_winner", "winner")["id"].alias("keep_id"),
            F.coalesce("overall_size", "size").alias("group_size"),
            (
                F.col("won")
                & F.coalesce("overall_won", F.lit(True))
                & (F.col("place") == 0)
            ).alias("kept"),
            "digest",
        )

    def _merge_salted(self, docs: DataFrame) -> DataFrame:
        """Run the first two stages. Only the top-ranked row of each salted group retains its content."""
        ship_package(docs.sparkSession)
        rows = docs.select(
            self._key().alias("document"),
            self.normalise(text_or_empty(self.text_col)).alias("content"),
        )
        digest = self.digest(F.col("content")).alias("digest")
        hot_keys = (
            rows.groupBy(digest)
            .count()
            .filter(F.col("count") > max(1.0, self.salted_share * docs.count()))
        )
        partials = rows.mapInArrow(
            _preaggregate_batches,
            rows.withColumn("members", F.array("document")).schema.toNullable(),
        )
        partials = partials.select("*", digest).join(
            F.broadcast(hot_keys), "digest", "left"
        )
        salted = partials.withColumn(
            "salt",
            F.when(F.col("count").isNotNull(), F.spark_partition_id() % self.salts),
        )
        merged = salted.withColumns(
            _dedup_window_columns(F.size("members"), "digest", "salt", "content")
        )
        candidate_content = F.when(
            F.col("won") & F.col("salt").isNotNull(), F.col("content")
        )
        return merged.select(
            "digest",
            "salt",
            "members",
            "winner",
            "size",
            "won",
            candidate_content.alias("content"),
        )
