"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Exact duplicates are collapsed into one node, and a TF-IDF vector is computed for each node.
2. Consistent weighted samples are split into LSH bands, and nodes that match in a band share a bucket.
3. Every member of a bucket is verified against its pivot, the lowest-weight member. This takes linear time and
   resolves a group of close duplicates of any size.
4. If a bucket's non-pivot members still span several clusters, those outside the largest cluster are verified
   against all members. No link within a bucket is missed, and bucket sizes are not capped.

Clusters are the connected components of the verified links. Only step 4 can be superlinear, which happens when
many texts share a band and consist of shingles found in other texts, but are not similar to each other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.frames import (
    document_key,
    filter_documents_by_key,
    salted_join,
    checkpoint_to_table,
    text_or_empty,
)
from riskloom.llm.shingle_weights import ShingleWeights, text_digest
from riskloom.llm.verification import verified_links
from riskloom.llm.weighted_minhash import WeightedMinHash
from riskloom.session import ship_package
from riskloom.sources.folders import scratch_folder

# Accept a similarity exactly at the threshold despite floating-point rounding.
_TOLERANCE = 1e-7


def _min_document_by_id(document_col: str) -> Column:
    """Return an aggregate that selects the document with the smallest id, ordering null ids last."""
    return F.min_by(
        document_col, F.struct(F.col(document_col)["id"].isNull(), document_col)
    )


def _with_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component``: the lowest-weight pivot linked to each node, or the node itself if there is none."""
    min_pivots = links.groupBy("node").agg(F.min("component").alias("component"))
    return members.join(min_pivots, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


@dataclass(frozen=True)
class NearDuplicates:
    """Clusters texts by linking pairs whose weighted Jaccard similarity is at least ``threshold``.

    Each cluster's representative is the document with the smallest id, ordering null ids last. Texts are shingled
    without truncation. Null texts are treated as empty, and texts without words match only exact duplicates.
    Duplicate rows each count as a member. Empty input returns an empty DataFrame. ``tile_size`` limits the number
    of shingles held by each verification task and does not affect the result.
    """

    threshold: float = 0.8
    weights: ShingleWeights = ShingleWeights()
    minhash: WeightedMinHash = WeightedMinHash()
    tile_size: int = 250_000
    id_col: str = "doc_id"
    text_col: str = "text"

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``class_id`` (its cluster representative's id), ``class_size`` and ``kept`` flag.

        Duplicate rows of a representative are all marked as kept. Only the id and text columns are read.
        """
        doc_digests = checkpoint_to_table(self._rows(docs))
        assignments = self._classify(docs, doc_digests).drop("document")
        return salted_join(
            doc_digests, assignments, "digest", F.col("document")
        ).select(
            F.col("document.id").alias(self.id_col),
            F.col("representative.id").alias("class_id"),
            "class_size",
            (F.col("document") == F.col("representative")).alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping exactly one row per cluster with all columns unchanged."""
        assignments = self._classify(docs, self._rows(docs))
        return filter_documents_by_key(
            docs,
            self._key(),
            assignments.filter(F.col("document") == F.col("representative")),
        )

    def _key(self) -> Column:
        return document_key(self.id_col, text_or_empty(self.text_col))

    def _rows(self, docs: DataFrame) -> DataFrame:
        text = text_or_empty(self.text_col)
        return docs.select(self._key(), text_digest(text), F.octet_length(text)).toDF(
            "document", "digest", "n_bytes"
        )

    def _classify(self, docs: DataFrame, doc_digests: DataFrame) -> DataFrame:
        """Return each distinct text's lowest-id ``document``, ``n_rows``, cluster representative and cluster size."""
        ship_package(docs.sparkSession)
        with scratch_folder(docs.sparkSession) as scratch:
            distinct_texts = doc_digests.groupBy("digest").agg(
                _min_document_by_id("document").alias("document"),
                F.count("*").alias("n_rows"),
                F.max("n_bytes").alias("n_bytes"),
            )
            distinct_texts = checkpoint_to_table(distinct_texts, scratch)
            components = self._components(
                checkpoint_to_table(self._vectors(docs, distinct_texts), scratch),
                scratch,
            )
            members = components.select("node.digest", "component")
            clusters = (
                members.join(distinct_texts, "digest")
                .groupBy("component")
                .agg(
                    _min_document_by_id("document").alias("representative"),
                    F.sum("n_rows").alias("class_size"),
                    F.count("*").alias("n_rows"),
                )
            )
            members = salted_join(
                members, clusters, "component", F.col("digest"), members.count()
            ).drop("n_rows")
            return checkpoint_to_table(
                distinct_texts.join(members, "digest", "left").select(
                    "digest",
                    "document",
                    "n_rows",
                    F.coalesce("representative", "document").alias("representative"),
                    F.coalesce("class_size", "n_rows").alias("class_size"),
                )
            )

    def _vectors(self, docs: DataFrame, distinct_texts: DataFrame) -> DataFrame:
        """Compute TF-IDF vectors for the texts that could have a near duplicate. Nodes sort by weight.

        A text's shared weight is an upper bound on its overlap with any other text. This prunes, with no false
        negatives, texts whose shared fraction is below the threshold and candidates whose weight exceeds a
        text's ``reach``.
        """
        threshold = self.threshold - _TOLERANCE
        n_texts, n_bytes = distinct_texts.agg(F.count("*"), F.sum("n_bytes")).first()
        texts = docs.select(text_or_empty(self.text_col).alias("text"))
        return self.weights.vectors(
            texts, n_texts, n_bytes or 0, min_shared=threshold
        ).select(
            F.struct("weight", "digest").alias("node"),
            (F.col("shared_weight") * (1 + 1 / threshold) - F.col("weight")).alias(
                "reach"
            ),
            "n_shingles",
            "shingles",
            "weights",
        )

    def _components(self, vectors: DataFrame, scratch: str) -> DataFrame:
        def verify(tasks: DataFrame) -> DataFrame:
            return verified_links(
                tasks, vectors, self.threshold - _TOLERANCE, self.tile_size
            )

        candidates = checkpoint_to_table(self._followers(vectors, scratch), scratch)
        links = checkpoint_to_table(
            verify(checkpoint_to_table(_pivot_tasks(candidates), scratch)), scratch
        )
        remaining_tasks = checkpoint_to_table(
            _cross_component_tasks(_with_components(candidates, links), scratch),
            scratch,
        )
        return connected_components(links.union(verify(remaining_tasks)), scratch)

    def _followers(self, vectors: DataFrame, scratch: str) -> DataFrame:
        """Return the non-pivot candidates in each LSH bucket, along with the bucket's ``pivot``.

        The pivot has the lowest weight, so a member whose ``reach`` is below it can match no member and is pruned.
        """
        buckets_udf = F.arrow_udf(
            lambda shingles, weights: self.minhash.buckets(shingles, weights),
            "array<long>",
        )
        bucketed = vectors.select(
            "node",
            "reach",
            "n_shingles",
            buckets_udf("shingles", "weights").alias("bucket"),
        )
        members = checkpoint_to_table(bucketed, scratch).withColumn(
            "bucket", F.explode("bucket")
        )
        buckets = members.groupBy("bucket").agg(
            F.min(F.struct("node", "n_shingles")).alias("pivot"),
            F.count("*").alias("n_rows"),
        )
        members = salted_join(
            members,
            checkpoint_to_table(buckets.filter("n_rows > 1"), scratch),
            "bucket",
            F.col("node"),
        )
        is_candidate = (F.col("node") != F.col("pivot.node")) & (
            F.col("reach") >= F.col("pivot.node.weight")
        )
        return members.filter(is_candidate).select(
            "bucket", "pivot", "node", "n_shingles"
        )


def _pivot_tasks(candidates: DataFrame) -> DataFrame:
    """Build one verification group per pivot, comparing it with its candidates, deduplicated across bands."""
    endpoints = F.inline(F.array(F.struct("node", "n_shingles"), "pivot"))
    tasks = candidates.select(F.col("pivot.node").alias("group"), endpoints).distinct()
    return tasks.withColumns(
        {"component": F.col("node"), "is_probe": F.col("node") == F.col("group")}
    )


def _cross_component_tasks(candidates: DataFrame, scratch: str) -> DataFrame:
    """Build verification tasks for buckets whose candidates span several components.

    Buckets are grouped by their largest component, and candidates outside it are marked as probes.
    """
    mixed_buckets = (
        candidates.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.sum("count").alias("n_rows"),
        )
        .filter(F.col("largest.count") < F.col("n_rows"))
        .select("bucket", F.col("largest.component").alias("group"), "n_rows")
    )
    tasks = salted_join(
        candidates, checkpoint_to_table(mixed_buckets, scratch), "bucket", F.col("node")
    )
    tasks = tasks.select("group", "node", "component", "n_shingles").distinct()
    return tasks.withColumn("is_probe", F.col("component") != F.col("group"))
