"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Texts are hash-partitioned into blocks of roughly equal size. Each block pre-aggregates its shingle counts and
shuffles them to buckets by shingle hash; each bucket sums the counts and returns the totals in request order.
A passage that appears in a billion texts therefore costs one entry per block, and entries are shuffled as
packed arrays rather than as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import shuffle_partitions
from riskloom.llm.words import TokenisedTexts, from_blobs, lengths_to_offsets, to_blobs

_MIN_BLOCK_BYTES = 256 << 10
_VECTOR_SCHEMA = "digest binary, weight double, shared_weight double, n_shingles long, shingles binary, weights binary"

# The bucket id stands in for the high bits of a hash, so only the low six bytes are shuffled.
_HASH_PARTS_DTYPE = np.dtype([("low", "V6"), ("high", "V2")])


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _distinct_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"text": batch["text"].unique()})


class _Shingles:
    """Sparse shingle counts for one block.

    ``distinct`` holds the sorted unique hashes. Each (text, shingle) pair has an entry in ``owners`` (text index),
    ``codes`` (index into ``distinct``) and ``counts`` (term frequency).
    """

    def __init__(self, block: pa.Table, width: int):
        words = TokenisedTexts.words(block["text"].combine_chunks())
        lowercase_vocab = (
            pc.utf8_lower(words.vocabulary)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercase_vocab),
            np.uint64,
            len(lowercase_vocab),
        )
        is_shingle_start = (
            words.remaining() >= np.minimum(words.counts, width)[words.owners]
        )
        self.distinct, codes = np.unique(
            words.windows(hashes, width)[is_shingle_start], return_inverse=True
        )
        pairs, self.counts = np.unique(
            words.owners[is_shingle_start] << 32 | codes, return_counts=True
        )
        self.owners = pairs >> 32
        self.codes = pairs & 0xFFFFFFFF


def _aggregate_shingle_counts(asked: pa.Table) -> pa.Table:
    """Return the corpus-wide document frequencies of the hashes each block sent to this bucket."""
    low_bytes, offsets = from_blobs(asked["hashes"], _HASH_PARTS_DTYPE["low"])
    hashes = np.zeros(len(low_bytes), _HASH_PARTS_DTYPE)
    hashes["low"] = low_bytes
    codes = pd.factorize(hashes.view("<u8"))[0]
    totals = np.bincount(codes, _unpack_counts(asked, offsets)).astype(np.int64)[codes]
    return pa.table(
        {
            "block": asked["block"],
            "bucket": asked["bucket"],
            **_pack_counts(totals, offsets),
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Sparse-encode each segment as indices (``places``) and ``counts``. Most counts are 1, so those are omitted."""
    indices = np.flatnonzero(counts > 1)
    sparse_offsets = np.searchsorted(indices, offsets)
    local_indices = indices - np.repeat(offsets[:-1], np.diff(sparse_offsets))
    return {
        "places": to_blobs(local_indices.astype(np.int32), sparse_offsets),
        "counts": to_blobs(counts[indices], sparse_offsets),
    }


def _unpack_counts(packed: pa.Table, offsets: np.ndarray) -> np.ndarray:
    local_indices, sparse_offsets = from_blobs(packed["places"], np.int32)
    counts = np.ones(offsets[-1], np.int64)
    counts[local_indices + np.repeat(offsets[:-1], np.diff(sparse_offsets))] = (
        from_blobs(packed["counts"], np.int64)[0]
    )
    return counts


def _bucket_offsets(
    hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted hashes and return the ids and offsets of the non-empty buckets."""
    buckets, sizes = np.unique(
        (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32),
        return_counts=True,
    )
    return buckets.astype(np.int64), lengths_to_offsets(sizes)


@dataclass(frozen=True)
class ShingleWeights:
    """TF-IDF weighting for shingles of ``width`` lowercased words.

    A text with fewer words yields a single shingle. A shingle found in a fraction ``s`` of the distinct texts has
    an IDF of ``1 + ln((1 + smoothing) / (s + smoothing))``. Smoothing by a fraction makes the weights independent
    of corpus size, and stops a cluster of near-duplicates from driving the weight of its shared text towards
    zero. ``block_bytes`` bounds per-task memory and does not affect the result.
    """

    width: int = 5
    smoothing: float = 0.01
    block_bytes: int = 4 << 20

    def inverse_frequency(self, doc_fraction: np.ndarray) -> np.ndarray:
        """Return the smoothed IDF of a shingle that appears in the given fraction of texts."""
        return 1 + np.log((1 + self.smoothing) / (doc_fraction + self.smoothing))

    def vectors(
        self, texts: DataFrame, n_texts: int, n_bytes: int, min_shared: float = 0.0
    ) -> DataFrame:
        """Compute the TF-IDF vector of each distinct, non-blank ``text``.

        ``n_texts`` and ``n_bytes`` are the count and total size of the distinct texts.

        ``shingles`` and ``weights`` hold packed 64-bit hashes and 32-bit floats. ``weight`` is the total weight,
        and ``shared_weight`` is the weight of the shingles that also appear in another text. Texts whose ratio of
        shared to total weight is below ``min_shared`` are dropped.
        """
        parallelism = min(
            shuffle_partitions(texts.sparkSession),
            math.ceil(n_bytes / _MIN_BLOCK_BYTES),
        )
        n_blocks = max(math.ceil(n_bytes / self.block_bytes), parallelism, 1)

        def count_shingles(block: pa.Table) -> pa.Table:
            shingles = _Shingles(block, self.width)
            buckets, offsets = _bucket_offsets(shingles.distinct, n_blocks)
            hashes = to_blobs(
                shingles.distinct.astype("<u8").view(_HASH_PARTS_DTYPE)["low"], offsets
            )
            keys = {
                "block": pa.repeat(block["block"][0], len(buckets)),
                "bucket": buckets,
            }
            return pa.table(
                {
                    **keys,
                    "hashes": hashes,
                    **_pack_counts(np.bincount(shingles.codes), offsets),
                }
            )

        def compute_tfidf(block: pa.Table, packed_counts: pa.Table) -> pa.Table:
            shingles = _Shingles(block, self.width)
            doc_freqs = _unpack_counts(
                packed_counts.sort_by("bucket"),
                _bucket_offsets(shingles.distinct, n_blocks)[1],
            )
            doc_freqs = doc_freqs[shingles.codes]
            weights = (
                shingles.counts * self.inverse_frequency(doc_freqs / n_texts)
            ).astype(np.float32)
            n_shingles = np.bincount(shingles.owners, minlength=len(block))
            total_weight = np.bincount(shingles.owners, weights, len(block))
            shared_weight = np.bincount(
                shingles.owners, weights * (doc_freqs > 1), len(block)
            )
            columns = {
                "digest": block["digest"],
                "weight": total_weight.astype(np.float64),
                "shared_weight": shared_weight.astype(np.float64),
                "n_shingles": n_shingles,
                "shingles": to_blobs(
                    shingles.distinct[shingles.codes], lengths_to_offsets(n_shingles)
                ),
                "weights": to_blobs(weights, lengths_to_offsets(n_shingles)),
            }
            return pa.table(columns).filter(
                (n_shingles > 0) & (shared_weight >= min_shared * total_weight)
            )

        blocks = (
            texts.mapInArrow(_distinct_in_batch, "text string")
            .select(
                text_digest(F.col("text")).alias("digest"),
                F.make_valid_utf8("text").alias("text"),
            )
            .withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks)))
            .repartition("block")
            .dropDuplicates(["block", "digest"])
        )
        counts_schema = "places binary, counts binary"
        partial_counts = blocks.groupBy("block").applyInArrow(
            count_shingles, f"block long, bucket long, hashes binary, {counts_schema}"
        )
        global_counts = partial_counts.groupBy("bucket").applyInArrow(
            _aggregate_shingle_counts, f"block long, bucket long, {counts_schema}"
        )
        return (
            blocks.groupBy("block")
            .cogroup(global_counts.groupBy("block"))
            .applyInArrow(compute_tfidf, _VECTOR_SCHEMA)
        )
