"""Shared DataFrame utilities for the corpus operators: checkpointing, salted joins, sampling and document keys."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import column
from riskloom.sources.folders import get_shared_folder

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_ROWS_PER_SALT = 100


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(col_name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(f"{NOT_SPACE}+")).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def document_key(id_col: str, *content_cols: Column) -> Column:
    """Build an (id, content hash) key that tolerates null or duplicate ids. Rows with equal keys are duplicates."""
    return F.struct(
        column(id_col).alias("id"), F.xxhash64(*content_cols).alias("content")
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any column with the same name."""
    name = unique_column_name(df, "fields")
    packed = df.withColumn(name, struct)
    return packed.withColumns(
        {field: F.col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def filter_documents_by_key(
    docs: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one row of ``docs`` per key in the ``document`` column of ``keys_df``, shuffling ``docs`` only once."""
    key_col = unique_column_name(docs, "document")
    # Stored keys are nullable. An implicit cast in the join would hide the partitioning and force a second shuffle.
    deduped = docs.withColumn(
        key_col, key.cast(keys_df.schema["document"].dataType)
    ).dropDuplicates([key_col])
    return deduped.join(
        keys_df.select(F.col("document").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def checkpoint_to_table(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise ``df`` as a new Parquet table that survives executor loss, and clean up its shuffle files.

    The table is written under ``folder``, which defaults to ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    path = f"{folder or get_shared_folder(spark)}/table-{uuid4().hex}"
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def salting_threshold(spark: SparkSession, n_rows: int) -> int:
    """Return the row count above which a key is salted: the mean rows per shuffle partition, with a lower bound."""
    return max(math.ceil(n_rows / shuffle_partitions(spark)), _MIN_ROWS_PER_SALT)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: Column,
    total_rows: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, salting skewed keys across several tasks.

    The ``n_rows`` column of ``lookup_df`` holds each key's row count in ``df``; passing ``total_rows`` saves a
    scan. Keys above the salting threshold are salted by the hash of ``salt_by``. There are fewer such keys than
    shuffle partitions, which bounds the broadcast of their salt counts.
    """
    total_rows = (
        (lookup_df.agg(F.sum("n_rows")).first()[0] or 0)
        if total_rows is None
        else total_rows
    )
    threshold = salting_threshold(df.sparkSession, total_rows)
    n_salts = F.greatest(F.ceil(F.col("n_rows") / threshold), F.lit(1))
    hot_keys = lookup_df.filter(F.col("n_rows") > threshold).select(
        join_key, n_salts.alias("salt")
    )
    salted = df.join(F.broadcast(hot_keys), join_key, "left")
    salted = salted.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.coalesce("salt", F.lit(1)))
    )
    replicated = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [join_key, "salt"]).drop("salt")


def sample_per_class(
    df: DataFrame, label_col: str, sample_hash: Column, limit: int
) -> DataFrame:
    """Sample the ``limit`` rows per class with the smallest 64-bit ``sample_hash``, keeping one row per hash.

    Rows are prefiltered by a hash threshold, so only about ``limit`` rows per class are shuffled. Class sizes
    are broadcast, so the caller must ensure that the number of classes is small.
    """
    hashed = df.withColumn("draw", sample_hash)
    class_sizes = hashed.groupBy(label_col).agg(
        F.approx_count_distinct("draw").alias("class_size")
    )
    is_candidate = (F.col("draw") / 2.0**64 + 0.5) * F.col(
        "class_size"
    ) <= 1.5 * limit + 100
    candidates = (
        hashed.join(F.broadcast(class_sizes), label_col)
        .filter(is_candidate)
        .dropDuplicates([label_col, "draw"])
    )
    rank = F.row_number().over(Window.partitionBy(label_col).orderBy("draw"))
    return (
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= limit)
        .select(*df.columns, "draw")
    )
