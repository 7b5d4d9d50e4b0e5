"""Jobs that run the corpus operators on a folder of Parquet tables.

The input tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and ``pages`` (page_id,
url, html). Each job takes ``(spark, data_dir)``, reads its tables in full and returns one row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.exact_duplicates import ExactDuplicates
from riskloom.llm.html_text import MainTextExtractor
from riskloom.llm.language_id import fit_language_identifier
from riskloom.llm.line_dedup import CrossSiteLineDeduplicator
from riskloom.llm.mixing import SourceMix, cyclic_weights
from riskloom.llm.near_duplicates import NearDuplicates
from riskloom.llm.pieces import PieceCodec
from riskloom.llm.quality_classifier import QualityClassifier, fit_quality_classifier
from riskloom.llm.quality_rules import COUNT_FIELDS, QualityRules
from riskloom.llm.url_filter import apply_url_rules, rule_table

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Source weights cycle through 5, 2 and 1. The word budget equals the corpus size, with at most three epochs per source.
TRAINING_MIX = SourceMix(cyclic_weights(5, 2, 1), budgets=(1.0,), max_epochs=3)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a single file or a folder of part files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``n_folds`` equals ``fold``, or null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Fit the quality classifier on 80% of the labels, holding out the rest for evaluation."""
    return fit_quality_classifier(docs, labels.filter(~_in_fold(0, 5)))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using weighted MinHash over TF-IDF shingles."""
    return NearDuplicates().classes(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with boosted trees and flag the documents in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_classifier(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest crawl policy rule that matches its URL."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), rule_table(spark, URL_RULES)
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's length, repetition, and content remaining after removing per-source boilerplate lines."""
    verdicts = QualityRules().judge(read_table(spark, data_dir, "documents"))
    return verdicts.select(
        "doc_id",
        *COUNT_FIELDS,
        "base_failed",
        "kept",
        "depleted",
        "n_removed_lines",
        "n_kept_chars",
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with merge dropout, and check that the encoding round-trips."""
    encoded = PieceCodec().encode(read_table(spark, data_dir, "documents"), verify=True)
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and any spans in other languages, holding out a third from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = fit_language_identifier(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix, including repeats."""
    allocations = TRAINING_MIX.allot(read_table(spark, data_dir, "documents"))
    copies = F.col("copies")[0]
    target = F.col("targets")[0].alias("target")
    sampled_words = (copies * F.col("size")).alias("taken")
    return allocations.select(
        "doc_id",
        "size",
        "source_size",
        target,
        sampled_words,
        "source",
        copies.alias("copies"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring ASCII case."""
    groups = ExactDuplicates().groups(read_table(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in five or more sources from each document's text."""
    cleaned = CrossSiteLineDeduplicator().remove(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.select("doc_id", "text", "n_removed_lines", "n_removed_chars")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text by removing its site's template."""
    texts = MainTextExtractor().extract(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_template_blocks"
    )
