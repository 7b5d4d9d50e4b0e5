"""Document quality scoring with gradient-boosted trees trained on full-text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import column
from riskloom.llm.flat_trees import FlatTrees, HistogramBoosting
from riskloom.llm.frames import sample_per_class, checkpoint_to_table, text_or_empty
from riskloom.llm.text_statistics import TextCounts
from riskloom.llm.words import chunk_slices, from_blobs, to_blobs
from riskloom.session import ship_package
from riskloom.sources.folders import scratch_folder

THRESHOLD = 0.3


def _features(texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [TextCounts(texts[chunk]).features() for chunk in chunk_slices(texts)]
    )


def _packed_features(texts: pa.Array) -> pa.Array:
    matrix = _features(texts)
    return to_blobs(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


@dataclass(frozen=True)
class QualityClassifier:
    """Fitted quality model. A score depends only on the text, which is never truncated.

    Scoring requires no shuffle. Null is scored as an empty string, and identical texts get identical scores.
    """

    trees: FlatTrees
    threshold: float = THRESHOLD

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 at or above the threshold, else 0).

        Existing columns with these names are overwritten.
        """
        scored = docs.withColumn("score", self._probability(docs, text_col))
        return scored.withColumn(
            "predicted", (F.col("score") >= self.threshold).cast("int")
        )

    def keep_good(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter to rows scoring at or above the threshold, leaving the columns unchanged."""
        return docs.filter(self._probability(docs, text_col) >= self.threshold)

    def _probability(self, docs: DataFrame, text_col: str) -> Column:
        ship_package(docs.sparkSession)

        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.trees.probabilities(_features(texts)))

        return F.arrow_udf(predict_quality, "double")(text_or_empty(text_col))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows_per_label: int = 50_000,
    learner: HistogramBoosting = HistogramBoosting(),
    threshold: float = THRESHOLD,
) -> QualityClassifier:
    """Train a classifier on the documents labelled 0 or 1 in ``labels``.

    At most ``max_rows_per_label`` documents per label are sampled by hash and reweighted to the original class
    distribution. Only their features are collected to the driver, not their texts. Null ids and null labels are
    ignored, duplicate rows count once, and a document with both labels counts towards both classes. With no
    training data, every score is 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    doc_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter(F.col("label").isin(0, 1))
        .distinct()
        .join(texts.select("id").distinct(), "id", "left_semi")
    )
    with scratch_folder(spark) as scratch_dir:
        doc_labels = checkpoint_to_table(doc_labels, scratch_dir)
        class_counts = dict(doc_labels.groupBy("label").count().collect())
        sampled_labels = sample_per_class(
            doc_labels, "label", F.xxhash64("id"), max_rows_per_label
        )
        features = texts.join(F.broadcast(sampled_labels), "id").select(
            "label",
            F.xxhash64("id", "text").alias("document"),
            F.arrow_udf(_packed_features, "binary")("text").alias("features"),
        )
        # One id can map to many texts, so apply the per-label limit again after the join.
        sample = sample_per_class(
            checkpoint_to_table(features, scratch_dir),
            "label",
            F.col("document"),
            max_rows_per_label,
        )
        sample = sample.toArrow().sort_by(
            [("label", "ascending"), ("draw", "ascending")]
        )
    y_train = sample["label"].to_numpy()
    class_weights = np.array(
        [class_counts.get(0, 0), class_counts.get(1, 0)]
    ) / np.bincount(y_train, minlength=2).clip(1)
    x_train = from_blobs(sample["features"], np.float32)[0].reshape(
        -1, _features(pa.array([""])).shape[1]
    )
    return QualityClassifier(
        learner.fit(x_train, y_train, class_weights[y_train]), threshold
    )
