"""Turn raw documents into training tokens: quality filtering, deduplication, source mixing and tokenization.

Run it as ``python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``; the input contains ``documents.parquet`` and
``labels.parquet``. Each stage's output is checkpointed to Parquet and read back by the next stage, so losing an
executor only requires rerunning that executor's tasks.

Every stage processes the full text and treats null text as empty. IDs and sources may be null or duplicated, extra
columns pass through regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.exact_duplicates import ExactDuplicates
from riskloom.llm.frames import checkpoint_to_table
from riskloom.llm.jobs import TRAINING_MIX, quality_classifier, read_table
from riskloom.llm.near_duplicates import NearDuplicates
from riskloom.llm.pieces import PieceCodec
from riskloom.session import build_session
from riskloom.sources.folders import exists, new_shared_path, scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    Identical texts get the same prediction. If there are no labels, all documents are kept.
    """
    return quality_classifier(docs, read_table(spark, sf_dir, "labels")).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return ExactDuplicates().drop(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest ID in each cluster."""
    return NearDuplicates().drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of the word count.

    Duplicate rows get the same sampling decision.
    """
    return TRAINING_MIX.take(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, replacing ``text`` with ``piece_ids``, ``n_pieces`` and the ``lossless`` validation flag.

    Identical texts produce identical tokens.
    """
    return PieceCodec().encode(docs, verify=True).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, write the final output and return it as a DataFrame.

    Output is written to ``output_dir``, which must not already exist and defaults to a new directory under
    ``spark.checkpoint.dir``. Intermediate tables are deleted at the end of the run.
    """
    output_dir = output_dir or new_shared_path(spark, "tokens")
    if exists(spark, output_dir):
        raise FileExistsError(output_dir)
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for _, stage in intermediate_stages:
            docs = checkpoint_to_table(stage(spark, docs, sf_dir), scratch_dir)
        final_stage(spark, docs, sf_dir).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    print(
        f"{run(build_session(), arguments.input_folder, arguments.output_folder).count()} documents encoded"
    )
