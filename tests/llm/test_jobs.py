"""Test the jobs and pipeline with production settings on the sample corpus with injected nulls."""

import html
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from riskloom.llm import jobs, jobs_sql
from riskloom.llm.pieces import default_model
from tests.llm.corpus import replace_words, generate_text, table, with_clashing_columns
from tests.support import assert_matches_sql

pytestmark = pytest.mark.jobs


@pytest.fixture(scope="module")
def corpus_dir(small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    rng = np.random.default_rng(0)
    for name in ("documents", "labels", "pages"):
        source = pq.read_table(f"{small_dir}/{name}.parquet")
        columns_with_nulls = [
            pc.if_else(rng.random(len(source)) < 0.02, None, values)
            for values in source.columns[1:]
        ]
        pq.write_table(
            pa.table([source.column(0), *columns_with_nulls], source.column_names),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def join_with_input(result_df, corpus_dir, table_name, join_key="doc_id"):
    return result_df.toPandas().merge(
        pd.read_parquet(f"{corpus_dir}/{table_name}.parquet"),
        on=join_key,
        suffixes=("", "_given"),
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.exact_duplicate_groups, jobs_sql.EXACT_DUPLICATE_GROUPS),
        (jobs.url_verdicts, jobs_sql.URL_VERDICTS),
        (jobs.boilerplate_free_texts, jobs_sql.BOILERPLATE_FREE_TEXTS),
    ],
    ids=["exact duplicates", "URL verdicts", "boilerplate"],
)
def test_job_matches_reference_sql(spark, corpus_dir, job, sql):
    assert_matches_sql(job(spark, corpus_dir), sql, corpus_dir)


def test_quality_prediction_accuracy_on_held_out_labels(spark, corpus_dir):
    scored = join_with_input(
        jobs.quality_scores(spark, corpus_dir), corpus_dir, "labels"
    ).query("held_out and quality >= 0")
    assert len(scored) > 50 and (scored.predicted == scored.quality).mean() >= 0.97
    assert (scored.predicted == (scored.score >= 0.3)).all()


def test_language_prediction_accuracy_on_held_out_documents(spark, corpus_dir):
    predictions = join_with_input(
        jobs.document_languages(spark, corpus_dir), corpus_dir, "documents"
    )
    holdout = predictions[
        predictions.held_out & predictions.lang.notna() & predictions.text.notna()
    ]
    assert len(holdout) > 250 and (holdout.lang_pred == holdout.lang).mean() >= 0.95
    assert set(predictions[predictions.text.isna()].lang_pred) == {"und"}


def test_quality_rules_keep_most_high_quality_documents(spark, corpus_dir):
    results = join_with_input(
        jobs.quality_rule_verdicts(spark, corpus_dir), corpus_dir, "labels"
    )
    assert (
        not (results.kept & results.base_failed).any()
        and results.n_removed_lines.sum() > 0
    )
    assert results.query("quality == 1 and not base_failed").kept.mean() >= 0.98


def test_source_mix_approximately_preserves_total_word_count(spark, corpus_dir):
    mix = jobs.source_mix(spark, corpus_dir).toPandas()
    source_stats = mix.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert (
        source_stats.target.sum() == pytest.approx(mix["size"].sum())
        and (mix.taken <= 3 * mix["size"]).all()
    )
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_sentencepiece_decodes_every_encoding(spark, corpus_dir):
    encoded = join_with_input(
        jobs.piece_encodings(spark, corpus_dir), corpus_dir, "documents"
    ).dropna(subset="text")
    tokenizer = SentencePieceProcessor(model_file=default_model())
    decoded = [tokenizer.decode(list(map(int, ids))) for ids in encoded.piece_ids]
    assert decoded == encoded.text.tolist() and encoded.lossless.all()


def test_extracted_page_text_matches_article_content(spark, corpus_dir):
    for page in join_with_input(
        jobs.page_texts(spark, corpus_dir), corpus_dir, "pages", "page_id"
    ).itertuples():
        article = (
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
            if page.html
            else ""
        )
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        assert page.text == "\n".join(filter(None, blocks)) and page.n_chars == len(
            page.text
        )


def test_pipeline_applies_every_stage(spark, tmp_path):
    high_quality = [
        (n, generate_text(n, 200), ["a", "a", "a", "b", None][n % 5]) for n in range(60)
    ]
    # Synthetic spam, plus exact and near duplicates of high-quality documents.
    spam = [(100 + n, generate_text(n).replace(" ", "$$$ "), "a") for n in range(20)]
    duplicates = [
        (200, generate_text(0, 200), "a"),
        (201, replace_words(generate_text(1, 200), {9}, "x"), "b"),
        high_quality[2],
    ]
    edge_cases = [
        (300, None, "a"),
        (301, "", "a"),
        (None, generate_text("no id", 200), "a"),
        (302, generate_text("long", 20_000), "b"),
    ]
    docs_df = with_clashing_columns(
        table(spark, high_quality + spam + duplicates + edge_cases),
        "score",
        "document",
        "plan",
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels = {"doc_id": [*range(30), *range(100, 115)], "quality": [1] * 30 + [0] * 15}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    tokenized_rows = corpus_pipeline.run(
        spark, str(tmp_path), f"{tmp_path}/tokens"
    ).collect()
    counts_by_id = Counter(row.doc_id for row in tokenized_rows)
    assert not counts_by_id.keys() & {0, 201, 300, *range(100, 120)}
    assert {counts_by_id[doc_id] for doc_id in (200, 1, 2, 5, None)} <= {2, 3} and max(
        counts_by_id.values()
    ) == 3
    assert all(
        row.lossless and (row.score, row.document, row.plan) == ("mine",) * 3
        for row in tokenized_rows
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/tokens")


def test_pipeline_handles_empty_corpus(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{corpus_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "piece_ids")
        .collect()
        == []
    )
