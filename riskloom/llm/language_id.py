"""Word-level language identification, aggregated into a language prediction for each document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import column
from riskloom.llm.crf import WordCrf, normalise_words
from riskloom.llm.frames import (
    NOT_SPACE,
    sample_per_class,
    checkpoint_to_table,
    text_or_empty,
    expand_struct,
)
from riskloom.llm.words import TokenisedTexts, chunk_slices, lengths_to_offsets
from riskloom.session import ship_package
from riskloom.sources.folders import scratch_folder

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, first_word: long, n_words: long>>"
_LABELLED_BYTES = 16 << 20

_SPAN_WORDS = 12
_TRAINING_WORD_PATTERN = f"{NOT_SPACE}{{1,64}}"
_SPANS_PER_SEQUENCE = 4
_SPANS_PER_BATCH = 256
_LEXICON_WORDS = 500
_LEXICON_MIN_COUNT = 3


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language identifier backed by a conditional random field (CRF) with ``languages`` as its labels."""

    languages: tuple[str, ...]
    crf: WordCrf

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the predicted language ``lang_pred``, its ``score`` and the monolingual word ``spans`` to each row.

        Overwrites existing columns with these names and requires no shuffle. Every word is labelled, with no
        truncation. The score is the expected fraction of letter-containing words in the predicted language;
        ties go to the language that sorts first. Null texts and texts without letters get ``und``, a score of 0
        and no spans. Identical texts get identical results, and empty input returns an empty DataFrame.
        """
        ship_package(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        chunk_bytes = _LABELLED_BYTES // max(len(self.languages), 4)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def identify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    broadcast_model.value.identify(texts[chunk])
                    for chunk in chunk_slices(texts, chunk_bytes)
                ]
            )

        return expand_struct(docs, identify(F.make_valid_utf8(text_or_empty(text_col))))

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language, score and spans for a batch of texts."""
        words = TokenisedTexts.words(texts)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        marginals = self.crf.marginals(words)
        has_letter = pc.match_substring_regex(
            words.vocabulary, _LETTER_PATTERN
        ).to_numpy(zero_copy_only=False)[words.codes]
        n_letter_words = words.total(has_letter)
        scores = np.array(
            [words.total(probs * has_letter) for probs in marginals.T]
        ) / n_letter_words.clip(1)
        doc_labels = np.where(
            n_letter_words > 0, scores.argmax(axis=0), len(self.languages)
        )

        word_labels = marginals.argmax(axis=1)
        text_offsets = lengths_to_offsets(words.counts)
        starts = np.flatnonzero(
            np.diff(words.owners * len(lang_names) + word_labels, prepend=-1)
        )
        lengths = np.diff(starts, append=len(word_labels))
        text_has_letter = n_letter_words[words.owners[starts]] > 0
        starts = starts[text_has_letter]
        lengths = lengths[text_has_letter]
        fields = [
            lang_names.take(word_labels[starts]),
            starts - text_offsets[words.owners[starts]],
            lengths,
        ]
        spans = pa.StructArray.from_arrays(fields, ["lang", "first_word", "n_words"])
        spans = pa.ListArray.from_arrays(np.searchsorted(starts, text_offsets), spans)
        fields = [lang_names.take(doc_labels), scores.max(axis=0).clip(0, 1), spans]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "spans"])


def fit_language_identifier(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_documents: int = 2_000,
    max_spans: int = 4_000,
    epochs: int = 4,
    learning_rate: float = 0.1,
    l2: float = 0.01,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a language identifier on labelled monolingual documents.

    The training sample is bounded: for each language, up to ``max_documents`` distinct texts are sampled by hash
    and split in full into twelve-word spans, of which up to ``max_spans`` are sampled. Spans from all languages
    are concatenated into code-switched sequences so that the model also learns transitions. Rows with a null
    language or no letters are ignored. If no training data remains, the model always predicts ``und``.
    """
    spans = _sample_spans(docs, text_col, lang_col, max_documents, max_spans, seed)
    languages = tuple(sorted(spans["lang"].unique().to_pylist())) or (UNDETERMINED,)
    texts = spans["text"].combine_chunks().cast(pa.string())
    labels = pc.index_in(spans["lang"], pa.array(languages)).to_numpy()
    crf = WordCrf.untrained(
        *_build_lexicons(TokenisedTexts.words(texts), labels, len(languages))
    )
    order = np.random.default_rng(seed).permutation(len(labels))
    batches = (
        order[start : start + _SPANS_PER_BATCH]
        for start in range(0, len(order), _SPANS_PER_BATCH)
    )
    crf.train(
        [_concatenate_spans(texts.take(batch), labels[batch]) for batch in batches],
        epochs,
        learning_rate,
        l2,
    )
    return LanguageIdentifier(languages, crf)


def _sample_spans(
    docs: DataFrame,
    text_col: str,
    lang_col: str,
    max_documents: int,
    max_spans: int,
    seed: int,
) -> pa.Table:
    labelled_docs = docs.select(
        column(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    labelled_docs = labelled_docs.filter(F.col("lang").isNotNull())
    if labelled_docs.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    sample_hash = F.xxhash64(F.lit(seed), "text")
    has_letter = F.col("text").rlike(_LETTER_PATTERN)
    with scratch_folder(docs.sparkSession) as scratch:
        sampled_docs = sample_per_class(
            labelled_docs.filter(has_letter), "lang", sample_hash, max_documents
        )
        words = F.regexp_extract_all(
            F.make_valid_utf8("text"), F.lit(_TRAINING_WORD_PATTERN), 0
        )
        sampled_docs = checkpoint_to_table(
            sampled_docs.select("lang", words.alias("words")), scratch
        )
        starts = F.sequence(F.lit(1), F.size("words"), F.lit(_SPAN_WORDS))
        span_texts = F.transform(
            starts,
            lambda start: F.array_join(F.slice("words", start, _SPAN_WORDS), " "),
        )
        spans = sampled_docs.select("lang", F.explode(span_texts).alias("text")).filter(
            has_letter
        )
        sample = sample_per_class(spans, "lang", sample_hash, max_spans).toArrow()
    return sample.sort_by([("lang", "ascending"), ("draw", "ascending")])


def _build_lexicons(
    words: TokenisedTexts, labels: np.ndarray, n_languages: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the most frequent words of each language and a word-by-language membership matrix."""
    normalised = normalise_words(words.vocabulary).dictionary_encode()
    flat_indices = (
        normalised.indices.to_numpy()[words.codes].astype(np.int64) * n_languages
        + labels[words.owners]
    )
    counts = np.bincount(
        flat_indices, minlength=len(normalised.dictionary) * n_languages
    ).reshape(-1, n_languages)
    counts[pc.binary_length(normalised.dictionary).to_numpy() == 0] = 0
    ranks = np.argsort(-counts, axis=0, kind="stable").argsort(axis=0)
    in_lexicon = (ranks < _LEXICON_WORDS) & (counts >= _LEXICON_MIN_COUNT)
    word_indices = np.flatnonzero(in_lexicon.any(axis=1))
    return normalised.dictionary.take(word_indices), in_lexicon[word_indices]


def _concatenate_spans(
    spans: pa.Array, labels: np.ndarray
) -> tuple[TokenisedTexts, np.ndarray]:
    """Concatenate consecutive spans into sequences and label each word with its span's language."""
    words = TokenisedTexts.words(spans)
    sequence_ids = words.owners // _SPANS_PER_SEQUENCE
    return (
        TokenisedTexts(
            words.vocabulary, words.codes, sequence_ids, np.bincount(sequence_ids)
        ),
        labels[words.owners],
    )
