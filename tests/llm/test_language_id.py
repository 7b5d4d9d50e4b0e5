from itertools import pairwise, product

import numpy as np
import pytest

from riskloom.llm.crf import forward_backward
from riskloom.llm.language_id import fit_language_identifier
from tests.llm.corpus import SYLLABLES, generate_text, table, with_clashing_columns

# Three synthetic languages with some shared syllables.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "sch ung ein ach ber keit ü st el ne".split(),
    "cc": "ко ра ни ет ст ов ля ta".split(),
}


def generate_language_text(lang, seed, n_words=60):
    return generate_text(seed, n_words, LANGUAGES[lang])


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_language_text(lang, n, 300), lang)
        for n in range(60)
        for lang in LANGUAGES
    ]
    edge_cases = [
        (None, None, "aa"),
        (1, "12 34", "digits"),
        (2, generate_language_text("bb", 0), None),
        rows[0],
    ]
    return fit_language_identifier(
        table(spark, rows + edge_cases),
        lang_col="source",
        max_documents=40,
        max_spans=800,
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 4])
    scores = rng.normal(size=(13, 3))
    transitions = rng.normal(size=(3, 3))
    expected = np.zeros_like(scores)
    for word_indices in np.split(np.arange(13), np.cumsum(lengths)[:-1]):
        for labels in map(list, product(range(3), repeat=len(word_indices))):
            transition_score = sum(
                transitions[label_pair] for label_pair in pairwise(labels)
            )
            expected[word_indices, labels] += np.exp(
                scores[word_indices, labels].sum() + transition_score
            )
    forward, backward, _ = forward_backward(scores, lengths, transitions)
    actual = forward * backward
    assert actual / actual.sum(axis=1, keepdims=True) == pytest.approx(
        expected / expected.sum(axis=1, keepdims=True)
    )


def test_predicts_language_of_unseen_documents(spark, identifier):
    docs_df = table(
        spark,
        [
            (n, generate_language_text(lang, n, 3 + n % 20), lang)
            for n in range(1000, 1050)
            for lang in LANGUAGES
        ],
    )
    assert identifier.languages == ("aa", "bb", "cc")
    assert all(
        row.lang_pred == row.source and 0.6 < row.score <= 1
        for row in identifier.predict(docs_df).collect()
    )


def test_crf_self_transitions_score_highest(identifier):
    assert identifier.crf.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_code_switched_text_is_labelled_per_word(spark, identifier):
    text = f"{generate_language_text('bb', 'one', 5)} 1999 {generate_language_text('bb', 'two', 5)} {generate_language_text('cc', 'three', 30)} {generate_language_text('bb', 'four', 10)}"
    prediction = identifier.predict(table(spark, [(1, text)])).first()
    assert [tuple(span) for span in prediction.spans] == [
        ("bb", 0, 11),
        ("cc", 11, 30),
        ("bb", 41, 10),
    ]
    assert (prediction.lang_pred, prediction.score) == (
        "cc",
        pytest.approx(0.6, abs=0.02),
    )


def test_predict_handles_edge_case_rows(spark, identifier):
    late_switch_text = f"{generate_language_text('aa', 0, 10_000)} {generate_language_text('bb', 0, 40_000)}"
    texts = [
        None,
        "",
        " \n",
        "12 ... ́ 😀",
        late_switch_text,
        "ein" * 50_000,
        "Schung!",
        "Schung!",
    ]
    docs_df = with_clashing_columns(
        table(spark, [(None, text) for text in texts]), "score", "fields"
    )
    predictions = identifier.predict(docs_df).collect()
    assert [(row.lang_pred, row.score, row.spans) for row in predictions[:4]] == [
        ("und", 0.0, [])
    ] * 4
    assert (
        [row.lang_pred for row in predictions[4:]] == ["bb"] * 4
        and predictions[6] == predictions[7]
        and predictions[0].fields == "mine"
    )
    assert identifier.predict(table(spark, [])).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    identifier = fit_language_identifier(table(spark, []), lang_col="source")
    assert (
        identifier.predict(table(spark, [(1, "some words")])).first().lang_pred == "und"
    )
