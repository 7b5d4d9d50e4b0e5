from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.quality_rules import COUNT_FIELDS, QualityRules
from riskloom.llm.text_statistics import TextCounts
from tests.llm.corpus import generate_text, table, with_clashing_columns, split_words


def compute_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


PIECES = st.sampled_from(
    [
        "a ",
        "a a a ",
        "b",
        "A",
        "é😀",
        "#|",
        " ",
        "\n",
        "\r",
        "\t\x0b",
        "\x1c",
        " ",
        "\x00",
    ]
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.none() | st.lists(PIECES, max_size=30).map("".join), min_size=2, max_size=5
    )
)
def test_counts_match_brute_force_and_are_independent_of_batching(texts):
    counts = TextCounts(pa.array(texts, pa.string())[1:])
    assert list(zip(*(getattr(counts, name) for name in COUNT_FIELDS))) == [
        compute_quality_counts(text) for text in texts[1:]
    ]
    assert np.allclose(
        counts.features()[-1],
        TextCounts(pa.array(texts[-1:], pa.string())).features()[0],
    )


BANNER = (
    "Welcome to our shop, where {} happy customers found what they had been looking for"
)
LONG = generate_text("long", 100_000)


@pytest.fixture(scope="module")
def judged(spark):
    rows = [
        *[
            (
                n,
                f"{generate_text(n)}\n{BANNER.format(n)}\n\nend {generate_text(n, 2)}",
                "shop",
            )
            for n in range(4)
        ],
        (
            4,
            f"  {BANNER.upper().format(12345).replace(' ', chr(9) + ' ')}\nbuy now",
            "shop",
        ),
        (5, f"{BANNER.format(1)}\n{LONG}\n{BANNER.format(1)}", "shop"),
        *[(10 + n, BANNER.format(1), "at the limit") for n in (0, 1, 2, 3, 3, 3)],
        *[(20 + n, f"{generate_text(20 + n)}\nno host", None) for n in range(4)],
        (None, f"{generate_text('no id')}\nno host", None),
        *[
            (100 + n, generate_text(100 + n) + "\nrare here" * (n < 5), "large")
            for n in range(500)
        ],
        (30, None, "shop"),
        (31, "", "shop"),
        (32, "one two three four five six seven eight nine", "shop"),
        (33, f"{generate_text(33, 40)} a b c d e a b c d e", "shop"),
        (34, f"{generate_text(34, 39)} a b c d e a b c d e", "shop"),
    ]
    docs_df = with_clashing_columns(
        table(spark, rows), "kept", "n_words", "document", "cuts", "fields"
    )
    actual = QualityRules().judge(docs_df).collect()
    assert Counter(
        (row.doc_id, *[row[name] for name in COUNT_FIELDS]) for row in actual
    ) == Counter((doc_id, *compute_quality_counts(text)) for doc_id, text, _ in rows)
    return {row.doc_id: row for row in actual}


def test_removes_per_host_boilerplate_ignoring_case_whitespace_and_numbers(judged):
    assert (judged[0].text, judged[0].n_removed_lines, judged[0].kept) == (
        f"{generate_text(0)}\n\nend {generate_text(0, 2)}",
        1,
        True,
    )
    assert (judged[5].text, judged[5].n_removed_lines) == (LONG, 2)
    assert (judged[20].text, judged[None].text) == (
        generate_text(20),
        generate_text("no id"),
    )
    assert all(row.n_kept_chars == len(row.text or "") for row in judged.values())


def test_keeps_lines_at_either_threshold_and_counts_duplicate_rows_once(judged):
    assert all(
        judged[doc_id].n_removed_lines == 0 and judged[doc_id].kept
        for doc_id in (10, 13, 100)
    )


def test_rejects_boilerplate_heavy_short_and_repetitive_documents(judged):
    assert (judged[4].text, judged[4].base_failed, judged[4].depleted) == (
        "buy now",
        False,
        True,
    )
    assert {doc_id for doc_id, row in judged.items() if row.base_failed} == {
        30,
        31,
        32,
        34,
    }
    assert {doc_id for doc_id, row in judged.items() if not row.kept} == {
        4,
        30,
        31,
        32,
        34,
    }
    assert (judged[30].text, judged[31].text) == (None, "")


def test_other_columns_pass_through(judged):
    assert {(row.document, row.cuts, row.fields) for row in judged.values()} == {
        ("mine",) * 3
    }


def test_empty_input_returns_no_rows(spark):
    assert QualityRules().judge(table(spark, [])).collect() == []
