from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskloom.llm.merge_dropout import PieceVocabulary
from riskloom.llm.pieces import PieceCodec, default_model
from riskloom.llm.words import GOLDEN_GAMMA, mix64
from tests.llm.corpus import generate_text, table, with_clashing_columns

PARTS = st.sampled_from(
    [
        "the",
        "international",
        " ",
        "   ",
        "\n",
        "ing",
        "é",
        "梦",
        "😀",
        "12",
        "<s>",
        "an" * 40,
        "=" * 70,
    ]
)
TEXTS = st.lists(
    st.lists(PARTS | st.text(max_size=3), max_size=8).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(Path(default_model()).read_bytes())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model())


def encode(vocabulary, texts, dropout, seed=7):
    return vocabulary.encode(
        pa.array(texts, pa.string()), np.full(len(texts), seed, np.uint64), dropout
    )


def brute_force_encode(tokenizer, text, dropout, seed=7):
    """Encode the whole text with BPE-dropout, rescanning every adjacent pair at each merge step."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁") if text else ""))
    dropped_merges = set()
    while True:
        candidates = [
            (-tokenizer.get_score(piece_id), i, (offset, piece_id))
            for i, ((_, left), (offset, right)) in enumerate(zip(symbols, symbols[1:]))
            if (piece_id := tokenizer.piece_to_id(left + right)) > 258
            and (offset, piece_id) not in dropped_merges
        ]
        if not candidates:
            break
        _, i, (offset, piece_id) = min(candidates)
        if (
            mix64(
                np.array(
                    [(seed + offset * int(GOLDEN_GAMMA) + piece_id) % 2**64], np.uint64
                )
            )[0]
            < dropout * 2**64
        ):
            dropped_merges.add((offset, piece_id))
        else:
            symbols[i : i + 2] = [(symbols[i][0], tokenizer.id_to_piece(piece_id))]
    pieces_per_symbol = [
        [s] if tokenizer.piece_to_id(s) else [f"<0x{byte:02X}>" for byte in s.encode()]
        for _, s in symbols
    ]
    return [
        tokenizer.piece_to_id(piece) for pieces in pieces_per_symbol for piece in pieces
    ]


@settings(deadline=None)
@given(TEXTS)
def test_encoding_without_dropout_matches_sentencepiece(vocabulary, library, texts):
    texts = [text.replace("▁", "") for text in texts]
    assert encode(vocabulary, texts, 0.0).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(deadline=None, max_examples=40)
@given(TEXTS, st.sampled_from([0.1, 0.5, 1.0]))
def test_encoding_with_dropout_matches_brute_force(vocabulary, library, texts, dropout):
    texts = [text.replace("▁", "") for text in texts]
    assert encode(vocabulary, texts, dropout).to_pylist() == [
        brute_force_encode(library, text, dropout) for text in texts
    ]


@settings(deadline=None)
@given(TEXTS)
def test_every_segmentation_decodes_to_original_text(vocabulary, library, texts):
    texts = [*texts, " ▁mark▁ ", "\x00\r\n"]
    ids = encode(vocabulary, texts, 0.3)
    assert (
        vocabulary.decode(ids).to_pylist()
        == texts
        == [library.decode(row) for row in ids.to_pylist()]
    )


def test_piece_count_increases_with_dropout(vocabulary):
    counts = [
        len(encode(vocabulary, [generate_text(0, 500)], dropout)[0])
        for dropout in (0.0, 0.1, 0.5, 1.0)
    ]
    assert (
        counts == sorted(set(counts)) and counts[-1] == len(generate_text(0, 500)) + 1
    )


def test_invalid_ids_decode_to_replacement_characters(vocabulary, library):
    ids = pa.array(
        [
            [1, *library.encode("hi"), 2],
            [-5, None, 10**6],
            [library.piece_to_id("<0xC3>")],
        ]
    )
    assert vocabulary.decode(ids).to_pylist() == ["hi", "���", "�"]


def test_dataframe_encoding_round_trips_and_is_deterministic_per_seed_and_doc_id(spark):
    long_text = generate_text(5, 60_000) + "a" * 20_000
    rows = [
        (1, generate_text(0)),
        (1, generate_text(0)),
        (2, generate_text(0)),
        (None, generate_text(0)),
        (3, None),
        (4, ""),
        (5, long_text),
    ]
    docs_df = with_clashing_columns(table(spark, rows), "piece_ids", "fields")
    codec = PieceCodec()
    actual = codec.decode(
        codec.encode(docs_df, verify=True), text_col="decoded"
    ).collect()
    assert all(
        row.lossless and row.decoded == row.text and row.fields == "mine"
        for row in actual
    )
    assert [(row.piece_ids, row.n_pieces) for row in actual[4:6]] == [
        (None, 0),
        ([], 0),
    ]
    assert actual[0].piece_ids == actual[1].piece_ids != actual[2].piece_ids
    single_doc_df = table(spark, rows[2:3])
    assert codec.encode(single_doc_df).first().piece_ids == actual[2].piece_ids
    assert (
        PieceCodec(seed=1).encode(single_doc_df).first().piece_ids
        != actual[2].piece_ids
    )
    assert codec.decode(codec.encode(table(spark, []))).collect() == []


def test_invalid_config_is_rejected(monkeypatch):
    with pytest.raises(ValueError, match="dropout"):
        PieceCodec(dropout=1.5)
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(LookupError, match="TOKENIZER_DIR"):
        PieceCodec()
