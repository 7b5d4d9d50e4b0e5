"""Full-text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pandas as pd
import pyarrow as pa

from riskloom.llm.words import GOLDEN_GAMMA, TokenisedTexts, from_blobs, mix64

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

_WHITE_SPACE = " \t\n\v\f\r"
_CONTINUATION_BYTES = slice(0x80, 0xC0)


class TextCounts:
    """Lazily computed counts for each text in a batch. Null is treated as an empty string."""

    def __init__(self, texts: pa.Array):
        self._texts = texts.fill_null("")
        self._words = TokenisedTexts.words(self._texts)
        self._lines = TokenisedTexts.lines(self._texts)
        self.n_words = self._words.counts

    @cached_property
    def _bytes(self) -> np.ndarray:
        byte_values, offsets = from_blobs(self._texts, np.uint8)
        bin_indices = (
            np.repeat(np.arange(len(self._texts)) * 256, np.diff(offsets)) + byte_values
        )
        return np.bincount(bin_indices, minlength=256 * len(self._texts)).reshape(
            -1, 256
        )

    def _occurrences(self, characters: str) -> np.ndarray:
        return self._bytes[:, list(characters.encode("ascii"))].sum(axis=1)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points, excluding ASCII whitespace."""
        code_points = self._bytes.sum(axis=1) - self._bytes[:, _CONTINUATION_BYTES].sum(
            axis=1
        )
        return code_points - self._occurrences(_WHITE_SPACE)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Number of characters typical of markup and spam."""
        return self._occurrences(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        return self._lines.counts - np.bincount(
            self._lines.frequencies()[0], minlength=len(self._texts)
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a repeated 5-gram, including its first occurrence."""
        words = self._words
        hashes = mix64(np.arange(1, len(words.vocabulary) + 1, dtype=np.uint64))
        starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
        ngram_hashes = (
            words.windows(hashes, REPEAT_WINDOW)
            + words.owners.astype(np.uint64) * GOLDEN_GAMMA
        )
        repeat_starts = starts[pd.Index(ngram_hashes[starts]).duplicated(keep=False)]
        is_repeated = np.zeros(len(words.codes), bool)
        for offset in range(REPEAT_WINDOW):
            is_repeated[repeat_starts + offset] = True
        return words.total(is_repeated).astype(np.int64)

    def features(self) -> np.ndarray:
        """Return a matrix of finite features with one row per text. A text without words gets all zeros."""
        n_words, n_chars, n_lines = (
            np.maximum(n, 1)
            for n in (self.n_words, self.word_chars, self._lines.counts)
        )
        text_indices, term_counts = self._words.frequencies()
        term_freqs = term_counts / n_words[text_indices]
        max_term_freq = np.zeros(len(n_words))
        np.maximum.at(max_term_freq, text_indices, term_freqs)
        equals_next_word = (self._words.codes == np.roll(self._words.codes, -1)) & (
            self._words.remaining() > 1
        )
        char_classes = (
            ascii_uppercase,
            ascii_lowercase,
            digits,
            punctuation,
            SYMBOLS,
            "!?",
        )
        return np.column_stack(
            [
                self.n_words,
                self.word_chars / n_words,
                self.n_words / n_lines,
                self.n_dup_lines / n_lines,
                self.n_repeat_words / n_words,
                self._words.total(equals_next_word) / n_words,
                np.bincount(text_indices, minlength=len(n_words)) / n_words,
                np.bincount(
                    text_indices, -term_freqs * np.log(term_freqs), len(n_words)
                ),
                max_term_freq,
                self._occurrences(".") / n_words,
                *(
                    self._occurrences(char_class) / n_chars
                    for char_class in char_classes
                ),
            ]
        ).astype(np.float32)
