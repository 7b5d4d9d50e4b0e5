"""A linear-chain conditional random field over words (Lafferty et al., 2001), with hashed features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.words import GOLDEN_GAMMA, TokenisedTexts, lengths_to_offsets, mix64

HASHED_FEATURES = 1 << 18
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4

_MIN_LOG_POTENTIAL = -30.0


def normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and strip everything except Unicode letters and marks."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "").cast(
        pa.string()
    )


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the scaled forward and backward messages and potentials of concatenated sequences, one row per word.

    Words are packed by position, longest sequence first, so each step processes one position across all sequences.
    """
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    position = np.arange(len(scores)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    offsets = lengths_to_offsets(np.bincount(position))
    packed_indices = offsets[position] + np.repeat(rank, lengths)
    steps = list(zip(offsets.tolist(), offsets[1:].tolist(), offsets[2:].tolist()))

    potentials = np.empty_like(scores)
    potentials[packed_indices] = np.exp(scores)
    exp_transitions = np.exp(transitions).astype(scores.dtype)
    ones = np.ones_like(exp_transitions)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    for prev_start, start, end in steps:
        message = forward[start:end]
        message *= forward[prev_start : prev_start + end - start].dot(exp_transitions)
        message /= message.dot(ones)
    for prev_start, start, end in reversed(steps):
        message = potentials[start:end] * backward[start:end]
        message /= message.dot(ones)
        backward[prev_start : prev_start + end - start] = message.dot(exp_transitions.T)
    return tuple(
        values.take(packed_indices, axis=0)
        for values in (forward, backward, potentials)
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.dot(np.ones(matrix.shape[1], matrix.dtype))[:, None]


@dataclass(frozen=True)
class WordCrf:
    """A word-level CRF with per-label weights for character n-grams, prefixes, suffixes and lexicon membership.

    ``listed[i, k]`` indicates whether word ``lexicon[i]`` is in the lexicon of label ``k``. A word without letters
    has no features, so its label is inferred from context.
    """

    lexicon: pa.Array
    listed: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, lexicon: pa.Array, membership: np.ndarray) -> WordCrf:
        """Create a model with all weights initialised to zero."""
        n_labels = membership.shape[1]
        weights = np.zeros((n_labels, HASHED_FEATURES + n_labels), np.float32)
        return cls(lexicon, membership, weights, np.zeros((n_labels, n_labels)))

    def marginals(self, words: TokenisedTexts) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its whole text."""
        scores = self._scores(words, *self._features(words.vocabulary))
        forward, backward, _ = forward_backward(scores, words.counts, self.transitions)
        return _normalise_rows(forward * backward)

    def train(
        self,
        batches: Sequence[tuple[TokenisedTexts, np.ndarray]],
        epochs: int,
        learning_rate: float,
        l2: float,
    ) -> None:
        """Train in place with AdaGrad, maximising the conditional likelihood of ``(words, labels)`` batches."""
        weight_sq_grads = np.ones_like(self.weights)
        transition_sq_grads = np.ones_like(self.transitions)
        featurised_batches = [
            (words, labels, *self._features(words.vocabulary))
            for words, labels in batches
        ]
        for words, labels, word_ids, features in featurised_batches * epochs:
            errors, transition_gradient = self._errors(
                words, labels, self._scores(words, word_ids, features)
            )
            active_features, inverse = np.unique(features, return_inverse=True)
            vocab_errors = [
                np.bincount(words.codes, column, len(words.vocabulary))
                for column in errors.T
            ]
            gradient = (
                np.array([np.bincount(inverse, row[word_ids]) for row in vocab_errors])
                + l2 * self.weights[:, active_features]
            )
            weight_sq_grads[:, active_features] += gradient**2
            transition_sq_grads += transition_gradient**2
            self.weights[:, active_features] -= (
                learning_rate * gradient / np.sqrt(weight_sq_grads[:, active_features])
            )
            # Transitions use a higher learning rate because each competes with dozens of features per word.
            self.transitions[:] -= (
                10 * learning_rate * transition_gradient / np.sqrt(transition_sq_grads)
            )

    def _errors(
        self, words: TokenisedTexts, labels: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return expected minus observed counts for each word's labels and for the transitions."""
        forward, backward, potentials = forward_backward(
            scores, words.counts, self.transitions
        )
        errors = _normalise_rows(forward * backward)
        errors[np.arange(len(labels)), labels] -= 1
        non_final = np.flatnonzero(words.remaining() > 1)
        exp_transitions = np.exp(self.transitions)
        from_message = forward[non_final]
        to_message = (potentials * backward)[non_final + 1]
        expected = exp_transitions * (
            from_message
            / (from_message.dot(exp_transitions) * to_message).sum(
                axis=1, keepdims=True
            )
        ).T.dot(to_message)
        np.subtract.at(expected, (labels[non_final], labels[non_final + 1]), 1)
        return errors, expected

    def _features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract features as parallel arrays of vocabulary indices and feature indices."""
        normalised = normalise_words(vocabulary)
        lengths = pc.utf8_length(normalised).to_numpy()
        code_points = np.frombuffer(
            f"^{'$^'.join(normalised.to_numpy(zero_copy_only=False))}$".encode(
                "utf-32-le"
            ),
            np.uint32,
        )
        char_to_word = np.repeat(np.arange(len(normalised)), lengths + 2)
        chars_left = np.where(
            lengths[char_to_word] > 0,
            np.cumsum(lengths + 2)[char_to_word] - np.arange(len(char_to_word)),
            0,
        )
        is_start = code_points[: len(char_to_word)] == ord("^")

        word_ids, features = [], []
        hashes = np.zeros(len(code_points), np.uint64)
        for size in range(1, MAX_AFFIX_LENGTH + 2):
            hashes = (hashes + np.roll(code_points, 1 - size)) * GOLDEN_GAMMA
            ngram_starts = np.flatnonzero(
                (chars_left >= size)
                & ((size <= MAX_NGRAM_LENGTH) | is_start | (chars_left == size))
            )
            word_ids.append(char_to_word[ngram_starts])
            features.append(
                mix64(hashes[ngram_starts]).view(np.int64) & (HASHED_FEATURES - 1)
            )

        lexicon_indices = pc.index_in(normalised, self.lexicon).fill_null(-1).to_numpy()
        matched_ids = np.flatnonzero(lexicon_indices >= 0)
        rows, label_ids = np.nonzero(self.listed[lexicon_indices[matched_ids]])
        return np.concatenate([*word_ids, matched_ids[rows]]), np.concatenate(
            [*features, HASHED_FEATURES + label_ids]
        )

    def _scores(
        self, words: TokenisedTexts, word_ids: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Return each word's log potentials, shifted so that the maximum is 0. Each distinct word is scored once."""
        scores = np.array(
            [
                np.bincount(word_ids, row[features], len(words.vocabulary))
                for row in self.weights
            ]
        )
        scores = np.maximum(scores - scores.max(axis=0), _MIN_LOG_POTENTIAL)
        return np.ascontiguousarray(scores.T, np.float32).take(words.codes, axis=0)
