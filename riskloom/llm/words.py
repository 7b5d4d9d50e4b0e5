"""Vectorised tokenisation of Arrow text batches into words, lines and n-grams, with no per-word Python loop."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split a batch into slices of whole texts, each at most ``max_bytes`` plus one text, to bound memory."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // max_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values``, delimited by ``offsets``, into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary or string values into a flat array of ``dtype`` and the offsets that delimit them."""
    blobs = blobs.cast(pa.large_binary())
    blobs = blobs.combine_chunks() if isinstance(blobs, pa.ChunkedArray) else blobs
    _, offsets_buffer, data_buffer = blobs.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


@dataclass(frozen=True)
class TokenisedTexts:
    """Dictionary-encoded tokens (words or lines) for a batch of texts, in their original order.

    Token ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``; text ``t`` has ``counts[t]`` tokens.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> TokenisedTexts:
        """Split texts into words on ASCII whitespace. A null text yields no tokens."""
        return cls._of(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> TokenisedTexts:
        """Split texts into non-blank lines."""
        return cls._of(pc.split_pattern(texts, "\n"))

    @classmethod
    def _of(cls, token_lists: pa.ListArray) -> TokenisedTexts:
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        text_indices = np.repeat(
            np.arange(len(token_lists)),
            token_lists.value_lengths().fill_null(0).to_numpy(),
        )
        non_blank = (
            pc.binary_length(pc.ascii_ltrim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )[codes]
        text_indices = text_indices[non_blank]
        return cls(
            encoded.dictionary,
            codes[non_blank],
            text_indices,
            np.bincount(text_indices, minlength=len(token_lists)),
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.bincount(self.owners, values, len(self.counts))

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each token to the end of its text, inclusive."""
        return np.cumsum(self.counts)[self.owners] - np.arange(len(self.codes))

    def frequencies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and occurrence count of each distinct (text, token) pair."""
        pairs, counts = np.unique(self.owners << 32 | self.codes, return_counts=True)
        return pairs >> 32, counts

    def windows(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Hash the window of ``width`` tokens starting at each token, truncated at the end of its text.

        ``hashes`` holds a 64-bit hash for each vocabulary entry.
        """
        positions = np.arange(len(self.codes)) + self.owners * (width - 1)
        padded = np.zeros(
            len(self.codes) + (len(self.counts) + 1) * (width - 1), np.uint64
        )
        padded[positions] = hashes[self.codes]
        window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += padded[offset : offset + len(window_hashes)]
        return mix64(window_hashes[positions])
