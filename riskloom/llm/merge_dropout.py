"""Byte-pair encoding (BPE) with merge dropout (Provilkov et al., 2020) over a SentencePiece vocabulary.

A priority queue holds every pair of adjacent symbols that forms a piece. The highest-scoring pair is popped,
leftmost first on ties, and merged unless dropout skips it. That decision is a hash of the text's key, the pair's
position and its piece id, so results are deterministic regardless of batching, partitioning or retries.

Two characters can only be merged if they are adjacent in some piece. A text therefore splits into independent
runs of roughly one word each, and the queues of all short runs are processed with vectorised array operations.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from riskloom.llm.words import GOLDEN_GAMMA, lengths_to_offsets, mix64

SPACE_MARK = "▁"

# A queue entry packs rank, offset within the run and piece id into one integer; the smallest has top priority.
_RANK_SHIFT, _PLACE_SHIFT = 40, 32
_PIECE_MASK = (1 << _PLACE_SHIFT) - 1
_NO_MERGE = 1 << 62
_RUN_WIDTHS = (1, 4, 8, 12, 20, 64)
_REMOVED_SYMBOL = -1
_VALIDATION_TEXT = "  The thinnest ﬁlm,\tnumber 1234 ,  was\nrediscovered  "


class PieceVocabulary:
    """Lookup tables for a SentencePiece model, which must use BPE with byte fallback and no normalisation."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        self.unknown = processor.unk_id()
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_pieces = [
            piece
            for piece in range(self.size)
            if not any(check(piece) for check in special_checks)
        ]
        ids = {
            processor.id_to_piece(piece).replace(SPACE_MARK, " "): piece
            for piece in normal_pieces
        }
        ranks = np.unique(
            [-processor.get_score(piece) for piece in range(self.size)],
            return_inverse=True,
        )[1].tolist()

        self.merges = {
            ids[text[:split]] * self.size + ids[text[split:]]: ranks[piece]
            << _RANK_SHIFT
            | piece
            for text, piece in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self._pairs = pd.Index(list(self.merges), dtype=np.int64)
        self._entries = np.array([*self.merges.values(), _NO_MERGE])
        bigrams = {pair for text in ids for pair in pairwise(text)}
        self._neighbours = pd.Index(
            [ids[a] * self.size + ids[b] for a, b in bigrams if a in ids and b in ids]
        )

        char_ids = {ord(text): piece for text, piece in ids.items() if len(text) == 1}
        self._characters = np.full(0x110000, self.unknown, np.int32)
        self._characters[list(char_ids)] = list(char_ids.values())
        self._bytes = np.array(
            [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        )
        piece_bytes = {piece: text.encode() for text, piece in ids.items()}
        piece_bytes |= {
            piece: bytes([value]) for value, piece in enumerate(self._bytes.tolist())
        }
        piece_bytes[self.unknown] = "�".encode()
        self._surfaces = pa.array(
            [piece_bytes.get(piece, b"") for piece in range(self.size)]
        )

        validation_ids = self.encode(
            pa.array([_VALIDATION_TEXT]), np.zeros(1, np.uint64), 0.0
        )[0].as_py()
        if self.unknown in self._bytes or validation_ids != processor.encode(
            _VALIDATION_TEXT
        ):
            raise ValueError(
                "lossless encoding needs a byte-pair model with byte fallback and no normalisation"
            )

    def entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the queue entry for each symbol pair, with the offset bits unset."""
        return self._entries[self._pairs.get_indexer(left * self.size + right)]

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text as piece ids, seeding dropout with its 64-bit key. Null texts return null."""
        # Add the model's leading space to each text, plus an end sentinel that is never merged.
        padded_texts = [f" {text}\n" if text else "\n" for text in texts.to_pylist()]
        code_points = np.frombuffer(
            "".join(padded_texts).encode("utf-32-le"), np.uint32
        )
        bounds = lengths_to_offsets([len(text) for text in padded_texts])
        symbols = self._characters[code_points].astype(np.int64)
        symbols[bounds[1:] - 1] = self.unknown
        seeds = np.repeat(
            keys - bounds[:-1].astype(np.uint64) * GOLDEN_GAMMA, np.diff(bounds)
        )
        seeds += np.arange(len(code_points), dtype=np.uint64) * GOLDEN_GAMMA

        is_boundary = (
            self._neighbours.get_indexer(symbols[:-1] * self.size + symbols[1:]) < 0
        )
        _BpeMerger(self, symbols, seeds, dropout).merge(
            np.r_[0, np.flatnonzero(is_boundary) + 1, len(code_points)]
        )
        symbols[bounds[1:] - 1] = _REMOVED_SYMBOL

        positions = np.flatnonzero(symbols != _REMOVED_SYMBOL)
        is_oov = symbols[positions] == self.unknown
        oov_chars = code_points[positions[is_oov]]
        piece_counts = np.ones(len(positions), np.intp)
        piece_counts[is_oov] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], oov_chars, side="right"
        )
        positions = np.repeat(positions, piece_counts)
        ids = symbols[positions].astype(np.int32)
        ids[ids == self.unknown] = self._bytes[
            np.frombuffer(oov_chars.tobytes().decode("utf-32-le").encode(), np.uint8)
        ]
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, bounds), ids, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Out-of-vocabulary ids and invalid UTF-8 sequences become U+FFFD."""
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        piece_bytes = self._surfaces.take(
            np.where((ids >= 0) & (ids < self.size), ids, self.unknown)
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, piece_bytes, mask=id_lists.is_null()), b""
        ).to_pylist()
        texts = [
            None if raw is None else raw.removeprefix(b" ").decode(errors="replace")
            for raw in joined
        ]
        return pa.array(texts, pa.string())


class _BpeMerger:
    """Applies BPE merges in place to a linked list of symbols.

    A merged piece is stored at the position of its first character; its other positions are marked as removed.
    """

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        symbols: np.ndarray,
        seeds: np.ndarray,
        dropout: float,
    ):
        self.vocabulary = vocabulary
        self.symbols = symbols
        self.seeds = seeds
        self.skip_below = np.uint64(round(dropout * 2**32))
        self.next = np.arange(1, len(symbols) + 1)
        self.previous = np.arange(-1, len(symbols) - 1)

    def merge(self, bounds: np.ndarray) -> None:
        """Apply merges to each run delimited by ``bounds`` until its queue is empty."""
        starts, lengths = bounds[:-1], np.diff(bounds)
        for prev_width, width in pairwise(_RUN_WIDTHS):
            batch = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            self._merge_together(starts[batch], lengths[batch], width)
        for run in np.flatnonzero(lengths > _RUN_WIDTHS[-1]):
            self._merge_alone(int(bounds[run]), int(bounds[run + 1]))

    def _passes(self, right, piece):
        """Return whether dropout keeps the merge whose right-hand symbol is at position ``right``."""
        return (
            mix64(self.seeds[right] + np.uint64(piece)) >> np.uint64(32)
            >= self.skip_below
        )

    def _join(self, left, right, piece):
        """Replace two adjacent symbols with ``piece`` and return the position of the next symbol."""
        next_pos = self.next[right]
        self.symbols[left], self.symbols[right] = piece, _REMOVED_SYMBOL
        self.next[left], self.previous[next_pos] = next_pos, left
        return next_pos

    def _merge_together(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge short runs as a batch. Each matrix column is a run's queue, and each step pops one entry per queue."""
        symbols = self.symbols
        get_entries = self.vocabulary.entries
        queues = np.full((width, len(starts)), _NO_MERGE)
        for offset in range(width - 1):
            runs = np.flatnonzero(lengths > offset + 1)
            left = starts[runs] + offset
            queues[offset, runs] = (
                get_entries(symbols[left], symbols[left + 1]) | offset << _PLACE_SHIFT
            )
        while True:
            best = queues.min(axis=0)
            runs = np.flatnonzero(best < _NO_MERGE)
            if not len(runs):
                return
            best = best[runs]
            if 2 * len(runs) < len(starts):
                queues = queues.take(runs, axis=1)
                starts = starts[runs]
                runs = np.arange(len(runs))
            flat_queues = queues.reshape(-1)
            stride = len(starts)
            offset, piece = best >> _PLACE_SHIFT & 0xFF, best & _PIECE_MASK
            index, left = offset * stride + runs, starts[runs] + offset
            flat_queues[index] = _NO_MERGE
            right = self.next[left]
            accepted = np.flatnonzero(self._passes(right, piece))
            index, offset, left, right, piece = (
                values[accepted] for values in (index, offset, left, right, piece)
            )

            next_pos = self._join(left, right, piece)
            flat_queues[index + (right - left) * stride] = _NO_MERGE
            flat_queues[index] = (
                get_entries(piece, symbols[next_pos]) | offset << _PLACE_SHIFT
            )
            with_prev = np.flatnonzero(offset)
            prev_pos = self.previous[left[with_prev]]
            distance = left[with_prev] - prev_pos
            updated = (
                get_entries(symbols[prev_pos], piece[with_prev])
                | (offset[with_prev] - distance) << _PLACE_SHIFT
            )
            flat_queues[index[with_prev] - distance * stride] = updated

    def _merge_alone(self, start: int, end: int) -> None:
        """Merge a single long run using a heap, in O(n log n) time."""
        symbols, heap = self.symbols, []

        def get_pair_key(left: int) -> int:
            return symbols.item(left) * self.vocabulary.size + symbols.item(
                self.next.item(left)
            )

        def push_candidate(left: int) -> None:
            if (
                left >= start
                and (
                    entry := self.vocabulary.merges.get(pair_key := get_pair_key(left))
                )
                is not None
            ):
                heapq.heappush(
                    heap, (entry >> _RANK_SHIFT, left, pair_key, entry & _PIECE_MASK)
                )

        for position in range(start, end - 1):
            push_candidate(position)
        with np.errstate(over="ignore"):
            while heap:
                _, left, pair_key, piece = heapq.heappop(heap)
                if pair_key == get_pair_key(left) and self._passes(
                    right := self.next.item(left), piece
                ):
                    self._join(left, right, piece)
                    push_candidate(left)
                    push_candidate(self.previous.item(left))
