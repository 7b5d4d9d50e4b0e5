"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), with LSH banding for bucket keys."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.llm.words import GOLDEN_GAMMA, from_blobs, mix64

# Process vectors in chunks so the working set fits in the CPU cache regardless of vector length.
_CHUNK_SIZE = 256
_SEED_OFFSETS = np.arange(1, 6, dtype=np.uint64)[:, None] * GOLDEN_GAMMA


@dataclass(frozen=True)
class WeightedMinHash:
    """Weighted MinHash LSH. Two vectors' samples collide with probability ``J``, their weighted Jaccard similarity.

    They share at least one band with probability ``1 - (1 - J ** rows) ** bands``: by default 99.995% at 0.8.
    """

    bands: int = 25
    rows: int = 5
    seed: int = 0

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute one vector's signature. Each sample hashes the selected shingle and its quantised log weight."""
        sample_ids = np.arange(self.bands * self.rows)
        multipliers = (
            mix64((sample_ids + 1 + (self.seed << 20)).astype(np.uint64)).astype(
                np.uint32
            )[:, None]
            | 1
        )
        min_log_a = np.full(len(sample_ids), np.inf, np.float32)
        signature = np.zeros(len(sample_ids), np.uint64)
        for start in range(0, len(shingles), _CHUNK_SIZE):
            hashes = shingles[start : start + _CHUNK_SIZE]
            # Five uniform draws per (sample, shingle) pair, determined only by that pair for a given seed.
            bits = (
                mix64(hashes + _SEED_OFFSETS).astype(np.uint32)[:, None, :]
                * multipliers
            )
            uniform = ((bits >> 8) | 1).view(np.int32).astype(np.float32) * np.float32(
                2**-24
            )
            r = -np.log(uniform[0] * uniform[1])
            c = -np.log(uniform[2] * uniform[3])
            beta = uniform[4]
            t = np.floor(np.log(weights[start : start + _CHUNK_SIZE]) / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)
            argmin = log_a.argmin(axis=1)
            improved = sample_ids[log_a[sample_ids, argmin] < min_log_a]
            argmin = argmin[improved]
            min_log_a[improved] = log_a[improved, argmin]
            signature[improved] = (
                hashes[argmin]
                + t[improved, argmin].astype(np.int64).view(np.uint64) * GOLDEN_GAMMA
            )
        return signature

    def buckets(self, shingles: pa.Array, weights: pa.Array) -> pa.Array:
        """Return one LSH bucket key per band for each packed vector. Keys are salted so they differ across bands."""
        hashes, offsets = from_blobs(shingles, np.uint64)
        values = from_blobs(weights, np.float32)[0]
        salts = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        signatures = np.array(
            [
                self.samples(hashes[a:b], values[a:b])
                for a, b in zip(offsets, offsets[1:])
            ],
            np.uint64,
        )
        keys = (
            mix64(signatures.reshape(-1, len(salts)) ^ salts)
            .reshape(-1, self.rows)
            .sum(axis=1)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(shingles) + 1) * self.bands, keys.view(np.int64)
        )
