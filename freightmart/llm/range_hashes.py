"""Hashes of every stretch of a sequence from one pass over it (Rabin-Karp fingerprints by prefix polynomials)."""

from __future__ import annotations

import numpy as np

BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, dtype=np.uint64), np.full(n, base, dtype=np.uint64)]))


def range_hashes(values: np.ndarray, base: np.uint64, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of `values[b:e]` for every b, e that doesn't depend on where the range lies (all modulo 2**64)."""
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * powers(base, len(values))[:-1])])
    return mixed((total[end] - total[begin]) * powers(inverse, len(values))[begin])
