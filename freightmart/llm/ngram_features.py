"""Hashed byte n-grams of whole texts, as matrices with a row a text."""

from __future__ import annotations

import numpy as np


def ngram_counts(data: np.ndarray, starts: np.ndarray, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """How often the n-grams of the given sizes fall in each of `2**bits` columns; none spans two texts."""
    rows = len(starts) - 1
    row = np.repeat(np.arange(rows, dtype=np.int64) << bits, np.diff(starts))
    counts = np.zeros(rows << bits, dtype=np.int64)
    gram = np.zeros(len(data), dtype=np.uint64)
    for n in range(1, max(sizes) + 1):
        if len(data) < n:
            break
        gram = (gram[: len(data) - n + 1] << np.uint64(8)) | data[n - 1 :]
        if n in sizes:
            column = ((gram + np.uint64(n << 56)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)
            inside = row[: len(gram)] == row[n - 1 :]
            counts += np.bincount((row[: len(gram)] + column.astype(np.int64))[inside], minlength=len(counts))
    return counts.reshape(rows, -1)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row at length 1; a row of zeros stays."""
    matrix = matrix.astype(np.float32)
    return matrix / np.maximum(np.sqrt((matrix * matrix).sum(axis=1, keepdims=True)), 1e-9)
