"""Whole texts of an Arrow column as NumPy arrays, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and each row's start in them (one more for the end).

    A null is an empty text.
    """
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[: int(starts[-1])], starts


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows `(first, end, bytes, starts)` of about `limit` bytes; a longer text is a run of its own."""
    data, starts = utf8_column(column)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(starts, starts[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[starts[first] : starts[end]], starts[first : end + 1] - starts[first]
        first = end


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each row's first word (one more for the end).

    Words are runs of anything but the six separators; a row's end also ends a word.
    """
    inside = ~SEPARATORS[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    cuts = starts[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    begin = np.flatnonzero(opens)
    return begin, np.flatnonzero(closes) + 1, np.searchsorted(begin, starts)
