"""Byte-level BPE encoding with a given vocabulary, and decoding back to the same bytes."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.llm import pretokens
from freightmart.llm.text_arrays import text_chunks

#: Pieces whose ids a task remembers; when full, it starts afresh.
CACHED_PIECES = 200_000
#: Longer pieces, in bytes, are merged by way of a queue.
LONG_PIECE = 100


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a `.tiktoken` file: a token in base 64 and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PieceIds(dict):
    """The ids of each piece, as little-endian 32-bit integers, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self[piece] = np.array(merged(piece, self.ranks), dtype="<u4").tobytes()
        return ids


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merges the adjacent pair of the lowest rank, leftmost first, until no pair is in the vocabulary."""
    if piece in ranks:
        return [ranks[piece]]
    return _merged_long(piece, ranks) if len(piece) > LONG_PIECE else _merged_short(piece, ranks)


def _merged_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    never = len(ranks) + 1
    rank = ranks.get
    cuts = list(range(len(piece) + 1))
    pairs = [rank(piece[i : i + 2], never) for i in range(len(piece) - 1)]
    while pairs and (least := min(pairs)) < never:
        i = pairs.index(least)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = rank(piece[cuts[i] : cuts[i + 2]], never)
        if i:
            pairs[i - 1] = rank(piece[cuts[i - 1] : cuts[i + 1]], never)
    return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]


def _merged_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with a queue of pairs, so that the time doesn't grow with the square of the length."""
    size = len(piece)
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    queue = [(ranks[pair], i, i + 2) for i in range(size - 1) if (pair := piece[i : i + 2]) in ranks]
    heapq.heapify(queue)
    while queue:
        _, i, end = heapq.heappop(queue)
        middle = after[i]
        if middle < 0 or middle >= size or after[middle] != end:
            continue
        after[i], after[middle] = end, -1
        if end < size:
            before[end] = i
            if (rank := ranks.get(piece[i : after[end]])) is not None:
                heapq.heappush(queue, (rank, i, after[end]))
        if (left := before[i]) >= 0 and (rank := ranks.get(piece[left:end])) is not None:
            heapq.heappush(queue, (rank, left, end))
    ids, i = [], 0
    while i < size:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


def encoded(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """`(doc_id, ids, ends, decoded)` of every whole text; a null text is an empty one and has no ids.

    `ends` has the byte offset in the text at which each token ends, and `decoded` the bytes that the ids stand
    for: looked up again in the vocabulary, not taken from the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceIds(shared.value)
        tokens = [b""] * (max(shared.value.values()) + 1)
        for token, rank in shared.value.items():
            tokens[rank] = token
        sizes = np.array(list(map(len, tokens)), dtype=np.int64)
        for batch in batches:
            for first, end, data, starts in text_chunks(batch["text"]):
                found, rows = pretokens.split(data, starts)
                of_piece = list(map(pieces.__getitem__, found))
                ids = np.frombuffer(b"".join(of_piece), dtype="<u4").astype(np.int32)
                counts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, of_piece), np.int64, len(of_piece)) // 4)])[rows]
                ends = np.cumsum(sizes[ids])
                begun = np.concatenate([[0], ends])[counts]
                decoded = b"".join(map(tokens.__getitem__, ids.tolist()))
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][first:end],
                    "ids": pa.ListArray.from_arrays(counts.astype(np.int32), ids),
                    "ends": pa.ListArray.from_arrays(counts.astype(np.int32), ends - np.repeat(begun[:-1], np.diff(counts))),
                    "decoded": pa.array([decoded[a:b] for a, b in zip(begun[:-1], begun[1:])], pa.binary()),
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        of_batches, "doc_id long, ids array<int>, ends array<long>, decoded binary")
