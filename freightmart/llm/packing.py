"""Documents as token ids, packed into training sequences of a fixed length with hardly any gaps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freightmart.llm import pretokens
from freightmart.llm.text_arrays import text_chunks

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
#: Sequences that a task keeps open at a time.
OPEN_SEQUENCES = 2048
CACHED_PIECES = 200_000

PACKED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class OpenSequences:
    """A fixed number of unfinished sequences, found by their free space through the bits of one integer."""

    def __init__(self, first_id: int, size: int = SEQUENCE_TOKENS, most: int = OPEN_SEQUENCES):
        self.next_id, self.size, self.most = first_id, size, most
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]
        self.spaces = 0
        self.count = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence with the least space that takes `length` tokens, or a new one, and the offset in it."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.count == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.size, self.next_id
            self.next_id += 1
        if space > length:
            self.by_space[space - length].append(sequence)
            self.spaces |= 1 << (space - length)
            self.count += 1
        return sequence, self.size - space

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        self.count -= 1
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        return sequence


class PieceIds(dict):
    """The ids of each piece, as little-endian 32-bit integers, from the tokenizer's own merges."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = (b for b in range(256) if b not in set(shown))
        #: The vocabulary writes bytes without a printable Latin-1 character as those from 256 on.
        self.letters = {b: 256 + i for i, b in enumerate(hidden)}

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        tokens = self.model.tokenize(piece.decode("latin-1").translate(self.letters))
        ids = self[piece] = np.array([t.id for t in tokens], dtype="<u4").tobytes()
        return ids


def packed(docs: DataFrame, tokenizer_json: str, size: int = SEQUENCE_TOKENS, end_of_text: int = END_OF_TEXT) -> DataFrame:
    """One row a piece of a document: where it starts in the document's ids, its ids, and its place in a sequence.

    A document is the ids of its whole text (null: empty) and `end_of_text`. Only documents longer than `size`
    are cut: into pieces of `size`, of which the first may be shorter. `ids` has little-endian 32-bit integers.
    Each task fills sequences of its own; sequence ids are unique over all tasks.
    """
    end = np.array([end_of_text], dtype="<u4").tobytes()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceIds(Tokenizer.from_str(tokenizer_json))
        sequences = OpenSequences(TaskContext.get().partitionId() << 33, size)
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for first, _, data, starts in text_chunks(batch["text"]):
                found, rows = pretokens.split(data, starts)
                of_piece = list(map(pieces.__getitem__, found))
                rows = rows.tolist()
                out = []
                for i, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
                    ids = b"".join([*of_piece[a:b], end])
                    total = len(ids) // 4
                    start, stop = 0, total % size or size
                    piece = 0
                    while start < total:
                        out.append((doc_ids[first + i], piece, start, stop - start, ids[4 * start : 4 * stop], *sequences.place(stop - start)))
                        start, stop, piece = stop, stop + size, piece + 1
                names = [c.split()[0] for c in PACKED.split(", ")]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_batches, PACKED)
