"""Passages of many words that occur more than once in a corpus, found with a sparse suffix array.

Suffixes start at words that their content selects (minimisers), so copies of a passage keep the same
starts. Spark sorts the suffixes over the whole corpus; neighbours in that order are compared and their
matches extended left and right, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightmart.llm.range_hashes import BYTE_BASE, BYTE_VALUE, WORD_BASE, mixed, powers, range_hashes
from freightmart.llm.storage import written
from freightmart.llm.text_arrays import text_chunks, word_bounds

#: A passage counts as repeated from this many words on.
MIN_WORDS = 51
#: Words after a suffix start that its sort key covers whole; the rest of the passage is context.
KEY_WORDS = 25

#: Pairs of suffixes whose words are compared together.
PAIRS_AT_ONCE = 50_000

SUFFIX = "key long, context binary, doc_id long, word long"
MATCH = "doc_id long, first_word long, end_word long, source_id long, source_word long"


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, key_words: int = KEY_WORDS) -> DataFrame:
    """`(doc_id, first_word, n_words, source_id, source_word)`: passages that repeat an earlier one.

    Earlier means a smaller doc_id, or the same document and a smaller position. Words count from 0 and are
    compared byte by byte; white space between them doesn't count. The earliest occurrence is never
    listed as a repeat but as the source of others. Texts shorter than `min_words`, and nulls, have none.
    """
    suffixes = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _suffixes(batches, min_words, key_words), SUFFIX)
    order = ["key", "context", "doc_id", "word"]
    found = written(
        suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            lambda batches: _compare_partition(batches, min_words, key_words), f"{MATCH}, window long"),
        "passages")
    matches = found.where("window is null").drop("window")
    return _joined_up(matches.union(_across(found.where("window is not null"))))


def _across(first_copies: DataFrame) -> DataFrame:
    """Matches between partitions, from the first copy that each partition has of a `window`."""
    place = F.struct("doc_id", "first_word")
    return (
        first_copies.withColumn("source", F.min(place).over(Window.partitionBy("window"))).where(place != F.col("source"))
        .select("doc_id", "first_word", "end_word", F.col("source.doc_id").alias("source_id"), F.col("source.first_word").alias("source_word"))
    )


def _joined_up(matches: DataFrame) -> DataFrame:
    """Matches of the same two stretches of text that overlap, as one passage each."""
    same = Window.partitionBy("doc_id", "source_id", F.col("first_word") - F.col("source_word")).orderBy("first_word", "end_word")
    before = same.rowsBetween(Window.unboundedPreceding, -1)
    return (
        matches.distinct()
        .withColumn("shift", F.col("first_word") - F.col("source_word"))
        .withColumn("opens", (F.col("first_word") > F.coalesce(F.max("end_word").over(before), F.lit(-1))).cast("int"))
        .withColumn("passage", F.sum("opens").over(same.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "source_id", "shift", "passage")
        .agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"))
        .select("doc_id", "first_word", (F.col("end_word") - F.col("first_word")).alias("n_words"), "source_id",
                (F.col("first_word") - F.col("shift")).alias("source_word"))
    )


def without_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """`docs` with the given repeats cut out of `text`; documents of which no word is left are dropped."""
    cuts = passages.groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_set(F.struct("first_word", "n_words")).alias("cuts"))
    rows = docs.select(F.struct(*docs.columns).alias("row")).join(cuts, F.col("row.doc_id") == F.col("cut_id"), "left")
    cut = F.pandas_udf(_cut, "string")(F.when(F.col("cuts").isNotNull(), F.col("row.text")), "cuts.first_word", "cuts.n_words")
    return (
        rows.withColumn("left", cut)
        .where("cuts is null or left <> ''")
        .select(F.col("row").withField("text", F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(F.col("left"))).alias("row"))
        .select("row.*")
    )


def _cut(texts: pd.Series, first: pd.Series, count: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else _without_words(t, f, n) for t, f, n in zip(texts, first, count)], dtype=object)


def _without_words(text: str, first: np.ndarray, count: np.ndarray) -> str:
    raw = text.encode()
    begin, _, _ = word_bounds(np.frombuffer(raw, dtype=np.uint8), np.array([0, len(raw)]))
    kept = np.ones(len(begin) + 2, dtype=bool)
    kept[[0, -1]] = False
    for word, n in zip(first, count):
        kept[word + 1 : word + n + 1] = False
    turns = np.flatnonzero(kept[1:] != kept[:-1]).reshape(-1, 2)
    at = np.append(begin, len(raw))
    return b"".join(raw[at[a] : at[b]] for a, b in turns).decode()


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest value of every window of `width`."""
    size = 1
    while 2 * size <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    return choose(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def _suffixes(batches: Iterator[pa.RecordBatch], min_words: int, key_words: int) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in SUFFIX.split(", ")]
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for first, end, data, starts in text_chunks(batch["text"]):
            begin, close, rows = word_bounds(data, starts)
            if len(begin) < min_words:
                continue
            words = range_hashes(BYTE_VALUE[data], BYTE_BASE, begin, close)
            at = _selected(words, rows, min_words, key_words)
            keys, at = at
            row = np.searchsorted(rows, at, side="right") - 1
            context = _context(words, rows[row], rows[row + 1], at, min_words - key_words, key_words)
            size = context.shape[1] * 2
            blob = pa.Array.from_buffers(pa.binary(), len(at), [
                None, pa.py_buffer(np.arange(0, (len(at) + 1) * size, size, dtype=np.int32)), pa.py_buffer(context.tobytes())])
            yield pa.record_batch([pa.array(keys.view(np.int64)), blob, pa.array(ids[first:end][row]), pa.array(at - rows[row])], names=names)


def _selected(words: np.ndarray, rows: np.ndarray, min_words: int, key_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and indexes of the words that have the least key among the starts inside some passage of `min_words`."""
    starts = np.arange(len(words) - key_words + 1)
    keys = range_hashes(words, WORD_BASE, starts, starts + key_words)
    width = min_words - key_words + 1
    least = _sliding(np.minimum, keys, width)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    inside = row[: len(least)] == row[min_words - 1 :]
    least = np.where(inside, least, np.uint64(0))
    edge = np.zeros(width - 1, dtype=np.uint64)
    chosen = (_sliding(np.maximum, np.concatenate([edge, least, edge]), width) == keys) & (keys > 0)
    return keys[chosen], np.flatnonzero(chosen)


def _context(words: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray, size: int, key_words: int) -> np.ndarray:
    """16-bit codes of the `size` words after each key, then of those before it, nearest first; 0 is outside the text."""
    codes = np.maximum((words >> np.uint64(48)).astype(">u2"), 1)
    steps = np.arange(size)
    after = at[:, None] + key_words + steps
    before = at[:, None] - 1 - steps
    return np.hstack([
        np.where(after < high[:, None], codes[np.minimum(after, len(codes) - 1)], 0),
        np.where(before >= low[:, None], codes[np.maximum(before, 0)], 0),
    ]).astype(">u2")


def _read(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    batches = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(batches) if batches else None


def _compare_partition(batches: Iterator[pa.RecordBatch], min_words: int, key_words: int) -> Iterator[pa.RecordBatch]:
    """Matches in one sorted partition, then the first copies of windows that neighbouring partitions may have too.

    Each suffix is compared with the nearest earlier texts on both sides, in suffix order and in order of the words
    before. A passage may share more words with other texts on each side than with its own source, which then isn't a
    neighbour. So where no neighbour has all of some `min_words` words around a key, their earliest copy is compared too.
    """
    table = _read(batches)
    if table is None:
        return
    key, doc, word = (table[c].to_numpy() for c in ("key", "doc_id", "word"))
    again = key[1:] == key[:-1]
    # The first and the last key may go on in the neighbouring partitions.
    shared = np.flatnonzero(np.append(again, False) | np.insert(again, 0, False) | (key == key[0]) | (key == key[-1]))
    key, doc, word = key[shared], doc[shared], word[shared]
    context = pa.concat_arrays(table["context"].take(pa.array(shared)).chunks)
    context = np.frombuffer(context.buffers()[2], dtype=">u2", count=len(shared) * (min_words - key_words) * 2).reshape(len(shared), -1)
    del table
    half = context.shape[1] // 2
    age = np.empty(len(key), dtype=np.int64)
    age[np.lexsort([word, doc])] = np.arange(len(key))
    before = np.ascontiguousarray(context[:, half:]).view(f"S{2 * half}")[:, 0]
    by_left = np.lexsort([age, np.unique(before, return_inverse=True)[1], key])
    pairs = np.concatenate([p for order in (np.arange(len(key)), by_left) for p in _earlier(order, key, age)])
    new, old = np.divmod(np.unique(pairs @ np.array([len(key), 1])), len(key))

    def compared(new: np.ndarray, old: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
        """The rows that have a match, which windows around their keys it covers, and the matches."""
        after, ahead = _common(context[new, :half], context[old, :half]), _common(context[new, half:], context[old, half:])
        long = key_words + after + ahead >= min_words
        new, old, after, ahead = new[long], old[long], after[long], ahead[long]
        windows = np.arange(half + 1)
        covers = (windows >= half - after[:, None]) & (windows <= ahead[:, None])
        return new, covers, _found([doc[new], word[new] - ahead, word[new] + key_words + after, doc[old], word[old] - ahead, None])

    covered = np.zeros((len(key), half + 1), dtype=bool)
    for at in range(0, len(new), PAIRS_AT_ONCE):
        rows, covers, matches = compared(new[at : at + PAIRS_AT_ONCE], old[at : at + PAIRS_AT_ONCE])
        yield matches
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        covered[rows[starts]] |= np.logical_or.reduceat(covers, starts, axis=0)
    del pairs, new, old
    reach = _reach(key, context[:, :half])
    for rows, ahead, hashes in _windows(key, context):
        earliest = _earliest(hashes, age[rows], rows)
        left = (earliest != rows) & ~covered[rows, ahead]
        new, covers, matches = compared(rows[left], earliest[left])
        yield matches
        covered[new] |= covers
        sent = (earliest == rows) & (reach[rows] >= half - ahead)
        first = word[rows[sent]] - ahead
        yield _found([doc[rows[sent]], first, first + min_words, None, None, hashes[sent].view(np.int64)])


def _found(columns: list[np.ndarray | None]) -> pa.RecordBatch:
    names = [*(c.split()[0] for c in MATCH.split(", ")), "window"]
    return pa.record_batch([pa.nulls(len(columns[0]), pa.int64()) if c is None else pa.array(c, pa.int64()) for c in columns], names=names)


def _reach(key: np.ndarray, after: np.ndarray) -> np.ndarray:
    """How many words after its key each row shares with the partition's first or last row; -1 if not even the key.

    Rows are sorted by these words, so another partition can only have what is shared with the row next to it.
    """
    reach = np.full(len(key), -1)
    for end in (0, -1):
        same = np.flatnonzero(key == key[end])
        reach[same] = np.maximum(reach[same], _common(after[same], after[[end]]))
    return reach


def _windows(key: np.ndarray, context: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """`(rows, ahead, hashes)` for each number of words ahead of the key: the passages of least length with the key in them.

    Rows whose text ends within the passage are left out.
    """
    half = context.shape[1] // 2
    after_power, before_power = powers(WORD_BASE, half), powers(BYTE_BASE, half)
    total = key.view(np.uint64).copy()
    for step in range(half):
        total += context[:, step] * after_power[step + 1]
    for ahead in range(half + 1):
        whole = np.ones(len(key), dtype=bool)
        if ahead:
            total += context[:, half + ahead - 1] * before_power[ahead] - context[:, half - ahead] * after_power[half - ahead + 1]
            whole &= context[:, half + ahead - 1] > 0
        if ahead < half:
            whole &= context[:, half - ahead - 1] > 0
        rows = np.flatnonzero(whole)
        yield rows, ahead, mixed(total[rows] + np.uint64(ahead))


def _earliest(hashes: np.ndarray, age: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each of `rows`, the one of the smallest age that has the same hash."""
    by_age = np.argsort(age)
    _, first, group = np.unique(hashes[by_age], return_index=True, return_inverse=True)
    out = np.empty_like(rows)
    out[by_age] = rows[by_age[first[group]]]
    return out


def _earlier(order: np.ndarray, key: np.ndarray, age: np.ndarray) -> list[np.ndarray]:
    """Pairs (row, nearest row of a smaller age) before and after each row of `order`, within its key."""
    sides = []
    for walk in (order.tolist(), order[::-1].tolist()):
        pairs, stack, now = [], [], None
        ages, keys = age.tolist(), key.tolist()
        for i in walk:
            if keys[i] != now:
                stack, now = [], keys[i]
            while stack and ages[stack[-1]] > ages[i]:
                stack.pop()
            if stack:
                pairs.append((i, stack[-1]))
            stack.append(i)
        sides.append(np.array(pairs, dtype=np.int64).reshape(-1, 2))
    return sides


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading codes agree; a code 0 agrees with none."""
    differ = np.hstack([(a != b) | (a == 0), np.ones((len(a), 1), dtype=bool)])
    return differ.argmax(axis=1)
