"""Phrases whose words occur together far more often than apart, mined per language.

An n-gram can only be frequent if both its shorter parts are. So sizes are counted one after the other, each as
64-bit fingerprints that tasks add up before Spark shuffles them. What turns out frequent goes back to the tasks as
a bitmap of fixed greatest size. Only n-grams that it lets through are written out as words and counted once more:
phrases that share a fingerprint part there, and what the bitmap let through by chance falls below the least count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightmart.llm.range_hashes import BYTE_BASE, BYTE_VALUE, WORD_BASE, mixed, range_hashes
from freightmart.llm.storage import written
from freightmart.llm.text_arrays import text_chunks, word_bounds

MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase is dropped for a longer one that has at least this share of its occurrences, in percent.
MAX_WITHIN_PERCENT = 80
TOP_PHRASES = 2000
SCORE_SCALE = 2_000_000

#: The bitmap has 16 bits a frequent n-gram, but never more than 2**27 (16 MB): then it lets more through.
MAX_BITMAP_BITS = 27
#: Different fingerprints that a task holds before it hands their counts on.
HELD_FINGERPRINTS = 1_000_000
#: Rows of a language are first ranked within so many parts, so that no task sorts a whole language.
PARTS = 64

PUNCTUATION = b".,;:!?\n\x0b\x0c\r"
#: Lower-cases ASCII letters and turns what separates words into blanks.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[ord("A") : ord("Z") + 1] += 32
PLAIN[list(b"\t" + PUNCTUATION)] = 0x20
ENDS_PIECE = np.isin(np.arange(256), list(PUNCTUATION))


def phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """`(lang, rank, phrase, a, l, r, n, score)`: each language's `top` phrases of 2 to `max_words` words.

    Texts are split at punctuation and line ends, and no phrase crosses these. Phrases occur `a` times, at least
    `min_count`. A phrase cut in two scores `SCORE_SCALE * a / (l + r)`, rounded down, where l and r count its parts; its
    weakest cut decides. A phrase that mostly occurs inside one longer phrase is left out. `n` counts the language's words.
    A null language is `und`; null and empty texts have no words, and a language without phrases has no rows.
    """
    counts = written(phrase_counts(docs, max_words, min_count), "phrases")
    found = counts.where("size > 0")
    best = _without_fragments(_scored(found), found)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    first = best.withColumn("place", F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order))).where(F.col("place") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """`(lang, size, phrase, count)` of every phrase of up to `max_words` words that occurs `min_count` times in its language.

    The row with size 0 and an empty phrase counts all words of the language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    known: list[Broadcast] = []
    for size in range(1, max_words + 1):
        grams = texts.mapInArrow(_fingerprint_counts(size, known[-1] if known else None), "gram long, count long")
        frequent = grams.groupBy("gram").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)
        known.append(texts.sparkSession.sparkContext.broadcast(_bitmap(written(frequent.select("gram"), "frequent-grams"))))
    spelled = texts.mapInArrow(_spelled_counts(known), "lang string, size int, phrase string, count long")
    return spelled.groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count")).where((F.col("count") >= min_count) | (F.col("size") == 0))


def _bitmap(grams: DataFrame) -> np.ndarray:
    """Bits at the places that the leading bits of each fingerprint name; its length is a power of two."""
    bits = min(MAX_BITMAP_BITS, max(10, (16 * grams.count()).bit_length()))
    place = F.call_function("shiftrightunsigned", F.col("gram"), F.lit(64 - bits))
    words = grams.groupBy(F.call_function("shiftright", place, F.lit(6)).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))).alias("bits")).toArrow()
    bitmap = np.zeros(1 << bits - 6, dtype=np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def _listed(bitmap: np.ndarray, grams: np.ndarray) -> np.ndarray:
    place = grams >> np.uint64(64 - 6 - (len(bitmap).bit_length() - 1))
    return (bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


class _Words:
    """The words of several texts laid end to end, and the fingerprints of their n-grams."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, langs: list[str]):
        self.data = PLAIN[data]
        self.begin, self.end, rows = word_bounds(self.data, starts)
        self.row = np.repeat(np.arange(len(langs)), np.diff(rows))
        self.piece = np.cumsum(ENDS_PIECE[data])[self.begin]
        self.hashes = range_hashes(BYTE_VALUE[self.data], BYTE_BASE, self.begin, self.end)
        seeds = {lang: xxhash.xxh64_intdigest(lang) for lang in set(langs)}
        self.seed = np.array([seeds[lang] for lang in langs], dtype=np.uint64)[self.row]

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the fingerprint, which depends on the language, of every n-gram within a piece."""
        count = max(len(self.begin) - size + 1, 0)
        last = slice(size - 1, size - 1 + count)
        at = np.flatnonzero((self.row[:count] == self.row[last]) & (self.piece[:count] == self.piece[last]))
        return at, mixed(range_hashes(self.hashes, WORD_BASE, at, at + size) ^ self.seed[at])

    def likely_grams(self, size: int, shorter: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """The same for those whose two parts of one word less are both in the bitmap `shorter`."""
        at, grams = self.grams(size)
        if shorter is not None:
            parts, hashes = self.grams(size - 1)
            frequent = np.zeros(len(self.begin) + 1, dtype=bool)
            frequent[parts] = _listed(shorter, hashes)
            likely = frequent[at] & frequent[at + 1]
            at, grams = at[likely], grams[likely]
        return at, grams


def _fingerprint_counts(size: int, shorter: Broadcast | None):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for first, end, data, starts in text_chunks(batch["text"]):
                held.append(np.unique(_Words(data, starts, langs[first:end]).likely_grams(size, shorter and shorter.value)[1], return_counts=True))
                total += len(held[-1][0])
                if total > HELD_FINGERPRINTS:
                    held = [_added_up(held)]
                    total = len(held[0][0])
                    if total > HELD_FINGERPRINTS // 2:
                        yield _counts_batch(held.pop())
                        total = 0
        if held:
            yield _counts_batch(_added_up(held))

    return of_batches


def _added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(grams)
    grams = grams[order]
    firsts = np.flatnonzero(np.insert(grams[1:] != grams[:-1], 0, True)) if len(grams) else np.empty(0, dtype=np.int64)
    return grams[firsts], np.add.reduceat(counts[order], firsts) if len(firsts) else counts


def _counts_batch(counts: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch({"gram": pa.array(counts[0].view(np.int64)), "count": pa.array(counts[1].astype(np.int64))})


def _spelled_counts(known: list[Broadcast]):
    """Counts of the n-grams that the bitmaps let through, told apart by their words instead of fingerprints."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for first, end, data, starts in text_chunks(batch["text"]):
                yield from _spelled(_Words(data, starts, langs[first:end]), langs[first:end], [b.value for b in known])

    return of_batches


def _spelled(words: _Words, langs: list[str], known: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    different = sorted(set(langs))
    lang = np.array([different.index(x) for x in langs])[words.row]
    n = np.bincount(lang, minlength=len(different))
    yield _phrases_batch(pa.array(different), 0, pa.array([""] * len(different)), n)
    ends = np.concatenate([[0], np.cumsum(words.end - words.begin)]).astype(np.int64)
    letters = pa.py_buffer(words.data[words.data != 0x20].tobytes())
    spelled = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.tobytes()), letters]).dictionary_encode()
    ids, texts = spelled.indices.to_numpy().astype(np.int64), spelled.dictionary
    # The number of the n-gram that starts at each word, equal only for equal words in one language.
    number = lang
    for size, bitmap in enumerate(known, 1):
        at, grams = words.grams(size)
        # What passes by chance has no listed beginning.
        at = at[_listed(bitmap, grams) & (number[at] >= 0)]
        _, pointer, same, count = np.unique(number[at] * len(texts) + ids[at + size - 1], return_index=True, return_inverse=True, return_counts=True)
        number = np.full(len(ids), -1)
        number[at] = same
        start = at[pointer]
        phrase = pc.binary_join_element_wise(*[texts.take(pa.array(ids[start + i])) for i in range(size)], pa.scalar(b" ", pa.large_binary()))
        yield _phrases_batch(pa.array(different).take(pa.array(lang[start])), size, phrase.cast(pa.string()), count)


def _phrases_batch(lang: pa.Array, size: int, phrase: pa.Array, count: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"lang": lang, "size": pa.array(np.full(len(lang), size, dtype=np.int32)), "phrase": phrase, "count": pa.array(count.astype(np.int64))})


def _joined(words: str, begin: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, begin, size), " ")


def _scored(found: DataFrame) -> DataFrame:
    """`(lang, phrase, a, l, r, score)` at the weakest cut of every phrase of two words or more."""
    cuts = (
        found.where("size > 1").select("lang", "phrase", F.col("count").alias("a"), "size", F.split("phrase", " ").alias("words"))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .select("lang", "phrase", "a", "cut", _joined("words", F.lit(1), F.col("cut")).alias("left"), _joined("words", F.col("cut") + 1, F.col("size")).alias("right")))
    both = (
        cuts.join(found.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
        .join(found.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"]))
    # Decimals, as the product may need more than 64 bits.
    score = F.expr(f"(cast(a as decimal(20, 0)) * {SCORE_SCALE}bd) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    weakest = both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    return weakest.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def _without_fragments(scored: DataFrame, found: DataFrame) -> DataFrame:
    """`scored` without phrases that have nearly all their occurrences inside one longer phrase."""
    longer = found.where("size > 2").select("lang", "count", "size", F.split("phrase", " ").alias("words"))
    inner = (
        longer.withColumn("part", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)))
        .groupBy("lang", _joined("words", F.col("at"), F.col("part")).alias("phrase")).agg(F.max("count").alias("within")))
    return scored.join(inner, ["lang", "phrase"], "left").where(f"within is null or 100bd * within < {MAX_WITHIN_PERCENT}bd * a")
