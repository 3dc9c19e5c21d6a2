"""Words that are misspellings of more frequent ones, grouped with them.

Every word is a path in a trie, and read from its end a path in a second trie. Two words are one edit apart if
they agree in the nodes on both sides of the edited place. A word is listed under the pair of nodes around each
letter that it could lose, and around each gap that a letter could fill; an ordinary join of these pairs finds
all neighbours. A pair is shared by one word a letter of the alphabet at most, so no group grows with the data.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.llm.range_hashes import WORD_BASE, mixed, range_hashes
from freightmart.llm.storage import written
from freightmart.llm.text_arrays import text_chunks

MIN_LETTERS = 6
MIN_COUNT = 5
#: A word is taken for a variant of a neighbour that occurs so many times as often.
TIMES_AS_OFTEN = 5

#: ASCII and Latin-1 letters.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Different words that a task counts before it hands them on.
HELD_WORDS = 300_000
PAIRS = "before long, after long, kind int, id long"
#: Kinds of pairs: around a letter; the same where the next letter is equal; around a gap between letters.
LETTER, REPEATED_LETTER, GAP = range(3)


def lower_cased(text: str) -> str:
    """`text` with its ASCII letters in lower case."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """`(word, n)`: runs of letters in whole texts, ASCII letters in lower case; null texts have none."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(LETTERS.findall(lower_cased(text.as_py() or "")))
                if len(counts) > HELD_WORDS:
                    yield _counted(counts, min_letters)
                    counts.clear()
        yield _counted(counts, min_letters)

    found = docs.select("text").mapInArrow(of_batches, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _counted(counts: Counter[str], min_letters: int) -> pa.RecordBatch:
    kept = [(word, n) for word, n in counts.items() if len(word) >= min_letters]
    return pa.record_batch({"word": pa.array([w for w, _ in kept], pa.string()), "n": pa.array([n for _, n in kept], pa.int64())})


def variants(words: DataFrame, times_as_often: int = TIMES_AS_OFTEN) -> DataFrame:
    """`(word, n, n_near, form, form_n, root)` for every row of `words(word, n)`, whose words differ from each other.

    `n_near` counts the words that one inserted, deleted or replaced letter away. `form` is the most frequent of them (of
    equally frequent ones the first in code-point order) if it occurs at least `times_as_often` times as often,
    else null. `root` is where following the forms ends: the word itself if it has none.
    """
    words = written(words.select(F.monotonically_increasing_id().alias("id"), "word", F.col("n").cast("long")), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))).alias("best")
    near = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    often = -F.col("best.less") >= times_as_often * F.col("n")
    formed = written(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(often, F.col("best.word")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n")),
        "forms")
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(steps: DataFrame) -> DataFrame:
    """Follows `steps(word, root)` to their ends, twice as far each time. Counts rise with every step, so none returns."""
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = written(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def neighbours(words: DataFrame) -> DataFrame:
    """`(word, n, near, near_n)`: all pairs of `words(id, word, n)` that are one edit apart, each in both directions."""
    pairs = words.select("id", "word").mapInArrow(_node_pairs, PAIRS)
    other = pairs.select("before", "after", F.col("kind").alias("near_kind"), F.col("id").alias("near_id"))
    replaced = (F.col("kind") != GAP) & (F.col("near_kind") != GAP)
    # Losing any of several equal letters in a row gives the same word; only the last of them counts.
    resized = (F.col("kind") + F.col("near_kind") == LETTER + GAP) & (F.col("kind") != F.col("near_kind"))
    near = words.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (
        # Spark takes the pairs to be as small as the words they come from, and would broadcast all of them.
        pairs.join(other.hint("merge"), ["before", "after"]).where((F.col("id") != F.col("near_id")) & (replaced | resized)).select("id", "near_id")
        .join(words, "id").join(near, "near_id")
        # Nodes are numbered by hashes of their paths, so the words have the last say.
        .where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n"))


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with the node before and the node after every letter and every gap.

    A node's number is a hash of the letters on the path to it, so all tasks number both tries alike.
    """
    for batch in batches:
        for first, end, data, starts in text_chunks(batch["word"]):
            # The first byte of every letter tells where it starts in the array of letters.
            begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            letters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
            low, high = begun[starts[:-1]], begun[starts[1:]]
            size = high - low
            word = np.repeat(np.arange(len(size)), size)
            at = np.arange(len(letters))
            again = np.append(letters[1:] == letters[:-1], False) & (at + 1 < high[word])
            gap_word = np.repeat(np.arange(len(size)), size + 1)
            gap = np.arange(len(gap_word)) - gap_word
            values = mixed(letters + np.uint64(1))
            rows = np.concatenate([word, gap_word])
            before = range_hashes(values, WORD_BASE, low[rows], np.concatenate([at, gap]))
            after = range_hashes(values, WORD_BASE, np.concatenate([at + 1, gap]), high[rows])
            kind = np.concatenate([np.where(again, REPEATED_LETTER, LETTER), np.full(len(gap), GAP)]).astype(np.int32)
            yield pa.record_batch({
                "before": pa.array(before.view(np.int64)), "after": pa.array(after.view(np.int64)), "kind": pa.array(kind),
                "id": batch["id"].take(pa.array(rows + first))})
