"""Document fingerprints: the k smallest hashes of a text's five-word shingles.

Sketches are plain arrays, so they are built, merged and compared by Spark's own array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def with_sketch(docs: DataFrame, text: str, sketch: str) -> DataFrame:
    """Adds `sketch`: the smallest `SKETCH_SIZE` distinct shingle hashes of the whole of `text`, in order.

    A text with fewer than five words has one shingle, the whole; one without words, or a null, has none.
    """
    words, ones, twos, fours, fives = (f"{sketch}_{part}" for part in ("words", "ones", "twos", "fours", "fives"))

    def joined(left: str, right: str, step: int) -> Column:
        count = F.greatest(F.size(right) - step, F.lit(0))
        return F.zip_with(F.slice(left, 1, count), F.slice(right, 1 + step, count), lambda a, b: F.xxhash64(a, b))

    split = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    whole = F.when(F.size(ones) > 0, F.array(F.xxhash64(ones))).otherwise(F.array().cast("array<bigint>"))
    return (
        docs.withColumn(ones, F.transform(split, lambda w: F.xxhash64(w)))
        .withColumn(twos, joined(ones, ones, 1))
        .withColumn(fours, joined(twos, twos, 2))
        .withColumn(fives, F.when(F.size(ones) < SHINGLE_WORDS, whole).otherwise(joined(fours, ones, 4)))
        .withColumn(sketch, F.slice(F.sort_array(F.array_distinct(fives)), 1, SKETCH_SIZE))
        .drop(words, ones, twos, fours, fives)
    )


def merged(a: str | Column, b: str | Column) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH_SIZE)


def distinct_shingles(sketch: str | Column) -> Column:
    """How many different shingles the text has: exact below `SKETCH_SIZE`, else estimated from the largest hash kept."""
    reach = (F.element_at(sketch, SKETCH_SIZE).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < SKETCH_SIZE, F.size(sketch).cast("double")).otherwise((SKETCH_SIZE - 1) / reach)


def resemblance(a: str | Column, b: str | Column) -> Column:
    """The share of the shingles of either text that both have; 1 if neither has any."""
    both = merged(a, b)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def containment(a: str | Column, b: str | Column) -> Column:
    """The share of the shingles of `a` that `b` has too; 1 if `a` has none."""
    shared = resemblance(a, b) * distinct_shingles(merged(a, b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a)))


def as_text(sketch: str | Column) -> Column:
    """The sketch in hexadecimal digits, 16 a hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
