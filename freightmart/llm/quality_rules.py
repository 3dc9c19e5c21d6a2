"""Rules that keep or reject whole documents: plain counts, then the language of trusted text.

Everything here is a column expression or an aggregation, so it runs inside Spark's own engine.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Counts of the n-gram model are kept in this many buckets, whatever the size of the corpus.
BUCKETS = 1 << 14
#: The raw corpus counts as this many n-grams a bucket in the target model, so that rare buckets say little.
PRIOR = 20.0
#: A document below this mean log-likelihood ratio per n-gram reads unlike trusted text.
MIN_RATIO = -0.04


def _pairs(hashes: str, step: int) -> Column:
    """The hash of each element with the one `step` places on; shorter by `step` elements."""
    count = F.greatest(F.size(hashes) - step, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, count), F.slice(hashes, 1 + step, count), lambda a, b: F.xxhash64(a, b))


def _words() -> Column:
    """The words of `text`; a null text has none."""
    return F.coalesce(F.array_remove(F.split("text", f"{SPACE}+"), ""), F.array().cast("array<string>"))


def grams(docs: DataFrame) -> DataFrame:
    """`(doc_id, ones, twos)`: a 64-bit hash of every word and of every two words in a row."""
    return (
        docs.select("doc_id", F.transform(_words(), lambda w: F.xxhash64(w)).alias("ones"))
        .select("doc_id", "ones", _pairs("ones", 1).alias("twos"))
    )


def with_base_counts(docs: DataFrame) -> DataFrame:
    """`grams(docs)` with the counts of the base rules and `base_failed`.

    n_repeat_words counts the words that lie in any window of 8 words found twice or more in the text.
    """
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(WORD))
    counted = (
        docs.select("doc_id", "text", _words().alias("words"))
        .select(
            "doc_id", F.transform("words", lambda w: F.xxhash64(w)).alias("ones"), lines.alias("lines"),
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"))
        .select(
            "doc_id", "ones", _pairs("ones", 1).alias("twos"), "n_words", "word_chars", "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    )
    return _with_repeat_words(counted).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def _with_repeat_words(counted: DataFrame) -> DataFrame:
    none = F.array().cast("array<bigint>")
    return (
        counted.withColumn("fours", _pairs("twos", 2))
        .withColumn("windows", _pairs("fours", 4)).drop("fours")
        # Most texts repeat no window and stop here.
        .withColumn("windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.col("windows")).otherwise(none))
        .withColumn("sorted", F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).drop("windows")
        .withColumn("next", F.zip_with("sorted", F.slice("sorted", 2, F.greatest(F.size("sorted"), F.lit(1))), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))))
        .withColumn("again", F.zip_with("next", F.concat(F.array(F.lit(False)), F.col("next")), lambda a, b: a | b))
        .withColumn("places", F.sort_array(F.filter(F.zip_with("sorted", "again", lambda s, a: F.when(a, s["i"])), lambda i: i.isNotNull())))
        .withColumn("covered", F.zip_with("places", F.slice("places", 2, F.greatest(F.size("places"), F.lit(1))), lambda a, b: F.least(F.lit(WINDOW_WORDS), b - a)))
        .withColumn("n_repeat_words", F.aggregate("covered", F.lit(0).cast("long"), lambda n, c: n + c))
        .drop("sorted", "next", "again", "places", "covered")
    )


def _bucket(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """log(p in trusted text / p in the raw corpus) for every bucket of hashed n-grams.

    `trusted(doc_id)` names the target documents, which all count. The raw counts cover every document.
    Without trusted text, every ratio is 0.
    """
    ids = trusted.select(F.col("doc_id").alias("trusted_id")).distinct()
    # Joined before the words are hashed, as texts are smaller to move than their hashes. Trusted ids grow with the
    # corpus, so they are merged at every size and never broadcast.
    marked = docs.select("doc_id", "text").join(ids.hint("merge"), F.col("doc_id") == F.col("trusted_id"), "left")
    counts = (
        grams(marked.select(F.col("trusted_id").alias("doc_id"), "text"))
        .select(F.col("doc_id").isNotNull().alias("target"), F.explode_outer(F.concat("ones", "twos")).alias("gram"))
        .groupBy(_bucket(F.col("gram")).alias("bucket"))
        .agg(F.count("gram").alias("raw"), F.count_if("target").alias("target"))
        .where("bucket is not null")
    )
    rows = counts.collect()
    all_raw, all_target = sum(r["raw"] for r in rows), sum(r["target"] for r in rows)
    ratios = [0.0] * BUCKETS
    if all_target:
        prior = PRIOR * BUCKETS
        for row in rows:
            raw_share = row["raw"] / all_raw
            ratios[row["bucket"]] = math.log((row["target"] + prior * raw_share) / (all_target + prior) / raw_share)
    return ratios


def with_ratio(hashed: DataFrame, ratios: list[float]) -> DataFrame:
    """Adds `ratio`: the mean log-likelihood ratio over a document's n-grams, 0 without any."""
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    total = F.aggregate(F.concat("ones", "twos"), F.lit(0.0), lambda s, g: s + F.get(table, _bucket(g)))
    count = F.size("ones") + F.size("twos")
    return hashed.withColumn("ratio", F.when(count > 0, total / count).otherwise(0.0))


def judged(docs: DataFrame, trusted: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """One row a document: the base counts, `base_failed`, `ratio` and `kept`.

    A document is kept if it passes the base rules and its ratio is at least `min_ratio`. Null and empty
    texts have no words, and so fail.
    """
    scored = with_ratio(with_base_counts(docs), log_ratios(docs, trusted))
    verdict = F.struct(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "ratio",
        (~F.col("base_failed") & (F.col("ratio") >= min_ratio)).alias("kept"))
    # A filter on a generated column stays above it; pushed further down, it would compute all counts again.
    return scored.select(F.inline(F.array(verdict)))
