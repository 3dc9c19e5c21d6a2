"""Credentials in texts: candidates by their form, false positives removed by a random forest."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.llm.storage import written

#: A candidate is a run of at least 16 of these characters with a digit in it.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{16,}={0,2}")
#: Words before a candidate that name a credential.
NAMES = re.compile(r"token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|bearer|auth", re.IGNORECASE)
PLACEHOLDERS = re.compile(r"test|example|sample|mock|fixture|doc", re.IGNORECASE)
NEIGHBOURHOOD = 40
#: Words that a secret doesn't consist of: the most frequent ones of the corpus.
DICTIONARY_WORDS = 20_000
#: At most so many different findings of each kind train the forest, chosen by a hash of their text.
TRAINING_FINDINGS = 10_000
TREES = 20
MIN_PROBABILITY = 0.5

FEATURES = ["length", "transitions", "digits", "capitals", "hexadecimal", "distinct", "known_words", "named", "assigned", "quoted", "placeholder_path", "placeholder_near"]
FOUND = "doc_id long, start int, end int, value string, before string, features array<double>"


def dictionary(docs: DataFrame) -> list[str]:
    """The most frequent words of 3 to 15 letters, counted over every text."""
    words = docs.select(F.explode_outer(F.split(F.lower("text"), "[^a-z]+")).alias("word"))
    words = words.where(F.length("word").between(3, 15)).groupBy("word").count().where("count > 1")
    # Written first: collected directly, every partition's own most frequent words would go to the driver.
    frequent = written(words.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).select("word"), "dictionary")
    return [r["word"] for r in frequent.collect()]


def features(value: str, before: str, after: str, path: str, known: set[str]) -> list[float]:
    """A candidate in numbers, in the order of `FEATURES`."""
    size = len(value)
    kinds = ["0" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "-" for c in value]
    parts = [w for w in re.split("[^a-z]+", value.lower()) if len(w) > 2]
    return [
        size,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
        kinds.count("0") / size,
        kinds.count("A") / size,
        float(re.fullmatch("[0-9a-fA-F]+", value) is not None),
        len(set(value)) / size,
        sum(len(w) for w in parts if w in known) / size,
        float(NAMES.search(before) is not None),
        float(re.search(r"[=:]\s*[\"']?$", before) is not None),
        float(before[-1:] in {'"', "'"} and after[:1] == before[-1:]),
        float(PLACEHOLDERS.search(path) is not None),
        float(PLACEHOLDERS.search(before + " " + after) is not None),
    ]


def candidates(docs: DataFrame, words: list[str], path: str | None = None) -> DataFrame:
    """Every candidate of every whole text, with its place in characters; null texts have none.

    `path` names the column that says where a document comes from, if there is one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(set(words))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, where in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "path"))):
                for m in CANDIDATE.finditer(text or ""):
                    before, after = text[max(0, m.start() - NEIGHBOURHOOD) : m.start()], text[m.end() : m.end() + NEIGHBOURHOOD]
                    rows.append((doc_id, m.start(), m.end(), m[0], before, features(m[0], before, after, where or "", shared.value)))
            if rows:
                types = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.list_(pa.float64())]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "start", "end", "value", "before", "features"])

    where = F.col(path).cast("string") if path else F.lit("")
    return docs.select(F.col("doc_id").cast("long"), "text", where.alias("path")).mapInArrow(of_batches, FOUND)


def with_labels(found: DataFrame) -> DataFrame:
    """Adds `is_secret` where strict rules can tell, else null: findings to learn from when none are labelled by hand.

    True: assigned to the name of a credential and not a placeholder. False: digits only, such as card and
    phone numbers, or mostly known words.
    """
    feature = {name: F.col("features")[i] for i, name in enumerate(FEATURES)}
    plain = (feature["digits"] == 1) | (feature["known_words"] > 0.6)
    named = (feature["named"] == 1) & (feature["assigned"] == 1) & (feature["placeholder_near"] == 0) & (feature["placeholder_path"] == 0)
    return found.withColumn("is_secret", F.when(plain, False).when(named, True))


def learned(labelled: DataFrame) -> RandomForestClassificationModel | None:
    """A forest from `labelled(features, value, is_secret)`; None unless there are findings of both kinds.

    Both kinds weigh the same, however rare one of them is.
    """
    different = labelled.where("is_secret is not null").select("features", "value", "is_secret").distinct()
    of_kind = [different.where(kind).orderBy(F.xxhash64("value", "features"), "value").limit(TRAINING_FINDINGS) for kind in ("is_secret", "not is_secret")]
    rows = of_kind[0].union(of_kind[1]).select(array_to_vector("features").alias("features"), F.col("is_secret").cast("double").alias("label")).cache()
    try:
        counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        if len(counts) < 2:
            return None
        most = max(counts.values())
        weight = F.when(F.col("label") == 1, most / counts[1.0]).otherwise(most / counts[0.0])
        return RandomForestClassifier(numTrees=TREES, maxDepth=6, seed=1, weightCol="weight").fit(rows.withColumn("weight", weight))
    finally:
        rows.unpersist()


def secrets(found: DataFrame, forest: RandomForestClassificationModel | None, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """`(doc_id, start, end, value, probability)` of the candidates that the forest takes for secrets.

    Without a forest, all but those that strict rules exclude are returned with probability 1.
    """
    if forest is None:
        return with_labels(found).where("coalesce(is_secret, true)").select("doc_id", "start", "end", "value", F.lit(1.0).alias("probability"))
    judged = forest.transform(found.withColumn("features", array_to_vector("features")))
    return judged.select("doc_id", "start", "end", "value", vector_to_array("probability")[1].alias("probability")).where(F.col("probability") >= min_probability)


def scanned(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The secrets in `docs`, by a forest that learns from the findings that strict rules can label."""
    found = written(candidates(docs, dictionary(docs), path), "findings")
    return secrets(found, learned(with_labels(found)))


def redacted(docs: DataFrame, found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """`docs` with every given secret in `text` replaced by `mark`."""
    spans = found.groupBy(F.col("doc_id").alias("found_id")).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        out = []
        for text, start, end in zip(texts, starts, ends):
            if text is not None:
                edges = zip([0, *end], [*start, len(text)])
                text = mark.join(text[a:b] for a, b in edges)
            out.append(text)
        return pd.Series(out, dtype=object)

    rows = docs.select(F.struct(*docs.columns).alias("row")).join(spans, F.col("row.doc_id") == F.col("found_id"), "left")
    clean = F.pandas_udf(without, "string")(F.when(F.col("spans").isNotNull(), F.col("row.text")), "spans.start", "spans.end")
    return rows.withColumn("clean", clean).select(F.col("row").withField("text", F.coalesce("clean", "row.text")).alias("row")).select("row.*")
