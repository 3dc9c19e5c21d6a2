"""A quality classifier learned without labels: overlapping heuristics vote, and their votes train a scorer."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.llm.ngram_features import ngram_counts, unit_rows
from freightmart.llm.text_arrays import text_chunks, word_bounds

#: Byte n-grams of these sizes, hashed to 2**12 columns, are what the scorer sees.
SIZES = (1, 2, 3)
BITS = 12
#: The scorer is trained on at most so many documents, chosen by a hash of their id.
TRAINING_TEXTS = 3000
MIN_SCORE = 0.4

BAD, GOOD, ABSTAIN = range(3)
ROUNDS = 50
#: The share of good documents that the votes are weighed against.
GOOD_SHARE = 0.85
#: An objection lowers the log-odds by at least this much: labellers may be weak, but not contrary.
LEAST_DOUBT = 3.0


def _bytes(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in characters])


SYMBOLS = _bytes("#*$%&|<>@^~{}[]\\")
UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LOWER = _bytes("abcdefghijklmnopqrstuvwxyz")
DIGITS = _bytes("0123456789")
SHOUTS = _bytes("!?")


def _objection(value: np.ndarray, limit: float) -> np.ndarray:
    return np.where(value >= limit, BAD, ABSTAIN)


def votes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The labellers' votes on each text, a column a labeller: symbols, capitals, shouting, digits, short text, repeated lines, repeated words, odd words."""
    rows = len(starts) - 1
    row = np.repeat(np.arange(rows) << 8, np.diff(starts))
    counts = np.bincount(row + data, minlength=rows << 8).reshape(rows, 256)
    begin, end, first = word_bounds(data, starts)
    words = np.diff(first)
    per_word = 1 / np.maximum(words, 1)
    letters = np.concatenate([[0], np.cumsum(end - begin)])[first]
    raw = data.tobytes()
    lines = [[x for x in raw[a:b].split(b"\n") if x.strip()] for a, b in zip(starts[:-1], starts[1:])]
    again = np.array([1 - len(set(x)) / len(x) if x else 0.0 for x in lines])
    capitals, small = counts[:, UPPER].sum(axis=1), counts[:, LOWER].sum(axis=1)
    length = np.diff(letters) * per_word
    spoken = [raw[a:b].split() for a, b in zip(starts[:-1], starts[1:])]
    stuck = np.array([sum(map(eq, x, x[1:])) for x in spoken]) * per_word
    return np.stack([
        _objection(counts[:, SYMBOLS].sum(axis=1) * per_word, 0.3),
        _objection(capitals / np.maximum(capitals + small, 1), 0.4),
        _objection(counts[:, SHOUTS].sum(axis=1) * per_word, 0.4),
        _objection(counts[:, DIGITS].sum(axis=1) * per_word, 2.0),
        np.where(words < 20, BAD, np.where(words >= 50, GOOD, ABSTAIN)),
        _objection(again, 0.3),
        _objection(stuck, 0.2),
        np.where((length < 2.5) | (length > 14), BAD, np.where((length > 3.5) & (length < 10), GOOD, ABSTAIN)),
    ], axis=1)


LABELLERS = 8


def label_model(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability that a document with each pattern of votes is good.

    Expectation-maximisation, started from distrust of whatever any labeller objects to: the probabilities give
    how often each labeller votes how in both classes, and these give the probabilities anew. An abstention says
    nothing. No document is labelled by hand.
    """
    good = np.where((patterns == BAD).any(axis=1), 0.02, GOOD_SHARE)
    for _ in range(ROUNDS):
        log_odds = np.full(len(good), np.log(GOOD_SHARE / (1 - GOOD_SHARE)))
        in_good, in_bad = counts * good, counts * (1 - good)
        for given in patterns.T:
            for vote in (BAD, GOOD):
                same = given == vote
                share_of_good = (in_good[same].sum() + 0.1) / (in_good.sum() + 1)
                share_of_bad = (in_bad[same].sum() + 0.1) / (in_bad.sum() + 1)
                told = np.log(share_of_good / share_of_bad)
                log_odds[same] += max(told, 0.0) if vote == GOOD else min(told, -LEAST_DOUBT)
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good


@dataclass
class QualityScorer:
    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(_features(data, starts) @ self.weights + self.bias)))


def _features(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return unit_rows(np.sqrt(ngram_counts(data, starts, SIZES, BITS)))


def learned(docs: DataFrame) -> QualityScorer:
    """Weighs the labellers over all of `docs`, then fits the scorer to their joint judgement of a bounded sample."""

    def patterns_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, starts in text_chunks(batch["text"]):
                yield pa.record_batch({"pattern": pa.array(votes(data, starts) @ 3 ** np.arange(LABELLERS))})

    seen = docs.select("text").mapInArrow(patterns_of, "pattern long").groupBy("pattern").count().collect()
    if not seen:
        return QualityScorer(np.zeros(1 << BITS), 0.0)
    pattern = np.array([r["pattern"] for r in seen])
    good = dict(zip(pattern.tolist(), label_model(pattern[:, None] // 3 ** np.arange(LABELLERS) % 3, np.array([r["count"] for r in seen]))))

    def sample_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, starts in text_chunks(batch["text"]):
                rows = _features(data, starts).astype(np.float16)
                yield pa.record_batch({"pattern": pa.array(votes(data, starts) @ 3 ** np.arange(LABELLERS)), "features": pa.array([r.tobytes() for r in rows], pa.binary())})

    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    rows = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").mapInArrow(sample_of, "pattern long, features binary").collect()
    return _fitted(np.array([np.frombuffer(r["features"], dtype=np.float16) for r in rows]).astype(np.float32), np.array([good[r["pattern"]] for r in rows]))


def _fitted(features: np.ndarray, good: np.ndarray, steps: int = 300, rate: float = 20.0, decay: float = 1e-5) -> QualityScorer:
    """Logistic regression on probabilities instead of labels, both classes weighing the same."""
    weight = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    weight /= weight.sum()
    weights, bias = np.zeros(features.shape[1], dtype=np.float32), 0.0
    for _ in range(steps):
        # In the matrix's own precision, or every step would copy it.
        error = (weight * (1 / (1 + np.exp(-(features @ weights + bias))) - good)).astype(np.float32)
        weights -= np.float32(rate) * (error @ features + np.float32(decay) * weights)
        bias -= rate / 10 * float(error.sum())
    return QualityScorer(weights, bias)


def scored(docs: DataFrame, scorer: QualityScorer, min_score: float = MIN_SCORE) -> DataFrame:
    """`(doc_id, score, kept)` for every whole text; null and empty texts get score 0 and aren't kept."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, starts in text_chunks(batch["text"]):
                score = np.where(np.diff(starts) > 0, shared.value.scores(data, starts), 0.0).astype(np.float64)
                yield pa.record_batch({"doc_id": batch["doc_id"][first:end], "score": pa.array(score), "kept": pa.array((score >= min_score) & (np.diff(starts) > 0))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_batches, "doc_id long, score double, kept boolean")
