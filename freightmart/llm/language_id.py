"""Language identification with a string kernel, learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightmart.llm.ngram_features import ngram_counts, unit_rows
from freightmart.llm.text_arrays import text_chunks

#: Byte n-grams of these sizes make up the blended spectrum; their presence is hashed to 2**13 columns.
SIZES = (1, 2, 3, 4)
BITS = 13
#: At most so many labelled documents of each language are learned from, chosen by a hash of their id.
TRAINING_TEXTS = 400
#: Of these, so many of each language are landmarks.
LANDMARKS = 32
RIDGE = 1e-3
UNDETERMINED = "und"

#: Letters in lower case; other ASCII characters are blanks.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(128)]


@dataclass
class LanguageModel:
    """One-versus-rest kernel ridge regression on the kernel values with the landmarks."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, presence: np.ndarray) -> np.ndarray:
        return (unit_rows(presence) @ self.landmarks.T) @ self.weights


def _presence(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return ngram_counts(FOLDED[data], starts, SIZES, BITS) > 0


def learned(labelled: DataFrame) -> LanguageModel:
    """Learns from `labelled(doc_id, text, lang)`; rows with a null text or language are left out.

    What reaches the driver is bounded by the number of languages: a kilobyte for each training text.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.where("text is not null and lang is not null").select("doc_id", "lang")
        .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= TRAINING_TEXTS)
    )
    texts = labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "place", "text")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, starts in text_chunks(batch["text"]):
                bits = np.packbits(_presence(data, starts), axis=1)
                yield pa.record_batch({"lang": batch["lang"][first:end], "place": batch["place"][first:end],
                                       "bits": pa.array([b.tobytes() for b in bits], pa.binary())})

    rows = sorted(texts.mapInArrow(of_batches, "lang string, place int, bits binary").collect())
    languages = sorted({r["lang"] for r in rows})
    if not rows:
        return LanguageModel([], np.zeros((0, 1 << BITS), dtype=np.float32), np.zeros((0, 0), dtype=np.float32))
    kernel_rows = unit_rows(np.unpackbits(np.array([np.frombuffer(r["bits"], dtype=np.uint8) for r in rows]), axis=1))
    landmarks = kernel_rows[[r["place"] <= LANDMARKS for r in rows]]
    to_landmarks = (kernel_rows @ landmarks.T).astype(np.float64)
    among = (landmarks @ landmarks.T).astype(np.float64)
    target = np.array([[1.0 if r["lang"] == name else -1.0 for name in languages] for r in rows])
    system = to_landmarks.T @ to_landmarks + RIDGE * len(rows) * among + 1e-6 * np.eye(len(among))
    return LanguageModel(languages, landmarks, np.linalg.solve(system, to_landmarks.T @ target).astype(np.float32))


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`(doc_id, lang_pred, score)` for every whole text; the score runs from 0 to 1.

    A null text, one without any letter, or any text if the model knows no language, is `und` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for first, end, data, starts in text_chunks(batch["text"]):
                best, score = np.full(end - first, -1), np.zeros(end - first)
                told = np.flatnonzero(np.diff(starts))
                if len(told) and model.languages:
                    scores = model.scores(_presence(data, starts)[told])
                    best[told] = scores.argmax(axis=1)
                    score[told] = np.clip((scores.max(axis=1) + 1) / 2, 0, 1)
                yield pa.record_batch({"doc_id": batch["doc_id"][first:end], "lang_pred": pa.array(names[best], pa.string()), "score": pa.array(score)})

    texts = docs.select(F.col("doc_id").cast("long"), F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    return texts.mapInArrow(of_batches, "doc_id long, lang_pred string, score double")
