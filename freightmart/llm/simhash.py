"""SimHash fingerprints and the groups of documents whose fingerprints nearly agree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.llm.components import connected_components
from freightmart.llm.storage import written
from freightmart.llm.text_arrays import text_chunks

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: A bucket with more fingerprints is divided by further bits before its pairs are compared.
CROWDED = 64


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`(doc_id, fingerprint)` of every whole text; the fingerprint is a 64-bit integer.

    ASCII letters are lower-cased. A bit is 1 if it is 1 in over half of the shingles' hashes, repeats
    included. A text with fewer words has one shingle; one without words, or a null, has fingerprint 0.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_fingerprints(data.tobytes(), starts, shingle_words) for _, _, data, starts in text_chunks(batch["text"])]
            prints = np.concatenate(parts) if parts else np.empty(0, dtype=np.int64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(prints)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_batches, "doc_id long, fingerprint long")


def _fingerprints(data: bytes, starts: np.ndarray, size: int) -> np.ndarray:
    hashes: list[int] = []
    first = np.zeros(len(starts), dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for row in range(len(starts) - 1):
        words = data[starts[row] : starts[row + 1]].lower().split()
        if words:
            text = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            begins = [0, *(ends[:-1] + 1).tolist()]
            hashes += [digest(text[s:e], HASH_SEED) for s, e in zip(begins, ends[size - 1 :].tolist() or [len(text)])]
        first[row + 1] = len(hashes)
    count = np.diff(first)
    prints = np.zeros(len(count), dtype=np.int64)
    if hashes:
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        full = np.flatnonzero(count)
        ones = np.add.reduceat(bits, first[:-1][full], axis=0, dtype=np.int32)
        prints[full] = np.packbits(2 * ones > count[full, None], axis=1).view(">u8")[:, 0].astype(np.uint64).view(np.int64)
    return prints


def near_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """`(doc_id, fingerprint, component_id)`: documents joined by chains of fingerprints at `max_bits` or fewer.

    `component_id` is the smallest doc_id of the chain. Equal fingerprints are reduced to one row before
    any comparison, so copies never meet pair by pair.
    """
    prints = written(prints, "fingerprints")
    nodes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    groups = connected_components(_links(nodes, max_bits))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of nodes within `max_bits`, by multi-index hashing.

    Of two halves of a fingerprint, one differs in at most `max_bits // 2` bits. So each fingerprint is filed
    under both halves and looked up under every value in a Hamming ball around them. A bucket that stays
    crowded is divided in the same way by the halves of the bits that its key leaves open.
    """
    entries = nodes.select("node", "fingerprint", F.lit(0).alias("probes"), F.lit(0).cast("long").alias("key"),
                           F.lit(0).alias("low"))
    found = []
    for width in (32, 16, 8):
        # Written, as counting, comparing and dividing the buckets each read the entries.
        entries = written(_filed(entries, width, max_bits // 2), "filed")
        crowded = written(entries.groupBy("key").count().where(F.col("count") > CROWDED).select("key"), "crowded")
        last = width == 8 or crowded.isEmpty()
        found.append(_compared(entries if last else entries.join(crowded, "key", "left_anti"), max_bits))
        if last:
            break
        entries = entries.join(crowded, "key", "left_semi")
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def _filed(entries: DataFrame, width: int, radius: int) -> DataFrame:
    """Each entry under its own value of both halves and, as a probe, under every value within `radius` bits.

    Two values that differ in one bit have different parities, so with radius 1 only odd values need to probe.
    """
    masks = _ball(width, radius)

    def half(side: int) -> Column:
        at = F.col("low") + side * width
        value = F.call_function("shiftright", F.col("fingerprint"), at).bitwiseAND(F.lit((1 << width) - 1))
        own = F.array(F.lit(0).cast("long"))
        probes = F.concat(own, F.array(*[F.lit(m).cast("long") for m in masks])) if masks else own
        if radius == 1:
            probes = F.when(F.bit_count(value) % 2 == 1, probes).otherwise(own)
        return F.transform(probes, lambda m: F.struct(
            F.xxhash64("key", F.lit(side), value.bitwiseXOR(m)).alias("key"),
            (F.col("probes") * 2 + (m != 0).cast("int")).alias("probes"),
            (F.col("low") + (1 - side) * width).alias("low")))

    return entries.select("node", "fingerprint", F.explode(F.concat(half(0), half(1))).alias("e")).select(
        "node", "fingerprint", "e.probes", "e.key", "e.low")


def _ball(width: int, radius: int) -> list[int]:
    """Masks with one to `radius` of `width` bits set."""
    masks, last = [], [0]
    for _ in range(radius):
        last = sorted({m | 1 << i for m in last for i in range(width) if not m >> i & 1})
        masks += last
    return masks


def _compared(entries: DataFrame, max_bits: int) -> DataFrame:
    """Links among the entries that share a key, each checked over all 64 bits."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            now = [batch[c].to_numpy() for c in ("key", "node", "fingerprint", "probes")]
            now = now if held is None else [np.concatenate(x) for x in zip(held, now)]
            cut = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0
            yield _pairs([x[:cut] for x in now], max_bits)
            held = [x[cut:] for x in now]
        if held is not None:
            yield _pairs(held, max_bits)

    sorted_entries = entries.select("key", "node", "fingerprint", "probes").repartition("key").sortWithinPartitions("key")
    return sorted_entries.mapInArrow(of_batches, "a long, b long")


def _pairs(columns: list[np.ndarray], max_bits: int) -> pa.RecordBatch:
    key, node, bits, probes = columns
    a, b = [], []
    left = np.arange(len(key))
    step = 0
    while len(left):
        step += 1
        left = left[left + step < len(key)]
        left = left[key[left] == key[left + step]]
        right = left + step
        near = (np.bitwise_count((bits[left] ^ bits[right]).view(np.uint64)) <= max_bits) & (probes[left] & probes[right] == 0)
        a.append(node[left[near]])
        b.append(node[right[near]])
    return pa.record_batch({"a": np.concatenate(a) if a else pa.array([], pa.int64()), "b": np.concatenate(b) if b else pa.array([], pa.int64())})
