"""Jobs over a folder of input tables, `<folder>/<table>.parquet`: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.llm import (
    byte_bpe, language_id, license_scan, packing, phrases, quality_rules, repeated_passages, secret_scan, simhash, url_filter, weak_quality)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judge_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep: base counts, then likeness to the documents labelled as good."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return quality_rules.judged(_table(spark, folder, "documents"), trusted)


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint, in 16 hexadecimal digits, and the group of near copies it is in."""
    groups = simhash.near_groups(simhash.fingerprints(_table(spark, folder, "documents")))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of over 50 words that repeat an earlier one, each with the document that has the earlier one."""
    return repeated_passages.repeated_passages(_table(spark, folder, "documents"))


def encode_byte_bpe(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its ids and of what they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = byte_bpe.encoded(_table(spark, folder, "documents"), ranks)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.packed(_table(spark, folder, "documents"), read_tokenizer(tokenizer_dir))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The JSON description of the tokenizer that sequences are packed with."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


#: Host, path and verdict.
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, and the rule that says so."""
    return url_filter.judged(_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a fifth of the documents, told by their id, is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.learned(docs.where(~held_out))
    return language_id.identified(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from heuristics that vote on the same documents."""
    docs = _table(spark, folder, "documents")
    return weak_quality.scored(docs, weak_quality.learned(docs))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in the documents and where they stand; `source` tells where a document comes from."""
    return secret_scan.scanned(_table(spark, folder, "documents"), "source").drop("value")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.phrases(_table(spark, folder, "documents"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences every document names or quotes."""
    return license_scan.scanned(_table(spark, folder, "documents"))
