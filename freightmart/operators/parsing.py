"""Parsing of batch documents as Spark jobs over a table of documents.

A batch document is a ``[SHIPMENT_BATCH]`` section followed by
``[PACKAGE_TYPE_<n>]`` sections of ``key=value`` lines.  Each document is one
row; all parsing is done with regular expressions and higher-order functions
inside one projection, so documents are parsed in parallel on executors and
no document passes through the driver.

Rules kept from the original loader:

* bytes are Latin-1; CRLF and lone CR become LF;
* the header runs from the first ``[SHIPMENT_BATCH]`` to the first LF that is
  followed by ``[PACKAGE_TYPE``; unknown sections stay inside it;
* a package section's body starts after its marker and any whitespace and
  runs to the next LF before another marker, so an empty section absorbs the
  next one;
* a pair is ``word=rest of line``: case-sensitive, untrimmed, last repeat wins;
  ``k = v`` is no pair and ``;k=v`` is the pair ``k``;
* one bad number in any package section rejects the whole document.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightmart.functions.numbers import is_bad_decimal, is_bad_int32, read_count, read_weight_kg
from freightmart.functions.temporal import parse_day_month_year, parse_hhmmss
from freightmart.functions.text import WHITESPACE_CLASS
from freightmart.tables import RAW_HEADER_COLUMNS, RAW_LINE_COLUMNS

LATIN_1 = "ISO-8859-1"
HEADER_MARKER = "[SHIPMENT_BATCH]"
PACKAGE_MARKER_PREFIX = "\n[PACKAGE_TYPE"

_WS = "[" + WHITESPACE_CLASS + "]"
# A package section: marker, optional whitespace, then the body up to the LF
# that precedes the next marker (optionally indented) or the end of the text.
SECTION_PATTERN = (
    r"(?s)\[PACKAGE_TYPE_[0-9]+\]" + _WS + r"*(.*?)(?=\n" + _WS + r"*\[PACKAGE_TYPE_[0-9]+\]|\z)"
)
# A pair: one or more word characters, '=', the rest of the line.
PAIR_PATTERN = r"(?U)([\w²³¹¼-¾]+)=([^\n]*)"

# Numeric keys of a package section, in the order a bad value is reported.
NUMERIC_KEYS = [
    ("total_weight_kg", is_bad_decimal),
    ("package_count", is_bad_int32),
    ("load_percentage_bp", is_bad_int32),
]


def decode_text(content: Column | str, encoding: str = LATIN_1) -> Column:
    """Bytes to text, each Latin-1 byte becoming the character of equal code."""
    c = F.col(content) if isinstance(content, str) else content
    return F.decode(c, encoding)


def normalise_newlines(text: Column) -> Column:
    """CRLF and any remaining lone CR become LF."""
    return F.regexp_replace(text, "\r\n?", "\n")


def batch_documents(landing: DataFrame, encoding: str = LATIN_1) -> DataFrame:
    """Landed objects that are files (not directory markers), with their text
    decoded and line ends normalised.  Repeated names stay separate rows."""
    return landing.where(F.col("file_name") != "").select(
        "file_id", "file_name", "landing_day", "modification_time",
        normalise_newlines(decode_text("content", encoding)).alias("text"),
    )


def header_text(text: Column) -> Column:
    """Characters after the first ``[SHIPMENT_BATCH]`` up to the first LF that
    is followed by ``[PACKAGE_TYPE``, or to the end; NULL without a marker."""
    pos = F.instr(text, HEADER_MARKER)
    after = F.substr(text, pos + F.lit(len(HEADER_MARKER)))
    return F.when(pos > 0, F.substring_index(after, PACKAGE_MARKER_PREFIX, 1))


def package_sections(text: Column) -> Column:
    """Bodies of the package sections in document order (array of text)."""
    return F.regexp_extract_all(text, F.lit(SECTION_PATTERN), 1)


def key_value_pairs(section: Column) -> Column:
    """Every ``word=rest of line`` match, left to right, as (key, value) structs."""
    keys = F.regexp_extract_all(section, F.lit(PAIR_PATTERN), 1)
    values = F.regexp_extract_all(section, F.lit(PAIR_PATTERN), 2)
    return F.zip_with(keys, values, lambda k, v: F.struct(k.alias("key"), v.alias("value")))


def lookup(pairs: Column, key: str) -> Column:
    """Value of the last pair with this key, NULL when absent."""
    return F.try_element_at(F.filter(pairs, lambda p: p["key"] == key), F.lit(-1))["value"]


def _text_or_empty(pairs: Column, key: str) -> Column:
    return F.coalesce(lookup(pairs, key), F.lit(""))


def extract_header_sections(docs: DataFrame) -> DataFrame:
    """file_id and the header section text of every document."""
    return docs.select("file_id", header_text(F.col("text")).alias("header_text"))


def explode_package_sections(docs: DataFrame) -> DataFrame:
    """One row per package section: file_id, section_index (from 1), section_text."""
    return docs.select(
        "file_id", F.posexplode(package_sections(F.col("text"))).alias("pos", "section_text")
    ).select("file_id", (F.col("pos") + 1).cast("int").alias("section_index"), "section_text")


def extract_key_values(docs: DataFrame) -> DataFrame:
    """One row per file, section (0 for the header) and key with its last value."""
    sections = docs.select(
        "file_id",
        F.concat(
            F.array(F.struct(F.lit(0).alias("idx"), header_text(F.col("text")).alias("body"))),
            F.transform(package_sections(F.col("text")),
                        lambda s, i: F.struct((i + 1).alias("idx"), s.alias("body"))),
        ).alias("sections"),
    ).select("file_id", F.inline("sections")).where(F.col("body").isNotNull())
    pairs = sections.select(
        "file_id", F.col("idx").cast("int").alias("section_index"),
        F.posexplode(key_value_pairs(F.col("body"))).alias("pos", "pair"),
    )
    # Last repeat wins: keep the value of the greatest position per key.
    return pairs.groupBy("file_id", "section_index", F.col("pair.key").alias("key")).agg(
        F.max_by(F.col("pair.value"), F.col("pos")).alias("value")
    )


def _section_struct(pairs: Column, index: Column) -> Column:
    """Typed values of one package section from its (key, value) pairs."""
    raw = {key: lookup(pairs, key) for key, _ in NUMERIC_KEYS}
    bad_candidates = F.array(*[
        F.when(check(raw[key]), F.struct(
            (index + 1).cast("int").alias("section_index"), F.lit(key).alias("bad_key"),
            raw[key].alias("bad_value"),
        ))
        for key, check in NUMERIC_KEYS
    ])
    first_bad = F.try_element_at(F.filter(bad_candidates, lambda b: b.isNotNull()), F.lit(1))
    return F.struct(
        (index + 1).cast("int").alias("section_index"),
        _text_or_empty(pairs, "package_class").alias("package_class"),
        read_weight_kg(raw["total_weight_kg"]).alias("total_weight_kg"),
        read_count(raw["load_percentage_bp"]).alias("load_percentage_bp"),
        read_count(raw["package_count"]).alias("package_count"),
        _text_or_empty(pairs, "routing_rules").alias("routing_rules"),
        _text_or_empty(pairs, "destination_hubs").alias("destination_hubs"),
        first_bad.alias("bad"),
    )


def parse_documents(docs: DataFrame, loaded_at: dt.datetime | Column, remarks_key: str = "Remarks") -> DataFrame:
    """Parse every document; ``loaded_at`` is one load time for all or a column of ``docs``.

    Output, one row per document: file_id, file_name, landing_day,
    modification_time, ``header`` (struct of the ten raw header columns),
    ``lines`` (array of typed package-section structs), ``sections`` (count)
    and ``bad`` (the first bad number, or NULL when the document is accepted).

    The regular expressions run once per section in the first projection;
    the typed values are read from the resulting pair arrays in the second.
    """
    pairs = docs.select(
        "file_id", "file_name", "landing_day", "modification_time",
        F.coalesce(key_value_pairs(header_text(F.col("text"))), F.array()).alias("_header_pairs"),
        F.transform(package_sections(F.col("text")), key_value_pairs).alias("_section_pairs"),
    )
    hp = F.col("_header_pairs")
    header = F.struct(
        _text_or_empty(hp, "ShipmentBatchID").alias("shipment_batch_ID"),
        parse_day_month_year(lookup(hp, "DispatchDate"), lookup(hp, "Date")).alias("dispatch_date"),
        parse_hhmmss(lookup(hp, "DispatchTime")).alias("dispatch_time"),
        parse_day_month_year(lookup(hp, "CompletionDate"), lookup(hp, "Date")).alias("completion_date"),
        parse_hhmmss(lookup(hp, "CompletionTime")).alias("completion_time"),
        _text_or_empty(hp, "OriginFacilityID").alias("origin_facility_ID"),
        _text_or_empty(hp, "ShipmentCategory").alias("shipment_category"),
        _text_or_empty(hp, "HandlingClass").alias("handling_class"),
        _text_or_empty(hp, remarks_key).alias("remarks"),
        F.lit(loaded_at).cast("timestamp_ntz").alias("creation_data"),
    )
    typed = pairs.select(
        "file_id", "file_name", "landing_day", "modification_time", header.alias("header"),
        F.transform("_section_pairs", _section_struct).alias("lines"),
    )
    return typed.select(
        "file_id", "file_name", "landing_day", "modification_time", "header", "lines",
        F.size("lines").cast("bigint").alias("sections"),
        F.try_element_at(
            F.filter(F.transform("lines", lambda s: s["bad"]), lambda b: b.isNotNull()), F.lit(1)
        ).alias("bad"),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("bad").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("bad").isNotNull())


def parse_headers(parsed: DataFrame, with_file_id: bool = True) -> DataFrame:
    """One typed raw header row per accepted document.

    Accepted rows are selected by a generator over a conditional one-element
    array rather than a filter, so the optimizer cannot push the acceptance
    test below the parse and evaluate the parse twice."""
    cols = ([F.col("file_id")] if with_file_id else []) + [F.col("header")[c].alias(c) for c in RAW_HEADER_COLUMNS]
    kept = F.when(F.col("bad").isNull(), F.array(F.struct(*cols)))
    return parsed.select(F.inline(kept))


def parse_package_lines(parsed: DataFrame, with_section: bool = True) -> DataFrame:
    """One typed raw line row per package section of each accepted document,
    carrying the header's batch ID."""
    lines = parsed.select(
        "file_id", F.col("header.shipment_batch_ID").alias("shipment_batch_ID"),
        F.explode(F.when(F.col("bad").isNull(), F.col("lines"))).alias("l"),
    )
    cols = [F.col("shipment_batch_ID")] + [F.col("l." + c).alias(c) for c in RAW_LINE_COLUMNS[1:]]
    if with_section:
        cols = [F.col("file_id"), F.col("l.section_index").alias("section_index")] + cols
    return lines.select(*cols)


def quarantine_bad_files(parsed: DataFrame) -> DataFrame:
    """Documents rejected whole, with the first bad value (by section, then
    weight, count, load): file_id, file_name, section_index, bad_key, bad_value."""
    row = F.struct("file_id", "file_name", F.col("bad.section_index").alias("section_index"),
                   F.col("bad.bad_key").alias("bad_key"), F.col("bad.bad_value").alias("bad_value"))
    return parsed.select(F.inline(F.when(F.col("bad").isNotNull(), F.array(row))))


def ingest_status(parsed: DataFrame, *more: Column) -> DataFrame:
    """Per file: status, the header's batch ID and its package rows (0 if rejected), then ``more`` columns of the parsed file."""
    ok = F.col("bad").isNull()
    return parsed.select(
        "file_id", "file_name",
        F.when(ok, "accepted").otherwise("rejected").alias("status"),
        F.col("header.shipment_batch_ID").alias("shipment_batch_ID"),
        F.when(ok, F.col("sections")).otherwise(F.lit(0)).cast("bigint").alias("line_rows"),
        *more,
    )


def audit_columns() -> list[Column]:
    """Counts of a load over its parsed documents: files, sections (all), headers, lines and rejects."""
    ok = F.col("bad").isNull()
    return [
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("sections"), F.lit(0)).cast("bigint").alias("sections"),
        F.count_if(ok).alias("headers"),
        F.coalesce(F.sum(F.when(ok, F.col("sections"))), F.lit(0)).cast("bigint").alias("lines"),
        F.count_if(~ok).alias("rejected"),
    ]


def batches_lost_to_rejects(parsed: DataFrame, raw_headers: DataFrame) -> DataFrame:
    """Batches that only rejected documents name and that the warehouse lacks, with the days these landed."""
    named = F.struct(F.col("header.shipment_batch_ID").alias("shipment_batch_ID"), "landing_day",
                     F.col("bad").isNotNull().alias("is_rejected"))
    files = parsed.select(F.inline(F.when(F.col("header.shipment_batch_ID") != "", F.array(named))))
    per_batch = files.groupBy("shipment_batch_ID").agg(
        F.count(F.lit(1)).alias("rejected_files"), F.bool_and("is_rejected").alias("all_rejected"),
        F.min("landing_day").alias("first_day"), F.max("landing_day").alias("last_day"))
    lost = per_batch.where("all_rejected").drop("all_rejected")
    return lost.join(raw_headers.select("shipment_batch_ID"), "shipment_batch_ID", "left_anti")


def reject_reasons_by_day(parsed: DataFrame) -> DataFrame:
    """Rejected documents per landing day and first bad key, with the day's
    document count.  Documents are grouped once, accepted ones under no key."""
    counts = parsed.groupBy("landing_day", F.col("bad.bad_key").alias("bad_key")).agg(F.count(F.lit(1)).alias("rejected_files"))
    documents = F.sum("rejected_files").over(Window.partitionBy("landing_day"))
    return counts.withColumn("documents", documents).where("bad_key is not null")
