"""Ingest jobs: landed documents to parsed rows, the ledger and the raw tables.

Jobs that write take a fresh folder under the shared checkpoint folder
(``spark.checkpoint.dir``).  Parsed documents are written once and every
output (headers, lines, rejects, counts) is read from that table, so a
document is parsed exactly once and later steps do not depend on a long
lineage.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from freightmart.operators import ledger as ledger_ops
from freightmart.operators import parsing
from freightmart.session import path_exists, workspace
from freightmart.sources import landing as landing_src
from freightmart.sources.warehouse import RawTables, append_daily_parquet, read_daily_parquet, write_by_load_date
from freightmart.tables import RAW_HEADER_TABLE, RAW_LINE_TABLE, Tables

log = logging.getLogger(__name__)

# Load time stamped on headers ingested for a landing day: 01:00 the next day.
LOAD_HOUR = 1
AUDIT_COUNTS = ["files", "sections", "headers", "lines", "rejected"]


def load_time_for(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(LOAD_HOUR))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame once and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parsed_documents(landing: DataFrame, loaded_at: dt.datetime | None = None, encoding: str = parsing.LATIN_1) -> DataFrame:
    """Landed files parsed; without ``loaded_at``, each is stamped for the morning after it landed."""
    if loaded_at is None:
        loaded_at = F.to_timestamp_ntz(F.date_add("landing_day", 1)) + F.make_dt_interval(hours=F.lit(LOAD_HOUR))
    return parsing.parse_documents(parsing.batch_documents(landing, encoding), loaded_at)


def store_parsed(parsed: DataFrame, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Write parsed documents to ``path`` and count them while they are written."""
    counts = Observation()
    stored = materialize(parsed.observe(counts, *parsing.audit_columns()), path)
    return stored, {name: counts.get.get(name) or 0 for name in AUDIT_COUNTS}


# -- parsing -----------------------------------------------------------------------------------------------

def decode_batch_files(spark: SparkSession, folder: str) -> DataFrame:
    return landing_src.decode_batch_files(Tables(spark, folder).landing_files)


def extract_header_sections(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.extract_header_sections(parsing.batch_documents(Tables(spark, folder).landing_files))


def explode_package_sections(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.explode_package_sections(parsing.batch_documents(Tables(spark, folder).landing_files))


def extract_key_values(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.extract_key_values(parsing.batch_documents(Tables(spark, folder).landing_files))


def parse_headers(spark: SparkSession, folder: str, loaded_at: dt.datetime = dt.datetime(2026, 6, 4, 1)) -> DataFrame:
    return parsing.parse_headers(parsed_documents(Tables(spark, folder).landing_files, loaded_at))


def parse_package_lines(spark: SparkSession, folder: str,
                        loaded_at: dt.datetime = dt.datetime(2026, 6, 4, 1)) -> DataFrame:
    return parsing.parse_package_lines(parsed_documents(Tables(spark, folder).landing_files, loaded_at))


def quarantine_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    return parsing.quarantine_bad_files(parsed_documents(Tables(spark, folder).landing_files, dt.datetime(2026, 6, 4, 1)))


def reject_reasons_by_day(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parsed_documents(Tables(spark, folder).landing_files, dt.datetime(2026, 6, 4, 1))
    return parsing.reject_reasons_by_day(parsed)


def batches_lost_to_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Batches missing because every file that names them was rejected; their senders owe new files."""
    t = Tables(spark, folder)
    return parsing.batches_lost_to_rejects(parsed_documents(t.landing_files, dt.datetime(2026, 6, 4, 1)), t.raw_headers)


def ingest_audit(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 6, 3)) -> DataFrame:
    """What the load of one day brought, counted while its documents are written."""
    day_files = Tables(spark, folder).landing_files.where(F.col("landing_day") == F.lit(day))
    _, counts = store_parsed(parsed_documents(day_files), workspace(spark, "audit"))
    return spark.createDataFrame([(day, *counts.values())], "landing_day date, " + ", ".join(f"{c} bigint" for c in AUDIT_COUNTS))


# -- landing area and ledger -----------------------------------------------------------------------------

def scan_landing_day(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 6, 15)) -> DataFrame:
    """Land one day's objects in the day-partitioned landing area, then read
    that day's prefix back."""
    root = workspace(spark, "landing") + "/area"
    landing_src.write_landing_area(Tables(spark, folder).landing_files.where(F.col("landing_day") == F.lit(day)), root)
    return landing_src.scan_landing_day(landing_src.read_landing_day(spark, root, day), day)


def changed_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_ops.changed_resent_files(Tables(spark, folder).landing_files)


def _report_unparsed(versions: DataFrame) -> DataFrame:
    bad = ledger_ops.unparsed_versions(versions)
    n = bad.count()
    if n:
        log.warning("%d ledger version(s) are not JSON objects and add no names", n)
    return bad


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    versions = Tables(spark, folder).upload_ledger
    _report_unparsed(versions)
    return ledger_ops.read_ledger(versions)


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger_ops.ledger_reconciliation(t.upload_ledger, t.landing_files)


def find_new_files(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 6, 12),
                   cutoff: dt.time = dt.time(12)) -> DataFrame:
    """Files listed from ``cutoff`` on whose name is neither in the ledger nor
    among the files landed earlier that day."""
    t = Tables(spark, folder)
    noon = F.lit(dt.datetime.combine(day, cutoff)).cast("timestamp_ntz")
    todays = t.landing_files.where((F.col("landing_day") == F.lit(day)) & (F.col("file_name") != ""))
    landed_today = todays.where(F.col("modification_time") < noon)
    listing = todays.where(F.col("modification_time") >= noon)
    seen = ledger_ops.seen_names(t.upload_ledger, day)
    return ledger_ops.find_new_files(listing, seen, landed_today).select("file_id", "file_name")


class LedgerStore:
    """The ledger as a table with one processed name per row, partitioned by
    the day the name was added; seeded from the JSON ledger versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def seed(self, names: DataFrame) -> None:
        names.select("file_name", F.lit(None).cast("date").alias("added_on")).write.mode("overwrite").parquet(
            self.path + "/seed")

    def append(self, names: DataFrame, day: dt.date) -> None:
        """Record new names for a day; a rerun of the day replaces its entries."""
        (names.select("file_name").withColumn("added_on", F.lit(day).cast("date"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("added_on").parquet(self.path + "/added"))

    def names(self) -> DataFrame:
        seeded = self.spark.read.parquet(self.path + "/seed")
        if not path_exists(self.spark, self.path + "/added"):
            return seeded
        added = self.spark.read.parquet(self.path + "/added")
        return seeded.unionByName(added.select("file_name", "added_on"))


def update_ledger(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 6, 20)) -> DataFrame:
    """Add the day's newly landed names to the ledger; nothing is written when
    no name is new."""
    t = Tables(spark, folder)
    store = LedgerStore(spark, workspace(spark, "ledger"))
    seen = ledger_ops.seen_names(t.upload_ledger, day)
    store.seed(seen)
    arrivals = t.landing_files.where((F.col("landing_day") == F.lit(day)) & (F.col("file_name") != ""))
    new = arrivals.select("file_name").distinct().join(seen, "file_name", "left_anti")
    if not new.isEmpty():
        store.append(new, day)
    return store.names().groupBy("file_name").agg(
        F.bool_and(F.col("added_on").isNotNull()).alias("is_new"))


def new_arrivals(landing: DataFrame, seen: DataFrame, day: dt.date) -> DataFrame:
    """The day's arrivals whose name is not seen, one row per name (the latest
    modification, ties to the higher file_id).

    Names grow with the files and the ledger with every load, so both are merged and never pass through the driver.
    Only names meet the ledger; the rest of each row is fetched for the chosen files."""
    arrivals = landing.where((F.col("landing_day") == F.lit(day)) & (F.col("file_name") != ""))
    names = arrivals.select("file_name", "file_id", "modification_time")
    chosen = ledger_ops.latest_per_name(names.join(seen.hint("merge"), "file_name", "left_anti"))
    return arrivals.join(chosen.select("file_name", "file_id").hint("merge"), ["file_name", "file_id"], "left_semi")


def upload_new_files(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 6, 10)) -> DataFrame:
    """Land the day's unseen files under their landing day and record their
    names in the ledger (nothing recorded when nothing is new)."""
    t = Tables(spark, folder)
    ws = workspace(spark, "upload")
    versions = t.upload_ledger
    _report_unparsed(versions)
    seen = ledger_ops.seen_names(versions, day)
    store = LedgerStore(spark, ws + "/ledger")
    store.seed(seen)
    new = materialize(new_arrivals(t.landing_files, seen, day), ws + "/new")
    landing_src.write_landing_area(new, ws + "/landing")
    if not new.isEmpty():
        store.append(new, day)
    return new.select("file_name", "file_id", "landing_day", "length")


def land_documents(spark: SparkSession, folder: str, before: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """Store each unseen name once: its earliest landing day, and the latest
    modification on that day (ties to the higher file_id)."""
    t = Tables(spark, folder)
    seen = ledger_ops.seen_names(t.upload_ledger, before)
    files = t.landing_files.where(F.col("file_name") != "").join(seen, "file_name", "left_anti")
    first_day = files.groupBy("file_name").agg(F.min("landing_day").alias("landing_day"))
    on_first_day = files.join(first_day, ["file_name", "landing_day"], "left_semi")
    stored = ledger_ops.latest_per_name(on_first_day.select(
        "file_name", "modification_time", "file_id", "landing_day", "content"))
    root = workspace(spark, "landing") + "/area"
    landing_src.write_landing_area(stored.select("file_name", "file_id", "modification_time", "content",
                                                 "landing_day"), root)
    return spark.read.parquet(root).select("file_name", "landing_day", "file_id", "content")


# -- loads into the raw tables ----------------------------------------------------------------------------

def ingest_files(spark: SparkSession, files: DataFrame, loaded_at: dt.datetime, ws: str,
                 raw: RawTables | None = None, encoding: str = parsing.LATIN_1) -> DataFrame:
    """Parse files, append accepted headers and lines to the raw tables and the
    day's Parquet folders, quarantine rejects, and return per-file status."""
    parsed, counts = store_parsed(parsed_documents(files, loaded_at, encoding), ws + "/parsed")
    headers = parsing.parse_headers(parsed, with_file_id=False)
    lines = parsing.parse_package_lines(parsed, with_section=False)
    if raw is not None:
        raw.append(headers, lines)
    append_daily_parquet(headers, ws + "/daily/headers", loaded_at.date())
    append_daily_parquet(lines, ws + "/daily/lines", loaded_at.date())
    parsing.quarantine_bad_files(parsed).write.mode("append").parquet(ws + "/quarantine")
    log.info("load %s: %s", loaded_at, counts)
    return parsing.ingest_status(parsed)


def ingest_landing_day(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 6, 3),
                       loaded_at: dt.datetime = dt.datetime(2026, 6, 4, 1)) -> DataFrame:
    """Parse every file landed on one day, append the accepted ones to the raw
    tables and report each file's status."""
    ws = workspace(spark, "ingest")
    raw = RawTables(spark, ws + "/warehouse").create()
    day_files = Tables(spark, folder).landing_files.where(F.col("landing_day") == F.lit(day))
    return ingest_files(spark, day_files, loaded_at, ws, raw)


def ingest_file_tree(spark: SparkSession, root: str, loaded_at: dt.datetime, encoding: str = parsing.LATIN_1) -> DataFrame:
    """Load all real files of a dated folder tree into new raw tables and report each file's status.

    Every file counts, whatever its name, and the same name under two days is two files.
    """
    ws = workspace(spark, "file_tree")
    files = materialize(landing_src.scan_batch_files(spark, root), ws + "/files")
    status = ingest_files(spark, files, loaded_at, ws, RawTables(spark, ws + "/warehouse").create(), encoding)
    return status.withColumnRenamed("file_id", "path").join(files.select("path", "landing_day", "length"), "path").select(
        "path", "landing_day", "length", "status", "shipment_batch_ID", "line_rows")


def append_daily_folder(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 6, 3),
                        loaded_at: dt.datetime = dt.datetime(2026, 6, 4, 1)) -> DataFrame:
    """Append one load's accepted headers to the load day's folder twice (a
    same-day rerun) and read the day's folder back."""
    root = workspace(spark, "daily") + "/headers"
    day_files = Tables(spark, folder).landing_files.where(F.col("landing_day") == F.lit(day))
    headers = parsing.parse_headers(parsed_documents(day_files, loaded_at), with_file_id=False)
    headers = materialize(headers, root + "_staged")
    for _ in range(2):
        append_daily_parquet(headers, root, loaded_at.date())
    return read_daily_parquet(spark, root, loaded_at.date())


def read_daily_folder(spark: SparkSession, folder: str, load_day: dt.date = dt.date(2026, 3, 2)) -> DataFrame:
    """Write the raw headers by load date, then read one load day back."""
    root = workspace(spark, "daily") + "/headers"
    write_by_load_date(Tables(spark, folder).raw_headers, root, mode="overwrite")
    return read_daily_parquet(spark, root, load_day)


def append_raw_tables(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 6, 3),
                      loaded_at: dt.datetime = dt.datetime(2026, 6, 4, 1)) -> DataFrame:
    """Append one load to a copy of the raw tables and count rows before,
    appended and after for each table."""
    t = Tables(spark, folder)
    ws = workspace(spark, "append")
    raw = RawTables(spark, ws + "/warehouse").create()
    raw.append(t.raw_headers, t.raw_lines)
    before_h, before_l = raw.headers().count(), raw.lines().count()
    parsed = materialize(parsed_documents(t.landing_files.where(F.col("landing_day") == F.lit(day)), loaded_at),
                         ws + "/parsed")
    headers = parsing.parse_headers(parsed, with_file_id=False)
    lines = parsing.parse_package_lines(parsed, with_section=False)
    raw.append(headers, lines)
    after_h, after_l = raw.headers().count(), raw.lines().count()
    rows = [("dim_batch_shipment", before_h, after_h - before_h, after_h),
            ("fact_batch_shipment", before_l, after_l - before_l, after_l)]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_appended bigint, rows_after bigint")


def cluster_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the raw tables in their declared layout and describe what reads back: rows and batches of each
    load date of the headers, and of the line table as a whole."""
    t = Tables(spark, folder)
    raw = RawTables(spark, workspace(spark, "clustered"))
    raw.append(t.raw_headers, t.raw_lines)
    size = [F.count(F.lit(1)).alias("row_count"), F.count_distinct("shipment_batch_ID").alias("batches")]
    headers = raw.headers_by_load_date().groupBy("load_date").agg(*size).select(
        F.lit(RAW_HEADER_TABLE).alias("table_name"), "load_date", "row_count", "batches")
    lines = raw.lines().agg(*size).select(
        F.lit(RAW_LINE_TABLE).alias("table_name"), F.lit(None).cast("date").alias("load_date"), "row_count", "batches")
    return headers.unionByName(lines)
