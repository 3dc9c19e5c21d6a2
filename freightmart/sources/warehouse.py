"""Warehouse sinks: daily Parquet folders, the raw tables and published layers.

The raw header table is partitioned by the date of its load time
(``load_date``); the line table, which carries no load time, is clustered by
batch and package class.  Both only ever receive appends; nothing is merged.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from freightmart.session import path_exists
from freightmart.tables import RAW_HEADER_SCHEMA, RAW_LINE_SCHEMA

_HEADER_WITH_LOAD_DATE = StructType(RAW_HEADER_SCHEMA.fields + [StructField("load_date", DateType())])


def append_daily_parquet(df: DataFrame, root: str, load_day: dt.date) -> None:
    """Append rows to the day's folder ``root/load_date=<day>/``; a rerun
    appends again."""
    df.withColumn("load_date", F.lit(load_day).cast("date")).write.mode("append").partitionBy("load_date").parquet(root)


def write_by_load_date(df: DataFrame, root: str, mode: str = "append") -> None:
    """Write headers partitioned by the date of their load time.  The
    rebalance hint lets adaptive execution split a large day over several
    tasks and pack small days together, so each day gets few files."""
    df.withColumn("load_date", F.to_date("creation_data")).hint("rebalance", "load_date").write.mode(mode).partitionBy("load_date").parquet(root)


def write_clustered_lines(lines: DataFrame, path: str) -> None:
    """Append lines in the order of batch and package class, so that readers of
    a few batches skip most files.  The hash of the whole row lets a batch of
    any size spread over several files."""
    cluster = ["shipment_batch_ID", "package_class"]
    (lines.repartitionByRange(*cluster, F.xxhash64(*lines.columns)).sortWithinPartitions(*cluster)
     .write.mode("append").parquet(path))


def read_daily_parquet(spark: SparkSession, root: str, load_day: dt.date) -> DataFrame:
    """One load day's rows; the partition filter prunes the other days."""
    return spark.read.parquet(root).where(F.col("load_date") == F.lit(load_day).cast("date"))


class RawTables:
    """The two append-only raw tables as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.header_path = f"{self.root}/dim_batch_shipment"
        self.line_path = f"{self.root}/fact_batch_shipment"

    def create(self) -> "RawTables":
        """Create both tables empty if they do not exist."""
        if not path_exists(self.spark, self.header_path):
            self.spark.createDataFrame([], RAW_HEADER_SCHEMA).withColumn(
                "load_date", F.lit(None).cast("date")).write.partitionBy("load_date").parquet(self.header_path)
        if not path_exists(self.spark, self.line_path):
            self.spark.createDataFrame([], RAW_LINE_SCHEMA).write.parquet(self.line_path)
        return self

    def append(self, headers: DataFrame | None = None, lines: DataFrame | None = None) -> None:
        if headers is not None:
            write_by_load_date(headers.select(RAW_HEADER_SCHEMA.fieldNames()), self.header_path)
        if lines is not None:
            write_clustered_lines(lines.select(RAW_LINE_SCHEMA.fieldNames()), self.line_path)

    def headers_by_load_date(self) -> DataFrame:
        return self.spark.read.schema(_HEADER_WITH_LOAD_DATE).parquet(self.header_path)

    def headers(self) -> DataFrame:
        return self.headers_by_load_date().select(RAW_HEADER_SCHEMA.fieldNames())

    def lines(self) -> DataFrame:
        return self.spark.read.schema(RAW_LINE_SCHEMA).parquet(self.line_path)


class BucketedTable:
    """A table in hash buckets of one column, updated by new versions of single buckets.

    A version counts once the list of its buckets is written; until then, and if its writer stops, readers see the
    buckets as they were. Older versions stay for those who still read them.
    """

    def __init__(self, spark: SparkSession, root: str, column: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.column = column
        self.buckets = buckets

    def bucket(self):
        return F.pmod(F.xxhash64(self.column), F.lit(self.buckets)).cast("int")

    def buckets_of(self, keys: DataFrame) -> list[int]:
        return [row["bucket"] for row in keys.select(self.bucket().alias("bucket")).distinct().collect()]

    def versions(self) -> dict[int, int]:
        """The current version of every bucket."""
        if not path_exists(self.spark, f"{self.root}/versions"):
            return {}
        current = self.spark.read.parquet(f"{self.root}/versions").groupBy("bucket").agg(F.max("version").alias("version"))
        return {row["bucket"]: row["version"] for row in current.collect()}

    def replace(self, rows: DataFrame, buckets: list[int] | None = None) -> None:
        """Give the listed buckets (all of them by default) new contents: ``rows``, which must belong to them."""
        if buckets is None:
            buckets = list(range(self.buckets))
        if not buckets:
            return
        version = max(self.versions().values(), default=0) + 1
        # The hint lets a large bucket spread over several tasks and files.
        if version == 1:
            # So that the columns are known even while the table is empty.
            self.spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{self.root}/columns")
        rows.withColumn("bucket", self.bucket()).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(
            f"{self.root}/rows/version={version}")
        self.spark.createDataFrame([(b, version) for b in buckets], "bucket int, version int").coalesce(1).write.mode("append").parquet(
            f"{self.root}/versions")

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """Rows of the listed buckets (all of them by default) in their current versions; other folders are pruned."""
        schema = self.spark.read.parquet(f"{self.root}/columns").schema
        listed: dict[int, list[int]] = {}
        for bucket, version in self.versions().items():
            if buckets is None or bucket in buckets:
                listed.setdefault(version, []).append(bucket)
        if not listed or not path_exists(self.spark, f"{self.root}/rows"):
            return self.spark.createDataFrame([], schema)
        places = StructType(schema.fields + [StructField("version", IntegerType()), StructField("bucket", IntegerType())])
        current = reduce(or_, [(F.col("version") == version) & F.col("bucket").isin(own) for version, own in listed.items()])
        return self.spark.read.schema(places).parquet(f"{self.root}/rows").where(current).select(schema.fieldNames())


def publish_table(spark: SparkSession, df: DataFrame, namespace: str, name: str, location: str) -> None:
    """Rebuild a mart in full as ``namespace.name`` (created if missing)."""
    create_namespace(spark, namespace, location)
    df.write.mode("overwrite").saveAsTable(f"`{namespace}`.`{name}`")


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}/{namespace}.db'")


def publish_view(spark: SparkSession, namespace: str, name: str, sql: str, location: str) -> None:
    """Publish a staging or intermediate model as a view over catalog tables."""
    create_namespace(spark, namespace, location)
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {sql}")


def layer_namespace(configured: str | None, default: str = "default") -> str:
    """The namespace of a layer: its configured name trimmed, or the default."""
    if configured is None or not configured.strip():
        return default
    return configured.strip()
