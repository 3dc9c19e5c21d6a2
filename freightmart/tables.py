"""Input tables: names, schemas and a loader over a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType, DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

RAW_HEADER_COLUMNS = [
    "shipment_batch_ID", "dispatch_date", "dispatch_time", "completion_date", "completion_time",
    "origin_facility_ID", "shipment_category", "handling_class", "remarks", "creation_data",
]
HEADER_BUSINESS_COLUMNS = RAW_HEADER_COLUMNS[:-1]

RAW_LINE_COLUMNS = [
    "shipment_batch_ID", "package_class", "total_weight_kg", "load_percentage_bp", "package_count",
    "routing_rules", "destination_hubs",
]

RAW_HEADER_SCHEMA = StructType([
    StructField("shipment_batch_ID", StringType()),
    StructField("dispatch_date", TimestampNTZType()),
    StructField("dispatch_time", StringType()),
    StructField("completion_date", TimestampNTZType()),
    StructField("completion_time", StringType()),
    StructField("origin_facility_ID", StringType()),
    StructField("shipment_category", StringType()),
    StructField("handling_class", StringType()),
    StructField("remarks", StringType()),
    StructField("creation_data", TimestampNTZType()),
])

RAW_LINE_SCHEMA = StructType([
    StructField("shipment_batch_ID", StringType()),
    StructField("package_class", StringType()),
    StructField("total_weight_kg", DoubleType()),
    StructField("load_percentage_bp", LongType()),
    StructField("package_count", LongType()),
    StructField("routing_rules", StringType()),
    StructField("destination_hubs", StringType()),
])

LANDING_SCHEMA = StructType([
    StructField("file_id", LongType()),
    StructField("path", StringType()),
    StructField("file_name", StringType()),
    StructField("landing_day", DateType()),
    StructField("modification_time", TimestampNTZType()),
    StructField("length", LongType()),
    StructField("content", BinaryType()),
])

LEDGER_SCHEMA = StructType([
    StructField("ledger_id", LongType()),
    StructField("written_at", TimestampNTZType()),
    StructField("ledger_json", StringType()),
])

# Names under which the raw tables are published in the warehouse.
RAW_HEADER_TABLE = "dim_batch_shipment"
RAW_LINE_TABLE = "fact_batch_shipment"


class Tables:
    """Lazy readers for the input tables stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))

    @property
    def raw_headers(self) -> DataFrame:
        return self.read("raw_headers").select(RAW_HEADER_COLUMNS)

    @property
    def raw_lines(self) -> DataFrame:
        return self.read("raw_lines").select(RAW_LINE_COLUMNS)

    @property
    def landing_files(self) -> DataFrame:
        return self.read("landing_files")

    @property
    def upload_ledger(self) -> DataFrame:
        return self.read("upload_ledger")
