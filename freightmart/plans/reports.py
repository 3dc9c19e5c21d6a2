"""Report jobs: the dashboard measures over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.functions.text import clean_label
from freightmart.operators import marts, measures
from freightmart.plans.star import Warehouse
from freightmart.session import workspace
from freightmart.tables import Tables


def facility_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Average batch weight and overload rate per origin facility."""
    w = Warehouse.from_folder(spark, folder)
    by = ["origin_facility"]
    return measures.kpis(None, by, rolled=w.rollup(by)).select(
        "origin_facility", "batches", "avg_batch_weight_kg", "overload_shipments", "overloaded_pct"
    )


def same_day_completion_pct(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return measures.same_day_completion_pct(None, ["shipment_category"], rolled=w.rollup(["shipment_category"]))


def average_load_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return measures.average_load_per_batch(None, ["origin_facility"], rolled=w.rollup(["origin_facility"]))


def total_packages(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    by = ["handling_class"]
    return measures.kpis(None, by, rolled=w.rollup(by)).select("handling_class", "total_packages")


def overload_shipments(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return measures.overload_shipments(None, ["origin_facility"], rolled=w.rollup(["origin_facility"]))


def overloaded_shipments_pct(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return measures.overloaded_shipments_pct(None, ["shipment_category"], rolled=w.rollup(["shipment_category"]))


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return measures.batch_summary_from_parts(w.header_side, w.line_stats)


def volume_distribution(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return measures.volume_distribution(None, ["shipment_category"], rolled=w.rollup(["shipment_category"]))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_summary(None, rolled=Warehouse.from_folder(spark, folder).rollup([]))


def time_trend(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return measures.time_trend(None, w.calendar, rolled=w.rollup(["Year", "Month_num"]))


def monthly_kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return measures.monthly_kpi_trend(None, w.calendar, rolled=w.rollup(["Year", "Month_num"]))


def kpi_dashboard(spark: SparkSession, folder: str, categories=("Bulk", "Express"), dispatch_from="2026-01-01",
                  dispatch_to="2026-03-31") -> DataFrame:
    """The KPI page: batches and the five measures per origin facility under
    one shared slicer on dispatch date and category (header-side columns, so
    the slicer applies before lines are touched)."""
    w = Warehouse.from_folder(spark, folder)
    sliced = marts.slice_star(w.header_side, categories=categories, dispatch_from=dispatch_from,
                              dispatch_to=dispatch_to)
    by = ["origin_facility"]
    return measures.kpis(None, by, rolled=w.rollup(by, sliced)).select(
        "origin_facility", "batches", "same_day_pct", "avg_batch_weight_kg", "total_packages",
        "overload_shipments", "overloaded_pct",
    )


def approx_same_day_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Every header-side row yields at least one star row, so the header side
    carries exactly the star's (category, batch, same-day) combinations."""
    w = Warehouse.from_folder(spark, folder)
    return measures.approx_same_day_rate(w.header_side, ["shipment_category"])


def approx_distinct_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched count, exact for small groups, of distinct batches per facility and dispatch month."""
    stg = Warehouse.from_folder(spark, folder).stg_headers
    return stg.groupBy(
        "origin_facility", F.trunc(F.to_date("dispatch_date"), "month").alias("dispatch_month")
    ).agg(measures.distinct_estimate(F.col("shipment_batch_ID")).cast("double").alias("approx_batches"))


def calendar_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Volumes by year, month and day of dispatch, for the report's date drill-down."""
    w = Warehouse.from_folder(spark, folder)
    by_day = w.header_side.withColumn("dispatch_day", F.to_date("dispatch_date"))
    return measures.calendar_drilldown(w.calendar, w.rollup(["dispatch_day"], by_day))


def rolling_loaded_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches loaded per facility in the last 7, 30 and 365 days, from daily summaries that are stored once."""
    headers = Tables(spark, folder).raw_headers.select(
        clean_label("origin_facility_ID").alias("origin_facility"), "creation_data", "shipment_batch_ID")
    path = workspace(spark, "batch_summaries")
    measures.daily_batch_sketches(headers).write.parquet(path)
    return measures.rolling_batches(spark.read.parquet(path), [7, 30, 365])
