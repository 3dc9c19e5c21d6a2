"""Model jobs: staging, intermediate and mart tables built from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.operators import marts, staging
from freightmart.plans.star import Warehouse
from freightmart.session import workspace
from freightmart.sources.warehouse import publish_table
from freightmart.tables import Tables


def stg_batch_shipment(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.from_folder(spark, folder).stg_headers


def stg_batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.from_folder(spark, folder).stg_lines


def dedupe_replays(spark: SparkSession, folder: str) -> DataFrame:
    return staging.count_replays(Tables(spark, folder).raw_headers)


def unnest_rule_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return staging.unnest_rule_tokens(Warehouse.from_folder(spark, folder).stg_lines)


def int_routing_rules(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.from_folder(spark, folder).routing_rules


def int_destination_hubs(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.from_folder(spark, folder).destination_hubs


def dim_package_class(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.from_folder(spark, folder).package_classes


def dim_shipment_details(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.from_folder(spark, folder).details


def dim_routing_rules(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.from_folder(spark, folder).dim_routing_rules


def dim_handling_class(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_handling_class(Warehouse.from_folder(spark, folder).stg_headers)


def dim_origin_facility(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_origin_facility(Warehouse.from_folder(spark, folder).stg_headers)


def dim_shipment_category(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_shipment_category(Warehouse.from_folder(spark, folder).stg_headers)


def dim_destination_hubs(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_destination_hubs(Warehouse.from_folder(spark, folder).destination_hubs)


def join_headers_lines(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return marts.join_headers_lines(w.stg_headers, w.stg_lines)


def fact_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.from_folder(spark, folder).fact


def fact_datetimes(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return marts.fact_datetimes(w.stg_headers, w.stg_lines)


def dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.from_folder(spark, folder).calendar


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.from_folder(spark, folder).star


def slice_star(spark: SparkSession, folder: str, facilities=("Hub N02", "Hub E04"), handling=("Regular",),
               dispatch_from="2025-06-01", dispatch_to="2025-08-31") -> DataFrame:
    """The star under one shared slicer: facilities, handling class and a
    dispatch-date range."""
    w = Warehouse.from_folder(spark, folder)
    return marts.star_join(w.stg_headers, w.stg_lines, w.bounds, facilities=facilities, handling=handling,
                           dispatch_from=dispatch_from, dispatch_to=dispatch_to)


def report_star(spark: SparkSession, folder: str, namespace: str = "report_shipment") -> DataFrame:
    """Publish the report's own star as tables, its fact keyed to one dimension per attribute and fed by the
    latest header of each batch, so that no line is multiplied; returns the fact."""
    w = Warehouse.from_folder(spark, folder)
    tables = {
        "fact_report": marts.report_star(staging.stg_batch_shipment(marts.latest_headers(w.raw_headers)), w.stg_lines),
        "dim_origin_facility": marts.dim_origin_facility(w.stg_headers),
        "dim_shipment_category": marts.dim_shipment_category(w.stg_headers),
        "dim_handling_class": marts.dim_handling_class(w.stg_headers),
        "dim_package_class": w.package_classes,
        "dim_calendar": w.calendar,
    }
    location = workspace(spark, "report_star")
    for name, df in tables.items():
        publish_table(spark, df, namespace, name, location)
    return spark.table(f"`{namespace}`.`fact_report`")
