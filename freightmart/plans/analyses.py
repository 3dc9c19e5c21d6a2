"""Analysis jobs over the raw and staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightmart.operators import analysis, history, marts
from freightmart.plans.star import Warehouse
from freightmart.tables import Tables


def text_variant_classes(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.text_variant_classes(Tables(spark, folder).raw_lines)


def rule_bound_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.rule_bound_conflicts(Warehouse.from_folder(spark, folder).stg_lines)


def conflicting_headers(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return analysis.conflicting_headers(w.stg_headers, w.details, w.stg_lines)


def replay_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analysis.replay_counts(t.raw_headers, t.raw_lines)


def orphan_batches(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return analysis.orphan_batches(w.stg_headers, w.stg_lines)


def hub_demand_by_facility(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return analysis.hub_demand_by_facility(marts.dim_destination_hubs(w.destination_hubs), w.details)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.late_arrivals(Tables(spark, folder).raw_headers)


def transit_hours_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.transit_hours_by_category(Warehouse.from_folder(spark, folder).stg_headers)


def load_bp_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.load_bp_consistency(Tables(spark, folder).raw_lines)


def classes_without_rules(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    return analysis.classes_without_rules(w.package_classes, w.routing_rules, w.stg_lines)


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return analysis.profile_tables({
        "landing_files": t.landing_files, "upload_ledger": t.upload_ledger,
        "raw_headers": t.read("raw_headers"), "raw_lines": t.read("raw_lines"),
    })


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.preview_rows(Warehouse.from_folder(spark, folder).stg_lines)


def details_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch's facility, category and handling class with the period each was valid, for reports as of a past date."""
    return history.details_history(Tables(spark, folder).raw_headers)


def peak_in_transit(spark: SparkSession, folder: str) -> DataFrame:
    """The most batches under way at once per facility and day, for planning vehicles and dock space."""
    return history.peak_in_transit(Tables(spark, folder).raw_headers)


def weight_rule_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Package lines that break the weight limits of their own routing rules."""
    return history.weight_rule_breaches(Warehouse.from_folder(spark, folder).stg_lines)
