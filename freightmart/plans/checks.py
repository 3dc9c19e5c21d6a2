"""Data-quality jobs: the declared checks of each layer and the layer gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.functions.keys import surrogate_key
from freightmart.operators import marts, quality
from freightmart.operators.quality import Check
from freightmart.plans.star import Warehouse
from freightmart.tables import RAW_HEADER_TABLE, Tables

# Accepted values of the dimension columns, as declared for the marts.
ACCEPTED_CATEGORIES = ("Bulk", "Express", "International", "Standard")
ACCEPTED_HANDLING = ("Fragile", "Heavy", "Customs", "Regular", "Priority")
ACCEPTED_FACILITIES = ("Hub N02", "Hub N09", "Hub E04", "Hub E11", "Hub S03", "Hub S10", "Hub W06", "Hub C01")
ACCEPTED_METRICS = ("Weight", "Height", "Clearance", "Fragility", "Length")
ACCEPTED_PACKAGE_CLASSES = (
    "Flat Envelopes", "Boxed Apparel", "Household Goods", "Oversized Furniture", "Garden Supplies",
    "Urgent Documents", "Small Electronics", "Fragile Glassware", "Medical Kits", "Next Day Parcels",
    "Bagged Cement", "Freight Pallets", "Steel Coils", "Timber Bundles", "Oversized Machinery",
    "Export Textiles", "Restricted Chemicals", "Sea Freight Crates", "Fragile Ceramics", "Duty Free Spirits",
)

NOT_NULL_CHECKS = {
    "stg_batch_metrics": ["shipment_batch_ID", "package_class"],
    "stg_batch_shipment": ["shipment_batch_ID"],
    "int_routing_rules": ["package_class", "rule_index", "rule_metric"],
    "dim_package_class": ["id_package_class", "package_class"],
    "dim_shipment_details": ["id_shipment_details", "shipment_batch_ID", "shipment_category", "origin_facility",
                             "handling_class"],
    "dim_routing_rules": ["id_routing_rule", "id_package_class", "rule_index", "rule_metric"],
    "fact_shipments": ["shipment_batch_ID", "id_shipment_details", "id_package_class", "total_weight_kg",
                       "package_count", "number_destination_hubs", "dispatch_date"],
}
UNIQUE_CHECKS = [("dim_package_class", "id_package_class"), ("dim_shipment_details", "id_shipment_details"),
                 ("dim_shipment_details", "shipment_batch_ID"), ("dim_routing_rules", "id_routing_rule")]
ACCEPTED_VALUE_CHECKS = [
    ("dim_shipment_details", "shipment_category", ACCEPTED_CATEGORIES),
    ("dim_shipment_details", "handling_class", ACCEPTED_HANDLING),
    ("dim_shipment_details", "origin_facility", ACCEPTED_FACILITIES),
    ("dim_routing_rules", "rule_metric", ACCEPTED_METRICS),
    ("dim_package_class", "package_class", ACCEPTED_PACKAGE_CLASSES),
]
RELATIONSHIP_CHECKS = [
    ("fact_shipments", "id_shipment_details", "dim_shipment_details", "id_shipment_details"),
    ("fact_shipments", "id_package_class", "dim_package_class", "id_package_class"),
    ("dim_routing_rules", "id_package_class", "dim_package_class", "id_package_class"),
]
RANGE_CHECKS = [("fact_shipments", "total_weight_kg", 0.0), ("fact_shipments", "package_count", 1.0),
                ("fact_shipments", "load_percentage_bp", 0.0)]

LAYERS = {
    "staging": ["stg_batch_metrics", "stg_batch_shipment"],
    "intermediate": ["int_routing_rules"],
    "marts": ["dim_package_class", "dim_shipment_details", "dim_routing_rules", "fact_shipments"],
}


def layer_checks(layer: str) -> list[Check]:
    models = LAYERS[layer]
    checks = [Check(m, "not_null", c) for m in models for c in NOT_NULL_CHECKS.get(m, [])]
    checks += [Check(m, "unique", c) for m, c in UNIQUE_CHECKS if m in models]
    checks += [Check(m, "accepted_values", c, values=v) for m, c, v in ACCEPTED_VALUE_CHECKS if m in models]
    checks += [Check(m, "relationships", c, parent=p, parent_key=k) for m, c, p, k in RELATIONSHIP_CHECKS if m in models]
    checks += [Check(m, "accepted_range", c, min_value=v) for m, c, v in RANGE_CHECKS if m in models]
    return checks


def dimensions_of(w: Warehouse) -> dict[str, DataFrame]:
    """Every checked model but the fact."""
    return {
        "stg_batch_metrics": w.stg_lines, "stg_batch_shipment": w.stg_headers, "int_routing_rules": w.routing_rules,
        "dim_package_class": w.package_classes, "dim_shipment_details": w.details,
        "dim_routing_rules": w.dim_routing_rules,
    }


# The fact's columns that come from headers, and those that come from lines under another name.
_FACT_HEADER_COLUMNS = {"shipment_batch_ID", "id_shipment_details", "dispatch_date"}
_FACT_LINE_SOURCES = {"id_package_class": "package_class"}


def _as_rows(totals: DataFrame, columns: list[str]) -> DataFrame:
    """One row of totals as a row a column: (column_name, failing_rows)."""
    return totals.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(c, F.lit(0)).alias("failing_rows")) for c in columns])))


def _fact_nulls(w: Warehouse, columns: list[str]) -> DataFrame:
    """NULLs in columns of the fact, counted per batch instead of in the fact."""
    nulls = {c: F.col(_FACT_LINE_SOURCES.get(c, c)).isNull() for c in columns}
    of_headers = {c: null for c, null in nulls.items() if c in _FACT_HEADER_COLUMNS}
    of_lines = {c: null for c, null in nulls.items() if c not in _FACT_HEADER_COLUMNS}
    sizes = marts.fact_sizes(w.header_side, w.stg_lines, of_headers, of_lines, fault_without_line=True)
    return sizes.agg(*[F.sum(f"fault_{c}").alias(c) for c in columns])


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    parts = []
    for model, cols in NOT_NULL_CHECKS.items():
        if model == "fact_shipments":
            totals = _fact_nulls(w, cols)
        else:
            totals = dimensions_of(w)[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(_as_rows(totals, cols).select(F.lit(model).alias("model"), "column_name", "failing_rows"))
    return _union(parts).withColumn("passed", F.col("failing_rows") == 0)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    models = dimensions_of(Warehouse.from_folder(spark, folder))
    return _union([quality.check_unique(models[m], c).select(F.lit(m).alias("model"), F.lit(c).alias("column_name"),
                                                             "value", "occurrences") for m, c in UNIQUE_CHECKS])


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    models = dimensions_of(Warehouse.from_folder(spark, folder))
    return _union([quality.check_accepted_values(models[m], c, v).select(
        F.lit(m).alias("model"), F.lit(c).alias("column_name"), "value", "occurrences")
        for m, c, v in ACCEPTED_VALUE_CHECKS])


def _fact_keys(w: Warehouse) -> dict[str, DataFrame]:
    """The fact's foreign keys and the ``rows`` that hold them, summed up per batch and per class."""
    sizes = marts.fact_sizes(w.header_side, w.stg_lines)
    per_class = w.stg_lines.groupBy("shipment_batch_ID", "package_class").agg(F.count(F.lit(1)).alias("lines"))
    return {
        "id_shipment_details": sizes.select(surrogate_key("shipment_batch_ID").alias("id_shipment_details"), "rows"),
        "id_package_class": per_class.where("package_class is not null").join(sizes, "shipment_batch_ID").select(
            surrogate_key("package_class").alias("id_package_class"), (F.col("headers") * F.col("lines")).alias("rows")),
    }


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    models, fact_keys, parts = dimensions_of(w), _fact_keys(w), []
    for model, column, parent, key in RELATIONSHIP_CHECKS:
        child = fact_keys[column] if model == "fact_shipments" else models[model].withColumn("rows", F.lit(1))
        found = quality.check_relationships(child, column, models[parent], key, F.col("rows"))
        parts.append(found.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "rows"))
    return _union(parts)


def check_accepted_range(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse.from_folder(spark, folder)
    bounds = {c: float(least) for _, c, least in RANGE_CHECKS}
    outside = {c: ~quality.in_range(c, least) for c, least in bounds.items()}
    totals = marts.fact_sizes(w.header_side, w.stg_lines, line_faults=outside).agg(*[F.sum(f"fault_{c}").alias(c) for c in bounds])
    least = F.create_map(*[F.lit(x) for pair in bounds.items() for x in pair])
    return _as_rows(totals, list(bounds)).select(
        "column_name", F.element_at(least, F.col("column_name")).alias("min_value"), "failing_rows", (F.col("failing_rows") == 0).alias("passed"))


def check_freshness(spark: SparkSession, folder: str, now: dt.datetime = dt.datetime(2026, 6, 1, 12)) -> DataFrame:
    fresh = quality.check_freshness(Tables(spark, folder).raw_headers, "creation_data", now)
    return fresh.select(F.lit(RAW_HEADER_TABLE).alias("table_name"), "*")
