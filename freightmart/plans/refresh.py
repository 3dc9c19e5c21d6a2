"""Warehouse refresh: publish layers, gate them on their checks, and merge a
day's load into the marts incrementally."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.functions.text import clean_label_sql, count_pipe_items, title_case_sql
from freightmart.operators import marts, parsing, quality
from freightmart.plans.checks import LAYERS, layer_checks
from freightmart.plans.day_loads import LastingWarehouse, load_days
from freightmart.plans.ingest import load_time_for, materialize, parsed_documents
from freightmart.plans.star import Warehouse
from freightmart.session import path_exists, workspace
from freightmart.sources.warehouse import BucketedTable, create_namespace, layer_namespace, publish_table, publish_view
from freightmart.tables import HEADER_BUSINESS_COLUMNS, RAW_HEADER_SCHEMA, RAW_HEADER_TABLE, RAW_LINE_SCHEMA, RAW_LINE_TABLE, Tables

# Namespaces configured for each layer (trimmed when used).
LAYER_NAMESPACES = {"raw": "raw_shipment", "staging": "staging_shipment", "intermediate": "intermediate_shipment",
                    "marts": "analytics_shipment"}

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# The staging and intermediate models as view definitions over the catalog.
STG_BATCH_SHIPMENT_VIEW = f"""
SELECT shipment_batch_ID, dispatch_date, dispatch_time, completion_date, completion_time,
       {clean_label_sql('origin_facility_ID')} AS origin_facility,
       {clean_label_sql('shipment_category')} AS shipment_category,
       {title_case_sql('handling_class')} AS handling_class, remarks
FROM (SELECT DISTINCT shipment_batch_ID, dispatch_date, dispatch_time, completion_date, completion_time,
             origin_facility_ID, shipment_category, handling_class, remarks FROM {{raw}}.{RAW_HEADER_TABLE})"""

STG_BATCH_METRICS_VIEW = f"""
SELECT shipment_batch_ID, {clean_label_sql('package_class')} AS package_class, total_weight_kg, load_percentage_bp,
       package_count, {clean_label_sql('routing_rules')} AS routing_rules,
       CAST(CASE WHEN destination_hubs IS NULL OR destination_hubs = '' THEN 0
            ELSE size(split(destination_hubs, '[|]', -1)) END AS BIGINT) AS number_destination_hubs
FROM (SELECT DISTINCT shipment_batch_ID, package_class, total_weight_kg, load_percentage_bp, package_count,
             routing_rules, destination_hubs FROM {{raw}}.{RAW_LINE_TABLE})"""

INT_ROUTING_RULES_VIEW = f"""
SELECT package_class, rule_index, {title_case_sql('metric')} AS rule_metric,
       CASE WHEN trim(min_text) RLIKE r'{_NUMBER}' THEN try_cast(trim(min_text) AS DOUBLE) END AS min_threshold,
       CASE WHEN trim(max_text) RLIKE r'{_NUMBER}' THEN try_cast(trim(max_text) AS DOUBLE) END AS max_limit
FROM (
  SELECT package_class, CAST(pos DIV 4 AS BIGINT) AS rule_index,
         max(CASE WHEN pos % 4 = 0 THEN token END) AS metric,
         max(CASE WHEN pos % 4 = 2 THEN token END) AS min_text,
         max(CASE WHEN pos % 4 = 3 THEN token END) AS max_text
  FROM (SELECT package_class, posexplode(split(routing_rules, '[|]', -1)) AS (pos, token)
        FROM (SELECT DISTINCT package_class, routing_rules FROM {{staging}}.stg_batch_metrics
              WHERE routing_rules IS NOT NULL))
  GROUP BY package_class, pos DIV 4)"""


class LayerPublisher:
    """Publishes the layers of the warehouse into catalog namespaces, over raw tables that it is given first."""

    def __init__(self, spark: SparkSession, location: str, namespaces: dict | None = None):
        self.spark = spark
        self.location = location
        self.ns = {k: layer_namespace(v) for k, v in (namespaces or LAYER_NAMESPACES).items()}
        create_namespace(spark, self.ns["raw"], location)

    @classmethod
    def over_folder(cls, spark: SparkSession, folder: str, location: str, namespaces: dict | None = None) -> "LayerPublisher":
        """Over the raw tables that lie in ``folder`` as Parquet."""
        pub = cls(spark, location, namespaces)
        for table, source in [(RAW_HEADER_TABLE, "raw_headers"), (RAW_LINE_TABLE, "raw_lines")]:
            spark.sql(f"DROP TABLE IF EXISTS {pub.raw_table(table)}")
            spark.catalog.createTable(f"{pub.ns['raw']}.{table}", path=f"{folder}/{source}.parquet", source="parquet")
        return pub

    @classmethod
    def over_warehouse(cls, warehouse: LastingWarehouse, location: str) -> "LayerPublisher":
        """Over the finished loads of ``warehouse``, each a partition of the raw tables; no row is copied."""
        spark, pub = warehouse.spark, cls(warehouse.spark, location)
        for table, schema in [(RAW_HEADER_TABLE, RAW_HEADER_SCHEMA), (RAW_LINE_TABLE, RAW_LINE_SCHEMA)]:
            path = f"{warehouse.root}/{table}"
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(f"DROP TABLE IF EXISTS {pub.raw_table(table)}")
            spark.sql(f"CREATE TABLE {pub.raw_table(table)} ({columns}, load_id string) USING parquet PARTITIONED BY (load_id) LOCATION '{path}'")
            loads = [load for load in warehouse.finished_loads() if path_exists(spark, f"{path}/load_id={load}")]
            if loads:
                partitions = " ".join(f"PARTITION (load_id = '{load}') LOCATION '{path}/load_id={load}'" for load in loads)
                spark.sql(f"ALTER TABLE {pub.raw_table(table)} ADD {partitions}")
        return pub

    def raw_table(self, name: str) -> str:
        return f"`{self.ns['raw']}`.`{name}`"

    def model(self, name: str) -> DataFrame:
        layer = next(l for l, models in LAYERS.items() if name in models)
        return self.spark.table(f"`{self.ns[layer]}`.`{name}`")

    def publish(self, layer: str) -> list[tuple[str, str, str]]:
        """Build and publish one layer; returns (namespace, name, kind)."""
        ns = self.ns[layer]
        def fmt(sql: str) -> str:
            return sql.replace("{raw}", f"`{self.ns['raw']}`").replace("{staging}", f"`{self.ns['staging']}`")
        if layer == "staging":
            publish_view(self.spark, ns, "stg_batch_shipment", fmt(STG_BATCH_SHIPMENT_VIEW), self.location)
            publish_view(self.spark, ns, "stg_batch_metrics", fmt(STG_BATCH_METRICS_VIEW), self.location)
            return [(ns, "stg_batch_shipment", "view"), (ns, "stg_batch_metrics", "view")]
        if layer == "intermediate":
            publish_view(self.spark, ns, "int_routing_rules", fmt(INT_ROUTING_RULES_VIEW), self.location)
            return [(ns, "int_routing_rules", "view")]
        stg_h, stg_l = self.model("stg_batch_shipment"), self.model("stg_batch_metrics")
        details = marts.dim_shipment_details(stg_h)
        tables = {
            "dim_package_class": marts.dim_package_class(stg_l),
            "dim_shipment_details": details,
            "dim_routing_rules": marts.dim_routing_rules(self.model("int_routing_rules")),
            "fact_shipments": marts.fact_shipments(stg_h, stg_l, details),
        }
        for name, df in tables.items():
            publish_table(self.spark, df, ns, name, self.location)
        return [(ns, name, "table") for name in tables]


def publish_layer_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Publish staging and intermediate models as views and marts as rebuilt
    tables, and count each object's rows."""
    pub = LayerPublisher.over_folder(spark, folder, workspace(spark, "publish"))
    rows = []
    for layer in ["staging", "intermediate", "marts"]:
        for ns, name, kind in pub.publish(layer):
            rows.append((ns, name, kind, spark.table(f"`{ns}`.`{name}`").count()))
    return spark.createDataFrame(rows, "namespace string, name string, kind string, row_count bigint")


def run_gated_layers(pub: LayerPublisher) -> list[tuple]:
    """Publish each layer, check it, and skip later layers once one fails.

    One (layer, model, check_type, column, failures, status) a check; failures are None where it was skipped."""
    rows, failed = [], False
    for layer in ["staging", "intermediate", "marts"]:
        checks = layer_checks(layer)
        if failed:
            rows += [(layer, c.model, c.check_type, c.column, None, "skipped") for c in checks]
            continue
        pub.publish(layer)
        models = {m: pub.model(m) for l in LAYERS for m in LAYERS[l] if l == layer or m in _parents(checks)}
        failures = quality.count_failures(models, checks)
        rows += [(layer, c.model, c.check_type, c.column, n, "fail" if n else "pass") for c, n in failures.items()]
        failed = any(failures.values())
    return rows


def _parents(checks) -> set:
    return {c.parent for c in checks if c.parent}


def _gate_report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rows, "layer string, model string, check_type string, column_name string, failures bigint, status string")


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    return _gate_report(spark, run_gated_layers(LayerPublisher.over_folder(spark, folder, workspace(spark, "gate"))))


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild staging views, the intermediate view and the marts from the raw
    tables, running each layer's checks and stopping at a failing layer.
    Returns the per-check report of the run."""
    return _gate_report(spark, run_gated_layers(LayerPublisher.over_folder(spark, folder, workspace(spark, "refresh"))))


def build_warehouse_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Fill an empty warehouse from all landed files, day by day, then publish and check every layer over it.

    One row per object with its rows and its failing checks; both are NULL in layers that a failure kept from being built."""
    landing = Tables(spark, folder).landing_files
    days = [row["landing_day"] for row in landing.select("landing_day").distinct().orderBy("landing_day").collect()]
    warehouse = LastingWarehouse(spark, workspace(spark, "whole_warehouse"))
    if days:
        load_days(warehouse, landing, days)
    return warehouse_objects(LayerPublisher.over_warehouse(warehouse, workspace(spark, "layers")))


def warehouse_objects(pub: LayerPublisher) -> DataFrame:
    """Publish and check the layers over the raw tables of ``pub``, and describe every object."""
    checked = run_gated_layers(pub)
    built = {model for _, model, _, _, _, status in checked if status != "skipped"}
    failing = Counter(model for _, model, _, _, _, status in checked if status == "fail")
    rows = [(pub.ns["raw"], table, "table", pub.spark.table(pub.raw_table(table)).count(), 0) for table in (RAW_HEADER_TABLE, RAW_LINE_TABLE)]
    for layer, models in LAYERS.items():
        kind = "table" if layer == "marts" else "view"
        rows += [(pub.ns[layer], m, kind, *((pub.model(m).count(), failing[m]) if m in built else (None, None))) for m in models]
    return pub.spark.createDataFrame(rows, "namespace string, name string, kind string, row_count bigint, failed_checks bigint")


class MartUpdater:
    """The details dimension and the fact, kept in buckets of the batch ID and updated in place."""

    def __init__(self, spark: SparkSession, root: str):
        self.details, self.fact = (BucketedTable(spark, f"{root}/{name}", "shipment_batch_ID") for name in ("dim_shipment_details", "fact_shipments"))

    def _models(self, raw_headers: DataFrame, raw_lines: DataFrame) -> list[tuple[BucketedTable, DataFrame]]:
        w = Warehouse(raw_headers, raw_lines)
        return [(self.details, w.details), (self.fact, w.fact)]

    def build(self, raw_headers: DataFrame, raw_lines: DataFrame) -> None:
        for table, rows in self._models(raw_headers, raw_lines):
            table.replace(rows)

    def update(self, raw_headers: DataFrame, raw_lines: DataFrame, batches: DataFrame) -> None:
        """Rebuild ``batches(shipment_batch_ID)`` from all their raw rows; only buckets that hold one of them are written.

        A batch's rows depend on no other batch, so the result equals a full rebuild."""
        raw = [df.join(batches, "shipment_batch_ID", "left_semi") for df in (raw_headers, raw_lines)]
        for table, rows in self._models(*raw):
            buckets = table.buckets_of(batches)
            others = table.read(buckets).join(batches, "shipment_batch_ID", "left_anti")
            table.replace(others.unionByName(rows), buckets)


def changed_batches(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Batches to which ``new`` brings a row that ``stored`` lacks; rows loaded again change nothing."""
    known = stored.select(new.columns).join(new.select("shipment_batch_ID").distinct(), "shipment_batch_ID", "left_semi")
    return new.subtract(known.select(new.columns)).select("shipment_batch_ID").distinct()


def incremental_mart_refresh(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 6, 5)) -> DataFrame:
    """Merge one day's load into marts built earlier, recomputing only the batches that it changes.

    The raw tables stay where they are: the day's rows are appended to them as files of their own."""
    t = Tables(spark, folder)
    ws = workspace(spark, "incremental")
    marts_now = MartUpdater(spark, ws)
    marts_now.build(t.raw_headers, t.raw_lines)
    old_classes = materialize(Warehouse(t.raw_headers, t.raw_lines).package_classes, ws + "/dim_package_class/version=1")
    parsed = materialize(parsed_documents(t.landing_files.where(F.col("landing_day") == F.lit(day)), load_time_for(day)), ws + "/parsed")
    headers = materialize(parsing.parse_headers(parsed, with_file_id=False), ws + "/appended_headers")
    lines = materialize(parsing.parse_package_lines(parsed, with_section=False), ws + "/appended_lines")
    changed = changed_batches(t.raw_headers, headers.select(HEADER_BUSINESS_COLUMNS)).union(changed_batches(t.raw_lines, lines))
    changed = materialize(changed.distinct(), ws + "/changed_batches")
    marts_now.update(t.raw_headers.unionByName(headers), t.raw_lines.unionByName(lines), changed)
    classes = old_classes.union(Warehouse(headers, lines).package_classes).distinct()
    classes.write.parquet(ws + "/dim_package_class/version=2")
    return marts_now.fact.read()
