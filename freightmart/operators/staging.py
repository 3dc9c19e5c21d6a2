"""Staging and intermediate models over the raw tables.

Raw tables are append-only and every reload repeats rows, so staging first
takes DISTINCT over the business columns (load time ignored) and only then
cleans labels.  Rows that become equal after cleaning stay separate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.functions.text import clean_label, count_pipe_items, split_pipes, title_case
from freightmart.tables import HEADER_BUSINESS_COLUMNS, RAW_LINE_COLUMNS

STG_HEADER_COLUMNS = [
    "shipment_batch_ID", "dispatch_date", "dispatch_time", "completion_date", "completion_time",
    "origin_facility", "shipment_category", "handling_class", "remarks",
]
STG_LINE_COLUMNS = [
    "shipment_batch_ID", "package_class", "total_weight_kg", "load_percentage_bp", "package_count",
    "routing_rules", "number_destination_hubs",
]


def dedupe_replays(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows over the business columns; NULLs compare equal."""
    return raw.select(columns).distinct()


def count_replays(raw_headers: DataFrame) -> DataFrame:
    """Distinct header content with the number of raw rows (loads) and of
    distinct load times behind each."""
    return raw_headers.groupBy(HEADER_BUSINESS_COLUMNS).agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_distinct("creation_data").alias("distinct_loads"),
    )


def stg_batch_shipment(raw_headers: DataFrame) -> DataFrame:
    """Staged headers: distinct business rows, facility and category cleaned,
    handling class title-cased, facility renamed."""
    return dedupe_replays(raw_headers, HEADER_BUSINESS_COLUMNS).select(
        "shipment_batch_ID", "dispatch_date", "dispatch_time", "completion_date", "completion_time",
        clean_label("origin_facility_ID").alias("origin_facility"),
        clean_label("shipment_category").alias("shipment_category"),
        title_case("handling_class").alias("handling_class"),
        "remarks",
    )


def stg_batch_metrics(raw_lines: DataFrame) -> DataFrame:
    """Staged lines: distinct raw lines, class and rules cleaned, hub list
    turned into a count."""
    return dedupe_replays(raw_lines, RAW_LINE_COLUMNS).select(
        "shipment_batch_ID",
        clean_label("package_class").alias("package_class"),
        "total_weight_kg", "load_percentage_bp", "package_count",
        clean_label("routing_rules").alias("routing_rules"),
        count_pipe_items("destination_hubs").alias("number_destination_hubs"),
    )


def unnest_rule_tokens(stg_lines: DataFrame) -> DataFrame:
    """One row per pipe-separated rule token of each staged line with its
    0-based offset; ``''`` gives one empty token and NULL gives none."""
    return stg_lines.select(
        "shipment_batch_ID", "package_class",
        F.posexplode(split_pipes("routing_rules")).alias("token_offset", "token"),
    ).select("shipment_batch_ID", "package_class", "token", F.col("token_offset").cast("bigint"))


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _as_number(token):
    t = F.trim(token)
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def int_routing_rules(stg_lines: DataFrame) -> DataFrame:
    """Rules per package class and position (``offset div 4``); each slot takes
    its own text maximum (slot 0 metric, slot 2 minimum, slot 3 maximum), so
    ``'9.00'`` beats ``'10.00'``; bounds are read as numbers afterwards.

    Token maxima ignore repeats, so the distinct (class, rules) pairs are taken
    before the explode: the rule text repeats across many lines of a class.
    """
    pairs = stg_lines.select("package_class", "routing_rules").where(F.col("routing_rules").isNotNull()).distinct()
    tokens = pairs.select("package_class", F.posexplode(split_pipes("routing_rules")).alias("pos", "token"))
    slot = F.col("pos") % 4
    rules = tokens.groupBy("package_class", (F.col("pos") / 4).cast("bigint").alias("rule_index")).agg(
        F.max(F.when(slot == 0, F.col("token"))).alias("metric"),
        F.max(F.when(slot == 2, F.col("token"))).alias("min_text"),
        F.max(F.when(slot == 3, F.col("token"))).alias("max_text"),
    )
    return rules.select(
        "package_class", "rule_index",
        title_case("metric").alias("rule_metric"),
        _as_number(F.col("min_text")).alias("min_threshold"),
        _as_number(F.col("max_text")).alias("max_limit"),
    )


def int_destination_hubs(raw_lines: DataFrame) -> DataFrame:
    """Distinct (batch, cleaned class, hub) triples from the raw lines; empty
    hub pieces are dropped, repeats collapse."""
    return raw_lines.select(
        F.col("shipment_batch_ID").alias("shipment_batch_id"),
        clean_label("package_class").alias("package_class"),
        F.explode(split_pipes("destination_hubs")).alias("destination_hub_id"),
    ).where(F.col("destination_hub_id") != "").distinct()
