"""Operational analyses of the raw and staged tables: replays, conflicts,
orphans, label variants, rule conflicts, hub demand and timing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.functions.numbers import grams, load_bp_from_grams
from freightmart.functions.temporal import at_time_of_day, hours_between
from freightmart.functions.text import clean_label, split_pipes
from freightmart.tables import RAW_HEADER_COLUMNS, RAW_LINE_COLUMNS


def text_variant_classes(raw_lines: DataFrame) -> DataFrame:
    """Cleaned class labels reached by two or more raw spellings.

    Raw lines are first reduced to one row per raw spelling with its row
    count (partial aggregation), so the label grouping sees few rows."""
    spellings = raw_lines.where(F.col("package_class").isNotNull()).groupBy("package_class").agg(
        F.count(F.lit(1)).alias("n"))
    return spellings.groupBy(clean_label("package_class").alias("label")).agg(
        F.count(F.lit(1)).alias("spellings"),
        F.array_sort(F.collect_list("package_class")).alias("raw_values"),
        F.sum("n").alias("line_rows"),
    ).where(F.col("spellings") >= 2).select(F.col("label").alias("package_class"), "spellings", "raw_values",
                                            "line_rows")


def line_rule_tuples(stg_lines: DataFrame) -> DataFrame:
    """Per staged line and rule position, its (slot 0, slot 2, slot 3) tuple;
    a missing slot is NULL.  Built per line with array functions (no shuffle)."""
    toks = split_pipes("routing_rules")
    n_rules = F.ceil(F.size(toks) / F.lit(4)).cast("int")
    tuples = F.transform(
        F.sequence(F.lit(0), n_rules - 1),
        lambda i: F.struct(
            i.cast("bigint").alias("rule_index"),
            F.try_element_at(toks, i * 4 + 1).alias("s0"),
            F.try_element_at(toks, i * 4 + 3).alias("s2"),
            F.try_element_at(toks, i * 4 + 4).alias("s3"),
        ),
    )
    return stg_lines.where(F.col("routing_rules").isNotNull()).select(
        "package_class", F.inline(tuples))


def rule_bound_conflicts(stg_lines: DataFrame) -> DataFrame:
    """Class rule positions whose lines disagree, and whether the per-slot
    maximum forms a tuple no line carries."""
    tuples = line_rule_tuples(stg_lines).distinct()
    slots = ["package_class", "rule_index", "s0", "s2", "s3"]
    rules = tuples.groupBy("package_class", "rule_index").agg(
        F.count(F.lit(1)).alias("variants"), *[F.max(s).alias(s) for s in slots[2:]],
    ).where(F.col("variants") >= 2)
    carried = tuples.select(*[F.col(c).alias(f"line_{c}") for c in slots], F.lit(True).alias("carried"))
    same = [F.col(c).eqNullSafe(F.col(f"line_{c}")) for c in slots]
    return rules.join(carried, same, "left").select(
        "package_class", "rule_index", "variants", F.col("carried").isNull().alias("mixed"))


def conflicting_headers(stg_headers: DataFrame, details: DataFrame, stg_lines: DataFrame) -> DataFrame:
    """Batch IDs with two or more staged headers and the fact rows they cause."""
    h = stg_headers.groupBy("shipment_batch_ID").agg(F.count(F.lit(1)).alias("header_variants")).where(
        F.col("header_variants") >= 2)
    d = details.groupBy("shipment_batch_ID").agg(F.count(F.lit(1)).alias("details_rows"))
    l = stg_lines.groupBy("shipment_batch_ID").agg(F.count(F.lit(1)).alias("staged_lines"))
    out = h.join(d, "shipment_batch_ID", "left").join(l, "shipment_batch_ID", "left")
    return out.select(
        "shipment_batch_ID", "header_variants", F.coalesce("details_rows", F.lit(0)).alias("details_rows"),
        F.coalesce("staged_lines", F.lit(0)).alias("staged_lines"),
    ).withColumn("fact_rows", F.col("header_variants") * F.greatest(F.col("staged_lines"), F.lit(1))
                 * F.col("details_rows"))


def replay_counts(raw_headers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Per batch: raw and distinct header rows, loads, raw and distinct line
    rows and the first and last load time.  Rows are counted per distinct row
    first, so a batch's repeats collapse before the batch-level roll-up."""
    hd = raw_headers.groupBy(*RAW_HEADER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    h = hd.groupBy("shipment_batch_ID").agg(
        F.sum("n").alias("header_rows"), F.count(F.lit(1)).alias("distinct_headers"),
        F.count_distinct("creation_data").alias("loads"),
        F.min("creation_data").alias("first_loaded"), F.max("creation_data").alias("last_loaded"),
    )
    ld = raw_lines.groupBy(*RAW_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    l = ld.groupBy("shipment_batch_ID").agg(F.sum("n").alias("line_rows"), F.count(F.lit(1)).alias("distinct_lines"))
    out = h.join(l, h["shipment_batch_ID"].eqNullSafe(l["shipment_batch_ID"]), "full_outer")
    return out.select(
        F.coalesce(h["shipment_batch_ID"], l["shipment_batch_ID"]).alias("shipment_batch_ID"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c.split(".")[-1]) for c in [
            "header_rows", "distinct_headers", "loads", "line_rows", "distinct_lines"]],
        "first_loaded", "last_loaded",
    )


def orphan_batches(stg_headers: DataFrame, stg_lines: DataFrame) -> DataFrame:
    """Batch IDs present on one side only, with their staged rows there."""
    h = stg_headers.groupBy("shipment_batch_ID").agg(F.count(F.lit(1)).alias("h"))
    l = stg_lines.groupBy("shipment_batch_ID").agg(F.count(F.lit(1)).alias("l"))
    both = h.join(l, "shipment_batch_ID", "full_outer").where(F.col("h").isNull() | F.col("l").isNull())
    return both.select(
        "shipment_batch_ID",
        F.when(F.col("h").isNull(), "lines_only").otherwise("header_only").alias("side"),
        F.coalesce("h", "l").alias("staged_rows"),
    )


def hub_demand_by_facility(hubs: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct batches and classes per origin facility and destination hub."""
    pairs = hubs.join(
        details.select(F.col("shipment_batch_ID").alias("shipment_batch_id"), "origin_facility"),
        "shipment_batch_id", "inner")
    return pairs.groupBy("origin_facility", "destination_hub_id").agg(
        F.count_distinct("shipment_batch_id").alias("batches"),
        F.count_distinct("package_class").alias("classes"),
    )


def late_arrivals(raw_headers: DataFrame, min_lag_days: int = 7) -> DataFrame:
    """Batches first loaded ``min_lag_days`` or more after their first dispatch."""
    per_batch = raw_headers.groupBy("shipment_batch_ID").agg(
        F.min("dispatch_date").alias("first_dispatch"), F.min("creation_data").alias("first_loaded"))
    lag = F.datediff(F.to_date("first_loaded"), F.to_date("first_dispatch"))
    return per_batch.where(F.col("first_dispatch").isNotNull()).select(
        "shipment_batch_ID", "first_dispatch", "first_loaded", lag.cast("int").alias("lag_days"),
    ).where(F.col("lag_days") >= min_lag_days)


def transit_hours_by_category(stg_headers: DataFrame) -> DataFrame:
    """Dispatch-to-completion hours per category, negatives included."""
    hours = hours_between(at_time_of_day("dispatch_date", "dispatch_time"),
                          at_time_of_day("completion_date", "completion_time"))
    rows = stg_headers.select("shipment_category", hours.alias("hours"))
    return rows.groupBy("shipment_category").agg(
        F.count("hours").alias("headers"), F.avg("hours").alias("avg_hours"),
        F.min("hours").alias("min_hours"), F.max("hours").alias("max_hours"),
        F.count_if(F.col("hours") < 0).alias("negative"),
    )


def load_bp_consistency(raw_lines: DataFrame) -> DataFrame:
    """Recorded load against the load implied by weight and capacity."""
    lines = raw_lines.distinct()
    expected = load_bp_from_grams(grams("total_weight_kg"))
    diff = F.abs(F.col("load_percentage_bp") - expected)
    return lines.groupBy(clean_label("package_class").alias("package_class")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("load_percentage_bp") != expected).alias("mismatched"),
        F.coalesce(F.max(diff), F.lit(0)).cast("bigint").alias("max_abs_diff"),
    )


def classes_without_rules(classes: DataFrame, rules: DataFrame, stg_lines: DataFrame) -> DataFrame:
    """Classes with no routing rule whose metric is non-empty, with their staged lines."""
    with_metric = rules.where(F.col("rule_metric").isNotNull() & (F.col("rule_metric") != "")).select(
        "package_class").distinct()
    bare = classes.select("package_class").join(with_metric, "package_class", "left_anti")
    counts = stg_lines.groupBy("package_class").agg(F.count(F.lit(1)).alias("staged_lines"))
    return bare.join(counts, "package_class", "left").select(
        "package_class", F.coalesce("staged_lines", F.lit(0)).alias("staged_lines"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Column names, positions, SQL types and row counts of each table."""
    out = None
    for name, df in tables.items():
        cols = [(i + 1, f.name, f.dataType.simpleString().replace("timestamp_ntz", "timestamp")) for i, f in enumerate(df.schema.fields)]
        meta = df.sparkSession.createDataFrame(cols, "position int, column_name string, data_type string")
        rows = df.count()
        part = meta.select(F.lit(name).alias("table_name"), "position", "column_name", "data_type",
                           F.lit(rows).cast("bigint").alias("row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def preview_rows(stg_lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` staged lines in a total order (NULLs first), ranked."""
    keys = ["shipment_batch_ID", "package_class", "total_weight_kg", "load_percentage_bp", "package_count",
            "routing_rules", "number_destination_hubs"]
    first = stg_lines.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)
    return first.select(F.posexplode(F.array_sort(F.collect_list(F.struct(*keys)))).alias("p", "r")).select(
        (F.col("p") + 1).cast("int").alias("rank"), *[F.col("r." + k).alias(k) for k in keys])
