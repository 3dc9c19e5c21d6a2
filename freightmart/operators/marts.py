"""Dimensional models: dimensions, the shipment fact, the calendar and the star.

Join strategy
-------------
The fact pairs every staged header with every staged line of its batch and
with every details row of the batch (conflicting headers fan out).  Lines are
the large side and one batch may hold a large share of them, so:

* headers and details are joined first (both small per batch), giving one
  header-side relation; the line table is joined once, not twice;
* lines are the *left* side of an inner equi-join, so adaptive execution can
  split a skewed batch's line partition (a left outer join with lines on the
  right could not be split);
* the few batches that would yield most of the rows are divided, see
  :func:`_pair_with_lines`;
* headers without lines are added back with a left-anti join against the
  distinct batch IDs of the lines, an aggregate whose partial step collapses
  a hot batch on the map side.

The class key is the hash of the class text (the class dimension holds every
non-NULL staged class and keys it by that hash), so it is computed on the row
instead of being looked up by a join.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.functions.keys import surrogate_key
from freightmart.functions.temporal import at_time_of_day
from freightmart.tables import RAW_HEADER_COLUMNS

FACT_COLUMNS = [
    "id_shipment_details", "id_package_class", "shipment_batch_ID", "dispatch_date", "dispatch_time",
    "completion_date", "completion_time", "remarks", "total_weight_kg", "load_percentage_bp",
    "package_count", "number_destination_hubs",
]
#: Batches that yield more fact rows than this are divided, into so many parts at most and so many batches at most.
PAIRS_PER_TASK = 500_000
MOST_PARTS = 2_000
MOST_DIVIDED_BATCHES = 100
LINE_MEASURES = ["package_class", "total_weight_kg", "load_percentage_bp", "package_count", "number_destination_hubs"]
HEADER_FACT_COLUMNS = ["shipment_batch_ID", "dispatch_date", "dispatch_time", "completion_date", "completion_time", "remarks"]
DETAIL_COLUMNS = ["origin_facility", "shipment_category", "handling_class"]
STAR_COLUMNS = FACT_COLUMNS + DETAIL_COLUMNS + ["package_class", "Date", "Year", "Month_num", "Month_txt"]


def label_dimension(df: DataFrame, column: str, key_name: str) -> DataFrame:
    """Distinct non-NULL values of one column with a hash key, sorted by value."""
    return (
        df.select(column).where(F.col(column).isNotNull()).distinct()
        .select(surrogate_key(column).alias(key_name), column)
        .orderBy(column)
    )


def dim_package_class(stg_lines: DataFrame) -> DataFrame:
    return label_dimension(stg_lines, "package_class", "id_package_class")


def dim_handling_class(stg_headers: DataFrame) -> DataFrame:
    return label_dimension(stg_headers, "handling_class", "id_handlingClass")


def dim_origin_facility(stg_headers: DataFrame) -> DataFrame:
    return label_dimension(stg_headers, "origin_facility", "id_originFacility")


def dim_shipment_category(stg_headers: DataFrame) -> DataFrame:
    return label_dimension(stg_headers, "shipment_category", "id_shipment_category")


def dim_shipment_details(stg_headers: DataFrame) -> DataFrame:
    """Distinct (batch, facility, category, handling) keyed by the batch ID only;
    a batch whose headers disagree gets several rows sharing one key."""
    return stg_headers.select("shipment_batch_ID", *DETAIL_COLUMNS).distinct().select(
        surrogate_key("shipment_batch_ID").alias("id_shipment_details"), "shipment_batch_ID", *DETAIL_COLUMNS
    )


def dim_routing_rules(rules: DataFrame) -> DataFrame:
    """Intermediate rules keyed on (class, index), the class swapped for its key."""
    return rules.select(
        surrogate_key("package_class", "rule_index").alias("id_routing_rule"),
        F.when(F.col("package_class").isNotNull(), surrogate_key("package_class")).alias("id_package_class"),
        "rule_index", "rule_metric", "min_threshold", "max_limit",
    )


def dim_destination_hubs(hubs: DataFrame) -> DataFrame:
    return hubs.select(
        surrogate_key("shipment_batch_id", "package_class", "destination_hub_id").alias("id_shipment_hub"),
        "shipment_batch_id", "package_class", "destination_hub_id",
    )


def _divided_batches(header_side: DataFrame, lines: DataFrame) -> dict[str, tuple[int, int]]:
    """The batches with very many pairs of headers and lines, and into how many parts the headers and the lines of each are dealt.

    Each part of the headers meets each part of the lines, so a row is repeated for every part of the other side. The
    larger side gets more parts, which keeps the repeated rows few. Only the largest batches are listed; the result of the
    join doesn't depend on it."""
    sizes = [df.groupBy("shipment_batch_ID").agg(F.count(F.lit(1)).alias(name)) for df, name in ((header_side, "h"), (lines, "l"))]
    pairs = (F.col("h").cast("double") * F.col("l")).alias("pairs")
    largest = sizes[0].join(sizes[1], "shipment_batch_ID").select("shipment_batch_ID", "h", "l", pairs).where(F.col("pairs") > PAIRS_PER_TASK)
    divided = {}
    for row in largest.orderBy(F.desc("pairs"), "shipment_batch_ID").limit(MOST_DIVIDED_BATCHES).collect():
        parts = min(ceil(row["pairs"] / PAIRS_PER_TASK), MOST_PARTS)
        of_lines = min(max(round(sqrt(parts * row["l"] / row["h"])), 1), parts)
        divided[row["shipment_batch_ID"]] = ceil(parts / of_lines), of_lines
    return divided


def _pair_with_lines(header_side: DataFrame, stg_lines: DataFrame) -> DataFrame:
    """Every header-side row with each staged line of its batch and the key of the line's class, or once with
    NULL line columns when the batch has no line.

    A batch with h headers and l lines yields h x l rows from few input rows, which adaptive execution can't foresee.
    Such a batch is dealt to several tasks. What follows from one side alone should be computed before this join."""
    class_key = F.when(F.col("package_class").isNotNull(), surrogate_key("package_class")).alias("id_package_class")
    lines = stg_lines.select("shipment_batch_ID", *LINE_MEASURES, class_key)
    batch = F.col("shipment_batch_ID")
    divided = _divided_batches(header_side, lines)
    if divided:
        header_parts, line_parts = (
            F.try_element_at(F.create_map(*[F.lit(x) for name, parts in divided.items() for x in (name, parts[side])]), batch) for side in (0, 1))
        def dealt(df: DataFrame, own: str, own_parts: Column, other: str, other_parts: Column) -> DataFrame:
            """Each row in one part of its own side, and there once for every part of the other side."""
            part = F.pmod(F.xxhash64(*df.columns), own_parts).cast("int")
            return df.where(batch.isin(list(divided))).select("*", part.alias(own), F.explode(F.sequence(F.lit(0), other_parts - 1)).alias(other))
        keys = ["shipment_batch_ID", "header_part", "line_part"]
        # A given number of partitions is kept, however small they are before the join.
        tasks = min(sum(a * b for a, b in divided.values()), MOST_PARTS)
        line_side = dealt(lines, "line_part", line_parts, "header_part", header_parts).repartition(tasks, *keys)
        repeated = dealt(header_side, "header_part", header_parts, "line_part", line_parts).repartition(tasks, *keys)
        large = line_side.join(repeated.hint("merge"), keys).drop("header_part", "line_part")
        matched = lines.where(~batch.isin(list(divided))).join(header_side, "shipment_batch_ID").unionByName(large)
    else:
        matched = lines.join(header_side, "shipment_batch_ID")
    line_ids = stg_lines.select("shipment_batch_ID").distinct()
    unmatched = header_side.join(line_ids, "shipment_batch_ID", "left_anti")
    for c, t in [("package_class", "string"), ("total_weight_kg", "double"), ("load_percentage_bp", "bigint"),
                 ("package_count", "bigint"), ("number_destination_hubs", "bigint"), ("id_package_class", "string")]:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(t))
    return matched.unionByName(unmatched)


def join_headers_lines(stg_headers: DataFrame, stg_lines: DataFrame) -> DataFrame:
    """Staged headers left-joined to staged lines on the exact batch ID."""
    paired = _pair_with_lines(stg_headers.select(HEADER_FACT_COLUMNS), stg_lines)
    return paired.select(*HEADER_FACT_COLUMNS, *LINE_MEASURES)


def _header_side(stg_headers: DataFrame, details: DataFrame | None = None) -> DataFrame:
    """Staged headers with every details row of their batch."""
    if details is None:
        details = dim_shipment_details(stg_headers)
    return stg_headers.select(HEADER_FACT_COLUMNS).join(details, "shipment_batch_ID", "inner")


def _fact_rows(stg_headers: DataFrame, stg_lines: DataFrame, details: DataFrame | None = None) -> DataFrame:
    """Fact rows plus the details columns of the details row that produced them."""
    return _pair_with_lines(_header_side(stg_headers, details), stg_lines)


def fact_shipments(stg_headers: DataFrame, stg_lines: DataFrame, details: DataFrame | None = None) -> DataFrame:
    """The twelve-column fact: h headers x max(l, 1) lines x d details rows per batch."""
    return _fact_rows(stg_headers, stg_lines, details).select(FACT_COLUMNS)


def fact_sizes(header_side: DataFrame, stg_lines: DataFrame, header_faults: dict[str, Column] | None = None,
               line_faults: dict[str, Column] | None = None, fault_without_line: bool = False) -> DataFrame:
    """Per batch, its number of fact ``rows`` and how many have each fault (``fault_<name>``), without building the fact.

    A fault is a condition on one side's columns. Every header-side row meets every line of its batch, or one line of
    NULLs if there is none, which has the line faults if ``fault_without_line``."""
    header_faults, line_faults = ({f"fault_{name}": fault for name, fault in (faults or {}).items()} for faults in (header_faults, line_faults))
    def counted(df: DataFrame, rows: str, faults: dict[str, Column]) -> DataFrame:
        return df.groupBy("shipment_batch_ID").agg(
            F.count(F.lit(1)).alias(rows), *[F.count_if(fault).alias(name) for name, fault in faults.items()])
    both = counted(header_side, "headers", header_faults).join(counted(stg_lines, "lines", line_faults), "shipment_batch_ID", "left")
    met = F.coalesce("lines", F.lit(1))
    return both.select(
        "shipment_batch_ID", "headers", (F.col("headers") * met).alias("rows"), *[(F.col(name) * met).alias(name) for name in header_faults],
        *[(F.col("headers") * F.coalesce(name, F.lit(int(fault_without_line)))).alias(name) for name in line_faults])


def add_fact_datetimes(df: DataFrame) -> DataFrame:
    """dispatch_datetime and completion_datetime: date at its time of day, a
    NULL time counting as midnight."""
    return df.withColumn("dispatch_datetime", at_time_of_day("dispatch_date", "dispatch_time")).withColumn(
        "completion_datetime", at_time_of_day("completion_date", "completion_time")
    )


def fact_datetimes(stg_headers: DataFrame, stg_lines: DataFrame) -> DataFrame:
    """Every fact row's dates and times, also combined into datetimes."""
    return _pair_with_lines(add_fact_datetimes(_header_side(stg_headers)), stg_lines).select(
        "shipment_batch_ID", "dispatch_date", "dispatch_time", "completion_date", "completion_time",
        "dispatch_datetime", "completion_datetime")


def calendar_bounds(stg_headers: DataFrame) -> DataFrame:
    """One row: first day of the earliest dispatch year and last day of the
    latest completion year.

    Every staged header yields at least one fact row (the details dimension is
    built from the same headers), so the fact's datetimes are exactly the
    staged headers' datetimes and the bounds can be read from the headers.
    """
    dt = add_fact_datetimes(stg_headers.select("dispatch_date", "dispatch_time", "completion_date", "completion_time"))
    return dt.agg(
        F.make_date(F.year(F.min("dispatch_datetime")), F.lit(1), F.lit(1)).alias("start"),
        F.make_date(F.year(F.max("completion_datetime")), F.lit(12), F.lit(31)).alias("end"),
    )


def dim_calendar(bounds: DataFrame) -> DataFrame:
    """Every day from start to end inclusive with year, month, day and the
    English three-letter month; empty when a bound is missing or start > end."""
    days = bounds.where(F.col("start") <= F.col("end")).select(
        F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 DAY"))).alias("Date")
    )
    return days.select(
        "Date",
        F.year("Date").alias("Year"),
        F.month("Date").alias("Month_num"),
        F.dayofmonth("Date").alias("Day"),
        F.date_format("Date", "MMM").alias("Month_txt"),
    )


def calendar_columns(date_col, start, end) -> list:
    """Calendar attributes of a date, NULL outside the calendar's range."""
    inside = date_col.isNotNull() & (date_col >= start) & (date_col <= end)
    return [
        F.when(inside, date_col).alias("Date"),
        F.when(inside, F.year(date_col)).alias("Year"),
        F.when(inside, F.month(date_col)).alias("Month_num"),
        F.when(inside, F.date_format(date_col, "MMM")).alias("Month_txt"),
    ]


def star_join(stg_headers: DataFrame, stg_lines: DataFrame, bounds: tuple, **slicer) -> DataFrame:
    """Fact rows with the details, class and calendar attributes that produced
    them.  ``bounds`` is the calendar's (start, end) pair; calendar attributes
    are a function of the dispatch date inside that range, so no calendar
    join is needed.  ``slicer`` holds filters of :func:`slice_star`, which all
    concern headers and so apply before these meet their lines."""
    start, end = bounds
    header_side = slice_star(_header_side(stg_headers), **slicer).select(
        "*", *calendar_columns(F.to_date("dispatch_date"), F.lit(start).cast("date"), F.lit(end).cast("date")))
    return _pair_with_lines(header_side, stg_lines).select(STAR_COLUMNS)


def collect_bounds(bounds: DataFrame) -> tuple:
    """The calendar bounds as Python values (one aggregated row)."""
    row = bounds.first()
    return (row["start"], row["end"]) if row is not None else (None, None)


def slice_star(star: DataFrame, facilities=None, handling=None, categories=None, dispatch_from=None,
               dispatch_to=None) -> DataFrame:
    """Apply one shared set of attribute and dispatch-date filters; a NULL in a
    filtered column fails the filter.  Comparisons are exact text."""
    cond = F.lit(True)
    if facilities is not None:
        cond = cond & F.col("origin_facility").isin(list(facilities))
    if handling is not None:
        cond = cond & F.col("handling_class").isin(list(handling))
    if categories is not None:
        cond = cond & F.col("shipment_category").isin(list(categories))
    # The bounds are compared with the column itself, so that they reach the scan.
    if dispatch_from is not None:
        cond = cond & (F.col("dispatch_date") >= F.to_date(F.lit(dispatch_from)).cast("timestamp_ntz"))
    if dispatch_to is not None:
        cond = cond & (F.col("dispatch_date") < F.date_add(F.to_date(F.lit(dispatch_to)), 1).cast("timestamp_ntz"))
    return star.where(cond)


def latest_headers(raw_headers: DataFrame) -> DataFrame:
    """One raw header per batch ID: the one loaded last."""
    rest = [c for c in RAW_HEADER_COLUMNS if c not in ("shipment_batch_ID", "creation_data")]
    latest = raw_headers.groupBy("shipment_batch_ID").agg(F.max(F.struct("creation_data", *rest)).alias("h"))
    return latest.select("shipment_batch_ID", "h.*").select(RAW_HEADER_COLUMNS)


def report_star(stg_headers: DataFrame, stg_lines: DataFrame) -> DataFrame:
    """The report's fact over staged headers with one row per batch: each line once, keyed to the facility,
    category, handling and package class dimensions; a header without lines has one row."""
    def key(column: str, name: str):
        return F.when(F.col(column).isNotNull(), surrogate_key(column)).alias(name)
    header_side = add_fact_datetimes(stg_headers).select(
        "shipment_batch_ID", key("origin_facility", "id_originFacility"), key("shipment_category", "id_shipment_category"),
        key("handling_class", "id_handlingClass"), "dispatch_datetime", "completion_datetime")
    return _pair_with_lines(header_side, stg_lines).select(
        "shipment_batch_ID", "id_originFacility", "id_shipment_category", "id_handlingClass",
        "id_package_class", "dispatch_datetime", "completion_datetime", *LINE_MEASURES[1:])
