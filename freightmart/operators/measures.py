"""Dashboard measures over star rows, evaluated per group of ``by`` columns.

Every distinct-batch measure is computed in two steps: one aggregate per
(``by``, batch) that folds a batch's rows into flags and sums, then one
roll-up per ``by`` group.  The first step's partial aggregation collapses a
batch holding millions of rows on the map side, and no count-distinct
expansion is needed.  Distinct counts are recomputed for every grouping and
never added up across groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Loads above this many basis points of capacity count as overloaded.
OVERLOAD_THRESHOLD_BP = 100


def same_day(dispatch: str = "dispatch_date", completion: str = "completion_date") -> Column:
    """Dispatched and completed on the same date; a NULL date is never same-day."""
    d, c = F.to_date(dispatch), F.to_date(completion)
    return F.coalesce(d.isNotNull() & c.isNotNull() & (d == c), F.lit(False))


def overloaded(threshold: int = OVERLOAD_THRESHOLD_BP) -> Column:
    return F.coalesce(F.col("load_percentage_bp") > F.lit(threshold), F.lit(False))


def batch_rollup(star: DataFrame, by: list[str], threshold: int = OVERLOAD_THRESHOLD_BP) -> DataFrame:
    """One row per (by, batch): summed weight (NULL when all NULL), packages
    and the same-day / overload flags.  Rows without a batch ID form their own
    group so that their packages still count."""
    return star.groupBy(*by, "shipment_batch_ID").agg(
        F.sum("total_weight_kg").alias("batch_weight_kg"),
        F.sum("package_count").alias("batch_packages"),
        F.bool_or(same_day()).alias("is_same_day"),
        F.bool_or(overloaded(threshold)).alias("is_overloaded"),
    )


def line_stats(stg_lines: DataFrame, threshold: int = OVERLOAD_THRESHOLD_BP) -> DataFrame:
    """One row per batch of its staged lines: summed weight and packages,
    lines with a weight, greatest load and whether any line is overloaded.
    Partial aggregation collapses a batch of any size on the map side."""
    return stg_lines.groupBy("shipment_batch_ID").agg(
        F.sum("total_weight_kg").alias("line_weight_kg"),
        F.sum("package_count").alias("line_packages"),
        F.count("total_weight_kg").alias("weighed_lines"),
        F.count(F.lit(1)).alias("lines"),
        F.max("load_percentage_bp").alias("max_load_bp"),
        F.bool_or(overloaded(threshold)).alias("any_overloaded"),
    )


def batch_rollup_from_parts(header_side: DataFrame, stats: DataFrame, by: list[str]) -> DataFrame:
    """The same result as :func:`batch_rollup` over star rows, computed without
    building the star.

    A star row is a header-side row (staged header x details row) paired with
    each line of its batch, or once when the batch has none.  So within a
    (group, batch) with ``k`` header-side rows, summed weight is ``k`` times the
    batch's line weight, packages likewise, and the overload flag is the
    batch's.  ``by`` must name header-side columns only.
    """
    hs = header_side.groupBy(*by, "shipment_batch_ID").agg(
        F.count(F.lit(1)).alias("k"), F.bool_or(same_day()).alias("is_same_day"))
    joined = hs.join(stats, "shipment_batch_ID", "left")
    return joined.select(
        *by, "shipment_batch_ID",
        (F.col("k") * F.col("line_weight_kg")).alias("batch_weight_kg"),
        (F.col("k") * F.col("line_packages")).alias("batch_packages"),
        "is_same_day",
        F.coalesce(F.col("any_overloaded"), F.lit(False)).alias("is_overloaded"),
    )


def kpis(star: DataFrame, by: list[str], threshold: int = OVERLOAD_THRESHOLD_BP,
         rolled: DataFrame | None = None) -> DataFrame:
    """Batches and the five dashboard measures per ``by`` group.

    same_day_pct and overload_shipments are NULL when no batch qualifies;
    overloaded_pct is 0 then; avg_batch_weight_kg skips batches without any
    weight.  total_packages sums over all rows (fan-out counts each time).
    With no ``by`` columns the result is one row, also over empty input.
    ``rolled`` may supply the per-(group, batch) roll-up directly (see
    :func:`batch_rollup_from_parts`); ``star`` is then unused.
    """
    is_batch = F.col("shipment_batch_ID").isNotNull()
    per_batch = rolled if rolled is not None else batch_rollup(star, by, threshold)
    rolled = per_batch.groupBy(*by).agg(
        F.count("shipment_batch_ID").alias("batches"),
        F.count_if(is_batch & F.col("is_same_day")).alias("same_day_batches"),
        F.avg(F.when(is_batch, F.col("batch_weight_kg"))).alias("avg_batch_weight_kg"),
        F.count(F.when(is_batch, F.col("batch_weight_kg"))).alias("batches_weighed"),
        F.sum("batch_packages").cast("bigint").alias("total_packages"),
        F.count_if(is_batch & F.col("is_overloaded")).alias("overloaded"),
    )
    return rolled.select(
        *by,
        "batches",
        "same_day_batches",
        F.try_divide(F.nullif(F.col("same_day_batches"), F.lit(0)), F.col("batches")).cast("double").alias("same_day_pct"),
        F.col("avg_batch_weight_kg").cast("double"),
        "batches_weighed",
        "total_packages",
        F.nullif(F.col("overloaded"), F.lit(0)).alias("overload_shipments"),
        "overloaded",
        F.coalesce(F.try_divide(F.col("overloaded"), F.col("batches")), F.lit(0.0)).cast("double").alias("overloaded_pct"),
    )


def same_day_completion_pct(star: DataFrame | None, by: list[str], rolled: DataFrame | None = None) -> DataFrame:
    return kpis(star, by, rolled=rolled).select(*by, "batches", "same_day_batches", "same_day_pct")


def average_load_per_batch(star: DataFrame | None, by: list[str], rolled: DataFrame | None = None) -> DataFrame:
    """Mean over batches of each batch's summed weight (not the load column)."""
    return kpis(star, by, rolled=rolled).select(*by, "batches_weighed", "avg_batch_weight_kg")


def total_packages(star: DataFrame, by: list[str]) -> DataFrame:
    return star.groupBy(*by).agg(F.sum("package_count").cast("bigint").alias("total_packages"))


def overload_shipments(star: DataFrame | None, by: list[str], threshold: int = OVERLOAD_THRESHOLD_BP,
                       rolled: DataFrame | None = None) -> DataFrame:
    return kpis(star, by, threshold, rolled=rolled).select(*by, "overload_shipments")


def overloaded_shipments_pct(star: DataFrame | None, by: list[str], threshold: int = OVERLOAD_THRESHOLD_BP,
                             rolled: DataFrame | None = None) -> DataFrame:
    return kpis(star, by, threshold, rolled=rolled).select(*by, "batches", "overloaded", "overloaded_pct")


def kpi_summary(star: DataFrame | None, rolled: DataFrame | None = None) -> DataFrame:
    """Grand totals: batches and the five measures in one row (also over empty input)."""
    return kpis(star, [], rolled=rolled).select(
        "batches", "same_day_pct", "avg_batch_weight_kg", "total_packages", "overload_shipments", "overloaded_pct"
    )


def batch_summary_from_parts(header_side: DataFrame, stats: DataFrame, threshold: int = OVERLOAD_THRESHOLD_BP) -> DataFrame:
    """:func:`batch_summary` without building the fact: a batch with ``k``
    header-side rows has ``k x max(lines, 1)`` fact rows, and its sums are
    ``k`` times the sums over its lines."""
    k = header_side.groupBy("shipment_batch_ID").agg(F.count(F.lit(1)).alias("k"))
    j = k.join(stats, "shipment_batch_ID", "left")
    return j.select(
        "shipment_batch_ID",
        (F.col("k") * F.greatest(F.coalesce("lines", F.lit(0)), F.lit(1))).alias("fact_rows"),
        (F.col("k") * F.coalesce("weighed_lines", F.lit(0))).alias("line_rows"),
        (F.col("k") * F.col("line_weight_kg")).alias("total_weight_kg"),
        (F.col("k") * F.col("line_packages")).cast("bigint").alias("total_packages"),
        "max_load_bp",
        F.coalesce(F.col("max_load_bp") > F.lit(threshold), F.lit(False)).alias("overloaded"),
    )


def batch_summary(fact: DataFrame, threshold: int = OVERLOAD_THRESHOLD_BP) -> DataFrame:
    """One row per batch: fact rows, rows with a line, weight, packages and
    greatest load, and whether that load is over the threshold."""
    return fact.groupBy("shipment_batch_ID").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count("total_weight_kg").alias("line_rows"),
        F.sum("total_weight_kg").alias("total_weight_kg"),
        F.sum("package_count").cast("bigint").alias("total_packages"),
        F.max("load_percentage_bp").alias("max_load_bp"),
    ).withColumn("overloaded", F.coalesce(F.col("max_load_bp") > F.lit(threshold), F.lit(False)))


def volume_distribution(star: DataFrame | None, by: list[str], rolled: DataFrame | None = None) -> DataFrame:
    """Batches, weight and packages per group, with each group's share of the
    overall totals.  Shares are computed on the grouped result (one row per
    group), not on the rows."""
    if rolled is None:
        rolled = batch_rollup(star, by)
    per_batch = rolled.where(F.col("shipment_batch_ID").isNotNull()).select(
        *by, "shipment_batch_ID", F.col("batch_weight_kg").alias("w"), F.col("batch_packages").alias("p"))
    grouped = per_batch.groupBy(*by).agg(
        F.count(F.lit(1)).alias("batches"),
        F.coalesce(F.sum("w"), F.lit(0.0)).alias("total_weight_kg"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("total_packages"),
    )
    everything = Window.partitionBy()
    return grouped.select(
        *by, "batches", "total_weight_kg", "total_packages",
        F.try_divide(F.col("total_weight_kg"), F.nullif(F.sum("total_weight_kg").over(everything), F.lit(0.0))).alias("weight_share"),
        F.try_divide(F.col("total_packages").cast("double"),
                     F.nullif(F.sum("total_packages").over(everything), F.lit(0)).cast("double")).alias("packages_share"),
    )


def calendar_months(calendar: DataFrame) -> DataFrame:
    return calendar.select("Year", "Month_num", "Month_txt").distinct()


def time_trend(star: DataFrame | None, calendar: DataFrame, rolled: DataFrame | None = None) -> DataFrame:
    """Monthly batches, weight and packages for every calendar month, 0 when
    a month has no dispatches."""
    if rolled is None:
        rolled = batch_rollup(star, ["Year", "Month_num"])
    per_batch = rolled.where(F.col("Year").isNotNull() & F.col("shipment_batch_ID").isNotNull()).select(
        "Year", "Month_num", "shipment_batch_ID", F.col("batch_weight_kg").alias("w"),
        F.col("batch_packages").alias("p"))
    monthly = per_batch.groupBy("Year", "Month_num").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("w").alias("total_weight_kg"), F.sum("p").alias("total_packages"),
    )
    return calendar_months(calendar).join(monthly, ["Year", "Month_num"], "left").select(
        "Year", "Month_num", "Month_txt",
        F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"),
        F.coalesce("total_weight_kg", F.lit(0.0)).cast("double").alias("total_weight_kg"),
        F.coalesce("total_packages", F.lit(0)).cast("bigint").alias("total_packages"),
    )


def calendar_drilldown(calendar: DataFrame, daily: DataFrame) -> DataFrame:
    """Volumes of every calendar year, month and day, with packages since 1 January and of the year before.

    ``daily`` has one row per (dispatch_day, batch), see :func:`batch_rollup_from_parts`.
    """
    def periods(day: str) -> Column:
        starts = {"year": F.trunc(day, "year"), "month": F.trunc(day, "month"), "day": F.col(day)}
        return F.array(*[F.struct(F.lit(g).alias("grain"), s.alias("period_start")) for g, s in starts.items()])

    key = ["grain", "period_start"]
    volumes = daily.select(F.inline(periods("dispatch_day")), "shipment_batch_ID", "batch_weight_kg", "batch_packages").groupBy(key).agg(
        F.count_distinct("shipment_batch_ID").alias("batches"), F.sum("batch_weight_kg").alias("total_weight_kg"),
        F.sum("batch_packages").alias("total_packages"))
    filled = calendar.select(F.inline(periods("Date"))).distinct().join(volumes, key, "left").select(
        *key, *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in
                [("batches", "bigint"), ("total_weight_kg", "double"), ("total_packages", "bigint")]])
    # Twelve months of 31 places each: the same day a year earlier is 372 places back.
    place = F.year("period_start") * 372 + F.month("period_start") * 31 + F.dayofmonth("period_start")
    by_place = Window.partitionBy("grain").orderBy(place)
    this_year = Window.partitionBy("grain", F.year("period_start")).orderBy("period_start")
    year_before = F.sum("total_packages").over(by_place.rangeBetween(-372, -372))
    day_before_that = F.sum("total_packages").over(by_place.rangeBetween(-373, -373))
    leap_day = (F.col("grain") == "day") & (F.month("period_start") == 2) & (F.dayofmonth("period_start") == 29)
    return filled.select(
        *key, "batches", "total_weight_kg", "total_packages",
        F.sum("total_packages").over(this_year).alias("packages_ytd"),
        F.when(leap_day, day_before_that).otherwise(year_before).alias("packages_prior_year"))


def monthly_kpi_trend(star: DataFrame | None, calendar: DataFrame, rolled: DataFrame | None = None) -> DataFrame:
    """KPIs per calendar month of dispatch, keeping months without shipments."""
    by = ["Year", "Month_num"]
    if rolled is None:
        rolled = batch_rollup(star, by)
    monthly = kpis(None, by, rolled=rolled.where(F.col("Year").isNotNull()))
    months = calendar_months(calendar).select("Year", "Month_num")
    return months.join(monthly, ["Year", "Month_num"], "left").select(
        "Year", "Month_num",
        F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"),
        "same_day_pct", "avg_batch_weight_kg",
        F.coalesce("overloaded_pct", F.lit(0.0)).alias("overloaded_pct"),
    )


#: 2**14 registers: estimates are within about 1%.
SKETCH_BITS = 14


def distinct_estimate(values: Column) -> Column:
    """Number of distinct texts from a sketch: exact for small groups, within about 1% for large ones."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(_marked(values), SKETCH_BITS))


def _marked(values: Column) -> Column:
    """Texts with a mark in front, as sketches leave out empty strings."""
    return F.concat(F.lit("#"), values)


def daily_batch_sketches(headers: DataFrame) -> DataFrame:
    """One mergeable summary of the loaded batches per facility and load day: (origin_facility, load_day, batches).

    ``headers`` has origin_facility, creation_data and shipment_batch_ID. A row loaded again changes no summary."""
    return headers.groupBy("origin_facility", F.to_date("creation_data").alias("load_day")).agg(
        F.hll_sketch_agg(_marked(F.col("shipment_batch_ID")), SKETCH_BITS).alias("batches"))


def rolling_batches(sketches: DataFrame, periods: list[int]) -> DataFrame:
    """Estimated distinct batches of the last ``periods`` days up to each load day, from the daily summaries alone.

    A window holds one summary a day, however many rows were loaded."""
    day = F.datediff("load_day", F.lit("1970-01-01"))
    def within(days: int) -> Column:
        last_days = Window.partitionBy("origin_facility").orderBy(day).rangeBetween(1 - days, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("batches").over(last_days)).cast("double").alias(f"batches_{days}d")
    return sketches.select("origin_facility", "load_day", *[within(days) for days in periods])


def approx_same_day_rate(star: DataFrame, by: list[str]) -> DataFrame:
    """Same-day share from sketched counts of distinct batches."""
    ids = F.col("shipment_batch_ID")
    agg = star.groupBy(*by).agg(
        distinct_estimate(F.when(same_day(), ids)).alias("same_day_est"),
        distinct_estimate(ids).alias("batches_est"),
    )
    return agg.select(
        *by,
        F.try_divide(F.nullif(F.col("same_day_est"), F.lit(0)).cast("double"), F.col("batches_est")).alias(
            "approx_same_day_pct"),
    )
