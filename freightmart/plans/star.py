"""The star schema built from the two raw tables, shared by the model jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from freightmart.operators import marts, staging
from freightmart.tables import Tables


class Warehouse:
    """Staging, intermediate and mart models over one pair of raw tables.

    Models are lazy DataFrames; Catalyst plans each one when it is used.
    """

    def __init__(self, raw_headers: DataFrame, raw_lines: DataFrame):
        self.raw_headers = raw_headers
        self.raw_lines = raw_lines

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Warehouse":
        t = Tables(spark, folder)
        return cls(t.raw_headers, t.raw_lines)

    @cached_property
    def stg_headers(self) -> DataFrame:
        return staging.stg_batch_shipment(self.raw_headers)

    @cached_property
    def stg_lines(self) -> DataFrame:
        return staging.stg_batch_metrics(self.raw_lines)

    @cached_property
    def routing_rules(self) -> DataFrame:
        return staging.int_routing_rules(self.stg_lines)

    @cached_property
    def destination_hubs(self) -> DataFrame:
        return staging.int_destination_hubs(self.raw_lines)

    @cached_property
    def details(self) -> DataFrame:
        return marts.dim_shipment_details(self.stg_headers)

    @cached_property
    def package_classes(self) -> DataFrame:
        return marts.dim_package_class(self.stg_lines)

    @cached_property
    def dim_routing_rules(self) -> DataFrame:
        return marts.dim_routing_rules(self.routing_rules)

    @cached_property
    def fact(self) -> DataFrame:
        return marts.fact_shipments(self.stg_headers, self.stg_lines, self.details)

    @cached_property
    def fact_with_details(self) -> DataFrame:
        """Fact rows carrying the facility, category and handling class of the
        details row that produced them."""
        return marts._fact_rows(self.stg_headers, self.stg_lines, self.details)

    @cached_property
    def header_side(self) -> DataFrame:
        """Staged headers paired with the details rows of their batch: the part
        of every star row that does not depend on lines."""
        return self.stg_headers.select(marts.HEADER_FACT_COLUMNS).join(self.details, "shipment_batch_ID", "inner")

    @cached_property
    def header_side_by_month(self) -> DataFrame:
        """The header side with the calendar attributes of the dispatch date."""
        from pyspark.sql import functions as F
        start, end = self.bounds
        return self.header_side.select("*", *marts.calendar_columns(
            F.to_date("dispatch_date"), F.lit(start).cast("date"), F.lit(end).cast("date")))

    @cached_property
    def line_stats(self) -> DataFrame:
        from freightmart.operators.measures import line_stats
        return line_stats(self.stg_lines)

    def rollup(self, by: list[str], header_side: DataFrame | None = None) -> DataFrame:
        """Per (group, batch) sums and flags of the star, from the header side
        and the per-batch line statistics (the star is never built)."""
        from freightmart.operators.measures import batch_rollup_from_parts
        if header_side is None:
            header_side = self.header_side_by_month if "Year" in by else self.header_side
        return batch_rollup_from_parts(header_side, self.line_stats, by)

    @cached_property
    def bounds(self) -> tuple:
        return marts.collect_bounds(marts.calendar_bounds(self.stg_headers))

    @cached_property
    def calendar(self) -> DataFrame:
        return marts.dim_calendar(marts.calendar_bounds(self.stg_headers))

    @cached_property
    def star(self) -> DataFrame:
        return marts.star_join(self.stg_headers, self.stg_lines, self.bounds)
