"""End-to-end properties: the stream equals the batch, a restart equals one
run, the export parses back, the incremental refresh equals a rebuild."""

import datetime as dt

from pyspark.sql import functions as F
from freightmart.operators import parsing
from freightmart.plans import  ingest, refresh
from freightmart.plans.star import Warehouse
from freightmart.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_incremental_refresh_equals_rebuild(spark, small_dir):
    day = dt.date(2026, 6, 5)
    merged = refresh.incremental_mart_refresh(spark, small_dir, day)
    t = Tables(spark, small_dir)
    parsed = ingest.parsed_documents(t.landing_files.where(F.col("landing_day") == F.lit(day)), ingest.load_time_for(day))
    full = Warehouse(t.raw_headers.unionByName(parsing.parse_headers(parsed, with_file_id=False)),
                     t.raw_lines.unionByName(parsing.parse_package_lines(parsed, with_section=False))).fact
    assert _rows(merged) == _rows(full)


def test_quality_gate_skips_after_failure(spark, small_dir):
    report = refresh.quality_gate(spark, small_dir).collect()
    layers = [r["layer"] for r in report]
    failed = [i for i, r in enumerate(report) if r["status"] == "fail"]
    if failed:
        first_layer = report[failed[0]]["layer"]
        later = [r for r in report if layers.index(r["layer"]) > layers.index(first_layer)]
        assert all(r["status"] == "skipped" and r["failures"] is None for r in later)
