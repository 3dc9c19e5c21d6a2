"""Lasting loads, the report's star, the date drill-down, lost batches and the raw tables' layout."""

import datetime as dt

from freightmart.operators import marts, measures, parsing, staging
from freightmart.plans import ingest, models
from freightmart.plans.ingest import parsed_documents
from freightmart.session import workspace
from freightmart.sources.warehouse import RawTables
from freightmart.tables import LANDING_SCHEMA, RAW_HEADER_SCHEMA, RAW_LINE_SCHEMA, Tables

DAY = dt.date(2026, 6, 2)
NEXT_DAY = dt.date(2026, 6, 3)


def landed(spark, *files):
    """Landed documents made up for the test: (name, day, batch ID, package count)."""
    rows = []
    for i, (name, day, batch, count) in enumerate(files):
        text = (f"[SHIPMENT_BATCH]\nShipmentBatchID={batch}\n[PACKAGE_TYPE_1]\npackage_class=flat\n"
                f"total_weight_kg=0001000\nload_percentage_bp=5\npackage_count={count}\n").encode()
        rows.append((i, f"/landing/ini/{day}/{name}", name, day, dt.datetime.combine(day, dt.time(8)), len(text), text))
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_batches_lost_to_rejects(spark):
    landing = landed(spark, ("1", DAY, "LOST", "x"), ("1", NEXT_DAY, "LOST", "x"), ("2", DAY, "MENDED", "x"),
                     ("3", NEXT_DAY, "MENDED", 1), ("4", DAY, "STORED", "x"), ("5", DAY, "", "x"), ("6", DAY, "lost", 1))
    stored = spark.createDataFrame([("STORED",)], "shipment_batch_ID string")
    lost = parsing.batches_lost_to_rejects(parsed_documents(landing, dt.datetime(2026, 6, 4)), stored)
    assert [tuple(r) for r in lost.collect()] == [("LOST", 2, DAY, NEXT_DAY)]


def test_calendar_drilldown(spark):
    bounds = spark.createDataFrame([(dt.date(2023, 1, 1), dt.date(2024, 12, 31))], "start date, end date")
    daily = spark.createDataFrame([
        (dt.date(2023, 2, 28), "A", 1.5, 10), (dt.date(2023, 3, 1), "A", None, 5), (dt.date(2024, 2, 29), "B", 2.0, 7),
        (dt.date(2024, 2, 29), "C", 1.0, None), (None, "D", 9.0, 9), (dt.date(2025, 1, 1), "E", 9.0, 9),
    ], "dispatch_day date, shipment_batch_ID string, batch_weight_kg double, batch_packages bigint")
    rows = {(r[0], r[1]): tuple(r)[2:] for r in measures.calendar_drilldown(marts.dim_calendar(bounds), daily).collect()}
    assert len(rows) == 2 + 24 + 365 + 366
    assert rows["year", dt.date(2023, 1, 1)] == (1, 1.5, 15, 15, None)
    assert rows["year", dt.date(2024, 1, 1)] == (2, 3.0, 7, 7, 15)
    assert rows["month", dt.date(2024, 2, 1)] == (2, 3.0, 7, 7, 10)
    assert rows["month", dt.date(2024, 12, 1)] == (0, 0.0, 0, 7, 0)
    assert rows["day", dt.date(2024, 2, 28)][-1] == rows["day", dt.date(2024, 2, 29)][-1] == 10
    assert rows["day", dt.date(2024, 3, 1)] == (0, 0.0, 0, 7, 5)


def header(batch, facility, loaded):
    day = dt.datetime(2026, 1, 5)
    return batch, day, "08:30:00", day, None, facility, "BULK", "REGULAR", "", loaded


def test_report_star_has_each_line_once(spark):
    headers = spark.createDataFrame([
        header("A", "HUB_N02", dt.datetime(2026, 1, 6)), header("A", "HUB_E04", dt.datetime(2026, 1, 7)),
        header("A", "HUB_E04", dt.datetime(2026, 1, 7)), header("", None, dt.datetime(2026, 1, 6)),
    ], RAW_HEADER_SCHEMA)
    lines = spark.createDataFrame([
        ("A", "flat", 1.0, 5, 1, "", "1|2"), ("A", "flat", 1.0, 5, 1, "", "1|2"), ("A", None, 2.0, 6, 2, "", ""),
        ("Z", "flat", 3.0, 7, 3, "", ""),
    ], RAW_LINE_SCHEMA)
    fact = marts.report_star(staging.stg_batch_shipment(marts.latest_headers(headers)), staging.stg_batch_metrics(lines))
    rows = fact.collect()
    facilities = marts.dim_origin_facility(staging.stg_batch_shipment(headers)).collect()
    names = {r["id_originFacility"]: r["origin_facility"] for r in facilities}
    got = sorted((r["shipment_batch_ID"], names.get(r["id_originFacility"]), r["total_weight_kg"] or 0.0,
                  r["number_destination_hubs"], r["id_package_class"] is None) for r in rows)
    assert got == [("", None, 0.0, None, True), ("A", "Hub E04", 1.0, 2, False), ("A", "Hub E04", 2.0, 0, True)]
    assert {r["dispatch_datetime"] for r in rows} == {dt.datetime(2026, 1, 5, 8, 30)}


def test_raw_tables_keep_every_row(spark, small_dir):
    t = Tables(spark, small_dir)
    raw = RawTables(spark, workspace(spark, "test_layout"))
    raw.append(t.raw_headers, t.raw_lines)
    for written, given in [(raw.headers(), t.raw_headers), (raw.lines(), t.raw_lines)]:
        assert written.count() == given.count()
        assert written.exceptAll(given).isEmpty()


def test_dispatch_bounds_reach_the_scan(spark, small_dir, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    models.slice_star(spark, small_dir).explain()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(dispatch_date,2025-06-01" in plan
    assert "LessThan(dispatch_date,2025-09-01" in plan


def test_rejects_by_day_and_the_audit_of_a_load(spark):
    landing = landed(spark, ("1", DAY, "A", 1), ("2", DAY, "B", "x"), ("3", DAY, "C", "7.5"), ("4", NEXT_DAY, "D", 1), ("", DAY, "", 1))
    parsed = parsed_documents(landing)
    assert [tuple(r) for r in parsing.reject_reasons_by_day(parsed).collect()] == [(DAY, "package_count", 2, 3)]
    folder = workspace(spark, "test_audit")
    landing.write.parquet(f"{folder}/landing_files.parquet")
    assert [tuple(r) for r in ingest.ingest_audit(spark, folder, DAY).collect()] == [(DAY, 3, 3, 1, 1, 2)]
    assert [tuple(r) for r in ingest.ingest_audit(spark, folder, dt.date(2020, 1, 1)).collect()] == [(dt.date(2020, 1, 1), 0, 0, 0, 0, 0)]
