"""Distinct batches of any period from stored summaries, and batches handed over as files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freightmart.operators import measures
from freightmart.plans import reports
from freightmart.tables import  Tables


def test_rolling_batches(spark):
    day = dt.datetime(2026, 6, 1, 23)
    loads = [("F", 0, "a"), ("F", 0, "a"), ("F", 0, ""), ("F", 6, "a"), ("F", 7, "b"), ("F", 40, None), ("G", 0, "c")]
    headers = spark.createDataFrame([(f, day + dt.timedelta(n), b) for f, n, b in loads], "origin_facility string, creation_data timestamp_ntz, shipment_batch_ID string")
    got = {(r[0], (r[1] - day.date()).days): tuple(r)[2:] for r in measures.rolling_batches(measures.daily_batch_sketches(headers), [7, 30]).collect()}
    assert got == {("F", 0): (2, 2), ("F", 6): (2, 2), ("F", 7): (2, 3), ("F", 40): (0, 0), ("G", 0): (1, 1)}


def test_rolling_batches_of_the_warehouse_are_close(spark, small_dir):
    raw = Tables(spark, small_dir).raw_headers.toPandas()
    raw["day"] = raw["creation_data"].dt.date
    rows = reports.rolling_loaded_batches(spark, small_dir).collect()
    last = max(rows, key=lambda r: r["batches_365d"])
    labels = [x for x in raw["origin_facility_ID"].unique() if x.replace("_", " ").title() == last["origin_facility"]]
    of_facility = raw[raw["origin_facility_ID"].isin(labels)]
    for days in (7, 30, 365):
        period = of_facility[(of_facility["day"] <= last["load_day"]) & (of_facility["day"] > last["load_day"] - dt.timedelta(days))]
        assert last[f"batches_{days}d"] == pytest.approx(period["shipment_batch_ID"].nunique(), rel=0.05)
