"""Marts in buckets: an update changes only what it must. Also the fact of batches that are divided between tasks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freightmart.operators import marts
from freightmart.plans import checks
from freightmart.plans.refresh import MartUpdater, changed_batches
from freightmart.plans.star import Warehouse
from freightmart.session import workspace
from freightmart.sources.warehouse import BucketedTable
from freightmart.tables import HEADER_BUSINESS_COLUMNS, RAW_HEADER_SCHEMA, RAW_LINE_SCHEMA


def headers(spark, *rows):
    """Headers made up for the test: (batch ID, facility)."""
    day = dt.datetime(2026, 6, 1)
    return spark.createDataFrame([(b, day, "01:00:00", day, None, f, "BULK", "HEAVY", "", day) for b, f in rows], RAW_HEADER_SCHEMA)


def lines(spark, *rows):
    """Lines made up for the test: (batch ID, class, packages)."""
    return spark.createDataFrame([(b, c, 1.5, 3, n, "", "1|2") for b, c, n in rows], RAW_LINE_SCHEMA)


def rows(df):
    return sorted(map(str, df.collect()))


def test_updated_marts_equal_a_rebuild(spark):
    old = headers(spark, ("A", "HUB_1"), ("B", "HUB_1"), ("", "HUB_1")), lines(spark, ("A", "flat", 1), ("B", "flat", 2), ("", "flat", 3))
    new = headers(spark, ("A", "HUB_2"), ("B", "HUB_1"), ("C", "HUB_1")), lines(spark, ("C", "coils", 1), ("B", "flat", 2), ("", "flat", 4))
    changed = changed_batches(old[0], new[0].select(HEADER_BUSINESS_COLUMNS)).union(changed_batches(old[1], new[1])).distinct()
    assert rows(changed) == ["Row(shipment_batch_ID='')", "Row(shipment_batch_ID='A')", "Row(shipment_batch_ID='C')"]
    updater = MartUpdater(spark, workspace(spark, "test_marts"))
    updater.build(*old)
    before = updater.fact.read()
    raw = old[0].union(new[0]), old[1].union(new[1])
    updater.update(*raw, changed)
    full = Warehouse(*raw)
    assert rows(updater.fact.read()) == rows(full.fact) and rows(updater.details.read()) == rows(full.details)
    touched = set(updater.fact.buckets_of(changed))
    assert {b: v for b, v in updater.fact.versions().items()} == {b: 1 + (b in touched) for b in range(updater.fact.buckets)}
    assert rows(before) == rows(Warehouse(*old).fact)
    updater.update(*raw, changed.limit(0))
    assert max(updater.fact.versions().values()) == 2


def test_a_stopped_update_is_not_seen(spark):
    table = BucketedTable(spark, workspace(spark, "test_buckets"), "key", buckets=4)
    table.replace(spark.createDataFrame([], "key string, n int"))
    assert table.read().collect() == []
    with pytest.raises(Exception, match="bucket"):
        # The rows are written, but the list of buckets can't be.
        table.replace(spark.createDataFrame([("a", 1)], "key string, n int"), ["no number"])
    assert table.read().collect() == []
    table.replace(spark.createDataFrame([("a", 1), ("b", 2)], "key string, n int"))
    table.replace(spark.createDataFrame([], "key string, n int"), table.buckets_of(spark.createDataFrame([("a",)], "key string")))
    assert ("a", 1) not in [tuple(r) for r in table.read().collect()]


@pytest.mark.parametrize("pairs", [1, 5, 10**9])
def test_divided_batches_keep_every_pair(spark, monkeypatch, pairs):
    monkeypatch.setattr(marts, "PAIRS_PER_TASK", pairs)
    raw_headers = headers(spark, *[("", f"HUB_{i}") for i in range(5)], ("A", "HUB_1"), ("B", "HUB_1"))
    raw_lines = lines(spark, *[("", "flat", i) for i in range(7)], ("A", "flat", 1), ("lost", "flat", 1))
    fact = Warehouse(raw_headers, raw_lines).fact.groupBy("shipment_batch_ID").count()
    assert {r[0]: r[1] for r in fact.collect()} == {"": 5 * 5 * 7, "A": 1, "B": 1}


def test_divided_batches_repeat_few_rows(spark):
    """Both sides are dealt, so neither is repeated for every part."""
    sides = [spark.range(n).selectExpr("'' as shipment_batch_ID") for n in (20_000, 80_000)]
    (header_parts, line_parts), = marts._divided_batches(*sides).values()
    assert header_parts * line_parts >= 1_000
    assert 20_000 * line_parts + 80_000 * header_parts < 5_000_000


def test_fact_checks_count_rows_without_the_fact(spark, small_dir):
    w = Warehouse.from_folder(spark, small_dir)
    nulls, least = checks.NOT_NULL_CHECKS["fact_shipments"], {c: v for _, c, v in checks.RANGE_CHECKS}
    counted = w.fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in nulls], *[F.count_if(F.col(c) < v).alias(f"low_{c}") for c, v in least.items()]).first()
    got = {r["column_name"]: r["failing_rows"] for r in checks.check_not_null(spark, small_dir).where("model = 'fact_shipments'").collect()}
    low = {f"low_{r['column_name']}": r["failing_rows"] for r in checks.check_accepted_range(spark, small_dir).collect()}
    assert got | low == counted.asDict() and sum(got.values()) and sum(low.values())
    rows = w.fact.groupBy("id_package_class").count().where("id_package_class is not null")
    keys = checks._fact_keys(w)["id_package_class"].groupBy("id_package_class").agg(F.sum("rows").alias("count"))
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, keys.collect()))
