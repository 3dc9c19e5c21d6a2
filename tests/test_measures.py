import datetime as dt

import pytest

from freightmart.operators import marts, measures

STAR = ("shipment_batch_ID string, origin_facility string, shipment_category string, dispatch_date timestamp_ntz, "
        "completion_date timestamp_ntz, total_weight_kg double, load_percentage_bp bigint, package_count bigint")
D1, D2 = dt.datetime(2025, 12, 31), dt.datetime(2026, 1, 1)


def test_kpis_edge_rows(spark):
    rows = [("A", "F1", "C", D1, D1, 10.0, 100, 1), ("A", "F1", "C", D1, D1, 5.0, 101, 2),
            ("B", "F1", "C", D1, D2, None, None, None), ("C", "F2", "C", None, None, 1.0, 50, 3),
            ("C", "F2", "C", None, None, 2.0, 100, 4)]
    star = spark.createDataFrame(rows, STAR)
    k = {r["origin_facility"]: r for r in measures.kpis(star, ["origin_facility"]).collect()}
    assert k["F1"]["batches"] == 2 and k["F1"]["same_day_batches"] == 1 and k["F1"]["same_day_pct"] == 0.5
    assert k["F1"]["avg_batch_weight_kg"] == 15.0 and k["F1"]["batches_weighed"] == 1
    assert k["F1"]["overload_shipments"] == 1 and k["F1"]["overloaded_pct"] == 0.5
    assert k["F2"]["same_day_pct"] is None  # NULL dates are never same-day
    assert k["F2"]["overload_shipments"] is None and k["F2"]["overloaded_pct"] == 0.0  # 100 is not over
    assert k["F2"]["total_packages"] == 7


def test_summary_over_empty_slice(spark):
    empty = spark.createDataFrame([], STAR)
    r = measures.kpi_summary(empty).collect()
    assert len(r) == 1
    assert r[0]["batches"] == 0 and r[0]["overloaded_pct"] == 0.0
    assert r[0]["same_day_pct"] is None and r[0]["avg_batch_weight_kg"] is None and r[0]["total_packages"] is None


def test_calendar_spans_whole_years(spark):
    bounds = spark.createDataFrame([(dt.date(2025, 1, 1), dt.date(2026, 12, 31))], "start date, end date")
    cal = marts.dim_calendar(bounds)
    assert cal.count() == 730
    r = cal.where("Date = '2026-02-01'").first()
    assert (r["Year"], r["Month_num"], r["Day"], r["Month_txt"]) == (2026, 2, 1, "Feb")
    reversed_bounds = spark.createDataFrame([(dt.date(2027, 1, 1), dt.date(2026, 12, 31))], "start date, end date")
    assert marts.dim_calendar(reversed_bounds).count() == 0


def test_fact_multiplies_conflicting_headers(spark):
    from freightmart.operators import staging
    hdr = ("shipment_batch_ID string, dispatch_date timestamp_ntz, dispatch_time string, completion_date timestamp_ntz, "
           "completion_time string, origin_facility_ID string, shipment_category string, handling_class string, "
           "remarks string, creation_data timestamp_ntz")
    heads = spark.createDataFrame([("X", D1, None, D1, None, "HUB_N02", "BULK", "HEAVY", "", D1),
                                   ("X", D1, None, D1, None, "HUB_E04", "BULK", "HEAVY", "", D1),
                                   ("Y", D1, None, D1, None, "HUB_E04", "BULK", "HEAVY", "", D1)], hdr)
    lines = spark.createDataFrame(
        [("X", "a", 1.0, 1, 1, "", ""), ("X", "b", 1.0, 1, 1, "", ""), ("X", "c", 1.0, 1, 1, "", ""),
         ("Z", "a", 1.0, 1, 1, "", "")],
        "shipment_batch_ID string, package_class string, total_weight_kg double, load_percentage_bp bigint, "
        "package_count bigint, routing_rules string, destination_hubs string")
    fact = marts.fact_shipments(staging.stg_batch_shipment(heads), staging.stg_batch_metrics(lines))
    counts = {r[0]: r[1] for r in fact.groupBy("shipment_batch_ID").count().collect()}
    assert counts == {"X": 2 * 3 * 2, "Y": 1}  # h x max(l, 1) x d; the orphan line Z is lost


def _same(a, b):
    import math
    key = lambda r: tuple((v is None, str(v) if not isinstance(v, float) else "") for v in r)
    a, b = sorted(map(tuple, a), key=key), sorted(map(tuple, b), key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert (math.isclose(u, v, rel_tol=1e-9) if isinstance(u, float) and isinstance(v, float) else u == v), (x, y)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_rollup_from_parts_equals_star_rows(request, spark, which):
    from freightmart.plans.star import Warehouse
    w = Warehouse.from_folder(spark, request.getfixturevalue(which))
    star = w.star
    for by in [[], ["origin_facility"], ["shipment_category"], ["handling_class"], ["Year", "Month_num"]]:
        _same(measures.kpis(star, by).collect(), measures.kpis(None, by, rolled=w.rollup(by)).collect())
    _same(measures.batch_summary(w.fact).collect(),
          measures.batch_summary_from_parts(w.header_side, w.line_stats).collect())
    _same(measures.volume_distribution(star, ["shipment_category"]).collect(),
          measures.volume_distribution(None, ["shipment_category"], rolled=w.rollup(["shipment_category"])).collect())
    _same(measures.time_trend(star, w.calendar).collect(),
          measures.time_trend(None, w.calendar, rolled=w.rollup(["Year", "Month_num"])).collect())
    sliced_rows = marts.slice_star(star, categories=["Bulk", "Express"], dispatch_from="2026-01-01",
                                   dispatch_to="2026-03-31")
    sliced_side = marts.slice_star(w.header_side, categories=["Bulk", "Express"], dispatch_from="2026-01-01",
                                   dispatch_to="2026-03-31")
    _same(measures.kpis(sliced_rows, ["origin_facility"]).collect(),
          measures.kpis(None, ["origin_facility"], rolled=w.rollup(["origin_facility"], sliced_side)).collect())
