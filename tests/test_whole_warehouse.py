"""From landed files to checked marts, with documents made up for the test."""

import datetime as dt

from freightmart.plans import refresh
from freightmart.session import workspace
from freightmart.tables import LANDING_SCHEMA

DOCUMENT = """[SHIPMENT_BATCH]
ShipmentBatchID={batch}
DispatchDate=01/06/2026
CompletionDate=02/06/2026
OriginFacilityID=HUB_N02
ShipmentCategory={category}
HandlingClass=REGULAR

[PACKAGE_TYPE_1]
package_class=flat_envelopes
total_weight_kg=0005000
load_percentage_bp={load}
package_count=2
routing_rules=weight|flat|0.00|5.00
destination_hubs=1|2
[PACKAGE_TYPE_2]
package_class=steel_coils
package_count=1
"""
MARTS = ["dim_package_class", "dim_shipment_details", "dim_routing_rules", "fact_shipments"]


def landed(spark, *files):
    """A folder whose landing table holds (day of June, name, values of the document)."""
    rows = []
    for i, (day, name, values) in enumerate(files):
        text = DOCUMENT.format(**{"batch": name, "category": "BULK", "load": 7, **values}).encode() if name else b""
        day = dt.date(2026, 6, day)
        rows.append((i, f"/landing/ini/{day}/{name}", name, day, dt.datetime.combine(day, dt.time(8)), len(text), text))
    folder = workspace(spark, "test_landing")
    spark.createDataFrame(rows, LANDING_SCHEMA).write.parquet(f"{folder}/landing_files.parquet")
    return folder


def objects(spark, folder):
    return {r["name"]: (r["row_count"], r["failed_checks"]) for r in refresh.build_warehouse_from_files(spark, folder).collect()}


def test_files_fill_every_layer(spark):
    """A class without rules fails the check of rule metrics."""
    folder = landed(spark, (1, "a", {}), (1, "", {}), (3, "b", {}), (3, "bad", {"load": "7.5"}), (4, "a", {"category": "EXPRESS"}))
    assert objects(spark, folder) == {
        "dim_batch_shipment": (2, 0), "fact_batch_shipment": (4, 0), "stg_batch_metrics": (4, 0), "stg_batch_shipment": (2, 0),
        "int_routing_rules": (2, 0), "dim_package_class": (2, 0), "dim_shipment_details": (2, 0), "dim_routing_rules": (2, 1),
        "fact_shipments": (4, 0)}


def test_failures_are_counted_by_object(spark):
    got = objects(spark, landed(spark, (1, "a", {"category": "PIGEON"}), (2, "b", {"batch": "a"})))
    assert got["dim_shipment_details"] == (2, 3) and got["fact_shipments"] == (8, 0)


def test_no_layer_is_built_after_a_failure(spark, monkeypatch):
    monkeypatch.setitem(refresh.layer_checks.__globals__, "RANGE_CHECKS", [("stg_batch_metrics", "package_count", 2.0)])
    got = objects(spark, landed(spark, (1, "a", {})))
    assert got["stg_batch_metrics"] == (2, 1) and all(got[m] == (None, None) for m in ["int_routing_rules", *MARTS])


def test_an_empty_landing_area_gives_an_empty_warehouse(spark):
    assert all(rows == (0, 0) for rows in objects(spark, landed(spark)).values())
