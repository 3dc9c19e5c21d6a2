import datetime as dt

import pytest
from pyspark.sql import functions as F

from freightmart.operators import parsing
from tests import plain_parser

LOAD = dt.datetime(2026, 6, 4, 1)

# Documents made up for the test: dirty line ends, odd keys and sections.
DOCS = {
    1: b"[SHIPMENT_BATCH]\r\nShipmentBatchID=AB\x85C\r\nDate= 3/4/2021 \r\nDispatchTime=250000\r\n"
       b"CompletionTime=071500\r\nOriginFacilityID=HUB_N02\r\nHandlingClass=1-URGENT\r\nBatchNotes=x\r\n\r\n"
       b"[PACKAGE_TYPE_1]\r\npackage_class=glass_panels\r\ntotal_weight_kg=00077700\r\nload_percentage_bp=00101\r\n"
       b"package_count=000012\r\nrouting_rules=Weight|glass_panels|4.00|40.00\r\ndestination_hubs=3||11\r\n",
    2: b"[SHIPMENT_BATCH]\rShipmentBatchID=K1\rShipmentBatchID=K2\rk = v\r;Remarks=a=b\r"
       b"[CARRIER_INFO]\rcarrier=zed\r[PACKAGE_TYPE_1]\r[PACKAGE_TYPE_2]\rpackage_class=a\r\r[PACKAGE_TYPE_3]\r",
    3: b"no header here\n[PACKAGE_TYPE_7]\npackage_count=7.5\n",
    4: b"[SHIPMENT_BATCH]\nShipmentBatchID=Z\nDispatchDate=31/02/2021\nCompletionDate=\nDate=29/02/2024\n"
       b"[PACKAGE_TYPE_1]\npackage_count=3000000000\ntotal_weight_kg=12a\n",
    5: b"",
    6: b"[SHIPMENT_BATCH]\nShipmentBatchID=\xe9t\xe9\n[PACKAGE_TYPE_1]\ntotal_weight_kg= 12 \npackage_count=+5\n"
       b"load_percentage_bp=-3\n",
}


@pytest.fixture(scope="module")
def landing(spark):
    rows = [(k, f"/landing/ini/2026-06-03/f{k}.txt", f"f{k}.txt", dt.date(2026, 6, 3),
             dt.datetime(2026, 6, 3, 1, k), len(v), bytearray(v)) for k, v in DOCS.items()]
    return spark.createDataFrame(
        rows, "file_id bigint, path string, file_name string, landing_day date, modification_time timestamp_ntz, "
              "length bigint, content binary")


@pytest.fixture(scope="module")
def parsed(landing):
    return parsing.parse_documents(parsing.batch_documents(landing), LOAD).cache()


def test_header_fields_follow_the_rules(parsed):
    h = {r["file_id"]: r for r in parsing.parse_headers(parsed).collect()}
    assert h[1]["shipment_batch_ID"] == "AB\x85C"
    assert h[1]["dispatch_date"] == dt.datetime(2021, 4, 3) and h[1]["completion_date"] == dt.datetime(2021, 4, 3)
    assert h[1]["dispatch_time"] is None and h[1]["completion_time"] == "07:15:00"
    assert h[1]["remarks"] == ""  # BatchNotes is not the remarks key
    assert h[2]["shipment_batch_ID"] == "K2"  # last repeat wins
    assert h[2]["remarks"] == "a=b"  # ';Remarks=' still yields the pair, '=' kept in the value
    assert h[5]["shipment_batch_ID"] == "" and h[5]["dispatch_date"] is None
    assert h[6]["shipment_batch_ID"] == "été"
    assert 3 not in h and 4 not in h  # rejected whole


def test_empty_section_absorbs_the_next(parsed):
    lines = parsing.parse_package_lines(parsed).where(F.col("file_id") == 2).collect()
    assert len(lines) == 2
    assert lines[0]["package_class"] == "a"  # sections 1 and 2 merged
    assert lines[1]["package_class"] == "" and lines[1]["total_weight_kg"] == 0.0


def test_numbers_and_rejects(parsed):
    l1 = parsing.parse_package_lines(parsed).where(F.col("file_id") == 1).first()
    assert l1["total_weight_kg"] == pytest.approx(77.7) and l1["load_percentage_bp"] == 101
    rejects = {r["file_id"]: r for r in parsing.quarantine_bad_files(parsed).collect()}
    assert rejects[3]["bad_key"] == "package_count" and rejects[3]["bad_value"] == "7.5"
    assert rejects[4]["bad_key"] == "total_weight_kg" and rejects[4]["bad_value"] == "12a"
    l6 = parsing.parse_package_lines(parsed).where(F.col("file_id") == 6).first()
    assert l6["total_weight_kg"] == pytest.approx(0.012) and l6["package_count"] == 5
    assert l6["load_percentage_bp"] == -3


def test_key_values_last_wins(landing):
    kv = parsing.extract_key_values(parsing.batch_documents(landing))
    got = {(r["file_id"], r["section_index"], r["key"]): r["value"] for r in kv.collect()}
    assert got[(2, 0, "ShipmentBatchID")] == "K2"
    assert got[(2, 0, "carrier")] == "zed"  # unknown section joins the header
    assert (2, 0, "k") not in got


def _compare_with_plain_parser(spark, folder):
    landing = spark.read.parquet(f"{folder}/landing_files.parquet")
    parsed = parsing.parse_documents(parsing.batch_documents(landing), LOAD).cache()
    headers = {r["file_id"]: r.asDict() for r in parsing.parse_headers(parsed).collect()}
    lines = {}
    for r in parsing.parse_package_lines(parsed).collect():
        lines.setdefault(r["file_id"], []).append(r.asDict())
    rejects = {r["file_id"]: r for r in parsing.quarantine_bad_files(parsed).collect()}
    for row in landing.where(F.col("file_name") != "").select("file_id", "content").collect():
        header, doc_lines, bad = plain_parser.parse(bytes(row["content"]))
        fid = row["file_id"]
        if bad is not None:
            assert fid in rejects and fid not in headers
            assert (rejects[fid]["section_index"], rejects[fid]["bad_key"], rejects[fid]["bad_value"]) == bad
            continue
        got = headers[fid]
        for k, v in header.items():
            assert got[k] == v, (fid, k, got[k], v)
        got_lines = sorted(lines.get(fid, []), key=lambda x: x["section_index"])
        assert len(got_lines) == len(doc_lines)
        for g, e in zip(got_lines, doc_lines):
            for k, v in e.items():
                assert g[k] == pytest.approx(v) if isinstance(v, float) else g[k] == v, (fid, k)
                assert g["shipment_batch_ID"] == header["shipment_batch_ID"]


def test_matches_plain_parser_on_landed_files(spark, medium_dir):
    _compare_with_plain_parser(spark, medium_dir)


def test_matches_plain_parser_on_odd_files(spark, odd_dir):
    _compare_with_plain_parser(spark, odd_dir)
