"""Each model and report job against its DuckDB statement over the same tables."""

import math
import os

import duckdb
import pytest

from freightmart.plans import models, duckdb_sql, reports

CASES = [
    ("stg_batch_shipment", models.stg_batch_shipment, duckdb_sql.STG_BATCH_SHIPMENT_SQL),
    ("stg_batch_metrics", models.stg_batch_metrics, duckdb_sql.STG_BATCH_METRICS_SQL),
    ("fact_shipments", models.fact_shipments, duckdb_sql.FACT_SHIPMENTS_SQL),
    ("dim_shipment_details", models.dim_shipment_details, duckdb_sql.DIM_SHIPMENT_DETAILS_SQL),
    ("dim_package_class", models.dim_package_class, duckdb_sql.DIM_PACKAGE_CLASS_SQL),
    ("int_routing_rules", models.int_routing_rules, duckdb_sql.INT_ROUTING_RULES_SQL),
    ("facility_kpis", reports.facility_kpis, duckdb_sql.FACILITY_KPIS_SQL),
    ("same_day_completion_pct", reports.same_day_completion_pct, duckdb_sql.SAME_DAY_COMPLETION_PCT_SQL),
    ("total_packages", reports.total_packages, duckdb_sql.TOTAL_PACKAGES_SQL),
    ("kpi_summary", reports.kpi_summary, duckdb_sql.KPI_SUMMARY_SQL),
    ("batch_summary", reports.batch_summary, duckdb_sql.BATCH_SUMMARY_SQL),
]


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, expected):
    assert len(got) == len(expected)
    got, expected = sorted(got, key=_sort_key), sorted(expected, key=_sort_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_close(x, y) for x, y in zip(g, e)), (g, e)


def duck(folder):
    con = duckdb.connect()
    for t in ["raw_headers", "raw_lines", "landing_files", "upload_ledger"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(request, spark, name, job, sql, which):
    folder = request.getfixturevalue(which)
    got = [tuple(r) for r in job(spark, folder).collect()]
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(got, expected)
