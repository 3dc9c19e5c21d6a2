import datetime as dt

from pyspark.sql import functions as F
from freightmart.plans import ingest

# Ledger versions made up for the test: valid, empty, NULL list, truncated text.
VERSIONS = [
    (1, dt.datetime(2026, 6, 1, 23), '{"processed_files": ["a.txt", "b.txt", "a.txt", "", null, "A.TXT"]}'),
    (2, dt.datetime(2026, 6, 2, 23), "{}"),
    (3, dt.datetime(2026, 6, 3, 23), '{"processed_files": null}'),
    (4, dt.datetime(2026, 6, 4, 23), '{"processed_files": ["c.txt", "ini/2026-06-04/d.txt"'),
    (5, dt.datetime(2026, 6, 5, 23), '{"processed_files": ["b.txt", "e.txt"]}'),
]
SCHEMA = "ledger_id bigint, written_at timestamp_ntz, ledger_json string"


def test_ledger_is_merged_with_arrivals(spark):
    """Neither the ledger nor the day's names are sent to every task, however small they are now."""
    day = dt.date(2026, 6, 1)
    at = dt.datetime(2026, 6, 1, 8)
    landing = spark.createDataFrame([(1, "a", day, at), (2, "b", day, at), (3, "b", day, at), (4, "", day, at), (5, "c", dt.date(2026, 6, 2), at)],
                                    "file_id bigint, file_name string, landing_day date, modification_time timestamp_ntz")
    new = ingest.new_arrivals(landing, spark.createDataFrame([("a",)], "file_name string"), day)
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
    assert [(r.file_id, r.file_name) for r in new.collect()] == [(3, "b")]
