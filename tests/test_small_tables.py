"""Staging, ledger and analysis steps on small tables written by hand, with the rows they must give."""

import datetime as dt

from freightmart.operators import analysis, staging

LINES = "shipment_batch_ID string, package_class string, routing_rules string"


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_rule_tokens_keep_empty_text_but_not_null(spark):
    lines = spark.createDataFrame([("B1", "A", "Weight||5"), ("B2", "A", ""), ("B3", "A", None)], LINES)
    assert rows(staging.unnest_rule_tokens(lines), "shipment_batch_ID", "token", "token_offset") == [
        ("B1", "", 1), ("B1", "5", 2), ("B1", "Weight", 0), ("B2", "", 0)]


def test_hubs_are_distinct_and_not_empty(spark):
    lines = spark.createDataFrame([("B1", "A", "H1||H2|H1"), ("B1", "A", "H2"), ("B2", "A", None), ("B3", "A", "")],
                                  "shipment_batch_ID string, package_class string, destination_hubs string")
    assert rows(staging.int_destination_hubs(lines), "shipment_batch_id", "destination_hub_id") == [("B1", "H1"), ("B1", "H2")]


def test_replays_collapse_and_nulls_compare_equal(spark):
    raw = spark.createDataFrame([("B1", None, 1), ("B1", None, 2), ("B1", "x", 3)], "id string, remark string, load int")
    assert rows(staging.dedupe_replays(raw, ["id", "remark"]), "id", "remark") == [("B1", "x"), ("B1", None)]


def test_rule_conflicts_tell_mixed_bounds(spark):
    lines = spark.createDataFrame([
        # The greatest minimum and the greatest maximum come from different lines.
        ("B1", "Mixed", "Weight|kg|1|9"), ("B2", "Mixed", "Weight|kg|2|8"),
        # One line carries both.
        ("B3", "Whole", "Weight|kg|1|8"), ("B4", "Whole", "Weight|kg|2|9"),
        # A missing slot is no value, and the greatest values are those of the only longer line.
        ("B5", "Short", "Weight"), ("B6", "Short", "Weight|kg|2|9"),
        ("B7", "Same", "Weight|kg|1|9"), ("B8", "Same", "Weight|kg|1|9"), ("B9", "None", None),
        ("B10", None, "Weight|kg|1"), ("B11", None, "Weight|kg|2"),
    ], LINES)
    assert rows(analysis.rule_bound_conflicts(lines), "package_class", "rule_index", "variants", "mixed") == [
        ("Mixed", 0, 2, True), ("Short", 0, 2, False), ("Whole", 0, 2, False), (None, 0, 2, False)]
