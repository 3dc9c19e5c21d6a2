import datetime as dt

import pytest
from pyspark.sql import functions as F

from freightmart.functions.keys import surrogate_key
from freightmart.functions.numbers import is_bad_decimal, is_bad_int32, load_bp_from_grams
from freightmart.functions.temporal import at_time_of_day, parse_day_month_year, parse_hhmmss
from freightmart.functions.text import clean_label, count_pipe_items, split_pipes, title_case


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("raw,clean", [("HUB_N02", "Hub N02"), ("HUB_E04 ", "Hub E04 "), ("a  b", "A  B"),
                                       ("hub\tn02", "Hub\tn02"), ("DamageLevel", "Damagelevel"), ("", ""),
                                       (None, None), ("élan ÉCOLE", "Élan École")])
def test_clean_label(spark, raw, clean):
    assert one(spark, clean_label("v"), raw) == clean


@pytest.mark.parametrize("raw,title", [("1-URGENT", "1-Urgent"), ("HAZMAT/ADR", "Hazmat/Adr"),
                                       ("cold-chain", "Cold-Chain"), ("o'neil x", "O'neil X"),
                                       ("a\tb", "A\tB"), ("", ""), (None, None)])
def test_title_case(spark, raw, title):
    assert one(spark, title_case("v"), raw) == title


def test_pipes(spark):
    assert one(spark, count_pipe_items("v"), "3||5") == 3
    assert one(spark, count_pipe_items("v"), "") == 0
    assert one(spark, count_pipe_items("v"), None) == 0
    assert one(spark, split_pipes("v"), "") == [""]


def test_surrogate_key(spark):
    import hashlib
    assert one(spark, surrogate_key("v"), "abc") == hashlib.md5(b"abc").hexdigest()
    both = spark.createDataFrame([(None, 3)], "a string, b bigint").select(surrogate_key("a", "b")).first()[0]
    assert both == hashlib.md5(b"_dbt_utils_surrogate_key_null_-3").hexdigest()


@pytest.mark.parametrize("raw,parsed", [("3/4/2021", dt.datetime(2021, 4, 3)), (" 03/04/2021\t", dt.datetime(2021, 4, 3)),
                                        ("31/02/2021", None), ("3/4/21", None), ("", None), ("  ", None)])
def test_dates(spark, raw, parsed):
    assert one(spark, parse_day_month_year("v"), raw) == parsed


def test_date_fallback_only_when_missing_or_empty(spark):
    df = spark.createDataFrame([("", "1/1/2020"), (None, "1/1/2020"), (" ", "1/1/2020")], "v string, f string")
    got = [r[0] for r in df.select(parse_day_month_year("v", "f")).collect()]
    assert got == [dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1), None]


@pytest.mark.parametrize("raw,parsed", [("213000", "21:30:00"), ("250000", None), ("93000", None),
                                        (" 000000 ", "00:00:00"), ("235960", None), ("12a000", None)])
def test_times(spark, raw, parsed):
    assert one(spark, parse_hhmmss("v"), raw) == parsed


@pytest.mark.parametrize("raw,bad_int,bad_dec", [("00021", False, False), ("7.5", True, False), ("12a", True, True),
                                                 ("3000000000", True, False), ("0x1F00", True, True), ("", False, False),
                                                 (" -5 ", False, False), ("1_0", True, True), ("2147483647", False, False),
                                                 ("-2147483649", True, False)])
def test_number_validation(spark, raw, bad_int, bad_dec):
    assert one(spark, is_bad_int32("v"), raw) is bad_int
    assert one(spark, is_bad_decimal("v"), raw) is bad_dec


def test_time_of_day_and_load(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 28), "21:30:05", 77700)], "d timestamp_ntz, t string, g bigint")
    r = df.select(at_time_of_day("d", "t").alias("x"), at_time_of_day("d", F.lit(None)).alias("y"),
                  load_bp_from_grams("g").alias("bp")).first()
    assert r["x"] == dt.datetime(2024, 2, 28, 21, 30, 5) and r["y"] == dt.datetime(2024, 2, 28)
    assert r["bp"] == 2
