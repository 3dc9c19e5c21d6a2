"""Small cases, written by hand, of rules that are easy to get subtly wrong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freightmart.functions.numbers import is_bad_decimal
from freightmart.functions.temporal import hours_between, parse_day_month_year
from freightmart.operators import analysis, measures
from freightmart.session import path_exists


@pytest.fixture(params=["UTC", "Europe/Berlin", "America/Sao_Paulo"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_times_do_not_depend_on_the_session_zone(spark, zone):
    row = spark.sql("select timestamp_ntz'2025-03-29 12:00:00' a, timestamp_ntz'2025-03-30 12:30:00' b, '04/11/2018' d").select(
        hours_between("a", "b").alias("hours"), hours_between("b", "a").alias("back"), parse_day_month_year("d").alias("day")).first()
    assert (row.hours, row.back, row.day) == (24.5, -24.5, dt.datetime(2018, 11, 4))


def test_profile_names_sql_types(spark):
    table = spark.sql("select timestamp_ntz'2025-01-01 00:00:00' t, 1L n")
    assert [r.data_type for r in analysis.profile_tables({"x": table}).orderBy("position").collect()] == ["timestamp", "bigint"]


def test_distinct_estimate_is_exact_for_small_groups(spark):
    groups = spark.range(20_000).select((F.col("id") % 1000).alias("g"), F.concat(F.lit("SB"), "id").alias("batch"))
    assert groups.groupBy("g").agg(measures.distinct_estimate(F.col("batch")).alias("n")).where("n <> 20").count() == 0


def test_decimal_needs_digits_first(spark):
    row = spark.sql("select '.5' a, '0.5' b").select(is_bad_decimal("a"), is_bad_decimal("b")).first()
    assert tuple(row) == (True, False)


def test_path_exists(spark, tmp_path):
    assert path_exists(spark, str(tmp_path)) and not path_exists(spark, str(tmp_path / "none"))


def test_distinct_estimate_counts_the_empty_string(spark):
    batches = spark.createDataFrame([("",), ("",), ("A",), ("#",), (None,)], "batch string")
    assert batches.agg(measures.distinct_estimate(F.col("batch"))).first()[0] == 3
