"""Column helpers and small relational operators on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comptide.functions.values import extract_id, format_amount, shift_seconds, to_local_time


def test_extract_id_matches_or_gives_null(spark):
    df = spark.createDataFrame([("RUN-000123-A",), ("RUN-X",), (None,), ("RUN-98765432109876543",)], "t string")
    got = [r.id for r in df.select(extract_id("t", r"RUN-(\d+)").alias("id")).collect()]
    assert got == [123, None, None, 98765432109876543]


def test_format_amount_uses_thousands_separators(spark):
    df = spark.createDataFrame([(1234.5,), (-0.125,), (None,)], "v double")
    assert [r.s for r in df.select(format_amount("v").alias("s")).collect()] == ["1,234.50", "-0.12", None]


def test_local_time_and_second_shifts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 15, 23, 30),)], "t timestamp_ntz")
    r = df.select(to_local_time("t", "Europe/Copenhagen").alias("local"), shift_seconds("t", -90).alias("back")).first()
    assert r.local == dt.datetime(2024, 1, 16, 0, 30)
    assert r.back == dt.datetime(2024, 1, 15, 23, 28, 30)


def test_text_helpers(spark):
    from comptide.functions.text import (before_first, capitalize_first, first_word, html_escape, last_token,
                                         norm_key, two_places)
    df = spark.createDataFrame([("PL-0001-SUM", " revenue bonus ", "a<b & \"c\"", 2.345), ("NOSEP", "x", None, None),
                                (None, None, None, -1.005)], "t string, n string, h string, v double")
    rows = df.select(before_first("t", "-").alias("b"), last_token("t", "-").alias("l"), first_word("n").alias("w"),
                     capitalize_first("n").alias("c"), norm_key("n").alias("k"), html_escape("h").alias("e"),
                     two_places("v").alias("p")).collect()
    assert [tuple(r) for r in rows] == [
        ("PL", "SUM", "revenue", " revenue bonus ", "REVENUE BONUS", "a&lt;b &amp; &quot;c&quot;", "2.35"),
        ("", "NOSEP", "x", "X", "X", None, None),
        (None, None, None, None, None, None, "-1.01")]


def test_partitioned_database_read_needs_both_bounds(spark):
    # The check happens before any connection; the URL is made up and never contacted.
    from comptide.sources.database import scan_database
    with pytest.raises(ValueError):
        scan_database(spark, "jdbc:example://nowhere/db", "(select 1) q", partition_column="id", lower=1)
