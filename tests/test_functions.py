"""Column functions: strict JSON typing, strict dates, text cuts, rounded shares."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinelake.functions import json_values as J
from cinelake.functions.text_dates import (rounded_share, strict_date, truncate_strings,
                                           utc_date)


def _read(spark, literal: str, kind: str):
    df = spark.createDataFrame([(f'{{"v": {literal}}}',)], "j string")
    value = J.json_member(J.parse_json(F.col("j")), "v")
    return df.select(J.typed(value, kind).alias("x")).first().x


@pytest.mark.parametrize("literal,kind,expected", [
    ("12", "integer", 12),
    ('"12"', "integer", None),
    ("12.0", "integer", None),
    ("3000000000", "integer", 3000000000),
    ("3000000000", "integer32", None),
    ("99999999999999999999", "integer", None),
    ("-7", "integer32", -7),
    ("7.5", "number", 7.5),
    ("12", "number", 12.0),
    ('"7,5"', "number", None),
    ('"n/a"', "number", None),
    ("1e2", "number", 100.0),
    ("true", "boolean", True),
    ('"true"', "boolean", None),
    ("1", "boolean", None),
    ('"x"', "string", "x"),
    ("12", "string", None),
    ("null", "string", None),
    ('"\\ud83d\\ude00 \\u00e9"', "string", "\U0001F600 é"),
])
def test_typed_reads(spark, literal, kind, expected):
    assert _read(spark, literal, kind) == expected


def test_missing_member_and_invalid_json(spark):
    df = spark.createDataFrame([("{}",), ("",), ('{"v": ',), ("[1]",)], "j string")
    got = df.select(J.as_integer(J.json_member(J.parse_json(F.col("j")), "v")).alias("x")).collect()
    assert [r.x for r in got] == [None, None, None, None]


@pytest.mark.parametrize("text,expected", [
    ("2019-03-07", dt.date(2019, 3, 7)),
    ("2019-3-7", None),
    ("2021-02-30", None),
    ("2019-03-07T10:00:00", None),
    ("2019-03-07 10:00:00", None),
    (" 2019-03-07", None),
    ("2019-03-07\n", None),
    ("", None),
    ("+2019-03-07", None),
    ("12019-03-07", None),
    ("2020-02-29", dt.date(2020, 2, 29)),
])
def test_strict_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(strict_date(F.col("t")).alias("d")).first().d == expected


@pytest.mark.parametrize("part,total,expected", [
    (1, 32, 3.13), (102, 320, 31.88), (3, 7, 42.86), (2, 3, 66.67), (1, 3, 33.33),
    (1, 1, 100.0), (0, 5, 0.0), (1, 8, 12.5), (1, 16, 6.25), (1, 200000, 0.0), (1, 20000, 0.01),
])
def test_rounded_share(spark, part, total, expected):
    df = spark.createDataFrame([(part, total)], "p long, t long")
    assert df.select(rounded_share(F.col("p"), F.col("t")).alias("s")).first().s == expected


def test_truncate_counts_code_points(spark):
    long_text = "é" * 2500
    emoji = "\U0001F600" * 2001
    df = spark.createDataFrame([(long_text, emoji, 7)], "a string, b string, n int")
    row = truncate_strings(df, 2000).first()
    assert len(row.a) == 2000 and len(row.a.encode("utf-8")) == 4000
    assert len(row.b) == 2000
    assert row.n == 7


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 6, 23, 30),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df2 = spark.createDataFrame([(1,)], "x int").select(
            F.to_timestamp(F.lit("2026-01-06 23:30:00+00:00")).alias("ts"))
        assert df2.select(utc_date(F.col("ts")).alias("d")).first().d == dt.date(2026, 1, 6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert df.select(utc_date(F.col("ts")).alias("d")).first().d == dt.date(2026, 1, 6)
