"""Column expressions: time and day parsing, numeric prefixes, snapping, keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourcast.functions.scenario import tmax_bin
from hourcast.functions.timeparse import micros_between
from hourcast.functions import scenario as S
from hourcast.functions.text import clean_text, float_prefix, float_prefix_or_zero, int_prefix
from hourcast.functions.timeparse import parse_event_time, parse_iso_day

EVENT_TIMES = [
    ("01/05/2024 12:00:00 AM", dt.datetime(2024, 1, 5, 0, 0, 0)),
    ("01/05/2024 12:59:59 AM", dt.datetime(2024, 1, 5, 0, 59, 59)),
    ("01/05/2024 12:30:00 PM", dt.datetime(2024, 1, 5, 12, 30, 0)),
    ("01/06/2024 11:59:59 PM", dt.datetime(2024, 1, 6, 23, 59, 59)),
    ("1/7/2024 2:05:00 PM", dt.datetime(2024, 1, 7, 14, 5, 0)),
    ("12/31/2024 01:00:00 AM", dt.datetime(2024, 12, 31, 1, 0, 0)),
    ("02/29/2024 10:00:00 AM", dt.datetime(2024, 2, 29, 10, 0, 0)),
    ("03/10/2024 02:30:00 AM", dt.datetime(2024, 3, 10, 2, 30, 0)),
    ("02/30/2019 01:00:00 AM", None),
    ("02/29/2023 01:00:00 AM", None),
    ("13/01/2020 01:00:00 PM", None),
    ("00/10/2020 01:00:00 PM", None),
    ("01/00/2020 01:00:00 PM", None),
    ("01/05/2024 13:00:00 PM", None),
    ("01/05/2024 00:10:00 AM", None),
    ("01/05/2024 10:60:00 AM", None),
    ("01/05/2024 10:00:60 AM", None),
    ("07/04/2016 09:30 PM", None),
    ("11/11/2011 11:11:11 PM EST", None),
    ("2024-01-07 14:05:00", None),
    ("UNKNOWN", None),
    ("", None),
    (None, None),
    ("01/05/24 10:00:00 AM", None),
    (" 01/05/2024 10:00:00 AM", None),
]


def test_parse_event_time(spark):
    df = spark.createDataFrame([(s,) for s, _ in EVENT_TIMES], "s string")
    got = [r.t for r in df.select(parse_event_time("s").alias("t")).collect()]
    assert got == [e for _, e in EVENT_TIMES]
    assert df.select(parse_event_time("s").alias("t")).schema["t"].dataType.typeName() == "timestamp_ntz"


ISO_DAYS = [
    ("2024-01-05", dt.date(2024, 1, 5)),
    ("2024-1-5", dt.date(2024, 1, 5)),
    ("2024-01-05 ", dt.date(2024, 1, 5)),
    (" 2024-01-05", dt.date(2024, 1, 5)),
    ("01/10/2024", None),
    ("20240105", None),
    ("2023-02-29", None),
    ("2024-13-01", None),
    ("2024-01-05T00:00", None),
    ("", None),
    (None, None),
]


def test_parse_iso_day(spark):
    df = spark.createDataFrame([(s,) for s, _ in ISO_DAYS], "s string")
    got = [r.d for r in df.select(parse_iso_day("s").alias("d")).collect()]
    assert got == [e for _, e in ISO_DAYS]


def test_numeric_prefixes(spark):
    rows = [("12.7",), ("07",), ("9pm",), (" 3",), ("-1",), ("+4",), ("noon",), ("",), (None,),
            ("3.5mm",), ("1e1",), ("1,5",), (".5",), ("5.",), ("wet",), ("  ",)]
    df = spark.createDataFrame(rows, "s string")
    out = df.select(int_prefix("s").alias("i"), float_prefix("s").alias("f"),
                    float_prefix_or_zero("s").alias("z")).collect()
    assert [r.i for r in out] == [12, 7, 9, 3, -1, 4, None, None, None, 3, 1, 1, None, 5, None, None]
    assert [r.f for r in out] == [12.7, 7.0, 9.0, 3.0, -1.0, 4.0, None, None, None, 3.5, 10.0, 1.0,
                                  0.5, 5.0, None, None]
    assert [r.z for r in out][6:9] == [None, 0.0, 0.0]
    assert out[-1].z is None


@pytest.mark.parametrize("x,expected", [
    (-100.0, -10), (-10.0, -10), (-5.0, -10), (-4.9, 0), (5.0, 0), (5.1, 10), (25.0, 20),
    (25.0001, 30), (35.0, 30), (39.0, 40), (85.0, 40), (0.0, 0), (-0.0, 0)])
def test_tmax_snapping_ties_go_lower(spark, x, expected):
    df = spark.createDataFrame([(x,)], "x double")
    assert df.select(S.tmax_bin(F.col("x")).alias("b")).first().b == expected


def test_snap_to_bins_matches_brute_force(spark):
    # Brute force: the first bin with the strictly smallest distance.
    values = [v / 4 for v in range(-80, 200)]
    bins = S.TMAX_BINS

    def brute(v):
        best = bins[0]
        for b in bins:
            if abs(v - b) < abs(v - best):
                best = b
        return best

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.b for r in df.select(S.snap_to_bins(F.col("x"), bins).alias("b")).collect()]
    assert got == [brute(v) for v in values]


def test_presence_and_keys(spark):
    df = spark.createDataFrame([(0.01, -1.0, 3.0, None)], "a double, b double, c double, d double")
    r = df.select(S.presence_bin(F.col("a"), 5).alias("a"), S.presence_bin(F.col("b"), 5).alias("b"),
                  S.presence_bin(F.col("c"), 10).alias("c"), S.presence_bin(F.col("d"), 5).alias("d"),
                  S.scenario_key(F.lit(7), F.lit(0), F.lit(-10.0), F.lit(0.0), F.lit(5.0),
                                 F.lit(0.0)).alias("k"),
                  S.scenario_key(F.lit(7), F.lit(None).cast("int"), F.lit(-10.0), F.lit(0.0),
                                 F.lit(5.0), F.lit(0.0)).alias("null_key")).first()
    assert (r.a, r.b, r.c, r.d) == (5, 0, 10, None)
    assert r.k == "7_0_-10_0_5_0"
    assert r.null_key is None


def test_clean_text(spark):
    df = spark.createDataFrame([("Theft",), ("THEFT ",), ("  theft\t",), (None,)], "s string")
    assert [r.c for r in df.select(clean_text("s").alias("c")).collect()] == [
        "THEFT", "THEFT", "THEFT", None]


@pytest.mark.parametrize("zone", ["America/New_York", "Europe/London", "UTC"])
def test_event_time_ignores_session_time_zone(spark, zone):
    # 02:30 on 10 March 2024 does not exist in New York (clocks jump to 03:00);
    # as a zoneless wall-clock time it must stay 02:30.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("03/10/2024 02:30:00 AM",), ("03/31/2024 01:30:00 AM",)], "s string")
        got = [r.t for r in df.select(parse_event_time("s").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 31, 1, 30)]


def test_delays_take_no_time_zone_into_account(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        gap = micros_between(F.lit("2024-03-10 02:30:00").cast("timestamp_ntz"), F.lit("2024-04-09 03:00:00.5").cast("timestamp_ntz"))
        assert spark.range(1).select(gap).first()[0] == (30 * 86400 + 1800) * 1_000_000 + 500_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_huge_values_snap_to_the_end_bins(spark):
    values = [1e18, -1e18, 15.0, 15.1, None]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select(tmax_bin(F.col("x"))).collect()
    assert [r[0] for r in rows] == [40, -10, 10, 20, None]
