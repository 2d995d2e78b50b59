"""Property checks of the parsers against plain-Python brute force."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hourcast.functions.text import float_prefix, int_prefix
from hourcast.functions.timeparse import parse_event_time, parse_iso_day

FIELD_CHARS = st.sampled_from(list("0123456789 .eE+-,am") + ["\t", "mm", "1e", "wet"])
FIELDS = st.lists(FIELD_CHARS, min_size=0, max_size=8).map("".join)


def brute_int(s):
    m = re.match(r"[ \t\n\r\f\v]*([+-]?[0-9]+)", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def brute_float(s):
    m = re.match(r"[ \t\n\r\f\v]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)", s)
    return float(m.group(1)) if m else None


SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@SETTINGS
@given(st.lists(FIELDS, min_size=20, max_size=80))
def test_numeric_prefixes_match_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(int_prefix("s").alias("i"), float_prefix("s").alias("f")).collect()
    assert [r.i for r in got] == [brute_int(t) for t in texts]
    assert [r.f for r in got] == [brute_float(t) for t in texts]


def brute_event_time(s):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)", s)
    if not m:
        return None
    mo, d, y, h, mi, se, ap = m.groups()
    h, mi, se = int(h), int(mi), int(se)
    if not 1 <= h <= 12 or mi > 59 or se > 59:
        return None
    try:
        return dt.datetime(int(y), int(mo), int(d), h % 12 + (12 if ap == "PM" else 0), mi, se)
    except ValueError:
        return None


NUM = st.integers(min_value=0, max_value=99).map(str)
PADDED = st.integers(min_value=0, max_value=99).map(lambda v: f"{v:02d}")
YEAR = st.integers(min_value=1, max_value=9999).map(lambda v: f"{v:04d}")
EVENT_TEXT = st.one_of(
    st.builds(lambda mo, d, y, h, mi, se, ap: f"{mo}/{d}/{y} {h}:{mi}:{se} {ap}",
              st.one_of(NUM, PADDED), st.one_of(NUM, PADDED), YEAR, st.one_of(NUM, PADDED),
              PADDED, PADDED, st.sampled_from(["AM", "PM", "am", "XM"])),
    st.text(alphabet="0123456789/: APM-", max_size=24),
)


@SETTINGS
@given(st.lists(EVENT_TEXT, min_size=20, max_size=80))
def test_event_time_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_event_time("s").alias("t")).collect()]
    assert got == [brute_event_time(t) for t in texts]


def brute_iso_day(s):
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", s.strip(" \t\n\r\f\v"))
    if not m:
        return None
    y, mo, d = (int(x) for x in m.groups())
    try:
        return dt.date(y, mo, d) if y >= 1 else None
    except ValueError:
        return None


DAY_TEXT = st.one_of(
    st.builds(lambda y, mo, d, pad: f"{pad}{y}-{mo}-{d}{pad}", YEAR, st.one_of(NUM, PADDED),
              st.one_of(NUM, PADDED), st.sampled_from(["", " ", "\t"])),
    st.text(alphabet="0123456789-/ ", max_size=14),
)


@SETTINGS
@given(st.lists(DAY_TEXT, min_size=20, max_size=80))
def test_iso_day_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(parse_iso_day("s").alias("d")).collect()]
    assert got == [brute_iso_day(t) for t in texts]
