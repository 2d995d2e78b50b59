"""Near repeats against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hourcast.operators.breakdowns import near_repeat_incidents

START = dt.datetime(2023, 3, 1)
SPAN = dt.timedelta(days=14)


def test_near_repeats_match_all_pairs(spark):
    rng = random.Random(5)
    rows = [(f" theft{rng.choice(['', ' '])}", rng.choice(["1 Elm", "1 ELM ", "2 Oak"]),
             START + dt.timedelta(days=rng.randrange(150), hours=rng.choice([0, 12]))) for _ in range(40)]
    rows += [("ARSON", "3 Ash", START), ("ARSON", "3 Ash", START), ("ARSON", "3 Ash", START + SPAN),
             ("FRAUD", "3 Ash", START), ("FRAUD", "3 Ash", START + SPAN + dt.timedelta(seconds=1))]
    cleaned = [(kind.strip().upper(), block.strip().upper(), at) for kind, block, at in rows]
    expected = {}
    for kind, block, at in cleaned:
        repeat = any((k, b) == (kind, block) and dt.timedelta(0) < at - t <= SPAN for k, b, t in cleaned)
        incidents, repeats = expected.get(kind, (0, 0))
        expected[kind] = (incidents + 1, repeats + repeat)
    odd = [(None, "3 Ash", START), ("ARSON", None, START), ("ARSON", "3 Ash", None)]
    records = spark.createDataFrame(rows + odd, "primary_type string, block string, crime_ts timestamp_ntz")
    got = {r.primary_type: (r.incidents, r.repeats) for r in near_repeat_incidents(records).collect()}
    assert got == expected and got["ARSON"] == (3, 1) and got["FRAUD"] == (2, 0)
    assert near_repeat_incidents(records.limit(0)).isEmpty()


@pytest.mark.parametrize("start", [dt.datetime(1969, 6, 1), START])
def test_repeats_are_found_across_a_long_history(spark, start):
    rng = random.Random(9)
    at = [start]
    while at[-1] < start + dt.timedelta(days=900):
        at.append(at[-1] + dt.timedelta(days=rng.choice([0, 1, 13, 14, 14, 15, 40, 130]), seconds=rng.choice([0, 0, 1])))
    repeats = sum(any(dt.timedelta(0) < t - u <= SPAN for u in at) for t in at)
    records = spark.createDataFrame([("THEFT", "1 Elm", t) for t in at], "primary_type string, block string, crime_ts timestamp_ntz")
    assert [tuple(r) for r in near_repeat_incidents(records).collect()] == [("THEFT", len(at), repeats, repeats / len(at))]


def test_records_are_read_once_and_moved_by_block_once(spark):
    records = spark.createDataFrame([("THEFT", "1 Elm", START)], "primary_type string, block string, crime_ts timestamp_ntz")
    plan = near_repeat_incidents(records)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Scan") == 1 and plan.count("Exchange") == 3
