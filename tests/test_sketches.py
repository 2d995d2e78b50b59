"""Approximate summaries checked against exact brute-force answers."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from hourcast.functions.text import clean_text
from hourcast.operators import sketches
from hourcast.plans import analytics, inputs


def _skewed_blocks(n: int, seed: int = 7):
    """Made-up block names: one block a third of rows, a few heavy, a long tail."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        u = rng.random()
        if u < 1 / 3:
            out.append("041XX W HOT AVE")
        elif u < 0.45:
            out.append(f"0{rng.randrange(5)}0XX N WARM ST ")
        elif u < 0.47:
            out.append(f"edge block {rng.randrange(3)}")
        else:
            out.append(f"{rng.randrange(100000):06d} TAIL RD")
    return out


def test_heavy_blocks_bounds_with_many_partitions(spark):
    names = _skewed_blocks(60_000)
    df = spark.createDataFrame([(b,) for b in names], "block string").repartition(12)
    got = {r.block: r.incidents for r in sketches.approx_heavy_blocks(df, 0.01).collect()}
    exact = collections.Counter(b.strip().upper() for b in names)
    n = len(names)
    for block, count in exact.items():
        if count >= 0.01 * n:
            assert block in got
    for block, est in got.items():
        assert exact[block] >= 0.005 * n
        assert abs(est - exact[block]) <= 0.001 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_heavy_blocks_on_landed_table(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    got = {r.block: r for r in analytics.approx_heavy_blocks(spark, folder).collect()}
    inc = inputs.incidents(spark, folder).where(F.col("block").isNotNull())
    n = inc.count()
    exact = {r.block: r.n for r in inc.groupBy(clean_text("block").alias("block"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    for block, count in exact.items():
        if count >= 0.01 * n:
            assert block in got
    for block, row in got.items():
        assert exact[block] >= 0.005 * n
        assert abs(row.incidents - exact[block]) <= 0.001 * n
        assert row.share == row.incidents / n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quantiles_within_rank_bounds(spark, data_root, dataset):
    hourly = inputs.hourly(spark, f"{data_root}/{dataset}").where(F.col("hour").isNotNull())
    got = {r.hour: r for r in sketches.approx_hourly_count_quantiles(hourly).collect()}
    values = collections.defaultdict(list)
    for r in hourly.select("hour", "crime_count").collect():
        values[r.hour].append(r.crime_count)
    for hour, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[hour].rows == n
        for q, est in ((0.5, got[hour].p50), (0.9, got[hour].p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == est]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_blocks_within_error(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    got = {(r.year, r.month): r for r in analytics.approx_distinct_blocks_by_month(spark, folder).collect()}
    inc = inputs.incidents(spark, folder).where(F.col("crime_ts").isNotNull() & F.col("block").isNotNull())
    exact = {(r.year, r.month): r for r in inc.groupBy(F.year("crime_ts").alias("year"),
                                                      F.month("crime_ts").alias("month"))
             .agg(F.countDistinct(clean_text("block")).alias("d"),
                  F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert got[k].incidents == e.n
        tol = 2 if e.d < 40 else 0.05 * e.d
        assert abs(got[k].distinct_blocks - e.d) <= tol


def test_top_blocks_skewed_year(spark):
    # Made-up incidents: one block holds a third of a year's rows.
    t = dt.datetime(2020, 5, 1, 10)
    names = _skewed_blocks(5_000, seed=3)
    df = spark.createDataFrame([(t, b) for b in names], "crime_ts timestamp_ntz, block string")
    from hourcast.operators.breakdowns import top_blocks_by_year
    got = [(r.rank, r.block, r.incidents) for r in top_blocks_by_year(df.repartition(6)).orderBy("rank").collect()]
    exact = collections.Counter(b.strip().upper() for b in names)
    expect = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert got == [(i + 1, b, c) for i, (b, c) in enumerate(expect)]
