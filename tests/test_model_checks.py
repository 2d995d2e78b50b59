"""Ranges, permutation importances, errors by lead and promotion on history with a known pattern."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hourcast.operators import count_ranges
from hourcast.operators import model as M
from hourcast.operators.count_ranges import fit_ranges
from hourcast.operators.model_checks import error_by_lead, exchanged, forecasts_by_lead, permutation_importances
from hourcast.plans import model_jobs
from hourcast.schemas import FEATURES, WEATHER_FORECAST
from hourcast.sources.tables import TableStore

ROWS = ("day date, hour int, day_of_week int, month int, is_weekend int, tmax double, tmin double, prcp double, snow double, "
        "snwd double, crime_count long")


@pytest.fixture(scope="module")
def history(spark):
    """Counts that follow the hour, with more spread late in the day, and a little the high temperature; snow is always 0."""
    rng = random.Random(6)
    rows = []
    for i in range(6000):
        day, hour, tmax = dt.date(2020, 1, 1) + dt.timedelta(i // 24), i % 24, rng.uniform(-10, 30)
        count = 10 + 3 * hour + int(tmax / 6) + rng.randint(0, 1 + hour)
        rows.append((day, hour, 1 + i // 24 % 7, day.month, 0, tmax, rng.random(), rng.random(), 0.0, 0.0, count))
    return spark.createDataFrame(rows, ROWS).withColumn("split", M.md5_split_column()).checkpoint()


def test_ranges_hold_four_in_five_unseen_counts_at_every_hour(history):
    train, test = (history.where(F.col("split") == part) for part in ("train", "test"))
    forest = fit_ranges(train)
    found = forest.ranges(test.unionByName(test.limit(5))).collect()
    assert len(found) == test.count() + 5 and all(r.low <= r.high for r in found)
    equal = {}
    for r in found:
        assert equal.setdefault(tuple(r[f] for f in FEATURES), (r.low, r.high)) == (r.low, r.high)
    for rows, most in ((found, 0.13), ([r for r in found if r.hour > 20], 0.25), ([r for r in found if r.hour < 3], 0.25)):
        assert sum(r.crime_count < r.low for r in rows) / len(rows) <= most
        assert sum(r.crime_count > r.high for r in rows) / len(rows) <= most
    known = train.agg(F.min("crime_count"), F.max("crime_count")).first()
    assert known[0] <= min(r.low for r in found) and max(r.high for r in found) <= known[1]


def test_more_tasks_share_the_counts_of_more_leaves(history, monkeypatch):
    forest, rows = fit_ranges(history, trees=3, depth=3), history.limit(500).checkpoint()
    dealt = []
    leaves = count_ranges._leaves
    monkeypatch.setattr(count_ranges, "_leaves", lambda model, some, *columns: dealt.append(some.rdd.getNumPartitions()) or leaves(model, some, *columns))
    found = [sorted(forest.ranges(rows).select("day", "hour", "low", "high").collect())]
    monkeypatch.setattr(count_ranges, "SHARES_TOGETHER", 1000)
    found.append(sorted(forest.ranges(rows).select("day", "hour", "low", "high").collect()))
    assert found[0] == found[1] and dealt[0] == 1 and dealt[1] > 10


def test_a_leaf_is_one_row_however_many_counts_it_holds(history):
    """So that the leaves stay few enough to be sent to the rows, and not the rows to them."""
    forest = fit_ranges(history, trees=3, depth=3)
    leaves = forest.leaves.collect()
    assert 3 < len(leaves) == len({(r.tree, r.leaf) for r in leaves}) <= 3 * 2 ** 3
    assert all(len(set(r.crime_count)) == len(r.share) > 1 and sum(r.share) == pytest.approx(1) for r in leaves)


def test_every_row_lends_its_features_once(history):
    rows = history.limit(5000).checkpoint()
    dealt = exchanged(rows, 2)
    assert dealt.count() == 10_000
    for number in (1, 2):
        lent = dealt.where(F.col("exchange") == number).select("other.*")
        assert lent.exceptAll(rows.select(*FEATURES)).isEmpty()
    assert dealt.where(F.col("other.tmax") == F.col("tmax")).count() < 50


def test_errors_grow_with_worse_forecasts_only(spark, history):
    model = M.fit_count_model(history, num_trees=10, max_depth=6)
    day = dt.date(2020, 3, 1)
    test = history.where(F.col("day") == F.lit(day))
    same = test.withColumns({m: F.lit(5.0) for m in ("tmax", "tmin", "prcp", "snow", "snwd")})
    issue = lambda lead, hour=6: dt.datetime(2020, 3, 1, hour) - dt.timedelta(lead)
    rows = [(1, issue(1), "2020-03-01", 5.0, 5.0, 5.0, 5.0, 5.0), (2, issue(2), "2020-03-01", 5.0, 5.0, 5.0, 25.0, 5.0),
            (3, issue(2, 18), "2020-03-01", 5.0, 5.0, 5.0, 8.0, 5.0), (4, issue(3), "2020-03-01", 5.0, None, 5.0, 8.0, 5.0),
            (5, issue(0), "2020-03-01", 5.0, 5.0, 5.0, 5.0, 5.0), (6, issue(4), "soon", 5.0, 5.0, 5.0, 5.0, 5.0)]
    forecasts = spark.createDataFrame(rows + rows[:3], WEATHER_FORECAST)
    assert sorted(r.lead_days for r in forecasts_by_lead(forecasts).collect()) == [1, 2]
    found = {r.lead_days: r for r in error_by_lead(model, same, forecasts).collect()}
    assert found[1].rmse == pytest.approx(found[1].observed_rmse) and found[1].tmax_error == 0
    assert (found[2].test_rows, found[2].tmax_error) == (24, 3.0)
    assert found[2].observed_rmse == pytest.approx(found[1].observed_rmse)


def test_the_better_model_goes_live_and_is_loaded_later(spark, tiny_dir, scratch):
    tables = TableStore(spark, scratch)
    found = {r.model: r for r in model_jobs.promote_better_model(spark, tiny_dir, tables).collect()}
    assert found["current"].train_rows < found["candidate"].train_rows
    live = min(found.values(), key=lambda r: (r.rmse, r.model != "current"))
    assert [r.model for r in found.values() if r.live] == [live.model]
    assert model_jobs.live_model(tables)[1] == live.train_rows
    grid = tables.read("scored_grid")
    assert grid.count() == 8064
    again = {r.model: r for r in model_jobs.promote_better_model(spark, tiny_dir, tables).collect()}
    assert again["current"].train_rows == live.train_rows and again["current"].rmse == pytest.approx(live.rmse)
