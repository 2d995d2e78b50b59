"""Requests and serving-store cells: golden cases and laws."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from hourcast.operators import store
from hourcast.schemas import CELL_VERSIONS, PREDICT_REQUESTS

T0 = dt.datetime(2025, 3, 1, 12, 0)

# Made-up dashboard requests; request 1 is the form's defaults.
REQUESTS = [
    (1, "1", "12", "30", "0", "0", "0", "1_12_30_0_0_0", "ok"),
    (2, "6", "23", "25", "0.01", "", "3", "6_23_20_5_0_10", "ok"),
    (3, "7", "0", "-5", "-1", "2", "0", "7_0_-10_0_5_0", "ok"),
    (4, "2", "12.7", "85", "3.5mm", "0", "0", "2_12_40_5_0_0", "ok"),
    (5, "8", "24", "10", "0", "0", "0", "8_24_10_0_0_0", "not_found"),
    (6, "3", "9", None, "0", "0", "0", None, "invalid"),
    (7, "3", "9", "10", "wet", "0", "0", None, "invalid"),
    (8, "3", "noon", "10", "0", "0", "0", None, "invalid"),
]


def _requests(spark, extra=()):
    rows = [(i, T0, d, h, t, p, s, w) for i, d, h, t, p, s, w, _, _ in REQUESTS]
    return spark.createDataFrame(rows + list(extra), PREDICT_REQUESTS)


# Made-up store cells: an old snapshot and a batch of new writes.
OLD = [("model_v1", "imp", "hour", 0.125), ("model_v1", "imp", "tmax", 0.25),
       ("model_v1", "meta", "trees", 50.0), ("model_v0", "imp", "hour", 1.0)]
NEW = [("model_v1", "imp", "hour", 0.5), ("model_v1", "imp", "month", 0.25)]


def _cells(spark, rows, seq0, when, op="put"):
    data = [("importance", k, f, q, v, when, seq0 + i) for i, (k, f, q, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "store_table string, row_key string, family string, "
                                     "qualifier string, value double, version_ts timestamp_ntz, seq bigint")
    return df.withColumn("op", F.lit(op))


def test_upsert_lookup_and_order(spark):
    existing = store.live_cells(_cells(spark, OLD, 1, T0))
    updates = _cells(spark, NEW, 10, T0 + dt.timedelta(days=1))
    merged = store.upsert_cells(existing, updates)
    assert merged.count() == 5
    answer = store.answer_feature_importance(merged).collect()
    assert [(r.feature, r.importance, r.rank) for r in answer] == [
        ("hour", 0.5, 1), ("month", 0.25, 2), ("tmax", 0.25, 3)]
    again = store.upsert_cells(merged, updates)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_upsert_delete_and_duplicate_rejection(spark):
    existing = store.live_cells(_cells(spark, OLD, 1, T0))
    delete = _cells(spark, [("model_v1", "imp", "tmax", None)], 20, T0, op="delete")
    assert store.upsert_cells(existing, delete).count() == 3
    twice = _cells(spark, NEW + [("model_v1", "imp", "hour", 0.9)], 30, T0)
    with pytest.raises(store.DuplicateUpdateError):
        store.upsert_cells(existing, twice)


def test_upsert_law_equals_latest_state(spark, small_dir):
    from hourcast.plans import serving
    from hourcast.plans.inputs import store_state
    merged = serving.upsert_cells(spark, small_dir)
    latest = store_state(spark, small_dir)
    assert merged.exceptAll(latest).count() == 0 and latest.exceptAll(merged).count() == 0


def test_latest_state_rules(spark):
    # Made-up writes: a tie on version_ts settled by seq, a late old write,
    # an exact repeat, a winning delete, and case-sensitive keys.
    t = dt.datetime(2025, 5, 1)
    rows = [
        (1, "profile", "ALL", "count", "7", 1.0, t, "put"),
        (2, "profile", "ALL", "count", "7", 2.0, t, "put"),
        (3, "profile", "ALL", "count", "7", 9.0, t - dt.timedelta(days=3), "put"),
        (3, "profile", "ALL", "count", "7", 9.0, t - dt.timedelta(days=3), "put"),
        (4, "profile", "all", "count", "7", 5.0, t, "put"),
        (5, "profile", "ALL", "count", "8", 3.0, t, "put"),
        (6, "profile", "ALL", "count", "8", None, t + dt.timedelta(hours=1), "delete"),
    ]
    log = spark.createDataFrame(rows, CELL_VERSIONS)
    got = {(r.row_key, r.qualifier): (r.value, r.seq) for r in store.latest_cell_state(log).collect()}
    assert got == {("ALL", "7"): (2.0, 2), ("all", "7"): (5.0, 4)}
    hist = store.cell_version_history(log).where("row_key = 'ALL' AND qualifier = '7'").collect()
    assert [(h.version_rank, h.seq) for h in sorted(hist, key=lambda h: h.version_rank)] == [
        (1, 2), (2, 1), (3, 3)]
    profile = {r.hour: r["count"] for r in store.answer_hourly_profile(store.latest_cell_state(log)).collect()}
    assert profile[7] == 2.0 and profile[8] == 0.0 and len(profile) == 24


def test_asof_lookup_matches_brute_force(spark):
    # Made-up y_hat history for one key, and requests before, between and
    # after its writes, including an exact tie on time.
    t = dt.datetime(2025, 6, 1)
    h = dt.timedelta(hours=1)
    log = spark.createDataFrame([
        (1, "predictor", "1_12_30_0_0_0", "pred", "y_hat", 1.0, t, "put"),
        (2, "predictor", "1_12_30_0_0_0", "pred", "y_hat", 2.0, t + 2 * h, "put"),
        (3, "predictor", "1_12_30_0_0_0", "pred", "y_hat", 3.0, t + 2 * h, "put"),
        (4, "predictor", "1_12_30_0_0_0", "pred", "y_hat", None, t + 4 * h, "delete"),
        (5, "predictor", "1_12_30_0_0_0", "pred", "y_hat", 6.0, t + 6 * h, "put"),
    ], CELL_VERSIONS)
    events = spark.createDataFrame(
        [(i, "1_12_30_0_0_0", t + i * h - dt.timedelta(minutes=30)) for i in range(9)],
        "request_id long, row_key string, requested_at timestamp_ntz")
    got = {r.request_id: (r.op, r.value) for r in store.values_as_of(events, log, "requested_at").collect()}
    assert got == {0: (None, None), 1: ("put", 1.0), 2: ("put", 1.0), 3: ("put", 3.0),
                   4: ("put", 3.0), 5: ("delete", None), 6: ("delete", None), 7: ("put", 6.0), 8: ("put", 6.0)}


def test_values_as_of_equal_a_plain_search(spark):
    rng = random.Random(9)
    start = dt.datetime(2025, 3, 29, 22)  # some zones skip an hour in this night
    moment = lambda: start + dt.timedelta(minutes=10 * rng.randint(0, 60))
    writes = [(i, "predictor", rng.choice("abc"), "pred", "y_hat", float(i), moment(), rng.choice(["put", "put", "delete"])) for i in range(40)]
    events = [(i, rng.choice(["a", "a", "b", "c", "d", None]), moment()) for i in range(300)]
    log = spark.createDataFrame(writes + writes[:9], CELL_VERSIONS)
    asked = spark.createDataFrame([*events, events[0]], "request_id long, row_key string, requested_at timestamp_ntz")
    found = store.values_as_of(asked, log, "requested_at").collect()
    assert len(found) == len(events) + 1
    for r in found:
        live = max(((w[6], w[0], w[7], w[5]) for w in writes if w[2] == r.row_key and w[6] <= r.requested_at), default=(None,) * 4)
        assert (r.op, r.value) == live[2:]
