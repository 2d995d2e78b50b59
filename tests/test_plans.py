"""Physical plans keep the properties the reports rely on at scale."""

from __future__ import annotations

import io
import contextlib

from hourcast.plans import analytics, inputs, serving


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_rollup_broadcasts_weather_after_aggregating(spark, tiny_dir):
    plan = _plan(inputs.hourly(spark, tiny_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    # Incident rows reach the join only as (day, hour) counts.
    assert plan.count("HashAggregate") >= 4


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = _plan(analytics.mean_incidents_by_hour(spark, tiny_dir))
    assert "ReadSchema: struct<crime_date:string>" in plan
    plan = _plan(analytics.late_incident_report(spark, tiny_dir))
    assert "ReadSchema: struct<crime_date:string,landed_at:timestamp_ntz>" in plan


def test_top_k_is_limited_before_the_shuffle(spark, tiny_dir):
    for df in (analytics.top_blocks_by_year(spark, tiny_dir), serving.cell_version_history(spark, tiny_dir)):
        plan = _plan(df)
        assert plan.count("WindowGroupLimit") >= 2


def test_as_of_filter_reaches_the_scan(spark, tiny_dir):
    plan = _plan(serving.cell_state_as_of(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(version_ts), LessThan(version_ts," in plan
