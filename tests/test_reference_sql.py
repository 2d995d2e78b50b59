"""Every report with reference SQL gives the same rows as DuckDB running it.

The landed tables are registered in DuckDB as views under their own names.
Rows are compared as multisets; doubles to nine decimals.
"""

from __future__ import annotations

import collections
import math
import os

import duckdb
import pytest

import hourcast.streaming as ST
from hourcast.plans import analytics as A
from hourcast.plans import ingest_jobs as I
from hourcast.plans import model_jobs as MJ
from hourcast.plans import reference_sql as Q
from hourcast.plans import serving as S

PAIRS = {
    "ingest_incidents": (I.ingest_incidents, Q.INCIDENTS_SQL),
    "ingest_weather": (I.ingest_weather, Q.WEATHER_SQL),
    "build_hourly_rollup": (I.build_hourly_rollup, Q.HOURLY_SQL),
    "enrich_incidents_with_weather": (I.enrich_incidents_with_weather, Q.ENRICHED_INCIDENTS_SQL),
    "quarantine_bad_incidents": (I.quarantine_bad_incidents, Q.QUARANTINED_INCIDENTS_SQL),
    "dedupe_incident_reports": (A.dedupe_incident_reports, Q.CURRENT_RECORDS_SQL),
    "incremental_incident_ingest": (I.incremental_incident_ingest, Q.INCIDENTS_SQL),
    "refresh_hourly_rollup_incremental": (I.refresh_hourly_rollup_incremental, Q.HOURLY_SQL),
    "mean_incidents_by_hour": (A.mean_incidents_by_hour, Q.MEAN_INCIDENTS_BY_HOUR_SQL),
    "hourly_profile_zero_filled": (A.hourly_profile_zero_filled, Q.HOURLY_PROFILE_ZERO_FILLED_SQL),
    "hourly_profile_by_weekday": (A.hourly_profile_by_weekday, Q.HOURLY_PROFILE_BY_WEEKDAY_SQL),
    "weekend_vs_weekday_hourly": (A.weekend_vs_weekday_hourly, Q.WEEKEND_VS_WEEKDAY_HOURLY_SQL),
    "yearly_hourly_profile": (A.yearly_hourly_profile, Q.YEARLY_HOURLY_PROFILE_SQL),
    "add_calendar_features": (A.add_calendar_features, Q.CALENDAR_FEATURES_SQL),
    "assemble_model_features": (A.assemble_model_features, Q.MODEL_FEATURES_SQL),
    "baseline_mean_rmse": (A.baseline_mean_rmse, Q.BASELINE_MEAN_RMSE_SQL),
    "daily_incidents_with_weather": (A.daily_incidents_with_weather, Q.DAILY_INCIDENTS_WITH_WEATHER_SQL),
    "temperature_band_daily_rate": (A.temperature_band_daily_rate, Q.TEMPERATURE_BAND_DAILY_RATE_SQL),
    "wet_vs_dry_daily_rate": (A.wet_vs_dry_daily_rate, Q.WET_VS_DRY_DAILY_RATE_SQL),
    "type_weather_daily_rate": (A.type_weather_daily_rate, Q.TYPE_WEATHER_DAILY_RATE_SQL),
    "monthly_incident_trend": (A.monthly_incident_trend, Q.MONTHLY_INCIDENT_TREND_SQL),
    "rolling_28day_incidents": (A.rolling_28day_incidents, Q.ROLLING_28DAY_INCIDENTS_SQL),
    "late_incident_report": (A.late_incident_report, Q.LATE_INCIDENT_REPORT_SQL),
    "weather_coverage_gaps": (A.weather_coverage_gaps, Q.WEATHER_COVERAGE_GAPS_SQL),
    "weather_duplicate_days": (A.weather_duplicate_days, Q.WEATHER_DUPLICATE_DAYS_SQL),
    "type_counts_by_hour": (A.type_counts_by_hour, Q.TYPE_COUNTS_BY_HOUR_SQL),
    "arrest_rate_by_type_year": (A.arrest_rate_by_type_year, Q.ARREST_RATE_BY_TYPE_YEAR_SQL),
    "district_hourly_counts": (A.district_hourly_counts, Q.DISTRICT_HOURLY_COUNTS_SQL),
    "top_blocks_by_year": (A.top_blocks_by_year, Q.TOP_BLOCKS_BY_YEAR_SQL),
    "geo_cell_counts": (A.geo_cell_counts, Q.GEO_CELL_COUNTS_SQL),
    "community_area_monthly_counts": (A.community_area_monthly_counts,
                                      Q.COMMUNITY_AREA_MONTHLY_COUNTS_SQL),
    "case_correction_summary": (A.case_correction_summary, Q.CASE_CORRECTION_SUMMARY_SQL),
    "incidents_by_weather_scenario": (A.incidents_by_weather_scenario,
                                      Q.INCIDENTS_BY_WEATHER_SCENARIO_SQL),
    "prediction_vs_observed": (S.prediction_vs_observed, Q.PREDICTION_VS_OBSERVED_SQL),
    "latest_cell_state": (S.latest_cell_state, Q.LATEST_CELL_STATE_SQL),
    "cell_state_as_of": (S.cell_state_as_of, Q.CELL_STATE_AS_OF_SQL),
    "cell_version_history": (S.cell_version_history, Q.CELL_VERSION_HISTORY_SQL),
    "upsert_cells": (S.upsert_cells, Q.LATEST_CELL_STATE_SQL),
    "answer_hourly_profile": (S.answer_hourly_profile, Q.ANSWER_HOURLY_PROFILE_SQL),
    "answer_feature_importance": (S.answer_feature_importance, Q.ANSWER_FEATURE_IMPORTANCE_SQL),
    "normalize_prediction_requests": (S.normalize_prediction_requests, Q.NORMALIZED_REQUESTS_SQL),
    "answer_prediction_requests": (S.answer_prediction_requests, Q.ANSWERED_REQUESTS_SQL),
    "request_status_daily": (S.request_status_daily, Q.REQUEST_STATUS_DAILY_SQL),
    "popular_scenarios": (S.popular_scenarios, Q.POPULAR_SCENARIOS_SQL),
    "snap_to_grid_law_check": (S.snap_to_grid_law_check, Q.SNAP_TO_GRID_LAW_CHECK_SQL),
    "lookup_store_rows": (S.lookup_store_rows, Q.LOOKUP_STORE_ROWS_SQL),
    "check_predictor_coverage": (S.check_predictor_coverage, Q.CHECK_PREDICTOR_COVERAGE_SQL),
    "publish_hourly_profile": (MJ.publish_hourly_profile, Q.PUBLISHED_PROFILE_CELLS_SQL),
    "stream_incident_ingest": (ST.stream_incident_ingest, Q.INCIDENTS_SQL),
    "stream_hourly_counts": (ST.stream_hourly_counts, Q.HOURLY_COUNTS_SQL),
    "stream_cell_state": (ST.stream_cell_state, Q.LATEST_CELL_STATE_SQL),
    "stream_prediction_requests": (ST.stream_prediction_requests, Q.STREAMED_ANSWERS_SQL),
    "stream_request_status_counts": (ST.stream_request_status_counts, Q.REQUEST_STATUS_HOURLY_SQL),
}

TABLES = ("incident_reports", "weather_daily", "predict_requests", "cell_versions")
DATASETS = ("sf0.001", "odd")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for name in DATASETS:
        folder = f"{data_root}/{name}"
        if not os.path.isdir(folder):
            continue
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[name] = con
    return cons


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, data_root, duck, dataset, name):
    if dataset not in duck:
        pytest.skip(f"no {dataset} tables")
    query, sql = PAIRS[name]
    df = query(spark, f"{data_root}/{dataset}")
    got = collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())
    rel = duck[dataset].execute(sql)
    columns = [d[0] for d in rel.description]
    want = collections.Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    assert df.columns == columns
    assert got == want
