"""The derived tables every plan starts from, as lazy DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators import ingest, profiles, rollup, store
from hourcast.operators.model import complete_rows
from hourcast.sources import landed


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized incidents: every landed row with its parsed event time."""
    return ingest.normalize_incidents(landed.incident_reports(spark, data_dir))


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized weather: every landed row with its parsed day."""
    return ingest.normalize_weather(landed.weather_daily(spark, data_dir))


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per case (the latest landed correction)."""
    return ingest.dedupe_incidents(landed.incident_reports(spark, data_dir))


def hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly table: incident pairs per day, hour and weather tuple."""
    return rollup.hourly_counts(incidents(spark, data_dir), weather(spark, data_dir))


def featured(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly table with weekday, month and weekend flag."""
    return profiles.add_calendar_features(hourly(spark, data_dir))


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete hourly rows: all nine model features present."""
    return complete_rows(featured(spark, data_dir))


def cell_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.cell_versions(spark, data_dir)


def store_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving store's current live cells."""
    return store.latest_cell_state(cell_log(spark, data_dir))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.predict_requests(spark, data_dir)
