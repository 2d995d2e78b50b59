"""Read-only reports over the landed tables, one function per report.

Every function takes the session and the folder holding the landed tables
and returns a lazy DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.scenario import tmax_bin
from hourcast.operators import breakdowns, hot_spots, level_shifts, profiles, rollup, scenarios, sketches, trends
from hourcast.operators.ingest import case_corrections
from hourcast.operators.model import assemble_model_features as _assemble
from hourcast.operators.model import baseline_mean_rmse as _baseline
from hourcast.plans import inputs
from hourcast.sources import landed


def mean_incidents_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 rows: mean hourly count per hour of day over existing hourly rows."""
    return profiles.mean_incidents_by_hour(inputs.hourly(spark, data_dir))


def hourly_profile_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 rows: incidents per hour divided by every day of the history."""
    return profiles.hourly_profile_zero_filled(inputs.incidents(spark, data_dir))


def hourly_profile_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """168 rows: mean hourly count per weekday and hour."""
    return profiles.hourly_profile_by_weekday(inputs.featured(spark, data_dir))


def weekend_vs_weekday_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.weekend_vs_weekday_hourly(inputs.featured(spark, data_dir))


def yearly_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.yearly_hourly_profile(inputs.hourly(spark, data_dir))


def add_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly table with weekday, month and the weekend flag."""
    return inputs.featured(spark, data_dir)


def assemble_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows: (day, nine-number feature array, label)."""
    return _assemble(inputs.featured(spark, data_dir))


def baseline_mean_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-mean error under the deterministic MD5 split."""
    featured = inputs.model_rows(spark, data_dir)
    return _baseline(featured)


def daily_incidents_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.daily_incidents_with_weather(inputs.incidents(spark, data_dir),
                                               inputs.weather(spark, data_dir))


def _daily_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_incidents_with_weather(spark, data_dir)


def temperature_band_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily incidents per grid temperature band of the day's high."""
    daily = _daily_measured(spark, data_dir).where(F.col("tmax").isNotNull())
    return (daily.groupBy(tmax_bin(F.col("tmax")).alias("band"))
            .agg(F.count(F.lit(1)).alias("days"), F.sum("incidents").alias("incidents"))
            .withColumn("mean_daily", F.col("incidents") / F.col("days")))


def type_weather_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily incidents per offence type, temperature band and wet/dry day."""
    return breakdowns.type_weather_daily_rate(inputs.incidents(spark, data_dir),
                                              _daily_measured(spark, data_dir))


def wet_vs_dry_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily incidents on dry, rainy and snowy days."""
    daily = _daily_measured(spark, data_dir).where(
        F.col("prcp").isNotNull() & F.col("snow").isNotNull())
    return (daily.groupBy((F.col("prcp") > 0).alias("wet"), (F.col("snow") > 0).alias("snowy"))
            .agg(F.count(F.lit(1)).alias("days"), F.sum("incidents").alias("incidents"))
            .withColumn("mean_daily", F.col("incidents") / F.col("days")))


def monthly_incident_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_incident_trend(inputs.incidents(spark, data_dir))


def rolling_28day_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rolling_28day_incidents(inputs.incidents(spark, data_dir))


def late_incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.late_incident_report(inputs.incidents(spark, data_dir))


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weather_coverage_gaps(inputs.incidents(spark, data_dir),
                                        inputs.weather(spark, data_dir))


def weather_duplicate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weather_duplicate_days(inputs.weather(spark, data_dir))


def type_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.type_counts_by_hour(inputs.incidents(spark, data_dir))


def arrest_rate_by_type_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.arrest_rate_by_type_year(inputs.current_records(spark, data_dir))


def district_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.district_hourly_counts(inputs.incidents(spark, data_dir))


def top_blocks_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.top_blocks_by_year(inputs.incidents(spark, data_dir))


def geo_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.geo_cell_counts(inputs.incidents(spark, data_dir))


def find_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the incidents in and around each map cell exceed the city's average."""
    return hot_spots.find_hot_spots(geo_cell_counts(spark, data_dir))


def district_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each district's history cut where its level of incidents changed lastingly."""
    return level_shifts.district_level_shifts(inputs.incidents(spark, data_dir))


def near_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of incidents that follow one of their type on the same block within 14 days."""
    return breakdowns.near_repeat_incidents(inputs.current_records(spark, data_dir))


def community_area_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.community_area_monthly_counts(inputs.current_records(spark, data_dir))


def dedupe_incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per trimmed, upper-cased case number."""
    return inputs.current_records(spark, data_dir)


def case_correction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_corrections(landed.incident_reports(spark, data_dir))


def approx_hourly_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_hourly_count_quantiles(inputs.hourly(spark, data_dir))


def approx_distinct_blocks_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_blocks_by_month(inputs.incidents(spark, data_dir))


def approx_heavy_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_heavy_blocks(inputs.incidents(spark, data_dir))


def incidents_by_weather_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed mean hourly count per grid scenario key."""
    return scenarios.incidents_by_weather_scenario(inputs.model_rows(spark, data_dir))
