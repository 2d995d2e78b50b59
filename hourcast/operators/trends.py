"""Time series over the incident history and data-quality reports on time.

Daily and monthly series are small (one row per day or month of the
history, whatever the incident volume). Where a report uses such a series
more than once it is written to the checkpoint folder first, so the
incidents are scanned once. The trailing 28-day sum spreads each day's
count onto the 28 days it belongs to and adds them up with an ordinary
grouping, without a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.timeparse import micros_between
from hourcast.operators.rollup import daily_counts
from hourcast.sources.tables import reliable_checkpoint

MICROS_PER_DAY = 86_400 * 1_000_000
# A record is late when it lands more than 30 days after the event.
LATE_AFTER_MICROS = 30 * MICROS_PER_DAY


def calendar(daily: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last day of a daily series.

    Taking the bounds from the (small) daily counts rather than from the
    incidents lets Spark reuse one aggregation for both.
    """
    bounds = daily.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return bounds.select(F.explode(F.sequence(
        "first_day", "last_day", F.expr("INTERVAL 1 DAY"))).alias("day"))


def monthly_incident_trend(incidents: DataFrame) -> DataFrame:
    """Incidents per (year, month) and the change against a year earlier."""
    timed = incidents.where(F.col("crime_ts").isNotNull())
    # One row per month of the history: written to the checkpoint folder so
    # both sides of the year-over-year join read it instead of the incidents.
    monthly = reliable_checkpoint(
        timed.groupBy(F.year("crime_ts").alias("year"), F.month("crime_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("incidents")))
    year_before = monthly.select((F.col("year") + 1).alias("year"), "month",
                                 F.col("incidents").alias("prior"))
    return (monthly.join(year_before, ["year", "month"], "left")
            .select("year", "month", "incidents",
                    (F.col("incidents") / F.col("prior") - 1).alias("yoy_change")))


def rolling_28day_incidents(incidents: DataFrame, window_days: int = 28) -> DataFrame:
    """Daily incidents with the trailing ``window_days`` total and mean."""
    daily = reliable_checkpoint(daily_counts(incidents))
    spread = (daily.select(
                  F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("k"),
                  "day", "incidents")
              .groupBy(F.date_add("day", F.col("k")).alias("day"))
              .agg(F.sum("incidents").alias("sum_n")))
    days = calendar(daily)
    return (days.join(daily, "day", "left").join(spread, "day", "left")
            .select("day",
                    F.coalesce(F.col("incidents"), F.lit(0)).cast("bigint").alias("incidents"),
                    F.coalesce(F.col("sum_n"), F.lit(0)).cast("bigint").alias(f"sum_{window_days}"))
            .withColumn(f"mean_{window_days}", F.col(f"sum_{window_days}") / F.lit(float(window_days))))


def late_incident_report(incidents: DataFrame) -> DataFrame:
    """Per landing month: rows, unparsed times, late rows and the longest delay."""
    delay = micros_between(F.col("crime_ts"), F.col("landed_at"))
    return (incidents
            .groupBy(F.year("landed_at").alias("year"), F.month("landed_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("crime_ts").isNull()).alias("unparsed"),
                 F.count_if(delay > F.lit(LATE_AFTER_MICROS)).alias("late_rows"),
                 F.max(delay).alias("max_delay"))
            .select("year", "month", "rows", "unparsed", "late_rows",
                    F.floor(F.col("max_delay") / F.lit(MICROS_PER_DAY)).cast("int")
                    .alias("max_delay_days")))


def weather_coverage_gaps(incidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Days of the incident history with no weather row, and their incidents."""
    covered = weather.where(F.col("weather_day").isNotNull()).select(
        F.col("weather_day").alias("day")).distinct()
    daily = reliable_checkpoint(daily_counts(incidents))
    gaps = calendar(daily).join(covered, "day", "left_anti")
    return (gaps.join(daily, "day", "left")
            .select("day", F.coalesce(F.col("incidents"), F.lit(0)).cast("bigint").alias("incidents")))


def weather_duplicate_days(weather: DataFrame) -> DataFrame:
    """Weather days with more than one row and whether their rows disagree."""
    t = F.struct("prcp", "snow", "snwd", "tmax", "tmin")
    return (weather.where(F.col("weather_day").isNotNull())
            .groupBy("weather_day")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(t).alias("distinct_rows"))
            .where(F.col("rows") > 1)
            .withColumn("conflicting", F.col("distinct_rows") > 1))
