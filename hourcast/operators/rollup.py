"""Joining incidents to daily weather and rolling them up.

The hourly rollup counts (incident, weather row) pairs per day, hour and
weather tuple. Both sides are aggregated before the join: incidents to one
row per (day, hour) and weather to one row per (day, tuple) with a
multiplicity. The join then works on at most 24 rows per day, so a day or a
block holding a large share of the incidents cannot skew it, and
``crime_count = incidents x multiplicity`` gives exactly the pair count that
joining first and counting afterwards would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.operators.joins import join_small
from hourcast.schemas import MEASURES, WEATHER_ORDER


def enrich_with_weather(incidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Every incident with each weather row of its calendar day.

    An incident with no weather row that day, or with no event time, is kept
    once with NULL measures; repeated weather rows repeat the incident.
    The incident side is never shuffled when the weather table is small.
    """
    w = weather.where(F.col("weather_day").isNotNull()).select(
        F.col("weather_day").alias("_wday"), *WEATHER_ORDER)
    inc = incidents.withColumn("_day", F.to_date("crime_ts"))
    joined = join_small(inc, w, inc["_day"] == w["_wday"], "left", bound=weather)
    return joined.select(*incidents.columns, *WEATHER_ORDER)


def incidents_by_day_hour(incidents: DataFrame) -> DataFrame:
    """Incident rows per (day, hour) of the event time; NULL time is one group."""
    return (incidents
            .select(F.to_date("crime_ts").alias("day"), F.hour("crime_ts").alias("hour"))
            .groupBy("day", "hour")
            .agg(F.count(F.lit(1)).alias("incidents")))


def weather_tuples(weather: DataFrame) -> DataFrame:
    """Distinct weather tuples per day with how often each occurs."""
    return (weather.where(F.col("weather_day").isNotNull())
            .groupBy("weather_day", *MEASURES)
            .agg(F.count(F.lit(1)).alias("copies")))


def hourly_counts(incidents: DataFrame, weather: DataFrame) -> DataFrame:
    """The hourly table: pair counts per day, hour and weather tuple.

    Columns: day, hour, crime_count, tmax, tmin, prcp, snow, snwd. Hours
    without incidents have no row; NULL is an ordinary group value.
    """
    return hourly_from_counts(incidents_by_day_hour(incidents), weather)


def add_counts(*counts: DataFrame) -> DataFrame:
    """Sum several (day, hour, incidents) tables; counts are additive."""
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    return union.groupBy("day", "hour").agg(F.sum("incidents").alias("incidents"))


def hourly_from_counts(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """The hourly table from incident counts per (day, hour) and the weather."""
    tuples = weather_tuples(weather)
    joined = join_small(counts, tuples, counts["day"] == tuples["weather_day"], "left",
                        bound=weather)
    return joined.select(
        "day", "hour",
        (F.col("incidents") * F.coalesce(F.col("copies"), F.lit(1))).alias("crime_count"),
        *MEASURES,
    )


def daily_counts(incidents: DataFrame) -> DataFrame:
    """Incident rows per calendar day, over rows with an event time."""
    return (incidents.where(F.col("crime_ts").isNotNull())
            .groupBy(F.to_date("crime_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("incidents")))


def daily_weather_summary(weather: DataFrame) -> DataFrame:
    """Per weather day: the number of distinct tuples and, if one, the tuple."""
    t = F.struct(*MEASURES)
    return (weather.where(F.col("weather_day").isNotNull())
            .groupBy("weather_day")
            .agg(F.count_distinct(t).alias("weather_rows"), F.min(t).alias("w")))


def daily_incidents_with_weather(incidents: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per day with incidents: the count and that day's weather.

    Incidents are never multiplied by weather rows. The measures are filled
    only when the day has exactly one distinct weather tuple.
    """
    daily = daily_counts(incidents)
    summary = daily_weather_summary(weather)
    joined = join_small(daily, summary, daily["day"] == summary["weather_day"], "left",
                        bound=weather)
    one = F.col("weather_rows") == 1
    return joined.select(
        "day", "incidents",
        F.coalesce(F.col("weather_rows"), F.lit(0)).alias("weather_rows"),
        *[F.when(one, F.col(f"w.{m}")).alias(m) for m in MEASURES],
    )
