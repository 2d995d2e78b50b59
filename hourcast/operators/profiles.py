"""Hour-of-day profiles of the hourly table and of raw incidents.

Profiles follow the dashboard's definition unless the name says otherwise:
an hour with no incidents on a day has no hourly row, so it does not pull a
mean down. Dense outputs (every hour, or every weekday and hour) are built
from a small ``range`` of the hour axis joined to the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from hourcast.functions.calendar import day_of_week, month_of, weekend_flag, WEEKEND_DAYS


def add_calendar_features(hourly: DataFrame, weekend_days=WEEKEND_DAYS) -> DataFrame:
    """Append day_of_week (1 = Sunday), month and the 0/1 weekend flag."""
    dow = day_of_week(F.col("day"))
    return hourly.select(
        "*",
        dow.alias("day_of_week"),
        month_of(F.col("day")).alias("month"),
        weekend_flag(dow, weekend_days).alias("is_weekend"),
    )


def hour_axis(spark) -> DataFrame:
    return spark.range(24).select(F.col("id").cast("int").alias("hour"))


def hourly_profile(hourly: DataFrame) -> DataFrame:
    """Mean crime_count per hour of day over existing hourly rows."""
    return (hourly.where(F.col("hour").isNotNull())
            .groupBy("hour")
            .agg(F.avg("crime_count").alias("avg_crime_count")))


def densify_hours(profile: DataFrame, value: str = "avg_crime_count") -> DataFrame:
    """Exactly 24 rows in hour order; an hour absent from ``profile`` gets 0.0."""
    axis = hour_axis(profile.sparkSession)
    return (axis.join(F.broadcast(profile.select("hour", value)), "hour", "left")
            .select("hour", F.coalesce(F.col(value), F.lit(0.0)).alias(value))
            .orderBy("hour"))


def mean_incidents_by_hour(hourly: DataFrame) -> DataFrame:
    """24 rows: mean hourly count at each hour of day, 0.0 where none."""
    return densify_hours(hourly_profile(hourly))


def hourly_profile_by_weekday(featured: DataFrame) -> DataFrame:
    """168 rows: rows and mean crime_count per weekday and hour (0.0 if none).

    Rows without a day have no weekday, so the join to the 168-cell axis
    leaves them out without a filter (a filter here would be pushed into the
    scan and evaluate the time parsing a second time).
    """
    agg = (featured
           .groupBy("day_of_week", "hour")
           .agg(F.count(F.lit(1)).alias("rows"), F.avg("crime_count").alias("avg_crime_count")))
    spark = featured.sparkSession
    axis = spark.range(7 * 24).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("day_of_week"),
        F.pmod(F.col("id"), F.lit(24)).cast("int").alias("hour"))
    return (axis.join(F.broadcast(agg), ["day_of_week", "hour"], "left")
            .select("day_of_week", "hour",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce(F.col("avg_crime_count"), F.lit(0.0)).alias("avg_crime_count"))
            .orderBy("day_of_week", "hour"))


def weekend_vs_weekday_hourly(featured: DataFrame) -> DataFrame:
    """Rows and mean crime_count per (weekend flag, hour) present."""
    return (featured.where(F.col("day").isNotNull() & F.col("hour").isNotNull())
            .groupBy("is_weekend", "hour")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("crime_count").alias("avg_crime_count")))


def yearly_hourly_profile(hourly: DataFrame) -> DataFrame:
    """Rows and mean crime_count per (year, hour) present."""
    return (hourly.where(F.col("day").isNotNull() & F.col("hour").isNotNull())
            .groupBy(F.year("day").alias("year"), "hour")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("crime_count").alias("avg_crime_count")))


def hourly_profile_zero_filled(incidents: DataFrame) -> DataFrame:
    """True mean incidents per hour over every day of the history.

    Days without incidents count as zeros: the per-hour count is divided by
    the number of calendar days from the first to the last event date.
    Incidents without a time fall in the NULL hour, which the 24-hour axis
    leaves out, and ``min``/``max`` skip their NULL day, so no filter (and no
    second evaluation of the time parsing) is needed.
    """
    timed = incidents.select(F.hour("crime_ts").alias("hour"), F.to_date("crime_ts").alias("day"))
    per_hour = (timed.groupBy("hour")
                .agg(F.count(F.lit(1)).alias("incidents"),
                     F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    axis = hour_axis(incidents.sparkSession)
    dense = axis.join(F.broadcast(per_hour), "hour", "left")
    # The span needs the overall first and last day: a window over the 24
    # dense rows, not over the incidents.
    everything = Window.partitionBy()
    span = F.datediff(F.max("last_day").over(everything), F.min("first_day").over(everything)) + 1
    return (dense.select(
                "hour",
                F.coalesce(F.col("incidents"), F.lit(0)).cast("bigint").alias("incidents"),
                span.alias("days"))
            .select("hour", "incidents",
                    (F.col("incidents") / F.col("days")).alias("mean_per_day"))
            .orderBy("hour"))
