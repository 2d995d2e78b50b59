"""Incident counts broken down by type, place and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from hourcast.functions.scenario import tmax_bin
from hourcast.functions.text import clean_text

# Size of a geographic cell: 1/100 of a degree.
CELLS_PER_DEGREE = 100

# Periods of a block's history that one task looks at together; one more is repeated from the stretch before.
PERIODS_PER_STRETCH = 8


def _timed(incidents: DataFrame) -> DataFrame:
    return incidents.where(F.col("crime_ts").isNotNull())


def type_counts_by_hour(incidents: DataFrame) -> DataFrame:
    """Incidents per cleaned offence type and hour; NULL type is a group."""
    return (_timed(incidents)
            .groupBy(clean_text("primary_type").alias("primary_type"),
                     F.hour("crime_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("incidents")))


def arrest_rate_by_type_year(records: DataFrame) -> DataFrame:
    """Share of records with an arrest, per cleaned type and year."""
    return (_timed(records)
            .groupBy(clean_text("primary_type").alias("primary_type"),
                     F.year("crime_ts").alias("year"))
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.count("arrest").alias("known"),
                 F.count_if(F.col("arrest")).alias("arrests"))
            .withColumn("arrest_rate",
                        F.when(F.col("known") > 0, F.col("arrests") / F.col("known"))))


def district_hourly_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per landed district code (NULL and out-of-range kept) and hour."""
    return (_timed(incidents)
            .groupBy("district", F.hour("crime_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("incidents")))


def top_blocks_by_year(incidents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` blocks with most incidents per year, ties by block text.

    The rank filter lets Spark keep only the top ``k`` per year in each
    partition before the shuffle by year, so a year's many blocks never meet
    in one task.
    """
    counts = (_timed(incidents).where(F.col("block").isNotNull())
              .groupBy(F.year("crime_ts").alias("year"), clean_text("block").alias("block"))
              .agg(F.count(F.lit(1)).alias("incidents")))
    order = Window.partitionBy("year").orderBy(F.desc("incidents"), F.asc("block"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("year", "rank", "block", "incidents"))


def geo_cell_counts(incidents: DataFrame) -> DataFrame:
    """Incidents and arrests per 0.01-degree cell (south-west corner)."""
    located = incidents.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)))
    return (located
            .groupBy(F.floor(F.col("latitude") * CELLS_PER_DEGREE).cast("int").alias("cell_lat"),
                     F.floor(F.col("longitude") * CELLS_PER_DEGREE).cast("int").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.count_if(F.col("arrest")).alias("arrests")))


def community_area_monthly_counts(records: DataFrame) -> DataFrame:
    """Records per community area (NULL is a group), year and month."""
    return (_timed(records)
            .groupBy("community_area", F.year("crime_ts").alias("year"),
                     F.month("crime_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("incidents")))


def near_repeat_incidents(records: DataFrame, days: int = 14) -> DataFrame:
    """How often an offence recurs on its block within ``days`` days, per cleaned type.

    A record is a repeat if one of the same type and block happened before it,
    at most ``days`` days earlier; records of the same moment don't make each
    other repeats. Time is cut into periods of ``days`` days. Within a period
    all but the first moment are repeats, and the first one is if the last
    moment before the period is near enough. Several periods of a block make a
    stretch that one task sees together with the last period before it, so a
    block's long history is shared out.
    """
    place = ["primary_type", "block"]
    period = F.floor(F.unix_date(F.to_date("crime_ts")) / days)
    stretch_of = lambda p: F.floor(p / PERIODS_PER_STRETCH)
    moments = (_timed(records).where(F.col("block").isNotNull() & F.col("primary_type").isNotNull())
               .groupBy(clean_text("primary_type").alias("primary_type"), clean_text("block").alias("block"),
                        "crime_ts")
               .agg(F.count(F.lit(1)).alias("incidents")))
    periods = (moments.select("*", period.alias("period"))
               .select("*", F.explode(F.sequence(stretch_of(F.col("period")), stretch_of(F.col("period") + 1))).alias("stretch"))
               .repartition(*place, "stretch")
               .groupBy(*place, "stretch", "period")
               .agg(F.sum("incidents").alias("incidents"), F.min(F.struct("crime_ts", "incidents")).alias("first"),
                    F.max("crime_ts").alias("last")))
    before = F.lag("last").over(Window.partitionBy(*place, "stretch").orderBy("period"))
    follows = F.col("first.crime_ts") - F.col("before") <= F.expr(f"INTERVAL {days} DAYS")
    return (periods.withColumn("before", before)
            .where(F.col("stretch") == stretch_of(F.col("period")))
            .groupBy("primary_type")
            .agg(F.sum("incidents").alias("incidents"),
                 F.sum(F.col("incidents") - F.when(follows, 0).otherwise(F.col("first.incidents"))).alias("repeats"))
            .withColumn("repeat_share", F.col("repeats") / F.col("incidents")))


def type_weather_daily_rate(incidents: DataFrame, daily: DataFrame) -> DataFrame:
    """Mean daily incidents of each offence type under each weather condition.

    ``daily`` is the daily series with weather (one row per day with
    incidents; measures set when the day has one weather tuple). A day's
    condition is its temperature band (the grid's tmax bins) and whether it
    was wet (prcp > 0); days without both measures are left out. For each
    cleaned type and condition: days = days with that condition (whether or
    not the type occurred), incidents = the type's incidents on them,
    mean_daily = incidents / days.
    """
    conditions = (daily.where(F.col("tmax").isNotNull() & F.col("prcp").isNotNull())
                  .select("day", tmax_bin(F.col("tmax")).alias("band"),
                          (F.col("prcp") > 0).alias("wet")))
    days = conditions.groupBy("band", "wet").agg(F.count(F.lit(1)).alias("days"))
    per_type_day = (_timed(incidents)
                    .groupBy(F.to_date("crime_ts").alias("day"),
                             clean_text("primary_type").alias("primary_type"))
                    .agg(F.count(F.lit(1)).alias("n")))
    typed = (per_type_day.join(conditions, "day")
             .groupBy("primary_type", "band", "wet")
             .agg(F.sum("n").alias("incidents")))
    return (typed.join(days, ["band", "wet"])
            .select("primary_type", "band", "wet", "days", "incidents",
                    (F.col("incidents") / F.col("days")).alias("mean_daily")))
