"""One weather row for every day of the history, with short gaps filled from the days around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.schemas import MEASURES

LONGEST_GAP = 3


def _observed(measure: str) -> Column:
    """The mean of a day's different values; NaN and infinite ones don't count."""
    finite = F.when(F.abs(F.col(measure)) < float("inf"), F.col(measure))
    values = F.array_sort(F.collect_set(finite))
    return (F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / F.nullif(F.size(values), F.lit(0))).alias(measure)


def repair_weather(weather: DataFrame, longest_gap: int = LONGEST_GAP) -> DataFrame:
    """A row for each day from the first to the last weather day, with ``<measure>_filled`` flags.

    Each measure is repaired on its own. Where it is missing on at most
    ``longest_gap`` days in a row and known just before and after them, the
    values lie on the straight line between; longer gaps stay NULL.

    Each known value is offered to the days within reach on both sides, and
    every day takes the nearest offers, so no task has to walk the history.
    """
    observed = weather.where(F.col("weather_day").isNotNull()).groupBy("weather_day").agg(*map(_observed, MEASURES))
    offers = (observed.withColumn("offset", F.explode(F.sequence(F.lit(-longest_gap), F.lit(longest_gap))))
              .withColumn("day", F.expr("date_add(weather_day, offset)")))

    def nearest(m: str) -> list[Column]:
        known, offer = F.col(m).isNotNull(), F.struct("weather_day", F.col(m).alias("value"))
        return [F.max(F.when(F.col("offset") == 0, F.col(m))).alias(m),
                F.max(F.when(known & (F.col("offset") > 0), offer)).alias(f"{m}_before"),
                F.min(F.when(known & (F.col("offset") < 0), offer)).alias(f"{m}_after")]

    reached = offers.groupBy("day").agg(*(column for m in MEASURES for column in nearest(m)))
    days = (observed.agg(F.min("weather_day").alias("first"), F.max("weather_day").alias("last")).where("first IS NOT NULL")
            .select(F.explode(F.sequence("first", "last")).alias("day")))

    def filled(m: str) -> tuple[Column, Column]:
        before, after = F.col(f"{m}_before"), F.col(f"{m}_after")
        gap = F.datediff(after["weather_day"], before["weather_day"])
        share = F.datediff("day", before["weather_day"]) / gap
        fill = F.coalesce(F.col(m).isNull() & (gap <= longest_gap + 1), F.lit(False))
        value = before["value"] + (after["value"] - before["value"]) * share
        return F.coalesce(m, F.when(fill, value)).alias(m), fill.alias(f"{m}_filled")

    columns = [filled(m) for m in MEASURES]
    return days.join(reached, "day", "left").select(F.col("day").alias("weather_day"), *(v for v, _ in columns), *(f for _, f in columns))
