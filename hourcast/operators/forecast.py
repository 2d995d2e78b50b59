"""Hourly incident counts of the coming week, predicted from the weather forecast."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.timeparse import parse_iso_day
from hourcast.operators.model import complete_rows
from hourcast.operators.profiles import add_calendar_features
from hourcast.schemas import MEASURES

DAYS = 7


def coming_hours(forecasts: DataFrame) -> DataFrame:
    """Every hour of the seven days after the last issue date, with the day's newest forecast.

    A day without a forecast has NULL measures. Forecasts for an unreadable
    date are ignored, and an empty table has no coming days.
    """
    last_issue = forecasts.agg(F.to_date(F.max("issued_at"))).first()[0]
    first_day = F.date_add(F.lit(last_issue).cast("date"), 1)
    hours = (forecasts.sparkSession.range(DAYS * 24)
             .select(F.date_add(first_day, F.floor(F.col("id") / 24).cast("int")).alias("day"),
                     (F.col("id") % 24).cast("int").alias("hour"))
             .where(F.col("day").isNotNull()))
    newest = (forecasts.withColumn("day", parse_iso_day(F.col("weather_date")))
              .where(F.col("day").between(first_day, F.date_add(first_day, DAYS - 1)))
              .groupBy("day").agg(F.max(F.struct("issued_at", "forecast_id", *MEASURES)).alias("newest"))
              .select("day", *(f"newest.{m}" for m in MEASURES)))
    return hours.join(newest, "day", "left")


def forecast_next_week(model: PipelineModel, forecasts: DataFrame) -> DataFrame:
    """The coming hours with the forest's prediction, NULL where a measure is missing or NaN."""
    hours = add_calendar_features(coming_hours(forecasts))
    predicted = model.transform(complete_rows(hours)).select("day", "hour", "prediction")
    return (hours.join(predicted, ["day", "hour"], "left")
            .select("day", "hour", "day_of_week", *MEASURES, "prediction"))
