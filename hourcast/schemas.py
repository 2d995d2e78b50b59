"""Fixed schemas of the landed tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

INCIDENT_REPORTS = T.StructType([
    T.StructField("case_number", T.StringType()),
    T.StructField("crime_date", T.StringType()),
    T.StructField("block", T.StringType()),
    T.StructField("primary_type", T.StringType()),
    T.StructField("arrest", T.BooleanType()),
    T.StructField("district", T.IntegerType()),
    T.StructField("ward", T.IntegerType()),
    T.StructField("community_area", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

# The ten positional columns of a landed incident text file (no landing time).
INCIDENT_TEXT = T.StructType(INCIDENT_REPORTS.fields[:10])

WEATHER_DAILY = T.StructType([
    T.StructField("weather_date", T.StringType()),
    T.StructField("prcp", T.DoubleType()),
    T.StructField("snow", T.DoubleType()),
    T.StructField("snwd", T.DoubleType()),
    T.StructField("tmax", T.DoubleType()),
    T.StructField("tmin", T.DoubleType()),
])

WEATHER_FORECAST = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("issued_at", T.TimestampNTZType()),
    *WEATHER_DAILY.fields,
])

PREDICT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("dow", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("tmax", T.StringType()),
    T.StructField("prcp", T.StringType()),
    T.StructField("snow", T.StringType()),
    T.StructField("snwd", T.StringType()),
])

CELL_VERSIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("store_table", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("version_ts", T.TimestampNTZType()),
    T.StructField("op", T.StringType()),
])

# Weather measures in the order the hourly table carries them.
MEASURES = ("tmax", "tmin", "prcp", "snow", "snwd")

# Weather measures in the order the enriched incident table carries them.
WEATHER_ORDER = ("prcp", "snow", "snwd", "tmax", "tmin")

# The model's nine features, in vector order.
FEATURES = ("hour", "day_of_week", "month", "is_weekend",
            "tmax", "tmin", "prcp", "snow", "snwd")

# A serving-store cell: the columns that identify it.
CELL_KEY = ("store_table", "row_key", "family", "qualifier")

LANDED_TABLES = {
    "incident_reports": INCIDENT_REPORTS,
    "weather_daily": WEATHER_DAILY,
    "weather_forecast": WEATHER_FORECAST,
    "predict_requests": PREDICT_REQUESTS,
    "cell_versions": CELL_VERSIONS,
}
