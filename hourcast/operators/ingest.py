"""Normalizing, validating and deduplicating landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.text import clean_key
from hourcast.functions.timeparse import parse_event_time, parse_iso_day

INCIDENT_COLUMNS = ("case_number", "crime_ts", "block", "primary_type", "arrest",
                    "district", "ward", "community_area", "latitude", "longitude",
                    "landed_at")

# Valid police district codes.
DISTRICT_RANGE = (1, 25)


def normalize_incidents(raw: DataFrame) -> DataFrame:
    """Parse ``crime_date`` into ``crime_ts``; every other column passes through.

    One output row per input row: repeated, corrected and bad rows are kept,
    text is not trimmed, codes and locations are not range-checked. The
    landing time is carried along when the input has it.
    """
    cols = [c for c in INCIDENT_COLUMNS if c in raw.columns or c == "crime_ts"]
    return raw.select(*[
        parse_event_time(F.col("crime_date")).alias("crime_ts") if c == "crime_ts" else F.col(c)
        for c in cols
    ])


def normalize_weather(raw: DataFrame) -> DataFrame:
    """Parse ``weather_date`` into ``weather_day``; measures pass through."""
    return raw.select(
        parse_iso_day(F.col("weather_date")).alias("weather_day"),
        "prcp", "snow", "snwd", "tmax", "tmin",
    )


def quarantine_reason(raw: DataFrame) -> DataFrame:
    """Add ``crime_ts`` and the first failed check as ``reason`` (NULL if none).

    Checks, in order: the event time parses; a present district lies in
    1-25; the location is not exactly (0.0, 0.0). NULL fields do not fail.
    """
    ts = parse_event_time(F.col("crime_date"))
    lo, hi = DISTRICT_RANGE
    reason = (
        F.when(ts.isNull(), F.lit("unparseable_time"))
        .when(F.col("district").isNotNull() & ~F.col("district").between(lo, hi),
              F.lit("bad_district"))
        .when((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0),
              F.lit("zero_location"))
    )
    return raw.withColumn("reason", reason)


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted incidents, quarantined raw rows with reason)."""
    judged = quarantine_reason(raw)
    accepted = normalize_incidents(judged.where(F.col("reason").isNull()).drop("reason"))
    quarantined = judged.where(F.col("reason").isNotNull()).select(
        "case_number", "crime_date", "landed_at", "reason")
    return accepted, quarantined


def dedupe_incidents(raw: DataFrame) -> DataFrame:
    """One current record per case: the latest landed row of each case key.

    The case key is the trimmed, upper-cased case number. ``max`` over a
    struct led by ``landed_at`` picks the latest row with a partial
    (map-side) aggregation, so a case landed many times never gathers its
    rows in one task; rows tied on ``landed_at`` are settled by the remaining
    fields, so the choice is deterministic.
    """
    rest = [c for c in raw.columns if c not in ("case_number", "landed_at")]
    latest = (raw.withColumn("case_key", clean_key("case_number"))
              .groupBy("case_key")
              .agg(F.max(F.struct("landed_at", *rest)).alias("r")))
    flat = latest.select(F.col("case_key").alias("case_number"), "r.*")
    return normalize_incidents(flat)


def case_corrections(raw: DataFrame) -> DataFrame:
    """Cases landed more than once, with how many distinct records they have.

    Records are compared with ``case_number`` replaced by the case key and
    every other column as landed (NULL equal to NULL).
    """
    keyed = raw.withColumn("case_number", clean_key("case_number"))
    record = F.struct(*[F.col(c) for c in keyed.columns])
    return (keyed.groupBy("case_number")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(record).alias("distinct_records"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at"))
            .where(F.col("rows") > 1))
