"""Jobs that land, normalize and roll up incidents and weather into tables.

Each job writes through a :class:`TableStore`. Without one, a fresh folder
under the session's shared checkpoint folder is used, so repeated runs never
collide.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import ingest, rollup
from hourcast.operators.joins import join_small
from hourcast.operators.weather_repair import repair_weather
from hourcast.plans import inputs
from hourcast.sources import landed
from hourcast.sources.tables import COMPACTED_THROUGH, TableStore
from hourcast.functions.timeparse import ntz_literal


def _store(spark: SparkSession, store: TableStore | None, job: str) -> TableStore:
    return store if store is not None else TableStore.fresh(spark, job)


def ingest_incidents(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Normalize landed incident records into the new table ``incidents``."""
    store = _store(spark, store, "ingest_incidents")
    return store.create(inputs.incidents(spark, data_dir), "incidents")


def ingest_weather(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Normalize landed weather records into the new table ``weather``."""
    store = _store(spark, store, "ingest_weather")
    return store.create(inputs.weather(spark, data_dir), "weather")


def build_hourly_rollup(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the hourly table from the normalized incidents and weather."""
    store = _store(spark, store, "build_hourly_rollup")
    return store.create(inputs.hourly(spark, data_dir), "hourly")


def build_hourly_from_text(spark: SparkSession, incident_path: str, weather_path: str,
                           store: TableStore | None = None, line_breaks: bool = False) -> DataFrame:
    """Write the tables ``incidents``, ``weather`` and ``hourly`` from folders of landed text.

    With ``line_breaks`` quoted fields may hold line breaks, and a file is read by a single task.
    """
    store = _store(spark, store, "build_hourly_from_text")
    incidents = store.create(
        ingest.normalize_incidents(landed.scan_incident_text(spark, incident_path, line_breaks=line_breaks)), "incidents")
    weather = store.create(
        ingest.normalize_weather(landed.scan_weather_text(spark, weather_path, line_breaks=line_breaks)), "weather")
    return store.create(rollup.hourly_counts(incidents, weather), "hourly")


def enrich_incidents_with_weather(spark: SparkSession, data_dir: str,
                                  store: TableStore | None = None) -> DataFrame:
    """Write every incident paired with its day's weather rows."""
    store = _store(spark, store, "enrich_incidents_with_weather")
    enriched = rollup.enrich_with_weather(inputs.incidents(spark, data_dir), inputs.weather(spark, data_dir))
    return store.create(enriched, "incidents_with_weather")


def repair_weather_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """One weather row for each day, short gaps filled, as table ``weather_repaired``; the landed weather stays."""
    store = _store(spark, store, "repair_weather_history")
    return store.create(repair_weather(inputs.weather(spark, data_dir)), "weather_repaired")


@dataclass
class QuarantineResult:
    accepted: DataFrame
    quarantined: DataFrame
    accepted_rows: int
    quarantined_rows: int


def quarantine_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> QuarantineResult:
    """Route unusable landed rows to ``quarantine`` and the rest to ``incidents``."""
    store = _store(spark, store, "quarantine_bad_incidents")
    accepted, quarantined = ingest.split_quarantine(landed.incident_reports(spark, data_dir))
    acc = store.create(accepted, "incidents")
    quar = store.create(quarantined, "quarantine")
    return QuarantineResult(acc, quar, acc.count(), quar.count())


def quarantine_bad_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined rows, with the first failed check as the reason."""
    return quarantine_job(spark, data_dir).quarantined


# Incremental ingest ---------------------------------------------------------

def _mark_text(moment: dt.datetime) -> str:
    return moment.isoformat(sep=" ")


class IncrementalIngest:
    """Appends newly landed incident rows run after run, by landing time.

    Each run takes the rows landed after the last committed high-water mark
    and up to its own cutoff, normalizes them, writes them as an uncommitted
    batch and then commits the cutoff as the new mark. A stopped run leaves
    only an uncommitted batch, which readers ignore and the rerun replaces;
    a cutoff at or before the mark does nothing.
    """

    TABLE = "incidents"

    def __init__(self, store: TableStore, source: DataFrame):
        self.store = store
        self.source = source

    def high_water_mark(self) -> str | None:
        tokens = self.store.data_tokens(self.TABLE)
        return max(tokens, default=None)

    def run(self, cutoff: dt.datetime) -> int:
        token = _mark_text(cutoff)
        commits = self.store.commits(self.TABLE)
        mark = max((t for _, t in commits if not t.startswith(COMPACTED_THROUGH)), default=None)
        if mark is not None and token <= mark:
            return 0
        rows = self.source.where(F.col("landed_at") <= ntz_literal(cutoff))
        if mark is not None:
            rows = rows.where(F.col("landed_at") > ntz_literal(mark))
        self.store.write_version(ingest.normalize_incidents(rows), self.TABLE, token=token,
                                 commits=commits)
        return 1

    def table(self) -> DataFrame:
        empty = ingest.normalize_incidents(self.source).schema
        return self.store.read_appended(self.TABLE, schema=empty)

    def compact(self) -> int | None:
        """Fold the runs appended so far into one version of the table."""
        return self.store.compact(self.TABLE)


def landing_cutoffs(source: DataFrame, runs: int) -> list[dt.datetime]:
    """``runs`` cutoffs over the landing times, the last one the latest landing."""
    probs = [i / runs for i in range(1, runs)]
    row = source.agg(F.percentile_approx("landed_at", probs, 10000).alias("q"),
                     F.max("landed_at").alias("hi")).first()
    if row.hi is None:
        return []
    cuts = sorted(set([*(row.q or []), row.hi]))
    return cuts


def incremental_incident_ingest(spark: SparkSession, data_dir: str, runs: int = 4,
                                store: TableStore | None = None) -> DataFrame:
    """Ingest the whole landed table in ``runs`` incremental runs; return the table."""
    store = _store(spark, store, "incremental_incident_ingest")
    source = landed.incident_reports(spark, data_dir)
    job = IncrementalIngest(store, source)
    for cutoff in landing_cutoffs(source, runs):
        job.run(cutoff)
    return job.table()


# Incremental rollup refresh --------------------------------------------------

class HourlyRefresh:
    """Keeps the hourly table current as incidents land, one day at a time.

    Two snapshot tables are kept: ``day_hour_counts``, incident rows per
    (event day, hour), which only grows by addition, and ``hourly``. A
    refresh scans only the rows landed since the last committed mark, adds
    their counts, finds their days (a NULL time is one special day), and
    recomputes every hourly row of those days from the updated counts of all
    rows landed so far and the current weather. The new ``hourly`` snapshot
    holds the untouched days of the previous one plus the recomputed days;
    readers see either the old or the new snapshot, never a day half
    replaced. Both snapshots are bounded by the calendar (days x 24 hours x
    weather tuples), so a refresh costs the new rows plus the snapshots, not
    the whole history.
    """

    TABLE = "hourly"
    COUNTS = "day_hour_counts"

    def __init__(self, store: TableStore, source: DataFrame, weather: DataFrame):
        self.store = store
        self.source = source
        self.weather = weather

    def _hourly_schema(self):
        return rollup.hourly_counts(ingest.normalize_incidents(self.source), self.weather).schema

    def _counts_schema(self):
        return rollup.incidents_by_day_hour(ingest.normalize_incidents(self.source)).schema

    def table(self) -> DataFrame:
        return self.store.read_snapshot(self.TABLE, schema=self._hourly_schema())

    def counts(self) -> DataFrame:
        return self.store.read_snapshot(self.COUNTS, schema=self._counts_schema())

    def refresh(self, cutoff: dt.datetime) -> int:
        token = _mark_text(cutoff)
        commits = self.store.commits(self.TABLE)
        mark = max((t for _, t in commits), default=None)
        if mark is not None and token <= mark:
            return 0
        new = self.source.where(F.col("landed_at") <= ntz_literal(cutoff))
        if mark is not None:
            new = new.where(F.col("landed_at") > ntz_literal(mark))
        # The new rows' counts (at most days x 24 rows) are used three times;
        # writing them to the checkpoint folder scans the new rows once.
        delta = rollup.incidents_by_day_hour(ingest.normalize_incidents(new)).checkpoint(eager=True)
        count_commits = self.store.commits(self.COUNTS)
        done = [v for v, t in count_commits if t == token]
        if done:
            counts_version = done[0]
        else:
            previous_counts = (self.store.read_snapshot(self.COUNTS, count_commits[-1][0])
                               if count_commits else
                               self.store.spark.createDataFrame([], self._counts_schema()))
            counts_version = self.store.write_version(
                rollup.add_counts(previous_counts, delta), self.COUNTS, token=token,
                commits=count_commits)
        touched = delta.select(F.col("day").alias("t_day")).distinct()
        counts = self.store.read_snapshot(self.COUNTS, counts_version)
        affected = join_small(counts, touched, counts["day"].eqNullSafe(F.col("t_day")), "left_semi",
                              bound=delta)
        recomputed = rollup.hourly_from_counts(affected, self.weather)
        previous = (self.store.read_snapshot(self.TABLE, commits[-1][0]) if commits else
                    self.store.spark.createDataFrame([], self._hourly_schema()))
        kept = join_small(previous, touched, previous["day"].eqNullSafe(F.col("t_day")), "left_anti",
                          bound=delta)
        self.store.write_version(kept.unionByName(recomputed), self.TABLE, token=token,
                                 commits=commits)
        return 1


def refresh_hourly_rollup_incremental(spark: SparkSession, data_dir: str, runs: int = 4,
                                      store: TableStore | None = None) -> DataFrame:
    """Refresh the hourly table over ``runs`` landing cutoffs; return the result."""
    store = _store(spark, store, "refresh_hourly_rollup_incremental")
    source = landed.incident_reports(spark, data_dir)
    job = HourlyRefresh(store, source, inputs.weather(spark, data_dir))
    for cutoff in landing_cutoffs(source, runs):
        job.refresh(cutoff)
    return job.table()
