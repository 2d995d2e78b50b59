"""Incremental ingest and rollup refresh: stops, reruns and final equality."""

from __future__ import annotations

import pytest

from hourcast.plans import ingest_jobs, inputs
from hourcast.sources import landed
from hourcast.sources.tables import TableStore


class Crash(RuntimeError):
    pass


class CrashingStore(TableStore):
    """Writes a version's data, then stops before committing it."""

    def write_version(self, df, name, token=None, commits=None):
        commits = self.commits(name) if commits is None else commits
        version = (max(v for v, _ in commits) + 1) if commits else 1
        df.write.mode("overwrite").parquet(self._version_path(name, version))
        raise Crash("stopped before commit")


class CrashingOnStore(TableStore):
    """Commits other tables normally but stops before committing ``hourly``."""

    def write_version(self, df, name, token=None, commits=None):
        if name != "hourly":
            return super().write_version(df, name, token, commits)
        commits = self.commits(name) if commits is None else commits
        version = (max(v for v, _ in commits) + 1) if commits else 1
        df.write.mode("overwrite").parquet(self._version_path(name, version))
        raise Crash("stopped between the counts and the hourly commit")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_ingest_survives_a_stop(spark, tiny_dir, scratch):
    source = landed.incident_reports(spark, tiny_dir)
    cuts = ingest_jobs.landing_cutoffs(source, 4)
    assert len(cuts) == 4
    good = TableStore(spark, scratch)
    job = ingest_jobs.IncrementalIngest(good, source)
    job.run(cuts[0])
    with pytest.raises(Crash):
        ingest_jobs.IncrementalIngest(CrashingStore(spark, scratch), source).run(cuts[1])
    # The stopped run left no visible rows.
    assert job.table().count() == source.where(source.landed_at <= cuts[0]).count()
    for c in cuts[1:]:
        job.run(c)
    assert job.run(cuts[-1]) == 0
    assert _same(job.table(), inputs.incidents(spark, tiny_dir))


def test_hourly_refresh_equals_full_rollup(spark, tiny_dir, scratch):
    source = landed.incident_reports(spark, tiny_dir)
    weather = inputs.weather(spark, tiny_dir)
    cuts = ingest_jobs.landing_cutoffs(source, 3)
    job = ingest_jobs.HourlyRefresh(TableStore(spark, scratch), source, weather)
    job.refresh(cuts[0])
    with pytest.raises(Crash):
        ingest_jobs.HourlyRefresh(CrashingStore(spark, scratch), source, weather).refresh(cuts[1])
    with pytest.raises(Crash):
        ingest_jobs.HourlyRefresh(CrashingOnStore(spark, scratch), source, weather).refresh(cuts[1])
    for c in cuts[1:]:
        job.refresh(c)
    before = job.table()
    assert job.refresh(cuts[-1]) == 0
    assert _same(job.table(), before)
    assert _same(job.table(), inputs.hourly(spark, tiny_dir))


def test_create_fails_when_table_exists(spark, tiny_dir, scratch):
    store = TableStore(spark, scratch)
    ingest_jobs.ingest_weather(spark, tiny_dir, store)
    with pytest.raises(Exception):
        ingest_jobs.ingest_weather(spark, tiny_dir, store)


def test_quarantine_accounts_for_every_row(spark, data_root, scratch):
    result = ingest_jobs.quarantine_job(spark, f"{data_root}/odd", TableStore(spark, scratch))
    total = landed.incident_reports(spark, f"{data_root}/odd").count()
    assert result.accepted_rows + result.quarantined_rows == total
    assert set(r.reason for r in result.quarantined.select("reason").distinct().collect()) <= {
        "unparseable_time", "bad_district", "zero_location"}


def test_compaction_keeps_rows_and_the_mark(spark, tiny_dir, scratch):
    source = landed.incident_reports(spark, tiny_dir)
    cuts = ingest_jobs.landing_cutoffs(source, 4)
    store = TableStore(spark, scratch)
    job = ingest_jobs.IncrementalIngest(store, source)
    for c in cuts[:3]:
        job.run(c)
    mark = job.high_water_mark()
    compacted = job.compact()
    assert job.compact() == compacted
    assert job.high_water_mark() == mark
    assert job.run(cuts[2]) == 0
    job.run(cuts[3])
    assert _same(job.table(), inputs.incidents(spark, tiny_dir))
    assert len(job.table().inputFiles()) <= len(
        store.read_snapshot("incidents", compacted).inputFiles()) + 8


def test_an_earlier_cutoff_never_lands_rows_twice(spark, tiny_dir, scratch):
    source = landed.incident_reports(spark, tiny_dir)
    cuts = ingest_jobs.landing_cutoffs(source, 3)
    ingest = ingest_jobs.IncrementalIngest(TableStore(spark, f"{scratch}/a"), source)
    hourly = ingest_jobs.HourlyRefresh(TableStore(spark, f"{scratch}/b"), source, inputs.weather(spark, tiny_dir))
    for cut in (cuts[1], cuts[0], cuts[2]):
        ingest.run(cut)
        hourly.refresh(cut)
        ingest.compact()
    assert _same(ingest.table(), inputs.incidents(spark, tiny_dir))
    assert _same(hourly.table(), inputs.hourly(spark, tiny_dir))
