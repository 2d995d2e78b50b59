"""Streaming jobs: restarts from checkpoints give the batch results exactly."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from hourcast import streaming
from hourcast.operators import ingest, rollup
from hourcast.plans import inputs, model_jobs
from hourcast.sources.tables import TableStore
from hourcast.streaming.jobs import (CellStateStream, HourlyCountStream, IncidentIngestStream,
                                     PredictionRequestStream, ProfileStream)
from pyspark.sql import functions as F


def _land_in_chunks(src_file: str, folder: str, chunks: int, order: str | None):
    """Split a landed table into ``chunks`` files, in ``order`` when given."""
    table = pq.read_table(src_file)
    if order:
        table = table.sort_by(order)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // chunks)
    paths = []
    for i in range(chunks):
        part = table.slice(i * size, size)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, part))
    return paths


def _write(paths):
    for path, part in paths:
        pq.write_table(part, path)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_whole_table_streams_read_any_layout(spark, tiny_dir, scratch):
    for name in ("incident_reports", "cell_versions"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for folder in (tiny_dir, scratch):
        assert _same(streaming.stream_cell_state(spark, folder), inputs.store_state(spark, tiny_dir))
        assert _same(streaming.stream_incident_ingest(spark, folder), inputs.incidents(spark, tiny_dir))


def test_incident_streams_restart(spark, data_root, scratch):
    src = f"{data_root}/odd/incident_reports.parquet"
    landing = os.path.join(scratch, "landing")
    parts = _land_in_chunks(src, landing, 6, "landed_at")
    _write(parts[:3])
    tables = TableStore(spark, os.path.join(scratch, "out"))
    ingest = IncidentIngestStream(spark, landing, tables, max_files_per_trigger=1)
    counts = HourlyCountStream(spark, landing, tables, max_files_per_trigger=2)
    ingest.run_to_end()
    counts.run_to_end()
    _write(parts[3:])
    ingest.run_to_end()
    counts.run_to_end()
    ingest.run_to_end()
    expected = inputs.incidents(spark, f"{data_root}/odd")
    assert _same(ingest.table(), expected)
    batch_counts = (expected.where(F.col("crime_ts").isNotNull())
                    .groupBy(F.to_date("crime_ts").alias("day"), F.hour("crime_ts").alias("hour"))
                    .agg(F.count(F.lit(1)).alias("crime_count")))
    assert _same(counts.table(), batch_counts)


def test_cell_state_stream_restart(spark, data_root, scratch):
    src = f"{data_root}/odd/cell_versions.parquet"
    landing = os.path.join(scratch, "landing")
    parts = _land_in_chunks(src, landing, 5, None)
    _write(parts[:2])
    job = CellStateStream(spark, landing, TableStore(spark, os.path.join(scratch, "out")),
                          max_files_per_trigger=1)
    job.run_to_end()
    _write(parts[2:])
    job.run_to_end()
    assert _same(job.table(), inputs.store_state(spark, f"{data_root}/odd"))


def test_profile_stream_restarts_and_late_incidents_move_the_means(spark, data_root, scratch):
    d = f"{data_root}/odd"
    landing = os.path.join(scratch, "landing")
    # The latest records land first, so that most of the later ones change hours that were published.
    parts = _land_in_chunks(f"{d}/incident_reports.parquet", landing, 6, [("landed_at", "descending")])
    tables = TableStore(spark, os.path.join(scratch, "out"))
    before = inputs.store_state(spark, d)
    job = lambda files: ProfileStream(spark, landing, tables, inputs.weather(spark, d), before, max_files_per_trigger=files)
    _write(parts[:2])
    job(1).run_to_end()
    incidents = spark.read.parquet(landing)
    rolled = lambda raw: rollup.hourly_counts(ingest.normalize_incidents(raw), inputs.weather(spark, d))
    assert _same(job(1).table(), model_jobs.profile_cells(rolled(incidents)))
    _write(parts[2:])
    job(3).run_to_end()
    job(1).run_to_end()
    expected = model_jobs.profile_cells(inputs.hourly(spark, d))
    assert _same(job(1).table(), expected)
    live = tables.read_snapshot("store")
    others = lambda state: state.join(expected.selectExpr("'profile' AS store_table", "row_key", "family", "qualifier"),
                                      ["store_table", "row_key", "family", "qualifier"], "left_anti")
    assert _same(others(live), others(before).select(*live.columns))


def test_predictions_published_while_requests_stream_answer_the_later_ones(spark, data_root, scratch):
    d = f"{data_root}/odd"
    landing, log = os.path.join(scratch, "landing"), os.path.join(scratch, "log")
    requests = _land_in_chunks(f"{d}/predict_requests.parquet", landing, 2, "requested_at")
    writes = _land_in_chunks(f"{d}/cell_versions.parquet", log, 2, "version_ts")
    tables = TableStore(spark, os.path.join(scratch, "out"))
    job = PredictionRequestStream(spark, landing, tables, lambda: spark.read.parquet(log))
    _write(requests[:1] + writes[:1])
    query = job.writer().trigger(processingTime="1 second").start()
    try:
        query.processAllAvailable()
        first = job.table().count()
        _write(writes[1:])
        _write(requests[1:])
        query.processAllAvailable()
    finally:
        query.stop()
    whole = PredictionRequestStream(spark, landing, TableStore(spark, os.path.join(scratch, "again")), spark.read.parquet(log))
    whole.run_to_end()
    late = lambda answers: answers.where(F.col("requested_at") > F.lit(requests[0][1]["requested_at"][-1].as_py()))
    assert 0 < first < job.table().count()
    assert _same(late(job.table()), late(whole.table()))
