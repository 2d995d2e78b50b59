"""The coming week's predictions, and publishing a saved run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hourcast.operators.forecast import coming_hours
from hourcast.plans import ingest_jobs, model_jobs
from hourcast.schemas import WEATHER_FORECAST
from hourcast.sources.tables import TableStore


def test_the_newest_forecast_of_a_day_counts(spark):
    issued = dt.datetime(2023, 12, 30, 18)
    rows = [(1, issued, "2023-12-31", 0.0, 0.0, 0.0, 1.0, -1.0),
            (3, issued, "2023-12-31", 0.0, 0.0, 0.0, 3.0, None),
            (2, issued, " 2023-12-31 ", 0.0, 0.0, 0.0, 2.0, -1.0),
            (9, issued - dt.timedelta(days=1), "2023-12-31", 0.0, 0.0, 0.0, 9.0, -1.0),
            (4, issued, "no date", 0.0, 0.0, 0.0, 4.0, -1.0),
            (5, issued, "2024-01-07", 0.0, 0.0, 0.0, 5.0, -1.0)]
    hours = coming_hours(spark.createDataFrame(rows + rows, WEATHER_FORECAST)).collect()
    assert len(hours) == len({(r.day, r.hour) for r in hours}) == 168
    assert {r.day for r in hours} == {dt.date(2023, 12, 31) + dt.timedelta(days=i) for i in range(7)}
    assert {(r.tmax, r.tmin) for r in hours if r.day.year == 2023} == {(3.0, None)}
    assert {r.tmax for r in hours if r.day.year == 2024} == {None}
    assert coming_hours(spark.createDataFrame([], WEATHER_FORECAST)).isEmpty()


def test_a_run_is_saved_forecast_from_and_published(spark, tiny_dir, scratch):
    tables = TableStore(spark, scratch)
    ingest_jobs.build_hourly_rollup(spark, tiny_dir, tables)
    run = model_jobs.train_model_stage(spark, tiny_dir, tables).run

    week = model_jobs.forecast_next_week(spark, tiny_dir, run).collect()
    assert len(week) == 168
    for r in week:
        measures = (r.tmax, r.tmin, r.prcp, r.snow, r.snwd)
        assert (r.prediction is None) == any(m is None or m != m for m in measures)
        assert r.prediction is None or run.train_min <= r.prediction <= run.train_max

    saved = model_jobs.saved_run(spark, tiny_dir, tables)
    assert model_jobs.forecast_next_week(spark, tiny_dir, saved).exceptAll(spark.createDataFrame(week)).isEmpty()
    assert (saved.train_max, saved.rmse, saved.total_rows) == (run.train_max, run.rmse, run.total_rows)

    cells = model_jobs.publish_model_run(spark, tiny_dir, tables)
    sizes = {r.store_table: r["count"] for r in cells.groupBy("store_table").count().collect()}
    assert sizes == {"profile": tables.read("hourly").where("hour IS NOT NULL").select("hour").distinct().count(),
                     "importance": 9, "predictor": 7 * 8064}
    saved = tables.read("scored_grid").select(F.col("prediction").alias("value"))
    published = cells.where("qualifier = 'y_hat'").select("value")
    assert published.exceptAll(saved).isEmpty() and saved.exceptAll(published).isEmpty()
    again = model_jobs.publish_model_run(spark, tiny_dir, tables)
    live = tables.read_snapshot("store").select(*cells.columns)
    assert again.exceptAll(cells).isEmpty() and cells.exceptAll(live).isEmpty()
