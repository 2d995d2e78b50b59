"""The forest: split, fit, evaluation, scoring and tuning."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from hourcast.operators import model as M
from hourcast.operators import profiles
from hourcast.plans import inputs, model_jobs
from hourcast.sources.tables import TableStore


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return model_jobs.fitted(spark, small_dir)


def test_training_summary(spark, small_dir, run):
    row = model_jobs.train_count_model_job(spark, small_dir).first()
    assert row.total_rows == inputs.hourly(spark, small_dir).count()
    assert row.model_rows == inputs.model_rows(spark, small_dir).count()
    assert row.train_rows + row.test_rows == row.model_rows
    assert abs(row.test_rows / row.model_rows - 0.2) <= 0.02
    assert math.isfinite(row.rmse) and row.rmse >= 0


def test_forest_has_its_settings(spark, small_dir, run):
    trees = model_jobs.fit_count_model(spark, small_dir, run).collect()
    assert len(trees) == 50
    assert all(1 <= t.depth <= 10 and t.num_nodes >= 3 for t in trees)


def test_published_importances(spark, tiny_dir, scratch):
    tables = TableStore(spark, scratch)
    cells = model_jobs.publish_feature_importances(spark, tiny_dir, tables).collect()
    assert len(cells) == 9 and abs(sum(c.value for c in cells) - 1) <= 1e-9
    stored = tables.read_snapshot("store")
    before = inputs.store_state(spark, tiny_dir)
    assert stored.where("row_key = 'model_v1' AND family = 'imp'").count() >= 9
    other = "store_table != 'importance'"
    assert stored.where(other).count() == before.where(other).count()


def test_training_sees_new_data_and_replaces_its_tables(spark, tiny_dir, scratch):
    folder, tables = f"{scratch}/landed", TableStore(spark, f"{scratch}/out")
    for name in ("incident_reports", "weather_daily"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    first = model_jobs.train_count_model_job(spark, folder, tables).first()
    rows = tables.read("hourly_scored").count()
    half = spark.read.parquet(f"{tiny_dir}/incident_reports.parquet").limit(600)
    half.write.mode("overwrite").parquet(f"{folder}/incident_reports.parquet")
    spark.catalog.refreshByPath(folder)
    second = model_jobs.train_count_model_job(spark, folder, tables).first()
    assert second.total_rows < first.total_rows
    assert rows == first.model_rows and tables.read("hourly_scored").count() == second.model_rows


def test_split_is_stable_and_near_share(spark, small_dir):
    a = model_jobs.split_train_test(spark, small_dir)
    b = model_jobs.split_train_test(spark, small_dir).repartition(5)
    n = a.count()
    test_share = a.where("split = 'test'").count() / n
    assert n >= 10_000 and abs(test_share - 0.2) <= 0.01
    assert a.exceptAll(b).count() == 0


def test_importances(spark, small_dir, run):
    rows = model_jobs.feature_importances(spark, small_dir, run).collect()
    assert [r.feature for r in rows] == ["hour", "day_of_week", "month", "is_weekend",
                                         "tmax", "tmin", "prcp", "snow", "snwd"]
    assert len(rows) == 9 and all(r.importance >= 0 for r in rows)
    assert abs(sum(r.importance for r in rows) - 1.0) <= 1e-9


def test_scores_stay_in_label_range(spark, small_dir, run):
    scored = model_jobs.score_hourly_history(spark, small_dir, run)
    lo, hi, n = scored.agg(F.min("prediction"), F.max("prediction"), F.count(F.lit(1))).first()
    assert n == inputs.model_rows(spark, small_dir).count()
    assert run.train_min <= lo and hi <= run.train_max
    again = model_jobs.score_hourly_history(spark, small_dir, run)
    assert scored.exceptAll(again).count() == 0
    grid = model_jobs.score_scenario_grid(spark, small_dir, run)
    glo, ghi, gn = grid.agg(F.min("prediction"), F.max("prediction"), F.count(F.lit(1))).first()
    assert gn == 8064 and run.train_min <= glo and ghi <= run.train_max
    reqs = model_jobs.score_requests_with_model(spark, small_dir, run)
    assert reqs.count() == reqs.select("request_id").distinct().count()
    rlo, rhi = reqs.agg(F.min("prediction"), F.max("prediction")).first()
    assert run.train_min <= rlo and rhi <= run.train_max


def test_holdout_and_residuals(spark, small_dir, run):
    h = model_jobs.holdout_rmse(spark, small_dir).first()
    assert h.test_rows == run.test_rows
    assert math.isfinite(h.rmse) and math.isfinite(h.baseline_rmse)
    res = model_jobs.residuals_by_hour(spark, small_dir).collect()
    assert sum(r.rows for r in res) == inputs.model_rows(spark, small_dir).count()
    assert all(math.isfinite(r.rmse) and math.isfinite(r.mean_residual) for r in res)


def _planted_hourly(spark, days: int = 240, seed: int = 5):
    """Made-up hourly rows whose count rises through the day (mean above 5)."""
    rng = random.Random(seed)
    start = dt.date(2021, 1, 1)
    rows = []
    for d in range(days):
        day = start + dt.timedelta(days=d)
        tmax = rng.uniform(-10, 35)
        for hour in range(24):
            count = 2 + hour // 2 + rng.randint(0, 2)
            rows.append((day, hour, count, tmax, tmax - 8, rng.choice([0.0, 3.0]), 0.0, 0.0))
    return spark.createDataFrame(rows, "day date, hour int, crime_count bigint, tmax double, "
                                       "tmin double, prcp double, snow double, snwd double")


def test_forest_learns_planted_signal(spark):
    featured = profiles.add_calendar_features(_planted_hourly(spark))
    run = M.train(featured, num_trees=20, max_depth=6)
    assert run.rmse < run.baseline_rmse
    imp = {r.feature: r.importance for r in M.feature_importances(spark, run.model).collect()}
    assert max(imp, key=imp.get) == "hour"


def test_missing_forest_stage_raises():
    from pyspark.ml import PipelineModel
    with pytest.raises(RuntimeError):
        M.forest_stage(PipelineModel(stages=[]))


def test_cross_validation_mechanics(spark):
    rows = M.complete_rows(profiles.add_calendar_features(_planted_hourly(spark, days=60)))
    out = M.cross_validate(rows, trees=(5, 10), depths=(3, 5), folds=3).collect()
    assert len(out) == 4
    assert sorted(r.rank for r in out)[0] == 1
    assert all(math.isfinite(r.mean_rmse) and r.mean_rmse > 0 for r in out)
    best = min(out, key=lambda r: r.mean_rmse)
    assert best.rank == 1


def test_cross_validation_grows_all_trees_of_a_large_forest_in_small_fits(spark, monkeypatch):
    rows = M.complete_rows(profiles.add_calendar_features(_planted_hourly(spark, days=40)))
    grown, whole = [], M.forest_pipeline

    def noted(num_trees, max_depth, seed=M.FOREST_SEED):
        grown.append((num_trees, seed))
        return whole(num_trees, max_depth, seed)

    monkeypatch.setattr(M, "forest_pipeline", noted)
    monkeypatch.setattr(M, "TUNE_FIT_STEPS", 0)  # as with many rows
    out = M.cross_validate(rows, trees=(25,), depths=(8,), folds=2).collect()
    assert sorted(n for n, _ in grown) == [8, 8, 8, 8, 9, 9] and len({seed for _, seed in grown}) == 3
    # The same folds, with each forest fitted whole.
    fold = F.pmod(F.xxhash64(F.lit(M.SPLIT_SEED), *rows.columns), F.lit(2))
    errors = [M.rmse(whole(25, 8).fit(rows.where(fold != part)).transform(rows.where(fold == part))) for part in range(2)]
    assert [r.mean_rmse for r in out] == [pytest.approx(sum(errors) / 2, rel=0.1)]


def test_random_split_method_is_complete(spark):
    rows = M.complete_rows(profiles.add_calendar_features(_planted_hourly(spark, days=30)))
    split = M.split_train_test(rows, method="random")
    assert split.count() == rows.count()
    assert split.drop("split").exceptAll(rows).count() == 0
    with pytest.raises(ValueError):
        M.split_train_test(rows, method="other")


def test_incomplete_rows_error_option(spark, scratch):
    # Made-up hourly rows, one with a missing high temperature.
    rows = [(dt.date(2024, 1, 5), 1, 3, 5.0, -2.0, 0.0, 0.0, 0.0),
            (dt.date(2024, 1, 6), 2, 1, None, -8.0, 2.5, 10.0, 20.0),
            (dt.date(2024, 1, 7), 3, 2, 0.0, -6.0, float("nan"), 0.0, 20.0)]
    hourly = spark.createDataFrame(rows, "day date, hour int, crime_count bigint, tmax double, "
                                         "tmin double, prcp double, snow double, snwd double")
    featured = profiles.add_calendar_features(hourly)
    assert M.complete_rows(featured).count() == 1
    with pytest.raises(M.IncompleteRowsError):
        M.complete_rows(featured, on_missing="error")


def test_a_backtest_learns_from_earlier_years_only(spark):
    """Each year has a level of its own, so a forest that saw the year itself would know it."""
    days = [dt.date(year, 1 + k % 12, 1 + k % 28) for year in (2001, 2002, 2004) for k in range(60)]
    rows = spark.createDataFrame([(d, k % 24, 1 + k % 7, d.month, 0, 1.0, 0.0, 0.0, 0.0, 0.0, {2001: 10, 2002: 20, 2004: 90}[d.year] + k % 3)
                                  for k, d in enumerate(days)], "day date, hour int, day_of_week int, month int, is_weekend int, tmax double, "
                                 "tmin double, prcp double, snow double, snwd double, crime_count long")
    found = {r.year: r for r in M.backtest(rows, num_trees=5, max_depth=4).collect()}
    assert {y: (r.train_rows, r.test_rows) for y, r in found.items()} == {2002: (60, 60), 2004: (120, 60)}
    assert 8 < found[2002].rmse < 12 and 68 < found[2004].rmse < 82
    labels = [r.crime_count for r in rows.where("year(day) = 2004").collect()]
    assert found[2004].baseline_rmse == pytest.approx((sum((v - 16) ** 2 for v in labels) / 60) ** 0.5)
    assert M.backtest(rows.limit(0)).collect() == []
