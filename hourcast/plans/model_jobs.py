"""The model stage: train once, evaluate, score and publish.

:func:`train_model_stage` fits the forest once and writes the model and its
three tables into a store, where later jobs find them by name. The other
functions take such a finished run, or fit one of their own from the tables as
they are now.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.operators import count_ranges, forecast, model_checks, scenarios, store
from hourcast.operators import model as M
from hourcast.operators import requests as R
from hourcast.operators.profiles import add_calendar_features, hourly_profile
from hourcast.plans import ingest_jobs, inputs
from hourcast.schemas import MEASURES
from hourcast.sources import landed
from hourcast.sources.tables import TableStore
from hourcast.functions.timeparse import ntz_literal


def fitted(spark: SparkSession, data_dir: str, num_trees: int = M.NUM_TREES,
           max_depth: int = M.MAX_DEPTH) -> M.ModelRun:
    """A forest fitted on the current tables of ``data_dir``."""
    return M.train(inputs.featured(spark, data_dir), num_trees, max_depth)


# What a run keeps about itself beside its model.
FIGURES = T.StructType([
    *(T.StructField(name, T.LongType()) for name in ("total_rows", "model_rows", "train_rows", "test_rows")),
    *(T.StructField(name, T.DoubleType()) for name in ("train_mean", "train_min", "train_max", "rmse", "baseline_rmse")),
])


def saved_run(spark: SparkSession, data_dir: str, tables: TableStore) -> M.ModelRun:
    """The run that :func:`train_model_stage` left in ``tables``, to score the tables as they are now without fitting."""
    return M.ModelRun(model=PipelineModel.load(tables.path("model")), featured=inputs.featured(spark, data_dir),
                      **tables.read("training_run").first().asDict())


@dataclass
class ModelStageResult:
    run: M.ModelRun
    summary: DataFrame
    hourly_scored: DataFrame
    feature_importances: DataFrame
    scored_grid: DataFrame


def train_model_stage(spark: SparkSession, data_dir: str,
                      tables: TableStore | None = None) -> ModelStageResult:
    """Fit once; write ``model``, ``training_run``, ``hourly_scored``, ``feature_importances`` and ``scored_grid``.

    All are replaced on every run.
    """
    tables = tables if tables is not None else TableStore.fresh(spark, "train_count_model_job")
    run = fitted(spark, data_dir)
    M.forest_stage(run.model)
    run.model.write().overwrite().save(tables.path("model"))
    scored = tables.overwrite(M.score_history(run.model, M.complete_rows(run.featured)),
                              "hourly_scored")
    importances = tables.overwrite(M.feature_importances(spark, run.model), "feature_importances")
    grid = tables.overwrite(M.score_grid(run.model, scenarios.build_scenario_grid(spark)),
                            "scored_grid")
    figures = tables.overwrite(spark.createDataFrame([tuple(getattr(run, f.name) for f in FIGURES)], FIGURES), "training_run")
    summary = figures.select("total_rows", "model_rows", "train_rows", "test_rows", "rmse")
    return ModelStageResult(run, summary, scored, importances, grid)


def train_count_model_job(spark: SparkSession, data_dir: str, tables: TableStore | None = None) -> DataFrame:
    """One row: table sizes, split sizes and the held-out RMSE. The model and its tables go to ``tables``."""
    return train_model_stage(spark, data_dir, tables).summary


def fit_count_model(spark: SparkSession, data_dir: str, run: M.ModelRun | None = None) -> DataFrame:
    """The fitted forest, one row per tree: node count and depth."""
    forest = M.forest_stage((run or fitted(spark, data_dir)).model)
    schema = T.StructType([T.StructField("tree", T.IntegerType()),
                           T.StructField("num_nodes", T.IntegerType()),
                           T.StructField("depth", T.IntegerType()),
                           T.StructField("weight", T.DoubleType())])
    rows = [(i, t.numNodes, t.depth, float(w))
            for i, (t, w) in enumerate(zip(forest.trees, forest.treeWeights))]
    return spark.createDataFrame(rows, schema)


def split_train_test(spark: SparkSession, data_dir: str, tables: TableStore | None = None) -> DataFrame:
    """Model rows with their part, 'train' or 'test'; replaces table ``split_counts``, the size of each part."""
    tables = tables or TableStore.fresh(spark, "split_train_test")
    featured = inputs.featured(spark, data_dir).checkpoint(eager=True)
    rows = M.split_train_test(M.complete_rows(featured))
    parts = rows.agg(F.count(F.lit(1)).alias("model_rows"), F.count_if(F.col("split") == "train").alias("train_rows"),
                     F.count_if(F.col("split") == "test").alias("test_rows"))
    tables.overwrite(parts.withColumn("total_rows", F.lit(featured.count())), "split_counts")
    return rows.select("day", M.feature_array(rows).alias("features"),
                       F.col(M.LABEL).cast("double").alias("label"), "split")


def holdout_rmse(spark: SparkSession, data_dir: str, run: M.ModelRun | None = None) -> DataFrame:
    """One row: test rows, forest RMSE and training-mean RMSE."""
    run = run or fitted(spark, data_dir)
    schema = T.StructType([T.StructField("test_rows", T.LongType()),
                           T.StructField("rmse", T.DoubleType()),
                           T.StructField("baseline_rmse", T.DoubleType())])
    return spark.createDataFrame([(run.test_rows, run.rmse, run.baseline_rmse)], schema)


def score_hourly_history(spark: SparkSession, data_dir: str, run: M.ModelRun | None = None,
                         tables: TableStore | None = None) -> DataFrame:
    """Every complete hourly row with the forest's prediction; replaces table ``hourly_scored``."""
    run, tables = run or fitted(spark, data_dir), tables or TableStore.fresh(spark, "score_hourly_history")
    return tables.overwrite(M.score_history(run.model, M.complete_rows(run.featured)), "hourly_scored")


def feature_importances(spark: SparkSession, data_dir: str, run: M.ModelRun | None = None,
                        tables: TableStore | None = None) -> DataFrame:
    """The share of each feature in the forest; replaces table ``feature_importances``."""
    run, tables = run or fitted(spark, data_dir), tables or TableStore.fresh(spark, "feature_importances")
    return tables.overwrite(M.feature_importances(spark, run.model).coalesce(1), "feature_importances")


def score_scenario_grid(spark: SparkSession, data_dir: str, run: M.ModelRun | None = None,
                        tables: TableStore | None = None) -> DataFrame:
    """The forest's prediction for every what-if scenario; replaces table ``scored_grid``."""
    run, tables = run or fitted(spark, data_dir), tables or TableStore.fresh(spark, "score_scenario_grid")
    return tables.overwrite(M.score_grid(run.model, scenarios.build_scenario_grid(spark)), "scored_grid")


def residuals_by_hour(spark: SparkSession, data_dir: str, run: M.ModelRun | None = None) -> DataFrame:
    return M.residuals_by_hour(score_hourly_history(spark, data_dir, run))


def score_requests_with_model(spark: SparkSession, data_dir: str, run: M.ModelRun | None = None) -> DataFrame:
    """Forest predictions at each valid request's own values (no snapping)."""
    typed = R.type_requests(R.distinct_requests(inputs.requests(spark, data_dir)))
    return M.score_requests((run or fitted(spark, data_dir)).model, typed)


def forecast_next_week(spark: SparkSession, data_dir: str, run: M.ModelRun | None = None) -> DataFrame:
    """Predicted incidents for every hour of the seven days after the last forecast was issued."""
    return forecast.forecast_next_week((run or fitted(spark, data_dir)).model,
                                       landed.weather_forecast(spark, data_dir))


def cross_validate_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine forest settings ranked by three-fold cross-validated RMSE."""
    return M.cross_validate(inputs.model_rows(spark, data_dir))


def _fitted_part(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Model rows, written once, as the training and the test part that a day and hour always belongs to."""
    rows = rows.withColumn("split", M.md5_split_column()).checkpoint(eager=True)
    rows = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return rows.where("split = 'train'").drop("split"), rows.where("split = 'test'").drop("split")


def permutation_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the forest's error on unseen hours grows without each feature."""
    train, test = _fitted_part(inputs.model_rows(spark, data_dir))
    return model_checks.permutation_importances(M.fit_count_model(train), test)


def predict_count_ranges(spark: SparkSession, data_dir: str, tables: TableStore | None = None) -> DataFrame:
    """Unseen hours with the range that four in five counts should fall into.

    Replaces table ``week_ranges``, the ranges of the coming week's hours.
    """
    tables = tables or TableStore.fresh(spark, "predict_count_ranges")
    train, test = _fitted_part(inputs.model_rows(spark, data_dir))
    forest = count_ranges.fit_ranges(train)
    week = M.complete_rows(add_calendar_features(forecast.coming_hours(landed.weather_forecast(spark, data_dir))))
    tables.overwrite(forest.ranges(week).select("day", "hour", "low", "high"), "week_ranges")
    return forest.ranges(test).select("day", "hour", *MEASURES, "crime_count", "low", "high")


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's error by how many days ahead the weather was forecast, on the days after the first forecast."""
    forecasts = landed.weather_forecast(spark, data_dir)
    start = forecasts.agg(F.to_date(F.min("issued_at"))).first()[0]
    rows = inputs.model_rows(spark, data_dir).checkpoint(eager=True)
    rows = rows.repartition(spark.sparkContext.defaultParallelism)
    return model_checks.error_by_lead(M.fit_count_model(rows.where(F.col("day") <= F.lit(start))),
                                      rows.where(F.col("day") > F.lit(start)), forecasts)


def _save_live(tables: TableStore, model: PipelineModel, train_rows: int) -> None:
    """Keep a model in a folder of its own and make it the live one; earlier ones stay for jobs that use them."""
    path = tables.path(f"models/{uuid.uuid4().hex}")
    model.save(path)
    tables.write_version(tables.spark.createDataFrame([(path, train_rows)], "path string, train_rows long"), "live_model")


def live_model(tables: TableStore) -> tuple[PipelineModel, int]:
    """The live model, loaded, and the number of rows it was fitted on."""
    live = tables.read_snapshot("live_model").first()
    return PipelineModel.load(live.path), live.train_rows


def promote_better_model(spark: SparkSession, data_dir: str, tables: TableStore | None = None) -> DataFrame:
    """Refit on all years before the latest one; the new forest goes live if it predicts that year better.

    One row for the 'current' live model and one for the 'candidate'. Without
    a live model in ``tables``, one is fitted on the years up to the last but
    two. Replaces table ``scored_grid`` with the live model's predictions.
    """
    tables = tables or TableStore.fresh(spark, "promote_better_model")
    rows = inputs.model_rows(spark, data_dir).withColumn("year", F.year("day")).checkpoint(eager=True)
    rows = rows.repartition(spark.sparkContext.defaultParallelism)
    latest = rows.agg(F.max("year")).first()[0]

    def fit_before(year: int) -> tuple[PipelineModel, int]:
        earlier = rows.where(F.col("year") < year)
        size = earlier.count()
        if not size:
            raise ValueError(f"no model rows before {year} to fit a forest on")
        return M.fit_count_model(earlier), size

    if not tables.commits("live_model"):
        _save_live(tables, *fit_before((latest or 0) - 1))
    models = {"current": live_model(tables), "candidate": fit_before(latest)}
    test = rows.where(F.col("year") == latest)
    errors = {name: M.rmse(model.transform(test)) for name, (model, _) in models.items()}
    better = errors["candidate"] < errors["current"]
    if better:
        _save_live(tables, *models["candidate"])
    tables.overwrite(M.score_grid(live_model(tables)[0], scenarios.build_scenario_grid(spark)), "scored_grid")
    size = test.count()
    return spark.createDataFrame([(name, models[name][1], size, errors[name], (name == "candidate") == better) for name in models],
                                 "model string, train_rows long, test_rows long, rmse double, live boolean")


def backtest_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's error on each year, fitted on all earlier years."""
    return M.backtest(inputs.model_rows(spark, data_dir))


# Publishing ------------------------------------------------------------------

# The one row of the profile table: the means over the whole city.
PROFILE_KEY = "ALL"


def profile_cells(hourly: DataFrame, row_key: str = PROFILE_KEY) -> DataFrame:
    """One ``count`` cell per hour with rows: the unrounded mean count."""
    prof = hourly_profile(hourly)
    return prof.select(F.lit(row_key).alias("row_key"), F.lit("count").alias("family"),
                       F.col("hour").cast("string").alias("qualifier"),
                       F.col("avg_crime_count").alias("value"))


def importance_cells(importances: DataFrame, row_key: str = "model_v1") -> DataFrame:
    return importances.select(F.lit(row_key).alias("row_key"), F.lit("imp").alias("family"),
                              F.col("feature").alias("qualifier"),
                              F.col("importance").alias("value"))


# Cells of one published scenario: the prediction and the scenario fields.
PREDICTION_QUALIFIERS = ("y_hat", "hour", "day_of_week", "tmax", "prcp", "snow", "snwd")


def prediction_rows(scored_grid: DataFrame) -> DataFrame:
    """The published predictions as a typed table keyed by row key.

    Columns: row_key, y_hat, hour, day_of_week, tmax, prcp, snow, snwd (the
    grid's tmin is not kept: it follows from tmax).
    """
    return scored_grid.select(scenarios.grid_key(scored_grid).alias("row_key"),
                              F.col("prediction").alias("y_hat"), "hour", "day_of_week",
                              "tmax", "prcp", "snow", "snwd")


def prediction_cells(scored_grid: DataFrame) -> DataFrame:
    """Seven ``pred`` cells per scenario under its grid row key (tmin not stored)."""
    keyed = prediction_rows(scored_grid)
    stack = ", ".join(f"'{q}', CAST({q} AS DOUBLE)" for q in PREDICTION_QUALIFIERS)
    return keyed.selectExpr(
        "row_key", "'pred' AS family",
        f"stack({len(PREDICTION_QUALIFIERS)}, {stack}) AS (qualifier, value)")


def saved_run_cells(tables: TableStore) -> DataFrame:
    """All cells to publish from the saved tables ``hourly``, ``feature_importances`` and ``scored_grid``."""
    parts = {"profile": profile_cells(tables.read("hourly")),
             "importance": importance_cells(tables.read("feature_importances")),
             "predictor": prediction_cells(tables.read("scored_grid"))}
    named = [cells.select(F.lit(name).alias("store_table"), "*") for name, cells in parts.items()]
    return reduce(DataFrame.unionByName, named)


def publish(spark: SparkSession, tables: TableStore, existing: DataFrame, cells: DataFrame,
            store_table: str | None, version_ts: dt.datetime, token: str) -> DataFrame:
    """Upsert ``cells`` into the store snapshot as a new committed version.

    The store is the latest committed ``store`` snapshot of ``tables``, or
    ``existing`` when there is none yet. The cells go to ``store_table``, or
    to their own ``store_table`` column when it is None. All get one new
    write number, above every existing one. ``token`` names this publish:
    repeating a publish with the same token changes nothing. ``existing`` is
    computed once, as it may come from a long log of writes.
    """
    commits = tables.commits("store")
    if any(t == token for _, t in commits):
        return tables.read_snapshot("store")
    if commits:
        existing = tables.read_snapshot("store", commits[-1][0])
    else:
        existing = existing.checkpoint(eager=True)
    top_seq = existing.agg(F.max("seq")).first()[0] or 0
    table = F.col("store_table") if store_table is None else F.lit(store_table)
    updates = cells.select(
        table.alias("store_table"), "row_key", "family", "qualifier",
        F.lit("put").alias("op"), "value",
        ntz_literal(version_ts).alias("version_ts"),
        F.lit(top_seq + 1).cast("bigint").alias("seq"))
    tables.write_version(store.upsert_cells(existing, updates), "store", token=token,
                         commits=commits)
    return tables.read_snapshot("store")


def publish_time() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def publish_hourly_profile(spark: SparkSession, data_dir: str,
                           tables: TableStore | None = None) -> DataFrame:
    """Publish the per-hour means into the store's ``profile`` table."""
    tables = tables if tables is not None else TableStore.fresh(spark, "publish_hourly_profile")
    cells = profile_cells(inputs.hourly(spark, data_dir)).checkpoint(eager=True)
    when = publish_time()
    publish(spark, tables, inputs.store_state(spark, data_dir), cells, "profile",
            when, token=f"profile-{uuid.uuid4().hex}")
    return cells


def publish_feature_importances(spark: SparkSession, data_dir: str,
                                tables: TableStore | None = None) -> DataFrame:
    """Publish the forest's importances into the store's ``importance`` table."""
    tables = tables if tables is not None else TableStore.fresh(spark, "publish_feature_importances")
    cells = importance_cells(feature_importances(spark, data_dir))
    when = publish_time()
    publish(spark, tables, inputs.store_state(spark, data_dir), cells, "importance",
            when, token=f"importance-{uuid.uuid4().hex}")
    return cells


def publish_scenario_predictions(spark: SparkSession, data_dir: str,
                                 tables: TableStore | None = None) -> DataFrame:
    """Publish every scored scenario into the store's ``predictor`` table."""
    tables = tables if tables is not None else TableStore.fresh(spark, "publish_scenario_predictions")
    cells = prediction_cells(score_scenario_grid(spark, data_dir))
    when = publish_time()
    publish(spark, tables, inputs.store_state(spark, data_dir), cells, "predictor",
            when, token=f"predictor-{uuid.uuid4().hex}")
    return cells


def publish_model_run(spark: SparkSession, data_dir: str, tables: TableStore | None = None) -> DataFrame:
    """Publish a finished run from its saved tables into all three serving tables; nothing is fitted or scored.

    ``tables`` holds the run. Without it, the hourly table and a run are made first.
    """
    if tables is None:
        tables = TableStore.fresh(spark, "publish_model_run")
        ingest_jobs.build_hourly_rollup(spark, data_dir, tables)
        train_model_stage(spark, data_dir, tables)
    cells = saved_run_cells(tables).checkpoint(eager=True)
    publish(spark, tables, inputs.store_state(spark, data_dir), cells, None, publish_time(),
            token=f"run-{uuid.uuid4().hex}")
    return cells
