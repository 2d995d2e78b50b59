"""The incident-count forest: features, split, fit, evaluation and scoring.

The model predicts an hourly incident count from nine numbers: hour,
weekday, month, weekend flag and the day's five weather measures, unscaled
and unencoded. Training, scoring and tuning all run as Spark ML jobs; only
model metadata (nine importances, nine tuning results) reaches the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from hourcast.functions import scenario as S
from hourcast.functions.calendar import weekend_flag
from hourcast.schemas import FEATURES

LABEL = "crime_count"

# Forest settings of the production model.
NUM_TREES = 50
MAX_DEPTH = 10
# The forest estimator's default seed on the JVM, passed explicitly so that a
# Python-launched fit draws the same trees as a JVM-launched one.
FOREST_SEED = 235498149
SPLIT_SEED = 42
TRAIN_SHARE = 0.8

# Tuning grid for cross-validation.
TUNE_TREES = (20, 50, 100)
TUNE_DEPTHS = (5, 10, 15)
TUNE_FOLDS = 3
# A fit grows this many trees, or more while trees times levels times rows stay
# within the steps. Then the rows for each of its tasks, and the memory for node
# statistics that each task may use, as several fits run at a time.
TUNE_FIT_TREES = 10
TUNE_FIT_STEPS = 26_000_000
TUNE_TASK_ROWS = 250_000
TUNE_MEMORY_MB = 256

class IncompleteRowsError(ValueError):
    """Model input holds rows with a missing or NaN feature."""


def complete_rows(featured: DataFrame, on_missing: str = "drop") -> DataFrame:
    """Rows whose nine features are all present and not NaN.

    ``on_missing='drop'`` sets the other rows aside; ``on_missing='error'``
    raises instead when there is any.

    The check is one predicate over the feature array rather than nine
    conditions joined by AND: Spark would split those and push the ones on
    hour and weekday through the hourly aggregation into the incident scan,
    evaluating the time parsing again for every incident. As one predicate
    over both sides of the weather join it stays above the join and runs
    once per hourly row.
    """
    values = F.array(*[F.col(c).cast("double") for c in FEATURES])
    ok = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x))
    if on_missing == "error":
        if featured.where(~ok).limit(1).count():
            raise IncompleteRowsError("model input has rows with a missing or NaN feature")
    elif on_missing != "drop":
        raise ValueError(f"unknown on_missing {on_missing!r}")
    return featured.where(ok)


def feature_array(df: DataFrame) -> F.Column:
    return F.array(*[F.col(c).cast("double") for c in FEATURES])


def assemble_model_features(featured: DataFrame) -> DataFrame:
    """(day, features array<double>, label double) for complete rows."""
    rows = complete_rows(featured)
    return rows.select("day", feature_array(rows).alias("features"),
                       F.col(LABEL).cast("double").alias("label"))


def split_column(seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE,
                 key_columns=("day", *FEATURES)) -> F.Column:
    """'train' or 'test' for each row, from a seeded hash of the row.

    A 64-bit hash of the seed and the row's key columns, scaled to [0, 1),
    plays the part of a uniform draw. Unlike a sampler over partitions it
    gives the same split on every run and every partition layout.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_columns])
    u = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return F.when(u < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))


def split_train_test(rows: DataFrame, seed: int = SPLIT_SEED,
                     train_share: float = TRAIN_SHARE, method: str = "hash") -> DataFrame:
    """Add ``split``: about ``train_share`` of rows go to 'train', the rest to 'test'.

    ``method='hash'`` (the default) is stable across reruns and partition
    layouts. ``method='random'`` uses ``randomSplit``, whose parts depend on
    how the input is partitioned.
    """
    if method == "hash":
        return rows.withColumn("split", split_column(seed, train_share))
    if method == "random":
        train, test = rows.randomSplit([train_share, 1.0 - train_share], seed=seed)
        return (train.withColumn("split", F.lit("train"))
                .unionByName(test.withColumn("split", F.lit("test"))))
    raise ValueError(f"unknown split method {method!r}")


def md5_split_column(seed: int = SPLIT_SEED, train_percent: int = 80) -> F.Column:
    """Deterministic split by MD5 of ``seed_day_hour``; a (day, hour) shares a part.

    The first eight hex digits of the MD5 of the text ``<seed>_<yyyy-MM-dd>_<hour>``,
    read as an integer, modulo 100, below ``train_percent`` means train.
    """
    text = F.concat_ws("_", F.lit(str(seed)), F.date_format("day", "yyyy-MM-dd"),
                       F.col("hour").cast("int").cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.when(F.pmod(h, F.lit(100)) < train_percent, F.lit("train")).otherwise(F.lit("test"))


def baseline_mean_rmse(model_rows: DataFrame, seed: int = SPLIT_SEED,
                       train_percent: int = 80) -> DataFrame:
    """Error of predicting the training mean, under the MD5 split.

    One row: train_rows, test_rows, train_mean, baseline_rmse (NULL when a
    part is empty). Two aggregations: the train mean, then the test error.
    """
    split = model_rows.withColumn("split", md5_split_column(seed, train_percent))
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tr = split.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                       F.count_if(F.col("split") == "test").alias("test_rows"),
                       F.avg(F.when(F.col("split") == "train", F.col(LABEL))).alias("train_mean")
                       ).first()
        mean = tr.train_mean
        sq = F.pow(F.col(LABEL) - F.lit(mean), 2) if mean is not None else F.lit(None)
        err = (split.where(F.col("split") == "test").agg(F.avg(sq).alias("mse")).first().mse)
    finally:
        split.unpersist()
    rmse = (err ** 0.5) if (err is not None and mean is not None) else None
    schema = T.StructType([
        T.StructField("train_rows", T.LongType()), T.StructField("test_rows", T.LongType()),
        T.StructField("train_mean", T.DoubleType()), T.StructField("baseline_rmse", T.DoubleType())])
    return model_rows.sparkSession.createDataFrame(
        [(tr.train_rows, tr.test_rows, mean, rmse)], schema)


def forest_pipeline(num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                    seed: int = FOREST_SEED) -> Pipeline:
    """Feature assembler and regression forest with default settings otherwise.

    Defaults kept: variance impurity, 32 bins, bootstrap, one third of the
    features per split. ``maxMemoryInMB`` and node-id caching only change how
    many passes over the data training takes, not the trees.
    """
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestRegressor(
        featuresCol="features", labelCol=LABEL, predictionCol="prediction",
        numTrees=num_trees, maxDepth=max_depth, seed=seed,
        maxMemoryInMB=1024, cacheNodeIds=True)
    return Pipeline(stages=[assembler, forest])


def forest_stage(model: PipelineModel) -> RandomForestRegressionModel:
    """The fitted forest of a pipeline; raises if there is none."""
    for stage in model.stages:
        if isinstance(stage, RandomForestRegressionModel):
            return stage
    raise RuntimeError("the fitted pipeline has no random forest stage")


def fit_count_model(train: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                    seed: int = FOREST_SEED) -> PipelineModel:
    """Fit the forest on complete hourly rows with calendar features."""
    return forest_pipeline(num_trees, max_depth, seed).fit(train)


def rmse(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> float | None:
    return scored.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))).first()[0]


def holdout_rmse(model: PipelineModel, test: DataFrame, train_mean: float | None) -> DataFrame:
    """One row: test_rows, the forest's RMSE and the training-mean RMSE."""
    scored = model.transform(test)
    mean = F.lit(train_mean).cast("double")
    row = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col("prediction"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col(LABEL) - mean, 2))).alias("baseline_rmse"))
    return row


def score_history(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Every complete hourly row with the forest's prediction beside its count."""
    return model.transform(rows).select(
        "day", "hour", "crime_count", "prediction", "tmax", "tmin", "prcp", "snow", "snwd")


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Nine rows: each feature's normalized impurity importance."""
    forest = forest_stage(model)
    values = [float(v) for v in forest.featureImportances.toArray()]
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame(list(zip(FEATURES, values)), schema)


def score_grid(model: PipelineModel, grid: DataFrame) -> DataFrame:
    """Every scenario with its prediction; month and weekend flag dropped."""
    return model.transform(grid).select(
        "hour", "day_of_week", "tmax", "tmin", "prcp", "snow", "snwd", "prediction")


def request_features(valid_requests: DataFrame, month: int = S.SCENARIO_MONTH,
                     tmin_offset: float = S.TMIN_OFFSET) -> DataFrame:
    """Model features of typed requests, set as the grid sets them."""
    return valid_requests.select(
        "request_id",
        F.col("hour_n").alias("hour"),
        F.col("dow_n").alias("day_of_week"),
        F.lit(month).alias("month"),
        weekend_flag(F.col("dow_n")).alias("is_weekend"),
        F.col("tmax_n").alias("tmax"),
        (F.col("tmax_n") - F.lit(tmin_offset)).alias("tmin"),
        F.col("prcp_n").alias("prcp"),
        F.col("snow_n").alias("snow"),
        F.col("snwd_n").alias("snwd"))


def score_requests(model: PipelineModel, typed_requests: DataFrame) -> DataFrame:
    """Forest predictions for valid, in-range requests at their exact values."""
    valid = typed_requests.where(F.col("valid") & F.col("dow_n").between(1, 7)
                                 & F.col("hour_n").between(0, 23))
    return model.transform(request_features(valid)).select("request_id", "prediction")


def residuals_by_hour(scored: DataFrame) -> DataFrame:
    """Per hour: rows, mean count, mean residual and RMSE of the forest."""
    resid = F.col("crime_count") - F.col("prediction")
    return (scored.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg("crime_count").alias("mean_count"),
                 F.avg(resid).alias("mean_residual"),
                 F.sqrt(F.avg(F.pow(resid, 2))).alias("rmse")))


def cross_validate(rows: DataFrame, trees=TUNE_TREES, depths=TUNE_DEPTHS,
                   folds: int = TUNE_FOLDS, seed: int = SPLIT_SEED,
                   parallelism: int = 12) -> DataFrame:
    """Mean k-fold RMSE of each (trees, depth) setting, ranked (1 = best).

    Every setting is fitted on the same folds; ties share the smaller rank.
    The trees of a forest don't depend on each other, so a large forest is
    grown as several smaller ones with seeds of their own, and predicts the mean
    over all its trees. ``parallelism`` of them are fitted at a time, the
    deepest first. Each leaves its predictions in the checkpoint folder, so
    that the driver never holds a whole large forest.

    In each pass of a fit every task sends figures for all growing nodes, so a
    fit has no more tasks than its rows need. Rows that are alike lie together:
    they fall into the same nodes, whose figures are then at hand.
    """
    spark = rows.sparkSession
    fold = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(folds))
    data = rows.withColumn("_fold", fold).checkpoint(eager=True)
    size = data.count()
    data = (data.repartition(1 + size // TUNE_TASK_ROWS).sortWithinPartitions(*FEATURES)
            .withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True))

    def predict(fit: tuple[int, int, int, int, int]) -> DataFrame:
        """Held-out rows with the sum of the predictions of some of a forest's trees."""
        depth, num_trees, part, share, shares = fit
        grown = (num_trees + share) // shares
        pipeline = forest_pipeline(grown, depth, FOREST_SEED + 1000 * share)
        pipeline.getStages()[1].setMaxMemoryInMB(TUNE_MEMORY_MB)
        model = pipeline.fit(data.where(F.col("_fold") != part))
        return model.transform(data.where(F.col("_fold") == part)).select(
            F.lit(num_trees).alias("num_trees"), F.lit(depth).alias("max_depth"), "_fold", "_row", LABEL,
            (F.col("prediction") * grown).alias("total")).checkpoint(eager=True)

    def fits_of(num_trees: int, depth: int) -> int:
        return math.ceil(num_trees / max(TUNE_FIT_TREES, TUNE_FIT_STEPS // max(depth * size, 1)))

    fits = sorted(((d, t, part, share, fits_of(t, d)) for d in depths for t in trees for part in range(folds)
                   for share in range(fits_of(t, d))), reverse=True)
    with ThreadPoolExecutor(parallelism) as pool:
        parts = list(pool.map(inheritable_thread_target(spark)(predict), fits))
    scored = (reduce(DataFrame.union, parts).groupBy("num_trees", "max_depth", "_fold", "_row", LABEL)
              .agg((F.sum("total") / F.col("num_trees")).alias("prediction")))
    errors = (scored.groupBy("num_trees", "max_depth", "_fold")
              .agg(F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col("prediction"), 2))).alias("rmse"))
              .drop("_fold").collect())
    schema = T.StructType([T.StructField("num_trees", T.IntegerType()),
                           T.StructField("max_depth", T.IntegerType()),
                           T.StructField("rmse", T.DoubleType())])
    means = (spark.createDataFrame(errors, schema).groupBy("num_trees", "max_depth")
             .agg(F.avg("rmse").alias("mean_rmse")).coalesce(1))
    return means.withColumn("rank", F.rank().over(Window.orderBy("mean_rmse")).cast("int"))


BACKTEST_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("train_rows", T.LongType()), T.StructField("test_rows", T.LongType()),
    T.StructField("rmse", T.DoubleType()), T.StructField("baseline_rmse", T.DoubleType())])


def backtest(rows: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, parallelism: int = 4) -> DataFrame:
    """How well each year is forecast by a forest fitted on all rows before it.

    One row per year of ``rows`` but the earliest: the sizes of both parts, the
    forest's RMSE, and that of always predicting the mean of the training
    rows. ``parallelism`` forests are fitted at a time. The rows are bounded
    by the calendar, and only the year's figures reach the driver.
    """
    spark = rows.sparkSession
    kept = (rows.withColumn("year", F.year("day")).where(F.col("year").isNotNull())
            .repartition(spark.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK))

    def test_year(year: int) -> tuple[int, int, int, float, float]:
        earlier = kept.where(F.col("year") < year)
        known = earlier.agg(F.count(F.lit(1)).alias("rows"), F.avg(LABEL).alias("mean")).first()
        tested = holdout_rmse(fit_count_model(earlier, num_trees, max_depth), kept.where(F.col("year") == year), known.mean).first()
        return year, known.rows, tested.test_rows, tested.rmse, tested.baseline_rmse

    try:
        years = sorted(r.year for r in kept.select("year").distinct().collect())[1:]
        with ThreadPoolExecutor(parallelism) as pool:
            results = list(pool.map(inheritable_thread_target(spark)(test_year), years))
    finally:
        kept.unpersist()
    return spark.createDataFrame(results, BACKTEST_SCHEMA)


@dataclass
class ModelRun:
    """One fit of the forest and everything measured around it."""

    model: PipelineModel
    featured: DataFrame
    total_rows: int
    model_rows: int
    train_rows: int
    test_rows: int
    train_mean: float | None
    train_min: float | None
    train_max: float | None
    rmse: float | None
    baseline_rmse: float | None


def train(featured: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
          split_seed: int = SPLIT_SEED, forest_seed: int = FOREST_SEED) -> ModelRun:
    """Split, fit once and evaluate.

    The hourly rows are written once to the checkpoint folder (they are
    bounded by the calendar) and kept in the result, so counting, training
    and later scoring read them instead of recomputing the rollup.
    """
    featured = featured.checkpoint(eager=True)
    total = featured.count()
    # The hourly table is bounded by the calendar (hours x weather tuples),
    # not by incident volume; spreading it over every core keeps the many
    # passes of tree training parallel after adaptive execution has
    # coalesced the small aggregate into few partitions.
    parallelism = featured.sparkSession.sparkContext.defaultParallelism
    rows = (split_train_test(complete_rows(featured), split_seed)
            .repartition(parallelism)
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        stats = rows.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("split") == "train").alias("train"),
            F.avg(F.when(F.col("split") == "train", F.col(LABEL))).alias("mean"),
            F.min(F.when(F.col("split") == "train", F.col(LABEL))).alias("lo"),
            F.max(F.when(F.col("split") == "train", F.col(LABEL))).alias("hi")).first()
        train_df = rows.where(F.col("split") == "train")
        test_df = rows.where(F.col("split") == "test")
        model = fit_count_model(train_df, num_trees, max_depth, forest_seed)
        ev = holdout_rmse(model, test_df, stats.mean).first()
    finally:
        rows.unpersist()
    return ModelRun(model=model, featured=featured, total_rows=total, model_rows=stats.n, train_rows=stats.train,
                    test_rows=stats.n - stats.train, train_mean=stats.mean,
                    train_min=None if stats.lo is None else float(stats.lo),
                    train_max=None if stats.hi is None else float(stats.hi),
                    rmse=ev.rmse, baseline_rmse=ev.baseline_rmse)
