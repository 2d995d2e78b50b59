"""What the forest's accuracy depends on: its features, and how far ahead the weather is known."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.timeparse import parse_iso_day
from hourcast.operators.joins import join_small
from hourcast.operators.model import LABEL, complete_rows, rmse
from hourcast.schemas import FEATURES, MEASURES

EXCHANGES = 5
EXCHANGED_TOGETHER = 2000


def exchanged(rows: DataFrame, times: int = EXCHANGES) -> DataFrame:
    """Each row ``times`` times, numbered by ``exchange``, with the features of a random other row as ``other``.

    Every row lends its features exactly once in each exchange. Rows are dealt
    to random groups, anew for each exchange, and paired within them by two
    random orders, so no task has to order all rows.
    """
    groups = max(1, rows.count() // EXCHANGED_TOGETHER)
    draw = lambda salt: F.xxhash64("exchange", F.lit(salt), "day", *FEATURES)
    dealt = (rows.withColumn("exchange", F.explode(F.sequence(F.lit(1), F.lit(times))))
             .withColumn("_group", F.pmod(draw("group"), F.lit(groups))))
    place = lambda salt: F.row_number().over(Window.partitionBy("exchange", "_group").orderBy(draw(salt), LABEL))
    lent = dealt.select("exchange", "_group", place("lend").alias("_place"), F.struct(*FEATURES).alias("other"))
    return dealt.withColumn("_place", place("take")).join(lent, ["exchange", "_group", "_place"]).drop("_group", "_place")


def permutation_importances(model: PipelineModel, test: DataFrame, times: int = EXCHANGES) -> DataFrame:
    """(feature, rmse, error_increase): how much worse the forest gets when one feature's values are exchanged at random.

    ``rmse`` is the error on ``test`` as it is; the increase is the mean over
    ``times`` exchanges. The label and the other features stay in place. All
    exchanges of all features are scored in one pass.
    """
    error = rmse(model.transform(test))
    features = F.explode(F.array(*map(F.lit, FEATURES)))
    varied = exchanged(test, times).withColumn("feature", features)
    varied = varied.withColumns({f: F.when(F.col("feature") == f, F.col("other")[f]).otherwise(F.col(f)) for f in FEATURES})
    errors = (model.transform(varied).groupBy("feature", "exchange")
              .agg(F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col("prediction"), 2))).alias("error")))
    return errors.groupBy("feature").agg(F.lit(error).alias("rmse"), (F.avg("error") - F.lit(error)).alias("error_increase"))


def forecasts_by_lead(forecasts: DataFrame) -> DataFrame:
    """Each day's newest forecast at each number of days ahead, one at least; unusable where a measure is missing."""
    newest = (forecasts.withColumn("day", parse_iso_day(F.col("weather_date")))
              .withColumn("lead_days", F.datediff("day", F.to_date("issued_at"))).where(F.col("lead_days") >= 1)
              .groupBy("day", "lead_days").agg(F.max(F.struct("issued_at", "forecast_id", *MEASURES)).alias("newest")))
    measures = F.array(*(F.col("newest")[m] for m in MEASURES))
    return (newest.where(F.forall(measures, lambda m: m.isNotNull() & ~F.isnan(m)))
            .select("day", "lead_days", F.struct(*(F.col("newest")[m].alias(m) for m in MEASURES)).alias("forecast")))


def error_by_lead(model: PipelineModel, test: DataFrame, forecasts: DataFrame) -> DataFrame:
    """(lead_days, test_rows, tmax_error, rmse, observed_rmse): the forest's error with forecast and with observed weather."""
    observed = model.transform(complete_rows(test)).select("day", *FEATURES, LABEL, F.col("prediction").alias("observed_prediction"))
    known = join_small(observed, forecasts_by_lead(forecasts), "day", "inner", bound=forecasts)
    known = known.withColumn("tmax_error", F.abs(F.col("forecast.tmax") - F.col("tmax")))
    scored = model.transform(known.withColumns({m: F.col("forecast")[m] for m in MEASURES}))
    error = lambda prediction: F.sqrt(F.avg(F.pow(F.col(LABEL) - F.col(prediction), 2)))
    return (scored.groupBy("lead_days").agg(F.count(F.lit(1)).alias("test_rows"), F.avg("tmax_error").alias("tmax_error"),
                                            error("prediction").alias("rmse"), error("observed_prediction").alias("observed_rmse")))
