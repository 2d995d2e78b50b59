"""Publishing into the store, the full refresh, and store round trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from hourcast.operators import store
from hourcast.plans import analytics, inputs, model_jobs, serving
from hourcast.sources.tables import TableStore


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cells_to_map_round_trip(spark, data_root):
    d = f"{data_root}/odd"
    maps = serving.cells_to_map(spark, d)
    assert maps.count() == maps.select("store_table", "row_key").distinct().count()
    back = maps.select("store_table", "row_key", F.explode("cells").alias("name", "value"))
    state = inputs.store_state(spark, d).select(
        "store_table", "row_key", F.concat_ws(":", "family", "qualifier").alias("name"), "value")
    assert _same(back, state)


def test_publish_predictions_cover_the_grid(spark, tiny_dir, scratch):
    tables = TableStore(spark, scratch)
    cells = model_jobs.publish_scenario_predictions(spark, tiny_dir, tables)
    assert cells.count() == 8064 * 7
    per_key = cells.groupBy("row_key").agg(F.countDistinct("qualifier").alias("n"))
    assert per_key.count() == 8064 and per_key.where("n != 7").count() == 0
    state = tables.read_snapshot("store")
    live = state.where("store_table = 'predictor' AND family = 'pred' AND qualifier = 'y_hat'")
    assert live.select("row_key").distinct().count() >= 8064


def test_publish_profile_upserts_and_keeps_other_cells(spark, tiny_dir, scratch):
    tables = TableStore(spark, scratch)
    cells = model_jobs.publish_hourly_profile(spark, tiny_dir, tables)
    before = inputs.store_state(spark, tiny_dir)
    after = tables.read_snapshot("store")
    published = after.where("store_table = 'profile' AND row_key = 'ALL' AND family = 'count'")
    # Every published cell is live; other cells under the row (such as a
    # zero-padded qualifier) are kept.
    assert cells.exceptAll(published.select("row_key", "family", "qualifier", "value")).count() == 0
    untouched = before.join(cells.withColumn("store_table", F.lit("profile")),
                            ["store_table", "row_key", "family", "qualifier"], "left_anti")
    assert _same(after.join(untouched.select("store_table", "row_key", "family", "qualifier"),
                            ["store_table", "row_key", "family", "qualifier"], "left_semi"),
                 untouched)
    # The answer read back from the store is the rollup's profile.
    answer = store.answer_hourly_profile(after).withColumnRenamed("count", "avg_crime_count")
    assert _same(answer, analytics.mean_incidents_by_hour(spark, tiny_dir))


def test_equal_request_features_score_equally(spark, small_dir):
    scored = model_jobs.score_requests_with_model(spark, small_dir)
    typed = serving.normalize_prediction_requests(spark, small_dir)
    joined = scored.join(typed, "request_id")
    spread = (joined.groupBy("dow_n", "hour_n", "tmax_n", "prcp_n", "snow_n", "snwd_n")
              .agg(F.countDistinct("prediction").alias("n")))
    assert spread.where("n > 1").count() == 0


def test_republishing_builds_on_the_store(spark, tiny_dir, scratch):
    import datetime as dt
    from hourcast.plans.model_jobs import publish, profile_cells
    tables = TableStore(spark, scratch)
    base = inputs.store_state(spark, tiny_dir)
    cells = profile_cells(inputs.hourly(spark, tiny_dir))
    t1 = dt.datetime(2030, 1, 1)
    first = publish(spark, tables, base, cells, "profile", t1, token="p1")
    again = publish(spark, tables, base, cells, "profile", t1, token="p1")
    assert _same(first, again)
    doubled = cells.withColumn("value", F.col("value") * 2)
    second = publish(spark, tables, base, doubled, "profile", t1 + dt.timedelta(days=1), token="p2")
    got = second.where("store_table = 'profile' AND row_key = 'ALL' AND family = 'count'")
    assert doubled.exceptAll(got.select("row_key", "family", "qualifier", "value")).count() == 0
    assert second.count() == first.count()


def test_publishing_reads_the_write_log_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        read.add(1)
        return value

    cell = "store_table string, row_key string, family string, qualifier string, value double"
    log = spark.createDataFrame([("profile", "ALL", "count", str(i), float(i)) for i in range(24)], cell).select(
        "store_table", "row_key", "family", "qualifier", counted("value").alias("value"),
        F.lit("2025-01-01").cast("timestamp_ntz").alias("version_ts"), F.col("qualifier").cast("bigint").alias("seq"))
    existing = log.groupBy("store_table", "row_key", "family", "qualifier").agg(
        F.max("value").alias("value"), F.max("version_ts").alias("version_ts"), F.max(F.col("seq") + F.col("value").cast("bigint")).alias("seq"))
    cells = spark.createDataFrame([("ALL", "count", "7", 70.0)], "row_key string, family string, qualifier string, value double")
    after = model_jobs.publish(spark, TableStore(spark, scratch), existing, cells, "profile", model_jobs.publish_time(), "a")
    found = {r.qualifier: (r.value, r.seq) for r in after.collect()}
    assert found == {str(i): (float(i), 2 * i) for i in range(24)} | {"7": (70.0, 47)}
    assert read.value == 24
