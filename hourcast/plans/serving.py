"""Reports and answers over the serving store and the dashboard requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import requests as R
from hourcast.operators import scenarios, store
from hourcast.operators.joins import join_small
from hourcast.plans import inputs
from hourcast.sources.tables import TableStore
from hourcast.functions.timeparse import ntz_literal

# The audit moment used by the as-of and upsert reports.
AUDIT_MOMENT = dt.datetime(2025, 7, 1)


def latest_cell_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.store_state(spark, data_dir)


def cell_state_as_of(spark: SparkSession, data_dir: str, moment: dt.datetime = AUDIT_MOMENT) -> DataFrame:
    return store.cell_state_as_of(inputs.cell_log(spark, data_dir), moment)


def cell_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.cell_version_history(inputs.cell_log(spark, data_dir))


def cells_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.cells_to_map(inputs.store_state(spark, data_dir))


def upsert_cells(spark: SparkSession, data_dir: str, moment: dt.datetime = AUDIT_MOMENT,
                 tables: TableStore | None = None) -> DataFrame:
    """Replay republishing: the snapshot before ``moment`` plus the writes after.

    The snapshot and the merged result are separate committed versions, so
    the merge never overwrites the snapshot it reads.
    """
    tables = tables if tables is not None else TableStore.fresh(spark, "upsert_cells")
    log = inputs.cell_log(spark, data_dir)
    before = F.col("version_ts") < ntz_literal(moment)
    tables.write_version(store.latest_cell_state(log.where(before)), "store", token="base")
    existing = tables.read_snapshot("store")
    updates = store.winning_writes(log.where(~before))
    tables.write_version(store.upsert_cells(existing, updates), "store", token="merged")
    return tables.read_snapshot("store")


def answer_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.answer_hourly_profile(inputs.store_state(spark, data_dir))


def answer_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.answer_feature_importance(inputs.store_state(spark, data_dir))


def normalize_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.normalize_prediction_requests(inputs.requests(spark, data_dir))


def _answers_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = R.type_requests(R.distinct_requests(inputs.requests(spark, data_dir)))
    return R.answer_requests(typed, inputs.store_state(spark, data_dir))


def answer_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _answers_with_time(spark, data_dir).select(*R.ANSWER_COLUMNS)


def request_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.request_status_daily(_answers_with_time(spark, data_dir))


def popular_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.popular_scenarios(_answers_with_time(spark, data_dir))


def snap_to_grid_law_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid in-range requests whose key is not a grid key; expected empty."""
    return R.off_grid_requests(normalize_prediction_requests(spark, data_dir),
                               scenarios.grid_keys(spark))


def lookup_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live predictor cell under the keys the requests ask for."""
    return store.lookup_rows(inputs.store_state(spark, data_dir),
                             normalize_prediction_requests(spark, data_dir), "predictor")


def check_predictor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid keys missing from the store, off-grid keys, and keys without y_hat."""
    expected = scenarios.grid_keys(spark).withColumn("expected", F.lit(True))
    live = (inputs.store_state(spark, data_dir).where(F.col("store_table") == "predictor")
            .groupBy("row_key")
            .agg(F.count(F.lit(1)).alias("live_cells"),
                 F.max((F.col("family") == "pred") & (F.col("qualifier") == "y_hat")).alias("has_y_hat")))
    both = expected.join(live, "row_key", "full_outer")
    status = (F.when(F.col("expected").isNotNull() & F.col("live_cells").isNull(), F.lit("missing"))
              .when(F.col("expected").isNull(), F.lit("off_grid"))
              .when(~F.col("has_y_hat"), F.lit("no_y_hat")))
    return (both.select("row_key", status.alias("status"),
                        F.coalesce(F.col("live_cells"), F.lit(0)).cast("bigint").alias("live_cells"))
            .where(F.col("status").isNotNull()))


def prediction_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published prediction beside the observed mean for every shared key."""
    observed = scenarios.incidents_by_weather_scenario(inputs.model_rows(spark, data_dir))
    published = store.predictor_values(inputs.store_state(spark, data_dir))
    return (join_small(observed, published, "row_key", "inner")
            .select("row_key", "rows", "mean_count", "y_hat",
                    (F.col("y_hat") - F.col("mean_count")).alias("error")))
