"""The serving store, rebuilt from its log of cell writes.

The store is a versioned wide-column table: a cell is (store_table, row_key,
family, qualifier), each write is a put with a value or a delete, and the
live value of a cell is its winning write, the one with the greatest
``version_ts`` and, among equal times, the greatest ``seq``. A log row is
identified by its ``seq``; rows with equal ``seq`` are repeats of one write.

Winners are found with ``max`` over a struct led by (version_ts, seq), a
partial aggregation, so a cell written very often is reduced on the map side
and never gathered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from hourcast.operators.joins import join_small
from hourcast.schemas import CELL_KEY
from hourcast.functions.timeparse import ntz_literal

STATE_COLUMNS = (*CELL_KEY, "value", "version_ts", "seq")


def distinct_writes(log: DataFrame) -> DataFrame:
    """The log with repeated writes (equal ``seq``) counted once."""
    return log.dropDuplicates(["seq"])


def winning_writes(log: DataFrame) -> DataFrame:
    """Per cell, its winning write: put or delete, with value, time and seq."""
    w = F.max(F.struct("version_ts", "seq", "op", "value")).alias("w")
    return (log.groupBy(*CELL_KEY).agg(w)
            .select(*CELL_KEY, "w.op", "w.value", "w.version_ts", "w.seq"))


def live_cells(winners: DataFrame) -> DataFrame:
    """Cells whose winning write is a put, in the state layout."""
    return winners.where(F.col("op") == "put").select(*STATE_COLUMNS)


def latest_cell_state(log: DataFrame) -> DataFrame:
    """The current store: the live winning version of every cell."""
    return live_cells(winning_writes(log))


def cell_state_as_of(log: DataFrame, moment: dt.datetime) -> DataFrame:
    """The store as it stood just before ``moment`` (writes strictly before)."""
    return latest_cell_state(log.where(F.col("version_ts") < ntz_literal(moment)))


def cell_version_history(log: DataFrame, keep: int = 3) -> DataFrame:
    """The ``keep`` most recent writes of every cell, puts and deletes alike.

    The rank filter lets Spark cut each cell to ``keep`` writes within every
    partition before shuffling by cell.
    """
    order = Window.partitionBy(*CELL_KEY).orderBy(F.desc("version_ts"), F.desc("seq"))
    return (distinct_writes(log)
            .withColumn("version_rank", F.row_number().over(order))
            .where(F.col("version_rank") <= keep)
            .select(*CELL_KEY, "version_rank", "op",
                    F.when(F.col("op") == "put", F.col("value")).alias("value"),
                    "version_ts", "seq"))


class DuplicateUpdateError(ValueError):
    """An update batch holds more than one write for one cell."""


def check_unique_updates(updates: DataFrame) -> None:
    dupes = updates.groupBy(*CELL_KEY).count().where(F.col("count") > 1).limit(1).collect()
    if dupes:
        raise DuplicateUpdateError(f"updates hold several writes for cell {tuple(dupes[0])[:4]}")


def upsert_cells(existing: DataFrame, updates: DataFrame, validate: bool = True) -> DataFrame:
    """Merge one batch of cell writes into a store snapshot.

    ``existing`` is live state; ``updates`` has one write per cell with an
    ``op``. Cells without an update survive unchanged, puts replace or add,
    deletes remove. Applying the same updates twice gives the same result.
    """
    if validate:
        check_unique_updates(updates)
    untouched = existing.join(updates.select(*CELL_KEY), list(CELL_KEY), "left_anti")
    return untouched.select(*STATE_COLUMNS).unionByName(live_cells(updates))


def cells_to_map(state: DataFrame) -> DataFrame:
    """One row per store row: a map from ``family:qualifier`` to value."""
    name = F.concat(F.col("family"), F.lit(":"), F.col("qualifier"))
    return (state.groupBy("store_table", "row_key")
            .agg(F.map_from_entries(F.collect_list(F.struct(name, F.col("value")))).alias("cells")))


def store_family(state: DataFrame, store_table: str, row_key: str, family: str) -> DataFrame:
    """Cells of one family under one exact row key: (qualifier, value)."""
    return (state.where((F.col("store_table") == store_table) & (F.col("row_key") == row_key)
                        & (F.col("family") == family))
            .select("qualifier", "value"))


def lookup_rows(state: DataFrame, keys: DataFrame, store_table: str) -> DataFrame:
    """Every live cell of ``store_table`` under the row keys in ``keys``."""
    table = state.where(F.col("store_table") == store_table)
    wanted = keys.select("row_key").where(F.col("row_key").isNotNull()).distinct()
    return (join_small(table, wanted, "row_key", "left_semi")
            .select("row_key", "family", "qualifier", "value"))


def answer_hourly_profile(state: DataFrame, row_key: str = "ALL", family: str = "count") -> DataFrame:
    """24 rows of the published hourly means; an hour without a cell is 0.0.

    Only qualifiers that are the hour in unpadded decimal count, so ``07`` or
    ``24`` are ignored.
    """
    cells = store_family(state, "profile", row_key, family)
    axis = state.sparkSession.range(24).select(
        F.col("id").cast("int").alias("hour"), F.col("id").cast("string").alias("qualifier"))
    return (axis.join(cells, "qualifier", "left")
            .select("hour", F.coalesce(F.col("value"), F.lit(0.0)).alias("count"))
            .orderBy("hour"))


def answer_feature_importance(state: DataFrame, row_key: str = "model_v1",
                              family: str = "imp") -> DataFrame:
    """Published importances of one model row, most important first, ranked."""
    cells = store_family(state, "importance", row_key, family)
    order = Window.orderBy(F.desc("value"), F.asc("qualifier"))
    return (cells.select(F.col("qualifier").alias("feature"), F.col("value").alias("importance"),
                         F.row_number().over(order).alias("rank"))
            .orderBy("rank"))


def predictor_cells(state: DataFrame) -> DataFrame:
    """The live ``predictor`` / ``pred:y_hat`` cells, in the state layout."""
    return state.where((F.col("store_table") == "predictor") & (F.col("family") == "pred")
                       & (F.col("qualifier") == "y_hat"))


def predictor_values(state: DataFrame) -> DataFrame:
    """Live published predictions: (row_key, y_hat)."""
    return (state.where((F.col("store_table") == "predictor") & (F.col("family") == "pred")
                        & (F.col("qualifier") == "y_hat"))
            .select("row_key", F.col("value").alias("y_hat")))


def values_as_of(events: DataFrame, log: DataFrame, time_col: str) -> DataFrame:
    """Each event with ``op`` and ``value`` of the write to its ``row_key`` that was live at its time.

    ``log`` holds the writes of one cell per row key. A write at the very time
    of the event counts; of several at one time, the greatest ``seq`` wins. Both
    columns are NULL before the first write, and for keys never written.

    Events and writes are put in one order for each key and hour, and the last
    write is carried forward. What was live when an hour began comes from the
    last writes of the hours before. So the rows grow with events plus writes,
    never with their product, and a key asked for very often is spread by hour.
    """
    writes = log.groupBy("row_key", "version_ts").agg(F.max(F.struct("seq", "op", "value")).alias("w"))
    write = F.struct("w.op", "w.value")
    asked = events.select("row_key", F.col(time_col).alias("_at"), F.lit(1).alias("_order"), F.struct(*events.columns).alias("_event"))
    both = asked.unionByName(writes.select("row_key", F.col("version_ts").alias("_at"), F.lit(0).alias("_order"), write.alias("_write")),
                             allowMissingColumns=True)
    hours = both.withColumns({"_day": F.to_date("_at"), "_hour": F.hour("_at")})
    key = ["row_key", "_day", "_hour"]
    in_hour = Window.partitionBy(*key).orderBy("_at", "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("row_key").orderBy("_day", "_hour").rowsBetween(Window.unboundedPreceding, -1)
    last = hours.groupBy(*key).agg(F.max(F.when(F.col("_order") == 0, F.struct("_at", "_write"))).alias("_last"))
    opening = last.select(*key, F.last("_last._write", ignorenulls=True).over(before).alias("_opening")).where("_opening IS NOT NULL")
    live = F.coalesce("_live", "_opening")
    return (hours.withColumn("_live", F.last("_write", ignorenulls=True).over(in_hour)).where(F.col("_order") == 1)
            .join(opening, key, "left").select("_event.*", live["op"].alias("op"), live["value"].alias("value")))
