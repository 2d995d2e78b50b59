"""Streaming jobs over landing folders.

Each job is a class that builds and starts one Structured Streaming query
against a landing path, a :class:`TableStore` for its output and a
checkpoint folder beside it. ``run_to_end`` processes what has landed and
stops; ``start`` keeps it running with a processing-time trigger. Stopping at
any point and starting again from the same checkpoint continues where the
last committed micro-batch ended.

Late data: none of these jobs drops rows for lateness. Event-time state is
bounded by the calendar (hours or days of the history) or by the number of
keys (cells, requests), not by the data volume; a state store backed by
RocksDB (``spark.sql.streaming.stateStore.providerClass``) keeps large key
sets off the JVM heap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hourcast.operators import ingest, rollup, store
from hourcast.operators import requests as R
from hourcast.operators.joins import join_small
from hourcast.plans.model_jobs import PROFILE_KEY, publish, publish_time
from hourcast.schemas import CELL_KEY
from hourcast.sources.tables import TableStore
from hourcast.streaming.common import landing_stream, run_to_end, upsert_snapshot

DEFAULT_TRIGGER = "30 seconds"


class _Job:
    name = "job"

    def __init__(self, spark: SparkSession, source_path: str, tables: TableStore,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source_path = source_path
        self.tables = tables
        self.max_files = max_files_per_trigger

    def source(self, name: str) -> DataFrame:
        return landing_stream(self.spark, self.source_path, name, self.max_files)

    @property
    def checkpoint(self) -> str:
        return f"{self.tables.root}/_checkpoints/{self.name}"

    def writer(self):
        raise NotImplementedError

    def run_to_end(self) -> StreamingQuery:
        return run_to_end(self.writer())

    def start(self, interval: str = DEFAULT_TRIGGER) -> StreamingQuery:
        return self.writer().trigger(processingTime=interval).start()


class IncidentIngestStream(_Job):
    """Normalize incident records as they land and append them to ``incidents``.

    A stateless map into the Parquet file sink, whose commit log makes every
    micro-batch appear exactly once, however late its events are.
    """

    name = "incidents"

    def writer(self):
        rows = self.source("incident_reports")
        return (ingest.normalize_incidents(rows).writeStream
                .format("parquet").outputMode("append")
                .option("checkpointLocation", self.checkpoint)
                .option("path", self.tables.path("incidents")))

    def table(self) -> DataFrame:
        return self.tables.read("incidents")


HOURLY_COUNT_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("hour", T.IntegerType()),
    T.StructField("crime_count", T.LongType())])


class HourlyCountStream(_Job):
    """Running incident counts per event day and hour, upserted per batch.

    Counting state is keyed by (day, hour) and has no watermark, so a record
    however late still updates its hour; only hours touched by a batch are
    rewritten into the ``hourly_counts`` snapshot.
    """

    name = "hourly_counts"

    def writer(self):
        rows = ingest.normalize_incidents(
            self.source("incident_reports"))
        counts = (rows.where(F.col("crime_ts").isNotNull())
                  .groupBy(F.to_date("crime_ts").alias("day"), F.hour("crime_ts").alias("hour"))
                  .agg(F.count(F.lit(1)).alias("crime_count")))
        empty = self.spark.createDataFrame([], HOURLY_COUNT_SCHEMA)
        return (counts.writeStream.outputMode("update")
                .option("checkpointLocation", self.checkpoint)
                .foreachBatch(upsert_snapshot(self.tables, self.name, ["day", "hour"], empty=empty)))

    def table(self) -> DataFrame:
        return self.tables.read_snapshot(self.name, schema=HOURLY_COUNT_SCHEMA)


class ProfileStream(_Job):
    """The mean incidents per hour of day, kept current in the serving store as incidents land.

    A mean is a sum over hourly rows by their number, and both only grow. An
    incident adds one to the sum for each weather row of its day, and the first
    one of a day and hour adds an hourly row for each different weather row.
    So the state is 24 sums and the days and hours seen, however many
    incidents land, and an incident however late still moves its mean.

    Each micro-batch upserts the cells of the hours it changed; a batch run
    again after a failure finds its commit and changes nothing. The weather is
    read once per start.
    """

    name = "profile"

    def __init__(self, spark: SparkSession, source_path: str, tables: TableStore, weather: DataFrame,
                 state: DataFrame, max_files_per_trigger: int | None = None):
        super().__init__(spark, source_path, tables, max_files_per_trigger)
        self.weather = weather
        self.state = state

    def writer(self):
        if not self.tables.commits("store"):
            self.tables.write_version(self.state, "store", token="before-profile-stream")
        days = (rollup.weather_tuples(self.weather).groupBy("weather_day")
                .agg(F.sum("copies").alias("pairs"), F.count(F.lit(1)).alias("tuples")).checkpoint(eager=True))
        hours = (ingest.normalize_incidents(self.source("incident_reports")).where(F.col("crime_ts").isNotNull())
                 .select(F.to_date("crime_ts").alias("day"), F.hour("crime_ts").alias("hour")))
        weighted = join_small(hours, days, F.col("day") == F.col("weather_day"), "left", bound=days)
        incidents = weighted.select("hour", F.coalesce("pairs", F.lit(1)).alias("incidents"), F.lit(0).cast("long").alias("rows"))
        new_hours = (weighted.dropDuplicates(["day", "hour"])
                     .select("hour", F.lit(0).cast("long").alias("incidents"), F.coalesce("tuples", F.lit(1)).alias("rows")))
        sums = (incidents.unionByName(new_hours).groupBy("hour")
                .agg(F.sum("incidents").alias("incidents"), F.sum("rows").alias("rows")))
        return (sums.writeStream.outputMode("update")
                .option("checkpointLocation", self.checkpoint).foreachBatch(self._publish))

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        cells = batch.select(F.lit(PROFILE_KEY).alias("row_key"), F.lit("count").alias("family"),
                             F.col("hour").cast("string").alias("qualifier"),
                             (F.col("incidents") / F.col("rows")).alias("value"))
        publish(self.spark, self.tables, self.state, cells, "profile", publish_time(), token=f"profile-batch-{batch_id}")

    def table(self) -> DataFrame:
        """The cells that this stream has published."""
        first = self.tables.commits("store")[0][0]
        before = self.tables.read_snapshot("store", first).agg(F.max("seq")).first()[0] or 0
        return (self.tables.read_snapshot("store")
                .where((F.col("store_table") == "profile") & (F.col("row_key") == PROFILE_KEY)
                       & (F.col("family") == "count") & (F.col("seq") > before))
                .select("row_key", "family", "qualifier", "value"))


STATE_SCHEMA = T.StructType([
    T.StructField("store_table", T.StringType()), T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()), T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("version_ts", T.TimestampNTZType()),
    T.StructField("seq", T.LongType())])


class CellStateStream(_Job):
    """The live serving-store state, maintained from the stream of cell writes.

    Per-cell state keeps the winning write (greatest version_ts, then seq),
    so late and repeated writes cannot displace it. Each batch upserts the
    cells it touched; a cell whose winner is a delete is removed.
    """

    name = "cell_state"

    def writer(self):
        log = self.source("cell_versions")
        winners = store.winning_writes(log)
        empty = self.spark.createDataFrame([], STATE_SCHEMA)
        return (winners.writeStream.outputMode("update")
                .option("checkpointLocation", self.checkpoint)
                .foreachBatch(upsert_snapshot(self.tables, self.name, list(CELL_KEY),
                                              keep=store.live_cells, empty=empty)))

    def table(self) -> DataFrame:
        return self.tables.read_snapshot(self.name, schema=STATE_SCHEMA)


ANSWER_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("row_key", T.StringType()), T.StructField("predicted_crime_count", T.DoubleType()),
    T.StructField("status", T.StringType())])


class PredictionRequestStream(_Job):
    """Answer each request once, with the prediction live at its arrival.

    Retries are dropped by request_id (deduplication state). Each micro-batch
    then looks its requests up in the log of cell writes as of their
    ``requested_at``, and appends the answers to ``responses`` under its batch
    number, so a batch run again adds nothing.

    ``cell_log`` may be a function that reads the log. It is then read for
    each micro-batch, and predictions published while the stream runs answer
    the requests that follow them.
    """

    name = "responses"

    def __init__(self, spark: SparkSession, source_path: str, tables: TableStore,
                 cell_log: DataFrame | Callable[[], DataFrame], max_files_per_trigger: int | None = None):
        super().__init__(spark, source_path, tables, max_files_per_trigger)
        self.read_log = cell_log if callable(cell_log) else lambda: cell_log

    def writer(self):
        requests = R.type_requests(self.source("predict_requests").dropDuplicates(["request_id"]))
        return (requests.writeStream.outputMode("append")
                .option("checkpointLocation", self.checkpoint).foreachBatch(self._answer))

    def _answer(self, batch: DataFrame, batch_id: int) -> None:
        requests = batch.select("request_id", "requested_at", "row_key", "valid")
        asked = requests.select("row_key").distinct()
        log = store.predictor_cells(self.read_log()).join(asked, "row_key", "left_semi")
        found = F.coalesce(F.col("op") == "put", F.lit(False))
        answers = store.values_as_of(requests, log, "requested_at").select(
            "request_id", "requested_at", "row_key",
            F.when(F.col("valid") & found, F.col("value")).alias("predicted_crime_count"),
            R.status_of(F.col("valid"), found).alias("status"))
        self.tables.write_version(answers, self.name, token=f"batch-{batch_id}")

    def table(self) -> DataFrame:
        return self.tables.read_appended(self.name, schema=ANSWER_SCHEMA)


STATUS_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("status", T.StringType()),
    T.StructField("requests", T.LongType())])


class RequestStatusStream(_Job):
    """Requests per arrival hour and status, updating past hours when late.

    Retries are dropped by request_id, requests are answered against the
    current published predictions, and one-hour tumbling windows of
    ``requested_at`` are counted without a watermark, so records days late
    still count in their own hour. Touched windows are upserted.
    """

    name = "request_status"

    def __init__(self, spark: SparkSession, source_path: str, tables: TableStore,
                 state: DataFrame, max_files_per_trigger: int | None = None):
        super().__init__(spark, source_path, tables, max_files_per_trigger)
        self.state = state

    def writer(self):
        reqs = self.source("predict_requests")
        # The published predictions are computed once per start, not in every
        # micro-batch.
        live = store.predictor_cells(self.state).checkpoint(eager=True)
        answered = R.answer_requests(R.type_requests(reqs.dropDuplicates(["request_id"])), live)
        counts = (answered
                  .groupBy(F.window("requested_at", "1 hour"), "status")
                  .agg(F.count(F.lit(1)).alias("requests"))
                  .select(F.col("window.start").alias("window_start"), "status", "requests"))
        empty = self.spark.createDataFrame([], STATUS_COUNT_SCHEMA)
        return (counts.writeStream.outputMode("update")
                .option("checkpointLocation", self.checkpoint)
                .foreachBatch(upsert_snapshot(self.tables, self.name, ["window_start", "status"],
                                              empty=empty)))

    def table(self) -> DataFrame:
        return self.tables.read_snapshot(self.name, schema=STATUS_COUNT_SCHEMA)
