"""Streaming jobs and their whole-table runs.

Each ``stream_*`` function streams one landed table of a data folder to the
end, into a fresh table store under the session's checkpoint folder, and
returns the resulting table. The job classes in :mod:`hourcast.streaming.jobs`
run the same queries continuously against a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.plans import inputs
from hourcast.sources.landed import table_path
from hourcast.sources.tables import TableStore
from hourcast.streaming.jobs import (CellStateStream, HourlyCountStream, IncidentIngestStream,
                                     PredictionRequestStream, ProfileStream, RequestStatusStream)


def any_layout(data_dir: str, name: str) -> str:
    """A path to stream a landed table from, be it one file or a folder of part files.

    The file source takes a single file only through a pattern, so the path is
    written as one that matches just itself.
    """
    return f"{table_path(data_dir, name)[:-1]}[t]"


def stream_incident_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    job = IncidentIngestStream(spark, any_layout(data_dir, "incident_reports"),
                               TableStore.fresh(spark, "stream_incident_ingest"))
    job.run_to_end()
    return job.table()


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    job = HourlyCountStream(spark, any_layout(data_dir, "incident_reports"),
                            TableStore.fresh(spark, "stream_hourly_counts"))
    job.run_to_end()
    return job.table()


def stream_publish_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published mean incidents per hour, from the stream of landing incidents."""
    job = ProfileStream(spark, any_layout(data_dir, "incident_reports"),
                        TableStore.fresh(spark, "stream_publish_profile"),
                        inputs.weather(spark, data_dir), inputs.store_state(spark, data_dir))
    job.run_to_end()
    return job.table()


def stream_cell_state(spark: SparkSession, data_dir: str) -> DataFrame:
    job = CellStateStream(spark, any_layout(data_dir, "cell_versions"),
                          TableStore.fresh(spark, "stream_cell_state"))
    job.run_to_end()
    return job.table()


def stream_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    job = PredictionRequestStream(spark, any_layout(data_dir, "predict_requests"),
                                  TableStore.fresh(spark, "stream_prediction_requests"),
                                  inputs.cell_log(spark, data_dir))
    job.run_to_end()
    return job.table()


def stream_request_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    job = RequestStatusStream(spark, any_layout(data_dir, "predict_requests"),
                              TableStore.fresh(spark, "stream_request_status_counts"),
                              inputs.store_state(spark, data_dir))
    job.run_to_end()
    return job.table()
