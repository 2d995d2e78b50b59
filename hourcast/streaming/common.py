"""Shared pieces of the streaming jobs: sources, upserting sinks, runs.

A landing folder is read with the file source and the landed table's fixed
schema; new files are picked up in arrival order. Keyed results are kept as
snapshot tables of a :class:`TableStore`: each micro-batch upserts its
changed keys and commits a new version tagged with the batch id, so a batch
replayed after a failure either finds its commit and does nothing, or
rewrites the same uncommitted version. Progress and state live in the
query's checkpoint folder next to the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hourcast import schemas
from hourcast.sources.tables import TableStore


def landing_stream(spark: SparkSession, folder: str, name: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of landed table ``name`` in ``folder``."""
    reader = spark.readStream.schema(schemas.LANDED_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def upsert_snapshot(tables: TableStore, table: str, keys: list[str],
                    keep: Callable[[DataFrame], DataFrame] | None = None,
                    empty: DataFrame | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts a batch into a snapshot table.

    Rows of the batch replace rows with equal ``keys``; ``keep`` filters the
    batch rows that stay (for example, dropping deleted cells).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        token = f"batch-{batch_id}"
        commits = tables.commits(table)
        if any(t == token for _, t in commits):
            return
        if commits:
            current = tables.read_snapshot(table, commits[-1][0])
        else:
            current = empty if empty is not None else batch.limit(0)
        changed = batch.select(*keys).distinct()
        kept = _anti(current, changed, keys)
        rows = keep(batch) if keep is not None else batch
        tables.write_version(kept.unionByName(rows.select(*kept.columns)), table, token=token,
                             commits=commits)

    return write


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _anti(current: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    return current.join(changed, _null_safe(current, changed, keys), "left_anti")


def run_to_end(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
