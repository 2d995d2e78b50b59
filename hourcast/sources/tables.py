"""Parquet tables in a shared folder, with committed versions.

``TableStore`` keeps each table as a folder under one root on storage every
executor can reach. Plain tables are written once (``create`` fails if the
table exists) or replaced (``overwrite``). Versioned tables never rewrite what
readers may be reading: each write goes to a new version folder and becomes
visible only when a one-line commit record is appended afterwards, so a
stopped job leaves nothing visible and a rerun simply writes the same version
again. Snapshot tables expose their latest committed version; append tables
expose every committed version.

The root defaults to a fresh folder under the session's
``spark.checkpoint.dir``, the shared folder a cluster names for checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Token prefix of a compaction commit: the version holds every row appended
# through the version named after the prefix.
COMPACTED_THROUGH = "compacted-through:"

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("token", T.StringType()),
])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Raises when the session names none: jobs must not fall back to a
    machine-local folder on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def fresh_root(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/hourcast/{job}/{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the session's checkpoint folder."""
    return df.checkpoint(eager=True)


class TableStore:
    """Named Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "TableStore":
        return cls(spark, fresh_root(spark, job))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Plain tables -----------------------------------------------------------

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def create(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name``; fail if the table already exists."""
        df.write.mode("errorifexists").parquet(self.path(name))
        return self.read(name)

    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name``. ``df`` must not read the same table."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    # Versioned tables -------------------------------------------------------

    def _commits_path(self, name: str) -> str:
        return f"{self.path(name)}/_commits"

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.path(name)}/v{version}"

    def commits(self, name: str) -> list[tuple[int, str | None]]:
        """Committed (version, token) pairs of a versioned table, oldest first."""
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).json(self._commits_path(name)).collect()
        except AnalysisException:
            return []
        return sorted((r.version, r.token) for r in rows)

    def latest_version(self, name: str) -> int | None:
        versions = [v for v, _ in self.commits(name)]
        return max(versions) if versions else None

    def committed_token(self, name: str, token: str) -> bool:
        return any(t == token for _, t in self.commits(name))

    def write_version(self, df: DataFrame, name: str, token: str | None = None,
                      commits: list[tuple[int, str | None]] | None = None) -> int:
        """Write ``df`` as the next version of ``name`` and commit it.

        A version left uncommitted by a stopped run is overwritten. When
        ``token`` was already committed, nothing is written (idempotent
        replay) and the committed version is returned. ``commits`` may pass
        the table's commit list when the caller has just read it.
        """
        if commits is None:
            commits = self.commits(name)
        for v, t in commits:
            if token is not None and t == token:
                return v
        version = (max(v for v, _ in commits) + 1) if commits else 1
        df.write.mode("overwrite").parquet(self._version_path(name, version))
        (self.spark.createDataFrame([(version, token)], COMMIT_SCHEMA)
         .coalesce(1).write.mode("append").json(self._commits_path(name)))
        return version

    def read_snapshot(self, name: str, version: int | None = None,
                      schema: T.StructType | None = None) -> DataFrame:
        """Latest committed version of a snapshot table (or ``version``)."""
        if version is None:
            version = self.latest_version(name)
        if version is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed version")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self._version_path(name, version))

    def read_appended(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Every committed row of an append table, as one table.

        Reading starts at the latest compaction, which holds every earlier
        row, and adds the versions appended after it.
        """
        commits = self.commits(name)
        start = max((v for v, t in commits if t and t.startswith(COMPACTED_THROUGH)), default=0)
        versions = [v for v, _ in commits if v >= start]
        if not versions:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed version")
            return self.spark.createDataFrame([], schema)
        paths = [self._version_path(name, v) for v in versions]
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def data_tokens(self, name: str) -> list[str | None]:
        """Tokens of the data commits of a table, oldest first (compactions left out)."""
        return [t for _, t in self.commits(name)
                if not (t and t.startswith(COMPACTED_THROUGH))]

    def compact(self, name: str) -> int | None:
        """Fold every committed version of an append table into one new version.

        Readers of :meth:`read_appended` then open one folder plus later
        appends. Older folders are left in place, so a reader that listed the
        commits before the compaction still finds its files.
        """
        commits = self.commits(name)
        if not commits:
            return None
        last_version, last_token = commits[-1]
        if last_token and last_token.startswith(COMPACTED_THROUGH):
            return last_version
        return self.write_version(self.read_appended(name), name,
                                  token=f"{COMPACTED_THROUGH}{last_version}", commits=commits)
