"""Scans of the landed tables, always with their fixed raw schema.

A landed table is a Parquet file or folder named ``<name>.parquet`` under a
data folder. Text landings (comma-separated files with a header) are read with
the same positional schema; a field that does not fit its type becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hourcast import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``data_dir`` with its fixed schema."""
    schema = schemas.LANDED_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed incident records, the largest table."""
    return read_landed(spark, data_dir, "incident_reports")


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "weather_daily")


def weather_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "weather_forecast")


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "predict_requests")


def cell_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "cell_versions")


def scan_text(spark: SparkSession, path: str, schema: T.StructType,
              quote: str = '"', line_breaks: bool = False) -> DataFrame:
    """Read comma-separated landed text with a header and a fixed schema.

    ``\\N`` and empty fields are NULL, as are fields that do not parse as
    their column type. Quoted fields may hold commas and doubled quotes;
    ``quote=''`` splits on every comma instead. A line is a record, so many
    tasks share a large file. With ``line_breaks`` quoted fields may hold line
    breaks too, and a file is read by a single task: land many files then.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("nullValue", "\\N")
            .option("quote", quote if quote else "\u0000")
            .option("escape", quote if quote else "\\")
            .option("multiLine", line_breaks)
            .csv(path))


def scan_incident_text(spark: SparkSession, path: str, quote: str = '"', line_breaks: bool = False) -> DataFrame:
    """Landed incident text files: the ten positional incident columns."""
    return scan_text(spark, path, schemas.INCIDENT_TEXT, quote, line_breaks)


def scan_weather_text(spark: SparkSession, path: str, quote: str = '"', line_breaks: bool = False) -> DataFrame:
    """Landed weather text files: the six positional weather columns."""
    return scan_text(spark, path, schemas.WEATHER_DAILY, quote, line_breaks)
