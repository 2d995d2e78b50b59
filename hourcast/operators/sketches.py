"""One-pass approximate summaries in bounded memory.

Quantiles use Spark's ``percentile_approx`` (a mergeable quantile summary)
and distinct counts its HyperLogLog++ ``approx_count_distinct``. Heavy hitters use
its frequent-items sketch ``approx_top_k``. All three are merged from partial
results, so neither the data nor its distinct values ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.text import clean_text

# Relative rank error of the quantile summaries: 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard error of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Items that the frequent-items sketch tracks.
HEAVY_TRACKED = 10_000


def approx_hourly_count_quantiles(hourly: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per hour: exact row count and approximate median and 90th percentile."""
    q = F.percentile_approx("crime_count", [0.5, 0.9], accuracy)
    return (hourly.where(F.col("hour").isNotNull())
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("hour", "rows", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def approx_distinct_blocks_by_month(incidents: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (year, month): approximate distinct cleaned blocks and exact rows."""
    rows = incidents.where(F.col("crime_ts").isNotNull() & F.col("block").isNotNull())
    return (rows.groupBy(F.year("crime_ts").alias("year"), F.month("crime_ts").alias("month"))
            .agg(F.approx_count_distinct(clean_text("block"), rsd).alias("distinct_blocks"),
                 F.count(F.lit(1)).alias("incidents")))


def approx_heavy_blocks(incidents: DataFrame, min_share: float = 0.01,
                        tracked: int = HEAVY_TRACKED) -> DataFrame:
    """Blocks holding at least ``min_share`` of all rows with a block.

    A block is kept when its estimate reaches three quarters of the threshold,
    so every block at the threshold is kept and none below half of it.
    """
    most = int(2 / min_share)
    return (incidents.where(F.col("block").isNotNull()).select(clean_text("block").alias("block"))
            .agg(F.call_function("approx_top_k", F.col("block"), F.lit(most), F.lit(tracked)).alias("top"), F.count(F.lit(1)).alias("n"))
            .select("n", F.inline("top").alias("block", "incidents"))
            .where(F.col("incidents") >= 0.75 * min_share * F.col("n"))
            .select("block", "incidents", (F.col("incidents") / F.col("n")).alias("share")))
