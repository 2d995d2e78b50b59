"""Which cells of the map have more incidents in and around them than chance explains."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_hot_spots(cells: DataFrame) -> DataFrame:
    """The Getis-Ord Gi* statistic of each cell, with equal weights for the cell and its eight neighbours.

    ``cells`` has cell_lat, cell_lon and incidents, one row per cell with
    incidents; other places are not on the map. z_score is the neighbourhood's
    surplus over the city's mean, in standard deviations; it is NULL where the
    neighbourhood is the whole map or all cells are alike.

    Each cell adds its count to the nine places it is near, so the sums need
    one grouping and no join of cells with one another.
    """
    total = cells.agg(F.count(F.lit(1)).alias("n"), F.sum("incidents").alias("incidents"),
                      F.sum(F.col("incidents").cast("decimal(38,0)") * F.col("incidents")).alias("squares")).first()
    n, incidents, squares = total.n, int(total.incidents or 0), int(total.squares or 0)
    spread = math.sqrt(n * squares - incidents * incidents)  # n times the standard deviation
    offsets = F.explode(F.array(*(F.struct(F.lit(a).alias("lat"), F.lit(b).alias("lon")) for a in (-1, 0, 1) for b in (-1, 0, 1))))
    near = (cells.select("cell_lat", "cell_lon", "incidents", offsets.alias("to"))
            .groupBy((F.col("cell_lat") + F.col("to.lat")).alias("cell_lat"), (F.col("cell_lon") + F.col("to.lon")).alias("cell_lon"))
            .agg(F.sum(F.when((F.col("to.lat") == 0) & (F.col("to.lon") == 0), F.col("incidents"))).alias("incidents"),
                 F.count(F.lit(1)).cast("int").alias("nearby_cells"), F.sum("incidents").alias("nearby_incidents"))
            .where(F.col("incidents").isNotNull()))
    k = F.col("nearby_cells").cast("double")
    if not spread:
        return near.withColumn("z_score", F.lit(None).cast("double"))
    surplus = (F.col("nearby_incidents") * F.lit(float(n)) - k * float(incidents)) / spread
    z = surplus / F.sqrt((n * k - k * k) / float(max(n - 1, 1)))
    return near.withColumn("z_score", F.when(F.col("nearby_cells") < n, z))
