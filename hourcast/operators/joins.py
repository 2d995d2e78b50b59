"""Join helpers that decide broadcasting from a checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every executor. A few narrow
# columns per row keeps this well under executor memory.
BROADCAST_MAX_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    ``limit`` bounds the check: at most ``max_rows + 1`` rows are counted.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on: Column | list[str] | str,
               how: str = "left", max_rows: int = BROADCAST_MAX_ROWS,
               bound: DataFrame | None = None) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` when it is proven small.

    ``bound`` names a table that is cheap to count and has at least as many
    rows as ``small``, such as the input it was aggregated from. Without one,
    or beyond the limit, nothing is computed ahead: adaptive execution picks
    the join from the sizes it has shuffled and splits skewed partitions.
    """
    if bound is not None and fits_broadcast(bound, max_rows):
        small = F.broadcast(small)
    return big.join(small, on, how)
