"""The what-if scenario grid: its axes, snapping rules and row-key format.

The grid, the request snapping and the published row keys all use the
constants below, so a request can only miss the grid through an out-of-range
weekday or hour, never through formatting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Axes of the scenario grid: 24 hours x 7 weekdays x 6 tmax bins x 2 prcp x
# 2 snow x 2 snow-depth levels = 8,064 scenarios.
HOURS = tuple(range(24))
WEEKDAYS = tuple(range(1, 8))
TMAX_BINS = (-10.0, 0.0, 10.0, 20.0, 30.0, 40.0)
PRCP_BINS = (0.0, 5.0)
SNOW_BINS = (0.0, 5.0)
SNWD_BINS = (0.0, 10.0)

# Every scenario is set in June with a daily low 10 degrees below the high.
SCENARIO_MONTH = 6
TMIN_OFFSET = 10.0

# Presence levels: an amount above zero snaps to the upper bin.
PRCP_LEVEL = 5
SNOW_LEVEL = 5
SNWD_LEVEL = 10

KEY_SEPARATOR = "_"


def snap_to_bins(x: Column, bins: Sequence[float]) -> Column:
    """Nearest bin; a tie goes to the lower bin.

    Values beyond the ends take the end bins, however large they are. ``bins``
    must be ascending: the first bin whose midpoint with the next one is not
    exceeded is the nearest.
    """
    bins = [float(b) for b in bins]
    if list(bins) != sorted(bins):
        raise ValueError("bins must be ascending")
    if len(bins) == 1:
        return F.when(x.isNotNull(), F.lit(bins[0]))
    out = None
    for lower, upper in zip(bins, bins[1:]):
        cond = x <= F.lit((lower + upper) / 2)
        out = F.when(cond, F.lit(lower)) if out is None else out.when(cond, F.lit(lower))
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(out.otherwise(F.lit(bins[-1])))


def presence_bin(x: Column, level: int) -> Column:
    """0 when ``x`` is at most 0, otherwise ``level``; NULL stays NULL."""
    return F.when(x <= 0, F.lit(0)).when(x > 0, F.lit(level))


def tmax_bin(x: Column) -> Column:
    return snap_to_bins(x, TMAX_BINS).cast("int")


def scenario_key(dow: Column, hour: Column, tmax: Column, prcp: Column,
                 snow: Column, snwd: Column) -> Column:
    """Row key ``dow_hour_tmax_prcp_snow_snwd`` with unpadded integers.

    Each part is truncated toward zero and printed as an integer, so a grid
    tmax of -10.0 gives ``-10``. Any NULL part makes the whole key NULL.
    """
    parts = [p.cast("int").cast("string") for p in (dow, hour, tmax, prcp, snow, snwd)]
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, F.lit(KEY_SEPARATOR), p)
    return out


def snapped_key(dow: Column, hour: Column, tmax: Column, prcp: Column,
                snow: Column, snwd: Column) -> Column:
    """Key of the grid scenario nearest to raw measures (request snapping)."""
    return scenario_key(
        dow, hour, tmax_bin(tmax),
        presence_bin(prcp, PRCP_LEVEL), presence_bin(snow, SNOW_LEVEL),
        presence_bin(snwd, SNWD_LEVEL),
    )
