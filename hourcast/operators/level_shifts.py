"""Days on which a district's level of incidents changed for good, with the seasons taken out."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "district int, first_day date, last_day date, incidents long, level double"


def best_segments(counts: np.ndarray, weights: np.ndarray, penalty: float) -> Iterator[tuple[int, int]]:
    """Start and end (exclusive) of the segments of a series whose summed cost is least.

    A segment with n incidents and weight w costs ``penalty - 2 n ln(n / w)``.
    Every start is tried for every end, but for those that can't be best any
    more: a start that is worse than a cut here stays worse.
    """
    n, w = (np.concatenate(([0.0], np.cumsum(series))) for series in (counts, weights))
    best = np.zeros(len(n))
    best[0] = -penalty
    cut = np.zeros(len(n), int)
    starts = np.array([0])
    for end in range(1, len(n)):
        inside, weight = n[end] - n[starts], w[end] - w[starts]
        fit = np.where(inside > 0, -2 * inside * np.log(np.maximum(inside, 1) / np.maximum(weight, 1e-300)), 0.0)
        costs = best[starts] + fit
        least = int(np.argmin(costs))
        best[end], cut[end] = costs[least] + penalty, starts[least]
        starts = np.append(starts[costs <= best[end] + 1e-9], end)
    bounds = [len(n) - 1]
    while bounds[-1]:
        bounds.append(int(cut[bounds[-1]]))
    yield from zip(bounds[:0:-1], bounds[-2::-1], strict=True)


def district_level_shifts(incidents: DataFrame) -> DataFrame:
    """Each district's history in segments of steady level: incidents by what the whole city would have had.

    A day weighs as much as the mean day of its calendar month, over all
    districts. The penalty for a segment, three times the logarithm of the
    number of days, keeps chance from making segments. Incidents without a
    time or a district have no part in a segment.

    Incidents are counted by district and day first, so a district's series is
    bounded by the calendar, however many incidents it has.
    """
    daily = (incidents.where(F.col("crime_ts").isNotNull()).groupBy("district", F.to_date("crime_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("incidents")).checkpoint(eager=True))
    months = daily.groupBy(F.month("day").alias("month")).agg(F.sum("incidents").alias("incidents"), F.min("day").alias("first"),
                                                             F.max("day").alias("last")).collect()
    if not months:
        return incidents.sparkSession.createDataFrame([], SEGMENTS)
    first, last = min(m["first"] for m in months), max(m["last"] for m in months)
    days = pd.date_range(first, last)
    totals = pd.Series({m["month"]: m["incidents"] for m in months}).reindex(range(1, 13), fill_value=0)
    weights = (totals / days.month.value_counts().reindex(range(1, 13), fill_value=1)).loc[days.month].to_numpy(float)

    def segments(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(len(days))
        counts[[(day - first).days for day in rows["day"]]] = rows["incidents"]
        found = [(key[0], first + dt.timedelta(int(a)), first + dt.timedelta(int(b) - 1), int(counts[a:b].sum()), weights[a:b].sum())
                 for a, b in best_segments(counts, weights, 3 * math.log(len(days)))]
        return pd.DataFrame([(*segment, count, count / weight if weight else 0.0) for *segment, count, weight in found],
                            columns=["district", "first_day", "last_day", "incidents", "level"])

    # The counts are small, so they are dealt to a fixed number of tasks; otherwise all would meet in one.
    dealt = daily.where(F.col("district").isNotNull()).repartition(daily.sparkSession.sparkContext.defaultParallelism, "district")
    return dealt.groupBy("district").applyInPandas(segments, SEGMENTS)
