"""Calendar features derived from a day column."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekdays counted as the weekend by the model: 6 and 7 with 1 = Sunday, that
# is Friday and Saturday. Pass (1, 7) for Saturday and Sunday.
WEEKEND_DAYS = (6, 7)


def day_of_week(day: Column) -> Column:
    """Weekday, 1 = Sunday to 7 = Saturday; NULL for a NULL day."""
    return F.dayofweek(day)


def month_of(day: Column) -> Column:
    return F.month(day)


def weekend_flag(dow: Column, days: Iterable[int] = WEEKEND_DAYS) -> Column:
    """1 when the weekday is one of ``days``, otherwise 0 (also for NULL)."""
    return F.when(dow.isin(*list(days)), F.lit(1)).otherwise(F.lit(0))
