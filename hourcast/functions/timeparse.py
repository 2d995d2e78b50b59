"""Strict parsers for the event time and weather day text fields.

Both parsers are plain Column expressions: a regular expression checks the
whole string and pulls out the fields, and ``try_make_*`` builds the value,
which is NULL for impossible calendar dates. Nothing raises on junk, so the
expressions are safe under ANSI mode and stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourcast.functions.text import strip_white

# Incident event time: month/day/year hour:minute:second AM|PM on a 12-hour
# clock. Month, day and hour take one or two digits; minutes and seconds two;
# the year four. The whole string must match.
EVENT_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM)$"

# Weather day: ISO year-month-day with a four-digit year; one- or two-digit
# month and day. Surrounding white space is removed first.
ISO_DAY_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"


def _group(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx)


# The same layout as a datetime pattern: 1-2 digit month, day and 12-hour
# clock hour, 2-digit minutes and seconds, 4-digit year, AM/PM marker.
EVENT_TIME_FORMAT = "M/d/yyyy h:mm:ss a"


def parse_event_time(c: Column | str) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss AM`` text into a zoneless timestamp.

    12 AM is hour 0 and 12 PM is hour 12. NULL, empty, ISO and other layouts,
    missing seconds, trailing text, hours outside 1-12, minutes or seconds
    above 59 and impossible dates (30 February, month 13, day 0) give NULL.

    The pattern match pins the exact layout; the strict datetime parser then
    rejects impossible values. ``try_to_timestamp`` only decides validity
    (a wall-clock time inside a daylight-saving gap is still valid there),
    and ``to_timestamp_ntz`` produces the value with no time zone applied.
    Both are single compact expressions, which keeps generated code small
    when Spark copies the parse into pushed-down filters.
    """
    c = F.col(c) if isinstance(c, str) else c
    fmt = F.lit(EVENT_TIME_FORMAT)
    valid = c.rlike(EVENT_TIME_PATTERN) & F.try_to_timestamp(c, fmt).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(c, fmt))


def parse_iso_day(c: Column | str) -> Column:
    """Parse an ISO ``yyyy-M-d`` day, ignoring surrounding white space.

    Other layouts (``01/05/2024``, ``20240105``) and impossible dates give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = strip_white(c)
    year = _group(t, ISO_DAY_PATTERN, 1).try_cast("int")
    month = _group(t, ISO_DAY_PATTERN, 2).try_cast("int")
    day = _group(t, ISO_DAY_PATTERN, 3).try_cast("int")
    # The midnight timestamp of a valid date is non-NULL; its date is the day.
    ts = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(t.rlike(ISO_DAY_PATTERN) & (year >= 1), F.to_date(ts))


def micros_between(start: Column, end: Column) -> Column:
    """Signed microseconds from ``start`` to ``end`` (zoneless timestamps)."""
    gap = end - start  # an interval between zoneless times takes no time zone into account
    day, hour, minute, second = (F.extract(F.lit(unit), gap) for unit in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return ((day.cast("bigint") * 24 + hour) * 60 + minute) * 60_000_000 + (second * 1_000_000).cast("bigint")


def ntz_literal(moment: dt.datetime | str) -> Column:
    """A zoneless timestamp literal with exactly the given wall-clock time.

    Built from ISO text, so neither the Python process's nor the session's
    time zone can shift it.
    """
    text = moment.isoformat(sep=" ") if isinstance(moment, dt.datetime) else moment
    return F.lit(text).cast("timestamp_ntz")
