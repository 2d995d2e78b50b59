"""Text cleaning and numeric-prefix parsing as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest signed integer prefix after leading white space ("12.7" -> 12,
# "9pm" -> 9, " 3" -> 3).
INT_PREFIX = r"^\s*([+-]?\d+)"

# Longest decimal prefix after leading white space, with optional fraction and
# exponent ("3.5mm" -> 3.5, "1e1" -> 10, "1,5" -> 1, ".5" -> 0.5).
FLOAT_PREFIX = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around text: space, tab, newline, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_white(c: Column | str) -> Column:
    """Remove surrounding white space (no regular expression needed)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Remove surrounding white space and upper-case; NULL stays NULL."""
    return F.upper(strip_white(c))


def clean_key(c: Column | str) -> Column:
    """Case key of an incident record: trimmed, upper-cased case number."""
    return clean_text(c)


def int_prefix(c: Column | str) -> Column:
    """Integer value of the longest numeric prefix, or NULL when there is none."""
    c = _col(c)
    token = F.regexp_extract(c, INT_PREFIX, 1)
    return F.when(c.rlike(INT_PREFIX), token.try_cast("int"))


def float_prefix(c: Column | str) -> Column:
    """Double value of the longest decimal prefix, or NULL when there is none."""
    c = _col(c)
    token = F.regexp_extract(c, FLOAT_PREFIX, 1)
    return F.when(c.rlike(FLOAT_PREFIX), token.try_cast("double"))


def float_prefix_or_zero(c: Column | str) -> Column:
    """As :func:`float_prefix`, but NULL or empty text means 0."""
    c = _col(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(0.0)).otherwise(float_prefix(c))
