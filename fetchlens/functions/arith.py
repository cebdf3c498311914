"""Column expressions for percentages, rounding and time arithmetic.

All of them are plain Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate(matches: str | Column, attempts: str | Column) -> Column:
    """Percentage ``matches / attempts * 100`` in doubles, rounded half up to 2 decimals.

    The division comes first, then the multiplication, as in the dashboard's
    SQL, so 23 of 160 gives 14.37.  A zero denominator gives NULL.
    """
    return F.round(F.try_divide(col_(matches), col_(attempts)) * F.lit(100), 2)


def count_from_rate(pct: str | Column, attempts: str | Column) -> Column:
    """Rebuild a count from a rounded percentage: ``pct * attempts / 100``, half to even."""
    return F.bround(col_(pct) * col_(attempts) / F.lit(100), 0).cast("long")


def pct_tenth(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100`` rounded half to even at 1 decimal; NULL when ``whole`` is 0."""
    return F.bround(F.try_divide(col_(part), col_(whole)) * F.lit(100), 1)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole minutes from ``start`` to ``end``; partial minutes are dropped."""
    diff = F.unix_micros(col_(end)) - F.unix_micros(col_(start))
    return F.when(diff >= 0, F.floor(diff / F.lit(MICROS_PER_MINUTE))).otherwise(
        -F.floor(-diff / F.lit(MICROS_PER_MINUTE))
    ).cast("long")


def half_up_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` for integers, rounded half away from zero to a whole number.

    The quotient ``floor((2|num| + |den|) / 2|den|)`` is taken in doubles,
    which is exact while ``2|num| + |den|`` stays below 2**53; sums of
    session tenths and attempt counts are many orders of magnitude smaller.
    NULL when ``den`` is 0.
    """
    n, d = col_(num).cast("long"), col_(den).cast("long")
    mag = F.abs(n) * 2 + F.abs(d)
    q = F.floor(mag / (F.abs(d) * 2)).cast("long")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d == 0, F.lit(None).cast("long")).otherwise(q * sign)


def minutes_to_tenths(minutes: str | Column) -> Column:
    """Whole minutes as tenths of an hour, rounded half up: 129 minutes -> 22."""
    return half_up_div(col_(minutes) * 10, F.lit(60))


def tenths_to_hours(tenths: str | Column) -> Column:
    return col_(tenths) / F.lit(10.0)


def mean_tenths(total: str | Column, n: str | Column) -> Column:
    """Mean of values given in tenths, as a number with 1 decimal, rounded half up."""
    return tenths_to_hours(half_up_div(total, n))


def mean_one_decimal(total: str | Column, n: str | Column) -> Column:
    """Exact mean of whole numbers, rounded half up to 1 decimal."""
    return tenths_to_hours(half_up_div(col_(total) * 10, n))
