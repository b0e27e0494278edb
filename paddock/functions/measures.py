"""Numeric and flag expressions with the warehouse's rules for dirty values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """The value when it is a finite number, otherwise null.

    NaN and infinities become null so that averages skip them instead of
    turning into NaN (Spark orders NaN above every number and averages it in).
    """
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def to_number(c) -> Column:
    """A text (or numeric) column read as a finite double; text that is not a
    number ('None', 'nan', '12abc', 'inf') becomes null instead of failing."""
    return finite(_col(c).cast("string").try_cast("double"))


def is_moving(gear="nGear", speed="Speed") -> Column:
    """True when the car is in gear and moving; null or NaN fails (never null)."""
    g, s = _col(gear), _col(speed)
    return F.coalesce((g > 0) & (s > 0) & ~F.isnan(s), F.lit(False))


def moving_filter(gear="nGear", speed="Speed") -> Column:
    """The moving test as a plain conjunction for WHERE clauses: null rows
    drop out, and the two comparisons reach the Parquet scan as pushed
    filters."""
    g, s = _col(gear), _col(speed)
    return (g > 0) & (s > 0) & ~F.isnan(s)


def is_rain(rainfall="Rainfall") -> Column:
    """Anything but an explicit false counts as rain; null is rain."""
    return F.coalesce(_col(rainfall), F.lit(True))


def flag_is(c, value: str) -> Column:
    """Case-insensitive text comparison that is false (not null) on null."""
    return F.coalesce(F.lower(_col(c)) == F.lit(value.lower()), F.lit(False))
