"""Numeric expressions with the stored tables' rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def round_half_away_to_int(value: Column) -> Column:
    """Round a double to a whole number, half away from zero; null for NaN or overflow."""
    r = F.round(value, 0)
    ok = ~F.isnan(value) & (r >= F.lit(INT_MIN)) & (r <= F.lit(INT_MAX))
    return F.when(ok, r.cast("int"))


def overflows_int(value: Column) -> Column:
    """True when a non-NaN double rounds outside the INT range."""
    r = F.round(value, 0)
    return ~F.isnan(value) & ((r < F.lit(INT_MIN)) | (r > F.lit(INT_MAX)))


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` as an exact decimal, rounded half up at 18 places (DECIMAL(38,18))."""
    return total.cast("decimal(20,0)") / count.cast("decimal(20,0)")


def to_hundredths(mean18: Column) -> Column:
    """Round an 18-place mean to 2 places, half away from zero (DECIMAL(23,2)).

    For integer totals over a small count of years the 18-place quotient never sits on a
    rounding boundary that the exact quotient would not, so rounding it again is exact.
    """
    return F.round(mean18, 2).cast("decimal(23,2)")
