"""Local-calendar arithmetic on instants.

Stored timestamps are instants (Spark ``TimestampType``).  Days, hours and months are
those of a fixed-offset local zone (the gauge network runs on UTC+8, which has no
daylight saving).  Everything is done on epoch microseconds with integer arithmetic, so
results never depend on ``spark.sql.session.timeZone`` and stay inside whole-stage
codegen.  Range filters are built from Python literals so Parquet predicate pushdown and
partition pruning keep working.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(num: Column, den: int) -> Column:
    """Integer floor division of a long column by a positive constant."""
    return ((num - F.pmod(num, F.lit(den))) / F.lit(den)).cast("long")


def parse_date(value: str | dt.date) -> dt.date:
    """Accept ``yyyy-m-d`` text with or without zero padding, or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    y, m, d = (int(p) for p in str(value).strip().split("-"))
    return dt.date(y, m, d)


@dataclass(frozen=True)
class LocalCalendar:
    """A fixed-offset local calendar (``offset`` east of UTC)."""

    offset: dt.timedelta = dt.timedelta(hours=8)

    @property
    def offset_micros(self) -> int:
        return int(self.offset.total_seconds()) * MICROS_PER_SECOND

    @property
    def tzinfo(self) -> dt.timezone:
        return dt.timezone(self.offset)

    # ---- column expressions -------------------------------------------------
    def local_micros(self, ts: Column | str) -> Column:
        """Wall-clock microseconds since the local epoch."""
        return F.unix_micros(_col(ts)) + F.lit(self.offset_micros)

    def local_date(self, ts: Column | str) -> Column:
        """Local calendar date of an instant."""
        return F.date_from_unix_date(floor_div(self.local_micros(ts), MICROS_PER_DAY).cast("int"))

    def floor_to(self, ts: Column | str, micros: int) -> Column:
        """Instant at which the local interval of ``micros`` containing ``ts`` starts."""
        us = F.unix_micros(_col(ts))
        return F.timestamp_micros(us - F.pmod(us + F.lit(self.offset_micros), F.lit(micros)))

    def hour_start(self, ts: Column | str) -> Column:
        """Instant at which the local hour containing ``ts`` starts."""
        return self.floor_to(ts, MICROS_PER_HOUR)

    def slot_start(self, ts: Column | str, minutes: int = 5) -> Column:
        """Instant at which the local ``minutes``-long slot containing ``ts`` starts."""
        return self.floor_to(ts, minutes * MICROS_PER_MINUTE)

    def hour_of_day(self, ts: Column | str) -> Column:
        return floor_div(F.pmod(self.local_micros(ts), F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR).cast("int")

    def is_hour_start(self, ts: Column | str) -> Column:
        return F.pmod(self.local_micros(ts), F.lit(MICROS_PER_HOUR)) == 0

    def date_start(self, d: Column | str) -> Column:
        """Instant of 00:00 local on a date column."""
        return F.timestamp_micros(
            F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY) - F.lit(self.offset_micros)
        )

    def month_start_date(self, d: Column | str) -> Column:
        return F.trunc(_col(d), "MM")

    # ---- Python-side literals (for pushdown-friendly filters) --------------
    def day_start(self, d: str | dt.date) -> dt.datetime:
        """00:00 local on ``d`` as an aware UTC datetime."""
        d = parse_date(d)
        return dt.datetime(d.year, d.month, d.day, tzinfo=self.tzinfo).astimezone(dt.timezone.utc)

    def month_bounds(self, d: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
        """``[first of d's month, first of next month)`` as UTC instants."""
        d = parse_date(d)
        first = d.replace(day=1)
        nxt = (first + dt.timedelta(days=32)).replace(day=1)
        return self.day_start(first), self.day_start(nxt)

    def local_datetime(self, d: str | dt.date, hour: int = 0, minute: int = 0) -> dt.datetime:
        """Local wall-clock time on ``d`` as an aware UTC datetime."""
        d = parse_date(d)
        return dt.datetime(d.year, d.month, d.day, hour, minute, tzinfo=self.tzinfo).astimezone(
            dt.timezone.utc
        )

    def date_of(self, instant: dt.datetime) -> dt.date:
        return instant.astimezone(self.tzinfo).date()


LOCAL = LocalCalendar()
