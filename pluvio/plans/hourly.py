"""Hourly upsert and the backfill job.

The upsert recomputes the hourly totals of a local date range from stored readings and
merges them into the hourly table: stored keys take the new value and keep their
``updated_at``; new keys get the run's clock; nothing is deleted.  Only the date folders
of the range are read and written anew, so the cost follows the range, not the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.calendar import LOCAL, LocalCalendar, parse_date
from pluvio.functions.numeric import INT_MAX, INT_MIN
from pluvio.operators.rollups import hourly_rollup, in_day_range
from pluvio.plans.ingest import ingest_range
from pluvio.plans.warehouse import Warehouse


def int_total(total: Column) -> Column:
    """``total``, or an error where the hourly table can't hold it."""
    return F.when(
        (total < F.lit(INT_MIN)) | (total > F.lit(INT_MAX)),
        F.raise_error(F.lit("hourly total outside the INT range; nothing was written")),
    ).otherwise(total)


def merged_hourly(fresh: DataFrame, stored: DataFrame, now: dt.datetime, cal: LocalCalendar = LOCAL) -> DataFrame:
    """The ``stored`` hourly rows after merging ``fresh`` totals (lazy)."""
    new = fresh.select("station_id", "timestamp_hour", F.col("value").alias("new_value"))
    old = stored.select("station_id", "timestamp_hour", F.col("value").alias("old_value"), "updated_at")
    m = new.join(old, ["station_id", "timestamp_hour"], "full_outer")
    return m.select(
        "station_id",
        F.coalesce(int_total(F.col("new_value")).cast("int"), F.col("old_value")).alias("value"),
        "timestamp_hour",
        F.coalesce(F.col("updated_at"), F.lit(now).cast("timestamp")).alias("updated_at"),
        cal.local_date("timestamp_hour").alias("local_date"),
    )


def upsert_hourly(wh: Warehouse, start, end, now: dt.datetime) -> None:
    """Merge fresh hourly totals of ``[start, end]`` into the hourly table.

    A total outside the INT range fails the write job before it commits, so nothing is
    written.  A range with start after end does nothing.
    """
    if parse_date(start) > parse_date(end):
        return
    fresh = hourly_rollup(wh.all_readings(), start, end, wh.cal)
    stored = in_day_range(wh.hourly(), "timestamp_hour", start, end, wh.cal)
    wh.overwrite_hourly_dates(merged_hourly(fresh, stored, now, wh.cal))


def backfill(wh: Warehouse, pages, start, end, now: dt.datetime) -> None:
    """Ingest the landed pages of ``[start, end]``, then upsert that range's hourly totals.

    No alert and no baseline refresh.  It goes by what is stored, so running it again after
    a stop at any point completes the work.
    """
    if parse_date(start) > parse_date(end):
        return
    ingest_range(wh, pages, start, end, now)
    upsert_hourly(wh, start, end, now)
