"""The month-of-year average snapshot.

Rebuilt in full from completed months of hourly totals, and only when the processed date
is the first of a month (or when forced).  The plan reads the hourly table only, never
the snapshot it replaces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.calendar import parse_date
from pluvio.operators.rollups import monthly_totals, seasonal_baseline
from pluvio.plans.warehouse import Warehouse


def snapshot_rows(hourly: DataFrame, now: dt.datetime, cal) -> DataFrame:
    """Snapshot rows as of ``now``: months before the start of ``now``'s local month."""
    cutoff, _ = cal.month_bounds(cal.date_of(now))
    return snapshot_of_months(monthly_totals(hourly, cutoff, cal), now)


def snapshot_of_months(monthly: DataFrame, now: dt.datetime) -> DataFrame:
    """Snapshot rows from the totals of completed months."""
    return seasonal_baseline(monthly).select(
        "station_id",
        F.col("month").cast("int").alias("month"),
        F.col("avg_value").cast("decimal(38,18)").alias("avg_value"),
        F.lit(now).cast("timestamp").alias("updated_at"),
    )


def refresh_baseline(wh: Warehouse, processed_date, now: dt.datetime, force: bool = False) -> bool:
    """Replace the snapshot when ``processed_date`` is the 1st (or ``force``).

    Returns whether a refresh ran.
    """
    if parse_date(processed_date).day != 1 and not force:
        return False
    wh.replace_baseline(snapshot_rows(wh.hourly(), now, wh.cal))
    return True
