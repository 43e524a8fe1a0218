"""Changing what is stored: corrected readings, and readings retired to the archive.

Both jobs write the live readings last.  Until then a rerun finds the same work to do, so a
stop at any point loses nothing and repeats nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.calendar import parse_date
from pluvio.operators.alerts import monthly_with_history
from pluvio.operators.rollups import hourly_rollup, in_day_range
from pluvio.plans.hourly import merged_hourly
from pluvio.plans.ingest import READING_ORDER, page_batch
from pluvio.plans.warehouse import Warehouse

KEY = ["station_id", "timestamp"]


def _dates(rows: DataFrame) -> list[dt.date]:
    return sorted(r[0] for r in rows.select("local_date").distinct().collect())


def _on_dates(rows: DataFrame, dates: list[dt.date], ts: str, wh: Warehouse) -> DataFrame:
    """The rows of the given local dates; their time span reaches the scan as well."""
    return in_day_range(rows, ts, dates[0], dates[-1], wh.cal).where(F.col("local_date").isin(dates))


def last_readings(candidates: DataFrame) -> DataFrame:
    """The last candidate, in arrival order, of every (station_id, timestamp)."""
    known = candidates.where(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull())
    last = known.groupBy(*KEY).agg(F.max(F.struct(*READING_ORDER, "value", "local_date")).alias("last"))
    return last.select(*KEY, "last.value", "last.local_date")


def restate_range(wh: Warehouse, pages: DataFrame, start, end, now: dt.datetime) -> DataFrame:
    """Let the latest fetches of request dates ``[start, end]`` correct what is stored.

    Stored readings take the fetched values and unknown ones are added; replaced values are
    logged, the hours concerned get new totals, and refused units go to the quarantine table.

    Returns the hours that changed: station_id, timestamp_hour, n_changed, n_added, old_total
    (null where there was no reading), new_total.
    """
    first, last = parse_date(start), parse_date(end)
    batch = page_batch(pages, first, last, wh.cal, latest=True)
    wh.overwrite_quarantine(batch.rejected, [first + dt.timedelta(days=i) for i in range((last - first).days + 1)])
    fetched = last_readings(batch.accepted_readings()).checkpoint()
    # Without any fetched reading, the first date stands for a range in which nothing changes.
    stored = _on_dates(wh.all_readings(), _dates(fetched) or [first], "timestamp", wh)
    before = stored.select(*KEY, F.col("value").alias("old_value"), F.col("extraction_timestamp").alias("loaded_at"))
    both = (
        before.join(fetched.select(*KEY, F.col("value").alias("fetched_value")), KEY, "full_outer")
        .withColumn("new_value", F.coalesce("fetched_value", "old_value"))
        .withColumn("added", F.col("old_value").isNull())
        .withColumn("changed", ~F.col("added") & (F.col("old_value") != F.col("new_value")))
    )
    hours = (
        both.groupBy("station_id", wh.cal.hour_start("timestamp").alias("timestamp_hour"))
        .agg(
            F.count_if("changed").alias("n_changed"),
            F.count_if("added").alias("n_added"),
            F.sum(F.col("old_value").cast("long")).alias("old_total"),
            F.sum(F.col("new_value").cast("long")).alias("new_total"),
        )
        .where("n_changed + n_added > 0")
        .checkpoint()
    )
    changes = both.where("changed or added").withColumn("local_date", wh.cal.local_date("timestamp")).checkpoint()
    dates = _dates(changes)
    if not dates:
        return hours

    at = F.lit(now).cast("timestamp")
    # A stored version of a reading is replaced once: a rerun after a stop logs nothing twice.
    replaced = changes.where("changed").withColumn("corrected_at", at)
    wh.append_corrections(replaced.join(wh.corrections(), [*KEY, "loaded_at", "new_value"], "left_anti"))
    totals = hours.withColumnRenamed("new_total", "value")
    wh.overwrite_hourly_dates(merged_hourly(totals, _on_dates(wh.hourly(), dates, "timestamp_hour", wh), now, wh.cal))
    unchanged = _on_dates(wh.readings(), dates, "timestamp", wh).join(changes.select(*KEY), KEY, "left_anti")
    corrected = changes.select(*KEY, F.col("new_value").alias("value"), at.alias("extraction_timestamp"), "local_date")
    wh.overwrite_reading_dates(unchanged.unionByName(corrected))
    return hours


def retire_readings(wh: Warehouse, cutoff) -> DataFrame:
    """Move the readings before the local date ``cutoff`` to the archive, by station and day.

    A station-day is retired once the hourly table has the total of each of its hours.  A reading
    that arrives for a retired day is counted together with the archived ones of its hour.

    Returns the station-days with live readings: station_id, local_date, n_readings,
    n_unsafe_hours (without a row in the hourly table, or with another total), retired.
    """
    cutoff = parse_date(cutoff)
    live = wh.readings().where((F.col("timestamp") < F.lit(wh.cal.day_start(cutoff))) & (F.col("local_date") < F.lit(cutoff)))
    counts = live.groupBy("station_id", "local_date").agg(F.count(F.lit(1)).alias("n_readings")).checkpoint()
    dates = _dates(counts)
    if not dates:
        return counts.selectExpr("*", "0 as n_unsafe_hours", "true as retired")
    day = ["station_id", "local_date"]
    totals = hourly_rollup(_on_dates(wh.all_readings(), dates, "timestamp", wh), cal=wh.cal)
    stored = _on_dates(wh.hourly(), dates, "timestamp_hour", wh)
    stored = stored.select("station_id", "timestamp_hour", F.col("value").alias("stored_value"))
    is_safe = F.col("stored_value").eqNullSafe(F.col("value"))
    hours = totals.join(stored, ["station_id", "timestamp_hour"], "left").groupBy(
        "station_id", wh.cal.local_date("timestamp_hour").alias("local_date")
    ).agg(F.count_if(~is_safe).cast("int").alias("n_unsafe_hours"))
    days = counts.join(hours, day).withColumn("retired", F.col("n_unsafe_hours") == 0).checkpoint()

    retired = days.where("retired").select(*day)
    dates = _dates(retired)
    if dates:
        here = _on_dates(wh.readings(), dates, "timestamp", wh)
        moved = here.join(retired, day, "left_semi")
        archived = wh.archived_readings().where(F.col("local_date").isin(dates))
        wh.overwrite_archive_dates(moved.unionByName(archived.join(moved.select(*KEY), KEY, "left_anti")))
        wh.overwrite_reading_dates(here.join(retired, day, "left_anti"), emptied=dates)
    return days


def alert_revisions(wh: Warehouse, pages: DataFrame, start, end, now: dt.datetime) -> DataFrame:
    """Correct request dates ``[start, end]`` and tell which monthly alerts that changes, in any year.

    A corrected month also enters the averages of later years, so whole histories are compared;
    they hold one row per station and month.

    Returns station_id, year, month, location, change (``added``, ``withdrawn`` or ``changed``) and the
    total and average before and after, also on the side that does not alert.
    """
    month = ["station_id", "year", "month"]

    def history(side: str) -> DataFrame:
        return monthly_with_history(wh.hourly(), wh.cal).select(
            *month, F.col("total_value").alias(f"{side}_total"), F.col("avg_value").alias(f"{side}_avg")
        )

    before = history("old").checkpoint()
    restate_range(wh, pages, start, end, now)
    both = before.join(history("new"), month, "full_outer")
    old, new = (F.coalesce(F.col(f"{side}_total") > F.col(f"{side}_avg"), F.lit(False)) for side in ("old", "new"))
    same = F.col("old_total").eqNullSafe(F.col("new_total")) & F.col("old_avg").eqNullSafe(F.col("new_avg"))
    change = F.when(~old, "added").when(~new, "withdrawn").otherwise("changed")
    names = wh.stations().select(F.col("id").alias("station_id"), F.col("name").alias("location"))
    return both.where((old | new) & ~same).join(names, "station_id").select(
        *month, "location", change.alias("change"), "old_total", "old_avg", "new_total", "new_avg"
    )
