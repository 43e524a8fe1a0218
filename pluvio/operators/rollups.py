"""Aggregations over readings and hourly totals in local time.

All of these are single-pass ``groupBy`` aggregations with map-side partial
aggregation; the shuffle carries one partial row per key and partition, never raw rows.
Time-range filters compare the stored instant column with literals so they reach the
Parquet scan, and on date-partitioned tables a ``local_date`` predicate prunes folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.calendar import (
    LOCAL, MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, LocalCalendar, floor_div, parse_date,
)
from pluvio.functions.numeric import exact_mean, to_hundredths
from pluvio.operators.dealing import deal


def _prune_dates(df: DataFrame, lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    """Add a partition predicate when the relation is partitioned by ``local_date``."""
    if "local_date" not in df.columns:
        return df
    if lo is not None:
        df = df.where(F.col("local_date") >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col("local_date") <= F.lit(hi))
    return df


def in_day_range(
    df: DataFrame, ts_col: str, start, end, cal: LocalCalendar = LOCAL
) -> DataFrame:
    """Rows whose local time lies in ``[start 00:00, end + 1 day 00:00)``."""
    s, e = parse_date(start), parse_date(end)
    lo, hi = cal.day_start(s), cal.day_start(e + dt.timedelta(days=1))
    df = _prune_dates(df, s, e)
    return df.where((F.col(ts_col) >= F.lit(lo)) & (F.col(ts_col) < F.lit(hi)))


def readings_in_day_range(readings: DataFrame, start, end, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Stored readings of an inclusive local date range, tagged with their local date."""
    rows = in_day_range(readings, "timestamp", start, end, cal)
    return rows.select(
        "station_id", "timestamp", "value", cal.local_date("timestamp").alias("local_date")
    )


def hourly_rollup(readings: DataFrame, start=None, end=None, cal: LocalCalendar = LOCAL) -> DataFrame:
    """One total per station and local hour; hours without readings get no row."""
    rows = readings if start is None else in_day_range(readings, "timestamp", start, end, cal)
    return rows.groupBy(
        "station_id", cal.hour_start("timestamp").alias("timestamp_hour")
    ).agg(
        F.sum(F.col("value").cast("long")).alias("value"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def daily_totals(readings: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Total, count and peak of readings per station and local day."""
    return readings.groupBy("station_id", cal.local_date("timestamp").alias("local_date")).agg(
        F.sum(F.col("value").cast("long")).alias("total_value"),
        F.count(F.lit(1)).alias("n_readings"),
        F.max("value").alias("max_value"),
    )


def with_local_month(hourly: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Add ``year`` and ``month`` of the local hour start."""
    d = cal.local_date("timestamp_hour")
    return hourly.withColumn("year", F.year(d)).withColumn("month", F.month(d))


def monthly_totals(hourly: DataFrame, cutoff: dt.datetime | None = None, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Sum of hourly values per station, local year and local month (before ``cutoff``)."""
    rows = hourly
    if cutoff is not None:
        rows = _prune_dates(rows, None, cal.date_of(cutoff))
        rows = rows.where(F.col("timestamp_hour") < F.lit(cutoff))
    return with_local_month(rows, cal).groupBy("station_id", "year", "month").agg(
        F.sum(F.col("value").cast("long")).alias("total_value"),
        F.count(F.lit(1)).cast("int").alias("n_hours"),
    )


def seasonal_baseline(monthly: DataFrame) -> DataFrame:
    """Mean month total per station and month of the year, over the years with rows."""
    return (
        monthly.groupBy("station_id", "month")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_years"),
            F.sum("total_value").alias("total_sum"),
        )
        .withColumn("avg_value", exact_mean(F.col("total_sum"), F.col("n_years")))
    )


def baseline_for_month(seasonal: DataFrame, month: int) -> DataFrame:
    """One month of the year of a seasonal baseline, rounded to hundredths."""
    return seasonal.where(F.col("month") == F.lit(month)).select(
        "station_id",
        to_hundredths(exact_mean(F.col("total_sum"), F.col("n_years"))).alias("avg_value"),
        "n_years",
    )


def current_month_total(hourly: DataFrame, date, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Per-station total over the whole local calendar month containing ``date``."""
    d = parse_date(date)
    lo, hi = cal.month_bounds(d)
    first = d.replace(day=1)
    rows = _prune_dates(hourly, first, cal.date_of(hi))
    rows = rows.where((F.col("timestamp_hour") >= F.lit(lo)) & (F.col("timestamp_hour") < F.lit(hi)))
    return rows.groupBy("station_id").agg(
        F.sum(F.col("value").cast("long")).alias("total_value"),
        F.count(F.lit(1)).cast("int").alias("n_hours"),
    )


def month_to_date_totals(hourly: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Per station and local day with rows: the day total and the running month total."""
    daily = hourly.groupBy("station_id", cal.local_date("timestamp_hour").alias("local_date")).agg(
        F.sum(F.col("value").cast("long")).alias("day_total")
    )
    return running_month_totals(daily)


def running_month_totals(daily: DataFrame) -> DataFrame:
    """Day totals with the running total of their month.

    The running sum is a window over one station-month of daily totals (at most 31
    rows), so no partition of the window ever grows with the data.
    """
    w = (
        Window.partitionBy("station_id", F.trunc("local_date", "MM"))
        .orderBy("local_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select("station_id", "local_date", "day_total", F.sum("day_total").over(w).alias("mtd_total"))


def hour_of_day_profile(hourly: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Mean hourly value and wet share per station and local hour of the day."""
    return hourly.groupBy("station_id", cal.hour_of_day("timestamp_hour").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg(F.col("value").cast("double")).alias("mean_value"),
        F.avg(F.when(F.col("value") > 0, 1.0).otherwise(0.0)).alias("wet_share"),
    )


def network_monthly_summary(hourly: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Totals per station-month, per network month and per network year in one table.

    The raw rows are reduced once to station-months; the two coarser levels are
    aggregates of that small table (the exchange is reused, not recomputed).
    """
    sm = monthly_totals(hourly, None, cal).withColumnRenamed("n_hours", "n_hours_i")
    station_level = sm.select(
        F.lit("station_month").alias("level"),
        "year",
        "month",
        "station_id",
        "total_value",
        F.lit(1).alias("n_stations"),
        F.col("n_hours_i").cast("long").alias("n_hours"),
    )
    month_level = sm.groupBy("year", "month").agg(
        F.sum("total_value").alias("total_value"),
        F.count(F.lit(1)).cast("int").alias("n_stations"),
        F.sum("n_hours_i").cast("long").alias("n_hours"),
    ).select(
        F.lit("month").alias("level"), "year", "month", F.lit(None).cast("string").alias("station_id"),
        "total_value", "n_stations", "n_hours",
    )
    year_level = sm.groupBy("year").agg(
        F.sum("total_value").alias("total_value"),
        F.countDistinct("station_id").cast("int").alias("n_stations"),
        F.sum("n_hours_i").cast("long").alias("n_hours"),
    ).select(
        F.lit("year").alias("level"), "year", F.lit(None).cast("int").alias("month"),
        F.lit(None).cast("string").alias("station_id"), "total_value", "n_stations", "n_hours",
    )
    return station_level.unionByName(month_level).unionByName(year_level)


def totals_in_zone(readings: DataFrame, zone: str) -> DataFrame:
    """Hourly, daily and monthly totals in the local time of a named zone, such as ``Europe/Berlin``.

    An hour that the clocks repeat is two hours, and a day has its real length.  Readings are
    reduced to hours once; days and months are sums of hours.  Rows are dealt by month, so that all
    three are summed up where the rows are.
    """
    instant = F.unix_micros("timestamp")
    wall = F.unix_micros(F.from_utc_timestamp("timestamp", zone))
    rows = readings.select(
        "station_id", "value",
        (instant - F.pmod(wall, F.lit(MICROS_PER_HOUR))).alias("start"),
        F.date_from_unix_date(floor_div(wall, MICROS_PER_DAY).cast("int")).alias("first_day"),
    ).withColumn("month", F.trunc("first_day", "MM"))
    hours = deal(rows, readings, "station_id", "month").groupBy("station_id", "month", "first_day", "start").agg(
        F.sum(F.col("value").cast("long")).alias("total_value"), F.count(F.lit(1)).alias("n_readings")
    )

    def midnight(day):
        wall_clock = F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))
        return F.unix_micros(F.to_utc_timestamp(wall_clock, zone))

    def sums(rows, first_day, next_start):
        return (
            rows.withColumn("first_day", first_day)
            .groupBy("station_id", "month", "first_day")
            .agg(F.sum("total_value").alias("total_value"), F.sum("n_readings").alias("n_readings"))
            .withColumn("start", midnight(F.col("first_day")))
            .withColumn("end", midnight(next_start))
        )

    days = sums(hours, F.col("first_day"), F.date_add("first_day", 1))
    months = sums(days, F.col("month"), F.add_months("first_day", 1))
    levels = [("hour", hours.withColumn("end", F.col("start") + F.lit(MICROS_PER_HOUR))), ("day", days), ("month", months)]
    parts = [
        rows.select(
            F.lit(level).alias("level"), "station_id", F.timestamp_micros("start").alias("period_start"),
            ((F.col("end") - F.col("start")) / F.lit(MICROS_PER_MINUTE)).cast("int").alias("period_minutes"),
            "total_value", "n_readings",
        )
        for level, rows in levels
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
