"""Ordered-sequence analyses per station: gaps, runs, events, rolling sums, uptime.

A window partitioned by station alone would put a hot station's whole history in one
task.  Here every window is partitioned by (station, time bucket) instead, and a small
per-bucket summary (one row per station and bucket) carries state across bucket edges:

* ``with_previous`` gives each row its predecessor in time, also across buckets;
* ``carry_forward`` gives each row the latest non-null marker at or before it.

Both are exact; the bucket width only trades task size against summary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.calendar import LOCAL, MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, LocalCalendar, floor_div
from pluvio.operators.dealing import deal

DEFAULT_BUCKET = MICROS_PER_DAY
SLOTS_PER_DAY = 288


def _bucket(ts: str, bucket_us: int):
    return floor_div(F.unix_micros(F.col(ts)), bucket_us)


def with_previous(df: DataFrame, key: str, ts: str, cols: list[str] = (), bucket_us: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``prev_<ts>`` and ``prev_<c>``: the previous row of the same key in time order."""
    cols = list(cols)
    d = deal(df.withColumn("_b", _bucket(ts, bucket_us)), df, key, "_b")
    w = Window.partitionBy(key, "_b").orderBy(ts)
    for c in [ts] + cols:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(w))
    last = d.groupBy(key, "_b").agg(F.max_by(F.struct(ts, *cols), F.col(ts)).alias("_last"))
    carry = last.select(key, "_b", F.lag("_last").over(Window.partitionBy(key).orderBy("_b")).alias("_carry"))
    d = d.join(carry, [key, "_b"], "left")
    first_in_bucket = F.col(f"_lag_{ts}").isNull()
    for c in [ts] + cols:
        d = d.withColumn(f"prev_{c}", F.when(first_in_bucket, F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")))
    return d.drop("_carry", *[f"_lag_{c}" for c in [ts] + cols])


def carry_forward(df: DataFrame, key: str, ts: str, marker: str, out: str) -> DataFrame:
    """Add ``out``: the latest non-null ``marker`` at or before each row (needs ``_b``)."""
    w = Window.partitionBy(key, "_b").orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = df.withColumn("_local", F.last(marker, ignorenulls=True).over(w))
    per_bucket = d.groupBy(key, "_b").agg(
        F.max_by(F.col(marker), F.when(F.col(marker).isNotNull(), F.col(ts))).alias("_blast")
    )
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(key, "_b", F.last("_blast", ignorenulls=True).over(wb).alias("_cin"))
    d = d.join(carry, [key, "_b"], "left")
    return d.withColumn(out, F.coalesce("_local", "_cin")).drop("_local", "_cin")


def reporting_gaps(readings: DataFrame, threshold_minutes: int = 60, bucket_us: int = DEFAULT_BUCKET) -> DataFrame:
    """Consecutive readings of a station further apart than the threshold."""
    p = with_previous(readings.select("station_id", "timestamp"), "station_id", "timestamp", [], bucket_us)
    diff = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    g = p.where(F.col("prev_timestamp").isNotNull() & (diff > F.lit(threshold_minutes * MICROS_PER_MINUTE)))
    return g.select(
        "station_id",
        F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        floor_div(diff, 1_000_000).alias("gap_seconds"),
    )


def repeated_value_runs(readings: DataFrame, min_len: int = 12, bucket_us: int = DEFAULT_BUCKET) -> DataFrame:
    """Maximal runs of equal non-zero values in time order, of at least ``min_len``."""
    p = with_previous(readings.select("station_id", "timestamp", "value"), "station_id", "timestamp", ["value"], bucket_us)
    starts = F.col("prev_timestamp").isNull() | (F.col("prev_value") != F.col("value"))
    p = p.withColumn("_start", F.when(starts, F.col("timestamp")))
    r = carry_forward(p, "station_id", "timestamp", "_start", "run_start")
    g = r.groupBy("station_id", "run_start").agg(
        F.max("timestamp").alias("run_end"), F.first("value").alias("value"), F.count(F.lit(1)).alias("n_readings")
    )
    return g.where((F.col("value") > 0) & (F.col("n_readings") >= F.lit(min_len))).select(
        "station_id", "run_start", "run_end", "value", "n_readings"
    )


def rain_events(readings: DataFrame, gap_minutes: int = 30, bucket_us: int = DEFAULT_BUCKET) -> DataFrame:
    """Wet readings grouped into events split by dry intervals longer than the gap."""
    spans = reading_spans(readings.where(F.col("value") > 0), gap_minutes, bucket_us)
    return spans_as_events(spans)


def spans_as_events(spans: DataFrame) -> DataFrame:
    """Spans of wet readings under the column names of rain events."""
    names = {"span_start": "event_start", "span_end": "event_end", "n_readings": "n_wet"}
    return spans.withColumnsRenamed(names)


def reading_spans(readings: DataFrame, gap_minutes: int, bucket_us: int = DEFAULT_BUCKET) -> DataFrame:
    """Readings of a station grouped into spans without an interval longer than the gap.

    Readings less than a gap apart are summed up by time slot first, as no slot is wider than the gap.  So
    only slots are put in order, and a task needs no memory for single readings.
    """
    slot_us = max(gap_minutes * MICROS_PER_MINUTE, 0) + 1
    rows = readings.select("station_id", "timestamp", "value", _bucket("timestamp", bucket_us).alias("_b"))
    slots = deal(rows, readings, "station_id", "_b").groupBy("station_id", "_b", _bucket("timestamp", slot_us).alias("_slot")).agg(
        F.min("timestamp").alias("span_start"),
        F.max("timestamp").alias("span_end"),
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(F.col("value").cast("long")).alias("total_value"),
        F.max("value").alias("peak_value"),
    )
    return merge_spans(merge_spans(slots, gap_minutes, "_b"), gap_minutes)


def merge_spans(spans: DataFrame, gap_minutes: int, *within: str) -> DataFrame:
    """The spans of all readings from those of separate parts of them, in any order.

    Spans that overlap, or lie no further apart than the gap, become one; with ``within``, only those
    that are equal in these columns.
    """
    part = ["station_id", *within]
    in_order = Window.partitionBy(*part).orderBy("span_start", "span_end")
    ended = F.max("span_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("span_start") - F.unix_micros("ended") > F.lit(gap_minutes * MICROS_PER_MINUTE)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.withColumn("ended", ended)
        .withColumn("span", F.count_if(F.col("ended").isNull() | apart).over(so_far))
        .groupBy(*part, "span")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            F.sum("n_readings").alias("n_readings"),
            F.sum("total_value").alias("total_value"),
            F.max("peak_value").alias("peak_value"),
        )
        .drop("span", *within)
    )


def gaps_between_spans(spans: DataFrame) -> DataFrame:
    """The silent periods of each station, from the merged spans of its readings."""
    ended = F.lag("span_end").over(Window.partitionBy("station_id").orderBy("span_start"))
    gaps = spans.select("station_id", ended.alias("gap_start"), F.col("span_start").alias("gap_end")).where("gap_start is not null")
    return gaps.withColumn("gap_seconds", floor_div(F.unix_micros("gap_end") - F.unix_micros("gap_start"), 1_000_000))


def max_rolling_intensity(readings: DataFrame, width_minutes: int = 60, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Per station and local day, the heaviest ``[t, t + width)`` sum starting at a reading.

    Windows are partitioned by (station, local day).  Rows from the following days that a
    window can reach are copied into the day as look-ahead rows, so each partition holds
    about one day of one station, never a whole history.  A sum is the difference of two running
    totals, so its cost does not depend on how many readings the width holds.
    """
    width_us = width_minutes * MICROS_PER_MINUTE
    # A day needs the readings that one of its windows can reach: those less than a width after it.
    reached_from = cal.local_date(F.timestamp_micros(F.unix_micros("timestamp") - F.lit(width_us)))
    rows = readings.select(
        "station_id", "timestamp", F.unix_micros("timestamp").alias("_us"), F.col("value").cast("long").alias("value"),
        F.explode(F.sequence(reached_from, cal.local_date("timestamp"))).alias("local_date"),
    )
    w = Window.partitionBy("station_id", "local_date").orderBy("_us")
    until = F.sum("value").over(w.rangeBetween(Window.unboundedPreceding, width_us - 1))
    before = F.sum("value").over(w.rangeBetween(Window.unboundedPreceding, -1))
    sums = deal(rows, readings, "station_id", "local_date").withColumn("win", until - F.coalesce(before, F.lit(0)))
    sums = sums.where(cal.local_date("timestamp") == F.col("local_date"))
    best = sums.groupBy("station_id", "local_date").agg(F.min(F.struct((-F.col("win")).alias("neg"), "timestamp")).alias("b"))
    return best.select("station_id", "local_date", (-F.col("b.neg")).alias("max_sum"), F.col("b.timestamp").alias("window_start"))


def dry_spells(daily: DataFrame, min_days: int = 7) -> DataFrame:
    """Runs of consecutive dry reporting days (daily totals of zero) per station.

    Works on daily totals, whose per-station window is bounded by the calendar.
    """
    dry = daily.where(F.col("total_value") == 0).select("station_id", "local_date")
    w = Window.partitionBy("station_id").orderBy("local_date")
    g = dry.withColumn("grp", F.date_sub("local_date", F.row_number().over(w)))
    s = g.groupBy("station_id", "grp").agg(
        F.min("local_date").alias("start_date"), F.max("local_date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("n_days")
    )
    return s.where(F.col("n_days") >= F.lit(min_days)).select("station_id", "start_date", "end_date", "n_days")


def station_uptime(readings: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Share of each day's 5-minute slots with a reading, from first to last reporting day."""
    slots = readings.groupBy(
        "station_id", cal.local_date("timestamp").alias("local_date"), cal.slot_start("timestamp", 5).alias("slot")
    ).agg(F.count(F.lit(1)).alias("n"))
    days = slots.groupBy("station_id", "local_date").agg(
        F.count(F.lit(1)).cast("int").alias("n_slots"), F.sum("n").alias("n_readings")
    )
    span = days.groupBy("station_id").agg(F.min("local_date").alias("lo"), F.max("local_date").alias("hi"))
    cal_days = span.select("station_id", F.explode(F.sequence("lo", "hi")).alias("local_date"))
    j = cal_days.join(days, ["station_id", "local_date"], "left")
    n_slots = F.coalesce("n_slots", F.lit(0))
    return j.select(
        "station_id", "local_date", n_slots.cast("int").alias("n_slots"),
        (n_slots / F.lit(float(SLOTS_PER_DAY))).alias("uptime"),
        F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
    )


def network_wet_fraction(readings: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Per 5-minute slot: stations reporting, stations wet, and the wet share."""
    per = readings.groupBy(cal.slot_start("timestamp", 5).alias("slot_start"), "station_id").agg(
        F.sum(F.col("value").cast("long")).alias("s")
    )
    g = per.groupBy("slot_start").agg(
        F.count(F.lit(1)).cast("int").alias("n_reporting"), F.count_if(F.col("s") > 0).cast("int").alias("n_wet")
    )
    return g.withColumn("wet_fraction", F.col("n_wet") / F.col("n_reporting"))
