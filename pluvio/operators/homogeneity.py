"""Lasting steps in a gauge's rainfall, as left by a new site or device.

Rain varies far more than gauges do, so a station is judged by its ratio to its neighbours.  The
test is that of Alexandersson for a shift in the mean of a standardised series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.calendar import LOCAL, LocalCalendar
from pluvio.operators.dealing import deal


def neighbour_ratios(hourly: DataFrame, nearest: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Per station and month, its rainfall over the mean of its neighbours.

    Only hours count in which the station and all its neighbours have a row; months in which either
    side had no rain are left out.  Each row is sent to the stations it is a neighbour of, so one
    grouping by station and hour brings the values of all sides together.
    """
    month = cal.month_start_date(cal.local_date("timestamp_hour")).alias("month_start")
    rows = deal(hourly.select("station_id", "timestamp_hour", month, F.col("value").cast("long").alias("value")), hourly, "station_id")
    sides = nearest.groupBy("id").agg(F.count(F.lit(1)).alias("n_sides"))
    own = rows.join(sides, F.col("station_id") == F.col("id")).select(
        "id", "month_start", "timestamp_hour", F.col("value").alias("own"), F.lit(None).cast("long").alias("other"), "n_sides"
    )
    others = rows.join(nearest.select("id", "neighbor_id"), F.col("station_id") == F.col("neighbor_id")).select(
        "id", "month_start", "timestamp_hour", F.lit(None).cast("long").alias("own"), F.col("value").alias("other"), F.lit(None).cast("long").alias("n_sides")
    )
    hours = (
        deal(own.unionByName(others), hourly, "id", "month_start").groupBy("id", "month_start", "timestamp_hour")
        .agg(F.sum("own").alias("own"), F.sum("other").alias("other"), F.count("other").alias("n_others"), F.max("n_sides").alias("n_sides"))
        .where(F.col("own").isNotNull() & (F.col("n_others") == F.col("n_sides")))
    )
    months = hours.groupBy("id", "month_start").agg(
        F.sum("own").alias("own"), F.sum("other").alias("other"), F.max("n_sides").alias("n_sides")
    )
    # One division of whole numbers, so that equal ratios are equal to the last bit.
    ratio = (F.col("own") * F.col("n_sides")).cast("double") / F.col("other").cast("double")
    return months.where((F.col("own") > 0) & (F.col("other") > 0)).select(F.col("id").alias("station_id"), "month_start", ratio.alias("ratio"))


def baseline_breaks(
    hourly: DataFrame, nearest: DataFrame, min_months: int = 10, critical: float = 8.1, cal: LocalCalendar = LOCAL
) -> DataFrame:
    """The likeliest step in each station's ratio to its neighbours, and whether it counts as a break.

    All splits of a station's months are tried with running sums.  Of equal statistics the earliest
    split counts.  Stations with fewer than ``min_months`` months or a constant ratio are left out.
    """
    station = Window.partitionBy("station_id")
    so_far = station.orderBy("month_start").rowsBetween(Window.unboundedPreceding, -1)
    logs = neighbour_ratios(hourly, nearest, cal).withColumn("y", F.log("ratio"))
    spread = logs.select(
        "*", F.count(F.lit(1)).over(station).alias("n"), F.avg("y").over(station).alias("mean"), F.stddev_samp("y").over(station).alias("sd"),
        F.min("ratio").over(station).alias("lowest"), F.max("ratio").over(station).alias("highest"),
    ).where((F.col("n") >= min_months) & (F.col("n") > 1) & (F.col("lowest") < F.col("highest")))
    splits = spread.select(
        "*", F.count(F.lit(1)).over(so_far).alias("k"), F.sum("y").over(so_far).alias("y_before"), F.sum("y").over(station).alias("y_all")
    ).where(F.col("k") > 0)
    before, after = F.col("y_before") / F.col("k"), (F.col("y_all") - F.col("y_before")) / (F.col("n") - F.col("k"))
    z_before, z_after = (before - F.col("mean")) / F.col("sd"), (after - F.col("mean")) / F.col("sd")
    tried = splits.select(
        "station_id", F.col("n").cast("int").alias("n_months"), F.col("month_start").alias("break_month"),
        (F.col("k") * z_before * z_before + (F.col("n") - F.col("k")) * z_after * z_after).alias("statistic"),
        F.exp(before).alias("ratio_before"), F.exp(after).alias("ratio_after"),
    )
    # Sums in another order differ in the last bits; equal statistics must not.
    order = F.struct(-F.round("statistic", 9), "break_month")
    columns = [c for c in tried.columns if c != "station_id"]
    best = tried.groupBy("station_id").agg(F.min_by(F.struct(*columns), order).alias("best")).select("station_id", "best.*")
    return best.withColumn("is_break", F.col("statistic") > F.lit(critical))
