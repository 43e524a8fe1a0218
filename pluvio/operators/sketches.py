"""Approximate aggregates with bounded error, computed as mergeable sketches.

Both sketches aggregate partially on each partition and merge, so neither needs a
shuffle of raw rows nor a group held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.calendar import LOCAL, LocalCalendar


def approx_distinct_reporting_stations(readings: DataFrame, rsd: float = 0.01, cal: LocalCalendar = LOCAL) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting stations per local day."""
    return readings.groupBy(cal.local_date("timestamp").alias("local_date")).agg(
        F.approx_count_distinct("station_id", rsd).cast("double").alias("approx_stations")
    )


def approx_hourly_quantiles(hourly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of each station's wet hourly totals.

    ``percentile_approx`` keeps a Greenwald-Khanna summary with rank error at most
    ``n / accuracy``; the returned values are always actual data values.
    """
    wet = hourly.where(F.col("value") > 0)
    q = wet.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_wet"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "station_id", "n_wet",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"),
    )
