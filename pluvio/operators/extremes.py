"""How rare the heaviest rain of a year was.

A station has too few years to fit a distribution to it alone.  So each station only gives its own
mean, and the spread around that mean is fitted over the whole network (the index-flood method).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.calendar import LOCAL, MICROS_PER_HOUR, LocalCalendar
from pluvio.operators.dealing import deal

EULER_GAMMA = 0.5772156649


def yearly_maxima(
    hourly: DataFrame, durations: Sequence[int], min_share: float = 0.9, cal: LocalCalendar = LOCAL
) -> DataFrame:
    """The heaviest spell of each duration (hours) that starts in each well-covered local year.

    A year counts with rows in at least ``min_share`` of its hours.  Of equal spells the earliest
    counts.  A spell can end in the next year, so that year's first hours are also handed to the
    year before: every station-year is then a window of its own, and no station is one long window.

    Returns station_id, year, duration_hours, max_total, started_at.
    """
    longest = max(durations)
    year = F.year(cal.local_date("timestamp_hour"))
    new_year = cal.date_start(F.make_date(year, F.lit(1), F.lit(1)))
    since = F.unix_micros("timestamp_hour") - F.unix_micros(new_year)
    years = F.when(since < (longest - 1) * MICROS_PER_HOUR, F.array(year, year - 1)).otherwise(F.array(year))
    rows = hourly.select(
        "station_id", F.unix_micros("timestamp_hour").alias("at"), F.col("value").cast("long").alias("value"),
        year.alias("own_year"), F.explode(years).alias("year"),
    )
    ahead = Window.partitionBy("station_id", "year").orderBy("at")
    hour = F.floor(F.col("at") / MICROS_PER_HOUR)
    spells = deal(rows, hourly, "station_id", "year").select("*", F.lag(hour).over(ahead).alias("hour_before"), *(
        F.sum("value").over(ahead.rangeBetween(0, d * MICROS_PER_HOUR - 1)).alias(f"total_{d}") for d in durations
    )).where("own_year = year")
    heaviest = spells.groupBy("station_id", "year").agg(
        F.count_if(F.col("hour_before").isNull() | (F.col("hour_before") < hour)).alias("n_hours"),
        *(F.max(F.struct(f"total_{d}", (-F.col("at")).alias("latest"))).alias(f"most_{d}") for d in durations),
    )
    in_year = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31))) * 24
    each = F.explode(F.array(*(
        F.struct(F.lit(d).alias("duration_hours"), F.col(f"most_{d}")[f"total_{d}"].alias("max_total"),
                 F.timestamp_micros(-F.col(f"most_{d}")["latest"]).alias("started_at"))
        for d in durations
    )))
    return heaviest.where(F.col("n_hours") / in_year >= min_share).select("station_id", "year", each.alias("spell")).select(
        "station_id", "year", "spell.*"
    )


def return_periods(
    hourly: DataFrame, durations: Sequence[int] = (1, 3, 6, 12, 24), min_share: float = 0.9, cal: LocalCalendar = LOCAL
) -> DataFrame:
    """The heaviest spells of each year, and once in how many years one as heavy is expected.

    A Gumbel distribution is fitted by L-moments: its scale follows from half the mean difference
    between two years, relative to the station's mean and averaged over all stations by their years.
    Stations with fewer than two counted years are left out.  The period is null for a station
    without rain, and for a duration whose maxima never vary.
    """
    station = Window.partitionBy("station_id", "duration_hours")
    maxima = yearly_maxima(hourly, durations, min_share, cal).select(
        "*", F.count(F.lit(1)).over(station).alias("n"), F.avg("max_total").over(station).alias("mean"),
        F.row_number().over(station.orderBy("max_total", "year")).alias("place"),
    ).where("n > 1").checkpoint()
    # Each value is added once for every smaller one and taken off once for every larger one.
    differences = F.sum((2 * F.col("place") - F.col("n") - 1) * F.col("max_total"))
    spreads = maxima.where("mean > 0").groupBy("station_id", "duration_hours", "n", "mean").agg(
        (differences / (F.col("n") * (F.col("n") - 1))).alias("spread")
    )
    network = spreads.groupBy("duration_hours").agg(
        (F.sum(F.col("n") * F.col("spread") / F.col("mean")) / F.sum("n") / math.log(2)).alias("scale")
    ).where("scale > 0")
    scale = F.col("scale")
    reduced = (F.col("max_total") / F.col("mean") - (1 - EULER_GAMMA * scale)) / scale
    chance = -F.expm1(-F.exp(-reduced))
    period = F.when(chance > 0, 1 / chance).otherwise(F.lit(math.inf))
    return maxima.join(network, "duration_hours", "left").select(
        "station_id", "duration_hours", "year", "max_total", "started_at",
        F.when((F.col("mean") > 0) & scale.isNotNull(), period).alias("return_period"),
    )
