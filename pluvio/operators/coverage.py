"""How complete the hourly history is, and what that means for the alerts drawn from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.calendar import LOCAL, MICROS_PER_HOUR, LocalCalendar
from pluvio.functions.numeric import exact_mean, to_hundredths
from pluvio.operators.alerts import monthly_with_history
from pluvio.operators.rollups import month_to_date_totals


def hourly_gap_report(hourly: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Per station, the hours without a row between its first and its last hour.

    The window runs over one row per hour of a station, which the calendar bounds.
    """
    hours = hourly.select("station_id", cal.hour_start("timestamp_hour").alias("hour")).distinct()
    before = F.lag("hour").over(Window.partitionBy("station_id").orderBy("hour"))
    since = ((F.unix_micros("hour") - F.unix_micros(before)) / F.lit(MICROS_PER_HOUR)).cast("long")
    gaps = hours.withColumn("missing", F.coalesce(since - 1, F.lit(0)))
    return gaps.groupBy("station_id").agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        F.count(F.lit(1)).alias("n_hours"),
        F.sum("missing").alias("n_missing"),
        F.count_if(F.col("missing") > 0).alias("n_gaps"),
        F.max("missing").alias("longest_gap"),
    )


def alert_coverage_review(
    hourly: DataFrame, stations: DataFrame, min_share: float = 0.9, cal: LocalCalendar = LOCAL
) -> DataFrame:
    """Every past alert judged again by the well-covered months of its history alone.

    A month counts as complete when at least ``min_share`` of its hours have a row.  The
    verdict is ``unproven`` without any such month, ``withdrawn`` when the total does not
    beat their mean, else ``confirmed``.
    """
    hours = hourly.groupBy("station_id", cal.hour_start("timestamp_hour").alias("timestamp_hour")).agg(
        F.sum(F.col("value").cast("long")).alias("value")
    )
    days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    months = monthly_with_history(hours, cal).withColumn("month_share", F.col("n_hours") / (days * 24))
    earlier = Window.partitionBy("station_id", "month").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    complete = F.col("month_share") >= F.lit(min_share)
    judged = (
        months.withColumn("n_complete", F.count_if(complete).over(earlier).cast("int"))
        .withColumn("complete_sum", F.sum(F.when(complete, F.col("total_value"))).over(earlier))
        .where((F.col("n_years") > 0) & (F.col("total_value") > F.col("avg_value")))
        .withColumn(
            "complete_avg",
            F.when(F.col("n_complete") > 0, to_hundredths(exact_mean(F.col("complete_sum"), F.col("n_complete")))),
        )
    )
    verdict = (
        F.when(F.col("n_complete") == 0, "unproven")
        .when(F.col("total_value") > F.col("complete_avg"), "confirmed")
        .otherwise("withdrawn")
    )
    return judged.join(stations.select(F.col("id").alias("station_id")), "station_id").select(
        "station_id", "year", "month", "total_value", "avg_value", "n_years", "n_complete", "complete_avg",
        "month_share", verdict.alias("verdict"),
    )


def exceedance_outlook(hourly: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """For every past day, in how many earlier years the rest of the month would have led to an alert.

    All days of a station-month travel as one row of at most 31 entries, so that the earlier
    years of a month are one short window.
    """
    days = month_to_date_totals(hourly, cal)
    months = days.groupBy(
        "station_id", F.year("local_date").alias("year"), F.month("local_date").alias("month")
    ).agg(
        F.sum("day_total").alias("total"),
        F.collect_list(F.struct(F.dayofmonth("local_date").alias("dom"), "local_date", "day_total", "mtd_total")).alias("days"),
    )
    earlier = Window.partitionBy("station_id", "month").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    known = (
        months.withColumn("history", F.collect_list("days").over(earlier))
        .withColumn("history_sum", F.sum("total").over(earlier))
        .withColumn("n_years", F.size("history"))
        .where(F.col("n_years") > 0)
        .withColumn("avg_value", to_hundredths(exact_mean(F.col("history_sum"), F.col("n_years"))))
        .withColumn("day", F.explode("days"))
    )

    def rest_of_month(year):
        return F.aggregate(
            year, F.lit(0).cast("long"), lambda s, d: s + F.when(d["dom"] > F.col("day.dom"), d["day_total"]).otherwise(0)
        )

    above = F.filter("history", lambda y: F.col("day.mtd_total") + rest_of_month(y) > F.col("avg_value"))
    return known.withColumn("n_above", F.size(above)).select(
        "station_id", "day.local_date", "day.mtd_total", "avg_value", "n_years", "n_above",
        (F.col("n_above") / F.col("n_years")).alias("likelihood"),
        (F.col("total") > F.col("avg_value")).alias("exceeded"),
    )


def missed_alerts(hourly: DataFrame, stations: DataFrame, estimates: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Station-months whose alert depends on missing hours.

    The alert history is repeated with the rain that ``estimates`` gives for the missing hours.  The
    verdict is ``missed`` if only the filled totals beat their average, and ``unfounded`` if only the
    stored ones do.  Months without any stored hour stay out of both histories.
    """
    day = cal.local_date("timestamp_hour")
    filled = estimates.groupBy("station_id", F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.sum("estimate").alias("added"), F.count("estimate").alias("n_filled")
    )
    months = monthly_with_history(hourly, cal).join(filled, ["station_id", "year", "month"], "left")
    whole = months.withColumn("whole", F.col("total_value") + F.coalesce("added", F.lit(0.0)))
    earlier = Window.partitionBy("station_id", "month").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)

    def hundredths(value: Column) -> Column:
        """Sums in another order differ in the last bits; that must not decide a half."""
        return F.round(F.round(value, 9), 2)

    judged = whole.select(
        "*", hundredths(F.col("whole")).alias("filled_total"), hundredths(F.avg("whole").over(earlier)).alias("filled_avg")
    ).where("n_years > 0")
    by_filled, by_stored = F.col("filled_total") > F.col("filled_avg"), F.col("total_value") > F.col("avg_value")
    return judged.where(by_filled != by_stored).join(stations.select(F.col("id").alias("station_id")), "station_id").select(
        "station_id", "year", "month", "total_value", "avg_value", "filled_total", "filled_avg",
        F.coalesce("n_filled", F.lit(0)).alias("n_filled"), F.when(by_filled, "missed").otherwise("unfounded").alias("verdict"),
    )
