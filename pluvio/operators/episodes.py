"""Alert episodes: one notice when an alert begins, reminders while it lasts, one when it ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.alerts import averages_of_earlier_years
from pluvio.operators.rollups import running_month_totals


def alert_episodes(daily: DataFrame, stations: DataFrame, remind_days: int = 7) -> DataFrame:
    """The notices that follow from day totals (station_id, local_date, day_total).

    A registered station is in alert on a date when its month total so far is above its average of
    earlier years.  Between two dates with rows the total stands still, so a station's dates are
    handled as stretches, of which there are no more than dates with rows.  A run of dates in alert
    can cross months; a run that reaches the last date of the table is still open.
    """
    last = F.lit(daily.agg(F.max("local_date")).first()[0]).cast("date")
    in_month = Window.partitionBy("station_id", F.trunc("local_date", "MM")).orderBy("local_date")
    ends = F.coalesce(F.date_sub(F.lead("local_date").over(in_month), 1), F.last_day("local_date"))
    days = running_month_totals(daily).withColumn("until", F.least(ends, last))
    dated = days.withColumns({"year": F.year("local_date"), "month": F.month("local_date")})
    named = stations.select(F.col("id").alias("station_id"), F.col("name").alias("location"))
    alert = (
        dated.join(averages_of_earlier_years(daily), ["station_id", "year", "month"])
        .where(F.col("mtd_total") > F.col("avg_value"))
        .join(named, "station_id")
        .select("station_id", "location", F.col("local_date").alias("since"), "until", F.col("mtd_total").alias("total_value"), "avg_value")
    )
    in_order = Window.partitionBy("station_id").orderBy("since")
    before, after = F.lag("until").over(in_order), F.lead("since").over(in_order)
    opens = F.when(before.isNull() | (F.col("since") > F.date_add(before, 1)), F.col("since"))
    stretches = (
        alert.withColumn("opens", opens)
        .withColumn("ends", after.isNull() | (after > F.date_add("until", 1)))
        .withColumn("opened_on", F.last("opens", ignorenulls=True).over(in_order))
    )
    first = F.date_add("since", F.pmod(-F.datediff("since", "opened_on"), F.lit(remind_days)).cast("int"))
    due = F.when(
        F.col("first") <= F.col("until"),
        F.transform(
            F.sequence(F.lit(0), F.floor(F.datediff("until", "first") / remind_days).cast("int")),
            lambda i: F.date_add("first", i * remind_days),
        ),
    )
    facts = ["opened_on", "location", "total_value", "avg_value"]
    lasting = stretches.withColumn("first", first).select("station_id", F.explode(due).alias("notice_date"), *facts)
    lasting = lasting.withColumn("kind", F.when(F.col("notice_date") == F.col("opened_on"), "open").otherwise("remind"))
    closed = stretches.where(F.col("ends") & (F.col("until") < last)).select(
        "station_id", F.date_add("until", 1).alias("notice_date"), *facts, F.lit("close").alias("kind")
    )
    return lasting.unionByName(closed).select("station_id", "notice_date", "kind", *facts)
