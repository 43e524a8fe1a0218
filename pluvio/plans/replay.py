"""Many ingest runs worked out together.

Runs in order differ only in what each finds stored.  So every new row is given the number of the run
that brings it, and what a run finds is all that is stored before, with the rows up to its number.  The
jobs are then the same few however many runs there are, and the stored tables end as the runs one after
another would leave them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.numeric import to_hundredths
from pluvio.operators.alerts import alert_digests, rank_alerts
from pluvio.operators.rollups import in_day_range, monthly_totals, with_local_month
from pluvio.plans import ingest as I
from pluvio.plans.baseline import snapshot_of_months
from pluvio.plans.hourly import int_total
from pluvio.plans.warehouse import Warehouse
from pluvio.session import checkpoint_root
from pluvio.sources.pages import page_totals, reading_times

HOUR = ["station_id", "timestamp_hour"]


@dataclass(frozen=True)
class Run:
    """An ingest of the request dates from ``start`` to ``end``; a daily one also sends alerts."""

    start: dt.date
    end: dt.date
    clock: dt.datetime
    daily: bool
    request_id: int | None = None

    def dates(self) -> list[dt.date]:
        return [self.start + dt.timedelta(days=i) for i in range((self.end - self.start).days + 1)]


def hour_versions(stored: DataFrame, new: DataFrame, hours: DataFrame, covering: DataFrame, clocks: DataFrame, cal) -> DataFrame:
    """Every value that an hour of the covered dates has, with the run that stores it (0: stored before).

    A run sums up its own dates only, so a reading counts from the first run that covers its date and
    is not before the one that brought it.  ``new`` has the number of that one as ``run``.
    """
    row = ["station_id", cal.hour_start("timestamp").alias("timestamp_hour"), F.col("value").cast("long").alias("value")]
    seen = F.array_min(F.filter("runs", lambda n: n >= F.col("run")))
    first = stored.withColumn("local_date", cal.local_date("timestamp")).join(covering, "local_date").select(*row, F.col("runs")[0].alias("run"))
    later = new.join(covering, "local_date").select(*row, seen.alias("run")).where("run is not null")
    sums = first.unionByName(later).groupBy(*HOUR, "run").agg(F.sum("value").alias("total")).join(clocks, "run")
    before = hours.join(covering, "local_date", "left_semi").select(
        *HOUR, F.lit(0).alias("run"), F.col("value").cast("long").alias("old_value"), F.col("updated_at").alias("clock")
    )
    in_order = Window.partitionBy(*HOUR).orderBy("run")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valued = sums.unionByName(before, allowMissingColumns=True).select(
        *HOUR, "run", F.coalesce(int_total(F.sum("total").over(so_far)), F.col("old_value")).alias("value"),
        F.first("clock").over(so_far).alias("updated_at"),
    )
    earlier = F.lag("value").over(in_order)
    return valued.select(
        "*", cal.local_date("timestamp_hour").alias("local_date"), (F.col("value") - F.coalesce(earlier, F.lit(0))).alias("change"),
        earlier.isNull().alias("is_new"), F.lead("run").over(in_order).isNull().alias("is_last"),
    )


def load_runs(wh: Warehouse, pages: DataFrame, runs: list[Run]) -> DataFrame:
    """Load the landed pages of all ``runs`` as if these ran one after another.

    Readings, stations, hourly totals, refused units, alerts, messages and baseline are stored.  Returns
    the totals of each run: what it read, refused and added, and how many alerts followed.
    """
    spark, cal = wh.spark, wh.cal
    checkpoint_root(spark)
    numbered = list(enumerate(runs, 1))
    asked = spark.createDataFrame(
        [(n, r.request_id, r.daily, r.start, r.end, r.clock) for n, r in numbered],
        "run int, request_id long, daily boolean, start date, end date, clock timestamp",
    ).coalesce(1).checkpoint()
    clocks = F.broadcast(asked.select("run", "clock"))
    days = asked.select("run", F.explode(F.sequence("start", "end")).alias("local_date"))
    covering = F.broadcast(days.groupBy("local_date").agg(F.array_sort(F.collect_list("run")).alias("runs")).coalesce(1).checkpoint())
    # A unit is loaded whole by the first run that covers it; later ones find all its keys stored.
    loaded_by = covering.select(F.col("local_date").alias("request_date"), F.col("runs")[0].alias("run"))

    batch = I.page_batch(pages.join(F.broadcast(loaded_by), "request_date", "left_semi"), cal=cal)
    wh.overwrite_quarantine(batch.rejected, sorted({d for r in runs for d in r.dates()}))

    stored, known, hours = wh.all_readings(), wh.stations(), wh.hourly()
    candidates = batch.accepted_readings().join(F.broadcast(loaded_by), "request_date")
    firsts = I.unstored_readings(candidates, reading_times(batch.accepted_pages(), cal), stored, ["run", *I.READING_ORDER])
    readings = firsts.drop(*I.READING_ORDER).join(clocks, "run").withColumnRenamed("clock", "extraction_timestamp").checkpoint()
    wh.append_readings(readings)

    listed = I.first_stations(batch.accepted_stations().join(F.broadcast(loaded_by), "request_date"), ["run", *I.STATION_ORDER])
    stations = listed.join(known.select("id"), "id", "left_anti").join(clocks, "run").withColumnRenamed("clock", "extraction_timestamp").checkpoint()
    wh.append_stations(stations)

    span = min(r.start for r in runs), max(r.end for r in runs)
    versions = hour_versions(
        in_day_range(stored, "timestamp", *span, cal), readings, in_day_range(hours, "timestamp_hour", *span, cal), covering, clocks, cal
    ).checkpoint()
    wh.overwrite_hourly_dates(versions.where("is_last").withColumn("value", F.col("value").cast("int")))

    month = ["station_id", "year", "month"]
    changes = with_local_month(versions.where("run > 0"), cal).groupBy(*month, "run").agg(F.sum("change").alias("total_value"))
    months = monthly_totals(hours, None, cal).select(*month, F.lit(0).alias("run"), "total_value").unionByName(changes).checkpoint()
    names = known.select("id", "name", F.lit(0).alias("run")).unionByName(stations.select("id", "name", "run"))
    alerts = _alerts(wh, [(n, r) for n, r in numbered if r.daily], months, names)

    def ones(rows: DataFrame, figure: str) -> DataFrame:
        return rows.groupBy("run").agg(F.count(F.lit(1)).alias(figure))

    by_date = days.withColumnRenamed("local_date", "request_date")
    parts = [
        batch.parsed.groupBy("request_date").agg(*(c.alias(k) for k, c in page_totals().items())).join(F.broadcast(by_date), "request_date").drop("request_date"),
        ones(batch.rejected.join(F.broadcast(by_date), "request_date"), "n_rejected"),
        ones(readings, "n_new_readings"), ones(stations, "n_new_stations"), ones(versions.where("is_new and run > 0"), "n_new_hours"),
        *(ones(rows, "n_alerts") for rows in alerts),
    ]
    figures = asked.select("run", "request_id", "daily")
    for part in parts:
        figures = figures.unionByName(part, allowMissingColumns=True)
    counts = ["n_pages", "n_entries", "n_listed", "n_rejected", "n_new_readings", "n_new_stations", "n_new_hours"]
    if "n_alerts" not in figures.columns:
        figures = figures.withColumn("n_alerts", F.lit(None).cast("long"))
    return figures.groupBy("run").agg(
        F.max("request_id").alias("request_id"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts),
        F.when(F.bool_or("daily"), F.coalesce(F.sum("n_alerts"), F.lit(0))).alias("n_alerts"),
    )


def _alerts(wh: Warehouse, daily: list[tuple[int, Run]], months: DataFrame, names: DataFrame) -> list[DataFrame]:
    """Store the alerts and messages of the daily runs, and the baseline on the first of each month.

    The runs up to a new baseline share the one before it, and are compared with it together.
    """
    found, pending = [], []
    for i, (n, run) in enumerate(daily):
        pending.append((n, run.start, run.start.year, run.start.month))
        renewed = run.start.day == 1
        if not renewed and i + 1 < len(daily):
            continue
        asked = F.broadcast(wh.spark.createDataFrame(pending, "by_run int, processed_date date, year int, month int"))
        totals = months.join(asked, ["year", "month"]).where("run <= by_run").groupBy("by_run", "processed_date", "month", "station_id").agg(
            F.sum("total_value").alias("total_value")
        )
        base = wh.baseline().select("station_id", "month", to_hundredths(F.col("avg_value")).alias("avg_value"))
        located = names.select(F.col("id").alias("station_id"), F.col("name").alias("location"), "run")
        above = totals.join(base, ["station_id", "month"]).where("total_value > avg_value").join(located, "station_id").where("run <= by_run")
        ranked = rank_alerts(above.drop("run", "month"), "by_run")
        newest = {date: number for number, date, *_ in pending}
        wh.overwrite_alerts(ranked.where(F.col("by_run").isin(list(newest.values()))), list(newest))
        wh.overwrite_outbox(alert_digests(wh.alerts().where(F.col("processed_date").isin(list(newest)))), list(newest))
        found.append(ranked.withColumnRenamed("by_run", "run"))
        pending = []
        if renewed:
            first_open, _ = wh.cal.month_bounds(wh.cal.date_of(run.clock))
            cutoff = wh.cal.date_of(first_open)
            complete = months.where((F.col("run") <= n) & (F.make_date("year", "month", F.lit(1)) < F.lit(cutoff)))
            wh.replace_baseline(snapshot_of_months(complete.groupBy("station_id", "year", "month").agg(F.sum("total_value").alias("total_value")), run.clock))
    return found
