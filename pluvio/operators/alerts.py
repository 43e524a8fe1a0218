"""Exceedance of a station's historical monthly average, and the alert texts.

A station's baseline for month ``m`` of year ``y`` is the exact mean of its totals for
month ``m`` in the local years before ``y`` that have any hourly row for that month,
rounded half away from zero to hundredths.  The alert compares the current month total
with it strictly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.calendar import LOCAL, LocalCalendar, parse_date
from pluvio.functions.numeric import exact_mean, to_hundredths
from pluvio.operators.rollups import _prune_dates, monthly_totals, with_local_month
from pluvio.session import checkpoint_root

# English month names for the digest label ("June, 2024").
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

SUBJECT_PREFIX = "🚨 Rainfall Alert: Station(s) Exceeding Monthly Average in "
MESSAGE_PREFIX = "The following station(s) exceeded the monthly average rainfall in "


def month_label(date) -> str:
    d = parse_date(date)
    return f"{MONTH_NAMES[d.month - 1]}, {d.year:04d}"


def exceedances_for_date(hourly: DataFrame, date, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Stations whose month total for ``date``'s month beats their earlier-years mean.

    Only rows of that month number are kept (a partition predicate on date-partitioned
    tables).  This year's total and the sum and number of the earlier years come from one
    aggregation per station.

    Columns: station_id, total_value, avg_value (DECIMAL(23,2)).  Station rows are not
    consulted here.
    """
    d = parse_date(date)
    _, hi = cal.month_bounds(d)
    rows = _prune_dates(hourly, None, cal.date_of(hi))
    if "local_date" in rows.columns:
        rows = rows.where(F.month("local_date") == F.lit(d.month))
    rows = with_local_month(rows.where(F.col("timestamp_hour") < F.lit(hi)), cal)
    value, earlier = F.col("value").cast("long"), F.col("year") < F.lit(d.year)
    totals = rows.where(F.col("month") == F.lit(d.month)).groupBy("station_id").agg(
        F.sum(F.when(~earlier, value)).alias("total_value"),
        F.sum(F.when(earlier, value)).alias("s"),
        F.size(F.collect_set(F.when(earlier, F.col("year")))).alias("n"),
    )
    average = F.when(F.col("n") > 0, to_hundredths(exact_mean(F.col("s"), F.col("n"))))
    return totals.select("station_id", "total_value", average.alias("avg_value")).where(F.col("total_value") > F.col("avg_value"))


def rank_alerts(alerts: DataFrame, *by: str) -> DataFrame:
    """1-based position by total descending, then station id (binary order), among equal ``by``.

    Only the counts of the distinct totals are added up in one place; the stations are
    numbered within their total.  The alerts are stored first, as they are read twice.
    """
    checkpoint_root(alerts.sparkSession)
    alerts = alerts.checkpoint()
    higher = Window.partitionBy(*by).orderBy(F.col("total_value").desc()).rowsBetween(Window.unboundedPreceding, -1)
    counts = alerts.groupBy(*by, "total_value").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select(*by, "total_value", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("n_before"))
    within = F.row_number().over(Window.partitionBy(*by, "total_value").orderBy("station_id"))
    return (
        alerts.withColumn("within", within)
        .join(before, [*by, "total_value"])
        .withColumn("alert_rank", (F.col("n_before") + F.col("within")).cast("int"))
        .drop("within", "n_before")
    )


def exceedance_alerts(hourly: DataFrame, stations: DataFrame, date, cal: LocalCalendar = LOCAL) -> DataFrame:
    """The alert set of ``date``: registered stations above their historical average."""
    ex = exceedances_for_date(hourly, date, cal)
    named = ex.join(
        stations.select(F.col("id").alias("station_id"), F.col("name").alias("location")), "station_id"
    )
    return rank_alerts(named).select("station_id", "location", "total_value", "avg_value", "alert_rank")


def unmatched_exceedances(hourly: DataFrame, stations: DataFrame, date, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Exceeding stations that the alert drops because they have no station row."""
    ex = exceedances_for_date(hourly, date, cal)
    return ex.join(stations.select(F.col("id").alias("station_id")), "station_id", "left_anti").select(
        "station_id", "total_value", "avg_value"
    )


def alert_from_snapshot(
    hourly: DataFrame, snapshot: DataFrame, stations: DataFrame, date, cal: LocalCalendar = LOCAL
) -> DataFrame:
    """The alert set of ``date`` against a stored baseline snapshot (daily job path)."""
    from pluvio.operators.rollups import current_month_total

    d = parse_date(date)
    totals = current_month_total(hourly, d, cal).select("station_id", "total_value")
    base = snapshot.where(F.col("month") == F.lit(d.month)).select(
        "station_id", to_hundredths(F.col("avg_value")).alias("avg_value")
    )
    named = (
        totals.join(base, "station_id")
        .join(stations.select(F.col("id").alias("station_id"), F.col("name").alias("location")), "station_id")
        .where(F.col("total_value") > F.col("avg_value"))
    )
    return rank_alerts(named).select("station_id", "location", "total_value", "avg_value", "alert_rank")


# ---------------------------------------------------------------------------
# Every month at once
# ---------------------------------------------------------------------------

def monthly_with_history(hourly: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Every station-month total with the count, sum and mean of its earlier years.

    The history window is partitioned by (station, month of year); each partition holds
    one row per year, so it stays tiny whatever the volume of readings.
    """
    monthly = monthly_totals(hourly, None, cal)
    w = Window.partitionBy("station_id", "month").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return (
        monthly.withColumn("n_years", F.count(F.lit(1)).over(w).cast("int"))
        .withColumn("prev_sum", F.sum("total_value").over(w))
        .withColumn("mean18", F.when(F.col("n_years") > 0, exact_mean(F.col("prev_sum"), F.col("n_years"))))
        .withColumn("avg_value", to_hundredths(F.col("mean18")))
    )


def exceedance_history(hourly: DataFrame, stations: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """The alert set of every stored month."""
    h = monthly_with_history(hourly, cal).where(
        (F.col("n_years") > 0) & (F.col("total_value") > F.col("avg_value"))
    )
    return h.join(
        stations.select(F.col("id").alias("station_id"), F.col("name").alias("location")), "station_id"
    ).select("station_id", "year", "month", "location", "total_value", "avg_value")


def monthly_anomaly(hourly: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Difference and ratio of each station-month total to its earlier-years mean."""
    h = monthly_with_history(hourly, cal).where(F.col("n_years") > 0)
    ratio = F.when(
        F.col("prev_sum") != 0,
        F.col("total_value").cast("double") * F.col("n_years").cast("double") / F.col("prev_sum").cast("double"),
    )
    return h.select(
        "station_id", "year", "month", "total_value", "n_years", "avg_value",
        (F.col("total_value").cast("decimal(22,0)") - F.col("avg_value")).cast("decimal(24,2)").alias("anomaly"),
        ratio.alias("ratio"),
    )


def averages_of_earlier_years(daily: DataFrame) -> DataFrame:
    """Total and historical average of every station-month that has one, from daily sums.

    A month with any day counts as a year with data.
    """
    monthly = daily.groupBy("station_id", F.year("local_date").alias("year"), F.month("local_date").alias("month")).agg(
        F.sum("day_total").alias("total_value")
    )
    w = Window.partitionBy("station_id", "month").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return (
        monthly.withColumn("n_years", F.count(F.lit(1)).over(w))
        .withColumn("prev_sum", F.sum("total_value").over(w))
        .where(F.col("n_years") > 0)
        .select(
            "station_id", "year", "month", F.col("total_value").alias("month_total"),
            to_hundredths(exact_mean(F.col("prev_sum"), F.col("n_years"))).alias("avg_value"),
        )
    )


def first_exceedance_from_daily(daily: DataFrame) -> DataFrame:
    """First exceedance day per station-month from daily sums (station_id, local_date, day_total).

    The running total is a window over one station-month (at most 31 rows).
    """
    d = daily.select(
        "station_id", "local_date", "day_total",
        F.year("local_date").alias("year"), F.month("local_date").alias("month"),
    )
    wm = (
        Window.partitionBy("station_id", "year", "month")
        .orderBy("local_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    mtd = d.withColumn("mtd_total", F.sum("day_total").over(wm))
    crossed = mtd.join(averages_of_earlier_years(daily), ["station_id", "year", "month"]).where(F.col("mtd_total") > F.col("avg_value"))
    first = crossed.groupBy("station_id", "year", "month").agg(
        F.min(F.struct("local_date", "mtd_total")).alias("f"),
        F.first("month_total").alias("month_total"),
        F.first("avg_value").alias("avg_value"),
    )
    return first.select(
        "station_id", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.col("f.local_date").alias("first_day"), F.col("f.mtd_total").cast("long").alias("mtd_total"),
        F.col("month_total").cast("long").alias("month_total"), "avg_value",
    )


def first_exceedance_day(hourly: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """First local day each station-month's running total passes its historical mean."""
    daily = hourly.groupBy("station_id", cal.local_date("timestamp_hour").alias("local_date")).agg(
        F.sum(F.col("value").cast("long")).alias("day_total")
    )
    return first_exceedance_from_daily(daily)


def wettest_stations_top_k(hourly: DataFrame, k: int = 10, cal: LocalCalendar = LOCAL) -> DataFrame:
    """The ``k`` wettest stations of every local month (a per-month top-k)."""
    monthly = monthly_totals(hourly, None, cal)
    w = Window.partitionBy("year", "month").orderBy(F.col("total_value").desc(), F.col("station_id").asc())
    return (
        monthly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select("year", "month", F.col("rank").cast("int").alias("rank"), "station_id", "total_value")
    )


def exceedance_streaks(history: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar months in the exceedance history."""
    idx = F.col("year") * 12 + F.col("month") - 1
    w = Window.partitionBy("station_id").orderBy("idx")
    runs = history.select("station_id", idx.alias("idx")).withColumn(
        "grp", F.col("idx") - F.row_number().over(w)
    )
    g = runs.groupBy("station_id", "grp").agg(
        F.min("idx").alias("first_idx"), F.max("idx").alias("last_idx"), F.count(F.lit(1)).cast("int").alias("n_months")
    )

    def month_date(c):
        return F.make_date((F.col(c) / 12).cast("int"), (F.pmod(F.col(c), F.lit(12)) + 1).cast("int"), F.lit(1))

    return g.select(
        "station_id", month_date("first_idx").alias("start_month"), month_date("last_idx").alias("end_month"), "n_months"
    )


# ---------------------------------------------------------------------------
# Alert texts and digest
# ---------------------------------------------------------------------------

def alert_lines(alerts: DataFrame) -> DataFrame:
    """A four-line block and a one-line log form per alert."""
    sid = F.col("station_id")
    loc = F.col("location")
    total = F.col("total_value").cast("string")
    avg = F.col("avg_value").cast("decimal(23,2)").cast("string")
    block = F.concat(
        F.lit("Station ID: "), sid, F.lit("\nLocation: "), loc,
        F.lit("\nCumulative Rainfall: "), total, F.lit("mm\nHistorical Monthly Avg: "), avg, F.lit("mm\n"),
    )
    line = F.concat(
        F.lit("Station ID: "), sid, F.lit("; Location: "), loc,
        F.lit("; Cumulative Rainfall: "), total, F.lit("mm; Historical Monthly Avg: "), avg, F.lit("mm;"),
    )
    dated = [c for c in alerts.columns if c == "processed_date"]
    return alerts.select("station_id", "alert_rank", block.alias("block"), line.alias("line"), *dated)


def html_escape(text):
    """Escape ``&``, ``<`` and ``>`` (in that order), then turn line feeds into ``<br>``."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit("\n"), F.lit("<br>"))


def alert_digest(lines: DataFrame, date) -> DataFrame:
    """Zero or one message row for the month of ``date``.

    The message is one value by definition, so the blocks of the month are gathered into
    one group; the group has at most one block per registered station.
    """
    return _digests(lines, F.lit(month_label(date)))


def alert_digests(alerts: DataFrame) -> DataFrame:
    """The message of every ``processed_date`` that has alerts."""
    day = F.col("processed_date")
    name = F.element_at(F.array(*map(F.lit, MONTH_NAMES)), F.month(day))
    return _digests(alert_lines(alerts), F.concat(name, F.lit(", "), F.lpad(F.year(day).cast("string"), 4, "0")), "processed_date")


def _digests(lines: DataFrame, label: Column, *by: str) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct("alert_rank", "block")))
    g = lines.groupBy(label.alias("month_label"), *by).agg(
        F.array_join(F.transform(ordered, lambda x: x["block"]), "\n").alias("blocks"),
        F.count(F.lit(1)).cast("int").alias("n_alerts"),
    )
    label = F.col("month_label")
    message = F.concat(F.lit(MESSAGE_PREFIX), label, F.lit(":\n\n"), F.col("blocks"))
    return g.select(
        "month_label",
        F.concat(F.lit(SUBJECT_PREFIX), label).alias("subject"),
        message.alias("message"),
        html_escape(message).alias("html"),
        "n_alerts",
        *by,
    )


def first_arrivals(candidates: DataFrame, key: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """The first candidate of every key in the given arrival order (first write wins)."""
    f = candidates.groupBy(*key).agg(F.min(F.struct(*order, *keep)).alias("f"))
    return f.select(*key, *[F.col(f"f.{c}").alias(c) for c in keep])


def alerts_from_readings(candidates: DataFrame, order: list[str], stations: DataFrame, date, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Exceedance alerts straight from reading candidates.

    Candidates (station_id, timestamp, value plus ordering columns) are reduced to the
    first arrival per key, rolled up per local hour, and checked as ``exceedance_alerts``.
    """
    from pluvio.operators.rollups import hourly_rollup

    firsts = first_arrivals(candidates, ["station_id", "timestamp"], order, ["value"])
    return exceedance_alerts(hourly_rollup(firsts, cal=cal), stations, date, cal)
