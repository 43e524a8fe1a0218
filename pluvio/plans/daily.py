"""The daily run, its replay over a range, and the request queue.

The date processed is always an argument; the clock is an argument too, so a replay
computes what the schedule would have produced on the day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.calendar import parse_date
from pluvio.operators.alerts import alert_digest, alert_from_snapshot, alert_lines
from pluvio.plans.baseline import refresh_baseline
from pluvio.plans.hourly import backfill
from pluvio.plans.replay import Run, load_runs
from pluvio.plans.warehouse import Warehouse

ALERT_COLUMNS = ["station_id", "location", "total_value", "avg_value", "alert_rank"]


def default_clock(wh: Warehouse, processed_date) -> dt.datetime:
    """08:15 local on the day after the processed date."""
    return wh.cal.local_datetime(parse_date(processed_date) + dt.timedelta(days=1), 8, 15)


def daily_increment(wh: Warehouse, pages: DataFrame, processed_date, now: dt.datetime | None = None) -> DataFrame:
    """Ingest, hourly upsert, alerts, digest, then the gated baseline refresh.

    The alerts are stored before the refresh can replace the snapshot they read.  Returns
    the stored alerts of the date.
    """
    d = parse_date(processed_date)
    now = now or default_clock(wh, d)
    backfill(wh, pages, d, d, now)
    alerts = alert_from_snapshot(wh.hourly(), wh.baseline(), wh.stations(), d, wh.cal)
    wh.overwrite_alerts(alerts.withColumn("processed_date", F.lit(d)), [d])
    stored = wh.alerts().where(F.col("processed_date") == F.lit(d)).select(*ALERT_COLUMNS)
    digest = alert_digest(alert_lines(stored), d)
    wh.overwrite_outbox(digest.withColumn("processed_date", F.lit(d)), [d])
    refresh_baseline(wh, d, now)
    return wh.alerts().where(F.col("processed_date") == F.lit(d)).select(*ALERT_COLUMNS)


def snapshot_in_force(wh: Warehouse, processed_date) -> None:
    """Build the snapshot a run on ``processed_date`` would find: as of the 1st, 00:00 local."""
    d = parse_date(processed_date)
    refresh_baseline(wh, d, wh.cal.day_start(d.replace(day=1)), force=True)


def daily_alert_replay(wh: Warehouse, pages: DataFrame, start, end) -> DataFrame:
    """The daily runs of every date of ``[start, end]`` in order; all alerts kept."""
    s, e = parse_date(start), parse_date(end)
    dates = [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
    if dates:
        load_runs(wh, pages, [Run(d, d, default_clock(wh, d), daily=True) for d in dates])
    return wh.alerts().where(F.col("processed_date").between(F.lit(s), F.lit(e))).select("processed_date", *ALERT_COLUMNS)


def _parse_or_none(text):
    if text is None:
        return None
    try:
        return parse_date(text)
    except (ValueError, TypeError):
        return None


def process_requests(wh: Warehouse, requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Run stored ingest requests in submission order and report each outcome.

    What each run read, refused and added is stored as one row of ``run_totals``.

    The request queue is a small control table; it is read to the driver to plan its runs,
    which are then worked out together as distributed Spark work.
    """
    queue = requests.dropDuplicates().orderBy("requested_at", "request_id").collect()
    spark = requests.sparkSession
    report, runs = [], []
    for req in queue:
        start = _parse_or_none(req["start_date"])
        end = start if req["kind"] == "daily" else _parse_or_none(req["end_date"])
        if start is None or end is None:
            report.append((req["request_id"], req["kind"], "bad_date", 0, None, None))
            continue
        if start > end:
            report.append((req["request_id"], req["kind"], "empty", 0, None, None))
            continue
        runs.append(Run(start, end, req["requested_at"], req["kind"] == "daily", req["request_id"]))
        report.append((req["request_id"], req["kind"], "done", (end - start).days + 1, start, end))
    if runs:
        wh.append_run_totals(load_runs(wh, pages, runs))
    schema = "request_id bigint, kind string, status string, n_dates int, first_date date, last_date date"
    return spark.createDataFrame(report, schema)
