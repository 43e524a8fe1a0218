"""Loading jobs run end to end from a folder of stored tables.

Each function lays the folder out as a fresh warehouse under the session's shared
checkpoint folder (``spark.checkpoint.dir``), runs the job there and returns the
resulting table as read back from storage.  The source folder is never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.calendar import LOCAL, parse_date
from pluvio.operators import alerts as A
from pluvio.operators import surface as S
from pluvio.operators.rollups import daily_totals, totals_in_zone
from pluvio.operators.spatial import totals_by_place_of_time as by_place
from pluvio.plans import baseline as B
from pluvio.plans import corrections as C
from pluvio.plans import daily as D
from pluvio.plans import hourly as H
from pluvio.plans import ingest as I
from pluvio.plans import upkeep as U
from pluvio.plans.fetch import fetch_feed, fetched_pages
from pluvio.plans.snapshots import read_snapshot, write_run
from pluvio.plans.warehouse import Warehouse
from pluvio.session import scratch_folder
from pluvio.sources.paged import publish_pages
from pluvio.sources.tables import READINGS, HOURLY, STATIONS, TableFolder

READING_COLS = READINGS.fieldNames()
HOURLY_COLS = HOURLY.fieldNames()
STATION_COLS = STATIONS.fieldNames()

DEFAULT_START = "2024-06-01"
DEFAULT_END = "2024-06-30"


def _clock(now, default: dt.datetime) -> dt.datetime:
    if now is None:
        return default
    if isinstance(now, str):
        return dt.datetime.fromisoformat(now).astimezone(dt.timezone.utc)
    return now if now.tzinfo else now.replace(tzinfo=LOCAL.tzinfo)


def _after_range(end) -> dt.datetime:
    """Default clock of a range job: 08:15 local on the day after its last date."""
    return LOCAL.local_datetime(parse_date(end) + dt.timedelta(days=1), 8, 15)


def open_warehouse(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[Warehouse, TableFolder]:
    """A fresh warehouse seeded by the folder's readings, stations and hourly tables."""
    folder = TableFolder(spark, tables_dir)
    wh = Warehouse(spark, scratch_folder(spark, purpose), seed=folder)
    return wh, folder


def repartition_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings rewritten as one folder per local date, contents unchanged."""
    folder = TableFolder(spark, tables_dir)
    wh = Warehouse(spark, scratch_folder(spark, "readings-by-date"))
    wh.overwrite_reading_dates(folder.readings().withColumn("local_date", LOCAL.local_date("timestamp")))
    return wh.readings()


def ingest_range(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, now=None) -> DataFrame:
    """Stored readings after loading the landed pages of ``[start, end]``."""
    wh, folder = open_warehouse(spark, tables_dir, "ingest")
    I.ingest_range(wh, folder.pages(), start, end, _clock(now, _after_range(end)))
    return wh.readings().select(*READING_COLS)


def insert_new_readings(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """The readings that an ingest of every landed page appends."""
    wh, folder = open_warehouse(spark, tables_dir, "new-readings")
    batch = I.page_batch(folder.pages())
    wh.append_readings(I.new_readings(batch, wh.all_readings(), _clock(now, _after_range(DEFAULT_END))))
    return wh.appended_readings().select(*READING_COLS)


def insert_new_stations(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """The stations that an ingest of every landed page appends."""
    wh, folder = open_warehouse(spark, tables_dir, "new-stations")
    batch = I.page_batch(folder.pages())
    wh.append_stations(I.new_stations(batch, wh.stations(), _clock(now, _after_range(DEFAULT_END))))
    return wh.appended_stations().select(*STATION_COLS)


def rejected_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table after checking every landed page: refused units and their reasons."""
    wh, folder = open_warehouse(spark, tables_dir, "quarantine")
    dates = [r[0] for r in folder.pages().select("request_date").distinct().collect()]
    wh.overwrite_quarantine(I.page_batch(folder.pages()).rejected, dates)
    return wh.quarantine().select("region", "request_date", "reasons")


def alert_digest(spark: SparkSession, tables_dir: str, date="2024-02-15") -> DataFrame:
    """The outbox after the month's alert message (zero or one row) is put there."""
    wh, folder = open_warehouse(spark, tables_dir, "digest")
    day = parse_date(date)
    digest = A.alert_digest(A.alert_lines(A.exceedance_alerts(folder.hourly(), folder.stations(), day)), day)
    wh.overwrite_outbox(digest.withColumn("processed_date", F.lit(day)), [day])
    return wh.outbox().drop("processed_date")


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit: pages, entries, new readings and stations, and whether it is refused."""
    folder = TableFolder(spark, tables_dir)
    return I.ingest_audit(I.page_batch(folder.pages()), folder.readings(), folder.stations())


def upsert_hourly(spark: SparkSession, tables_dir: str, start="2023-12-01", end="2024-02-29", now=None) -> DataFrame:
    """The hourly table after merging fresh totals of ``[start, end]``."""
    wh, _ = open_warehouse(spark, tables_dir, "upsert")
    H.upsert_hourly(wh, start, end, _clock(now, _after_range(end)))
    return wh.hourly().select(*HOURLY_COLS)


def backfill(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, now=None) -> DataFrame:
    """The hourly table after ingesting ``[start, end]`` and upserting its hours."""
    wh, folder = open_warehouse(spark, tables_dir, "backfill")
    H.backfill(wh, folder.pages(), start, end, _clock(now, _after_range(end)))
    return wh.hourly().select(*HOURLY_COLS)


def stopped_backfill(
    spark: SparkSession, tables_dir: str, start, end, now: dt.datetime, readings=(), stations: bool = False, hourly=()
) -> Warehouse:
    """A warehouse in the state of a backfill that stopped after some of its writes.

    ``readings`` and ``hourly`` are the local dates whose partitions were written, and
    ``stations`` tells whether the new stations were.
    """
    whole, folder = open_warehouse(spark, tables_dir, "whole-run")
    H.backfill(whole, folder.pages(), start, end, now)
    wh, _ = open_warehouse(spark, tables_dir, "stopped-run")
    wh.append_readings(whole.appended_readings().where(F.col("local_date").isin(list(readings))))
    if stations:
        wh.append_stations(whole.appended_stations())
    wh.overwrite_hourly_dates(whole.written_hours().where(F.col("local_date").isin(list(hourly))))
    return wh


def ingest_resume(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, **written) -> DataFrame:
    """The hourly table after a backfill that stopped part-way is run again, six hours later.

    ``written`` names the writes before the stop as in ``stopped_backfill``; by default the
    readings of every second date and the hours of every third.
    """
    first, last = parse_date(start), parse_date(end)
    dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    clock = _after_range(end)
    wh = stopped_backfill(spark, tables_dir, start, end, clock, **(written or {"readings": dates[::2], "hourly": dates[::3]}))
    H.backfill(wh, wh.seed.pages(), start, end, clock + dt.timedelta(hours=6))
    return wh.hourly().select(*HOURLY_COLS)


def restate_range(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, now=None) -> DataFrame:
    """The hours that change when the latest fetches of ``[start, end]`` correct the stored readings."""
    wh, folder = open_warehouse(spark, tables_dir, "restatement")
    return C.restate_range(wh, folder.pages(), start, end, _clock(now, _after_range(end)))


def alert_revisions(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, now=None) -> DataFrame:
    """The monthly alerts that change when refetched pages correct what a backfill of ``[start, end]`` stored."""
    wh, folder = open_warehouse(spark, tables_dir, "revisions")
    clock = _clock(now, _after_range(end))
    H.backfill(wh, folder.pages(), start, end, clock)
    return C.alert_revisions(wh, folder.pages(), start, end, clock)


def retire_readings(spark: SparkSession, tables_dir: str, cutoff="2024-03-01") -> DataFrame:
    """The station-days before ``cutoff``, and whether their readings went to the archive."""
    wh, _ = open_warehouse(spark, tables_dir, "retirement")
    return C.retire_readings(wh, cutoff)


def refresh_baseline(spark: SparkSession, tables_dir: str, processed_date="2024-03-01", now=None, force: bool = False) -> DataFrame:
    """The snapshot after a (gated) refresh for ``processed_date``."""
    wh, _ = open_warehouse(spark, tables_dir, "baseline")
    clock = _clock(now, LOCAL.local_datetime(parse_date(processed_date) + dt.timedelta(days=1), 8, 15))
    B.refresh_baseline(wh, processed_date, clock, force)
    return wh.baseline()


def daily_increment(spark: SparkSession, tables_dir: str, processed_date="2024-06-25", now=None) -> DataFrame:
    """Alerts of one processed date after its full daily run."""
    wh, folder = open_warehouse(spark, tables_dir, "daily")
    D.snapshot_in_force(wh, processed_date)
    clock = _clock(now, D.default_clock(wh, processed_date))
    return D.daily_increment(wh, folder.pages(), processed_date, clock)


def daily_alert_replay(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every day's alerts from running the daily job over ``[start, end]`` in order."""
    wh, folder = open_warehouse(spark, tables_dir, "replay")
    D.snapshot_in_force(wh, start)
    return D.daily_alert_replay(wh, folder.pages(), start, end)


def _run_requests(spark: SparkSession, tables_dir: str) -> tuple[Warehouse, DataFrame]:
    wh, folder = open_warehouse(spark, tables_dir, "requests")
    reqs = folder.requests()
    first_daily = reqs.where(F.col("kind") == "daily").orderBy("requested_at", "request_id").select("start_date").first()
    if first_daily is not None and D._parse_or_none(first_daily[0]) is not None:
        D.snapshot_in_force(wh, D._parse_or_none(first_daily[0]))
    return wh, D.process_requests(wh, reqs, folder.pages())


def process_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of each stored ingest request, run in submission order."""
    return _run_requests(spark, tables_dir)[1]


def ingest_run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each run of the stored ingest requests read, refused and added."""
    return _run_requests(spark, tables_dir)[0].run_totals()


def paged_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages of every unit that can be followed from token to token, on a feed that serves the landed ones."""
    root = scratch_folder(spark, "paged-feed")
    publish_pages(TableFolder(spark, tables_dir).pages(), f"{root}/feed")
    fetch_feed(spark, f"{root}/feed", f"{root}/fetched")
    return fetched_pages(spark, f"{root}/fetched")


def station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each station's name and position, as stored in the history table."""
    folder = TableFolder(spark, tables_dir)
    path = scratch_folder(spark, "station-history")
    U.update_station_history(spark, path, I.page_batch(folder.pages()), folder.stations())
    return read_snapshot(spark, path, U.STATION_HISTORY)


def totals_by_place_of_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rainfall per map cell and day, with moved stations at the place of each day."""
    daily = daily_totals(TableFolder(spark, tables_dir).readings())
    return by_place(daily, station_history(spark, tables_dir))


def rebuild_in_zone(spark: SparkSession, tables_dir: str, zone: str = "Europe/Berlin") -> DataFrame:
    """Hourly, daily and monthly totals in the local time of ``zone``, stored by level."""
    path = scratch_folder(spark, "totals-in-zone")
    totals = totals_in_zone(TableFolder(spark, tables_dir).readings(), zone)
    write_run(totals, path, "level")
    return read_snapshot(spark, path, totals.schema).select(*totals.columns)


def ingest_decimal_range(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END, scale: int = 1) -> DataFrame:
    """Hourly totals of readings loaded with decimals, beside those in whole millimetres."""
    wh = Warehouse(spark, scratch_folder(spark, "decimals"))
    I.ingest_decimals(wh, TableFolder(spark, tables_dir).pages(), start, end, scale)
    hour = LOCAL.hour_start("timestamp").alias("timestamp_hour")
    return wh.decimal_readings(scale).groupBy("station_id", hour).agg(
        F.sum("value").alias("value"), F.sum(F.col("whole_mm").cast("long")).alias("whole_mm"), F.count(F.lit(1)).alias("n_readings")
    )


def rainfall_surface(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write each day's estimated rainfall of every map cell to ``path``; return its test on left-out stations.

    Without ``path``, the table goes to a new folder in the session's shared scratch folder.
    """
    folder = TableFolder(spark, tables_dir)
    network = S.Network.learn(daily_totals(folder.readings()), folder.stations())
    S.rainfall_surface(network).write.parquet(path or scratch_folder(spark, "rainfall-surface"))
    return S.left_out_stations(network)
