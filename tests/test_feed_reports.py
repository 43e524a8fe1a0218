"""Reports on what a feed sent, and the request queue, worked by hand (all rows are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import UTC, local, page, pages_rows, reading, station, write_folder
from compare import spark_rows
from pluvio.operators.spatial import storm_clusters
from pluvio.plans import reports, runs
from pluvio.plans.daily import daily_increment, snapshot_in_force
from pluvio.plans.hourly import backfill
from pluvio.plans.replay import Run, load_runs
from pluvio.sources.tables import STATIONS

DAY, NEXT = dt.date(2024, 6, 1), dt.date(2024, 6, 2)
SEEDED = dt.datetime(2024, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    first = page(
        [station("K1", "Alpha"), station("K2", "Beta")],
        [
            reading("2024-05-31T23:55:00+08:00", ("K1", 1)),
            reading("2024-06-01T00:00:00+08:00", ("K1", 2), ("K1", 3), ("K2", 4)),
            reading("2024-05-31T16:00:00Z", ("K2", 4)),
        ],
    )
    second = page([station("K1", "ALPHA"), station("K2", "Beta")], [reading("2024-06-02T08:00:00+08:00", ("K2", 5))])
    broken = page([station("K1", "Refused")], [reading("2024-06-01T09:00:00+08:00", ("K1", None))])
    asked = dt.datetime(2024, 7, 1, tzinfo=UTC)
    requests = [
        (1, "backfill", "2024-6-1", "2024-06-02", asked),
        (1, "backfill", "2024-6-1", "2024-06-02", asked),
        (2, "backfill", "2024-06-02", "2024-06-01", asked + dt.timedelta(hours=1)),
        (3, "backfill", "2024-06-01", None, asked + dt.timedelta(hours=2)),
        (4, "daily", "2024-06-02", None, asked + dt.timedelta(hours=3)),
        (5, "backfill", "2024-06-20", "2024-06-20", asked + dt.timedelta(hours=4)),
    ]
    return write_folder(
        spark, str(tmp_path_factory.mktemp("tables")),
        gauge_pages=pages_rows([first], request_date=DAY) + pages_rows([second], request_date=NEXT, start_id=1)
        + pages_rows([broken], region="R2", request_date=DAY, start_id=2),
        gauge_readings=[("K1", 9, local(2024, 5, 31, 23, 55), SEEDED)],
        gauge_stations=[("K2", "Beta", 1.0, 103.0, SEEDED)],
        ingest_requests=requests,
    )


def test_duplicate_conflicts(spark, folder):
    got = {(r.station_id, r.n_copies): tuple(r)[3:] for r in reports.duplicate_conflicts(spark, folder).collect()}
    # distinct values, first value, stored value, value that stays
    assert got == {("K1", 1): (1, 1, 9, 9), ("K1", 2): (2, 2, None, 2), ("K2", 2): (1, 4, None, 4)}


def test_station_renames(spark, folder):
    assert [tuple(r) for r in reports.station_renames(spark, folder).collect()] == [("K1", None, "Alpha", 2, ["ALPHA", "Alpha"])]


def test_late_readings(spark, folder):
    got = [(r.station_id, r.local_date, r.days_off) for r in reports.late_readings(spark, folder).collect()]
    assert got == [("K1", dt.date(2024, 5, 31), -1)]


def test_ingest_audit(spark, folder):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in runs.ingest_audit(spark, folder).collect()}
    # pages, entries, new readings, new stations
    assert got == {
        ("R1", DAY): (1, 5, 2, 1, "loaded"), ("R1", NEXT): (1, 1, 1, 0, "loaded"), ("R2", DAY): (1, 1, 0, 0, "rejected")
    }


def test_requests_run_in_order(spark, folder):
    got = {r.request_id: tuple(r)[2:] for r in runs.process_requests(spark, folder).collect()}
    assert got == {1: ("done", 2, DAY, NEXT), 2: ("empty", 0, None, None), 3: ("bad_date", 0, None, None), 4: ("done", 1, NEXT, NEXT),
                   5: ("done", 1, dt.date(2024, 6, 20), dt.date(2024, 6, 20))}


def test_each_run_leaves_a_row_of_totals(spark, folder):
    got = {r.request_id: r for r in runs.ingest_run_totals(spark, folder).withColumn("last_ts", F.unix_seconds("last_ts")).collect()}
    counts = {k: [r[c] for c in r.__fields__ if c.startswith("n_")] for k, r in got.items()}
    # pages, entries, listed stations, refused units; new readings, stations and hours; alerts
    assert counts == {1: [3, 7, 5, 1, 3, 1, 3, None], 4: [1, 1, 2, 0, 0, 0, 0, 0], 5: [0, 0, 0, 0, 0, 0, 0, None]}
    assert got[1].last_ts == got[4].last_ts == int(local(2024, 6, 2, 8).timestamp()) and got[5].last_ts is None


def test_daily_replay_keeps_every_day(spark, tmp_folder):
    bodies = [page([station("K1", "Alpha")], [reading(f"{d}T08:00:00+08:00", ("K1", v))]) for d, v in ((DAY, 2), (NEXT, 3))]
    pages = pages_rows(bodies[:1], request_date=DAY) + pages_rows(bodies[1:], request_date=NEXT, start_id=1)
    past = [("K1", 4, local(2023, 6, 1, 1), SEEDED)]
    folder = write_folder(spark, tmp_folder, gauge_pages=pages, gauge_hourly=past)
    got = [(r.processed_date, r.station_id, r.total_value) for r in runs.daily_alert_replay(spark, folder, DAY, NEXT).collect()]
    assert got == [(NEXT, "K1", 5)]


def test_storm_cells_are_linked_by_chains(spark):
    # A, B and C stand 8 km apart in a row; D is far away.
    places = {"A": 1.0, "B": 1.072, "C": 1.144, "D": 3.0}
    stations = spark.createDataFrame([(k, k, lat, 103.0, None) for k, lat in places.items()], STATIONS)
    wet = [("A", 1, 1), ("B", 1, 1), ("C", 1, 1), ("D", 1, 1), ("A", 2, 1), ("B", 2, 0), ("C", 2, 1)]
    hours = spark.createDataFrame([(k, local(2024, 6, 1, h), v) for k, h, v in wet], "station_id string, timestamp_hour timestamp, value long")
    cells = {}
    for r in storm_clusters(hours, stations).collect():
        cells.setdefault((r.timestamp_hour, r.cluster_id), set()).add(r.station_id)
    assert sorted(map(sorted, cells.values())) == [["A"], ["A", "B", "C"], ["C"], ["D"]]


def test_runs_worked_out_together_equal_runs_in_order(spark, tmp_folder):
    # The second day's page also brings a late reading of the first, whose hours only a later run sums up.
    may31, day3 = dt.date(2024, 5, 31), dt.date(2024, 6, 3)
    bodies = {
        may31: page([station("K1", "Alpha")], [reading("2024-05-31T08:00:00+08:00", ("K1", 9))]),
        DAY: page([station("K1", "Other")], [reading("2024-06-01T08:00:00+08:00", ("K1", 2), ("K2", 1))]),
        NEXT: page([station("K2", "Beta")], [reading("2024-06-01T08:05:00+08:00", ("K1", 7)), reading("2024-06-02T09:00:00+08:00", ("K1", 3), ("K2", 8))]),
        day3: page([], [reading("2024-06-03T09:00:00+08:00", ("K1", 1), ("K2", 1), ("K3", 5))]),
    }
    pages = [row for i, (d, body) in enumerate(bodies.items()) for row in pages_rows([body], request_date=d, start_id=i)]
    past = [(k, v, local(y, m, 1, 1), SEEDED) for k in ("K1", "K2") for y, m, v in ((2023, 6, 4), (2023, 5, 1), (2024, 6, 1))]
    folder = write_folder(
        spark, tmp_folder, gauge_pages=pages, gauge_hourly=past, gauge_readings=[("K1", 5, local(2024, 6, 1, 1, 10), SEEDED)]
    )
    asked = [(DAY, DAY, True), (NEXT, NEXT, True), (may31, DAY, False), (day3, day3, True), (NEXT, NEXT, True), (DAY, DAY, True)]
    planned = [Run(s, e, dt.datetime(2024, 6, 5 + i, tzinfo=UTC), daily, i) for i, (s, e, daily) in enumerate(asked)]
    together, _ = runs.open_warehouse(spark, folder, "together")
    single, tables = runs.open_warehouse(spark, folder, "single")
    for wh in (together, single):
        snapshot_in_force(wh, DAY)
    totals = load_runs(together, tables.pages(), planned)
    n_alerts = []
    for run in planned:
        if run.daily:
            n_alerts.append(daily_increment(single, tables.pages(), run.start, run.clock).count())
        else:
            backfill(single, tables.pages(), run.start, run.end, run.clock)
            n_alerts.append(None)
    for table in ("readings", "stations", "hourly", "baseline", "alerts", "outbox", "quarantine"):
        assert spark_rows(getattr(together, table)()) == spark_rows(getattr(single, table)()), table
    assert [r.n_alerts for r in totals.orderBy("run").collect()] == n_alerts and sum(filter(None, n_alerts)) > 3
