"""Corrected and retired readings, worked by hand (all rows are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import UTC, local, page, pages_rows, reading, station, write_folder
from pluvio.plans import corrections as C
from pluvio.plans import hourly as H
from pluvio.plans.ingest import ingest_range
from pluvio.plans.warehouse import Warehouse
from pluvio.sources.tables import PAGES, TableFolder

DAY = dt.date(2024, 6, 1)
LOADED = dt.datetime(2024, 6, 2, tzinfo=UTC)
REFETCHED = dt.datetime(2024, 7, 9, tzinfo=UTC)


def utc(*at):
    return local(*at).astimezone(UTC)


def naive(t):
    return t.astimezone(UTC).replace(tzinfo=None)


@pytest.fixture()
def warehouse(spark, tmp_path):
    at = [(1, 0, 0, 3), (1, 0, 5, 4), (1, 1, 0, 0), (1, 23, 0, 9), (2, 0, 0, 6)]  # day, hour, minute, value
    readings = [("K1", v, utc(2024, 6, d, h, m), LOADED) for d, h, m, v in at] + [("K2", 8, utc(2024, 6, 1, 0, 0), LOADED)]
    hours = [("K1", v, utc(2024, 6, 1, h), LOADED) for h, v in ((0, 7), (1, 0), (23, 9))] + [("K2", 1, utc(2024, 6, 1, 0), LOADED)]
    folder = write_folder(spark, str(tmp_path / "tables"), gauge_readings=readings, gauge_hourly=hours)
    return Warehouse(spark, str(tmp_path / "warehouse"), seed=TableFolder(spark, folder))


def _pages(spark):
    def body(*values):
        return page([station("K1", "Alpha")], [reading(f"2024-06-01T{at}:00+08:00", ("K1", v)) for at, v in values])

    first = body(("00:00", 1), ("00:05", 1))
    # Fetched again: one value differs, one is as stored, one is new; a repeat within the page counts last.
    again = body(("00:00", 99), ("00:00", 5), ("00:05", 4), ("02:00", 2))
    rows = pages_rows([first], request_date=DAY) + pages_rows([again], request_date=DAY, start_id=5, fetched=REFETCHED)
    return spark.createDataFrame(rows, PAGES)


def _readings(df):
    return sorted((r.station_id, naive(r.timestamp), r.value) for r in df.collect())


def _hours(wh):
    return {(r.station_id, naive(r.timestamp_hour)): r.value for r in wh.hourly().collect()}


def test_refetched_values_replace_stored_ones_once(spark, warehouse):
    got = C.restate_range(warehouse, _pages(spark), DAY, DAY, REFETCHED).collect()
    assert sorted((naive(r.timestamp_hour), *tuple(r)[2:]) for r in got) == [
        (naive(utc(2024, 6, 1, 0)), 1, 0, 7, 9),
        (naive(utc(2024, 6, 1, 2)), 0, 1, None, 2),
    ]
    stored = _readings(warehouse.readings())
    assert len(stored) == 7 and ("K1", naive(utc(2024, 6, 1, 0, 0)), 5) in stored
    assert _hours(warehouse) == {
        ("K1", naive(utc(2024, 6, 1, h))): v for h, v in ((0, 9), (1, 0), (2, 2), (23, 9))
    } | {("K2", naive(utc(2024, 6, 1, 0))): 1}
    assert C.restate_range(warehouse, _pages(spark), DAY, DAY, REFETCHED).count() == 0
    assert [(r.old_value, r.new_value) for r in warehouse.corrections().collect()] == [(3, 5)]


def test_a_stop_before_the_readings_are_written_changes_nothing_in_the_end(spark, warehouse, monkeypatch):
    def stop(*args, **kwargs):
        raise RuntimeError("made to stop")

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="made to stop"):
        m.setattr(Warehouse, "overwrite_reading_dates", stop)
        C.restate_range(warehouse, _pages(spark), DAY, DAY, REFETCHED)
    assert C.restate_range(warehouse, _pages(spark), DAY, DAY, REFETCHED).count() == 2
    assert warehouse.corrections().count() == 1
    before = _readings(warehouse.readings())
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="made to stop"):
        m.setattr(Warehouse, "overwrite_reading_dates", stop)
        C.retire_readings(warehouse, "2024-06-02")
    assert _readings(warehouse.all_readings()) == before
    C.retire_readings(warehouse, "2024-06-02")
    assert _readings(warehouse.all_readings()) == before
    assert warehouse.archived_readings().count() == 5


def test_only_days_with_sound_hours_are_retired(spark, warehouse):
    before = _readings(warehouse.readings())
    got = {tuple(r) for r in C.retire_readings(warehouse, "2024-06-02").collect()}
    assert got == {("K1", DAY, 4, 0, True), ("K2", DAY, 1, 1, False)}
    assert _readings(warehouse.readings()) == [r for r in before if r[0] == "K2" or r[1] >= naive(utc(2024, 6, 2))]
    assert _readings(warehouse.all_readings()) == before
    assert {tuple(r) for r in C.retire_readings(warehouse, "2024-06-02").collect()} == {("K2", DAY, 1, 1, False)}


def test_later_jobs_count_retired_readings(spark, warehouse):
    C.retire_readings(warehouse, "2024-06-02")
    ingest_range(warehouse, _pages(spark), DAY, DAY, REFETCHED)  # its two readings are in the archive
    assert warehouse.readings().where(F.col("station_id") == "K1").count() == 1
    hours = _hours(warehouse)
    assert C.restate_range(warehouse, _pages(spark), DAY, DAY, REFETCHED).count() == 2
    H.upsert_hourly(warehouse, DAY, DAY, REFETCHED)
    changed = {("K1", naive(utc(2024, 6, 1, 0))): 9, ("K1", naive(utc(2024, 6, 1, 2))): 2, ("K2", naive(utc(2024, 6, 1, 0))): 8}
    assert _hours(warehouse) == hours | changed
    C.retire_readings(warehouse, "2024-06-02")
    values = {r[1]: r[2] for r in _readings(warehouse.archived_readings()) if r[0] == "K1"}
    assert len(values) == 5 and values[naive(utc(2024, 6, 1, 0, 0))] == 5
