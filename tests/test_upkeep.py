"""Refetch ranges, station versions, decimals and daylight saving, worked by hand (all rows are made up)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import UTC, local, page, pages_rows, reading, station
from pluvio.operators.rollups import hourly_rollup, totals_in_zone
from pluvio.plans import upkeep as U
from pluvio.plans.ingest import ingest_decimals, page_batch
from pluvio.plans.snapshots import read_snapshot
from pluvio.plans.warehouse import Warehouse
from pluvio.sources.tables import PAGES, READINGS, STATIONS

SOUND = page([station("K1", "Alpha")], [])
OPEN_END = page([station("K1", "Alpha")], [], token="more")


def day(n):
    return dt.date(2024, 6, n)


def test_refetch_ranges(spark):
    later = dt.datetime(2024, 7, 9, tzinfo=UTC)
    rows = (
        pages_rows([SOUND], request_date=day(1), start_id=1)
        + pages_rows([OPEN_END], request_date=day(2), start_id=2)
        # 3 June never landed; 4 June is mended by a later fetch, 5 June broken by one.
        + pages_rows([OPEN_END], request_date=day(4), start_id=4) + pages_rows([SOUND], request_date=day(4), start_id=5, fetched=later)
        + pages_rows([SOUND], request_date=day(5), start_id=6) + pages_rows(["{}"], request_date=day(5), start_id=7, fetched=later)
        + pages_rows([SOUND], region="R2", request_date=day(9), start_id=8)
    )
    got = {tuple(r)[:4]: r.reasons for r in U.refetch_plan(spark.createDataFrame(rows, PAGES), day(1), day(5)).collect()}
    assert got == {
        ("R1", day(2), day(3), 2): ["no_end", "not_landed"],
        ("R1", day(5), day(5), 1): ["unparsable"],
        ("R2", day(1), day(5), 5): ["not_landed"],
    }


def test_station_versions_are_the_same_date_by_date(spark, tmp_folder):
    names = {1: "Alpha", 2: "Alpha", 4: "ALPHA", 5: "Alpha"}
    rows = [r for d, n in names.items() for r in pages_rows([page([station("K1", "first"), station("K1", n)], [])], request_date=day(d), start_id=d)]
    pages = spark.createDataFrame(rows, PAGES)
    stored = spark.createDataFrame([("K1", "Old", 1.0, 103.0, local(2024, 5, 1)), ("K2", "Beta", 2.0, 103.0, local(2024, 6, 4))], STATIONS)
    U.update_station_history(spark, f"{tmp_folder}/once", page_batch(pages), stored)
    for d in names:
        U.update_station_history(spark, f"{tmp_folder}/daily", page_batch(pages, day(d), day(d)), stored)
    once, daily = (sorted(tuple(r)[:4] for r in read_snapshot(spark, f"{tmp_folder}/{k}", U.STATION_HISTORY).collect()) for k in ("once", "daily"))
    assert once == daily == [
        ("K1", dt.date(2024, 5, 1), dt.date(2024, 5, 31), "Old"),
        ("K1", day(1), day(3), "Alpha"),
        ("K1", day(4), day(4), "ALPHA"),
        ("K1", day(5), None, "Alpha"),
        ("K2", day(4), None, "Beta"),
    ]


def test_a_page_outranks_the_stored_row_of_its_date_in_every_run(spark, tmp_folder):
    stored = spark.createDataFrame([("K1", "Old", 1.0, 103.0, local(2024, 6, 2)), ("K2", "Old", 1.0, 103.0, local(2024, 6, 1))], STATIONS)
    rows = [
        r for d in (1, 2, 3) for r in
        pages_rows([page([station("K1", "New"), station("K2", "New")], [])], request_date=day(d), start_id=d)
    ]
    pages = spark.createDataFrame(rows, PAGES)
    for d in (1, 2, 3):
        U.update_station_history(spark, tmp_folder, page_batch(pages, day(d), day(d)), stored)
    history = read_snapshot(spark, tmp_folder, U.STATION_HISTORY).collect()
    assert sorted(tuple(r)[:4] for r in history) == [("K1", day(1), None, "New"), ("K2", day(1), None, "New")]


def test_decimals_are_rounded_before_the_sum_and_loaded_once(spark, tmp_folder):
    body = page([station("K1", "Alpha")], [reading(f"2024-06-01T00:{m:02}:00+08:00", ("K1", v)) for m, v in ((0, 0.4), (5, 0.45), (10, 0.25))])
    pages = spark.createDataFrame(pages_rows([body]), PAGES)
    wh = Warehouse(spark, tmp_folder)
    for _ in range(2):
        ingest_decimals(wh, pages, day(1), day(1))
    got = wh.decimal_readings().agg(F.sum("value"), F.sum("whole_mm"), F.count("*")).first()
    assert tuple(got) == (Decimal("1.2"), 0, 3)


def test_totals_across_a_clock_change(spark):
    # Berlin sets its clocks back at 01:00 UTC on 27 October 2024 and forward at 01:00 UTC on 31 March.
    at = [(2024, 10, 27, 0, 30), (2024, 10, 27, 1, 30), (2024, 3, 31, 0, 59), (2024, 3, 31, 1, 0)]
    readings = spark.createDataFrame([("K1", 1, dt.datetime(*a, tzinfo=UTC), None) for a in at], READINGS)
    rows = [r for r in totals_in_zone(readings, "Europe/Berlin").withColumn("at", F.unix_micros("period_start")).collect()]

    def us(*a):
        return int(dt.datetime(*a, tzinfo=UTC).timestamp()) * 1_000_000

    assert {(r["at"], r.period_minutes) for r in rows if r.level == "hour"} == {
        (us(2024, 10, 27, 0), 60), (us(2024, 10, 27, 1), 60), (us(2024, 3, 31, 0), 60), (us(2024, 3, 31, 1), 60)
    }
    assert {(r["at"], r.period_minutes, r.total_value) for r in rows if r.level == "day"} == {
        (us(2024, 10, 26, 22), 1500, 2), (us(2024, 3, 30, 23), 1380, 2)
    }
    assert {(r["at"], r.period_minutes) for r in rows if r.level == "month"} == {(us(2024, 9, 30, 22), 44700), (us(2024, 2, 29, 23), 44580)}


def test_a_zone_without_clock_changes_gives_the_plain_hours(spark, data_dir):
    readings = spark.read.schema(READINGS).parquet(f"{data_dir}/sf0.001/gauge_readings.parquet")
    zone = totals_in_zone(readings, "Asia/Singapore").where("level = 'hour'")
    zone = zone.select("station_id", F.col("period_start").alias("timestamp_hour"), F.col("total_value").alias("value"), "n_readings")
    assert zone.exceptAll(hourly_rollup(readings)).isEmpty() and hourly_rollup(readings).exceptAll(zone).isEmpty()
