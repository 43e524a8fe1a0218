"""What the loading jobs leave in storage, also after a stop or a failed write (all rows are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import UTC, local, page, pages_rows, reading, station, write_folder
from pluvio.plans import hourly as H
from pluvio.plans import runs
from pluvio.plans.snapshots import partition_folders, read_snapshot, write_run
from pluvio.plans.warehouse import Warehouse
from pluvio.sources.tables import PAGES, TableFolder
from pluvio.streaming import maintained as M

DAYS = [dt.date(2024, 6, 1), dt.date(2024, 6, 2)]
SEEDED = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _pages():
    rows = []
    for i, day in enumerate(DAYS):
        body = page(
            [station("K1", f"Alpha as of {day}"), station(f"N{i}", f"New {i}")],
            [reading(f"{day}T0{h}:10:00+08:00", ("K1", h + i), (f"N{i}", 2)) for h in range(3)],
        )
        rows += pages_rows([body], request_date=day, start_id=i)
    # A feed whose only page promises another one.
    rows += pages_rows([page([station("Z1", "Zeta")], [], token="more")], region="R2", request_date=DAYS[0], start_id=9)
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    hours = [("K1", 5, local(2024, 6, 1, 1).astimezone(UTC), SEEDED), ("K1", 7, local(2024, 6, 1, 20).astimezone(UTC), SEEDED)]
    past = [("K1", 1, local(2023, 6, 1, 1).astimezone(UTC), SEEDED)]
    return write_folder(
        spark, str(tmp_path_factory.mktemp("tables")), gauge_pages=_pages(), gauge_hourly=hours + past,
        gauge_stations=[("K1", "Alpha", 1.0, 103.0, SEEDED)],
    )


def _stored(wh):
    return (
        sorted(map(tuple, wh.readings().select("station_id", "timestamp", "value").collect())),
        sorted(map(tuple, wh.stations().select("id", "name", "latitude", "longitude").collect())),
        sorted(map(tuple, wh.hourly().select("station_id", "timestamp_hour", "value").collect())),
    )


@pytest.fixture(scope="module")
def uninterrupted(spark, folder, tmp_path_factory):
    tf = TableFolder(spark, folder)
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("whole")), seed=tf)
    H.backfill(wh, tf.pages(), *DAYS, local(2024, 6, 3))
    return _stored(wh)


@pytest.mark.parametrize(
    "written",
    [
        {},
        {"readings": DAYS[:1]},
        {"readings": DAYS[1:], "stations": True, "hourly": DAYS[:1]},
        {"hourly": DAYS},
    ],
    ids=["nothing", "first day's readings", "mixed", "hours only"],
)
def test_a_stopped_backfill_is_completed(spark, folder, uninterrupted, written):
    wh = runs.stopped_backfill(spark, folder, *DAYS, local(2024, 6, 3), **written)
    H.backfill(wh, wh.seed.pages(), *DAYS, local(2024, 6, 4))
    assert _stored(wh) == uninterrupted
    assert ("K1", local(2024, 6, 1, 20).astimezone(UTC).replace(tzinfo=None), 7) in [
        (s, t.astimezone(UTC).replace(tzinfo=None), v) for s, t, v in _stored(wh)[2]
    ]


def test_new_rows_are_appended_and_refused_units_quarantined(spark, folder):
    assert runs.insert_new_readings(spark, folder).count() == 12
    assert sorted(r.id for r in runs.insert_new_stations(spark, folder).collect()) == ["N0", "N1"]
    assert [tuple(r) for r in runs.rejected_units(spark, folder).collect()] == [("R2", DAYS[0], ["no_end"])]


def test_the_digest_goes_to_the_outbox(spark, folder):
    assert [(r.month_label, r.n_alerts) for r in runs.alert_digest(spark, folder, "2024-06-15").collect()] == [("June, 2024", 1)]
    assert runs.alert_digest(spark, folder, "2024-05-15").count() == 0


def test_rewriting_readings_twice_keeps_each_once(spark, tmp_folder):
    wh = Warehouse(spark, tmp_folder)
    rows = spark.createDataFrame(
        [("K1", i, local(2024, 6, d, 1).astimezone(UTC), SEEDED, dt.date(2024, 6, d)) for i, d in enumerate((1, 2))],
        "station_id string, value int, timestamp timestamp, extraction_timestamp timestamp, local_date date",
    )
    wh.overwrite_reading_dates(rows)
    wh.overwrite_reading_dates(rows.where("value = 0"))
    assert wh.readings().count() == 2


def test_a_failed_replacement_keeps_the_rows_before_it(spark, tmp_folder):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    write_run(rows, tmp_folder)
    with pytest.raises(Exception, match="made to fail"):
        write_run(rows.withColumn("v", F.when(F.col("k") == "b", F.raise_error(F.lit("made to fail"))).otherwise(9)), tmp_folder)
    assert sorted(map(tuple, read_snapshot(spark, tmp_folder, rows.schema).collect())) == [("a", 1), ("b", 2)]
    write_run(rows.limit(0), tmp_folder)
    assert read_snapshot(spark, tmp_folder, rows.schema).count() == 0


def test_each_date_is_read_from_its_newest_run(spark, tmp_folder):
    rows = spark.createDataFrame([("x", 1), ("y", 1)], "day string, v int")
    write_run(rows, tmp_folder, "day")
    write_run(rows.where("day = 'x'"), tmp_folder, "day")
    found = partition_folders(spark, tmp_folder, "day")
    assert {k: v.split("/")[-2] for k, v in found.items()} == {"x": "run=2", "y": "run=1"}


def test_a_stream_keeps_the_first_listing_whatever_the_batch_order(spark, tmp_folder):
    feed, root = f"{tmp_folder}/feed", f"{tmp_folder}/out"
    wh = Warehouse(spark, f"{root}/warehouse")
    pages = spark.createDataFrame(_pages(), PAGES)
    for day in reversed(DAYS):
        pages.where(F.col("request_date") == day).coalesce(1).write.mode("append").parquet(feed)
        loads = M.ingest_pages(M.file_stream(spark, feed, PAGES, glob="*.parquet"), wh, root, f"{root}/checkpoint")
    assert {r.id: r.name for r in loads.stations().collect()} == {"K1": "Alpha as of 2024-06-01", "N0": "New 0", "N1": "New 1"}
    assert loads.readings().count() == 12
    assert [r.region for r in loads.quarantine().collect()] == ["R2"]
