"""Streams in shuffled batches, with a restart, end equal to the batch jobs."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

import pytest
from builders import UTC, local, page, pages_rows, reading, station
from compare import spark_rows
from pluvio.operators import alerts as A
from pluvio.operators import rollups as R
from pluvio.operators import sequences as SEQ
from pluvio.plans.ingest import ingest_range
from pluvio.plans.warehouse import Warehouse
from pluvio.sources.tables import HOURLY, PAGES, READINGS, TableFolder
from pluvio.streaming import maintained as M


def _split(spark, data_dir, out, parts=6, seed=3):
    """Readings of the small folder written as shuffled files, each a random slice."""
    r = TableFolder(spark, os.path.join(data_dir, "sf0.001")).readings()
    sliced = r.withColumn("_p", F.pmod(F.xxhash64("station_id", "timestamp"), F.lit(parts)))
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    for i, p in enumerate(order):
        sliced.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(out, f"batch{i:02d}"))
    return r


def _stage(src_root, dest, names):
    os.makedirs(dest, exist_ok=True)
    for n in names:
        for f in os.listdir(os.path.join(src_root, n)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src_root, n, f), os.path.join(dest, f"{n}-{f}"))


def test_readings_in_shuffled_batches_survive_a_restart(spark, data_dir, tmp_folder, monkeypatch):
    monkeypatch.setattr(M.BatchParts, "merge_every", 2)
    src = os.path.join(tmp_folder, "src")
    full = _split(spark, data_dir, src)
    names = sorted(os.listdir(src))
    feed, out = os.path.join(tmp_folder, "feed"), os.path.join(tmp_folder, "out")
    tables = {
        M.hourly_totals: R.hourly_rollup, M.daily_totals: R.daily_totals,
        M.rain_events: SEQ.rain_events, M.reporting_outages: SEQ.reporting_gaps,
    }
    for arrived in (names[:3], names[3:]):
        _stage(src, feed, arrived)
        stream = M.file_stream(spark, feed, READINGS, glob="*.parquet", max_files=1)
        got = {f: f(stream, f"{out}/{f.__name__}", f"{out}/{f.__name__}-checkpoint") for f in tables}
    for stream_table, batch_table in tables.items():
        expected = batch_table(full)
        assert spark_rows(got[stream_table].select(*expected.columns)) == spark_rows(expected), stream_table


class Stopped(Exception):
    pass


@pytest.mark.parametrize("stop_at", ["before", "part", "merged"])
def test_a_stop_while_storing_loses_and_repeats_nothing(spark, data_dir, tmp_folder, monkeypatch, stop_at):
    """The third batch stops before its part, after it, or after the merged folder, and is run again."""
    monkeypatch.setattr(M.BatchParts, "merge_every", 3)
    hourly = TableFolder(spark, os.path.join(data_dir, "sf0.001")).hourly()
    feed = os.path.join(tmp_folder, "feed")
    hourly.repartition(4).write.parquet(feed)
    whole, stopped = M.BatchParts.add, []

    def add(self, part, batch_id):
        if batch_id == 2 and self.path not in stopped:
            stopped.append(self.path)
            if stop_at == "part":
                part.write.parquet(f"{self.path}/batch={batch_id}")
            if stop_at == "merged":
                whole(self, part, batch_id)
            raise Stopped
        whole(self, part, batch_id)

    monkeypatch.setattr(M.BatchParts, "add", add)
    for stream_table, expected in ((M.month_to_date, R.month_to_date_totals(hourly)), (M.first_exceedance, A.first_exceedance_day(hourly))):
        folders = [os.path.join(tmp_folder, stream_table.__name__ + x) for x in ("", "-checkpoint")]
        stream = M.file_stream(spark, feed, HOURLY, glob="*.parquet", max_files=1)
        with pytest.raises(Exception, match="Stopped"):
            stream_table(stream, *folders)
        got = stream_table(stream, *folders)
        assert spark_rows(got.select(*expected.columns)) == spark_rows(expected)


def test_a_late_reading_removes_an_outage(spark, tmp_folder):
    feed, out = os.path.join(tmp_folder, "feed"), os.path.join(tmp_folder, "out")
    for minutes, gaps in (((0, 110), 1), ((55,), 0)):
        rows = [("K1", 0, local(2024, 6, 1, m // 60, m % 60), None) for m in minutes]
        spark.createDataFrame(rows, READINGS).coalesce(1).write.mode("append").parquet(feed)
        outages = M.reporting_outages(M.file_stream(spark, feed, READINGS, glob="*.parquet"), out + "/spans", out + "/checkpoint")
        assert outages.count() == gaps


def test_a_unit_that_a_later_page_breaks_is_taken_back(spark, tmp_folder):
    """Pages of three units in four batches; the end is that of one load of everything."""
    day = dt.date(2024, 6, 1)
    first, last = (
        page([station("K1", name)], [reading(f"2024-06-01T{hour}:00:00+08:00", ("K1", value))], token)
        for name, hour, value, token in (("Alpha", "00", 1, "t1"), ("ALPHA", "01", 2, None))
    )
    again = page([station("K1", "Beta")], [reading("2024-06-01T01:00:00+08:00", ("K1", 5))])
    loaded, broken = pages_rows([first, last], region="R2"), pages_rows([again, again], region="R1", start_id=5)
    mended = pages_rows([first.replace("K1", "K2"), last.replace("K1", "K2")], region="R3", start_id=9)
    batches = [loaded[:1] + broken[:1] + mended[:1], loaded[1:], broken[1:], mended[1:] + loaded[:1]]
    feed, root = f"{tmp_folder}/feed", f"{tmp_folder}/out"
    wh = Warehouse(spark, f"{tmp_folder}/stream")
    counts = []
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, PAGES).coalesce(1).write.mode("append").parquet(feed)
        clock = lambda batch_id: dt.datetime(2024, 7, 1 + batch_id, tzinfo=UTC)
        loads = M.ingest_pages(M.file_stream(spark, feed, PAGES, glob="*.parquet"), wh, root, f"{root}/checkpoint", clock)
        counts.append(loads.readings().count())
    assert counts == [1, 2, 2, 4]  # the reading of R1 gives way to that of R2
    whole = Warehouse(spark, f"{tmp_folder}/batch")
    pages = spark.createDataFrame([r for b in batches for r in b], PAGES)
    ingest_range(whole, pages, day, day, dt.datetime(2024, 7, 1, tzinfo=UTC))
    for streamed, stored in ((loads.readings(), whole.readings()), (loads.stations(), whole.stations()), (loads.quarantine(), whole.quarantine())):
        columns = [c for c in streamed.columns if c != "extraction_timestamp"]
        assert spark_rows(streamed.select(*columns)) == spark_rows(stored.select(*columns))
    loaded_on = {(r.station_id, r.day) for r in loads.readings().select("station_id", F.dayofmonth("extraction_timestamp").alias("day")).collect()}
    assert loaded_on == {("K1", 2), ("K2", 4)}
