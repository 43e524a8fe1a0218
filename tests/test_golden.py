"""Two pages carried through ingest, hourly upsert, alert, digest and refresh by hand."""

import datetime as dt

from pyspark.sql import functions as F

from builders import UTC, local, page, pages_rows, reading, station, write_folder
from pluvio.plans import daily as D
from pluvio.plans import baseline as B
from pluvio.plans.warehouse import Warehouse
from pluvio.sources.tables import TableFolder

PAGE0 = page(
    [station("K1", "Alpha", 1.1, 103.1), station("K2", "Beta", 1.2, 103.2)],
    [
        reading("2024-06-01T00:00:00+08:00", ("K1", 0.4), ("K2", 2.5)),
        reading("2024-06-01T00:05:00+08:00", ("K1", 0.4), ("K2", 1)),
    ],
    token="t1",
)
PAGE1 = page(
    [station("K1", "Alpha renamed", 1.1, 103.1), station("K3", "Gamma", 1.3, 103.3)],
    [
        reading("2024-06-01T00:05:00+08:00", ("K1", 9)),
        reading("2024-06-01T00:55:00+08:00", ("K1", 0.6)),
        reading("2024-06-01T01:00:00+08:00", ("K1", 3), ("K3", 7)),
    ],
)


def _hour(y, m, d, h):
    return local(y, m, d, h).astimezone(UTC)


def test_golden_daily_run(spark, tmp_folder):
    seeded_at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    hourly = [
        ("K1", 3, _hour(2021, 6, 15, 12), seeded_at),
        ("K1", 3, _hour(2022, 6, 15, 12), seeded_at),
        ("K1", 4, _hour(2023, 6, 15, 12), seeded_at),
        ("K2", 4, _hour(2023, 6, 15, 12), seeded_at),
        ("K3", 100, _hour(2024, 5, 15, 12), seeded_at),
    ]
    folder = write_folder(spark, tmp_folder + "/tables", gauge_pages=pages_rows([PAGE0, PAGE1]), gauge_hourly=hourly)
    tf = TableFolder(spark, folder)
    wh = Warehouse(spark, tmp_folder + "/wh", seed=tf)
    B.refresh_baseline(wh, "2024-05-02", local(2024, 5, 2).astimezone(UTC), force=True)
    alerts = D.daily_increment(wh, tf.pages(), "2024-06-01", local(2024, 6, 2).astimezone(UTC))

    readings = sorted((r.station_id, r.timestamp, r.value) for r in wh.readings().collect())
    assert [(s, v) for s, _, v in readings] == [("K1", 0), ("K1", 0), ("K1", 1), ("K1", 3), ("K2", 3), ("K2", 1), ("K3", 7)]
    assert sorted(r.name for r in wh.stations().collect()) == ["Alpha", "Beta", "Gamma"]

    june = wh.hourly().where(F.col("local_date") == dt.date(2024, 6, 1)).collect()
    got = sorted((r.station_id, r.timestamp_hour.replace(tzinfo=UTC) if r.timestamp_hour.tzinfo is None else r.timestamp_hour, r.value) for r in june)
    assert [(s, v) for s, _, v in got] == [("K1", 1), ("K1", 3), ("K2", 4), ("K3", 7)]

    rows = [tuple(r) for r in alerts.collect()]
    assert [(r[0], r[1], r[2], str(r[3]), r[4]) for r in rows] == [("K1", "Alpha", 4, "3.33", 1)]

    digest = wh.outbox().collect()
    assert len(digest) == 1 and digest[0].month_label == "June, 2024" and digest[0].n_alerts == 1
    assert digest[0].message.startswith("The following station(s) exceeded the monthly average rainfall in June, 2024:\n\n")
    assert "Cumulative Rainfall: 4mm\nHistorical Monthly Avg: 3.33mm\n" in digest[0].message

    base = {(r.station_id, r.month): r.avg_value for r in wh.baseline().collect()}
    assert str(base[("K3", 5)]) == "100.000000000000000000"
    assert base[("K1", 6)] * 3 - 10 < 1e-15 and str(base[("K2", 6)]).startswith("4.0")


def test_rerun_same_date_changes_nothing(spark, tmp_folder):
    folder = write_folder(spark, tmp_folder + "/tables", gauge_pages=pages_rows([PAGE0, PAGE1]))
    tf = TableFolder(spark, folder)
    wh = Warehouse(spark, tmp_folder + "/wh", seed=tf)
    D.daily_increment(wh, tf.pages(), "2024-06-01", local(2024, 6, 2, 8, 15).astimezone(UTC))
    before = sorted(map(tuple, wh.readings().collect())), sorted(map(tuple, wh.stations().collect())), sorted(map(tuple, wh.hourly().collect()))
    D.daily_increment(wh, tf.pages(), "2024-06-01", local(2024, 6, 9, 8, 15).astimezone(UTC))
    after = sorted(map(tuple, wh.readings().collect())), sorted(map(tuple, wh.stations().collect())), sorted(map(tuple, wh.hourly().collect()))
    assert before == after
