"""Edge cases of rounding, local time, first-write-wins, chains and validation."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import UTC, local, page, pages_rows, reading, station, write_folder
from pluvio.functions.numeric import round_half_away_to_int
from pluvio.operators import alerts as A
from pluvio.operators import rollups as R
from pluvio.plans import hourly as H
from pluvio.plans import ingest as I
from pluvio.plans.warehouse import Warehouse
from pluvio.sources.requests import date_spine
from pluvio.sources.tables import HOURLY, READINGS, REQUESTS, STATIONS, TableFolder


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.2,), (0.5,), (0.6,), (2.5,), (-2.5,), (3e9,), (float("nan"),), (None,)], "v double")
    got = [r[0] for r in df.select(round_half_away_to_int(F.col("v"))).collect()]
    assert got == [0, 1, 1, 3, -3, None, None, None]


def test_local_month_boundary(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 31, 15, 59, 59, tzinfo=UTC),), (dt.datetime(2024, 1, 31, 16, 0, 0, tzinfo=UTC),)], "ts timestamp"
    )
    from pluvio.functions.calendar import LOCAL

    got = [r[0] for r in df.select(F.month(LOCAL.local_date("ts"))).collect()]
    assert got == [1, 2]


def test_date_spine_ranges(spark):
    reqs = spark.createDataFrame(
        [
            (1, "backfill", "2024-02-28", "2024-03-01", dt.datetime(2024, 7, 1, tzinfo=UTC)),
            (2, "backfill", "2024-03-01", "2024-02-28", dt.datetime(2024, 7, 1, tzinfo=UTC)),
            (3, "backfill", "2024-6-1", "2024-6-2", dt.datetime(2024, 7, 1, tzinfo=UTC)),
            (3, "backfill", "2024-6-1", "2024-6-2", dt.datetime(2024, 7, 1, tzinfo=UTC)),
            (4, "backfill", "2024-06-10", None, dt.datetime(2024, 7, 1, tzinfo=UTC)),
            (5, "daily", "2024-13-01", "2024-13-01", dt.datetime(2024, 7, 1, tzinfo=UTC)),
        ],
        REQUESTS,
    )
    got = sorted((r[0], r[1].isoformat()) for r in date_spine(reqs).collect())
    assert got == [(1, "2024-02-28"), (1, "2024-02-29"), (1, "2024-03-01"), (3, "2024-06-01"), (3, "2024-06-02")]


def _hourly(rows):
    return [(s, v, local(*t).astimezone(UTC), dt.datetime(2024, 1, 1, tzinfo=UTC)) for s, v, t in rows]


def test_baseline_mean_rounding_and_gaps(spark):
    rows = _hourly([("A", 10, (2020, 6, 1, 1)), ("A", 0, (2022, 6, 1, 1)), ("A", 6, (2024, 6, 1, 1))])
    rows += _hourly([("B", v, (2016 + i, 6, 1, 1)) for i, v in enumerate([25, 25, 25, 25, 25, 25, 25, 26])] + [("B", 26, (2024, 6, 2, 1))])
    h = spark.createDataFrame(rows, HOURLY)
    st = spark.createDataFrame([("A", "a", 1.0, 1.0, None), ("B", "b", 1.0, 1.0, None)], STATIONS)
    got = {r.station_id: (r.total_value, r.avg_value) for r in A.exceedance_alerts(h, st, "2024-06-15").collect()}
    assert got == {"A": (6, Decimal("5.00")), "B": (26, Decimal("25.13"))}


def test_strictly_greater_ties_by_id_and_unregistered(spark):
    rows = _hourly([(s, 4, (2023, 6, 1, 1)) for s in "XYZW"] + [(s, 5, (2024, 6, 1, 1)) for s in "XYZW"])
    rows += _hourly([("Q", 5, (2023, 6, 1, 1)), ("Q", 5, (2024, 6, 1, 1))])
    h = spark.createDataFrame(rows, HOURLY)
    st = spark.createDataFrame([(s, s.lower(), 1.0, 1.0, None) for s in "XYQ"] + [("Z", "z <&>", 1.0, 1.0, None)], STATIONS)
    alerts = A.exceedance_alerts(h, st, "2024-06-15")
    assert [(r.station_id, r.alert_rank) for r in alerts.orderBy("alert_rank").collect()] == [("X", 1), ("Y", 2), ("Z", 3)]
    digest = A.alert_digest(A.alert_lines(alerts), "2024-06-15").collect()
    assert len(digest) == 1 and "z &lt;&amp;&gt;" in digest[0].html and "<br>" in digest[0].html
    assert [r.station_id for r in A.unmatched_exceedances(h, st, "2024-06-15").collect()] == ["W"]


def test_no_alerts_no_digest(spark):
    h = spark.createDataFrame(_hourly([("A", 5, (2023, 6, 1, 1)), ("A", 5, (2024, 6, 1, 1))]), HOURLY)
    st = spark.createDataFrame([("A", "a", 1.0, 1.0, None)], STATIONS)
    assert A.alert_digest(A.alert_lines(A.exceedance_alerts(h, st, "2024-06-15")), "2024-06-15").count() == 0


def test_same_instant_with_z_and_offset_is_one_key(spark, tmp_folder):
    p = page([station("K1", "a")], [reading("2024-06-01T00:00:00+08:00", ("K1", 1)), reading("2024-05-31T16:00:00Z", ("K1", 5))])
    folder = write_folder(spark, tmp_folder, gauge_pages=pages_rows([p]))
    b = I.page_batch(TableFolder(spark, folder).pages(), materialize=False)
    got = [(r.station_id, r.value) for r in I.first_readings(b.accepted_readings()).collect()]
    assert got == [("K1", 1)]


def test_upsert_replaces_value_and_keeps_updated_at(spark, tmp_folder):
    first = dt.datetime(2024, 6, 2, tzinfo=UTC)
    hour = local(2024, 6, 1, 10).astimezone(UTC)
    readings = [("K1", 2, local(2024, 6, 1, 10, 5).astimezone(UTC), first), ("K1", 5, local(2024, 6, 1, 10, 0).astimezone(UTC), first)]
    folder = write_folder(spark, tmp_folder + "/t", gauge_readings=readings, gauge_hourly=[("K1", 5, hour, first)])
    wh = Warehouse(spark, tmp_folder + "/wh", seed=TableFolder(spark, folder))
    later = dt.datetime(2024, 6, 9, tzinfo=UTC)
    H.upsert_hourly(wh, "2024-06-01", "2024-06-01", later)
    H.upsert_hourly(wh, "2024-06-01", "2024-06-01", later + dt.timedelta(days=1))
    rows = wh.hourly().collect()
    assert [(r.value, r.updated_at.replace(tzinfo=UTC) if r.updated_at.tzinfo is None else r.updated_at) for r in rows] == [(7, first)]


def _units(spark, folder, bodies_by_unit):
    rows = []
    for i, (region, bodies) in enumerate(bodies_by_unit):
        rows += pages_rows(bodies, region=region, start_id=100 * i)
    write_folder(spark, folder, gauge_pages=rows)
    return I.page_batch(TableFolder(spark, folder).pages(), materialize=False)


def test_chain_statuses_and_rejections(spark, tmp_folder):
    ok = [station("K1", "a")]
    r = [reading("2024-06-01T00:00:00+08:00", ("K1", 1))]
    units = [
        ("COMPLETE", [page(ok, r, "a"), page(ok, r, "b"), page(ok, r)]),
        ("EMPTYTOK", [page(ok, r, "a"), page(ok, r, "")]),
        ("REPEAT", [page(ok, r, "a"), page(ok, r, "a"), page(ok, r)]),
        ("NOEND", [page(ok, r, "a"), page(ok, r, "b")]),
        ("TRUNC", [page(ok, r, "a")[:40], page(ok, r)]),
        ("EMPTYDOC", ["{}"]),
        ("NULLV", [page(ok, [reading("2024-06-01T00:00:00+08:00", ("K1", None))])]),
        ("LONGID", [page(ok, [reading("2024-06-01T00:00:00+08:00", ("K1234", 1))])]),
        ("BIG", [page(ok, [reading("2024-06-01T00:00:00+08:00", ("K1", 3e9))])]),
        ("NOLIST", [page([], [])]),
    ]
    b = _units(spark, tmp_folder, units)
    status = {r.region: r.status for r in b.chains.collect()}
    assert status == {
        "COMPLETE": "complete", "EMPTYTOK": "complete", "REPEAT": "repeat", "NOEND": "no_end",
        "TRUNC": "unparsable", "EMPTYDOC": "unparsable", "NULLV": "complete", "LONGID": "complete",
        "BIG": "complete", "NOLIST": "complete",
    }
    reasons = {r.region: list(r.reasons) for r in b.rejected.collect()}
    assert reasons == {
        "REPEAT": ["repeat"], "NOEND": ["no_end"], "TRUNC": ["unparsable"], "EMPTYDOC": ["unparsable"],
        "NULLV": ["null_value"], "LONGID": ["long_station_id"], "BIG": ["int_overflow"],
    }
    assert b.flat_readings.where("region = 'NOLIST'").count() == 0


def test_nan_value_rejects_unit(spark, tmp_folder):
    body = page([station("K1", "a")], [reading("2024-06-01T00:00:00+08:00", ("K1", 1))]).replace('"value": 1', '"value": NaN')
    b = _units(spark, tmp_folder, [("NANV", [body])])
    assert [list(r.reasons) for r in b.rejected.collect()] == [["nan_value"]]


def test_daily_rollup_sums_after_rounding(spark):
    rows = [("K", 0, local(2024, 6, 1, 0, 5 * i).astimezone(UTC), None) for i in range(12)]
    from pluvio.sources.tables import READINGS

    df = spark.createDataFrame(rows, READINGS)
    assert [r.total_value for r in R.daily_totals(df).collect()] == [0]


def _steps(rows) -> str:
    """The physical plan of ``rows`` as text."""
    return rows._jdf.queryExecution().sparkPlan().toString()


def test_refused_units_are_left_out_before_entries_are_unnested(spark, tmp_folder):
    good = page([station("K1", "a")], [reading("2024-06-01T00:00:00+08:00", ("K1", 1), ("K2", 2))])
    bad = page([station("K1", "a")], [reading("2024-06-01T00:00:00+08:00", ("K1", None), ("K3", 3))])
    folder = write_folder(spark, tmp_folder, gauge_pages=pages_rows([good]) + pages_rows([bad], region="R2", start_id=1))
    accepted = I.page_batch(TableFolder(spark, folder).pages()).accepted_readings()
    assert sorted((r.region, r.station_id, r.value) for r in accepted.collect()) == [("R1", "K1", 1), ("R1", "K2", 2)]
    plan = _steps(accepted)
    assert plan.index("Generate") < plan.index("Join")  # a plan lists its last step first


def test_new_readings_are_grouped_with_the_stored_keys(spark):
    at = local(2024, 6, 1)
    day, order = dt.date(2024, 6, 1), "run int, page_no int"
    rows = [("K1", at, 5, day, 2, 0), ("K1", at, 7, day, 1, 3), ("K2", at, 1, day, 1, 0), (None, at, 1, day, 1, 0), ("K3", None, 1, None, 1, 0)]
    candidates = spark.createDataFrame(rows, f"station_id string, timestamp timestamp, value int, local_date date, {order}")
    stored = spark.createDataFrame([("K2", 9, at, at), ("K4", 9, at, at)], READINGS)
    times = candidates.where("timestamp is not null")
    new = I.unstored_readings(candidates, times, stored, ["run", "page_no"])
    assert [(r.station_id, r.value, r.run) for r in new.collect()] == [("K1", 7, 1)]
    assert "Join" not in _steps(new)
    assert I.unstored_readings(candidates.limit(0), times.limit(0), stored, ["run", "page_no"]).count() == 0
