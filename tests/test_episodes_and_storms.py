"""Alert episodes, breaks in averages, storm tracks and missed rain against plain versions (made-up rows)."""

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import mean, stdev

import pytest
from builders import UTC, local
from pyspark.sql import functions as F

from pluvio.operators.episodes import alert_episodes
from pluvio.operators.homogeneity import baseline_breaks
from pluvio.operators.storms import missed_rain, storm_tracks
from pluvio.sources.tables import HOURLY, READINGS, STATIONS
from pluvio.streaming import maintained as M

DAY = dt.timedelta(days=1)


def plain_notices(totals, names, remind):
    """Date by date: totals are {(station, date): mm}."""
    out, last = set(), max(d for _, d in totals)
    for s, name in names.items():
        own = {d: v for (k, d), v in totals.items() if k == s}
        opened, facts, day = None, None, min(own, default=last + DAY)
        while day <= last:
            month = lambda y: [v for d, v in own.items() if (d.year, d.month) == (y, day.month)]
            years = [sum(month(y)) for y in range(day.year - 9, day.year) if month(y)]
            so_far = [v for d, v in own.items() if d.replace(day=1) == day.replace(day=1) and d <= day]
            average = math.floor(sum(years) / len(years) * 100 + 0.5) / 100 if years else None
            if so_far and years and sum(so_far) > average:
                if opened is None:
                    opened = day
                facts = (name, sum(so_far), average)
                if (day - opened).days % remind == 0:
                    out.add((s, day, "open" if day == opened else "remind", opened, *facts))
            elif opened:
                out.add((s, day, "close", opened, *facts))
                opened = None
            day += DAY
    return out


def test_episodes_from_a_stream_equal_a_date_by_date_count(spark, tmp_folder):
    rng = random.Random(4)
    totals = {}
    for station in "ABCD":
        for year in (2021, 2022, 2023):
            totals |= {(station, dt.date(year, 1, 25) + i * DAY): rng.choice([0, 0, 0, 1, 5]) for i in range(0, 45) if rng.random() < 0.5}
    names = {"A": "Alpha", "B": "Beta", "C": "C & sons"}  # D is not registered
    rows = [(s, v, local(d.year, d.month, d.day, rng.randrange(24)), None) for (s, d), v in totals.items()]
    hourly = spark.createDataFrame(rows, HOURLY)
    stations = spark.createDataFrame([(k, n, 1.0, 103.0, None) for k, n in names.items()], STATIONS)
    feed = f"{tmp_folder}/feed"
    for part in (1, 0, 2):  # late rows, and a restart between any two batches
        hourly.where(F.pmod(F.xxhash64("timestamp_hour"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(feed)
        stream = M.file_stream(spark, feed, HOURLY, glob="*.parquet")
        notices = M.alert_notices(stream, stations, f"{tmp_folder}/days", f"{tmp_folder}/checkpoint", remind_days=3)
    columns = ["station_id", "notice_date", "kind", "opened_on", "location", "total_value", F.col("avg_value").cast("double")]
    got = [tuple(r) for r in notices.select(*columns).collect()]
    expected = plain_notices(totals, names, 3)
    assert {"open", "remind", "close"} == {n[2] for n in expected} and set(got) == expected and len(got) == len(expected)


def test_no_rows_give_no_notices(spark):
    none = spark.createDataFrame([], "station_id string, local_date date, day_total long")
    assert alert_episodes(none, spark.createDataFrame([], STATIONS)).count() == 0


def test_breaks_equal_a_search_over_all_splits(spark):
    rng = random.Random(8)
    nearest = {"step": ("x", "y", "z"), "steady": ("x", "y", "z"), "copy": ("x",), "short": ("x",)}
    rain = {}
    for m in range(24):
        for h in range(6):
            at = (2021 + m // 12, m % 12 + 1, 3, h)
            base = rng.randint(5, 60)
            for s in "xyz":
                rain[s, at] = base + rng.randint(0, 6)
            rain["step", at] = (base + rng.randint(0, 6)) * (3 if m >= 15 else 1)
            rain["steady", at], rain["copy", at] = base + rng.randint(0, 6), 2 * rain["x", at]
            if m < 5:
                rain["short", at] = base
    del rain["y", (2021, 4, 3, 2)]  # an hour without one neighbour doesn't count
    hourly = spark.createDataFrame([(s, v, local(*at), None) for (s, at), v in rain.items()], HOURLY)
    pairs = spark.createDataFrame([(s, n) for s, others in nearest.items() for n in others], "id string, neighbor_id string")
    got = {r.station_id: r for r in baseline_breaks(hourly, pairs).collect()}
    assert set(got) == {"step", "steady"}
    for s, r in got.items():
        months = defaultdict(lambda: [0, 0])
        for (k, at), v in rain.items():
            if k == s and all((n, at) in rain for n in nearest[s]):
                months[at[:2]][0] += v
                months[at[:2]][1] += mean(rain[n, at] for n in nearest[s])
        y = [math.log(a / b) for _, (a, b) in sorted(months.items())]
        z = [(v - mean(y)) / stdev(y) for v in y]
        best, k = max((k * mean(z[:k]) ** 2 + (len(z) - k) * mean(z[k:]) ** 2, -k) for k in range(1, len(z)))
        assert r.statistic == pytest.approx(best) and r.n_months == 24
        assert (r.break_month.year, r.break_month.month) == sorted(months)[-k]
        assert (r.ratio_before, r.ratio_after) == pytest.approx((math.exp(mean(y[:-k])), math.exp(mean(y[-k:]))))
    assert got["step"].is_break and got["step"].break_month == dt.date(2022, 4, 1) and not got["steady"].is_break


def test_tracks_split_and_merge(spark):
    # By hand: ABCD splits into AB and CD, which merge again; E stays by itself and skips an hour.
    cells = {0: ["ABCD", "E"], 1: ["AB", "CD"], 2: ["ABC", "E"], 3: ["BCD"]}
    rows = [(local(2024, 6, 1, h), s, c[0], len(c)) for h, found in cells.items() for c in found for s in c]
    clusters = spark.createDataFrame(rows, "timestamp_hour timestamp, station_id string, cluster_id string, cluster_size int")
    stations = spark.createDataFrame([(s, s, float(i), 100.0 + i, None) for i, s in enumerate("ABCDE")], STATIONS)
    totals = clusters.select("timestamp_hour", "station_id", F.lit(2).cast("long").alias("value"))
    hour = lambda c: F.hour(F.col(c) + F.expr("interval 8 hours"))
    found = storm_tracks(clusters, totals, stations).withColumns({"h": hour("timestamp_hour"), "from": hour("track_start")})
    got = {(r.h, r.cluster_id): (r["from"], r.track_cluster, r.track_hour, r.origin, r.n_before, r.n_after, r.total_value, r.latitude) for r in found.collect()}
    assert got == {
        (0, "A"): (0, "A", 1, "new", 0, 2, 8, 1.5), (0, "E"): (0, "E", 1, "new", 0, 0, 2, 4.0),
        (1, "A"): (0, "A", 2, "continued", 1, 1, 4, 0.5), (1, "C"): (1, "C", 1, "split", 1, 1, 4, 2.5),
        (2, "A"): (0, "A", 3, "continued", 2, 1, 6, 1.0), (2, "E"): (2, "E", 1, "new", 0, 0, 2, 4.0),
        (3, "B"): (0, "A", 4, "continued", 1, 0, 6, 2.0),
    }


def test_missed_rain_equals_all_pairs(spark):
    rng = random.Random(6)
    start = dt.datetime(1969, 12, 28, tzinfo=UTC)
    hours = lambda n: start + dt.timedelta(hours=n)
    readings = {(s, rng.randrange(400) / 2): rng.choice([0, 0, 3, 7]) for s in "ABC" for _ in range(150)}
    readings |= {("A", 24.0): 9, ("A", 48.0): 9}  # on the ends of a gap and of a day
    gaps = [("X", 24.0, 48.0), ("X", 50.0, 190.0), ("X", 191.0, 191.5), ("Y", 0.5, 30.0), ("lone", 1.0, 2.0)]
    nearest = {"X": "ABC", "Y": "CD"}
    got = missed_rain(
        spark.createDataFrame([(s, hours(a), hours(b)) for s, a, b in gaps], "station_id string, gap_start timestamp, gap_end timestamp"),
        spark.createDataFrame([(s, v, hours(t), None) for (s, t), v in readings.items()], READINGS),
        spark.createDataFrame([(s, n) for s, others in nearest.items() for n in others], "id string, neighbor_id string"),
    )
    seconds = lambda c: F.unix_seconds(c).alias(c)
    found = {(r.station_id, r.gap_start): tuple(r)[2:] for r in got.select(
        "station_id", seconds("gap_start"), "n_neighbors", "rain_mean", "rain_max", seconds("first_rain"), seconds("last_rain")).collect()}
    for s, a, b in gaps:
        inside = {n: {t: v for (k, t), v in readings.items() if k == n and a < t < b} for n in nearest.get(s, "")}
        sums = [sum(rows.values()) for rows in inside.values() if rows]
        wet = [int(hours(t).timestamp()) for rows in inside.values() for t, v in rows.items() if v]
        expected = (len(sums), mean(sums) if sums else None, max(sums, default=None), min(wet, default=None), max(wet, default=None))
        assert found.pop((s, int(hours(a).timestamp()))) == pytest.approx(expected)
    assert not found
