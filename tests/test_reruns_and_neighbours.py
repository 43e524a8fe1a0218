"""Reruns leave no stale rows; neighbours and storm cells match a plain search."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from pluvio.operators.components import connected_components
from pluvio.operators.spatial import nearest_stations, radius_links
from pluvio.plans.warehouse import ALERTS, QUARANTINE, Warehouse

DAY = dt.date(2024, 6, 1)


def test_a_rewritten_date_without_rows_ends_up_empty(spark, tmp_folder):
    wh = Warehouse(spark, tmp_folder)
    other = DAY + dt.timedelta(days=1)
    rows = spark.createDataFrame([("R1", ["no_end"], DAY), ("R2", ["gap"], other)], QUARANTINE)
    wh.overwrite_quarantine(rows, [DAY, other])
    assert wh.quarantine().count() == 2
    wh.overwrite_quarantine(rows.limit(0), [DAY])
    assert [r.region for r in wh.quarantine().collect()] == ["R2"]
    wh.overwrite_alerts(spark.createDataFrame([], ALERTS), [DAY])
    assert wh.alerts().count() == 0


def haversine(a, b):
    (p, q), (r, s) = ([math.radians(x) for x in v] for v in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("n", [3, 200])
def test_nearest_stations_match_all_pairs(spark, n):
    rng = random.Random(n)
    city = [(1.3 + rng.gauss(0, 0.05), 103.8 + rng.gauss(0, 0.05)) for _ in range(n - 2)]
    line = [(0.0, 179.95 if i % 2 else -179.95) for i in range(n > 3 and 20)]  # both sides of 180 degrees
    places = {f"S{i:03}": p for i, p in enumerate([*city, *line, (89.9, 10.0), (-45.0, 200.0 - 360)])}
    frame = spark.createDataFrame([(k, *p) for k, p in places.items()], "id string, latitude double, longitude double")
    got = {}
    for r in nearest_stations(frame, 3).collect():
        got.setdefault(r.id, {})[r.rank] = round(r.distance_km, 6)
    for k, p in places.items():
        wanted = sorted(haversine(p, q) for j, q in places.items() if j != k)[:3]
        assert [got[k][i + 1] for i in range(len(wanted))] == pytest.approx(wanted, abs=1e-5)


def test_links_within_a_radius_cross_the_180_degree_meridian(spark):
    places = {"a": (0.0, 179.97), "b": (0.0, -179.97), "c": (0.0, -179.8), "d": (1.3, 103.8), "e": (1.35, 103.85)}
    frame = spark.createDataFrame([(k, *p) for k, p in places.items()], "id string, latitude double, longitude double")
    wanted = {(j, k) for j, p in places.items() for k, q in places.items() if j != k and haversine(p, q) <= 10}
    assert {tuple(r) for r in radius_links(frame, 10.0).collect()} == wanted and ("a", "b") in wanted


def test_components_of_a_long_chain_and_a_star(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    star = spark.range(1001, 1050).select(F.lit(1000).cast("long").alias("src"), F.col("id").alias("dst"))
    got = {r.node: r.component for r in connected_components(chain.union(star).union(star)).collect()}
    assert got == {i: 1 for i in range(1, 201)} | {i: 1000 for i in range(1000, 1050)}
    assert connected_components(chain.limit(0)).count() == 0
