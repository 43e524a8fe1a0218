"""Nearest reports, the rainfall map and the kriged surface, on made-up networks."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from pluvio.operators import surface as S
from pluvio.operators.spatial import nearest_reports, rainfall_map, registered_reports
from pluvio.sources.tables import STATIONS

DAYS = [dt.date(2024, 6, 1) + dt.timedelta(days=i) for i in range(6)]


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def tables(spark, places, totals):
    stations = spark.createDataFrame([(s, s, lat, lon, None) for s, (lat, lon) in places.items()], STATIONS)
    rows = [(s, d, v) for (s, d), v in totals.items()]
    return spark.createDataFrame(rows, "station_id string, local_date date, total_value long"), stations


@pytest.fixture(scope="module")
def network():
    """150 stations; half of those in the west are silent on some days, and only two report on the last."""
    rng = random.Random(3)
    places = {f"S{i:03}": (rng.uniform(4, 6), rng.uniform(114, 117)) for i in range(150)}
    places["S001"] = places["S000"]
    totals = {
        (s, d): rng.randrange(50) for s, (_, lon) in places.items() for d in DAYS[:-1]
        if not (lon < 115 and d == DAYS[1]) and rng.random() < 0.8
    }
    return places, totals | {("S007", DAYS[-1]): 5, ("S100", DAYS[-1]): 6, ("UNKNOWN", DAYS[0]): 9}


def plain_nearest(places, totals, at, day, k, without=None):
    known = [(km(at, places[s]), s, v) for (s, d), v in totals.items() if d == day and s in places and s != without]
    return sorted(known)[:k]


def test_nearest_reports_equal_a_full_search(spark, network):
    places, totals = network
    daily, stations = tables(spark, places, totals)
    reports = registered_reports(daily, stations)
    wanted = reports.selectExpr("station_id as id", "local_date")
    got = {(r.id, r.local_date): r.near for r in nearest_reports(wanted, stations, reports, stations, 3, apart=True, reach=4).collect()}
    assert len(got) == sum(s in places for s, _ in totals)
    for (s, day), near in got.items():
        expected = plain_nearest(places, totals, places[s], day, 3, without=s)
        assert [(n.neighbor_id, n.total_value) for n in near] == [e[1:] for e in expected]
        assert [n.distance_km for n in near] == pytest.approx([e[0] for e in expected])


def test_every_cell_and_day_has_its_nearest_report(spark, network):
    places, totals = network
    got = rainfall_map(*tables(spark, places, totals), south=40, north=44, west=1140, east=1144).collect()
    assert len(got) == 25 * len(DAYS)
    for r in got:
        centre = ((r.cell_lat + 0.5) / 10, (r.cell_lon + 0.5) / 10)
        assert (r.station_id, r.total_value) == plain_nearest(places, totals, centre, r.local_date, 1)[0][1:]


def test_smooth_rain_is_estimated_well_and_errors_are_foreseen(spark):
    rng = random.Random(8)
    places = {f"S{i:02}": (rng.uniform(4, 6), rng.uniform(114, 117)) for i in range(80)}
    totals = {}
    for day in (dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)):
        lat, lon, depth = rng.uniform(4, 6), rng.uniform(114, 117), rng.uniform(50, 400)
        for s, at in places.items():
            totals[s, day] = round(depth * math.exp(-km(at, (lat, lon)) / 80) * rng.uniform(0.8, 1.2))
    network = S.Network.learn(*tables(spark, places, totals))
    rows = S.left_out_stations(network).collect()
    assert len(rows) == len(totals)

    def rms(values):
        return math.sqrt(sum(v * v for v in values) / len(rows))

    error = rms(r.estimate - r.total_value for r in rows)
    assert error < 0.9 * rms(r.nearest_value - r.total_value for r in rows)
    assert 0.5 * error < rms(r.std_error for r in rows) < 2 * error
    cells = S.rainfall_surface(network, south=40, north=41, west=1140, east=1142).collect()
    assert len(cells) == 6 * 40 and all(c.estimate >= 0 and c.std_error >= 0 for c in cells)


@pytest.mark.parametrize("value", [0, 7])
def test_equal_totals_and_shared_positions_give_numbers(spark, value):
    places = {"A": (5.0, 115.0), "B": (5.0, 115.0), "C": (5.0, 115.0), "FAR": (-5.0, -65.0)}
    totals = {(s, DAYS[0]): value for s in places} | {("A", DAYS[1]): 3, ("B", DAYS[1]): 4, ("A", DAYS[2]): 1}
    rows = S.left_out_stations(S.Network.learn(*tables(spark, places, totals))).collect()
    assert {(r.station_id, r.local_date): r.n_others for r in rows} == {(s, DAYS[0]): 3 for s in places} | {("A", DAYS[1]): 1, ("B", DAYS[1]): 1}
    assert all(math.isfinite(r.estimate) and r.std_error >= 0 for r in rows)
    assert [r.estimate for r in rows if r.local_date == DAYS[0]] == pytest.approx([value] * 4)


def test_weights_ignore_places_left_empty():
    distance, between = np.array([[3.0, 5.0, 0.0]]), np.array([[[0, 4.0, 9], [4, 0, 9], [9, 9, 0]]])
    padded, error = S.best_weights(distance, between, np.array([[True, True, False]]), S.Likeness())
    alone, same = S.best_weights(distance[:, :2], between[:, :2, :2], np.array([[True, True]]), S.Likeness())
    assert padded[0] == pytest.approx([*alone[0], 0]) and error == pytest.approx(same)
    assert sum(alone[0]) == pytest.approx(1)
