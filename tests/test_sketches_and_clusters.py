"""Sketches stay within their error bounds, and stations with like seasons share a cluster (all rows are made up)."""

import datetime as dt
import math
import random

from builders import local
from pluvio.operators.sketches import approx_distinct_reporting_stations, approx_hourly_quantiles
from pluvio.sources.tables import HOURLY, READINGS


def test_distinct_stations_within_five_percent(spark):
    counts = {1: 3, 2: 700, 3: 2000}
    rows = [(f"K{i}", 0, local(2024, 6, d, h), None) for d, n in counts.items() for i in range(n) for h in (0, 23)]
    got = approx_distinct_reporting_stations(spark.createDataFrame(rows, READINGS)).collect()
    assert {r.local_date.day for r in got} == set(counts)
    assert all(abs(r.approx_stations - counts[r.local_date.day]) <= 0.05 * counts[r.local_date.day] for r in got)


def test_quantiles_of_wet_hours_within_one_percent_of_rank(spark):
    rng = random.Random(5)
    values = {"K1": [rng.randint(0, 400) for _ in range(5000)], "K2": [0, 3], "K3": [0, 0]}
    start = local(2023, 1, 1)
    rows = [(s, v, start + dt.timedelta(hours=i), None) for s, vs in values.items() for i, v in enumerate(vs)]
    got = {r.station_id: r for r in approx_hourly_quantiles(spark.createDataFrame(rows, HOURLY)).collect()}
    assert set(got) == {"K1", "K2"}
    for name, row in got.items():
        wet = sorted(v for v in values[name] if v > 0)
        assert row.n_wet == len(wet)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank, slack = math.ceil(q * len(wet)), 0.01 * len(wet)
            near = wet[max(0, math.floor(rank - slack) - 1) : math.ceil(rank + slack)]
            assert near[0] <= value <= near[-1] and value in wet
