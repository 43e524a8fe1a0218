"""Reports on small tables, with results worked out by hand (all rows are made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import UTC, local, write_folder
from pluvio.operators.spatial import grid_daily_totals, totals_by_place_of_time
from pluvio.plans import reports
from pluvio.plans.upkeep import STATION_HISTORY

LOADED = local(2024, 6, 2, 8)
PLACES = [("A", "Alpha", 1.05, 103.05, LOADED), ("B", "Beta", 1.05, 103.15, LOADED), ("C", "Gamma", 1.05, 103.35, LOADED)]


def rows(df) -> set[tuple]:
    listed = [tuple(v.astimezone(UTC) if isinstance(v, dt.datetime) else v for v in r) for r in df.collect()]
    assert len(listed) == len(set(listed))
    return set(listed)


def jun(day: int) -> dt.date:
    return dt.date(2024, 6, day)


@pytest.fixture(scope="module")
def years(spark, tmp_path_factory) -> str:
    """Hours of a registered station A and an unregistered one U over three years."""
    hours = [
        ("A", 10, (2021, 1, 5, 0)), ("A", 1, (2021, 2, 1, 0)), ("A", 4, (2022, 1, 3, 0)), ("A", 8, (2022, 1, 20, 5)),
        ("A", 2, (2022, 2, 10, 23)), ("A", 11, (2023, 1, 31, 23)), ("U", 0, (2021, 1, 1, 0)), ("U", 3, (2022, 1, 1, 0)),
    ]
    hourly = [(s, v, local(*at), LOADED) for s, v, at in hours]
    return write_folder(spark, str(tmp_path_factory.mktemp("years")), gauge_hourly=hourly, gauge_stations=PLACES)


@pytest.fixture(scope="module")
def june(spark, tmp_path_factory) -> str:
    """A few readings of three days, some loaded late, beside hourly totals that partly disagree."""
    readings = [
        ("A", 0, local(2024, 6, 1), LOADED),
        ("A", 2, local(2024, 6, 1, 0, 4), local(2024, 6, 3, 0, 0, 1)),
        ("A", 1, local(2024, 6, 1, 0, 5), local(2024, 6, 3)),
        ("A", 0, local(2024, 6, 3, 10), local(2024, 6, 4)),
        ("B", 0, local(2024, 6, 1, 0, 1), LOADED),
        ("X", 5, local(2024, 6, 1, 23, 59, 59), LOADED),
    ]
    hourly = [
        ("A", 3, local(2024, 6, 1), local(2024, 6, 2, 12)), ("B", 4, local(2024, 6, 1), LOADED), ("C", 7, local(2024, 6, 2, 5), LOADED),
    ]
    folder = str(tmp_path_factory.mktemp("june"))
    return write_folder(spark, folder, gauge_readings=readings, gauge_hourly=hourly, gauge_stations=PLACES)


def test_months_above_their_average(spark, years):
    assert rows(reports.exceedance_history(spark, years)) == {
        ("A", 2022, 1, "Alpha", 12, Decimal("10.00")), ("A", 2022, 2, "Alpha", 2, Decimal("1.00")),
    }
    assert rows(reports.exceedance_streaks(spark, years)) == {("A", dt.date(2022, 1, 1), dt.date(2022, 2, 1), 2)}
    assert rows(reports.first_exceedance_day(spark, years)) == {
        ("A", 2022, 1, dt.date(2022, 1, 20), 12, 12, Decimal("10.00")),
        ("A", 2022, 2, dt.date(2022, 2, 10), 2, 2, Decimal("1.00")),
        ("U", 2022, 1, dt.date(2022, 1, 1), 3, 3, Decimal("0.00")),
    }
    assert rows(reports.monthly_anomaly(spark, years)) == {
        ("A", 2022, 1, 12, 1, Decimal("10.00"), Decimal("2.00"), 1.2), ("A", 2022, 2, 2, 1, Decimal("1.00"), Decimal("1.00"), 2.0),
        ("A", 2023, 1, 11, 2, Decimal("11.00"), Decimal("0.00"), 1.0), ("U", 2022, 1, 3, 1, Decimal("0.00"), Decimal("3.00"), None),
    }


def test_summaries_of_the_hours(spark, years):
    assert rows(reports.wettest_stations_top_k(spark, years, k=1)) == {
        (2021, 1, 1, "A", 10), (2021, 2, 1, "A", 1), (2022, 1, 1, "A", 12), (2022, 2, 1, "A", 2), (2023, 1, 1, "A", 11),
    }
    assert rows(reports.hour_of_day_profile(spark, years)) == {
        ("A", 0, 3, 5.0, 1.0), ("A", 5, 1, 8.0, 1.0), ("A", 23, 2, 6.5, 1.0), ("U", 0, 2, 1.5, 0.5),
    }
    summary = reports.network_monthly_summary(spark, years)
    assert summary.where("level = 'station_month'").count() == 7
    assert rows(summary.where("level != 'station_month'")) == {
        ("month", 2021, 1, None, 10, 2, 2), ("month", 2021, 2, None, 1, 1, 1), ("month", 2022, 1, None, 15, 2, 3),
        ("month", 2022, 2, None, 2, 1, 1), ("month", 2023, 1, None, 11, 1, 1),
        ("year", 2021, None, None, 11, 2, 3), ("year", 2022, None, None, 17, 2, 4), ("year", 2023, None, None, 11, 1, 1),
    }
    gaps = rows(reports.hourly_gap_report(spark, years).where("station_id = 'U'"))
    assert gaps == {("U", local(2021, 1, 1), local(2022, 1, 1), 2, 365 * 24 - 1, 1, 365 * 24 - 1)}


def test_reporting_and_loading(spark, june):
    assert rows(reports.late_loads(spark, june)) == {("A", jun(1), 3, 1, LOADED, local(2024, 6, 3, 0, 0, 1))}
    assert rows(reports.station_uptime(spark, june)) == {
        ("A", jun(1), 2, 2 / 288, 3), ("A", jun(2), 0, 0.0, 0), ("A", jun(3), 1, 1 / 288, 1),
        ("B", jun(1), 1, 1 / 288, 1), ("X", jun(1), 1, 1 / 288, 1),
    }
    assert rows(reports.network_wet_fraction(spark, june)) == {
        (local(2024, 6, 1), 2, 1, 0.5), (local(2024, 6, 1, 0, 5), 1, 1, 1.0), (local(2024, 6, 1, 23, 55), 1, 1, 1.0),
        (local(2024, 6, 3, 10), 1, 0, 0.0),
    }
    last = local(2024, 6, 1, 23, 59, 59)
    assert rows(reports.orphan_readings(spark, june)) == {("X", 1, last, last, 5)}
    in_range = rows(reports.readings_in_day_range(spark, june, "2024-06-01", "2024-06-01"))
    assert len(in_range) == 5 and ("X", last, 5, jun(1)) in in_range
    assert rows(reports.dry_spells(spark, june, min_days=1)) == {("A", jun(3), jun(3), 1), ("B", jun(1), jun(1), 1)}
    assert rows(reports.station_activity(spark, june)) == {
        ("A", local(2024, 6, 1), local(2024, 6, 3, 10), 4, local(2024, 6, 1), local(2024, 6, 1), 1, True),
        ("B", local(2024, 6, 1, 0, 1), local(2024, 6, 1, 0, 1), 1, local(2024, 6, 1), local(2024, 6, 1), 1, True),
        ("C", None, None, 0, local(2024, 6, 2, 5), local(2024, 6, 2, 5), 1, True), ("X", last, last, 1, None, None, 0, False),
    }


def test_stored_hours_against_readings(spark, june):
    assert rows(reports.hours_needing_rollup(spark, june)) == {
        ("A", local(2024, 6, 1), local(2024, 6, 3, 0, 0, 1), local(2024, 6, 2, 12)),
        ("A", local(2024, 6, 3, 10), local(2024, 6, 4), None), ("X", local(2024, 6, 1, 23), LOADED, None),
    }
    assert rows(reports.hourly_drift(spark, june, "2024-06-01", "2024-06-03")) == {
        ("B", local(2024, 6, 1), 4, 0, "different"), ("C", local(2024, 6, 2, 5), 7, None, "orphaned"),
        ("A", local(2024, 6, 3, 10), None, 0, "missing"), ("X", local(2024, 6, 1, 23), None, 5, "missing"),
    }


def test_neighbours(spark, june, tmp_folder):
    assert rows(reports.neighbor_disagreement(spark, june)) == {("A", jun(1), 3, 1, 0.0, 3.0), ("B", jun(1), 0, 1, 3.0, -3.0)}
    hours = [("A", 0, 0), ("A", 0, 2), ("B", 4, 1), ("C", 8, 1)]
    write_folder(spark, tmp_folder, gauge_stations=PLACES, gauge_hourly=[(s, v, local(2024, 6, 1, h), LOADED) for s, v, h in hours])
    (station, hour, estimate, used), = rows(reports.gap_fill_estimates(spark, tmp_folder))
    # C is three times as far from A as B is, so it weighs a ninth: (4 + 8/9) / (1 + 1/9).
    assert (station, hour, used) == ("A", local(2024, 6, 1, 1), 2) and estimate == pytest.approx(4.4, abs=1e-4)


def test_broken_rules_are_counted(spark, tmp_folder):
    at, half = local(2024, 6, 1), local(2024, 6, 1, 0, 30)
    write_folder(
        spark, tmp_folder,
        gauge_readings=[("A", 1, at, LOADED), ("A", 2, at, LOADED), ("A", None, half, LOADED), ("LONG1", 1, at, LOADED)],
        gauge_stations=[PLACES[0], PLACES[0], PLACES[0]],
        gauge_hourly=[("A", 1, at, LOADED), ("A", 1, half, LOADED)],
    )
    got = {r[:2]: r[2] for r in rows(reports.stored_constraint_audit(spark, tmp_folder))}
    assert len(got) == 10 and {k: n for k, n in got.items() if n} == {
        ("gauge_readings", "duplicate_key"): 1, ("gauge_readings", "null"): 1, ("gauge_readings", "long_id"): 1,
        ("gauge_stations", "duplicate_key"): 2, ("gauge_hourly", "not_hour_start"): 1,
    }


def test_a_moved_station_counts_at_each_place_for_its_own_days(spark):
    daily = spark.createDataFrame(
        [(s, jun(d), v) for s, d, v in [("A", 1, 1), ("A", 4, 2), ("A", 5, 4), ("A", 9, 8), ("B", 5, 16), ("N", 5, 32), ("M", 4, 64), ("M", 5, 128)]],
        "station_id string, local_date date, total_value long",
    )
    versions = [
        ("A", jun(3), jun(3), "Alpha", 1.05, 103.05), ("A", jun(4), jun(4), "ALPHA", 1.05, 103.05),
        ("A", jun(5), jun(8), "ALPHA", 1.05, 103.15), ("A", jun(9), None, "ALPHA", 1.05, 103.05),
        ("B", jun(7), None, "Beta", 1.05, 103.15),
        ("M", jun(1), jun(4), "Moving", None, None), ("M", jun(5), None, "Moving", 1.05, 103.25),
    ]
    got = rows(totals_by_place_of_time(daily, spark.createDataFrame(versions, STATION_HISTORY)))
    assert got == {
        (10, 1030, jun(1), 1, 1, 1.0), (10, 1030, jun(4), 1, 2, 2.0), (10, 1031, jun(5), 2, 20, 10.0),
        (10, 1030, jun(9), 1, 8, 8.0), (10, 1032, jun(5), 1, 128, 128.0),
    }
    still = spark.createDataFrame([v for v in versions if v[0] == "B"], STATION_HISTORY)
    assert rows(totals_by_place_of_time(daily, still)) == rows(grid_daily_totals(daily, still)) == {(10, 1031, jun(5), 1, 16, 16.0)}
