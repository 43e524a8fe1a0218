"""Return periods, alerts that missing hours change, and alerts revised by corrections (all rows are made up)."""

import datetime as dt
import math
import random
from decimal import Decimal

from builders import UTC, local, page, pages_rows, reading, station, write_folder
from pluvio.operators.coverage import missed_alerts
from pluvio.operators.extremes import return_periods
from pluvio.plans import corrections as C
from pluvio.plans.warehouse import Warehouse
from pluvio.sources.tables import HOURLY, PAGES, STATIONS, TableFolder

HOUR = dt.timedelta(hours=1)


def test_a_known_distribution_is_recovered(spark):
    """Two hours of rain a year, drawn so that the station's yearly maxima follow a Gumbel distribution."""
    rng, rows, drawn = random.Random(5), [], {}
    for number in range(40):
        mean = rng.choice([200, 1000])
        for year in range(1990, 2020):
            depth = mean * (1 - 0.5772 * 0.3 - 0.3 * math.log(-math.log(rng.random())))
            drawn[f"S{number}", year] = depth / mean
            rows.append((f"S{number}", max(0, round(depth)), local(year, 7, 1, 5), None))
    got = return_periods(spark.createDataFrame(rows, HOURLY), [1, 3], min_share=0.0).collect()
    assert len(got) == 2 * len(drawn)
    for r in got:
        expected = 1 / -math.expm1(-math.exp(-(drawn[r.station_id, r.year] - 1 + 0.5772 * 0.3) / 0.3))
        # A station's own mean rests on 30 years, so one period is known only roughly.
        assert 0.4 < math.log(r.return_period + 1) / math.log(expected + 1) < 2.1


def test_spells_run_over_the_end_of_a_year_and_start_in_their_own(spark):
    rows = [("A", v, local(2020, 12, 31, 23) + i * HOUR, None) for i, v in enumerate((2, 5, 1))]
    rows += [("A", 3, local(2020, 3, 1), None), ("A", 3, local(2020, 2, 1), None), ("DRY", 0, local(2020, 1, 1), None)]
    rows += [("DRY", 0, local(2021, 1, 1), None), ("ONE YEAR", 9, local(2021, 1, 1), None)]
    hourly = spark.createDataFrame(rows, HOURLY)
    found = return_periods(hourly, [1, 3], min_share=0.0).selectExpr(
        "station_id", "duration_hours", "year", "max_total", "unix_seconds(started_at) as at", "return_period"
    ).collect()
    assert {tuple(r)[:5] for r in found if r.station_id == "A"} == {
        ("A", 1, 2020, 3, int(local(2020, 2, 1).timestamp())),
        ("A", 1, 2021, 5, int(local(2021, 1, 1).timestamp())),
        ("A", 3, 2020, 8, int(local(2020, 12, 31, 23).timestamp())),
        ("A", 3, 2021, 6, int(local(2021, 1, 1).timestamp())),
    }
    assert [r.return_period for r in found if r.station_id == "DRY"] == [None] * 4
    assert "ONE YEAR" not in {r.station_id for r in found}
    assert return_periods(hourly, [1]).count() == 0  # no year has rows in most of its hours


def test_missing_hours_prevent_and_cause_alerts(spark):
    def at(year, day):
        return local(year, 6, day)

    hourly = [("A", 10, at(2020, 1), None), ("A", 9, at(2021, 1), None), ("A", 12, at(2022, 1), None)]
    hourly += [("B", 10, at(2020, 1), None), ("B", 11, at(2021, 1), None), ("GONE", 1, at(2020, 1), None), ("GONE", 2, at(2021, 1), None)]
    estimates = spark.createDataFrame(
        [("A", at(2021, 2), 2.5), ("A", at(2021, 3), None), ("B", at(2020, 2), 4.0), ("B", at(2019, 2), 50.0), ("GONE", at(2020, 2), 5.0)],
        "station_id string, timestamp_hour timestamp, estimate double",
    )
    stations = spark.createDataFrame([(s, s, 1.0, 103.0, None) for s in "AB"], STATIONS)
    got = missed_alerts(spark.createDataFrame(hourly, HOURLY), stations, estimates).collect()
    assert {tuple(r) for r in got} == {
        ("A", 2021, 6, 9, Decimal("10.00"), 11.5, 10.0, 1, "missed"),
        ("B", 2021, 6, 11, Decimal("10.00"), 11.0, 14.0, 0, "unfounded"),
    }


def test_corrections_revise_alerts_of_later_years_too(spark, tmp_path):
    loaded = dt.datetime(2024, 7, 2, tzinfo=UTC)
    totals = {2021: 5, 2022: 9, 2023: 8}  # June of each year, in one reading; 2022 and 2023 alert
    tables = dict(
        gauge_readings=[("K1", v, local(y, 6, 1), loaded) for y, v in totals.items()],
        gauge_hourly=[("K1", v, local(y, 6, 1), loaded) for y, v in totals.items()],
        gauge_stations=[("K1", "Alpha  1", 1.0, 103.0, loaded)],
    )
    wh = Warehouse(spark, str(tmp_path / "warehouse"), seed=TableFolder(spark, write_folder(spark, str(tmp_path / "t"), **tables)))
    body = page([station("K1", "Alpha  1")], [reading("2022-06-01T00:00:00+08:00", ("K1", 12))])
    pages = spark.createDataFrame(pages_rows([body], request_date=dt.date(2022, 6, 1)), PAGES)
    args = (wh, pages, "2022-06-01", "2022-06-01", loaded)
    assert {tuple(r) for r in C.alert_revisions(*args).collect()} == {
        ("K1", 2022, 6, "Alpha  1", "changed", 9, Decimal("5.00"), 12, Decimal("5.00")),
        ("K1", 2023, 6, "Alpha  1", "withdrawn", 8, Decimal("7.00"), 8, Decimal("8.50")),
    }
    assert C.alert_revisions(*args).count() == 0
