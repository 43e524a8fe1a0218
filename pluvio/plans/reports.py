"""Read-only analyses over a folder of stored gauge tables.

Each function takes the session and the folder, reads only the relations and columns it
needs, and returns a lazy DataFrame.  Parameters default to the values a routine run
uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.calendar import LOCAL
from pluvio.operators import alerts as A
from pluvio.operators import coverage as C
from pluvio.operators import rollups as R
from pluvio.sources.tables import TableFolder


def _cutoff(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=LOCAL.tzinfo)
    return LOCAL.day_start(value)


def exceedance_alerts(spark: SparkSession, tables_dir: str, date="2024-02-15") -> DataFrame:
    """Registered stations whose month total for ``date`` beats their historical average."""
    t = TableFolder(spark, tables_dir)
    return A.exceedance_alerts(t.hourly(), t.stations(), date)


def alert_lines(spark: SparkSession, tables_dir: str, date="2024-02-15") -> DataFrame:
    """Message block and log line of every alert of ``date``."""
    return A.alert_lines(exceedance_alerts(spark, tables_dir, date))


def unmatched_exceedances(spark: SparkSession, tables_dir: str, date="2024-02-15") -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return A.unmatched_exceedances(t.hourly(), t.stations(), date)


def exceedance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return A.exceedance_history(t.hourly(), t.stations())


def exceedance_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.exceedance_streaks(exceedance_history(spark, tables_dir))


def first_exceedance_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.first_exceedance_day(TableFolder(spark, tables_dir).hourly())


def monthly_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_anomaly(TableFolder(spark, tables_dir).hourly())


def wettest_stations_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return A.wettest_stations_top_k(TableFolder(spark, tables_dir).hourly(), k)


def month_to_date_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.month_to_date_totals(TableFolder(spark, tables_dir).hourly())


def hourly_rollup(spark: SparkSession, tables_dir: str, start="2023-09-01", end="2024-06-20") -> DataFrame:
    """Hourly totals of stored readings over an inclusive local date range."""
    return R.hourly_rollup(TableFolder(spark, tables_dir).readings(), start, end)


def readings_in_day_range(spark: SparkSession, tables_dir: str, start="2024-02-28", end="2024-03-01") -> DataFrame:
    return R.readings_in_day_range(TableFolder(spark, tables_dir).readings(), start, end)


def monthly_totals(spark: SparkSession, tables_dir: str, cutoff="2024-03-01") -> DataFrame:
    return R.monthly_totals(TableFolder(spark, tables_dir).hourly(), _cutoff(cutoff))


def seasonal_baseline(spark: SparkSession, tables_dir: str, cutoff="2024-03-01") -> DataFrame:
    return R.seasonal_baseline(monthly_totals(spark, tables_dir, cutoff))


def baseline_for_month(spark: SparkSession, tables_dir: str, month: int = 2, cutoff="2024-02-01") -> DataFrame:
    return R.baseline_for_month(seasonal_baseline(spark, tables_dir, cutoff), month)


def current_month_total(spark: SparkSession, tables_dir: str, date="2024-02-15") -> DataFrame:
    return R.current_month_total(TableFolder(spark, tables_dir).hourly(), date)


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_totals(TableFolder(spark, tables_dir).readings())


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hour_of_day_profile(TableFolder(spark, tables_dir).hourly())


def network_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.network_monthly_summary(TableFolder(spark, tables_dir).hourly())


# ---------------------------------------------------------------------------
# Landed pages
# ---------------------------------------------------------------------------

def _batch(spark: SparkSession, tables_dir: str):
    from pluvio.plans.ingest import page_batch

    return page_batch(TableFolder(spark, tables_dir).pages(), materialize=False)


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every local date of each stored request's inclusive range."""
    from pluvio.sources.requests import date_spine as spine

    return spine(TableFolder(spark, tables_dir).requests())


def effective_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed fetch that counts for each page of each unit."""
    from pluvio.sources.pages import effective_pages as eff

    return eff(TableFolder(spark, tables_dir).pages())


def page_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch(spark, tables_dir).chains


def parse_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pluvio.sources.pages import page_profile

    return page_profile(_batch(spark, tables_dir).parsed)


def flatten_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch(spark, tables_dir).flat_readings.drop("timestamp")


def flatten_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch(spark, tables_dir).flat_stations


def conform_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch(spark, tables_dir).conformed


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch(spark, tables_dir).violations


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pluvio.operators.quality import late_readings as late

    return late(_batch(spark, tables_dir).conformed)


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pluvio.operators.quality import duplicate_conflicts as dup
    from pluvio.plans.ingest import page_batch, prune_stored_readings

    cands = page_batch(TableFolder(spark, tables_dir).pages()).accepted_readings()
    stored = prune_stored_readings(TableFolder(spark, tables_dir).readings(), cands.where("timestamp is not null"))
    return dup(cands, stored)


def station_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pluvio.operators.quality import station_renames as ren

    return ren(_batch(spark, tables_dir).accepted_stations(), TableFolder(spark, tables_dir).stations())


# ---------------------------------------------------------------------------
# Stored-table quality
# ---------------------------------------------------------------------------

def orphan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pluvio.operators.quality import orphan_readings as orph

    t = TableFolder(spark, tables_dir)
    return orph(t.readings(), t.stations())


def stored_constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pluvio.operators.quality import stored_constraint_audit as audit

    t = TableFolder(spark, tables_dir)
    return audit(t.readings(), t.stations(), t.hourly())


def late_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pluvio.operators.quality import late_loads as late

    return late(TableFolder(spark, tables_dir).readings())


def station_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pluvio.operators.quality import station_activity as act

    t = TableFolder(spark, tables_dir)
    return act(t.readings(), t.hourly(), t.stations())


def hours_needing_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pluvio.operators.quality import hours_needing_rollup as need

    t = TableFolder(spark, tables_dir)
    return need(t.readings(), t.hourly())


def hourly_drift(spark: SparkSession, tables_dir: str, start="2023-09-01", end="2024-02-29") -> DataFrame:
    from pluvio.operators.quality import hourly_drift as drift

    t = TableFolder(spark, tables_dir)
    return drift(t.readings(), t.hourly(), start, end)


# ---------------------------------------------------------------------------
# Sequences
# ---------------------------------------------------------------------------

def reporting_gaps(spark: SparkSession, tables_dir: str, threshold_minutes: int = 60) -> DataFrame:
    from pluvio.operators.sequences import reporting_gaps as gaps

    return gaps(TableFolder(spark, tables_dir).readings(), threshold_minutes)


def repeated_value_runs(spark: SparkSession, tables_dir: str, min_len: int = 12) -> DataFrame:
    from pluvio.operators.sequences import repeated_value_runs as runs

    return runs(TableFolder(spark, tables_dir).readings(), min_len)


def rain_events(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    from pluvio.operators.sequences import rain_events as ev

    return ev(TableFolder(spark, tables_dir).readings(), gap_minutes)


def max_rolling_intensity(spark: SparkSession, tables_dir: str, width_minutes: int = 60) -> DataFrame:
    from pluvio.operators.sequences import max_rolling_intensity as mri

    return mri(TableFolder(spark, tables_dir).readings(), width_minutes)


def dry_spells(spark: SparkSession, tables_dir: str, min_days: int = 7) -> DataFrame:
    from pluvio.operators.sequences import dry_spells as dry

    return dry(R.daily_totals(TableFolder(spark, tables_dir).readings()), min_days)


def station_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pluvio.operators.sequences import station_uptime as up

    return up(TableFolder(spark, tables_dir).readings())


def network_wet_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pluvio.operators.sequences import network_wet_fraction as nwf

    return nwf(TableFolder(spark, tables_dir).readings())


# ---------------------------------------------------------------------------
# Spatial and approximate
# ---------------------------------------------------------------------------

def nearest_stations(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    from pluvio.operators.spatial import nearest_stations as knn

    return knn(TableFolder(spark, tables_dir).stations(), k)


def neighbor_disagreement(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    from pluvio.operators.spatial import nearest_stations as knn, neighbor_disagreement as nd

    t = TableFolder(spark, tables_dir)
    return nd(R.daily_totals(t.readings()), knn(t.stations(), k))


def grid_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pluvio.operators.spatial import grid_daily_totals as grid

    t = TableFolder(spark, tables_dir)
    return grid(R.daily_totals(t.readings()), t.stations())


def storm_clusters(spark: SparkSession, tables_dir: str, radius_km: float = 10.0) -> DataFrame:
    from pluvio.operators.spatial import storm_clusters as storms

    t = TableFolder(spark, tables_dir)
    return storms(R.hourly_rollup(t.readings()), t.stations(), radius_km)


def gap_fill_estimates(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    from pluvio.operators.spatial import gap_fill_estimates as fill, nearest_stations as knn

    t = TableFolder(spark, tables_dir)
    return fill(t.hourly(), t.stations(), knn(t.stations(), k))


def approx_distinct_reporting_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pluvio.operators.sketches import approx_distinct_reporting_stations as adrs

    return adrs(TableFolder(spark, tables_dir).readings())


def approx_hourly_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pluvio.operators.sketches import approx_hourly_quantiles as ahq

    return ahq(TableFolder(spark, tables_dir).hourly())


# ---------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------

def station_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    from pluvio.operators.models import station_profile_clusters as spc

    return spc(TableFolder(spark, tables_dir).hourly(), k)


def next_hour_rain_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pluvio.operators.models import next_hour_rain_model as nhr
    from pluvio.operators.spatial import nearest_stations as knn

    t = TableFolder(spark, tables_dir)
    return nhr(t.hourly(), knn(t.stations(), 3))


def reading_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pluvio.operators.models import reading_anomaly_model as ram

    t = TableFolder(spark, tables_dir)
    return ram(t.readings(), t.stations())


# ---------------------------------------------------------------------------
# Coverage, outlook and map
# ---------------------------------------------------------------------------

def hourly_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, how many hours of its active span have no hourly row."""
    return C.hourly_gap_report(TableFolder(spark, tables_dir).hourly())


def alert_coverage_review(spark: SparkSession, tables_dir: str, min_share: float = 0.9) -> DataFrame:
    """Past alerts judged again without the incomplete months of their history."""
    t = TableFolder(spark, tables_dir)
    return C.alert_coverage_review(t.hourly(), t.stations(), min_share)


def exceedance_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every past day, how likely its month looked to beat the average, and whether it did."""
    return C.exceedance_outlook(TableFolder(spark, tables_dir).hourly())


def rainfall_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's rainfall over the whole area, from the nearest station that reported."""
    from pluvio.operators.spatial import rainfall_map as rain_map

    t = TableFolder(spark, tables_dir)
    return rain_map(R.daily_totals(t.readings()), t.stations())


def refetch_plan(spark: SparkSession, tables_dir: str, start="2024-06-01", end="2024-06-30") -> DataFrame:
    """Date ranges of each regional feed that have to be fetched again, with the reasons."""
    from pluvio.plans.upkeep import refetch_plan as plan

    return plan(TableFolder(spark, tables_dir).pages(), start, end)


def baseline_breaks(spark: SparkSession, tables_dir: str, min_months: int = 10, critical: float = 8.1) -> DataFrame:
    """Stations whose ratio to their neighbours took a lasting step, so that their average mixes two sites."""
    from pluvio.operators.homogeneity import baseline_breaks as breaks

    return breaks(TableFolder(spark, tables_dir).hourly(), nearest_stations(spark, tables_dir), min_months, critical)


def storm_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storm cells followed from hour to hour."""
    from pluvio.operators.storms import storm_tracks as tracks

    t = TableFolder(spark, tables_dir)
    return tracks(storm_clusters(spark, tables_dir), R.hourly_rollup(t.readings()), t.stations())


def missed_rain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much rain fell at the neighbours of each registered station while it was silent."""
    from pluvio.operators.storms import missed_rain as missed

    t = TableFolder(spark, tables_dir)
    registered = t.stations().select(F.col("id").alias("station_id"))
    gaps = reporting_gaps(spark, tables_dir).join(registered, "station_id", "left_semi")
    return missed(gaps, t.readings(), nearest_stations(spark, tables_dir))


def return_periods(spark: SparkSession, tables_dir: str, durations=(1, 3, 6, 12, 24), min_share: float = 0.9) -> DataFrame:
    """Each year's heaviest rain at every station, and once in how many years it is expected."""
    from pluvio.operators.extremes import return_periods as periods

    return periods(TableFolder(spark, tables_dir).hourly(), durations, min_share)


def missed_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly alerts that missing hours prevented or caused."""
    t = TableFolder(spark, tables_dir)
    return C.missed_alerts(t.hourly(), t.stations(), gap_fill_estimates(spark, tables_dir))
