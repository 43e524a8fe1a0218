"""Streaming jobs run to completion over a folder of stored tables.

Each function streams one relation of the folder (``availableNow``: every file present,
in batches), keeps its checkpoint and parts under the shared checkpoint folder, and
returns the maintained table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pluvio.plans.warehouse import Warehouse
from pluvio.session import scratch_folder
from pluvio.sources.tables import HOURLY, PAGES, READINGS, TableFolder
from pluvio.streaming import maintained as M


def _paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """Folders for the parts of a table and for the stream's checkpoint."""
    root = scratch_folder(spark, purpose)
    return f"{root}/parts", f"{root}/checkpoint"


def _stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """A table of the folder as a stream, whether it is one file or a directory of part files."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    if M.is_directory(spark, path):
        return M.file_stream(spark, path, schema, glob="*.parquet")
    return M.file_stream(spark, tables_dir, schema, glob=f"{name}.parquet")


def stream_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.hourly_totals(_stream(spark, tables_dir, "gauge_readings", READINGS), *_paths(spark, "stream-hourly"))


def stream_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.daily_totals(_stream(spark, tables_dir, "gauge_readings", READINGS), *_paths(spark, "stream-daily"))


def stream_rain_events(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    return M.rain_events(_stream(spark, tables_dir, "gauge_readings", READINGS), *_paths(spark, "stream-events"), gap_minutes)


def stream_reporting_outages(spark: SparkSession, tables_dir: str, threshold_minutes: int = 60) -> DataFrame:
    readings = _stream(spark, tables_dir, "gauge_readings", READINGS)
    return M.reporting_outages(readings, *_paths(spark, "stream-outages"), threshold_minutes)


def stream_first_exceedance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.first_exceedance(_stream(spark, tables_dir, "gauge_hourly", HOURLY), *_paths(spark, "stream-exceedance"))


def stream_month_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running month totals per station and day after streaming every hourly row."""
    return M.month_to_date(_stream(spark, tables_dir, "gauge_hourly", HOURLY), *_paths(spark, "stream-month"))


def alert_episodes(spark: SparkSession, tables_dir: str, remind_days: int = 7) -> DataFrame:
    """The notices of alerts that begin, last and end, after streaming every hourly row."""
    hourly, stations = _stream(spark, tables_dir, "gauge_hourly", HOURLY), TableFolder(spark, tables_dir).stations()
    return M.alert_notices(hourly, stations, *_paths(spark, "stream-episodes"), remind_days)


def stream_ingest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings after streaming every landed page through the unit loader."""
    folder = TableFolder(spark, tables_dir)
    wh = Warehouse(spark, scratch_folder(spark, "stream-warehouse"), seed=folder)
    loads = M.ingest_pages(_stream(spark, tables_dir, "gauge_pages", PAGES), wh, *_paths(spark, "stream-pages"))
    return folder.readings().unionByName(loads.readings())
