"""Each job with reference SQL returns exactly what the SQL states, on small and odd data."""

import glob
import os

import duckdb
import pytest

from compare import duck_rows, register_views, spark_rows
from pluvio.plans import reports, runs
from pluvio.plans.reference import reference_sql

TABLES = ["gauge_readings", "gauge_stations", "gauge_hourly", "gauge_pages", "ingest_requests"]
SQL_DIR = os.path.join(os.path.dirname(reports.__file__))
NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    fn = getattr(reports, name, None) or getattr(runs, name)
    cols, got = spark_rows(fn(spark, path))
    con = duckdb.connect()
    register_views(con, path, TABLES)
    assert got == duck_rows(con, reference_sql(name), cols)
