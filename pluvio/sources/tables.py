"""Stored relations and their fixed schemas.

A *table folder* holds one Parquet dataset per relation, named ``<relation>.parquet``
(a single file or a directory of part files).  Reads always apply the fixed schema, so
a column added upstream never leaks in, and projections prune to the columns an operator
asks for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("extraction_timestamp", T.TimestampType()),
    ]
)

STATIONS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("extraction_timestamp", T.TimestampType()),
    ]
)

HOURLY = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("timestamp_hour", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

BASELINE = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("avg_value", T.DecimalType(38, 18)),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("request_date", T.DateType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "gauge_readings": READINGS,
    "gauge_stations": STATIONS,
    "gauge_hourly": HOURLY,
    "gauge_pages": PAGES,
    "ingest_requests": REQUESTS,
}


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


class TableFolder:
    """The gauge relations stored as ``<folder>/<relation>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def readings(self) -> DataFrame:
        return self.read("gauge_readings")

    def stations(self) -> DataFrame:
        return self.read("gauge_stations")

    def hourly(self) -> DataFrame:
        return self.read("gauge_hourly")

    def pages(self) -> DataFrame:
        return self.read("gauge_pages")

    def requests(self) -> DataFrame:
        return self.read("ingest_requests")
