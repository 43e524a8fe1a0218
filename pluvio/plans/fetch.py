"""Fetching whole units from a paged feed into stored pages and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.sources.paged import PAGE_ROWS, PagedFeed


def fetch_feed(spark: SparkSession, feed: str, path: str) -> None:
    """Follow every unit of ``feed`` and store its pages, or why they could not be followed, at ``path``."""
    spark.dataSource.register(PagedFeed)
    rows = spark.read.format(PagedFeed.name()).load(feed)
    rows.withColumn("failed", F.col("failure").isNotNull()).write.partitionBy("failed").parquet(path)


def follow_feed(spark: SparkSession, feed: str, path: str, checkpoint: str) -> None:
    """Store what ``feed`` has published since the last call with this ``checkpoint``, each page once."""
    spark.dataSource.register(PagedFeed)
    rows = spark.readStream.format(PagedFeed.name()).load(feed).withColumn("failed", F.col("failure").isNotNull())
    query = (
        rows.writeStream.format("parquet").partitionBy("failed").option("path", path)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def _stored(spark: SparkSession, path: str, failed: bool) -> DataFrame:
    return spark.read.schema(f"{PAGE_ROWS}, failed boolean").parquet(path).where(F.col("failed") == failed)


def fetched_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages of all units that were followed to their end."""
    return _stored(spark, path, False).select("region", "request_date", "page_no", "body")


def failed_units(spark: SparkSession, path: str) -> DataFrame:
    """The units that could not be followed, with the reason."""
    return _stored(spark, path, True).select("region", "request_date", F.col("failure").alias("reason"))
