"""Upkeep of the feed: what to fetch again, and how the stations changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.functions.calendar import LOCAL, LocalCalendar, parse_date
from pluvio.plans.ingest import PageBatch, page_batch
from pluvio.plans.snapshots import read_snapshot, write_run
from pluvio.sources.pages import UNIT

STATION_HISTORY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)


def refetch_plan(pages: DataFrame, start, end) -> DataFrame:
    """Date ranges to fetch again per regional feed, for request dates ``[start, end]``.

    A date needs fetching when nothing of it has landed, or when it would be refused going by
    the latest successful fetch of each page.
    """
    first, last = parse_date(start), parse_date(end)
    batch = page_batch(pages, first, last, latest=True)
    expected = pages.select("region").distinct().withColumn(
        "request_date", F.explode(F.sequence(F.lit(first), F.lit(last)))
    )
    landed = batch.landed.select(*UNIT).distinct().withColumn("landed", F.lit(True))
    reasons = F.when(F.col("landed").isNull(), F.array(F.lit("not_landed"))).otherwise(F.col("reasons"))
    wanted = (
        expected.join(landed, UNIT, "left")
        .join(batch.rejected, UNIT, "left")
        .select(*UNIT, reasons.alias("reasons"))
        .where(F.col("reasons").isNotNull())
    )
    position = F.row_number().over(Window.partitionBy("region").orderBy("request_date"))
    return (
        wanted.withColumn("run", F.date_sub("request_date", position))
        .groupBy("region", "run")
        .agg(
            F.min("request_date").alias("start_date"),
            F.max("request_date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("n_dates"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons"),
        )
        .drop("run")
    )


def station_versions(listings: DataFrame) -> DataFrame:
    """Versions of each station from one listing per ``id`` and ``listed_on`` date.

    A version starts where name or position differs from the listing before.
    """
    by_date = Window.partitionBy("id").orderBy("listed_on")
    state = F.struct("name", "latitude", "longitude")
    starts = (
        listings.withColumn("before", F.lag(state).over(by_date))
        .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(state))
        .withColumn("valid_to", F.date_sub(F.lead("listed_on").over(by_date), 1))
    )
    return starts.withColumnRenamed("listed_on", "valid_from").select(*STATION_HISTORY.fieldNames())


def update_station_history(
    spark: SparkSession, path: str, batch: PageBatch, stored: DataFrame, cal: LocalCalendar = LOCAL
) -> None:
    """Add the accepted listings of ``batch`` and the stored stations to the history at ``path``.

    Dates are to be added in order: the history keeps when a version began, not every date on
    which it was listed.
    """
    known = read_snapshot(spark, path, STATION_HISTORY)
    # A stored row from before these pages was weighed against the pages of its date already,
    # unless its station is new to the history.
    first_date = batch.landed.agg(F.min("request_date")).first()[0]
    listed_on = cal.local_date("extraction_timestamp")
    seen = known.select("id", F.lit(True).alias("seen")).distinct()
    stored = stored.withColumn("listed_on", listed_on).join(seen, "id", "left").where(
        F.col("seen").isNull() | F.coalesce(F.col("listed_on") >= F.lit(first_date).cast("date"), F.lit(False))
    )
    place = ["name", "latitude", "longitude"]
    # On one date a page counts before the history, which may stem from an earlier page of that
    # date, and the history before the stored row.
    sources = [
        known.select("id", F.col("valid_from").alias("listed_on"), F.struct(F.lit(1).alias("source"), *_nowhere(), *place).alias("s")),
        stored.select(
            "id", "listed_on",
            F.struct(F.lit(0).alias("source"), *_nowhere(), *place).alias("s"),
        ),
        batch.accepted_stations().select(
            "id", F.col("request_date").alias("listed_on"),
            F.struct(F.lit(2).alias("source"), "region", "page_no", "station_pos", *place).alias("s"),
        ),
    ]
    listings = sources[0].unionByName(sources[1]).unionByName(sources[2])
    last = listings.groupBy("id", "listed_on").agg(F.max("s").alias("s"))
    write_run(station_versions(last.select("id", "listed_on", *[F.col(f"s.{c}").alias(c) for c in place])), path)


def _nowhere() -> list:
    """Position columns of a listing that is on no page."""
    return [
        F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("int").alias("page_no"),
        F.lit(None).cast("int").alias("station_pos"),
    ]
