"""Landed feed pages: pick the fetch that counts, parse it with a fixed schema, unnest.

A *unit* is one regional feed on one request date.  Its pages form a chain linked by
continuation tokens.  Every landed fetch is a row of the pages relation; failed fetches
and repeated landings are resolved here, before anything is parsed.

Arrival order - the order in which a sequential loader would have seen the rows - is
``(request_date, region, page_no, reading_pos, entry_pos)``; the positions are kept as
columns so first-write-wins rules never depend on physical row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.functions.calendar import LOCAL, LocalCalendar
from pluvio.functions.numeric import round_half_away_to_int

UNIT = ["region", "request_date"]
PAGE_KEY = UNIT + ["page_no"]

# Fixed schema of a page body.  Field names follow the feed's JSON.
STATION_ENTRY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField(
            "location",
            T.StructType([T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]),
        ),
    ]
)
READING_ENTRY = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField(
            "data",
            T.ArrayType(T.StructType([T.StructField("stationId", T.StringType()), T.StructField("value", T.DoubleType())])),
        ),
    ]
)
PAGE_BODY = T.StructType(
    [
        T.StructField("code", T.LongType()),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("stations", T.ArrayType(STATION_ENTRY)),
                    T.StructField("readings", T.ArrayType(READING_ENTRY)),
                    T.StructField("paginationToken", T.StringType()),
                ]
            ),
        ),
        T.StructField("errorMsg", T.StringType()),
    ]
)

# One object and nothing after it, whatever its fields.
ONE_OBJECT = "array<array<struct<code: string>>>"
# What makes a body a page, whatever the types of the fields inside its entries.
PAGE_SHAPE = "array<array<struct<data: struct<stations: array<string>, readings: array<string>>>>>"

# ISO-8601 date-time with an explicit offset ("Z" or +hh:mm).
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"


def parse_instant(text: Column) -> Column:
    """Instant of ISO-8601 text with an offset; null when it does not parse."""
    return F.when(text.rlike(ISO_WITH_OFFSET), text.try_cast("timestamp"))


def effective_pages(pages: DataFrame, latest: bool = False) -> DataFrame:
    """Per page of each unit, the successful fetch that landed first (or last, with ``latest``).

    Ties on fetch time go to the smaller (larger) landing id; identical repeated landings collapse.
    Failed fetches are ignored.  One small group per page number, so this is a cheap
    partial aggregation.
    """
    ok = pages.where(F.col("http_status") == 200)
    pick = F.max if latest else F.min
    first = ok.groupBy(*PAGE_KEY).agg(pick(F.struct("fetched_at", "page_id", "body")).alias("f"))
    return first.select(
        *PAGE_KEY, F.col("f.page_id").alias("page_id"), F.col("f.fetched_at").alias("fetched_at"), F.col("f.body").alias("body")
    )


def parse_bodies(effective: DataFrame) -> DataFrame:
    """Parse each effective page with the fixed schema.

    ``parsed`` is true when the body is one well-formed JSON object (bare ``NaN`` numbers
    allowed) whose ``data`` object holds the ``stations`` and ``readings`` arrays.  A field
    of an unexpected type is null and leaves the page parsed, so that it is counted as a
    broken row.  ``doc`` is the parsed struct (null otherwise).
    """
    # Reading the body as the only element of a first list, followed by a second list, fails
    # when the text goes on after the object.
    framed = F.concat(F.lit("[["), "body", F.lit("],[]]"))
    df = effective.withColumn("doc", F.from_json("body", PAGE_BODY))
    # The text of single entries is only needed where a list is missing.
    both = F.col("doc.data.stations").isNotNull() & F.col("doc.data.readings").isNotNull()
    df = df.withColumn("_alone", F.from_json(framed, ONE_OBJECT)).withColumn("_frame", F.when(~F.coalesce(both, F.lit(False)), F.from_json(framed, PAGE_SHAPE)))
    shape = F.get(F.get("_frame", F.lit(0)), F.lit(0))["data"]
    parsed = (
        (F.size("_alone") == 2)
        & (F.size(F.get("_alone", F.lit(0))) == 1)
        & (both | (shape["stations"].isNotNull() & shape["readings"].isNotNull()))
    )
    # One entry that is no object empties its whole list; then the entries are read singly.
    stations = F.coalesce(
        F.col("doc.data.stations"), F.transform(shape["stations"], lambda s: F.from_json(s, STATION_ENTRY))
    )
    readings = F.coalesce(
        F.col("doc.data.readings"), F.transform(shape["readings"], lambda r: F.from_json(r, READING_ENTRY))
    )
    data = F.struct(
        stations.alias("stations"), readings.alias("readings"), F.col("doc.data.paginationToken").alias("paginationToken")
    )
    df = df.withColumn("parsed", F.coalesce(parsed, F.lit(False)))
    return df.withColumn("doc", F.when(F.col("parsed"), F.struct(data.alias("data")))).drop("_alone", "_frame")


def _profile() -> dict[str, Column]:
    """Counts, token and reading time span of a parsed page; null for others."""
    readings = F.col("doc.data.readings")
    instants = F.transform(readings, lambda r: parse_instant(r["timestamp"]))
    valid = F.filter(instants, lambda x: x.isNotNull())
    n_entries = F.aggregate(readings, F.lit(0), lambda acc, r: acc + F.coalesce(F.size(r["data"]), F.lit(0)))
    columns = {
        "n_times": F.size(readings), "n_entries": n_entries, "n_stations": F.size("doc.data.stations"),
        "token": F.col("doc.data.paginationToken"), "min_ts": F.array_min(valid), "max_ts": F.array_max(valid),
    }
    return {name: F.when(F.col("parsed"), column) for name, column in columns.items()}


def page_profile(parsed: DataFrame) -> DataFrame:
    """Counts, token and reading time span of each effective page."""
    return parsed.select(*PAGE_KEY, "parsed", *(column.alias(name) for name, column in _profile().items()))


def page_totals() -> dict[str, Column]:
    """The profiles of all pages of a run in one row, as aggregates."""
    page = _profile()
    return {
        "n_pages": F.count(F.lit(1)),
        "n_entries": F.coalesce(F.sum(page["n_entries"]), F.lit(0)),
        "n_listed": F.coalesce(F.sum(page["n_stations"]), F.lit(0)),
        "first_ts": F.min(page["min_ts"]),
        "last_ts": F.max(page["max_ts"]),
    }


def flatten_readings(parsed: DataFrame) -> DataFrame:
    """One row per station entry of every parsed page, with its arrival position.

    The time of a reading is parsed once for all its entries, before these are unnested.
    """
    outer = parsed.where("parsed").select(
        *PAGE_KEY, F.posexplode("doc.data.readings").alias("reading_pos", "r")
    )
    timed = outer.select(
        *PAGE_KEY, "reading_pos", F.col("r.timestamp").alias("ts_text"), parse_instant(F.col("r.timestamp")).alias("timestamp"), F.col("r.data").alias("data")
    )
    inner = timed.select(*PAGE_KEY, "reading_pos", "ts_text", "timestamp", F.posexplode("data").alias("entry_pos", "e"))
    return inner.select(
        *PAGE_KEY,
        F.col("reading_pos").cast("int").alias("reading_pos"),
        F.col("entry_pos").cast("int").alias("entry_pos"),
        F.col("e.stationId").alias("station_id"),
        F.col("e.value").alias("value"),
        "ts_text",
        "timestamp",
    )


def reading_times(parsed: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """The instant and local date of every reading of the parsed pages, whatever its entries."""
    texts = parsed.where("parsed").select(F.explode("doc.data.readings.timestamp").alias("ts_text"))
    times = texts.select(parse_instant(F.col("ts_text")).alias("timestamp")).where("timestamp is not null")
    return times.withColumn("local_date", cal.local_date("timestamp"))


def flatten_stations(parsed: DataFrame) -> DataFrame:
    """One row per listed station of every parsed page; the device id is dropped."""
    rows = parsed.where("parsed").select(*PAGE_KEY, F.posexplode("doc.data.stations").alias("station_pos", "s"))
    return rows.select(
        *PAGE_KEY,
        F.col("station_pos").cast("int").alias("station_pos"),
        F.col("s.id").alias("id"),
        F.col("s.name").alias("name"),
        F.col("s.location.latitude").alias("latitude"),
        F.col("s.location.longitude").alias("longitude"),
    )


def conform_readings(flat: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Stored types: whole-millimetre values, instants, and each reading's local date."""
    return flat.select(
        *PAGE_KEY,
        "reading_pos",
        "entry_pos",
        "station_id",
        round_half_away_to_int(F.col("value")).alias("value"),
        "timestamp",
    ).withColumn("local_date", cal.local_date("timestamp"))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Effective pages of every landed unit, parsed."""
    return parse_bodies(effective_pages(pages))
