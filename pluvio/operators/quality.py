"""Data-quality reports over the stored tables and the landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.calendar import LOCAL, LocalCalendar
from pluvio.operators.rollups import hourly_rollup, in_day_range


def duplicate_conflicts(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys sent more than once, or already stored, with the value that stays.

    ``candidates`` are conformed readings of accepted units; ``stored`` the stored
    readings (already pruned to the candidates' dates by the caller when large).
    """
    order = ["request_date", "region", "page_no", "reading_pos", "entry_pos"]
    c = candidates.where(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull())
    per_key = c.groupBy("station_id", "timestamp").agg(
        F.count(F.lit(1)).cast("int").alias("n_copies"),
        F.countDistinct("value").cast("int").alias("n_values"),
        F.min(F.struct(*order, "value")).alias("f"),
    )
    s = stored.groupBy("station_id", "timestamp").agg(F.first("value").alias("stored_value"))
    j = per_key.join(s, ["station_id", "timestamp"], "left")
    j = j.where((F.col("n_copies") >= 2) | F.col("stored_value").isNotNull())
    return j.select(
        "station_id", "timestamp", "n_copies", "n_values",
        F.col("f.value").alias("first_value"),
        F.col("stored_value").cast("int").alias("stored_value"),
        F.coalesce(F.col("stored_value"), F.col("f.value")).cast("int").alias("kept_value"),
    )


def station_renames(listings: DataFrame, stored: DataFrame) -> DataFrame:
    """Station ids listed with several names or positions, or differing from the stored row."""
    order = ["request_date", "region", "page_no", "station_pos"]
    st = stored.select(
        "id", F.col("name").alias("stored_name"), F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon")
    ).dropDuplicates(["id"])
    l = listings.where(F.col("id").isNotNull()).join(st, "id", "left")
    differs = F.col("stored_name").isNotNull() & ~(
        F.col("name").eqNullSafe(F.col("stored_name"))
        & F.col("latitude").eqNullSafe(F.col("s_lat"))
        & F.col("longitude").eqNullSafe(F.col("s_lon"))
    )
    g = l.groupBy("id").agg(
        F.first("stored_name").alias("stored_name"),
        F.min(F.struct(*order, "name")).alias("f"),
        F.count_distinct(F.struct("name", "latitude", "longitude")).cast("int").alias("n_versions"),
        F.array_sort(F.collect_set("name")).alias("names"),
        F.count_if(differs).alias("n_diff"),
    )
    return g.where((F.col("n_versions") > 1) | (F.col("n_diff") > 0)).select(
        "id", "stored_name", F.col("f.name").alias("first_name"), "n_versions", "names"
    )


def late_readings(conformed: DataFrame) -> DataFrame:
    """Entries delivered under a request date other than their own local date."""
    r = conformed.where(F.col("timestamp").isNotNull() & (F.col("local_date") != F.col("request_date")))
    return r.select(
        "region", "request_date", "page_no", "reading_pos", "entry_pos", "station_id", "timestamp", "local_date",
        F.datediff("local_date", "request_date").cast("int").alias("days_off"),
    )


def orphan_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations with stored readings but no station row."""
    orphans = readings.join(stations.select(F.col("id").alias("station_id")), "station_id", "left_anti")
    return orphans.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.sum(F.col("value").cast("long")).alias("total_value"),
    )


def _dup_beyond_first(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("n"))


def stored_constraint_audit(readings: DataFrame, stations: DataFrame, hourly: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Key, not-null and length rules of the stored tables; every (table, rule) listed."""

    def any_null(df):
        return F.greatest(*[F.col(c).isNull().cast("int") for c in df.columns]) == 1

    def rules(df, table, keys, id_col, extra=None):
        dup = _dup_beyond_first(df, keys).select(
            F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"), F.col("n").alias("n_rows")
        )
        aggs = [F.count_if(any_null(df)).alias("null"), F.count_if(F.char_length(id_col) > 4).alias("long_id")]
        if extra is not None:
            aggs.append(F.count_if(extra).alias("not_hour_start"))
        names = [a for a in ("null", "long_id", "not_hour_start")][: len(aggs)]
        flat = df.agg(*aggs).unpivot([], names, "rule", "n_rows").select(
            F.lit(table).alias("table_name"), "rule", "n_rows"
        )
        return dup.unionByName(flat)

    r = rules(readings, "gauge_readings", ["station_id", "timestamp"], "station_id")
    s = rules(stations, "gauge_stations", ["id"], "id")
    h = rules(hourly, "gauge_hourly", ["station_id", "timestamp_hour"], "station_id",
              F.col("timestamp_hour").isNotNull() & ~cal.is_hour_start("timestamp_hour"))
    return r.unionByName(s).unionByName(h).select("table_name", "rule", F.col("n_rows").cast("long"))


def late_loads(readings: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Station-days with rows loaded after 00:00 local two days after the day."""
    d = cal.local_date("timestamp")
    r = readings.select("station_id", "extraction_timestamp", d.alias("local_date"))
    deadline = cal.date_start(F.date_add("local_date", 2))
    g = r.groupBy("station_id", "local_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("extraction_timestamp") > deadline).alias("n_late"),
        F.min("extraction_timestamp").alias("first_load"),
        F.max("extraction_timestamp").alias("last_load"),
    )
    return g.where(F.col("n_late") > 0)


def station_activity(readings: DataFrame, hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Span and volume of each station's readings and hourly history; registration."""
    r = readings.groupBy("station_id").agg(
        F.min("timestamp").alias("first_reading"), F.max("timestamp").alias("last_reading"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    h = hourly.groupBy("station_id").agg(
        F.min("timestamp_hour").alias("first_hour"), F.max("timestamp_hour").alias("last_hour"),
        F.count(F.lit(1)).alias("n_hours"),
    )
    s = stations.select(F.col("id").alias("station_id")).distinct().withColumn("registered", F.lit(True))
    j = r.join(h, "station_id", "full_outer").join(s, "station_id", "full_outer")
    return j.select(
        "station_id", "first_reading", "last_reading", F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
        "first_hour", "last_hour", F.coalesce("n_hours", F.lit(0)).alias("n_hours"),
        F.coalesce("registered", F.lit(False)).alias("registered"),
    )


def hours_needing_rollup(readings: DataFrame, hourly: DataFrame, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Station-hours whose hourly row is missing or older than its readings' last load."""
    loads = readings.groupBy("station_id", cal.hour_start("timestamp").alias("timestamp_hour")).agg(
        F.max("extraction_timestamp").alias("last_load")
    )
    h = hourly.select("station_id", "timestamp_hour", "updated_at")
    j = loads.join(h, ["station_id", "timestamp_hour"], "left")
    return j.where(F.col("updated_at").isNull() | (F.col("updated_at") < F.col("last_load"))).select(
        "station_id", "timestamp_hour", "last_load", "updated_at"
    )


def hourly_drift(readings: DataFrame, hourly: DataFrame, start, end, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Stored hourly rows that disagree with a fresh rollup over ``[start, end]``."""
    fresh = hourly_rollup(readings, start, end, cal).select(
        "station_id", "timestamp_hour", F.col("value").alias("recomputed_value")
    )
    stored = in_day_range(hourly, "timestamp_hour", start, end, cal).select(
        "station_id", "timestamp_hour", F.col("value").alias("stored_value")
    )
    j = fresh.join(stored, ["station_id", "timestamp_hour"], "full_outer")
    status = (
        F.when(F.col("stored_value").isNull(), "missing")
        .when(F.col("recomputed_value").isNull(), "orphaned")
        .when(F.col("stored_value").cast("long") != F.col("recomputed_value"), "different")
    )
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "station_id", "timestamp_hour", "stored_value", "recomputed_value", "status"
    )
