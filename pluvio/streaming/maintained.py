"""Maintained tables fed by streams of readings, hourly rows or landed pages.

Every batch is reduced on its own, to sums or to spans of readings, and stored in a folder of that
batch.  The parts of a table are merged when it is read, so late rows need no watermark and no
batch keeps anything in executor memory.  A batch that is run again after a stop replaces its own
folder only: no rows of other batches are ever rewritten or deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.functions.calendar import LOCAL, LocalCalendar
from pluvio.operators import sequences as SEQ
from pluvio.operators.alerts import first_exceedance_from_daily
from pluvio.operators.episodes import alert_episodes
from pluvio.operators.rollups import running_month_totals
from pluvio.plans import ingest as I
from pluvio.plans.snapshots import complete_folders
from pluvio.plans.warehouse import Warehouse
from pluvio.sources.pages import UNIT
from pluvio.sources.tables import PAGES, READINGS, STATIONS

SPANS = "station_id string, span_start timestamp, span_end timestamp, n_readings long, total_value long, peak_value int"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``folder`` (optionally only names matching ``glob``)."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def is_directory(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def follow(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None]) -> None:
    """Hand all that has arrived to ``sink`` in batches, from where ``checkpoint`` left off."""
    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).trigger(availableNow=True).start()
    query.awaitTermination()


@dataclass
class BatchParts:
    """A table in parts, one per batch of a stream.

    ``merge`` makes one set of rows of any number of parts, and can be applied to its own results.
    After every ``merge_every`` batches the parts so far are stored merged, so a read opens a
    limited number of folders.  The parts below a merged folder may then be removed by whoever
    looks after the storage.  A table belongs to one checkpoint.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    merge_every: int = 50

    def add(self, part: DataFrame, batch_id: int) -> None:
        merged = complete_folders(self.spark, self.path, "merged")
        if merged and merged[-1] >= batch_id:
            return  # stored before the stop
        part.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        if batch_id - (merged[-1] if merged else -1) >= self.merge_every:
            self.read().write.mode("overwrite").parquet(f"{self.path}/merged={batch_id}")

    def read(self) -> DataFrame:
        """The merged rows of all batches so far."""
        merged = complete_folders(self.spark, self.path, "merged")[-1:]
        parts = [n for n in complete_folders(self.spark, self.path, "batch") if not merged or n > merged[0]]
        folders = [f"{self.path}/merged={n}" for n in merged] + [f"{self.path}/batch={n}" for n in parts]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(self.spark.read.schema(self.schema).parquet(*folders))

    def fill(self, stream: DataFrame, checkpoint: str, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Add what has arrived, reduced batch by batch, and return the merged rows."""
        follow(stream, checkpoint, lambda rows, batch_id: self.add(reduce(rows), batch_id))
        return self.read()


def hourly_totals(readings: DataFrame, path: str, checkpoint: str, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Hourly totals per station, kept up to date from a stream of readings."""

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy("station_id", "timestamp_hour").agg(F.sum("value").alias("value"), F.sum("n_readings").alias("n_readings"))

    def reduce(rows: DataFrame) -> DataFrame:
        hour = cal.hour_start("timestamp").alias("timestamp_hour")
        return merge(rows.select("station_id", hour, F.col("value").cast("long").alias("value"), F.lit(1).alias("n_readings")))

    schema = "station_id string, timestamp_hour timestamp, value long, n_readings long"
    return BatchParts(readings.sparkSession, path, schema, merge).fill(readings, checkpoint, reduce)


def daily_totals(readings: DataFrame, path: str, checkpoint: str, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Totals, counts and peaks per station and local day, kept up to date from a stream of readings."""

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy("station_id", "local_date").agg(
            F.sum("total_value").alias("total_value"), F.sum("n_readings").alias("n_readings"), F.max("max_value").alias("max_value")
        )

    def reduce(rows: DataFrame) -> DataFrame:
        total = F.col("value").cast("long").alias("total_value")
        date = cal.local_date("timestamp").alias("local_date")
        return merge(rows.select("station_id", date, total, F.lit(1).alias("n_readings"), F.col("value").alias("max_value")))

    schema = "station_id string, local_date date, total_value long, n_readings long, max_value int"
    return BatchParts(readings.sparkSession, path, schema, merge).fill(readings, checkpoint, reduce)


def _spans(readings: DataFrame, path: str, checkpoint: str, gap_minutes: int) -> DataFrame:
    """Spans of readings without an interval longer than the gap; a late reading can join two."""
    table = BatchParts(readings.sparkSession, path, SPANS, lambda parts: SEQ.merge_spans(parts, gap_minutes))
    return table.fill(readings, checkpoint, lambda rows: SEQ.reading_spans(rows, gap_minutes))


def rain_events(readings: DataFrame, path: str, checkpoint: str, gap_minutes: int = 30) -> DataFrame:
    """Rain events per station; a late reading can merge or extend events."""
    return SEQ.spans_as_events(_spans(readings.where(F.col("value") > 0), path, checkpoint, gap_minutes))


def reporting_outages(readings: DataFrame, path: str, checkpoint: str, threshold_minutes: int = 60) -> DataFrame:
    """Silent periods per station; a late reading splits or removes a gap."""
    return SEQ.gaps_between_spans(_spans(readings, path, checkpoint, threshold_minutes))


def day_sums(hourly: DataFrame, path: str, checkpoint: str, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Day totals per station, kept up to date from a stream of hourly rows."""

    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy("station_id", "local_date").agg(F.sum("day_total").alias("day_total"))

    def reduce(rows: DataFrame) -> DataFrame:
        date = cal.local_date("timestamp_hour").alias("local_date")
        return merge(rows.select("station_id", date, F.col("value").cast("long").alias("day_total")))

    schema = "station_id string, local_date date, day_total long"
    return BatchParts(hourly.sparkSession, path, schema, merge).fill(hourly, checkpoint, reduce)


def first_exceedance(hourly: DataFrame, path: str, checkpoint: str, cal: LocalCalendar = LOCAL) -> DataFrame:
    """The first exceedance day of each station-month; a late row can change later years' averages."""
    return first_exceedance_from_daily(day_sums(hourly, path, checkpoint, cal))


def month_to_date(hourly: DataFrame, path: str, checkpoint: str, cal: LocalCalendar = LOCAL) -> DataFrame:
    """Running month totals per station and day; a late row changes the later days of its month."""
    return running_month_totals(day_sums(hourly, path, checkpoint, cal))


def alert_notices(
    hourly: DataFrame, stations: DataFrame, path: str, checkpoint: str, remind_days: int = 7, cal: LocalCalendar = LOCAL
) -> DataFrame:
    """The notices of all alert episodes; a late row corrects those of its month and of later years."""
    return alert_episodes(day_sums(hourly, path, checkpoint, cal), stations, remind_days)


# ---------------------------------------------------------------------------
# Landed pages
# ---------------------------------------------------------------------------

UNIT_STATES = "region string, request_date date, reasons array<string>, loaded_in long, loaded_at timestamp, batch_id long"


class PageLoads:
    """Readings and stations of a stream of landed pages, loaded unit by unit.

    A batch judges every unit it brings a page of, over all pages of that unit so far.  A unit that
    is complete and sound is loaded; one that a later page breaks is taken back.  Rows are kept with
    their unit, and the first in arrival order is chosen among all loaded units when the table is
    read.  Rows that ``wh`` has stored never change.
    """

    def __init__(self, wh: Warehouse, root: str):
        self.wh, self.root = wh, root

    def _store(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{self.root}/{table}/batch={batch_id}")

    def _read(self, table: str, schema: str | T.StructType, before: int | None = None) -> DataFrame:
        batches = complete_folders(self.wh.spark, f"{self.root}/{table}", "batch")
        folders = [f"{self.root}/{table}/batch={n}" for n in batches if before is None or n < before]
        if not folders:
            return self.wh.spark.createDataFrame([], schema)
        return self.wh.spark.read.schema(schema).parquet(*folders)

    def _units(self, before: int | None = None) -> DataFrame:
        """How each unit stands, by the newest batch that judged it."""
        states = self._read("units", UNIT_STATES, before)
        newest = states.groupBy(*UNIT).agg(F.max_by(F.struct("reasons", "loaded_in", "loaded_at"), "batch_id").alias("s"))
        return newest.select(*UNIT, "s.*")

    def add(self, pages: DataFrame, batch_id: int, now: dt.datetime) -> None:
        """Store a batch of pages and judge its units."""
        self._store(pages, "pages", batch_id)
        dates = [r[0] for r in pages.select("request_date").distinct().collect()]
        if not dates:
            return
        landed = self._read("pages", PAGES).where(F.col("request_date").isin(dates))
        batch = I.page_batch(landed.join(pages.select(*UNIT).distinct(), UNIT, "left_semi"), cal=self.wh.cal)
        before = self._units(batch_id).select(*UNIT, "loaded_in", "loaded_at")
        judged = batch.chains.select(*UNIT).join(batch.rejected.select(*UNIT, "reasons"), UNIT, "left").join(before, UNIT, "left")
        sound = F.col("reasons").isNull()
        units = judged.select(
            *UNIT, "reasons",
            F.when(sound, F.coalesce("loaded_in", F.lit(batch_id).cast("long"))).alias("loaded_in"),
            F.when(sound, F.coalesce("loaded_at", F.lit(now).cast("timestamp"))).alias("loaded_at"),
        ).checkpoint()
        new = units.where(F.col("loaded_in") == batch_id).select(*UNIT)
        self._store(batch.conformed.join(new, UNIT, "left_semi"), "readings", batch_id)
        self._store(batch.flat_stations.join(new, UNIT, "left_semi"), "stations", batch_id)
        self._store(units, "units", batch_id)

    def _loaded(self, table: str, schema: str) -> DataFrame:
        units = self._units().select(*UNIT, F.col("loaded_in").alias("batch_id"))
        return self._read(table, schema).join(units, [*UNIT, "batch_id"], "left_semi")

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._units().select(*UNIT, F.col("loaded_at").alias("extraction_timestamp")), UNIT)

    def readings(self) -> DataFrame:
        """The readings that the stream adds to the stored ones."""
        schema = (
            "region string, request_date date, page_no int, reading_pos int, entry_pos int, station_id string,"
            " value int, timestamp timestamp, local_date date, batch_id long"
        )
        firsts = I.first_readings(self._loaded("readings", schema))
        stored = I.prune_stored_readings(self.wh.all_readings(), firsts).select("station_id", "timestamp")
        new = firsts.join(stored, ["station_id", "timestamp"], "left_anti")
        return self._stamped(new).select(*READINGS.fieldNames())

    def stations(self) -> DataFrame:
        """The stations that the stream adds to the stored ones."""
        schema = (
            "region string, request_date date, page_no int, station_pos int, id string, name string,"
            " latitude double, longitude double, batch_id long"
        )
        firsts = I.first_stations(self._loaded("stations", schema))
        return self._stamped(firsts.join(self.wh.stations().select("id"), "id", "left_anti")).select(*STATIONS.fieldNames())

    def quarantine(self) -> DataFrame:
        """The units that are refused as they stand, with all reasons."""
        return self._units().where("reasons is not null").select(*UNIT, "reasons")


def ingest_pages(pages: DataFrame, wh: Warehouse, root: str, checkpoint: str, clock: Callable[[int], dt.datetime] | None = None) -> PageLoads:
    """Load landed units from a stream of pages; ``clock`` gives the load time of a batch."""
    loads = PageLoads(wh, root)
    follow(pages, checkpoint, lambda rows, n: loads.add(rows, n, clock(n) if clock else dt.datetime.now(dt.timezone.utc)))
    return loads
