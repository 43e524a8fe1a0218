"""The stored tables the loading jobs maintain, as Parquet folders.

Layout under one root folder:

* ``readings/after=.../local_date=.../`` - appended readings, one folder per local date.
* ``rewritten_readings/run=.../local_date=.../`` - dates whose readings were corrected or thinned
  out; the newest complete run of a date counts instead of everything stored for it before.
  ``after`` is the newest run there was when readings were appended, so later ones still count.
* ``archive/run=.../local_date=.../`` - retired readings; the newest complete run of a date counts.
* ``corrections/`` - the values that corrections replaced.
* ``decimal_readings/local_date=.../`` - readings with decimals, for networks that keep them.
* ``stations/`` - insert-only station rows (a small dimension).
* ``hourly/run=.../local_date=.../`` - hourly totals; an upsert writes the dates it touches
  anew, and the newest complete run of each date counts.
* ``baseline/run=.../`` - the month-of-year average snapshot; the newest complete run counts.
* ``alerts/processed_date=.../`` - each daily run's alert set.
* ``outbox/processed_date=.../`` - zero or one digest row per daily run.
* ``quarantine/request_date=.../`` - refused units and their reasons.
* ``run_totals/`` - one row per ingest run: what it read, refused and added.

Writes are appends of rows whose keys are absent (readings, stations), new runs beside the
old ones (rewritten readings, archive, hourly, baseline: rows that could not be computed again), or dynamic overwrites of
whole partitions (alerts, outbox, quarantine).  Every job recomputes from the stored state,
so a rerun after an interruption converges to the uninterrupted result.  An overwritten partition without new
rows gets a row that holds only its date, in place of the old rows; reads leave it out.

A warehouse can be *seeded* by a read-only folder of stored tables (for example an
export of the previous system).  The seed is never copied or modified: readings and
stations read as seed rows plus appended rows, and an hourly date folder written by the
warehouse replaces the seed's rows of that date.  Jobs therefore write only the
partitions they touch.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.functions.calendar import LOCAL, LocalCalendar
from pluvio.plans.snapshots import newest_runs, partition_folders, read_partitions, read_snapshot, write_run
from pluvio.sources import tables as S

DATE_PART = T.StructField("local_date", T.DateType())
AFTER_PART = T.StructField("after", T.IntegerType())

ALERTS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("total_value", T.LongType()),
        T.StructField("avg_value", T.DecimalType(23, 2)),
        T.StructField("alert_rank", T.IntegerType()),
        T.StructField("processed_date", T.DateType()),
    ]
)
OUTBOX = T.StructType(
    [
        T.StructField("month_label", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("n_alerts", T.IntegerType()),
        T.StructField("processed_date", T.DateType()),
    ]
)
QUARANTINE = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("request_date", T.DateType()),
    ]
)

CORRECTIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("old_value", T.IntegerType()),
        T.StructField("new_value", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("corrected_at", T.TimestampType()),
    ]
)

RUN_TOTALS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("n_pages", T.LongType()),
        T.StructField("n_entries", T.LongType()),
        T.StructField("n_listed", T.LongType()),
        T.StructField("first_ts", T.TimestampType()),
        T.StructField("last_ts", T.TimestampType()),
        T.StructField("n_rejected", T.LongType()),
        T.StructField("n_new_readings", T.LongType()),
        T.StructField("n_new_stations", T.LongType()),
        T.StructField("n_new_hours", T.LongType()),
        T.StructField("n_alerts", T.LongType()),
    ]
)


def _with(schema: T.StructType, field: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + [field])


class Warehouse:
    """Date-partitioned gauge tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, cal: LocalCalendar = LOCAL, seed: S.TableFolder | None = None):
        self.spark = spark
        self.root = root
        self.cal = cal
        self.seed = seed

    # ---- locations ---------------------------------------------------------
    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def _fs_path(self, table: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(table))
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, table: str) -> bool:
        fs, p = self._fs_path(table)
        return fs.exists(p)

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        if not self._exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(self.path(table))

    # ---- reads -------------------------------------------------------------
    def appended_readings(self) -> DataFrame:
        """The live readings that were appended, without those of the seed and of rewritten dates."""
        rows = self._read("readings", _with(_with(S.READINGS, AFTER_PART), DATE_PART))
        rewritten = self._rewritten_dates()
        if rewritten:
            run_of = F.create_map(*[F.lit(x) for date, n in rewritten.items() for x in (dt.date.fromisoformat(date), n)])
            rows = rows.where(F.col("after") >= F.coalesce(run_of[F.col("local_date")], F.lit(0)))
        return rows.drop("after")

    def _rewritten_dates(self) -> dict[str, int]:
        return newest_runs(self.spark, self.path("rewritten_readings"), "local_date")

    def _newest(self, table: str, schema: T.StructType) -> DataFrame:
        """The rows of each local date in the newest complete run that has it."""
        folders = partition_folders(self.spark, self.path(table), "local_date")
        return read_partitions(self.spark, self.path(table), folders, _with(schema, DATE_PART))

    def appended_stations(self) -> DataFrame:
        return self._read("stations", S.STATIONS)

    def decimal_readings(self, scale: int = 1) -> DataFrame:
        """Readings kept with ``scale`` decimals, and the same in whole millimetres."""
        schema = f"station_id string, timestamp timestamp, value decimal({11 + scale},{scale}), whole_mm int, local_date date"
        return self._read("decimal_readings", T.StructType.fromDDL(schema))

    def written_hours(self) -> DataFrame:
        """The hourly rows of the dates this warehouse wrote itself."""
        return self._newest("hourly", S.HOURLY)

    def readings(self) -> DataFrame:
        """The live readings: all that are stored but for the retired ones."""
        own, rewritten = self.appended_readings(), self._rewritten_dates()
        if rewritten:
            own = own.unionByName(self._newest("rewritten_readings", S.READINGS).where("station_id is not null"))
        if self.seed is None:
            return own
        seed = self.seed.readings().withColumn("local_date", self.cal.local_date("timestamp"))
        return own.unionByName(self._without_dates(seed, rewritten))

    def archived_readings(self) -> DataFrame:
        return self._newest("archive", S.READINGS)

    def all_readings(self) -> DataFrame:
        """Live and retired readings; of a key that is in both, the live one."""
        live = self.readings()
        if not newest_runs(self.spark, self.path("archive"), "local_date"):
            return live
        key = ["local_date", "station_id", "timestamp"]
        return live.unionByName(self.archived_readings().join(live.select(*key), key, "left_anti"))

    def corrections(self) -> DataFrame:
        return self._read("corrections", CORRECTIONS)

    @staticmethod
    def _without_dates(rows: DataFrame, dates) -> DataFrame:
        return rows.where(~F.col("local_date").isin([dt.date.fromisoformat(d) for d in dates])) if dates else rows

    def stations(self) -> DataFrame:
        own = self.appended_stations()
        return own if self.seed is None else own.unionByName(self.seed.stations())

    def hourly(self) -> DataFrame:
        own = self.written_hours()
        if self.seed is None:
            return own
        seed = self.seed.hourly().withColumn("local_date", self.cal.local_date("timestamp_hour"))
        return own.unionByName(self._without_dates(seed, newest_runs(self.spark, self.path("hourly"), "local_date")))

    def baseline(self) -> DataFrame:
        return read_snapshot(self.spark, self.path("baseline"), S.BASELINE)

    def alerts(self) -> DataFrame:
        return self._read("alerts", ALERTS).where("station_id is not null")

    def outbox(self) -> DataFrame:
        return self._read("outbox", OUTBOX).where("subject is not null")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE).where("region is not null")

    def run_totals(self) -> DataFrame:
        return self._read("run_totals", RUN_TOTALS)

    # ---- writes ------------------------------------------------------------
    @staticmethod
    def _by_date(rows: DataFrame) -> DataFrame:
        # Range partitioning on (date, station) spreads a heavy day over several tasks and
        # keeps each file sorted for row-group skipping.
        return rows.repartitionByRange("local_date", "station_id").sortWithinPartitions("local_date", "station_id")

    def _replace_dates(self, rows: DataFrame, table: str, schema: T.StructType, part: str, dates: list) -> None:
        """Replace the partitions of ``dates``, also those for which there is no new row."""
        marks = self.spark.createDataFrame([(d,) for d in dates], T.StructType([schema[part]]))
        dealt = rows.select(*schema.fieldNames()).unionByName(marks, allowMissingColumns=True).repartition(part)
        (
            dealt.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(part)
            .parquet(self.path(table))
        )

    def append_readings(self, rows: DataFrame) -> None:
        """Append readings (columns of READINGS plus ``local_date``)."""
        after = F.lit(max(self._rewritten_dates().values(), default=0)).alias("after")
        by_date = self._by_date(rows.select(*S.READINGS.fieldNames(), after, "local_date"))
        by_date.write.mode("append").partitionBy("after", "local_date").parquet(self.path("readings"))

    def overwrite_reading_dates(self, rows: DataFrame, emptied: list = ()) -> None:
        """Replace the live readings of the dates in ``rows`` or ``emptied``; others stay untouched.

        A date in ``emptied`` may have no rows left.
        """
        marks = self.spark.createDataFrame([(d,) for d in emptied], T.StructType([DATE_PART]))
        rows = rows.select(*S.READINGS.fieldNames(), "local_date").unionByName(marks, allowMissingColumns=True)
        write_run(self._by_date(rows), self.path("rewritten_readings"), "local_date")

    def overwrite_archive_dates(self, rows: DataFrame) -> None:
        """Replace the archived readings of the dates present in ``rows``."""
        write_run(self._by_date(rows.select(*S.READINGS.fieldNames(), "local_date")), self.path("archive"), "local_date")

    def append_corrections(self, rows: DataFrame) -> None:
        rows.select(*CORRECTIONS.fieldNames()).write.mode("append").parquet(self.path("corrections"))

    def append_decimal_readings(self, rows: DataFrame) -> None:
        self._by_date(rows).write.mode("append").partitionBy("local_date").parquet(self.path("decimal_readings"))

    def append_stations(self, rows: DataFrame) -> None:
        rows.select(*S.STATIONS.fieldNames()).write.mode("append").parquet(self.path("stations"))

    def overwrite_hourly_dates(self, rows: DataFrame) -> None:
        """Replace the hourly rows of the dates present in ``rows``; others stay untouched."""
        write_run(self._by_date(rows.select(*S.HOURLY.fieldNames(), "local_date")), self.path("hourly"), "local_date")

    def replace_baseline(self, rows: DataFrame) -> None:
        write_run(rows.select(*S.BASELINE.fieldNames()), self.path("baseline"))

    def overwrite_alerts(self, rows: DataFrame, dates: list) -> None:
        self._replace_dates(rows, "alerts", ALERTS, "processed_date", dates)

    def overwrite_outbox(self, rows: DataFrame, dates: list) -> None:
        self._replace_dates(rows, "outbox", OUTBOX, "processed_date", dates)

    def append_run_totals(self, rows: DataFrame) -> None:
        rows.select(*RUN_TOTALS.fieldNames()).write.mode("append").parquet(self.path("run_totals"))

    def overwrite_quarantine(self, rows: DataFrame, dates: list) -> None:
        self._replace_dates(rows, "quarantine", QUARANTINE, "request_date", dates)
