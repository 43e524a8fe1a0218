"""Loading landed pages into the stored readings and stations tables.

The rule is *first write wins*: a key already stored never changes, and among new
candidates for one key the first in arrival order is kept.  Candidates are reduced per
key with a partial aggregation (``min`` of the arrival-order struct), then checked
against the stored keys with an anti-join that reads only the local-date partitions the
candidates fall in.  Units refused by validation contribute nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.calendar import LOCAL, LocalCalendar, parse_date
from pluvio.functions.numeric import round_half_away_to_int
from pluvio.operators import validation as V
from pluvio.plans.warehouse import Warehouse
from pluvio.sources import pages as P

READING_ORDER = ["request_date", "region", "page_no", "reading_pos", "entry_pos"]
STATION_ORDER = ["request_date", "region", "page_no", "station_pos"]


@dataclass
class PageBatch:
    """Everything derived from the landed pages of a set of units."""

    landed: DataFrame
    parsed: DataFrame
    flat_readings: DataFrame
    flat_stations: DataFrame
    conformed: DataFrame
    chains: DataFrame
    violations: DataFrame
    rejected: DataFrame
    cal: LocalCalendar = LOCAL

    def accepted_pages(self) -> DataFrame:
        """The parsed pages without those of refused units, which are few: one row per unit."""
        return self.parsed.join(F.broadcast(self.rejected.select(*P.UNIT)), P.UNIT, "left_anti")

    def accepted_readings(self) -> DataFrame:
        return P.conform_readings(P.flatten_readings(self.accepted_pages()), self.cal)

    def accepted_stations(self) -> DataFrame:
        return P.flatten_stations(self.accepted_pages())


def page_batch(
    pages: DataFrame, start=None, end=None, cal: LocalCalendar = LOCAL, materialize: bool = True, id_length: int = 4,
    latest: bool = False,
) -> PageBatch:
    """Parse and validate the landed pages of request dates ``[start, end]``.

    Of repeated fetches of a page the first counts, or the last with ``latest``.

    With ``materialize`` the parsed pages are checkpointed to the shared checkpoint
    folder, so the JSON is decoded once and later stages do not depend on the lineage.
    """
    landed = pages
    if start is not None:
        s, e = parse_date(start), parse_date(end)
        landed = pages.where(F.col("request_date").between(F.lit(s), F.lit(e)))
    parsed = P.parse_bodies(P.effective_pages(landed, latest)).drop("body")
    if materialize:
        parsed = parsed.checkpoint(eager=True)
    flat_r = P.flatten_readings(parsed)
    flat_s = P.flatten_stations(parsed)
    chains = V.page_chains(landed, parsed)
    violations = V.constraint_violations(flat_r, flat_s, id_length)
    rejected = V.rejected_units(chains, violations)
    conformed = P.conform_readings(flat_r, cal)
    if materialize:
        # Validation is decided once: the refused units (one row per unit) are stored so
        # later stages do not re-validate; conformed rows are a cheap unnest of the
        # checkpointed pages.
        rejected = rejected.checkpoint(eager=True)
    return PageBatch(landed, parsed, flat_r, flat_s, conformed, chains, violations, rejected, cal)


def first_readings(candidates: DataFrame, order: Sequence[str] = READING_ORDER) -> DataFrame:
    """The first candidate, in arrival order, of every (station_id, timestamp)."""
    ok = candidates.where(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull())
    first = ok.groupBy("station_id", "timestamp").agg(
        F.min(F.struct(*order, "value", "local_date")).alias("f")
    )
    return first.select(
        "station_id", "timestamp", F.col("f.value").alias("value"), F.col("f.local_date").alias("local_date"),
        *[F.col(f"f.{c}").alias(c) for c in order],
    )


def unstored_readings(candidates: DataFrame, times: DataFrame, stored: DataFrame, order: Sequence[str] = READING_ORDER) -> DataFrame:
    """The first candidate of every key that no stored reading has.

    Candidates and stored keys meet in one grouping, so that each row is moved and sorted once.
    ``times`` has the instants and local dates of all candidates, to read no more stored rows than needed.
    """
    # Rows differ more in time than in station, so they are quicker to sort in this order.
    key = ["timestamp", "station_id"]
    new = candidates.where(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        *key, F.struct(*order, "value", "local_date").alias("f")
    )
    rows = new.unionByName(prune_stored_readings(stored, times).select(*key), allowMissingColumns=True)
    first = rows.repartition(*key).groupBy(*key).agg(F.min("f").alias("f"), F.count_if(F.col("f").isNull()).alias("n_stored"))
    return first.where("n_stored = 0").select(*key, "f.*")


def prune_stored_readings(stored: DataFrame, firsts: DataFrame) -> DataFrame:
    """Only the stored readings that could share a key with ``firsts``.

    The candidates' time span is pushed to the scan, so that files and row groups outside it
    are skipped.  On a date-partitioned table only the candidates' local-date folders are
    read (a short list computed from the data).
    """
    dates = firsts.groupBy("local_date").agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).collect()
    if not dates:
        return stored.limit(0)
    lo, hi = min(r["lo"] for r in dates), max(r["hi"] for r in dates)
    near = stored.where((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") <= F.lit(hi)))
    if "local_date" in stored.columns:
        near = near.where(F.col("local_date").isin([r["local_date"] for r in dates]))
    return near


def new_readings(batch: PageBatch, stored: DataFrame, now: dt.datetime) -> DataFrame:
    """Readings to append: first candidates whose key is not stored yet."""
    firsts = first_readings(batch.accepted_readings()).checkpoint(eager=True)
    keys = prune_stored_readings(stored, firsts).select("station_id", "timestamp")
    new = firsts.join(keys, ["station_id", "timestamp"], "left_anti")
    return new.select(
        "station_id", "value", "timestamp", F.lit(now).cast("timestamp").alias("extraction_timestamp"), "local_date",
        *READING_ORDER,
    )


def first_stations(candidates: DataFrame, order: Sequence[str] = STATION_ORDER) -> DataFrame:
    ok = candidates.where(F.col("id").isNotNull())
    first = ok.groupBy("id").agg(F.min(F.struct(*order, "name", "latitude", "longitude")).alias("f"))
    return first.select(
        "id", F.col("f.name").alias("name"), F.col("f.latitude").alias("latitude"), F.col("f.longitude").alias("longitude"),
        *[F.col(f"f.{c}").alias(c) for c in order],
    )


def new_stations(batch: PageBatch, stored: DataFrame, now: dt.datetime) -> DataFrame:
    """Stations to append: first listings whose id is not stored yet (renames ignored)."""
    firsts = first_stations(batch.accepted_stations())
    new = firsts.join(stored.select("id"), "id", "left_anti")
    return new.select(
        "id", "name", "latitude", "longitude", F.lit(now).cast("timestamp").alias("extraction_timestamp"), *STATION_ORDER
    )


def ingest_range(wh: Warehouse, pages: DataFrame, start, end, now: dt.datetime) -> PageBatch:
    """Load the landed pages of request dates ``[start, end]`` into the warehouse.

    All units are validated before anything is written; refused units go to the
    quarantine table.
    """
    batch = page_batch(pages, start, end, wh.cal)
    first, last = parse_date(start), parse_date(end)
    wh.overwrite_quarantine(batch.rejected, [first + dt.timedelta(days=i) for i in range((last - first).days + 1)])
    wh.append_readings(new_readings(batch, wh.all_readings(), now))
    wh.append_stations(new_stations(batch, wh.stations(), now))
    return batch


def ingest_decimals(wh: Warehouse, pages: DataFrame, start, end, scale: int = 1) -> None:
    """Load the landed pages of ``[start, end]`` into the table of decimal readings.

    Each value is kept with ``scale`` decimals, and beside it in whole millimetres.  Refusal
    and first-write-wins are those of ``ingest_range``.
    """
    batch = page_batch(pages, start, end, wh.cal)
    first, last = parse_date(start), parse_date(end)
    wh.overwrite_quarantine(batch.rejected, [first + dt.timedelta(days=i) for i in range((last - first).days + 1)])
    written = F.col("value")
    both = F.struct(
        written.cast(f"decimal({11 + scale},{scale})").alias("value"), round_half_away_to_int(written).alias("whole_mm")
    )
    candidates = (
        batch.flat_readings.join(batch.rejected.select(*P.UNIT), P.UNIT, "left_anti")
        .withColumn("value", both)
        .withColumn("local_date", wh.cal.local_date("timestamp"))
    )
    firsts = first_readings(candidates).select("station_id", "timestamp", "value.*", "local_date").checkpoint(eager=True)
    keys = prune_stored_readings(wh.decimal_readings(scale), firsts).select("station_id", "timestamp")
    wh.append_decimal_readings(firsts.join(keys, ["station_id", "timestamp"], "left_anti"))


def ingest_audit(batch: PageBatch, stored_readings: DataFrame, stored_stations: DataFrame) -> DataFrame:
    """Per unit: what an ingest of the batch reads, would load, and refuses."""
    pages = batch.chains.select(*P.UNIT, "n_pages")
    entries = batch.flat_readings.groupBy(*P.UNIT).agg(F.count(F.lit(1)).alias("n_entries"))
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    nr = new_readings(batch, stored_readings, epoch).groupBy(*P.UNIT).agg(F.count(F.lit(1)).alias("n_new_readings"))
    ns = new_stations(batch, stored_stations, epoch).groupBy(*P.UNIT).agg(F.count(F.lit(1)).cast("int").alias("n_new_stations"))
    rej = batch.rejected.select(*P.UNIT, F.lit(True).alias("rejected"))
    out = pages.join(entries, P.UNIT, "left").join(nr, P.UNIT, "left").join(ns, P.UNIT, "left").join(rej, P.UNIT, "left")
    return out.select(
        *P.UNIT,
        F.col("n_pages").cast("int").alias("n_pages"),
        F.coalesce("n_entries", F.lit(0)).cast("long").alias("n_entries"),
        F.coalesce("n_new_readings", F.lit(0)).cast("long").alias("n_new_readings"),
        F.coalesce("n_new_stations", F.lit(0)).cast("int").alias("n_new_stations"),
        F.when(F.col("rejected"), "rejected").otherwise("loaded").alias("status"),
    )


def hourly_from_pages(pages: DataFrame, cal: LocalCalendar = LOCAL, id_length: int = 4) -> DataFrame:
    """Hourly totals of what an ingest of ``pages`` would store, without writing.

    Pages are validated and parsed as in a load; accepted readings are reduced to the
    first arrival per key and summed per station and local hour.
    """
    from pluvio.operators.rollups import hourly_rollup

    batch = page_batch(pages, cal=cal, materialize=False, id_length=id_length)
    return hourly_rollup(first_readings(batch.accepted_readings()), cal=cal)
