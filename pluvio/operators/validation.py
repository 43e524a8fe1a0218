"""Validation of landed units before anything is loaded.

A unit (regional feed, request date) is loaded whole or not at all.  It is refused when
its token chain is not complete or when any flattened row breaks a stored-table rule.
All checks are per-unit aggregations, so the work is spread over units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.numeric import overflows_int
from pluvio.sources.pages import PAGE_KEY, UNIT

READING_RULES = ["null_value", "nan_value", "int_overflow", "null_station", "long_station_id", "bad_timestamp"]
STATION_RULES = ["null_id", "long_id", "null_name", "null_location"]


def page_chains(landed: DataFrame, parsed: DataFrame) -> DataFrame:
    """Classify each landed unit's token chain.

    Status, first that applies: ``unparsable``, ``repeat``, ``no_end``, ``gap``,
    ``extra``, else ``complete``.  ``end_page`` is the first parsed page without a token.
    """
    token = F.col("doc.data.paginationToken")
    has_token = token.isNotNull() & (token != "")
    pages = parsed.select(*PAGE_KEY, "parsed", F.when(has_token, token).alias("token"))
    w = Window.partitionBy(*UNIT)
    pages = pages.withColumn(
        "end_page", F.min(F.when(F.col("parsed") & F.col("token").isNull(), F.col("page_no"))).over(w)
    )
    per_unit = pages.groupBy(*UNIT).agg(
        F.count(F.lit(1)).cast("int").alias("n_pages"),
        F.first("end_page").alias("end_page"),
        F.sum(F.when(~F.col("parsed"), 1).otherwise(0)).alias("n_unparsed"),
        F.count("token").alias("n_tokens"),
        F.countDistinct("token").alias("n_distinct_tokens"),
        F.sum(F.when((F.col("page_no") >= 0) & (F.col("page_no") <= F.col("end_page")), 1).otherwise(0)).alias("n_upto_end"),
        F.max("page_no").alias("max_page"),
    )
    units = landed.select(*UNIT).distinct()
    u = units.join(per_unit, UNIT, "left")
    status = (
        F.when(F.coalesce(F.col("n_unparsed"), F.lit(0)) > 0, "unparsable")
        .when(F.coalesce(F.col("n_tokens"), F.lit(0)) > F.coalesce(F.col("n_distinct_tokens"), F.lit(0)), "repeat")
        .when(F.col("end_page").isNull(), "no_end")
        .when(F.col("n_upto_end") < F.col("end_page") + 1, "gap")
        .when(F.col("max_page") > F.col("end_page"), "extra")
        .otherwise("complete")
    )
    return u.select(*UNIT, F.coalesce(F.col("n_pages"), F.lit(0)).alias("n_pages"), F.col("end_page").cast("int"), status.alias("status"))


def constraint_violations(flat_readings: DataFrame, flat_stations: DataFrame, id_length: int = 4) -> DataFrame:
    """Rows breaking each stored-table rule, per unit and rule (only counts above zero).

    ``id_length`` is the longest station id that the network uses.
    """
    v = F.col("value")
    r = flat_readings.groupBy(*UNIT).agg(
        F.count_if(v.isNull()).alias("null_value"),
        F.count_if(v.isNotNull() & F.isnan(v)).alias("nan_value"),
        F.count_if(v.isNotNull() & overflows_int(v)).alias("int_overflow"),
        F.count_if(F.col("station_id").isNull()).alias("null_station"),
        F.count_if(F.char_length("station_id") > id_length).alias("long_station_id"),
        F.count_if(F.col("timestamp").isNull()).alias("bad_timestamp"),
    )
    s = flat_stations.groupBy(*UNIT).agg(
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count_if(F.char_length("id") > id_length).alias("long_id"),
        F.count_if(F.col("name").isNull()).alias("null_name"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("null_location"),
    )
    long_r = r.unpivot(UNIT, READING_RULES, "rule", "n_rows")
    long_s = s.unpivot(UNIT, STATION_RULES, "rule", "n_rows")
    return long_r.unionByName(long_s).where(F.col("n_rows") > 0)


def rejected_units(chains: DataFrame, violations: DataFrame) -> DataFrame:
    """Units that must not be loaded, with every reason (sorted, distinct)."""
    bad_chain = chains.where(F.col("status") != "complete").select(*UNIT, F.col("status").alias("reason"))
    bad_rows = violations.select(*UNIT, F.col("rule").alias("reason"))
    return (
        bad_chain.unionByName(bad_rows)
        .groupBy(*UNIT)
        .agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    )
