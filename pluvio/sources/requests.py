"""Stored ingest requests and the dates they cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# year-month-day with or without zero padding
DATE_TEXT = r"^\s*\d{4}-\d{1,2}-\d{1,2}\s*$"


def parse_request_date(text: Column) -> Column:
    """Date of ``yyyy-m-d`` text (padding optional); null when missing or invalid."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(F.trim(text), "yyyy-M-d"))


def date_spine(requests: DataFrame) -> DataFrame:
    """One row per (request, date) of each distinct request's inclusive range.

    ``sequence`` would count backwards on a reversed range, so the range is guarded
    first; a reversed or unparsable range gives no rows.
    """
    r = requests.dropDuplicates(["request_id"]).select(
        "request_id",
        parse_request_date(F.col("start_date")).alias("s"),
        parse_request_date(F.col("end_date")).alias("e"),
    )
    ok = r.where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") <= F.col("e")))
    return ok.select("request_id", F.explode(F.sequence("s", "e")).alias("request_date"))
