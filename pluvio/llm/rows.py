"""Shared steps: intermediate tables in the shared folder, and the choice of document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.session import scratch_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later steps read the files instead of repeating the work, and a lost executor costs no
    more than the tasks it was running.  The files stay until the scratch folder is emptied.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A number for a document row that follows from its id and text; never null.

    ``doc_id`` alone can be null, or be repeated with another text.
    """
    return F.xxhash64("doc_id", "text")


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in ``kept``, equal rows once, columns unchanged."""
    columns = docs.columns
    keyed = docs.select(F.struct(*(docs[c] for c in columns)).alias("row"), row_key().alias("row_key"))
    chosen = keyed.join(kept.select("row_key"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return chosen.select("row.*")


def drop_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is not in ``dropped``, columns unchanged."""
    keyed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), row_key().alias("row_key"))
    return keyed.join(dropped.select("row_key"), "row_key", "left_anti").select("row.*")
