"""A sample of documents that resembles a target text, by importance resampling of word runs.

A document's features are its runs of one or more words.  They are dealt to a fixed number of
buckets by checksum, and a bucket's gain tells how much more frequent it is in the target than in
the documents.  Documents are drawn without replacement, in proportion to their mean gain: a random
number that follows from the document's id is added to it, and the highest sums are taken.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from operator import methodcaller
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.rows import row_key, stored

#: Letters in lower case, digits and all bytes beyond ASCII; everything else separates words.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
SCORE_BAND = 512


def word_runs(text: bytes | None, longest: int) -> Iterator[tuple[int, Iterator[bytes]]]:
    """For each length up to ``longest``, all runs of so many consecutive words, joined by a space."""
    line = b" ".join((text or b"").translate(WORD_BYTES).split())
    for n in range(1, longest + 1):
        run = rb"(?<![^ ])[^ ]++" + rb" [^ ]++" * (n - 1) + rb"(?![^ ])"
        yield n, map(methodcaller("group"), regex.finditer(run, line, overlapped=True))


def word_run_buckets(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``texts`` with n_words, n_features and the features' buckets in place of the text."""
    small = np.dtype("<u2" if buckets <= 1 << 16 else "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, packed = [], [], []
            for text in batch.column("text"):
                found = [np.fromiter(map(crc32, runs), np.uint32) % buckets for _, runs in word_runs(text.as_py(), longest)]
                n_words.append(len(found[0]))
                n_features.append(sum(map(len, found)))
                packed.append(np.concatenate(found).astype(small).tobytes())
            rest = batch.drop_columns(["text"])
            yield pa.record_batch(
                [*rest.columns, pa.array(n_words, pa.int64()), pa.array(n_features, pa.int64()), pa.array(packed, pa.binary())],
                [*rest.schema.names, "n_words", "n_features", "features"],
            )

    kept = ", ".join(f"{name} {kind}" for name, kind in texts.drop("text").dtypes)
    return texts.mapInArrow(run, f"{kept}{', ' if kept else ''}n_words long, n_features long, features binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; each task sends one sum per bucket."""
    small = "<u2" if buckets <= 1 << 16 else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column("features"):
                total += np.bincount(np.frombuffer(packed.as_buffer(), small), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch({"bucket": held, "n": total[held]})

    found = features.select("features").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():  # a row per bucket
        total[bucket] = n
    return total


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    n = len(raw)
    all_raw, all_target = float(raw.sum() + n), float(target.sum() + n)
    gains = [math.floor(1000 * math.log((t + 1) * all_raw / ((s + 1) * all_target))) for s, t in zip(raw.tolist(), target.tolist())]
    return np.array(gains, np.int64)


def _mean_gains(gains: np.ndarray) -> Callable:
    small = "<u2" if len(gains) <= 1 << 16 else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = (np.frombuffer(x.as_buffer(), small) for x in batch.column("features"))
            weights = [int(gains[x].sum()) // len(x) if len(x) else 0 for x in lists]
            rest = batch.drop_columns(["features"])
            yield rest.append_column("weight", pa.array(weights, pa.int64()))

    return run


def _chance(seed: int) -> Column:
    """Thousand times a Gumbel number that follows from the document's id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def sample_like(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
    longest: int = 2, buckets: int = 10_000, seed: int = 7,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, likest to ``target`` first.

    Only A-Z count as a-z.  A null text has no words, and a document without features has weight 0.
    Equal scores go by ``doc_id``, null ids last, then by text.  An empty target has the same gain in
    each direction as one that holds every bucket equally often.

    Returns one row per row of ``docs``: doc_id, n_features, weight, score and rank, null if not drawn.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), F.col("text").cast("binary").alias("text"))
    features = stored(word_run_buckets(texts, longest, buckets), "word-runs")
    aim = word_run_buckets(target.select(F.col("text").cast("binary").alias("text")), longest, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(aim, buckets))
    weighed = features.mapInArrow(_mean_gains(gains), "doc_id long, row_key long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + _chance(seed)), "target-scores")
    wanted = scored.where(F.col("n_words") >= min_words).count() * percent // 100
    ranked = _ranked(scored.withColumn("fit", F.col("n_words") >= min_words))
    drawn = F.when(F.col("fit") & (F.col("place") <= wanted), F.col("place"))
    return ranked.select("doc_id", "n_features", "weight", "score", drawn.alias("rank"))


def _ranked(scored: DataFrame) -> DataFrame:
    """``place`` of each fit row by falling score, from counts per score: no task sorts all rows."""
    counts = scored.where("fit").groupBy("score").agg(F.count("*").alias("n")).withColumn("band", F.floor(F.col("score") / SCORE_BAND))
    higher = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = counts.groupBy("band").agg(F.sum("n").alias("n")).select("band", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("in_higher"))
    inside = Window.partitionBy("band").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    above = counts.join(bands, "band").select(
        "score", (F.col("in_higher") + F.coalesce(F.sum("n").over(inside), F.lit(0))).alias("above")
    )
    ties = Window.partitionBy("fit", "score").orderBy(F.col("doc_id").asc_nulls_last(), "row_key")
    return scored.withColumn("tie", F.row_number().over(ties)).join(above, "score", "left").withColumn(
        "place", F.col("above") + F.col("tie")
    )
