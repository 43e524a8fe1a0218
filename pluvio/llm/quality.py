"""A sample of documents that resembles good ones, by importance resampling.

Two bags of hashed words, signs and pairs of them are counted: one over documents labelled good, one over all
documents.  The log ratio of a text's probability under both is its importance weight.  Gumbel noise
is added and the highest sums are taken, which draws without replacement in proportion to weight.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.rows import row_key, stored
from pluvio.llm.words import run_hashes, word_hashes

BUCKETS = 1 << 16
TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")  # a word, or the signs between two words


def importance_sample(
    docs: DataFrame, labels: DataFrame, share: float | None = None, max_targets: int = 20_000, seed: int = 1
) -> DataFrame:
    """The documents drawn as resembling the good ones, with their weights.

    ``labels`` (doc_id, quality, toxic) names the good ones: quality 1 and not toxic.  About
    ``max_targets`` of them are looked at; the model of all documents counts every one.  ``share``
    is how much of ``docs`` to draw; by default the share of labelled documents that are good.  The
    same ``seed`` draws the same documents.  A text without words has weight 0.  With no good
    document to learn from, all weights are 0 and the draw is uniform.

    Returns doc_id, log_weight, draw_key (the weight with its noise), row_key.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    n_labels, n_good = labels.agg(F.count("*"), F.count_if(good)).first()
    if share is None:
        share = n_good / n_labels if n_good else 1.0
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < (1 << 30) * max_targets / max(n_good, 1)
    targets = labels.where(good & chosen).select(F.col("doc_id").alias("target")).limit(2 * max_targets).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), "text")
    marked = texts.join(F.broadcast(targets), F.col("doc_id") == F.col("target"), "left")
    ratios = _log_ratios(marked.select("text", F.col("target").isNotNull().alias("good")))

    @F.arrow_udf("double")
    def weight(column: pa.Array) -> pa.Array:
        return pa.array([float(ratios[_features(text.as_py())].sum()) for text in column], pa.float64())

    uniform = (F.shiftrightunsigned(F.xxhash64("row_key", F.lit(seed)), 11) + 0.5) / (1 << 53)
    noise = -F.log(-F.log(uniform))
    weighed = texts.select("doc_id", "row_key", weight("text").alias("log_weight"))
    keyed = stored(weighed.withColumn("draw_key", F.col("log_weight") + noise), "importance")
    return highest(keyed, "draw_key", share).select("doc_id", "log_weight", "draw_key", "row_key")


def highest(rows: DataFrame, column: str, share: float) -> DataFrame:
    """The ``share`` of ``rows`` with the highest values of ``column``, to the row.

    Approximate percentiles enclose the border in a band of some hundred thousandths of the rows;
    only that band is sorted.
    """
    wanted, accuracy = round(share * rows.count()), 100_000
    if not wanted:
        return rows.limit(0)
    ends = [min(1.0, max(0.0, 1 - share + d / accuracy)) for d in (-2, 2)]
    low, high = rows.agg(F.percentile_approx(column, ends, accuracy)).first()[0]
    low = low if ends[0] else -float("inf")
    above = rows.where(F.col(column) > high)
    band = rows.where(F.col(column).between(low, high))
    return above.union(band.orderBy(F.desc(column), *rows.columns).limit(max(0, wanted - above.count())))


def _features(text: str | None) -> np.ndarray:
    """The buckets of a text's words and signs, and of its pairs of them."""
    hashes = word_hashes(TOKEN.findall((text or "").encode("utf-8", "replace")))
    return np.concatenate((hashes, run_hashes(hashes, 2))) % np.uint64(BUCKETS)


def _log_ratios(marked: DataFrame) -> np.ndarray:
    """By bucket, the log of its share in the good texts over its share in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, good in zip(*batch.columns):
                features = _features(text.as_py()).astype(np.int64)
                np.add.at(totals[0], features, 1)
                if good.as_py():
                    np.add.at(totals[1], features, 1)
        yield pa.record_batch({"bucket": np.arange(BUCKETS), "every": totals[0], "good": totals[1]})

    summed = marked.mapInArrow(count, "bucket long, every long, good long").groupBy("bucket").agg(
        F.sum("every").alias("every"), F.sum("good").alias("good")
    )
    table = summed.toArrow().sort_by("bucket")
    every, good = (table[c].to_numpy().astype(float) for c in ("every", "good"))
    if not len(good) or not good.sum():
        return np.zeros(BUCKETS)
    # The shares of all documents smooth those of the good ones, so that rare words weigh little.
    every = (every + 1) / (every + 1).sum()
    good = (good + BUCKETS * every) / (good.sum() + BUCKETS)
    return np.log(good / every)
