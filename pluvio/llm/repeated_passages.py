"""Passages that repeat across documents, found by seeds and extended to their full length.

Every run of ``min_words`` words has an anchor: its shorter run of words with the least hash
(winnowing).  Equal runs have equal anchors, so documents are joined on anchors only, about one for
every twenty words.  A match is extended both ways by comparing everything that is anchored at the
same place: if that is equal, the whole stretch repeats.  Only where two documents share an anchor
but differ near it, at the ends of a repeat, are the runs themselves compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.rows import row_key, stored
from pluvio.llm.words import FACTOR, run_hashes, word_hashes

ANCHOR_WORDS = 12
NO_ID = (1 << 63) - 1
KEYS = ["doc_id", "version"]


def without_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Each document without the words of passages that an earlier document has.

    Words are separated by ASCII white space and compared unchanged.  A word goes if it lies in a
    run of ``min_words`` words that also occurs in a document with a smaller ``doc_id``; a null id
    counts as the largest.  All runs are judged on the texts as they came.  A null text has no
    words.  Rows with the same id don't count as repeats of each other.  Runs are compared by
    64-bit hashes.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the words left, joined by single spaces),
    kept_text.
    """
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        row_key().alias("version"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    repeats = _repeats(texts, min_words)
    spans = repeats.groupBy(KEYS).agg(F.collect_list(F.struct("first", "runs")).alias("spans"))
    out = texts.join(spans, KEYS, "left").select("doc_id", "text", "spans.first", "spans.runs").mapInArrow(
        _cut(min_words), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _repeats(texts: DataFrame, min_words: int) -> DataFrame:
    """The runs that an earlier document has: doc_id, version, first (word), runs (how many)."""
    anchors = stored(
        texts.mapInArrow(
            _anchors(min_words), "anchor long, stretch long, doc_id long, version long, first int, runs int"
        ),
        "passage-anchors",
    )
    shared = anchors.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("repeats"), (F.min("stretch") < F.max("stretch")).alias("varies")
    )
    # The sums are stored before each join, so that Spark deals out the join anew and can split an
    # anchor that a third of all documents share.
    shared = stored(shared.where("repeats").drop("repeats"), "passage-shared")
    seeds = stored(anchors.join(shared, "anchor").drop("anchor"), "passage-seeds")
    owners = stored(seeds.groupBy("stretch").agg(F.min("doc_id").alias("owner")), "passage-owners")
    extended = stored(seeds.join(owners, "stretch").drop("stretch"), "passage-stretches")

    whole = extended.where("doc_id > owner").select(*KEYS, "first", "runs")
    unsure = extended.where("doc_id = owner and varies").groupBy(KEYS).agg(
        F.collect_list("first").alias("first"), F.collect_list("runs").alias("runs")
    )
    runs = stored(
        texts.join(unsure, KEYS).select(*KEYS, "text", "first", "runs").mapInArrow(
            _runs(min_words), "run long, doc_id long, version long, first int"
        ),
        "passage-runs",
    )
    earliest = runs.groupBy("run").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    earliest = stored(earliest.where("owner < last").drop("last"), "passage-earliest")
    single = runs.join(earliest, "run").where("doc_id > owner")
    return whole.union(single.select(*KEYS, "first", F.lit(1).alias("runs")))


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive values, the index of the least, the first among equals."""
    at, covered = np.arange(len(values)), 1
    while covered < width and len(at):
        step = min(covered, width - covered)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        covered += step
    return at


def stretches(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """The anchors of a text's words: anchor hash, hash of all runs anchored there, first run, runs."""
    runs = run_hashes(hashes, min_words)
    if not len(runs):
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    seeds = run_hashes(hashes, ANCHOR_WORDS)
    at = least_in_window(seeds, min_words - ANCHOR_WORDS + 1)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    count = np.diff(np.append(first, len(at)))
    # The first and the last run anchored at a place overlap, so together they fix all between.
    parts = (runs[first], runs[first + count - 1], count.view(np.uint64), (at[first] - first).view(np.uint64))
    stretch = np.zeros(len(first), np.uint64)
    for part in parts:
        stretch = (stretch ^ stretch >> np.uint64(29)) * np.uint64(FACTOR) + part
    return seeds[at[first]], stretch, first, count


def _anchors(min_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            found = [stretches(word_hashes(text.as_py().split()), min_words) for text in batch.column("text")]
            rows = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
            anchor, stretch, first, runs = (np.concatenate(x) for x in zip(*found))
            yield pa.record_batch({
                "anchor": anchor.view(np.int64),
                "stretch": stretch.view(np.int64),
                "doc_id": batch.column("doc_id").take(pa.array(rows)),
                "version": batch.column("version").take(pa.array(rows)),
                "first": first.astype(np.int32),
                "runs": runs.astype(np.int32),
            })

    return run


def _runs(min_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, version, text, first, count in zip(*batch.columns):
                hashes = run_hashes(word_hashes(text.as_py().split()), min_words)
                at = _places(first.values.to_numpy(), count.values.to_numpy())
                yield pa.record_batch({
                    "run": hashes[at].view(np.int64),
                    "doc_id": np.full(len(at), doc_id.as_py(), np.int64),
                    "version": np.full(len(at), version.as_py(), np.int64),
                    "first": at.astype(np.int32),
                })

    return run


def _places(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers from ``first`` on, ``count`` of them each."""
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)


def _cut(min_words: int) -> Callable:
    names = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, first, count in zip(*batch.columns[1:]):
                words = text.as_py().split()
                kept = words
                if first.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    starts = first.values.to_numpy()
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + count.values.to_numpy() + min_words - 1, -1)
                    kept = list(compress(words, np.cumsum(edges[:-1]) == 0))
                left = b" ".join(kept)
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(left).hexdigest(), left))
            if rows:
                n_words, n_removed, digests, left = (pa.array(x) for x in zip(*rows))
                yield pa.record_batch([batch.column(0), n_words, n_removed, digests, left.cast(pa.string())], names=names)

    return run
