"""Exact duplicates of whole texts, found by Grace hash partitioning.

Texts are compared without white space.  Each task first merges the copies in its own share of
the rows, so that a text with any number of copies crosses the network once per task.  Spark
then deals the texts out by hash, and each task merges its share in a hash table that holds
complete contents.  Contents that no longer fit go to spill files, split by further hash digits,
and each file is merged in the same way until everything has fitted.  The rows themselves take no
part in this; each finds its group by the digest of its text afterwards.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.rows import keep_rows, row_key, stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SPILL_FILES = 16
ENTRY_BYTES = 400  # what an entry of the table takes besides its content

#: (content, copies, best), where best = (-code points, doc_id is null, doc_id, row_key) of the row to keep.
Best = tuple[int, bool, int, int]
Group = tuple[bytes, int, Best]


def exact_duplicates(docs: DataFrame, table_bytes: int = 64 << 20) -> DataFrame:
    """One row per row of ``docs``: which row stands for its text, and whether it is that row.

    Of equal texts the one with the most code points before white space was removed stays, then
    the one with the smallest ``doc_id``; a null id counts as the largest.  A null text counts as
    empty.  Rows equal in id and text are the same document and marked alike;
    of rows that share an id and a length but differ in white space, one stays.  Other columns of
    ``docs`` are ignored.  ``table_bytes`` bounds the hash table of a task.

    Returns doc_id, keep_id, group_size, kept, text_sha256, row_key.
    """

    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(_content(text.as_py())).hexdigest() for text in texts], pa.string())

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        row_key().alias("row_key"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    shares = texts.mapInArrow(
        _local_groups(table_bytes), "content binary, copies long, n_chars int, doc_id long, row_key long"
    )
    merged = shares.repartition("content").mapInArrow(
        _merged_groups(table_bytes), "text_sha256 string, group_size long, keep_id long, keep_key long"
    )
    groups = stored(merged, "exact-dedup")
    rows = texts.select("doc_id", "row_key", digest("text").alias("text_sha256"))
    return rows.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("row_key") == F.col("keep_key")).alias("kept"), "text_sha256", "row_key"
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, all columns kept."""
    return keep_rows(docs, exact_duplicates(docs).where("kept"))


def merge_groups(groups: Iterable[Group], table_bytes: int, level: int = 0) -> Iterator[Group]:
    """Merge groups of equal content, holding at most ``table_bytes`` of contents at a time.

    The dict is an open-addressing table that compares complete keys.  Once it is full, only
    contents it already has are merged; the others wait in spill files, all copies of a content
    in the same file.  At least one content is taken each time, so the recursion ends.
    """
    table: dict[bytes, tuple[int, Best]] = {}
    used, spill = 0, []
    for content, copies, best in groups:
        if known := table.get(content):
            table[content] = (known[0] + copies, min(known[1], best))
        elif not table or not spill and used + len(content) + ENTRY_BYTES <= table_bytes:
            table[content] = (copies, best)
            used += len(content) + ENTRY_BYTES
        else:
            spill = spill or [tempfile.TemporaryFile() for _ in range(SPILL_FILES)]
            file = spill[xxhash.xxh64_intdigest(content, seed=level) % SPILL_FILES]
            pickle.dump((content, copies, best), file)
    for content, (copies, best) in table.items():
        yield content, copies, best
    table.clear()
    for file in spill:
        with file:
            file.seek(0)
            yield from merge_groups(_read(file), table_bytes, level + 1)


def _read(file) -> Iterator[Group]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _content(text: bytes) -> bytes:
    return text.translate(None, WHITE_SPACE)


def _portions(groups: Iterable[Group], portion_bytes: int = 8 << 20) -> Iterator[list[Group]]:
    """Groups in lists of limited size, each small enough for a record batch."""
    portion, size = [], 0
    for group in groups:
        portion.append(group)
        size += len(group[0]) + ENTRY_BYTES
        if size > portion_bytes:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def _local_groups(table_bytes: int) -> Callable:
    """The groups of equal texts in a task's share of the rows.

    A full table is emptied into the output and begun anew; the groups are merged later anyway.
    """

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Group]:
        table: dict[bytes, tuple[int, Best]] = {}
        used = 0
        for batch in batches:
            for doc_id, key, n_chars, text in zip(*(column.to_pylist() for column in batch.columns)):
                content, best = _content(text), (-n_chars, doc_id is None, doc_id or 0, key)
                if known := table.get(content):
                    table[content] = (known[0] + 1, min(known[1], best))
                    continue
                table[content] = (1, best)
                used += len(content) + ENTRY_BYTES
                if used > table_bytes:
                    yield from ((c, *found) for c, found in table.items())
                    table, used = {}, 0
        yield from ((c, *found) for c, found in table.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(groups(batches)):
            yield pa.record_batch({
                "content": pa.array([c for c, _, _ in portion], pa.binary()),
                "copies": pa.array([n for _, n, _ in portion], pa.int64()),
                "n_chars": pa.array([-best[0] for _, _, best in portion], pa.int32()),
                "doc_id": pa.array([None if best[1] else best[2] for _, _, best in portion], pa.int64()),
                "row_key": pa.array([best[3] for _, _, best in portion], pa.int64()),
            })

    return run


def _merged_groups(table_bytes: int) -> Callable:
    """Merge the groups of all tasks, and name each by the digest of its content."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Group]:
        for batch in batches:
            for content, copies, n_chars, doc_id, key in zip(*(column.to_pylist() for column in batch.columns)):
                yield content, copies, (-n_chars, doc_id is None, doc_id or 0, key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(merge_groups(groups(batches), table_bytes)):
            yield pa.record_batch({
                "text_sha256": pa.array([hashlib.sha256(c).hexdigest() for c, _, _ in portion], pa.string()),
                "group_size": pa.array([n for _, n, _ in portion], pa.int64()),
                "keep_id": pa.array([None if best[1] else best[2] for _, _, best in portion], pa.int64()),
                "keep_key": pa.array([best[3] for _, _, best in portion], pa.int64()),
            })

    return run
