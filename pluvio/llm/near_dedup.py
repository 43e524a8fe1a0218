"""Near duplicates by SimHash fingerprints, linked through a Gray-order hierarchical index.

Fingerprints that differ in few bits agree fully on most blocks of bits.  Every fingerprint is
therefore filed once for each choice of agreeing blocks, and only those that share a file are
compared.  Since a file fixes most of the 64 bits, it cannot hold more than a few million
different fingerprints, however many documents there are.

Within a file the fingerprints stand in Gray order, where neighbours share most bits.  Runs of
neighbours form the leaves of a tree; each node keeps the bits that all below it share and that
its parent doesn't have yet.  A search adds up the differences on the way down and leaves a node,
with all below it, as soon as they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.rows import keep_rows, row_key, stored
from pluvio.operators.components import connected_components

SEED = 42
BITS = 64
SPARE_BLOCKS = 4  # blocks that must agree, besides those in which the allowed bits may differ
FANOUT = 16
SLICE = 4096  # fingerprints searched for at a time
CHUNK = 1 << 16  # shingles whose bits are counted at a time


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of a text: bit b is 1 if it is set in over half of its shingles' hashes.

    A-Z count as a-z.  A text with fewer words than a shingle is one shingle; without words it has
    fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[: n - 1] + 1))
    ends = ends[-n:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for i in range(0, n, CHUNK):
        spans = zip(starts[i : i + CHUNK].tolist(), ends[i : i + CHUNK].tolist())
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, row_key and the 64-bit ``fingerprint`` of every row; a null text has no words."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text.as_py(), shingle_words) for text in texts], pa.int64())

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), "text")
    return texts.select("doc_id", "row_key", of(F.col("text").cast("binary")).alias("fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The group of near copies that each row of ``docs`` belongs to.

    Two rows are linked if their fingerprints differ in at most ``max_distance`` bits, and a group
    is everything that links connect.  ``component_id`` is the smallest ``doc_id`` in the group
    (null if all are null).  Texts without words share fingerprint zero.

    Returns doc_id, fingerprint (16 hexadecimal digits), component_id, row_key.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    member = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")
    )
    member = stored(member, "simhash-groups")
    groups = member.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = member.join(groups, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        "row_key",
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Where rows with different texts share that id, one of them stays.
    """
    found = near_duplicates(docs, shingle_words, max_distance)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = first.groupBy("component_id").agg(F.min("row_key").alias("row_key"))
    return keep_rows(docs, kept)


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within ``max_distance`` bits of each other.

    ``distinct`` has one row per fingerprint.  Not every such pair is listed: within a file, each
    fingerprint is linked to one representative of those it is connected with.
    """
    filed = distinct.mapInArrow(_file(max_distance), "choice int, file long, rank long")
    ordered = filed.repartition("choice", "file").sortWithinPartitions("choice", "file", "rank")
    return ordered.mapInArrow(_search(max_distance), "src long, dst long")


def _layouts(max_distance: int) -> list[tuple[list[tuple[int, int]], int]]:
    """For each choice of agreeing blocks: all blocks (shift, width), those first, and their bits."""
    n = max_distance + SPARE_BLOCKS
    edges = [BITS * i // n for i in range(n + 1)]
    blocks = [(a, b - a) for a, b in zip(edges, edges[1:])]
    layouts = []
    for chosen in combinations(range(n), SPARE_BLOCKS):
        order = [*chosen, *(i for i in range(n) if i not in chosen)]
        layouts.append(([blocks[i] for i in order], sum(blocks[i][1] for i in chosen)))
    return layouts


def _permuted(codes: np.ndarray, layout: list[tuple[int, int]]) -> np.ndarray:
    out = np.zeros_like(codes)
    for shift, width in layout:
        out = out << np.uint64(width) | codes >> np.uint64(shift) & np.uint64((1 << width) - 1)
    return out


def _restored(codes: np.ndarray, layout: list[tuple[int, int]]) -> np.ndarray:
    out, low = np.zeros_like(codes), 0
    for shift, width in reversed(layout):
        out |= (codes >> np.uint64(low) & np.uint64((1 << width) - 1)) << np.uint64(shift)
        low += width
    return out


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def _file(max_distance: int) -> Callable:
    layouts = _layouts(max_distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for choice, (layout, fixed) in enumerate(layouts):
                ranks = gray_rank(_permuted(codes, layout))
                yield pa.record_batch({
                    "choice": np.full(len(codes), choice, np.int32),
                    "file": (ranks >> np.uint64(BITS - fixed)).view(np.int64),
                    "rank": ranks.view(np.int64),
                })

    return run


def _search(max_distance: int) -> Callable:
    layouts = _layouts(max_distance)

    def links(choices: np.ndarray, files: np.ndarray, ranks: np.ndarray) -> Iterator[pa.RecordBatch]:
        ranks = ranks.view(np.uint64)
        codes = ranks ^ ranks >> np.uint64(1)
        new = np.concatenate(([True], (choices[1:] != choices[:-1]) | (files[1:] != files[:-1])))
        roots = linked(codes, np.cumsum(new) - 1, max_distance)
        moved = np.flatnonzero(roots != np.arange(len(codes)))
        for choice in np.unique(choices[moved]):
            mine, layout = moved[choices[moved] == choice], layouts[choice][0]
            src, dst = (_restored(codes[i], layout).view(np.int64) for i in (mine, roots[mine]))
            yield pa.record_batch({"src": src, "dst": dst})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, t) for t in (np.int32, np.int64, np.int64)]
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [np.concatenate((r, c.to_numpy(zero_copy_only=False))) for r, c in zip(rest, batch.columns)]
            ended = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            cut = ended[-1] + 1 if len(ended) else 0
            if cut:
                yield from links(*(r[:cut] for r in rows))
            rest = [r[cut:] for r in rows]
        if len(rest[0]):
            yield from links(*rest)

    return run


def linked(codes: np.ndarray, groups: np.ndarray, max_distance: int) -> np.ndarray:
    """For each code, the first index of those it is connected with inside its group.

    ``codes`` are unsigned, ``groups`` ascend from 0, and in each group codes are in Gray order.
    """
    roots = np.arange(len(codes))
    several = np.flatnonzero(np.bincount(groups)[groups] > 1)
    if not len(several):
        return roots
    codes, groups = codes[several], np.unique(groups[several], return_inverse=True)[1]
    levels = _tree(codes, groups)
    near = [_near(codes, groups, levels, i, max_distance) for i in range(0, len(codes), SLICE)]
    a, b = (np.concatenate(x) for x in zip(*near))
    local = np.arange(len(codes))
    while len(a):
        least = np.minimum(local[a], local[b])
        before = local.copy()
        for ends in (a, b):
            np.minimum.at(local, before[ends], least)
            np.minimum.at(local, ends, least)
        local = local[local]
        if (before == local).all():
            break
    roots[several] = several[local]
    return roots


def _tree(codes: np.ndarray, groups: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Levels from the top, where each group has one node, down to the codes.

    A level has, by node: a code below it, the bits shared there that the parent lacks, and the
    first and the number of its children in the next level.
    """
    pattern, shared, owner = codes, np.full(len(codes), ~np.uint64(0)), groups
    levels, first, count = [], np.arange(len(codes)), np.ones(len(codes), np.int64)
    while True:
        sizes = np.bincount(owner)
        place = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
        heads = np.flatnonzero(place % FANOUT == 0)
        if len(heads) == len(owner):
            return [(pattern, shared, first, count), *levels]
        parent = np.cumsum(place % FANOUT == 0) - 1
        differs = np.bitwise_or.reduceat((pattern ^ pattern[heads][parent]) | ~shared, heads)
        levels.insert(0, (pattern, shared & differs[parent], first, count))
        pattern, shared, owner = pattern[heads], ~differs, owner[heads]
        first, count = heads, np.diff(np.append(heads, len(parent)))


def _near(codes, groups, levels, start: int, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of indexes of near codes, for the codes from ``start`` on, each with earlier ones."""
    query = np.arange(start, min(start + SLICE, len(codes)))
    node, apart = groups[query], np.zeros(len(query), np.int64)
    for depth, (pattern, shared, first, count) in enumerate(levels):
        apart = apart + np.bitwise_count((codes[query] ^ pattern[node]) & shared[node])
        alive = apart <= max_distance
        query, node, apart = query[alive], node[alive], apart[alive]
        if depth < len(levels) - 1:
            n = count[node]
            offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            query, apart, node = np.repeat(query, n), np.repeat(apart, n), np.repeat(first[node], n) + offset
    earlier = node < query
    return query[earlier], node[earlier]
