"""Documents that contain items of a benchmark, by MinHash containment search.

A test item is a few dozen words inside a document of any length, so the two texts are not
similar; what counts is the share of the item's shingles that the document contains.  The items
are partitioned by size.  Each size has a MinHash sketch (the item's smallest shingle hashes) just
long enough that a document containing the required share of the item must contain a shingle of
the sketch.  Shingles that few items have count as smaller than those that many have, so that a
stock phrase gets into a sketch only where an item has little else.  Documents with a shingle of a
sketch are candidates, and are then verified by counting the item's shingles that they contain,
word by word.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.rows import drop_rows, row_key, stored
from pluvio.llm.words import plain_words, run_hashes, word_hashes

TABLE_BITS = 1 << 26  # size of the table that sifts the documents' shingles: 8 MB, whatever it holds


def sketch_length(shingles: int, containment: float) -> int:
    """Hashes in the sketch of an item, from the largest size in its partition (a power of two)."""
    largest = (1 << shingles.bit_length()) - 1
    return min(shingles, math.floor((1 - containment) * largest + 1e-9) + 1)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, shingle_words: int = 5, least_words: int = 3
) -> DataFrame:
    """The pairs of a document and a benchmark item whose shingles it contains for the most part.

    Words are compared in lower case and without punctuation.  An item with fewer than
    ``shingle_words`` words is one shingle, so all its words must follow each other in the document.
    Items with fewer than ``least_words`` words, null ones included, aren't searched for: a word or
    two turn up everywhere.  Documents in which nothing is found have no row.  An item is known by its id and text together, as ids can be
    null, or repeated where benchmarks are put together; ``item_key`` follows from both.

    Returns doc_id, item_id, containment (of the item's distinct shingles, those in the document),
    row_key, item_key.
    """
    items = stored(_item_shingles(benchmark, containment, shingle_words, least_words), "benchmark-shingles")
    hits = stored(_sifted(docs, items), "benchmark-hits")
    candidates = hits.join(items.where("in_sketch"), "shingle").select("row_key", "item_key").distinct()
    found = candidates.join(items, "item_key").join(hits, ["row_key", "shingle"])
    share = F.count_distinct("shingle") / F.first("shingles")
    pairs = found.groupBy("row_key", "doc_id", "item_key", "item_id").agg(share.alias("containment"))
    found = pairs.where(F.col("containment") >= containment)
    return found.select("doc_id", "item_id", "containment", "row_key", "item_key")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    return drop_rows(docs, contaminated(docs, benchmark, containment).select("row_key").distinct())


def _item_shingles(benchmark: DataFrame, containment: float, n: int, least_words: int) -> DataFrame:
    """The distinct shingles of each item.

    Columns: item_key, item_id, shingle, width (its words), shingles (how many the item has), slot (in
    the sifting table), in_sketch.
    """

    @F.arrow_udf("array<struct<shingle string, width int, shingles int, sketch int, slot int>>")
    def shingles(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            words = plain_words(text)
            width = min(n, len(words))
            hashes = run_hashes(word_hashes(words), width) if words and len(words) >= least_words else np.empty(0, np.uint64)
            distinct = {b" ".join(words[i : i + width]): h for i, h in enumerate(hashes.tolist())}
            size, sketch = len(distinct), sketch_length(len(distinct), containment)
            out.append([
                {"shingle": s.decode(), "width": width, "shingles": size, "sketch": sketch, "slot": h % TABLE_BITS}
                for s, h in distinct.items()
            ])
        numbers = [(name, pa.int32()) for name in ("width", "shingles", "sketch", "slot")]
        return pa.array(out, pa.list_(pa.struct([("shingle", pa.string()), *numbers])))

    keyed = benchmark.select(F.xxhash64("item_id", "text").alias("item_key"), "item_id", "text")
    listed = keyed.dropDuplicates(["item_key"]).select("item_key", "item_id", F.inline(shingles("text")))
    spread = listed.groupBy("shingle").agg(F.floor(F.log2(F.count("*"))).alias("spread"))
    smallest = Window.partitionBy("item_key").orderBy("spread", F.xxhash64("shingle"), "shingle")
    in_sketch = F.row_number().over(smallest) <= F.col("sketch")
    return listed.join(spread, "shingle").withColumn("in_sketch", in_sketch).drop("spread", "sketch")


def _sifted(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, row_key and the distinct shingles of each document that may belong to an item."""
    filled = items.groupBy(F.expr("slot >> 3").alias("byte")).agg(F.expr("bit_or(1 << (slot & 7))").alias("bits")).toArrow()
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    table[filled["byte"].to_numpy()] = filled["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(table)
    widths = sorted(row.width for row in items.select("width").distinct().collect())

    @F.arrow_udf("array<string>")
    def sift(texts: pa.Array) -> pa.Array:
        table, out = shared.value, []
        for text in texts:
            words = plain_words(text.as_py())
            hashes, found = word_hashes(words), set()
            for n in widths:
                slots = run_hashes(hashes, n) % np.uint64(TABLE_BITS)
                hit = table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1
                found.update(b" ".join(words[i : i + n]).decode() for i in np.flatnonzero(hit).tolist())
            out.append(list(found))
        return pa.array(out, pa.list_(pa.string()))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), "text")
    return texts.select("doc_id", "row_key", F.explode(sift("text")).alias("shingle"))
