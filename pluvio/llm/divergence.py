"""How far the sources of a language differ in their words, on run-length encoded counts.

Each language keeps the terms that enough of its documents have.  The kept vocabulary is dealt out
in blocks, and within a block the terms are reordered so that equal counts stand together.  Each
source's counts then shrink to a few runs.  Two sources are compared run by run: where the runs of
both overlap, the difference is worked out once and multiplied by the number of terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.rows import stored

#: Letters in lower case and all bytes beyond ASCII; everything else separates terms.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in bytes(range(256)).lower())
SCALE = 10**9
ENTRIES_HELD = 400_000  # counts that a task gathers before it sends them on
BLOCK_CELLS = 400_000  # terms times sources of a block

_PARTS = pa.schema([
    ("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())
])


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How each source of a language differs from the others, and the terms that mark it.

    A null text, lang or source counts as ''.  Terms are runs of letters, with only A-Z lower-cased.
    With ``count`` of a term in a group and N counts over all V kept terms, the term's share is
    p = 1 + floor(10^9 * (count + 2) / (N + 2V)), and two shares differ by
    floor((p - q)^2 / (p + q)).  All numbers are exact integers.

    Returns lang, source, part, item, value and rank (falling value, then item).  In part ``pair``
    the items are the language's other sources, with the sum over all kept terms (0 without any).
    In part ``term`` they are the ``top`` terms that the source has more often than its language.
    """
    clean = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = stored(kept_terms(clean, min_docs), "kept-terms")
    totals = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("total"))
    sources = clean.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    sources = stored(sources, "sources")
    sizes = (
        sources.groupBy("lang").agg(F.count("*").alias("n_sources"))
        .join(terms.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left").fillna(0, ["n_terms"])
        .select("lang", "n_terms", F.ceil((F.col("n_terms") * F.col("n_sources") + 1) / BLOCK_CELLS).cast("int").alias("blocks"))
    )  # a row per language
    placed = terms.join(sizes, "lang").select("lang", F.expr("pmod(xxhash64(term), blocks)").alias("block"), "term", "counts")
    everywhere = sources.join(sizes, "lang").select(
        "lang", F.explode(F.expr("sequence(0L, blocks - 1L)")).alias("block"), "source", "total", "n_terms"
    )
    parts = (
        placed.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block"))
        .applyInArrow(_compare(top), "lang string, source string, part string, item string, value long")
    )
    found = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """lang, term and its ``counts`` by source, for terms in at least ``min_docs`` documents of the language."""
    found = docs.mapInArrow(_count, "lang string, source string, term string, n long, n_docs long")
    dealt = found.repartition("lang", "term")  # both sums below keep this dealing
    by_source = dealt.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    counts = F.collect_list(F.when(F.col("source").isNotNull(), F.struct("source", "n")))
    by_term = by_source.groupBy("lang", "term").agg(counts.alias("counts"), F.sum("n_docs").alias("n_docs"))
    return by_term.where(F.col("n_docs") >= min_docs).select("lang", "term", "counts")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences by source, and documents by language in rows without a source."""
    occurrences: defaultdict[tuple, Counter] = defaultdict(Counter)
    documents: defaultdict[tuple, Counter] = defaultdict(Counter)

    def sums() -> Iterator[pa.RecordBatch]:
        for held, is_docs in ((occurrences, False), (documents, True)):
            for (lang, source), counter in held.items():
                n, none = np.fromiter(counter.values(), np.int64, len(counter)), np.zeros(len(counter), np.int64)
                yield pa.record_batch({
                    "lang": pa.repeat(pa.scalar(lang, pa.string()), len(n)),
                    "source": pa.repeat(pa.scalar(source, pa.string()), len(n)),
                    "term": pa.array(counter, pa.binary()).cast(pa.string()),
                    "n": none if is_docs else n,
                    "n_docs": n if is_docs else none,
                })
            held.clear()

    for batch in batches:
        langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
        for lang, source, text in zip(langs, sources, batch.column("text").cast(pa.binary())):
            terms = text.as_py().translate(TERM_BYTES).split()
            occurrences[lang, source].update(terms)
            documents[lang, None].update(set(terms))
        if sum(map(len, occurrences.values())) > ENTRIES_HELD:
            yield from sums()
    yield from sums()


def shares(counts: np.ndarray, total: int, n_terms: int) -> np.ndarray:
    """p of each count; each distinct count is worked out once, in integers of any size."""
    distinct, place = np.unique(counts, return_inverse=True)
    of = [1 + SCALE * (n + 2) // (total + 2 * n_terms) for n in distinct.tolist()]
    return np.array(of, np.int64)[place]


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


def run_sum(starts: tuple[np.ndarray, np.ndarray], values: tuple[np.ndarray, np.ndarray], n: int) -> int:
    """The summed difference of two run-length encoded columns of ``n`` values."""
    cuts = np.union1d(*starts)
    p, q = (v[np.searchsorted(s, cuts, "right") - 1] for s, v in zip(starts, values))
    return int((difference(p, q) * np.diff(cuts, append=n)).sum())


def _compare(top: int) -> Callable:
    def run(terms: pa.Table, sources: pa.Table) -> pa.Table:
        names, totals = sources["source"].to_pylist(), sources["total"].to_pylist()
        lang, n_terms, n = sources["lang"][0].as_py(), sources["n_terms"][0].as_py(), terms.num_rows
        rows = []
        if n:
            lists = terms["counts"].combine_chunks()
            place = {name: i for i, name in enumerate(names)}
            held = lists.flatten()
            counts = np.zeros((len(names), n), np.int64)
            columns = np.array([place[s] for s in held.field("source").to_pylist()])
            counts[columns, np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))] = held.field("n").to_numpy()
            largest_last = np.argsort(np.array(totals, np.float64), kind="stable")
            order = np.lexsort(counts[largest_last])
            counts, words = counts[:, order], terms["term"].take(pa.array(order)).to_pylist()
            starts = [runs(c) for c in counts]
            encoded = [shares(c[s], total, n_terms) for c, s, total in zip(counts, starts, totals)]
            overall = shares(counts.sum(axis=0), sum(totals), n_terms)
            for i, name in enumerate(names):
                share = np.repeat(encoded[i], np.diff(starts[i], append=n))
                more = np.flatnonzero((counts[i] > 0) & (share > overall))
                rows += [(name, "term", words[k], v) for k, v in _highest(more, difference(share, overall)[more], words, top)]
        for i, a in enumerate(names):
            for j, b in enumerate(names[:i]):
                value = run_sum((starts[i], starts[j]), (encoded[i], encoded[j]), n) if n else 0
                rows += [(a, "pair", b, value), (b, "pair", a, value)]
        source, part, item, value = zip(*rows) if rows else ((),) * 4
        return pa.table([pa.array(c, f.type) for c, f in zip(([lang] * len(rows), source, part, item, value), _PARTS)], schema=_PARTS)

    return run


def _highest(at: np.ndarray, values: np.ndarray, words: list[str], top: int) -> list[tuple[int, int]]:
    """The ``top`` highest values with their places; of equal ones, the first words in byte order."""
    if len(at) > top:
        enough = values >= np.partition(values, -top)[-top]
        at, values = at[enough], values[enough]
    return sorted(zip(at.tolist(), values.tolist()), key=lambda x: (-x[1], words[x[0]].encode()))[:top]
