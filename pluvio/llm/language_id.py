"""The language of each text, by a recurrent network over its bytes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.byte_tagger import pool, train
from pluvio.llm.familiarity import is_familiar, learn

UNKNOWN = "und"
SAMPLE_CHARS = 1024


def held_out(fold: int = 2, folds: int = 4) -> Column:
    """Whether a document is kept from training, by the CRC-32 of its id as text; a null id is."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(True))


def language(labelled: DataFrame, texts_per_language: int = 256) -> Column:
    """A column with the language of ``text``: a struct of lang, score and bytes.

    ``labelled`` (doc_id, text, lang) teaches the network: about ``texts_per_language`` texts are
    drawn for each language, and of each text up to ``SAMPLE_CHARS`` characters, from a place that
    depends on its hash.  A prediction then reads the text alone, all of it.  Every byte gets a
    probability for each language; ``lang`` has the highest mean, ``score`` is that mean, and
    ``bytes`` counts the bytes by the language they look like.  A null text or one without a letter
    has lang ``und`` and score 0, as has every text if nothing is labelled.
    """
    return _read(_sample(labelled, texts_per_language))


def _read(sample: list[tuple[str, str]]) -> Column:
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(None).alias("bytes"))
    if not sample:
        return unknown
    languages, weights = _taught(sample)

    @F.pandas_udf("lang string, score double, bytes map<string,long>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        means, tags = pool(weights, texts.tolist())
        return pd.DataFrame({
            "lang": [languages[i] for i in means.argmax(axis=1)],
            "score": np.minimum(means.max(axis=1), 1.0),
            "bytes": [{k: n for k, n in zip(languages, row) if n} for row in tags.tolist()],
        })

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    read = predict(F.when(lettered, F.col("text")).otherwise("").cast("binary"))
    return F.when(lettered, read).otherwise(unknown)


def _taught(sample: list[tuple[str, str]]) -> tuple[list[str], dict[str, np.ndarray]]:
    """The languages of the sample, and the weights of a network that tells them apart."""
    languages = sorted({lang for lang, _ in sample})
    labels = np.array([languages.index(lang) for lang, _ in sample])
    return languages, train([text.encode("utf-8", "replace") for _, text in sample], labels, len(languages))


def in_known_language(docs: DataFrame, labelled: DataFrame, texts_per_language: int = 256) -> DataFrame:
    """``docs`` without texts that have no letter or look like no language that is labelled.

    A text must be about as usual for the language that it resembles most as labelled texts are that
    were kept out when the language was learnt.  One pass names the language and judges the text,
    so a task needs one Python worker only.
    """
    sample = _sample(labelled, texts_per_language)
    if not sample:
        return docs.limit(0)
    languages, weights = _taught(sample)
    texts: dict[str, list[bytes]] = {}
    for lang, text in sample:
        texts.setdefault(lang, []).append(text.encode("utf-8", "replace"))
    learnt = {lang: learn(known) for lang, known in texts.items()}

    @F.pandas_udf("boolean")
    def familiar(texts: pd.Series) -> pd.Series:
        nearest = pool(weights, texts.tolist())[0].argmax(axis=1)
        return pd.Series([is_familiar(text, learnt[languages[i]]) for text, i in zip(texts, nearest)], dtype=bool)

    return docs.where(F.col("text").rlike(r"\p{L}")).where(familiar(F.coalesce("text", F.lit("")).cast("binary")))


def _sample(labelled: DataFrame, texts_per_language: int) -> list[tuple[str, str]]:
    """Pieces of labelled texts as (lang, text), in a fixed order."""
    texts = labelled.where("lang is not null and text rlike '[^ ]'").select("doc_id", "text", "lang")
    counts = dict(texts.groupBy("lang").count().collect())
    if not counts:
        return []
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, texts_per_language / n)))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SAMPLE_CHARS + 1, F.lit(1))).cast("int") + 1
    drawn = texts.where(draw < share[F.col("lang")]).select(
        "lang", F.col("text").substr(start, F.lit(SAMPLE_CHARS)).alias("text")
    )
    return sorted(map(tuple, drawn.limit(2 * texts_per_language * len(counts)).collect()))
