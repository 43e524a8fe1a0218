"""The corpus pipeline: from raw documents to a training mixture.

Each stage takes the documents that the one before kept, written as Parquet in between.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pluvio.llm.decontaminate import without_contaminated
from pluvio.llm.exact_dedup import without_exact_duplicates
from pluvio.llm.language_id import in_known_language
from pluvio.llm.mixing import mix_sources
from pluvio.llm.near_dedup import without_near_duplicates
from pluvio.llm.rows import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no known language; the labelled documents teach the known ones."""
    return in_known_language(docs, docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return without_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    return without_contaminated(docs, spark.read.parquet(os.path.join(folder, "benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Order the documents for training, each as often as its source's weight asks for."""
    return mix_sources(docs, max_epochs=4.0)


STAGES = [
    ("language", known_language),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
