"""The corpus operators applied to a folder of tables, with the parameters used in production."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.decontaminate import contaminated
from pluvio.llm.divergence import source_divergence
from pluvio.llm.exact_dedup import exact_duplicates
from pluvio.llm.language_id import held_out, language
from pluvio.llm.mixing import mix_sources
from pluvio.llm.near_dedup import near_duplicates
from pluvio.llm.pseudonyms import pseudonymise
from pluvio.llm.quality import importance_sample
from pluvio.llm.repeated_passages import without_repeated_passages
from pluvio.llm.target_sample import sample_like
from pluvio.llm.token_files import token_digests, write_token_files
from pluvio.llm.url_rules import judge_urls
from pluvio.session import scratch_folder

#: Web addresses to take or leave, as (verdict, host and path prefix).
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain items of the benchmark."""
    return contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each text, white space aside."""
    return exact_duplicates(_table(spark, folder, "documents"))


def repeated_passage_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents have."""
    return without_repeated_passages(_table(spark, folder, "documents"), min_words=50).drop("kept_text")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from the documents that aren't held out."""
    docs = _table(spark, folder, "documents").withColumn("held_out", held_out())
    read = docs.withColumn("language", language(docs.where("not held_out")))
    return read.select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.bytes"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training run reads, how often and when."""
    docs = _table(spark, folder, "documents")
    return mix_sources(docs, max_epochs=4.0).select("doc_id", "source", "epoch", "block", "place")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for their likeness to those labelled good."""
    return importance_sample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def pseudonymous_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """The documents with pseudonyms for personal data; ``key`` is the secret of the permutation.

    Without a key, a public one is used, for trials only: everyone can undo such pseudonyms.
    """
    if key is None:
        warnings.warn("pseudonyms made without a secret key can be undone by everyone", stacklevel=2)
        key = "public key for trials"
    return pseudonymise(_table(spark, folder, "documents"), key)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and the group of near copies of each document."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_distance=2)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that says so."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def token_file_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to sequence files, and say what those files hold.

    ``tokenizer`` is a definition file; by default the byte-level one in the folder that
    ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = scratch_folder(spark, "token-files")
    return token_digests(write_token_files(_table(spark, folder, "documents"), files, tokenizer))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark's texts."""
    return sample_like(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_term_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_divergence(_table(spark, folder, "documents"))
