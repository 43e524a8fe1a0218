"""The corpus pipeline from raw documents to a mixture, on small rows made up here."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, epoch string"
LETTERS = {"aa": "abcdefgh", "bb": "qrstuvwx"}


def prose(lang: str, seed: int, n: int = 120) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Forty sound documents, then copies, a benchmark passage, texts without letters, and nulls."""
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, prose(lang, i), lang, f"s{i % 3}", 1, "x") for i in range(40) for lang in [("aa", "bb")[i % 2]]]
    item = prose("aa", 900, 40)
    rows += [
        (100, prose("aa", 0).replace(" ", "  ", 3), "aa", "s0", 1, "x"),  # more characters than document 0, so it stays
        (101, prose("bb", 1), "bb", "s1", 1, "x"),
        (102, f"{prose('aa', 901)} {item} {prose('aa', 902)}", "aa", "s2", 1, "x"),
        (103, "12 34 !", "aa", "s0", 1, "x"), (104, "", None, None, None, None), (105, None, "bb", "s1", 1, "x"),
        (106, prose("bb", 903, 20_000), None, None, None, None), (None, prose("aa", 904), "aa", "s2", 1, "x"),
        (None, None, None, None, None, None),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    items = [(1, item), (2, None), (None, "too short"), (3, prose("bb", 905, 40))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_drops_what_it_is_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    dropped = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == docs.columns
        before, after = ({r.doc_id for r in d.select("doc_id").collect()} for d in (docs, kept))
        dropped.append(before - after)
        docs = kept
    assert dropped == [{103, 104, 105}, {0, 101}, set(), {102}]


def test_the_mixture_has_only_what_the_stages_kept(spark, folder):
    got = corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()
    assert {r.doc_id for r in got} <= set(range(1, 40)) | {100, 106, None}


def test_no_documents_give_no_mixture(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
