"""Token files, samples like a target and source divergence against plain versions of the same rules."""

import hashlib
import math
import os
import random
import re
import zlib
from array import array
from collections import Counter

import numpy as np
import pytest

from pluvio.llm.divergence import difference, run_sum, runs, source_divergence
from pluvio.llm.target_sample import sample_like
from pluvio.llm.token_files import BATCH_SEQUENCES, Encoder, SequenceFile, token_digests, write_token_files

SCHEMA = "doc_id long, text string, lang string, source string, row_key string, weight string, part int"
#: Made up for these tests: words that are easy to cut in the wrong place.
SCRAPS = ["don't", "it's.", "a", " ", "  ", "\n", " \n ", "\t", "\x1c", "\xa0", "naïve,", "x)", ").", "…", "3.14", "１２", "語。",
          "\u0301", "!?", "<|endoftext|>", "ß;", "A.B", "'s", "_", "Ω:", "\u3000", "\r\n", "🙂", "word"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_rows(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [*"the of and to in is that it was for Große été 42 x1".split(), *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [
        (i, " ".join(rng.choices(words[i % 7 :], k=rng.randint(0, 60))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]), "k", "w", 1)
        for i in range(n)
    ]
    odd = [(None, "no id, but " * 12, "en", "a", None, None, None), (n, None, None, None, None, None, None), (n + 1, "", "xx", "only", "k", "w", 1),
           (n + 2, "!!! ...", "xx", "other", "k", "w", 1), (n + 3, "long words " * 30_000, "en", "a", "k", "w", 1)]
    return rows + odd


def test_pieces_encode_like_whole_texts(tokenizer):
    rng = random.Random(5)
    encode = Encoder(open(tokenizer, encoding="utf-8").read())
    assert encode.by_piece and encode.type == "H"
    for _ in range(4000):
        text = "".join(rng.choices(SCRAPS, k=rng.randint(0, 12)))
        assert encode(text) == array("H", encode.tokenizer.encode(text, add_special_tokens=False).ids).tobytes(), repr(text)


def test_token_files_hold_every_document_in_order(spark, tokenizer, tmp_path):
    rows = made_rows(1, 400)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    index = write_token_files(docs, f"file://{tmp_path}/files", tokenizer, sequence_ids=16)
    got = {r.doc_id: tuple(r)[1:] for r in token_digests(index).collect()}
    encode = Encoder(open(tokenizer, encoding="utf-8").read()).tokenizer.encode
    start, everything = 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = encode(text or "", add_special_tokens=False).ids + [0]
        assert got.pop(doc_id) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start, everything = start + len(ids), everything + ids
    assert not got

    files = [r.file for r in index.groupBy("file", "part").count().orderBy("part").collect()]
    read = []
    for name in files:
        file = SequenceFile(name)
        n = sum(r.n_tokens for r in index.where(index.file == name).collect())
        for i in range(-(-n // 16)):
            ids, mask = file[i]
            assert len(ids) == len(mask) == 16 and not ids.flags.owndata
            read += ids[: mask.true_count].tolist()
        if n > 16 * BATCH_SEQUENCES:  # back to the first batch
            assert file[0][0].tolist() == next(iter(file.ids(0, 16))).tolist()
    assert read == everything


def test_no_documents_give_no_files(spark, tokenizer, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert token_digests(write_token_files(none, f"file://{tmp_path}/none", tokenizer)).count() == 0
    assert sample_like(none, none).count() == 0
    assert source_divergence(none).count() == 0


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_sample_follows_the_gains_of_word_runs(spark):
    rows = made_rows(2, 300)
    target = [("The of and",), (None,), ("Große 42 42",)]
    buckets = 50

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [zlib.crc32(x.encode()) % buckets for x in words + pairs]

    raw = Counter(b for r in rows for b in features(r[1])[1])
    aim = Counter(b for (t,) in target for b in features(t)[1])
    n_raw, n_aim = sum(raw.values()), sum(aim.values())
    gain = [math.floor(1000 * math.log((aim[b] + 1) * (n_raw + buckets) / ((raw[b] + 1) * (n_aim + buckets)))) for b in range(buckets)]
    want, fit = {}, []
    for doc_id, text, *_ in rows:
        n_words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[doc_id] = [len(found), weight, score, None]
        if n_words >= 20:
            fit.append((-score, doc_id is None, doc_id))
    for rank, (_, _, doc_id) in enumerate(sorted(fit)[: 25 * len(fit) // 100], 1):
        want[doc_id][3] = rank
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = sample_like(docs, spark.createDataFrame(target, "text string"), buckets=buckets).collect()
    assert {r.doc_id: list(r)[1:] for r in got} == want and len(got) == len(rows)


def test_equal_scores_are_drawn_by_id(spark):
    docs = spark.createDataFrame([(5, "a b " * 10, "x")] * 8 + [(4, "a b", "x")], "doc_id long, text string, score string")
    got = sample_like(docs, docs, percent=50).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4] and all(r.doc_id == 5 for r in got if r["rank"])


def plain_divergence(rows, min_docs, top):
    groups, documents = {}, Counter()
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        groups.setdefault((lang or "", source or ""), Counter()).update(terms)
        documents.update({(lang or "", t) for t in terms})
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (at, t), n in documents.items() if at == lang and n >= min_docs]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[x] for x in kept) + 2 * len(kept)) for t in kept}
        own = {s: c for (at, s), c in groups.items() if at == lang}
        p, whole = {s: share(c) for s, c in own.items()}, share(sum(own.values(), Counter()))
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in own:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in own if o != s]
            marks = [(-f(p[s][t], whole[t]), t.encode(), t) for t in kept if own[s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                out |= {(lang, s, part, item, -v, i) for i, (v, _, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("cells", [2_000_000, 20])
def test_divergence_equals_term_by_term(spark, monkeypatch, cells):
    monkeypatch.setattr("pluvio.llm.divergence.BLOCK_CELLS", cells)
    rows = made_rows(3, 500)
    got = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(4), min_docs=10, top=5).collect()
    assert {tuple(r) for r in got} == plain_divergence(rows, 10, 5)
    assert len(got) == len({tuple(r) for r in got})


def test_runs_sum_like_single_values():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = (np.sort(rng.integers(1, 6, 40)) * 1000 for _ in range(2))
        b = np.roll(b, 7)
        assert run_sum((runs(a), runs(b)), (a[runs(a)], b[runs(b)]), 40) == difference(a, b).sum()
