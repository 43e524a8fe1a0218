"""The corpus operators against plain versions of the same rules, on small rows made up here."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pluvio.llm import byte_tagger
from pluvio.llm.decontaminate import _item_shingles, contaminated, without_contaminated
from pluvio.llm.exact_dedup import exact_duplicates, merge_groups, without_exact_duplicates
from pluvio.llm.language_id import in_known_language, language
from pluvio.llm.mixing import mix_sources
from pluvio.llm.near_dedup import fingerprint_links, near_duplicates, without_near_duplicates
from pluvio.llm.preferences import preference_examples
from pluvio.llm.pseudonyms import feistel, pseudonymise
from pluvio.llm.quality import highest, importance_sample
from pluvio.llm.repeated_passages import without_repeated_passages
from pluvio.llm.url_rules import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, row_key string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def prose(seed: int, n: int) -> str:
    return " ".join(words(seed, n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and long texts, ties, repeated rows and ids, a clashing column."""
    rows = [
        (1, "same text", "en", "a", "x"), (2, "same  text", "en", "a", "x"), (3, "same text\n", "en", None, None),
        (3, "same text\n", "en", None, None), (4, None, None, "b", "x"), (5, "", "en", "b", "x"), (6, " \t", None, "b", "x"),
        (7, prose(7, 30_000), "en", "a", "x"), (None, "no id", "en", "a", "x"), (None, None, None, None, None),
        (8, "one version", "en", "c", "x"), (8, "another version", "en", "c", "x"), (9, "1234 5678!", "en", "c", "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_exact_duplicates(odd):
    got = exact_duplicates(odd, table_bytes=500).collect()
    assert len(got) == odd.count()
    by_id = {(r.doc_id, r.text_sha256): r for r in got}
    same = hashlib.sha256(b"sametext").hexdigest()
    for doc_id in (1, 2, 3):  # documents 2 and 3 have ten characters, 2 has the smaller id
        assert by_id[doc_id, same][1:4] == (2, 4, doc_id == 2)
    empty = hashlib.sha256(b"").hexdigest()
    assert by_id[6, empty].kept and by_id[None, empty].keep_id == 6 and by_id[4, empty].group_size == 4
    kept = without_exact_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == 7
    assert exact_duplicates(odd.limit(0)).count() == 0


def test_rows_of_one_id_that_differ_in_white_space_leave_one(spark):
    rows = [(1, "a b c", "en", "a", "x"), (1, "a\tb c", "en", "a", "x"), (1, "ab  c", "en", "a", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert exact_duplicates(docs).where("kept").count() == 1 == without_exact_duplicates(docs).count()


def test_duplicates_equal_a_plain_grouping(spark):
    rng = random.Random(50)
    texts = [rng.choice([" ", "\t", "\r\n", "\x0b", "\x0c "]).join(rng.choices(["é", "ab", "\u00a0", ""], k=rng.randint(0, 3))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "en", "a", "x") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), i))
    expected = {
        i: (min(group)[1], len(group), i == min(group)[1], hashlib.sha256(content.encode()).hexdigest())
        for content, group in groups.items() for _, i in group
    }
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(docs, table_bytes=900).collect()}
    assert got == expected


def test_groups_merge_through_spill_files():
    contents = [f"{i % 50}".encode() * 20 for i in range(1000)]
    merged = list(merge_groups(((c, 1, (-i, False, i)) for i, c in enumerate(contents)), table_bytes=1000))
    assert {c: (n, best[2]) for c, n, best in merged} == {contents[i]: (20, 950 + i) for i in range(50)}
    assert len(merged) == 50


def test_fingerprints_link_like_all_pairs(spark):
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 1 << 63, 300, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (5, 300), np.uint64)
    near = np.unique(np.concatenate([codes, codes ^ flips[0], codes ^ flips[1] ^ flips[2], codes ^ flips[3] ^ flips[4] ^ flips[0]]))
    a, b = np.nonzero(np.bitwise_count(near[:, None] ^ near[None]) <= 2)

    def components(pairs):
        root = {c: c for c in near.view(np.int64).tolist()}
        for _ in range(20):
            for x, y in pairs:
                root[x] = root[y] = min(root[x], root[y])
        return root

    frame = spark.createDataFrame([(c,) for c in near.view(np.int64).tolist()], "fingerprint long")
    links = [tuple(r) for r in fingerprint_links(frame, 2).collect()]
    signed = near.view(np.int64)
    assert components(links) == components(list(zip(signed[a].tolist(), signed[b].tolist())))


def test_near_duplicates(spark, odd):
    base = words(1, 400)
    rows = [(i, " ".join(base[:j] + ["zz"] + base[j:]), "en", "a", "x") for i, j in ((11, 5), (12, 200), (13, 395))]
    rows += [(20, prose(2, 400), "en", "a", "x"), (21, "Short ONE", "en", "a", "x"), (22, "short\tone", "en", "a", "x")]
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[21].fingerprint == got[22].fingerprint == f"{xxhash.xxh64_intdigest(b'short one', 42):016x}"
    assert got[22].component_id == 21 and got[20].component_id == 20
    found = near_duplicates(odd)
    assert found.count() == odd.count()
    assert {r.fingerprint for r in found.where("doc_id in (4, 5, 6)").collect()} == {"0" * 16}
    kept = without_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.where("doc_id in (4, 5, 6)").count() == 1
    assert near_duplicates(odd.limit(0)).count() == 0


def test_benchmark_items_are_found_inside_long_documents(spark, odd):
    item, other = words(30, 40), words(31, 40)
    benchmark = spark.createDataFrame(
        [(1, " ".join(item)), (1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "too short"), (None, "")], "item_id long, text string"
    )
    filler = words(32, 9000)
    rows = [
        (1, " ".join(filler[:5000] + [w.upper() + "!" for w in item] + filler[5000:]), "en", "a", "x"),
        (2, " ".join(filler[:50] + other[:36] + filler[50:90]), "en", "a", "x"),  # 32 of 36 shingles
        (3, " ".join(filler[:50] + other[:30] + filler[50:90]), "en", "a", "x"),  # 26 of 36 shingles
        (4, " ".join(filler), "en", "a", "x"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {(r.doc_id, r.item_id): round(r.containment, 4) for r in contaminated(docs, benchmark).collect()}
    assert got == {(1, 1): 1.0, (2, 2): round(32 / 36, 4)}
    assert {r.doc_id for r in without_contaminated(docs, benchmark).collect()} == {3, 4}
    assert without_contaminated(odd, benchmark).count() == odd.count()
    assert contaminated(odd, benchmark.limit(0)).count() == 0


def test_benchmark_items_with_equal_or_no_ids_are_all_found(spark):
    items = [prose(90 + i, 40) for i in range(4)]
    benchmark = spark.createDataFrame(list(zip((1, 1, None, None), items)), "item_id long, text string")
    rows = [(i, f"{prose(95, 50)} {item} {prose(96, 50)}", "en", "a", "x") for i, item in enumerate(items)]
    docs = spark.createDataFrame([*rows, (4, prose(97, 90), "en", "a", "x")], SCHEMA)
    got = contaminated(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 1), (1, 1), (2, None), (3, None)}
    assert len(got) == len({r.item_key for r in got}) == 4
    assert [r.doc_id for r in without_contaminated(docs, benchmark).collect()] == [4]


def test_short_benchmark_items_are_searched_as_a_whole(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "two words"), (3, "a b c d")], "item_id long, text string")
    texts = ["Tell me: who wrote Hamlet", "Hamlet, who wrote", "two words", "x a b c d", "a b c", "who wrote"]
    docs = spark.createDataFrame([(i, t, "en", "a", "x") for i, t in enumerate(texts)], SCHEMA)
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()} == {(0, 1), (3, 3)}
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark, least_words=2).collect()} == {(0, 1), (3, 3), (2, 2)}
    assert {r.doc_id for r in without_contaminated(docs, benchmark).collect()} == {1, 2, 4, 5}


def test_leaks_equal_a_plain_search_though_items_share_a_phrase(spark):
    phrase = words(40, 12)
    items = {i: phrase + words(200 + i, 4 + 3 * i) for i in range(12)}
    rng, texts = random.Random(41), {}
    for i in range(60):
        part = items[i % 12]
        texts[i] = words(300 + i, 20) + part[: rng.randint(len(part) // 2, len(part))] + words(400 + i, 20)
    texts[60] = phrase * 3

    def shingles(w):
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}

    expected = {}
    for d, text in texts.items():
        for i, item in items.items():
            share = len(shingles(text) & shingles(item)) / len(shingles(item))
            if share >= 0.8:
                expected[d, i] = round(share, 9)
    docs = spark.createDataFrame([(d, " ".join(w), "en", "a", "x") for d, w in texts.items()], SCHEMA)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = contaminated(docs, benchmark)
    assert {(r.doc_id, r.item_id): round(r.containment, 9) for r in found.collect()} == expected and len(expected) > 10
    in_sketch = _item_shingles(benchmark, 0.8, 5, 3).where("in_sketch").groupBy("shingle").count()
    assert in_sketch.agg(F.max("count")).first()[0] < 12  # an item with enough words of its own leaves the phrase out


def cut_plainly(texts: dict[int, str], n: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", texts[doc_id] or "")
        runs = [tuple(w[i : i + n]) for i in range(len(w) - n + 1)]
        gone = {j for i, run in enumerate(runs) if run in seen for j in range(i, i + n)}
        seen.update(runs)
        left = " ".join(x for j, x in enumerate(w) if j not in gone)
        out[doc_id] = (len(w), len(gone), hashlib.sha256(left.encode()).hexdigest())
    return out


def test_repeated_passages_match_a_plain_search(spark, odd):
    shared, loop = words(40, 70), ["again"] * 80
    texts = {i: " ".join(words(50 + i, 60) + shared[i % 5 : 50 + 4 * i] + words(70 + i, 40)) for i in range(6)}
    texts |= {10: " ".join(loop), 11: " ".join(loop + ["end"]), 12: texts[2], 13: None, 14: "", 15: " ".join(shared + shared)}
    got = without_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: tuple(r)[1:4] for r in got.collect()} == cut_plainly(texts, 50)
    assert without_repeated_passages(odd).agg(F.sum("n_removed")).first()[0] == 0
    assert without_repeated_passages(odd.limit(0)).count() == 0


def test_languages_are_told_apart_on_unseen_texts(spark, odd):
    rng = random.Random(5)

    def text(letters):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))

    rows = [(i, text("aeioust" if i % 2 else "krzwyñé"), "xx" if i % 2 else "yy", "a", "x") for i in range(80)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = docs.where("doc_id >= 40").withColumn("found", language(docs.where("doc_id < 40"))).collect()
    assert all(r.found.lang == r.lang and 0 <= r.found.score <= 1 for r in got)
    read = odd.withColumn("found", language(docs)).collect()
    assert all((r.found.lang == "und") == (not re.search("[a-z]", r.text or "")) for r in read)
    assert in_known_language(odd, docs).columns == odd.columns
    assert odd.withColumn("found", language(docs.limit(0))).where("found.lang = 'und'").count() == odd.count()


@pytest.mark.parametrize("languages", [1, 2, 5])
def test_texts_in_an_unlabelled_language_are_dropped(spark, languages):
    rng = random.Random(6)
    letters = ["aeioust", "krzwyn", "bdfglm", "chjpqv", "aknobi"][:languages]

    def text(letters, n=40):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))

    rows = [(i, text(letters[i % languages]), f"l{i % languages}", "a", "x") for i in range(40 * languages)]
    labelled = spark.createDataFrame(rows, SCHEMA)
    new = [(1000 + i, text(x, n), None, "a", "x") for i, x in enumerate(letters) for n in (1, 2, 40)]
    new += [(2000 + i, text(x), None, "a", "x") for i, x in enumerate(("xéñßü", "жщыэю"))]
    kept = in_known_language(spark.createDataFrame(new, SCHEMA), labelled).collect()
    assert sorted(r.text for r in kept) == sorted(r[1] for r in new if r[0] < 2000)


def test_tagger_gradients():
    weights = {k: v.astype(float) for k, v in byte_tagger.new_weights(3).items()}
    data, is_text, _ = byte_tagger.spans([b"made up text" * 9, b"abc", b""])
    wanted = np.array([0, 0, 2])

    def loss():
        p = byte_tagger.label_positions(weights, data)
        return -(np.log(p[:, wanted, np.arange(3)]) * is_text).sum() / is_text.sum()

    gradients = byte_tagger._gradients(weights, data, is_text, wanted)
    for name, at in (("bytes", (1, 101)), ("ahead_state", (3, 2)), ("back_in", (9, 1)), ("out", (1, 4))):
        old, ends = weights[name][at], []
        for step in (1e-2, -1e-2):
            weights[name][at] = old + step
            ends.append(loss())
        weights[name][at] = old
        assert (ends[0] - ends[1]) / 2e-2 == pytest.approx(gradients[name][at], rel=1e-2, abs=1e-5)


def test_sources_are_mixed_within_budget(spark, odd):
    rows = [(i, prose(i, 20), "en", "big" if i % 10 else "small", "x") for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for limits, small in (({"max_epochs": 3.0}, 180), ({"entropy": 1.0}, 300), ({"entropy": 0.0}, 60)):
        got = mix_sources(docs, block_tokens=3000, **limits).collect()
        taken = sum(r.source == "small" for r in got)
        assert abs(taken - small) <= 1 and 598 <= len(got) <= 600
        assert {r.block for r in got} == {0, 1, 2, 3}
        assert len({(r.doc_id, r.epoch) for r in got}) == len(got)
    tokens = sum(len(r[1].split()) for r in rows)
    assert mix_sources(docs, max_epochs=2.0, budget=2 * tokens).count() == 1200
    assert mix_sources(docs, max_epochs=2.0, budget=3 * tokens, entropy=0.0).count() > 1700
    with pytest.raises(ValueError, match="more than 2.0 times"):
        mix_sources(docs, max_epochs=2.0, budget=2 * tokens + 1)
    mixed = mix_sources(odd.withColumn("block", F.lit("old")))
    assert mixed.columns == [*odd.columns, "epoch", "block", "place"]
    assert mixed.where("doc_id in (4, 5, 6)").count() == 0 and mix_sources(odd.limit(0)).count() == 0


def test_quality_sample_prefers_what_is_labelled_good(spark, odd):
    known, rng = words(80, 60), random.Random(81)
    texts = [" ".join(rng.choices(known, k=50)) if i % 4 else "buy now $$$ " * 12 for i in range(200)]
    rows = [(i, text, "en", "a", "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(100)], "doc_id long, quality int, toxic int")
    got = importance_sample(docs, labels).collect()
    assert len(got) == 150 and all(r.doc_id % 4 for r in got)
    assert importance_sample(odd, labels.limit(0)).count() == odd.count()
    assert importance_sample(odd.limit(0), labels).count() == 0


@pytest.mark.parametrize("share", [0.0, 0.013, 0.5, 1.0])
def test_highest_is_exact(spark, share):
    rows = spark.range(1000).withColumn("x", (F.col("id") * 7919 % 1000).cast("double"))
    got = {r.x for r in highest(rows, "x", share).collect()}
    assert got == {float(x) for x in range(1000 - round(1000 * share), 1000)}


def test_feistel_is_a_permutation(spark):
    frame = spark.range(189 * 7).select(feistel(F.col("id"), 189, 7, "key").alias("x"))
    assert {r.x for r in frame.collect()} == set(range(189 * 7))


def test_pseudonyms_keep_format_and_links(spark, odd):
    # Made-up personal data: the first card number has a right check digit, the second hasn't.
    text = "Card 4111-1111-1111-1111 or 4111111111111112, +1 (212) 555-0100, 10.1.2.3, 2024-02-29, 2023-02-29, ann@mail.example.com."
    docs = spark.createDataFrame([(1, text), (2, "again 10.1.2.3"), (3, None), (4, "v1.2.3.4.5 999.1.1.1")], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonymise(docs, "key").collect()}
    new = got[1].text
    form = r"Card (\d{4}(?:-\d{4}){3}) or 4111111111111112, \+1 \(\d{3}\) \d{3}-\d{4}, ([\d.]+), (\d{4}-\d\d-\d\d), 2023-02-29, [a-p]{12}@mail.example.com\."
    card, address, day = re.fullmatch(form, new).groups()
    digits = [int(c) for c in card if c != "-"]
    assert sum(sum(divmod(d * (2 - i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0
    assert np.datetime64(day) and address != "10.1.2.3" and card != "4111-1111-1111-1111"
    assert got[1].replaced == 5 and got[2].text == f"again {address}"
    assert (got[3].text, got[3].replaced) == (None, 0) and got[4].replaced == 0
    assert pseudonymise(odd, "key").count() == odd.count()


def test_pseudonyms_in_every_usual_notation(spark):
    # Made-up personal data; each line has one telephone number, one day or one card in several notations.
    same = [
        ["212-555-0100", "(212) 555-0100", "+12125550100", "1-212-555-0100", "phone 2125550100"],
        ["+44 20 7946 0958", "020 7946 0958", "0044 20 7946 0958", "+442079460958"],
        ["+49 (0)30 901820", "030 901820", "Tel.: 030901820"],
        ["378282246310005", "3782 822463 10005"], ["4222222222222"], ["30569309025904"], ["6304000000000000000"],
        ["4111111111111111", "4111 1111 1111 1111"],
    ]
    days = [
        "2024-03-14", "2024/03/14", "14.03.2024", "3/14/2024", "14/03/2024", "14 March 2024", "March 14, 2024",
        "14th March 2024", "14. März 2024", "14 mars 2024", "14 de marzo de 2024",
    ]
    # Made-up numbers that are no personal data: wrong check digits, no such day, versions, amounts.
    stay = [
        "2125550100", "912 345 678", "378282246310006", "4222222222223", "6304000000000000001", "31.02.2024", "2/30/2024",
        "February 30, 2024", "3.11.10", "1,234,567,890", "3.14159265358979", "978-3-16-148410-0", "1999-2024",
    ]
    texts = [*sum(same, []), *days, "3/14/24", "14.03.24", *stay]
    docs = spark.createDataFrame([(i, f"see {t}, then") for i, t in enumerate(texts)], "doc_id long, text string")
    got = {texts[r.doc_id]: (r.text[4:-6], r.replaced) for r in pseudonymise(docs, "key").collect()}
    assert {t: got[t] for t in stay} == {t: (t, 0) for t in stay}
    assert all(got[t][1] == 1 and got[t][0] != t for t in texts if t not in stay)
    assert all(re.sub(r"\d", "0", got[t][0]) == re.sub(r"\d", "0", t) for t in sum(same, []))
    for group in same:
        assert len({re.sub(r"\D", "", got[t][0])[-6:] for t in group}) == 1
    year, month, day = got["2024-03-14"][0].split("-")
    assert got["14.03.2024"][0] == f"{day}.{month}.{year}" and got["3/14/2024"][0] == f"{int(month)}/{day}/{year}"
    assert all(year in got[t][0] and day in got[t][0] for t in days)


def test_pseudonyms_of_accounts_and_long_addresses(spark):
    # Made-up personal data, and look-alikes with parts out of use or wrong check numbers.
    new = {
        "123-45-6789": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
        "DE89 3704 0044 0532 0130 00": r"DE\d\d(?: \d{4}){4} \d\d",
        "DE89370400440532013000": r"DE\d{20}",
        "GB82WEST12345698765432": r"GB\d\dWEST\d{14}",
        "2001:db8:85a3::8a2e:370:7334": r"2001:db8(?::[0-9a-f]{1,4}){6}",
        "2001:0DB8:85a3:0:0:8a2e:0370:7334": r"2001:db8(?::[0-9a-f]{1,4}){6}",
        "jörg.maier@example.com": r"[a-p]{12}@example\.com",
    }
    stay = [
        "000-45-6789", "666-45-6789", "912-45-6789", "123-00-6789", "123-45-0000", "123-45-67890", "DE88 3704 0044 0532 0130 00",
        "GB82WEST1234569876543", "XX82WEST12345698765432", "std::add", "fe::ed", "12:30:45", "::1",
    ]
    texts = [*new, *stay]
    docs = spark.createDataFrame([(i, f"see {t} BIC") for i, t in enumerate(texts)], "doc_id long, text string")
    got = {texts[r.doc_id]: r.text[4:-4] for r in pseudonymise(docs, "key").collect()}
    assert {t: got[t] for t in stay} == {t: t for t in stay}
    assert all(re.fullmatch(form, got[t]) and got[t] != t for t, form in new.items())
    addresses = [got[t] for t in new if t.startswith("2001")]
    assert addresses[0] == addresses[1]
    accounts = [got[t].replace(" ", "") for t in new if t[:2] in ("DE", "GB")]
    assert accounts[0] == accounts[1]
    assert all(int("".join(str(int(c, 36)) for c in a[4:] + a[:4])) % 97 == 1 for a in accounts)


def test_preference_examples(spark):
    # Made-up chat turns.
    shared = [(0, "user", "Hi"), (1, "assistant", "Hello <|end|>"), (2, "user", "Sum?")]
    turns = [(1, side, *t) for side in (True, False) for t in shared]
    turns += [(1, True, 3, "assistant", "Two"), (1, True, 3, "assistant", "Two"), (1, False, 3, "assistant", None)]
    turns += [(2, True, 0, "user", "alone"), (None, True, 0, "user", "x"), (3, None, 0, "user", "x")]
    frame = spark.createDataFrame(turns, "pair_id long, preferred boolean, turn long, role string, text string")
    one, two = sorted(preference_examples(frame).collect())
    assert one.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello < |end|><|end|>\n<|user|>\nSum?<|end|>\n"
    assert [tuple(p) for p in one.chosen] == [("<|assistant|>\n", False), ("Two<|end|>\n", True)]
    assert [tuple(p) for p in one.rejected] == [("<|assistant|>\n", False), ("<|end|>\n", True)]
    assert (two.shared_turns, two.prompt, len(two.chosen), two.rejected) == (0, "", 2, [])


@pytest.mark.parametrize("trie_rules", [100, 0])
def test_url_rules(spark, trie_rules):
    rules = [("block", "org/"), ("allow", "good.org/"), ("block", "good.org/a/b"), ("allow", "good.org/a/bc/")]
    urls = {
        "http://x.GOOD.org/a/bc/d?q": "good.org/a/bc/", "http://good.org/a/bx": "good.org/a/b", "http://good.org/a": "good.org/",
        "http://notgood.org/": "org/", "http://org": None, "http://good.org.net/": None, "no scheme": None, None: None,
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(pages, rules, max_trie_rules=trie_rules).collect()}
    assert [got[i].rule for i in range(len(urls))] == list(urls.values())
    assert (got[0].host, got[0].path, got[6].host, got[7].verdict) == ("x.good.org", "/a/bc/d", "", "allow")
