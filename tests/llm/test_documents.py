"""Corpus operators against brute force on small rows, odd ones included (all texts are made up)."""

from __future__ import annotations

import os
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest

from quotelake.llm import decontamination, fingerprints, line_dedup, mixing, near_duplicates, pii, repeated_strings, tokens, toxicity, url_filters
from quotelake.session import scratch_path

SCHEMA = "doc_id long, text string, source string, n long, words string"
WORDS = [f"w{i}" for i in range(400)]


def _texts() -> list[str | None]:
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(WORDS, int(n))) for n in rng.integers(3, 120, 30)]
    edited = [t.replace("w7", "x7") + " end" for t in base[:10]]
    lines = ["A shared line of some length", "short", "  a SHARED line of some length\t"]
    long = "\n".join(rng.choice([*base, *lines], 300))
    return [None, "", " \n\n ", "a", "É" * 120, "ab" * 200, long, long[50:], *base, *edited, *base[:5], "\n".join(lines), "\n".join(reversed(lines))]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns have names that the operators use inside.
    rows = [(3 * i, t, [None, "a", "b"][i % 3], i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines(docs, texts, empty):
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    key = lambda line: line.strip(" \t\n\v\f\r").translate(low)
    first: dict[str, int] = {}
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            first.setdefault(key(line), i)
    for r in line_dedup.drop_repeated_lines(docs).collect():
        lines = (texts[r.doc_id // 3] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == r.doc_id // 3]
        assert (r.n_lines, r.n_dropped, r.text) == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert line_dedup.drop_repeated_lines(empty).count() == 0


@pytest.mark.parametrize("common", [repeated_strings.COMMON, 2])
def test_repeated_strings(docs, texts, empty, common):
    seen: set[bytes] = set()
    found = {r.doc_id: r for r in repeated_strings.drop_repeated_strings(docs, common=common).collect()}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for a in range(len(data) - 99):
            gone[a : a + 100] |= data[a : a + 100] in seen
            seen.add(data[a : a + 100])
        assert bytes(found[3 * i].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert found[3 * i].n_removed == gone.sum()
    assert repeated_strings.drop_repeated_strings(empty).count() == 0


def test_strings_of_one_key_are_compared_over_many_batches():
    leader, found = (np.zeros(0, np.int64), np.zeros(0, np.int64)), []
    for keys, checks in [([1, 1, 2], [5, 5, 6]), ([2, 2], [6, 7]), ([2, 3], [6, 6])]:
        again, leader = repeated_strings._seen(np.array(keys), np.array(checks), leader)
        assert len(leader[0]) == 1
        found += again.tolist()
    assert found == [False, True, False, True, False, True, False]


def test_near_duplicates(docs, texts, empty):
    sets = {}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[3 * i] = {tuple(w[a : a + 5]) for a in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {k: new if v == old else v for k, v in component.items()}
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), c) for i, c in component.items()}
    assert near_duplicates.drop_near_duplicates(docs).count() == len(set(component.values()))
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_alike_sets_pass_though_their_smallest_hashes_differ(spark):
    sketches = [list(range(k, 2 * near_duplicates.SKETCH, 2)) for k in (0, 1)]
    shared = 2100
    n = len(sketches[0]) + shared
    pair = spark.createDataFrame([(*sketches, n, n, shared, shared), (*sketches, n, n, shared - 20, shared - 20)], "sketch array<int>, sketch_1 array<int>, n int, n_1 int, untold int, untold_1 int")
    assert [r[0] for r in pair.select(near_duplicates._near_sketch(80)).collect()] == [True, False]


def test_contamination(spark, docs, texts, empty):
    items = [(1, texts[9]), (2, texts[10]), (3, "w1 W2"), (4, None), (5, ""), (1, texts[9]), (None, texts[11])]
    tests = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = defaultdict(set)
    for item, t in items:
        w = split(t)
        for a in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[a : a + 13])].add(item)
    for r in decontamination.contamination(docs, tests).collect():
        w, hit, ids = split(texts[r.doc_id // 3]), set(), set()
        for n in {len(k) for k in windows}:
            for a in range(len(w) - n + 1):
                if tuple(w[a : a + n]) in windows:
                    hit |= set(range(a, a + n))
                    ids |= windows[tuple(w[a : a + n])] - {None}
        assert (r.n_words, r.n_hit, r.item_ids) == (len(w), len(hit), sorted(map(str, ids)))
    assert decontamination.contamination(empty, tests).count() == 0
    assert decontamination.decontaminate(docs, tests.limit(0)).count() == len(texts)


def test_token_files_round_trip(spark, docs, texts, empty):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, start = Tokenizer.from_file(file), 0
    folder = scratch_path(spark, "tokens")
    tokens.write_token_files(docs, folder, file)
    for r in tokens.read_token_files(spark, folder).orderBy("doc_id").collect():
        ids = [*plain.encode(texts[r.doc_id // 3] or "", add_special_tokens=False).ids, 2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert tokens.tokenize_documents(spark, docs).filter(f"ids_crc32 = {zlib.crc32(bytes([2, 0, 0, 0]))}").count() == 2
    assert tokens.tokenize_documents(spark, empty).count() == 0


def test_idle_encoder_forgets_its_words(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = tokens.Encoder(f.read())
    monkeypatch.setattr(tokens, "_IDLE_SECONDS", 0.2)
    with tokens.Lent(encoder) as lent:
        ids = lent.encode("some words and more")
    with tokens.Lent(encoder):
        time.sleep(0.4)
        assert encoder.words
    time.sleep(0.4)
    assert not encoder.words and encoder.encode("some words and more") == ids


def test_personal_data(spark, empty):
    rows = [(1, "Mail a.b@c.de@x.y or +1 (017) 555-7713, later 017-555-7713."), (2, "4111 1111-1111 1111 and 1.2.3.4.5, 300.1.1.1"), (3, None), (4, "1" * 5000 + "@")]
    model = pii.fit_skip_chain([t or "" for _, t in rows] * 20)
    found = {r.doc_id: r for r in pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert found[1].base_spans == "email:5:13,phone:21:38"
    assert found[2].base_spans == "card:0:19,ip:24:31"
    assert set(found[1].base_spans.split(",")) <= set(found[1].spans.split(","))
    assert found[3].spans == found[4].spans == ""
    assert pii.personal_data(empty, model).count() == 0


def test_toxicity_on_held_out_rows(spark, empty):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join([*rng.choice(WORDS, 40), *(["nasty"] * (i % 5 == 0)), *(["vile"] * (i % 10 == 0))])) for i in range(1200)]
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit(*toxicity.graded_sample(docs, labels))).collect()}
    assert np.mean([found[i].toxic == (i % 5 == 0) for i in range(600, 1200)]) > 0.99
    assert found[610].severity > found[615].severity > found[611].severity
    assert not found[5000].toxic and found[5001].severity == 0
    assert toxicity.drop_toxic(empty, labels).count() == 0
    nameless = docs.union(spark.createDataFrame([(None, "w1 nasty vile"), (None, "w1 w2")], docs.schema))
    assert [r.text for r in toxicity.drop_toxic(nameless, labels).filter("doc_id is null").collect()] == ["w1 w2"]
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == 1202


def test_toxicity_of_rare_and_inflected_insults(spark):
    # Made-up insults: one in most toxic texts, one in few and always with another ending.
    rng = np.random.default_rng(6)
    endings = ["en", "er", "ung", "lich", "heit", "es", "em", "isch"]
    insult = lambda i: f"schurk{endings[i // 50 % 8]}{i}" if i % 50 == 0 else "nasty" if i % 4 == 0 else "fine"
    rows = [(i, " ".join([*rng.choice(WORDS, 30), insult(i)])) for i in range(2000)]
    # Copies of one toxic text don't make its harmless words telling.
    rows += [(3000 + i, "harmless chatter nasty") for i in range(40)] + [(4000, "harmless chatter")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 50 == 0 or i % 4 == 0)) for i in range(1000)] + [(3000 + i, 1) for i in range(40)], "doc_id long, toxic int")
    found = {r.doc_id: r.toxic for r in toxicity.score_toxicity(docs, toxicity.fit(*toxicity.graded_sample(docs, labels))).collect()}
    assert all(found[i] for i in range(1000, 2000, 50))
    assert np.mean([found[i] == (i % 50 == 0 or i % 4 == 0) for i in range(1000, 2000)]) > 0.99
    assert not found[4000]


def test_mix_meets_targets(docs, empty):
    # Without the two very long texts, which hold most of their sources' words.
    docs = docs.filter("text is null or length(text) < 5000")
    rows = mixing.mixed_documents(docs).collect()
    assert rows == mixing.mixed_documents(docs).collect()
    for source in (None, "a", "b"):
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert own[0].target - sum(r.copies * r["size"] for r in own) < 60
        assert all(r.copies == len(r.shards) <= 2 for r in own)
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mixed_documents(empty).count() == 0


def test_mix_does_not_depend_on_partitions(spark):
    rows = [(i // 3 if i % 7 else None, "word " * (i % 5), "ab"[i % 2]) for i in range(3000)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixes = [sorted(map(repr, mixing.mixed_documents(d).collect())) for d in (docs.coalesce(1), docs.repartition(4, "text"))]
    assert mixes[0] == mixes[1]
    assert len(mixes[0]) == len(rows)


def test_quotas_are_split_exactly():
    quotas = mixing.split_quotas([100, 0, 7, 1], 6)
    assert quotas.sum(axis=0).tolist() == [100, 0, 7, 1]
    assert np.ptp(quotas.sum(axis=1)) <= 2
    assert mixing.target_sizes([100, 100, 100], [3, 1, 2]) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]


def test_fingerprints(spark, docs):
    from pyspark.sql import functions as F

    print_ = fingerprints.fingerprint(F.col("text"), fingerprints.lexicon(docs, most=0.5))
    found = {r.doc_id: r.p for r in docs.select("doc_id", print_.alias("p")).collect()}
    assert found[0] == found[3]
    assert found[24] == found[3 * 48]
    pair = spark.createDataFrame([(found[24], found[3 * 38]), (found[24], found[27]), (found[0], found[3])], "a string, b string")
    near, far, same = (r[0] for r in pair.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and near > far


def test_fingerprints_of_short_texts_differ(spark):
    from pyspark.sql import functions as F

    # Each word is in two texts and so in the lexicon, but most are in none of its parts.
    rows = [(w,) for w in WORDS * 2] + [(None,), (" ",)]
    docs = spark.createDataFrame(rows, "text string")
    found = docs.distinct().select("text", fingerprints.fingerprint(F.col("text"), fingerprints.lexicon(docs)).alias("p")).collect()
    prints = {r.text: r.p for r in found}
    assert prints[None] == prints[" "] and set(prints[None]) == {"-", ":"}
    assert len(set(prints.values())) == len(WORDS) + 1


def test_rare_words_do_not_change_fingerprints(spark):
    from pyspark.sql import functions as F

    text = " ".join(f"t{i}" for i in range(30_000))
    terms = fingerprints.lexicon(spark.createDataFrame([(text,), (text,)], "text string"))
    known = " ".join(f"t{i}" for i in range(40))
    rows = spark.createDataFrame([(known,), *((f"{known} typo{i}",) for i in range(1000))], "text string")
    prints = [r[0] for r in rows.select(fingerprints.fingerprint(F.col("text"), terms)).collect()]
    assert sum(p != prints[0] for p in prints) < 5


def test_url_filters(spark):
    entries = [("Bad.example", "x", "add", "2024-01-10"), ("bad.example", "x", "remove", "2024-02-01"), ("bad.example", "x", "add", "2024-03-01"), (None, "x", "add", "2024-01-01"), ("bad.example", "x", "add", "2024-01-20")]
    captures = [("http://u@www.BAD.example:80/p", "2024-01-09"), ("http://www.bad.example/", "2024-01-10"), ("http://bad.example", "2024-02-01"), ("http://bad.example", "2024-03-05"), ("http://notbad.example", "2024-01-15"), (None, "2024-01-15"), ("http://bad.example", None)]
    listed = spark.createDataFrame(entries, "pattern string, category string, action string, entry_date string").selectExpr("pattern", "category", "action", "date(entry_date) entry_date")
    fetched = spark.createDataFrame([(i, *c) for i, c in enumerate(captures)], "i int, url string, t string").selectExpr("i", "url", "timestamp(t) fetched_at")
    found = url_filters.filter_urls(fetched, listed).orderBy("i").collect()
    assert [r.blocked for r in found] == [False, True, False, True, False, False, False]
    assert url_filters.filter_urls(fetched, listed.limit(0)).filter("blocked").count() == 0


