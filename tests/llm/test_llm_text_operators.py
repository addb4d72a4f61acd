"""Text operators against brute-force versions, on small rows made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from flowlens.llm import byte_bpe, jaccard_join, licenses, packing, quality, repeats, search, token_files
from flowlens.session import shared_dir

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")


def made_up(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


BASE = made_up(1, 300)
PASSAGE = made_up(2, 90)
#: Exact and near copies, shared passages, repetition, odd characters, empty, blank and null texts.
TEXTS = [
    BASE,
    BASE,
    BASE.replace("w1 ", "x "),
    BASE.replace("w2", "X", 3),
    made_up(3, 50) + " " + PASSAGE + " " + made_up(4, 60),
    PASSAGE + made_up(5, 20),
    "ab " * 500,
    "é" * 300 + PASSAGE,
    "Don't!! ÀÉ ﬁ 中文 İ ß 12345  x\x1cy <|endoftext|> it's",
    "one two three",
    "One  two\tthree",
    "\n \t",
    "",
    None,
    made_up(6, 4000, 100_000),
    "z" * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, key long").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


@needs_tokenizers
def test_packed_pieces_rebuild_each_document(docs, nothing):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    rows = packing.pack(docs, path, end_id=2, longest=256).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length & (r.length - 1) == 0 and r.length <= 256 and len(r.ids) == 4 * r.length for r in rows)
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        whole = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert whole == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    assert packing.pack(nothing, path, end_id=2).count() == 0


@needs_tokenizers
def test_byte_tokens_are_those_of_the_public_library(docs, nothing):
    import tiktoken

    ranks = byte_bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert r.decoded == text.encode() and r.n_tokens == len(r.ids) // 4
    assert byte_bpe.encode(nothing, ranks).count() == 0


def test_joined_halves_encode_like_the_whole():
    rng = random.Random(5)
    ranks = {bytes([b]): b for b in range(256)}
    while len(ranks) < 900:  # a made-up vocabulary of random merges over few letters
        a, b = rng.choice(list(ranks)[97:101] + list(ranks)[256:]), rng.choice(list(ranks)[97:101] + list(ranks)[256:])
        if len(a + b) < 12:
            ranks.setdefault(a + b, len(ranks))
    encoder = byte_bpe.ByteEncoder(ranks)
    for _ in range(150):
        piece = bytes(rng.choice(b"abcd") for _ in range(rng.randrange(1, 700)))
        assert encoder.reduce(piece) == encoder.merge(piece)


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17])
def test_bit_packing_gives_random_access(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1000).astype(np.uint32)
    packed = token_files.pack_bits(ids, width)
    assert len(packed) == -(-1000 * width // 8)
    for start, count in [(0, 1000), (3, 1), (500, 77), (999, 1), (5, 0)]:
        assert (token_files.unpack_bits(packed, width, start, count) == ids[start : start + count]).all()


@needs_tokenizers
def test_token_files_keep_order_and_ids(spark, docs, nothing):
    path, tokenizer = shared_dir(spark, "token-test"), f"{TOKENIZERS}/word_bpe_49k.json"
    token_files.write(docs, path, tokenizer, 49_408, end_id=1)
    rows = token_files.read(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    whole = {r.doc_id: b"".join([r.ids]) for r in packing.pack(docs, tokenizer, 1, 1 << 20).collect() if r.length == r.doc_tokens}
    assert whole and all(whole[r.doc_id] == r.ids for r in rows if r.doc_id in whole)
    some = token_files.read(spark, path, doc_ids=(3, 5)).orderBy("doc_id").collect()
    assert some == rows[3:6]
    token_files.write(nothing, path + "-empty", tokenizer, 49_408, end_id=1)
    assert token_files.read(spark, path + "-empty").count() == 0


def plain_repeats(texts: list[bytes], length: int) -> list[bytes]:
    places = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if places[t[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append(bytes(b for b, g in zip(t, gone) if not g))
    return out


@pytest.mark.parametrize("length", [60, 400])
def test_repeated_passages_are_cut_to_the_byte(docs, nothing, length):
    expected = plain_repeats([(t or "").encode() for t in TEXTS], length)
    rows = repeats.remove_repeats(docs, length, carry=True).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert bytes(r.kept) == expected[r.doc_id]
        assert r.n_removed == r.n_bytes - len(r.kept) == sum(s.high - s.low for s in r.spans)
        assert r.others.key == r.doc_id and r.others.score == "clash"
    assert repeats.remove_repeats(nothing, length).count() == 0


def test_repeated_passages_of_short_words_are_cut(spark):
    numbers = " ".join(str(random.Random(k).randrange(100)) for k in range(51))  # 51 words, far below 240 bytes
    fewer = " ".join(str(random.Random(k).randrange(100)) for k in range(900, 950))
    texts = [f"{made_up(31, 40)} {numbers} end", f"start {numbers}", f"a {fewer} b", f"c {fewer} d", "7 " * 60, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert kept == {0: f"{made_up(31, 40)}  end", 1: "start ", 2: texts[2], 3: texts[3], 5: "", 6: ""}


def test_of_similar_rows_one_stays_whatever_their_ids(spark):
    a, b, c, d = (made_up(k, 60, 5000) for k in range(41, 45))
    rows = [(1, a), (2, a + " x"), (2, b), (3, c), (3, d), (3, d), (None, c), (None, b + " y"), (None, made_up(45, 60, 5000)), (None, made_up(45, 60, 5000)), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (2, b), (3, c), (3, d), (0, made_up(45, 60, 5000)), (5, "")])


def plain_groups(texts, words, percent):
    sets = []
    for t in texts:
        w = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode()))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_groups_are_those_of_all_pairs(spark, nothing, words, percent):
    rng = random.Random(9)
    texts = list(TEXTS)
    for k in range(60):  # near copies around the threshold, of many lengths
        base = made_up(100 + k, rng.choice([5, 8, 12, 30, 90, 400])).split()
        for edits in (0.01, 0.02, 0.04):
            texts.append(" ".join(w if rng.random() > edits else "edit" for w in base))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = jaccard_join.group_similar(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(texts, words, percent)
    assert len(rows) == len(texts)
    assert jaccard_join.group_similar(nothing, words, percent).count() == 0


def test_common_elements_are_counted_exactly(monkeypatch):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 62, 300).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(300) < 0.95], base[:5] + np.uint64(k)])) for k in range(70)]
    expected = {
        (i, j)
        for i in range(70)
        for j in range(i + 1, 70)
        if 100 * len(np.intersect1d(sets[i], sets[j])) >= 90 * len(np.union1d(sets[i], sets[j]))
    }
    assert 0 < len(expected) < 70 * 69 / 2
    for few in (2, 48, 100):
        monkeypatch.setattr(jaccard_join, "FEW", few)
        assert {*zip(*(x.tolist() for x in jaccard_join.similar_within(sets, None, 90)))} == expected
        across = {*zip(*(x.tolist() for x in jaccard_join.similar_within(sets[:30], sets[30:], 90)))}
        assert across == {(i, j) for i, j in expected if i < 30 <= j}


def test_large_families_are_compared_block_by_block(spark, monkeypatch):
    base = made_up(11, 200).split()
    texts = [" ".join(base[:k] + ["edit"] + base[k + 1 :]) for k in range(0, 200, 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(jaccard_join, "BLOCK_WEIGHT", 12_000)
    rows = jaccard_join.group_similar(docs, 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(texts, 4, 85)


def test_notices_are_found_where_they_stand(docs, spark, nothing):
    mit, gpl = licenses.NOTICES["MIT"], licenses.NOTICES["GPL-3.0"]
    texts = [f"{BASE} {mit}", f"{gpl.upper()}\n{BASE} {gpl}", BASE, None, "", mit, "Released under the"]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licenses.NOTICES)
    places = sorted((r.doc_id, r.notice, texts[r.doc_id].encode()[r.low : r.high].decode().lower()) for r in found.collect())
    assert places == [(0, "MIT", mit.lower()), (1, "GPL-3.0", gpl.lower()), (1, "GPL-3.0", gpl.lower()), (5, "MIT", mit.lower())]
    long_notice = {"own": made_up(20, 120)}
    changed = long_notice["own"].replace("w1 ", "changed ", 1)
    rows = licenses.scan(spark.createDataFrame([(0, f"{BASE} {changed} {BASE}")], "doc_id long, text string"), long_notice)
    assert [r.containment >= 0.8 for r in rows.collect()] == [True]
    assert licenses.scan(nothing, licenses.NOTICES).count() == 0 and licenses.scan(docs, {}).count() == 0


def test_copies_of_a_notice_in_a_row_are_places_of_their_own(spark):
    long_notice, gpl = made_up(20, 120, 5000), licenses.NOTICES["GPL-3.0"]
    swapped = " ".join(long_notice.split()[60:] + long_notice.split()[:60])
    texts = [f"{BASE} {t}" for t in (f"{long_notice}\n" * 3, f"{gpl} {gpl}", swapped)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.scan(docs, {"own": long_notice, "GPL": gpl}).collect()
    found = sorted((r.doc_id, texts[r.doc_id][r.low : r.high]) for r in rows)
    assert found == [(0, long_notice)] * 3 + [(1, gpl)] * 2 + [(2, swapped)]


def test_licences_are_found_in_any_usual_wording(spark):
    known = licenses.known_notices()
    full = {name: max(known[name], key=len) for name in ("MIT", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0")}
    header = "# " + known["Apache-2.0"][-2].replace(". ", ".\n#\n# ")
    gnu = """/* This program is free software; you can redistribute it and/or modify
     * it under the terms of the GNU General Public License as published by
     * the Free Software Foundation; either version 2 of the License, or later. */"""
    short = ["Released under the MIT License", "(distributed under the MIT license)", "// SPDX-License-Identifier: MIT"]
    texts = [(n, f"{BASE}\n{t}\n{BASE}") for n, t in [*full.items(), ("Apache-2.0", header), ("GPL-2.0", gnu), *(("MIT", t) for t in short)]]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    rows = licenses.scan(docs, known).collect()
    for i, (name, text) in enumerate(texts):
        (row,) = (r for r in rows if r.doc_id == i and r.notice == name)
        assert row.containment >= 0.8 and row.low >= len(BASE) and row.high <= len(text.encode()) - len(BASE)
        if i < len(full):
            assert row.high - row.low > 0.9 * len(full[name].strip().encode())
    assert not [r for r in rows if r.notice == "GPL-3.0" and texts[r.doc_id][1].find(gnu) >= 0]


@pytest.mark.parametrize("k", [1, 5])
def test_search_equals_scoring_every_text(spark, nothing, monkeypatch, k):
    monkeypatch.setattr(search, "SHARD_WORDS", 2_000)
    texts = [made_up(i, 5 + i % 60, 300) for i in range(400)] + ["", None, made_up(3, 8, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    bags = [Counter((t or "").lower().split()) for t in texts]
    df, n = Counter(w for b in bags for w in b), len(texts)
    mean = sum(map(sum, (b.values() for b in bags))) / n

    def score(q, d):
        size = search.K1 * (1 - search.B + search.B * sum(d.values()) / mean)
        return sum(c * math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * d[w] * (search.K1 + 1) / (d[w] + size) for w, c in q.items() if w in d)

    rows = search.search(docs, docs.where("doc_id % 40 = 0"), k).collect()
    for q in range(0, n, 40):
        expected = sorted(((-round(score(bags[q], b), 9), i) for i, b in enumerate(bags) if score(bags[q], b) > 0))[:k]
        got = sorted((r.rank, r.doc_id, round(r.score, 9)) for r in rows if r.query_id == q)
        assert [g[2] for g in got] == pytest.approx([-e[0] for e in expected])
        assert [g[1] for g in got] == [e[1] for e in expected]
    assert search.search(nothing, nothing).count() == 0


def test_search_sends_each_query_once(spark, monkeypatch):
    texts = [(i, made_up(i, 40, 300)) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    asked, sent, found = docs.where("doc_id % 20 = 0"), [], []
    for words in (10_000, 500):  # one shard, then sixteen
        monkeypatch.setattr(search, "SHARD_WORDS", words)
        hits = search.search(docs, asked, 3)
        plan = hits._jdf.queryExecution().optimizedPlan()
        while "MapInArrow" not in plan.nodeName():
            plan = plan.children().head()
        rows = plan.children().head().toString()
        sent.append((rows.count("Generate"), rows.count("Union")))
        found.append(sorted((r.query_id, r.rank, r.doc_id) for r in hits.collect()))
    assert sent == [(0, 0), (0, 0)]  # no copies of a query, and no texts beside them
    assert found[0] == found[1] and len(found[0]) == 30


def test_classifier_learns_held_out_texts(spark, nothing):
    rng = random.Random(3)
    rows = []
    for i in range(600):  # made-up noise: shouted words, or the same word again and again
        text = made_up(i, rng.randrange(20, 200), 5000)
        bad = i % 4 == 0
        if bad:
            text = text.upper().replace(" ", "!! ") if i % 8 else f"w{i} " * 50
        rows.append((i, text, int(not bad)))
    known = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality.fit(known, known.where("doc_id % 3 <> 1").select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in quality.score(known, weights).collect()}
    held = [(i, y) for i, _, y in rows if i % 3 == 1]
    assert sum((scores[i] >= 0.5) == bool(y) for i, y in held) >= 0.97 * len(held)
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "x")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score(odd, weights).collect())
    assert set(quality.fit(nothing, known)) == set(quality.fit(known, known.where("false"))) == {0.0}


def test_sketches_keep_every_similar_pair():
    random = np.random.default_rng(5)
    sets = []
    for size in (1, 3, 31, 32, 400, 3000):
        base = random.integers(0, 1 << 63, size).astype(np.uint64)
        for changed in (0.0, 0.05, 0.1, 0.12, 0.5):
            other = random.integers(0, 1 << 63, int(size * changed)).astype(np.uint64)
            sets.append(np.unique(np.concatenate([base[len(other) :], other])))
    sketches = [jaccard_join.sketch(s) for s in sets]
    for low, high in ((0, 30), (0, 15), (20, 30)):
        real = {*zip(*(x.tolist() for x in jaccard_join.similar_within(sets[low:high], None, 80)))}
        kept = {*zip(*(x.tolist() for x in jaccard_join.maybe_similar_within(sketches[low:high], None, 80)))}
        assert real and real <= kept
    real = {*zip(*(x.tolist() for x in jaccard_join.similar_within(sets[20:22], sets[22:25], 80)))}
    kept = jaccard_join.maybe_similar_within(sketches[20:22], sketches[22:25], 80)
    assert real and real <= {*zip(*(x.tolist() for x in kept))}
    # Halves in common are not similar, and the sketches tell.
    assert (0, 4) not in {*zip(*(x.tolist() for x in jaccard_join.maybe_similar_within(sketches[20:25], None, 80)))}
