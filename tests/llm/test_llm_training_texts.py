"""Fill-in-the-middle examples, document fingerprints and repaired conversations against plain versions."""

import hashlib
import heapq
import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from flowlens.llm import dialogues, fill_middle, fingerprints

MARKS = ("<P>", "<S>", "<M>")


def _plain_example(doc_id, text, seed):
    """Lines found by a regular expression, joined again as the form says."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in MARKS):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_middle_equals_a_plain_version(spark):
    lines = "\n".join(f"line {i} über {i * i}" for i in range(60_000))
    texts = [None, "", "\n", "\n\n\n", "one", "one\n", "a<P>b", "<", "<S\n>", "x" * 9000 + "<M>" + "y" * 9000, lines, lines]
    texts += [f"día {i}\n<<S\n>\n" + "ab\n" * (i % 40) + lines[: 37 * i] for i in range(80)]
    texts += ["z" * (fill_middle.LONGEST * 3 - cut) + "<S>" for cut in range(4)]
    rows = [(i, text, "other") for i, text in enumerate(texts)] + [(None, "a\nb\nc", "other"), (4, "one", "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = fill_middle.fill_middle(docs, seed=7).withColumn("restored", fill_middle.restored())
    got = sorted(((r.doc_id is None, r.doc_id or 0), (r.n, r.form, r.prefix_chars, r.middle_chars, r.output.decode()), r.restored) for r in made.collect())
    want = sorted(((i is None, i or 0), _plain_example(i, text, 7), text or "") for i, text, _ in rows)
    assert got == want
    assert {row[1][1] for row in got} == {"plain", "psm", "spm"}


def test_fill_middle_of_no_rows_and_of_a_share(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\n").alias("text"))
    assert fill_middle.fill_middle(docs.limit(0), seed=1).count() == 0
    assert 800 < fill_middle.fill_middle(docs, seed=1, share=50).where("form <> 'plain'").count() < 1200
    assert {r.form for r in fill_middle.fill_middle(docs, seed=1, suffix_first=0).collect()} == {"psm"}


# The conversations below are made up for these tests, faults included.
def _plain_repair(turns):
    """Faults of a conversation's turns, and the cheapest edits by trying all in order of cost and initials."""
    turns = sorted(((t is not None, t or 0, r or " ", " " if x is None else x) for t, r, x in turns))
    seen, faults = set(), []
    for _, _, role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    numbers = [t for known, t, _, _ in turns if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in pairwise(turns))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, lines = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, "\n".join(lines))
        if (i, roles, cost, audit) in done:
            continue
        done.add((i, roles, cost, audit))
        new = "assistant" if roles[-1:] == "u" else "user"
        heapq.heappush(heap, (cost + 5, audit + "I", i, roles + new[0], (*lines, new + ":")))
        if i < len(turns):
            role, text = turns[i][2:]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles, lines))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 if faults[i] else 0
                heapq.heappush(heap, (cost + 1 + more, audit + "R", i + 1, roles + new[0], (*lines, f"{new}:{text}")))
                if role[0] == new[0] or (role[0] == "s" and not roles):
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, roles + role[0], (*lines, f"{role}:{text}")))


ROLES, TEXTS = ("user", "assistant", "user", "assistant", "system", None), ("Yes.", "No!", "And", "", None, "Why? ", "So.\n")


def test_repaired_conversations_equal_a_search_of_all_edits(spark):
    conversations = {}
    for c in range(150):
        pick = hashlib.sha256(str(c).encode()).digest()
        conversations[c] = [
            (None if pick[i] % 9 == 0 else i + pick[i] % 2, ROLES[pick[i + 10] % 6], TEXTS[pick[i + 20] % 7] if pick[i] % 3 else f"Turn {i}.")
            for i in range(pick[30] % 7 + 1)
        ]
    conversations[None] = [(1, "user", "Hello."), (2, "assistant", "Hello?")]
    rows = [(c, *turn, 1) for c, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copy int")
    got = {r.conv_id: (*r[1:-1], r.repaired.decode()) for r in dialogues.repair(turns).collect()}
    assert got == {c: _plain_repair(turns) for c, turns in conversations.items()}
    digests = {r.conv_id: r.repaired.decode() for r in dialogues.repair(turns, digest=True).collect()}
    assert digests == {c: hashlib.sha256(row[-1].encode()).hexdigest() for c, row in got.items()}
    assert dialogues.repair(turns.limit(0)).count() == 0


def test_a_very_long_conversation_is_repaired_in_order(spark):
    turns = spark.range(1, 30_001).select(
        F.lit(5).alias("conv_id"),
        F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 1, "user").otherwise("assistant").alias("role"),
        F.when(F.col("id") % 1000 == 0, "").otherwise(F.concat(F.lit("Turn "), "id", F.lit("."))).alias("text"),
    )
    row = dialogues.repair(turns).first()
    lines = row.repaired.decode().split("\n")
    assert (row.blank, row.gaps, row.illegal) == (30, 0, 0)
    assert len(row.audit) == 30_000 and len(lines) == 30_000 - row.audit.count("D")
    assert [line.split(":")[0] for line in lines] == ["user", "assistant"] * (len(lines) // 2)


def _fingerprints(spark, texts, known):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(docs, known, "doc_id").collect()}


def _likeness(spark, pairs):
    rows = spark.createDataFrame(pairs, "a string, b string")
    return [r[0] for r in rows.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]


def test_lexicon_holds_the_words_within_the_band(spark):
    texts = [f"Common word{i} half{i % 2} TENTH{i % 10}, tenth{i % 10}" for i in range(100)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.term for r in fingerprints.lexicon(docs, idf=(0.5, 3.0)).collect()}
    want = [f"half{i}" for i in range(2)] + [f"tenth{i}" for i in range(10)]
    hashed = spark.createDataFrame([(w,) for w in want], "w string").select(F.xxhash64("w")).collect()
    assert got == {r[0] for r in hashed}


@pytest.mark.parametrize("length", [12, 300, 20_000])
def test_likeness_falls_with_the_share_of_replaced_words(spark, length):
    words = [f"w{i}" for i in range(2 * length)]
    docs = spark.createDataFrame([(" ".join(words),)] * 2, "text string")
    known = fingerprints.lexicon(docs, idf=(0.0, 1.0))
    whole = " ".join(words[:length])
    edits = [words[:length][::-1], words[length // 20 : length], words[length // 2 : length + length // 2], words[length:]]
    prints = _fingerprints(spark, [whole, whole.upper(), *map(" ".join, edits)], known)
    assert prints[0] == prints[1] == prints[2]  # neither case nor order counts
    same, few, half, none = _likeness(spark, [(prints[0], prints[i]) for i in range(2, 6)])
    assert same == 1 and none == 0 and few > half > 0


def test_fingerprints_of_odd_texts(spark):
    docs = spark.createDataFrame([("a b c",)], "text string")
    known = fingerprints.lexicon(docs, idf=(0.0, 1.0))
    prints = _fingerprints(spark, [None, "", "...", "unknown", "a", "a", "unknown"], known)
    assert prints[0] == prints[1] and prints[4] == prints[5] and prints[3] == prints[6]
    assert len({prints[i] for i in (0, 2, 3, 4)}) == 4
    assert _likeness(spark, [(prints[0], prints[1]), (prints[0], prints[3]), (prints[3], prints[4])]) == [1, 0, 0]
    nothing = fingerprints.lexicon(docs.limit(0))
    assert nothing.count() == 0 and len(_fingerprints(spark, ["a"], nothing)) == 1


@pytest.mark.parametrize("task_links", [0, 500_000])
def test_components_of_a_busy_node_and_of_chains(spark, monkeypatch, task_links):
    from flowlens.llm import components

    monkeypatch.setattr(components, "TASK_LINKS", task_links or 1)
    star = [(7, n) for n in range(100, 3100)]
    chains = [(10_000 + n, 10_001 + n) for n in range(60) if n % 20 != 19]
    links = spark.createDataFrame([*star, *chains, (5, 5), (None, 3)], "a long, b long")
    want = {7: 7} | {n: 7 for _, n in star} | {10_000 + n: 10_000 + n // 20 * 20 for n in range(60)}
    assert {r.node: r.component for r in components.components(links).collect()} == want
