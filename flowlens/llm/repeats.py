"""Remove passages that occur more than once, wherever they start.

A passage is a string of ``length`` bytes. Sorting every suffix of a corpus
would bring its equal passages together, but also needs every suffix in the
shuffle. Here suffixes are compared by hashes only where they can match:

1. Each window of ``length`` bytes picks an anchor, the place in it with the
   smallest hash of the next ``length // 3`` bytes. Equal windows pick the same
   anchor, so windows whose anchor is unique are done with.
2. A run of windows with a common anchor is compared as one string, by a digest
   of all its bytes. Equal runs are repeats as a whole. Runs with only a common
   core are cut into shorter runs, and in the end into single windows: a search
   for the byte at which two texts part.

Every comparison is a count of equal digests after partial aggregation, so a
passage that half the corpus shares is never gathered in one place.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.texts import CHUNK, U, map_batches, mix, powers, whole_text, word_spans
from flowlens.session import shared_dir

#: Lengths into which runs of windows are cut, one after the other.
CUTS = (12, 1)

_RAW = mix(np.arange(256, dtype=U) + U(1000))
RUNS = "key long, anchor long, low long, high long, core long, whole binary"


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts with a common anchor: the anchor, its hash, first start, last start plus one."""
    core = max(1, length // 3)
    reach = length - core + 1
    out: list[tuple[np.ndarray, ...]] = []
    power, inverse = powers()
    step = CHUNK - length
    for first in range(0, len(text) - length + 1, step):
        data = np.frombuffer(text, np.uint8, min(len(text) - first, step + length - 1), first)
        sums = np.zeros(len(data) + 1, U)
        np.cumsum(_RAW[data] * power[: len(data)], out=sums[1:])
        hashes = mix((sums[core:] - sums[:-core]) * inverse[: len(data) - core + 1])
        # The low 20 bits hold the place, so that the leftmost of equal hashes is the smallest.
        low = (hashes & ~U(0xFFFFF)) | np.arange(len(hashes), dtype=U)
        width = 1
        while 2 * width <= reach:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < reach:
            low = np.minimum(low[: len(low) - (reach - width)], low[reach - width :])
        at = (low & U(0xFFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        ends = np.append(starts[1:], len(at))
        out.append((at[starts] + first, hashes[at[starts]].view(np.int64), starts + first, ends + first))
    if not out:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(x) for x in zip(*out))


def _digest(data: bytes, size: int) -> bytes:
    return blake2b(data, digest_size=size).digest()


def merge_runs(runs: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Sorted spans of bytes covered by windows that start within the runs; touching spans are one."""
    out: list[list[int]] = []
    for low, high in sorted(runs):
        if out and low <= out[-1][1]:
            out[-1][1] = max(out[-1][1], high - 1 + length)
        else:
            out.append([low, high - 1 + length])
    return [(a, b) for a, b in out]


def _short_passages(length: int, words: int):
    """A batch function: each run of ``words`` words that has fewer than ``length`` bytes, as the digest of its bytes."""

    def run(batch: pa.RecordBatch) -> pa.Table | None:
        texts, keys = batch["text"].to_pylist(), batch["key"].to_numpy()
        _, starts, ends, firsts = word_spans(texts)
        if len(starts) < words:
            return None
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        low, high = starts[: len(starts) - words + 1], ends[words - 1 :]
        owner = np.searchsorted(firsts, np.arange(len(low)), side="right") - 1
        at = np.flatnonzero((high - low < length) & (high <= begins[owner + 1]))
        owner = owner[at]
        low, high = low[at] - begins[owner], high[at] - begins[owner]
        whole = [_digest(texts[k][a:b], 16) for k, a, b in zip(owner.tolist(), low.tolist(), high.tolist())]
        # As a run of windows of ``length`` bytes, of which the last ends with the passage.
        columns = [pa.array(keys[owner]), pa.array(low), pa.array(high - length + 1), pa.array(whole, pa.binary())]
        return pa.table(columns, ["key", "low", "high", "whole"])

    return run


def remove_repeats(docs: DataFrame, length: int = 400, carry: bool = False, words: int | None = None) -> DataFrame:
    """Cut every byte that a repeated passage of ``length`` bytes covers, at all of its places.

    With ``words``, a repeated passage of so many words is cut even if it has fewer bytes.
    Passages may overlap and may repeat within one text, but do not cross
    texts, and they are judged on the texts as given. Returns ``doc_id, kept``
    (the remaining UTF-8 bytes), ``n_bytes, n_removed`` and ``spans`` (the
    removed byte ranges, as ``array<struct<low, high>>``) for each row. A null
    or empty text keeps nothing and loses nothing. A repeated row repeats its
    text, so it loses all of it if that is long enough. Null ids are kept.
    ``carry`` adds ``others``, a struct of the row's columns but ``text``;
    otherwise these are ignored.
    """
    spark = docs.sparkSession
    others = [F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("others")] if carry else []
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"), *others)
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    folder = shared_dir(spark, "repeated-passages")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def find(batch: pa.RecordBatch) -> pa.Table | None:
        out = []
        for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist(), strict=True):
            anchor, core, low, high = anchors(text, length)
            out.append((np.full(len(anchor), key), anchor, core, low, high))
        columns = [np.concatenate(c) for c in zip(*out)]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["key", "anchor", "core", "low", "high"])

    long_texts = texts.where(F.length("text") >= length).select("key", "text")
    found = saved(map_batches(long_texts, find, "key long, anchor long, core long, low long, high long"), "anchors")
    # Saved, so that the join shuffles both sides itself and can split a very frequent core.
    common = saved(found.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "common")
    runs = found.join(common, "core").groupBy("key").agg(F.collect_list(F.struct("anchor", "low", "high")).alias("runs"))
    open_texts = saved(long_texts.join(runs, "key"), "texts")

    repeats, cut = [], 0
    runs = open_texts
    for level, cut in enumerate((0, *CUTS)):
        rows = saved(map_batches(runs, _cut_runs(length, cut), RUNS), f"runs-{level}")
        one = F.min(F.struct("key", "anchor", "low", "high")).alias("one")
        equal = saved(rows.groupBy("core", "whole").agg(F.count("*").alias("n"), one), f"equal-{level}")
        again = equal.where("n > 1").select("core", "whole")
        repeats.append(rows.join(again, ["core", "whole"], "left_semi").select("key", "low", "high"))
        if cut != 1:
            # Unequal runs with a common core part somewhere. Of equal runs, one is enough to compare with.
            parted = equal.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
            parted = saved(parted, f"parted-{level}")
            chosen = equal.join(parted, "core").select("one.*")
            chosen = chosen.groupBy("key").agg(F.collect_set(F.struct("anchor", "low", "high")).alias("runs"))
            runs = open_texts.select("key", "text").dropDuplicates(["key"]).join(chosen, "key")

    if words:
        short = map_batches(texts.select("key", "text"), _short_passages(length, words), "key long, low long, high long, whole binary")
        short = saved(short, "short")
        again = saved(short.groupBy("whole").agg(F.count("*").alias("n")).where("n > 1").select("whole"), "short-again")
        repeats.append(short.join(again, "whole", "left_semi").select("key", "low", "high"))

    spans = repeats[0]
    for more in repeats[1:]:
        spans = spans.union(more)
    spans = spans.groupBy("key").agg(F.collect_set(F.struct("low", "high")).alias("runs"))

    @F.arrow_udf("struct<kept:binary,spans:array<struct<low:long,high:long>>>")
    def cut_out(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept, removed = [], []
        for text, found in zip(texts.to_pylist(), runs.to_pylist(), strict=True):
            spans = merge_runs([(r["low"], r["high"]) for r in found or ()], length)
            edges = [0, *(x for span in spans for x in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[0::2], edges[1::2])))
            removed.append([{"low": a, "high": b} for a, b in spans])
        span = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, span)], ["kept", "spans"])

    n_bytes = F.length("text").cast("long")
    # A filter on the result would otherwise be pushed below the cut, with a second cut of its own.
    out = texts.join(spans, "key", "left").withColumn("cut", cut_out.asNondeterministic()("text", "runs"))
    return out.select(
        "doc_id",
        "cut.kept",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("cut.kept")).alias("n_removed"),
        "cut.spans",
        *(["others"] if carry else []),
    )


def _cut_runs(length: int, cut: int):
    """A batch function: runs of windows, cut at multiples of ``cut`` from their anchor (0: not cut)."""

    def run(batch: pa.RecordBatch) -> pa.Table | None:
        out: tuple[list, ...] = ([], [], [], [], [], [])
        for key, text, runs in zip(*(batch[c].to_pylist() for c in ("key", "text", "runs")), strict=True):
            for r in runs:
                anchor, low, high = r["anchor"], r["low"], r["high"]
                while low < high:
                    # The core is what all windows of a cell share, also those that another text's run lacks.
                    cell = low - (low - anchor) % cut if cut else anchor
                    end = min(high, cell + cut) if cut else high
                    whole = text[low : end - 1 + length]
                    if cut == 1:
                        core = 0
                    else:
                        common = text[cell + cut - 1 : cell + length] if cut else text[anchor : anchor + length // 3]
                        core = int.from_bytes(_digest(common, 8), "little", signed=True)
                    place = (low - anchor).to_bytes(8, "little", signed=True) if cut != 1 else b""
                    for column, value in zip(out, (key, anchor, low, end, core, _digest(place + whole, 16))):
                        column.append(value)
                    low = end
        types = [pa.int64()] * 5 + [pa.binary()]
        names = ["key", "anchor", "low", "high", "core", "whole"]
        return pa.table([pa.array(c, t) for c, t in zip(out, types)], names) if out[0] else None

    return run

