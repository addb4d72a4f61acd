"""Group documents whose word n-gram sets are similar, by PartEnum signatures.

Sets of nearly equal size that are similar differ in at most ``k`` elements.
The hashed feature domain is dealt into groups of three parts, more groups than
``k`` differences can each hit twice, and for each group every two of its three
parts give one signature. So some group has at most one part that differs, and
the other two parts are a signature that both sets share. Sizes fall into
bands, each with its own ``k``; a set also signs in the band of its largest
possible partner.

Documents that share a signature form families. Only within a family are the
sets compared exactly, in blocks of bounded size. Texts that have a passage in
common can join into a very large family by chance, so such a family is first
narrowed by sketches: one bit for each cell of the feature domain says whether
the set has an odd number of elements there. Two sets differ in at least as many
elements as their sketches differ in bits, so no similar pair is lost.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.components import components, roots_within
from flowlens.llm.texts import U, map_batches, mix, shingle_hashes, whole_text, word_hashes
from flowlens.session import shared_dir

#: Weight of a block of a family, a set counting as its shingles and ``SET_WEIGHT`` more; two blocks are compared at a time.
BLOCK_WEIGHT = 2_000_000
SET_WEIGHT = 500
#: Shingles that weigh as much in a sketch as one does in a set.
SKETCHED = 16
#: Sets that share a feature, up to which their pairs are counted one by one; for others a matrix product is faster.
FEW = 48
#: Rows of a comparison's matrices that are worked out at a time.
STRIP = 256

_SIZES = [1]
while _SIZES[-1] < 1 << 40:
    _SIZES.append(max(_SIZES[-1] + 1, int(_SIZES[-1] * 1.4)))


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted distinct hashed shingles of each text."""
    hashes, firsts = word_hashes(texts)
    return [np.unique(shingle_hashes(hashes[a:b], words)) for a, b in zip(firsts, firsts[1:])]


def set_id(shingles: np.ndarray) -> np.int64:
    """A number that sets share only if they are equal."""
    return mix(np.array([mix(shingles).sum(dtype=U) + U(len(shingles))], U)).view(np.int64)[0]


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set: unequal sets with ``100 * intersection >= percent * union`` share at least one.

    A signature of no elements says nothing, so there are some groups to
    spare; a set with more empty signatures than that is dealt out again by
    another hash, until it has fewer. Two sets then share a signature of the
    first deal that is the last for either.
    """
    n, found = len(shingles), []
    own, highest = np.searchsorted(_SIZES, [n, 100 * n // percent])
    for band in range(own, highest + 1) if n else ():
        k = 2 * _SIZES[band] * (100 - percent) // (100 + percent)
        if not k:
            continue  # only equal sets are similar here, and these have the same number already
        least = k // 2 + 1
        smallest = percent / 100 * (_SIZES[band - 1] + 1)
        empty = min(0.5, 3 * math.exp(-2 / 3 * smallest / least))
        spare = int(1.5 * least * empty / (1 - empty)) + (least >= 8)
        groups = least + spare
        for deal in itertools.count():
            seed = mix(np.array([band * 1_000_003 + deal], U))[0]
            dealt = mix(shingles ^ seed)
            cell = ((dealt >> U(32)) * U(3 * groups) >> U(32)).view(np.int64)
            counts = np.bincount(cell, minlength=3 * groups)
            sums = np.zeros(3 * groups, U)
            np.add.at(sums, cell, dealt)
            sums, counts = sums.reshape(-1, 3), counts.reshape(-1, 3)
            left = counts.sum(axis=1, keepdims=True) - counts
            values = mix(sums.sum(axis=1, keepdims=True, dtype=U) - sums + seed)
            values = mix(values + np.arange(3 * groups, dtype=U).reshape(-1, 3))
            found.append(values[left > 0])
            if (left == 0).any(axis=1).sum() <= spare:
                break
    return np.concatenate(found) if found else np.zeros(0, U)


def similar_within(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> tuple[np.ndarray, ...]:
    """Index pairs of similar sets: of ``left`` with ``right``, or among ``left`` if that is None."""
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets])
    _, features, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets), dtype=np.int32), sizes), seen > 1
    number = np.cumsum(shared, dtype=np.int32) - np.int32(1)
    keep = shared[features]
    owner, features = owner[keep], number[features[keep]]
    order = np.argsort(features, kind="stable")
    owner, features = owner[order], features[order]
    split = len(left) if right is not None else len(sets)
    second = 0 if right is None else split
    common = np.zeros((split, len(sets) - second), np.float32)

    each = np.bincount(features)[features] if len(features) else features
    few_owner, few = owner[each <= FEW], features[each <= FEW]
    for gap in range(1, FEW):
        at = np.flatnonzero(few[gap:] == few[:-gap])
        if not len(at):
            break
        i, j = few_owner[at], few_owner[at + gap]  # owners ascend within a feature
        inside = (i < split) & (j >= second)
        cells = i[inside].astype(np.int64) * common.shape[1] + j[inside] - second
        where, times = np.unique(cells, return_counts=True)
        common.ravel()[where] += times

    owner, features = owner[each > FEW], features[each > FEW]
    _, features = np.unique(features, return_inverse=True)
    step = max(64, 8_000_000 // len(sets))
    for first in range(0, int(features.max(initial=-1)) + 1, step):
        a, b = np.searchsorted(features, [first, first + step])
        has = np.zeros((len(sets), step), np.float32)
        has[owner[a:b], features[a:b] - first] = 1
        for row in range(0, split, STRIP):
            common[row : row + STRIP] += has[row : min(row + STRIP, split)] @ has[second:].T

    def similar(row: int) -> np.ndarray:
        both = common[row : row + STRIP]
        either = sizes[row : row + len(both), None] + sizes[None, second:] - both
        return 100 * both >= percent * either

    return _pairs(similar, split, second)


def _pairs(matches: Callable[[int], np.ndarray], rows: int, second: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the matches of all strips of rows with the sets from ``second`` on, each pair once."""
    found = [np.nonzero(matches(row)) for row in range(0, rows, STRIP)]
    i = np.concatenate([i + STRIP * n for n, (i, _) in enumerate(found)])
    j = np.concatenate([j for _, j in found]) + second
    return i[i < j], j[i < j]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The size of a set, then a bit for each cell of the feature domain: whether it has an odd number of elements.

    There are at least two cells for each element, and their number is a power of two.
    """
    cells = 64 << (len(shingles) // 32).bit_length()
    odd = np.bincount((shingles % U(cells)).astype(np.int64), minlength=cells) & 1
    return np.append(U(len(shingles)), np.packbits(odd.astype(bool)).view(U))


def maybe_similar_within(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> tuple[np.ndarray, ...]:
    """Like ``similar_within`` for sketches: all pairs of similar sets, and few others."""
    both = left + (right or [])
    split, second = len(left), 0 if right is None else len(left)
    sizes, words = np.array([s[0] for s in both], np.float32), min(map(len, both)) - 1

    def folded(bits: np.ndarray) -> np.ndarray:
        while len(bits) > words:
            bits = bits[: len(bits) // 2] ^ bits[len(bits) // 2 :]
        return bits

    bits = np.stack([folded(s[1:]) for s in both])
    ones = np.zeros(len(both), np.float32)
    common = np.zeros((split, len(both) - second), np.float32)
    for first in range(0, words, 16):
        part = np.ascontiguousarray(bits[:, first : first + 16]).view(np.uint8)
        part = np.unpackbits(part, axis=1).astype(np.float32)
        ones += part.sum(axis=1)
        for row in range(0, split, STRIP):
            common[row : row + STRIP] += part[row : min(row + STRIP, split)] @ part[second:].T
    # Ones beyond the largest difference of similar sets, and a little more for rounding.
    ones -= sizes * np.float32((100 - percent) / (100 + percent) * 1.0001)

    def near(row: int) -> np.ndarray:
        shared = common[row : row + STRIP]
        return ones[row : row + len(shared), None] + ones[None, second:] - 2 * shared <= 0.01

    return _pairs(near, split, second)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` of different nodes next to each other in rows sorted by signature."""
    last = [np.zeros(0, np.int64)] * 2
    for batch in batches:
        signature, node = (np.append(end, batch[c].to_numpy()) for end, c in zip(last, ("signature", "node")))
        same = (signature[1:] == signature[:-1]) & (node[1:] != node[:-1])
        a, b = node[1:][same], node[:-1][same]
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        last = [signature[-1:], node[-1:]]


def group_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are connected by similarity of their word shingles.

    Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their
    sets of distinct ``words``-word shingles; a text with fewer words is one
    shingle. Returns ``doc_id, n_shingles, component_id`` for each row, where
    the component is the smallest ``doc_id`` reachable by links. A null or
    blank text has no shingles and is alone. A row with a null ``doc_id`` has a
    null component and links with nothing. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))

    def sizes(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"].to_pylist(), words)
        nodes = [set_id(s) if len(s) else None for s in sets]
        counts = pa.array([len(s) for s in sets], pa.int64())
        return pa.RecordBatch.from_arrays([batch["doc_id"], counts, pa.array(nodes, pa.int64())], ["doc_id", "n", "node"])

    def signed(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        sets = {set_id(s): s for s in shingle_sets(batch["text"].to_pylist(), words) if len(s)}
        found = {node: signatures(s, percent) for node, s in sets.items()}
        if not found:
            return None
        nodes = np.repeat(np.fromiter(found, np.int64, len(found)), [len(v) for v in found.values()])
        values = np.concatenate(list(found.values())).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(values), pa.array(nodes)], ["signature", "node"])

    path = shared_dir(spark, "shingle-sets")
    map_batches(texts, sizes, "doc_id long, n long, node long").write.parquet(path)
    known = spark.read.parquet(path)

    # Copies of a text in one batch sign once. Sorted by signature, each node is linked with the one before it.
    signs = map_batches(texts.where("doc_id is not null"), signed, "signature long, node long")
    signs = signs.repartition("signature").sortWithinPartitions("signature")
    pairs = signs.mapInArrow(_neighbours, "a long, b long")
    families = components(pairs)

    first_doc = known.where("node is not null and doc_id is not null").groupBy("node")
    first_doc = first_doc.agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n"))
    members = first_doc.join(families, "node").select("doc_id", "node", "n", F.col("component").alias("family"))
    weight = F.sum(F.col("n") + SET_WEIGHT)
    large = members.groupBy("family").agg((weight > BLOCK_WEIGHT).alias("large"))
    members = members.join(large, "family").checkpoint()
    narrowed = components(_links(texts, members.where("large"), words, percent, sketches=True))
    narrowed = members.where("large").drop("family").join(narrowed.withColumnRenamed("component", "family"), "node")
    links = _links(texts, members.where("not large").unionByName(narrowed), words, percent)
    linked = components(links)
    lowest = linked.join(first_doc, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    # Nodes without links keep their own first document.
    named = first_doc.join(linked.join(lowest, "component").select("node", "component_id"), "node", "left")
    named = named.select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    return known.join(named, "node", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def _links(texts: DataFrame, members: DataFrame, words: int, percent: int, sketches: bool = False) -> DataFrame:
    """A spanning forest of the links in each pair of blocks of each family: ``a, b``.

    With ``sketches``, these are the links that the sets' sketches leave possible.
    """
    similar = maybe_similar_within if sketches else similar_within
    # Similar sets are at most one class of size apart, so a large family is compared class by class:
    # each part has the sets of one class and of the next smaller one.
    weight = F.sum(F.col("n") / (SKETCHED if sketches else 1) + SET_WEIGHT)
    large = members.groupBy("family").agg((weight > BLOCK_WEIGHT).alias("large"))
    size_class = F.floor(F.log("n") / math.log(100 / percent + 1e-9)) if percent < 100 else F.col("n")
    parts = F.when(F.col("large"), F.array(size_class, size_class + 1)).otherwise(F.array(F.lit(-1).cast("long")))
    members = members.drop("large").join(large, "family").withColumn("part", F.explode(parts))
    blocks = members.groupBy("family", "part").agg(F.ceil(weight / BLOCK_WEIGHT).alias("blocks"))
    places = members.join(blocks, ["family", "part"]).groupBy("doc_id", "node")
    places = places.agg(F.collect_list(F.struct("family", "part", "blocks")).alias("places"))

    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = shingle_sets(batch["text"].to_pylist(), words)
        shingles = pa.array([(sketch(s) if sketches else s).tobytes() for s in found], pa.binary())
        return pa.RecordBatch.from_arrays([batch["node"], batch["places"], shingles], ["node", "places", "shingles"])

    def compare(batch: pa.RecordBatch) -> pa.Table | None:
        out = []
        for row in batch.to_pylist():
            i = row["i"]
            rows = sorted(row["rows"], key=lambda r: r["block"] != i)
            found = [np.frombuffer(r["shingles"], U) for r in rows]
            split = sum(r["block"] == i for r in rows)
            if row["i"] == row["j"]:
                a, b = similar(found, None, percent)
            elif 0 < split < len(rows):
                a, b = similar(found[:split], found[split:], percent)
            else:
                continue
            nodes = np.array([r["node"] for r in rows])
            roots = roots_within(len(rows), a, b)
            hung = roots != np.arange(len(rows))
            out.append(pa.table({"a": nodes[hung], "b": nodes[roots[hung]]}))
        return pa.concat_tables(out) if out else None

    chosen = texts.join(places, "doc_id").select("node", "places", "text")
    place = "places array<struct<family:long,part:long,blocks:long>>"
    placed = map_batches(chosen, sets, f"node long, {place}, shingles binary")
    placed = placed.select("node", "shingles", F.inline("places"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tiles = placed.select("*", other.alias("other")).groupBy(
        "family", "part", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )
    tiles = tiles.agg(F.collect_list(F.struct("node", "block", "shingles")).alias("rows"))
    return map_batches(tiles.where(F.size("rows") > 1), compare, "a long, b long")
