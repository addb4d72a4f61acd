"""Exact BM25 top-k search with an inverted index and block-max pruning.

Texts are dealt into shards of bounded size. A shard's index lists, for each
term and each block of neighbouring texts, the postings and the largest weight
among them. For a query, the block maxima of its terms add up to a bound on
any score in a block: the blocks with the highest bounds are scored first, and
blocks whose bound stays below the k-th best score so far are skipped. Term
statistics are those of all texts.

The index is written once to the shared folder, a row for each shard. A task
takes some of the queries and reads one shard after the other, so each query
is sent once, and what it has found so far prunes the shards that follow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.texts import U, map_batches, whole_text, word_hashes
from flowlens.session import shared_dir

K1, B = 1.2, 0.75
#: Words of a shard's texts; its index takes about 70 bytes for each while it is built.
SHARD_WORDS = 3_000_000
#: Queries for each task, and the terms of queries that a task holds at a time, at 16 bytes each.
TASK_QUERIES = 8_192
HELD_TERMS = 8_000_000
BLOCK_TEXTS = 64

#: Packed whole numbers; ``first`` is each term's first posting, then their number, and a posting is a text's number and a count.
INDEX = "ids binary, lengths binary, terms binary, first binary, texts binary, counts binary"
HITS = "query_id long, doc_id long, score double, rank int"


def term_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, term, count) of the distinct terms of each text, and each text's number of words."""
    words, firsts = word_hashes(texts)
    found = [np.unique(words[a:b], return_counts=True) for a, b in zip(firsts, firsts[1:])]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t, _ in found])
    terms, counts = (np.concatenate(x) for x in zip(*found))
    return owner, terms, counts.astype(np.int32), np.diff(firsts)


def _spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on, each in as few bytes as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // count}")


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the texts of each shard, which follow each other."""
    now, parts = None, []
    for batch in batches:
        shards = batch["shard"].to_numpy()
        cuts = [0, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1).tolist(), len(shards)]
        for low, high in zip(cuts, cuts[1:]):
            if low == high:
                continue
            if shards[low] != now and parts:
                yield from _shard_row(parts)
            now, rows = shards[low], batch.slice(low, high - low)
            parts.append((rows["doc_id"].to_numpy(), *term_counts(rows["text"].to_pylist())))
    if parts:
        yield from _shard_row(parts)


def _shard_row(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """The index of one shard; the list is emptied, to free its parts early."""
    begins = np.cumsum([0] + [len(p[0]) for p in parts], dtype=np.int32)
    owner = np.concatenate([p[1] + b for p, b in zip(parts, begins)])
    ids, terms, counts, lengths = (np.concatenate([p[i] for p in parts]) for i in (0, 2, 3, 4))
    parts.clear()
    if not len(terms):
        return
    rank = np.argsort(ids, kind="stable")  # equal scores: the smaller id first
    owner = np.argsort(rank).astype(np.int32)[owner]
    order = np.lexsort((owner, terms))
    terms, owner, counts = terms[order], owner[order], counts[order]
    first = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
    row = [ids[rank].tobytes(), lengths[rank].astype(np.int64).tobytes(), terms[first].tobytes()]
    row += [np.append(first, len(terms)).astype(np.int64).tobytes(), _packed(owner), _packed(counts)]
    yield pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in row], [c.split()[0] for c in INDEX.split(", ")])


def _shards(path: str, average: float) -> Iterator[Shard]:
    """All shards of a stored index, one at a time."""
    store, root = fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)
    files = sorted(f.path for f in store.get_file_info(fs.FileSelector(root)) if f.path.endswith(".parquet"))
    for name in files:
        with store.open_input_file(name) as file:
            for batch in pq.ParquetFile(file).iter_batches(1):
                yield Shard(batch.to_pylist()[0], average)


class Shard:
    """An inverted index of some texts, ready to be searched."""

    def __init__(self, row: dict[str, bytes], average: float):
        self.ids, lengths, first = (np.frombuffer(row[c], np.int64) for c in ("ids", "lengths", "first"))
        self.terms = np.frombuffer(row["terms"], U)
        first, size = first[:-1], int(first[-1])
        self.texts, counts = _unpacked(row["texts"], size).astype(np.int32), _unpacked(row["counts"], size)
        self.weights = counts * (K1 + 1) / (counts + (K1 * (1 - B + B * lengths / average))[self.texts])
        block = self.texts // BLOCK_TEXTS
        starts = np.append(True, block[1:] != block[:-1])
        starts[first] = True
        entry = np.flatnonzero(starts)
        self.low, self.high, self.block = entry, np.append(entry[1:], size), block[entry]
        self.most = np.maximum.reduceat(self.weights, entry)
        self.first = np.append(np.searchsorted(entry, first), len(entry))

    def search(self, terms: np.ndarray, idf: np.ndarray, k: int, floor: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best texts that score ``floor`` or more, best first.

        Texts without any of the terms are no hits.
        """
        at = np.searchsorted(self.terms, terms)
        known = self.terms[np.minimum(at, len(self.terms) - 1)] == terms
        at, idf = at[known], idf[known]
        low, high = self.first[at], self.first[at + 1]
        entries, value = _spread(low, high), np.repeat(idf, high - low)
        blocks = self.block[entries]
        bound = np.bincount(blocks, value * self.most[entries], len(self.ids) // BLOCK_TEXTS + 1)
        scores, todo = np.zeros(len(bound) * BLOCK_TEXTS), np.argsort(-bound)
        done, step = 0, max(2, 2 * k // BLOCK_TEXTS)
        while done < len(todo) and bound[todo[done]] > 0 and bound[todo[done]] * (1 + 1e-9) >= floor:
            chosen = np.zeros(len(bound), bool)
            chosen[todo[done : done + step]] = True
            mine = chosen[blocks]
            low, high = self.low[entries[mine]], self.high[entries[mine]]
            post = _spread(low, high)
            parts = np.repeat(value[mine], high - low) * self.weights[post]
            scores += np.bincount(self.texts[post], parts, len(scores))
            done, step = done + step, step * 4
            if k < len(scores):
                floor = max(floor, np.partition(scores, -k)[-k])
        best = np.flatnonzero((scores > 0) & (scores >= floor))
        best = best[np.lexsort((best, -scores[best]))][:k]
        return self.ids[best], scores[best]


def _answer(batches: Iterator[pa.RecordBatch], path: str, average: float, k: int) -> Iterator[pa.RecordBatch]:
    """Search the stored index for all queries of a task, as many at a time as it can hold."""
    held, size = [], 0
    for batch in batches:
        lists = batch["terms"]
        values, ends = lists.flatten(), np.cumsum(lists.value_lengths().to_numpy())
        terms, weights = values.field("term").to_numpy().view(U), values.field("weight").to_numpy()
        held += [(q, terms[a:b], weights[a:b]) for q, a, b in zip(batch["query_id"].to_pylist(), np.append(0, ends), ends)]
        size += len(terms)
        if size >= HELD_TERMS:
            yield from _hits(held, path, average, k)
            held, size = [], 0
    if held:
        yield from _hits(held, path, average, k)


def _hits(
    queries: list[tuple[int, np.ndarray, np.ndarray]], path: str, average: float, k: int
) -> Iterator[pa.RecordBatch]:
    best = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
    for shard in _shards(path, average):
        for i, (_, terms, weights) in enumerate(queries):
            ids, scores = best[i]
            more = shard.search(terms, weights, k, scores[-1] if len(scores) == k else 0.0)
            if len(more[0]):
                ids, scores = np.append(ids, more[0]), np.append(scores, more[1])
                order = np.lexsort((ids, -scores))[:k]
                best[i] = ids[order], scores[order]
    for (query, _, _), (ids, scores) in zip(queries, best):
        columns = [np.full(len(ids), query, np.int64), ids, scores, np.arange(1, len(ids) + 1, dtype=np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "doc_id", "score", "rank"])


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best texts of ``docs`` for every row of ``queries``: ``query_id, doc_id, score, rank``.

    Both have ``doc_id, text``, and the whole query text counts, each word as
    often as it occurs. Equal scores are ranked by ``doc_id``. Null, empty and
    blank texts are no hits and have none; rows with a null id are left out.
    Repeated rows are separate texts. Other columns are ignored.
    """
    columns = F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")
    texts = docs.where("doc_id is not null").select(*columns)
    asked = queries.where("doc_id is not null").select(*columns)

    def counted(batch: pa.RecordBatch) -> pa.Table:
        rows = zip(batch["terms"].to_pylist(), batch["first"].to_pylist())
        terms, n = zip(*((np.frombuffer(t, np.int64), np.diff(np.frombuffer(f, np.int64))) for t, f in rows))
        return pa.table([pa.array(np.concatenate(terms)), pa.array(np.concatenate(n))], ["term", "n"])

    def length(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = len(word_hashes(batch["text"].to_pylist())[0])
        return pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([words])], ["texts", "words"])

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        owner, terms, counts, _ = term_counts(batch["text"].to_pylist())
        columns = [batch["doc_id"].take(pa.array(owner)), pa.array(terms.view(np.int64)), pa.array(counts, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["query_id", "term", "times"])

    size, words = map_batches(texts, length, "texts long, words long").agg(F.sum("texts"), F.sum("words")).first()
    size, average = size or 0, max(1.0, (words or 0) / max(1, size or 0))

    shards = max(1, math.ceil((words or 0) / SHARD_WORDS))
    dealt = texts.select(F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"), "doc_id", "text")
    path = shared_dir(docs.sparkSession, "search-index")
    dealt.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(_index, INDEX).write.parquet(path)
    index = docs.sparkSession.read.schema(INDEX).parquet(path)

    terms = map_batches(asked, split, "query_id long, term long, times long")
    frequency = map_batches(index.select("terms", "first"), counted, "term long, n long")
    frequency = frequency.groupBy("term").agg(F.sum("n").alias("n"))
    idf = F.log(1 + (size - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = terms.join(frequency, "term").select("query_id", "term", (idf * F.col("times")).alias("weight"))
    weighted = weighted.groupBy("query_id").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))

    # Every task reads the whole index, shard by shard, so there are no more tasks than cores unless queries are many.
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(asked.count() / TASK_QUERIES))
    return weighted.repartition(tasks, "query_id").mapInArrow(lambda batches: _answer(batches, path, average, k), HITS)
