"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: two neighbours join into the encoding of their joined
bytes. A long piece is halved, the halves are encoded, and the join encodes a
window of tokens around the seam anew. The window grows until its outer tokens
provably stand: a token sequence is the encoding of its bytes if and only if
every two neighbours in it are the encoding of theirs, because the first merge
across a token boundary would also occur when only those two are encoded.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.texts import map_batches, whole_text

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes that are merged directly; longer pieces are halved.
LEAF = 64
#: Above every rank.
NEVER = 1 << 62
#: Bytes that a worker's encoded pieces may take before it starts anew.
REMEMBERED = 128 << 20
#: About what the dictionary and the two objects take for each piece, beside their content.
OVERHEAD = 200

SCHEMA = "doc_id long, ids binary, n_tokens long"


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteEncoder(dict):
    """Maps a piece of text to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        import regex

        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(PATTERN).findall
        self.stands = lru_cache(1 << 16)(lambda a, b: self.merge(a + b) == [a, b])
        self.size = 0

    def merge(self, piece: bytes) -> list[bytes]:
        """Join the neighbours of lowest rank, leftmost first, until none can be joined."""
        if len(piece) > 4 * LEAF:
            return self.merge_long(piece)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        rank = self.ranks.get
        nexts = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while nexts and (best := min(nexts)) != NEVER:
            i = nexts.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del nexts[i]
            if i < len(nexts):
                nexts[i] = rank(parts[i] + parts[i + 1], NEVER)
            if i:
                nexts[i - 1] = rank(parts[i - 1] + parts[i], NEVER)
        return parts

    def merge_long(self, piece: bytes) -> list[bytes]:
        """The same with a heap of possible joins, for windows that had to grow over repetitive bytes."""
        n = len(piece)
        ends, after, before = list(range(1, n + 1)), list(range(1, n + 1)), list(range(-1, n - 1))

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n and (rank := self.ranks.get(piece[i : ends[after[i]]])) is not None:
                heappush(heap, (rank, i, ends[after[i]]))

        heap: list[tuple[int, int, int]] = []
        for i in range(n):
            offer(i)
        while heap:
            _, i, end = heappop(heap)
            if ends[i] is None or after[i] >= n or ends[after[i]] != end:
                continue  # one of the two has been joined with another since
            gone = after[i]
            ends[i], after[i], ends[gone] = end, after[gone], None
            if after[i] < n:
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return [piece[i:end] for i, end in enumerate(ends) if end is not None]

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of two neighbours' joined bytes."""
        reach = 1
        while True:
            a, b = max(0, len(left) - reach), min(len(right), reach)
            window = self.merge(b"".join(left[a:] + right[:b]))
            if (a == 0 or self.stands(left[a - 1], window[0])) and (
                b == len(right) or self.stands(window[-1], right[b])
            ):
                return left[:a] + window + right[b:]
            reach *= 2

    def reduce(self, piece: bytes) -> list[bytes]:
        """Encode halves and join them."""
        if len(piece) <= LEAF:
            return self.merge(piece)
        middle = len(piece) // 2
        return self.join(self.reduce(piece[:middle]), self.reduce(piece[middle:]))

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        tokens = [data] if data in self.ranks else self.reduce(data)
        out = np.array([self.ranks[t] for t in tokens], "<u4").tobytes()
        self.size += len(data) + len(out) + OVERHEAD
        if self.size > REMEMBERED:
            self.clear()
            self.size = len(data) + len(out) + OVERHEAD
        self[piece] = out
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; each match of the split pattern is encoded separately."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_encoders: dict[str, ByteEncoder] = {}


def _share(docs: DataFrame, ranks: dict[bytes, int]) -> Callable[[], ByteEncoder]:
    """Broadcast a vocabulary; the result gives a worker's encoder for it.

    A worker keeps its last encoder between tasks and queries, by a digest of the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    name = sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    def encoder() -> ByteEncoder:
        if name not in _encoders:
            _encoders.clear()
            _encoders[name] = ByteEncoder(shared.value)
        return _encoders[name]

    return encoder


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per document: ``doc_id, ids`` (little-endian unsigned 32-bit integers), ``n_tokens``.

    A null or empty text has no ids; bytes that are not UTF-8 count as U+FFFD.
    Repeated rows and null ids are kept, other columns ignored. The vocabulary
    is broadcast: its size is fixed by its file.
    """
    encoder = _share(docs, ranks)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        one = encoder().encode
        ids = [one(text.decode("utf-8", "replace")) for text in batch["text"].to_pylist()]
        counts = pa.array([len(i) // 4 for i in ids], pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(ids, pa.binary()), counts], ["doc_id", "ids", "n_tokens"]
        )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return map_batches(texts, run, SCHEMA)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for, to the columns of :func:`encode`."""
    encoder = _share(encoded, ranks)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        one = encoder().decode
        data = pa.array([one(ids) for ids in batch["ids"].to_pylist()], pa.binary())
        return pa.RecordBatch.from_arrays([*batch.columns, data], [*batch.schema.names, "decoded"])

    return map_batches(encoded.select("doc_id", "ids", "n_tokens"), run, SCHEMA + ", decoded binary")
