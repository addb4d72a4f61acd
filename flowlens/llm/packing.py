"""Pack documents into training sequences by power-of-two decomposition.

A document of ``n`` ids is cut into full-length sequences and then into one
piece for each set bit of the rest, longest first. Every piece is a sequence
of its own: no sequence crosses documents, none is padded, and sequences of
equal length form the buckets that a training job draws its batches from.
The cut needs nothing but the document's length, so packing is one map over
the documents without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.texts import map_batches, whole_text
from flowlens.llm.token_ids import encoder

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


def cut(n: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of each piece of ``n`` ids; every length is a power of two up to ``longest``."""
    out = [(at, longest) for at in range(0, n - n % longest, longest)]
    at, size = n - n % longest, longest
    while size := size >> 1:
        if n & size:
            out.append((at, size))
            at += size
    return out


def pack(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 4096) -> DataFrame:
    """One row per sequence: its document, place there, ids and length bucket.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can
    read, ``end_id`` closes each document, and ``longest`` is a power of two.
    Returns ``doc_id, start, length, ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens, sequence_id`` and ``offset`` (always 0, since a
    sequence holds one piece). A null or empty text has only the end id. Rows
    that repeat, or have a null id, are packed like any others, and other
    columns of ``docs`` are ignored. Sequence ids are unique and repeat when
    the same files are read again.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        rows, starts, lengths, ids, totals = [], [], [], [], []
        for k, text in enumerate(batch["text"].to_pylist()):
            whole = encode(text) + end
            n = len(whole) // 4
            for start, length in cut(n, longest):
                rows.append(k)
                starts.append(start)
                lengths.append(length)
                ids.append(whole[4 * start : 4 * (start + length)])
                totals.append(n)
        return pa.RecordBatch.from_arrays(
            [
                batch["doc_id"].take(pa.array(rows, pa.int64())),
                pa.array(starts, pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.array(ids, pa.binary()),
                pa.array(totals, pa.int64()),
            ],
            ["doc_id", "start", "length", "ids", "doc_tokens"],
        )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return map_batches(texts, pieces, SCHEMA).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
