"""Token ids in files of fixed-width bit-packed blocks.

A file is a Parquet file in which each row is one block: ``width`` bits for
each id, the fewest that the vocabulary needs, packed without gaps, and the
offsets at which the block's documents begin. A reader unpacks a whole block
with numpy, or one document by the offsets alone; a filter on ``first_doc``
and ``last_doc`` skips the other blocks. Documents lie in ascending order of
their id, ``shard`` numbers the
ranges of ids that the tasks wrote, and ``begin`` counts the shard's ids before
the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.texts import map_batches, whole_text
from flowlens.llm.token_ids import encoder

#: Ids at which a block is closed. A document never crosses blocks, so a longer one has its own.
BLOCK_IDS = 1 << 18

BLOCKS = (
    "shard int, begin long, first_doc long, last_doc long, width int, n_ids long, "
    "doc_ids array<long>, offsets array<long>, packed binary"
)
ARROW = pa.schema(
    {
        "shard": pa.int32(),
        "begin": pa.int64(),
        "first_doc": pa.int64(),
        "last_doc": pa.int64(),
        "width": pa.int32(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "offsets": pa.list_(pa.int64()),
        "packed": pa.binary(),
    }
)


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Each id in ``width`` bits, lowest bit first, without gaps."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids[:, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack_bits(packed: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from number ``start`` on, read from just the bytes that hold them."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}", count, start * width // 8).astype(np.uint32)
    first, last = start * width, (start + count) * width
    data = np.frombuffer(packed, np.uint8, -(-last // 8) - first // 8, first // 8)
    bits = np.unpackbits(data, bitorder="little")[first % 8 :][: count * width].reshape(count, width)
    return (bits.astype(np.uint32) << np.arange(width, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


def write(docs: DataFrame, path: str, tokenizer: str, vocabulary: int, end_id: int) -> None:
    """Encode every whole text, append ``end_id``, and write the blocks under ``path``.

    A null or empty text has just the end id. Documents with the same id, or a
    null one (these come first), are all written. Other columns are ignored.
    """
    width = bits_for(vocabulary)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        shard, begin, keys, parts, size = 0, 0, [], [], 0

        def close() -> pa.RecordBatch:
            offsets = np.cumsum([0] + [len(p) // 4 for p in parts])
            ids = np.frombuffer(b"".join(parts), "<u4")
            values = [shard, begin, keys[0], keys[-1], width, len(ids), keys, offsets.tolist(), pack_bits(ids, width)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, ARROW)], schema=ARROW)

        for batch in batches:
            for shard, key, text in zip(*(batch[c].to_pylist() for c in ("shard", "doc_id", "text")), strict=True):
                parts.append(encode(text) + end)
                keys.append(key)
                size += len(parts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield close()
                    begin, keys, parts, size = begin + size, [], [], 0
        if parts:
            yield close()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    shards = texts.repartitionByRange("doc_id").select(F.spark_partition_id().alias("shard"), "*")
    ordered = shards.sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(path)


def read(spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None) -> DataFrame:
    """Documents from the files: ``doc_id, start, n_tokens, ids`` (unsigned 32-bit integers).

    ``start`` counts the ids of all documents before it. ``doc_ids`` limits the
    read to an inclusive range of ids; only blocks that overlap it are unpacked.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.groupBy("shard").agg(F.max(F.col("begin") + F.col("n_ids")).alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    if doc_ids is not None:
        blocks = blocks.where((F.col("last_doc") >= doc_ids[0]) & (F.col("first_doc") <= doc_ids[1]))

    def documents(batch: pa.RecordBatch) -> pa.Table:
        out = []
        for row in batch.to_pylist():
            for key, a, b in zip(row["doc_ids"], row["offsets"], row["offsets"][1:]):
                if doc_ids is None or (key is not None and doc_ids[0] <= key <= doc_ids[1]):
                    ids = unpack_bits(row["packed"], row["width"], a, b - a)
                    out.append((row["shard"], key, row["begin"] + a, b - a, ids.astype("<u4").tobytes()))
        columns = list(zip(*out)) if out else [[]] * 5
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        names = ["shard", "doc_id", "at", "n_tokens", "ids"]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = "shard int, doc_id long, at long, n_tokens long, ids binary"
    found = map_batches(blocks.select("shard", "begin", "width", "doc_ids", "offsets", "packed"), documents, schema)
    # One row for each task that wrote, so the broadcast side does not grow with the ids.
    return found.join(F.broadcast(bases), "shard").select(
        "doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids"
    )
