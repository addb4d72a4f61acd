"""Link embedding vectors of high cosine similarity by int8 tile products.

Vectors are dealt into blocks of bounded size, and every two blocks are
multiplied as one tile of 8-bit numbers. The rounding error of each vector is
known exactly, so each product is an interval that surely holds the cosine:
pairs below the threshold are out, pairs above it are links, and only those in
between are computed again in double precision. The number of tiles grows with
the square of the number of different vectors, as for any exact comparison.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.components import components, roots_within
from flowlens.llm.texts import map_batches
from flowlens.session import ensure_checkpoint_dir

#: Vectors of a block.
BLOCK_ROWS = 4096
#: Rows of a tile that are multiplied at a time.
STRIP = 256


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127, each row's scale, and the length of each row's rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None])
    return whole.astype(np.float32), scale, np.linalg.norm(unit - whole * scale[:, None], axis=1) + 1e-12


def tile_links(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows whose cosine is at least ``threshold``.

    Float32 products of 8-bit numbers are exact for up to 1,040 dimensions;
    longer vectors are multiplied in double precision.
    """
    unit = [m / np.linalg.norm(m, axis=1, keepdims=True) for m in (left, right)]
    (a, scale_a, error_a), (b, scale_b, error_b) = map(quantise, unit)
    if left.shape[1] > 1040:
        a, b = a.astype(np.float64), b.astype(np.float64)
    # |x.y - x'.y'| <= |x-x'| |y'| + |x'| |y-y'| + |x-x'| |y-y'|, and a rounded vector is no longer than 1 + error.
    grow = 1 + 1.5 * max(error_a.max(), error_b.max())
    error_a, error_b = (error_a * grow + 1e-5).astype(np.float32), (error_b * grow).astype(np.float32)
    scale_b = scale_b.astype(np.float32)
    rows, columns = [], []
    for first in range(0, len(a), STRIP):
        strip = slice(first, first + STRIP)
        about = a[strip] @ b.T
        about *= scale_a[strip, None].astype(np.float32)
        about *= scale_b
        about += error_a[strip, None]
        about += error_b
        i, j = np.nonzero(about >= threshold)
        sure = about[i, j] - 2 * (error_a[first + i] + error_b[j]) >= threshold
        open_i, open_j = first + i[~sure], j[~sure]
        for at in range(0, len(open_i), 1 << 16):
            x, y = open_i[at : at + (1 << 16)], open_j[at : at + (1 << 16)]
            cosine = np.einsum("ij,ij->i", unit[0][x], unit[1][y])
            rows.append(x[cosine >= threshold])
            columns.append(y[cosine >= threshold])
        rows.append(first + i[sure])
        columns.append(j[sure])
    return np.concatenate(rows), np.concatenate(columns)


def link_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.9
) -> DataFrame:
    """Number of links and component of each vector.

    Two vectors of equal dimension link when their cosine is at least
    ``threshold``. Returns ``id_column, n_links`` (other vectors linked
    directly) and ``component_id`` (the smallest id reachable by links) for
    each row. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, as do rows with a null id. Equal vectors are
    compared once and counted as often as they occur.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    different = rows.where(usable).groupBy("v").agg(F.min("id").alias("node"), F.count("*").alias("copies")).checkpoint()

    blocks = max(1, math.ceil(different.count() / BLOCK_ROWS))
    block = F.pmod(F.xxhash64("node"), F.lit(blocks)).alias("block")
    packed = different.select(F.size("v").alias("size"), block, F.struct("node", "copies", "v").alias("row"))
    packed = packed.groupBy("size", "block").agg(F.collect_list("row").alias("rows"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    tiles = packed.select("*", other).groupBy(
        "size", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )
    tiles = tiles.agg(F.sort_array(F.collect_list(F.struct("block", "rows"))).alias("sides"))

    def matrix(side: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = side["rows"].values
        flat = values.field("v").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        nodes, copies = (values.field(c).to_numpy() for c in ("node", "copies"))
        return nodes, copies, flat.reshape(len(nodes), -1)

    def compare(batch: pa.RecordBatch) -> pa.Table | None:
        out = []
        for row in range(batch.num_rows):
            same = batch["i"][row] == batch["j"][row]
            sides = [matrix(side) for side in batch["sides"][row]]
            if len(sides) < 2 and not same:
                continue
            (nodes, copies, left), (more, more_copies, right) = sides[0], sides[-1]
            a, b = tile_links(left, right, threshold)
            if same:
                a, b = a[a != b], b[a != b]
                counts = np.bincount(a, copies[b], len(nodes))
            else:
                b = b + len(nodes)
                nodes, copies = np.concatenate([nodes, more]), np.concatenate([copies, more_copies])
                counts = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
            roots = roots_within(len(nodes), a, b)
            linked = counts > 0
            found = {"a": nodes[linked], "b": nodes[roots[linked]], "links": counts[linked].astype(np.int64)}
            out.append(pa.table(found))
        return pa.concat_tables(out) if out else None

    links = map_batches(tiles, compare, "a long, b long, links long").checkpoint()
    groups = components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    facts = different.join(counts, "node", "left").join(groups, "node", "left")
    facts = facts.select("v", "node", "copies", "links", "component")
    return (
        rows.withColumn("key", F.when(usable, F.col("v")))
        .join(facts.withColumnRenamed("v", "key"), "key", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).alias("n_links"),
            F.coalesce("component", "node", "id").alias("component_id"),
        )
    )
