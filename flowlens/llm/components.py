"""Connected components of links, on the cluster and within one block of rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import ensure_checkpoint_dir

#: Links, at 16 bytes each, that one task reads at least, and that it can join whatever node they belong to.
TASK_LINKS = 500_000


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the links ``(a, b)``; a component is its smallest node.

    Alternates two star steps until nothing changes: hang each node's larger
    neighbours on its smallest one, then its smaller ones. Both are a minimum
    for each node and a join, which leaves the links of nodes with very many of
    them where they are, and paths shorten exponentially. Each round is cut off
    by a checkpoint in the shared folder. Links of a node to itself and null
    nodes are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = links.distinct().checkpoint(), None
    while (state := _fingerprint(links)) != before:
        before = state
        # Few links in many partitions would cost each shuffle of a round many small files.
        links = links.coalesce(state[0] // TASK_LINKS + 1)
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"), F.count("*").alias("n"))
        large = _with_low(both.where("b > a"), low, state[0]).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        small = _with_low(large, low, state[0]).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = small.union(low.select("a", "low")).distinct().checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _with_low(rows: DataFrame, low: DataFrame, links: int) -> DataFrame:
    """Join ``low`` to the rows by their node ``a``.

    Where all links fit in a task, a plain join does. Otherwise, nodes that have
    more than a thousandth of all links are fewer than some thousand, so their
    minima are broadcast, and only the other nodes' rows are shuffled.
    """
    if links <= TASK_LINKS:
        return rows.join(low.drop("n"), "a")
    many = F.col("n") > links // 1000
    busy = F.broadcast(low.where(many).select("a", F.col("low").alias("busy")))
    marked = rows.join(busy, "a", "left")
    others = marked.where("busy is null").drop("busy").join(low.where(~many).drop("n"), "a")
    return others.union(marked.where("busy is not null").select("a", "b", "busy"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def roots_within(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of ``0 .. n-1`` reaches by the links ``a[i] - b[i]``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
