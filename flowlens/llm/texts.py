"""Whole texts in Arrow batches, and vectorised hashing of their words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ``A`` to ``Z`` count as lower case. Words are hashed
by polynomial prefix sums over a whole batch, so no Python object is made for
a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

U = np.uint64
#: Bytes hashed at a time: the work arrays take about 60 bytes for each.
CHUNK = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of a hash."""
    x = (x ^ (x >> U(33))) * U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> U(33))) * U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U(33))


_LOWER = np.arange(256)
_LOWER[65:91] += 32
_VALUES = mix(_LOWER.astype(U) + U(1))
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base, and of its inverse, modulo 2**64."""
    if not _powers:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(CHUNK + 1, base, U)
            steps[0] = 1
            _powers.append(np.cumprod(steps, dtype=U))
    return _powers[0], _powers[1]


def whole_text(column: str = "text") -> Column:
    """The text's UTF-8 bytes; a null text is an empty one."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | pa.Table | None], schema: str
) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``, keeping only one batch in memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := function(batch)) is not None:
                yield from out.to_batches() if isinstance(out, pa.Table) else [out]

    return df.mapInArrow(run, schema)


def word_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The joined texts, each word's first and last-plus-one byte there, and each text's first word.

    The last array has one entry more than there are texts.
    """
    joined = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    space = _SPACE[joined]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return joined, starts, ends, np.searchsorted(starts, begins)


def hash_spans(joined: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each word. A word longer than a chunk is hashed piece by piece."""
    power, inverse = powers()
    out = np.empty(len(starts), U)
    at = 0
    while at < len(starts):
        first = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, first + CHUNK, side="right")))
        if ends[upto - 1] - first > CHUNK:
            whole = U(0)
            for piece in range(first, ends[at], CHUNK):
                values = _VALUES[joined[piece : min(piece + CHUNK, ends[at])]]
                whole = mix(np.array([whole + (values * power[: len(values)]).sum(dtype=U)], U))[0]
            out[at] = whole
        else:
            values = _VALUES[joined[first : ends[upto - 1]]]
            sums = np.zeros(len(values) + 1, U)
            np.cumsum(values * power[: len(values)], out=sums[1:])
            a, b = starts[at:upto] - first, ends[at:upto] - first
            out[at:upto] = mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(U))
        at = upto
    return out


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and each text's first word (one entry more)."""
    joined, starts, ends, firsts = word_spans(texts)
    return hash_spans(joined, starts, ends), firsts


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words of one text; a shorter text is one run as a whole."""
    width = min(width, len(words))
    if not width:
        return words
    out = np.full(len(words) - width + 1, width, U)
    for k in range(width):
        out = mix(out * U(_BASE) + words[k : len(words) - width + k + 1])
    return out
