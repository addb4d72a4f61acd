"""Fill-in-the-middle examples: texts whose middle lines are moved to the end.

A model learns to fill gaps from texts written as prefix, suffix and middle.
The cuts lie between lines, at line numbers drawn from the document's id, so
the line feeds of every text have to be counted and the chosen ones found.

Texts are cut into chunks wherever a rolling hash of the last bytes says so.
The same passage therefore falls into the same chunks in whichever text it
occurs, and each distinct chunk is read once for a Python worker: a cache,
looked up by the chunk's content, holds a summary with its line feeds, its
number of characters, and its first and last bytes, by which markers that span
two chunks are seen. The sums of the chunks' line feeds lead to the chunk that
holds a cut.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import sha256
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.texts import map_batches, whole_text

PREFIX, SUFFIX, MIDDLE = MARKERS = b"<P>", b"<S>", b"<M>"
#: Bytes that the rolling hash sees.
WINDOW = 8
#: One place in so many ends a chunk, on average.
CHUNK = 512
#: Longest chunk; texts that repeat one character have no places of their own.
LONGEST = 8 * CHUNK
#: Bytes of chunks that a worker remembers before it starts anew.
REMEMBERED = 32 << 20

_GEAR = np.random.default_rng(1).integers(0, 1 << 32, 256, np.uint32)

SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"


class Summary(NamedTuple):
    feeds: np.ndarray  # places of the line feeds
    chars: int
    marked: bool  # holds a marker
    head: bytes  # first and last two bytes
    tail: bytes


def count_chars(data: bytes) -> int:
    """Characters that begin in some UTF-8 bytes."""
    return len(data) - int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) == 0x80))


class Chunks(dict):
    """Summaries of chunks by their content."""

    size = 0

    def __missing__(self, chunk: bytes) -> Summary:
        if self.size > REMEMBERED:
            self.clear()
            self.size = 0
        feeds = np.flatnonzero(np.frombuffer(chunk, np.uint8) == 10)
        marked = any(m in chunk for m in MARKERS)
        out = self[chunk] = Summary(feeds, count_chars(chunk), marked, chunk[:2], chunk[-2:])
        self.size += len(chunk) + 400
        return out


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end, its own end included."""
    values = _GEAR[np.frombuffer(text, np.uint8)]
    rolled = values[WINDOW - 1 :].copy()
    for back in range(1, min(WINDOW, len(text))):
        rolled += values[WINDOW - 1 - back : len(values) - back] << np.uint32(back)
    ends = np.flatnonzero(rolled >> np.uint32(16) < (1 << 16) // CHUNK) + WINDOW
    out = [0]
    for end in [*ends.tolist(), len(text)]:
        out.extend(range(out[-1] + LONGEST, end, LONGEST))
        if end > out[-1]:
            out.append(end)
    return out[1:]


class Text:
    """A text as a row of chunks."""

    def __init__(self, text: bytes, known: Chunks):
        self.text, self.ends = text, chunk_ends(text) if text else []
        self.parts = [known[text[a:b]] for a, b in zip([0, *self.ends], self.ends)]
        self.feeds = list(accumulate(len(p.feeds) for p in self.parts))
        self.chars = list(accumulate((p.chars for p in self.parts), initial=0))
        self.lines = (self.feeds[-1] if self.feeds else 0) + (text[-1:] not in (b"", b"\n"))

    def marked(self) -> bool:
        """Whether the text holds a marker, within a chunk or across chunks."""
        last = b""
        for part, a, b in zip(self.parts, [0, *self.ends], self.ends):
            if part.marked or any(m in last + part.head for m in MARKERS):
                return True
            last = part.tail if b - a > 1 else (last + part.tail)[-2:]
        return False

    def after(self, line: int) -> tuple[int, int]:
        """The bytes and the characters of the first ``line`` lines."""
        if not line:
            return 0, 0
        if not self.feeds or line > self.feeds[-1]:
            return len(self.text), self.chars[-1]
        k = bisect_left(self.feeds, line)
        start = self.ends[k - 1] if k else 0
        end = start + int(self.parts[k].feeds[line - 1 - (self.feeds[k - 1] if k else 0)]) + 1
        return end, self.chars[k] + count_chars(self.text[start:end])


def rearrange(doc_id: int | None, data: bytes, known: Chunks, seed: int, share: int, suffix_first: int) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of one text."""
    text = Text(data, known)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not data or chosen % 100 >= share or text.marked():
        return text.lines, "plain", None, None, data
    low, high = sorted((first % (text.lines + 1), second % (text.lines + 1)))
    (a, before), (b, within) = text.after(low), text.after(high)
    prefix, middle, suffix = PREFIX + data[:a], MIDDLE + data[a:b], SUFFIX + data[b:]
    if order % 100 < suffix_first:
        return text.lines, "spm", before, within - before, suffix + prefix + middle
    return text.lines, "psm", before, within - before, prefix + suffix + middle


_known = Chunks()


def fill_middle(docs: DataFrame, seed: int, share: int = 100, suffix_first: int = 50) -> DataFrame:
    """Move the middle lines of ``share`` per cent of the texts to the end.

    Returns for each document its number of lines ``n``, the ``form`` of its
    ``output`` (UTF-8 bytes), and the characters of prefix and middle:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle,
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for
      ``suffix_first`` per cent of those texts,
    * ``plain``: the text as it was, with null counts. Null and empty texts
      (null counts as empty) and texts that hold a marker are always plain.

    Cuts depend on ``seed`` and ``doc_id`` alone, so rows that repeat give equal
    results; a null id counts as a value of its own. Any of the three parts may
    be empty. Other columns are ignored.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(batch["doc_id"].to_pylist(), batch["text"])
        found = [rearrange(key, text.as_py(), _known, seed, share, suffix_first) for key, text in rows]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
        )

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")), run, SCHEMA)


def restored(form: str = "form", output: str = "output") -> Column:
    """The original text of a row of :func:`fill_middle`, from its form and output alone."""
    whole = F.col(output).cast("string")
    p, s, m = (F.lit(marker.decode()) for marker in MARKERS)

    def between(after: Column, upto: Column) -> Column:
        return F.split_part(F.split_part(whole, after, F.lit(2)), upto, F.lit(1))

    middle = F.split_part(whole, m, F.lit(2))
    return (
        F.when(F.col(form) == "psm", F.concat(between(p, s), middle, between(s, m)))
        .when(F.col(form) == "spm", F.concat(between(p, m), middle, between(s, p)))
        .otherwise(whole)
    )
