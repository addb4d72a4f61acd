"""Repair conversations with the cheapest edits, found by iterative-deepening A*.

A conversation is whole if its roles read: a system turn or none, then user and
assistant in turn, ending with the assistant. Every turn is kept, given the role
that fits there, or deleted, and empty turns may be inserted. The cheapest edits
are found by depth-first search under a rising bound on the cost. Edits are
tried in the order of their initials, so the first whole conversation that the
search meets is the answer, also among equally cheap ones. States that failed
under the present bound are not entered again.

The search runs over a few turns at a time, for each pair of roles at which it
can begin and end, and its answers are remembered: most conversations are made
of the same few patterns. Each turn's edits end with that turn's own edit, after
any insertions, so no choice for a part is the beginning of another one, and the
best choices for the parts make up the best one for the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns of one search.
PART = 4

#: The role before the next turn: none yet, system, user or assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: b"user", ASSISTANT: b"assistant"}
#: What it costs to close a conversation there, and how many turns are inserted for it.
CLOSING = {NONE: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

BLANKS = " \t\n\x0b\x0c\r"

SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired binary"
)


def following(state: int) -> int:
    """The role that a relabelled or inserted turn has after ``state``."""
    return ASSISTANT if state == USER else USER


def after_keeping(state: int, turn: str) -> int | None:
    """The state after a turn that keeps its role, or None if the role does not fit there."""
    turn = turn.lower()
    if turn == "s":
        return SYSTEM if state == NONE else None
    return following(state) if turn == "ua"[following(state) == ASSISTANT] else None


@lru_cache(1 << 16)
def cheapest(turns: str, start: int, end: int) -> tuple[int, str] | None:
    """Cost and initials of the edits that lead from ``start`` to ``end``, or None if none do.

    Each turn is the initial of its role, ``o`` for another role; upper case
    marks a truncated turn.
    """
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + (DELETE if turn.isupper() else 0))
    least.reverse()
    bound = least[0]
    # Deleting all turns, or relabelling one behind insertions, costs no more than this.
    limit = DELETE * len(turns) + 2 * INSERT + RELABEL + TRUNCATED
    while bound <= limit:
        failed, beyond = set(), limit + 1

        def search(i: int, state: int, left: int) -> str | None:
            nonlocal beyond
            if least[i] > left:
                beyond = min(beyond, bound + least[i] - left)
                return None
            if i == len(turns):
                return "" if state == end else None
            if (i, state, left) in failed:
                return None
            stays = TRUNCATED if turns[i].isupper() else 0
            edits = [("D", i + 1, state, DELETE), ("I", i, following(state), INSERT)]
            if (kept := after_keeping(state, turns[i])) is not None:
                edits.append(("K", i + 1, kept, stays))
            edits.append(("R", i + 1, following(state), RELABEL + stays))
            for initial, at, then, cost in edits:
                if (rest := search(at, then, left - cost)) is not None:
                    return initial + rest
            failed.add((i, state, left))
            return None

        if (found := search(0, start, bound)) is not None:
            return bound, found
        bound = beyond
    return None


class Path(NamedTuple):
    """The best edits so far that end at one role."""

    cost: int
    audit: tuple | None  # initials, the last part first: (part, earlier parts)
    text: object  # the repaired lines in the same form, or their digest


class Conversation:
    """Repairs one conversation, whose turns arrive in order."""

    def __init__(self, digest: bool):
        self.digest = digest
        # In the order of their initials, which settles ties.
        self.paths = {NONE: Path(0, None, sha256() if digest else None)}
        self.turns: list[tuple[str, bytes, bytes]] = []
        self.open = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.distinct = 0
        self.first = self.last = self.initial = None

    def add(self, turn: int | None, role: bytes, text: bytes, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        initial = role[:1].decode("latin-1")
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        if fault:
            self.faults[fault] += 1
        code = initial if initial in ("s", "u", "a") else "o"
        if fault in ("blank", "duplicate"):
            code = ""
        elif fault:
            code = code.upper()
        self.turns.append((code, role, text))
        self.open += code != ""
        if self.open == PART or len(self.turns) == 64 * PART:
            self.solve()

    def solve(self) -> None:
        """Lead every path over the turns at hand."""
        turns, found = "".join(code for code, _, _ in self.turns), []
        for order, (start, path) in enumerate(self.paths.items()):
            for end in (NONE, SYSTEM, USER, ASSISTANT):
                # No turn leads back to the beginning.
                if end >= min(start, USER) and (best := cheapest(turns, start, end)):
                    found.append((path.cost + best[0], order, best[1], end, start))
        paths: dict[int, tuple] = {}
        for choice in sorted(found):
            paths.setdefault(choice[3], choice)
        self.paths = {
            end: self.extend(self.paths[start], start, cost, edits)
            for cost, _, edits, end, start in sorted(paths.values(), key=lambda choice: choice[1:3])
        }
        self.turns, self.open = [], 0

    def extend(self, path: Path, state: int, cost: int, edits: str) -> Path:
        """A path with the edits of the turns at hand, and their repaired lines."""
        audit, lines, rest = [], [], iter(edits)
        for code, role, text in self.turns:
            edit = next(rest) if code else "D"
            while edit == "I":
                state = following(state)
                audit.append("I")
                lines.append(ROLES[state] + b":")
                edit = next(rest)
            audit.append(edit)
            if edit == "D":
                cost += 0 if code else DELETE
                continue
            state = following(state) if edit == "R" else after_keeping(state, code)
            lines.append((ROLES[state] if edit == "R" else role) + b":" + text)
        return Path(cost, ("".join(audit), path.audit), self.write(path.text, lines))

    def write(self, text, lines: list[bytes]):
        """Each line is preceded by a line feed, which :meth:`close` leaves out for the first one."""
        if not lines:
            return text
        if not self.digest:
            return b"\n".join(lines), text
        empty = text.digest() == sha256().digest()
        text = text.copy()
        text.update((b"" if empty else b"\n") + b"\n".join(lines))
        return text

    def close(self) -> list:
        """The values of the result's row, after the conversation's id."""
        if self.turns:
            self.solve()
        cost, _, state, path = min(
            (path.cost + INSERT * CLOSING[state], order, state, path)
            for order, (state, path) in enumerate(self.paths.items())
        )
        audit, text, lines = ["I" * CLOSING[state]], path.text, []
        for _ in range(CLOSING[state]):
            state = following(state)
            lines.append(ROLES[state] + b":")
        text, parts = self.write(text, lines), path.audit
        while parts:
            part, parts = parts
            audit.append(part)
        if self.digest:
            whole = text.hexdigest().encode()
        else:
            lines = []
            while text:
                part, text = text
                lines.append(part)
            whole = b"\n".join(reversed(lines))
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return [gaps, *self.faults.values(), self.illegal, cost, "".join(reversed(audit)), whole]


def fault(text: Column, copy: Column) -> Column:
    """A turn's first fault: no text, role and text of an earlier turn, or no end of a sentence."""
    trimmed = F.rtrim(text, F.lit(BLANKS))
    return (
        F.when(F.length(trimmed) == 0, "blank")
        .when(copy > 1, "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
    )


def repair(turns: DataFrame, digest: bool = False) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id, turn, role, text``).

    Turns are taken in the order of ``turn``, nulls first; those with the same
    number by role and text. A null role or text counts as one space. Returns

    * ``gaps``: turn numbers missing between the first and the last one,
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault,
    * ``illegal``: neighbouring turns whose roles do not follow each other,
    * ``cost`` and ``audit``: the cheapest edits, an initial for each in order:
      Delete, Insert, Keep or Relabel,
    * ``repaired``: the repaired turns as ``role:text`` lines, or with ``digest``
      the hexadecimal SHA-256 of those lines.

    Blank and duplicate turns are always deleted. The result may be empty. Turns
    with a null ``conv_id`` are one conversation; other columns are ignored.

    Turns stream through a task in order. With ``digest``, a conversation takes
    no more memory than its audit, however long it is.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text).repartition("conv_id")
    # One shuffle serves both orders: copies of a turn next to each other, then the turns in order.
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    rows = rows.withColumn("copy", F.row_number().over(copies))
    rows = rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy")
    rows = rows.select(
        "conv_id",
        "turn",
        F.col("role").cast("binary").alias("role"),
        F.col("text").cast("binary").alias("text"),
        fault(F.col("text"), F.col("copy")).alias("fault"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, now = None, None
        schema = pa.schema(
            [("conv_id", pa.int64())]
            + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
            + [("audit", pa.string()), ("repaired", pa.binary())]
        )

        def out(rows: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            done = []
            for conversation, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if now is None or conversation != key:
                    if now is not None:
                        done.append([key, *now.close()])
                    key, now = conversation, Conversation(digest)
                now.add(*turn)
            if done:
                yield out(done)
        if now is not None:
            yield out([[key, *now.close()]])

    return rows.mapInArrow(run, SCHEMA)
