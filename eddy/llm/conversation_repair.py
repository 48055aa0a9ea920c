"""Repair conversations whose turns are missing, empty, repeated, cut off or mislabelled.

A good conversation has an optional system turn and then user and assistant turns in
alternation.  Edits lead there: keep a turn, give it the other role, delete it, or insert an
empty one.  The cheapest edits are found by Knuth's generalisation of Dijkstra's algorithm.
An item says that so many turns are used up and which role came last; an edit deduces one
item from another.  Items wait in an agenda and are popped by their cost and then by the
initials of their edits, so an item's first derivation is its lightest one.

A conversation is read in blocks, in order.  What the lightest derivations of all open items
share is final and leaves memory, so a conversation with very many turns takes little of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Initials of the roles that may follow each last role; "" is the beginning.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Last roles of a whole conversation; "" is one without turns.
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: Costs of the edits Keep, Rerole, Delete and Insert, and of a truncated turn that stays.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED = 1
#: An item that costs so much more than another can't be part of the cheapest repair: from
#: the other one, at most an insertion and the deletion of a system turn lead to the same turns.
HOPELESS = COSTS["I"] + COSTS["D"]
#: Turns of a conversation that are repaired together.
BLOCK = 256
WHITE = " \t\n\v\f\r"

REPORT_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, repaired_sha256 string")
TURN_SCHEMA = "conv_id long, position long, edit string, role string, text string"


class Turn(NamedTuple):
    role: str
    text: str
    fault: str = ""  # blank, duplicate, truncated or none


def lightest(turns: list[Turn], known: dict[str, tuple[int, str]], last: bool) -> dict[str, tuple[int, str]]:
    """Cost and edits of each last role after all ``turns``, going on from ``known``.

    If these are the ``last`` turns, the search ends with the first complete conversation.
    """
    agenda = [(*weight, 0, role) for role, weight in known.items()]
    heapify(agenda)
    done, ends = set(), {}
    while agenda:
        cost, edits, used, role = heappop(agenda)
        if (used, role) in done:
            continue
        done.add((used, role))
        if used == len(turns):
            ends[role] = cost, edits
            if last and role in COMPLETE:
                return {role: ends[role]}

        def deduce(edit: str, used: int, role: str, extra: int = 0) -> None:
            heappush(agenda, (cost + COSTS[edit] + extra, edits + edit, used, role))

        made = [r for r in FOLLOWS[role] if r in ROLES]
        for r in made:
            deduce("I", used, r)
        if used == len(turns):
            continue
        turn = turns[used]
        deduce("D", used + 1, role)
        if turn.fault in ("blank", "duplicate"):
            continue
        stays = TRUNCATED if turn.fault else 0
        if turn.role[:1] and turn.role[0] in FOLLOWS[role]:
            deduce("K", used + 1, turn.role[0], stays)
        for r in made:
            deduce("R", used + 1, r, stays)
    return ends


class Repair:
    """Repairs one conversation while its turns arrive in order."""

    def __init__(self):
        self.items, self.open, self.waiting = {"": (0, "")}, [], []
        self.last, self.audit, self.cost = "", [], 0

    def add(self, turn: Turn) -> Iterator[tuple[str, str, str]]:
        """Take one more turn; give the ``(edit, role, text)`` that became final."""
        self.waiting.append(turn)
        if len(self.waiting) >= BLOCK:
            yield from self._advance(last=False)

    def finish(self) -> Iterator[tuple[str, str, str]]:
        yield from self._advance(last=True)

    def _advance(self, last: bool) -> Iterator[tuple[str, str, str]]:
        self.items = lightest(self.waiting, self.items, last)
        self.open += self.waiting
        self.waiting = []
        self.cost = min(cost for cost, _ in self.items.values())
        self.items = {role: item for role, item in self.items.items() if item[0] <= self.cost + HOPELESS}
        sure = commonprefix([edits for _, edits in self.items.values()])
        self.items = {role: (cost, edits[len(sure):]) for role, (cost, edits) in self.items.items()}
        self.audit.append(sure)
        used = 0
        for edit in sure:
            role, text = "", ""
            if edit != "I":
                role, text = self.open[used][:2]
                used += 1
            if edit in "RI":
                role = next(ROLES[r] for r in FOLLOWS[self.last] if r in ROLES)
            if edit != "D":
                self.last = role[0]
            yield edit, role, text
        del self.open[:used]


def _in_order(rows: DataFrame, id_col: str) -> DataFrame:
    """The turns of each conversation in one partition and in order, repeats marked.

    Repeats are found apart, by role and text, so a conversation with most of the rows is
    spread over many tasks there.
    """
    space = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = rows.select(F.col(id_col).cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), space("role"), space("text"))
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    return rows.withColumn("again", F.row_number().over(same) > 1).repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, int | None, Turn]]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 1000):
            for row in batch.slice(begin, 1000).to_pylist():
                end = row["text"].rstrip(WHITE)[-1:]
                fault = "blank" if not end else "duplicate" if row["again"] else "" if end in ".!?" else "truncated"
                yield row["conv_id"], row["turn"], Turn(row["role"], row["text"], fault)


def repair_report(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns of each conversation.

    ``rows`` has ``turn``, ``role`` and ``text``; turns are taken by number, nulls first, then by
    role and text.  A null role or text counts as one space.  A row's first fault counts:
    ``blank`` without any text, ``duplicate`` if role and text were there before, ``truncated``
    without a final ``.``, ``!`` or ``?``.  ``gaps`` are missing turn numbers and ``illegal`` are
    neighbours in a wrong order of roles.  ``audit`` has the initial of each edit; of equally
    cheap edits the first in ASCII order are taken.  Other columns are ignored.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in REPORT_SCHEMA.split(", ")]
        done, state = [], None

        def close() -> None:
            for piece in state["repair"].finish():
                write(piece)
            known = state["turns"]
            gaps = known[1] - known[0] + 1 - known[2] if known else 0
            done.append((state["id"], gaps, *(state[f] for f in ("blank", "duplicate", "truncated", "illegal")),
                         state["repair"].cost, "".join(state["repair"].audit), state["hash"].hexdigest()))

        def write(piece: tuple[str, str, str]) -> None:
            edit, role, text = piece
            if edit != "D":
                state["hash"].update(f"{state['mark']}{role}:{text}".encode("utf-8", "replace"))
                state["mark"] = "\n"

        for conv_id, number, turn in _conversations(batches):
            if state is None or state["id"] != conv_id:
                if state:
                    close()
                state = {"id": conv_id, "repair": Repair(), "hash": hashlib.sha256(), "mark": "", "turns": None, "before": None,
                         "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
            if number is not None:
                low, high, distinct = state["turns"] or (number, None, 0)
                state["turns"] = low, number, distinct + (number != high)
            if turn.fault:
                state[turn.fault] += 1
            if state["before"] is not None:
                state["illegal"] += state["before"] + turn.role[:1] not in ("su", "ua", "au")
            state["before"] = turn.role[:1]
            for piece in state["repair"].add(turn):
                write(piece)
            if len(done) >= 1000:
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*done, strict=True), strict=True)))
                done = []
        if state:
            close()
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*done, strict=True), strict=True)))

    return _in_order(rows, id_col).mapInArrow(report, REPORT_SCHEMA)


def repaired_turns(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns of each repaired conversation with the edit that gave them, as ``repair_report`` describes."""
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in TURN_SCHEMA.split(", ")]
        out, current, repair, position = [], None, None, 0

        def keep(pieces: Iterator[tuple[str, str, str]]) -> None:
            nonlocal position
            for edit, role, text in pieces:
                if edit != "D":
                    out.append((current, position, edit, role, text))
                    position += 1

        for conv_id, _, turn in _conversations(batches):
            if repair is None or conv_id != current:
                if repair:
                    keep(repair.finish())
                current, repair, position = conv_id, Repair(), 0
            keep(repair.add(turn))
            if len(out) >= 1000:
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*out, strict=True), strict=True)))
                out = []
        if repair:
            keep(repair.finish())
        if out:
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*out, strict=True), strict=True)))

    return _in_order(rows, id_col).mapInArrow(repaired, TURN_SCHEMA)


def with_empty_conversations(report: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report with a row for each ``conv_id`` of ``conversations``, also those without any turn left."""
    zeros = {c: 0 for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return conversations.select("conv_id").distinct().join(report, "conv_id", "left").fillna(
        zeros | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}).select(report.columns)
