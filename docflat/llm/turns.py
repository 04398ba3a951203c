"""Repairing the structure of conversations at the lowest cost.

A sound conversation is empty, or an optional system turn followed by one or more pairs of
a user's and an assistant's turn. Its faults are mended by keeping, deleting, relabelling
and inserting turns. A Viterbi search reads the turns in order and keeps, for every role
that could come next, the cheapest edits so far (the survivor). Survivors share most of
their past: edits form a tree of pointers back, and as soon as all survivors descend from
one edit, everything up to it is settled, written and forgotten. So a conversation of any
length takes only the memory of its undecided end.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What edits cost; a turn that is cut off in mid-sentence and stays costs as much again as an inserted one.
COST = {"keep": 0, "rerole": 3, "delete": 4, "insert": 3}
CUT_OFF = 3
#: Where a conversation can stand: at its beginning, after the system, the user or the assistant; the first and last are sound ends.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {BEGIN: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
ENDS = (BEGIN, ASSISTANT)
#: Edits that a task gathers before it hands them on.
BATCH = 2000

Steps = dict[int, tuple[int, tuple[str, ...]]]


def reachable(state: int, edits: Callable[[int], dict[str, int]], staying: int = 0) -> Steps:
    """For each state after some insertions and one edit that takes a turn: the least cost, then the first edits by name.

    ``staying`` is what it costs besides if the turn isn't deleted.
    """
    best: Steps = {}
    inserted, cost = (), 0
    for _ in range(3):
        for edit, to in edits(state).items():
            found = cost + COST[edit] + (0 if edit == "delete" else staying), (*inserted, edit)
            best[to] = min(best.get(to, found), found)
        state, inserted, cost = NEXT[state][1], (*inserted, "insert"), cost + COST["insert"]
    return best


def edits_for(initial: str, droppable: bool) -> Callable[[int], dict[str, int]]:
    """The edits that take a turn whose role has this initial, and the states they lead to."""

    def edits(state: int) -> dict[str, int]:
        if droppable:
            return {"delete": state}
        role, to = NEXT[state]
        if initial == "s" and state == BEGIN:
            return {"keep": SYSTEM, "rerole": to, "delete": state}
        return {"keep" if initial == role[0] else "rerole": to, "delete": state}

    return edits


#: By a turn's initial and fault, and the state before it.
STEPS = {
    (initial, fault, state): reachable(state, edits_for(initial, fault in ("blank", "duplicate")), CUT_OFF if fault == "truncated" else 0)
    for initial, fault, state in product("sua ", ("blank", "duplicate", "truncated", None), range(4))
}
#: Insertions that bring a conversation to a sound end.
CLOSING = {BEGIN: (), SYSTEM: ("insert", "insert"), USER: ("insert",), ASSISTANT: ()}


@dataclass(eq=False)
class Edit:
    """The edits that took one turn, with a pointer back and the edits that follow them in some survivor."""

    before: Edit | None
    names: tuple[str, ...] = ()
    turn: dict | None = None
    state: int = BEGIN
    after: set[Edit] = field(default_factory=set)


class Repair:
    """The search through one conversation. ``read`` and ``close`` return the edits that are settled."""

    def __init__(self) -> None:
        self.root = Edit(None)
        #: State, cost and last edit of each survivor, ordered by the names of all their edits.
        self.survivors = [(BEGIN, 0, self.root)]

    def read(self, turn: dict) -> Iterator[Edit]:
        role = turn["role"][:1]
        steps = [STEPS[role if role in ("s", "u", "a") else " ", turn["fault"], state] for state, _, _ in self.survivors]
        best: dict[int, tuple] = {}
        # All survivors have taken the same turns, so none's edits begin with all of another's: their order settles every tie.
        for place, ((_, cost, _), some) in enumerate(zip(self.survivors, steps, strict=True)):
            for to, (more, names) in some.items():
                found = cost + more, place, names
                best[to] = min(best.get(to, found), found)
        survivors = []
        for to, (cost, place, names) in sorted(best.items(), key=lambda x: x[1][1:]):
            before = self.survivors[place][2]
            edit = Edit(before, names, turn, to)
            before.after.add(edit)
            survivors.append((to, cost, edit))
        ended = [edit for _, _, edit in self.survivors]
        self.survivors = survivors
        for edit in ended:
            self.forget(edit)
        yield from self.settled()

    def forget(self, edit: Edit) -> None:
        """Take away an edit that no survivor follows, and what only it followed."""
        while edit.before and not edit.after:
            edit.before.after.discard(edit)
            edit = edit.before

    def settled(self) -> Iterator[Edit]:
        while len(self.root.after) == 1:
            (self.root,) = self.root.after
            self.root.before = None
            yield self.root

    def close(self) -> Iterator[Edit]:
        costs = [cost + COST["insert"] * len(CLOSING[state]) for state, cost, _ in self.survivors]
        state, _, last = self.survivors[costs.index(min(costs))]
        for _, _, edit in self.survivors:
            if edit is not last:
                self.forget(edit)
        yield from self.settled()
        if CLOSING[state]:
            yield Edit(None, CLOSING[state], None, ASSISTANT)


def written(edit: Edit, state: int) -> Iterator[tuple[str, str | None, str | None, dict | None]]:
    """The edits one by one: name, role and text afterwards, and the turn that was taken."""
    for name in edit.names:
        role, to = NEXT[state]
        if name == "insert":
            yield name, role, "", None
            state = to
        elif name == "delete":
            yield name, None, None, edit.turn
        else:
            yield name, edit.turn["role"] if name == "keep" else role, edit.turn["text"], edit.turn


def repair(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, in order: one row per edit.

    Needs ``conv_id, turn, role, text``; other columns are left out. Returns ``conv_id``,
    ``place`` (1, 2, ... in the conversation), ``edit`` (``keep``, ``rerole``, ``delete``
    or ``insert``), ``new_role`` and ``new_text`` (null where deleted), and of the turn
    itself ``turn``, ``role`` and ``fault``: ``blank`` without a visible character,
    ``duplicate`` if an earlier turn has the same role and text, ``truncated`` if it
    doesn't end in a full stop, question or exclamation mark. Blank and duplicate turns
    are always deleted. Of equally cheap repairs the first by the names of its edits wins.

    Turns are ordered by number (null first), role and text; null roles and texts count as
    empty, and rows without ``conv_id`` form one conversation. A conversation's edits stay
    together and in order in one partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, search, state, place = object(), None, BEGIN, 0
        out: list[tuple] = []

        def write(edits: Iterator[Edit]) -> None:
            nonlocal state, place
            for edit in edits:
                for name, role, text, turn in written(edit, state):
                    place += 1
                    given = (turn["turn"], turn["role"], turn["fault"]) if turn else (None, None, None)
                    out.append((now, place, name, role, text, *given))
                state = edit.state

        for batch in batches:
            for turn in batch.to_pylist():
                if search is None or turn["conv_id"] != now:
                    if search:
                        write(search.close())
                    now, search, state, place = turn["conv_id"], Repair(), BEGIN, 0
                write(search.read(turn))
                if len(out) >= BATCH:
                    yield table(out)
                    out.clear()
        if search:
            write(search.close())
        yield table(out)

    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("new_role", pa.string()), ("new_text", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("fault", pa.string())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)

    filled = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    # The deal by conversation also serves the search for repeated turns.
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", "blank").when(again, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    ordered = filled.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, "conv_id long, place long, edit string, new_role string, new_text string, turn long, role string, fault string")


FAULTS = ("blank", "duplicate", "truncated")
#: Initials of roles that may follow each other.
FOLLOWING = re.compile("su|ua|au")


def audit(edits: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired, from the rows of :func:`repair`.

    ``gaps`` (missing turn numbers), the number of turns with each fault, ``illegal``
    (neighbouring turns whose roles can't follow each other), ``cost``, ``audit`` (the
    initials of all edits) and ``repaired_sha256`` (of ``role:text`` of every repaired
    turn, joined by line breaks).
    """
    names = ["conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = object(), None

        def row() -> dict:
            gaps = state["high"] - state["low"] + 1 - state["numbers"] if state["numbers"] else 0
            return {**state, "conv_id": now, "gaps": gaps, "audit": "".join(state["audit"]), "repaired_sha256": state["text"].hexdigest()}

        for batch in batches:
            out = []
            for e in batch.to_pylist():
                if state is None or e["conv_id"] != now:
                    if state:
                        out.append(row())
                    now = e["conv_id"]
                    state = {**dict.fromkeys(["illegal", "cost", "numbers", *FAULTS], 0), "low": None, "high": None, "role": None, "audit": [], "text": hashlib.sha256(), "first": True}
                if e["edit"] != "insert":
                    if e["turn"] is not None and e["turn"] != state["high"]:
                        state["low"] = e["turn"] if state["low"] is None else state["low"]
                        state["high"] = e["turn"]
                        state["numbers"] += 1
                    role = e["role"][:1]
                    state["illegal"] += state["role"] is not None and not FOLLOWING.fullmatch(state["role"] + role)
                    state["role"] = role
                    if e["fault"]:
                        state[e["fault"]] += 1
                state["cost"] += COST[e["edit"]] + (CUT_OFF if e["fault"] == "truncated" and e["edit"] != "delete" else 0)
                state["audit"].append(e["edit"][0].upper())
                if e["new_role"] is not None:
                    state["text"].update(("" if state["first"] else "\n").encode() + f"{e['new_role']}:{e['new_text']}".encode())
                    state["first"] = False
            yield pa.RecordBatch.from_pylist([{n: r[n] for n in names} for r in out], schema)
        yield pa.RecordBatch.from_pylist([{n: r[n] for n in names} for r in ([row()] if state else [])], schema)

    kinds = ["long"] * 7 + ["string"] * 2
    schema = pa.schema([(n, pa.int64() if k == "long" else pa.string()) for n, k in zip(names, kinds, strict=True)])
    return edits.mapInArrow(run, ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True)))
