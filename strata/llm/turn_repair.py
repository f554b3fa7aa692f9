"""Repair the turn structure of conversations at the least cost.

A sound conversation is an optional system turn and then one or more pairs of a
user turn and an assistant turn, or nothing at all. Blank turns and repeated ones
must go, all others may stay, take another role or go, and empty turns may be put
in anywhere. Of equally cheap repairs the one whose edits come first in the
alphabet is taken.

Conversations are sorted by turn and streamed: each task carries the cheapest way
to every state of the grammar from batch to batch. As soon as all ways agree on
the past, it is written out, so hardly any text is held. Where they don't agree for
long, turns and their choices (one number each) go to the task's own temporary
file. A repeated turn is found beforehand by an aggregate over hashes, so no task
remembers what a conversation has said.

Nulls and odd rows: a null role or text counts as one space, null turns come
first, rows with equal turns follow role and text. Rows without a conversation id
form one conversation. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import text_session

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a truncated turn costs unless it goes.
TRUNCATED_COST = 3
BLANKS = " \t\n\v\f\r"

#: The grammar: per state, what each role's initial leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
#: The role of a turn that is put in or changed, per state before it.
NEW_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
#: A state this much dearer than the best one never wins: from any state, six points of new turns and one deletion replace it.
HOPELESS = 10
#: Turns per block in the temporary file, and characters of text held before one is written.
BLOCK_TURNS, BLOCK_CHARS = 1 << 16, 1 << 24


def after_inserts(state: int) -> list[tuple[str, int]]:
    """The states that up to two new turns reach."""
    one = NEXT[state][NEW_ROLE[state][0]]
    return [("", state), (INSERT, one), (INSERT * 2, NEXT[one][NEW_ROLE[one][0]])]


@cache
def step(ways: tuple, initial: str, must_go: bool, truncated: bool) -> tuple[tuple, int, tuple]:
    """Extend the cheapest ways to all states by one turn.

    ``ways`` holds (state, cost above the best, alphabetical rank) of every live
    state. Returns the new ways, the growth of the best cost, and for each new
    state the state before and the edits between.
    """
    best: dict[int, tuple] = {}
    for state, cost, rank in ways:
        for inserts, here in after_inserts(state):
            choices = [(DELETE, here, 0)]
            if not must_go:
                choices.append((REROLE, NEXT[here][NEW_ROLE[here][0]], TRUNCATED_COST * truncated))
                if initial in NEXT[here]:
                    choices.append((KEEP, NEXT[here][initial], TRUNCATED_COST * truncated))
            for edit, there, more in choices:
                found = (cost + COST[INSERT] * len(inserts) + COST[edit] + more, rank, inserts + edit, state)
                best[there] = min(found, best.get(there, found))
    least = min(x[0] for x in best.values())
    live = {there: x for there, x in best.items() if x[0] <= least + HOPELESS}
    order = sorted(live, key=lambda there: live[there][1:3])
    new = tuple((there, live[there][0] - least, order.index(there)) for there in sorted(live))
    return new, least, tuple((there, live[there][3], live[there][2]) for there in sorted(live))


class Repair:
    """The repair of one conversation; passes finished edits to ``emit`` as (edit, role, text)."""

    def __init__(self, emit: Callable[[str, str, str], None]):
        self.emit, self.ways, self.cost = emit, ((START, 0, 0),), 0
        self.links: list[tuple] = []  # the different sets of choices, named by number below
        self.numbers: dict[tuple, int] = {}
        self.codes, self.turns, self.chars = array("i"), [], 0
        self.file, self.blocks = None, []

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        initial = role[:1]
        self.ways, more, back = step(self.ways, initial if initial in ("s", "u", "a") else "", must_go, truncated)
        self.cost += more
        before = back[0][1]
        if all(x[1] == before for x in back):
            self.write(before)
        number = self.numbers.get(back)
        if number is None:
            number = self.numbers[back] = len(self.links)
            self.links.append({there: (source, edits) for there, source, edits in back})
        self.codes.append(number)
        self.turns.append((role, text))
        self.chars += len(text)
        if len(self.codes) >= BLOCK_TURNS or self.chars >= BLOCK_CHARS:
            self.spill()

    def spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        at = self.file.seek(0, 2)
        pickle.dump(self.codes, self.file)
        self.blocks.append((at, self.file.tell()))
        pickle.dump(self.turns, self.file)
        self.codes, self.turns, self.chars = array("i"), [], 0

    def load(self, at: int):
        self.file.seek(at)
        return pickle.load(self.file)

    def trace(self, codes: array, state: int) -> tuple[int, list]:
        """Go back through a block from its last state: its first state, and per turn the state before and the edits."""
        chosen = []
        for number in reversed(codes):
            state, edits = self.links[number][state]
            chosen.append((state, edits))
        return state, chosen[::-1]

    def write(self, state: int) -> None:
        """Write out all held turns, which end in ``state``."""
        _, last = start, _ = self.trace(self.codes, state)
        ends = []
        for at, _ in reversed(self.blocks):
            ends.append(start)
            start, _ = self.trace(self.load(at), start)
        for (codes, turns), end in zip(self.blocks, reversed(ends), strict=True):
            self.edit(self.trace(self.load(codes), end)[1], self.load(turns))
        self.edit(last, self.turns)
        if self.file:
            self.file.close()
        self.codes, self.turns, self.chars, self.file, self.blocks = array("i"), [], 0, None, []

    def edit(self, chosen: list, turns: list) -> None:
        for (state, edits), (role, text) in zip(chosen, turns, strict=True):
            for edit in edits:
                if edit == INSERT:
                    self.emit(edit, NEW_ROLE[state], "")
                    state = NEXT[state][NEW_ROLE[state][0]]
                else:
                    self.emit(edit, NEW_ROLE[state] if edit == REROLE else role, text)

    def finish(self) -> int:
        """Complete the conversation and return its cost."""
        ends = []
        for state, cost, rank in self.ways:
            ends += [(cost + COST[INSERT] * len(inserts), rank, inserts, state) for inserts, there in after_inserts(state) if there in COMPLETE]
        more, _, inserts, state = min(ends)
        self.write(state)
        for edit in inserts:
            self.emit(edit, NEW_ROLE[state], "")
            state = NEXT[state][NEW_ROLE[state][0]]
        return self.cost + more


class Report:
    """Counts faults of one conversation, turn by turn, and sums up its repair."""

    def __init__(self, conversation, passed_on: Callable | None = None):
        self.conversation, self.passed_on = conversation, passed_on
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.first = self.last = self.before = None
        self.audit, self.hash, self.written = bytearray(), hashlib.sha256(), 0
        self.repair = Repair(self.edited)

    def edited(self, edit: str, role: str, text: str) -> None:
        self.audit += edit.encode()
        if self.passed_on:
            self.passed_on(self.conversation, len(self.audit), edit, role, text)
        elif edit != DELETE:
            self.hash.update(("\n" * (self.written > 0) + f"{role}:{text}").encode())
            self.written += 1

    def add(self, turn: int | None, role: str, text: str, said: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        ink = text.rstrip(BLANKS)
        blank, same = not ink, said or self.before == (turn, role, text)
        cut = not blank and not same and ink[-1] not in ".!?"
        self.blank += blank
        self.duplicate += same and not blank
        self.truncated += cut
        self.illegal += self.before is not None and self.before[1][:1] + role[:1] not in ("su", "ua", "au")
        self.before = turn, role, text
        self.repair.add(role, text, blank or same, cut)

    def finish(self) -> dict:
        cost = self.repair.finish()
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return {"conversation": self.conversation, "gaps": gaps, "blank": self.blank, "duplicate": self.duplicate, "truncated": self.truncated,
                "illegal": self.illegal, "cost": cost, "audit": self.audit.decode(), "repaired_sha256": self.hash.hexdigest()}


def reports(batches: Iterator[pa.RecordBatch], passed_on: Callable | None = None) -> Iterator[Report]:
    """Every conversation of a sorted stream of turns, once its last turn was read; None after each batch."""
    now = None
    for batch in batches:
        for conversation, *turn in zip(*(batch.column(c).to_pylist() for c in ("conversation", "turn", "role", "text", "said")), strict=True):
            if now is None or conversation != now.conversation:
                if now is not None:
                    yield now
                now = Report(conversation, passed_on)
            now.add(*turn)
        yield None
    if now is not None:
        yield now


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def summed_up(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for report in reports(batches):
            if report is not None:
                done.append(report.finish())
            elif done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    return run


def rewritten(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        keep = lambda *row: rows.append(dict(zip(schema.names, row, strict=True))) if row[2] != DELETE else None
        for report in reports(batches, keep):
            if report is not None:
                report.finish()
            if len(rows) >= 2000 or report is None:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows.clear()
        yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def in_order(turns: DataFrame) -> DataFrame:
    """Turns by conversation and time; ``said`` marks those whose role and text occurred at an earlier turn."""
    text_session(turns.sparkSession)
    filled = turns.select(F.col("conv_id").alias("conversation"), F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    # Two hashes of 64 bits stand for role and text.
    hashed = filled.withColumns({"h": F.xxhash64("role", "text"), "i": F.xxhash64("text", "role")})
    again = hashed.groupBy("conversation", "h", "i").agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = again.select(F.col("conversation").alias("c2"), F.col("h").alias("h2"), F.col("i").alias("i2"), "first")
    said = F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))
    marked = hashed.join(again, F.expr("conversation <=> c2 AND h = h2 AND i = i2"), "left").select(*filled.columns, said.alias("said"))
    return marked.repartition("conversation").sortWithinPartitions("conversation", F.col("turn").asc_nulls_first(), "role", "text")


def arrow_schema(turns: DataFrame, columns: str) -> tuple[str, pa.Schema]:
    from pyspark.sql.pandas.types import to_arrow_schema

    ddl = f"conversation {turns.schema['conv_id'].dataType.simpleString()}, {columns}"
    return ddl, to_arrow_schema(turns.sparkSession.createDataFrame([], ddl).schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``place`` (rising within a conversation), ``edit`` (K, R or I), ``role`` and ``text``.
    """
    ddl, schema = arrow_schema(turns, "place long, edit string, role string, text string")
    return in_order(turns).mapInArrow(rewritten(schema), ddl).withColumnRenamed("conversation", "conv_id")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its faults, the ``cost`` and edits (``audit``) of its repair and the repaired text's hash.

    ``conversations`` may name ids (``conv_id``) that must have a row even if no turn is left of them.
    """
    ddl, schema = arrow_schema(turns, ", ".join(f"{c} long" for c in COUNTS) + ", audit string, repaired_sha256 string")
    found = in_order(turns).mapInArrow(summed_up(schema), ddl)
    if conversations is None:
        return found.withColumnRenamed("conversation", "conv_id")
    ids = conversations.select("conv_id").distinct()
    every = ids.join(found, F.expr("conv_id <=> conversation"), "left").drop("conversation")
    return every.fillna(0, COUNTS).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
