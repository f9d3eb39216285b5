"""The cheapest repair of damaged conversations, so that their roles alternate again.

A conversation should be empty or read ``system? (user assistant)+``. Its turns are parsed by that
grammar with several stacks alive at once. At each turn every stack may keep it, give it another
role, delete it or first insert a missing one, each at a price. An assistant's turn completes an
exchange, which is reduced at once, so the future of a stack depends on its top alone: of stacks
with equal tops only the cheapest lives on, and of equally cheap ones the one whose audit, the
initials of its edits, comes first. At most four stacks are alive at any time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Stack top and next role's initial -> new top.
SHIFT = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user",
         ("user", "a"): "answered", ("answered", "u"): "user"}
ACCEPTED = ("start", "answered")
ROLES = {"u": b"user", "a": b"assistant"}
REROLE, INSERT, DELETE, TRUNCATED = 3, 3, 4, 3
# From a stack within a dialogue, any other stack's best future costs at most this much more:
# delete a system turn and insert one turn.
MOST_REGRET = DELETE + INSERT
# Audits are compared by what was added since they were last ranked, this many edits ago at most.
RANK_AFTER = 256
BLANKS = " \t\n\x0b\x0c\r"
REPORT_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, repaired_sha256 string")


class Stack(NamedTuple):
    """The cheapest way to a stack top: its cost, and its audit as a rank, new edits and older ones."""
    cost: int
    rank: int
    edits: str
    older: tuple | None
    written: object  # SHA-256 of the repaired turns so far, never changed in place
    started: bool

    def edit(self, letter: str, cost: int, turn: bytes | None = None) -> Stack:
        written, started = self.written, self.started
        if turn is not None:
            written = written.copy()
            written.update(b"\n" + turn if started else turn)
            started = True
        return Stack(self.cost + cost, self.rank, self.edits + letter, self.older, written, started)

    def audit(self) -> str:
        parts, older = [self.edits], self.older
        while older:
            older, edits = older
            parts.append(edits)
        return "".join(reversed(parts))


class Parser:
    """Reads one conversation turn by turn in constant memory, its audit aside."""

    def __init__(self):
        self.stacks = {"start": Stack(0, 0, "", None, sha256(), False)}
        self.turns = 0

    @staticmethod
    def offer(stacks: dict[str, Stack], top: str, stack: Stack) -> bool:
        if top in stacks and stacks[top][:3] <= stack[:3]:
            return False
        stacks[top] = stack
        return True

    def insert(self) -> dict[str, Stack]:
        """The stacks with missing turns inserted where that gives a new or cheaper top."""
        stacks, open_ = dict(self.stacks), list(self.stacks)
        while open_:
            top = open_.pop()
            for initial, role in ROLES.items():
                after = SHIFT.get((top, initial))
                # A dearer stack isn't worth writing its turn.
                if after and (after not in stacks or stacks[top].cost + INSERT <= stacks[after].cost):
                    if self.offer(stacks, after, stacks[top].edit("I", INSERT, role + b":")):
                        open_.append(after)
        return stacks

    def read(self, role: bytes, text: bytes, unusable: bool, truncated: bool) -> None:
        stacks, initial = {}, role[:1].decode(errors="replace")
        extra = TRUNCATED if truncated else 0
        for top, stack in self.insert().items():
            self.offer(stacks, top, stack.edit("D", DELETE))
            if unusable:
                continue
            for to, name in ((initial, role), *ROLES.items()):
                after = SHIFT.get((top, to))
                if after and (name is role or to != initial):
                    letter, cost = ("K", extra) if name is role else ("R", REROLE + extra)
                    if after not in stacks or stack.cost + cost <= stacks[after].cost:
                        self.offer(stacks, after, stack.edit(letter, cost, name + b":" + text))
        bound = min((stacks[top].cost for top in ("user", "answered") if top in stacks), default=0) + MOST_REGRET
        if "user" in stacks or "answered" in stacks:
            stacks = {top: stack for top, stack in stacks.items() if stack.cost <= bound}
        self.turns += 1
        if self.turns % RANK_AFTER == 0:
            # Each audit ends with a turn's own edit here, so none continues another one.
            order = sorted({stack[1:3] for stack in stacks.values()})
            stacks = {top: stack._replace(rank=order.index(stack[1:3]), edits="", older=(stack.older, stack.edits))
                      for top, stack in stacks.items()}
        self.stacks = stacks

    def best(self) -> Stack:
        stacks = self.insert()
        return min((stacks[top] for top in ACCEPTED if top in stacks), key=lambda stack: stack[:3])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with their fault, if any, and ``copy``: how often a turn was said before.

    ``fault`` is blank, duplicate (same role and text as an earlier turn) or truncated (the last
    visible character ends no sentence).
    """
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    said = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(F.col("turn").asc_nulls_first())
    visible = F.rtrim("text", F.lit(BLANKS))
    return (rows.withColumn("copy", F.row_number().over(said))
            .withColumn("fault", F.when(visible == "", "blank").when(F.col("copy") > 1, "duplicate")
                        .when(~F.substring(visible, -1, 1).isin(".", "!", "?"), "truncated")))


TURN_ORDER = ("turn", "role", "text", "copy")


def report_conversation(conv_id: int | None, rows: Iterable[tuple]) -> dict:
    """Read the ordered turns (turn, role, text, fault) of one conversation and sum up its repair."""
    parser = Parser()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    illegal, turns, first, last, before = 0, 0, None, None, None
    for turn, role, text, fault in rows:
        if fault:
            faults[fault] += 1
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
        initial = role[:1]
        illegal += before is not None and before + initial not in (b"su", b"ua", b"au")
        before = initial
        parser.read(role, text, fault in ("blank", "duplicate"), fault == "truncated")
    best = parser.best()
    return {"conv_id": conv_id, "gaps": last - first + 1 - turns if turns else 0, **faults, "illegal": illegal,
            "cost": best.cost, "audit": best.audit(), "repaired_sha256": best.written.hexdigest()}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The faults and the cheapest repair of each conversation in ``turns`` (conv_id, turn, role, text).

    Turns are read by number, those without one first; turns of equal number by role and text.
    A null role or text counts as one space, and rows with a null conv_id form one conversation.
    Only the first letter of a role counts. Returns per conversation the numbers missing between
    its first and last turn (``gaps``), its ``blank``, ``duplicate`` and ``truncated`` turns,
    ``illegal`` neighbours, and the ``cost``, the ``audit`` and the SHA-256 of the repair.
    In an audit, K keeps a turn, R changes its role, D deletes it (as it must a blank or repeated
    one) and I inserts an empty one. An empty table gives no rows.

    A conversation's turns stream through one task, because its digest needs them in order; the
    task holds one batch of them at a time, whatever their number.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        reports, row = [], next(rows, None)

        def conversation(conv_id: int | None) -> Iterator[tuple]:
            nonlocal row
            while row is not None and row[0] == conv_id:
                yield row[1:]
                row = next(rows, None)

        while row is not None:
            reports.append(report_conversation(row[0], conversation(row[0])))
            if len(reports) == 1000:
                yield pa.RecordBatch.from_pylist(reports, REPORT_TYPE)
                reports = []
        yield pa.RecordBatch.from_pylist(reports, REPORT_TYPE)

    return (ordered_turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", *TURN_ORDER)
            .select("conv_id", "turn", F.col("role").cast("binary"), F.col("text").cast("binary"), "fault")
            .mapInArrow(repair, REPORT_SCHEMA))


REPORT_TYPE = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                         for name, kind in (column.split() for column in REPORT_SCHEMA.split(", "))])


def follow_audit(audit: str) -> Iterator[tuple[int | None, str | None]]:
    """For each turn of the repaired conversation: the number of the turn it comes from, and its role if new."""
    written, turn = sum(edit != "D" for edit in audit), 0
    place = -(written % 2)  # an odd number of turns begins with the system's
    for edit in audit:
        turn += edit != "I"
        if edit != "D":
            yield (None if edit == "I" else turn,
                   None if edit == "K" else ("user", "assistant")[place % 2])
            place += 1


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The repaired conversations (conv_id, turn, role, text), by the audits that ``reports`` holds for ``turns``.

    Turns are numbered from 0. Inserted ones have an empty text.
    """
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv_id, audit in zip(*(column.to_pylist() for column in batch.columns)):
                edits = [(conv_id, place, *edit) for place, edit in enumerate(follow_audit(audit))]
                if edits:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in
                         zip(zip(*edits), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                        ["conv", "place", "source", "new_role"])

    edits = reports.select("conv_id", "audit").mapInArrow(follow, "conv long, place long, source long, new_role string")
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_first(), *TURN_ORDER[1:]))
    numbered = ordered_turns(turns).withColumn("number", number)
    return (edits.join(numbered, F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("source") == F.col("number")), "left")
            .select(F.col("conv").alias("conv_id"), F.col("place").alias("turn"),
                    F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))
