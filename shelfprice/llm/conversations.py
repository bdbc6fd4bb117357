"""Repair of conversations whose messages are blank, repeated, cut off or out of turn.

A repaired conversation is empty or has an optional system message and then pairs of a user's and
an assistant's message. The cheapest edits are found message by message, in order: for each role
that the conversation could stand at, one survivor is kept, a leaf of a tree of edits. As soon as
all survivors descend from the same edit it is final and leaves the tree, so memory holds only what is
still open. Survivors of equal cost are compared by all their open edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1  # of every cut off message that stays
ROLES = {"u": "user", "a": "assistant"}
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}  # initials that may follow; "" is the beginning
MOST_BEHIND = 5  # a survivor that costs more than this above another can never win: the other one can insert
#                  a pair and delete a system message for less
FAULTS = [None, "blank", "duplicate", "truncated"]


class Edit:
    """An edit, the one before it and how many survivors and later edits need it."""

    __slots__ = ("before", "letter", "role", "text", "depth", "uses")

    def __init__(self, before: Edit | None, letter: str, role: str | None, text: str | None):
        self.before, self.letter, self.role, self.text = before, letter, role, text
        self.depth, self.uses = (before.depth + 1 if before else 0), 0


def precedes(x: tuple[Edit, str], y: tuple[Edit, str]) -> bool:
    """Whether the letters of all edits up to x sort before those up to y; each is an edit and one more letter."""
    (a, of_a), (b, of_b) = x, y
    while a is not b:
        if a.depth >= b.depth:
            of_a, a = of_a + a.letter, a.before
        else:
            of_b, b = of_b + b.letter, b.before
    return of_a[::-1] < of_b[::-1]


class Repair:
    """The cheapest edits of one conversation, given out as soon as they are certain; then `cost` is theirs."""

    def __init__(self):
        self.root = Edit(None, "", None, None)
        self.survivors: dict[str, tuple[int, Edit]] = {"": (0, self.root)}
        self.root.uses = 1
        self.open, self.cost = 0, 0

    def _advance(self, options: list[tuple[str, int, Edit, str, str | None, str | None]]) -> None:
        """Keep the best of `options` (initial reached, cost, edit before, letter, role, text) for each initial."""
        best: dict[str, tuple] = {}
        for option in options:
            known = best.get(option[0])
            if known is None or option[1] < known[1] or option[1] == known[1] and precedes(option[2:4], known[2:4]):
                best[option[0]] = option
        least = min(option[1] for option in best.values())
        before, self.survivors = self.survivors, {}
        for initial, cost, edit, letter, role, text in best.values():
            if cost <= least + MOST_BEHIND:
                if letter:
                    edit.uses += 1
                    edit = Edit(edit, letter, role, text)
                    self.open += 1
                edit.uses += 1
                self.survivors[initial] = cost, edit
        for _, edit in before.values():
            edit.uses -= 1
            while not edit.uses and edit is not self.root:
                edit, self.open = edit.before, self.open - 1
                edit.uses -= 1

    def _insert(self) -> None:
        """Let each survivor go on with inserted messages."""
        for _ in range(2):
            self._advance([(at, cost, edit, "", None, None) for at, (cost, edit) in self.survivors.items()] + [
                (to, cost + COSTS[INSERT], edit, INSERT, ROLES[to], "")
                for at, (cost, edit) in self.survivors.items() for to in NEXT[at] if to in ROLES])

    def add(self, role: str, text: str, fault: str | None) -> None:
        """Take the next message."""
        self._insert()
        options = []
        for at, (cost, edit) in self.survivors.items():
            options.append((at, cost + COSTS[DELETE], edit, DELETE, role, text))
            if fault in ("blank", "duplicate"):
                continue
            stays = cost + (TRUNCATED_COST if fault == "truncated" else 0)
            for to in NEXT[at]:
                if role[:1] == to:
                    options.append((to, stays + COSTS[KEEP], edit, KEEP, role, text))
                elif to in ROLES:
                    options.append((to, stays + COSTS[REROLE], edit, REROLE, ROLES[to], text))
        self._advance(options)

    def certain(self) -> list[Edit]:
        """The edits that all survivors share and that were not given out before."""
        path, (_, edit) = [], next(iter(self.survivors.values()))
        while edit is not self.root:
            path.append(edit)
            edit = edit.before
        shared = []
        while path and self.root.uses == 1:
            self.root = path.pop()
            shared.append(self.root)
        self.open -= len(shared)
        self.root.before = None
        return shared

    def finish(self) -> list[Edit]:
        """The remaining edits, after the last message."""
        self._insert()
        ends = [("end", cost, edit, "", None, None) for at, (cost, edit) in self.survivors.items() if at in ("", "a")]
        self._advance(ends)
        self.cost = self.survivors["end"][0]
        return self.certain()


def edits_of(messages: Iterator[tuple[str, str, str | None]], repair: Repair) -> Iterator[Edit]:
    """The cheapest edits of the messages (role, text, fault) of a conversation, in order."""
    look = 64
    for message in messages:
        repair.add(*message)
        if repair.open >= look:
            yield from repair.certain()
            look = max(64, 2 * repair.open)
    yield from repair.finish()


def ordered_messages(conversations: DataFrame) -> DataFrame:
    """The messages of each conversation in one task and in order of `turn`, nulls first, with their fault.

    A message's fault is the first of: blank; duplicate, if role and text occurred earlier; truncated, if
    its last visible character is not one of `.!?`. Null roles and texts count as one space.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), 1).when(F.col("copy") > 1, 2)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), 3).otherwise(0))
    return (rows.repartition("conv_id").withColumn("copy", copy).withColumn("fault", fault)
            .sortWithinPartitions("conv_id", "turn", "role", "text", "copy").select("conv_id", "turn", "role", "text", "fault"))


def by_conversation(batches: Iterator[pa.RecordBatch]):
    """(conv_id, its rows) for each conversation of sorted batches; rows are read as they are needed."""
    return groupby((row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))), lambda row: row[0])


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that put `conversations` (conv_id, turn, role, text) in order.

    Returns conv_id, position, edit, role and text in the order of the repaired conversation. Edits are K (kept),
    R (given another role), I (inserted, without text) and D (deleted; with role and text as they were). Of equally
    cheap edits those whose letters sort first are taken. Rows without conv_id are one conversation; other
    columns are ignored.
    """

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        names = ["conv_id", "position", "edit", "role", "text"]
        pack = lambda: pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema(
            [("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]))
        for conv, messages in by_conversation(batches):
            found = edits_of(((role, text, FAULTS[fault]) for *_, role, text, fault in messages), Repair())
            for position, edit in enumerate(found):
                rows.append((conv, position, edit.letter, edit.role, edit.text))
                if len(rows) == 5_000:
                    yield pack()
                    rows.clear()
        yield pack()

    return ordered_messages(conversations).mapInArrow(repaired, "conv_id long, position long, edit string, role string, text string")


def repair_summary(conversations: DataFrame) -> DataFrame:
    """What is wrong with each of `conversations` and how `repair_conversations` mends it.

    Returns conv_id; gaps (turns missing between the first and the last); blank, duplicate and truncated (messages
    by fault); illegal (neighbouring roles that may not follow each other); cost and audit (letters) of the edits;
    and repaired_sha256 of the repaired messages, `role:text` joined by line ends.
    """
    names = ["conv_id", "gaps", *FAULTS[1:], "illegal", "cost", "audit", "repaired_sha256"]

    def summary(conv: int | None, messages: Iterator[tuple]) -> tuple:
        faults, illegal, last, turns, distinct = [0] * len(FAULTS), 0, None, [None, None], 0

        def counted():
            nonlocal illegal, last, distinct
            for _, turn, role, text, fault in messages:
                faults[fault] += 1
                illegal += last is not None and last + role[:1] not in ("su", "ua", "au")
                last = role[:1]
                if turn is not None and turn != turns[1]:
                    turns[:] = [turn if turns[0] is None else turns[0], turn]
                    distinct += 1
                yield role, text, FAULTS[fault]

        repair, audit, digest, line = Repair(), [], hashlib.sha256(), ""
        for edit in edits_of(counted(), repair):
            audit.append(edit.letter)
            if edit.letter != DELETE:
                digest.update(f"{line}{edit.role}:{edit.text}".encode())
                line = "\n"
        gaps = turns[1] - turns[0] + 1 - distinct if distinct else 0
        return conv, gaps, *faults[1:], illegal, repair.cost, "".join(audit), digest.hexdigest()

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows], pa.int64()), *map(pa.array, list(zip(*rows))[1:])], names)
        for conv, messages in by_conversation(batches):
            rows.append(summary(conv, messages))
            if len(rows) == 5_000:
                yield pack(rows)
                rows.clear()
        if rows:
            yield pack(rows)

    return ordered_messages(conversations).mapInArrow(
        summaries, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
