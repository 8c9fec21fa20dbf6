"""Repair the structure of conversations by their cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Each turn may be kept, get another role or be deleted, and empty turns may be
inserted. A Viterbi search over four states (nothing yet, after a system, a user or an assistant turn)
keeps the cheapest edits that lead to each state; of equally cheap ones, those whose initials
come first in ASCII order.

The edits of all states form a tree that points back to earlier edits. Each edit counts what
still builds on it and goes when that is nothing. As soon as all states share an edit, it is
final and handed on, so a conversation of any length takes little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What keeping a turn that breaks off adds.
TRUNCATED_COST = 1
ROLES = {"u": "user", "a": "assistant"}

EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: State that follows a state and the initial of a turn's role; others are not allowed.
NEXT = {
    (EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SOUND_ENDS = (EMPTY, ASSISTANT)

WHITE_SPACE, SENTENCE_ENDS = " \t\n\x0b\x0c\r", ".!?"
_EDITS = "conv_id long, place long, edit string, cost int, fault string, turn long, old_role string, role string, text string"
_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


class Edit:
    """A node of the tree: an edit, the edit before it, and the edits and states that build on it."""

    __slots__ = ("before", "kind", "role", "row", "after", "states")

    def __init__(self, before: Edit | None, kind: str, role: str | None, row: tuple | None):
        self.before, self.kind, self.role, self.row = before, kind, role, row
        self.after: set[Edit] = set()
        self.states = 0


class Search:
    """The Viterbi search over one conversation, a row at a time."""

    def __init__(self):
        self.root = Edit(None, "", None, None)
        self.best: dict[int, tuple[int, Edit]] = {}
        self._take(self.best, EMPTY, 0, self.root)
        self._insert(self.best)

    def _open_edits(self, edit: Edit) -> str:
        """Initials of the edits that are not final yet, up to the given one."""
        found = []
        while edit is not self.root:
            found.append(edit.kind)
            edit = edit.before
        return "".join(reversed(found))

    def _take(self, best: dict[int, tuple[int, Edit]], state: int, cost: int, edit: Edit) -> None:
        edit.states += 1
        if edit.before is not None:
            edit.before.after.add(edit)
        if state in best:
            self._drop(best[state][1])
        best[state] = cost, edit

    def _drop(self, edit: Edit) -> None:
        """A state lets go of an edit; what nothing builds on any more leaves the tree."""
        edit.states -= 1
        while not edit.states and not edit.after and edit is not self.root:
            edit.before.after.discard(edit)
            edit = edit.before

    def _offer(self, best: dict, state: int, cost: int, before: Edit, kind: str, role: str | None, row: tuple | None) -> bool:
        """Reach a state by one more edit if that is cheaper, or as cheap and first in order."""
        if state in best:
            known, other = best[state]
            if cost > known or cost == known and self._open_edits(before) + kind >= self._open_edits(other):
                return False
        self._take(best, state, cost, Edit(before, kind, role, row))
        return True

    def _insert(self, best: dict[int, tuple[int, Edit]]) -> None:
        """Insert turns wherever that reaches a state more cheaply."""
        changed = True
        while changed:
            changed = False
            for (state, role), target in NEXT.items():
                if state in best and role in ROLES:
                    cost, before = best[state]
                    changed |= self._offer(best, target, cost + COST[INSERT], before, INSERT, role, None)

    def add(self, role: str, fault: str | None, row: tuple) -> None:
        """Consider the next row; ``role`` is the initial of its role."""
        best: dict[int, tuple[int, Edit]] = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for state, (cost, before) in self.best.items():
            self._offer(best, state, cost + COST[DELETE], before, DELETE, None, row)
            if fault not in ("blank", "duplicate"):
                if (state, role) in NEXT:
                    self._offer(best, NEXT[state, role], cost + COST[KEEP] + extra, before, KEEP, role, row)
                for new in ROLES:
                    if (state, new) in NEXT:
                        self._offer(best, NEXT[state, new], cost + COST[REROLE] + extra, before, REROLE, new, row)
        self._insert(best)
        # Whatever may follow the first two states may follow an assistant turn too, once a system
        # turn that would be kept is deleted. Without states that can't win, edits become final.
        cost = best[ASSISTANT][0]
        for state, more in ((EMPTY, COST[DELETE]), (SYSTEM, 0)):
            if state in best and best[state][0] > cost + more:
                self._drop(best.pop(state)[1])
        for _, edit in self.best.values():
            self._drop(edit)
        self.best = best

    def final(self) -> Iterator[Edit]:
        """Edits that all states share and that were not handed on yet."""
        while not self.root.states and len(self.root.after) == 1:
            self.root = self.root.after.pop()
            self.root.before = None
            yield self.root

    def end(self) -> Iterator[Edit]:
        """The remaining edits of the cheapest sound conversation."""
        state = min((s for s in SOUND_ENDS if s in self.best), key=lambda s: (self.best[s][0], self._open_edits(self.best[s][1])))
        for other, (_, edit) in self.best.items():
            if other != state:
                self._drop(edit)
        self.best = {state: self.best[state]}
        last = self.best[state][1]
        while self.root is not last:
            self.root = self.root.after.pop()
            yield self.root


def fault_of(text: str, again: bool) -> str | None:
    """First fault of a turn: blank, a duplicate of an earlier one, or truncated."""
    words = text.rstrip(WHITE_SPACE)
    if not words:
        return "blank"
    if again:
        return "duplicate"
    return None if words[-1] in SENTENCE_ENDS else "truncated"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)


def _arrow(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(", "))])


#: Rows handed to Spark at once.
BATCH = 10_000


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, out = _arrow(_EDITS), []
    search, current, place = None, None, 0

    def hand_on(edits: Iterator[Edit]) -> None:
        nonlocal place
        for edit in edits:
            turn, old_role, text, fault = edit.row or (None, None, "", None)
            role = old_role if edit.kind == KEEP else ROLES.get(edit.role)
            cost = COST[edit.kind] + (TRUNCATED_COST if fault == "truncated" and edit.kind != DELETE else 0)
            out.append((current, place, edit.kind, cost, fault, turn, old_role, role, text))
            edit.row = None
            place += 1

    for conv_id, turn, role, text, again in _rows(batches):
        if search is None or conv_id != current:
            if search is not None:
                hand_on(search.end())
            search, current, place = Search(), conv_id, 0
        fault = fault_of(text, again)
        search.add(role[:1], fault, (turn, role, text, fault))
        hand_on(search.final())
        if len(out) >= BATCH:
            yield _table(out, schema)
            out.clear()
    if search is not None:
        hand_on(search.end())
    if out:
        yield _table(out, schema)


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation sound, in order.

    ``turns`` has ``conv_id, turn, role, text``; other columns don't matter. Rows of a
    conversation are taken by turn, NULL turns first, and rows of the same turn by role and
    text. A NULL role or text is read as one space; rows without a conv_id are one conversation.

    Returns one row per edit: ``conv_id``; ``place`` in the conversation, from 0; ``edit`` (K
    keep, R other role, D delete, I insert) and its ``cost``; the row's ``fault`` (blank, duplicate,
    truncated or NULL), ``turn`` and ``old_role``; ``role``, NULL for a deleted row; ``text``.
    Blank and duplicate rows are always deleted. Rows of a conversation lie together and in order.
    """
    or_space = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), or_space("role"), or_space("text"))
    # One shuffle serves the search for repeated rows and the order of turns.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("again", F.row_number().over(same) > 1)
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text", "again").mapInArrow(_edits, _EDITS)


class _Report:
    """Sums of one conversation's edits."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.role = None
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.empty = True

    def add(self, edit: str, cost: int, fault: str | None, turn: int | None, old_role: str | None, role: str | None, text: str) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            if self.role is not None:
                self.illegal += self.role[:1] + old_role[:1] not in ("su", "ua", "au")
            self.role = old_role
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
        if edit != DELETE:
            self.digest.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
            self.empty = False

    def row(self, conv_id: int | None) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, out, report, current = _arrow(_REPORT), [], None, None
    for conv_id, _, edit, cost, *rest in _rows(batches):
        if report is None or conv_id != current:
            if report is not None:
                out.append(report.row(current))
            report, current = _Report(), conv_id
        report.add(edit, cost, *rest)
        if len(out) >= BATCH:
            yield _table(out, schema)
            out.clear()
    if report is not None:
        out.append(report.row(current))
    if out:
        yield _table(out, schema)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation from the result of ``repair``, taken as it is, without a shuffle between them.

    ``gaps``: turns missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` rows; ``illegal``: neighbouring rows whose roles may not follow each other;
    ``cost`` of the repair; ``audit``: the initials of its edits; ``repaired_sha256``: digest of
    the repaired turns as lines of ``role:text``.
    """
    return edits.mapInArrow(_reports, _REPORT)
