"""Cheapest repair of conversations with lost, blank, repeated or mislabelled turns.

A repaired conversation is empty, or it has an optional system turn and then
pairs of a user and an assistant turn. Each turn is kept, given another role or
deleted, and empty turns may be inserted. The cheapest edits come from a Viterbi
search with four states: the role of the last turn so far.

The search reads a conversation turn by turn. The edits that lead to each state
form a tree of backpointers with reference counts. Once all states descend from
one node, the edits up to it are final and leave memory, so a task holds only
the turns whose edits are still open. Of equally cheap edits, those whose
initials come first in ASCII order win; this compares the whole open part of
both paths.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.arrow import arrow_schema

WHITE = " \t\n\x0b\x0c\r"
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
# States by the role of the last turn: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
BEFORE = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# Open edits from which on a search for final ones pays.
OPEN_EDITS = 32

EDITS = "conv_id bigint, position bigint, edit string, role string, text string"
REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


class Turn(NamedTuple):
    role: str
    text: str
    fault: str = ""


class Edit(NamedTuple):
    """What happens to a turn (``Keep``, ``Rerole``, ``Delete``) or between turns (``Insert``), and the turn after it."""

    edit: str
    role: str
    text: str


class Node:
    """An edit on the path to a state. ``users`` counts the edits that follow it and the states that end here."""

    __slots__ = ("parent", "depth", "jump", "users", "edit", "state")

    def __init__(self, parent: Node | None, edit: str = "", state: int = START):
        self.parent, self.edit, self.state, self.users = parent, edit, state, 0
        if parent is None:
            self.depth, self.jump = 0, self
        else:
            # Pointers far back, at distances that depend on the depth alone, find a common ancestor in few steps.
            far = parent.jump
            self.depth = parent.depth + 1
            self.jump = far.jump if parent.depth - far.depth == far.depth - far.jump.depth else parent


def precedes(a: Node, b: Node) -> bool:
    """True if the initials of the edits up to ``a`` come before those up to ``b``."""
    shorter = a.depth < b.depth
    while a.depth > b.depth:
        a = a.jump if a.jump.depth >= b.depth else a.parent
    while b.depth > a.depth:
        b = b.jump if b.jump.depth >= a.depth else b.parent
    if a is b:
        return shorter
    while a.parent is not b.parent:
        a, b = (a.jump, b.jump) if a.jump is not b.jump else (a.parent, b.parent)
    return a.edit < b.edit


@lru_cache(maxsize=None)
def moves(initial: str, fault: str) -> list[tuple[str, int, int, int | None]]:
    """Edits of a turn as (edit, cost, state before, state after); a deleted turn leaves the state."""
    found = [("Delete", DELETE, state, state) for state in range(4)]
    if fault in ("blank", "duplicate"):
        return found
    extra = TRUNCATED if fault else 0
    own = INITIALS.get(initial)
    found += [("Keep", extra, state, own) for state in BEFORE.get(own, ())]
    return found + [("Rerole", REROLE + extra, state, new) for new in ROLES if new != own for state in BEFORE[new]]


class Repair:
    """Repairs one conversation. ``add`` and ``finish`` return the edits that have become final."""

    def __init__(self):
        self.root = Node(None)
        self.root.users = 1
        self.best: dict[int, tuple[int, Node]] = {START: (0, self.root)}
        self.open: deque[Turn] = deque()
        self.cost = 0
        self._search_at = OPEN_EDITS
        self._insert(self.best)

    def add(self, turn: Turn) -> list[Edit]:
        self.open.append(turn)
        best: dict[int, tuple[int, Node]] = {}
        for edit, cost, before, after in moves(turn.role[:1], turn.fault):
            if before in self.best:
                self._offer(best, before, edit, cost, after, self.best)
        self._insert(best)
        # After an assistant turn every continuation is open, but for a system turn, which can be deleted instead.
        for state, slack in ((START, DELETE), (SYSTEM, 0)):
            if state in best and best[state][0] > best[ASSISTANT][0] + slack:
                self._release(best.pop(state)[1])
        for _, node in self.best.values():
            self._release(node)
        self.best = best
        return self._settle() if len(self.open) >= self._search_at else []

    def finish(self) -> list[Edit]:
        ends = [self.best[s] for s in (START, ASSISTANT) if s in self.best]
        cost, node = ends[0]
        for other in ends[1:]:
            if other[0] < cost or (other[0] == cost and precedes(other[1], node)):
                cost, node = other
        self.cost = cost
        return self._leave(self._path(node))

    def _offer(self, best: dict, before: int, edit: str, cost: int, after: int, source: dict) -> None:
        """Go from ``before`` to ``after`` if that is the best way there so far."""
        cost += source[before][0]
        known = best.get(after)
        if known and known[0] < cost:
            return
        node = Node(source[before][1], edit, after)
        if known and known[0] == cost and not precedes(node, known[1]):
            return
        node.parent.users += 1
        node.users = 1
        best[after] = (cost, node)
        if known:
            self._release(known[1])

    def _insert(self, best: dict) -> None:
        """Insert empty turns where that is the best way to a state. More than a pair in a row never is."""
        for before, after in ((START, USER), (SYSTEM, USER), (ASSISTANT, USER), (USER, ASSISTANT)):
            if before in best:
                self._offer(best, before, "Insert", INSERT, after, best)

    def _release(self, node: Node) -> None:
        node.users -= 1
        while not node.users and node is not self.root:
            node = node.parent
            node.users -= 1

    def _path(self, node: Node) -> list[Node]:
        path = []
        while node is not self.root:
            path.append(node)
            node = node.parent
        return path[::-1]

    def _settle(self) -> list[Edit]:
        """The edits that all states share. The next search waits until twice as many turns are open as are left."""
        path, final = self._path(next(iter(self.best.values()))[1]), []
        for node in path:
            if self.root.users > 1:
                break
            final.append(node)
            node.parent = None
            self.root = node
        edits = self._leave(final)
        self._search_at = 2 * len(self.open) + OPEN_EDITS
        return edits

    def _leave(self, path: list[Node]) -> list[Edit]:
        edits = []
        for node in path:
            turn = Turn("", "") if node.edit == "Insert" else self.open.popleft()
            role = turn.role if node.edit in ("Keep", "Delete") else ROLES[node.state]
            edits.append(Edit(node.edit, role, turn.text))
        return edits


def checked_turns(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The turns of each conversation in order and in one partition, with the first fault of each turn.

    Each row of ``conversations`` (conv_id) adds a row without a fault column,
    so that conversations without turns are seen too. One shuffle by conv_id
    serves the search for repeated turns and the order. Both sorts may spill.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role, text, F.lit(True).alias("present"))
    if conversations is not None:
        nothing = [F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), F.lit(False).alias("present")]
        rows = rows.unionByName(conversations.select("conv_id").distinct().select("conv_id", *nothing))
    same = Window.partitionBy("conv_id", "present", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    seen = F.rtrim("text", F.lit(WHITE))
    fault = F.when(~F.col("present"), None).when(seen == "", "blank").when(F.col("copy") > 1, "duplicate")
    fault = fault.when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    rows = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "present", "turn", "role", "text", "copy")
    return rows.select("conv_id", "turn", "role", "text", "fault")


class _Report:
    """Counts, cost, edits and digest of one conversation, without its texts."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.repair = conv_id, Repair()
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.turns, self.first, self.last, self.illegal, self.before = 0, None, None, 0, None
        self.audit, self.digest, self.written = [], hashlib.sha256(), False

    def add(self, turn: int | None, found: Turn) -> None:
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first = turn if self.first is None else self.first
            self.last = turn
        if found.fault:
            self.faults[found.fault] += 1
        initial = found.role[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        self._write(self.repair.add(found))

    def _write(self, edits: list[Edit]) -> None:
        for edit, role, text in edits:
            self.audit.append(edit[0])
            if edit != "Delete":
                self.digest.update(f"{'\n' * self.written}{role}:{text}".encode())
                self.written = True

    def rows(self) -> list[tuple]:
        self._write(self.repair.finish())
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        counts = (gaps, *self.faults.values(), self.illegal, self.repair.cost)
        return [(self.conv_id, *counts, "".join(self.audit), self.digest.hexdigest())]

    def settled(self) -> list[tuple]:
        return []


class _Edits:
    """The edits of one conversation, given out as they become final."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.repair, self.position, self.ready = conv_id, Repair(), 0, []

    def add(self, turn: int | None, found: Turn) -> None:
        self._write(self.repair.add(found))

    def _write(self, edits: list[Edit]) -> None:
        for edit in edits:
            self.ready.append((self.conv_id, self.position, *edit))
            self.position += 1

    def settled(self) -> list[tuple]:
        out, self.ready = self.ready, []
        return out

    def rows(self) -> list[tuple]:
        self._write(self.repair.finish())
        return self.settled()


def _each_conversation(rows: DataFrame, result: type, schema: str) -> DataFrame:
    fields = T._parse_datatype_string(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = arrow_schema(fields)
        current = None
        for batch in batches:
            out = []
            for conv_id, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    out += current.rows() if current else []
                    current = result(conv_id)
                if fault is not None:
                    current.add(turn, Turn(role, text, fault))
            out += current.settled() if current else []
            yield _batch(out, target)
        if current:
            yield _batch(current.rows(), target)

    return rows.mapInArrow(run, fields)


def _batch(rows: list[tuple], target: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(target)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, target)], schema=target)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, position, edit, role and text: every edit of every conversation, in order.

    Rows other than ``Delete`` are the repaired conversation. ``turns`` has the
    columns conv_id, turn, role and text. Turns without a number come first;
    turns with equal numbers go by role and text. A null role or text counts as
    empty, and turns with a null conv_id are one conversation. A turn that
    repeats role and text of an earlier one is deleted, as is a blank one. An
    empty table gives an empty result, and other columns are ignored.
    """
    return _each_conversation(checked_turns(turns), _Edits, EDITS)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cost and initials of its edits, and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbouring turns whose
    roles can't follow each other. Each row of ``conversations`` gets a result, also
    without turns: zeros, no edits and the digest of an empty text. Other odd rows
    are handled as in ``repair_conversations``.
    """
    return _each_conversation(checked_turns(turns, conversations), _Report, REPORT)
