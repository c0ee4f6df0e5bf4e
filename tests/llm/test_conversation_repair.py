"""Repairs against a search over all edits. All conversations here are made up for the tests."""

import heapq
import random

from pluvio.llm import conversation_repair
from pluvio.llm.conversation_repair import Repair, Turn

FOLLOWS = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}


def cheapest(turns):
    """Cost and initials of the best edits, from a search in order of cost and initials."""
    done, queue = set(), [(0, "", 0, "")]
    while queue:
        cost, edits, at, last = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        options = [("I", 3, at, role) for role in "ua" if last in FOLLOWS[role]]
        if at < len(turns):
            role, fault = turns[at].role[:1], turns[at].fault
            options.append(("D", 4, at + 1, last))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                options += [("K", extra, at + 1, role)] * (last in FOLLOWS.get(role, ()))
                options += [("R", 3 + extra, at + 1, new) for new in "ua" if last in FOLLOWS[new]]
        for edit, more, after, state in options:
            heapq.heappush(queue, (cost + more, edits + edit, after, state))


def test_edits_equal_a_full_search(monkeypatch):
    monkeypatch.setattr(conversation_repair, "OPEN_EDITS", 2)
    rng = random.Random(1)
    for _ in range(1500):
        turns = [Turn(rng.choice(["system", "user", "assistant", "", "x"]), str(i), rng.choice(["", "", "truncated", "blank", "duplicate"])) for i in range(rng.randrange(12))]
        repair = Repair()
        edits = [e for t in turns for e in repair.add(t)] + repair.finish()
        assert (repair.cost, "".join(e.edit[0] for e in edits)) == cheapest(turns)


def test_final_edits_leave_memory():
    repair = Repair()
    for i in range(20_000):
        repair.add(Turn(("user", "assistant")[i % 2], "text", "truncated" if i % 7 == 0 else ""))
        assert len(repair.open) <= 2 * conversation_repair.OPEN_EDITS


ROWS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "user", "Hello."),
    (1, 1, "user", "Hello."),
    (1, 3, "user", "Fine."),
    (2, None, "user", None),
    (2, 5, None, "Who?"),
    (None, 0, "user", "Yes."),
]


def test_conversations_are_repaired_whatever_the_rows(spark):
    turns = spark.createDataFrame([(*r, 0) for r in ROWS], "conv_id bigint, turn bigint, role string, text string, fault int")
    rows = sorted(conversation_repair.repair_conversations(turns).collect(), key=lambda r: (r.conv_id or 0, r.position))
    edits = {c: [(r.edit, r.role, r.text) for r in rows if r.conv_id == c] for c in (None, 1, 2)}
    assert edits[1] == [("Keep", "system", "Be kind."), ("Keep", "user", "Hello."), ("Delete", "user", "Hello."), ("Rerole", "assistant", "Fine.")]
    assert edits[2] == [("Delete", "user", ""), ("Delete", "", "Who?")]
    assert edits[None] == [("Keep", "user", "Yes."), ("Insert", "assistant", "")]
    others = spark.createDataFrame([(1,), (9,), (9,)], "conv_id bigint")
    report = {r.conv_id: r for r in conversation_repair.repair_report(turns, others).collect()}
    assert (report[1].gaps, report[1].duplicate, report[1].illegal, report[1].cost, report[1].audit) == (1, 1, 2, 7, "KKDR")
    assert len(report) == 4 and report[9].cost == 0 and report[9].audit == ""
    assert conversation_repair.repair_report(turns.limit(0)).collect() == []
