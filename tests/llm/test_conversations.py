"""Conversation repair against a search through all edits. All turns are made up for the test."""

import heapq
import itertools
import random

from reelstats.llm.conversations import inspected, repair, repaired

FOLLOWS = {"-": "u", "s": "u", "u": "a", "a": "u"}


def cheapest_audit(turns):
    """The least cost and, of its audits, the one that sorts first, by trying edits in order of cost."""
    heap = [(0, "", 0, "-")]
    while heap:
        cost, audit, i, state = heapq.heappop(heap)
        if i == len(turns) and state in "-a":
            return cost, audit
        heapq.heappush(heap, (cost + 5, audit + "I", i, FOLLOWS[state]))
        if i < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state))
        if i < len(turns) and turns[i] != "x":
            role, extra = turns[i].lower(), 5 * turns[i].isupper()
            if role == FOLLOWS[state] or (state, role) == ("-", "s"):
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role))
            heapq.heappush(heap, (cost + 1 + extra, audit + "R", i + 1, FOLLOWS[state]))


def audit_of(edits, states):
    return edits.replace("k", "IK").replace("r", "IR") + ("I" if states[-1:] == "u" else "")


def test_halving_finds_the_cheapest_audit_that_sorts_first():
    rnd = random.Random(3)
    cases = [c for n in range(4) for c in itertools.product("suaoSUAOx", repeat=n)]
    cases += [rnd.choices("suaoSUAOxuaua", k=rnd.randrange(4, 8)) for _ in range(500)]
    for case in map("".join, cases):
        expected = cheapest_audit(case)
        for block in (1, 2, 256):
            cost, edits, states = repair(case, block)
            assert (cost, audit_of(edits, states)) == expected, (case, block)


def test_repaired_turns_and_figures(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
            (2, None, "assistant", "I begin."), (2, 5, "user", None), (2, 6, "user", "I begin."), (2, 6, "user", "I begin."),
            (3, 0, "user", "no end"), (4, 0, None, "Who?"), (None, 0, "user", " \n"), (5, 0, "user", "Anyone?")]
    turns = spark.createDataFrame([(*r, "kept out") for r in rows], "conv_id long, turn long, role string, text string, fault string")
    made, figures = repaired(turns)
    got = {r.conv_id: tuple(r)[1:] for r in figures.collect()}
    # audit, cost, blank, duplicate, truncated, illegal
    assert got == {1: ("KKK", 0, 0, 0, 0, 0), 2: ("RDRD", 6, 1, 1, 0, 2), 3: ("D", 2, 0, 0, 1, 0), 4: ("D", 2, 0, 0, 0, 0),
                   5: ("D", 2, 0, 0, 0, 0), None: ("D", 2, 1, 0, 0, 0)}
    lines = [(r.conv_id, r.role, r.text) for r in made.orderBy("conv_id", "position").collect()]
    assert lines == [(1, "system", "Be kind."), (1, "user", "Hello."), (1, "assistant", "Hi!"),
                     (2, "user", "I begin."), (2, "assistant", "I begin.")]
    assert [x.count() for x in repaired(turns.limit(0))] == [0, 0]


def test_a_long_conversation_is_repaired_in_pieces(spark):
    rnd = random.Random(4)
    rows = [(7, i, rnd.choice(["user", "assistant", "tool"]), f"{i}" + rnd.choice(["", ".", "."])) for i in range(9000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made, figures = repaired(turns)
    code = "".join(("o" if r[2] == "tool" else r[2][0]) if r[3][-1] == "." else ("O" if r[2] == "tool" else r[2][0].upper())
                   for r in rows)
    figure = figures.first()
    cost, edits, states = repair(code)
    assert (figure.cost, figure.audit) == (cost, audit_of(edits, states))
    roles = [r.role for r in made.orderBy("position").collect()]
    assert roles == ["user", "assistant"] * (len(roles) // 2)
    assert inspected(turns).selectExpr("shiftright(at, 12)").distinct().count() > 1
