"""Repair the turns of conversations with the fewest changes.

A sound conversation may open with a system turn; after it, user and assistant
take turns, and the assistant has the last word. Blank and repeated turns must
go, and truncated ones cost extra to keep. The cheapest edits are found by
divide and conquer: costs carried forward from the start and back from the end
meet in the middle, the best state to cross in is chosen, and each half is solved
on its own. So a conversation of any length needs little memory beside its result.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from reelstats.session import stored

SPACE = r"[\x20\x09-\x0D]"
#: What an edit costs. Keeping a turn is free.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NEVER = 1 << 60

#: What the repaired turns so far end with: nothing, or a turn of the system, the user or the assistant.
STATES = "-sua"
#: The role that must follow each state, as a state, if it isn't the system's opening turn.
NEXT = (2, 2, 3, 2)
#: Edits of one turn in the order of their written form; small letters stand for an inserted turn in front (IK, IR).
EDITS = "DkrKR"
#: Turns that are solved at once, without being halved.
BLOCK = 256
#: Turns per piece when a conversation is spread over tasks, as a power of two.
PIECE = 12


@lru_cache(maxsize=None)
def moves(turn: str) -> tuple[tuple[tuple[int, int, int], ...], ...]:
    """For each state, the ways to treat a turn: ``(edit, cost, next state)``, edits in order.

    A turn is the initial of its role (``s``, ``u``, ``a``, else ``o``), a capital
    if it is truncated, or ``x`` if it must go.
    """
    role, extra = STATES.find(turn.lower()), TRUNCATED if turn.isupper() else 0
    found = []
    for state in range(4):
        ways = [(0, DELETE, state)]
        if turn != "x":
            for before, cost, keep, rerole in ((NEXT[state], INSERT, 1, 2), (state, 0, 3, 4)):
                after = NEXT[before]
                if role == after or (before, role) == (0, 1):
                    ways.append((keep, cost + extra, role))
                if role != after:
                    ways.append((rerole, cost + REROLE + extra, after))
        found.append(tuple(ways))
    return tuple(found)


def costs_before(turns: str, after: list[int]) -> list[int]:
    """The least cost from each state before ``turns`` on, given those after them."""
    for turn in reversed(turns):
        after = [min(cost + after[to] for _, cost, to in ways) for ways in moves(turn)]
    return after


def costs_after(turns: str, state: int) -> list[tuple[int, int]]:
    """From ``state``, the least cost of reaching each state, and the place of its edits among those of all states.

    Of equally cheap edits those written first count. As no edit's written form
    begins another's, the first difference decides.
    """
    reached = {state: (0, 0)}
    for turn in turns:
        best: dict[int, tuple[int, tuple[int, int]]] = {}
        for before, (spent, place) in reached.items():
            for edit, cost, to in moves(turn)[before]:
                way = (spent + cost, (place, edit))
                if to not in best or way < best[to]:
                    best[to] = way
        order = sorted(written for _, written in best.values())
        reached = {to: (spent, order.index(written)) for to, (spent, written) in best.items()}
    return [reached.get(to, (NEVER, 0)) for to in range(4)]


def cheapest(turns: str, state: int, after: list[int], block: int = BLOCK) -> tuple[str, str]:
    """The cheapest edits of ``turns`` and the state after each, by the costs that follow the last turn."""
    if len(turns) <= max(block, 1):
        left = [after]
        for turn in reversed(turns):
            left.append(costs_before(turn, left[-1]))
        edits, states = [], []
        for turn, rest in zip(turns, left[-2::-1], strict=True):
            _, edit, state = min((cost + rest[to], edit, to) for edit, cost, to in moves(turn)[state])
            edits.append(EDITS[edit])
            states.append(STATES[state])
        return "".join(edits), "".join(states)
    half = len(turns) // 2
    forward, back = costs_after(turns[:half], state), costs_before(turns[half:], after)
    meet = min(range(4), key=lambda q: (forward[q][0] + back[q], forward[q][1]))
    first = cheapest(turns[:half], state, [0 if q == meet else NEVER for q in range(4)], block)
    second = cheapest(turns[half:], meet, after, block)
    return first[0] + second[0], first[1] + second[1]


@lru_cache(maxsize=1 << 16)
def repair(turns: str, block: int = BLOCK) -> tuple[int, str, str]:
    """Least cost of repairing ``turns``, their edits, and the state after each.

    If the last state is the user's, an assistant's turn is added at the end.
    """
    end = [0, NEVER, INSERT, 0]
    return costs_before(turns, end)[0], *cheapest(turns, 0, end, block)


def _repaired(pieces: pd.Series) -> pd.DataFrame:
    """Solve conversations that come in pieces, and cut the results like them."""
    rows = []
    for parts in pieces:
        turns = "".join(parts)
        # Short conversations recur, long ones would only fill the memory of results.
        cost, edits, states = (repair if len(turns) <= BLOCK else repair.__wrapped__)(turns)
        cuts = [0]
        for part in parts:
            cuts.append(cuts[-1] + len(part))
        cut = lambda text: [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        rows.append((cost, states[-1:] == "u", cut(edits), cut(states)))
    return pd.DataFrame(rows, columns=["cost", "open", "edits", "states"])


def inspected(turns: DataFrame) -> DataFrame:
    """The rows of ``turns(conv_id, turn, role, text)`` in order, each with its first fault.

    Conversations are sorted by turn (null first), then role and text. ``at``
    numbers all rows in that order, with gaps. ``fault`` is ``blank`` (nothing but
    white space, or null), ``duplicate`` (role and text seen earlier in the
    conversation), ``truncated`` (doesn't end in ``.``, ``!`` or ``?``) or null.
    Rows are sorted in ranges, so a long conversation spreads over tasks.
    """
    rows = turns.select("conv_id", "turn", "role", "text").withColumn("_start", F.substring("text", 1, 32))
    order = ["conv_id", "turn", "role", "_start"]
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order, "text").drop("_start")
                  .withColumn("at", F.monotonically_increasing_id()), "conversation-turns")
    firsts = (rows.groupBy("conv_id", "role", F.md5("text")).agg(F.min("at").alias("at"))
              .select("at", F.lit(True).alias("first")))
    blank = F.coalesce(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(True))
    fault = (F.when(blank, "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?]{SPACE}*\z"), "truncated"))
    return rows.join(firsts, "at", "left").select("conv_id", "at", "turn", "role", "text", fault.alias("fault"))


def initial(role: Column) -> Column:
    first = F.substring(role, 1, 1)
    return F.when(first.isin("s", "u", "a"), first).otherwise("o")


def solved(rows: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`inspected` rows.

    ``conv_id, audit, cost``, the counts ``blank, duplicate, truncated, illegal``
    (neighbours whose roles may not follow each other) and ``pieces``, which
    :func:`repaired_turns` reads. The audit has the initials of the edits in
    order: Keep, Rerole, Delete, Insert. Of equally cheap audits, the one that
    sorts first is taken. A turn is one character here, as in its audit.
    """
    faults = ["blank", "duplicate", "truncated"]
    role = initial(F.col("role"))
    turn = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role))
            .otherwise(role))
    joined = lambda name: F.array_join(F.transform("rows", lambda x: x[name]), "")
    pieces = (rows.groupBy("conv_id", F.shiftright("at", PIECE).alias("piece"))
              .agg(F.array_sort(F.collect_list(F.struct("at", role.alias("role"), turn.alias("turn")))).alias("rows"),
                   *[F.count_if(F.col("fault") == f).alias(f) for f in faults])
              .select("conv_id", "piece", F.get("rows", F.lit(0))["at"].alias("start"), joined("role").alias("roles"),
                      joined("turn").alias("turns"), *faults))
    whole = pieces.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("piece", "start", "roles", "turns"))).alias("pieces"),
        *[F.sum(f).alias(f) for f in faults])
    roles = F.array_join("pieces.roles", "")
    legal = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    fix = F.pandas_udf(_repaired, "cost long, open boolean, edits array<string>, states array<string>")
    whole = whole.withColumn("illegal", (F.length(roles) - 1 - legal).cast("long")).withColumn("fix", fix("pieces.turns"))
    audit = F.array_join("fix.edits", "")
    for letter in "kr":
        audit = F.replace(audit, F.lit(letter), F.lit("I" + letter.upper()))
    return whole.select(
        "conv_id", F.concat(audit, F.when(F.col("fix.open"), "I").otherwise("")).alias("audit"), "fix.cost", *faults, "illegal",
        F.arrays_zip(F.col("pieces.piece").alias("piece"), F.col("pieces.start").alias("start"),
                     F.col("fix.edits").alias("edits"), F.col("fix.states").alias("states")).alias("pieces"))


def repaired_turns(rows: DataFrame, solutions: DataFrame) -> DataFrame:
    """The repaired conversations, a row for each turn: ``conv_id, position, role, text``.

    Takes the results of :func:`inspected` and :func:`solved`. ``position`` sorts
    the turns of a conversation. Inserted turns have an empty text. Kept turns
    have their role as it was written.
    """
    names = F.create_map(*[F.lit(x) for x in ("s", "system", "u", "user", "a", "assistant")])
    parts = (solutions.select("conv_id", F.size("pieces").alias("n"), F.posexplode("pieces").alias("i", "part"))
             .select("conv_id", F.col("part.piece").alias("piece"), "part.start", "part.edits", "part.states",
                     (F.col("i") == F.col("n") - 1).alias("last")))
    mine = lambda text: F.substring(F.col(text), (F.col("at") - F.col("start") + 1).cast("int"), F.lit(1))
    turns = (rows.withColumn("piece", F.shiftright("at", PIECE)).join(parts, ["conv_id", "piece"])
             .select("conv_id", "at", "role", "text", mine("edits").alias("edit"), mine("states").alias("state"),
                     (F.col("last") & (F.col("at") - F.col("start") + 1 == F.length("edits"))).alias("last")))
    turn = lambda step, role, text: F.struct(F.struct("at", F.lit(step).alias("step")).alias("position"),
                                             role.alias("role"), text.alias("text"))
    edit, state = F.col("edit"), F.col("state")
    made = F.array_compact(F.array(
        F.when(edit.isin("k", "r"), turn(0, F.when(state == "a", "user").otherwise("assistant"), F.lit(""))),
        F.when(edit != "D", turn(1, F.when(edit.isin("k", "K"), F.col("role")).otherwise(names[state]), F.col("text"))),
        F.when(F.col("last") & (state == "u"), turn(2, F.lit("assistant"), F.lit("")))))
    return turns.select("conv_id", F.explode(made).alias("made")).select("conv_id", "made.position", "made.role", "made.text")


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns of all conversations, and one row of figures for each conversation.

    See :func:`repaired_turns` and :func:`solved`. Null ids form one conversation;
    other columns of ``turns`` are left out. An empty table gives two empty ones.
    """
    rows = stored(inspected(turns.withColumn("conv_id", F.struct("conv_id"))), "inspected-turns")
    solutions = stored(solved(rows), "conversation-audits")
    made = repaired_turns(rows, solutions)
    return (made.withColumn("conv_id", F.col("conv_id.conv_id")),
            solutions.drop("pieces").withColumn("conv_id", F.col("conv_id.conv_id")))
