"""Repair of conversations whose turns are missing, repeated, cut short or out of turn.

A sound conversation is empty, or an optional system turn and then user and
assistant by turns, ending with the assistant. Each conversation gets the cheapest
edits that make it one: keep a turn, give it another role, delete it, or insert
an empty turn. Blank and repeated turns must go; a turn without closing mark may
stay at a price.

The turns become symbols of role and fault, and equal neighbours one run. The
costs of one symbol from state to state form a small matrix under (min, +); a run
of any length is passed with the matrix's binary powers, which are kept. The
edits themselves are then unrolled from front to back.

Turns are sorted by turn (nulls first), then role and text. Null roles and texts
count as one space. All turns of one conversation are handled together, but their
texts never leave the JVM.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
_NEVER = 1 << 40

# What a conversation ends with so far: nothing, the system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The one role that may be inserted or assigned in each state, and the state after it.
_DUE = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
_KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_LEGAL = {"su", "ua", "au"}

BLANK, REPEATED, CUT, SOUND = "b", "r", "c", "-"


class Repair(NamedTuple):
    cost: int
    audit: str
    rows: list[int]  # the turn behind each repaired turn, or -1 for an inserted one
    roles: list[str | None]  # its new role, or null if it keeps its own


def _edits(symbol: str) -> list[tuple[str, dict[int, int], int]]:
    """Name, moves between states and cost of each edit of a turn, in order of name."""
    initial, fault = symbol
    if fault in (BLANK, REPEATED):
        return [("D", {s: s for s in _DUE}, DELETE)]
    extra = UNFINISHED if fault == CUT else 0
    due = {s: after for s, (_, after) in _DUE.items()}
    return [("D", {s: s for s in _DUE}, DELETE), ("K", _KEPT.get(initial, {}), extra), ("R", due, REROLE + extra)]


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """The least costs if turns may be inserted first."""
    found = []
    for state in _DUE:
        best, spent = costs[state], 0
        for _ in _DUE:
            state, spent = _DUE[state][1], spent + INSERT
            best = min(best, spent + costs[state])
        found.append(best)
    return tuple(found)


@lru_cache(maxsize=4096)
def _passed(symbol: str, power: int) -> tuple[tuple[int, ...], ...]:
    """Costs from state to state over ``2 ** power`` turns of one symbol."""
    if power:
        half = _passed(symbol, power - 1)
        return tuple(tuple(min(a + half[m][to] for m, a in enumerate(row)) for to in _DUE) for row in half)
    columns = []
    for to in _DUE:
        once = [min([cost for _, moves, cost in _edits(symbol) if moves.get(state) == to], default=_NEVER) for state in _DUE]
        columns.append(_with_inserts(once))
    return tuple(zip(*columns))


def _before(costs: tuple[int, ...], symbol: str, power: int) -> tuple[int, ...]:
    return tuple(min(a + b for a, b in zip(row, costs)) for row in _passed(symbol, power))


@lru_cache(maxsize=20_000)
def repair_turns(symbols: str) -> Repair:
    """The cheapest edits of turns given as pairs of role initial and fault; of several, the first by alphabet."""
    runs = [(symbol, len(list(same))) for symbol, same in groupby(symbols[i : i + 2] for i in range(0, len(symbols), 2))]
    ahead = [_with_inserts([0, _NEVER, _NEVER, 0])]  # costs from each state on, at the end of each run
    for symbol, length in reversed(runs):
        costs = ahead[-1]
        for power in range(length.bit_length()):
            if length >> power & 1:
                costs = _before(costs, symbol, power)
        ahead.append(costs)
    total = ahead.pop()[START]

    state, audit, rows, roles, row = START, [], [], [], 0

    def add(edit: str, source: int, role: str | None) -> None:
        audit.append(edit)
        rows.append(source)
        roles.append(role)

    for symbol, length in runs:
        inner = [ahead.pop()]
        for _ in range(length):
            inner.append(_before(inner[-1], symbol, 0))
        left = inner.pop()
        edits = _edits(symbol)
        while inner:
            then = inner[-1]
            fits = [(name, moves[state]) for name, moves, cost in edits if state in moves and cost + then[moves[state]] == left[state]]
            if left[_DUE[state][1]] + INSERT == left[state] and (not fits or fits[0][0] > "I"):
                add("I", -1, _DUE[state][0])
                state = _DUE[state][1]
                continue
            name, after = fits[0]
            if name == "D":
                audit.append(name)
            else:
                add(name, row, _DUE[state][0] if name == "R" else None)
            state, left, row = after, then, row + 1
            inner.pop()
    while state not in (START, ASSISTANT):
        add("I", -1, _DUE[state][0])
        state = _DUE[state][1]
    return Repair(total, "".join(audit), rows, roles)


def _judge(initials: str, faults: str, keys: list[str]) -> tuple:
    seen: set[str] = set()
    marks = []
    for fault, key in zip(faults, keys):
        marks.append(REPEATED if fault != BLANK and key in seen else fault)
        seen.add(key)
    illegal = sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:]))
    repair = repair_turns("".join(a + b for a, b in zip(initials, marks)))
    return marks.count(BLANK), marks.count(REPEATED), marks.count(CUT), illegal, *repair


_JUDGED = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, rows array<int>, roles array<string>"


def repair_conversations(turns: DataFrame, deleted: Column | None = None) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``: its faults, edits and repaired turns.

    ``gaps`` counts missing turn numbers. ``blank``, ``duplicate`` (role and text
    stood earlier) and ``truncated`` (no closing mark) count turns by their first
    fault, ``illegal`` neighbours whose roles can't follow each other. ``audit``
    names the edits in order: Delete, Insert, Keep, Rerole; ``repaired`` holds the
    new ``(role, text)``. Turns where ``deleted`` holds are left out, but their
    conversation is listed.
    """

    @F.pandas_udf(_JUDGED)
    def judged(initials: pd.Series, faults: pd.Series, keys: pd.Series) -> pd.DataFrame:
        found = [_judge(*row) for row in zip(initials, faults, keys)]
        return pd.DataFrame(found, columns=[c.split()[0] for c in _JUDGED.split(", ")])

    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    last = F.right(F.rtrim(text, F.lit(WHITE)), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(*".!?"), SOUND).otherwise(CUT)
    turn = F.struct(
        "turn", role.alias("role"), text.alias("text"), F.when(role == "", "?").otherwise(F.left(role, F.lit(1))).alias("initial"),
        fault.alias("fault"), F.md5(F.concat_ws(":", F.length(role), role, text)).alias("key"),
    )
    kept = turn if deleted is None else F.when(~F.coalesce(deleted, F.lit(False)), turn)
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(kept)).alias("_turns"))
    numbers = F.filter(F.col("_turns.turn"), lambda t: t.isNotNull())
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0)).cast("long")
    chats = chats.withColumn("_judged", judged(F.array_join("_turns.initial", ""), F.array_join("_turns.fault", ""), F.col("_turns.key")))
    repaired = lambda row, i: F.struct(
        F.coalesce(F.get("_judged.roles", i), F.get("_turns", row)["role"]).alias("role"), F.coalesce(F.get("_turns", row)["text"], F.lit("")).alias("text")
    )
    counts = ("blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return chats.select("conv_id", gaps.alias("gaps"), *[f"_judged.{c}" for c in counts], F.transform("_judged.rows", repaired).alias("repaired"))


def repair_digests(turns: DataFrame, deleted: Column | None = None) -> DataFrame:
    """``repair_conversations`` with a checksum of the repaired turns in place of their texts."""
    line = lambda t: F.concat(t["role"], F.lit(":"), t["text"])
    found = repair_conversations(turns, deleted)
    return found.withColumn("repaired_sha256", F.sha2(F.array_join(F.transform("repaired", line), "\n"), 256)).drop("repaired")
