"""Repair the structure of conversations at the least cost, by weighted parsing of spans.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn, or
nothing at all.  A state says what came last: nothing yet (0), a system turn (1), a user turn (2) or
an assistant turn (3).  The nonterminal (p, q) of the grammar stands for turns that lead from state p
to state q, which gives rules in Chomsky normal form, (p, q) -> (p, r) (r, q), and edits of one turn as
leaves.  The cell of a nonterminal over a span of turns holds the cheapest edits (cost, audit).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3  # what each edit costs, and a truncated turn that stays
ROLES = {"u": "user", "a": "assistant"}
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}  # the state after a turn of this role
_SOUND = (0, 3)  # states in which a conversation may end

_BLANK = " \t\n\v\f\r"

Cells = dict[tuple[int, int], tuple[int, str]]


def _joined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken together.

    Of equal costs the least audit wins.  Edits of the same turns that cost the same never begin with
    one another, so the least parts make the least whole.
    """
    cells: Cells = {}
    for (p, r), (cost, audit) in left.items():
        for (start, q), (more, rest) in right.items():
            if start == r:
                found = (cost + more, audit + rest)
                if (p, q) not in cells or found < cells[p, q]:
                    cells[p, q] = found
    return cells


def _insertions() -> Cells:
    """The closure over inserted turns: ways from state to state that use up no given turn."""
    cells: Cells = {(p, p): (0, "") for p in range(4)}
    steps = cells | {(p, q): (INSERT, "I") for (p, role), q in _NEXT.items() if role in ROLES}
    while (more := _joined(cells, steps)) != cells:
        cells = more
    return cells


_INSERTED = _insertions()


@lru_cache(maxsize=100_000)
def _edited(turns: str) -> tuple[tuple[tuple[int, int], tuple[int, str]], ...]:
    """The cells over a short span of turns, each one letter as ``_letter`` gives it."""
    if len(turns) > 1:
        return tuple(_parsed(turns).items())
    edits: Cells = {(p, p): (DELETE, "D") for p in range(4)}
    if turns != "x":
        extra = TRUNCATED if turns.isupper() else 0
        for (p, role), q in _NEXT.items():
            if role == turns.lower():
                edits[p, q] = (KEEP + extra, "K")
            elif role in ROLES:
                edits[p, q] = (REROLE + extra, "R")
    return tuple(_joined(_joined(_INSERTED, edits), _INSERTED).items())


def _parsed(turns: str) -> Cells:
    """The cells over a span of any length, built bottom-up from spans of one, two, four turns and so on.

    Every way through the states crosses the middle of a span in exactly one state, so one split of a
    span is enough to find the least of each cell, and the work grows with the number of turns.
    """
    size = 8 if len(turns) > 8 else 1  # spans of eight turns are remembered
    cells = [dict(_edited(turns[i:i + size])) for i in range(0, len(turns), size)]
    while len(cells) > 1:
        cells = [_joined(*pair) if len(pair) == 2 else pair[0] for pair in (cells[i:i + 2] for i in range(0, len(cells), 2))]
    return cells[0]


def _letter(role: str, fault: str | None) -> str:
    """What the parser needs to know of a turn: x must go, else its role; upper case if truncated."""
    if fault in ("blank", "duplicate"):
        return "x"
    letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return letter.upper() if fault == "truncated" else letter


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn (role, text): blank, duplicate, truncated or none."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(_BLANK)
        found.append("blank" if not text else "duplicate" if turn in seen else None if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The least cost, its edits in order (D, I, K, R) and the repaired turns (role, text)."""
    cells = _parsed("".join(map(_letter, (role for role, _ in turns), faults(turns)))) if turns else _INSERTED
    cost, audit = min(cells[0, state] for state in _SOUND if (0, state) in cells)
    repaired, state, rest = [], 0, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        initial = role[:1] if edit == "K" else "a" if state == 2 else "u"
        repaired.append((role if edit == "K" else ROLES[initial], text))
        state = _NEXT[state, initial]
    return cost, audit, repaired


_SCHEMA = ("conv_id bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
           "audit string, repaired array<struct<role: string, text: string>>")


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Find the faults of every conversation and repair it with the cheapest edits.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.  Turns are taken in the
    order of turn, missing numbers first, then of role and text.  A missing role or text counts as one
    space.  Keeping a turn costs nothing, another role 3, deleting 4, inserting an empty turn 3, and
    leaving a truncated turn 3.  Blank turns and repeated ones (also repeated rows) are always deleted.

    Returns one row per conversation: conv_id, gaps (numbers missing between the first and the last
    turn), blank, duplicate and truncated (turns by their first fault), illegal (neighbours whose roles
    cannot follow each other), cost, audit (the edits in order: Delete, Insert, Keep, Rerole) and
    repaired, a list of (role, text).  Conversations that only ``ids`` (conv_id) names have no turns
    and no faults.  A conversation is one row of the result, so it has to fit into one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    known = turns.select("conv_id", "turn", turn.alias("row"))
    if ids is not None:
        known = known.unionByName(ids.select("conv_id").distinct(), allowMissingColumns=True)
    grouped = known.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).alias("gaps"),
        F.sort_array(F.collect_list("row")).alias("rows"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(7)]
            for rows in batch.column(2):
                said = [(row["role"].as_py(), row["text"].as_py()) for row in rows]
                found = faults(said)
                roles = [role[:1] for role, _ in said]
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
                cost, audit, repaired = repair(said)
                for column, value in zip(columns, [*(found.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost,
                                                   audit, [{"role": role, "text": text} for role, text in repaired]]):
                    column.append(value)
            types = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, columns, types)], names)

    names = ["conv_id", "gaps", *(field.split()[0] for field in _SCHEMA.split(", ")[1:7]), "repaired"]
    return grouped.mapInArrow(parse, _SCHEMA.replace("conv_id bigint,", "conv_id bigint, gaps bigint,"))
