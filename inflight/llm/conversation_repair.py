"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user's and
an assistant's turn. Turns may be kept, given the role of user or assistant, or deleted,
and empty turns of either role may be inserted, each at a cost. Blank and repeated turns
must go; turns that end in the middle of a sentence cost extra if they stay.

The turns are aligned with every feasible length of the sound sequence (Wagner and
Fischer's table of edit costs). The cheapest alignment so far limits the lengths worth
trying and the diagonals of the table that can matter (Ukkonen's bands). Of all cheapest
alignments, the one whose audit, a string of edits, sorts first is chosen. Long
conversations are aligned in blocks, for each role that can stand at a block's ends, so
work grows in proportion to the turns.

Turns are ordered by number, nulls first, then by role and text. A null role is no known
role, a null text is blank. Each conversation is one row of the result, so its text has
to fit into a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from inflight.operators.calls import ship_library

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLOCK = 8  # turns aligned at once
LEGAL_PAIRS = {"su", "ua", "au"}
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}  # what may follow each role of a sound sequence
ROLES = {"u": "user", "a": "assistant"}

RESULT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<role: string, text: string>>"
)
SPACES = " \t\n\x0b\x0c\r"


def targets(before: str, last: str, n: int, limit: int) -> Iterator[str]:
    """Sound sequences that follow ``before`` and end in ``last``, nearest in length to ``n`` turns first.

    ``limit`` is what an alignment may cost.
    """
    shortest, longest = max(0, n - limit // DELETE_COST), n + limit // INSERT_COST
    for length in sorted(range(shortest, longest + 1), key=lambda size: abs(size - n)):
        for first in NEXT[before] if length else [""]:
            target = first + ("ua" * length)[: length - 1] if first == "s" else ("ua" if first == "u" else "au") * length
            target = target[:length]
            if (target or before)[-1:] == last:
                yield target


def edit_cost(turn: str, role: str) -> int | None:
    """Cost of putting ``turn`` where the sound sequence has ``role`` (null: impossible).

    Turns are written as the initial of their role, in upper case if truncated, or as
    ``-`` if they have to be deleted.
    """
    extra = TRUNCATED_COST if turn.isupper() else 0
    if turn == "-" or turn.lower() != role and role == "s":
        return None
    return extra + (0 if turn.lower() == role else REROLE_COST)


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """The least cost of turning ``turns`` into ``target``, and the audit that sorts first (null: above ``limit``)."""
    n, m = len(turns), len(target)

    def shift(by: int) -> int:
        return INSERT_COST * by if by > 0 else -DELETE_COST * by

    band = [k for k in range(-n, m + 1) if shift(k) + shift(m - n - k) <= limit]
    if not band:
        return None
    far = limit + 1
    costs = [dict.fromkeys(range(max(0, i + band[0]), min(m, i + band[-1]) + 1), far) for i in range(n + 1)]
    costs.append({})
    for i in range(n, -1, -1):
        row, below = costs[i], costs[i + 1]
        for j in reversed(row):
            best = 0 if i == n and j == m else far
            if i < n:
                best = min(best, DELETE_COST + below.get(j, far))
                if j < m and (edit := edit_cost(turns[i], target[j])) is not None:
                    best = min(best, edit + below.get(j + 1, far))
            if j < m and target[j] != "s":
                best = min(best, INSERT_COST + row.get(j + 1, far))
            row[j] = best
    if costs[0].get(0, far) > limit:
        return None
    audit, i, j = [], 0, 0
    while i < n or j < m:
        left = costs[i][j]
        if i < n and left == DELETE_COST + costs[i + 1].get(j, far):
            audit.append(DELETE)
            i += 1
        elif j < m and target[j] != "s" and left == INSERT_COST + costs[i].get(j + 1, far):
            audit.append(INSERT)
            j += 1
        else:
            audit.append(KEEP if turns[i].lower() == target[j] else REROLE)
            i, j = i + 1, j + 1
    return costs[0][0], "".join(audit)


@lru_cache(maxsize=1 << 16)
def cheapest(turns: str, before: str, last: str) -> tuple[int, str] | None:
    """Cost and audit of the best sound sequence for one block of turns, between two roles."""
    # Deleting all turns and inserting up to three is always possible, if there is any way between the two roles.
    limit, best = DELETE_COST * len(turns) + 3 * INSERT_COST, None
    for target in targets(before, last, len(turns), limit):
        if found := align(turns, target, limit):
            best = min(best, found) if best else found
            limit = best[0]
    return best


def edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation."""
    states = {"": (0, "")}
    for at in range(0, len(turns), BLOCK):
        block, after = turns[at : at + BLOCK], {}
        for before, (cost, audit) in states.items():
            for last in ("", "s", "u", "a"):
                if found := cheapest(block, before, last):
                    reached = (cost + found[0], audit + found[1])
                    after[last] = min(after.get(last, reached), reached)
        states = after
    return min(states[last] for last in ("", "a") if last in states)


def repair(turns: list[dict]) -> dict:
    """Faults and repair of one conversation, given its turns in order."""
    seen, code = set(), []
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for turn in turns:
        last = (turn["text"] or "").rstrip(SPACES)[-1:]
        initial = (turn["role"] or "")[:1]
        initial = initial if initial and initial in "sua" else "x"
        fault = "blank" if not last else "duplicate" if (turn["role"], turn["text"]) in seen else "truncated" if last not in ".!?" else None
        seen.add((turn["role"], turn["text"]))
        if fault:
            faults[fault] += 1
        code.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    initials = [(turn["role"] or "")[:1] for turn in turns]
    numbers = {turn["turn"] for turn in turns} - {None}
    cost, audit = edits("".join(code))
    repaired, at, before = [], 0, ""
    for edit in audit:
        if edit != INSERT:
            turn = turns[at]
            at += 1
        if edit == DELETE:
            continue
        before = initials[at - 1] if edit == KEEP else NEXT[before][-1]
        repaired.append(
            {"role": turn["role"], "text": turn["text"]} if edit == KEEP
            else {"role": ROLES[before], "text": "" if edit == INSERT else turn["text"]}
        )
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "turns": repaired,
    }


def repaired(turns: str | Column = "turns") -> Column:
    """Faults and repair of each conversation, an array of ``struct<turn, role, text>`` in order."""
    ship_library()
    spark_type = T._parse_datatype_string(RESULT)
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for conversations in batches:
            yield pa.array([repair(c.as_py()) for c in conversations], arrow_type)

    return F.arrow_udf(run, spark_type).asNondeterministic()(F.col(turns) if isinstance(turns, str) else turns)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``; ``gaps`` (numbers missing between the first and last turn); the turns whose
    first fault is to be ``blank``, a ``duplicate`` of an earlier one or ``truncated``; ``illegal``
    (neighbours whose roles can't follow each other); the ``cost`` and ``audit`` of the repair (``K``
    keep, ``R`` change the role, ``D`` delete, ``I`` insert); and the repaired ``turns``.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", repaired().alias("found")).select("conv_id", "found.*")
