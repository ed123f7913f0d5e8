"""Repair the structure of conversations: an optional system turn, then user and assistant in turn.

Faulty turns are found, and the cheapest edits that give a well-formed
conversation, by depth-first branch and bound. An explicit stack holds the open
prefixes of edits; a prefix is given up when its cost and the least cost of the
turns still to come exceed the best repair so far, or when another prefix has
led to the same point for less. What is left when the stack is empty is optimal.

Spark gathers and orders each conversation's turns; a conversation is one record,
of up to some hundred megabytes, and is repaired as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import bound_batches

WHITE_SPACE = " \t\n\x0b\x0c\r"
ENDS = (".", "!", "?")
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
# Where a conversation stands: at its start, or after the role with that initial. What may follow, and where it may end.
FOLLOWS = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}


def _steps(initial: str, fault: str, role: str) -> list[tuple[str, int, str]]:
    """(edit, cost, role afterwards) for all that can be done with a turn after ``role`` but inserting before it."""
    found = [("D", DELETE, role)]
    if fault not in "bd":
        unfinished = UNFINISHED if fault == "t" else 0
        if initial in FOLLOWS[role]:
            found.append(("K", unfinished, initial))
        if initial != FOLLOWS[role][-1]:
            found.append(("R", unfinished + REROLE, FOLLOWS[role][-1]))
    return found


def _least_costs(initials: str, faults: str) -> list[dict[str, float]]:
    """For each turn and role before it, the least cost of this turn and all later ones.

    Insertions are left out: one costs more than deleting the turn beside it,
    which shifts the roles as well. So no repair can cost less.
    """
    least = [{role: 0 if role in COMPLETE else math.inf for role in FOLLOWS}]
    for initial, fault in zip(reversed(initials), reversed(faults), strict=True):
        later = least[-1]
        least.append({role: min(cost + later[after] for _, cost, after in _steps(initial, fault, role)) for role in FOLLOWS})
    return least[::-1]


def _search(initials: str, faults: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of equally cheap ones, those that sort first.

    ``initials`` has a character for each turn's role, ``faults`` b, d or t for
    blank, duplicate and truncated turns and a space for others. Steps that
    promise the same cost are followed in order of their initials. So of two
    prefixes that reach a point at the same cost, the first one sorts first.
    """
    least, end = _least_costs(initials, faults), len(initials)
    cheapest_at: dict[tuple[int, str], float] = {}
    stack, edits, best = [(0, "", 0, 0, "")], [], (math.inf, "")
    while stack:
        at, role, cost, before, edit = stack.pop()
        if cost + least[at][role] > best[0] or cost >= cheapest_at.get((at, role), math.inf):
            continue
        cheapest_at[at, role] = cost
        edits[before:] = edit
        if at == end and role in COMPLETE:
            best = min(best, (cost, "".join(edits)))
        steps = [(cost + INSERT, "I", at, FOLLOWS[role][-1])]
        if at < end:
            steps += [(cost + more, e, at + 1, after) for e, more, after in _steps(initials[at], faults[at], role)]
        # The most promising step is put on the stack last, to be followed first.
        steps.sort(key=lambda s: (s[0] + least[s[2]][s[3]], s[1]), reverse=True)
        stack += [(then, after, total, len(edits), e) for total, e, then, after in steps if total + least[then][after] <= best[0]]
    return best


_remembered = lru_cache(50_000)(_search)


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """:func:`_search`, with the answers for short conversations remembered: many have the same shape."""
    return _remembered(initials, faults) if len(initials) <= 40 else _search(initials, faults)


def faults_of(turns: list[tuple[str, str]]) -> str:
    """The first fault of each (role, text): b for blank, d for duplicate, t for truncated, else a space."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(WHITE_SPACE)
        found.append("b" if not text else "d" if turn in seen else " " if text.endswith(ENDS) else "t")
        seen.add(turn)
    return "".join(found)


def edited(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The (role, text) that remain after ``edits``."""
    kept, at, last = [], 0, ""
    for edit in edits:
        if edit != "D":
            role, text = ("", "") if edit == "I" else turns[at]
            last = role[:1] if edit == "K" else FOLLOWS[last][-1]
            kept.append((role if edit == "K" else ROLES[last], text))
        at += edit != "I"
    return kept


_REPAIR = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>"
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for held in batch.column("turns").to_pylist():
            turns = [(t["role"] or "", t["text"] or "") for t in held]
            faults, initials = faults_of(turns), [role[:1] for role, _ in turns]
            illegal = sum(b not in FOLLOWS.get(a, ()) or not a for a, b in zip(initials, initials[1:], strict=False))
            cost, audit = cheapest_edits("".join(i or " " for i in initials), faults)
            repaired = [{"role": role, "text": text} for role, text in edited(turns, audit)]
            found.append((*[faults.count(f) for f in "bdt"], illegal, cost, audit, repaired))
        columns = list(zip(*found, strict=True)) or [()] * 7
        kinds = [pa.int64()] * 5 + [pa.string(), _TURNS]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                                         names=["conv_id", "gaps", *[c.split()[0] for c in _REPAIR.split(", ")]])


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Repair the conversations of ``turns`` (conv_id, turn, role, text), one row per conversation.

    Turns are taken in order, those without a number first and those with the
    same number by role and text. A turn is blank if its text is white space, a
    duplicate if an earlier one has the same role and text, or truncated if its
    text does not end in a full stop, exclamation or question mark; its first
    fault counts. A repair keeps turns, gives them the role user or assistant
    (cost 1), deletes them (2) or inserts one without text (5); blank and
    duplicate turns must go, and each truncated one that stays costs 5.

    Returns conv_id, gaps (numbers missing between the first and last turn),
    how many turns are blank, duplicate and truncated, illegal (neighbours
    whose roles can't follow each other), cost and audit (the edits' initials:
    Keep, Rerole, Delete, Insert), and repaired, the (role, text) that remain. Null
    roles and texts are empty, and a turn without role is never kept as it is.
    A row without conv_id is a conversation of its own. Other columns are ignored.
    """
    bound_batches(turns.sparkSession)
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    kept = turns.select("conv_id", "turn", "role", "text", alone.alias("alone"))
    whole = kept.groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    numbers = F.array_compact(F.array_distinct("turns.turn"))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    texts = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.select("conv_id", gaps.alias("gaps"), texts.alias("turns")).mapInArrow(_repairs, f"conv_id {kind}, gaps long, {_REPAIR}")
