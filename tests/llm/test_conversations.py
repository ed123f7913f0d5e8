"""Repairs against a table over all edits, and by hand. All turns are made up for the tests."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from roadpulse.llm.conversations import cheapest_edits, edited, faults_of, repaired_conversations


def all_edits(initials, faults, most=12):
    """Least (cost, edits) over every sequence of edits up to a cost, found breadth first without any bound."""
    found, layer = [], {("", 0, ""): 0}
    while layer:
        following = {}
        for (edits, at, roles), cost in layer.items():
            if at == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
                found.append((cost, edits))
            steps = [("I", at, roles + r, 5) for r in "ua"]
            if at < len(initials):
                steps.append(("D", at + 1, roles, 2))
                if faults[at] not in "bd":
                    extra = 5 * (faults[at] == "t")
                    steps += [("K", at + 1, roles + initials[at], extra)] + [("R", at + 1, roles + r, 1 + extra) for r in "ua"]
            for edit, then, after, more in steps:
                if cost + more <= most and re.fullmatch("s?(ua)*u?", after):
                    following[edits + edit, then, after] = cost + more
        layer = following
    return min(found)


def test_cheapest_of_all_edits():
    rng = random.Random(4)
    for _ in range(400):
        size = rng.randint(0, 6)
        initials, faults = "".join(rng.choices("suuaax", k=size)), "".join(rng.choices("   bdt", k=size))
        assert cheapest_edits(initials, faults) == all_edits(initials, faults, 2 * size), (initials, faults)


@pytest.mark.parametrize("roles", ["ua", "uuaua", "uuuuuuuua", "suax", "s"])
def test_long_conversations_take_time_in_proportion(roles):
    rng = random.Random(8)
    initials = "".join(c for c in roles * (20_000 // len(roles)) if rng.random() > 0.05)
    faults = "".join(rng.choices("          bdt", k=len(initials)))
    began = time.process_time()
    cost, audit = cheapest_edits(initials, faults)
    assert time.process_time() - began < 20
    kept = edited([(r, "") for r in initials], audit)
    assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in kept))
    assert cost == sum({"K": 0, "R": 1, "D": 2, "I": 5}[e] for e in audit) + 5 * sum(
        f == "t" and e != "D" for e, f in zip(audit.replace("I", ""), faults, strict=True))


def test_first_faults():
    turns = [("user", "Hello there."), ("user", "Hello there."), ("assistant", "Hello there."), ("user", " \t\n"), ("user", " \t\n"),
             ("user", "and then\n"), ("user", "and then\n"), ("user", "Really?! \n"), ("user", " ")]
    assert faults_of(turns) == " d bbtd t"


def test_repairs_by_hand(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
            (2, 0, "user", "One."), (2, 4, "user", "Two."),
            (3, 5, "user", "  "), (3, None, None, None),
            (4, 1, "assistant", "Yes."), (4, 0, "user", "Is it?"), (4, 1, "assistant", "Yes."),
            (None, 0, "tool", "Out."), (None, 1, "assistant", "In.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumns({"turns": F.lit(1), "gaps": F.lit("x")})
    found = [(r.conv_id, *r[1:8], [tuple(t) for t in r.repaired]) for r in repaired_conversations(frame).collect()]
    assert sorted(f[1:] for f in found if f[0] is None) == [(0, 0, 0, 0, 0, 2, "D", [])] * 2
    assert {f[0]: f[1:] for f in found if f[0] is not None} == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello.")]),
        2: (3, 0, 0, 0, 1, 1, "KR", [("user", "One."), ("assistant", "Two.")]),
        3: (0, 2, 0, 0, 1, 4, "DD", []),
        4: (0, 0, 1, 0, 1, 2, "KKD", [("user", "Is it?"), ("assistant", "Yes.")])}


def test_no_conversations(spark):
    assert repaired_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
