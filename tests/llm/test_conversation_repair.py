"""Conversation repair against trying out every list of edits. All turns are made up."""

import random
import re

import pytest

from navbook.llm.conversation_repair import cheapest_edits, repair

GRAMMAR = re.compile("(s?(ua)+)?")


def every_edit(turns):
    """(cost, edits, roles left) of the best of all edits, trying up to two insertions a gap."""
    best = (10**6, "", "")

    def go_on(i, left, cost, edits):
        nonlocal best
        for new in ("", "u", "a", "ua", "au"):
            roles, paid, done = left + new, cost + 5 * len(new), edits + "I" * len(new)
            if paid > best[0]:
                continue
            if i == len(turns):
                if GRAMMAR.fullmatch(roles):
                    best = min(best, (paid, done, roles))
                continue
            role, fault = turns[i]
            go_on(i + 1, roles, paid + 2, done + "D")
            if fault not in ("blank", "duplicate"):
                paid += 5 * (fault == "truncated")
                go_on(i + 1, roles + role, paid, done + "K")
                go_on(i + 1, roles + "u", paid + 1, done + "R")
                go_on(i + 1, roles + "a", paid + 1, done + "R")

    go_on(0, "", 0, "")
    return best


def test_no_other_edits_are_cheaper():
    draw = random.Random(3)
    for _ in range(400):
        faults = [None, None, None, "blank", "duplicate", "truncated"]
        turns = [(draw.choice("suauax"), draw.choice(faults)) for _ in range(draw.randrange(6))]
        cost, steps = cheapest_edits(turns)
        assert (cost, "".join(e for e, _ in steps), "".join(r for _, r in steps)) == every_edit(turns), turns


CASES = {
    1: ([(0, "user", "Hi."), (1, "assistant", "Yes?")], (0, 0, 0, 0, 0, 0, "KK"), ["user:Hi.", "assistant:Yes?"]),
    # A lost answer, a repeat, and an answer that was cut off.
    2: (
        [(0, "system", "Be kind."), (1, "user", "Hi."), (1, "user", "Hi."), (4, "assistant", "Yes, I")],
        (2, 0, 1, 1, 1, 6, "RRDD"), ["user:Be kind.", "assistant:Hi."],
    ),
    3: ([(None, None, None), (5, "user", " \n")], (0, 2, 0, 0, 1, 4, "DD"), []),
    4: ([(2, "assistant", "B."), (None, "tool", "A.")], (0, 0, 0, 0, 1, 1, "RK"), ["user:A.", "assistant:B."]),
}
FIELDS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


@pytest.fixture
def schema():
    return "conv_id long, turn long, role string, text string, cost string, audit long"


def test_faults_edits_and_repaired_turns(spark, schema):
    rows = [(conv, *turn, "x", 1) for conv, (turns, _, _) in CASES.items() for turn in turns]
    found = {r.conv_id: r for r in repair(spark.createDataFrame(rows, schema)).collect()}
    for conv, (_, expected, repaired) in CASES.items():
        assert tuple(found[conv][f] for f in FIELDS) == expected, conv
        assert [f"{t.role}:{t.text}" for t in found[conv].repaired] == repaired


def test_long_conversation_null_id_and_empty_table(spark, schema):
    turns = [(None, i, "user" if i % 2 == 0 else "assistant", f"Number {i}.", "", 0) for i in range(25_001)]
    [long] = repair(spark.createDataFrame(turns, schema)).collect()
    assert (long.conv_id, long.cost, long.audit) == (None, 2, "K" * 25_000 + "D")
    assert len(long.repaired) == 25_000
    assert repair(spark.createDataFrame([], schema)).count() == 0
