"""Repair of conversations whose turns break the order user, assistant, user, assistant.

A conversation should read ``system? (user assistant)+``, or be empty. Logs seldom do: turns are
lost, doubled, blank, cut off or carry the wrong role. The repair finds the cheapest list of edits
that makes a conversation fit: keep a turn, change its role, delete it, or insert an empty turn.

It parses with the LR table of that grammar. Where several edits are possible the parse forks, and
the forks share one graph of stacks: stacks whose top states are equal accept the same turns from
there on, so only the cheapest is kept, and of equally cheap ones the one whose edits come first in
the alphabet. A turn therefore costs the same few steps however long the conversation is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# LR table of: dialog = (nothing) | s pairs | pairs;  pairs = u a | pairs u a.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (4, "u"): 6, (5, "u"): 6, (6, "a"): 7}
POPPED = {3: 2, 7: 3}  # States that complete ``pairs``, and the length of the rule they complete.
GOTO = {0: 4, 1: 5}  # State after ``pairs``, by the state below it.
ACCEPTED = {0, 4, 5}

ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5  # Costs; CUT_OFF is for leaving a turn cut off.

SPACE = " \t\n\v\f\r"
Stack = tuple[int, ...]


class Parse(NamedTuple):
    """The cheapest way to a stack: ``rank`` orders ways by their edits, ``trail`` lists them."""

    cost: int
    rank: int
    trail: tuple | None


def shift(stack: Stack, role: str) -> Stack | None:
    """The stack after one more turn, completed rules reduced; None if the role can't follow."""
    state = SHIFT.get((stack[-1], role))
    if state is None:
        return None
    stack = (*stack, state)
    if state in POPPED:
        stack = stack[: -POPPED[state]]
        stack = (*stack, GOTO[stack[-1]])
    return stack


def insertions(stack: Stack) -> dict[Stack, str]:
    """Stacks that inserted turns lead to, each with the fewest of them."""
    reached, queue = {stack: ""}, [stack]
    for current in queue:
        for role in ROLES:
            after = shift(current, role)
            if after and after not in reached:
                reached[after] = reached[current] + role
                queue.append(after)
    return reached


@lru_cache(maxsize=None)
def moves(stack: Stack, role: str, fault: str | None) -> tuple[tuple[Stack, int, str, str], ...]:
    """Every way past one turn: (stack after it, cost, edits, roles of the turns they leave)."""
    found = []
    for before, roles in insertions(stack).items():
        cost, edits = INSERT * len(roles), "I" * len(roles)
        found.append((before, cost + DELETE, edits + "D", roles))
        if fault in ("blank", "duplicate"):
            continue
        cost += CUT_OFF * (fault == "truncated")
        if after := shift(before, role):
            found.append((after, cost, edits + "K", roles + role))
        for new in ROLES:
            if after := shift(before, new):
                found.append((after, cost + REROLE, edits + "R", roles + new))
    return tuple(found)


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, list[tuple[str, str]]]:
    """Total cost, and for every (role initial, fault) its edits and the roles they leave.

    The last item holds what is inserted at the end. Edits are K(eep), R(ole), D(elete), I(nsert).
    """
    tops = {0: ((0,), Parse(0, 0, None))}
    for role, fault in turns:
        ways: dict[int, tuple] = {}
        for stack, parse in tops.values():
            for after, cost, edits, roles in moves(stack, role, fault):
                # Up to here all ways edit the same turns, so none's edits begin another's.
                way = (parse.cost + cost, parse.rank, edits, after, roles, parse.trail)
                top = after[-1]
                if top not in ways or way[:3] < ways[top][:3]:
                    ways[top] = way
        ranks = {key: i for i, key in enumerate(sorted({way[1:3] for way in ways.values()}))}
        tops = {
            top: (after, Parse(cost, ranks[rank, edits], (trail, edits, roles)))
            for top, (cost, rank, edits, after, roles, trail) in ways.items()
        }
    ends = [
        (parse.cost + INSERT * len(roles), parse.rank, "I" * len(roles), roles, parse.trail)
        for stack, parse in tops.values()
        for after, roles in insertions(stack).items() if after[-1] in ACCEPTED
    ]
    cost, _, edits, roles, trail = min(ends)
    steps = [(edits, roles)]
    while trail:
        trail, edits, roles = trail
        steps.append((edits, roles))
    return cost, steps[::-1]


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): blank, duplicate or truncated."""
    seen, found = set(), []
    for role, text in turns:
        end = text.rstrip(SPACE)[-1:]
        if not end:
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append(None if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def repair_conversation(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults, cheapest edits and the repaired turns of one conversation's (turn, role, text) in order."""
    said = [(role, text) for _, role, text in turns]
    found = faults(said)
    cost, steps = cheapest_edits([(role[:1], fault) for (role, _), fault in zip(said, found)])
    repaired = []
    for (edits, roles), (role, text) in zip(steps, [*said, ("", "")]):
        inserted = edits.count("I")
        repaired += [{"role": ROLES[r], "text": ""} for r in roles[:inserted]]
        if edits[-1:] == "K":
            repaired.append({"role": role, "text": text})
        elif edits[-1:] == "R":
            repaired.append({"role": ROLES[roles[-1]], "text": text})
    numbers = {turn for turn, _, _ in turns} - {None}
    initials = [role[:1] for role, _ in said]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": "".join(edits for edits, _ in steps),
        "repaired": repaired,
    }


REPORT = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)
REPORT_SQL = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired array<struct<role: string, text: string>>"
)
ROWS_AT_ONCE = 500


def _repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations whose turns follow one another, also across batches."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    done = []
    for conv_id, turns in groupby(rows, key=itemgetter(0)):
        done.append({"conv_id": conv_id, **repair_conversation([turn[1:] for turn in turns])})
        if len(done) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_pylist(done, REPORT)
            done = []
    if done:
        yield pa.RecordBatch.from_pylist(done, REPORT)


def repair(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text): one row per conversation.

    Returns the faults found (``gaps`` counts missing turn numbers, ``illegal`` neighbours in the
    wrong order), the ``cost`` of the edits, their initials as ``audit``, and the ``repaired`` turns.

    Turns are taken by number, those without one first; turns with equal numbers by role and text. A
    NULL role or text counts as empty, an empty text as blank, and exact repeats as duplicates. Turns with
    a NULL conv_id form one conversation. Other columns are ignored, and an empty table gives no rows.
    A conversation is read by one task, as its repaired form is one row.
    """
    blank = F.lit("")
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.mapInArrow(_repair_sorted, REPORT_SQL)
