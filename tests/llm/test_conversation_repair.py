"""Conversation repair against an exhaustive search, and on odd rows."""

from __future__ import annotations

import random
import re

from lakeloom.llm.conversation_repair import apply_edits, cheapest_edits, find_faults, repair_conversations

WELL_FORMED = re.compile(r"(s?(ua)+)?")


def best_by_search(initials: str, faults: list[str]) -> tuple[int, str]:
    """The least (cost, edits) of all edits that cost no more than deleting every row."""
    found, open_ends = [], [(0, 0, "", "")]
    while open_ends:
        row, cost, edits, roles = open_ends.pop()
        if cost > 3 * len(initials):
            continue
        if row == len(initials) and WELL_FORMED.fullmatch(roles):
            found.append((cost, edits))
        open_ends += [(row, cost + 2, edits + "I", roles + role) for role in "ua"]
        if row < len(initials):
            open_ends.append((row + 1, cost + 3, edits + "D", roles))
            if faults[row] not in ("blank", "duplicate"):
                more = cost + (faults[row] == "truncated")
                open_ends.append((row + 1, more, edits + "K", roles + initials[row]))
                open_ends += [(row + 1, more + 2, edits + "R", roles + role) for role in "ua"]
    return min(found)


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    pick = random.Random(5)
    for n in [0, 1, 1, 1, *[2] * 30, *[3] * 60, *[4] * 12]:
        initials = "".join(pick.choices("suuaat", k=n))
        faults = pick.choices(["", "", "blank", "duplicate", "truncated"], k=n)
        assert cheapest_edits(initials, faults) == best_by_search(initials, faults), (initials, faults)


def test_long_conversations_are_repaired():
    cost, edits = cheapest_edits("ua" * 2000 + "u", [""] * 4001)
    assert (cost, edits) == (2, "K" * 4001 + "I")


def test_first_fault_counts():
    turns = [("user", "Hi."), ("user", "Hi."), ("assistant", "Hi."), ("user", " \t"), ("user", " \t"), ("user", "and\n"), ("user", "Why? ")]
    assert find_faults(turns) == ["", "duplicate", "", "blank", "blank", "truncated", ""]


def test_conversations_with_odd_rows(spark):
    # Made-up turns: out of order, without a number, a role or a text, repeated, and an extra column named like a result.
    rows = [(1, 3, "assistant", "Yes."), (1, 0, "user", "Is it?"), (1, None, "system", "Be brief."), (1, 3, "assistant", "Yes."),
            (2, None, None, None), (None, 5, "user", "Alone."), (3, 1, "tool", "Result.")]
    turns = spark.createDataFrame([(*row, "?") for row in rows], "conv_id long, turn long, role string, text string, edits string")
    got = {r["id"]: r for r in repair_conversations(turns).collect()}
    assert got[1]["edits"] == "KKKD" and got[1]["gaps"] == 2 and got[1]["duplicate"] == 1 and got[1]["illegal"] == 1
    assert [tuple(t) for t in got[1]["turns"]] == [("system", "Be brief."), ("user", "Is it?"), ("assistant", "Yes.")]
    assert (got[2]["edits"], got[2]["cost"], got[2]["gaps"], got[2]["turns"]) == ("D", 3, 0, [])
    assert [tuple(t) for t in got[None]["turns"]] == [("user", "Alone."), ("assistant", "")]
    assert got[3]["edits"] == "D" and repair_conversations(turns.limit(0)).count() == 0
    assert apply_edits([("assistant", "a")], "R") == [("user", "a")]
