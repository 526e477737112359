"""Repair the structure of conversations with the fewest edits.

A well-formed conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Every row is kept, given another role or deleted, and empty turns may be inserted. All
ways to do so form a graph whose nodes are a row and the role before it, and one integer weighs a path:
its high digits add up the cost, and its low digits, one per edit from the top, spell the edits' letters,
with zeros after the last. The least integer is thus the cheapest repair and, among equally cheap ones,
the first in the alphabet; cost and edits are both read off it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = LETTERS = "DIKR"
DIGIT_BITS = 3
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1

# The role that follows each role; "" stands for the beginning.
FOLLOWER = {"": "u", "s": "u", "u": "a", "a": "u"}
LEGAL_PAIRS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")
CONVERSATIONS_AT_ONCE = 256


def find_faults(turns: Sequence[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): "blank", "duplicate", "truncated" or none, as ""."""
    seen, faults = set(), []
    for turn in turns:
        said = turn[1].strip(WHITE_SPACE)
        faults.append("blank" if not said else "duplicate" if turn in seen else
                      "truncated" if not said.endswith(SENTENCE_ENDS) else "")
        seen.add(turn)
    return faults


def cheapest_edits(initials: Sequence[str], faults: Sequence[str]) -> tuple[int, str]:
    """Cost and letters of the best repair of rows with these role initials and faults."""
    # At most two turns are ever inserted in one place: two more would lead back to the same role.
    width = DIGIT_BITS * (3 * len(initials) + 2)
    letters = (1 << width) - 1
    never = (4 * len(initials) + 10) << width

    def before(edit: str, rest: int, more: int = 0) -> int:
        """The weight of ``edit`` followed by the edits in ``rest``, whose letters move one place down."""
        digit = LETTERS.index(edit) + 1
        return ((rest >> width) + COSTS[edit] + more << width) | digit << width - DIGIT_BITS | (rest & letters) >> DIGIT_BITS

    def with_inserts(best: dict[str, int]) -> dict[str, int]:
        once = {role: min(best[role], before(INSERT, best[FOLLOWER[role]])) for role in best}
        return {role: min(best[role], before(INSERT, once[FOLLOWER[role]])) for role in best}

    best = with_inserts({"": 0, "s": never, "u": never, "a": 0})
    for initial, fault in zip(reversed(initials), reversed(faults)):
        found = {}
        for role, follower in FOLLOWER.items():
            choices = [before(DELETE, best[role])]
            if fault not in ("blank", "duplicate"):
                more = TRUNCATED_COST if fault == "truncated" else 0
                choices.append(before(REROLE, best[follower], more))
                if initial == follower or (initial == "s" and role == ""):
                    choices.append(before(KEEP, best[initial], more))
            found[role] = min(choices)
        best = with_inserts(found)
    low = best[""] & letters
    digits = (low >> at & (1 << DIGIT_BITS) - 1 for at in range(width - DIGIT_BITS, -1, -DIGIT_BITS))
    return best[""] >> width, "".join(LETTERS[digit - 1] for digit in digits if digit)


def apply_edits(turns: Sequence[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The (role, text) turns after the edits; the grammar leaves one role for each new one."""
    repaired, role, rows = [], "", iter(turns)
    for edit in edits:
        own, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        if edit != KEEP:
            own = ROLES[FOLLOWER[role]]
        role = own[:1]
        repaired.append((own, text))
    return repaired


def _repair(rows: list[dict]) -> dict:
    turns = [(row["role"] or "", row["text"] or "") for row in rows]
    numbers = {row["turn"] for row in rows if row["turn"] is not None}
    initials, faults = [role[:1] for role, _ in turns], find_faults(turns)
    cost, edits = cheapest_edits(initials, faults)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults.count("blank"), "duplicate": faults.count("duplicate"), "truncated": faults.count("truncated"),
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost, "edits": edits,
        "turns": [{"role": role, "text": text} for role, text in apply_edits(turns, edits)]}


REPAIR = pa.schema([*((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                    ("edits", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation of ``rows`` (one row per turn): its faults and its repaired turns.

    Columns: ``id``; ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate``, ``truncated`` (rows by their first fault), ``illegal`` (neighbours whose roles may not
    follow each other), the repair's ``cost`` and ``edits`` (D delete, I insert, K keep, R give another
    role), and ``turns``. Turns are taken by number, those without one first, ties by role and text. A
    null role or text is an empty one; a null id is a conversation of its own; an empty table stays empty.
    """
    turn = F.struct(F.col(turn_col).cast("long").alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    grouped = rows.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("rows"))
    kind = grouped.schema["id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CONVERSATIONS_AT_ONCE):
                part = batch.slice(start, CONVERSATIONS_AT_ONCE)
                found = pa.RecordBatch.from_pylist([_repair(rows) for rows in part.column("rows").to_pylist()], REPAIR)
                yield pa.RecordBatch.from_arrays([part.column("id"), *found.columns], ["id", *REPAIR.names])

    return grouped.mapInArrow(repair, f"id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                      "cost long, edits string, turns array<struct<role:string,text:string>>")
