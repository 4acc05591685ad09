"""Reference implementation of conversation repair, using uniform-cost search over edit sequences."""

import hashlib
import heapq
import re
from itertools import pairwise

SOUND = re.compile("(s?(ua)+)?")
BEGUN = re.compile("s?(ua)*u?")


def min_cost_repair(turns, faults):
    """Return (cost, audit, messages) for the minimum-cost repair, breaking ties by lexicographic audit order."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, messages = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in messages)
        if not BEGUN.fullmatch(role_initials) or (position, role_initials) in visited:
            continue
        visited.add((position, role_initials))
        if position == len(turns) and SOUND.fullmatch(role_initials):
            return cost, audit, messages
        edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            edits.append((3, "D", 1, []))
            if faults[position] not in ("blank", "duplicate"):
                truncation_penalty = faults[position] == "truncated"
                edits.append((truncation_penalty, "K", 1, [turns[position]]))
                edits += [
                    (2 + truncation_penalty, "R", 1, [(role, turns[position][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, op_code, step, new_messages in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + op_code,
                    position + step,
                    (*messages, *new_messages),
                ),
            )


def expected_report(rows):
    """Return the expected report and the repaired messages for (turn, role, text) rows.

    The report is (gaps, blank, duplicate, truncated, illegal, cost, audit, hash).
    """
    filled_rows = [
        (turn, *(" " if value is None else value for value in fields))
        for turn, *fields in rows
    ]
    turns = [
        row[1:]
        for row in sorted(
            filled_rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
    ]
    faults = []
    for position, (role, text) in enumerate(turns):
        non_whitespace = re.findall("[^ \t-\r]", text)
        truncation_fault = (
            "truncated" if non_whitespace and non_whitespace[-1] not in ".!?" else None
        )
        faults.append(
            "blank"
            if not non_whitespace
            else "duplicate" if (role, text) in turns[:position] else truncation_fault
        )
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        first[:1] + second[:1] not in ("su", "ua", "au")
        for (first, _), (second, _) in pairwise(turns)
    )
    cost, audit, messages = min_cost_repair(turns, faults)
    digest = hashlib.sha256("\n".join(map(":".join, messages)).encode()).hexdigest()
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        illegal_transitions,
        cost,
        audit,
        digest,
    ), list(messages)
