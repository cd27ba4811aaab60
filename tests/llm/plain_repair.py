"""Pure-Python reference for conversation repair: a best-first search over all edit sequences, one edit at a time."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from heapq import heappop, heappush
from itertools import pairwise

VALID_ROLES_PATTERN = re.compile("(s?(ua)+)?")
VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")


def find_violations(turns: list[tuple[str, str]]) -> list[str | None]:
    violations, seen = [], set()
    for role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        violations.append(
            next((violation for violation, applies in checks.items() if applies), None)
        )
        seen.add((role, text))
    return violations


def find_min_cost_repair(turns: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return the cost, audit string and repaired turns of the minimum-cost repair."""
    violations = find_violations(turns)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, position, repaired = heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if position == len(turns) and VALID_ROLES_PATTERN.fullmatch(role_initials):
            return cost, audit, repaired
        if (
            not VALID_PREFIX_PATTERN.fullmatch(role_initials)
            or (position, role_initials[-1:]) in visited
        ):
            continue
        visited.add((position, role_initials[-1:]))
        transitions = [
            (2, "I", 0, [(new_role, "")]) for new_role in ("user", "assistant")
        ]
        if position < len(turns):
            transitions.append((3, "D", 1, []))
            if violations[position] in (None, "truncated"):
                penalty = violations[position] is not None
                transitions.append((penalty, "K", 1, [turns[position]]))
                transitions += [
                    (2 + penalty, "R", 1, [(new_role, turns[position][1])])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, consumed, emitted in transitions:
            heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    position + consumed,
                    (*repaired, *emitted),
                ),
            )


def group_by_conversation(rows: list[tuple]) -> dict:
    grouped = defaultdict(list)
    for conv_id, turn, *message in rows:
        grouped[conv_id].append(
            (turn, *[" " if value is None else value for value in message])
        )
    for conv_rows in grouped.values():
        conv_rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    return dict(grouped)


def build_report_row(conv_id: int | None, rows: list[tuple]) -> tuple:
    turns = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    cost, audit, repaired = find_min_cost_repair(turns)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    violation_counts = map(
        find_violations(turns).count, ("blank", "duplicate", "truncated")
    )
    invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (
        conv_id,
        gaps if gaps < 2**63 else None,
        *violation_counts,
        invalid_transitions,
        int(cost),
        audit,
        digest,
    )
