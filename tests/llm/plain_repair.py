"""Reference conversation repair by uniform-cost search over edit scripts, breaking ties lexicographically.

Uses no state machine or divide-and-conquer.
"""

import hashlib
import re
from heapq import heappop, heappush
from itertools import pairwise

from reelcare.llm.turn_taking import EditCosts


def find_first_faults(messages):
    """Return the first matching fault for each ``(role, text)`` message, or None if it has none."""
    faults, seen = [], set()
    for role, text in messages:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text or "")
        truncated = (
            "truncated" if non_whitespace and non_whitespace[-1] not in ".!?" else None
        )
        faults.append(
            "blank"
            if not non_whitespace
            else "duplicate" if (role, text) in seen else truncated
        )
        seen.add((role, text))
    return faults


def find_min_cost_repair(messages, costs=EditCosts()):
    """Return the cost, edit script and repaired messages, expanding one script per input position and role sequence."""
    faults = find_first_faults(messages)
    heap = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, edits, position, repaired = heappop(heap)
        role_initials = "".join((role or "?")[0] for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (position, role_initials) in visited
        ):
            continue
        visited.add((position, role_initials))
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edits, repaired
        for role in ("user", "assistant"):
            heappush(
                heap,
                (cost + costs.insert, edits + "I", position, (*repaired, (role, ""))),
            )
        if position < len(messages):
            heappush(heap, (cost + costs.delete, edits + "D", position + 1, repaired))
            if faults[position] in (None, "truncated"):
                (original_role, text), keep_cost = messages[
                    position
                ], cost + costs.truncated * bool(faults[position])
                heappush(
                    heap,
                    (
                        keep_cost,
                        edits + "K",
                        position + 1,
                        (*repaired, (original_role, text)),
                    ),
                )
                for role in ("user", "assistant"):
                    heappush(
                        heap,
                        (
                            keep_cost + costs.rerole,
                            edits + "R",
                            position + 1,
                            (*repaired, (role, text)),
                        ),
                    )


def reference_audit(rows, costs=EditCosts()):
    """Compute the audit metrics for one conversation's ``(turn, role, text)`` rows."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    messages = [row[1:] for row in rows]
    turns = {turn for turn, _, _ in rows} - {None}
    faults, (cost, edits, repaired) = find_first_faults(messages), find_min_cost_repair(
        messages, costs
    )
    role_transitions = pairwise((role or "?")[0] for role, _ in messages)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            prev_role + next_role not in ("su", "ua", "au")
            for prev_role, next_role in role_transitions
        ),
        cost,
        edits,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
