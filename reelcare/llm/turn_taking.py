"""Edits that make conversation roles alternate, modelled as transitions of a four-state automaton.

A conversation is valid if it is empty, or an optional system message followed by user/assistant message pairs.
Only the first letter of a message's role and its fault matter here; together they form its *kind*.
"""

from collections.abc import Sequence
from itertools import pairwise, product
from typing import NamedTuple

from reelcare.llm.hirschberg import STATES, Step, find_min_cost_path

EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES
# Target of the closing transition from every accepting state.
FINISHED = EMPTY
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
# Sentinel kind that follows the last message of a conversation.
CLOSING = "$"
OTHER_ROLE = "?"

_NEXT_STATE = {
    (EMPTY, "s"): AFTER_SYSTEM,
    (EMPTY, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for a truncated message that is not deleted. A keep has no base cost."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Edit(NamedTuple):
    """An edit's one-letter operation code, the role it assigns (if any), and its cost."""

    edit: str
    role: str | None
    cost: int


class TurnRepairAutomaton:
    """Minimum-cost edits per message kind and state pair: zero or more inserts, then one edit of the message itself."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        kinds = [CLOSING, *map("".join, product(f"sua{OTHER_ROLE}", ["", *FAULTS]))]
        self._edits = {kind: self._best_edits(kind) for kind in kinds}
        self._steps = {
            kind: [
                (*states, _total_cost(edits)) for states, edits in transitions.items()
            ]
            for kind, transitions in self._edits.items()
        }

    def steps(self, kinds: Sequence[str]) -> list[Step]:
        """Return the allowed transitions for each message, sorted alphabetically by edit script."""
        return [self._steps[kind] for kind in kinds]

    def repair(
        self, kinds: Sequence[str], start_state: int = EMPTY, end_state: int = FINISHED
    ) -> list[tuple]:
        """Return the minimum-cost edits between two states.

        Each edit is prefixed with the index of the message that it applies to or is inserted before.
        """
        path = pairwise(find_min_cost_path(self.steps(kinds), start_state, end_state))
        return [
            (index, *edit)
            for index, states in enumerate(path)
            for edit in self._edits[kinds[index]][states]
        ]

    def _best_edits(self, kind: str) -> dict[tuple[int, int], list[Edit]]:
        candidates: dict[tuple[int, int], list[list[Edit]]] = {}
        for source in STATES:
            state, inserts = source, []
            # A third consecutive insert would only return to the state reached by the first.
            for _ in range(3):
                for target, edits in self._choices(kind, state):
                    candidates.setdefault((source, target), []).append(inserts + edits)
                role, state = _next_turn(state)
                inserts = [*inserts, Edit(INSERT, role, self.costs.insert)]
        best = {
            transition: min(
                scripts,
                key=lambda edits: (_total_cost(edits), _format_edit_script(edits)),
            )
            for transition, scripts in candidates.items()
        }
        return dict(sorted(best.items(), key=lambda item: _format_edit_script(item[1])))

    def _choices(self, kind: str, state: int) -> list[tuple[int, list[Edit]]]:
        if kind == CLOSING:
            return [(FINISHED, [])] if state in (EMPTY, AFTER_ASSISTANT) else []
        role_initial, fault = kind[0], kind[1:]
        choices = [(state, [Edit(DELETE, None, self.costs.delete)])]
        if fault not in (BLANK, DUPLICATE):
            penalty, (role, target) = self.costs.truncated if fault else 0, _next_turn(
                state
            )
            choices.append((target, [Edit(REROLE, role, self.costs.rerole + penalty)]))
            if (state, role_initial) in _NEXT_STATE:
                choices.append(
                    (_NEXT_STATE[state, role_initial], [Edit(KEEP, None, penalty)])
                )
        return choices


def _next_turn(state: int) -> tuple[str, int]:
    """Return the next expected role and the state after its turn."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _total_cost(edits: Sequence[Edit]) -> int:
    return sum(edit.cost for edit in edits)


def _format_edit_script(edits: Sequence[Edit]) -> str:
    return "".join(edit.edit for edit in edits)
