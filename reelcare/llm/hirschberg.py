"""Find the minimum-cost path through a sequence of steps over four states in linear space (Hirschberg 1975).

Each step lists its transitions as ``(source, target, cost)``, in priority order for each source. Ties between
equal-cost paths go to the one with the higher-priority transition at the first step where they diverge.
"""

from collections.abc import Sequence
from math import inf

STATES = range(4)
Transition = Sequence[int]
Step = Sequence[Transition]


def find_min_cost_path(
    steps: Sequence[Step], start_state: int, end_state: int
) -> list[int]:
    """Return the minimum-cost path to ``end_state``, as ``start_state`` followed by the state after each step.

    Forward and backward costs determine the state at the midpoint, and each half is then solved recursively.
    """
    if len(steps) == 1:
        return [start_state, end_state]
    left = steps[: len(steps) // 2]
    right = steps[len(steps) // 2 :]
    forward_costs = compute_forward_costs(left, start_state)
    backward_costs = compute_backward_costs(right, end_state)
    mid_state = min(
        forward_costs, key=lambda state: forward_costs[state] + backward_costs[state]
    )
    return (
        find_min_cost_path(left, start_state, mid_state)
        + find_min_cost_path(right, mid_state, end_state)[1:]
    )


def compute_forward_costs(steps: Sequence[Step], start_state: int) -> dict[int, int]:
    """Return the minimum cost from ``start_state`` to each reachable state, ordered by path priority."""
    costs = {start_state: 0}
    for step in steps:
        ranks, best = {state: rank for rank, state in enumerate(costs)}, {}
        for transition_idx, (source, target, cost) in enumerate(step):
            if source in costs:
                candidate = costs[source] + cost, ranks[source], transition_idx
                best[target] = min(candidate, best.get(target, candidate))
        costs = {
            state: best[state][0]
            for state in sorted(best, key=lambda state: best[state][1:])
        }
    return costs


def compute_backward_costs(steps: Sequence[Step], end_state: int) -> list[float]:
    """Return the minimum cost from each state to ``end_state``."""
    costs = [0 if state == end_state else inf for state in STATES]
    for step in reversed(steps):
        source_costs = [inf for _ in STATES]
        for source, target, cost in step:
            source_costs[source] = min(source_costs[source], cost + costs[target])
        costs = source_costs
    return costs


def as_one_step(steps: Sequence[Step]) -> list[Transition]:
    """Compose ``steps`` into a single equivalent step with the same costs and tie-breaking order."""
    return [
        (source, target, cost)
        for source in STATES
        for target, cost in compute_forward_costs(steps, source).items()
    ]
