"""In-memory reference implementations for results that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Hashable, Iterable


def flood_fill_components(
    nodes: Iterable[int], memberships: Iterable[tuple[int, Hashable]]
) -> list[tuple[int, int, int]]:
    """Return each node with the minimum ID and size of its connected component, linking nodes by shared values."""
    values_by_node = defaultdict(set)
    nodes_by_value = defaultdict(set)
    for node, value in memberships:
        values_by_node[node].add(value)
        nodes_by_value[value].add(node)
    unvisited, result = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = unvisited & {
                other
                for value in values_by_node[node]
                for other in nodes_by_value.pop(value, ())
            }
            unvisited -= neighbours
            component.extend(neighbours)
        component_id = min(component)
        result += [(node, component_id, len(component)) for node in component]
    return result


def accept_in_id_order(intervals: Iterable[tuple]) -> list[tuple]:
    """Greedily accept non-overlapping intervals per owner, in ID order.

    Takes ``(id, owner, start, end)`` rows and returns ``(id, owner, accepted, min_conflicting_id)`` rows.
    """
    accepted_by_owner, result = defaultdict(list), []
    for interval_id, owner, start, end in sorted(intervals):
        conflicting_ids = [
            other_id
            for other_id, other_start, other_end in accepted_by_owner[owner]
            if start < other_end and other_start < end
        ]
        if not conflicting_ids:
            accepted_by_owner[owner].append((interval_id, start, end))
        result.append(
            (
                interval_id,
                owner,
                not conflicting_ids,
                min(conflicting_ids, default=None),
            )
        )
    return result
