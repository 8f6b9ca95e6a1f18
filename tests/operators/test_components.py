"""Test connected components against a flood-fill reference implementation."""

from random import Random

import pytest

from reelcare.operators import components
from tests.brute_force import flood_fill_components
from tests.support import assert_same_rows, make_df

_rng = Random(5)
GRAPHS = {
    "a long chain in id order": [
        (node, node + step) for node in range(600) for step in (0, 1)
    ],
    "islands and a hub": [
        (_rng.randrange(700), _rng.choice([0, *range(600)])) for _ in range(700)
    ]
    + [(node, -1) for node in range(0, 700, 9)],
    "nothing shared": [(1, 1), (1, 1), (2, 2), (3, None), (4, None)],
}


@pytest.mark.parametrize(
    "few_edges", [30, 10_000], ids=["contracted", "finished at once"]
)
@pytest.mark.parametrize("graph", GRAPHS)
def test_connected_components_match_flood_fill(monkeypatch, graph, few_edges):
    monkeypatch.setattr(components, "FEW_EDGES", few_edges)
    memberships = GRAPHS[graph]
    nodes_df = make_df("id bigint", [(node,) for node in range(700)])
    expected = flood_fill_components(
        range(700), [(node, value) for node, value in memberships if value is not None]
    )
    assert_same_rows(
        components.find_connected_groups(
            nodes_df, make_df("id bigint, value int", memberships), ["value"]
        ),
        expected,
    )
