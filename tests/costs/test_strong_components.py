"""The giant strongly connected component is contracted before label propagation."""

from __future__ import annotations

from itertools import pairwise

import pytest

from edgeloom.algorithms import components
from edgeloom.operators import ordering
from tests import brute_force
from tests.support import assert_same_rows
from tests.test_algorithms import random_pairs, create_topology_and_adjacency


@pytest.mark.parametrize("detour", [2, 20])
def test_labels_propagate_only_outside_giant_component(
    session, costs, monkeypatch, detour
):
    """The longer detour is part of the component, but the search from the highest-degree node does not cover it."""
    monkeypatch.setattr(components, "MIN_STEP_ARCS", 100)
    monkeypatch.setattr(components, "MAX_ORDERS", 2)
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 2000)
    peripheral_edges = [
        *pairwise([0, *range(1000, 1000 + detour), 1]),
        (2, 2000),
        (2000, 2001),
        (2001, 2000),
        (3000, 3),
    ]
    graph, adjacency = create_topology_and_adjacency(
        session, random_pairs(300, 3000) + peripheral_edges, directed=True
    )
    costs.clear()
    assert_same_rows(
        components.strong_components(graph), brute_force.strong_components(adjacency)
    )
    assert max(costs.written) <= graph.n_nodes
