"""Test that reassigning nodes between communities doesn't reshuffle arcs."""

from __future__ import annotations

import pytest

from edgeloom.algorithms.communities import modularity_communities
from edgeloom.operators import ordering
from tests import brute_force
from tests.test_algorithms import random_pairs, create_topology_and_adjacency


def test_shuffles_arcs_only_for_partitioning_and_aggregation(
    session, costs, monkeypatch
):
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 500)
    edges = [
        (offset + source, offset + target)
        for offset in (0, 30, 60)
        for source, target in random_pairs(30, 900)
    ]
    graph, adjacency = create_topology_and_adjacency(session, edges, directed=False)
    costs.clear()
    rows = modularity_communities(graph).collect()
    assert (
        0.6
        < rows[0].modularity
        == pytest.approx(
            brute_force.modularity(adjacency, dict(row[:2] for row in rows))
        )
    )
    assert sum(n_rows > graph.n_arcs / 2 for n_rows in costs.shuffled) == 2
