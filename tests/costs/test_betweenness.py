"""Test that betweenness estimation shares intermediate rows across search roots."""

from __future__ import annotations

from itertools import pairwise

from edgeloom.algorithms import betweenness
from edgeloom.operators import ordering
from tests import brute_force
from tests.support import assert_same_rows
from tests.test_algorithms import random_pairs, create_topology_and_adjacency


def exact_betweenness(adjacency: brute_force.Adjacency) -> list:
    return [
        (node, float(centrality))
        for node, centrality in brute_force.betweenness(adjacency).items()
    ]


def test_does_not_materialize_a_row_per_root_and_node(session, costs, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 2)
    graph, adjacency = create_topology_and_adjacency(
        session,
        [*random_pairs(80, 900), *[(node, 0) for node in range(80)]],
        directed=True,
    )
    assert_same_rows(
        betweenness.estimate_betweenness(graph), exact_betweenness(adjacency)
    )
    assert max(costs.written) <= graph.n_arcs


def test_search_resumes_when_frontier_becomes_sparse(session, monkeypatch):
    monkeypatch.setattr(betweenness, "STEPS_BEFORE_SHORTCUTS", 2)
    graph, adjacency = create_topology_and_adjacency(
        session, [*random_pairs(12, 30), *pairwise([0, 20, 21, 22, 1])], directed=True
    )
    assert_same_rows(
        betweenness.estimate_betweenness(graph), exact_betweenness(adjacency)
    )
