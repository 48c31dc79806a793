"""Test that k-core decomposition shuffles core number bounds rather than histograms."""

from __future__ import annotations

from itertools import pairwise

from edgeloom.algorithms import cores
from edgeloom.operators import ordering
from tests import brute_force
from tests.support import assert_same_rows
from tests.test_algorithms import random_pairs, create_topology_and_adjacency


def test_shuffles_arcs_only_for_initial_partitioning(session, costs, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 2)
    edges = [
        *random_pairs(60, 600),
        *[(0, node) for node in range(100)],
        *pairwise(range(99, 103)),
    ]
    graph, adjacency = create_topology_and_adjacency(session, edges, directed=False)
    costs.clear()
    assert_same_rows(cores.core_numbers(graph), brute_force.core_numbers(adjacency))
    assert max(costs.written) <= graph.n_nodes
    assert sum(n_rows > graph.n_arcs / 2 for n_rows in costs.shuffled) == 1
