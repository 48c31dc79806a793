"""Test that PageRank doesn't reshuffle arcs on each iteration."""

from __future__ import annotations

import numpy as np
import pytest

from edgeloom.algorithms.ranking import pagerank
from edgeloom.operators import ordering
from tests.test_algorithms import random_pairs, create_topology_and_adjacency


def test_iterations_shuffle_fewer_rows_than_nodes(session, costs, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 2)
    graph, adjacency = create_topology_and_adjacency(
        session,
        [*random_pairs(300, 3000), *[(node, 0) for node in range(300)]],
        directed=True,
    )
    transitions = np.array(
        [
            [target in adjacency[node] if adjacency[node] else 1 for node in adjacency]
            for target in adjacency
        ],
        float,
    )
    teleport = np.full(len(adjacency), 0.15 / len(adjacency))
    expected = np.linalg.solve(
        np.eye(len(adjacency)) - 0.85 * transitions / transitions.sum(axis=0), teleport
    )
    assert dict(pagerank(graph).collect()) == pytest.approx(
        dict(zip(adjacency, expected)), rel=0.01
    )
    assert costs.shuffled[-1] < graph.n_nodes
