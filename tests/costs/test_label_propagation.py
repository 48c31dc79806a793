"""Test that label propagation doesn't reshuffle arcs on each iteration."""

from __future__ import annotations

from collections import Counter

from edgeloom.algorithms.communities import label_propagation
from edgeloom.operators import ordering
from tests.test_algorithms import random_pairs, create_topology_and_adjacency


def test_votes_are_not_shuffled_per_edge(session, costs, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 2)
    graph, adjacency = create_topology_and_adjacency(
        session,
        [*random_pairs(100, 900), *[(node, 7) for node in range(100)]],
        directed=False,
    )
    labels = {node: node for node in adjacency}
    for _ in range(2):
        votes = {
            node: Counter(map(labels.get, neighbors or [node]))
            for node, neighbors in adjacency.items()
        }
        labels = {
            node: max(sorted(counts), key=counts.get) for node, counts in votes.items()
        }
    costs.clear()
    assert (
        dict(label_propagation(graph, steps=2).select("id", "label").collect())
        == labels
    )
    assert sum(n_rows > graph.n_arcs / 2 for n_rows in costs.shuffled) == 1
