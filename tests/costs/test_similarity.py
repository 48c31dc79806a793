"""Pairs that share only a rare neighbour are pruned before verification."""

from __future__ import annotations

from edgeloom.algorithms.similarity import candidate_pairs
from tests.test_algorithms import random_pairs, create_topology_and_adjacency


def test_unrelated_nodes_are_rarely_candidates(session):
    pairs = random_pairs(1000, 5000)
    graph, adjacency = create_topology_and_adjacency(session, pairs, directed=False)
    hub = max(adjacency, key=lambda node: len(adjacency[node]))
    graph, _ = create_topology_and_adjacency(
        session,
        pairs + [(5000, neighbour) for neighbour in adjacency[hub]],
        directed=False,
    )
    candidates = {row[:2] for row in candidate_pairs(graph, 0.5, 5).collect()}
    assert (hub, 5000) in candidates and len(candidates) < 100
