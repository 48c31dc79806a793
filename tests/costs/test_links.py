"""Test that link prediction materializes only candidates that can still reach the top k."""

from __future__ import annotations

from edgeloom.learning.links import predict_links
from tests.test_algorithms import random_pairs, create_topology_and_adjacency


def test_candidates_are_ranked_before_materialization(session, costs):
    graph, adjacency = create_topology_and_adjacency(
        session, random_pairs(300, 2000), directed=True
    )
    assert predict_links(graph).count() == 10 * sum(map(bool, adjacency.values()))
    assert max(costs.written) <= graph.n_arcs


def test_conversion_to_undirected_shuffles_arcs_once(session, costs):
    graph, _ = create_topology_and_adjacency(
        session, random_pairs(30, 200), directed=True
    )
    expected, _ = create_topology_and_adjacency(
        session, random_pairs(30, 200), directed=False
    )
    costs.clear()
    actual = graph.undirected()
    assert (
        sorted(actual.arcs.collect()) == sorted(expected.arcs.collect())
        and actual.n_arcs == expected.n_arcs
    )
    assert sum(costs.shuffled) <= graph.n_arcs
