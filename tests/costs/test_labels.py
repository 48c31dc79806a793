"""Test that label scores are propagated as arrays."""

from __future__ import annotations

from edgeloom.learning.labels import propagate_known_labels
from edgeloom.operators import ordering
from tests.support import assert_same_rows, table
from tests.test_algorithms import random_pairs, create_topology_and_adjacency


def test_does_not_materialize_a_row_per_node_and_label(session, costs, monkeypatch):
    """Each of 40 connected nodes gets a unique label from two seed neighbors; all other labels soon propagate to it."""
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 2)
    seed_edges = [(100 + i, i // 2) for i in range(80)]
    graph, _ = create_topology_and_adjacency(
        session,
        random_pairs(40, 150) + seed_edges + [(0, 50), (50, 51)],
        directed=False,
    )
    seed_labels = table(
        session,
        [(seed, f"club {node}") for seed, node in seed_edges],
        "id bigint, label string",
    )
    expected = [(node, f"club {node}") for node in range(40)] + [
        (node, "club 0") for node in (-1, 50, 51)
    ]
    assert_same_rows(propagate_known_labels(graph, seed_labels), expected)
    assert max(costs.written) <= graph.n_arcs
