"""Reach estimation shuffles sketches between blocks and omits empty registers."""

from __future__ import annotations

from edgeloom.algorithms.neighbourhoods import estimate_reach
from tests.support import tiny_blocks
from tests.test_algorithms import random_pairs, create_topology_and_adjacency


def test_sketches_are_not_shuffled_per_edge(session, costs):
    hub_edges = [
        *[(0, node) for node in range(5000)],
        *[(node, 1) for node in range(500)],
        (2, 0),
    ]
    graph, adjacency = create_topology_and_adjacency(
        session, [*random_pairs(1500, 9000), *hub_edges], directed=True
    )
    with tiny_blocks():
        reach = {
            (row.id, row.hops): row.reach for row in estimate_reach(graph).collect()
        }
    assert max(costs.shuffled[-2:]) < graph.n_nodes / 10
    reachable = {node: {node} for node in adjacency}
    assert len(reach) == 3 * len(reachable)
    for hops in (1, 2, 3):
        reachable = {
            node: {node}.union(*map(reachable.get, targets))
            for node, targets in adjacency.items()
        }
        for node, reached in reachable.items():
            tolerance = 0 if hops == 1 or len(reached) <= 48 else 0.2 * len(reached)
            assert abs(reach[node, hops] - len(reached)) <= tolerance
