"""On large graphs, shortest-path iterations exchange arrays between blocks."""

from __future__ import annotations

from heapq import heappop, heappush
from itertools import pairwise

import pytest
from pyspark.sql.functions import expr

from edgeloom.algorithms import paths
from edgeloom.algorithms.paths import max_in_degree_node, shortest_distances
from tests.support import assert_same_rows, table, tiny_blocks
from tests.test_algorithms import random_pairs, create_topology_and_adjacency


@pytest.fixture(autouse=True)
def small_graphs_count_as_large(monkeypatch):
    monkeypatch.setattr(paths, "MIN_ARCS_FOR_BLOCKS", 1, raising=False)


def assert_shortest_distances(session, pairs: list) -> None:
    graph, adjacency = create_topology_and_adjacency(session, pairs, directed=True)
    expected, queue = {}, [(0.0, 0)]
    while queue:
        distance, node = heappop(queue)
        if node not in expected:
            expected[node] = distance
            for target in adjacency[node]:
                heappush(queue, (distance + 1 + (node + target) % 31, target))
    weighted_graph = graph.over(
        graph.arcs.withColumn("length", expr("1D + (source + target) % 31"))
    )
    with tiny_blocks():
        assert_same_rows(
            shortest_distances(weighted_graph, table(session, [(0,)], "id bigint")),
            list(expected.items()),
        )


def test_distance_updates_are_shuffled_in_batches(session, costs):
    assert_shortest_distances(
        session, [*random_pairs(300, 6000), *[(node, 1) for node in range(300)]]
    )
    assert max(costs.shuffled[-5:]) < 50


def test_search_completes_after_block_iteration_limit(session, monkeypatch):
    monkeypatch.setattr(paths, "STEPS_IN_BLOCKS", 2)
    assert_shortest_distances(
        session, [*random_pairs(10, 40), (0, 9), *pairwise(range(9, 24))]
    )


def test_max_in_degree_node_breaks_ties_by_smallest_id(session):
    assert_same_rows(
        max_in_degree_node(
            create_topology_and_adjacency(session, [(1, 9), (2, 5)], directed=True)[0]
        ),
        [(5,)],
    )
    assert_same_rows(
        max_in_degree_node(
            create_topology_and_adjacency(session, [(3, 3)], directed=True)[0]
        ),
        [(-1,)],
    )
