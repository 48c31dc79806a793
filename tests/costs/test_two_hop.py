"""Two-hop paths are batched into pages for the shuffle."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import lit

from edgeloom.algorithms.two_hop import top_two_hop
from edgeloom.session import with_settings
from tests.costs.support import measure_shuffle_bytes, measure_shuffle_rows
from tests.support import assert_same_rows
from tests.test_algorithms import random_pairs, create_topology_and_adjacency


def test_paths_are_shuffled_in_batches(session):
    graph, adjacency = create_topology_and_adjacency(
        session,
        [*random_pairs(400, 8000), *[(0, node) for node in range(200)]],
        directed=True,
    )
    expected = []
    for node, targets in adjacency.items():
        path_counts = Counter(
            candidate for neighbour in targets for candidate in adjacency[neighbour]
        )
        ranked = sorted(
            path_counts.keys() - targets - {node},
            key=lambda candidate: (-path_counts[candidate], candidate),
        )
        expected += [
            (node, rank, candidate, path_counts[candidate])
            for rank, candidate in enumerate(ranked[:5], start=1)
        ]
    result_df = top_two_hop(graph.over(graph.arcs.withColumn("score", lit(1))), 5)
    assert_same_rows(result_df, expected)
    assert measure_shuffle_rows(result_df) < 3 * graph.n_arcs


def test_pages_compactly_encode_ids_of_any_width(session):
    ids = [
        -(1 << 63),
        (1 << 63) - 1,
        1 << 31,
        1 << 32,
        -7,
        *random.Random(1).sample(range(1 << 32), 1995),
    ]
    graph, adjacency = create_topology_and_adjacency(
        session,
        [(ids[a], ids[b]) for a, b in random_pairs(2000, 30_000)],
        directed=True,
    )
    expected, n_paths = [], 0
    for node, targets in adjacency.items():
        path_counts = Counter(
            candidate for neighbour in targets for candidate in adjacency[neighbour]
        )
        ranked = sorted(
            path_counts.keys() - targets - {node},
            key=lambda candidate: (-path_counts[candidate], candidate),
        )
        expected += [
            (node, rank, candidate, path_counts[candidate])
            for rank, candidate in enumerate(ranked[:5], start=1)
        ]
        n_paths += path_counts.total()
    with with_settings(session, {"spark.sql.shuffle.partitions": "24"}):
        result_df = top_two_hop(graph.over(graph.arcs.withColumn("score", lit(1))), 5)
        assert_same_rows(result_df, expected)
        assert measure_shuffle_bytes(result_df) / n_paths < 8
