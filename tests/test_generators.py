"""Tests for graph generators and node ID randomization."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from edgeloom import generate, randomize_ids
from edgeloom.algorithms.topology import Topology
from edgeloom.learning.kronecker import fit_kronecker
from edgeloom.operators.nodes import assign_random_ids
from edgeloom.sources import generators
from tests.support import assert_same_rows


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7, 10])
def test_generates_complete_path_and_cycle_graphs(spark, n):
    path_edges = list(pairwise(range(n)))
    closing_edges = [] if n in (0, 2) else [(0, n - 1)]
    for kind, expected_edges in {
        "complete": list(combinations(range(n), 2)),
        "path": path_edges,
        "cycle": path_edges + closing_edges,
    }.items():
        nodes_df, edges_df = generate(spark, kind, n).only_tables()
        assert_same_rows(nodes_df, [(node_id,) for node_id in range(n)])
        assert_same_rows(edges_df, expected_edges)


@pytest.mark.parametrize(("size", "n"), [(None, 10), (1, 1), (0, 0)])
def test_kronecker_ids_stay_in_range(spark, size, n):
    graph = generate(spark, "kronecker", size)
    edges = graph.edges["edges"].collect()
    assert graph.directed and len(edges) == 2 * n
    assert {endpoint for edge in edges for endpoint in edge} <= set(range(n))


def test_kronecker_edges_depend_on_seed_but_not_partitioning(spark, monkeypatch):
    baseline_edges = generators.kronecker_edges(spark, 40, 100).collect()
    monkeypatch.setattr(generators, "ROWS_PER_TASK", 7)
    assert generators.kronecker_edges(spark, 40, 100).collect() == baseline_edges
    assert (
        generators.kronecker_edges(spark, 40, 100, seed=1).collect() != baseline_edges
    )


def test_generators_reject_invalid_arguments(spark):
    with pytest.raises(ValueError, match="Unknown kind"):
        generate(spark, "torus")
    with pytest.raises(ValueError, match="negative"):
        generate(spark, "path", -1)
    with pytest.raises(ValueError, match="add up"):
        generators.kronecker_edges(spark, 1, 1, weights=(0.5, 0.5, 0.5, 0.5))


def test_fit_kronecker_recovers_generator_weights(spark):
    weights = (0.45, 0.25, 0.15, 0.15)
    edges_df = generators.kronecker_edges(spark, 12, 60_000, weights=weights)
    assert fit_kronecker(
        Topology.of(spark.range(1 << 12), edges_df, True)
    ).weights == pytest.approx(weights, abs=0.03)


def test_random_ids_approximate_uniform_sampling_without_replacement(spark):
    id_mapping = dict(assign_random_ids(spark.range(5000)).collect())
    assert id_mapping == dict(
        assign_random_ids(spark.range(4999, -1, -1, numPartitions=11)).collect()
    )
    assert id_mapping != dict(assign_random_ids(spark.range(5000), seed=1).collect())
    assert len(set(id_mapping.values())) == 5000
    assert Counter(new_id // 5000 for new_id in id_mapping.values()) == pytest.approx(
        dict.fromkeys(range(10), 500), rel=0.2
    )
    assert abs(np.corrcoef(list(id_mapping), list(id_mapping.values()))[0, 1]) < 0.05
    assert np.mean(np.diff(sorted(id_mapping.values())) == 1) == pytest.approx(
        0.1, abs=0.02
    )


def test_randomize_ids_preserves_node_attributes_and_edge_properties(demo):
    def collect_edges_with_node_names(graph, edge_type: str) -> list[tuple]:
        source_names, target_names = (
            dict(graph.nodes[node_type]["id", "name"].collect())
            for node_type in graph.resolve(edge_type)[:2]
        )
        return [
            (source_names[source], target_names[target], *properties)
            for source, target, *properties in graph.edges[edge_type].collect()
        ]

    randomized_graph = randomize_ids(demo)
    assert all(row.id < 40 for row in randomized_graph.nodes["user"].collect())
    for edge_type in demo.edges:
        assert_same_rows(
            collect_edges_with_node_names(randomized_graph, edge_type),
            collect_edges_with_node_names(demo, edge_type),
        )
