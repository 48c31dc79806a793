"""Test that embedding vectors are shuffled once per block and initial vectors are never shuffled."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from edgeloom.algorithms.topology import Topology
from edgeloom.functions import random
from edgeloom.learning.embeddings import embed_nodes
from tests.test_algorithms import random_pairs, create_topology_and_adjacency


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_embeddings_match_numpy_reference(session, id_type):
    graph, adjacency = create_topology_and_adjacency(
        session,
        [*random_pairs(60, 150), *[(0, node) for node in range(60)]],
        directed=False,
    )
    tables = [
        df.select(*[col(name).cast(id_type) for name in df.columns])
        for df in (graph.nodes, graph.arcs)
    ]
    random_vector = array(*[random.uniform("id", 42, dim) - 0.5 for dim in range(32)])
    initial_vectors = dict(
        tables[0].select(col("id").cast("long").alias("node"), random_vector).collect()
    )
    adj_matrix = np.array(
        [[v == u or v in adjacency[u] for v in range(60)] for u in range(60)], float
    )
    weights = adj_matrix.sum(1, keepdims=True) ** -0.5
    sums = np.array([initial_vectors[node] for node in range(60)])
    for _ in range(4):
        vectors = weights * sums / np.linalg.norm(sums, axis=1, keepdims=True)
        sums = adj_matrix @ (vectors - 0.999 * weights * vectors.sum(0) / weights.sum())
    actual = {
        int(row.id): row
        for row in embed_nodes(Topology.of(*tables, directed=False)).collect()
    }
    assert {node: row.degree for node, row in actual.items()} == {
        node: len(adjacency[node]) for node in adjacency
    }
    assert actual[-1].embedding is None
    expected = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    assert np.array([actual[node].embedding for node in range(60)]) == pytest.approx(
        expected, abs=1e-6
    )


def test_vectors_are_not_shuffled_per_edge(session, costs):
    graph, _ = create_topology_and_adjacency(
        session, random_pairs(500, 3000), directed=False
    )
    embed_nodes(graph)
    assert max(costs.shuffled[-4:]) < graph.n_nodes / 10
