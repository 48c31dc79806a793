"""Compute node embeddings from graph structure alone."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, try_divide, when
from pyspark.sql.types import LongType

from edgeloom.algorithms.blocks import Arrays, block_metric, in_blocks, take
from edgeloom.algorithms.topology import Topology
from edgeloom.functions import random
from edgeloom.storage.scratch import replace_snapshot, snapshot

AXES_PER_ARC_COST = 8
RANDOM_CHUNK_ROWS = 1 << 12


def _degree_weights(degrees: np.ndarray) -> np.ndarray:
    """Return 1 / sqrt(degree + 1) for each node, or zero for isolated nodes."""
    return (degrees > 0) / np.sqrt(degrees + 1)


def _weighted_unit_vectors(vectors: np.ndarray, degrees: np.ndarray) -> np.ndarray:
    norms = np.where(degrees > 0, np.linalg.norm(vectors, axis=1), 1)
    return (_degree_weights(degrees)[:, None] * vectors / norms[:, None]).astype(
        np.float32
    )


def _get_or_init_vectors(nodes: Arrays, dim_seeds: np.ndarray) -> np.ndarray:
    """Return the nodes' stored vectors, or generate deterministic random ones from their ids."""
    if "vector" in nodes:
        return nodes["vector"]
    vectors = np.empty((len(nodes["id"]), len(dim_seeds)), np.float32)
    for start in range(0, len(vectors), RANDOM_CHUNK_ROWS):
        chunk = slice(start, start + RANDOM_CHUNK_ROWS)
        samples = random.uniform_array(nodes["id"][chunk, None], dim_seeds) - 0.5
        vectors[chunk] = _weighted_unit_vectors(samples, nodes["degree"][chunk])
    return vectors


def _sum_vectors_and_weights(vectors: np.ndarray, degrees: np.ndarray) -> np.ndarray:
    """Return the per-dimension sums followed by the sum of the degree weights."""
    return np.append(
        vectors.sum(axis=0, dtype=np.float64), _degree_weights(degrees).sum()
    )


def _build_vector_messages(own: Arrays, places: np.ndarray) -> Arrays:
    return take(own, places, ["degree", "vector" if "vector" in own else "id"])


def embed_nodes(
    graph: Topology, dimensions: int = 32, iterations: int = 4, seed: int = 42
) -> DataFrame:
    """Return ``id``, ``degree`` and a unit-length ``embedding`` (null if isolated) per node of an undirected graph.

    Random vectors are repeatedly summed over each neighbourhood, which projects powers of the adjacency
    matrix (Chen et al., "Fast and Accurate Network Embeddings via Very Sparse Random Projection", 2019).
    Each iteration down-weights hubs and subtracts the mean to prevent over-smoothing.
    A vector is sent once to each block that needs it. For ``bigint`` ids, the initial vectors are
    regenerated from the ids where needed instead of being shuffled.
    """
    dim_names = [f"x{dim}" for dim in range(dimensions)]
    dim_seeds = random.array_seeds(
        graph.nodes.sparkSession, [(seed, dim) for dim in range(dimensions)]
    )
    random_cols = [
        (random.uniform("id", seed, dim) - 0.5).alias(name)
        for dim, name in enumerate(dim_names)
    ]
    means = [
        try_divide(F.sum(block_metric(dim)), F.sum(block_metric(dimensions)))
        for dim in range(dimensions)
    ]
    centroid = array(*[coalesce(mean, lit(0.0)) for mean in means])

    def init_state(own: Arrays) -> Arrays:
        if "id" not in own:
            own["vector"] = _weighted_unit_vectors(
                np.column_stack([own.pop(col) for col in dim_names]), own["degree"]
            )
        return own | {
            "figures": _sum_vectors_and_weights(
                _get_or_init_vectors(own, dim_seeds), own["degree"]
            )
        }

    def aggregate_messages(arcs: Arrays, sources: Arrays, _: Arrays) -> Arrays:
        terms = [
            *_get_or_init_vectors(sources, dim_seeds).T,
            _degree_weights(sources["degree"]),
        ]
        *sums, weights = (
            np.bincount(arcs["row"], term.copy()[arcs["column"]]) for term in terms
        )
        return {
            "index": arcs["targets"],
            "sum": np.column_stack(sums),
            "weight": weights,
        }

    def update_vectors(own: Arrays, messages: Arrays, mean: np.ndarray) -> Arrays:
        sums = _get_or_init_vectors(own, dim_seeds).astype(np.float64)
        weights = _degree_weights(own["degree"])
        if messages:
            np.add.at(sums, messages["place"], messages["sum"])
            np.add.at(weights, messages["place"], messages["weight"])
        # Keep a small fraction of the mean so the vectors don't collapse to zero when the graph is a single clique.
        vectors = _weighted_unit_vectors(
            sums - 0.999 * weights[:, None] * mean, own["degree"]
        )
        return {
            "degree": own["degree"],
            "vector": vectors,
            "figures": _sum_vectors_and_weights(vectors, own["degree"]),
        }

    def to_unit_vectors(own: Arrays) -> Arrays:
        vectors = _get_or_init_vectors(own, dim_seeds).T / _degree_weights(
            np.maximum(own["degree"], 1)
        )
        return {
            "degree": own["degree"],
            **dict(zip(dim_names, vectors.astype(np.float32, order="C"))),
        }

    with in_blocks(
        graph, directed=False, cost=max(1, dimensions // AXES_PER_ARC_COST)
    ) as blocks:
        init_cols = (
            ["id"]
            if isinstance(graph.nodes.schema["id"].dataType, LongType)
            else random_cols
        )
        nodes = (
            graph.degrees()
            .join(blocks.nodes, "id")
            .select("index", "degree", *init_cols)
        )
        state = snapshot(blocks.pack(nodes, init_state), centre=centroid)
        for _ in range(iterations):
            update = partial(update_vectors, mean=np.array(state.stats["centre"]))
            next_df = blocks.update(
                state.df,
                blocks.gather(state.df, _build_vector_messages, aggregate_messages),
                update,
            )
            state = replace_snapshot(state, next_df, centre=centroid)
    df = blocks.unpack(
        state.df,
        ", ".join(["degree bigint", *[f"{col} float" for col in dim_names]]),
        to_unit_vectors,
    )
    return blocks.named(
        df.select(
            "index",
            "degree",
            when(F.col("degree") > 0, array(*dim_names)).alias("embedding"),
        )
    )
