"""Generate synthetic graphs with node ids 0 to n-1. Each edge is computed from its index, so no shuffle is needed."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from edgeloom.functions.columns import int_div
from edgeloom.model import Graph
from edgeloom.operators.edges import canonicalize_endpoints

DEFAULT_SIZE = 10
ROWS_PER_TASK = 1 << 24

# The probabilities of the (source bit, target bit) patterns 00, 01, 10 and 11 in the Graph500 benchmark.
KRONECKER_WEIGHTS = (0.57, 0.19, 0.19, 0.05)


def id_range(spark: SparkSession, count: int) -> DataFrame:
    """Return a DataFrame of ``id`` values from 0 to ``count`` - 1, with a bounded partition size."""
    n_partitions = max(
        spark.sparkContext.defaultParallelism, -(-count // ROWS_PER_TASK)
    )
    return spark.range(0, max(count, 0), numPartitions=n_partitions)


def _ring_edges(spark: SparkSession, n: int, count: int) -> DataFrame:
    """Generate the first ``count`` ring lattice edges: all (i, i+1), then all (i, i+2), and so on, modulo n."""
    source = col("id") % max(n, 1)
    target = (source + int_div("id", max(n, 1)) + 1) % max(n, 1)
    return canonicalize_endpoints(
        id_range(spark, count).select(source.alias("source"), target.alias("target"))
    )


def path_graph(spark: SparkSession, n: int = DEFAULT_SIZE) -> Graph:
    """Generate a path graph with the n-1 edges (i, i+1)."""
    return Graph.of(id_range(spark, n), _ring_edges(spark, n, n - 1))


def cycle_graph(spark: SparkSession, n: int = DEFAULT_SIZE) -> Graph:
    """Generate a cycle graph: a path plus the edge (0, n-1). n=1 gives a self-loop and n=2 a single edge."""
    return Graph.of(id_range(spark, n), _ring_edges(spark, n, 1 if n == 2 else n))


def complete_graph(spark: SparkSession, n: int = DEFAULT_SIZE) -> Graph:
    """Generate a complete graph. The first n(n-1)/2 ring lattice edges cover each unordered pair exactly once."""
    return Graph.of(id_range(spark, n), _ring_edges(spark, n, math.comb(n, 2)))


def kronecker_edges(
    spark: SparkSession,
    levels: int,
    count: int,
    seed: int = 42,
    weights: tuple[float, ...] = KRONECKER_WEIGHTS,
) -> DataFrame:
    """Generate ``count`` edges (``edge_no``, ``source``, ``target``) over 2 ** ``levels`` node ids.

    For each bit, a seeded hash selects one quadrant of the adjacency matrix, as in Chakrabarti, Zhan and
    Faloutsos, "R-MAT: A Recursive Model for Graph Mining" (2004).
    """
    if len(weights) != 4 or min(weights) < 0 or not math.isclose(sum(weights), 1):
        raise ValueError("weights must be four probabilities that add up to 1")
    # A 64-bit hash is uniform over the signed range, so map each cumulative probability to a threshold in that range.
    low, middle, high = (
        f"{min(int(cum_prob * 2**64), 2**64 - 1) - 2**63}L"
        for cum_prob in accumulate(weights[:3])
    )
    hash_exprs = [
        f"xxhash64({int(seed)}L, {bit}, id) AS draw_{bit}" for bit in range(levels)
    ]

    def build_id_sql(condition: str) -> str:
        return " | ".join(
            [
                "0L",
                *[
                    f"if({condition.format(f'draw_{bit}')}, {1 << bit}L, 0L)"
                    for bit in range(levels)
                ],
            ]
        )

    source = build_id_sql(f"{{0}} >= {middle}")
    target = build_id_sql(f"{{0}} >= if({{0}} >= {middle}, {high}, {low})")
    hashes_df = id_range(spark, count).selectExpr("id AS edge_no", *hash_exprs)
    # The stack() generator stops predicate pushdown from inlining these long expressions into every endpoint filter.
    return hashes_df.selectExpr(
        "edge_no", f"stack(1, {source}, {target}) AS (source, target)"
    )


def kronecker_graph(
    spark: SparkSession, n: int = DEFAULT_SIZE, edge_factor: int = 2, seed: int = 42
) -> Graph:
    """Generate a directed multigraph with skewed degrees and ``edge_factor`` * n edges. Ids are taken modulo n."""
    raw_edges = kronecker_edges(spark, (n - 1).bit_length(), edge_factor * n, seed)
    edges = raw_edges.select(
        *[(col(end) % max(n, 1)).alias(end) for end in ("source", "target")]
    )
    return Graph.of(id_range(spark, n), edges, directed=True)


GENERATORS = {
    "complete": complete_graph,
    "cycle": cycle_graph,
    "path": path_graph,
    "kronecker": kronecker_graph,
}


def generate(spark: SparkSession, kind: str, size: int | None = None) -> Graph:
    """Generate a graph of the given ``kind`` with ``size`` nodes."""
    if kind not in GENERATORS:
        raise ValueError(
            f"Unknown kind of graph {kind!r}; choose from {', '.join(GENERATORS)}"
        )
    if size is not None and size < 0:
        raise ValueError("size must not be negative")
    return GENERATORS[kind](spark, DEFAULT_SIZE if size is None else size)
