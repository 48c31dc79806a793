"""Betweenness centrality, estimated from a sample of roots."""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial
from itertools import batched, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    least,
    lit,
    percentile_approx,
)

from edgeloom.algorithms import bitsets
from edgeloom.algorithms.blocks import Arrays, Blocks, block_metric, in_blocks
from edgeloom.algorithms.paths import hop_levels, explode_roots
from edgeloom.algorithms.topology import Topology
from edgeloom.functions import random
from edgeloom.functions.columns import union_all
from edgeloom.operators.skew import skew_join
from edgeloom.session import literal_table, eager_shuffle_cleanup, run_concurrently
from edgeloom.storage.scratch import (
    Snapshot,
    replace_snapshot,
    frees_scratch,
    read_snapshots,
    snapshot,
)

ROOTS_PER_SWEEP = 128
STEPS_BEFORE_SHORTCUTS = 10

# Approximate memory multiplier relative to a plain arc, since each arc carries path counts for many roots.
ARC_COST = 16

# The BFS stays in block mode while a level's number of (root, node) pairs exceeds both thresholds.
THIN_LEVEL_PAIRS = 1024
THIN_LEVEL_SHARE = 1 / 64

# Number of distance quantiles. A level is considered dense if at least two of them fall on it.
QUANTILES = 32

# Including the root in every key reduces skew by spreading a hub's rows across the roots of a sweep.
_KEY = ["root", "id"]


@frees_scratch
def _solve_by_substitution(constants: DataFrame, terms: DataFrame) -> DataFrame:
    """Solve an acyclic linear system where a node's ``value`` is its constant plus the values of its ``other`` nodes.

    Each iteration substitutes nodes that are solved or depend on only one other node. This adds no terms and halves
    every chain, so the iteration count is driven by the depth of the branching parts. In the state table, a null
    ``other`` marks a node's constant.
    """
    state = snapshot(
        union_all(
            [terms.withColumn("factor", lit(1.0)), constants.toDF(*_KEY, "factor")]
        )
    )
    summaries = []
    while True:
        per_node = state.df.groupBy(*_KEY).agg(
            count("other").alias("n_terms"),
            F.max("other").alias("onward"),
            expr("sum(if(other IS NULL, 0, factor)) AS weight"),
            expr("sum(if(other IS NULL, factor, 0)) AS value"),
        )
        summaries.append(
            snapshot(
                per_node.filter("n_terms <= 1"), solved=count_if(col("n_terms") == 0)
            )
        )
        solved = read_snapshots(summaries).filter("n_terms = 0")
        if summaries[-1].stats["solved"] == state.rows:
            return solved.select(*_KEY, "value")
        substitutions = solved.union(
            summaries[-1].df.filter("n_terms = 1")
        ).withColumnRenamed("id", "sought")
        joined = state.df.withColumn("sought", coalesce("other", "id")).join(
            substitutions, ["root", "sought"], "left"
        )
        unsolved = joined.filter("other IS NOT NULL OR n_terms IS DISTINCT FROM 0")
        can_substitute = "other IS NOT NULL AND n_terms IS NOT NULL"
        term_sql = f"if({can_substitute}, onward, other), if({can_substitute}, factor * weight, factor)"
        constant_sql = f"NULL, if({can_substitute}, factor * value, 0)"
        rows = unsolved.selectExpr(
            *_KEY, f"stack(2, {term_sql}, {constant_sql}) AS (other, factor)"
        )
        state = replace_snapshot(
            state,
            rows.filter("factor != 0")
            .groupBy(*_KEY, "other")
            .agg(F.sum("factor").alias("factor")),
        )


def _solve_by_band(
    constants: DataFrame, terms: DataFrame, bands: list[range]
) -> DataFrame:
    """Solve an acyclic system one band of levels at a time. A term's ``other`` must be in the preceding level."""
    solved, key_cols = [], [*_KEY, "distance"]
    for band in bands:
        in_band = col("distance").between(band[0], band[-1])
        band_terms = terms.filter(in_band)
        values = constants.filter(in_band).select(*key_cols, "value")
        if solved:
            propagated = band_terms.join(
                solved[-1].df.selectExpr("root", "id AS other", "value"),
                ["root", "other"],
            )
            values = (
                values.union(propagated.select(*values.columns))
                .groupBy(*key_cols)
                .agg(F.sum("value").alias("value"))
            )
        if len(band) > 1:
            inner_terms = band_terms.filter(
                col("other_distance").between(band[0], band[-1])
            )
            band_nodes = (
                inner_terms.select(*key_cols).union(values.select(*key_cols)).distinct()
            )
            values = band_nodes.join(
                _solve_by_substitution(
                    values.drop("distance"), inner_terms.select(*_KEY, "other")
                ),
                _KEY,
            )
        solved.append(snapshot(values))
    return read_snapshots(solved)


def _arcs_on_shortest_paths(graph: Topology, levels: DataFrame) -> DataFrame:
    """Return each arc ``source`` -> ``id`` with the roots for which it ends a shortest path of ``distance`` hops."""
    messages = graph.send(levels.withColumn("distance", col("distance") + 1))
    target_levels = levels.selectExpr(
        "id", "word AS own_word", "distance AS own_distance", "roots AS own_roots"
    )
    matched = graph.attach(messages, target_levels).filter(
        "word = own_word AND distance = own_distance"
    )
    return matched.selectExpr(
        "word", "id", "source", "distance", "roots & own_roots AS roots"
    ).filter("roots != 0")


def _sparse_level_dependencies(
    graph: Topology, frontier: DataFrame, visited: Snapshot, depth: int
) -> DataFrame:
    """Compute ``credit``, ``dependency`` and ``distance`` from the frontier for each (``root``, ``id``) pair.

    ``frontier`` holds the path counts of the level ``depth`` hops from the roots. Each later dense level gets its own
    band and is solved in one step. Consecutive sparse levels are grouped into a single band.
    """
    quantiles = percentile_approx(
        "distance", [(i + 0.5) / QUANTILES for i in range(QUANTILES)], 1000
    )
    remaining_levels = hop_levels(graph, frontier, 1, visited).filter("distance >= 0")
    hops = snapshot(remaining_levels, quantiles=quantiles, depth=F.max("distance"))
    dense_levels = [
        level
        for level, next_quantile in pairwise(hops.stats["quantiles"])
        if level == next_quantile
    ]
    boundaries = {
        0,
        hops.stats["depth"] + 1,
        *dense_levels,
        *[level + 1 for level in dense_levels],
    }
    bands = [range(*bounds) for bounds in pairwise(sorted(boundaries))]
    # Materialize the exploded rows, or the planner would estimate their size from the packed bitsets.
    path_arcs = snapshot(
        explode_roots(
            _arcs_on_shortest_paths(graph, hops.df).sortWithinPartitions("distance")
        )
    ).df

    forward_terms = path_arcs.selectExpr(
        *_KEY, "distance", "source AS other", "distance - 1 AS other_distance"
    )
    n_paths = _solve_by_band(
        frontier.selectExpr(*_KEY, "0L AS distance", "value"), forward_terms, bands
    )
    base_credits = snapshot(
        n_paths.selectExpr(
            *_KEY, "distance", f"1 / (value * (distance + {depth})) AS value"
        )
    ).df
    backward_terms = forward_terms.toDF(
        "root", "other", "other_distance", "id", "distance"
    )
    credits = (
        _solve_by_band(base_credits, backward_terms, bands[::-1])
        .selectExpr(*_KEY, "value AS credit")
        .join(base_credits, _KEY)
    )
    return credits.selectExpr(
        *_KEY, "distance", "credit", "credit / value - 1 AS dependency"
    )


def _build_level_state(blocks: Blocks, rows: DataFrame, n_words: int) -> DataFrame:
    """Build a block state with one sparse row per node, holding its ``value`` for each ``root``."""

    def to_sparse_matrix(arrays: Arrays) -> Arrays:
        has_root = arrays["root"] >= 0
        entries = [arrays[name][has_root] for name in ("place", "root", "value")]
        return bitsets.from_entries(*entries, (arrays["place"][-1] + 1, n_words))

    all_nodes = blocks.nodes.selectExpr("index", "-1 AS root", "0D AS value")
    return blocks.pack(
        all_nodes.unionByName(blocks.indexed(rows.select(*_KEY, "value"))),
        to_sparse_matrix,
    )


def _visited_bits(level: Arrays) -> np.ndarray:
    return level.get("seen", level["bits"])


def _expand_level(blocks: Blocks, level: DataFrame) -> DataFrame:
    """Compute the next BFS level by summing path counts along arcs, for roots that haven't visited the target."""

    def get_unvisited_bits(state: Arrays, local_indices: np.ndarray) -> Arrays:
        return {"bits": ~_visited_bits(state)[local_indices]}

    def sum_path_counts(arcs: Arrays, sources: Arrays, targets: Arrays) -> Arrays:
        return _build_sum_messages(
            bitsets.scatter_add(sources, arcs["column"], arcs["row"], targets["bits"]),
            arcs["targets"],
        )

    def update_state(state: Arrays, messages: Arrays) -> Arrays:
        next_level = _aggregate_messages(messages, ~_visited_bits(state), fill=False)
        return next_level | {
            "seen": _visited_bits(state) | next_level["bits"],
            "figures": np.array([len(next_level["values"])]),
        }

    return blocks.update(
        level,
        blocks.gather(
            level,
            bitsets.take,
            sum_path_counts,
            (level, get_unvisited_bits),
            bitsets.take,
        ),
        update_state,
    )


def _build_sum_messages(sums: Arrays, indices: np.ndarray) -> Arrays:
    has_values = sums["bits"].any(axis=1)
    return {
        "index": indices[has_values],
        "bits": sums["bits"][has_values],
        "values": sums["values"],
    }


def _aggregate_messages(
    messages: Arrays, allowed_bits: np.ndarray, fill: bool
) -> Arrays:
    messages = messages or {
        "place": np.zeros(0, np.int64),
        "bits": allowed_bits[:0],
        "values": np.zeros(0),
    }
    return bitsets.scatter_add(
        messages,
        np.arange(len(messages["place"])),
        messages["place"],
        allowed_bits,
        fill,
    )


def _backpropagate_level(
    blocks: Blocks, level: DataFrame, next_level: DataFrame, distance: int
) -> DataFrame:
    """Compute a level's credits and per-node ``dependency`` from its path counts and the credits of ``next_level``."""

    def get_level_bits(state: Arrays, local_indices: np.ndarray) -> Arrays:
        return {"bits": state["bits"][local_indices]}

    def sum_credits(arcs: Arrays, sources: Arrays, targets: Arrays) -> Arrays:
        return _build_sum_messages(
            bitsets.scatter_add(targets, arcs["row"], arcs["column"], sources["bits"]),
            arcs["sources"],
        )

    def update_state(state: Arrays, messages: Arrays) -> Arrays:
        propagated = _aggregate_messages(messages, state["bits"], fill=True)["values"]
        weights = state["values"] * distance
        dependency = np.bincount(
            bitsets.entries(state)[0], propagated * weights, len(state["bits"])
        )
        return {
            "bits": state["bits"],
            "values": propagated + 1 / weights,
            "dependency": dependency.astype(np.float64),
        }

    gathered = blocks.gather(
        level, get_level_bits, sum_credits, (next_level, bitsets.take), bitsets.take
    )
    return blocks.update(level, gathered, update_state)


def _finish_sparse_search(
    graph: Topology, blocks: Blocks, level: DataFrame, depth: int, n_words: int
) -> DataFrame:
    """Finish a BFS with a sparse frontier using row-based joins, restricted to arcs into nodes it may still reach."""

    def extract_path_counts(state: Arrays) -> Arrays:
        return dict(
            zip(("place", "root", "value"), (*bitsets.entries(state), state["values"]))
        )

    rows = blocks.named(
        blocks.unpack(level, "root int, value double", extract_path_counts)
    )
    frontier = snapshot(rows, roots=collect_set("root"))
    roots = np.array(frontier.stats["roots"])
    active_root_bits = bitsets.from_entries(
        np.zeros_like(roots), roots, roots, (1, n_words)
    )["bits"]

    def select_pending_nodes(state: Arrays) -> Arrays:
        local_indices = np.flatnonzero((active_root_bits & ~state["seen"]).any(axis=1))
        seen = (state["seen"] & ~state["bits"])[local_indices].ravel().view(np.int64)
        return {
            "place": np.repeat(local_indices, n_words),
            "word": np.tile(np.arange(n_words), len(local_indices)),
            "roots": seen,
        }

    rows = blocks.named(
        blocks.unpack(level, "word int, roots bigint", select_pending_nodes)
    )
    visited = snapshot(rows.selectExpr("word", "id", "-1L AS distance", "roots"))
    arcs = snapshot(
        skew_join(
            graph.arcs,
            visited.df.selectExpr("id AS target"),
            ["target"],
            "semi",
            graph.hubs,
        )
    )
    return _sparse_level_dependencies(
        replace(graph.over(arcs.df), n_arcs=arcs.rows), frontier.df, visited, depth
    )


@frees_scratch
def _compute_dependencies(graph: Topology, roots: DataFrame, n_roots: int) -> DataFrame:
    """Sum each node's share of the shortest paths from the roots, weighted by its relative position along each path.

    Nearly all paths end within a few levels. Those levels run in block mode, where all roots share one row per node.
    """
    n_words = math.ceil(n_roots / bitsets.WORD_BITS)
    sparse_threshold = max(THIN_LEVEL_PAIRS, THIN_LEVEL_SHARE * graph.n_nodes)
    with in_blocks(graph, directed=True, cost=ARC_COST) as blocks:
        levels, n_pairs = [
            snapshot(
                _build_level_state(blocks, roots.withColumn("value", lit(1.0)), n_words)
            )
        ], n_roots
        while n_pairs > (
            sparse_threshold if len(levels) > STEPS_BEFORE_SHORTCUTS else 0
        ):
            levels.append(
                snapshot(
                    _expand_level(blocks, levels[-1].df), pairs=F.sum(block_metric())
                )
            )
            n_pairs = levels[-1].stats["pairs"]
        dependencies, credits, next_level = (
            [roots.selectExpr("id", "0D AS dependency")],
            [],
            levels.pop().df,
        )
        if n_pairs:
            sparse_deps = _finish_sparse_search(
                graph, blocks, next_level, len(levels), n_words
            )
            dependencies.append(sparse_deps.select("id", "dependency"))
            next_level = _build_level_state(
                blocks,
                sparse_deps.filter("distance = 0").withColumnRenamed("credit", "value"),
                n_words,
            )
        while len(levels) > 1:
            level = levels.pop()
            credits.append(
                replace_snapshot(
                    level,
                    _backpropagate_level(blocks, level.df, next_level, len(levels)),
                )
            )
            next_level = credits[-1].df
    if credits:
        block_deps = blocks.unpack(read_snapshots(credits), "dependency double").filter(
            "dependency != 0"
        )
        dependencies.append(
            blocks.named(
                block_deps.groupBy("index").agg(F.sum("dependency").alias("dependency"))
            )
        )
    return snapshot(
        union_all(dependencies)
        .groupBy("id")
        .agg(F.sum("dependency").alias("dependency"))
    ).df


def required_root_count(error: float) -> int:
    """Return the sample size for a standard error. Per-root estimates lie roughly in [0, 1], so variance is <= 1/4."""
    if not 0 < error <= 0.5:
        raise ValueError("The error must be above 0 and at most 0.5")
    return math.ceil(round(1 / (2 * error) ** 2, 6))


def estimate_betweenness(
    graph: Topology, error: float = 0.05, seed: int = 42
) -> DataFrame:
    """Estimate normalized betweenness centrality, returning ``id`` and ``betweenness``.

    A node's betweenness is the fraction of shortest paths through it, averaged over all ordered pairs of other nodes.
    Brandes' path counts and dependencies are computed for paths from and to randomly sampled roots. The sample is
    large enough that no estimate's standard error exceeds ``error``; for a true value b, the standard error is below
    2 * ``error`` * sqrt(b). Linear scaling down-weights nodes near a root to avoid overestimating those that happen to
    be next to one (Geisberger, Sanders and Schultes, "Better Approximation of Betweenness Centrality", 2008).
    The result is exact if every node is a root.
    """
    spark, n = graph.nodes.sparkSession, graph.n_nodes
    roots = [
        root
        for (root,) in graph.nodes.orderBy(random.shuffled("id", seed)).take(
            required_root_count(error)
        )
    ]
    dependencies = [graph.nodes.withColumn("dependency", lit(0.0))]
    for batch in batched(roots, ROOTS_PER_SWEEP):
        roots_df = literal_table(spark, enumerate(batch), "root int, id bigint")
        sweeps = [
            partial(_compute_dependencies, topology, roots_df, len(batch))
            for topology in (graph, graph.reversed())
        ]
        with eager_shuffle_cleanup(spark):
            dependencies += run_concurrently(spark, sweeps)
    scale = n / (len(roots) * (n - 1) * (n - 2)) if n > 2 else 0.0
    return (
        union_all(dependencies)
        .groupBy("id")
        .agg(least(F.sum("dependency") * scale, lit(1.0)).alias("betweenness"))
    )
