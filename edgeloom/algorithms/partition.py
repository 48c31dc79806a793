"""Balanced partitioning of an undirected graph."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    least,
    lit,
    transform,
    when,
)

from edgeloom.algorithms.topology import Topology
from edgeloom.functions import random
from edgeloom.functions.columns import long_array, union_all
from edgeloom.operators.ordering import number_rows
from edgeloom.storage.scratch import replace_snapshot, snapshot

MOVE_PROBABILITY = 0.75
GAIN_CLASSES = 8
BUCKETS_PER_GAIN = 64


def _with_neighbour_counts(
    graph: Topology, assignment: DataFrame, n_blocks: int
) -> DataFrame:
    neighbour_blocks = graph.send(assignment).select("id", col("block").alias("heard"))
    counts = array(*[count_if(col("heard") == block) for block in range(n_blocks)])
    grouped = union_all([assignment, neighbour_blocks]).groupBy("id")
    state = grouped.agg(
        F.max("block").alias("block"),
        F.count("heard").alias("degree"),
        counts.alias("counts"),
    )
    return state.withColumn("n_cut", col("degree") - col("counts")[col("block")])


def _propose_moves(state: DataFrame, *seed: int) -> DataFrame:
    """Add each node's proposed target block (``wish``) and the ``priority`` of that move.

    A random subset of nodes target the block containing the most neighbours; the rest keep their current block.
    """
    jittered_counts = transform(
        "counts",
        lambda n_neighbours, block: n_neighbours + random.uniform("id", *seed, block),
    )
    best_block = (array_position(jittered_counts, array_max(jittered_counts)) - 1).cast(
        "int"
    )
    may_move = random.uniform("id", *seed) < MOVE_PROBABILITY
    proposals = state.withColumn(
        "wish", when(may_move, best_block).otherwise(col("block"))
    )
    gain = least(
        col("counts")[col("wish")] - col("counts")[col("block")], lit(GAIN_CLASSES - 1)
    )
    return proposals.withColumn(
        "priority",
        gain * BUCKETS_PER_GAIN + random.uniform_int(BUCKETS_PER_GAIN, "id", *seed, -1),
    )


def _admission_thresholds(
    proposal_counts: list[Row], n_blocks: int, capacity: int
) -> list[int]:
    """Return the minimum priority required to move into each block so that none exceeds ``capacity``.

    Accepts all proposals, then rejects those with the lowest priority while any block is over capacity. This
    terminates because rejecting every proposal restores the current, balanced sizes.
    """
    sizes = Counter()
    incoming = [defaultdict(list) for _ in range(n_blocks)]
    for block, target_block, priority, n_nodes in proposal_counts:
        sizes[target_block] += n_nodes
        incoming[target_block][priority].append((block, n_nodes))
    thresholds = [0] * n_blocks
    while over_capacity := [
        block for block in range(n_blocks) if sizes[block] > capacity
    ]:
        for target_block in over_capacity:
            for block, n_nodes in incoming[target_block][thresholds[target_block]]:
                sizes[target_block] -= n_nodes
                sizes[block] += n_nodes
            thresholds[target_block] += 1
    return thresholds


def _apply_moves(proposals: DataFrame, n_blocks: int, capacity: int) -> DataFrame:
    proposal_counts = proposals.groupBy("block", "wish", "priority").count().collect()
    is_accepted = (
        col("priority")
        >= long_array(_admission_thresholds(proposal_counts, n_blocks, capacity))[
            col("wish")
        ]
    )
    return proposals.select(
        "id", when(is_accepted, col("wish")).otherwise(col("block")).alias("block")
    )


def balanced_partition(
    graph: Topology,
    blocks: int = 8,
    slack: float = 0.1,
    min_gain: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """Return ``id``, ``block``, ``degree`` and ``n_cut`` (number of neighbours in other blocks) for every node.

    Nodes move to their neighbours' blocks, but no block exceeds the average size by more than the fraction ``slack``
    (Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs", 2013). Only a
    histogram of proposed moves is collected to the driver. Stops when an iteration reduces the cut by at most
    ``min_gain``, as a fraction of all arcs.
    """
    capacity = max(
        math.ceil(graph.n_nodes / blocks),
        math.floor((1 + slack) * graph.n_nodes / blocks),
    )
    numbered_nodes = number_rows(graph.nodes, [random.shuffled("id", seed)], "card").df
    assignment = numbered_nodes.select(
        "id", (col("card") % blocks).cast("int").alias("block")
    )
    cut_metric = {"cut": coalesce(F.sum("n_cut"), lit(0))}
    with graph.pinned() as pinned:
        state = snapshot(
            _with_neighbour_counts(pinned, assignment, blocks), **cut_metric
        )
        for step in count():
            previous_cut = state.stats["cut"]
            assignment = _apply_moves(
                _propose_moves(state.df, seed, step), blocks, capacity
            )
            state = replace_snapshot(
                state, _with_neighbour_counts(pinned, assignment, blocks), **cut_metric
            )
            if previous_cut - state.stats["cut"] <= min_gain * graph.n_arcs:
                return state.df.select("id", "block", "degree", "n_cut")
