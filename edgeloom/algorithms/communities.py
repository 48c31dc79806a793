"""Community detection for undirected graphs."""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from edgeloom.algorithms.blocks import (
    Arrays,
    Blocks,
    row_argmax_mask,
    block_metric,
    in_blocks,
    take,
    count_by_row_and_key,
)
from edgeloom.algorithms.topology import (
    Topology,
    merge_parallel_edges,
    label_groups_by_min_id,
    with_group_sizes,
)
from edgeloom.functions import random
from edgeloom.functions.columns import union_all
from edgeloom.model import ENDS
from edgeloom.operators.edges import drop_self_loops
from edgeloom.operators.skew import find_hubs, hot_keys_from_counts, skew_join
from edgeloom.storage.scratch import Snapshot, replace_snapshot, snapshot

MOVE_PROBABILITY = 0.65

# Approximate memory per arc needed to evaluate moves, relative to a basic iteration.
MOVE_COST = 2

_CANDIDATE_FIELDS = ["community", "community_volume", "draw"]


def _count_label_votes(arcs: Arrays, sources: Arrays, _: Arrays) -> Arrays:
    rows, labels, votes = count_by_row_and_key(
        arcs["row"], sources["label"][arcs["column"]]
    )
    vote_counts = {"index": arcs["targets"][rows], "label": labels, "votes": votes}
    return take(vote_counts, arcs["hub"][rows] | row_argmax_mask(rows, votes))


def _update_labels(own: Arrays, found: Arrays) -> Arrays:
    if found:
        positions, labels, votes = count_by_row_and_key(
            found["place"], found["label"], found["votes"]
        )
        is_best = row_argmax_mask(positions, votes)
        own["label"][positions[is_best]] = labels[is_best]
    return own


def label_propagation(graph: Topology, steps: int = 10) -> DataFrame:
    """Return ``id``, ``label`` and community ``size`` after ``steps`` iterations of label propagation.

    In each iteration, every node adopts its neighbours' most frequent label, with ties broken by the smallest label.
    Votes are pre-aggregated by label, so no single task receives all of a hub's individual votes.
    """
    with in_blocks(graph, directed=False) as blocks:
        state = snapshot(
            blocks.pack(blocks.nodes.selectExpr("index", "index AS label"))
        )
        for _ in range(steps):
            state = replace_snapshot(
                state,
                blocks.update(
                    state.df,
                    blocks.gather(state.df, take, _count_label_votes),
                    _update_labels,
                ),
            )
    labels = replace_snapshot(
        state, blocks.named(blocks.unpack(state.df, "label bigint")).toDF("id", "index")
    ).df
    labelled_nodes = skew_join(
        labels, blocks.nodes.toDF("label", "index"), ["index"]
    ).drop("index")
    return with_group_sizes(labelled_nodes, "label").select("id", "label", "size")


def _modularity_gains(
    candidates: Arrays, nodes: Arrays, total_volume: int
) -> np.ndarray:
    """Compute the modularity gain of assigning each node to its candidate community, up to an offset and scale."""
    is_current = candidates["community"] == nodes["community"]
    volume_without_node = candidates["community_volume"] - nodes["volume"] * is_current
    tie_break = np.where(is_current, 1.0, candidates["draw"].astype(np.float64)) / (
        2 * total_volume
    )
    return (
        candidates["weight"]
        - nodes["volume"] * (volume_without_node / total_volume)
        + tie_break
    )


def _sum_weights_by_community(
    rows: np.ndarray, weights: np.ndarray, candidates: Arrays, positions: np.ndarray
) -> tuple[np.ndarray, Arrays]:
    """Sum ``weights`` by row and community, looking up each entry's community in ``candidates`` at ``positions``.

    Return the rows in ascending order and one candidate per group with its total ``weight``.
    """
    group_keys = (
        rows * (int(candidates["community"].max()) + 1)
        + candidates["community"][positions]
    )
    order = np.argsort(group_keys)
    starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
    first = order[starts]
    return rows[first], take(candidates, positions[first], _CANDIDATE_FIELDS) | {
        "weight": np.add.reduceat(weights[order], starts)
    }


def _move_nodes(blocks: Blocks, state: DataFrame, total_volume: int) -> DataFrame:
    """Move each node flagged ``may_move`` to the neighbouring community with the highest modularity gain.

    The per-block ``figures`` sum to the level's modularity before these moves, up to an additive constant.
    """
    node_fields = ["community", "volume", "may_move"]

    def gather_candidates(arcs: Arrays, sources: Arrays, targets: Arrays) -> Arrays:
        rows, candidates = _sum_weights_by_community(
            arcs["row"], arcs["weight"], sources, arcs["column"]
        )
        nodes = take(targets, rows)
        may_be_best = arcs["hub"][rows] | row_argmax_mask(
            rows, _modularity_gains(candidates, nodes, total_volume)
        )
        keep_mask = (candidates["community"] == nodes["community"]) | (
            nodes["may_move"] & may_be_best
        )
        return take(candidates | {"index": arcs["targets"][rows]}, keep_mask)

    def update_communities(own: Arrays, found: Arrays) -> Arrays:
        entries = own | {
            "place": np.arange(len(own["volume"])),
            "weight": np.zeros_like(own["volume"]),
        }
        entries |= {
            name: np.concatenate([entries[name], values])
            for name, values in found.items()
        }
        rows, candidates = _sum_weights_by_community(
            entries["place"],
            entries["weight"],
            entries,
            np.arange(len(entries["place"])),
        )
        nodes = take(own, rows, node_fields)
        internal_weights = candidates["weight"][
            candidates["community"] == nodes["community"]
        ]
        partial_modularity = (
            internal_weights - own["volume"] * (own["community_volume"] / total_volume)
        ).sum() / total_volume
        best_communities = candidates["community"][
            row_argmax_mask(rows, _modularity_gains(candidates, nodes, total_volume))
        ]
        return {
            "community": best_communities,
            "volume": own["volume"],
            "figures": np.array([partial_modularity]),
        }

    messages = blocks.gather(
        state,
        partial(take, names=_CANDIDATE_FIELDS),
        gather_candidates,
        (state, partial(take, names=node_fields)),
    )
    return blocks.update(state, messages, update_communities)


def _run_local_moving(
    level: Topology, total_volume: int, min_gain: float, *seed: int
) -> Snapshot:
    """Run the Louvain local moving phase until the measured gain of an iteration is below ``min_gain``.

    Only a random subset of nodes may move per iteration. Otherwise, neighbours would swap communities indefinitely.
    """
    with in_blocks(level, directed=False, weighted=True, cost=MOVE_COST) as blocks:
        members = blocks.indexed(level.nodes).withColumn("community", col("index"))
        state, previous_modularity = None, -math.inf
        for step in count():
            draws = blocks.nodes.select(
                "index", random.uniform("id", *seed, step).alias("draw")
            )
            volumes = members.groupBy("community").agg(
                F.sum("volume").alias("community_volume")
            )
            candidates = volumes.join(
                draws.selectExpr("index AS community", "float(draw) AS draw"),
                "community",
            )
            candidates = snapshot(candidates)
            hot_keys = hot_keys_from_counts(
                candidates.df.selectExpr(
                    "xxhash64(community)", "community_volume AS count"
                ),
                total_volume,
            )
            frozen_nodes = draws.filter(col("draw") >= MOVE_PROBABILITY).selectExpr(
                "index", "false AS may_move"
            )
            rows = (
                union_all(
                    [
                        skew_join(members, candidates.df, ["community"], hot=hot_keys),
                        frozen_nodes,
                    ]
                )
                .fillna(True)
                .fillna(0)
            )
            state = replace_snapshot(state, blocks.pack(rows, _mark_frozen_nodes))
            candidates.discard()
            state = replace_snapshot(
                state,
                _move_nodes(blocks, state.df, total_volume),
                modularity=F.sum(block_metric()),
            )
            members = blocks.unpack(state.df, "volume bigint, community bigint")
            if state.stats["modularity"] - previous_modularity < min_gain:
                break
            previous_modularity = state.stats["modularity"]
    members_with_ids = skew_join(
        blocks.named(members),
        blocks.nodes.toDF("name", "community"),
        ["community"],
        hot=hot_keys,
    )
    return replace_snapshot(
        state, members_with_ids.selectExpr("id", "volume", "name AS community")
    )


def _mark_frozen_nodes(rows: Arrays) -> Arrays:
    """Return one row per node, clearing ``may_move`` for nodes that have a second row marking them as frozen."""
    nodes = take(rows, rows["may_move"])
    nodes["may_move"][rows["place"][~rows["may_move"]]] = False
    return nodes


def _coarsen(
    level: Topology, state: Snapshot, total_volume: int
) -> tuple[Topology, float]:
    """Contract each community into a node and return the coarsened graph and the partition's modularity."""
    volumes = state.df.groupBy(col("community").alias("id")).agg(
        F.sum("volume").alias("volume")
    )
    nodes = snapshot(volumes, expected=F.sum(F.pow(col("volume") / total_volume, 2)))
    community_arcs = (
        level.with_ends(state.df)
        .select("source_community", "target_community", "weight")
        .toDF(*ENDS, "weight")
    )
    arcs = snapshot(
        merge_parallel_edges(drop_self_loops(community_arcs), weight=F.sum("weight")),
        cut=F.sum("weight"),
    )
    modularity = 1 - (arcs.stats["cut"] or 0) / total_volume - nodes.stats["expected"]
    return (
        Topology(nodes.df, arcs.df, nodes.rows, arcs.rows, find_hubs(arcs.df)),
        modularity,
    )


def modularity_communities(
    graph: Topology, min_gain: float = 0.01, seed: int = 42
) -> DataFrame:
    """Return ``id``, ``community`` (smallest member id), ``size`` and the overall ``modularity`` for every node.

    Uses the Louvain method (Blondel et al., 2008) with parallel moves. Nodes move until an iteration gains less than
    ``min_gain``, then communities are contracted to form the next level. Stops when a level gains less than ``min_gain``.
    """
    assignment = graph.nodes.withColumn("community", col("id"))
    best_modularity = -1.0
    weighted_arcs = graph.arcs.select(*ENDS, lit(1).alias("weight"))
    level = replace(
        graph,
        nodes=snapshot(graph.degrees().toDF("id", "volume")).df,
        arcs=weighted_arcs,
    )
    for depth in count():
        if not level.n_arcs:
            break
        state = _run_local_moving(level, graph.n_arcs, min_gain, seed, depth)
        level, modularity = _coarsen(level, state, graph.n_arcs)
        gain = modularity - best_modularity
        if gain > 0:
            merged = skew_join(
                assignment,
                state.df.select("id", "community").toDF("community", "merged"),
                ["community"],
            )
            assignment = snapshot(
                merged.select("id", col("merged").alias("community"))
            ).df
            best_modularity = modularity
        if gain < min_gain:
            break
    modularity = lit(best_modularity if graph.n_arcs else 0.0)
    return label_groups_by_min_id(assignment, "community", "community").withColumn(
        "modularity", modularity
    )
