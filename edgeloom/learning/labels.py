"""Impute a categorical node attribute using label propagation."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    sqrt,
)

from edgeloom.algorithms.blocks import (
    Arrays,
    Blocks,
    row_argmax_mask,
    block_metric,
    in_blocks,
    take,
    count_by_row_and_key,
)
from edgeloom.algorithms.chains import shortcuts_by_step
from edgeloom.algorithms.topology import Topology
from edgeloom.functions.columns import union_all
from edgeloom.model import ENDS
from edgeloom.operators.edges import symmetrize
from edgeloom.operators.ordering import number_rows
from edgeloom.operators.skew import find_hubs, skew_join
from edgeloom.storage.scratch import replace_snapshot, snapshot

STEPS_BEFORE_SHORTCUTS = 4

# Approximate memory cost relative to a plain arc, since each arc carries one vote per label.
ARC_COST = 16

# Round votes to this many decimals before comparing, so floating-point summation order can't break a tie.
VOTE_DECIMALS = 12

_NO_LABEL = -1


def _update_beliefs(own: Arrays, found: Arrays) -> Arrays:
    """Compute the outgoing ``vote`` per node and received label ``code``, and update each ``predicted`` code."""
    seed_votes = {
        "place": own["told_place"],
        "code": own["told_code"],
        "vote": own["told_vote"],
    }
    positions, codes, votes = count_by_row_and_key(
        *[
            np.concatenate([arr, found[name]]) if found else arr
            for name, arr in seed_votes.items()
        ]
    )
    is_argmax = row_argmax_mask(positions, votes.round(VOTE_DECIMALS))
    predicted = own["predicted"].copy()
    predicted[positions[is_argmax]] = codes[is_argmax]
    return own | {
        "n_beliefs": np.bincount(positions, minlength=len(predicted)),
        "code": codes,
        "vote": own["voice"][positions]
        * votes
        / np.bincount(positions, votes)[positions],
        "predicted": predicted,
        "figures": np.array(
            [
                np.count_nonzero(predicted != own["predicted"]),
                np.count_nonzero(is_argmax),
            ]
        ),
    }


def _init_beliefs(rows: Arrays) -> Arrays:
    """Initialize beliefs from the labelled nodes' votes plus one unlabelled row per node holding its vote weight."""
    is_vote = rows["code"] != _NO_LABEL
    seed_votes = {
        f"told_{name}": values for name, values in take(rows, is_vote).items()
    }
    weights = rows["vote"][~is_vote]
    return _update_beliefs(
        seed_votes | {"voice": weights, "predicted": np.full(len(weights), _NO_LABEL)},
        {},
    )


def _select_beliefs(own: Arrays, places: np.ndarray) -> Arrays:
    counts = own["n_beliefs"][places]
    indices = np.repeat(
        np.cumsum(own["n_beliefs"])[places] - np.cumsum(counts), counts
    ) + np.arange(counts.sum())
    return take(own, indices, ["code", "vote"]) | {"n_beliefs": counts}


def _sum_votes(arcs: Arrays, sources: Arrays, _: Arrays) -> Arrays:
    beliefs = _select_beliefs(sources, arcs["column"])
    rows, codes, votes = count_by_row_and_key(
        np.repeat(arcs["row"], beliefs["n_beliefs"]), beliefs["code"], beliefs["vote"]
    )
    return {"index": arcs["targets"][rows], "code": codes, "vote": votes}


def _to_indexed_graph(graph: Topology, blocks: Blocks) -> Topology:
    """Return the graph with node ids replaced by indices and every arc's ``length`` set to 1."""
    endpoints = graph.with_ends(blocks.nodes).select(
        "source_index", "target_index", lit(1.0)
    )
    arcs = snapshot(endpoints.toDF(*ENDS, "length")).df
    return replace(
        graph.over(arcs),
        nodes=blocks.nodes.selectExpr("index AS id"),
        hubs=find_hubs(arcs),
    )


def _shortcut_votes(blocks: Blocks, state: DataFrame, shortcuts: Topology) -> DataFrame:
    """Send votes along shortcut arcs to nodes that have not received a label yet."""

    def add_positions(own: Arrays) -> Arrays:
        return own | {
            "place": np.repeat(np.arange(len(own["n_beliefs"])), own["n_beliefs"])
        }

    beliefs = blocks.unpack(
        state, "code bigint, vote double", add_positions
    ).withColumnRenamed("index", "id")
    unreached = blocks.unpack(state, "predicted bigint").filter(
        col("predicted") == _NO_LABEL
    )
    subgraph = shortcuts.over(
        shortcuts.arcs.join(unreached.selectExpr("index AS target"), "target", "semi")
    )
    return blocks.address(
        subgraph.send(beliefs).selectExpr("id AS index", "code", "vote")
    )


def propagate_known_labels(
    graph: Topology, known_labels: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return ``id`` and ``predicted`` for every node missing from ``known_labels`` (``id``, ``label``).

    Labelled nodes keep their label; the rest repeatedly take the weighted average of their neighbours' beliefs
    (Zhu and Ghahramani, "Learning from Labeled and Unlabeled Data with Label Propagation", 2002). Votes from
    high-degree nodes are down-weighted, and shortcuts speed up propagation along long chains. Iteration stops once
    every reachable node has a label and the fraction of changed predictions is at most ``tolerance``. Nodes in
    a component with no labels fall back to the most frequent label.
    """
    nodes = graph.degrees().select(
        "id", (1 / sqrt(greatest("degree", lit(1)))).alias("voice")
    )
    nodes = snapshot(
        nodes.join(known_labels, "id", "left"), unknown=count_if(isnull("label"))
    )
    labelled = nodes.df.filter(isnotnull("label"))
    unlabelled = nodes.df.filter(isnull("label")).drop("label")
    label_codes = number_rows(labelled.groupBy("label").count(), ["label"], "code").df
    most_frequent = label_codes.orderBy(desc("count"), "label").first()
    seed_nodes = skew_join(labelled, label_codes, ["label"]).select(
        "id", "code", col("voice").alias("vote")
    )
    sources, targets = (
        unlabelled.select(col("id").alias(endpoint)) for endpoint in ENDS
    )
    inbound_graph = graph.over(
        snapshot(skew_join(graph.arcs, targets, ["target"], "semi", graph.hubs)).df
    )
    seed_votes = (
        inbound_graph.send(seed_nodes)
        .groupBy("id", "code")
        .agg(F.sum("vote").alias("vote"))
    )
    links = snapshot(
        skew_join(inbound_graph.links(), sources, ["source"], "semi", graph.hubs)
    )
    arcs = symmetrize(links.df.select(*ENDS))
    subgraph = Topology(
        unlabelled.select("id"),
        arcs,
        nodes.stats["unknown"],
        2 * links.rows,
        graph.hubs,
    )

    metrics = {
        name: coalesce(F.sum(block_metric(i)), lit(0))
        for i, name in enumerate(["changed", "informed"])
    }
    with in_blocks(subgraph, directed=False, cost=ARC_COST) as blocks:
        weights = unlabelled.selectExpr("id", f"{_NO_LABEL}L AS code", "voice AS vote")
        state = snapshot(
            blocks.pack(blocks.indexed(seed_votes.union(weights)), _init_beliefs),
            **metrics,
        )
        shortcuts, n_reached = (
            shortcuts_by_step(
                lambda: _to_indexed_graph(subgraph, blocks), STEPS_BEFORE_SHORTCUTS
            ),
            0,
        )
        while (is_propagating := state.stats["informed"] > n_reached) or state.stats[
            "changed"
        ] > tolerance * n_reached:
            n_reached = state.stats["informed"]
            shortcut_votes = [
                _shortcut_votes(blocks, state.df, g)
                for g in (next(shortcuts) if is_propagating else [])
            ]
            votes = union_all(
                [blocks.gather(state.df, _select_beliefs, _sum_votes), *shortcut_votes]
            )
            state = replace_snapshot(
                state, blocks.update(state.df, votes, _update_beliefs), **metrics
            )

    predictions = replace_snapshot(
        state,
        blocks.named(blocks.unpack(state.df, "predicted bigint")).toDF("id", "code"),
    ).df
    predicted_label = coalesce(
        "label", lit(most_frequent and most_frequent.label)
    ).alias("predicted")
    return skew_join(predictions, label_codes, ["code"], "left").select(
        "id", predicted_label
    )
