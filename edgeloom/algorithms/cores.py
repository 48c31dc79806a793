"""k-core decomposition."""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from edgeloom.algorithms.blocks import (
    Arrays,
    Blocks,
    block_metric,
    in_blocks,
    take,
    count_by_row_and_key,
)
from edgeloom.algorithms.components import component_roots
from edgeloom.algorithms.topology import Topology
from edgeloom.model import ENDS
from edgeloom.operators.skew import skew_join
from edgeloom.storage.scratch import replace_snapshot, snapshot

STEPS_PER_COLLAPSE = 48


def _h_index(
    rows: np.ndarray, levels: np.ndarray, neighbours: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each histogram row, its h-index and the number of neighbours at or above that level.

    The h-index is the largest k such that at least k neighbours have a level of k or more.
    """
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    lengths = np.diff(starts, append=len(rows))
    cumulative_counts = np.cumsum(neighbours)
    suffix_counts = (
        np.repeat(cumulative_counts[starts + lengths - 1], lengths)
        - cumulative_counts
        + neighbours
    )
    bounds = np.maximum.reduceat(np.minimum(levels, suffix_counts), starts)
    return (
        rows[starts],
        bounds,
        np.add.reduceat(neighbours * (levels >= np.repeat(bounds, lengths)), starts),
    )


def _bound_histograms(arcs: Arrays, sources: Arrays, _: Arrays) -> Arrays:
    """Count neighbours by bound. Hubs need the full histogram; other nodes only need the h-index ``level``."""
    rows, levels, neighbours = count_by_row_and_key(
        arcs["row"], sources["bound"][arcs["column"]]
    )
    h_index_summary = _h_index(rows, levels, neighbours)
    is_hub = arcs["hub"][rows]
    column_pairs = zip(h_index_summary, (rows, levels, neighbours))
    rows, levels, neighbours = (
        np.concatenate([summary[~arcs["hub"]], histogram[is_hub]])
        for summary, histogram in column_pairs
    )
    return {"index": arcs["targets"][rows], "level": levels, "neighbours": neighbours}


def _tighten_bounds(own: Arrays, found: Arrays) -> Arrays:
    """Lower each node's ``bound`` to the h-index of its neighbours' bounds.

    A node is ``fragile`` if its bound decreased or equals its number of supporting neighbours.
    """
    previous = own["bound"]
    bound = np.zeros_like(previous)
    support = np.zeros_like(previous)
    if found:
        positions, bounds, supports = _h_index(
            *count_by_row_and_key(found["place"], found["level"], found["neighbours"])
        )
        bound[positions], support[positions] = (
            np.minimum(bounds, previous[positions]),
            supports,
        )
    decrease = previous - bound
    is_fragile = (decrease > 0) | (support == bound)
    return {
        "bound": bound,
        "drop": decrease,
        "fragile": is_fragile,
        "figures": np.array([np.count_nonzero(decrease)]),
    }


def _fragile_links(blocks: Blocks, state: DataFrame) -> DataFrame:
    """Return links, as index pairs, between ``fragile`` nodes that had equal bounds before the last iteration."""

    def select_fragile_levels(own: Arrays, positions: np.ndarray) -> Arrays:
        return {
            "level": (own["bound"][positions] + own["drop"][positions])
            * own["fragile"][positions]
        }

    def filter_same_level_links(
        arcs: Arrays, sources: Arrays, targets: Arrays
    ) -> Arrays:
        level = sources["level"][arcs["column"]]
        endpoints = {
            "index": arcs["targets"][arcs["row"]],
            "other": arcs["sources"][arcs["column"]],
        }
        return take(
            endpoints,
            (level > 0)
            & (level == targets["level"][arcs["row"]])
            & (endpoints["index"] < endpoints["other"]),
        )

    def emit_links(_: Arrays, found: Arrays) -> Arrays:
        return found or {"other": np.zeros(0, np.int64)}

    links = blocks.gather(
        state,
        select_fragile_levels,
        filter_same_level_links,
        (state, select_fragile_levels),
    )
    return blocks.unpack(blocks.update(state, links, emit_links), "other bigint").toDF(
        *ENDS
    )


def _collapse_chains(blocks: Blocks, state: DataFrame) -> DataFrame:
    """Apply cascading bound decrements in one pass instead of propagating them one hop per iteration.

    A node with no surplus support must lower its bound when any supporting neighbour drops below it. The
    decrement cascades to all connected nodes that have the same bound and no surplus support.
    """
    nodes = blocks.unpack(state, "bound bigint, drop bigint").toDF(
        "id", "bound", "drop"
    )
    links = snapshot(_fragile_links(blocks, state))
    changed_nodes = nodes.filter("drop > 0").select("id", "drop")
    members = snapshot(
        component_roots(links.df, links.rows).join(changed_nodes, "id", "left")
    ).df
    nodes_to_decrement = skew_join(
        members.filter("drop IS NULL"),
        members.filter("drop > 0").select("root").distinct(),
        ["root"],
    )
    bounds_and_deltas = nodes.select("id", "bound").union(
        nodes_to_decrement.selectExpr("id", "-1L")
    )
    return blocks.pack(
        bounds_and_deltas.groupBy(col("id").alias("index")).agg(
            F.sum("bound").alias("bound")
        )
    )


def core_numbers(graph: Topology) -> DataFrame:
    """Return ``id``, ``degree`` and ``core`` for every node of an undirected graph.

    Each node's upper bound starts at its degree and converges to its core number (Montresor, De Pellegrini and
    Miorandi, "Distributed k-Core Decomposition", 2013). Arcs stay partitioned by block; only the bounds, which
    are small integers, are shuffled.
    """
    degrees = snapshot(graph.degrees()).df
    with in_blocks(graph, directed=False) as blocks:
        state = snapshot(blocks.pack(blocks.indexed(degrees.toDF("id", "bound"))))
        for step in count(1):
            histograms = blocks.gather(
                state.df, partial(take, names=["bound"]), _bound_histograms
            )
            state = replace_snapshot(
                state,
                blocks.update(state.df, histograms, _tighten_bounds),
                fallen=F.sum(block_metric()),
            )
            if not state.stats["fallen"]:
                break
            if step % STEPS_PER_COLLAPSE == 0:
                state = replace_snapshot(state, _collapse_chains(blocks, state.df))
    return degrees.join(
        blocks.named(blocks.unpack(state.df, "bound int")), "id"
    ).withColumnRenamed("bound", "core")
