"""Per-node neighbourhood metrics: triangle counts, reach and attribute means."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from edgeloom.algorithms import sketches
from edgeloom.algorithms.blocks import Arrays, in_blocks, take
from edgeloom.algorithms.topology import Topology
from edgeloom.functions.columns import union_all
from edgeloom.model import ENDS
from edgeloom.operators.edges import drop_self_loops
from edgeloom.operators.skew import skew_join
from edgeloom.storage.scratch import replace_snapshot, snapshot

SKETCH_ARC_COST = 8


def count_triangles(graph: Topology) -> DataFrame:
    """Return ``id``, ``degree``, ``triangles`` and the local ``clustering`` coefficient for an undirected graph.

    Links are oriented towards the higher-degree endpoint, which bounds out-degree by sqrt(2m) even for hubs
    (Schank and Wagner, 2005). Triangles are found by intersecting the adjacency lists of each link's endpoints.
    """
    degrees = snapshot(graph.degrees()).df
    oriented_links = graph.with_ends(degrees).filter(
        "(source_degree, source) < (target_degree, target)"
    )
    adjacency_lists = snapshot(
        oriented_links.groupBy(col("source").alias("id")).agg(
            collect_list("target").alias("higher")
        )
    ).df
    links = adjacency_lists.select(
        col("id").alias("source"),
        col("higher").alias("own"),
        explode("higher").alias("id"),
    )
    common_neighbours = graph.attach(links, adjacency_lists).select(
        "source", "id", array_intersect("own", "higher").alias("apexes")
    )
    triangle_nodes = common_neighbours.select(
        "source", "id", explode("apexes").alias("apex")
    ).select(explode(array("source", "id", "apex")).alias("id"), lit(1).alias("corner"))
    triangle_counts = (
        union_all([degrees, triangle_nodes])
        .groupBy("id")
        .agg(F.max("degree").alias("degree"), count("corner").alias("triangles"))
    )
    wedges = col("degree") * ((col("degree") - 1) / 2)
    return triangle_counts.withColumn(
        "clustering", when(col("degree") > 1, col("triangles") / wedges).otherwise(0.0)
    )


def _union_neighbour_sketches(
    arcs: Arrays, sets: Arrays, _: Arrays, is_last: bool
) -> Arrays:
    """Merge the incoming sketches for each target, splitting large groups into chunks.

    On the last hop, fully merged sketches are no longer needed and are replaced by their ``size``.
    """
    rows = arcs["row"]
    is_chunk_start = (np.diff(rows, prepend=-1) > 0) | (
        np.arange(len(rows)) % sketches.SETS_PER_CHUNK == 0
    )
    chunk_rows = rows[is_chunk_start]
    rows = np.cumsum(is_chunk_start) - 1
    merged = sketches.union_sets(
        sets, arcs["column"], rows, arcs["targets"][chunk_rows]
    )
    sizes = np.zeros_like(chunk_rows)
    if is_last:
        is_partial = (arcs["hub"] | (np.bincount(chunk_rows) > 1))[chunk_rows]
        merged, sizes = (
            sketches.mask_sets(merged, is_partial),
            sketches.cardinalities(merged) * ~is_partial,
        )
    return merged | {
        "index": arcs["targets"][chunk_rows],
        "size": sizes,
        "degree": np.bincount(rows),
    }


def _take_sketches_with_sizes(found: Arrays, positions: np.ndarray) -> Arrays:
    return sketches.pick(found, positions) | take(found, positions, ["size", "degree"])


def _update_reach(own: Arrays, found: Arrays) -> Arrays:
    """Compute the sketches for the next hop and append their cardinalities as a new column of ``reach``."""
    sets = sketches.singletons(own["node"])
    sizes = own["reach"].max(axis=1, initial=1)
    if found:
        order = np.argsort(found["place"])
        sets = sketches.union_sets(found, order, found["place"][order], own["node"])
        if own["reach"].size:
            sizes = np.maximum(sizes, sketches.cardinalities(sets))
            np.maximum.at(sizes, found["place"], found["size"])
        else:
            np.add.at(sizes, found["place"], found["degree"])
    return sets | {"node": own["node"], "reach": np.column_stack([own["reach"], sizes])}


def estimate_reach(graph: Topology, max_hops: int = 3) -> DataFrame:
    """Return ``id``, ``hops`` and ``reach``, the estimated node count within that many hops, including the node itself.

    Each node holds a HyperLogLog sketch of bounded size and merges those of its successors once per hop
    (Boldi, Rosa and Vigna, "HyperANF", 2011). Each sketch is shuffled once per block that needs it, with empty
    registers omitted. Counts are exact for the first hop and for small sets.
    """
    n_nodes = graph.n_nodes
    hops = range(1, max(1, max_hops) + 1)

    def init_state(own: Arrays) -> Arrays:
        return (
            own
            | sketches.singletons(own["node"])
            | {"reach": np.zeros((len(own["node"]), 0), np.int64)}
        )

    def extract_hop_counts(own: Arrays) -> Arrays:
        return {
            f"hop{hop}": np.minimum(sizes, n_nodes)
            for hop, sizes in zip(hops, own["reach"].T)
        }

    with in_blocks(graph.reversed(), directed=True, cost=SKETCH_ARC_COST) as blocks:
        state = snapshot(
            blocks.pack(blocks.nodes.selectExpr("index", "index AS node"), init_state)
        )
        for hop in hops:
            messages = blocks.gather(
                state.df,
                sketches.pick,
                partial(_union_neighbour_sketches, is_last=hop == hops[-1]),
                split=_take_sketches_with_sizes,
            )
            state = replace_snapshot(
                state,
                blocks.update(
                    blocks.only(state.df, "node", "reach"), messages, _update_reach
                ),
            )
    hop_counts = blocks.named(
        blocks.unpack(
            state.df, ", ".join(f"hop{hop} bigint" for hop in hops), extract_hop_counts
        )
    )
    estimates = [
        struct(lit(hop).alias("hops"), col(f"hop{hop}").alias("reach")) for hop in hops
    ]
    return hop_counts.select("id", inline(array(*estimates)))


def weighted_neighbour_mean(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``n_edges``, ``total_weight`` and the weighted out-neighbour ``mean`` for each row of ``values``.

    ``values`` has columns ``id`` and ``value``. Self-loops and edges with no ``weight`` or target value are ignored.
    """
    target_values = values.dropna().toDF("target", "value")
    valid_edges = skew_join(
        drop_self_loops(edges).dropna(subset=["weight"]), target_values, ["target"]
    )
    neighbour_stats = valid_edges.groupBy(col("source").alias("id")).agg(
        count("*").alias("n_edges"),
        F.sum("weight").alias("total_weight"),
        (F.sum(col("weight") * col("value")) / F.sum("weight")).alias("mean"),
    )
    return (
        values.select("id")
        .join(neighbour_stats, "id", "left")
        .fillna(0, ["n_edges", "total_weight"])
    )
