"""Shortest paths and breadth-first search."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
)

from edgeloom.algorithms.blocks import Arrays, block_metric, in_blocks, take
from edgeloom.algorithms.chains import shortcuts_by_step
from edgeloom.algorithms.topology import Topology
from edgeloom.functions.columns import union_all
from edgeloom.model import ENDS
from edgeloom.operators.skew import broadcast_if_small, fits_broadcast, skew_join
from edgeloom.storage.ledger import SegmentedTable
from edgeloom.storage.scratch import Snapshot, replace_snapshot, snapshot

# Shortcuts sum lengths in a different order; relative improvements below this are rounding error and aren't propagated.
FLOAT_NOISE = 1e-13

ROOTS_PER_WORD = 64

# At this size, the cheaper block iterations outweigh the cost of building the blocks.
# A search that doesn't converge within STEPS_IN_BLOCKS iterations falls back to shortcuts.
MIN_ARCS_FOR_BLOCKS = 1 << 20
STEPS_IN_BLOCKS = 48


def max_in_degree_node(graph: Topology) -> DataFrame:
    """Return the ``id`` with the highest in-degree (the smallest id on ties), or no rows for an empty graph."""
    in_degrees = graph.arcs.groupBy(col("target").alias("id")).count()
    return (
        union_all([in_degrees, graph.nodes.select("id")])
        .orderBy(desc("count"), "id")
        .limit(1)
        .select("id")
    )


def _search(
    graph: Topology,
    start: DataFrame,
    key: list[str],
    merge: Callable[[DataFrame], DataFrame],
    filter_improved: Callable[[DataFrame, DataFrame], DataFrame],
    patience: int | None = None,
    known: Snapshot | None = None,
) -> DataFrame:
    """Propagate rows along the arcs, adding each arc's ``length`` to ``distance``, until no distance improves.

    ``merge`` aggregates the candidate rows per ``key``, and ``filter_improved`` keeps those that improve on earlier
    results. ``known`` rows count as earlier results and aren't propagated.

    Each iteration relaxes the arcs of the frontier and writes only the new candidates. A search that takes many
    iterations is probably traversing a chain, so increasingly long shortcuts are added, after which it converges in
    a logarithmic number of iterations.
    """
    traversable = graph.over(graph.arcs.select(*ENDS, "length").dropna())
    relaxed_cols = [
        expr("distance + length AS distance") if name == "distance" else name
        for name in start.columns
    ]

    def get_frontier(offers: Snapshot) -> DataFrame:
        if not visited:
            return offers.df
        previous = visited.rows()
        if fits_broadcast(offers.df, offers.rows):
            previous = previous.join(broadcast(offers.df.select(*key)), key, "semi")
        return filter_improved(offers.df, previous)

    def get_unexplored_graph() -> Topology:
        if len(key) > 1:
            return traversable
        reached = visited.rows().select(col("id").alias("target"))
        return graph.over(
            snapshot(
                skew_join(traversable.arcs, reached, ["target"], "anti", graph.hubs)
            ).df
        )

    visited = SegmentedTable(merge)
    current = snapshot(start)
    if known:
        visited.append(known)
    with traversable.pinned() as pinned:
        for shortcuts in shortcuts_by_step(get_unexplored_graph, patience):
            frontier = broadcast_if_small(get_frontier(current), current.rows)
            candidates = union_all(
                topology.send(frontier).select(*relaxed_cols)
                for topology in (pinned, *shortcuts)
            )
            merged = snapshot(merge(candidates))
            visited.append(current)
            if not merged.rows:
                return visited.current()
            current = merged


def _min_distances(offers: DataFrame) -> DataFrame:
    return offers.groupBy("id").agg(F.min("distance").alias("distance"))


def _filter_shorter_distances(offers: DataFrame, rivals: DataFrame) -> DataFrame:
    combined = union_all([offers, rivals.withColumnRenamed("distance", "known")])
    min_distances = (
        combined.groupBy("id").min("distance", "known").toDF("id", "distance", "known")
    )
    return min_distances.filter(
        f"known IS NULL OR distance < known * (1 - {FLOAT_NOISE})"
    ).drop("known")


def _updated_distances(own: Arrays, places: np.ndarray) -> Arrays:
    is_updated = own["fresh"][places]
    return {"fresh": is_updated, "distance": own["distance"][places[is_updated]]}


def _relax_arcs(arcs: Arrays, sources: Arrays, _: Arrays) -> Arrays:
    active = np.flatnonzero(sources["fresh"][arcs["column"]])
    rows = arcs["row"][active]
    source_positions = np.cumsum(sources["fresh"])[arcs["column"][active]] - 1
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    distances = sources["distance"][source_positions] + arcs["length"][active]
    return {
        "index": arcs["targets"][rows[row_starts]],
        "distance": np.minimum.reduceat(distances, row_starts),
    }


def _update_distances(own: Arrays, found: Arrays) -> Arrays:
    """Keep the minimum distance per node and flag the nodes that improved. Unreached nodes have a NaN distance."""
    previous = own["distance"]
    best = own["distance"].copy()
    if found:
        np.fmin.at(best, found["place"], found["distance"])
    is_updated = ~np.isnan(best) & (
        np.isnan(previous) | (best < previous * (1 - FLOAT_NOISE))
    )
    return {
        "distance": best,
        "fresh": is_updated,
        "figures": np.array([is_updated.sum()]),
    }


def _search_in_blocks(graph: Topology, start: DataFrame) -> DataFrame:
    """Run the search on array blocks, falling back to :func:`_search` if long chains exceed the iteration limit."""

    def init_state(own: Arrays) -> Arrays:
        return own | {"fresh": ~np.isnan(own["distance"])}

    def select_reached(own: Arrays) -> Arrays:
        positions = np.flatnonzero(~np.isnan(own["distance"]))
        return take(own, positions, ["distance", "fresh"]) | {"place": positions}

    traversable = graph.over(graph.arcs.select(*ENDS, "length").dropna())
    with in_blocks(traversable, directed=True, with_lengths=True) as blocks:
        nodes = blocks.nodes.join(start, "id", "left").selectExpr(
            "index", "nvl(distance, double('nan')) AS distance"
        )
        state = snapshot(blocks.pack(nodes, init_state))
        for _ in range(STEPS_IN_BLOCKS):
            next_state = blocks.update(
                state.df,
                blocks.gather(state.df, _updated_distances, _relax_arcs),
                _update_distances,
            )
            state = replace_snapshot(state, next_state, fresh=F.sum(block_metric()))
            if not state.stats["fresh"]:
                break
    reached = blocks.named(
        blocks.unpack(state.df, "distance double, fresh boolean", select_reached)
    )
    if not state.stats["fresh"]:
        return reached.drop("fresh")
    known = snapshot(reached.filter("NOT fresh").drop("fresh"))
    return _search(
        graph,
        reached.filter("fresh").drop("fresh"),
        ["id"],
        _min_distances,
        _filter_shorter_distances,
        patience=1,
        known=known,
    )


def shortest_distances(graph: Topology, roots: DataFrame) -> DataFrame:
    """Return the ``id`` and shortest ``distance`` of every node reachable from a root.

    Each arc's ``length`` must be positive, or null if the arc can't be traversed.
    """
    start = roots.select("id").distinct().withColumn("distance", lit(0.0))
    if graph.n_arcs >= MIN_ARCS_FOR_BLOCKS:
        return _search_in_blocks(graph, start)
    return _search(graph, start, ["id"], _min_distances, _filter_shorter_distances)


def _merge_root_bitsets(offers: DataFrame) -> DataFrame:
    return offers.groupBy("word", "id", "distance").agg(bit_or("roots").alias("roots"))


def _drop_visited_roots(offers: DataFrame, *rivals: DataFrame) -> DataFrame:
    """Clear the bits of roots that already reached a node, and drop rows whose bitset becomes empty.

    A root is cleared if it appears in ``offers`` at a shorter distance, or in ``rivals`` at a shorter or equal one.
    """
    combined = union_all([offers.withColumn("is_offer", lit(True)), *rivals])
    by_distance = Window.partitionBy("word", "id").orderBy(
        "distance", asc_nulls_first("is_offer")
    )
    visited = coalesce(
        bit_or("roots").over(by_distance.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    unvisited = combined.withColumn(
        "roots", col("roots").bitwiseAND(bitwise_not(visited))
    )
    return unvisited.filter("is_offer AND roots != 0").drop("is_offer")


def hop_levels(
    graph: Topology,
    roots: DataFrame,
    patience: int | None = None,
    known: Snapshot | None = None,
) -> DataFrame:
    """Run a multi-source BFS that tracks each starting ``id`` separately, using one bit per ``root`` number.

    Each row's ``roots`` bitset holds the roots of one ``word`` that reach ``id`` in exactly ``distance`` hops.
    In a small-world graph most roots reach a node at the same few distances, so they share rows and computation
    (Then et al., "The More the Merrier", 2014). To resume a search, pass the visited rows as ``known``, with a
    negative distance.
    """
    root_bit = f"shiftleft(1L, root % {ROOTS_PER_WORD}) AS roots"
    start = roots.selectExpr(
        f"int(root div {ROOTS_PER_WORD}) AS word", "id", "0L AS distance", root_bit
    )
    unweighted = graph.over(graph.arcs.withColumn("length", lit(1).cast("long")))
    return _drop_visited_roots(
        _search(
            unweighted,
            start,
            ["word", "id"],
            _merge_root_bitsets,
            _drop_visited_roots,
            patience,
            known,
        )
    )


def explode_roots(rows: DataFrame) -> DataFrame:
    """Explode each (``word``, ``roots``) bitset into one row per ``root``."""
    bits = rows.withColumn("bit", explode(sequence(lit(0), lit(ROOTS_PER_WORD - 1))))
    set_bits = bits.filter("getbit(roots, bit) = 1").withColumn(
        "root", col("word") * ROOTS_PER_WORD + col("bit")
    )
    return set_bits.drop("word", "roots", "bit")


def breadth_first_tree(graph: Topology, roots: DataFrame) -> DataFrame:
    """Return ``id``, ``hops`` from the nearest root, and ``parent``, the smallest predecessor on a shortest path."""
    distances = shortest_distances(
        graph.over(graph.arcs.withColumn("length", lit(1.0))), roots
    )
    path_arcs = graph.with_ends(distances).filter(
        col("source_distance") + 1 == col("target_distance")
    )
    parents = path_arcs.select(col("target").alias("id"), "source")
    return (
        union_all([graph.nodes, distances, parents])
        .groupBy("id")
        .agg(
            F.min("distance").cast("int").alias("hops"), F.min("source").alias("parent")
        )
    )
