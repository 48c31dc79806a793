"""Connected and strongly connected components."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from edgeloom.algorithms.blocks import Arrays, block_metric, in_blocks, take
from edgeloom.algorithms.chains import shortcuts_by_step
from edgeloom.algorithms.topology import (
    Topology,
    rename_for_endpoint,
    merge_parallel_edges,
    label_groups_by_min_id,
)
from edgeloom.functions import random
from edgeloom.functions.columns import union_all
from edgeloom.model import ENDS
from edgeloom.operators.edges import (
    drop_self_loops,
    mentions,
    canonicalize_endpoints,
    symmetrize,
)
from edgeloom.operators.skew import (
    broadcast_if_small,
    find_hubs,
    fits_broadcast,
    skew_join,
    join_endpoints,
)
from edgeloom.storage.scratch import Snapshot, replace_snapshot, snapshot

MAX_ORDERS = 8

# Iterations get no faster below this many arcs, so smaller graphs can try several orderings at no extra cost.
MIN_STEP_ARCS = 1 << 15

# Maximum search depth from the pivot. More distant members of its component are found by label propagation.
STEPS_FROM_BUSIEST = 16

_REACHED, _REACHING, _BOTH = 1, 2, 3


def _hook_nodes(links: DataFrame, n_links: int, step: int) -> DataFrame:
    """Point each node to its first neighbour in a random ordering, then pick the first within two pointers as ``root``."""
    first_neighbour = min_by("target", random.shuffled("target", step)).alias("first")
    pointers = symmetrize(links).groupBy(col("source").alias("id")).agg(first_neighbour)
    can_broadcast = fits_broadcast(pointers, 2 * n_links)
    pointers = pointers if can_broadcast else snapshot(pointers).df
    next_pointers = pointers.toDF("first", "second")
    chains = skew_join(
        pointers,
        broadcast(next_pointers) if can_broadcast else next_pointers,
        ["first"],
    )
    candidates = [
        struct(random.shuffled(name, step).alias("place"), col(name).alias("id"))
        for name in chains.columns
    ]
    return chains.select("id", least(*candidates)["id"].alias("root"))


def component_roots(links: DataFrame, n_links: int) -> DataFrame:
    """Map each endpoint ``id`` in ``links`` to a ``root``, the representative of its connected component.

    Each iteration contracts every node into a nearby one and keeps only the links between contracted nodes. This
    removes a constant fraction of the nodes, so the iteration count is logarithmic in graph size regardless of
    diameter (Bögeholz, Brand and Todor, "In-database Connected Component Analysis", 2020).
    """
    levels, contracted = [], None
    for step in count():
        roots = snapshot(_hook_nodes(links, n_links, step)).df
        levels.append(roots)
        links_with_roots = join_endpoints(
            links,
            rename_for_endpoint(roots, "source"),
            rename_for_endpoint(roots, "target"),
        )
        cross_links = drop_self_loops(
            links_with_roots.select("source_root", "target_root").toDF(*ENDS)
        )
        contracted = replace_snapshot(
            contracted, merge_parallel_edges(canonicalize_endpoints(cross_links))
        )
        links, n_links = contracted.df, contracted.rows
        if not n_links:
            return compose_roots(levels)


def compose_roots(levels: list[DataFrame]) -> DataFrame:
    """Resolve each ``id`` in the first level to its final ``root``. Each level's roots are the ids of the next."""
    return reduce(_follow_roots, reversed(levels))


def _follow_roots(upper: DataFrame, lower: DataFrame) -> DataFrame:
    joined = skew_join(lower, upper.toDF("root", "upper_root"), ["root"], "left")
    return joined.select("id", coalesce("upper_root", "root").alias("root"))


def _label_components(graph: Topology, roots: list[DataFrame]) -> DataFrame:
    all_nodes = graph.nodes.withColumn(
        "root", lit(None).cast(graph.nodes.schema["id"].dataType)
    )
    node_roots = (
        union_all([all_nodes, *roots])
        .groupBy("id")
        .agg(coalesce(F.max("root"), "id").alias("root"))
    )
    return label_groups_by_min_id(node_roots, "root", "component")


def connected_components(graph: Topology) -> DataFrame:
    """Return ``id``, ``component`` (smallest member id) and ``size`` for every node of an undirected graph."""
    return _label_components(graph, [component_roots(graph.links(), graph.n_arcs // 2)])


def largest_component(graph: Topology) -> DataFrame:
    """Return the node ids of the largest component, breaking ties by the smallest component id."""
    members = connected_components(graph)
    largest = members.orderBy(desc("size"), "component").first()
    return members.filter(col("component") == (largest and largest.component)).select(
        "id"
    )


def _trim(graph: Topology) -> DataFrame:
    """Drop the arcs of nodes with zero in-degree or out-degree, as they cannot be part of a cycle."""
    has_in_and_out = bool_or("is_source") & ~bool_and("is_source")
    cycle_candidates = (
        mentions(graph.arcs)
        .groupBy("id")
        .agg(has_in_and_out.alias("passable"))
        .filter("passable")
        .select("id")
    )
    return graph.with_ends(snapshot(cycle_candidates).df).select(*ENDS)


def _propagate_min_labels(graph: Topology, phase: int, n_orders: int) -> Snapshot:
    """Set each node's ``label`` to the minimum-rank node connected to it, per random ``order`` and direction.

    Labels propagate along arcs and by pointer jumping. Any single ordering is sufficient, so this stops once at
    least half have converged and discards the rest.
    """
    group_keys = ["order", "forward"]
    change_metrics = {
        "changed": count_if("changed"),
        "busy": collect_set(when(col("changed"), col("order"))),
    }
    min_label = min_by("label", random.shuffled("label", phase, col("order")))
    label_aggs = min_label.alias("label"), (min_label != F.max("before")).alias(
        "changed"
    )
    initial_rows = (
        mentions(graph.arcs)
        .select("id")
        .distinct()
        .withColumn("order", explode(sequence(lit(1), lit(n_orders))))
        .withColumn("forward", explode(lit([True, False])))
    )
    state = snapshot(
        initial_rows.withColumns({"label": col("id"), "changed": lit(True)}),
        **change_metrics,
    )
    with _with_both_directions(graph).pinned() as pinned:
        for shortcuts in shortcuts_by_step(
            lambda: graph.over(graph.arcs.withColumn("length", lit(1.0)))
        ):
            if 2 * len(state.stats["busy"]) <= n_orders:
                return replace(
                    state, df=state.df.filter(~col("order").isin(state.stats["busy"]))
                )
            labels = state.df.drop("changed")
            changed_labels = broadcast_if_small(
                state.df.filter("changed").drop("changed"), state.stats["changed"]
            )
            pointer_jumps = skew_join(
                labels,
                labels.selectExpr(*group_keys, "id AS label", "label AS next"),
                [*group_keys, "label"],
            )
            candidates = [
                topology.send(changed_labels).filter("forward = ahead")
                for topology in (pinned, *map(_with_both_directions, shortcuts))
            ]
            candidates.append(
                pointer_jumps.selectExpr(
                    *group_keys, "id", "label AS before", "next AS label"
                )
            )
            state = replace_snapshot(
                state,
                union_all(candidates).groupBy(*group_keys, "id").agg(*label_aggs),
                **change_metrics,
            )


def _with_both_directions(graph: Topology) -> Topology:
    stack_expr = "stack(2, source, target, true, target, source, false) AS (source, target, ahead)"
    return graph.over(graph.arcs.selectExpr(stack_expr))


def _contract_short_cycles(
    graph: Topology, centre: Column
) -> tuple[DataFrame, Topology]:
    """Contract nodes on short cycles through the pivot ``centre`` into it, returning their ids and the new graph.

    ``marks`` is a bitmask with one bit for being reachable from the pivot and one for being able to reach it.
    """

    def propagate_marks(arcs: Arrays, sources: Arrays, targets: Arrays) -> Arrays:
        source_marks = sources["marks"][arcs["column"]]
        target_marks = targets["marks"][arcs["row"]]
        forward_frontier = arcs["targets"][
            np.flatnonzero(
                np.bincount(arcs["row"][(source_marks & ~target_marks & _REACHED) > 0])
            )
        ]
        backward_frontier = arcs["sources"][
            np.flatnonzero(
                np.bincount(
                    arcs["column"][(target_marks & ~source_marks & _REACHING) > 0]
                )
            )
        ]
        marks = np.repeat(
            np.int8([_REACHED, _REACHING]),
            [len(forward_frontier), len(backward_frontier)],
        )
        return {
            "index": np.concatenate([forward_frontier, backward_frontier]),
            "marks": marks,
        }

    def update_marks(own: Arrays, messages: Arrays) -> Arrays:
        if messages:
            np.bitwise_or.at(own["marks"], messages["place"], messages["marks"])
        return own | {"figures": np.array([bool(messages)])}

    def contract_arcs(arcs: Arrays, sources: Arrays, targets: Arrays) -> Arrays:
        new_sources = np.where(sources["marks"] == _BOTH, pivot, arcs["sources"])[
            arcs["column"]
        ]
        new_targets = np.where(targets["marks"] == _BOTH, pivot, arcs["targets"])[
            arcs["row"]
        ]
        # Key each arc by an uncontracted endpoint to avoid shuffling all of the pivot's arcs to one block.
        from_pivot = new_sources == pivot
        keyed_arcs = {
            "index": np.where(from_pivot, new_targets, new_sources),
            "other": np.where(from_pivot, new_sources, new_targets),
            "flipped": from_pivot,
        }
        return take(keyed_arcs, new_sources != new_targets)

    def emit_arcs(_: Arrays, messages: Arrays) -> Arrays:
        return messages or {
            "other": np.zeros(0, np.int64),
            "flipped": np.zeros(0, bool),
        }

    select_marks = partial(take, names=["marks"])
    with in_blocks(graph, directed=True) as blocks:
        pivot = blocks.nodes.filter(col("id") == centre).first()["index"]
        initial_marks = blocks.nodes.selectExpr(
            "index", f"tinyint(if(index = {pivot}, {_BOTH}, 0)) AS marks"
        )
        state = snapshot(blocks.pack(initial_marks))
        for _ in range(STEPS_FROM_BUSIEST):
            frontier = blocks.gather(
                state.df, select_marks, propagate_marks, (state.df, select_marks)
            )
            state = replace_snapshot(
                state,
                blocks.update(state.df, frontier, update_marks),
                busy=F.sum(block_metric()),
            )
            if not state.stats["busy"]:
                break
        packed_arcs = blocks.update(
            state.df,
            blocks.gather(
                state.df, select_marks, contract_arcs, (state.df, select_marks)
            ),
            emit_arcs,
        )
        endpoint_exprs = (
            "if(flipped, other, index) AS source",
            "if(flipped, index, other) AS target",
        )
        indexed_arcs = snapshot(
            blocks.unpack(packed_arcs, "other bigint, flipped boolean")
            .selectExpr(*endpoint_exprs)
            .distinct()
        )
    id_lookups = [blocks.nodes.toDF(f"{end}_id", end) for end in ENDS]
    arcs = replace_snapshot(
        indexed_arcs,
        join_endpoints(indexed_arcs.df, *id_lookups)
        .select("source_id", "target_id")
        .toDF(*ENDS),
    )
    merged_nodes = blocks.named(
        blocks.unpack(state.df, "marks tinyint").filter(
            f"marks = {_BOTH} AND index != {pivot}"
        )
    )
    return merged_nodes.select("id"), replace(
        graph.over(arcs.df), n_arcs=arcs.rows, hubs=find_hubs(arcs.df)
    )


def _strong_component_roots(graph: Topology) -> list[DataFrame]:
    """Return DataFrames mapping each node ``id`` on a cycle to the ``root`` of its strongly connected component.

    If a node's first ancestor in a random ordering is also its first descendant, the two share a component.
    Among the remaining nodes, arcs between different labels cannot be on a cycle, so they are dropped
    and the search repeats (Yan et al., "Pregel Algorithms for Graph Connectivity Problems", 2014). As the
    graph shrinks, several orderings run in parallel.
    """
    resolved_roots = []
    remaining = snapshot(_trim(graph))
    for phase in count():
        if not remaining.rows:
            return resolved_roots
        subgraph = replace(graph.over(remaining.df), n_arcs=remaining.rows)
        labels = _propagate_min_labels(
            subgraph,
            phase,
            min(MAX_ORDERS, max(graph.n_arcs, MIN_STEP_ARCS) // remaining.rows),
        )
        per_order = labels.df.groupBy("id", "order").agg(
            when(F.min("label") == F.max("label"), F.min("label")).alias("root"),
            bit_xor(xxhash64("order", "forward", "label")).alias("signature"),
        )
        per_node = per_order.groupBy("id").agg(
            F.min("root").alias("root"), bit_xor("signature").alias("signature")
        )
        node_roots = replace_snapshot(labels, per_node).df
        resolved_roots.append(node_roots.filter(isnotnull("root")).select("id", "root"))
        unresolved_arcs = subgraph.with_ends(node_roots.filter(isnull("root")))
        same_label_arcs = replace_snapshot(
            remaining,
            unresolved_arcs.filter("source_signature = target_signature").select(*ENDS),
        )
        remaining = (
            replace_snapshot(same_label_arcs, _trim(graph.over(same_label_arcs.df)))
            if same_label_arcs.rows
            else same_label_arcs
        )


def strong_components(graph: Topology) -> DataFrame:
    """Return ``id``, strongly connected ``component`` (smallest member id) and ``size`` for a directed graph.

    Label propagation traverses each arc many times before converging. For large graphs, a forward-backward search
    therefore first contracts most of a pivot's component, usually the giant one (Slota, Rajamanickam and Madduri,
    2014). The pivot is the node with the largest product of in-degree and out-degree.
    """
    if graph.n_arcs <= MIN_STEP_ARCS:
        return _label_components(graph, _strong_component_roots(graph))
    degree_product = col("in_degree").cast("double") * col("out_degree")
    pivot_id = graph.directed_degrees().orderBy(degree_product.desc(), "id").first().id
    id_type = graph.nodes.schema["id"].dataType
    centre = lit(pivot_id).cast(id_type)
    merged_nodes, contracted_graph = _contract_short_cycles(graph, centre)
    roots = _strong_component_roots(contracted_graph)
    if roots and (pivot_row := union_all(roots).filter(col("id") == centre).first()):
        centre = lit(pivot_row.root).cast(id_type)
    return _label_components(graph, [*roots, merged_nodes.withColumn("root", centre)])
