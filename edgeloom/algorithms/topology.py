"""The cleaned graph that the algorithms run on."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from edgeloom.functions.columns import node_key_column, union_all
from edgeloom.model import ENDS
from edgeloom.operators.edges import (
    directed_degrees,
    drop_self_loops,
    filter_edges_by_nodes,
    reverse_edges,
    canonicalize_endpoints,
    symmetrize,
)
from edgeloom.operators.nodes import distinct_ids
from edgeloom.operators.ordering import block_layout
from edgeloom.operators.skew import (
    HotKeys,
    find_hubs,
    hint_shuffle_hash_if_medium,
    skew_join,
    join_endpoints,
    add_salt_column,
)
from edgeloom.storage.scratch import snapshot


def merge_parallel_edges(edges: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate edges by (``source``, ``target``), computing the given aggregates for each pair."""
    if not aggregates:
        return edges.select(*ENDS).distinct()
    return edges.groupBy(*ENDS).agg(
        *[value.alias(name) for name, value in aggregates.items()]
    )


def distinct_arcs(
    ids: DataFrame, edges: DataFrame, directed: bool = True, **aggregates: Column
) -> DataFrame:
    """Return the distinct arcs between ``ids``, excluding self-loops. If undirected, the smaller id comes first."""
    if aggregates:
        valid_edges = filter_edges_by_nodes(drop_self_loops(edges), ids)
    else:
        endpoint_ids = [
            ids.select(node_key_column(ids).alias(endpoint)) for endpoint in ENDS
        ]
        valid_edges = join_endpoints(
            drop_self_loops(edges).select(*ENDS), *endpoint_ids, "semi", packed=True
        )
    return merge_parallel_edges(
        valid_edges if directed else canonicalize_endpoints(valid_edges), **aggregates
    )


def rename_for_endpoint(state: DataFrame, endpoint: str) -> DataFrame:
    """Rename per-node columns for one arc endpoint, e.g. ``id`` to ``source`` and ``x`` to ``source_x``."""
    return state.toDF(
        *[endpoint if name == "id" else f"{endpoint}_{name}" for name in state.columns]
    )


@dataclass(frozen=True)
class Topology:
    """A materialised graph without duplicate nodes, unknown endpoints, self-loops or parallel arcs.

    ``nodes`` has the column ``id``. An undirected graph stores each edge in ``arcs`` once per direction.
    Hubs are detected once and treated as hot keys in every join to avoid skew.
    """

    nodes: DataFrame
    arcs: DataFrame
    n_nodes: int
    n_arcs: int
    hubs: HotKeys
    by_source: DataFrame | None = None

    @classmethod
    def of(
        cls, nodes: DataFrame, edges: DataFrame, directed: bool, **aggregates: Column
    ) -> Topology:
        """Build a topology from raw tables. ``aggregates`` are computed over parallel edges and become arc columns."""
        ids = snapshot(distinct_ids(nodes))
        merged = snapshot(
            distinct_arcs(
                hint_shuffle_hash_if_medium(ids.df, ids.rows),
                edges,
                directed,
                **aggregates,
            )
        )
        arcs, n_arcs = (
            (merged.df, merged.rows)
            if directed
            else (symmetrize(merged.df), 2 * merged.rows)
        )
        return cls(ids.df, arcs, ids.rows, n_arcs, find_hubs(merged.df))

    def over(self, arcs: DataFrame) -> Topology:
        """Return a copy with the given filtered or annotated arcs, keeping the same nodes and hubs."""
        return replace(self, arcs=arcs, by_source=None)

    def reversed(self) -> Topology:
        return self.over(reverse_edges(self.arcs))

    def undirected(self) -> Topology:
        """Return the undirected graph. Endpoints are already validated, so they aren't looked up again."""
        edges = snapshot(merge_parallel_edges(canonicalize_endpoints(self.arcs)))
        return replace(self.over(symmetrize(edges.df)), n_arcs=2 * edges.rows)

    @contextmanager
    def pinned(self) -> Iterator[Topology]:
        """Cache the arcs partitioned and sorted for :meth:`send`, so iterative algorithms shuffle them only once.

        If an executor is lost, its partitions are recomputed from the materialised arcs.
        """
        partition_cols = ["source", "_lane"] if self.hubs else ["source"]
        salted = add_salt_column(self.arcs, ["source"], self.hubs)
        _, n_partitions = block_layout(salted.sparkSession, self.n_arcs)
        cached = (
            salted.repartition(n_partitions, *partition_cols)
            .sortWithinPartitions(*partition_cols)
            .persist()
        )
        try:
            # The planner only uses a cached table's partitioning and ordering once the cache is materialised.
            cached.count()
            yield replace(self, by_source=cached)
        finally:
            cached.unpersist()

    def links(self) -> DataFrame:
        """Return each edge of an undirected graph once."""
        return self.arcs.filter(col("source") < col("target"))

    def send(self, state: DataFrame) -> DataFrame:
        """Send each node's rows along its outgoing arcs: ``id`` becomes the receiver and ``source`` the sender."""
        arcs = self.arcs if self.by_source is None else self.by_source
        messages = skew_join(
            arcs, state.withColumnRenamed("id", "source"), ["source"], hot=self.hubs
        )
        return messages.withColumnRenamed("target", "id")

    def attach(self, df: DataFrame, state: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to per-node state on ``id``, handling the skew caused by hubs."""
        return skew_join(df, state, ["id"], how, self.hubs)

    def with_ends(self, state: DataFrame, packed: bool = False) -> DataFrame:
        """Return the arcs with both endpoints in ``state``, adding its columns as ``source_*`` and ``target_*``."""
        return join_endpoints(
            self.arcs,
            rename_for_endpoint(state, "source"),
            rename_for_endpoint(state, "target"),
            hot=self.hubs,
            packed=packed,
        )

    def degrees(self) -> DataFrame:
        """Return the ``id`` and out-degree (``degree``) of every node."""
        combined = union_all(
            [
                self.nodes,
                self.arcs.select(col("source").alias("id"), lit(1).alias("arc")),
            ]
        )
        return combined.groupBy("id").agg(count("arc").alias("degree"))

    def directed_degrees(self) -> DataFrame:
        return directed_degrees(self.nodes, self.arcs)


def with_group_sizes(
    members: DataFrame, group_col: str, **aggregates: Column
) -> DataFrame:
    """Add the group's ``size`` and any additional aggregates to each member row."""
    materialised = snapshot(members).df
    agg_exprs = [
        value.alias(name) for name, value in {**aggregates, "size": count("*")}.items()
    ]
    return skew_join(
        materialised, materialised.groupBy(group_col).agg(*agg_exprs), [group_col]
    )


def label_groups_by_min_id(
    members: DataFrame, group_col: str, label_col: str
) -> DataFrame:
    """Return each member's ``id``, the smallest id in its group as ``label_col``, and the group's ``size``."""
    with_sizes = with_group_sizes(members, group_col, smallest=F.min("id"))
    return with_sizes.select("id", col("smallest").alias(label_col), "size")
