"""Encode node and edge tables in compressed sparse row (CSR) format.

Each node type gets the dense indices 0 to N-1. An edge with both keys replaced by indices is an *entry*.
Per edge type, ``indices`` lists the entries' targets in source order, and ``indptr`` holds N+1 row pointers:
the entries of node i are ``indices[ptr[i]:ptr[i+1]]``.
"""

from __future__ import annotations

import threading
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, shiftleft, shiftright
from pyspark.sql.types import StructField

from edgeloom.functions.columns import int_div, named, other_columns, union_all
from edgeloom.model import CSR_ENDS, ENDS, POSITION, Endpoints, Graph, table_name
from edgeloom.operators.edges import (
    drop_self_loops,
    get_key_types,
    cast_endpoints,
    symmetrize,
)
from edgeloom.operators.nodes import dense_ids, sort_nodes
from edgeloom.operators.ordering import (
    block_layout,
    number_rows,
    compute_block_offsets,
    running_total,
)
from edgeloom.operators.skew import join_endpoints
from edgeloom.session import literal_table
from edgeloom.storage.scratch import Snapshot, borrow, snapshot

SELF_LOOP_POLICIES = ("equal_ids", "same_type", "keep")
METADATA_SCHEMA = "n_nodes bigint, n_edges bigint, directed boolean"


def _lazy_snapshot(compute: Callable[[], Snapshot]) -> Callable[[], Snapshot]:
    """Return a thread-safe getter that computes a snapshot on first use and caches it for concurrent writers."""
    lock = threading.Lock()
    cached_compute = cache(compute)

    def get_snapshot() -> Snapshot:
        with lock:
            return cached_compute()

    return get_snapshot


@dataclass(frozen=True)
class NodeSpace:
    """A node table, the sort order used to index it, and its lazily computed key-to-index mapping."""

    table: DataFrame
    order: list[Column | str]
    mapping: Callable[[], Snapshot]


@dataclass(frozen=True)
class Adjacency:
    """An edge type and its lazily computed, unsorted entries."""

    endpoints: Endpoints
    properties: list[StructField]
    entries: Callable[[], Snapshot]


@dataclass(frozen=True)
class CsrGraph:
    """A graph in CSR format. Like a DataFrame, it is lazy: no Spark job runs until one of its tables is used."""

    spark: SparkSession
    nodes: dict[str, NodeSpace]
    edges: dict[str, Adjacency]
    directed: bool
    stored_as: dict[tuple[str, str], str] = field(default_factory=dict)

    def mapping(self, node_type: str) -> DataFrame:
        return self.nodes[node_type].mapping().df

    def entries(self, edge_type: str) -> DataFrame:
        return self.edges[edge_type].entries().df

    def source_count(self, edge_type: str) -> int:
        return self.nodes[self.edges[edge_type].endpoints.from_type].mapping().rows

    def indptr(self, edge_type: str) -> DataFrame:
        return build_indptr(self.entries(edge_type), self.source_count(edge_type))

    def indices(self, edge_type: str) -> DataFrame:
        return build_indices(self.entries(edge_type))

    def table_builders(self) -> dict[str, Callable[[], DataFrame]]:
        """Return a builder function for each table, keyed by table name. Ordered tables include a position column."""
        builders = {"metadata": lambda: graph_metadata(self)}
        for name, node_space in self.nodes.items():
            builders[table_name("nodes", name, self.stored_as)] = partial(
                sort_nodes, node_space.table, node_space.order
            )
            builders[f"mapping_{name}"] = lambda name=name: self.mapping(name)
        for name in self.edges:
            builders[f"indptr_{name}"] = lambda name=name: self.indptr(name)
            builders[f"indices_{name}"] = lambda name=name: self.indices(name)
        return builders


def alias_mapping_for_endpoint(
    mapping: DataFrame, endpoint: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Alias a mapping's columns for a join on one endpoint, e.g. to ``source`` and ``csr_source``."""
    return mapping.select(
        *groups,
        col("original_node_id").alias(endpoint),
        col("csr_index").alias(f"csr_{endpoint}"),
    )


def encode_edges(
    edges: DataFrame,
    source_mapping: DataFrame,
    target_mapping: DataFrame,
    groups: Sequence[str] = (),
    packed: bool = False,
) -> DataFrame:
    """Replace keys with CSR indices. Edges with a null or unmatched endpoint are dropped; duplicate keys fan out.

    If exactly one of an endpoint and its key is a string, the endpoint is cast to the key type where possible.
    ``packed`` reduces shuffle size for callers that materialize the full result.
    """
    edges = cast_endpoints(
        edges,
        [
            mapping.schema["original_node_id"].dataType
            for mapping in (source_mapping, target_mapping)
        ],
    )
    source_lookup = alias_mapping_for_endpoint(source_mapping, "source", groups)
    target_lookup = alias_mapping_for_endpoint(target_mapping, "target", groups)
    joined = join_endpoints(
        edges,
        source_lookup,
        target_lookup,
        groups=groups,
        keys_repeat=True,
        packed=packed,
    )
    return joined.select(*CSR_ENDS, *map(named, other_columns(edges, *ENDS)))


def limit_edges(entries: DataFrame, limit: int, n_sources: int) -> DataFrame:
    """Return the first ``limit`` entries in canonical order, sorting only the source blocks that can contain them."""
    block_size, n_blocks = block_layout(entries.sparkSession, n_sources)
    offsets = compute_block_offsets(
        entries, int_div("csr_source", block_size), count("*"), n_blocks
    )
    candidates = entries.filter(
        col("csr_source") < bisect_left(offsets, limit) * block_size
    )
    return (
        number_rows(candidates, CSR_ENDS)
        .df.filter(col(POSITION) < limit)
        .drop(POSITION)
    )


def out_degrees(entries: DataFrame) -> DataFrame:
    """Return ``csr_index`` and ``degree`` for every source with entries. Parallel edges are counted separately."""
    return entries.groupBy(col("csr_source").alias("csr_index")).agg(
        count("*").alias("degree")
    )


def fill_missing_degrees(degrees: DataFrame, n_nodes: int) -> DataFrame:
    """Return one row per index below ``n_nodes``, filling missing degrees with 0."""
    return (
        degrees.sparkSession.range(n_nodes)
        .toDF("csr_index")
        .join(degrees, "csr_index", "left")
        .fillna(0)
    )


def compute_row_pointers(entries: DataFrame, n_rows: int) -> DataFrame:
    """Return ``csr_index``, ``degree`` and ``ptr_start`` for each index below ``n_rows``."""
    degree_increments = entries.select(
        col("csr_source").alias("csr_index"), lit(1).alias("degree")
    )
    return running_total(
        fill_missing_degrees(out_degrees(entries), n_rows),
        "csr_index",
        "degree",
        "ptr_start",
        n_rows,
        summands=degree_increments,
    )


def build_indptr(entries: DataFrame, n_sources: int) -> DataFrame:
    """Build the ``n_sources`` + 1 row pointers (``_pos``, ``ptr``). Each counts the entries with a smaller source."""
    return compute_row_pointers(entries, n_sources + 1).select(
        col("csr_index").alias(POSITION), col("ptr_start").alias("ptr")
    )


def packed_sort_key(n_sources: int, n_targets: int) -> Column:
    """Pack the source index and as many high bits of the target as fit into a key non-decreasing in entry order.

    Spark sorts by an 8-byte prefix and compares full rows only on ties, which this key makes rare.
    """
    target_bits = 63 - n_sources.bit_length()
    dropped_bits = max(0, n_targets.bit_length() - target_bits)
    return shiftleft("csr_source", target_bits).bitwiseOR(
        shiftright("csr_target", dropped_bits)
    )


def entries_to_indices(entries: DataFrame) -> DataFrame:
    """Drop ``csr_source``, which the row pointers imply, and rename ``csr_target`` to ``target``."""
    return entries.drop("csr_source").withColumnRenamed("csr_target", "target")


def number_entries(entries: DataFrame) -> DataFrame:
    """Add each entry's position in the index array as a leading ``_pos`` column."""
    return number_rows(entries, CSR_ENDS).df.select(
        POSITION, *map(named, entries.columns)
    )


def build_indices(entries: DataFrame) -> DataFrame:
    """Build the index array: ``_pos``, ``target`` and the edge properties."""
    return entries_to_indices(number_entries(entries))


def count_table_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, df in tables.items()
    )


def metadata_row(
    spark: SparkSession, n_nodes: int, n_edges: int, directed: bool
) -> DataFrame:
    return literal_table(spark, [(n_nodes, n_edges, directed)], METADATA_SCHEMA)


def graph_metadata(csr: CsrGraph) -> DataFrame:
    """Return a single row with the total node count, total entry count and ``directed`` flag."""
    n_nodes = sum(node_space.mapping().rows for node_space in csr.nodes.values())
    n_edges = sum(adjacency.entries().rows for adjacency in csr.edges.values())
    return metadata_row(csr.spark, n_nodes, n_edges, csr.directed)


def build_node_space(nodes: DataFrame, order: list[Column] | None = None) -> NodeSpace:
    return NodeSpace(
        nodes,
        order or nodes.columns[:1],
        _lazy_snapshot(lambda: dense_ids(nodes, order)),
    )


def build_adjacency(
    entries: DataFrame, from_type: str, to_type: str, stored: bool = False
) -> Adjacency:
    """Build an adjacency from rows with ``csr_source`` and ``csr_target``. If ``stored``, they are read in place."""
    properties = entries.drop(*CSR_ENDS).schema.fields
    projected = entries.select(
        *CSR_ENDS, *map(named, other_columns(entries, *CSR_ENDS))
    )
    return Adjacency(
        Endpoints(from_type, to_type),
        properties,
        _lazy_snapshot(partial(borrow if stored else snapshot, projected)),
    )


def encode_typed_edges(
    graph: Graph,
    node_spaces: dict[str, NodeSpace],
    directed: bool,
    limit: int | None,
    self_loops: str,
) -> dict[str, Adjacency]:
    """Encode each edge type using the index spaces of its source and target node types."""

    def encode_edge_type(edge_type: str, edges: DataFrame) -> Adjacency:
        endpoints = graph.resolve(edge_type)
        is_same_type = endpoints.from_type == endpoints.to_type
        if not directed and not is_same_type:
            raise ValueError(
                f"Edge type {edge_type} runs from {endpoints.from_type} to {endpoints.to_type}; reversing it would mix two "
                "index spaces. Convert with directed=True"
            )
        drop_loops = self_loops == "equal_ids" or (
            self_loops == "same_type" and is_same_type
        )
        cast_edges = cast_endpoints(edges, get_key_types(graph, endpoints[:2]))
        filtered_edges = drop_self_loops(cast_edges) if drop_loops else cast_edges

        def compute_entries() -> Snapshot:
            source_mapping = node_spaces[endpoints.from_type].mapping()
            target_mapping = node_spaces[endpoints.to_type].mapping()
            encoded = encode_edges(
                filtered_edges, source_mapping.df, target_mapping.df, packed=not limit
            )
            if limit:
                encoded = limit_edges(
                    encoded, limit // len(graph.edges), source_mapping.rows
                )
            materialized = snapshot(encoded, compact=True)
            return (
                materialized
                if directed
                else replace(
                    materialized,
                    df=symmetrize(materialized.df, CSR_ENDS),
                    rows=2 * materialized.rows,
                )
            )

        return Adjacency(
            endpoints,
            [column for column in edges.schema if column.name not in ENDS],
            _lazy_snapshot(compute_entries),
        )

    return {
        edge_type: encode_edge_type(edge_type, graph.edges[edge_type])
        for edge_type in sorted(graph.edges)
    }


def to_csr(
    graph: Graph,
    directed: bool | None = None,
    limit: int | None = None,
    self_loops: str = "equal_ids",
    node_orders: dict[str, list[Column]] | None = None,
) -> CsrGraph:
    """Convert a graph with any number of node and edge types to CSR format.

    :param directed: whether each edge is stored once rather than in both directions. Defaults to
        ``graph.directed``, which is false for loaded tables.
    :param limit: maximum number of edges for trial runs, split evenly across edge types and applied before
        reverse entries are added. ``None`` and 0 mean no limit.
    :param self_loops: ``equal_ids`` drops every edge with equal keys, even across node types;
        ``same_type`` drops them only within one type; ``keep`` drops none.
    :param node_orders: sort keys for node types that should not be indexed in key order. Must have no ties.
    """
    graph.validate()
    if self_loops not in SELF_LOOP_POLICIES:
        raise ValueError(f"self_loops must be one of {SELF_LOOP_POLICIES}")
    if limit is not None and limit < 0:
        raise ValueError("limit must not be negative")
    directed = graph.directed if directed is None else directed
    node_spaces = {
        name: build_node_space(graph.nodes[name], (node_orders or {}).get(name))
        for name in sorted(graph.nodes)
    }
    edges = encode_typed_edges(graph, node_spaces, directed, limit, self_loops)
    return CsrGraph(graph.spark, node_spaces, edges, directed, graph.stored_as)
