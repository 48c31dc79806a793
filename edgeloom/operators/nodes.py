"""Transformations on node tables and their attributes."""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    map_entries,
    struct,
    transform,
    try_element_at,
)
from pyspark.sql.types import MapType

from edgeloom.functions import random
from edgeloom.functions.columns import (
    ascending,
    unique_column_name,
    node_key_column,
    named,
    other_columns,
)
from edgeloom.model import ENDS, POSITION, Graph
from edgeloom.operators.ordering import first_per_group, number_rows
from edgeloom.operators.skew import skew_join, join_endpoints
from edgeloom.storage.scratch import Snapshot, snapshot

MAX_ATTRIBUTE_COLUMNS = 10_000
FEISTEL_STEPS = 4


def sort_nodes(nodes: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Return full node rows with their CSR index in a leading ``_pos`` column. Defaults to key order."""
    return number_rows(nodes, order or nodes.columns[:1]).df.select(
        POSITION, *map(named, nodes.columns)
    )


def dense_ids(nodes: DataFrame, order: list[Column] | None = None) -> Snapshot:
    """Build the (``csr_index``, ``original_node_id``) mapping. Null and duplicate keys each get their own index."""
    projected = nodes if order else nodes.select(node_key_column(nodes))
    numbered = number_rows(projected, order or projected.columns)
    return replace(
        numbered,
        df=numbered.df.select(POSITION, node_key_column(nodes)).toDF(
            "csr_index", "original_node_id"
        ),
    )


def distinct_ids(nodes: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per distinct non-null key, aliased to ``id``, with the given aggregates."""
    non_null_nodes = nodes.filter(node_key_column(nodes).isNotNull())
    if not aggregates:
        return non_null_nodes.select(node_key_column(nodes).alias("id")).distinct()
    return non_null_nodes.groupBy(node_key_column(nodes).alias("id")).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def key_counts(nodes: DataFrame) -> DataFrame:
    """Return a materialized table of each non-null ``key`` and its row count, ``copies``."""
    return snapshot(distinct_ids(nodes, copies=count("*")).toDF("key", "copies")).df


def split_duplicates(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first row per key, ordered by attributes with nulls last, and the remaining duplicates."""
    deduplicated = first_per_group(
        nodes, [node_key_column(nodes)], ascending(nodes, nodes.columns)
    )
    return deduplicated, nodes.exceptAll(deduplicated)


def append_indices(
    ids: DataFrame, order: list[Column | str], start_index: int
) -> DataFrame:
    """Assign consecutive ``csr_index`` values to new nodes in the given order, starting at ``start_index``."""
    numbered = number_rows(ids, order, "csr_index").df
    return numbered.withColumn("csr_index", col("csr_index") + start_index)


def project_attributes(df: DataFrame, defaults: dict[str, Any]) -> DataFrame:
    """Select the key or endpoint columns and the attributes in ``defaults``, filling nulls with their default."""
    key_cols = ENDS if set(ENDS) <= set(df.columns) else df.columns[:1]
    attribute_cols = [
        coalesce(named(name), lit(default)).alias(name)
        for name, default in defaults.items()
    ]
    return df.select(*map(named, key_cols), *attribute_cols)


def _attribute_entries(df: DataFrame, attributes_col: str) -> Column:
    dtype = df.schema[attributes_col].dataType
    if isinstance(dtype, MapType):
        entries, (name_field, value_field) = map_entries(named(attributes_col)), (
            "key",
            "value",
        )
    else:
        entries, (name_field, value_field) = (
            named(attributes_col),
            dtype.elementType.names,
        )
    return transform(
        entries,
        lambda entry: struct(
            entry[name_field].alias("name"), entry[value_field].alias("value")
        ),
    )


def widen_attributes(
    df: DataFrame,
    attributes_col: str,
    default: Any = None,
    max_columns: int = MAX_ATTRIBUTE_COLUMNS,
) -> tuple[DataFrame, dict[str, str]]:
    """Pivot a column of free-form attributes into one column per attribute name, sorted by name.

    ``attributes_col`` is a map or an array of (name, value) structs; duplicate names use the last value. Returns
    the wide DataFrame and a mapping of attribute names to column names. The schema must fit on the driver, so
    more than ``max_columns`` names raise ``ValueError`` rather than being truncated.
    """
    entries = _attribute_entries(df, attributes_col)
    distinct_names = df.select(explode(entries["name"])).dropna().distinct()
    names = sorted(name for (name,) in distinct_names.take(max_columns + 1))
    if len(names) > max_columns:
        raise ValueError(
            f"{attributes_col} holds more than {max_columns} attribute names; raise max_columns to widen it"
        )

    def extract_value(name: str) -> Column:
        last_entry = try_element_at(
            F.filter(entries, lambda entry: entry["name"] == name), lit(-1)
        )
        return coalesce(last_entry["value"], lit(default))

    other_cols = other_columns(df, attributes_col)
    column_names: dict[str, str] = {}
    for name in names:
        column_names[name] = unique_column_name(
            name, [*other_cols, *column_names.values()]
        )
    return (
        df.select(
            *map(named, other_cols),
            *[extract_value(name).alias(column_names[name]) for name in names],
        ),
        column_names,
    )


def assign_random_ids(nodes: DataFrame, factor: int = 10, seed: int = 42) -> DataFrame:
    """Assign each of the N distinct keys (``id``) a unique ``new_id`` from 0 to ``factor`` * N - 1.

    Nodes are ranked by a seeded hash. The ranks then pass through a Feistel network that permutes the
    ``factor`` by N grid, so ids can't collide and the full id space is never materialized.
    """
    if factor < 1:
        raise ValueError("factor must be at least 1")
    ranked = number_rows(
        distinct_ids(nodes), [random.shuffled("id", seed), "id"], "_column"
    )
    grid_width = max(1, ranked.rows)
    coords = ranked.df.withColumn("_row", lit(0).cast("long"))
    for step in range(FEISTEL_STEPS):
        coords = coords.withColumn(
            "_row",
            (col("_row") + random.uniform_int(factor, "_column", seed, step)) % factor,
        )
        coords = coords.withColumn(
            "_column",
            (col("_column") + random.uniform_int(grid_width, "_row", seed, step))
            % grid_width,
        )
    return snapshot(
        coords.select("id", (col("_row") * grid_width + col("_column")).alias("new_id"))
    ).df


def relabel(graph: Graph, id_mappings: dict[str, DataFrame]) -> Graph:
    """Remap node keys and edge endpoints using one (``id``, ``new_id``) lookup table per node type.

    Attributes and properties are preserved. Nodes and edges with an unmapped key are dropped.
    """

    def relabel_nodes(node_type: str, nodes: DataFrame) -> DataFrame:
        key_col = nodes.columns[0]
        joined = skew_join(
            nodes, id_mappings[node_type].toDF(key_col, "_new_key"), [key_col]
        )
        return joined.select(
            col("_new_key").alias(key_col), *map(named, nodes.columns[1:])
        )

    def relabel_edges(edge_type: str, edges: DataFrame) -> DataFrame:
        lookups = [
            id_mappings[node_type].toDF(endpoint, f"_new_{endpoint}")
            for endpoint, node_type in zip(ENDS, graph.resolve(edge_type))
        ]
        remapped = join_endpoints(edges, *lookups).withColumns(
            {endpoint: col(f"_new_{endpoint}") for endpoint in ENDS}
        )
        return remapped.select(*map(named, edges.columns))

    return replace(
        graph,
        nodes={
            node_type: relabel_nodes(node_type, nodes)
            for node_type, nodes in graph.nodes.items()
        },
        edges={
            edge_type: relabel_edges(edge_type, edges)
            for edge_type, edges in graph.edges.items()
        },
    )


def randomize_ids(graph: Graph, factor: int = 10, seed: int = 42) -> Graph:
    """Relabel the graph with sparse random ids, to expose code that mistakes ids for indices."""
    return relabel(
        graph,
        {
            node_type: assign_random_ids(nodes, factor, seed)
            for node_type, nodes in graph.nodes.items()
        },
    )
