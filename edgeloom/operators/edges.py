"""Transformations on a single edge table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
)
from pyspark.sql.types import DataType, NumericType, StringType

from edgeloom.functions.columns import (
    first_match,
    node_key_column,
    named,
    other_columns,
)
from edgeloom.model import ENDS, POSITION, Graph
from edgeloom.operators.ordering import number_rows
from edgeloom.operators.skew import join_endpoints


def project_edges(edges: DataFrame, endpoint_cols: Sequence[str] = ENDS) -> DataFrame:
    """Select the endpoint columns first, followed by the properties in input order."""
    return edges.select(
        *endpoint_cols, *map(named, other_columns(edges, *endpoint_cols))
    )


def cast_endpoints(edges: DataFrame, key_types: Sequence[DataType]) -> DataFrame:
    """Cast each endpoint to its node key type if exactly one of the two is a string. Failed casts become null."""
    for endpoint, key_type in zip(ENDS, key_types):
        if isinstance(key_type, StringType) != isinstance(
            edges.schema[endpoint].dataType, StringType
        ):
            edges = edges.withColumn(endpoint, col(endpoint).try_cast(key_type))
    return edges


def get_key_types(graph: Graph, node_types: Sequence[str]) -> list[DataType]:
    return [graph.nodes[node_type].schema[0].dataType for node_type in node_types]


def align_endpoint_types(graph: Graph, edge_type: str) -> DataFrame:
    """Cast an edge table's endpoints to be comparable with their node keys. Must run before self-loop detection."""
    return cast_endpoints(
        graph.edges[edge_type], get_key_types(graph, graph.resolve(edge_type)[:2])
    )


def has_equal_endpoints(edges: DataFrame) -> Column:
    """Return a predicate for equal source and target keys. Strings never match numbers, e.g. "1" and 1."""
    dtypes = [edges.schema[endpoint].dataType for endpoint in ENDS]
    is_comparable = dtypes[0] == dtypes[1] or all(
        isinstance(dtype, NumericType) for dtype in dtypes
    )
    return col("source") == col("target") if is_comparable else lit(False)


def has_null_endpoint() -> Column:
    return col("source").isNull() | col("target").isNull()


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops and edges with a null endpoint."""
    return edges.filter(~has_null_endpoint() & ~has_equal_endpoints(edges))


def reverse_edges(edges: DataFrame, endpoint_cols: Sequence[str] = ENDS) -> DataFrame:
    """Swap the endpoints and keep the properties."""
    source_col, target_col = endpoint_cols
    return edges.withColumns({source_col: col(target_col), target_col: col(source_col)})


def symmetrize(edges: DataFrame, endpoint_cols: Sequence[str] = ENDS) -> DataFrame:
    """Emit every edge in both directions in a single pass, without deduplicating."""
    source_col, target_col = endpoint_cols
    directions = array(
        struct(source_col, target_col),
        struct(col(target_col).alias(source_col), col(source_col).alias(target_col)),
    )
    symmetrized = edges.select(
        inline(directions), *map(named, other_columns(edges, *endpoint_cols))
    )
    return symmetrized.select(*map(named, edges.columns))


def canonicalize_endpoints(edges: DataFrame) -> DataFrame:
    """Order each edge's endpoints so that ``source <= target``. The endpoints must not be null."""
    return edges.withColumns({"source": least(*ENDS), "target": greatest(*ENDS)})


def sort_edge_list(edges: DataFrame) -> DataFrame:
    """Add a leading ``_pos`` row index, ordered by endpoints and then by properties."""
    return project_edges(number_rows(edges, ENDS).df, [POSITION, *ENDS])


def filter_edges_by_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep edges whose endpoints both exist in ``nodes``. Self-loops and duplicates are preserved."""
    source_keys, target_keys = (
        nodes.select(node_key_column(nodes).alias(endpoint)) for endpoint in ENDS
    )
    return join_endpoints(edges, source_keys, target_keys, "semi").select(
        *map(named, edges.columns)
    )


def mentions(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each edge into one row per endpoint, with columns ``id``, ``is_source`` and ``extra_cols``."""
    endpoint_structs = [
        struct(col(endpoint).alias("id"), lit(endpoint == "source").alias("is_source"))
        for endpoint in ENDS
    ]
    return edges.select(inline(array(*endpoint_structs)), *extra_cols)


def directed_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``id``, ``out_degree`` and ``in_degree`` for every node and endpoint. A self-loop counts once in each."""
    occurrences = mentions(edges).unionByName(
        nodes.select(node_key_column(nodes).alias("id")), allowMissingColumns=True
    )
    return occurrences.groupBy("id").agg(
        count_if("is_source").alias("out_degree"),
        count_if(~col("is_source")).alias("in_degree"),
    )


def classify_edge(
    edges: DataFrame,
    source_match_col: str,
    target_match_col: str,
    drop_loops: bool,
    had_null_endpoint: Column | None = None,
) -> Column:
    """Label each edge with its drop reason or ``kept``. The match columns come from left joins: null means unmatched.

    ``had_null_endpoint`` flags the rows that had a null endpoint before their endpoints were cast.
    """
    drop_conditions = {
        "null_endpoint": (
            has_null_endpoint() if had_null_endpoint is None else had_null_endpoint
        ),
        "equal_ids": has_equal_endpoints(edges) & lit(drop_loops),
        "unknown_source": isnull(source_match_col),
        "unknown_target": isnull(target_match_col),
    }
    return first_match(drop_conditions, otherwise="kept")
