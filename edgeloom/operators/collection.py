"""Convert multiple graphs at once from shared tables in which a group column identifies each graph.

The number of shuffles is small and independent of the number of graphs, and the input may be heavily skewed
toward one graph. Stored arrays include the group and an explicit ``pos``, and are sorted by both, so reading
one graph can skip the other graphs' files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_sum

from edgeloom.functions.columns import named, other_columns
from edgeloom.model import CSR_ENDS, ENDS
from edgeloom.operators.edges import drop_self_loops, symmetrize
from edgeloom.operators.encode import (
    entries_to_indices,
    encode_edges,
    alias_mapping_for_endpoint,
)
from edgeloom.operators.ordering import number_rows_per_group, running_total_per_group
from edgeloom.operators.skew import find_hot_keys, skew_join
from edgeloom.storage.scratch import snapshot


class CsrCollection:
    """CSR arrays for a collection of graphs.

    :param nodes: ``group``, ``csr_index`` and any node columns.
    :param entries: ``group``, ``csr_source``, ``csr_target`` and any properties.

    ``slices`` is ``nodes`` plus ``degree``, ``ptr_start`` and ``target_sum``. A ``pos`` column is added to ``entries``.
    """

    def __init__(
        self, group: str, nodes: DataFrame, entries: DataFrame, directed: bool
    ):
        self.group = group
        self.nodes = nodes
        self.directed = directed
        self.entries = number_rows_per_group(entries, [group], CSR_ENDS, "pos")
        self.slices = self._slices(self.entries)

    def _slices(self, entries: DataFrame) -> DataFrame:
        totals = entries.groupBy(self.group, col("csr_source").alias("csr_index")).agg(
            count("*").alias("degree"), try_sum("csr_target").alias("target_sum")
        )
        degrees = self.nodes.join(totals, [self.group, "csr_index"], "left").fillna(
            0, ["degree", "target_sum"]
        )
        return snapshot(
            running_total_per_group(
                degrees, [self.group], "csr_index", "degree", "ptr_start"
            )
        ).df

    def mapping(self) -> DataFrame:
        return self.nodes.select(self.group, "csr_index", "original_node_id")

    def keyed_entries(self) -> DataFrame:
        """Return the entries with their original ``source`` and ``target`` keys."""
        keyed_df = self.entries
        hot_keys = find_hot_keys(
            keyed_df, *[[self.group, index_column] for index_column in CSR_ENDS]
        )
        for endpoint, index_column in zip(ENDS, CSR_ENDS):
            keyed_df = skew_join(
                keyed_df,
                alias_mapping_for_endpoint(self.nodes, endpoint, [self.group]),
                [self.group, index_column],
                hot=hot_keys,
            )
        return keyed_df

    def tables(
        self, graphs: DataFrame | None = None, **node_tables: DataFrame
    ) -> dict[str, DataFrame]:
        """Return ``indptr``, ``indices``, ``metadata`` and the given node tables, each in storage order.

        ``graphs`` is any table that contains every group. Pass it to emit empty arrays for graphs with no nodes.
        """
        group = self.group
        graph_ids = (self.slices if graphs is None else graphs).select(group).distinct()
        end_pointers = self.slices.select(
            group, col("csr_index") + 1, col("ptr_start") + col("degree")
        )
        indptr = graph_ids.select(
            group, lit(0).alias("pos"), lit(0).alias("ptr")
        ).union(end_pointers)
        indices = entries_to_indices(self.entries).orderBy(group, "pos")
        graph_sizes = self.slices.groupBy(group).agg(
            count("*").alias("n_nodes"), F.sum("degree").alias("n_edges")
        )
        return {
            **{
                name: table.orderBy(group, "csr_index")
                for name, table in node_tables.items()
            },
            "indptr": indptr.orderBy(group, "pos"),
            "indices": indices.select(
                group, "pos", *map(named, other_columns(indices, group, "pos"))
            ),
            "metadata": graph_ids.join(graph_sizes, group, "left")
            .fillna(0)
            .withColumn("directed", lit(self.directed)),
        }


def index_nodes_by_group(nodes: DataFrame, group: str) -> DataFrame:
    """Add a per-graph ``csr_index`` to nodes (``group``, ``original_node_id``, attributes) and materialize them."""
    return snapshot(
        number_rows_per_group(nodes, [group], ["original_node_id"], "csr_index")
    ).df


def convert_collection(
    nodes: DataFrame, edges: DataFrame, group: str, directed: bool = False
) -> CsrCollection:
    """Convert every graph to CSR using the single-graph conversion rules. Node ids are scoped to their graph."""
    indexed_nodes = index_nodes_by_group(nodes, group)
    entries = encode_edges(
        drop_self_loops(edges), indexed_nodes, indexed_nodes, [group]
    )
    return CsrCollection(
        group,
        indexed_nodes,
        entries if directed else symmetrize(entries, CSR_ENDS),
        directed,
    )
