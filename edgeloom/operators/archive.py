"""Scan, verify and merge an archive of many bundles in one job, instead of one job per bundle."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    when,
)

from edgeloom.functions.columns import first_match, union_all
from edgeloom.functions.manifest import extract_relationship_headers
from edgeloom.model import POSITION
from edgeloom.operators import verify
from edgeloom.operators.decode import decode_edges, expand_indptr
from edgeloom.operators.ordering import number_rows, running_total
from edgeloom.operators.skew import skew_join
from edgeloom.session import literal_table
from edgeloom.storage.scratch import snapshot

BUNDLE = ["bundle_id"]
NODE_TABLE = ["bundle_id", "node_type"]
EDGE_TABLE = ["bundle_id", "edge_type"]


class ConcatenatedBundles(NamedTuple):
    """Bundles concatenated into a single index space; ``indptr`` and ``indices`` include a ``_pos`` column."""

    mapping: DataFrame
    indptr: DataFrame
    indices: DataFrame
    n_nodes: int
    n_edges: int
    left_out: DataFrame


@dataclass(frozen=True)
class Archive:
    """The files of multiple bundles, combined into four tables. Missing files contribute no rows.

    :param bundles: ``bundle_id``, the metadata ``n_nodes``, ``n_edges`` and ``directed``, and ``manifest``.
    :param keys: ``bundle_id``, ``node_type``, ``file_kind`` (``nodes`` or ``mapping``), ``_pos``, ``node_id``.
    :param indptr: ``bundle_id``, ``edge_type``, ``_pos``, ``ptr``.
    :param indices: ``bundle_id``, ``edge_type``, ``_pos``, ``target`` and any properties.
    """

    bundles: DataFrame
    keys: DataFrame
    indptr: DataFrame
    indices: DataFrame

    def _keys_of(self, file_kind: str) -> DataFrame:
        return self.keys.filter(col("file_kind") == file_kind)

    def endpoints(self) -> DataFrame:
        """Return each edge type's ``from_type`` and ``to_type`` from its last declaration in the manifest."""
        statements = self.bundles.select(
            "bundle_id", posexplode(extract_relationship_headers(col("manifest")))
        )
        last_statements = statements.groupBy("bundle_id", "col.edge_type").agg(
            max_by("col", "pos").alias("head")
        )
        return last_statements.select("bundle_id", "head.*")

    def sized_endpoints(self) -> DataFrame:
        """Return :meth:`endpoints` with ``n_sources`` and ``n_targets``, which are null if the mapping is missing."""
        node_counts = self._keys_of("mapping").groupBy(*NODE_TABLE).count()
        return (
            self.endpoints()
            .join(
                node_counts.toDF("bundle_id", "from_type", "n_sources"),
                ["bundle_id", "from_type"],
                "left",
            )
            .join(
                node_counts.toDF("bundle_id", "to_type", "n_targets"),
                ["bundle_id", "to_type"],
                "left",
            )
        )

    def edge_type_status(self) -> DataFrame:
        """Return each indptr file's endpoints and ``status``: ``ok``, or the reason it can't be decoded."""
        metadata = self.bundles.select("bundle_id", "n_nodes")
        entry_counts = self.indices.groupBy(*EDGE_TABLE).agg(
            count("*").alias("n_entries")
        )
        error_conditions = {
            "no_metadata": isnull("n_nodes"),
            "no_indices": isnull("n_entries"),
            "no_endpoints": isnull("from_type"),
            "no_source_mapping": isnull("n_sources"),
            "no_target_mapping": isnull("n_targets"),
        }
        return (
            self.indptr.select(*EDGE_TABLE)
            .distinct()
            .join(entry_counts, EDGE_TABLE, "left")
            .join(self.sized_endpoints(), EDGE_TABLE, "left")
            .join(metadata, BUNDLE, "left")
            .select(
                *EDGE_TABLE,
                "from_type",
                "to_type",
                first_match(error_conditions, otherwise="ok").alias("status"),
            )
        )

    def coordinates(self) -> DataFrame:
        """Return every CSR entry with its source node index. Requires neither mappings nor manifests."""
        return expand_indptr(self.indptr, self.indices, EDGE_TABLE)

    def edges(self) -> DataFrame:
        """Decode the edges of all bundles with metadata to their original keys, best-effort for corrupt bundles."""
        endpoints = snapshot(
            self.endpoints().join(
                self.bundles.filter(isnotnull("n_nodes")), BUNDLE, "semi"
            )
        ).df
        mapping = self._keys_of("mapping").withColumnsRenamed(
            {POSITION: "csr_index", "node_id": "original_node_id"}
        )
        mappings = [
            skew_join(
                mapping,
                endpoints.withColumnRenamed(type_column, "node_type"),
                NODE_TABLE,
            )
            for type_column in ("from_type", "to_type")
        ]
        return decode_edges(self.indptr, self.indices, *mappings, EDGE_TABLE)

    def key_pairs(self) -> DataFrame:
        """Align each node file's keys with its mapping's keys by position."""
        return verify.align_keys_by_position(
            self._keys_of("nodes"), self._keys_of("mapping"), NODE_TABLE
        )

    def verify_offsets(self) -> DataFrame:
        """Check that row i of each node table holds the key mapped to index i."""
        counts = verify.count_violations(self.key_pairs(), NODE_TABLE).filter(
            col("n_rows") > 0
        )
        return verify.add_offset_status(counts, NODE_TABLE, col("n_mapped") > 0)

    def first_violations(self, k: int = 5) -> DataFrame:
        return verify.first_violations(self.key_pairs(), NODE_TABLE, k)

    def verify_arrays(self) -> DataFrame:
        node_counts = self.sized_endpoints().select(
            *EDGE_TABLE, "n_sources", "n_targets"
        )
        return verify.check_arrays(
            self.indptr, self.indices, snapshot(node_counts).df, EDGE_TABLE
        )

    def verify_metadata(self) -> DataFrame:
        """Compare the node and edge counts in each bundle's metadata with the row counts of its files."""
        nodes = self._keys_of("nodes").select("bundle_id", lit(True).alias("is_node"))
        entries = self.indices.select("bundle_id", lit(False).alias("is_node"))
        counts = (
            nodes.union(entries)
            .groupBy("bundle_id")
            .agg(
                count_if("is_node").alias("counted_nodes"),
                count_if(~col("is_node")).alias("counted_edges"),
            )
        )
        status_conditions = {
            "no_metadata": isnull("n_nodes") | isnull("n_edges"),
            "ok": (col("n_nodes") == col("counted_nodes"))
            & (col("n_edges") == col("counted_edges")),
        }
        metadata = self.bundles.select("bundle_id", "n_nodes", "n_edges", "directed")
        comparison = metadata.join(counts, BUNDLE, "left").fillna(
            0, ["counted_nodes", "counted_edges"]
        )
        return comparison.withColumn(
            "status", first_match(status_conditions, otherwise="mismatch")
        )

    def verify_symmetry(self) -> DataFrame:
        """Count self-loops and entries without a reverse edge for each edge type in the undirected bundles."""
        indptr = snapshot(
            skew_join(
                self.indptr, self.bundles.filter(~col("directed")), BUNDLE, "semi"
            )
        ).df
        symmetry_stats = verify.check_symmetry(
            expand_indptr(indptr, self.indices, EDGE_TABLE), EDGE_TABLE
        )
        return (
            indptr.select(*EDGE_TABLE)
            .distinct()
            .join(symmetry_stats, EDGE_TABLE, "left")
            .fillna(0)
        )

    def concatenate(
        self, node_type: str = "nodes", edge_type: str = "edges"
    ) -> ConcatenatedBundles:
        """Concatenate the valid bundles for one node type and edge type, ordered by ``bundle_id``.

        The arrays are already sorted, so each only needs to be offset by the total size of the preceding bundles.
        ``left_out`` lists every excluded bundle with a ``reason``.
        """
        mapping = self._keys_of("mapping").filter(col("node_type") == node_type)
        indptr = self.indptr.filter(col("edge_type") == edge_type).drop("edge_type")
        indices = self.indices.filter(col("edge_type") == edge_type).drop("edge_type")
        is_valid = col("reason") == "sound"
        totals = {
            name: F.sum(when(is_valid, col(name))) for name in ("n_nodes", "n_edges")
        }
        validation = snapshot(self._assess(mapping, indptr, indices), **totals)
        n_nodes, n_edges = (validation.stats[name] or 0 for name in totals)

        ranked = number_rows(validation.df.filter(is_valid), BUNDLE, "rank")
        offsets = running_total(ranked.df, "rank", "n_nodes", "first_node", ranked.rows)
        offsets = running_total(
            offsets, "rank", "n_edges", "first_entry", ranked.rows, summands=ranked.df
        )
        offsets = snapshot(offsets.select("bundle_id", "first_node", "first_entry")).df

        def apply_offsets(table: DataFrame, **offset_columns: str) -> DataFrame:
            shifted_columns = {
                name: col(name) + col(offset) for name, offset in offset_columns.items()
            }
            return (
                skew_join(table, offsets, BUNDLE)
                .withColumns(shifted_columns)
                .drop("first_node", "first_entry")
            )

        keys = apply_offsets(mapping, _pos="first_node").select(
            POSITION, "node_id", "bundle_id"
        )
        end_pointers = apply_offsets(
            indptr.filter(col(POSITION) > 0), _pos="first_node", ptr="first_entry"
        ).drop("bundle_id")
        leading_zero = literal_table(
            indptr.sparkSession, [(0, 0)], f"{POSITION} bigint, ptr bigint"
        )
        return ConcatenatedBundles(
            keys.toDF("csr_index", "original_node_id", "bundle_id"),
            leading_zero.unionByName(end_pointers),
            apply_offsets(indices, _pos="first_entry", target="first_node").drop(
                "bundle_id"
            ),
            n_nodes,
            n_edges,
            validation.df.filter(~is_valid).select("bundle_id", "reason"),
        )

    def _assess(
        self, mapping: DataFrame, indptr: DataFrame, indices: DataFrame
    ) -> DataFrame:
        bundle_ids = union_all(
            table.select("bundle_id")
            for table in (self.keys, self.indptr, self.indices)
        ).distinct()
        node_counts = mapping.groupBy("bundle_id").agg(count("*").alias("n_nodes"))
        entry_stats = indices.groupBy("bundle_id").agg(
            count("*").alias("n_edges"),
            F.min("target").alias("lowest"),
            F.max("target").alias("highest"),
        )
        bundle_stats = bundle_ids
        for table in (node_counts, entry_stats, verify.check_pointers(indptr, BUNDLE)):
            bundle_stats = bundle_stats.join(table, BUNDLE, "left")
        error_conditions = {
            "no_mapping": col("n_nodes") == 0,
            "wrong_pointer_count": col("n_pointers") != col("n_nodes") + 1,
            "bad_pointers": (col("first_ptr") != 0) | (col("n_falls") > 0),
            "wrong_entry_count": col("last_ptr") != col("n_edges"),
            "target_out_of_range": (col("lowest") < 0)
            | (col("highest") >= col("n_nodes")),
        }
        reason = first_match(error_conditions, otherwise="sound").alias("reason")
        return bundle_stats.fillna(0).select("bundle_id", "n_nodes", "n_edges", reason)
