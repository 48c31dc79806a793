"""Read and validate a CSR bundle, and reconstruct its original node and edge tables."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from edgeloom.functions.columns import named, union_all
from edgeloom.model import (
    CSR_ENDS,
    MANIFEST_FILE,
    POSITION,
    Graph,
    table_name,
    tables_by_type,
    type_name,
)
from edgeloom.operators import verify
from edgeloom.operators.decode import (
    decode_edges,
    expand_indptr,
    indptr_to_slices,
    summarize_slices,
)
from edgeloom.operators.edges import reverse_edges
from edgeloom.operators.skew import HotKeys, may_overload_task, hot_keys_from_counts
from edgeloom.session import literal_table, run_concurrently
from edgeloom.sources.ordered import OrderedTable, read_ordered
from edgeloom.sources.tables import read_endpoints
from edgeloom.storage import files
from edgeloom.storage.publish import resolve_published_paths

log = logging.getLogger(__name__)

TABLE_NAME_PATTERN = r"metadata|nodes.*|mapping_.+|(?:reverse_)?(?:indptr|indices)_.+"


def bundle_table(prefix: str, entry: str) -> str | None:
    """Return a directory entry's table name, such as ``indptr_follows``, or None if it is not in the bundle."""
    match = re.fullmatch(rf"{re.escape(prefix)}_({TABLE_NAME_PATTERN})\.parquet", entry)
    return match and match[1]


class Bundle:
    """Provides access to the tables of a stored CSR bundle.

    ``endpoints`` maps each decodable edge type to its source and target node types. ``skipped`` maps
    every other edge type to the reason it was skipped.
    """

    def __init__(self, spark: SparkSession, folder: str, prefix: str):
        entries = resolve_published_paths(spark, folder, prefix)
        self.spark = spark
        self.folder = folder
        self.prefix = prefix
        self.paths = {
            table: path
            for entry, path in entries.items()
            if (table := bundle_table(prefix, entry))
        }
        self._ordered: dict[str, OrderedTable] = {}
        metadata = self.table("metadata").first() if "metadata" in self.paths else None
        if metadata is None:
            raise FileNotFoundError(
                f"{folder} holds no complete bundle: {prefix}_metadata.parquet is missing or empty"
            )
        self.n_nodes, self.n_edges, self.directed = metadata
        self.stored_as = tables_by_type(self.paths)
        self.node_types = [name for _, name in self.stored_as]
        self.endpoints: dict[str, tuple[str, str]] = {}
        self.skipped: dict[str, str] = {}
        self._resolve_edge_types(read_endpoints(spark, entries.get(MANIFEST_FILE)))

    def _types_with(self, kind: str) -> list[str]:
        return [
            type_name(kind, table)
            for table in self.paths
            if table.startswith(f"{kind}_")
        ]

    def _resolve_edge_types(
        self, declared_endpoints: dict[str, tuple[str, str]]
    ) -> None:
        mapped_types = {name.lower(): name for name in self._types_with("mapping")}
        for name in self._types_with("indptr"):
            source_type, target_type = declared_endpoints.get(
                name.lower(), (None, None)
            )
            skip_conditions = {
                "no_indices": f"indices_{name}" not in self.paths,
                "no_endpoints": source_type is None,
                "no_source_mapping": source_type not in mapped_types,
                "no_target_mapping": target_type not in mapped_types,
            }
            if reason := next(
                (reason for reason, applies in skip_conditions.items() if applies), None
            ):
                log.warning("Skipping edge type %s: %s", name, reason)
                self.skipped[name] = reason
            else:
                self.endpoints[name] = (
                    mapped_types[source_type],
                    mapped_types[target_type],
                )

    def ordered(self, *tables: str) -> list[OrderedTable]:
        """Return the given tables with row positions. Tables are opened concurrently and memoized."""
        unopened = [table for table in tables if table not in self._ordered]
        readers = [
            partial(read_ordered, self.spark, self.paths[table]) for table in unopened
        ]
        self._ordered.update(zip(unopened, run_concurrently(self.spark, readers)))
        return [self._ordered[table] for table in tables]

    def table(self, name: str) -> DataFrame:
        """Read a table as stored, without row positions."""
        return self.spark.read.parquet(self.paths[name])

    def table_builders(self) -> dict[str, Callable[[], DataFrame]]:
        """Return a DataFrame builder for each table name. Order-sensitive tables include a position column."""

        def build(name: str) -> DataFrame:
            return (
                self.table(name)
                if name.startswith(("metadata", "mapping"))
                else self.ordered(name)[0].df
            )

        return {name: partial(build, name) for name in self.paths}

    def nodes(self, node_type: str) -> DataFrame:
        """Return the node table with each row's stored position (its CSR index) in ``_pos``."""
        return self.ordered(table_name("nodes", node_type, self.stored_as))[0].df

    def mapping(self, node_type: str) -> DataFrame:
        return self.table(f"mapping_{node_type}")

    def indptr(self, edge_type: str) -> DataFrame:
        return self.ordered(f"indptr_{edge_type}")[0].df

    def indices(self, edge_type: str) -> DataFrame:
        return self.ordered(f"indices_{edge_type}")[0].df

    def entries(self, edge_type: str) -> DataFrame:
        """Return ``_pos``, ``csr_source``, ``csr_target`` and the properties of every CSR entry."""
        indptr, indices = self.ordered(f"indptr_{edge_type}", f"indices_{edge_type}")
        return expand_indptr(indptr.df, indices.df, n_entries=indices.rows).drop(
            "_slot"
        )

    def hub_sources(self, edge_type: str) -> HotKeys:
        """Find hot ``csr_source`` keys using the degrees implied by ``indptr``, without expanding it."""
        indptr, indices = self.ordered(f"indptr_{edge_type}", f"indices_{edge_type}")
        degrees = indptr_to_slices(indptr.df).selectExpr(
            "xxhash64(csr_source) AS key", "ptr_end - ptr_start AS count"
        )
        return (
            hot_keys_from_counts(degrees, indices.rows)
            if may_overload_task(indices.df)
            else {}
        )

    def reverse_entries(self, edge_type: str) -> DataFrame:
        """Return reverse CSR entries in the original direction, with ``forward_pos`` and the target's ``ptr_start``."""
        indptr, indices = self.ordered(
            f"reverse_indptr_{edge_type}", f"reverse_indices_{edge_type}"
        )
        entries = reverse_edges(
            expand_indptr(indptr.df, indices.df, n_entries=indices.rows), CSR_ENDS
        )
        return entries.withColumn("ptr_start", col(POSITION) - col("_slot")).drop(
            "_slot"
        )

    def keyed_entries(self, edge_type: str) -> DataFrame:
        """Return :meth:`entries` with the original node keys as leading ``source`` and ``target`` columns."""
        mappings = {name: self.mapping(name) for name in set(self.endpoints[edge_type])}
        indptr, indices = self.ordered(f"indptr_{edge_type}", f"indices_{edge_type}")
        source_mapping, target_mapping = (
            mappings[name] for name in self.endpoints[edge_type]
        )
        return decode_edges(
            indptr.df,
            indices.df,
            source_mapping,
            target_mapping,
            n_entries=indices.rows,
        )

    def edges(self, edge_type: str) -> DataFrame:
        """Return the edge table with its original keys and properties."""
        return self.keyed_entries(edge_type).drop(POSITION, *CSR_ENDS)

    def slices(self, edge_type: str) -> DataFrame:
        """Return one row per source node with its index, key, ``degree``, ``ptr_start`` and ``target_sum``."""
        entries = self.entries(edge_type)
        return summarize_slices(
            self.mapping(self.endpoints[edge_type][0]), self.indptr(edge_type), entries
        )


def read_csr(spark: SparkSession, folder: str, prefix: str | None = None) -> Bundle:
    """Open a bundle, raising an error if its metadata is missing. ``prefix`` defaults to the directory name."""
    return Bundle(spark, folder, prefix or files.split(spark, folder)[1])


def from_csr(bundle: Bundle) -> Graph:
    """Decode a bundle into a graph. Undirected bundles store both directions, so the result is always directed."""
    readers = [partial(bundle.nodes, name) for name in bundle.node_types]
    decoders = [partial(bundle.edges, name) for name in bundle.endpoints]
    tables = run_concurrently(bundle.spark, readers + decoders)
    nodes = {
        name: table.drop(POSITION) for name, table in zip(bundle.node_types, tables)
    }
    edges = dict(zip(bundle.endpoints, tables[len(readers) :]))
    return Graph(
        nodes, edges, bundle.endpoints, directed=True, stored_as=bundle.stored_as
    )


def _check_node_keys(bundle: Bundle) -> DataFrame:
    def check_node_type(node_type: str) -> DataFrame:
        nodes = bundle.nodes(node_type)
        stored_keys = nodes.select(POSITION, named(nodes.columns[1]).alias("node_id"))
        if f"mapping_{node_type}" in bundle.paths:
            mapped_keys = (
                bundle.mapping(node_type)
                .select("csr_index", "original_node_id")
                .toDF(*stored_keys.columns)
            )
        else:
            mapped_keys = stored_keys.limit(0)
        aligned_keys = verify.align_keys_by_position(stored_keys, mapped_keys)
        string_ids = {
            name: col(name).cast("string") for name in ("stored_id", "mapped_id")
        }
        return aligned_keys.withColumns({"node_type": lit(node_type), **string_ids})

    return union_all(
        run_concurrently(
            bundle.spark, [partial(check_node_type, name) for name in bundle.node_types]
        )
    )


def verify_offsets(bundle: Bundle) -> DataFrame:
    """Check for each node type that row i of the node table contains the key mapped to index i."""
    type_rows = [
        (name, f"mapping_{name}" in bundle.paths) for name in bundle.node_types
    ]
    types = literal_table(
        bundle.spark, type_rows, "node_type string, has_mapping boolean"
    )
    counts = types.join(
        verify.count_violations(_check_node_keys(bundle), ["node_type"]),
        "node_type",
        "left",
    ).fillna(0)
    return verify.add_offset_status(counts, ["node_type"], col("has_mapping"))


def first_violations(bundle: Bundle, k: int = 5) -> DataFrame:
    """Return the first ``k`` offset violations in each node table, with keys cast to strings."""
    return verify.first_violations(_check_node_keys(bundle), ["node_type"], k)


def verify_arrays(bundle: Bundle) -> DataFrame:
    """Validate ``indptr`` and ``indices`` for each decodable edge type and report the result in ``is_sound``."""
    sizes = {
        name: bundle.mapping(name).count()
        for name in {end for ends in bundle.endpoints.values() for end in ends}
    }
    rows = [
        (name, sizes[source], sizes[target])
        for name, (source, target) in bundle.endpoints.items()
    ]

    def union_arrays(read: Callable[[str], DataFrame], value_col: str) -> DataFrame:
        empty_df = literal_table(
            bundle.spark, [], f"edge_type string, {POSITION} bigint, {value_col} bigint"
        )
        arrays = [
            read(name).select(lit(name).alias("edge_type"), POSITION, value_col)
            for name in bundle.endpoints
        ]
        return union_all([empty_df, *arrays])

    shapes = literal_table(
        bundle.spark, rows, "edge_type string, n_sources bigint, n_targets bigint"
    )
    report = verify.check_arrays(
        union_arrays(bundle.indptr, "ptr"),
        union_arrays(bundle.indices, "target"),
        shapes,
        ["edge_type"],
    )
    is_valid = "starts_at_zero AND ends_at_entries AND length_ok AND n_falls + n_unsorted + n_outside = 0"
    return report.withColumn("is_sound", expr(is_valid))


class ScanResult(NamedTuple):
    bundle: Bundle
    offset_status: dict[str, str]
    graph: Graph


def scan(spark: SparkSession, folder: str, prefix: str | None = None) -> ScanResult:
    """Open a bundle, verify its node offsets, log a warning for each failure, and reconstruct its tables."""
    bundle = read_csr(spark, folder, prefix)

    def collect_offset_statuses() -> dict[str, str]:
        return (
            dict(verify_offsets(bundle).select("node_type", "status").collect())
            if bundle.node_types
            else {}
        )

    statuses, graph = run_concurrently(
        spark, [collect_offset_statuses, partial(from_csr, bundle)]
    )
    for node_type, status in statuses.items():
        if status != "ok":
            log.warning(
                "Node table %s does not match its mapping: %s", node_type, status
            )
    return ScanResult(bundle, statuses, graph)
