"""Write a CSR graph as a bundle: ordered Parquet tables and the manifest that lets a graph database mount them."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from edgeloom.functions import manifest
from edgeloom.model import (
    CSR_ENDS,
    DEFAULT_PREFIX,
    MANIFEST_FILE,
    POSITION,
    select_tables,
    table_name,
)
from edgeloom.operators.encode import (
    CsrGraph,
    entries_to_indices,
    metadata_row,
    packed_sort_key,
    to_csr,
)
from edgeloom.operators.ordering import (
    sort_by_position,
    repartition_by_range,
    sort_globally,
    sort_partitions,
)
from edgeloom.session import run_concurrently
from edgeloom.sinks.catalog import save_tables
from edgeloom.sinks.parquet import write_one_file
from edgeloom.sources.bundle import Bundle, bundle_table, read_csr
from edgeloom.sources.tables import (
    Database,
    EndpointSource,
    load_catalog_graph,
    load_graph,
)
from edgeloom.storage import files
from edgeloom.storage.publish import StagedCommit
from edgeloom.storage.scratch import scratch_scope

# Manifest data types, keyed by node or edge type and then column, for types Spark lacks, such as UINT32 or TIME.
TypeOverrides = dict[str, dict[str, str]]

NAMED_TABLES_FOLDER = "_named_tables"

# File metadata is read on the driver for up to this many files, and by Spark tasks above that.
MAX_LISTED_FILES = 64


def manifest_text(
    csr: CsrGraph, storage_path: str, type_overrides: TypeOverrides | None = None
) -> str:
    """Build the manifest: one DDL statement per type, node types first, each referencing the bundle's files."""
    overrides = type_overrides or {}
    known_columns = {
        (name, column)
        for name, space in csr.nodes.items()
        for column in space.table.columns
    }
    known_columns |= {
        (name, column.name)
        for name, edge in csr.edges.items()
        for column in edge.properties
    }
    if unknown_columns := sorted(
        {(name, column) for name in overrides for column in overrides[name]}
        - known_columns
    ):
        raise ValueError(
            f"Types were declared for columns that the graph lacks: {unknown_columns}"
        )
    node_ddl = [
        manifest.node_definition(name, space.table.schema.fields, overrides.get(name))
        for name, space in csr.nodes.items()
    ]
    edge_ddl = [
        manifest.relationship_definition(
            name, *edge.endpoints[:2], edge.properties, overrides.get(name)
        )
        for name, edge in csr.edges.items()
    ]
    return "".join(
        f"{statement} WITH (storage = {manifest.string_literal(storage_path)});\n"
        for statement in node_ddl + edge_ddl
    )


class BundleWriter:
    """Stages a bundle's tables and then publishes them together.

    Tables staged by a previous run with the same ``resume_key`` are not recomputed.
    """

    def __init__(
        self,
        csr: CsrGraph,
        folder: str,
        prefix: str = DEFAULT_PREFIX,
        single_file: bool = False,
        resume_key: str | None = None,
        rows_per_file: int = 0,
    ):
        self._rows_per_file = rows_per_file
        self.csr = csr
        self.folder = folder
        self.prefix = prefix
        self.single_file = single_file
        self._refuse_other_bundles()
        self._publication = StagedCommit(csr.spark, folder, prefix, resume_key)
        self._builders: dict[str, Callable[[], DataFrame]] = {}
        for name in csr.nodes:
            self._builders[table_name("nodes", name, csr.stored_as)] = partial(
                self._nodes, name
            )
            self._builders[f"mapping_{name}"] = partial(self._mapping, name)
        for name in csr.edges:
            self._builders[f"indptr_{name}"] = partial(self._indptr, name)
            self._builders[f"indices_{name}"] = partial(self._indices, name)
        self._builders["metadata"] = self._metadata

    @property
    def tables(self) -> list[str]:
        return list(self._builders)

    def _entry(self, table: str) -> str:
        return f"{self.prefix}_{table}.parquet"

    def _refuse_other_bundles(self) -> None:
        """Raise if the directory contains a bundle with another prefix, since its manifest would be overwritten."""
        file_names = [
            entry.name for entry in files.list_dir(self.csr.spark, self.folder)
        ]
        other_files = [
            name for name in file_names if not bundle_table(self.prefix, name)
        ]
        other_metadata = [
            name for name in other_files if name.endswith("_metadata.parquet")
        ]
        if other_metadata and MANIFEST_FILE in file_names:
            raise ValueError(
                f"{self.folder} holds another bundle, with {other_metadata[0]}; give each bundle its own folder"
            )

    def _nodes(self, node_type: str) -> DataFrame:
        return sort_globally(
            self.csr.nodes[node_type].table, self.csr.nodes[node_type].order
        )

    def _mapping(self, node_type: str) -> DataFrame:
        mapping = self.csr.nodes[node_type].mapping()
        return sort_by_position(mapping.df, "csr_index", mapping.rows)

    def _indptr(self, edge_type: str) -> DataFrame:
        return sort_by_position(
            self.csr.indptr(edge_type), POSITION, self.csr.source_count(edge_type) + 1
        ).drop(POSITION)

    def _indices(self, edge_type: str) -> DataFrame:
        node_counts = [
            self.csr.nodes[node_type].mapping().rows
            for node_type in self.csr.edges[edge_type].endpoints[:2]
        ]
        partitioned_df = repartition_by_range(self.csr.entries(edge_type), CSR_ENDS)
        return entries_to_indices(
            sort_partitions(partitioned_df, [packed_sort_key(*node_counts), *CSR_ENDS])
        )

    def _metadata(self) -> DataFrame:
        spark = self.csr.spark

        def count_rows(table: str, compute: Callable) -> int:
            staged_path = self._publication.staged_path(self._entry(table))
            return (
                spark.read.parquet(staged_path).count()
                if files.exists(spark, staged_path)
                else compute().rows
            )

        n_nodes = sum(
            count_rows(f"mapping_{name}", space.mapping)
            for name, space in self.csr.nodes.items()
        )
        n_edges = sum(
            count_rows(f"indices_{name}", edge.entries)
            for name, edge in self.csr.edges.items()
        )
        return metadata_row(spark, n_nodes, n_edges, self.csr.directed)

    def _write(self, table: str, path: str) -> None:
        if self.single_file:
            write_one_file(self._builders[table](), path)
        else:
            self._builders[table]().write.option(
                "maxRecordsPerFile", self._rows_per_file
            ).parquet(path)

    def stage(self, tables: list[str]) -> None:
        """Stage the given tables concurrently. They are not visible to readers until published."""
        stage = self._publication.stage
        run_concurrently(
            self.csr.spark,
            [
                partial(stage, self._entry(name), partial(self._write, name))
                for name in tables
            ],
        )

    def publish(self, type_overrides: TypeOverrides | None = None) -> None:
        """Stage the remaining tables and commit, overwriting any bundle with the same directory and prefix."""
        storage_path = f"./{files.split(self.csr.spark, self.folder)[1]}/{self.prefix}"
        manifest_ddl = manifest_text(self.csr, storage_path, type_overrides)
        self.stage(self.tables)
        self._publication.stage_text(MANIFEST_FILE, manifest_ddl)
        self._publication.commit(supersedes=partial(bundle_table, self.prefix))


def write_csr(
    csr: CsrGraph,
    folder: str,
    prefix: str = DEFAULT_PREFIX,
    type_overrides: TypeOverrides | None = None,
    single_file: bool = False,
    rows_per_file: int = 0,
) -> Bundle:
    """Publish a bundle as ``PREFIX_TABLE.parquet`` and ``schema.cypher`` in ``folder``, and open it.

    A table is one part per task unless ``rows_per_file`` asks for smaller parts or ``single_file`` for one.
    """
    BundleWriter(csr, folder, prefix, single_file, rows_per_file=rows_per_file).publish(
        type_overrides
    )
    return read_csr(csr.spark, folder, prefix)


def input_fingerprint(tables: dict[str, DataFrame], *options: object) -> str:
    """Hash the table names, the options, and each input file's path, size and modification time."""
    spark = next(iter(tables.values())).sparkSession
    paths = [path for df in tables.values() for path in files.get_input_paths(df)]
    if len(paths) <= MAX_LISTED_FILES:
        file_metadata = [files.stat(spark, path) for path in paths]
    else:
        files_df = spark.read.format("binaryFile").load(paths)
        file_metadata = files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).collect()
    return hashlib.sha256(
        repr((sorted(tables), file_metadata, options)).encode()
    ).hexdigest()[:32]


def start_conversion(
    spark: SparkSession,
    source: str | Database,
    output: str,
    endpoints: EndpointSource = None,
    prefix: str = DEFAULT_PREFIX,
    *,
    directed: bool = False,
    node_table: str | None = None,
    edge_table: str | None = None,
    limit: int | None = None,
    self_loops: str = "equal_ids",
    single_file: bool = False,
) -> BundleWriter:
    """Create the writer for a conversion.

    For a directory source, the writer resumes an interrupted run if the input files and options are unchanged.
    """
    is_catalog_source = isinstance(source, Database)
    full_graph = (
        load_catalog_graph(spark, source.name, endpoints)
        if is_catalog_source
        else load_graph(spark, source, endpoints)
    )
    graph = select_tables(full_graph, node_table, edge_table)
    csr = to_csr(graph, directed, limit, self_loops)
    options = (
        sorted(graph.endpoints.items()),
        directed,
        limit,
        self_loops,
        single_file,
    )
    resume_key = (
        None if is_catalog_source else input_fingerprint(graph.tables(), *options)
    )
    return BundleWriter(csr, output, prefix, single_file, resume_key)


def convert(
    spark: SparkSession,
    source: str | Database,
    output: str,
    endpoints: EndpointSource = None,
    prefix: str = DEFAULT_PREFIX,
    *,
    type_overrides: TypeOverrides | None = None,
    target_database: str | None = None,
    **options,
) -> Bundle:
    """Convert the ``nodes*`` and ``edges*`` tables of a directory or database into a bundle in ``output``.

    The bundle is undirected unless ``directed=True``; see :func:`start_conversion` for all options. A rerun
    overwrites the existing bundle. For a directory source, an interrupted run resumes where it left off.

    :param endpoints: the path of an input ``schema.cypher``, or a dictionary.
    :param type_overrides: manifest data types, keyed by node or edge type and then column, for types Spark lacks.
        Store UINT64 and INT128 as decimals, smaller unsigned types as the next wider integer, and TIME as strings.
    :param target_database: a database in which to also save the bundle as catalog tables, replacing those from a
        previous run.
    """
    with scratch_scope():
        start_conversion(spark, source, output, endpoints, prefix, **options).publish(
            type_overrides
        )
    bundle = read_csr(spark, output, prefix)
    if target_database:
        save_tables(
            bundle, target_database, files.join(output, NAMED_TABLES_FOLDER), prefix
        )
    return bundle
