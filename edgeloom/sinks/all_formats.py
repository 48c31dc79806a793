"""Generate a graph and export it in every supported interchange format."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from edgeloom.model import Graph
from edgeloom.operators.nodes import randomize_ids
from edgeloom.session import run_concurrently
from edgeloom.sinks.catalog import save_tables
from edgeloom.sinks.graphdb import write_graphdb_import
from edgeloom.sinks.snap_binary import write_snap_binary
from edgeloom.sinks.text import write_csv, write_snap_text
from edgeloom.sources.generators import generate
from edgeloom.sources.snap_binary import read_snap_binary
from edgeloom.sources.tables import load_catalog_graph, load_graph
from edgeloom.sources.text import read_csv, read_snap_text
from edgeloom.storage import files
from edgeloom.storage.scratch import snapshot


def export_all(
    graph: Graph, folder: str, prefix: str, single_file: bool = False
) -> None:
    """Export a graph as CSV, SNAP text, SNAP binary, bulk-load files, and catalog tables in database ``prefix``."""
    spark = graph.spark
    nodes, edges = run_concurrently(
        spark, [partial(snapshot, df) for df in graph.only_tables()]
    )
    materialized_graph = Graph.of(nodes.df, edges.df, graph.directed)
    path_prefix = files.join(folder, prefix)
    exports = [
        partial(write_csv, materialized_graph, path_prefix, single_file),
        partial(save_tables, materialized_graph, prefix, folder),
        partial(
            write_snap_text, materialized_graph, f"{path_prefix}.snap", single_file
        ),
        partial(
            write_snap_binary,
            materialized_graph,
            f"{path_prefix}.snap.bin",
            single_file,
        ),
        partial(
            write_graphdb_import,
            materialized_graph,
            f"{path_prefix}_graphdb",
            single_file,
        ),
    ]
    run_concurrently(spark, exports)


def read_exports(spark: SparkSession, folder: str, prefix: str) -> dict[str, Graph]:
    """Read the :func:`export_all` outputs of a graph without attributes, keyed by format."""
    path_prefix = files.join(folder, prefix)
    return {
        "csv": read_csv(spark, path_prefix),
        "tables": load_catalog_graph(spark, prefix),
        "snap": read_snap_text(spark, f"{path_prefix}.snap"),
        "snap_binary": read_snap_binary(spark, f"{path_prefix}.snap.bin"),
        "graphdb": load_graph(spark, f"{path_prefix}_graphdb"),
    }


def generate_and_export(
    spark: SparkSession,
    kind: str,
    folder: str,
    size: int | None = None,
    randomize: bool = False,
    single_file: bool = False,
) -> str:
    """Generate a graph, optionally randomize its IDs, export it, and return its name, ``KIND[_SIZE][_random]``."""
    graph = generate(spark, kind, size)
    prefix = "_".join(
        str(part) for part in (kind, size, randomize and "random") if part
    )
    export_all(
        randomize_ids(graph) if randomize else graph, folder, prefix, single_file
    )
    return prefix
