"""Convert, verify, generate and analyse graphs in compressed sparse row form with PySpark."""

from edgeloom.model import Graph, select_tables
from edgeloom.operators.encode import CsrGraph, to_csr
from edgeloom.operators.nodes import randomize_ids
from edgeloom.session import build_session
from edgeloom.sinks.all_formats import generate_and_export
from edgeloom.sinks.bundle import convert, write_csr
from edgeloom.sinks.catalog import save_tables
from edgeloom.sinks.graphdb import write_graphdb_import
from edgeloom.sinks.snap_binary import write_snap_binary
from edgeloom.sinks.text import write_csv, write_snap_text
from edgeloom.sources.bundle import (
    Bundle,
    first_violations,
    from_csr,
    read_csr,
    scan,
    verify_arrays,
    verify_offsets,
)
from edgeloom.sources.generators import generate
from edgeloom.sources.snap_binary import read_snap_binary
from edgeloom.sources.tables import Database, load_catalog_graph, load_graph
from edgeloom.sources.text import read_csv, read_snap_text
from edgeloom.storage.scratch import scratch_scope

__all__ = [
    "Bundle",
    "CsrGraph",
    "Database",
    "Graph",
    "build_session",
    "convert",
    "first_violations",
    "from_csr",
    "generate",
    "generate_and_export",
    "load_catalog_graph",
    "load_graph",
    "randomize_ids",
    "read_csr",
    "read_csv",
    "read_snap_binary",
    "read_snap_text",
    "save_tables",
    "scan",
    "scratch_scope",
    "select_tables",
    "to_csr",
    "verify_arrays",
    "verify_offsets",
    "write_csr",
    "write_csv",
    "write_graphdb_import",
    "write_snap_binary",
    "write_snap_text",
]
