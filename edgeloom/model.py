"""The property graph model and its table naming conventions."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

POSITION = "_pos"
ENDS = ("source", "target")
CSR_ENDS = ("csr_source", "csr_target")
WORKING_COLUMNS = (
    "_band",
    "_cell",
    "_end",
    "_file",
    "_first",
    "_lane",
    "_length",
    "_origin",
    "_slot",
    "_start",
)
RESERVED_COLUMNS = {POSITION, *CSR_ENDS, *WORKING_COLUMNS}

DEFAULT_PREFIX = "csr_graph"
MANIFEST_FILE = "schema.cypher"


class Endpoints(NamedTuple):
    """An edge type's source and target node types, and whether they are a fallback rather than declared."""

    from_type: str
    to_type: str
    fell_back: bool = False


@dataclass(frozen=True)
class Graph:
    """Node and edge tables keyed by type name.

    A node table's key is its first column. An edge table has ``source`` and ``target`` columns in any
    position; its other columns are properties. ``endpoints`` maps an edge type to its two node types.
    ``stored_as`` maps each (kind, type) pair to the name of the table it was loaded from.
    """

    nodes: dict[str, DataFrame]
    edges: dict[str, DataFrame]
    endpoints: dict[str, tuple[str, str]] = field(default_factory=dict)
    directed: bool = False
    stored_as: dict[tuple[str, str], str] = field(default_factory=dict)

    @classmethod
    def of(cls, nodes: DataFrame, edges: DataFrame, directed: bool = False) -> Graph:
        """Create a graph from one node table and one edge table."""
        return cls(
            {"nodes": nodes}, {"edges": edges}, {"edges": ("nodes", "nodes")}, directed
        )

    @property
    def spark(self) -> SparkSession:
        return [*self.nodes.values(), *self.edges.values()][0].sparkSession

    def only_tables(self) -> tuple[DataFrame, DataFrame]:
        """Return the node and edge tables of a graph that has exactly one of each."""
        if len(self.nodes) != 1 or len(self.edges) != 1:
            raise ValueError(
                "This needs one node table and one edge table; narrow the graph with select_tables"
            )
        return *self.nodes.values(), *self.edges.values()

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables keyed by their stored names."""
        return {
            table_name(kind, name, self.stored_as): table
            for kind, tables in (("nodes", self.nodes), ("edges", self.edges))
            for name, table in tables.items()
        }

    def resolve(self, edge_type: str) -> Endpoints:
        """Resolve an edge type's source and target node types, ignoring case.

        If either is undeclared or has no table, both endpoints fall back to the first node table by name.
        """
        declared_types = {
            name.lower(): types for name, types in self.endpoints.items()
        }.get(edge_type.lower(), ())
        node_types = {name.lower(): name for name in self.nodes}
        resolved_types = [
            node_types[name.lower()]
            for name in declared_types
            if name.lower() in node_types
        ]
        if len(resolved_types) == 2:
            return Endpoints(*resolved_types)
        fallback_type = min(
            self.nodes, key=lambda name: table_name("nodes", name, self.stored_as)
        )
        log.warning(
            "Edge type %s has no usable endpoints; both ends fall back to %s",
            edge_type,
            fallback_type,
        )
        return Endpoints(fallback_type, fallback_type, fell_back=True)

    def validate(self) -> None:
        """Raise ``ValueError`` if the tables can't be converted."""
        if not self.edges:
            raise ValueError(
                "The graph has no edge table; their names start with 'edges'"
            )
        if not self.nodes:
            raise ValueError(
                "The graph has no node table; their names start with 'nodes'"
            )
        for name, edges in self.edges.items():
            if missing := sorted(set(ENDS) - set(edges.columns)):
                raise ValueError(f"Edge type {name} lacks the columns {missing}")
        for name, table in self.tables().items():
            if conflicts := sorted(
                RESERVED_COLUMNS & {column.lower() for column in table.columns}
            ):
                raise ValueError(
                    f"Table {name} uses the reserved column names {conflicts}"
                )


def type_name(kind: str, table: str) -> str:
    """Return a table's type name by stripping the kind prefix, if any: ``nodes_user`` becomes ``user``."""
    return table.removeprefix(f"{kind}_")


def table_name(kind: str, name: str, stored_as: Mapping[tuple[str, str], str]) -> str:
    """Return a type's stored table name, falling back to the default name. ``kind`` is ``nodes`` or ``edges``."""
    return stored_as.get((kind, name), name if name == kind else f"{kind}_{name}")


def tables_by_type(tables: Iterable[str]) -> dict[tuple[str, str], str]:
    """Return the node and edge table names in ``tables``, keyed by (kind, type)."""
    table_names: dict[tuple[str, str], str] = {}
    for kind, table in (
        (kind, table)
        for table in tables
        for kind in ("nodes", "edges")
        if table.startswith(kind)
    ):
        if (
            existing := table_names.setdefault((kind, type_name(kind, table)), table)
        ) != table:
            raise ValueError(
                f"The tables {existing} and {table} would both hold the type {type_name(kind, table)}"
            )
    return table_names


def select_tables(
    graph: Graph, node_table: str | None = None, edge_table: str | None = None
) -> Graph:
    """Keep only the named node table, edge table or both. The other tables are never scanned."""

    def filter_tables(
        kind: str, tables: dict[str, DataFrame], requested: str | None
    ) -> dict[str, DataFrame]:
        selected = {
            name: tables[name]
            for name in tables
            if requested in (None, table_name(kind, name, graph.stored_as))
        }
        if requested is not None and not selected:
            raise ValueError(f"The graph has no table {requested}")
        return selected

    return replace(
        graph,
        nodes=filter_tables("nodes", graph.nodes, node_table),
        edges=filter_tables("edges", graph.edges, edge_table),
    )
