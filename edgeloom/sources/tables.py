"""Load a property graph from a directory of Parquet tables or from a catalog database."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from edgeloom.functions.columns import quote_identifier
from edgeloom.functions.manifest import declared_endpoints
from edgeloom.model import Graph, tables_by_type
from edgeloom.session import run_concurrently
from edgeloom.storage import files

EndpointSource = dict[str, tuple[str, str]] | str | None


class Database(NamedTuple):
    """A catalog database name, wrapped to distinguish it from a directory path passed as a plain string."""

    name: str


def read_endpoints(
    spark: SparkSession, manifest_path: str | None
) -> dict[str, tuple[str, str]]:
    """The endpoints that a ``schema.cypher`` file declares. A missing file declares none."""
    if manifest_path is None or not files.exists(spark, manifest_path):
        return {}
    return declared_endpoints(files.read_text(spark, manifest_path))


def _load_graph(
    spark: SparkSession,
    readers: dict[str, Callable[[], DataFrame]],
    endpoints: EndpointSource,
) -> Graph:
    table_names = tables_by_type(sorted(readers))
    tables = dict(
        zip(
            table_names,
            run_concurrently(spark, [readers[name] for name in table_names.values()]),
        )
    )

    def filter_by_kind(table_kind: str) -> dict[str, DataFrame]:
        return {
            name: table for (kind, name), table in tables.items() if kind == table_kind
        }

    resolved_endpoints = (
        endpoints if isinstance(endpoints, dict) else read_endpoints(spark, endpoints)
    )
    return Graph(
        filter_by_kind("nodes"),
        filter_by_kind("edges"),
        resolved_endpoints,
        stored_as=table_names,
    )


def load_graph(
    spark: SparkSession, folder: str, endpoints: EndpointSource = None
) -> Graph:
    """Load a graph from the Parquet tables in ``folder`` whose names start with ``nodes`` or ``edges``.

    A table is a file or directory named ``NAME.parquet``, or a directory named ``NAME``. ``endpoints`` is a
    dictionary or the path to a manifest.
    """
    paths = {
        entry.name.removesuffix(".parquet"): entry.path
        for entry in files.list_dir(spark, folder)
    }
    readers = {
        name: partial(spark.read.parquet, path)
        for name, path in paths.items()
        if "." not in name
    }
    return _load_graph(spark, readers, endpoints)


def load_catalog_graph(
    spark: SparkSession, database: str, endpoints: EndpointSource = None
) -> Graph:
    """Load a graph from the catalog tables in ``database`` whose names start with ``nodes`` or ``edges``."""
    readers = {
        name: partial(read_catalog_table, spark, database, name)
        for name in list_catalog_tables(spark, database)
    }
    return _load_graph(spark, readers, endpoints)


def list_catalog_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted names of the permanent tables and views in a database."""
    rows = spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").collect()
    return sorted(row.tableName for row in rows if not row.isTemporary)


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(f"{quote_identifier(database)}.{quote_identifier(name)}")
