"""Save graphs as catalog tables that can be queried with SQL."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from edgeloom.functions.columns import quote_identifier
from edgeloom.functions.manifest import string_literal
from edgeloom.model import DEFAULT_PREFIX, Graph
from edgeloom.operators.encode import CsrGraph
from edgeloom.session import run_concurrently
from edgeloom.sources.bundle import Bundle, bundle_table
from edgeloom.sources.tables import list_catalog_tables, read_catalog_table
from edgeloom.storage import files


def ensure_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create the database if it does not exist, with its location under ``folder``."""
    location = files.join(*files.split(spark, folder), f"{database}.db")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {string_literal(location)}"
    )


def register_tables(
    spark: SparkSession,
    database: str,
    paths: dict[str, str],
    supersedes: Callable[[str], object] = lambda name: False,
) -> dict[str, DataFrame]:
    """Register Parquet paths as external tables, first dropping tables that share a name or match ``supersedes``.

    Dropping an external table preserves its files. Dropping a managed table would delete its data, so
    a conflict with one raises ``ValueError`` before any changes are made.
    """
    target_names = {name.lower() for name in paths}
    tables_to_drop = [
        name
        for name in list_catalog_tables(spark, database)
        if name.lower() in target_names or supersedes(name)
    ]
    qualified_names = {
        name: f"{quote_identifier(database)}.{quote_identifier(name)}"
        for name in [*tables_to_drop, *paths]
    }
    if non_external := [
        name
        for name in tables_to_drop
        if spark.catalog.getTable(qualified_names[name]).tableType != "EXTERNAL"
    ]:
        raise ValueError(
            f"{database} holds the managed tables or views {non_external}; drop or rename them first"
        )
    for name in tables_to_drop:
        spark.sql(f"DROP TABLE {qualified_names[name]}")
    create_actions = [
        partial(spark.catalog.createTable, qualified_names[name], path, "parquet")
        for name, path in paths.items()
    ]
    run_concurrently(spark, create_actions)
    return {name: read_catalog_table(spark, database, name) for name in paths}


def save_tables(
    graph: Graph | CsrGraph | Bundle,
    database: str,
    folder: str,
    prefix: str = DEFAULT_PREFIX,
) -> dict[str, DataFrame]:
    """Save a graph's tables to a database, replacing those from a previous run, and return them.

    Files are written to a new directory under ``folder``, and the catalog is updated only after all writes finish.
    Tables of a CSR graph or bundle are named ``PREFIX_TABLE`` and record their row order in the ``_pos`` column.
    """
    spark = graph.spark
    is_csr = not isinstance(graph, Graph)
    if is_csr:
        builders = {
            f"{prefix}_{name}": build for name, build in graph.table_builders().items()
        }
    else:
        builders = {name: lambda df=df: df for name, df in graph.tables().items()}
    location = files.join(*files.split(spark, folder), files.unique_name(database))
    paths = {name: files.join(location, name) for name in builders}
    run_concurrently(
        spark,
        [
            lambda name=name: builders[name]().write.parquet(paths[name])
            for name in builders
        ],
    )
    ensure_database(spark, database, folder)
    return register_tables(
        spark,
        database,
        paths,
        lambda name: is_csr and bundle_table(prefix.lower(), f"{name.lower()}.parquet"),
    )
