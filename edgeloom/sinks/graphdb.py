"""Export a graph as bulk-load files for a Cypher graph database."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from edgeloom.functions import manifest
from edgeloom.functions.columns import (
    first_match,
    unique_column_name,
    node_key_column,
    named,
)
from edgeloom.model import ENDS, POSITION, Graph
from edgeloom.operators.edges import classify_edge, project_edges
from edgeloom.operators.nodes import sort_nodes
from edgeloom.operators.skew import skew_join, join_endpoints
from edgeloom.session import run_concurrently
from edgeloom.sinks.parquet import write_one_file
from edgeloom.storage import files
from edgeloom.storage.publish import StagedCommit
from edgeloom.storage.scratch import snapshot

SCRIPT_FILE = "import.cypher"


def load_script(nodes: DataFrame, edges: DataFrame, single_file: bool) -> str:
    """Build the Cypher script that drops, creates and loads both tables. Run it from the output directory."""
    glob_suffix = "" if single_file else "/*.parquet"
    statements = [
        "DROP TABLE IF EXISTS edges",
        "DROP TABLE IF EXISTS nodes",
        manifest.node_definition("nodes", nodes.schema.fields),
        manifest.relationship_definition(
            "edges", "nodes", "nodes", edges.schema.fields[2:]
        ),
        *[
            f"COPY {table} FROM '{table}.parquet{glob_suffix}'"
            for table in ("nodes", "edges")
        ],
    ]
    return "".join(f"{statement};\n" for statement in statements)


def _add_row_status(nodes: DataFrame, edges: DataFrame) -> dict[str, DataFrame]:
    """Append a status column to both tables, containing ``kept`` or the row's rejection reason."""
    indexed_nodes = sort_nodes(nodes)
    first_positions = snapshot(
        indexed_nodes.groupBy(node_key_column(nodes)).agg(
            F.min(POSITION).alias("_first")
        )
    ).df
    rejection_rules = {
        "null_key": node_key_column(nodes).isNull(),
        "duplicate_key": col(POSITION) != col("_first"),
    }
    node_status = first_match(rejection_rules, otherwise="kept").alias(
        unique_column_name("status", nodes.columns)
    )
    match_cols = [
        unique_column_name(f"{endpoint}_row", edges.columns) for endpoint in ENDS
    ]
    joined_edges = join_endpoints(
        edges,
        *[
            first_positions.toDF(endpoint, match_col)
            for endpoint, match_col in zip(ENDS, match_cols)
        ],
        "left",
    )
    edge_status = classify_edge(edges, *match_cols, drop_loops=False).alias(
        unique_column_name("status", edges.columns)
    )
    return {
        "nodes": skew_join(
            indexed_nodes, first_positions, nodes.columns[:1], "left"
        ).select(*map(named, nodes.columns), node_status),
        "edges": snapshot(
            joined_edges.select(*map(named, edges.columns), edge_status)
        ).df,
    }


def write_graphdb_import(
    graph: Graph, folder: str, single_file: bool = False
) -> dict[str, DataFrame]:
    """Write ``nodes``, ``edges`` and their load script, overwriting any previous export; return the written tables.

    A bulk load fails on null keys, duplicate keys and dangling edges, so those rows are written to
    ``rejected_nodes`` and ``rejected_edges`` with their ``status``. Nodes are deduplicated by key, keeping
    the first row in index order.
    """
    spark = graph.spark
    graph.validate()
    nodes, edges = graph.only_tables()
    tables = {}
    for name, df in _add_row_status(nodes, project_edges(edges)).items():
        is_valid = col(df.columns[-1]) == "kept"
        tables[name], tables[f"rejected_{name}"] = df.filter(is_valid).drop(
            df.columns[-1]
        ), df.filter(~is_valid)
    staged_commit = StagedCommit(spark, folder, "import")

    def stage_table(name: str) -> None:
        table = tables[name]
        staged_commit.stage(
            f"{name}.parquet",
            partial(write_one_file, table) if single_file else table.write.parquet,
        )

    run_concurrently(spark, [partial(stage_table, name) for name in tables])
    script = load_script(tables["nodes"], tables["edges"], single_file)
    staged_commit.stage_text(SCRIPT_FILE, script)
    staged_commit.commit()
    return {
        name: spark.read.schema(table.schema).parquet(
            files.join(folder, f"{name}.parquet")
        )
        for name, table in tables.items()
    }
