"""Jobs that import, validate and convert text dumps of multiple graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from edgeloom.model import CSR_ENDS, ENDS
from edgeloom.operators.collection import convert_collection
from edgeloom.operators.edges import mentions
from edgeloom.plans.dataset import output_folder, read_table
from edgeloom.sources.dumps import (
    compare_snap_headers,
    parse_csv_lines,
    parse_snap_lines,
)
from edgeloom.storage.publish import publish_tables
from edgeloom.storage.scratch import frees_scratch, snapshot


def _snap_edges(records: DataFrame) -> DataFrame:
    return records.filter(col("status") == "ok").select("graph_id", *ENDS)


def _csv_tables(records: DataFrame) -> dict[str, DataFrame]:
    valid_records = records.filter(col("status") == "ok")
    nodes, edges = (
        valid_records.filter(col("file_kind") == kind)
        for kind in ("nodes_csv", "edges_csv")
    )
    return {
        "nodes": nodes.select("graph_id", col("first_id").alias("id"), "club"),
        "edges": edges.select("graph_id", col("first_id").alias("source"), "target"),
    }


@frees_scratch
def import_snap_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the SNAP dumps into ``edges`` and ``quarantine`` tables and return each record with its status."""
    records = snapshot(parse_snap_lines(read_table(spark, data_dir, "dump_lines"))).df
    quarantine = records.filter(col("status") != "ok").drop(*ENDS)
    publish_tables(
        {"edges": _snap_edges(records), "quarantine": quarantine},
        output_folder(spark, out_dir),
    )
    return records.drop("line")


@frees_scratch
def check_snap_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect truncated or mislabelled SNAP dumps by comparing header counts with actual counts."""
    return compare_snap_headers(read_table(spark, data_dir, "dump_lines"))


@frees_scratch
def import_csv_graphs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the CSV dumps into ``nodes``, ``edges`` and ``quarantine``, and return each record with its status."""
    records = snapshot(parse_csv_lines(read_table(spark, data_dir, "dump_lines"))).df
    quarantine = records.filter(col("status") != "ok").drop(
        "first_id", "target", "club"
    )
    publish_tables(
        {**_csv_tables(records), "quarantine": quarantine},
        output_folder(spark, out_dir),
    )
    return records.drop("line")


@frees_scratch
def convert_snap_dumps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert each SNAP dump to CSR, deriving nodes from edge endpoints, and summarize each node's adjacency slice."""
    lines = read_table(spark, data_dir, "dump_lines").filter(col("file_kind") == "snap")
    edges = snapshot(_snap_edges(parse_snap_lines(lines))).df
    nodes = (
        mentions(edges, "graph_id")
        .select("graph_id", col("id").alias("original_node_id"))
        .distinct()
    )
    graphs = convert_collection(nodes, edges, "graph_id")
    publish_tables(
        graphs.tables(lines, mapping=graphs.mapping()), output_folder(spark, out_dir)
    )
    return graphs.slices.select(
        "graph_id", "csr_index", "original_node_id", "degree", "ptr_start", "target_sum"
    )


@frees_scratch
def convert_csv_dumps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert each pair of node and edge CSV dumps to undirected CSR and return the entries with their original IDs."""
    lines = read_table(spark, data_dir, "dump_lines").filter(
        col("file_kind").isin("nodes_csv", "edges_csv")
    )
    nodes, edges = _csv_tables(
        snapshot(parse_csv_lines(lines).drop("line")).df
    ).values()
    graphs = convert_collection(
        nodes.withColumnRenamed("id", "original_node_id"), edges, "graph_id"
    )
    indexed_nodes = graphs.nodes.select(
        "graph_id", "csr_index", col("original_node_id").alias("id"), "club"
    )
    publish_tables(
        graphs.tables(lines, nodes=indexed_nodes, mapping=graphs.mapping()),
        output_folder(spark, out_dir),
    )
    return graphs.keyed_entries().select("graph_id", "pos", *CSR_ENDS, *ENDS)
