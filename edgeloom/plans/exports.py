"""Jobs that export the follow graph for other tools and import it from a SNAP binary file."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    struct,
)

from edgeloom.functions.columns import named, union_all
from edgeloom.model import ENDS, Graph
from edgeloom.operators.edges import directed_degrees
from edgeloom.operators.nodes import project_attributes, widen_attributes
from edgeloom.plans.dataset import (
    read_exportable_graph,
    read_follow_tables,
    output_folder,
    read_table,
)
from edgeloom.session import run_concurrently
from edgeloom.sinks.catalog import save_tables
from edgeloom.sinks.graphdb import write_graphdb_import
from edgeloom.sinks.snap_binary import set_aside_oversized, write_snap_binary
from edgeloom.sinks.text import HEADER_PART_FILE, write_csv, write_snap_text
from edgeloom.sources.snap_binary import list_records, read_snap_binary
from edgeloom.sources.text import read_csv_records
from edgeloom.storage import files
from edgeloom.storage.publish import publish_table, publish_tables
from edgeloom.storage.scratch import frees_scratch


def _read_graph_with_clubs(spark: SparkSession, data_dir: str) -> Graph:
    nodes, edges = read_exportable_graph(spark, data_dir, ["club"]).only_tables()
    return Graph.of(project_attributes(nodes, {"club": ""}), edges, directed=True)


@frees_scratch
def export_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``social_nodes.csv`` and ``social_edges.csv``, and return the records read back from them."""
    prefix = output_folder(spark, out_dir, "social")
    write_csv(_read_graph_with_clubs(spark, data_dir), prefix)
    nodes = read_csv_records(spark, f"{prefix}_nodes.csv", "id,club", may_quote=True)
    edges = read_csv_records(
        spark, f"{prefix}_edges.csv", "source,target", may_quote=False
    )
    return nodes.selectExpr("'nodes' AS file_kind", "record").union(
        edges.selectExpr("'edges'", "record")
    )


@frees_scratch
def export_snap_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the edge list ``social.snap``, and return its lines with the two header lines numbered."""
    path = output_folder(spark, out_dir, "social.snap")
    write_snap_text(read_exportable_graph(spark, data_dir), path)
    header = spark.read.text(files.join(path, HEADER_PART_FILE), wholetext=True)
    header_lines = header.select(posexplode(regexp_extract_all("value", lit(".+"), 0)))
    edge_lines = spark.read.text(path, pathGlobFilter="part-*").toDF("line")
    return union_all(
        [
            header_lines.select(col("pos") + 1, "col").toDF("header_no", "line"),
            edge_lines,
        ]
    )


def _export_binary(graph: Graph, out_dir: str | None) -> DataFrame:
    spark = graph.spark
    folder = output_folder(spark, out_dir)
    path = files.join(folder, "social.snap.bin")
    valid_graph, quarantine_tables = set_aside_oversized(graph)
    write_tasks = [
        partial(write_snap_binary, valid_graph, path),
        partial(publish_tables, quarantine_tables, folder),
    ]
    layouts, _ = run_concurrently(spark, write_tasks)
    return list_records(spark, path, layouts).select(
        "byte_offset", "section", lower(F.hex("bytes")).alias("hex")
    )


@frees_scratch
def export_snap_binary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``social.snap.bin`` without attributes, quarantine ids outside uint32, and return the file's records."""
    return _export_binary(read_exportable_graph(spark, data_dir), out_dir)


@frees_scratch
def export_snap_binary_attributes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``social.snap.bin`` with the age, club, since and weight attributes, and return the file's records."""
    return _export_binary(
        read_exportable_graph(spark, data_dir, ["age", "club"], ["since", "weight"]),
        out_dir,
    )


@frees_scratch
def import_snap_binary(
    spark: SparkSession, path: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the binary file at ``path`` into the ``nodes`` and ``edges`` tables, and return their records."""
    published = publish_tables(
        read_snap_binary(spark, path).tables(), output_folder(spark, out_dir)
    )
    nodes = published["nodes"].select(
        lit("node").alias("kind"), "record_no", col("id").alias("first_id")
    )
    edges = (
        published["edges"]
        .withColumnRenamed("source", "first_id")
        .withColumn("kind", lit("edge"))
    )
    return union_all([nodes, edges])


@frees_scratch
def export_graph_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = "social_export",
) -> DataFrame:
    """Save ``nodes`` and ``edges`` as catalog tables, and return node and edge counts per club."""
    tables = save_tables(
        _read_graph_with_clubs(spark, data_dir), database, output_folder(spark, out_dir)
    )
    nodes = tables["nodes"].join(
        directed_degrees(tables["nodes"], tables["edges"]), "id"
    )
    return nodes.groupBy("club").agg(
        count("*").alias("n_nodes"),
        F.sum("out_degree").alias("n_out_edges"),
        F.sum("in_degree").alias("n_in_edges"),
    )


@frees_scratch
def export_graphdb_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write bulk-load files from the raw tables, and return loaded and rejected row counts by table and status."""
    users, follows = read_follow_tables(spark, data_dir)
    graph = Graph.of(
        project_attributes(users, {"club": ""}), follows.select(*ENDS), directed=True
    )
    tables = write_graphdb_import(graph, output_folder(spark, out_dir))
    statuses = union_all(
        table.select(
            lit(name.removeprefix("rejected_")).alias("table_name"),
            "status" if name.startswith("rejected_") else lit("loaded").alias("status"),
        )
        for name, table in tables.items()
    )
    return statuses.groupBy("table_name", "status").agg(count("*").alias("n_rows"))


@frees_scratch
def widen_node_attributes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish free-form user attributes pivoted to columns, with "0" for missing values, and return them unpivoted."""
    wide, columns = widen_attributes(
        read_table(spark, data_dir, "nodes_user").select("id", "attrs"), "attrs", "0"
    )
    published = publish_table(wide, output_folder(spark, out_dir), "user_attributes")
    cell_type = "struct<column_no int, name string, value string>"
    cells = [
        struct(lit(i), lit(name), named(columns[name])).cast(cell_type)
        for i, name in enumerate(columns)
    ]
    return published.select("id", inline(array(*cells).cast(f"array<{cell_type}>")))
