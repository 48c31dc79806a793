"""Jobs that generate synthetic graphs scaled to the dataset and randomize node ids."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from edgeloom.functions.columns import union_all
from edgeloom.model import Graph
from edgeloom.operators.edges import directed_degrees
from edgeloom.operators.encode import to_csr
from edgeloom.operators.nodes import assign_random_ids, relabel, split_duplicates
from edgeloom.plans.dataset import read_follow_tables, output_folder, read_table
from edgeloom.sinks import all_formats
from edgeloom.sinks.bundle import write_csr
from edgeloom.sinks.catalog import save_tables
from edgeloom.sources import generators
from edgeloom.storage import files
from edgeloom.storage.publish import publish_tables
from edgeloom.storage.scratch import frees_scratch


def _publish_and_read_edges(graph: Graph, out_dir: str | None) -> DataFrame:
    return publish_tables(graph.tables(), output_folder(graph.spark, out_dir))["edges"]


def _count_follows(spark: SparkSession, data_dir: str) -> int:
    return read_table(spark, data_dir, "edges_follows").count()


@frees_scratch
def generate_complete_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a complete graph with about as many edges as there are follows, and return its edges."""
    return _publish_and_read_edges(
        generators.complete_graph(
            spark, math.isqrt(2 * _count_follows(spark, data_dir))
        ),
        out_dir,
    )


@frees_scratch
def generate_cycle_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a cycle graph with one node per follow, and return its edges."""
    return _publish_and_read_edges(
        generators.cycle_graph(spark, _count_follows(spark, data_dir)), out_dir
    )


@frees_scratch
def generate_path_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a path graph with one node per follow, and return its edges."""
    return _publish_and_read_edges(
        generators.path_graph(spark, _count_follows(spark, data_dir)), out_dir
    )


@frees_scratch
def generate_kronecker_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a skewed Kronecker multigraph for load tests, with 2^k nodes and twice as many numbered edges."""
    levels = (max(2, _count_follows(spark, data_dir)) - 1).bit_length()
    nodes = generators.id_range(spark, 1 << levels)
    edges = generators.kronecker_edges(spark, levels, 2 << levels)
    return _publish_and_read_edges(Graph.of(nodes, edges, directed=True), out_dir)


@frees_scratch
def generate_and_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a cycle graph with one node per user and randomized ids in all five formats.

    Return statistics for each format, computed from the exported files.
    """
    folder = output_folder(spark, out_dir)
    n_nodes = max(3, read_table(spark, data_dir, "nodes_user").count())
    prefix = all_formats.generate_and_export(
        spark, "cycle", folder, n_nodes, randomize=True
    )
    degree = col("out_degree") + col("in_degree")
    return union_all(
        directed_degrees(*graph.only_tables()).agg(
            lit(format_name).alias("format"),
            lit(prefix).alias("prefix"),
            count("*").alias("n_nodes"),
            F.sum("out_degree").alias("n_edges"),
            F.min(degree).alias("min_degree"),
            F.max(degree).alias("max_degree"),
            F.sum("id").alias("id_sum"),
        )
        for format_name, graph in all_formats.read_exports(
            spark, folder, prefix
        ).items()
    )


@frees_scratch
def randomize_node_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the follow graph with random ids, and return each user's old id, new id and degrees after relabelling.

    Users are deduplicated by id: the first row in attribute order goes to ``nodes``, the rest to ``repeated_nodes``.
    """
    users, follows = read_follow_tables(spark, data_dir)
    id_mapping = assign_random_ids(users)
    relabelled_users, edges = relabel(
        Graph.of(users, follows, directed=True), {"nodes": id_mapping}
    ).only_tables()
    nodes, duplicates = split_duplicates(relabelled_users)
    tables = publish_tables(
        {"nodes": nodes, "edges": edges, "repeated_nodes": duplicates},
        output_folder(spark, out_dir),
    )
    degrees = directed_degrees(tables["nodes"], tables["edges"]).withColumnRenamed(
        "id", "new_id"
    )
    return id_mapping.join(degrees, "new_id").select(
        "id", "new_id", "out_degree", "in_degree"
    )


@frees_scratch
def generate_scramble_convert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = "scrambled_path",
) -> DataFrame:
    """Run generation, id randomization and CSR conversion end to end on a path graph with one node per user.

    Return a summary of each node's CSR slice, which must contain its neighbours on the path.
    """
    folder = output_folder(spark, out_dir)
    path_graph = generators.path_graph(
        spark, read_table(spark, data_dir, "nodes_user").count()
    )
    id_mapping = assign_random_ids(path_graph.nodes["nodes"])
    tables = save_tables(relabel(path_graph, {"nodes": id_mapping}), database, folder)
    bundle = write_csr(
        to_csr(Graph.of(tables["nodes"], tables["edges"])), files.join(folder, "bundle")
    )

    nodes = (
        bundle.mapping("nodes")
        .toDF("csr_index", "new_id")
        .join(id_mapping.toDF("path_id", "new_id"), "new_id")
    )
    slices = (
        bundle.entries("edges")
        .join(
            nodes.select("csr_index", "path_id").toDF("csr_target", "neighbour"),
            "csr_target",
        )
        .groupBy("csr_source")
        .agg(count("*"), F.min("neighbour"), F.max("neighbour"))
        .toDF("csr_index", "degree", "low_neighbour", "high_neighbour")
    )
    return (
        nodes.join(slices, "csr_index", "left")
        .fillna(0, ["degree"])
        .select("path_id", "new_id", *slices.columns)
    )
