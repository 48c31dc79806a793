"""Schemas and readers for a dataset directory: a raw social graph, its change log, text dumps and a bundle archive."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from edgeloom.algorithms.topology import Topology, distinct_arcs
from edgeloom.functions.manifest import declared_endpoints
from edgeloom.model import ENDS, MANIFEST_FILE, POSITION, Graph
from edgeloom.operators.changes import ChangeSpec
from edgeloom.operators.edges import filter_edges_by_nodes
from edgeloom.operators.nodes import distinct_ids
from edgeloom.operators.skew import hint_merge_if_large
from edgeloom.storage import files
from edgeloom.storage.scratch import new_scratch_path, snapshot

log = logging.getLogger(__name__)

SCHEMAS = {
    "nodes_user": "id bigint, name string, age bigint, club string, attrs array<struct<name string, value string>>",
    "nodes_city": "id bigint, name string, population bigint",
    "nodes_topic": (
        "slug string, title string, tier smallint, score float, is_open boolean, opened_on date, fee decimal(9,2), "
        "icon binary, aliases array<string>, place struct<lat double, lon double>"
    ),
    "edges_follows": "source bigint, target bigint, since int, weight double, created_at timestamp_ntz",
    "edges_livesin": "source bigint, target bigint",
    "edges_likes": "liked_on date, target string, stars tinyint, source bigint, note string",
    "graph_changes": (
        "change_id bigint, op string, source bigint, target bigint, since int, weight double, name string, "
        "age bigint, club string, changed_at timestamp_ntz, logged_at timestamp_ntz"
    ),
    "dump_lines": "graph_id bigint, file_kind string, line_no bigint, line string",
    "stored_bundles": (
        "bundle_id bigint, prefix string, n_nodes bigint, n_edges bigint, directed boolean, manifest string"
    ),
    "stored_keys": "bundle_id bigint, node_type string, file_kind string, pos bigint, node_id bigint",
    "stored_indptr": "bundle_id bigint, edge_type string, pos bigint, ptr bigint",
    "stored_indices": "bundle_id bigint, edge_type string, pos bigint, target bigint, weight double",
}

SOCIAL_MANIFEST = """\
CREATE REL TABLE Follows(FROM User TO User, since INT32, weight DOUBLE, created_at TIMESTAMP);
CREATE REL TABLE LivesIn(FROM User TO City);
CREATE REL TABLE Likes(FROM User TO Topic, liked_on DATE, stars INT8, note STRING);
"""
SOCIAL_ENDPOINTS = declared_endpoints(SOCIAL_MANIFEST)

USER_CHANGES = ChangeSpec(
    "put_node",
    "drop_node",
    {"id": "source"},
    {"name": "name", "age": "age", "club": "club"},
)
FOLLOW_CHANGES = ChangeSpec(
    "put_edge",
    "drop_edge",
    {"source": "source", "target": "target"},
    {"since": "since", "weight": "weight", "created_at": "changed_at"},
)


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def output_folder(spark: SparkSession, out_dir: str | None, *names: str) -> str:
    """Return a path under ``out_dir``, defaulting to a new directory in the shared scratch location."""
    if not out_dir:
        out_dir = new_scratch_path(spark, "output")
        log.warning("No output folder was given; writing to %s", out_dir)
    return files.join(out_dir, *names)


def social_manifest_file(spark: SparkSession, data_dir: str) -> str:
    """The dataset's own ``schema.cypher`` if it has one, else a file with the standard statements."""
    path = files.join(data_dir, MANIFEST_FILE)
    if not files.exists(spark, path):
        path = files.join(new_scratch_path(spark, "manifest"), MANIFEST_FILE)
        files.write_text(spark, path, SOCIAL_MANIFEST)
    return path


def read_social_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Read all three node types and all three edge types as a directed graph."""
    nodes = {
        name: read_table(spark, data_dir, f"nodes_{name}")
        for name in ("user", "city", "topic")
    }
    edges = {
        name: read_table(spark, data_dir, f"edges_{name}") for name in SOCIAL_ENDPOINTS
    }
    return Graph(nodes, edges, SOCIAL_ENDPOINTS, directed=True)


def read_follow_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw user and follow edge tables."""
    return read_table(spark, data_dir, "nodes_user"), read_table(
        spark, data_dir, "edges_follows"
    )


def build_follow_graph(users: DataFrame, follows: DataFrame, directed: bool) -> Graph:
    return Graph({"user": users}, {"follows": follows}, SOCIAL_ENDPOINTS, directed)


def read_follow_topology(
    spark: SparkSession, data_dir: str, directed: bool, **aggregates: Column
) -> Topology:
    """Build a topology from the distinct users and the distinct directed or undirected edges between them."""
    return Topology.of(*read_follow_tables(spark, data_dir), directed, **aggregates)


def read_follow_arcs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the distinct user IDs and arcs without materializing the arcs, for jobs that read them only once."""
    users, follows = read_follow_tables(spark, data_dir)
    user_ids = snapshot(distinct_ids(users)).df
    return user_ids, distinct_arcs(user_ids, follows)


def read_exportable_graph(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = (),
    properties: Sequence[str] = (),
) -> Graph:
    """Return a graph of deduplicated users, taking the minimum of each attribute, and the follows between them."""
    users, follows = read_follow_tables(spark, data_dir)
    nodes = snapshot(distinct_ids(users, **{name: F.min(name) for name in attributes}))
    user_ids = hint_merge_if_large(nodes.df.select("id"), nodes.rows)
    return Graph.of(
        nodes.df,
        filter_edges_by_nodes(follows.select(*ENDS, *properties), user_ids),
        directed=True,
    )


def min_non_empty_club() -> Column:
    """Return an aggregate expression for the minimum non-empty ``club`` across a user's rows."""
    return F.min(when(col("club") != "", col("club")))


def rename_position_column(df: DataFrame) -> DataFrame:
    """Rename the position column to ``pos``, the name used in job results."""
    return df.withColumnRenamed(POSITION, "pos")
