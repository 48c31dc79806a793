"""Jobs that publish a graph in a different layout: simplified, partitioned, reindexed, transposed or projected."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, isnotnull, lit, to_date, trunc

from edgeloom.algorithms import forest
from edgeloom.algorithms.components import largest_component
from edgeloom.algorithms.topology import (
    Topology,
    rename_for_endpoint,
    merge_parallel_edges,
)
from edgeloom.functions.columns import finite_or_null, positive_or_null, union_all
from edgeloom.model import ENDS, Graph
from edgeloom.operators import reshape
from edgeloom.operators.collection import convert_collection
from edgeloom.operators.edges import drop_self_loops, canonicalize_endpoints
from edgeloom.operators.encode import number_entries, to_csr
from edgeloom.operators.nodes import distinct_ids
from edgeloom.operators.ordering import sort_by_position, number_rows
from edgeloom.operators.skew import skew_join, join_endpoints
from edgeloom.plans.dataset import (
    read_follow_arcs,
    build_follow_graph,
    read_follow_tables,
    read_follow_topology,
    min_non_empty_club,
    output_folder,
    read_table,
    rename_position_column,
)
from edgeloom.session import run_concurrently
from edgeloom.sinks.arrays import add_reverse_arrays, write_shards
from edgeloom.sinks.bundle import write_csr
from edgeloom.storage.publish import publish_table, publish_tables
from edgeloom.storage.scratch import frees_scratch, snapshot


@frees_scratch
def convert_simple_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish an undirected bundle with users deduplicated and parallel edges merged, and return its entries."""
    users, follows = read_follow_tables(spark, data_dir)
    links = merge_parallel_edges(
        canonicalize_endpoints(drop_self_loops(follows)),
        n_rows=count("*"),
        since=F.min("since"),
        weight=F.max(finite_or_null("weight")),
    )
    csr = to_csr(
        build_follow_graph(distinct_ids(users), snapshot(links).df, directed=False)
    )
    return rename_position_column(
        write_csr(csr, output_folder(spark, out_dir)).entries("follows")
    )


@frees_scratch
def convert_largest_component(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reindex and publish the largest connected component, and return a summary of each node's CSR slice."""
    graph = read_follow_topology(spark, data_dir, directed=False)
    csr = to_csr(
        build_follow_graph(
            snapshot(largest_component(graph)).df, graph.links(), directed=False
        )
    )
    return write_csr(csr, output_folder(spark, out_dir)).slices("follows")


@frees_scratch
def minimum_spanning_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the minimum spanning forest as an undirected bundle, and return its edges."""
    users, follows = read_follow_tables(spark, data_dir)
    graph = Topology.of(
        users,
        follows.filter(isnotnull(positive_or_null("weight"))),
        False,
        weight=F.min("weight"),
    )
    msf_edges = snapshot(forest.minimum_spanning_forest(graph.links())).df
    write_csr(
        to_csr(build_follow_graph(graph.nodes, msf_edges.drop("component"), False)),
        output_folder(spark, out_dir),
    )
    return msf_edges


@frees_scratch
def convert_club_subgraphs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the undirected subgraph induced by each club, and return a summary of each node's CSR slice."""
    users, follows = read_follow_tables(spark, data_dir)
    members = snapshot(distinct_ids(users, club=min_non_empty_club()).dropna()).df
    edges = canonicalize_endpoints(drop_self_loops(follows.select(*ENDS)))
    joined = join_endpoints(
        edges,
        rename_for_endpoint(members, "source"),
        rename_for_endpoint(members, "target"),
    )
    club_edges = (
        joined.filter("source_club = target_club")
        .select(col("source_club").alias("club"), *ENDS)
        .distinct()
    )
    subgraphs = convert_collection(
        members.withColumnRenamed("id", "original_node_id"),
        snapshot(club_edges).df,
        "club",
    )
    publish_tables(
        subgraphs.tables(mapping=subgraphs.mapping()), output_folder(spark, out_dir)
    )
    slices = subgraphs.slices.withColumnRenamed("original_node_id", "id")
    return slices.select("club", "csr_index", "id", "degree", "ptr_start", "target_sum")


@frees_scratch
def convert_quarterly_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a cumulative directed snapshot per quarter with a shared node mapping, and return the row pointers."""
    csr = to_csr(
        build_follow_graph(*read_follow_tables(spark, data_dir), directed=True)
    )
    n_nodes = csr.source_count("follows")
    quarter = trunc(to_date("created_at"), "quarter")
    snapshots = reshape.cumulative_snapshots(
        csr.entries("follows"), n_nodes, quarter, "quarter_start"
    )
    mapping = sort_by_position(csr.mapping("user"), "csr_index", n_nodes)
    publish_tables(
        {"mapping": mapping, **snapshots.tables()}, output_folder(spark, out_dir)
    )
    return snapshots.slices.select("quarter_start", "csr_index", "degree", "ptr_start")


@frees_scratch
def build_reverse_adjacency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the directed bundle, add its transposed arrays for follower lookups, and return their entries."""
    csr = to_csr(
        build_follow_graph(*read_follow_tables(spark, data_dir), directed=True)
    )
    bundle = add_reverse_arrays(
        write_csr(csr, output_folder(spark, out_dir)), "follows"
    )
    entries = rename_position_column(bundle.reverse_entries("follows"))
    return entries.select("pos", "csr_target", "csr_source", "forward_pos", "ptr_start")


@frees_scratch
def reorder_nodes_by_degree(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish an undirected bundle in descending degree order, and return each user's old and new index and slice."""
    graph = read_follow_topology(spark, data_dir, directed=False)
    users = number_rows(graph.degrees(), ["id"], "old_index").df
    degree_order = {"user": [desc("degree"), asc("id")]}
    csr = to_csr(
        build_follow_graph(users, graph.links(), directed=False),
        node_orders=degree_order,
    )
    slices = write_csr(csr, output_folder(spark, out_dir)).slices("follows")
    renamed = slices.withColumnsRenamed(
        {"csr_index": "new_index", "original_node_id": "id"}
    )
    return renamed.join(users.drop("degree"), "id").select(
        *users.columns, "new_index", "ptr_start", "target_sum"
    )


@frees_scratch
def compare_node_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the gap-encoded size of the undirected index array with users ordered by id and by descending degree."""
    graph = read_follow_topology(spark, data_dir, directed=False)
    follow_graph = build_follow_graph(
        snapshot(graph.degrees()).df, graph.links(), directed=False
    )

    def compute_gap_stats(name: str, order: list[Column]) -> DataFrame:
        entries = number_entries(
            to_csr(follow_graph, node_orders={"user": order}).entries("follows")
        )
        return reshape.gap_statistics(entries).select(
            lit(name).alias("node_order"), "*"
        )

    orders = {"id": [asc("id")], "degree": [desc("degree"), asc("id")]}
    return union_all(
        run_concurrently(
            spark, [partial(compute_gap_stats, *item) for item in orders.items()]
        )
    )


@frees_scratch
def shard_bundle_by_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, shards: int = 64
) -> DataFrame:
    """Split the undirected adjacency array into equal-sized shards for parallel reads, and return the shard index."""
    entries = (
        to_csr(build_follow_graph(*read_follow_tables(spark, data_dir), directed=False))
        .edges["follows"]
        .entries()
    )
    return write_shards(
        number_entries(entries.df), entries.rows, shards, output_folder(spark, out_dir)
    )


@frees_scratch
def contract_to_city_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Contract user nodes by home city, and publish the weighted city-to-city follow edges."""
    cities = distinct_ids(read_table(spark, data_dir, "nodes_city")).toDF("target")
    valid_residences = skew_join(
        read_table(spark, data_dir, "edges_livesin"), cities, ["target"], "semi"
    )
    homes = snapshot(
        distinct_ids(valid_residences.select(*ENDS), home=F.min("target"))
    ).df
    _, arcs = read_follow_arcs(spark, data_dir)
    published = publish_table(
        reshape.contract_nodes(arcs, homes),
        output_folder(spark, out_dir),
        "edges_city_follows",
    )
    return published.withColumnsRenamed(
        {"source": "from_city", "target": "to_city", "n_sources": "n_followers"}
    )


@frees_scratch
def project_bipartite_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the undirected bundle of parts that co-occur in an order, and return its weighted entries."""
    parts = read_table(spark, data_dir, "part")
    line_items = (
        read_table(spark, data_dir, "lineitem")
        .select("l_orderkey", "l_partkey")
        .toDF("group", "member")
    )
    valid_items = skew_join(
        line_items, parts.select(col("p_partkey").alias("member")), ["member"], "semi"
    )
    links = snapshot(
        reshape.project_bipartite(valid_items).withColumnRenamed("n_groups", "n_orders")
    ).df
    graph = Graph(
        {"part": parts}, {"ordered_with": links}, {"ordered_with": ("part", "part")}
    )
    return rename_position_column(
        write_csr(to_csr(graph), output_folder(spark, out_dir)).entries("ordered_with")
    )
