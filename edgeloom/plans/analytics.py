"""Jobs that run graph algorithms on the follow graph."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from edgeloom.algorithms import (
    betweenness,
    communities,
    components,
    cores,
    neighbourhoods,
    partition,
    paths,
    ranking,
)
from edgeloom.algorithms.similarity import similar_nodes
from edgeloom.algorithms.two_hop import top_two_hop
from edgeloom.functions.columns import positive_or_null
from edgeloom.model import ENDS
from edgeloom.operators.nodes import distinct_ids
from edgeloom.operators.ordering import top_k_per_group
from edgeloom.operators.skew import skew_join, join_endpoints
from edgeloom.plans.dataset import (
    read_follow_tables,
    read_follow_topology,
    read_social_graph,
)
from edgeloom.session import run_concurrently
from edgeloom.storage.scratch import frees_scratch, snapshot

MAX_PLAUSIBLE_AGE = 150


@frees_scratch
def bfs_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a breadth-first search from the most followed user, returning hop counts and the BFS tree."""
    graph = read_follow_topology(spark, data_dir, directed=True)
    return paths.breadth_first_tree(graph, paths.max_in_degree_node(graph))


@frees_scratch
def weighted_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's distance from the most followed user; an arc's length is its minimum positive weight."""
    graph = read_follow_topology(
        spark, data_dir, directed=True, length=F.min(positive_or_null("weight"))
    )
    return graph.nodes.join(
        paths.shortest_distances(graph, paths.max_in_degree_node(graph)), "id", "left"
    )


@frees_scratch
def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the connected components, ignoring direction."""
    return components.connected_components(
        read_follow_topology(spark, data_dir, directed=False)
    )


@frees_scratch
def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the strongly connected components of the follow graph."""
    return components.strong_components(
        read_follow_topology(spark, data_dir, directed=True)
    )


@frees_scratch
def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by PageRank."""
    return ranking.pagerank(read_follow_topology(spark, data_dir, directed=True))


@frees_scratch
def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities with ten iterations of synchronous label propagation."""
    return communities.label_propagation(
        read_follow_topology(spark, data_dir, directed=False)
    )


@frees_scratch
def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high-modularity communities, for example to co-locate related users in storage."""
    return communities.modularity_communities(
        read_follow_topology(spark, data_dir, directed=False)
    )


@frees_scratch
def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's k-core number, which can be used to extract the dense core of the graph."""
    return cores.core_numbers(read_follow_topology(spark, data_dir, directed=False))


@frees_scratch
def partition_graph_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the users into eight balanced blocks with a small edge cut, for distributed storage."""
    return partition.balanced_partition(
        read_follow_topology(spark, data_dir, directed=False)
    )


@frees_scratch
def approx_betweenness(
    spark: SparkSession, data_dir: str, error: float = 0.05
) -> DataFrame:
    """Estimate each user's normalized betweenness centrality in the directed graph, within a standard ``error``."""
    return betweenness.estimate_betweenness(
        read_follow_topology(spark, data_dir, directed=True), error
    )


@frees_scratch
def count_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return neighbourhoods.count_triangles(
        read_follow_topology(spark, data_dir, directed=False)
    )


@frees_scratch
def approx_reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many users each user reaches within one, two and three hops."""
    return neighbourhoods.estimate_reach(
        read_follow_topology(spark, data_dir, directed=True)
    )


@frees_scratch
def approx_similar_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users whose neighbour sets have high Jaccard similarity, such as duplicate accounts."""
    return similar_nodes(read_follow_topology(spark, data_dir, directed=False))


@frees_scratch
def average_neighbour_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, compute the weighted mean age of the users they follow."""
    users, follows = read_follow_tables(spark, data_dir)
    ages = distinct_ids(
        users, value=F.min(when(col("age").between(0, MAX_PLAUSIBLE_AGE), col("age")))
    )
    weighted = follows.select(*ENDS, positive_or_null("weight").alias("weight"))
    return neighbourhoods.weighted_neighbour_mean(
        snapshot(ages).df, weighted
    ).withColumnRenamed("mean", "mean_age")


@frees_scratch
def suggest_two_hop_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five follow recommendations for each user, ranked by number of two-hop paths."""
    graph = read_follow_topology(spark, data_dir, directed=True)
    scored_graph = graph.over(graph.arcs.withColumn("score", lit(1).cast("long")))
    return top_two_hop(scored_graph, k=5).withColumnRenamed("score", "n_paths")


@frees_scratch
def top_topics_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five topics in each city, ranked by the number of residents who like them."""
    graph = read_social_graph(spark, data_dir)

    def get_valid_edges(edge_type: str, target_col: str) -> DataFrame:
        keys = [
            distinct_ids(graph.nodes[node_type]).toDF(end)
            for end, node_type in zip(ENDS, graph.resolve(edge_type))
        ]
        pairs = (
            join_endpoints(graph.edges[edge_type], *keys, "semi")
            .select(*ENDS)
            .distinct()
        )
        return snapshot(pairs.toDF("user", target_col)).df

    user_cities, likes = run_concurrently(
        spark,
        [
            partial(get_valid_edges, "livesin", "city_id"),
            partial(get_valid_edges, "likes", "slug"),
        ],
    )
    city_likes = skew_join(likes, user_cities, ["user"], keys_repeat=True)
    city_likes = city_likes.groupBy("city_id", "slug").agg(count("*").alias("n_users"))
    return top_k_per_group(
        city_likes, ["city_id"], [desc("n_users"), "slug"], 5
    ).select("city_id", "rank", "slug", "n_users")
