"""Graph machine learning jobs. Prediction jobs reserve a holdout set so that accuracy can be evaluated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit

from edgeloom.algorithms.topology import Topology, merge_parallel_edges
from edgeloom.learning import embeddings, kronecker, labels, links, ratings
from edgeloom.model import ENDS, POSITION
from edgeloom.operators.encode import to_csr
from edgeloom.operators.nodes import distinct_ids
from edgeloom.plans.dataset import (
    build_follow_graph,
    read_follow_tables,
    read_follow_topology,
    min_non_empty_club,
    output_folder,
    read_table,
)
from edgeloom.session import literal_table
from edgeloom.sinks.bundle import write_csr
from edgeloom.sources import generators
from edgeloom.storage.scratch import frees_scratch, snapshot


@frees_scratch
def predict_club(
    spark: SparkSession, data_dir: str, held_out_every: int = 5
) -> DataFrame:
    """Predict clubs by label propagation for unlabelled users and a holdout set of labelled users."""
    users, follows = read_follow_tables(spark, data_dir)
    is_held_out = isnotnull("label") & (col("id") % held_out_every == 0)
    clubs = snapshot(
        distinct_ids(users, label=min_non_empty_club()).withColumn(
            "held_out", is_held_out
        )
    ).df
    train_labels = clubs.filter(isnotnull("label") & ~col("held_out")).select(
        "id", "label"
    )
    predictions = labels.propagate_known_labels(
        Topology.of(users, follows, directed=False), train_labels
    )
    return clubs.join(predictions, "id").select(
        "id", "held_out", "label", col("predicted").alias("predicted_club")
    )


@frees_scratch
def predict_links(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-10-01"
) -> DataFrame:
    """Predict each user's top ten new follows from the follows created before ``cutoff``."""
    users, follows = read_follow_tables(spark, data_dir)
    train_edges = follows.filter(col("created_at") < lit(cutoff).cast("timestamp_ntz"))
    return links.predict_links(Topology.of(users, train_edges, directed=True)).drop(
        "score"
    )


@frees_scratch
def predict_topic_stars(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-11-01"
) -> DataFrame:
    """Predict ratings for the user-topic pairs last rated on or after ``cutoff``, training on all other pairs."""
    likes = read_table(spark, data_dir, "edges_likes").dropna(
        subset=[*ENDS, "liked_on"]
    )
    valid_ratings = likes.filter(col("stars").between(1, 5))
    is_held_out = F.max("liked_on") >= lit(cutoff).cast("date")
    pairs = snapshot(
        merge_parallel_edges(valid_ratings, rating=avg("stars"), held_out=is_held_out)
    ).df
    return ratings.fit_ratings(pairs.filter(~col("held_out"))).predict(
        pairs.filter("held_out").drop("held_out")
    )


@frees_scratch
def learn_node_embeddings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn user embeddings, publish them as the node table of the undirected bundle, and return that table."""
    graph = read_follow_topology(spark, data_dir, directed=False)
    csr = to_csr(
        build_follow_graph(
            snapshot(embeddings.embed_nodes(graph)).df, graph.links(), directed=False
        )
    )
    nodes = write_csr(csr, output_folder(spark, out_dir)).nodes("user")
    return nodes.select("id", col(POSITION).alias("csr_index"), "degree", "embedding")


@frees_scratch
def fit_kronecker_generator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 2x2 Kronecker initiator matrix to the follow graph, and compare real and generated degree moments."""
    graph = read_follow_topology(spark, data_dir, directed=True)
    fit = kronecker.fit_kronecker(graph)
    edges = generators.kronecker_edges(
        spark, fit.levels, graph.n_arcs, weights=fit.weights
    )
    generated_moments = kronecker.degree_moments(
        Topology.of(generators.id_range(spark, 1 << fit.levels), edges, directed=True)
    )
    metrics = dict(zip(("p00", "p01", "p10", "p11"), fit.weights))
    for prefix, moments in (("real", fit.moments), ("generated", generated_moments)):
        metrics |= {
            f"{prefix}_{name}": value for name, value in moments._asdict().items()
        }
    schema = ", ".join(
        ["levels int", "n_edges bigint", *[f"{name} double" for name in metrics]]
    )
    return literal_table(spark, [(fit.levels, graph.n_arcs, *metrics.values())], schema)
