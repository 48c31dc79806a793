"""Link prediction: rank the most likely new outgoing arcs for each node."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, when

from edgeloom.algorithms.neighbourhoods import count_triangles
from edgeloom.algorithms.topology import Topology
from edgeloom.algorithms.two_hop import top_two_hop
from edgeloom.storage.scratch import snapshot

# Smoothing prior: a node's own closure rate outweighs the global mean once it has more wedges than this.
PRIOR_WEDGES = 10


@dataclass(frozen=True)
class LinkModel:
    """Observed rates of three common link formation mechanisms: reciprocity, triadic closure and popularity.

    :param reciprocity: the fraction of arcs that are reciprocated.
    :param closure: ``id`` and ``rate``, the smoothed fraction of a node's neighbour pairs that are linked.
    :param popularity: ``candidate`` and ``score``, the fraction of all nodes with an arc to the candidate.
    """

    reciprocity: float
    closure: DataFrame
    popularity: DataFrame


def fit_link_model(graph: Topology, undirected: Topology) -> LinkModel:
    """Estimate the rates from the observed arcs. ``undirected`` is the undirected version of ``graph``."""
    triangles = snapshot(
        count_triangles(undirected),
        mean=avg(when(col("degree") > 1, col("clustering"))),
    )
    wedges = col("degree") * ((col("degree") - 1) / 2)
    closure_rate = (
        col("triangles") + PRIOR_WEDGES * (triangles.stats["mean"] or 0.0)
    ) / (wedges + PRIOR_WEDGES)
    popularity = graph.directed_degrees().select(
        "id", col("in_degree") / max(graph.n_nodes, 1)
    )
    return LinkModel(
        reciprocity=(2 * graph.n_arcs - undirected.n_arcs) / max(graph.n_arcs, 1),
        closure=triangles.df.select("id", closure_rate.alias("rate")),
        popularity=snapshot(popularity.toDF("candidate", "score")).df,
    )


def predict_links(graph: Topology, k: int = 10) -> DataFrame:
    """Return ``id``, ``rank``, ``candidate`` and ``score`` for the top ``k`` new arcs of each non-isolated node.

    The score is the sum of the candidate's popularity, the reciprocity rate if it has an arc to the node, and the
    closure rate of each neighbour with an arc to it. The ranking is exact and considers all nodes as candidates.
    """
    undirected = graph.undirected()
    model = fit_link_model(graph, undirected)
    closure_scores = graph.send(model.closure).selectExpr(
        "source", "id AS target", "rate AS score"
    )
    reciprocity_scores = graph.arcs.select(
        "target", "source", lit(model.reciprocity)
    ).toDF("id", "candidate", "score")
    scored_graph = graph.over(snapshot(closure_scores).df)
    return top_two_hop(
        scored_graph,
        k,
        first_hops=undirected.arcs,
        bonuses=reciprocity_scores,
        priors=model.popularity,
    )
