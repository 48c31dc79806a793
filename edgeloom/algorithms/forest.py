"""Minimum spanning forests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from edgeloom.algorithms.components import component_roots, compose_roots
from edgeloom.algorithms.topology import (
    rename_for_endpoint,
    merge_parallel_edges,
    label_groups_by_min_id,
)
from edgeloom.functions.columns import union_all
from edgeloom.model import ENDS
from edgeloom.operators.edges import drop_self_loops, canonicalize_endpoints, symmetrize
from edgeloom.operators.skew import skew_join, join_endpoints
from edgeloom.storage.scratch import replace_snapshot, snapshot


def minimum_spanning_forest(links: DataFrame) -> DataFrame:
    """Return the ``links`` (``source`` < ``target``, ``weight``) that form the minimum spanning forest.

    The added ``component`` column holds the smallest node id of each tree.

    Uses Borůvka's algorithm: every tree selects its minimum-weight outgoing link and the joined trees are contracted,
    at least halving their number per iteration. Ties are broken by the smallest endpoints, so the forest is unique.
    """
    remaining = snapshot(links.select(*ENDS, struct("weight", *ENDS).alias("link")))
    if not remaining.rows:
        return remaining.df.select(
            *ENDS, "link.weight", col("source").alias("component")
        )
    forest_links, levels = [], []
    while remaining.rows:
        min_links = (
            symmetrize(remaining.df)
            .groupBy("source")
            .agg(F.min(struct("link", "target")).alias("way"))
        )
        selected_links = snapshot(
            canonicalize_endpoints(
                min_links.select("source", "way.target", "way.link")
            ).distinct()
        )
        roots = snapshot(
            component_roots(selected_links.df.select(*ENDS), selected_links.rows)
        ).df
        forest_links.append(
            selected_links.df.select("link.source", "link.target", "link.weight")
        )
        levels.append(roots)
        links_with_roots = join_endpoints(
            remaining.df,
            rename_for_endpoint(roots, "source"),
            rename_for_endpoint(roots, "target"),
        )
        cross_links = drop_self_loops(
            links_with_roots.select("source_root", "target_root", "link").toDF(
                *ENDS, "link"
            )
        )
        remaining = replace_snapshot(
            remaining,
            merge_parallel_edges(
                canonicalize_endpoints(cross_links), link=F.min("link")
            ),
        )
    trees = label_groups_by_min_id(
        compose_roots(levels), "root", "component"
    ).selectExpr("id AS source", "component")
    return skew_join(union_all(forest_links), trees, ["source"])
