"""Jaccard similarity join on the neighbour sets of nodes.

Uses prefix filtering: with neighbours sorted by ascending frequency, two similar sets must share a member of their
prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Nodes are therefore bucketed
by each prefix member. If even those members are frequent, a bucket would generate too many pairs. Since similar sets
share several members, such a bucket is recursively split by the next shared member while that reduces the cost.
The result is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    row_number,
)

from edgeloom.algorithms.topology import Topology
from edgeloom.functions.columns import union_all
from edgeloom.model import ENDS
from edgeloom.operators import ordering
from edgeloom.operators.ordering import explode_range, number_rows_per_group
from edgeloom.operators.skew import is_hot_key, skew_join
from edgeloom.operators.tiles import tiled_join
from edgeloom.storage.scratch import snapshot

# Approximate cost of one entry in a split bucket, measured in candidate pairs.
PAIRS_PER_ENTRY = 4

_SLACK = 1e-9

# Each neighbour flips one bit of a node's parity, so the Hamming distance between two parities is a lower bound on
# the number of neighbours in which the nodes differ.
_NODE = ["id", "degree", "parity"]


def _ceil_with_tolerance(value: Column) -> Column:
    return ceil(value - _SLACK)


def _bucketed(ordered: DataFrame, threshold: float, max_members: int) -> DataFrame:
    """Assign nodes to buckets by their prefix members, splitting oversized buckets.

    Rows include ``bucket``, ``id``, ``degree`` and ``most``, the maximum overlap of a pair that first matches in that
    bucket. ``may_be_smaller`` is true if that overlap is enough to match a node of equal or higher degree.
    """
    overlap_margin = col("most") - _ceil_with_tolerance(threshold * col("degree"))
    may_be_smaller = col("most") >= _ceil_with_tolerance(
        2 * threshold / (1 + threshold) * col("degree")
    )
    entries = ordered.selectExpr(
        "xxhash64(member) AS bucket", *_NODE, "place", "degree - place AS most"
    )
    entries = entries.filter(overlap_margin >= 0)
    final_entries = []
    for n_members in range(1, max_members + 1):
        entries = snapshot(entries.withColumn("may_be_smaller", may_be_smaller)).df
        n_pairs = count_if("may_be_smaller") * (count("*") - 1.0)
        should_split = (n_pairs > PAIRS_PER_ENTRY * F.sum(overlap_margin + 1)) & lit(
            n_members < max_members
        )
        oversized = snapshot(
            entries.groupBy("bucket").agg(should_split.alias("split")).filter("split")
        )
        final_entries.append(
            skew_join(entries, oversized.df, ["bucket"], "anti")
            if oversized.rows
            else entries
        )
        if not oversized.rows:
            break
        to_split = skew_join(
            entries, oversized.df, ["bucket"], "semi"
        ).withColumnRenamed("place", "last")
        expanded = snapshot(
            explode_range(
                to_split, col("last") + 1, col("last") + 1 + overlap_margin, "place"
            )
        ).df
        entries = skew_join(
            expanded, ordered.drop("degree", "parity"), ["id", "place"]
        ).selectExpr(
            "xxhash64(bucket, member) AS bucket",
            *_NODE,
            "place",
            "most - (place - last - 1) AS most",
        )
    return snapshot(union_all(final_entries).drop("place")).df


def _order_members_by_frequency(graph: Topology, min_degree: int) -> DataFrame:
    """Rank each node's neighbours (``member``) by ascending frequency, as ``place``. Only hubs need a global sort."""
    parity = expr("bit_xor(shiftleft(1L, int(xxhash64(target) & 63))) AS parity")
    nodes = graph.arcs.groupBy(col("source").alias("id")).agg(
        count("*").alias("degree"), parity
    )
    nodes = snapshot(nodes, largest=F.max("degree"))
    eligible = nodes.df.filter(col("degree") >= min_degree)
    is_large = col("degree") > ordering.GROUP_BLOCK_ROWS
    arcs = graph.arcs.select(*ENDS).toDF("id", "member")
    frequencies = nodes.df.selectExpr("id AS member", "degree AS fame")
    members = skew_join(arcs, frequencies, ["member"], hot=graph.hubs)
    sort_cols = ["fame", "member"]
    is_large |= is_hot_key(["id"], graph.hubs)
    small = members.filter(~is_hot_key(["id"], graph.hubs)).join(
        eligible.filter(~is_large), "id"
    )
    ordered = [
        small.withColumn(
            "place", row_number().over(Window.partitionBy("id").orderBy(*sort_cols)) - 1
        )
    ]
    if graph.hubs or (nodes.stats["largest"] or 0) > ordering.GROUP_BLOCK_ROWS:
        large = skew_join(
            graph.attach(arcs, snapshot(eligible.filter(is_large)).df),
            frequencies,
            ["member"],
            hot=graph.hubs,
        )
        ordered.append(number_rows_per_group(large, ["id"], sort_cols, "place"))
    return snapshot(
        union_all(ordered).select(*_NODE, "member", col("place").cast("long"))
    ).df


def candidate_pairs(graph: Topology, threshold: float, min_degree: int) -> DataFrame:
    """Return candidate pairs (``small``, ``large``) with their degrees, once per bucket in which they may match."""
    ordered = _order_members_by_frequency(graph, min_degree)
    overlap_ratio = threshold / (1 + threshold)
    entries = _bucketed(
        ordered, threshold, max(1, math.ceil(2 * overlap_ratio * min_degree - _SLACK))
    )

    def select_join_side(name: str, df: DataFrame) -> DataFrame:
        prefixed_cols = [
            col(column).alias(f"{name}_{column}")
            for column in ("degree", "parity", "most")
        ]
        return df.select("bucket", col("id").alias(name), *prefixed_cols)

    pairs = tiled_join(
        select_join_side("small", entries.filter("may_be_smaller")),
        select_join_side("large", entries),
        ["bucket"],
    )
    min_overlap = _ceil_with_tolerance(
        overlap_ratio * (col("small_degree") + col("large_degree"))
    )
    is_candidate = expr("(small_degree, small) < (large_degree, large)") & (
        least("small_most", "large_most") >= min_overlap
    )
    is_candidate &= (
        expr("small_degree + large_degree - bit_count(small_parity ^ large_parity)")
        >= 2 * min_overlap
    )
    return pairs.filter(is_candidate).select(
        "small", "large", "small_degree", "large_degree"
    )


def similar_nodes(
    graph: Topology, threshold: float = 0.5, min_degree: int = 5
) -> DataFrame:
    """Return all pairs ``id_a`` < ``id_b`` whose neighbour sets have a ``jaccard`` of at least ``threshold``."""
    candidates = snapshot(candidate_pairs(graph, threshold, min_degree).distinct()).df
    candidate_ids = candidates.select(
        explode(array("small", "large")).alias("source")
    ).distinct()
    arcs = snapshot(
        skew_join(graph.arcs, candidate_ids, ["source"], "semi", graph.hubs).select(
            *ENDS
        )
    ).df
    probes = (
        graph.over(arcs)
        .send(candidates.withColumnRenamed("small", "id"))
        .withColumnRenamed("source", "small")
    )
    common_neighbours = probes.join(arcs.toDF("large", "id"), ["large", "id"], "semi")
    jaccard = count("*") / (col("small_degree") + col("large_degree") - count("*"))
    pairs = (
        common_neighbours.groupBy(*candidates.columns)
        .agg(jaccard.alias("jaccard"))
        .filter(col("jaccard") >= threshold)
    )
    return pairs.selectExpr(
        "least(small, large) AS id_a", "greatest(small, large) AS id_b", "jaccard"
    )
