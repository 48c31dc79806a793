"""Derive other graphs and layouts from a graph: transposes, snapshots, shards and projections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from edgeloom.functions import random
from edgeloom.functions.columns import int_div
from edgeloom.model import CSR_ENDS, ENDS, POSITION
from edgeloom.operators.collection import CsrCollection
from edgeloom.operators.edges import reverse_edges
from edgeloom.operators.ordering import explode_range, number_rows
from edgeloom.operators.skew import broadcast_if_small, skew_join, join_endpoints
from edgeloom.session import shuffle_partitions
from edgeloom.storage.scratch import snapshot

TILE_MEMBERS = 1024


def transpose(entries: DataFrame) -> DataFrame:
    """Reverse the entries. Their only property, ``forward_pos``, references the forward entry and its properties."""
    return reverse_edges(
        entries.select(*CSR_ENDS, col(POSITION).alias("forward_pos")), CSR_ENDS
    )


def cumulative_snapshots(
    entries: DataFrame, n_nodes: int, period: Column, name: str
) -> CsrCollection:
    """Build one directed graph per non-empty period, containing all entries up to and including that period."""
    dated = entries.withColumn("_since", period).filter(isnotnull("_since"))
    periods = number_rows(dated.select("_since").distinct(), ["_since"], "_period")
    ranked = skew_join(dated, periods.df.toDF("_since", "_opening"), ["_since"]).drop(
        "_since"
    )
    exploded = explode_range(
        ranked, col("_opening"), lit(periods.rows - 1), "_period"
    ).drop("_opening")
    nodes = explode_range(
        periods.df.select(col("_since").alias(name)),
        lit(0),
        lit(n_nodes - 1),
        "csr_index",
    )
    period_entries = skew_join(
        exploded, periods.df.toDF(name, "_period"), ["_period"]
    ).drop("_period")
    return CsrCollection(name, nodes, period_entries, directed=True)


def assign_shards(entries: DataFrame, n_entries: int, n_shards: int) -> DataFrame:
    """Split numbered entries into contiguous shards whose sizes differ by at most one; a hub may span several."""
    return entries.withColumn(
        "shard", int_div(col(POSITION) * n_shards, max(n_entries, 1)).cast("int")
    )


def shard_index(sharded: DataFrame, n_shards: int) -> DataFrame:
    """Return each shard's position range, source range, and number of distinct targets outside the source range."""
    extents = sharded.groupBy("shard").agg(
        F.min(POSITION).alias("first_pos"),
        count("*").alias("n_entries"),
        F.min("csr_source").alias("first_source"),
        F.max("csr_source").alias("last_source"),
    )
    is_remote = ~col("csr_target").between(col("first_source"), col("last_source"))
    targets = sharded.select("shard", "csr_target").distinct()
    grouped = targets.join(broadcast_if_small(extents, n_shards), "shard").groupBy(
        *extents.columns
    )
    return grouped.agg(count_if(is_remote).alias("n_remote_targets"))


def gap_statistics(entries: DataFrame) -> DataFrame:
    """Return one row of compression statistics for numbered entries with targets delta-encoded as varints.

    A gap is the difference from the previous target in the slice. For the first target, it is twice the
    distance to the source, which reserves one bit for the sign.
    """
    previous = entries.select(col(POSITION) + 1, *CSR_ENDS).toDF(
        POSITION, "csr_source", "previous"
    )
    gaps = entries.join(previous, [POSITION, "csr_source"], "left").selectExpr(
        "length(bin(coalesce(csr_target - previous, 2 * abs(csr_target - csr_source)))) AS bits"
    )
    return gaps.selectExpr(
        "count(*) AS n_entries",
        "avg(bits) AS mean_gap_bits",
        "sum((bits + 6) div 7) AS n_bytes",
    )


def contract_nodes(arcs: DataFrame, groups: DataFrame) -> DataFrame:
    """Contract nodes into their groups (``id``, ``group``), dropping arcs with an ungrouped endpoint.

    Each resulting arc has ``n_arcs``, ``n_sources`` and its ``share`` of the source group's outgoing arcs.
    """
    with_groups = join_endpoints(
        arcs, groups.toDF("source", "from_group"), groups.toDF("target", "to_group")
    )
    counts = with_groups.groupBy("from_group", "to_group").agg(
        count("*"), count_distinct("source")
    )
    group_arcs = snapshot(counts.toDF(*ENDS, "n_arcs", "n_sources")).df
    out_degrees = group_arcs.groupBy("source").agg(F.sum("n_arcs").alias("leaving"))
    return (
        skew_join(group_arcs, out_degrees, ["source"])
        .withColumn("share", col("n_arcs") / col("leaving"))
        .drop("leaving")
    )


def project_bipartite(memberships: DataFrame) -> DataFrame:
    """Return the pairs of members that share a group, as ``source`` < ``target`` with their ``n_groups`` in common.

    ``memberships`` has the columns ``group`` and ``member``. Every pair is part of the output, so pairs per group
    are not capped; large groups are instead split into bounded-size tiles that are paired in separate tasks.
    """
    members = snapshot(memberships.dropna().distinct()).df
    tile_counts = (
        members.groupBy("group")
        .agg(ceil(count("*") / TILE_MEMBERS).alias("tiles"))
        .filter(col("tiles") > 1)
    )
    tile_id = random.uniform_int(col("tiles"), "member")
    other_col = col("other")
    replicated = (
        skew_join(members, snapshot(tile_counts).df, ["group"], "left")
        .fillna(1, ["tiles"])
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns(
            {
                "own": tile_id,
                "low": least(tile_id, other_col),
                "high": greatest(tile_id, other_col),
            }
        )
    )
    tile_pair_key = ["group", "low", "high"]
    member_lists = [
        collect_list(when(col("own") == col(side), col("member")))
        for side in ("low", "high")
    ]
    pairs = (
        replicated.repartition(shuffle_partitions(members.sparkSession), *tile_pair_key)
        .groupBy(*tile_pair_key)
        .agg(member_lists[0].alias("ones"), member_lists[1].alias("others"))
        .withColumn("one", explode("ones"))
        .withColumn("other", explode("others"))
        .filter((col("low") != col("high")) | (col("one") < other_col))
    )
    grouped = pairs.groupBy(
        least("one", "other").alias("source"), greatest("one", "other").alias("target")
    )
    return grouped.agg(count("*").alias("n_groups"))
