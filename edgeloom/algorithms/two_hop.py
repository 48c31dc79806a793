"""Exact top-k two-hop candidates per node, without enumerating the paths through hubs.

A middle node with in-degree i and out-degree o lies on i * o paths. These are enumerated only if that product is
within a constant factor of both i + o and the graph size. The remaining middle nodes are hubs. Their candidates are
the same for many nodes, so they are ranked once in a *shared list*, of which each node reads only a prefix. There is
one list per hub, and one per distinct set of hubs for the candidates common to two or more of them. No candidate
beyond the prefix can outrank those within it. Full scores are then computed for the selected candidates.

All other paths are shuffled as pages of a middle node's candidates, and exploded only in the task that ranks them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from edgeloom.algorithms.topology import Topology
from edgeloom.functions.columns import int_div, other_columns, union_all
from edgeloom.model import ENDS
from edgeloom.operators.ordering import (
    explode_range,
    number_rows_per_group,
    top_k_per_group,
)
from edgeloom.operators.skew import HotKeys, is_hot_key, skew_join
from edgeloom.operators.tiles import tiled_join
from edgeloom.session import run_concurrently, shuffle_partitions
from edgeloom.storage.scratch import snapshot

MAX_PATHS_PER_ARC = 256
PAGE_ITEMS = 64
ITEMS_PER_TASK = 1 << 20

# Candidates share a `kind` if they get the same scores from the same hubs, so hubs can't change their relative order.
_ITEM = ["candidate", "score", "prior", "kind"]

# A page has one array per field, collapsed to a single value if constant. A bigint candidate is split into two ints,
# of which the upper rarely varies. The fields that vary come last, so pages share a prefix and compress well.
_PAGE = ["score", "prior", "kind", "upper", "lower"]


class _SharedCandidateList(NamedTuple):
    """Scored candidates shared by many nodes.

    ``scores`` has the ``key`` columns, ``candidate`` and ``score``. ``readers`` has the ``key`` columns, ``id`` and
    ``depth``, the length of the prefix that the node reads.
    """

    key: list[str]
    scores: DataFrame
    readers: DataFrame


def _ranking_order() -> list:
    return [desc("score"), "candidate"]


def _add_priors(rows: DataFrame, priors: DataFrame | None) -> DataFrame:
    if priors is None:
        return rows
    joined = skew_join(rows, priors.toDF("candidate", "prior"), ["candidate"], "left")
    return joined.withColumn("score", col("score") + coalesce("prior", lit(0))).drop(
        "prior"
    )


def _collect_pages(rows: DataFrame, *key: Column | str) -> DataFrame:
    """Collect items into one row per key, with one array per field ordered by ``place``."""
    items = sort_array(collect_list(struct("place", *_PAGE))).alias("items")
    pages = rows.groupBy(*key).agg(items)
    fields = {name: col("items")[name] for name in _PAGE}
    for name, values in fields.items():
        fields[name] = when(size(array_distinct(values)) > 1, values).otherwise(
            F.slice(values, 1, 1)
        )
    return pages.withColumns(fields | {"lower": col("items.lower")}).drop("items")


def _list_prefixes(
    shared: _SharedCandidateList, as_items: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each reader's ``id`` with pages of the top ``depth`` items in its list, with scores set to zero."""
    ranked = snapshot(
        number_rows_per_group(shared.scores, shared.key, _ranking_order(), "place")
    ).df
    items = as_items(ranked.withColumn("score", lit(0)))
    pages = snapshot(
        _collect_pages(items, *shared.key, int_div("place", PAGE_ITEMS).alias("page"))
    ).df
    page_requests = explode_range(
        shared.readers, lit(0), int_div(col("depth") - 1, PAGE_ITEMS), "page"
    )
    length = least(col("depth") - col("page") * PAGE_ITEMS, lit(PAGE_ITEMS)).cast("int")
    reader_pages = skew_join(page_requests, pages, [*shared.key, "page"])
    return reader_pages.select(
        "id", *[F.slice(name, lit(1), length).alias(name) for name in _PAGE]
    )


def _top_candidates(
    pages: DataFrame, k: int, hubs: HotKeys, n_items: float, has_long_ids: bool
) -> DataFrame:
    """Sum each node's candidate scores and keep the top ``k`` per ``kind``. A null score excludes a candidate.

    Pages are shuffled once and exploded afterwards, except that a hub's items are first salted by candidate.
    """
    n_partitions = max(
        shuffle_partitions(pages.sparkSession), math.ceil(n_items / ITEMS_PER_TASK)
    )
    partition_cols = ["id", "lane"] if hubs else ["id"]
    if hubs:
        positions = when(
            is_hot_key(["id"], hubs), sequence(lit(1), size("lower"))
        ).otherwise(array(lit(0)))
        slices = [
            f"if(cut = 0, {name}, slice({name}, least(cut, size({name})), 1)) AS {name}"
            for name in _PAGE
        ]
        salt = f"if(cut = 0, 0, pmod(xxhash64(get(upper, 0), get(lower, 0)), {n_partitions})) AS lane"
        pages = (
            pages.withColumn("cut", explode(positions))
            .selectExpr("id", "cut", *slices)
            .selectExpr("id", salt, *_PAGE)
        )
    exploded = pages.repartition(n_partitions, *partition_cols).select(
        "*", posexplode("lower").alias("place", "one")
    )
    fields = [
        f"get({name}, least(place, size({name}) - 1)) AS {name}" for name in _PAGE[:-1]
    ]
    candidate = expr(
        "shiftleft(bigint(upper), 32) | (bigint(one) & 4294967295)"
        if has_long_ids
        else "one"
    )
    items = (
        exploded.selectExpr(*partition_cols, "one", *fields)
        .withColumn("candidate", candidate)
        .filter("id != candidate")
    )
    totals = items.groupBy(*partition_cols, "candidate", "prior", "kind").agg(
        F.sum("score").alias("score"), bool_or(isnull("score")).alias("barred")
    )
    top_k = top_k_per_group(
        totals.filter("NOT barred"),
        [*partition_cols, "kind"],
        [desc(expr("score + prior")), "candidate"],
        k,
    )
    return top_k.select("id", *_ITEM)


def _hub_pairs(rows: DataFrame, key: str) -> DataFrame:
    """Self-join on ``key`` to pair up rows as the structs ``one`` and ``other``, with the smaller ``middle`` first."""
    sides = [
        rows.select(key, struct(*other_columns(rows, key)).alias(side))
        for side in ("one", "other")
    ]
    pairs = tiled_join(*sides, [key]).filter("one.middle < other.middle")
    return pairs.withColumns({"low": col("one.middle"), "high": col("other.middle")})


def _hub_overlaps(
    readers: DataFrame, hub_candidates: DataFrame
) -> list[_SharedCandidateList]:
    """Build the shared lists for hub sets, if any node links to several hubs. Each hub pair is intersected once."""
    set_hash = concat_ws(
        ":", *[bit_xor(xxhash64(lit(seed), "middle")) for seed in (1, 2)]
    ).alias("hub_set")
    hub_sets = snapshot(
        readers.groupBy("id", "depth")
        .agg(set_hash, count("*").alias("hubs"))
        .filter("hubs > 1")
    )
    if not hub_sets.rows:
        return []
    representatives = hub_sets.df.groupBy("hub_set").agg(F.min("id").alias("id"))
    members = snapshot(
        readers.join(representatives, "id").select("hub_set", "middle")
    ).df
    pairs = snapshot(_hub_pairs(members, "hub_set").select("hub_set", "low", "high")).df
    common_candidates = snapshot(_hub_pairs(hub_candidates, "candidate")).df
    overlaps = tiled_join(pairs, common_candidates, ["low", "high"]).select(
        "hub_set", "candidate", inline(array("one", "other"))
    )
    scores = snapshot(
        overlaps.distinct()
        .groupBy("hub_set", "candidate")
        .agg(F.sum("score").alias("score"))
    ).df
    return [_SharedCandidateList(["hub_set"], scores, hub_sets.df)]


def top_two_hop(
    graph: Topology,
    k: int,
    first_hops: DataFrame | None = None,
    bonuses: DataFrame | None = None,
    priors: DataFrame | None = None,
) -> DataFrame:
    """Return ``id``, ``rank``, ``candidate`` and ``score`` for the top ``k`` candidates per node with outgoing arcs.

    A node's candidates exclude itself and its out-neighbours. The score is the sum of these non-negative terms:

    - the ``score`` of the second arc in each path made of one first hop and one arc;
    - the matching rows in ``bonuses`` (``id``, ``candidate``, ``score``);
    - the candidate's row in ``priors`` (``candidate``, ``score``), which makes it a candidate for every node.

    ``first_hops`` (``source``, ``target``) defaults to the arcs. Ties go to the smaller candidate id.
    """
    first_arcs = (
        (graph.arcs if first_hops is None else first_hops)
        .select(*ENDS)
        .toDF("id", "middle")
    )
    second_arcs = graph.arcs.select(*ENDS, "score").toDF("middle", "candidate", "score")
    degrees = (
        union_all([first_arcs, second_arcs])
        .groupBy("middle")
        .agg(count("id"), count("candidate"))
    )
    in_degree = col("ways_in").cast("double")
    out_degree = col("ways_out")
    is_hub = in_degree * out_degree > least(
        MAX_PATHS_PER_ARC * (in_degree + out_degree), lit(4 * graph.n_arcs)
    )
    n_paths = coalesce(F.sum(when(~is_hub, in_degree * out_degree)), lit(0))
    middle_nodes = snapshot(
        degrees.toDF("middle", "ways_in", "ways_out"),
        hubs=count_if(is_hub),
        paths=n_paths,
    )
    source_nodes = middle_nodes.df.filter(out_degree > 0).select(
        col("middle").alias("id"), (out_degree + 1 + k).alias("depth")
    )

    shared_lists, attribute_dfs = [], []
    if middle_nodes.stats["hubs"]:
        hubs = snapshot(middle_nodes.df.filter(is_hub).select("middle")).df
        hub_candidates = snapshot(
            skew_join(second_arcs, hubs, ["middle"], "semi", graph.hubs)
        ).df
        readers = snapshot(
            graph.attach(
                skew_join(first_arcs, hubs, ["middle"], "semi", graph.hubs),
                source_nodes,
            )
        ).df
        attribute_dfs.append(
            hub_candidates.selectExpr(
                "candidate", "0 AS prior", "xxhash64(middle, score) AS kind"
            )
        )
        shared_lists = [
            _SharedCandidateList(["middle"], hub_candidates, readers),
            *_hub_overlaps(readers, hub_candidates),
        ]
        shared_lists = [
            shared._replace(scores=_add_priors(shared.scores, priors))
            for shared in shared_lists
        ]
    if priors is not None:
        shared_lists.append(_SharedCandidateList([], priors, source_nodes))
        attribute_dfs.append(
            priors.toDF("candidate", "prior").withColumn("kind", lit(None).cast("long"))
        )
    if attribute_dfs:
        merged = (
            union_all(attribute_dfs)
            .groupBy("candidate")
            .agg(F.sum("prior"), bit_xor("kind"))
        )
        candidate_attributes = snapshot(merged.toDF("candidate", "prior", "kind")).df

    has_long_ids = isinstance(second_arcs.schema["candidate"].dataType, LongType)
    id_halves = [
        f"int(shiftright(shiftleft(bigint(candidate), {bits}), 32))" for bits in (0, 32)
    ]
    split_id_cols = dict(
        zip(
            ("upper", "lower"),
            map(expr, id_halves if has_long_ids else ["0", "candidate"]),
        )
    )

    def as_items(rows: DataFrame) -> DataFrame:
        return add_attributes(rows).withColumns(split_id_cols)

    def add_attributes(rows: DataFrame) -> DataFrame:
        if not attribute_dfs:
            return rows.withColumns({"prior": lit(0), "kind": lit(None).cast("long")})
        return skew_join(
            rows, candidate_attributes, ["candidate"], "left", graph.hubs
        ).fillna(0, ["prior"])

    items = skew_join(
        add_attributes(second_arcs), middle_nodes.df, ["middle"], hot=graph.hubs
    )
    items = items.withColumns(split_id_cols | {"place": col("candidate")})
    page = pmod(xxhash64("candidate"), ceil(out_degree / PAGE_ITEMS)).alias("page")
    pages = snapshot(
        _collect_pages(items, "middle", page, is_hub.alias("of_hub")).drop("page")
    ).df
    exclusions = pages.withColumn("score", array(lit(None).cast("int")))
    page_dfs = [
        tiled_join(first_arcs, pages.filter("NOT of_hub"), ["middle"]),
        exclusions.withColumnRenamed("middle", "id"),
    ]
    if bonuses is not None:
        page_dfs.append(
            as_items(bonuses).withColumns({name: array(name) for name in _PAGE})
        )
    page_dfs += run_concurrently(
        graph.nodes.sparkSession,
        [partial(_list_prefixes, shared, as_items) for shared in shared_lists],
    )
    n_items = (
        middle_nodes.stats["paths"]
        + (len(page_dfs) - 1) * graph.n_arcs
        + len(shared_lists) * k * graph.n_nodes
    )
    candidates = _top_candidates(
        union_all(df.select("id", *_PAGE) for df in page_dfs),
        k,
        graph.hubs,
        n_items,
        has_long_ids,
    )
    if middle_nodes.stats["hubs"]:
        candidates = snapshot(candidates).df
        hub_lookups = graph.attach(
            candidates.filter("kind IS NOT NULL").drop("score"), readers.drop("depth")
        )
        hub_scores = skew_join(
            hub_lookups, hub_candidates, ["middle", "candidate"]
        ).drop("middle")
        all_scores = candidates.unionByName(hub_scores).repartition("id")
        candidates = all_scores.groupBy("id", "candidate", "prior").agg(
            F.sum("score").alias("score")
        )
    top_k = top_k_per_group(
        candidates.withColumn("score", expr("score + prior")),
        ["id"],
        _ranking_order(),
        k,
    )
    return top_k.join(source_nodes, "id", "semi").select(
        "id", "rank", "candidate", "score"
    )
