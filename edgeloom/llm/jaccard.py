"""An exact self-join of documents on the Jaccard similarity of their word shingles, using grouped prefix filtering.

The method follows Bouros, Ge and Mamoulis, "Spatio-textual Similarity Joins" (2012). Shingles are ordered by ascending
document frequency, so similar sets must share a shingle in their prefixes. Sets with the same size and prefix form a
group. Pairs of groups are filtered by size and position, and only then expanded and verified.

A document's set contains its distinct ``width``-word n-grams, after splitting on ASCII whitespace and lowercasing A-Z.
A shorter text is a single shingle. Shingles are compared by their 64-bit hashes.

A text that is null or has no words yields an empty set and no matches; a row with a null id has no matches either.
Rows that share an id count as one document, which can match through any of their texts. Other columns are ignored.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from edgeloom.algorithms.components import component_roots
from edgeloom.algorithms.topology import label_groups_by_min_id
from edgeloom.functions.columns import ascending, int_div
from edgeloom.llm.arrays import classify, lists_by_row, sorted_distinct, tuple_hashes
from edgeloom.llm.blocks import BlockLayout
from edgeloom.llm.parcels import owner_blocks, pack, reply_totals, unpack
from edgeloom.llm.rows import alias_passthrough_columns, restore_passthrough_columns
from edgeloom.llm.words import TokenizedTexts, window_hashes
from edgeloom.operators.ordering import first_per_group
from edgeloom.operators.skew import find_hot_keys, skew_join, join_endpoints
from edgeloom.session import eager_shuffle_cleanup
from edgeloom.storage.scratch import Snapshot, frees_scratch, snapshot

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# The groups that share a prefix shingle are compared in tiles with about this many groups on each side.
TILE_GROUPS = 1024

_PROFILES = "doc_id bigint, size bigint, shared array<bigint>"


def _shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles, plus parallel arrays of row and shingle indices, sorted in that order."""
    words = TokenizedTexts(texts, lower=True)
    rows = [np.repeat(np.arange(len(texts)), words.window_counts(width))]
    hashes = [window_hashes(words.hashes, width)[words.window_places(width)]]
    for length in range(1, width):
        rows.append(np.flatnonzero(words.counts == length))
        hashes.append(
            tuple_hashes(
                words.hashes[words.bounds[rows[-1]] + offset]
                for offset in range(length)
            )
        )
    shingles = np.concatenate(hashes)
    first_indices, shingle_ids = classify(shingles)
    row_shingles = sorted_distinct(np.concatenate(rows) << 32 | shingle_ids)
    return shingles[first_indices], row_shingles >> 32, row_shingles & 0xFFFFFFFF


def _count_shingle_frequencies(
    block: int, docs: pa.Table, width: int, n_blocks: int
) -> pa.Table:
    shingles, _, shingle_ids = _shingle_sets(docs["text"], width)
    return pack(
        block, owner_blocks(shingles, n_blocks), shingles, [np.bincount(shingle_ids)]
    )


def _build_block_profiles(
    block: int, docs: pa.Table, totals: pa.Table, width: int, percent: int
) -> pa.Table:
    """Return each set's size and, if there are enough for a match, the shingles it shares with others, rarest first."""
    shingles, rows, shingle_ids = _shingle_sets(docs["text"], width)
    doc_freqs = unpack(totals, 1).columns[0][shingle_ids]
    sizes = np.bincount(rows, minlength=len(docs))
    can_match = (
        100 * np.bincount(rows[doc_freqs > 1], minlength=len(docs)) >= percent * sizes
    )
    shared_indices = np.flatnonzero((doc_freqs > 1) & can_match[rows])
    shared_indices = shared_indices[
        np.lexsort((doc_freqs[shared_indices], rows[shared_indices]))
    ]
    shared = lists_by_row(
        rows[shared_indices],
        shingles[shingle_ids[shared_indices]].view(np.int64),
        len(docs),
    )
    return pa.table({"doc_id": docs["doc_id"], "size": sizes, "shared": shared})


def _build_profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    layout = BlockLayout.of(docs)
    blocks = layout.deal(docs.select(col("doc_id").cast("long"), "text"))
    counts = layout.each(
        partial(_count_shingle_frequencies, width=width, n_blocks=layout.n_blocks),
        blocks,
    )
    totals = layout.each(reply_totals, counts)
    return layout.meet(
        partial(_build_block_profiles, width=width, percent=percent),
        blocks,
        totals,
        _PROFILES,
    )


def _passes_size_and_position_filter(entry: str, other: str) -> Column:
    """Check whether two index entries for the same shingle pass the size and position filter."""
    return (col(f"{entry}.size") <= col(f"{other}.reach")) & (
        col(f"{other}.size") <= col(f"{entry}.reach")
    )


class _GroupJoin:
    """The materialized shingle sets and prefix groups of a corpus.

    Shingles unique to a document come first in its prefix and match nothing, so only their count is stored. Matching
    documents that differ only in such shingles share a ``twins`` key and are collapsed like exact duplicates; the
    smallest id represents them in ``members``.
    """

    def __init__(self, docs: DataFrame, width: int, percent: int):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity is a percentage above zero"
            )
        self.percent = percent
        self.profiles = snapshot(_build_profiles(docs, width, percent)).df
        size = col("size")
        n_shared = F.size("shared").cast("long")
        prefix = F.slice(
            "shared", 1, (n_shared - int_div(percent * size + 99, 100) + 1).cast("int")
        )
        singleton_id = when(
            100 * n_shared < percent * (2 * size - n_shared), col("doc_id")
        )
        self.sets = self.profiles.filter(
            isnotnull("doc_id") & (n_shared > 0)
        ).withColumns(
            {
                "n_shared": n_shared,
                "prefix": prefix,
                "group": xxhash64(size, prefix),
                "twins": struct(
                    xxhash64(size, "shared", singleton_id),
                    xxhash64(singleton_id, "shared", size),
                ),
            }
        )
        self.members = snapshot(
            self.sets.groupBy("twins", "group").agg(F.min("doc_id").alias("id"))
        ).df
        groups = self.sets.groupBy("group", "size", "n_shared", "prefix").agg(
            F.min("doc_id").alias("head")
        )
        self.groups = snapshot(groups).df
        self._hot_shingles = find_hot_keys(self._entries(self.groups), ["shingle"])

    def membership(self) -> DataFrame:
        """Map each ``doc_id`` to the ``id`` of the member that represents it."""
        return skew_join(
            self.sets.select("doc_id", "twins"), self.members, ["twins"]
        ).select("doc_id", "id")

    def _entries(self, groups: DataFrame, *columns: str) -> DataFrame:
        """Build an inverted index with one ``entry`` per group and prefix ``shingle``.

        A shingle's minimum entry is the one in which it appears earliest. ``reach`` is the size of the largest set
        that can be similar if this is the first shingle they share.
        """
        exploded = groups.select("*", posexplode("prefix").alias("place", "shingle"))
        remaining = col("n_shared") - col("place")
        max_size = int_div((100 + self.percent) * remaining, self.percent) - col("size")
        entry = struct(
            (col("size") / remaining).alias("lateness"),
            "size",
            max_size.alias("reach"),
            "group",
            *columns,
        )
        return exploded.select("shingle", entry.alias("entry"))

    def likely_pairs(self) -> DataFrame:
        """Pair each member with the ``head`` (smallest id) of its group and of each prefix shingle's minimum entry."""
        entries = self._entries(self.groups, "head")
        leaders = entries.groupBy("shingle").agg(
            F.min("entry").alias("leader"), count("*").alias("groups")
        )
        with_leader = skew_join(
            entries, leaders.filter("groups > 1"), ["shingle"], hot=self._hot_shingles
        )
        heads = with_leader.filter(
            _passes_size_and_position_filter("entry", "leader")
        ).select("entry.group", "leader.head")
        heads = heads.union(self.groups.select("group", "head")).distinct()
        pairs = skew_join(self.members.select("id", "group"), heads, ["group"])
        return pairs.filter("id != head").selectExpr("id AS source", "head AS target")

    def pairs_across(self, labelled: DataFrame) -> DataFrame:
        """Return every pair of members that passes the filters and whose ``label`` differs."""
        entries = self._entries(
            self.groups.join(labelled.select("group", "label").distinct(), "group"),
            "label",
        )
        shingle_stats = entries.groupBy("shingle").agg(
            (F.min("entry.label") != F.max("entry.label")).alias("is_mixed"),
            F.min("entry")["label"].alias("leading"),
            struct(
                F.min("entry.size").alias("size"), F.max("entry.reach").alias("reach")
            ).alias("easiest"),
            ceil(count("*") / TILE_GROUPS).alias("tiles"),
        )
        multi_label = snapshot(
            shingle_stats.filter(
                col("is_mixed") & _passes_size_and_position_filter("easiest", "easiest")
            )
        )
        if not multi_label.rows:
            return labelled.selectExpr("id AS source", "id AS target").limit(0)
        candidates = skew_join(
            entries, multi_label.df, ["shingle"], hot=self._hot_shingles
        ).filter(_passes_size_and_position_filter("entry", "easiest"))
        group_pairs = snapshot(_cross_group_pairs(snapshot(candidates).df)).df
        member_keys = labelled.select("id", struct("group", "label"))
        members = member_keys.toDF("source_id", "source"), member_keys.toDF(
            "target_id", "target"
        )
        expanded = join_endpoints(group_pairs, *members, keys_repeat=True)
        return expanded.selectExpr("source_id AS source", "target_id AS target")

    def verified(self, pairs: Snapshot) -> DataFrame:
        """Return the pairs that meet the threshold, with their Jaccard ``similarity``."""
        sets = self.sets.select("doc_id", "size", "shared")
        endpoints = [
            sets.toDF(side, f"{side}_size", f"{side}_shared")
            for side in ("source", "target")
        ]
        overlap = F.size(array_intersect("source_shared", "target_shared")).cast("long")
        union_size = col("source_size") + col("target_size") - overlap
        matches = join_endpoints(pairs.df, *endpoints).filter(
            100 * overlap >= self.percent * union_size
        )
        return matches.select(
            "source", "target", (overlap / union_size).alias("similarity")
        )


def _cross_group_pairs(entries: DataFrame) -> DataFrame:
    """Find candidate group pairs per shingle with a tiled self-join that never joins two ``leading``-label groups."""
    own_tile = pmod(xxhash64("entry.group", "entry.label"), "tiles")
    all_tiles = explode(sequence(lit(0).cast("long"), col("tiles") - 1))
    non_leading = entries.filter("entry.label != leading")
    left = non_leading.select(
        "shingle",
        own_tile.alias("row"),
        all_tiles.alias("column"),
        col("entry").alias("stray"),
    )
    right = entries.select(
        "shingle", all_tiles.alias("row"), own_tile.alias("column"), "entry", "leading"
    )
    joined = left.join(right, ["shingle", "row", "column"]).filter(
        "entry.label = leading OR entry.label < stray.label"
    )
    endpoints = [
        struct(f"{side}.group", f"{side}.label") for side in ("stray", "entry")
    ]
    return (
        joined.filter(_passes_size_and_position_filter("stray", "entry"))
        .select(*endpoints)
        .toDF("source", "target")
        .distinct()
    )


def _component_labels(edges: DataFrame) -> DataFrame:
    """Assign each connected ``id`` the smallest id in its component as its ``label``."""
    stored = snapshot(edges.select("source", "target").filter("source != target"))
    if not stored.rows:
        return stored.df.toDF("id", "label")
    return snapshot(
        label_groups_by_min_id(
            component_roots(stored.df, stored.rows), "root", "label"
        ).drop("size")
    ).df


@frees_scratch
def near_duplicate_classes(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents match if their similarity is at least ``percent``. The likely pairs are verified first, followed by
    all candidates that are still in different components. This avoids comparing all pairs when a text has many
    near-duplicates.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        join = _GroupJoin(docs, width, percent)
        initial_edges = join.verified(snapshot(join.likely_pairs())).drop("similarity")
        labels = _component_labels(initial_edges.union(join.membership()))
        labelled = join.members.join(labels, "id", "left").selectExpr(
            "id", "group", "coalesce(label, id) AS label"
        )
        candidates = snapshot(join.pairs_across(snapshot(labelled).df))
        if (
            candidates.rows
            and (
                new_edges := snapshot(join.verified(candidates).drop("similarity"))
            ).rows
        ):
            labels = _component_labels(new_edges.df.union(labels))
    clusters = join.profiles.join(
        labels.withColumnRenamed("id", "doc_id"), "doc_id", "left"
    )
    return clusters.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(label, doc_id) AS component_id"
    )


class SimilarPairs(NamedTuple):
    """``pairs`` of representatives (``source`` < ``target``, ``similarity``) and their ``membership``.

    ``membership`` maps each ``doc_id`` that may have matches to its ``representative``. Documents with the same
    representative all match each other, and have the same matches and similarities to all other documents.
    """

    pairs: DataFrame
    membership: DataFrame


def similar_pairs(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> SimilarPairs:
    """Return all similar pairs, for callers that need more than clusters. Output can be quadratic in cluster size."""
    with eager_shuffle_cleanup(docs.sparkSession):
        join = _GroupJoin(docs, width, percent)
        edges = join.verified(
            snapshot(join.pairs_across(join.members.withColumn("label", col("id"))))
        )
    pairs = edges.selectExpr(
        "least(source, target) AS source",
        "greatest(source, target) AS target",
        "similarity",
    )
    return SimilarPairs(
        pairs.distinct(), join.membership().toDF("doc_id", "representative").distinct()
    )


@frees_scratch
def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the row with the smallest id per cluster, breaking ties by lowest values. Rows with a null id are kept."""
    rows = alias_passthrough_columns(docs, "doc_id")
    duplicate_ids = (
        near_duplicate_classes(docs, width, percent)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    canonical = rows.filter(isnotnull("doc_id")).join(
        snapshot(duplicate_ids).df, "doc_id", "anti"
    )
    deduplicated = first_per_group(
        canonical, ["doc_id"], ascending(rows, rows.columns)
    ).unionByName(rows.filter(isnull("doc_id")))
    return restore_passthrough_columns(deduplicated, docs.columns, [])
