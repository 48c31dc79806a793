"""Approximate maximum inner product search with balanced posting lists (Chen et al., "SPANN", 2021).

Vectors are assigned to the posting lists of their nearest centroids, and boundary vectors are replicated. A query
searches an in-memory centroid graph and probes every list whose centroid is within a ratio of the nearest distance.
The ratio is calibrated as the smallest that reaches the target recall against brute force on a sample of queries.

An extra dimension projects all vectors onto a sphere, where the nearest neighbour has the largest inner product.

Inputs have an integer ``vec_id`` and an ``embedding``; other columns are ignored. A row is dropped if its id is
null, or its vector is null, zero, or has a null or non-finite component. Rows are deduplicated by id, keeping the
vector that sorts first. Shorter vectors are zero-padded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    size,
    sqrt,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from edgeloom.functions import random
from edgeloom.functions.columns import int_div, long_array
from edgeloom.llm.arrays import (
    lengths_to_offsets,
    run_starts,
    sorted_distinct,
    expand_ranges,
)
from edgeloom.llm.centroids import CentroidGraph, chunks
from edgeloom.operators.ordering import first_per_group, top_k_per_group
from edgeloom.storage.scratch import Snapshot, frees_scratch, snapshot

LIST_VECTORS = 128
SAMPLE_ROWS = 1 << 15
MIN_SAMPLE_PER_LIST = 8
REPLICAS = 4
CLOSURE_RATIO = 1.1
RECALL = 0.97
TRIAL_QUERIES = 256

# Approximate limits on the postings and queries compared in one call, regardless of list size or query skew.
SHARD_POSTINGS = 1 << 15
SHARD_QUERIES = 1 << 14

_RATIOS = [1.0, *(1 + 0.01 * 1.2**step for step in range(32)), math.inf]
_FOUND = "query_id bigint, vec_id bigint, score double"
_NO_KEY = np.iinfo(np.int64).min


def _snapshot_valid_vectors(vectors: DataFrame) -> Snapshot:
    norm = sqrt(
        aggregate("embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    with_norm_df = vectors.select(
        col("vec_id").cast("long"), "embedding", norm.alias("norm")
    )
    valid_df = with_norm_df.filter(
        isnotnull("vec_id") & (col("norm") > 0) & (col("norm") < math.inf)
    )
    metrics = {"width": F.max(size("embedding")), "scale": F.max("norm")}
    return snapshot(first_per_group(valid_df, ["vec_id"], ["embedding"]), **metrics)


def _sample_rows(stored: Snapshot, rows: int) -> pa.Table:
    """Return a deterministic sample of at most ``rows`` rows."""
    sample_key = random.uniform("vec_id")
    return (
        stored.df.filter(sample_key < 2 * rows / max(1, stored.rows))
        .orderBy(sample_key)
        .limit(rows)
        .toArrow()
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, truncated or zero-padded to ``width`` columns."""
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(rows), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    ).to_numpy()
    return matrix[:, :width]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


class SphereProjection(NamedTuple):
    """Projects queries and vectors (dimension ``width``, norm at most ``scale``) onto the unit sphere."""

    width: int
    scale: float

    def of_vectors(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        scaled = _to_matrix(rows, self.width) / self.scale
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )

    def of_queries(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return np.column_stack(
            [_normalize_rows(_to_matrix(rows, self.width)), np.zeros(len(rows))]
        )


def _top_k_neighbours(
    queries: pa.Table,
    postings: pa.Table,
    probe_groups: Sequence[tuple[np.ndarray, np.ndarray]],
    k: int,
    sphere: SphereProjection,
) -> pa.Table:
    """Return the top ``k`` neighbours of each query, excluding self-matches.

    ``probe_groups`` pairs row indices of ``queries`` with the row indices of the postings they probe.
    Candidates are encoded as integer keys that rank by score, then by smaller id. Their exact scores are summed
    one dimension at a time, so that a pair has the same score in every task.
    """
    vec_ids, first_idx, inverse_idx = np.unique(
        postings["vec_id"].to_numpy(), return_index=True, return_inverse=True
    )
    query_matrix = _to_matrix(queries, sphere.width)
    vectors = _to_matrix(postings.take(first_idx), sphere.width)
    n_candidates = (k + 1) * np.bincount(inverse_idx).max(initial=1)
    scaled_queries = _normalize_rows(query_matrix) / sphere.scale
    top_keys = np.full((len(query_matrix), n_candidates), _NO_KEY)
    for query_idx, posting_idx in probe_groups:
        list_vectors = vectors[inverse_idx[posting_idx]].T
        for chunk in chunks(len(query_idx), len(posting_idx) + n_candidates):
            score_bits = (
                (scaled_queries[query_idx[chunk]] @ list_vectors + 0.0)
                .astype(np.float32)
                .view(np.int32)
            )
            keys = (
                (score_bits ^ (score_bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32
            ) - inverse_idx[posting_idx]
            top_keys[query_idx[chunk]] = np.partition(
                np.hstack([top_keys[query_idx[chunk]], keys]), -n_candidates
            )[:, -n_candidates:]
    top_keys = np.sort(top_keys)[:, ::-1]
    query_ids = queries["vec_id"].to_numpy()
    candidate_idx = -top_keys & 0xFFFFFFFF
    is_valid = (top_keys != _NO_KEY) & (np.diff(top_keys, prepend=_NO_KEY) != 0)
    is_valid[is_valid] = (
        vec_ids[candidate_idx[is_valid]] != query_ids[np.nonzero(is_valid)[0]]
    )
    rows, cols = np.nonzero(is_valid & (np.cumsum(is_valid, axis=1) <= k))
    candidate_idx = candidate_idx[rows, cols]
    scores = np.zeros(len(rows))
    for dim in range(sphere.width):
        scores += query_matrix[rows, dim] * vectors[candidate_idx, dim]
    return pa.table(
        {"query_id": query_ids[rows], "vec_id": vec_ids[candidate_idx], "score": scores}
    )


def _scan_all(
    batches: Iterator[pa.RecordBatch],
    queries: pa.Table,
    k: int,
    sphere: SphereProjection,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_pairs = [(np.arange(len(queries)), np.arange(len(batch)))]
        yield from _top_k_neighbours(
            queries, pa.table(batch), all_pairs, k, sphere
        ).to_batches()


def _rows_by_list(list_ids: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(list_ids)
    starts = run_starts(list_ids[order])
    return dict(zip(list_ids[order[starts]], np.split(rows[order], starts[1:])))


def _scan_lists(
    postings: pa.Table, probes: pa.Table, k: int, sphere: SphereProjection
) -> pa.Table:
    postings_by_list = _rows_by_list(
        postings["list"].to_numpy(), np.arange(len(postings))
    )
    probed_lists = probes["lists"].combine_chunks()
    queries_by_list = _rows_by_list(
        probed_lists.flatten().to_numpy(),
        probed_lists.value_parent_indices().to_numpy(),
    )
    probe_groups = [
        (queries_by_list[list_id], postings_by_list[list_id])
        for list_id in queries_by_list
        if list_id in postings_by_list
    ]
    return _top_k_neighbours(probes, postings, probe_groups, k, sphere)


def _assign_postings(
    batches: Iterator[pa.RecordBatch], graph: CentroidGraph, sphere: SphereProjection
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, list_ids = graph.assign(sphere.of_vectors(batch), REPLICAS, CLOSURE_RATIO)
        yield batch.take(rows).append_column("list", list_ids.astype(np.int32))


class ShardRouter(NamedTuple):
    """Routes queries to shards of the posting lists.

    Lists are concatenated, with list ``i`` at offset ``bounds[i]``, and split into shards of size ``shard_postings``.
    """

    graph: CentroidGraph
    sphere: SphereProjection
    bounds: np.ndarray
    shard_postings: int

    def select(
        self, queries: pa.Table | pa.RecordBatch, ratio: float, k: int
    ) -> np.ndarray:
        """Return a query-by-list probe mask, widening the ratio for queries that may get fewer than ``k`` neighbours."""
        points = self.sphere.of_queries(queries)
        sizes = np.diff(self.bounds)
        probe_mask = np.zeros((len(points), len(sizes)), bool)
        pending_idx = np.arange(len(points))
        for probe_ratio in [
            ratio,
            *(candidate for candidate in _RATIOS if candidate > ratio),
        ]:
            probe_mask[pending_idx] = self.graph.select(
                points[pending_idx], probe_ratio
            ) & (sizes > 0)
            pending_idx = pending_idx[
                probe_mask[pending_idx] @ sizes < (k + 1) * REPLICAS
            ]
        return probe_mask

    def route(
        self, batches: Iterator[pa.RecordBatch], ratio: float, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per query and shard, with the lists to probe in that shard."""
        first_shards = self.bounds[:-1] // self.shard_postings
        n_shards = (self.bounds[1:] - 1) // self.shard_postings - first_shards + 1
        for queries in (
            batch[chunk]
            for batch in batches
            for chunk in chunks(len(batch), n_shards.sum())
        ):
            rows, list_ids = np.nonzero(self.select(queries, ratio, k))
            shards = expand_ranges(first_shards[list_ids], n_shards[list_ids])
            rows = np.repeat(rows, n_shards[list_ids])
            list_ids = np.repeat(list_ids, n_shards[list_ids])
            starts = run_starts(rows, shards)
            probed_lists = pa.ListArray.from_arrays(
                np.append(starts, len(rows)).astype(np.int32), list_ids.astype(np.int32)
            )
            yield queries.take(rows[starts]).append_column(
                "shard", shards[starts]
            ).append_column("lists", probed_lists)


class Calibration(NamedTuple):
    ratio: float
    recall: float


@dataclass(frozen=True)
class PostingIndex:
    """An index of valid ``vectors``, their ``postings`` (``vec_id``, ``embedding``, ``list``) and a shard router."""

    vectors: DataFrame
    postings: DataFrame
    router: ShardRouter

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        list_size: int = LIST_VECTORS,
        sample_size: int = SAMPLE_ROWS,
    ) -> PostingIndex:
        """Index all valid rows. Centroids are fitted on at most ``sample_size`` vectors and sent to every task."""
        vector_snapshot = _snapshot_valid_vectors(vectors)
        sphere = SphereProjection(
            vector_snapshot.stats["width"] or 1, vector_snapshot.stats["scale"] or 1.0
        )
        points = sphere.of_vectors(_sample_rows(vector_snapshot, sample_size))
        n_lists = max(
            1,
            min(
                math.ceil(vector_snapshot.rows / list_size),
                len(points) // MIN_SAMPLE_PER_LIST,
            ),
        )
        graph = CentroidGraph.fit(
            points if len(points) else np.zeros((1, sphere.width + 1)), n_lists
        )
        valid_df = vector_snapshot.df.drop("norm")
        schema = StructType(list(valid_df.schema)).add("list", "integer")
        postings_df = snapshot(
            valid_df.mapInArrow(
                partial(_assign_postings, graph=graph, sphere=sphere), schema
            )
        ).df
        sizes = dict(postings_df.groupBy("list").count().collect())
        bounds = lengths_to_offsets(
            [sizes.get(list_id, 0) for list_id in range(len(graph.centroids))]
        )
        return cls(
            valid_df, postings_df, ShardRouter(graph, sphere, bounds, SHARD_POSTINGS)
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = RECALL
    ) -> Calibration:
        """Return the smallest ratio that reaches the target ``recall``, along with its measured recall.

        Ground truth comes from a brute-force search for up to ``TRIAL_QUERIES`` sampled queries.
        """
        return self._calibrate(_snapshot_valid_vectors(queries), k, recall)

    def _calibrate(self, queries: Snapshot, k: int, recall: float) -> Calibration:
        query_sample = _sample_rows(queries, TRIAL_QUERIES)
        scan = partial(_scan_all, queries=query_sample, k=k, sphere=self.router.sphere)
        ground_truth_df = broadcast(
            _rank_neighbours(self.vectors.mapInArrow(scan, _FOUND), k)
        )
        true_postings = (
            self.postings.join(ground_truth_df, "vec_id")
            .select("query_id", "rank", "list")
            .toArrow()
        )
        rows = pc.index_in(true_postings["query_id"], query_sample["vec_id"]).to_numpy()
        list_ids = true_postings["list"].to_numpy()
        neighbour_keys = (
            rows.astype(np.int64) * (k + 1) + true_postings["rank"].to_numpy()
        )
        for ratio in _RATIOS:
            hits = neighbour_keys[
                self.router.select(query_sample, ratio, k)[rows, list_ids]
            ]
            measured_recall = (
                len(sorted_distinct(hits)) / len(sorted_distinct(neighbour_keys))
                if len(neighbour_keys)
                else 1.0
            )
            if measured_recall >= recall:
                break
        return Calibration(ratio, measured_recall)

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = RECALL,
        ratio: float | None = None,
    ) -> DataFrame:
        """Return the approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact inner product ``score``.

        Ties are broken by smaller id, and a vector with the query's own id is excluded. A query returns fewer than
        ``k`` rows only if there are no more candidates. Pass ``ratio`` to skip calibration.
        """
        if k < 1:
            raise ValueError("Ask for at least one neighbour")
        query_snapshot = _snapshot_valid_vectors(queries)
        router = self.router
        ratio = ratio or self._calibrate(query_snapshot, k, recall).ratio
        valid_df = query_snapshot.df.drop("norm")
        schema = (
            StructType(list(valid_df.schema))
            .add("shard", "long")
            .add("lists", ArrayType(IntegerType()))
        )
        probes_df = snapshot(
            valid_df.mapInArrow(partial(router.route, ratio=ratio, k=k), schema)
        ).df
        salt_counts_df = snapshot(
            probes_df.groupBy("shard").agg(
                ceil(count("*") / SHARD_QUERIES).alias("lanes")
            )
        ).df

        start, end = (
            long_array(router.bounds)[col("list") + offset] for offset in (0, 1)
        )
        shard = int_div(
            start + random.uniform_int(end - start, "vec_id"), router.shard_postings
        )
        all_salts = explode(sequence(lit(0).cast("long"), col("lanes") - 1))
        salted_postings_df = (
            self.postings.withColumn("shard", shard)
            .join(salt_counts_df, "shard")
            .withColumn("lane", all_salts)
        )
        salted_probes_df = probes_df.join(salt_counts_df, "shard").withColumn(
            "lane", random.uniform_int(col("lanes"), "vec_id")
        )
        cogrouped = (
            salted_postings_df.drop("lanes")
            .groupBy("shard", "lane")
            .cogroup(salted_probes_df.drop("lanes").groupBy("shard", "lane"))
        )
        sphere = router.sphere
        candidates_df = cogrouped.applyInArrow(
            lambda postings, probes: _scan_lists(postings, probes, k, sphere), _FOUND
        )
        return _rank_neighbours(candidates_df.distinct(), k)


def _rank_neighbours(candidates_df: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        candidates_df, ["query_id"], [desc("score"), "vec_id"], k
    ).select("query_id", "rank", "vec_id", "score")


@frees_scratch
def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = RECALL
) -> DataFrame:
    """Build an index over ``vectors`` and run a single search; see :meth:`PostingIndex.search`."""
    return PostingIndex.build(vectors).search(queries, k, recall)
