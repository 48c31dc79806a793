from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from edgeloom.llm import jobs, neighbours
from edgeloom.llm.neighbours import PostingIndex, nearest_neighbours
from tests.llm.corpora import read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, dataset, table


def embeddings(spark, rows):
    return table(spark, rows, "vec_id bigint, embedding array<float>")


def generate_clustered_vectors(
    n_rows: int, width: int = 16, spread_of_norms: float = 0.0
) -> list[tuple[int, list[float]]]:
    rng = np.random.default_rng(n_rows)
    points = rng.normal(size=(40, width))[
        rng.integers(40, size=n_rows)
    ] + 0.4 * rng.normal(size=(n_rows, width))
    points *= np.exp(spread_of_norms * rng.normal(size=(n_rows, 1))) / np.linalg.norm(
        points, axis=1, keepdims=True
    )
    return list(enumerate(points.astype(np.float32).tolist()))


def validate_and_measure_recall(results, rows, query_ids, k: int) -> float:
    """Validate result ranks and scores, and return recall@k against a brute-force search."""
    vectors = dict(rows)
    matches_by_query = defaultdict(list)
    hits = 0
    for row in sorted(results):
        matches_by_query[row.query_id].append(row)
    assert sorted(matches_by_query) == sorted(query_ids)
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    for query_id, matches in matches_by_query.items():
        scores = (matrix * vectors[query_id]).sum(axis=1)
        assert [row.rank for row in matches] == list(range(1, k + 1)) and len(
            {query_id, *(row[2] for row in matches)}
        ) == k + 1
        assert matches == sorted(matches, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in matches] == pytest.approx(
            [scores[ids == row.vec_id][0] for row in matches], rel=1e-12
        )
        exact_top_k = [
            vec_id
            for vec_id in ids[np.lexsort((ids, -scores))][: k + 1]
            if vec_id != query_id
        ][:k]
        hits += len({row.vec_id for row in matches}.intersection(exact_top_k))
    return hits / (k * len(matches_by_query))


@pytest.mark.parametrize("spread_of_norms", [0.0, 0.5])
def test_recall_across_shards_and_query_partitions(
    strained, monkeypatch, spread_of_norms
):
    monkeypatch.setattr(neighbours, "SHARD_POSTINGS", 700)
    monkeypatch.setattr(neighbours, "SHARD_QUERIES", 50)
    monkeypatch.setattr(neighbours, "TRIAL_QUERIES", 100)
    rows = generate_clustered_vectors(4000, spread_of_norms=spread_of_norms)
    results = nearest_neighbours(
        embeddings(strained, rows), embeddings(strained, rows[::10]), 10
    ).collect()
    assert validate_and_measure_recall(results, rows, range(0, 4000, 10), 10) >= 0.93


def test_posting_lists_are_balanced_replicated_and_mostly_pruned(spark):
    rows = generate_clustered_vectors(6000)
    index = PostingIndex.build(embeddings(spark, rows), list_size=50)
    queries_df = embeddings(spark, rows[::50])
    list_sizes = np.diff(index.router.bounds)
    assert (
        index.postings.select("vec_id").distinct().count()
        == 6000
        < list_sizes.sum()
        <= neighbours.REPLICAS * 6000
    )
    assert list_sizes.max() <= 3 * list_sizes.mean()
    ratio, recall = index.calibrate(queries_df, 10)
    assert (
        recall >= neighbours.RECALL
        and index.router.select(queries_df.toArrow(), ratio, 10).mean() < 0.1
    )
    results = index.search(queries_df, 10, ratio=ratio).collect()
    assert validate_and_measure_recall(
        results, rows, range(0, 6000, 50), 10
    ) == pytest.approx(recall)


def test_recall_with_skew_from_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_POSTINGS", 200)
    rows = generate_clustered_vectors(1500)
    rows = [
        (vec_id, rows[0][1] if vec_id % 3 == 0 else vector) for vec_id, vector in rows
    ]
    results = nearest_neighbours(
        embeddings(spark, rows), embeddings(spark, rows[::30]), 5
    ).collect()
    assert validate_and_measure_recall(results, rows, range(0, 1500, 30), 5) == 1


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0]),
        (2, [2.0, 5.0]),
        (2, [9.0, 9.0]),
        (4, [-1.0, 0.0]),
        (None, [7.0, 7.0]),
    ]
    vectors_df = with_conflicting_columns(
        embeddings(spark, rows * 2 + list(enumerate(invalid_vectors, 10))),
        "norm",
        "list",
        "rank",
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10"), 20
    )
    assert_same_rows(result_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


@pytest.mark.parametrize(("n_vectors", "n_queries"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_queries_or_candidates(spark, n_vectors, n_queries):
    vectors_df, queries_df = (
        embeddings(spark, [(1, [1.0])][:size]) for size in (n_vectors, n_queries)
    )
    assert nearest_neighbours(vectors_df, queries_df, 3).collect() == []


def test_search_embeddings_recall_on_sample(spark):
    rows = read_sample_rows("embeddings", "vec_id", "embedding", folder="sf0.1")
    results = jobs.search_embeddings(spark, dataset("sf0.1")).collect()
    assert (
        validate_and_measure_recall(
            results, rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
        )
        >= 0.95
    )
