from __future__ import annotations

import random
from itertools import combinations

import pytest

from edgeloom.llm import jaccard, jobs
from tests.llm.corpora import (
    documents,
    generate_near_duplicate_corpus,
    lowercase_ascii,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, dataset


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(lowercase_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def find_similar_pairs(rows, width: int = 5, percent: int = 75) -> set[tuple[int, int]]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    pairs = combinations(
        sorted(doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2
    )
    return {
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    }


def reference_clusters(rows, width: int = 5, percent: int = 75) -> list[tuple]:
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for left_id, right_id in find_similar_pairs(rows, width, percent):
        merged = clusters[left_id] | clusters[right_id]
        clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles(text, width)), min(clusters[doc_id]))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    ("seed", "vocabulary", "width", "percent"), [(1, 500, 5, 75), (2, 12, 2, 40)]
)
def test_clusters_match_all_pairs_reference(crowded, seed, vocabulary, width, percent):
    rows = generate_near_duplicate_corpus(seed, vocabulary=vocabulary)
    result_df = jaccard.near_duplicate_classes(documents(crowded, rows), width, percent)
    assert_same_rows(result_df, reference_clusters(rows, width, percent))


def test_pairs_and_membership_cover_all_similar_pairs(crowded):
    rows = generate_near_duplicate_corpus(3)
    pairs, membership = jaccard.similar_pairs(documents(crowded, rows))
    representatives = dict(membership.collect())
    edges = {(row.source, row.target) for row in pairs.collect()} | {
        (doc_id, doc_id) for doc_id in representatives.values()
    }
    actual = {
        pair
        for pair in combinations(sorted(representatives), 2)
        if tuple(sorted(map(representatives.get, pair))) in edges
    }
    assert actual == find_similar_pairs(rows)


def test_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "a b c d e f g"),
        (3, "p q r s t u v"),
        (4, "p q r s t u"),
    ]
    result_df = jaccard.near_duplicate_classes(documents(spark, rows))
    assert_same_rows(result_df, [(1, 4, 1), (2, 3, 1), (3, 3, 3), (4, 2, 4)])


def test_many_near_duplicates_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    base_words = generate_words(rng, 200)
    rows = []
    comparison_counts = []
    for doc_id in range(600):
        edit_positions = rng.sample(range(200), 3)
        rows.append(
            (
                doc_id,
                " ".join(
                    f"edit{doc_id}" if i in edit_positions else word
                    for i, word in enumerate(base_words)
                ),
            )
        )
    original_verify = jaccard._GroupJoin.verified

    def count_and_verify(join, pairs):
        comparison_counts.append(pairs.rows)
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard._GroupJoin, "verified", count_and_verify)
    assert_same_rows(
        jaccard.near_duplicate_classes(documents(spark, rows)), reference_clusters(rows)
    )
    assert sum(comparison_counts) < 20 * len(rows)


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    rows = [
        (5, "a b c"),
        (3, "A b  c"),
        (3, "A b  c"),
        (None, "a b c"),
        (None, "a b c"),
        (7, None),
        (8, None),
    ]
    conflicting_columns = "size", "block", "component_id", "carried_0", "_rank"
    deduplicated_df = jaccard.drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), *conflicting_columns)
    )
    assert deduplicated_df.columns == ["doc_id", "text", *conflicting_columns]
    assert_same_rows(
        deduplicated_df, [(*row, *conflicting_columns) for row in rows[2:]]
    )


def test_rows_with_same_id_are_treated_as_one_document(spark):
    rows = [(1, "a"), (9, "a"), (9, "b"), (4, "b"), (None, "b")]
    result_df = jaccard.near_duplicate_classes(documents(spark, rows))
    assert_same_rows(
        result_df, [(1, 1, 1), (9, 1, 1), (9, 1, 1), (4, 1, 1), (None, 1, None)]
    )


def test_empty_table(spark):
    assert jaccard.near_duplicate_classes(documents(spark, [])).collect() == []


def test_job_matches_reference_on_sample_data(spark):
    expected = reference_clusters(read_sample_rows("documents", "doc_id", "text"))
    assert_same_rows(jobs.find_near_duplicates(spark, dataset("sf0.001")), expected)
