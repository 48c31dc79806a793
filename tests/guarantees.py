"""Brute-force output checks, computed from the input tables, for jobs without a reference SQL query.

``VALIDITY_CHECKS`` apply to any input. ``ACCURACY_CHECKS`` require a graph with realistic structure.
"""

from __future__ import annotations

import math
import struct
from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import datetime
from functools import cached_property
from itertools import accumulate, islice
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import Row

from tests import brute_force
from tests.support import assert_same_rows, run_duckdb_query

VALIDITY_CHECKS: dict[str, Callable] = {}
ACCURACY_CHECKS: dict[str, Callable] = {}


def register_check(registry: dict[str, Callable], job: str) -> Callable:
    return lambda check: registry.setdefault(job, check)


class Input:
    """A dataset's tables as plain Python values."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def rows(self, sql: str) -> list[tuple]:
        return run_duckdb_query(self.data_dir, sql).fetchall()

    @cached_property
    def user_rows(self) -> list[int | None]:
        return [node for (node,) in self.rows("SELECT id FROM nodes_user")]

    @cached_property
    def ids(self) -> list[int]:
        return sorted(set(self.user_rows) - {None})

    @cached_property
    def pairs(self) -> list[tuple]:
        return self.rows("SELECT source, target FROM edges_follows")

    @cached_property
    def directed(self) -> brute_force.Adjacency:
        return brute_force.build_adjacency(self.ids, self.pairs)

    @cached_property
    def undirected(self) -> brute_force.Adjacency:
        return brute_force.build_adjacency(self.ids, self.pairs, directed=False)


@register_check(VALIDITY_CHECKS, "generate_kronecker_graph")
def kronecker_bits_follow_the_weights(data: Input, rows: list[Row]) -> None:
    levels = max(1, math.ceil(math.log2(max(len(data.pairs), 1))))
    assert sorted(row.edge_no for row in rows) == list(range(2 << levels))
    assert all(0 <= endpoint < 1 << levels for row in rows for endpoint in row[1:])
    for bit in range(levels):
        quadrant_counts = Counter(
            2 * (row.source >> bit & 1) + (row.target >> bit & 1) for row in rows
        )
        frequencies = [quadrant_counts[quadrant] / len(rows) for quadrant in range(4)]
        assert frequencies == pytest.approx(
            [0.57, 0.19, 0.19, 0.05], abs=2 / math.sqrt(1 << levels)
        )


@register_check(VALIDITY_CHECKS, "minimum_spanning_forest")
def the_forest_is_that_of_taking_links_in_order(data: Input, rows: list[Row]) -> None:
    weighted_edges = data.rows(
        "SELECT source, target, weight FROM edges_follows WHERE weight > 0 AND isfinite(weight)"
    )
    valid_edges = [
        (weight, *sorted(endpoints))
        for *endpoints, weight in weighted_edges
        if set(endpoints) <= data.directed.keys()
    ]
    assert_same_rows(rows, brute_force.spanning_forest(valid_edges))


@register_check(VALIDITY_CHECKS, "generate_and_export")
def all_formats_hold_the_same_ring(data: Input, rows: list[Row]) -> None:
    n = max(3, len(data.user_rows))
    formats = ["csv", "tables", "snap", "snap_binary", "graphdb"]
    assert_same_rows(
        rows,
        [(name, f"cycle_{n}_random", n, n, 2, 2, rows[0].id_sum) for name in formats],
    )


@register_check(VALIDITY_CHECKS, "randomize_node_ids")
def new_ids_are_distinct_and_keep_degrees(data: Input, rows: list[Row]) -> None:
    valid_edges = [pair for pair in data.pairs if set(pair) <= data.directed.keys()]
    out_degrees = Counter(source for source, _ in valid_edges)
    in_degrees = Counter(target for _, target in valid_edges)
    expected = [(node, out_degrees[node], in_degrees[node]) for node in data.ids]
    assert_same_rows(
        [(row.id, row.out_degree, row.in_degree) for row in rows], expected
    )
    assert len({row.new_id for row in rows} & set(range(10 * len(rows)))) == len(rows)


@register_check(VALIDITY_CHECKS, "generate_scramble_convert")
def slices_hold_the_path_neighbours(data: Input, rows: list[Row]) -> None:
    n = len(data.user_rows)
    assert sorted(row.path_id for row in rows) == list(range(n))
    assert [row.csr_index for row in sorted(rows, key=lambda row: row.new_id)] == list(
        range(n)
    )
    for row in rows:
        neighbours = [
            node for node in (row.path_id - 1, row.path_id + 1) if 0 <= node < n
        ]
        assert row[3:] == (
            len(neighbours),
            min(neighbours, default=None),
            max(neighbours, default=None),
        )


@register_check(VALIDITY_CHECKS, "export_snap_binary_attributes")
def binary_records_match_packing_by_hand(data: Input, rows: list[Row]) -> None:
    def pack_string(value: str | None) -> bytes:
        return struct.pack("<I", len((value or "").encode())) + (value or "").encode()

    def pack_int32(value: int | None) -> bytes:
        return struct.pack(
            "<i", value if value is not None and -(2**31) <= value < 2**31 else 0
        )

    def pack_float32(value: float | None) -> bytes:
        with np.errstate(over="ignore"):
            return np.array(value or 0.0, "<f4").tobytes()

    uint32_users_clause = "FROM nodes_user WHERE id BETWEEN 0 AND 4294967295"
    nodes = data.rows(
        f"SELECT id, min(age), min(club) {uint32_users_clause} GROUP BY id ORDER BY id"
    )
    edges = data.rows(
        "SELECT source, target, since, weight FROM edges_follows "
        f"WHERE source IN (SELECT id {uint32_users_clause}) AND target IN (SELECT id {uint32_users_clause}) ORDER BY ALL"
    )
    records = [
        ("header", b"SNAP" + struct.pack("<4I", 1, len(nodes), len(edges), 7)),
        *[("node", struct.pack("<I", node[0])) for node in nodes],
        ("node_names", pack_int32(2) + pack_string("age") + pack_string("club")),
        *[
            ("node_values", pack_int32(age) + pack_string(club))
            for _, age, club in nodes
        ],
        *[("edge", struct.pack("<2I", *edge[:2])) for edge in edges],
        ("edge_names", pack_int32(2) + pack_string("since") + pack_string("weight")),
        *[
            ("edge_values", pack_int32(since) + pack_float32(weight))
            for *_, since, weight in edges
        ],
    ]
    offsets = accumulate((len(content) for _, content in records), initial=0)
    assert_same_rows(
        rows,
        [
            (offset, section, content.hex())
            for offset, (section, content) in zip(offsets, records)
        ],
    )


@register_check(VALIDITY_CHECKS, "stream_assign_indices")
def indices_are_dense(data: Input, rows: list[Row]) -> None:
    assert {row.id: row.n_mentions for row in rows} == Counter(
        n for pair in data.pairs for n in pair if n is not None
    )
    assert sorted(row.csr_index for row in rows) == list(
        range(len({row.id for row in rows}))
    )


@register_check(VALIDITY_CHECKS, "strong_components")
def strong_components_match(data: Input, rows: list[Row]) -> None:
    assert_same_rows(rows, brute_force.strong_components(data.directed))


@register_check(VALIDITY_CHECKS, "core_numbers")
def core_numbers_match(data: Input, rows: list[Row]) -> None:
    assert_same_rows(rows, brute_force.core_numbers(data.undirected))


@register_check(VALIDITY_CHECKS, "pagerank")
def every_score_is_within_one_percent(data: Input, rows: list[Row]) -> None:
    assert dict(rows) == pytest.approx(brute_force.pagerank(data.directed), rel=0.01)
    assert sum(row.score for row in rows) == pytest.approx(1 if rows else 0)


@register_check(VALIDITY_CHECKS, "modularity_communities")
def communities_have_the_reported_modularity(data: Input, rows: list[Row]) -> None:
    members = defaultdict(list)
    for row in rows:
        members[row.community].append(row.id)
    modularity = brute_force.modularity(
        data.undirected, {row.id: row.community for row in rows}
    )
    assert sorted(row.id for row in rows) == data.ids
    assert_same_rows(
        rows,
        [
            (n, min(group), len(group), modularity)
            for group in members.values()
            for n in group
        ],
    )


@register_check(ACCURACY_CHECKS, "modularity_communities")
def modularity_is_high(data: Input, rows: list[Row]) -> None:
    assert rows[0].modularity > 0.5


@register_check(VALIDITY_CHECKS, "partition_graph_balanced")
def blocks_are_balanced(data: Input, rows: list[Row]) -> None:
    block_ids = {row.id: row.block for row in rows}
    cut_counts = {
        node: sum(block_ids[neighbour] != block_ids[node] for neighbour in neighbours)
        for node, neighbours in data.undirected.items()
    }
    assert_same_rows(
        rows,
        [
            (node, block_ids[node], len(neighbours), cut_counts[node])
            for node, neighbours in data.undirected.items()
        ],
    )
    assert set(block_ids.values()) <= set(range(8))
    assert all(
        size <= math.ceil(1.1 * len(rows) / 8)
        for size in Counter(block_ids.values()).values()
    )


@register_check(ACCURACY_CHECKS, "partition_graph_balanced")
def few_links_are_cut(data: Input, rows: list[Row]) -> None:
    assert sum(row.n_cut for row in rows) <= 0.7 * sum(row.degree for row in rows)


@register_check(VALIDITY_CHECKS, "approx_betweenness")
def only_nodes_on_shortest_paths_have_betweenness(data: Input, rows: list[Row]) -> None:
    exact = brute_force.betweenness(data.directed)
    assert sorted(row.id for row in rows) == data.ids
    assert all(0 <= row.betweenness <= (1 if exact[row.id] else 0) for row in rows)


@register_check(ACCURACY_CHECKS, "approx_betweenness")
def betweenness_is_near_the_exact_one(data: Input, rows: list[Row]) -> None:
    exact = brute_force.betweenness(data.directed)
    estimates = dict(rows)
    assert all(
        abs(estimates[node] - expected) <= 3 * (2 * 0.05 * math.sqrt(expected))
        for node, expected in exact.items()
    )
    assert (
        np.median(
            [
                abs(estimates[node] / expected - 1)
                for node, expected in exact.items()
                if expected
            ]
        )
        < 0.2
    )
    assert (
        len(
            set.intersection(
                *(
                    set(sorted(scores, key=scores.get)[-40:])
                    for scores in (estimates, exact)
                )
            )
        )
        >= 32
    )


@register_check(VALIDITY_CHECKS, "approx_reach_counts")
def reach_is_mostly_within_a_fifth(data: Input, rows: list[Row]) -> None:
    reach = {(row.id, row.hops): row.reach for row in rows}
    reachable = {node: {node} for node in data.ids}
    assert len(rows) == 3 * len(data.ids)
    assert all(
        1 <= reach[node, 1] <= reach[node, 2] <= reach[node, 3] for node in data.ids
    )
    for hops in (1, 2, 3):
        reachable = {
            node: {node}.union(*map(reachable.get, targets))
            for node, targets in data.directed.items()
        }
        ratios = [reach[node, hops] / len(reachable[node]) for node in data.ids]
        assert sum(0.8 <= ratio <= 1.2 for ratio in ratios) >= 0.95 * len(ratios)


def _get_clubs_and_counts(data: Input) -> tuple[dict[int, str], Counter]:
    clubs = dict(
        data.rows(
            "SELECT id, min(club) FROM nodes_user WHERE id IS NOT NULL AND club <> '' GROUP BY id"
        )
    )
    return clubs, Counter(club for node, club in clubs.items() if node % 5)


@register_check(VALIDITY_CHECKS, "predict_club")
def predicted_clubs_are_training_labels(data: Input, rows: list[Row]) -> None:
    clubs, train_label_counts = _get_clubs_and_counts(data)
    expected = [
        (node, node in clubs, clubs.get(node))
        for node in data.ids
        if node not in clubs or node % 5 == 0
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert {row.predicted_club for row in rows} <= train_label_counts.keys()


@register_check(ACCURACY_CHECKS, "predict_club")
def clubs_beat_the_commonest_one(data: Input, rows: list[Row]) -> None:
    [(majority_label, _)] = _get_clubs_and_counts(data)[1].most_common(1)
    assert (
        fmean(
            (row.label == row.predicted_club) - (row.label == majority_label)
            for row in rows
            if row.held_out
        )
        >= 0.2
    )


def _split_edges_by_time(
    data: Input,
) -> tuple[brute_force.Adjacency, brute_force.Adjacency]:
    dated_edges = data.rows(
        "SELECT source, target, min(created_at) FROM edges_follows GROUP BY ALL"
    )
    dated_edges = [edge for edge in dated_edges if edge[2] is not None]
    train_edges = {edge[:2] for edge in dated_edges if edge[2] < datetime(2025, 10, 1)}
    test_edges = {edge[:2] for edge in dated_edges} - train_edges
    return brute_force.build_adjacency(
        data.ids, train_edges
    ), brute_force.build_adjacency(data.ids, test_edges)


@register_check(VALIDITY_CHECKS, "predict_links")
def every_follower_gets_ten_new_candidates(data: Input, rows: list[Row]) -> None:
    train_graph, _ = _split_edges_by_time(data)
    counts = {
        node: min(10, len(train_graph) - 1 - len(targets))
        for node, targets in train_graph.items()
        if targets
    }
    assert_same_rows(
        [row[:2] for row in rows],
        [(node, rank + 1) for node in counts for rank in range(counts[node])],
    )
    assert len({(row.id, row.candidate) for row in rows}) == len(rows)
    assert all(
        candidate in train_graph
        and candidate != node
        and candidate not in train_graph[node]
        for node, _, candidate in rows
    )


@register_check(ACCURACY_CHECKS, "predict_links")
def links_beat_popularity(data: Input, rows: list[Row]) -> None:
    train_graph, test_graph = _split_edges_by_time(data)
    in_degrees = Counter(
        target for targets in train_graph.values() for target in targets
    )
    nodes_by_popularity = sorted(
        train_graph, key=lambda node: (-in_degrees[node], node)
    )
    baseline_hits = sum(
        len(
            test_graph[node].intersection(
                islice(
                    (n for n in nodes_by_popularity if n != node and n not in targets),
                    10,
                )
            )
        )
        for node, targets in train_graph.items()
        if targets
    )
    assert (
        sum(row.candidate in test_graph[row.id] for row in rows) >= 1.5 * baseline_hits
    )


def _get_average_ratings(data: Input, comparison: str) -> list[tuple]:
    return data.rows(
        "SELECT source, target, avg(stars) FROM edges_likes WHERE source NOT NULL AND target NOT NULL AND liked_on "
        f"NOT NULL AND stars BETWEEN 1 AND 5 GROUP BY ALL HAVING max(liked_on) {comparison} DATE '2025-11-01'"
    )


@register_check(VALIDITY_CHECKS, "predict_topic_stars")
def every_held_out_pair_is_rated(data: Input, rows: list[Row]) -> None:
    assert_same_rows([row[:3] for row in rows], _get_average_ratings(data, ">="))
    assert all(1 <= row.predicted <= 5 for row in rows)


@register_check(ACCURACY_CHECKS, "predict_topic_stars")
def ratings_beat_their_mean(data: Input, rows: list[Row]) -> None:
    train_mean = fmean(rating for *_, rating in _get_average_ratings(data, "<"))
    true_ratings = [row.rating for row in rows]
    assert math.dist(true_ratings, [row.predicted for row in rows]) <= 0.95 * math.dist(
        true_ratings, [train_mean] * len(rows)
    )


@register_check(VALIDITY_CHECKS, "learn_node_embeddings")
def linked_nodes_have_unit_vectors(data: Input, rows: list[Row]) -> None:
    assert_same_rows(
        [row[:3] for row in rows],
        [(n, i, len(data.undirected[n])) for i, n in enumerate(data.ids)],
    )
    for row in rows:
        dim_and_norm = row.embedding and (
            len(row.embedding),
            math.hypot(*row.embedding),
        )
        assert dim_and_norm == (
            pytest.approx((32, 1), abs=1e-3) if row.degree else None
        )


@register_check(ACCURACY_CHECKS, "learn_node_embeddings")
def neighbours_lie_closer_than_strangers(data: Input, rows: list[Row]) -> None:
    vectors = {row.id: np.array(row.embedding) for row in rows if row.degree}
    neighbour_similarity = fmean(
        vectors[node] @ vectors[neighbour]
        for node, neighbours in data.undirected.items()
        for neighbour in neighbours
    )
    vector_sum = sum(vectors.values())
    n = len(vectors)
    assert neighbour_similarity - (vector_sum @ vector_sum - n) / (n * (n - 1)) >= 0.3


@register_check(VALIDITY_CHECKS, "fit_kronecker_generator")
def fitted_weights_are_probabilities(data: Input, rows: list[Row]) -> None:
    [fit] = rows
    weights = [fit.p00, fit.p01, fit.p10, fit.p11]
    assert min(weights) > 0 and sum(weights) == pytest.approx(1)
    log_out_degrees = [
        math.log(len(targets)) for targets in data.directed.values() for _ in targets
    ]
    assert fit.real_mean_log_out == pytest.approx(fmean(log_out_degrees or [0]))


@register_check(ACCURACY_CHECKS, "fit_kronecker_generator")
def fitted_weights_give_more_alike_degrees_than_the_default_ones(
    data: Input, rows: list[Row]
) -> None:
    [fit] = rows
    real_edges = np.array(
        [
            (source, target)
            for source, targets in data.directed.items()
            for target in targets
        ]
    ).T

    def compute_log_degrees(endpoints: np.ndarray) -> np.ndarray:
        degrees = np.unique(endpoints, return_counts=True)[1]
        return np.log(np.sort(degrees.repeat(degrees)))

    def compute_degree_distance(weights: list[float]) -> float:
        quadrants = np.random.default_rng(0).choice(
            4, (fit.n_edges, fit.levels), p=weights
        )
        sampled_edges = [
            bits @ (1 << np.arange(fit.levels))
            for bits in (quadrants >> 1, quadrants & 1)
        ]
        return sum(
            np.abs(compute_log_degrees(real) - compute_log_degrees(sampled)).mean()
            for real, sampled in zip(real_edges, sampled_edges)
        )

    assert compute_degree_distance(
        [fit.p00, fit.p01, fit.p10, fit.p11]
    ) < 0.6 * compute_degree_distance([0.57, 0.19, 0.19, 0.05])
    for moment in ("mean_log_out", "mean_log_in"):
        assert 0.5 < math.exp(fit[f"generated_{moment}"] - fit[f"real_{moment}"]) < 2
