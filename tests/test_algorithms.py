"""Tests for graph algorithms on worst-case topologies: long chains, nested cycles and hubs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise, product
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import lit

from edgeloom.algorithms import betweenness, chains, components, cores, paths, two_hop
from edgeloom.algorithms.communities import modularity_communities
from edgeloom.algorithms.forest import minimum_spanning_forest
from edgeloom.algorithms.similarity import candidate_pairs, similar_nodes
from edgeloom.algorithms.topology import Topology
from edgeloom.algorithms.two_hop import top_two_hop
from edgeloom.learning.labels import propagate_known_labels
from edgeloom.learning.ratings import fit_ratings
from edgeloom.storage import scratch
from tests import brute_force
from tests.support import assert_same_rows, create_graph, table

CHAIN = random.Random(0).sample(range(10_000), 400)


def create_topology_and_adjacency(
    session, pairs: list, directed: bool
) -> tuple[Topology, brute_force.Adjacency]:
    ids = sorted({-1, *[node for pair in pairs for node in pair]})
    tables = create_graph(session, ids, pairs).only_tables()
    return Topology.of(*tables, directed), brute_force.build_adjacency(
        ids, pairs, directed
    )


def random_pairs(n_nodes: int, n_pairs: int) -> list[tuple[int, int]]:
    rng = random.Random(n_pairs)
    return [(rng.randrange(n_nodes), rng.randrange(n_nodes)) for _ in range(n_pairs)]


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with AQE disabled, which speeds up iterations and shows the algorithms don't depend on it."""
    non_adaptive_session = spark.newSession()
    non_adaptive_session.conf.set("spark.sql.adaptive.enabled", "false")
    return non_adaptive_session


@pytest.fixture
def writes(monkeypatch) -> list[int]:
    """Record the row count of each intermediate table written, as a proxy for iteration count and cost."""
    row_counts = []
    original_write = scratch.write_measured

    def counting_write(df, path, **aggregates):
        stats = original_write(df, path, **aggregates)
        row_counts.append(stats["rows"])
        return stats

    monkeypatch.setattr(scratch, "write_measured", counting_write)
    return row_counts


def test_connected_components_converge_quickly_on_long_chain(session, writes):
    graph, _ = create_topology_and_adjacency(
        session, list(pairwise(CHAIN)), directed=False
    )
    assert_same_rows(
        components.connected_components(graph),
        [(-1, -1, 1), *[(n, min(CHAIN), 400) for n in CHAIN]],
    )
    assert len(writes) < 25


def test_largest_component_breaks_ties_by_smallest_id(session):
    graph, _ = create_topology_and_adjacency(session, [(5, 6), (9, 2)], directed=False)
    assert_same_rows(components.largest_component(graph), [(2,), (9,)])


def test_strong_components_on_long_ring_and_chain_of_cycles(session, writes):
    ring, tail = CHAIN[:300], CHAIN[300:]
    pairs = [*pairwise(CHAIN), (ring[-1], ring[0]), *zip(tail[2::4], tail[::4])]
    graph, adjacency = create_topology_and_adjacency(session, pairs, directed=True)
    assert_same_rows(
        components.strong_components(graph), brute_force.strong_components(adjacency)
    )
    assert len(writes) < 80


def test_bfs_uses_shortcuts_on_unidirectional_and_bidirectional_chains(
    session, writes, monkeypatch
):
    monkeypatch.setattr(chains, "STEPS_BEFORE_SHORTCUTS", 2)
    pairs = [
        *pairwise(CHAIN),
        *pairwise(CHAIN[:200:-1]),
        (CHAIN[20], CHAIN[390]),
        *product(CHAIN[5:], CHAIN[:2]),
    ]
    graph, adjacency = create_topology_and_adjacency(session, pairs, directed=True)
    tree = paths.breadth_first_tree(graph, table(session, [CHAIN[:1]], "id bigint"))
    assert dict(tree.select("id", "hops").collect()) == {
        -1: None,
        **brute_force.hop_distances(adjacency, CHAIN[0]),
    }
    assert len(writes) < 40


def test_core_numbers_converge_quickly_on_long_tail(session, writes, monkeypatch):
    monkeypatch.setattr(cores, "STEPS_PER_COLLAPSE", 3)
    tail = [node + 100 for node in CHAIN]
    graph, adjacency = create_topology_and_adjacency(
        session, [*random_pairs(40, 110), (0, tail[0]), *pairwise(tail)], directed=False
    )
    assert_same_rows(cores.core_numbers(graph), brute_force.core_numbers(adjacency))
    assert len(writes) < 70


def test_late_iterations_write_only_changed_rows(session, writes):
    tail = range(1000, 1020)
    pairs = [*random_pairs(300, 3000), (0, tail[0]), *pairwise(tail)]
    graph, adjacency = create_topology_and_adjacency(session, pairs, directed=False)
    assert_same_rows(cores.core_numbers(graph), brute_force.core_numbers(adjacency))
    assert median(writes[-8:]) < 10

    graph, adjacency = create_topology_and_adjacency(
        session, [*pairs, *zip(tail, tail[2:])], directed=True
    )
    tree = paths.breadth_first_tree(graph, table(session, [(1,)], "id bigint"))
    assert dict(
        tree.filter("hops >= 0").select("id", "hops").collect()
    ) == brute_force.hop_distances(adjacency, 1)
    assert max(writes[-6:]) < 10


def test_multi_source_bfs_packs_multiple_roots_per_row(session):
    graph, adjacency = create_topology_and_adjacency(
        session, random_pairs(70, 700), directed=True
    )
    expected = []
    for root_index, root in enumerate(adjacency):
        frontier, visited, distance = {root}, {root}, 0
        while frontier:
            expected += [(root_index, node, distance) for node in frontier]
            frontier = {
                target for node in frontier for target in adjacency[node]
            } - visited
            visited, distance = visited | frontier, distance + 1
    levels = scratch.snapshot(
        paths.hop_levels(
            graph, table(session, enumerate(adjacency), "root int, id bigint")
        )
    )
    assert_same_rows(
        paths.explode_roots(levels.df).select("root", "id", "distance"), expected
    )
    assert levels.rows < len(expected) / 8


def test_betweenness_is_exact_when_all_nodes_are_roots(session, monkeypatch):
    monkeypatch.setattr(betweenness, "ROOTS_PER_SWEEP", 16)
    graph, adjacency = create_topology_and_adjacency(
        session, random_pairs(25, 70), directed=True
    )
    expected = [
        (node, float(centrality))
        for node, centrality in brute_force.betweenness(adjacency).items()
    ]
    assert_same_rows(betweenness.estimate_betweenness(graph), expected)


def test_betweenness_needs_few_iterations_on_long_chain(session, writes, monkeypatch):
    monkeypatch.setattr(betweenness, "ROOTS_PER_SWEEP", 512)
    graph, _ = create_topology_and_adjacency(
        session, list(pairwise(CHAIN)), directed=True
    )
    expected = [
        (node, position * (399 - position) / (400 * 399))
        for position, node in enumerate(CHAIN)
    ]
    assert betweenness.required_root_count(
        0.05
    ) == 100 and betweenness.required_root_count(0.02) > len(CHAIN)
    assert_same_rows(
        betweenness.estimate_betweenness(graph, error=0.02), [(-1, 0.0), *expected]
    )
    assert len(writes) < len(CHAIN) / 2


def test_label_propagation_converges_quickly_on_long_chain(session, writes):
    graph, _ = create_topology_and_adjacency(
        session, [*pairwise(CHAIN), (-2, -3)], directed=False
    )
    seeds = table(
        session,
        [(CHAIN[0], "rare"), (-2, "common"), (-3, "common")],
        "id bigint, label string",
    )
    assert_same_rows(
        propagate_known_labels(graph, seeds),
        [(-1, "common"), *[(node, "rare") for node in CHAIN[1:]]],
    )
    assert len(writes) < 40


def test_label_propagation_can_predict_label_ranked_fifth_by_every_neighbor(session):
    """Each of ten intermediate nodes gets two votes for each of four unique labels and one for a shared label."""
    voters = {
        100 * middle + n: (middle, f"{middle}-{n // 2}")
        for middle, n in product(range(1, 11), range(8))
    }
    voters |= {100 * middle + 8: (middle, "shared") for middle in range(1, 11)}
    pairs = [(voter, middle) for voter, (middle, _) in voters.items()] + [
        (0, middle) for middle in range(1, 11)
    ]
    seeds = table(
        session,
        [(voter, label) for voter, (_, label) in voters.items()],
        "id bigint, label string",
    )
    predicted = dict(
        propagate_known_labels(
            create_topology_and_adjacency(session, pairs, directed=False)[0], seeds
        ).collect()
    )
    assert predicted[0] == "shared" and predicted[1] == "1-0"


def test_fit_ratings_converges_to_ridge_solution(session):
    rows = [
        (user, item, float(1 + (user * item) % 5))
        for user, item in set(random_pairs(12, 50))
    ]
    ratings = table(session, rows, "source bigint, target bigint, rating double")
    design = np.array(
        [
            [column in (user, 12 + item) for column in range(24)]
            for user, item, _ in rows
        ],
        float,
    )
    values = np.array([rating for *_, rating in rows])
    biases = np.linalg.solve(
        design.T @ design + 2 * np.eye(24), design.T @ (values - values.mean())
    )
    predicted = {
        row[:2]: row.predicted
        for row in fit_ratings(ratings, tolerance=1e-9).predict(ratings).collect()
    }
    assert [predicted[row[:2]] for row in rows] == pytest.approx(
        (values.mean() + design @ biases).clip(1, 5), abs=1e-4
    )


def test_minimum_spanning_forest_breaks_ties_deterministically(strained):
    weights = {
        tuple(sorted(pair)): float(sum(pair) % 3 + 1)
        for pair in random_pairs(90, 130)
        if pair[0] != pair[1]
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    actual = minimum_spanning_forest(
        table(strained, rows, "source bigint, target bigint, weight double")
    )
    assert_same_rows(
        actual,
        brute_force.spanning_forest(
            (weight, *edge) for edge, weight in weights.items()
        ),
    )


def generate_skewed_follows(n_users: int, n_accounts: int) -> list[tuple[int, int]]:
    """Generate edges in which each user (IDs from 1000) follows six of ``n_accounts`` popular accounts."""
    rng = random.Random(n_users)
    return [
        (1000 + user, account)
        for user in range(n_users)
        for account in rng.sample(range(n_accounts), 6)
    ]


@pytest.mark.parametrize("size", [3000, 9000])
def test_candidate_pairs_scale_linearly_on_skewed_graph(session, size):
    """Bucketing by account alone would produce about ``size`` / 50 pairs per user."""
    assert (
        candidate_pairs(
            create_topology_and_adjacency(
                session, generate_skewed_follows(size, 200), directed=False
            )[0],
            0.5,
            5,
        ).count()
        < 25 * size
    )


@pytest.mark.parametrize("size", [2000, 5000])
def test_two_hop_does_not_replicate_hub_adjacency_lists_per_follower(
    session, writes, monkeypatch, size
):
    """Each account follows 1% of users. Only twelve entries from each of seven lists are read per user."""
    monkeypatch.setattr(two_hop, "MAX_PATHS_PER_ARC", 4)
    hub_edges = [
        (hub, 1000 + user)
        for user in range(size)
        for hub in random.Random(user).sample(range(200), 2)
    ]
    graph, _ = create_topology_and_adjacency(
        session, generate_skewed_follows(size, 200) + hub_edges, directed=True
    )
    assert top_two_hop(
        graph.over(graph.arcs.withColumn("score", lit(1))), 5
    ).count() == 5 * (size + 200)
    assert max(writes) <= 7 * 12 * size + 200 * 200


def test_modularity_detects_loosely_connected_cliques(session):
    cliques = [range(start, start + 6) for start in range(0, 24, 6)]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)] + [
        (0, 6),
        (7, 12),
        (13, 18),
    ]
    actual = modularity_communities(
        create_topology_and_adjacency(session, pairs, directed=False)[0]
    ).select("id", "community")
    assert_same_rows(
        actual,
        [(-1, -1), *[(node, clique[0]) for clique in cliques for node in clique]],
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7])
def test_similar_nodes_matches_brute_force_jaccard(strained, threshold):
    graph, adjacency = create_topology_and_adjacency(
        strained,
        [*random_pairs(25, 70), *product(range(20, 30), range(6))],
        directed=False,
    )
    eligible_nodes = [node for node in adjacency if len(adjacency[node]) >= 3]
    pairs = [
        (a, b, len(adjacency[a] & adjacency[b]) / len(adjacency[a] | adjacency[b]))
        for a, b in combinations(eligible_nodes, 2)
    ]
    assert_same_rows(
        similar_nodes(graph, threshold, min_degree=3),
        [pair for pair in pairs if pair[2] >= threshold],
    )


@pytest.mark.parametrize("with_priors", [False, True])
def test_two_hop_ranking_is_exact_with_multiple_hubs(strained, with_priors):
    rng = random.Random(5)
    hub_edges = [
        pair
        for hub, node in product(range(4), range(60))
        for pair in ((hub, node), (node, hub))
    ]
    graph, adjacency = create_topology_and_adjacency(
        strained, random_pairs(60, 80) + rng.sample(hub_edges, 260), directed=True
    )
    priors = {node: rng.randrange(3) for node in adjacency if with_priors}
    expected = []
    for node, targets in adjacency.items():
        scores = Counter(priors if targets else {})
        scores.update(
            candidate for middle in targets for candidate in adjacency[middle]
        )
        ranked = sorted(
            scores.keys() - targets - {node},
            key=lambda candidate: (-scores[candidate], candidate),
        )
        expected += [
            (node, rank, candidate, scores[candidate])
            for rank, candidate in enumerate(ranked[:3], start=1)
        ]
    priors_df = (
        table(strained, priors.items(), "candidate bigint, score bigint")
        if with_priors
        else None
    )
    scored_graph = graph.over(graph.arcs.withColumn("score", lit(1)))
    assert_same_rows(top_two_hop(scored_graph, 3, priors=priors_df), expected)
