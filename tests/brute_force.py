"""Brute-force reference implementations used to verify the Spark graph algorithms."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np

Adjacency = dict[int, set[int]]


def build_adjacency(
    ids: Iterable[int], edges: Iterable[tuple[int, int]], directed: bool = True
) -> Adjacency:
    graph = {node: set() for node in ids}
    for source, target in edges:
        if source != target and source in graph and target in graph:
            graph[source].add(target)
            if not directed:
                graph[target].add(source)
    return graph


def shortest_path_counts(graph: Adjacency, root: int) -> tuple[dict[int, int], Counter]:
    """Return the hop distance and number of shortest paths to every node reachable from ``root``."""
    distances = {root: 0}
    path_counts = Counter({root: 1})
    queue = [root]
    for node in queue:
        for target in graph[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
            if distances[target] == distances[node] + 1:
                path_counts[target] += path_counts[node]
    return distances, path_counts


def hop_distances(graph: Adjacency, root: int) -> dict[int, int]:
    return shortest_path_counts(graph, root)[0]


def strong_components(graph: Adjacency) -> list[tuple[int, int, int]]:
    reversed_graph = build_adjacency(
        graph, [(target, source) for source in graph for target in graph[source]]
    )
    assignments = {}
    for node in sorted(graph):
        if node not in assignments:
            members = (
                hop_distances(graph, node).keys()
                & hop_distances(reversed_graph, node).keys()
            )
            assignments |= {member: (member, node, len(members)) for member in members}
    return list(assignments.values())


def core_numbers(graph: Adjacency) -> list[tuple[int, int, int]]:
    remaining_degrees = {node: len(neighbors) for node, neighbors in graph.items()}
    cores = []
    core_number = 0
    while remaining_degrees:
        node = min(remaining_degrees, key=remaining_degrees.get)
        core_number = max(core_number, remaining_degrees.pop(node))
        cores.append((node, len(graph[node]), core_number))
        for neighbor in graph[node] & remaining_degrees.keys():
            remaining_degrees[neighbor] -= 1
    return cores


def pagerank(graph: Adjacency) -> dict[int, float]:
    index = {node: i for i, node in enumerate(graph)}
    transition_matrix = np.zeros((len(graph), len(graph)))
    for node, neighbors in graph.items():
        targets = neighbors or graph
        transition_matrix[[index[target] for target in targets], index[node]] = 1 / len(
            targets
        )
    teleport = np.full(len(graph), 0.15 / max(len(graph), 1))
    return dict(
        zip(
            graph,
            np.linalg.solve(np.eye(len(graph)) - 0.85 * transition_matrix, teleport),
        )
    )


def betweenness(graph: Adjacency) -> dict[int, float]:
    n_nodes = len(graph)
    bfs_results = [shortest_path_counts(graph, root) for root in graph]
    distances = np.array(
        [[hops.get(node, np.inf) for node in graph] for hops, _ in bfs_results]
    )
    path_counts = np.array(
        [[counts[node] for node in graph] for _, counts in bfs_results], dtype=float
    )
    centrality = {}
    for i, node in enumerate(graph):
        on_shortest_path = np.add.outer(distances[:, i], distances[i]) == distances
        dependencies = (
            np.outer(path_counts[:, i], path_counts[i])
            * on_shortest_path
            / np.maximum(path_counts, 1)
        )
        dependencies[i] = dependencies[:, i] = 0
        centrality[node] = dependencies.sum() / max((n_nodes - 1) * (n_nodes - 2), 1)
    return centrality


def modularity(graph: Adjacency, community: dict[int, int]) -> float:
    volumes = Counter(
        community[node] for node, neighbors in graph.items() for _ in neighbors
    )
    internal_arcs = sum(
        community[u] == community[v]
        for u, neighbors in graph.items()
        for v in neighbors
    )
    total_volume = max(volumes.total(), 1)
    return internal_arcs / total_volume - sum(
        (volume / total_volume) ** 2 for volume in volumes.values()
    )


def spanning_forest(
    edges: Iterable[tuple[float, int, int]],
) -> list[tuple[int, int, float, int]]:
    components, forest_edges = {}, []
    for weight, source, target in sorted(edges):
        if target not in components.get(source, {source}):
            merged = components.get(source, {source}) | components.get(target, {target})
            components.update(dict.fromkeys(merged, merged))
            forest_edges.append((source, target, weight))
    return [(*edge, min(components[edge[0]])) for edge in forest_edges]
