"""Tests for CSR conversion semantics, using graphs small enough to verify by hand."""

from __future__ import annotations

from dataclasses import replace
from itertools import accumulate, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeloom import Graph, load_graph, select_tables, to_csr
from edgeloom.functions.manifest import declared_endpoints
from edgeloom.operators.edges import project_edges, reverse_edges
from edgeloom.operators.encode import graph_metadata, packed_sort_key
from edgeloom.operators.nodes import (
    dense_ids,
    project_attributes,
    sort_nodes,
    widen_attributes,
)
from tests.support import assert_same_rows, collect_by_position, create_graph, table


def collect_csr_arrays(csr, edge_type: str = "edges") -> tuple[list[int], list[int]]:
    return collect_by_position(csr.indptr(edge_type), "ptr"), collect_by_position(
        csr.indices(edge_type), "target"
    )


def test_directed_typed_graph(demo):
    csr = to_csr(demo)
    assert collect_by_position(
        csr.mapping("user"), "original_node_id", "csr_index"
    ) == [75, 100, 250, 300]
    assert collect_csr_arrays(csr, "follows") == ([0, 0, 2, 3, 4], [2, 3, 3, 0])
    assert collect_csr_arrays(csr, "livesin") == ([0, 1, 2, 3, 4], [0, 2, 2, 1])
    assert_same_rows(graph_metadata(csr), [(7, 8, True)])


def test_undirected_graph_copies_properties_to_both_directions(demo):
    csr = to_csr(select_tables(demo, "nodes_user", "edges_follows"), directed=False)
    assert collect_csr_arrays(csr, "follows") == (
        [0, 1, 3, 5, 8],
        [3, 2, 3, 1, 3, 0, 1, 2],
    )
    assert collect_by_position(csr.indices("follows"), "since") == [
        2022,
        2020,
        2020,
        2020,
        2021,
        2022,
        2020,
        2021,
    ]
    assert_same_rows(graph_metadata(csr), [(4, 8, False)])


@pytest.mark.parametrize(
    ("ids", "pairs", "directed", "expected"),
    [
        pytest.param(
            [10, 20, 30], [(10, 10), (10, 20)], True, ([0, 1, 1, 1], [1]), id="loop"
        ),
        pytest.param(
            [10, 20, 30],
            [(10, 20), (20, 10)],
            False,
            ([0, 2, 4, 4], [1, 1, 0, 0]),
            id="mutual pair",
        ),
        pytest.param(
            [10, 20, 30],
            [(10, 99), (None, 20), (30, 10)],
            True,
            ([0, 0, 0, 1], [0]),
            id="unknown ends",
        ),
        pytest.param(
            [10, 10, 20], [(10, 20)], True, ([0, 1, 2, 2], [2, 2]), id="repeated key"
        ),
        pytest.param([10, 20, 30], [], True, ([0, 0, 0, 0], []), id="no edges"),
        pytest.param([], [(1, 2)], True, ([0], []), id="no nodes"),
    ],
)
def test_input_corner_cases(spark, ids, pairs, directed, expected):
    assert (
        collect_csr_arrays(to_csr(create_graph(spark, ids, pairs, directed)))
        == expected
    )


KEYS = st.none() | st.integers(-2, 5)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    ids=st.lists(KEYS, min_size=4),
    pairs=st.lists(st.tuples(KEYS, KEYS), min_size=10),
    directed=st.booleans(),
)
def test_csr_arrays_match_brute_force_conversion(spark, ids, pairs, directed):
    keys = sorted(ids, key=lambda key: (key is None, key))
    valid_pairs = [pair for pair in pairs if None not in pair and pair[0] != pair[1]]
    valid_pairs += [] if directed else [pair[::-1] for pair in valid_pairs]
    adjacency = [
        [
            j
            for j, target in enumerate(keys)
            for pair in valid_pairs
            if pair == (source, target)
        ]
        for source in keys
    ]
    expected = list(accumulate(map(len, adjacency), initial=0)), sum(adjacency, [])
    assert (
        collect_csr_arrays(to_csr(create_graph(spark, ids, pairs, directed)))
        == expected
    )


@pytest.mark.parametrize("n", [3, 2**31, 2**32, 2**45])
def test_packed_sort_key_preserves_entry_order_at_any_size(spark, n):
    indices = sorted({0, 1, n // 2, n - 1})
    entries = table(
        spark, product(indices, indices), "csr_source bigint, csr_target bigint"
    )
    keys = [key for (key,) in entries.select(packed_sort_key(n, n)).collect()]
    assert keys == sorted(keys)


def test_string_keys_sort_by_code_point_with_nulls_last(spark):
    keys = ["10", "9", "B", "b", "é", "￮", "\U0001d11e", None]
    mapping = dense_ids(
        table(spark, [(key,) for key in reversed(keys)], "`the.key` string")
    ).df
    assert collect_by_position(mapping, "original_node_id", "csr_index") == keys


def test_breaks_ties_by_remaining_columns_including_maps(spark):
    nodes = spark.sql(
        "SELECT * FROM VALUES (1, map('k', 2)), (1, map('k', 1)), (0, NULL) AS t(id, bag)"
    )
    assert collect_by_position(sort_nodes(nodes), "bag") == [None, {"k": 1}, {"k": 2}]
    edges = table(
        spark,
        [(2, 1, 0), (None, 1, 0), (1, 1, 0)],
        "weight int, target int, source int",
    )
    csr = to_csr(Graph.of(spark.range(2), edges, directed=True))
    assert collect_by_position(csr.indices("edges"), "weight") == [1, 2, None]


@pytest.mark.parametrize(
    ("policy", "kept"), [("equal_ids", [0, 0]), ("same_type", [0, 1]), ("keep", [1, 1])]
)
def test_self_loop_policies(spark, policy, kept):
    nodes = spark.range(1)
    loop = table(spark, [(0, 0)], "source bigint, target int")
    graph = Graph(
        {"a": nodes, "b": nodes},
        {"aa": loop, "ab": loop},
        {"aa": ("a", "a"), "ab": ("a", "b")},
        True,
    )
    assert [
        edge.entries().rows for edge in to_csr(graph, self_loops=policy).edges.values()
    ] == kept


@pytest.mark.parametrize(("limit", "per_type"), [(5, 2), (1, 0), (0, 4), (100, 4)])
def test_limit_is_split_across_edge_types(demo, limit, per_type):
    assert [
        edge.entries().rows for edge in to_csr(demo, limit=limit).edges.values()
    ] == [per_type] * 2


def test_limit_applies_before_adding_reverse_edges(strained):
    graph = create_graph(
        strained, range(6), [(5, 0), (4, 1), (0, 0), (2, 3)], directed=False
    )
    assert collect_csr_arrays(to_csr(graph, limit=2)) == (
        [0, 0, 1, 2, 3, 4, 4],
        [4, 3, 2, 1],
    )


def test_missing_endpoints_default_to_first_node_table(demo, caplog):
    csr = to_csr(replace(demo, endpoints={}))
    assert csr.edges["follows"].endpoints == ("city", "city", True)
    assert collect_csr_arrays(csr, "follows") == ([0, 0, 0, 0], [])
    assert "follows" in caplog.text and "livesin" in caplog.text


def test_string_endpoints_are_cast_to_numeric_keys(spark):
    edges = table(spark, [(0, "1"), (0, "one")], "source bigint, target string")
    assert collect_csr_arrays(
        to_csr(Graph.of(spark.range(2), edges, directed=True))
    ) == ([0, 1, 1], [1])


def test_invalid_graphs_and_options_fail_fast(spark, demo):
    error_cases = {
        "directed=True": lambda: to_csr(demo, directed=False),
        "no edge table": lambda: to_csr(replace(demo, edges={})),
        "no node table": lambda: to_csr(replace(demo, nodes={})),
        "no table edges_likes": lambda: select_tables(demo, edge_table="edges_likes"),
        "lacks the columns": lambda: to_csr(Graph.of(spark.range(1), spark.range(1))),
        "reserved": lambda: to_csr(
            replace(demo, nodes={"user": spark.range(1).toDF("_pos")})
        ),
        "self_loops": lambda: to_csr(demo, self_loops="some"),
        "negative": lambda: to_csr(demo, limit=-1),
    }
    for message, invalid_call in error_cases.items():
        with pytest.raises(ValueError, match=message):
            invalid_call()


def test_only_node_and_edge_tables_are_loaded(spark, tmp_path):
    for name in ("nodes.parquet", "nodes_city", "edges_Roads.parquet", "other.parquet"):
        spark.range(1).write.parquet(str(tmp_path / name))
    (tmp_path / "edges.txt").write_text("not a table")
    graph = load_graph(spark, str(tmp_path), str(tmp_path / "missing.cypher"))
    assert (list(graph.nodes), list(graph.edges), graph.endpoints) == (
        ["nodes", "city"],
        ["Roads"],
        {},
    )
    assert not graph.directed


def test_widen_attributes_raises_when_max_columns_exceeded(spark):
    with pytest.raises(ValueError, match="max_columns"):
        widen_attributes(
            spark.sql("SELECT map('a', 1, 'b', 2) AS bag"), "bag", max_columns=1
        )


def test_declared_endpoints_uses_first_pair_of_last_statement():
    manifest = "CREATE REL TABLE r(FROM a TO b);\ncreate  rel\ttable `R` (\n from `C` to D, FROM e TO f);"
    assert declared_endpoints(manifest) == {"r": ("c", "d")}


def test_projections(spark):
    edges = table(
        spark, [(None, 2, 1, "x")], "weight int, target int, source int, `a.b` string"
    )
    assert project_edges(edges).columns == ["source", "target", "weight", "a.b"]
    assert_same_rows(reverse_edges(edges), [(None, 1, 2, "x")])
    assert_same_rows(project_attributes(edges, {"weight": 0}), [(1, 2, 0)])


def test_widen_attributes_expands_map_to_sorted_columns(spark):
    nodes = spark.sql(
        "SELECT * FROM VALUES (1, map('b', 2, 'B', 3, 'id', 4)), (2, NULL) AS t(id, bag)"
    )
    wide_df, column_mapping = widen_attributes(nodes, "bag", 0)
    assert column_mapping == {"B": "B", "b": "b_", "id": "id_"}
    assert_same_rows(wide_df, [(1, 3, 2, 4), (2, 0, 0, 0)])
