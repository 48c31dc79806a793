"""Byte-level tests for the graph import and export formats."""

from __future__ import annotations

import csv
import io
import struct

import pytest

from edgeloom import Graph, read_csv, read_snap_binary, read_snap_text
from edgeloom.plans.exports import import_snap_binary
from edgeloom.sinks.graphdb import write_graphdb_import
from edgeloom.sinks.snap_binary import set_aside_oversized, write_snap_binary
from edgeloom.sinks.text import write_csv, write_snap_text
from edgeloom.sources.text import find_malformed_snap_lines
from tests.datasets import TEXTS
from tests.support import (
    assert_same_rows,
    collect_by_position,
    read_concatenated_bytes,
    create_graph,
    table,
    list_visible_names,
)

PAIRS = [(0, 1), (1, 2), (2, 3), (3, 4), (4, 0), (1, 3)]
PLAIN_FILE = b"SNAP" + struct.pack(
    "<21I",
    1,
    5,
    6,
    1,
    *range(5),
    *[endpoint for pair in sorted(PAIRS) for endpoint in pair],
)
FILE_WITH_ATTRIBUTES = bytes.fromhex("""
    534e4150 01000000 02000000 02000000 06000000
    01000000 ffffffff
    03000000 02000000 6f6e 04000000 72616e6b 02000000 c3a9
    00000000 00000000 00000000
    01000000 feffffff 03000000 e282ac
    01000000 ffffffff ffffffff 01000000
    01000000 01000000 77
    cdcc4c3f 9a99993f
    """)


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_output_matches_stdlib_writer(spark, tmp_path, single_file):
    users = list(enumerate(TEXTS))
    graph = Graph.of(
        table(spark, users, "id bigint, club string"),
        table(spark, [], "target int, source int"),
    )
    write_csv(
        create_graph(spark, [99], [(99, 99)]), str(tmp_path / "g"), not single_file
    )
    write_csv(graph, str(tmp_path / "g"), single_file)

    expected = io.StringIO()
    csv.writer(expected).writerows(users)
    nodes_path = tmp_path / "g_nodes.csv"
    assert all(
        part.read_bytes().startswith(b"id,club\r\n")
        for part in ([nodes_path] if single_file else nodes_path.glob("p*"))
    )
    assert (
        read_concatenated_bytes(nodes_path).replace(
            b"id,club\r\n", b"", 1 if single_file else -1
        )
        == expected.getvalue().encode()
    )
    assert read_concatenated_bytes(tmp_path / "g_edges.csv") == b"source,target\r\n"
    restored_df, _ = read_csv(
        spark, str(tmp_path / "g"), "id bigint, club string"
    ).only_tables()
    assert_same_rows(restored_df, [(node_id, club or None) for node_id, club in users])


@pytest.mark.parametrize("single_file", [False, True])
def test_snap_text_has_single_leading_header(spark, tmp_path, single_file):
    path = tmp_path / "ring.v2.snap"
    write_snap_text(create_graph(spark, range(7), PAIRS), str(path), single_file)
    name_line, counts_line, *edge_lines, last_line = (
        read_concatenated_bytes(path).decode().split("\n")
    )
    assert (name_line, counts_line, last_line, path.is_file()) == (
        "# ring graph",
        "# Nodes: 7 Edges: 6",
        "",
        single_file,
    )
    assert sorted(edge_lines) == [
        f"{source} {target}" for source, target in sorted(PAIRS)
    ]
    assert_same_rows(read_snap_text(spark, str(path)).edges["edges"], PAIRS)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_accepts_lf_and_crlf_and_validates_header(spark, tmp_path, line_end):
    (tmp_path / "g_nodes.csv").write_text(
        line_end.join(["id,club", '1,"a\r\nb"', "2,c", ""]), newline=""
    )
    (tmp_path / "g_edges.csv").write_text(
        line_end.join(["source,target", "1,2", "2,1", ""]), newline=""
    )
    nodes_df, edges_df = read_csv(
        spark, str(tmp_path / "g"), "id bigint, club string"
    ).only_tables()
    assert_same_rows(nodes_df, [(1, "a\r\nb"), (2, "c")])
    assert_same_rows(edges_df, [(1, 2), (2, 1)])
    (tmp_path / "g_edges.csv").write_text(line_end.join(["1,2", "2,1", ""]), newline="")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path / "g")).edges["edges"].collect()


def test_malformed_snap_lines_are_not_silently_dropped(spark, tmp_path):
    (path := tmp_path / "g.snap").write_text("# comment\n\n1 2\n3\n4 x\n5\t6\r\n")
    with pytest.raises(Exception, match="no edge"):
        read_snap_text(spark, str(path)).edges["edges"].collect()
    assert_same_rows(
        read_snap_text(spark, str(path), skip_malformed=True).edges["edges"],
        [(1, 2), (5, 6)],
    )
    assert_same_rows(find_malformed_snap_lines(spark, str(path)), [("3",), ("4 x",)])


def test_graphdb_import_preserves_properties_named_like_internal_columns(
    spark, tmp_path
):
    edges_df = table(
        spark,
        [(0, 1, 7, 8, 9)],
        "source bigint, target bigint, _from int, source_row int, _status int",
    )
    assert_same_rows(
        write_graphdb_import(Graph.of(spark.range(2), edges_df), str(tmp_path))[
            "edges"
        ],
        edges_df,
    )


def test_write_snap_text_rejects_null_endpoint(spark, tmp_path):
    with pytest.raises(Exception, match="null endpoint"):
        write_snap_text(create_graph(spark, [1], [(1, None)]), str(tmp_path / "g.snap"))
    assert list_visible_names(tmp_path) == []


@pytest.mark.parametrize("single_file", [False, True])
def test_write_snap_binary_without_attributes(spark, tmp_path, single_file):
    write_snap_binary(
        create_graph(spark, range(4, -1, -1), PAIRS),
        str(tmp_path / "a b" / "g.bin"),
        single_file,
    )
    assert read_concatenated_bytes(tmp_path / "a b" / "g.bin") == PLAIN_FILE


def test_binary_attributes_are_sorted_by_name_and_aligned_with_rows(spark, tmp_path):
    max_id = 2**32 - 1
    nodes_df = table(
        spark,
        [(max_id, "€", -2, True), (1, None, None, None)],
        "id bigint, `é` string, rank int, on boolean",
    )
    edges_df = table(
        spark,
        [(1.2, max_id, 1), (0.8, 1, max_id)],
        "w double, source bigint, target bigint",
    )
    write_snap_binary(
        Graph.of(nodes_df, edges_df, directed=False), str(tmp_path / "g.bin")
    )
    assert read_concatenated_bytes(tmp_path / "g.bin") == FILE_WITH_ATTRIBUTES


@pytest.mark.parametrize("node", [(-1, 0), (2**32, 0), (None, 0), (1, 2**31)])
def test_values_outside_32_bit_range_raise_or_are_quarantined(spark, tmp_path, node):
    edges_df = table(spark, [(0, node[0])], "source bigint, target bigint")
    graph = Graph.of(table(spark, [(0, 5), node], "id bigint, age bigint"), edges_df)
    with pytest.raises(Exception, match="fit 32"):
        write_snap_binary(graph, str(tmp_path / "g.bin"))
    valid_graph, quarantined_tables = set_aside_oversized(graph)
    id_in_range = node[0] == 1
    assert_same_rows(
        valid_graph.nodes["nodes"], [(0, 5), (1, None)] if id_in_range else [(0, 5)]
    )
    assert_same_rows(
        quarantined_tables["oversized_nodes"],
        [(*node, ["age" if id_in_range else "id"])],
    )
    assert_same_rows(
        quarantined_tables["oversized_edges"],
        [] if id_in_range else [(0, node[0], ["target"])],
    )


@pytest.mark.parametrize("piece_bytes", [7, 1000])
def test_binary_decoding_is_independent_of_chunk_size(strained, tmp_path, piece_bytes):
    (tmp_path / "in").mkdir()
    for offset in range(0, len(PLAIN_FILE), piece_bytes):
        (tmp_path / "in" / f"piece-{offset}").write_bytes(
            PLAIN_FILE[offset : offset + piece_bytes]
        )
    path = (
        tmp_path / "in"
        if piece_bytes < len(PLAIN_FILE)
        else tmp_path / "in" / "piece-0"
    )
    records_df = import_snap_binary(strained, str(path), str(tmp_path / "out"))
    expected_edges = [
        ("edge", record_no, *pair) for record_no, pair in enumerate(sorted(PAIRS))
    ]
    assert_same_rows(
        records_df,
        [("node", node_id, node_id, None) for node_id in range(5)] + expected_edges,
    )
    assert list_visible_names(tmp_path / "out") == ["edges.parquet", "nodes.parquet"]


def test_large_ids_are_read_as_unsigned(spark, tmp_path):
    (tmp_path / "g.bin").write_bytes(
        b"SNAP" + struct.pack("<5I", 1, 1, 0, 0, 2**32 - 1)
    )
    graph = read_snap_binary(spark, str(tmp_path / "g.bin"))
    nodes_df, edges_df = graph.only_tables()
    assert (
        collect_by_position(nodes_df, "id", "record_no"),
        edges_df.count(),
        graph.directed,
    ) == ([2**32 - 1], 0, False)


# These files are corrupted on purpose for the test.
@pytest.mark.parametrize(
    ("content", "message"),
    [
        pytest.param(b"SNIP" + PLAIN_FILE[4:], "SNAP header", id="mark"),
        pytest.param(PLAIN_FILE[:10], "SNAP header", id="short header"),
        pytest.param(b"SNAP\x02" + PLAIN_FILE[5:], "version 2", id="version"),
        pytest.param(PLAIN_FILE[:-1], "length", id="cut off"),
        pytest.param(PLAIN_FILE + b"\0", "length", id="too long"),
        pytest.param(FILE_WITH_ATTRIBUTES, "attribute sections", id="attributes"),
    ],
)
def test_read_snap_binary_rejects_corrupt_or_unsupported_files(
    spark, tmp_path, content, message
):
    (tmp_path / "g.bin").write_bytes(content)
    with pytest.raises(ValueError, match=message):
        read_snap_binary(spark, str(tmp_path / "g.bin"))


def test_graphdb_import_enforces_primary_key_and_referential_integrity(spark, tmp_path):
    nodes_df = table(
        spark, [(1, "b"), (1, "a"), (2, "c"), (None, "d")], "id bigint, status string"
    )
    edges_df = table(
        spark,
        [(1, 2), (1, 2), (2, 2), (None, 9), (9, 8), (1, 9)],
        "source bigint, target bigint",
    )
    output_tables = write_graphdb_import(
        Graph.of(nodes_df, edges_df), str(tmp_path), single_file=True
    )
    assert_same_rows(output_tables["nodes"], [(1, "a"), (2, "c")])
    assert_same_rows(output_tables["edges"], [(1, 2), (1, 2), (2, 2)])
    assert_same_rows(
        output_tables["rejected_nodes"],
        [(1, "b", "duplicate_key"), (None, "d", "null_key")],
    )
    expected_rejected = [
        (None, 9, "null_endpoint"),
        (9, 8, "unknown_source"),
        (1, 9, "unknown_target"),
    ]
    assert_same_rows(output_tables["rejected_edges"], expected_rejected)
    assert (tmp_path / "import.cypher").read_text().splitlines() == [
        "DROP TABLE IF EXISTS edges;",
        "DROP TABLE IF EXISTS nodes;",
        "CREATE NODE TABLE nodes(id INT64, status STRING, PRIMARY KEY(id));",
        "CREATE REL TABLE edges(FROM nodes TO nodes);",
        "COPY nodes FROM 'nodes.parquet';",
        "COPY edges FROM 'edges.parquet';",
    ]
