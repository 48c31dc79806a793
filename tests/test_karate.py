"""Test CSR conversion of Zachary's karate club graph (1977) with sparse node IDs."""

from __future__ import annotations

from itertools import accumulate

from edgeloom import Graph, to_csr, write_csr
from tests.support import collect_by_position, table

# Adjacency list with each undirected edge listed once, under its smaller node ID.
FRIENDS = {
    3: [80, 308],
    14: [80, 308],
    19: [74, 87, 104, 126, 167],
    30: [268, 302],
    41: [80, 96, 302],
    43: [80, 87, 308],
    54: [80, 87, 174, 308, 333],
    74: [183, 318],
    75: [80, 87, 150, 167, 333],
    80: [96, 174, 211, 218, 268, 302, 306, 308, 318, 333],
    87: [104, 126, 143, 150, 161, 167, 194, 228, 236, 266, 282, 305, 318],
    96: [268],
    104: [167, 236],
    126: [183, 333],
    143: [167],
    150: [167, 308],
    161: [167],
    167: [228, 266, 305, 318, 333],
    174: [211, 306, 308, 333],
    183: [318],
    194: [333],
    268: [302],
    282: [318, 333],
    306: [308, 333],
    308: [333],
}

# Node degrees in ascending ID order.
DEGREES = [
    2,
    2,
    5,
    2,
    3,
    3,
    5,
    3,
    5,
    16,
    17,
    3,
    4,
    4,
    2,
    4,
    2,
    12,
    6,
    3,
    2,
    2,
    1,
    2,
    2,
    2,
    4,
    3,
    4,
    2,
    4,
    9,
    6,
    10,
]

MANIFEST = """\
CREATE NODE TABLE nodes(id INT64, club STRING, PRIMARY KEY(id)) WITH (storage = './karate_csr/karate');
CREATE REL TABLE edges(FROM nodes TO nodes) WITH (storage = './karate_csr/karate');
"""


def test_writes_expected_csr_arrays_and_manifest(strained, tmp_path):
    pairs = [
        (node_id, neighbor)
        for node_id, neighbors in FRIENDS.items()
        for neighbor in neighbors
    ]
    node_ids = sorted({node_id for pair in pairs for node_id in pair})
    nodes_df = table(
        strained,
        [(node_id, "") for node_id in reversed(node_ids)],
        "id bigint, club string",
    )
    edges_df = table(
        strained,
        [pair[:: 1 if sum(pair) % 2 else -1] for pair in pairs],
        "source bigint, target bigint",
    )
    bundle = write_csr(
        to_csr(Graph.of(nodes_df, edges_df)),
        str(tmp_path / "karate_csr"),
        "karate",
        single_file=True,
    )

    assert (bundle.n_nodes, bundle.n_edges, bundle.directed) == (34, 156, False)
    assert collect_by_position(bundle.indptr("edges"), "ptr") == list(
        accumulate(DEGREES, initial=0)
    )
    expected_targets = [
        index
        for source in node_ids
        for index, target in enumerate(node_ids)
        if tuple(sorted((source, target))) in pairs
    ]
    assert collect_by_position(bundle.indices("edges"), "target") == expected_targets
    assert (tmp_path / "karate_csr" / "schema.cypher").read_text() == MANIFEST
