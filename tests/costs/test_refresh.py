"""A refresh shuffles only rows that may have changed and uses compressed columns for CSR conversion."""

from __future__ import annotations

from edgeloom.model import Graph
from edgeloom.operators.changes import ChangeSpec, apply_changes
from edgeloom.operators.encode import encode_edges, to_csr
from edgeloom.storage.scratch import snapshot
from tests.costs.support import measure_shuffle_bytes, measure_shuffle_rows
from tests.support import assert_same_rows


def test_unchanged_rows_are_not_shuffled(session):
    edges = session.range(20_000).selectExpr(
        "nullif(id, 1) AS source", "id + 1 AS target"
    )
    change_log = edges.filter("source % 50 = 0").selectExpr(
        "*", "'drop' AS op", "source AS change_id", "1 AS changed_at"
    )
    merged = apply_changes(
        edges,
        change_log,
        ChangeSpec("put", "drop", {"source": "source", "target": "target"}, {}),
    )
    assert_same_rows(merged, edges.filter("source IS NULL OR source % 50 != 0"))
    assert measure_shuffle_rows(merged) < 3000


def test_edge_encoding_shuffles_compressed_columns(session, traffic, monkeypatch):
    monkeypatch.setattr("edgeloom.operators.packed.BLOCK_FILE_BYTES", 50_000)
    endpoint_exprs = (
        "pmod(xxhash64(id), 2000) AS source",
        "pmod(xxhash64(id, 1), 2100) AS target",
    )
    edges = snapshot(
        session.range(40_000)
        .selectExpr(*endpoint_exprs, "int(id % 9) AS since")
        .filter("source != target")
    ).df
    csr = to_csr(Graph.of(session.range(2000), edges, directed=True))
    [mapping], [edge_type] = map(csr.mapping, csr.nodes), csr.edges
    baseline_df = encode_edges(edges, mapping, mapping)
    assert_same_rows(csr.entries(edge_type), baseline_df)
    assert traffic[-1] < 0.6 * measure_shuffle_bytes(baseline_df)
