"""End-to-end CLI tests, from graph generation to bundle scanning."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from edgeloom import save_tables, select_tables
from edgeloom.cli import main
from tests.support import dataset, collect_by_position, list_visible_names


def test_generate_convert_and_scan(spark, tmp_path, capsys):
    assert (
        main(
            [
                "generate",
                "complete",
                str(tmp_path),
                "--size",
                "5",
                "--randomize-ids",
                "--single-file",
            ]
        )
        == 0
    )
    suffixes = [
        ".snap",
        ".snap.bin",
        "_nodes.csv",
        "_edges.csv",
        "_graphdb/nodes.parquet",
    ]
    assert all(
        (tmp_path / f"complete_5_random{suffix}").is_file() for suffix in suffixes
    )
    assert spark.table("complete_5_random.edges").count() == 10

    assert (
        main(
            [
                "convert",
                str(tmp_path / "complete_5_random_graphdb"),
                str(tmp_path / "k5"),
                "--prefix",
                "k5",
            ]
        )
        == 0
    )
    assert (
        main(["scan", str(tmp_path / "k5"), "--output", str(tmp_path / "rebuilt")]) == 0
    )
    assert (
        "5 nodes, 20 entries, undirected\nOffsets of nodes: ok"
        in capsys.readouterr().out
    )
    assert pq.read_table(tmp_path / "rebuilt" / "edges.parquet").num_rows == 20

    (tmp_path / "k5" / "schema.cypher").unlink()
    assert main(["scan", str(tmp_path / "k5")]) == 1
    assert "Skipped edges: no_endpoints" in capsys.readouterr().out


def test_run_writes_result_alongside_job_outputs(spark, tmp_path):
    assert main(["run", "import_snap_text", dataset("sf0.001"), str(tmp_path)]) == 0
    assert list_visible_names(tmp_path) == [
        "edges.parquet",
        "import_snap_text.parquet",
        "quarantine.parquet",
    ]


def test_help_lists_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert "pagerank\n    Rank all users by PageRank." in capsys.readouterr().out


def test_converts_database_with_declared_types(spark, demo, tmp_path):
    save_tables(
        select_tables(demo, "nodes_user", "edges_follows"), "declared", str(tmp_path)
    )
    options = [
        "--from-database",
        "--target-database",
        "declared_csr",
        "--declare",
        "user",
        "id",
        "UINT32",
    ]
    assert main(["convert", "declared", str(tmp_path / "out"), *options]) == 0
    assert "user(id UINT32, " in (tmp_path / "out" / "schema.cypher").read_text()
    assert collect_by_position(
        spark.table("declared_csr.csr_graph_indptr_follows"), "ptr"
    ) == [0, 1, 3, 5, 8]
