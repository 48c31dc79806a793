"""Tests for on-disk bundles: layout, round trips, corruption, reruns and crash recovery."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import inline, lit

import edgeloom
from edgeloom import (
    Graph,
    first_violations,
    read_csr,
    save_tables,
    scan,
    select_tables,
    to_csr,
    write_csr,
)
from edgeloom.functions.manifest import extract_relationship_headers
from edgeloom.operators import encode
from edgeloom.plans.dataset import read_table
from edgeloom.sinks.arrays import add_reverse_arrays, write_shards
from edgeloom.sinks.bundle import manifest_text, start_conversion
from tests.support import (
    assert_same_rows,
    dataset,
    collect_by_position,
    create_graph,
    table,
    list_visible_names,
)

DEMO_TABLES = [
    "indices_follows",
    "indices_livesin",
    "indptr_follows",
    "indptr_livesin",
    "mapping_city",
    "mapping_user",
    "metadata",
    "nodes_city",
    "nodes_user",
]
DEMO_STATEMENTS = [
    "CREATE NODE TABLE city(id INT32, name STRING, population INT64, PRIMARY KEY(id))",
    "CREATE NODE TABLE user(id INT32, name STRING, age INT64, PRIMARY KEY(id))",
    "CREATE REL TABLE follows(FROM user TO user, since INT32)",
    "CREATE REL TABLE livesin(FROM user TO city)",
]
RING = [(node, (node + 1) % 8) for node in range(8)]


def read_stored_table(folder: Path, name: str) -> dict[str, list]:
    """Read a table with PyArrow, as a non-Spark consumer would."""
    return pq.read_table(folder / f"{name}.parquet").to_pydict()


def store_tables(graph: Graph, folder: Path) -> str:
    for name, df in graph.tables().items():
        df.write.mode("append").parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def sound_ring(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("sound") / "ring"
    write_csr(
        to_csr(create_graph(spark, range(8), RING)),
        str(folder),
        "ring",
        single_file=True,
    )
    return folder


def copy_without(folder: Path, tmp_path: Path, exclude_pattern: str) -> Path:
    return shutil.copytree(
        folder,
        tmp_path / folder.name,
        ignore=shutil.ignore_patterns(".*", exclude_pattern),
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_layout_and_scan(spark, demo, tmp_path, single_file):
    folder = tmp_path / "with space" / "demo_csr"
    write_csr(to_csr(demo), str(folder), "demo", single_file=single_file)
    assert list_visible_names(folder) == [
        f"demo_{name}.parquet" for name in DEMO_TABLES
    ] + ["schema.cypher"]
    assert {path.is_file() for path in folder.glob("demo_*")} == {single_file}
    assert read_stored_table(folder, "demo_indptr_follows") == {"ptr": [0, 0, 2, 3, 4]}
    assert read_stored_table(folder, "demo_indices_follows") == {
        "target": [2, 3, 3, 0],
        "since": [2020, 2020, 2021, 2022],
    }
    assert read_stored_table(folder, "demo_mapping_user") == {
        "csr_index": [0, 1, 2, 3],
        "original_node_id": [75, 100, 250, 300],
    }
    assert read_stored_table(folder, "demo_nodes_user")["id"] == [75, 100, 250, 300]
    assert read_stored_table(folder, "demo_metadata") == {
        "n_nodes": [7],
        "n_edges": [8],
        "directed": [True],
    }
    manifest = "".join(
        f"{statement} WITH (storage = './demo_csr/demo');\n"
        for statement in DEMO_STATEMENTS
    )
    assert (folder / "schema.cypher").read_text() == manifest

    _, statuses, rebuilt = scan(spark, str(folder), "demo")
    assert statuses == {"city": "ok", "user": "ok"}
    for name, original in demo.tables().items():
        assert_same_rows(rebuilt.tables()[name], original)


def test_all_data_types_and_special_column_names_round_trip(spark, tmp_path):
    topics = read_table(spark, dataset("sf0.001"), "nodes_topic").withColumnRenamed(
        "slug", "the.slug"
    )
    slugs = sorted({row[0] for row in topics.collect()} - {None})[:2]
    edges = table(
        spark, [(1, *slugs, 2)], "`a b` int, source string, target string, ptr int"
    )
    graph = Graph(
        {"Topic": topics.dropDuplicates(["the.slug"])},
        {"Near": edges},
        {"near": ("topic", "topic")},
        True,
    )
    rebuilt = edgeloom.from_csr(write_csr(to_csr(graph), str(tmp_path)))
    assert rebuilt.nodes["Topic"].schema == topics.schema
    assert_same_rows(rebuilt.nodes["Topic"], graph.nodes["Topic"])
    assert_same_rows(rebuilt.edges["Near"], [(*slugs, 1, 2)])


def test_manifest_column_types_can_be_overridden(demo):
    assert "since UINT16)" in manifest_text(
        to_csr(demo), "./x/y", {"follows": {"since": "UINT16"}}
    )


def test_rejects_type_override_for_missing_column(demo):
    with pytest.raises(ValueError, match="until"):
        manifest_text(to_csr(demo), "./x/y", {"follows": {"until": "UINT16"}})


def test_type_names_that_need_quoting_round_trip(spark, tmp_path):
    nodes, edges = create_graph(spark, range(8), RING).only_tables()
    endpoints = {"lives-in": ("the `user`", "a,b (c)"), "a`b": ("a,b (c)", "a,b (c)")}
    graph = Graph(
        dict.fromkeys(endpoints["lives-in"], nodes),
        dict.fromkeys(endpoints, edges),
        endpoints,
        directed=True,
    )
    bundle = write_csr(to_csr(graph), str(tmp_path))
    assert (bundle.endpoints, bundle.skipped) == (endpoints, {})
    assert_same_rows(bundle.edges("lives-in"), RING)
    headers = spark.range(1).select(
        inline(
            extract_relationship_headers(lit((tmp_path / "schema.cypher").read_text()))
        )
    )
    assert_same_rows(
        headers, [(name, *node_types) for name, node_types in endpoints.items()]
    )


@pytest.mark.parametrize("name", ["nodes_nodeset", "nodesfoo", "nodes_nodes"])
def test_preserves_node_table_name(spark, tmp_path, name):
    for table_name, df in zip(
        (name, "edges"), create_graph(spark, range(8), RING).only_tables()
    ):
        df.write.parquet(str(tmp_path / "in" / table_name))
    bundle = edgeloom.convert(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), node_table=name
    )
    assert name in bundle.paths and sorted(edgeloom.from_csr(bundle).tables()) == [
        "edges",
        name,
    ]


def test_different_prefix_cannot_overwrite_manifest(spark, sound_ring):
    with pytest.raises(ValueError, match="another bundle"):
        write_csr(to_csr(create_graph(spark, [1], [])), str(sound_ring), "other")
    assert list(read_csr(spark, str(sound_ring)).endpoints) == ["edges"]


def test_single_file_output_concatenates_sorted_partitions(strained, tmp_path):
    topics = (
        read_table(strained, dataset("sf0.001"), "nodes_topic")
        .dropDuplicates(["slug"])
        .dropna(subset=["slug"])
    )
    extra_exprs = (
        "timestamp(opened_on) AS zoned",
        "to_timestamp_ntz(opened_on) AS local",
        "map(1, array(tier)) AS bag",
    )
    nodes = topics.selectExpr(
        "*", *extra_exprs, "named_struct('at', timestamp(opened_on)) AS nested"
    )
    edges = table(strained, [], "source string, target string")
    bundle = write_csr(to_csr(Graph.of(nodes, edges)), str(tmp_path), single_file=True)
    assert pq.ParquetFile(tmp_path / "csr_graph_nodes.parquet").num_row_groups == 3
    assert read_stored_table(tmp_path, "csr_graph_nodes")["slug"] == sorted(
        row.slug for row in topics.collect()
    )
    assert bundle.table("nodes").dtypes == nodes.dtypes
    assert_same_rows(bundle.table("nodes"), nodes)


@pytest.mark.parametrize(
    ("missing", "reason", "status"),
    [
        ("ring_indices_*", "no_indices", "ok"),
        ("schema.cypher", "no_endpoints", "ok"),
        ("ring_mapping_*", "no_source_mapping", "no_mapping"),
    ],
)
def test_incomplete_edge_types_are_skipped(
    spark, sound_ring, tmp_path, missing, reason, status
):
    bundle, statuses, rebuilt = scan(
        spark, str(copy_without(sound_ring, tmp_path, missing))
    )
    assert (bundle.skipped, statuses, rebuilt.edges) == (
        {"edges": reason},
        {"nodes": status},
        {},
    )


def test_rejects_bundle_without_metadata(spark, sound_ring, tmp_path):
    with pytest.raises(FileNotFoundError, match="ring_metadata"):
        read_csr(spark, str(copy_without(sound_ring, tmp_path, "ring_metadata*")))


@pytest.mark.parametrize(
    ("rows", "finding", "misplaced"),
    [
        (range(7, -1, -1), ("violated", 8, 8, 8), range(5)),
        (range(1, 8), ("length_mismatch", 7, 8, None), []),
    ],
)
def test_reports_corrupt_node_table(
    spark, sound_ring, tmp_path, rows, finding, misplaced
):
    folder = copy_without(sound_ring, tmp_path, "ring_nodes*")
    pq.write_table(
        pq.read_table(sound_ring / "ring_nodes.parquet").take(list(rows)),
        folder / "ring_nodes.parquet",
    )
    bundle = read_csr(spark, str(folder))
    assert_same_rows(edgeloom.verify_offsets(bundle), [("nodes", *finding)])
    assert_same_rows(
        first_violations(bundle),
        [("nodes", pos, str(7 - pos), str(pos), True) for pos in misplaced],
    )


def test_reports_corrupt_csr_arrays(spark, sound_ring, tmp_path):
    folder = copy_without(sound_ring, tmp_path, "ring_indices*")
    pq.write_table(
        pa.table({"target": [1, 2, 8]}), folder / "ring_indices_edges.parquet"
    )
    report = edgeloom.verify_arrays(read_csr(spark, str(folder)))
    assert_same_rows(report, [("edges", 9, 3, True, False, 0, 0, True, 1, False)])


def test_rerun_replaces_bundle_and_preserves_unrelated_files(demo, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    add_reverse_arrays(write_csr(to_csr(demo), str(tmp_path), "g"), "livesin")
    assert read_stored_table(tmp_path, "g_reverse_indptr_livesin") == {
        "ptr": [0, 1, 2, 4]
    }
    assert read_stored_table(tmp_path, "g_reverse_indices_livesin") == {
        "target": [0, 3, 1, 2],
        "forward_pos": [0, 3, 1, 2],
    }

    bundle = write_csr(
        to_csr(select_tables(demo, "nodes_user", "edges_follows"), directed=False),
        str(tmp_path),
        "g",
    )
    expected_tables = [
        f"g_{name}.parquet"
        for name in DEMO_TABLES
        if not name.endswith(("city", "livesin"))
    ]
    assert list_visible_names(tmp_path) == [
        *expected_tables,
        "notes.txt",
        "schema.cypher",
    ]
    assert (bundle.n_nodes, bundle.n_edges, bundle.directed) == (4, 8, False)
    assert len(list(tmp_path.glob("_versions/*/old/g_*"))) == len(DEMO_TABLES) + 2


@pytest.mark.parametrize("finished", [0, 2, 3, 5])
def test_interrupted_conversion_resumes(spark, tmp_path, monkeypatch, finished):
    source = store_tables(create_graph(spark, range(8), RING), tmp_path / "in")
    output = tmp_path / "out"
    interrupted_run = start_conversion(spark, source, str(output))
    interrupted_run.stage(interrupted_run.tables[:finished])
    with pytest.raises(FileNotFoundError):
        read_csr(spark, str(output), "csr_graph")
    if finished == len(interrupted_run.tables):
        monkeypatch.setattr(
            encode, "dense_ids", lambda *_: pytest.fail("finished work was done again")
        )
    bundle = edgeloom.convert(spark, source, str(output))
    assert (bundle.n_nodes, bundle.n_edges) == (8, 16)
    assert read_stored_table(output, "csr_graph_indptr_edges") == {
        "ptr": list(range(0, 17, 2))
    }


def test_input_change_invalidates_staged_tables(spark, tmp_path):
    source = store_tables(create_graph(spark, range(8), RING), tmp_path / "in")
    output = str(tmp_path / "out")
    interrupted_run = start_conversion(spark, source, output)
    interrupted_run.stage(interrupted_run.tables)
    store_tables(create_graph(spark, [8], [(8, 0)]), tmp_path / "in")
    assert edgeloom.convert(spark, source, output).n_edges == 18


def test_shards_are_independently_readable(strained, tmp_path):
    entries = strained.range(10).selectExpr(
        "id AS _pos", "id div 8 AS csr_source", "id AS csr_target"
    )
    shard_index = write_shards(entries, 10, 3, str(tmp_path))
    assert_same_rows(
        shard_index, [(0, 0, 4, 0, 0, 3), (1, 4, 3, 0, 0, 3), (2, 7, 3, 0, 1, 3)]
    )
    shard = pq.read_table(tmp_path / "shards.parquet" / "shard=2").to_pydict()
    assert shard == {
        "_pos": [7, 8, 9],
        "csr_source": [0, 1, 1],
        "csr_target": [7, 8, 9],
    }


def test_replaces_catalog_tables_from_previous_run(spark, demo, tmp_path):
    save_tables(demo, "converted", str(tmp_path))
    loaded = replace(
        edgeloom.load_catalog_graph(spark, "converted", demo.endpoints), directed=True
    )
    assert sorted(save_tables(to_csr(loaded), "converted", str(tmp_path), "g")) == [
        f"g_{n}" for n in DEMO_TABLES
    ]
    save_tables(
        to_csr(select_tables(loaded, "nodes_user", "edges_follows")),
        "converted",
        str(tmp_path),
        "g",
    )
    names = {row.tableName for row in spark.sql("SHOW TABLES IN converted").collect()}
    assert names == {
        *demo.tables(),
        *[
            f"g_{name}"
            for name in DEMO_TABLES
            if not name.endswith(("city", "livesin"))
        ],
    }
    assert collect_by_position(
        spark.sql("SELECT * FROM converted.g_indptr_follows"), "ptr"
    ) == [0, 0, 2, 3, 4]


def test_replaces_external_table_with_missing_files(spark, tmp_path):
    spark.sql("CREATE DATABASE pruned")
    spark.sql(
        f"CREATE TABLE pruned.nodes (id BIGINT) USING parquet LOCATION '{tmp_path}/gone'"
    )
    assert (
        save_tables(create_graph(spark, [1], []), "pruned", str(tmp_path))[
            "nodes"
        ].count()
        == 1
    )


def test_does_not_drop_managed_table(spark, tmp_path):
    spark.sql("CREATE DATABASE precious")
    spark.range(3).write.saveAsTable("precious.nodes")
    with pytest.raises(ValueError, match="managed"):
        save_tables(create_graph(spark, [1], []), "precious", str(tmp_path))
    assert spark.table("precious.nodes").count() == 3
