"""Tests for job output files, idempotent reruns and leakage of held-out data."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from edgeloom.operators.changes import apply_changes
from edgeloom.plans.dataset import USER_CHANGES
from edgeloom.plans.registry import JOBS
from tests.datasets import generate_edge_case_tables, write_dataset
from tests.support import assert_same_rows, table, list_visible_names

NOW = datetime(2026, 1, 1)


def read_stored_rows(folder, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        folder / f"{table_name}.parquet", columns=list(columns) or None
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job: str, **tables):
        JOBS[job](spark, write_dataset(tmp_path / "in", tables), str(tmp_path / "out"))
        return tmp_path / "out"

    return run_job


@pytest.mark.parametrize(
    "job", ["merge_edge_changes", "upsert_user_nodes", "extend_node_mapping"]
)
def test_change_log_replay_is_idempotent(spark, tmp_path, job):
    data_dir = write_dataset(tmp_path / "in", generate_edge_case_tables())
    output_dir = tmp_path / "out"
    first_run_rows = JOBS[job](spark, data_dir, str(output_dir)).collect()
    batches = list_visible_names(output_dir / "mapping")
    assert_same_rows(JOBS[job](spark, data_dir, str(output_dir)), first_run_rows)
    assert list_visible_names(output_dir / "mapping") == batches


def test_invalid_changes_are_quarantined(run):
    changes = [
        ("put_edge", 2, NOW),
        ("put_node", None, None),
        (None, 2, NOW),
        ("put_edge", None, NOW),
    ]
    changes += [("drop_edge", 2, None)]
    change_log = [
        (change_id, op, 1, target, *[None] * 5, changed_at, NOW)
        for change_id, (op, target, changed_at) in enumerate(changes)
    ]
    quarantined_rows = read_stored_rows(
        run("merge_edge_changes", graph_changes=change_log),
        "quarantine",
        "change_id",
        "reason",
    )
    assert_same_rows(
        quarantined_rows, [(2, "unknown_op"), (3, "null_key"), (4, "null_changed_at")]
    )


def test_upsert_preserves_attributes_not_set_by_change(run):
    users = [
        (node_id, "old", 1, "club", [{"name": "k", "value": str(node_id)}])
        for node_id in (1, 2)
    ]
    change_log = [
        (node_id, "put_node", node_id, None, None, None, "new", None, None, NOW, NOW)
        for node_id in (2, 3)
    ]
    merged_rows = read_stored_rows(
        run("upsert_user_nodes", nodes_user=users, graph_changes=change_log),
        "nodes_user",
        "id",
        "name",
        "attrs",
    )
    assert_same_rows(
        merged_rows,
        [(1, "old", users[0][4]), (2, "new", users[1][4]), (3, "new", None)],
    )


def test_apply_changes_preserves_column_named_origin(spark):
    flights_df = table(
        spark, [(1, "old", "LHR")], "id bigint, name string, origin string"
    )
    schema = "change_id bigint, op string, source bigint, name string, changed_at timestamp_ntz"
    changes_df = table(spark, [(1, "put_node", 1, "new", NOW)], schema)
    assert_same_rows(
        apply_changes(
            flights_df, changes_df, replace(USER_CHANGES, values={"name": "name"})
        ),
        [(1, "new", "LHR")],
    )


def test_randomize_node_ids_deduplicates_nodes(run):
    output_dir = run(
        "randomize_node_ids", nodes_user=[(1, "b"), (1, "a"), (1, "a"), (2, "c")]
    )
    assert_same_rows(read_stored_rows(output_dir, "nodes", "name"), [("a",), ("c",)])
    assert_same_rows(
        read_stored_rows(output_dir, "repeated_nodes", "name"), [("a",), ("b",)]
    )


def test_repaired_bundles_pass_validation(spark, run):
    output_dir = run("repair_stored_bundles", **generate_edge_case_tables())
    for job in (
        "list_skipped_edge_types",
        "verify_node_offsets",
        "verify_bundle_metadata",
    ):
        assert {row.status for row in JOBS[job](spark, str(output_dir)).collect()} - {
            "no_indices"
        } == {"ok"}
    assert {
        row[4:] for row in JOBS["verify_csr_arrays"](spark, str(output_dir)).collect()
    } == {(True, True, 0, 0, True, 0)}
    assert {"falling_pointer", "wrong_entry_count"} <= {
        reason for (reason,) in read_stored_rows(output_dir, "quarantine", "reason")
    }
    n_entries = len(read_stored_rows(output_dir, "stored_indices")) + len(
        read_stored_rows(output_dir, "quarantined_indices")
    )
    assert n_entries == len(generate_edge_case_tables()["stored_indices"])
    assert len(read_stored_rows(output_dir, "report")) == len(
        generate_edge_case_tables()["stored_bundles"]
    )


def test_malformed_lines_are_quarantined_with_raw_text(run):
    lines = [
        (1, "snap", line_no, line)
        for line_no, line in enumerate(["# g", "1 2", "3", "1 x"], start=1)
    ]
    output_dir = run("import_snap_text", dump_lines=lines)
    assert read_stored_rows(output_dir, "edges") == [(1, 1, 2)]
    assert_same_rows(
        read_stored_rows(output_dir, "quarantine", "line", "status"),
        [("3", "too_few_fields"), ("1 x", "bad_id")],
    )


def test_csr_arrays_for_multiple_graphs_are_written_in_order(run):
    lines = [
        (2, "snap", 1, "5 5"),
        (1, "snap", 1, "30 10"),
        (1, "snap", 2, "10 20"),
        (3, "snap", 1, "# empty"),
    ]
    output_dir = run("convert_snap_dumps", dump_lines=lines)
    assert read_stored_rows(output_dir, "mapping") == [
        (1, 0, 10),
        (1, 1, 20),
        (1, 2, 30),
        (2, 0, 5),
    ]
    assert read_stored_rows(output_dir, "indptr") == [
        (1, 0, 0),
        (1, 1, 2),
        (1, 2, 3),
        (1, 3, 4),
        (2, 0, 0),
        (2, 1, 0),
        (3, 0, 0),
    ]
    assert read_stored_rows(output_dir, "indices") == [
        (1, 0, 1),
        (1, 1, 2),
        (1, 2, 0),
        (1, 3, 0),
    ]
    assert_same_rows(
        read_stored_rows(output_dir, "metadata"),
        [(1, 3, 4, False), (2, 1, 0, False), (3, 0, 0, False)],
    )


def test_unmergeable_bundles_are_reported(run):
    output_dir = run("concat_stored_bundles", **generate_edge_case_tables())
    skipped_bundles = dict(read_stored_rows(output_dir, "left_out_bundles"))
    expected_reasons = {
        3: "bad_pointers",
        5: "wrong_pointer_count",
        8: "wrong_entry_count",
        9: "target_out_of_range",
    }
    assert (expected_reasons | {14: "no_mapping"}).items() <= skipped_bundles.items()
    [(n_nodes, n_edges, directed)] = read_stored_rows(output_dir, "merged_metadata")
    pointers = [ptr for (ptr,) in read_stored_rows(output_dir, "merged_indptr_edges")]
    assert (len(pointers), pointers[0], pointers[-1], directed) == (
        n_nodes + 1,
        0,
        n_edges,
        True,
    )
    assert pointers == sorted(pointers)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("predict_club", ["id", "predicted_club"]),
        ("predict_links", ["id", "rank", "candidate"]),
        ("predict_topic_stars", ["source", "target", "predicted"]),
    ],
)
def test_held_out_data_does_not_influence_predictions(spark, tmp_path, job, columns):
    def build_tables(held_out_value: int) -> dict[str, list[tuple]]:
        train_ts = datetime(2025, 9, 30, 23, 59)
        held_out_ts = datetime(2025, 10, 1)
        user_ids = range(20)
        return {
            "nodes_user": [
                (
                    user_id,
                    None,
                    None,
                    f"club {user_id % 3 if user_id % 5 else held_out_value}",
                )
                for user_id in user_ids
            ],
            "edges_follows": [
                (user_id, user_id * user_id % 19, None, None, train_ts)
                for user_id in user_ids
            ]
            + [
                (user_id, held_out_value, None, None, held_out_ts)
                for user_id in user_ids
                if job == "predict_links"
            ],
            "edges_likes": [
                (date(2025, 10, 31), f"t{user_id % 3}", 1 + user_id % 5, user_id % 7)
                for user_id in user_ids
            ]
            + [
                (day, "t0", held_out_value, 9)
                for day in (date(2025, 1, 1), date(2025, 11, 1))
            ],
        }

    first_df, second_df = (
        JOBS[job](
            spark,
            write_dataset(tmp_path / str(held_out_value), build_tables(held_out_value)),
        )
        for held_out_value in (1, 2)
    )
    assert_same_rows(first_df.select(*columns), second_df.select(*columns))
