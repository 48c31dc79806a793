"""Tests for crash-safe publishing and storage of intermediate tables in the shared checkpoint directory."""

from __future__ import annotations

from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from edgeloom.session import run_concurrently
from edgeloom.storage import batch_log, files
from edgeloom.storage.publish import StagedCommit, resolve_published_paths
from edgeloom.storage.scratch import (
    replace_snapshot,
    scratch_scope,
    get_scratch_root,
    snapshot,
)
from tests.support import Stop, assert_same_rows, table, list_visible_names

OLD_CONTENTS = {"a": "old", "b": "old", "stale": "old"}
NEW_CONTENTS = {"a": "new", "b": "new", "c": "new"}


def publish(spark, folder: Path, contents: dict[str, str]) -> None:
    staged_commit = StagedCommit(spark, str(folder), "set")
    for name, text in contents.items():
        staged_commit.stage_text(name, text)
    staged_commit.commit(supersedes=lambda name: True)


def read_published_contents(spark, folder: Path) -> dict[str, str]:
    return {
        name: files.read_text(spark, path)
        for name, path in resolve_published_paths(spark, str(folder), "set").items()
    }


def test_commit_is_atomic_on_crash_before_any_rename(spark, tmp_path, monkeypatch):
    original_move, observed_states = files.move, []
    for crash_index in count():
        folder, move_counter = tmp_path / str(crash_index), count()

        def move_or_crash(*args):
            if next(move_counter) == crash_index:
                raise Stop
            original_move(*args)

        publish(spark, folder, OLD_CONTENTS)
        with monkeypatch.context() as patch:
            patch.setattr(files, "move", move_or_crash)
            try:
                publish(spark, folder, NEW_CONTENTS)
                break
            except Stop:
                observed_states.append(read_published_contents(spark, folder))
        publish(spark, folder, NEW_CONTENTS)
        assert (list_visible_names(folder), read_published_contents(spark, folder)) == (
            list(NEW_CONTENTS),
            NEW_CONTENTS,
        )
    assert OLD_CONTENTS in observed_states and NEW_CONTENTS in observed_states
    assert observed_states == [OLD_CONTENTS] * observed_states.count(OLD_CONTENTS) + [
        NEW_CONTENTS
    ] * observed_states.count(NEW_CONTENTS)


def test_publish_rejects_file_names_hidden_from_spark(spark, tmp_path):
    with pytest.raises(ValueError, match="hidden"):
        publish(spark, tmp_path, {"_a": "text"})


def test_existing_files_are_never_overwritten(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        files.move(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    with pytest.raises(Exception, match="exists"):
        files.write_text(spark, str(tmp_path / "b"), "other")
    assert (tmp_path / "b").read_text() == "b"


def test_snapshots_are_deleted_on_scope_exit(spark):
    outer_snapshot = snapshot(spark.range(3))
    with scratch_scope():
        [scoped_snapshot] = run_concurrently(spark, [lambda: snapshot(spark.range(3))])
        replacement_snapshot = replace_snapshot(
            snapshot(scoped_snapshot.df), scoped_snapshot.df, total=F.sum("id")
        )
        assert (replacement_snapshot.rows, replacement_snapshot.stats["total"]) == (
            3,
            3,
        )
    paths = [
        Path(stored.folder.path)
        for stored in (outer_snapshot, scoped_snapshot, replacement_snapshot)
    ]
    assert [path.exists() for path in paths] == [True, False, False]
    assert {path.parent for path in paths} == {
        Path(spark.conf.get("spark.checkpoint.dir"))
    }


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_batch_append_is_idempotent_and_compaction_preserves_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_log, "BATCHES_PER_COMPACTION", 2)
    log = batch_log.BatchLog(
        spark, str(tmp_path), "n bigint", lambda df: df.agg(F.sum("n").alias("n"))
    )
    append_results = [
        log.append(table(spark, [(10**batch_id,)], "n bigint"), batch_id)
        for batch_id in (0, 1, 1, 2)
    ]
    assert append_results == [True, True, False, True]
    assert list_visible_names(tmp_path) == ["batch-0", "batch-1", "batch-2", "merged-1"]
    assert_same_rows(
        [log.read(before).first() for before in (0, 1, 2, 3)],
        [(None,), (1,), (11,), (111,)],
    )
