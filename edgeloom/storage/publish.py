"""Atomically replace a set of output files, retaining the previous version.

Files are staged under ``_versions`` in the output directory, committed with a single rename, and then moved into
place. Replaced files are archived under ``_versions`` for rollback. If a run is interrupted at any point,
:func:`resolve_published_paths` returns either the complete old set or the complete new set.
Concurrent writers for the same name are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from edgeloom.session import run_concurrently
from edgeloom.storage import files

VERSIONS_FOLDER = "_versions"
JOURNAL_FILE = "publication-journal.json"


class StagedCommit:
    """Stage files or table directories and commit them to ``folder`` atomically.

    Runs with the same ``resume_key`` share their staged entries, so a restart skips completed writes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, resume_key: str | None = None
    ):
        self.spark = spark
        self.folder = str(folder)
        self.name = name
        finish_commit(spark, self.folder, name)
        staging_name = (
            f"{name}.staging-{resume_key}"
            if resume_key
            else files.unique_name(f"{name}.staging")
        )
        self._staging = files.join(self.folder, VERSIONS_FOLDER, staging_name)

    def staged_path(self, entry: str) -> str:
        return files.join(self._staging, "new", entry)

    def stage(
        self, entry: str, write: Callable[[str], object], single_file: bool = False
    ) -> None:
        """Stage an entry by calling ``write`` with an output path. Skip entries that are already staged.

        With ``single_file``, the part files that ``write`` creates are concatenated into one file.
        """
        if entry.startswith(files.HIDDEN_PREFIXES):
            raise ValueError(
                f"Spark would treat {entry} as a hidden file; choose another name"
            )
        staged_path = self.staged_path(entry)
        if files.exists(self.spark, staged_path):
            return
        attempt_dir = files.ManagedDirectory(self.spark, self._staging, "attempt")
        try:
            temp_path = files.join(attempt_dir.path, entry)
            write(temp_path)
            files.move(
                self.spark,
                self._as_one_file(temp_path) if single_file else temp_path,
                staged_path,
            )
        finally:
            attempt_dir.delete()

    def stage_tables(self, tables: dict[str, DataFrame]) -> None:
        """Stage each DataFrame as ``NAME.parquet``, concurrently."""
        writes = [
            partial(self.stage, f"{name}.parquet", df.write.parquet)
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)

    def stage_text(self, entry: str, text: str) -> None:
        self.stage(entry, lambda path: files.write_text(self.spark, path, text))

    def _as_one_file(self, folder: str) -> str:
        part_files = files.list_dir(self.spark, folder)
        if len(part_files) == 1:
            return part_files[0].path
        files.concatenate(self.spark, folder, f"{folder}.joined")
        return f"{folder}.joined"

    def commit(self, supersedes: Callable[[str], object] = lambda entry: False) -> None:
        """Publish the staged entries, archiving those they replace and any that match the ``supersedes`` predicate."""
        staged = files.list_dir(self.spark, files.join(self._staging, "new"))
        entries = [entry.name for entry in staged if entry.name != JOURNAL_FILE]
        existing = [entry.name for entry in files.list_dir(self.spark, self.folder)]
        journal = {
            "entries": entries,
            "stale": [
                name for name in existing if supersedes(name) and name not in entries
            ],
        }
        self.stage_text(JOURNAL_FILE, json.dumps(journal))
        files.move(self.spark, self._staging, _committed_folder(self.folder, self.name))
        finish_commit(self.spark, self.folder, self.name)


def _committed_folder(folder: str, name: str) -> str:
    return files.join(folder, VERSIONS_FOLDER, f"{name}.committed")


def _read_journal(spark: SparkSession, folder: str, name: str) -> dict | None:
    path = files.join(_committed_folder(folder, name), "new", JOURNAL_FILE)
    return (
        json.loads(files.read_text(spark, path)) if files.exists(spark, path) else None
    )


def _list_paths_by_name(spark: SparkSession, folder: str) -> dict[str, str]:
    return {entry.name: entry.path for entry in files.list_dir(spark, folder)}


def finish_commit(spark: SparkSession, folder: str, name: str) -> None:
    """Move committed entries into place. Idempotent, so it is safe to retry after a failure at any point."""
    journal = _read_journal(spark, folder, name)
    if journal is None:
        return
    commit_dir = _committed_folder(folder, name)
    staged_paths = _list_paths_by_name(spark, files.join(commit_dir, "new"))
    pending_entries = [entry for entry in journal["entries"] if entry in staged_paths]
    for entry, path in _list_paths_by_name(spark, folder).items():
        if entry in pending_entries or entry in journal["stale"]:
            files.move(spark, path, files.join(commit_dir, "old", entry))
    for entry in pending_entries:
        files.move(spark, staged_paths[entry], files.join(folder, entry))
    version_label = f"{name}.published-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}"
    files.move(
        spark,
        commit_dir,
        files.join(folder, VERSIONS_FOLDER, files.unique_name(version_label)),
    )


def resolve_published_paths(
    spark: SparkSession, folder: str, name: str
) -> dict[str, str]:
    """Map each published entry to its current path, even if a commit was interrupted while moving files."""
    output_paths = _list_paths_by_name(spark, folder)
    journal = _read_journal(spark, folder, name)
    if journal is None:
        return output_paths
    paths = output_paths | _list_paths_by_name(
        spark, files.join(_committed_folder(folder, name), "new")
    )
    return {
        entry: path
        for entry, path in paths.items()
        if entry not in (JOURNAL_FILE, *journal["stale"])
    }


def publish_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Publish each DataFrame as ``NAME.parquet`` in one atomic commit and return the published tables.

    A DataFrame may read from the table that it replaces.
    """
    first_name = next(iter(tables))
    spark = tables[first_name].sparkSession
    staged_commit = StagedCommit(spark, folder, first_name)
    staged_commit.stage_tables(tables)
    staged_commit.commit()
    return {
        name: spark.read.schema(df.schema).parquet(
            files.join(folder, f"{name}.parquet")
        )
        for name, df in tables.items()
    }


def publish_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish one DataFrame as ``NAME.parquet`` and return the published table."""
    return publish_tables({name: df}, folder)[name]
