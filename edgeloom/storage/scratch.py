"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

Writing a table cuts its lineage and survives the loss of any executor. It also tells the planner the
table's true size, so that Spark broadcasts it only if it is below the session's threshold.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache, wraps
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from edgeloom.storage import files

# Parquet v2 uses delta encoding for integer sequences.
COMPACT_OPTIONS = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}

_root_lock = threading.Lock()
_scoped_directories: ContextVar[list[files.ManagedDirectory]] = ContextVar(
    "scratch_scope"
)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="edgeloom-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the cluster's shared scratch directory.

    It may be unset only in local mode, which falls back to a temporary directory that is removed on process exit.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    with _root_lock:
        return Path(_get_local_temp_dir().name).as_uri()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return files.join(get_scratch_root(spark), files.unique_name(label))


@dataclass(frozen=True)
class Snapshot:
    """A materialized intermediate table, with its row count and the metrics observed during the write."""

    df: DataFrame
    rows: int
    stats: dict[str, Any]
    folder: files.ManagedDirectory | None

    def discard(self) -> None:
        """Delete the files this snapshot owns. Call only when nothing will read the table again."""
        if self.folder:
            self.folder.delete()


def write_measured(
    df: DataFrame, path: str, compact: bool = False, **aggregates: Column
) -> dict[str, Any]:
    """Write Parquet to a new path and return the ``rows`` count and given aggregates, computed in the same pass."""
    observation = Observation()
    metrics = [
        column.alias(name)
        for name, column in {"rows": count("*"), **aggregates}.items()
    ]
    df.observe(observation, *metrics).write.options(
        **(COMPACT_OPTIONS if compact else {})
    ).parquet(path)
    return observation.get


def snapshot(df: DataFrame, compact: bool = False, **aggregates: Column) -> Snapshot:
    """Materialize a DataFrame as Parquet and return a snapshot that reads from those files.

    The planner estimates table size from file size, so use ``compact`` only for tables that no join would broadcast.
    """
    spark = df.sparkSession
    directory = files.ManagedDirectory(spark, get_scratch_root(spark), "snapshot")
    _scoped_directories.get([]).append(directory)
    stats = write_measured(df, directory.path, compact=compact, **aggregates)
    return Snapshot(
        spark.read.schema(df.schema).parquet(directory.path),
        stats["rows"],
        stats,
        directory,
    )


def borrow(df: DataFrame) -> Snapshot:
    """Wrap an already materialized table as a snapshot. Its files are never copied or deleted."""
    return Snapshot(df, df.count(), {}, None)


def replace_snapshot(
    previous: Snapshot | None, df: DataFrame, **aggregates: Column
) -> Snapshot:
    """Materialize the next iteration's state, then discard the previous snapshot."""
    new_snapshot = snapshot(df, **aggregates)
    if previous:
        previous.discard()
    return new_snapshot


def read_snapshots(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Read multiple snapshots with the same schema in a single scan."""
    first_df = snapshots[0].df
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *[snap.folder.path for snap in snapshots]
    )


@contextmanager
def scratch_scope() -> Iterator[list[files.ManagedDirectory]]:
    """Delete all snapshots created inside the block on exit. Job outputs are not affected."""
    directories: list[files.ManagedDirectory] = []
    token = _scoped_directories.set(directories)
    try:
        yield directories
    finally:
        _scoped_directories.reset(token)
        for directory in directories:
            directory.delete()


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to delete its snapshots on exit, except those that the returned DataFrame reads."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_scope = _scoped_directories.get([])
        with scratch_scope() as scope:
            result = job(*args, **kwargs)
            if scope:
                input_dirs = {path.rsplit("/", 2)[-2] for path in result.inputFiles()}
                outer_scope.extend(
                    directory
                    for directory in scope
                    if files.base_name(directory.path) in input_dirs
                )
                scope[:] = [
                    directory
                    for directory in scope
                    if files.base_name(directory.path) not in input_dirs
                ]
            return result

    return wrapper
