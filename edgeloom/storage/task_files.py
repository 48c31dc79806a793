"""Executor-side file access using PyArrow."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext, cloudpickle


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow filesystem and a path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def copy_row_groups(
    _: Iterator, parts: Sequence[str], schema: pa.Schema, stem: str
) -> Iterator[pa.RecordBatch]:
    """Merge Parquet part files, one row group at a time, into one file per task attempt and yield its path."""
    path = f"{stem}-attempt-{TaskContext.get().taskAttemptId()}"
    filesystem, fs_path = resolve_filesystem(path)
    with pq.ParquetWriter(
        fs_path, schema, filesystem=filesystem, store_schema=False
    ) as writer:
        for part in parts:
            with pq.ParquetFile(
                resolve_filesystem(part)[1],
                filesystem=filesystem,
                coerce_int96_timestamp_unit="us",
            ) as reader:
                for row_group in range(reader.num_row_groups):
                    writer.write_table(reader.read_row_group(row_group).cast(schema))
    yield pa.record_batch({"path": [path]})


# Pickle these functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
