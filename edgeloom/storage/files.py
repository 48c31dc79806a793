"""Helpers for listing and moving files, and for small reads and writes, on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

HIDDEN_PREFIXES = ("_", ".")


class FileInfo(NamedTuple):
    path: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        return base_name(self.path)


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def base_name(path: str) -> str:
    return str(path).rstrip("/").rpartition("/")[2]


def part_order(name: str) -> list:
    """Return a natural sort key. Digits are compared numerically because part numbers can exceed their zero padding."""
    return [
        int(token) if index % 2 else token
        for index, token in enumerate(re.split(r"([0-9]+)", name))
    ]


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_file_info(status) -> FileInfo:
    return FileInfo(
        status.getPath().toString(), status.getLen(), status.getModificationTime()
    )


def split(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split a path into its fully qualified parent directory and its base name."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    qualified_path = fs.makeQualified(hadoop_path)
    return qualified_path.getParent().toString(), qualified_path.getName()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def stat(spark: SparkSession, path: str) -> FileInfo:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return _to_file_info(fs.getFileStatus(hadoop_path))


def list_dir(spark: SparkSession, path: str) -> list[FileInfo]:
    """List the non-hidden entries of a directory in natural sort order.

    A file path returns just that file, and a missing path returns an empty list.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = [_to_file_info(status) for status in fs.listStatus(hadoop_path)]
    visible = [entry for entry in entries if not entry.name.startswith(HIDDEN_PREFIXES)]
    return sorted(visible, key=lambda entry: part_order(entry.name))


def get_input_paths(df: DataFrame) -> list[str]:
    """Return the sorted, URL-decoded paths of a DataFrame's input files."""
    return sorted(unquote(uri) for uri in df.inputFiles())


def count_parquet_rows(spark: SparkSession, path: str) -> int:
    """Read the row count from a Parquet file's footer."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    source = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(hadoop_path, fs.getConf())
    with closing(
        getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(source)
    ) as reader:
        return reader.getRecordCount()


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a small file in full, or the first ``limit`` bytes of a file of any size."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, raising an error if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def concatenate(spark: SparkSession, folder: str, path: str) -> None:
    """Concatenate a directory's part files, in order, into a new file. Data streams serially through the driver."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        for part in list_dir(spark, folder):
            with closing(
                fs.open(_get_fs_and_path(spark, part.path)[1])
            ) as input_stream:
                input_stream.transferTo(output_stream)


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if the destination exists."""
    fs, source_path = _get_fs_and_path(spark, path)
    target_path = _get_fs_and_path(spark, destination)[1]
    if fs.exists(target_path):
        raise FileExistsError(destination)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {path} to {destination}")


class ManagedDirectory:
    """A new, uniquely named directory owned by this process. Only managed directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = join(parent, unique_name(label))
        self._spark = spark

    def delete(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex}"
