"""Read SNAP binary data from a single file or a directory of ordered part files."""

from __future__ import annotations

import struct
from bisect import bisect_right
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from edgeloom.functions import binary
from edgeloom.model import ENDS, Graph
from edgeloom.operators.ordering import block_layout
from edgeloom.session import literal_table
from edgeloom.storage import files

MAX_RUN_RECORDS = 1 << 22


class _ByteStream:
    """A view of ordered part files as one contiguous byte stream."""

    def __init__(self, spark: SparkSession, path: str):
        self.pieces = [part for part in files.list_dir(spark, path) if part.size]
        *self.starts, self.size = accumulate(
            (part.size for part in self.pieces), initial=0
        )

    def ranges(self, start: int, stop: int) -> list[dict]:
        """Return the per-file byte ranges covering stream offsets ``start`` to ``stop`` (exclusive)."""
        ranges = []
        while start < min(stop, self.size):
            part_index = bisect_right(self.starts, start) - 1
            part = self.pieces[part_index]
            offset = start - self.starts[part_index]
            ranges.append(
                {
                    "path": part.path,
                    "start": offset,
                    "length": min(stop - start, part.size - offset),
                }
            )
            start += ranges[-1]["length"]
        return ranges


def _read_header(
    spark: SparkSession, path: str, stream: _ByteStream
) -> tuple[int, int, int]:
    ranges = stream.ranges(0, binary.HEADER_BYTES)
    header = b"".join(
        files.read_bytes(spark, byte_range["path"], byte_range["length"])
        for byte_range in ranges
    )
    if len(header) < binary.HEADER_BYTES or not header.startswith(binary.MAGIC_BYTES):
        raise ValueError(f"{path} does not start with a SNAP header")
    _, version, n_nodes, n_edges, flags = struct.unpack(binary.HEADER_FORMAT, header)
    if version != binary.VERSION:
        raise ValueError(f"{path} has the unsupported version {version}")
    if flags & ~binary.DIRECTED:
        raise ValueError(
            f"{path} has attribute sections, which can't be decoded because they don't store their types"
        )
    expected_size = binary.HEADER_BYTES + binary.WORD_BYTES * (n_nodes + 2 * n_edges)
    if stream.size != expected_size:
        raise ValueError(
            f"{path} has a length of {stream.size} bytes, but its header implies {expected_size}"
        )
    return n_nodes, n_edges, flags


def read_snap_binary(spark: SparkSession, path: str) -> Graph:
    """Read a SNAP binary file that has no attributes. ``record_no`` gives each node's or edge's stored position.

    Records are fixed-width, so each task reads its own byte range. An invalid magic number, version or
    file size raises ``ValueError`` before any task runs.
    """
    stream = _ByteStream(spark, path)
    n_nodes, n_edges, flags = _read_header(spark, path, stream)

    def read_section(start: int, count: int, columns: tuple[str, ...]) -> DataFrame:
        record_size = binary.WORD_BYTES * len(columns)
        split_size = min(block_layout(spark, count)[0], MAX_RUN_RECORDS)
        splits = [
            (
                first,
                stream.ranges(
                    start + first * record_size,
                    start + min(first + split_size, count) * record_size,
                ),
            )
            for first in range(0, count, split_size)
        ]
        schema = "first_record bigint, ranges array<struct<path string, start bigint, length bigint>>"
        splits_df = literal_table(spark, splits, schema).repartition(
            max(1, len(splits))
        )
        out_schema = ", ".join(f"{name} bigint" for name in ("record_no", *columns))
        return splits_df.mapInArrow(
            partial(binary.read_ids, names=columns), out_schema
        ).select(*columns, "record_no")

    nodes = read_section(binary.HEADER_BYTES, n_nodes, ("id",))
    edges = read_section(
        binary.HEADER_BYTES + binary.WORD_BYTES * n_nodes, n_edges, ENDS
    )
    return Graph.of(nodes, edges, directed=bool(flags & binary.DIRECTED))


def list_records(
    spark: SparkSession, folder: str, layouts: dict[str, list[bool]]
) -> DataFrame:
    """List ``byte_offset``, ``section`` and ``bytes`` for every record in a directory of part files, for inspection.

    The format doesn't store types, so the ``layouts`` returned by the writer are required.
    """
    stream = _ByteStream(spark, folder)
    parts = [
        (part.path, part.size, start, part.name.split("-")[1])
        for part, start in zip(stream.pieces, stream.starts)
    ]
    parts_df = literal_table(
        spark, parts, "path string, size bigint, start bigint, section string"
    )
    return parts_df.repartition(len(parts)).mapInArrow(
        partial(binary.split_records, layouts=layouts),
        "byte_offset bigint, section string, bytes binary",
    )
