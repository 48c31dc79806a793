"""Byte layout of the SNAP binary format and the batch serialization functions that run on executors.

All numbers are 32-bit little-endian. Strings are UTF-8, prefixed with their byte length. Nulls are encoded as four
zero bytes. ``SECTIONS`` lists the file's sections; attribute sections are present only if their flag is set.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle

from edgeloom.storage.task_files import resolve_filesystem

MAGIC_BYTES = b"SNAP"
VERSION = 1
HEADER_FORMAT = "<4sIIII"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
DIRECTED = 1
HAS_NODE_VALUES = 2
HAS_EDGE_VALUES = 4
SECTIONS = (
    "header",
    "node",
    "node_names",
    "node_values",
    "edge",
    "edge_names",
    "edge_values",
)
WORD_BYTES = 4
MAX_UNSIGNED = 2**32 - 1
BATCHES_PER_PART = 100


def pack_names(names: Sequence[str]) -> bytes:
    """Serialize a names section as a count followed by length-prefixed UTF-8 strings."""
    encoded = [name.encode() for name in names]
    return struct.pack("<I", len(encoded)) + b"".join(
        struct.pack("<I", len(name)) + name for name in encoded
    )


def part_file_name(section: str, partition: int = 0, part_index: int = 0) -> str:
    """Return a part file name such that concatenating the parts in name order produces the full file."""
    return f"{SECTIONS.index(section)}-{section}-{partition:07d}-{part_index:05d}.bin"


def _pack_words(numbers: pa.Array) -> pa.Array:
    packed = numbers.to_numpy().astype(
        "<f4" if pa.types.is_floating(numbers.type) else "<u4"
    )
    return pa.Array.from_buffers(
        pa.binary(WORD_BYTES), len(packed), [None, pa.py_buffer(packed)]
    )


def _pack_rows(columns: Sequence[pa.Array]) -> pa.Array:
    fields = []
    for column in columns:
        is_numeric = pa.types.is_integer(column.type) or pa.types.is_floating(
            column.type
        )
        fields += (
            [_pack_words(column)]
            if is_numeric
            else [_pack_words(pc.binary_length(column)), column]
        )
    fields = [field.cast(pa.large_binary()) for field in fields]
    return pc.binary_join_element_wise(*fields, pa.scalar(b"", pa.large_binary()))


def _offsets_path(part_path: str) -> str:
    """Return the path of a part's hidden offsets sidecar, needed because records with strings vary in length."""
    folder, _, name = part_path.rpartition("/")
    return f"{folder}/.{name}.bounds"


def write_pieces(
    batches: Iterator[pa.RecordBatch], folder: str, layouts: dict[str, list[bool]]
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition as part files per section, consuming one column for each field in its layout.

    Each part is written to a temporary path and renamed once complete. A retried task would write the same
    bytes, so it leaves committed parts in place. Yields the partition's row count.
    """
    fs, root = resolve_filesystem(folder)
    fs.create_dir(root)
    task = TaskContext.get()
    temp_paths = {
        section: f"{root}/.{section}-attempt-{task.taskAttemptId()}"
        for section in layouts
    }
    row_count = 0

    def commit_file(temp_path: str, path: str) -> None:
        if not fs.get_file_info(path).is_file:
            fs.move(temp_path, path)

    for part_index, part_batches in groupby(
        enumerate(batches), key=lambda entry: entry[0] // BATCHES_PER_PART
    ):
        lengths = {section: [np.zeros(1, np.int64)] for section in layouts}
        with ExitStack() as stack:
            streams = {
                name: stack.enter_context(fs.open_output_stream(path))
                for name, path in temp_paths.items()
            }
            for _, batch in part_batches:
                row_count += batch.num_rows
                columns = iter(batch.columns)
                for section, is_text in layouts.items():
                    records = _pack_rows(list(islice(columns, len(is_text))))
                    streams[section].write(
                        records.buffers()[2][: records.total_values_length]
                    )
                    lengths[section].append(pc.binary_length(records).to_numpy())
        for section, temp_path in temp_paths.items():
            path = f"{root}/{part_file_name(section, task.partitionId(), part_index)}"
            commit_file(temp_path, path)
            if any(layouts[section]):
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(
                        np.concatenate(lengths[section])
                        .cumsum()
                        .astype("<i8")
                        .tobytes()
                    )
                commit_file(temp_path, _offsets_path(path))
    yield pa.record_batch({"rows": pa.array([row_count], pa.int64())})


def _read_range(path: str, start: int, length: int) -> bytes:
    fs, fs_path = resolve_filesystem(path)
    with fs.open_input_file(fs_path) as stream:
        return stream.read_at(length, start)


def read_ids(
    batches: Iterator[pa.RecordBatch], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Decode id records. Each input row describes a split by its ``first_record`` and byte ``ranges``."""
    for batch in batches:
        for split in batch.to_pylist():
            content = b"".join(
                _read_range(**byte_range) for byte_range in split["ranges"]
            )
            ids = np.frombuffer(content, "<u4").astype(np.int64).reshape(-1, len(names))
            record_numbers = np.arange(len(ids), dtype=np.int64) + split["first_record"]
            yield pa.record_batch(
                {"record_no": record_numbers, **dict(zip(names, ids.T))}
            )


def _record_offsets(part_path: str, size: int, is_text: Sequence[bool]) -> np.ndarray:
    if not any(is_text):
        return np.arange(0, size + 1, WORD_BYTES * len(is_text) or size, dtype=np.int64)
    fs, fs_path = resolve_filesystem(_offsets_path(part_path))
    with fs.open_input_file(fs_path) as stream:
        return np.frombuffer(stream.read(), "<i8").astype(np.int64)


def split_records(
    batches: Iterator[pa.RecordBatch], layouts: dict[str, list[bool]]
) -> Iterator[pa.RecordBatch]:
    """Split parts into records. ``layouts`` flags each section's string fields; unlisted sections are one record."""
    for batch in batches:
        for part in batch.to_pylist():
            content = _read_range(part["path"], 0, part["size"])
            offsets = _record_offsets(
                part["path"], part["size"], layouts.get(part["section"], [])
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
            records = pa.Array.from_buffers(
                pa.large_binary(), len(offsets) - 1, buffers
            ).cast(pa.binary())
            sections = pa.repeat(part["section"], len(records))
            yield pa.record_batch(
                {
                    "byte_offset": offsets[:-1] + part["start"],
                    "section": sections,
                    "bytes": records,
                }
            )


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
