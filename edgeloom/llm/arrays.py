"""NumPy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NUMBER_BYTES = 8
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * width) - 1 for width in range(NUMBER_BYTES + 1)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is a bijection."""
    mixed = values.view(np.uint64) >> 30
    mixed ^= values.view(np.uint64)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def tuple_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine several 64-bit columns into one hash per row."""
    return reduce(
        lambda hashes, column: mix64(hashes + column.view(np.uint64)),
        columns,
        np.uint64(1),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = reduce(
        np.logical_or, [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``values`` as unsigned 64-bit integers.

    A plain sort is several times faster than an argsort, so each row index is packed into the low bits of its value.
    """
    unsigned = values.view(np.uint64)
    index_bits = len(values).bit_length()
    packed = unsigned >> max(
        0, int(unsigned.max(initial=0)).bit_length() + index_bits - 64
    )
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    presorted = unsigned[order]
    return (
        order
        if (presorted[:-1] <= presorted[1:]).all()
        else order[np.argsort(presorted, kind="stable")]
    )


def classify(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize hashes in ascending order, returning the first row index of each code and the code of each row."""
    order = stable_argsort(values)
    starts = run_starts(values[order])
    increments = np.zeros(len(values), np.int64)
    codes = np.empty(len(values), np.int64)
    increments[starts[1:]] = 1
    codes[order] = np.cumsum(increments, out=increments)
    return order[starts], codes


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in an ascending array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def read_integers(
    content: bytes, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Read little-endian integers of up to eight bytes each. ``content`` must end in eight bytes of padding."""
    strided_view = np.ndarray(
        len(content) - NUMBER_BYTES + 1, "<u8", content, strides=(1,)
    )
    return strided_view[starts] & LOW_BYTE_MASKS[widths]


def as_bytes(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Convert string or binary values to a single binary array, replacing nulls with empty bytes."""
    filled = pc.fill_null(values.cast(pa.large_binary()), b"")
    return filled.combine_chunks() if isinstance(filled, pa.ChunkedArray) else filled


def concat_bytes(
    values: pa.Array | pa.ChunkedArray, prefix: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Concatenate the values, each after ``prefix``. Return the bytes, padded with eight spaces, and the offsets."""
    prefix_scalar = pa.scalar(prefix, pa.large_binary())
    separator = pa.scalar(b"", pa.large_binary())
    prefixed = pc.binary_join_element_wise(prefix_scalar, as_bytes(values), separator)
    offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
    return (
        b"".join(
            [
                prefixed.buffers()[2][: offsets[-1]] if offsets[-1] else b"",
                b" " * NUMBER_BYTES,
            ]
        ),
        offsets,
    )


def split_bytes(content: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of ``content`` between consecutive offsets as a zero-copy binary array."""
    if len(offsets) < 2:
        return pa.array([], pa.large_binary())
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists_by_row(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group the values into one list per row. ``row_indices`` must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` bytes of ``text``, excluding its last row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        starts = run_starts(lengths_to_offsets(sizes)[:-1] // max_bytes)
        for start, length in zip(starts, np.diff(starts, append=len(sizes))):
            yield batch.slice(start, length)
