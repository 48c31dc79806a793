"""Batch integer records into compact messages for shuffling.

A corpus has about as many n-grams as words, so one Spark row per n-gram would be several times larger than the text.
A message (parcel) is one row holding all records from one block to another, with each column at minimal byte width.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgeloom.llm.arrays import (
    LOW_BYTE_MASKS,
    NUMBER_BYTES,
    lengths_to_offsets,
    split_bytes,
    concat_bytes,
    run_starts,
    expand_ranges,
)

MESSAGE_DDL = "block int, topic int, sender int, size int, first_key bigint, key_gaps binary, columns array<binary>"
MIN_COMPRESSED_RECORDS = 512


class ReceivedRecords(NamedTuple):
    """Decoded records, sorted by sender and then by the order in which they were packed."""

    senders: np.ndarray
    keys: np.ndarray
    columns: list[np.ndarray]


def owner_blocks(keys: np.ndarray, n_blocks: int) -> np.ndarray:
    """Range-partition 64-bit hashes to their owner blocks. Sorted keys map to sorted block ids."""
    return ((keys >> 32) * n_blocks >> 32).view(np.int64)


def _encode_byte_planes(column: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each message's values as byte planes, least significant first, since adjacent high bytes compress well.

    Spark's default codec does no entropy coding, so the planes of large messages are compressed here with zstd.
    A header byte holds the number of planes if they are compressed, and zero otherwise.
    """
    values = np.ascontiguousarray(column).view("<u8")
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = [
        split_bytes(values.view(np.uint8)[plane::NUMBER_BYTES].copy(), offsets)
        for plane in range(width)
    ]
    if should_compress := len(values) >= MIN_COMPRESSED_RECORDS * len(offsets):
        compress = partial(pa.Codec("zstd", 1).compress, asbytes=True)
        planes = [
            pa.array(list(map(compress, plane.to_pylist())), pa.large_binary())
            for plane in planes
        ]
    header = pa.repeat(
        pa.scalar(bytes([width * should_compress]), pa.large_binary()), len(offsets) - 1
    )
    return pc.binary_join_element_wise(
        header, *planes, pa.scalar(b"", pa.large_binary())
    ).cast(pa.binary())


def _decompress_byte_planes(encoded: pa.ChunkedArray, sizes: np.ndarray) -> pa.Array:
    buffer, offsets = concat_bytes(encoded)
    raw_lengths = np.frombuffer(buffer, np.uint8)[offsets[:-1]] * sizes
    planes = pc.binary_replace_slice(split_bytes(buffer, offsets), 0, 1, b"")
    decompress = partial(pa.Codec("zstd").decompress, asbytes=True)
    decompressed = list(
        map(
            decompress,
            planes.filter(raw_lengths > 0).to_pylist(),
            raw_lengths[raw_lengths > 0],
        )
    )
    return (
        pc.replace_with_mask(
            planes, raw_lengths > 0, pa.array(decompressed, pa.large_binary())
        )
        if decompressed
        else planes
    )


def _decode_byte_planes(encoded: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    buffer, offsets = concat_bytes(_decompress_byte_planes(encoded, sizes))
    widths = np.diff(offsets) // sizes
    values = np.zeros(sizes.sum(), "<u8")
    if offsets[-1]:
        positions = expand_ranges(offsets[:-1], sizes)
        strides = np.repeat(sizes, sizes)
        for plane in range(widths.max()):
            values.view(np.uint8)[plane::NUMBER_BYTES] = np.frombuffer(
                buffer, np.uint8
            ).take(positions, mode="clip")
            positions += strides
        values &= np.repeat(LOW_BYTE_MASKS[widths], sizes)
    return values


def pack(
    sender: int,
    receivers: np.ndarray,
    keys: np.ndarray | None,
    columns: Sequence[np.ndarray] = (),
    topic: int = 0,
    max_size: int | None = None,
) -> pa.Table:
    """Encode records as one message per receiver. Records must be sorted by receiver.

    Keys and columns hold 64-bit values. Keys are delta-encoded, so they are most compact when also sorted.
    ``topic`` distinguishes record types that share a shuffle.
    ``max_size`` splits large messages into several, which may arrive in any order.
    """
    starts = (
        run_starts(receivers, np.arange(len(receivers)) // max_size)
        if max_size
        else run_starts(receivers)
    )
    offsets = np.append(starts, len(receivers))
    keys = np.zeros(len(receivers), np.int64) if keys is None else keys.view(np.int64)
    deltas = np.diff(keys, prepend=0)
    deltas[starts] = 0
    by_column = pa.concat_arrays(
        [
            pa.array([], pa.binary()),
            *[_encode_byte_planes(column, offsets) for column in columns],
        ]
    )
    by_message = by_column.take(
        np.arange(len(by_column)).reshape(len(columns), len(starts)).T.ravel()
    )
    return pa.table(
        {
            "block": receivers[starts].astype(np.int32),
            "topic": np.full(len(starts), topic, np.int32),
            "sender": np.full(len(starts), sender, np.int32),
            "size": np.diff(offsets).astype(np.int32),
            "first_key": keys[starts],
            "key_gaps": _encode_byte_planes(deltas, offsets),
            "columns": pa.ListArray.from_arrays(
                np.arange(len(offsets), dtype=np.int32) * len(columns), by_message
            ),
        }
    )


def unpack(parcels: pa.Table, n_columns: int = 0, topic: int = 0) -> ReceivedRecords:
    """Decode the records for ``topic``, including their first ``n_columns`` columns."""
    messages = parcels.filter(pc.equal(parcels["topic"], topic)).sort_by("sender")
    sizes = messages["size"].to_numpy().astype(np.int64)
    keys = np.cumsum(_decode_byte_planes(messages["key_gaps"], sizes))
    keys += np.repeat(
        messages["first_key"].to_numpy().view(np.uint64)
        - keys[lengths_to_offsets(sizes)[:-1]],
        sizes,
    )
    columns = [
        _decode_byte_planes(pc.list_element(messages["columns"], i), sizes).view(
            np.int64
        )
        for i in range(n_columns)
    ]
    return ReceivedRecords(
        np.repeat(messages["sender"].to_numpy(), sizes), keys, columns
    )


def reply_totals(block: int, parcels: pa.Table) -> pa.Table:
    """Sum the first column by key and reply to each record with the total for its key.

    A block that sent sorted keys to their :func:`owner_blocks` unpacks the totals in the same order.
    """
    records = unpack(parcels, 1)
    _, group_ids = np.unique(records.keys, return_inverse=True)
    totals = np.bincount(group_ids, records.columns[0]).astype(np.int64)
    return pack(block, records.senders, None, [totals[group_ids]])
