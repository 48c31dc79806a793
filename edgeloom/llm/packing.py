"""Pack document chunks into training sequences with bounded-space best-fit bin packing (Csirik and Johnson, 2001).

Chunks are hash-partitioned into lanes, each an independent stream with a fixed limit on open bins. A chunk goes to
its best-fit bin, and the fullest bin is closed when the limit is exceeded. Each stream is read in batches the size of
that limit, sorted by descending length so that short chunks fill the remaining gaps.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from edgeloom.llm.arrays import run_starts
from edgeloom.llm.blocks import BlockLayout
from edgeloom.llm.rows import (
    extend_schema,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from edgeloom.session import shuffle_partitions
from edgeloom.storage.scratch import snapshot

SEQUENCE_TOKENS = 2048
OPEN_BINS = 4096

# Only a lane's last bins stay underfilled, so wasted capacity is negligible at this lane size.
LANE_PIECES = 1 << 14


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class OpenBins:
    """Open bins indexed by free space. Bit ``n`` of a bitset is set while any open bin has exactly ``n`` tokens free."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_space: dict[int, list[int]] = defaultdict(list)
        self._spaces = self._n_open = self._n_opened = 0

    def _take(self, free_space: int) -> int:
        bins = self._by_space[free_space]
        self._spaces ^= (len(bins) == 1) << free_space
        self._n_open -= 1
        return bins.pop()

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk in the best-fit bin, or a new one if none fits; return the bin id and the chunk's offset."""
        if fit_mask := self._spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space = self._capacity
            bin_id = self._n_opened
            self._n_opened += 1
        if remaining := free_space - length:
            self._by_space[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self._n_open += 1
        if self._n_open > self._limit:
            self._take(_lowest_set_bit(self._spaces))
        return bin_id, self._capacity - free_space


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        aligned_end = len(combined) - len(combined) % size
        yield from (
            combined.slice(start, size) for start in range(0, aligned_end, size)
        )
        remainder = [combined.slice(aligned_end)]
    yield from filter(len, remainder)


def _group_by_lane(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise([*run_starts(batch["lane"].to_numpy()), len(batch)])
    )
    return groupby(runs, lambda run: run["lane"][0].as_py())


def _pack_batches(
    batches: Iterator[pa.RecordBatch], capacity: int, open_bins: int, n_lanes: int
) -> Iterator[pa.RecordBatch]:
    for lane, lane_batches in _group_by_lane(batches):
        bins = OpenBins(capacity, open_bins)
        for batch in _rebatch(lane_batches, open_bins):
            chunks = batch.sort_by([("length", "descending")])
            bin_ids, offsets = np.array(
                [bins.place(length) for length in chunks["length"].to_pylist()]
            ).T
            yield chunks.append_column(
                "sequence_id", bin_ids * n_lanes + lane
            ).append_column("offset", offsets)


def _partition_by_lane(chunks_df: DataFrame, n_lanes: int) -> DataFrame:
    """Assign each chunk a ``lane`` by hash range, then repartition and sort so tasks read whole lanes in sequence."""
    chunk_hash = xxhash64("doc_id", "piece", "length")
    n_partitions = min(n_lanes, shuffle_partitions(chunks_df.sparkSession))
    with_lane_df = chunks_df.withColumn(
        "lane", BlockLayout(n_lanes, n_partitions).keeper(chunk_hash)
    )
    return with_lane_df.repartitionById(n_partitions, "lane").sortWithinPartitions(
        shiftrightunsigned(chunk_hash, 1)
    )


def pack_pieces(
    chunks_df: DataFrame, capacity: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS
) -> DataFrame:
    """Add or replace each chunk's ``sequence_id`` and ``offset``. Chunks in a sequence are contiguous from offset 0.

    The input needs ``doc_id``, ``piece`` and ``length``, as produced by :func:`edgeloom.llm.tokens.tokenize_and_chunk`.
    Each row is packed exactly once, even if its id is null or duplicated. A null or out-of-range length raises
    ``ValueError``. The result is independent of input partitioning.
    """
    is_invalid_length = ~coalesce(col("length").between(1, capacity), lit(False))
    chunk_snapshot = snapshot(
        alias_passthrough_columns(chunks_df, "doc_id", "piece", "length"),
        unfit=count_if(is_invalid_length),
    )
    if chunk_snapshot.stats["unfit"]:
        raise ValueError(
            f"{chunk_snapshot.stats['unfit']} pieces have no length from 1 to {capacity}"
        )
    n_lanes = max(1, math.ceil(chunk_snapshot.rows / LANE_PIECES))
    partitioned_df = _partition_by_lane(chunk_snapshot.df, n_lanes)
    pack = partial(
        _pack_batches, capacity=capacity, open_bins=open_bins, n_lanes=n_lanes
    )
    packed_df = partitioned_df.mapInArrow(
        pack, extend_schema(partitioned_df, "sequence_id bigint, offset bigint")
    )
    return restore_passthrough_columns(
        packed_df, chunks_df.columns, ["sequence_id", "offset"]
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id"))).alias("pieces")
    sequences_df = packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"), sorted_chunks
    )
    return sequences_df.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )
