"""A join of large tables of numbers whose rows cross the shuffle in compressed columns, at about half the size."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType

from edgeloom.functions.columns import named, other_columns

# A task joins the rows of about this much of the input files.
BLOCK_FILE_BYTES = 24 << 20
BUFFER_BYTES = 48 << 20
BATCH_ROWS = 1 << 16

# With more blocks, a buffer would hold too few rows for each to compress them.
MAX_BLOCKS = 1024

_WIDE_TYPES = {"bigint", "timestamp", "timestamp_ntz"}
_TYPES = _WIDE_TYPES | {
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "float",
    "double",
    "date",
}


def estimate_block_count(
    left: DataFrame, right: DataFrame, key: str, file_bytes: float
) -> int:
    """The number of blocks for :func:`packed_join`, or 0 if the tables' types or size call for a plain join."""
    key_type = left.schema[key].dataType
    count = math.ceil(file_bytes / BLOCK_FILE_BYTES)
    is_plain = all(
        kind in _TYPES and name.isidentifier()
        for name, kind in left.dtypes + right.dtypes
    )
    is_keyed = (
        isinstance(key_type, IntegralType) and key_type == right.schema[key].dataType
    )
    if not (is_plain and is_keyed and 1 < count <= MAX_BLOCKS):
        return 0
    return min(
        MAX_BLOCKS, max(count, left.sparkSession.sparkContext.defaultParallelism)
    )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        if (size := size + batch.nbytes) >= BUFFER_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _serialize_blocks(
    rows: DataFrame, on: Sequence[str], count: int, side: int
) -> DataFrame:
    """One row for each buffer and block, whose ``data`` is a small Parquet table in key order."""
    deltas = {
        name: "DELTA_BINARY_PACKED"
        for name, kind in rows.dtypes
        if kind in _WIDE_TYPES or name == on[0]
    }
    options = {
        "column_encoding": deltas,
        "use_dictionary": other_columns(rows, *deltas),
        "compression": "zstd",
    }
    schema = pa.schema({"block": pa.int32(), "side": pa.int32(), "data": pa.binary()})

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _buffer_batches(batches):
            blocks = table["_block"].to_numpy().astype(np.int16)
            order = np.argsort(table[on[0]].to_numpy())
            table = table.drop_columns("_block").take(
                order[np.argsort(blocks[order], kind="stable")]
            )
            sizes = np.bincount(blocks)
            for block, (start, size) in enumerate(zip(np.cumsum(sizes) - sizes, sizes)):
                if size:
                    data = pa.BufferOutputStream()
                    run = table.slice(start, size)
                    pq.write_table(
                        run, data, store_schema=False, write_statistics=False, **options
                    )
                    yield pa.record_batch(
                        [[block], [side], [data.getvalue().to_pybytes()]], schema=schema
                    )

    keyed = rows.where(named(on[0]).isNotNull())
    placed = keyed.withColumn(
        "_block", pmod(xxhash64(*map(named, on)), lit(count)).cast("int")
    )
    return placed.mapInArrow(packed, "block int, side int, data binary")


def packed_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, count: int
) -> DataFrame:
    """An inner or semi join in ``count`` blocks, each in key order. ``on`` is the key and any lanes that spread it."""
    struct = left.join(right, list(on), how).schema.toNullable()
    schema = to_arrow_schema(struct)
    added = other_columns(right, *on)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [], []
        for batch in batches:
            for side, data in zip(batch["side"], batch["data"]):
                sides[side.as_py()].append(
                    pq.ParquetFile(pa.BufferReader(data.as_buffer())).read(
                        use_threads=False
                    )
                )
        if not all(sides):
            return
        rows, table = sides = [
            pa.concat_tables(parts).combine_chunks() for parts in sides
        ]
        row_order, table_order = (
            np.argsort(side[on[0]].to_numpy(), kind="stable") for side in sides
        )
        wanted = rows[on[0]].to_numpy()[row_order]
        keys = table[on[0]].to_numpy()[table_order]
        stops = np.searchsorted(keys, wanted, "right")
        counts = stops - np.searchsorted(keys, wanted)
        if how == "semi":
            yield from rows.take(row_order[counts > 0]).select(schema.names).cast(
                schema
            ).to_batches(BATCH_ROWS)
            return
        ends = np.cumsum(counts)
        # Repeated keys multiply rows, so the matches are listed a batch at a time.
        for first in range(0, ends[-1], BATCH_ROWS):
            matches = np.arange(first, min(first + BATCH_ROWS, ends[-1]))
            at = np.searchsorted(ends, matches, "right")
            one = row_order[at]
            other = table_order[stops[at] - ends[at] + matches]
            for lane in on[1:]:
                agree = rows[lane].to_numpy()[one] == table[lane].to_numpy()[other]
                one, other = one[agree], other[agree]
            columns = [
                *rows.take(one).columns,
                *table.select(added).take(other).columns,
            ]
            yield from pa.table(columns, [*rows.column_names, *added]).select(
                schema.names
            ).cast(schema).to_batches()

    parcels = _serialize_blocks(left, on, count, 0).union(
        _serialize_blocks(right, on, count, 1)
    )
    # The planner would take the size of the parcels for that of the rows, and broadcast them.
    return (
        parcels.repartitionById(count, "block").mapInArrow(joined, struct).hint("merge")
    )
