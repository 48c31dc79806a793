"""Find benchmark passages in documents with the multi-pattern search of Wu and Manber (1994), applied to words.

The patterns are the ``width``-word n-grams of every benchmark item; a shorter item is a single pattern. The search
looks up the block of words at the end of the current alignment in a shift table to decide how far to skip. On a zero
shift, the block's hash selects a bucket of patterns, the prefix hash filters it, and comparing words verifies a match.

Words are sequences of digits, letters a-z (after lowercasing A-Z) and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, coalesce, col, lit, octet_length

from edgeloom.llm.arrays import (
    lengths_to_offsets,
    classify,
    lists_by_row,
    run_starts,
    sorted_distinct,
    expand_ranges,
    to_struct_array,
    split_text_batches,
    tuple_hashes,
)
from edgeloom.llm.rows import alias_passthrough_columns, restore_passthrough_columns
from edgeloom.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, window_hashes
from edgeloom.storage.scratch import replace_snapshot

WINDOW_WORDS = 10
BLOCK_WORDS = 3
PART_BYTES = 8 << 20
SLICE_BYTES = 4 << 20

# Each segment of this many words has its own cursor, so that all cursors advance in one vectorized operation.
LANE_WORDS = 256

_SLOTS_PER_WORD = 32
_RESULTS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "hit_spans": "array<struct<start bigint, length bigint>>",
    "item_ids": "array<bigint>",
}


class _PatternTables:
    """Wu-Manber tables for one pattern length. Lengths are indexed separately, since the shortest limits the shifts."""

    def __init__(self, items: TokenizedTexts, positions: np.ndarray, length: int):
        self.length = length
        self._items = items
        self._block = min(BLOCK_WORDS, length)
        self._slot_bits = min(
            30,
            int(
                _SLOTS_PER_WORD * min(len(positions) * length, items.bounds[-1])
            ).bit_length(),
        )
        first_indices, pattern_ids = classify(
            window_hashes(items.hashes, length)[positions]
        )
        self._places = positions[first_indices]

        max_shift = length - self._block + 1
        self._shifts = np.full(
            1 << self._slot_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._last_block_slots(items, self._places - shift)] = shift

        keys = self._bucket_keys(items, self._places)
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

        postings = sorted_distinct(pattern_ids << 32 | items.rows_of(positions))
        self._holders = postings & 0xFFFFFFFF
        self._holder_bounds = lengths_to_offsets(np.bincount(postings >> 32))

    def _block_hashes(self, words: TokenizedTexts, positions: np.ndarray) -> np.ndarray:
        return tuple_hashes(
            words.hashes[positions + offset] for offset in range(self._block)
        )

    def _last_block_slots(
        self, words: TokenizedTexts, alignments: np.ndarray
    ) -> np.ndarray:
        return self._block_hashes(words, alignments + (self.length - self._block)) >> (
            64 - self._slot_bits
        )

    def _bucket_keys(self, words: TokenizedTexts, alignments: np.ndarray) -> np.ndarray:
        return (
            self._last_block_slots(words, alignments) << 32
            | self._block_hashes(words, alignments) >> 32
        )

    def unskipped(self, words: TokenizedTexts) -> np.ndarray:
        """Return the candidate alignments, where the shift table gives a shift of zero."""
        n_alignments = words.bounds[-1] - self.length + 1
        cursors = np.arange(0, n_alignments, LANE_WORDS)
        limits = np.minimum(cursors + LANE_WORDS, n_alignments)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._last_block_slots(words, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match."""
        starts = self.unskipped(words)
        starts = starts[starts + self.length <= words.bounds[words.rows_of(starts) + 1]]
        keys = self._bucket_keys(words, starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        sizes = np.searchsorted(self._keys, keys, side="right") - bucket_starts
        starts = np.repeat(starts, sizes)
        pattern_ids = self._bucketed[expand_ranges(bucket_starts, sizes)]
        for offset in range(self.length):
            is_match = pc.equal(
                words.spelled(starts + offset),
                self._items.spelled(self._places[pattern_ids] + offset),
            )
            is_match = is_match.to_numpy(zero_copy_only=False)
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def holders(
        self, rows: np.ndarray, pattern_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each row with every benchmark item that contains a pattern matched in that row."""
        matches = sorted_distinct(rows << 32 | pattern_ids)
        posting_starts = self._holder_bounds[matches & 0xFFFFFFFF]
        sizes = self._holder_bounds[(matches & 0xFFFFFFFF) + 1] - posting_starts
        return (
            np.repeat(matches >> 32, sizes),
            self._holders[expand_ranges(posting_starts, sizes)],
        )


def _compile_patterns(texts: list[str | None], width: int) -> list[_PatternTables]:
    items = TokenizedTexts(
        pa.array(texts, pa.large_string()), NOT_ALPHANUMERIC, lower=True
    )
    starts_by_length = {
        length: items.bounds[:-1][items.counts == length] for length in range(1, width)
    }
    starts_by_length[width] = items.window_places(width)
    return [
        _PatternTables(items, starts, length)
        for length, starts in starts_by_length.items()
        if len(starts)
    ]


def _merged_spans(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Merge overlapping and adjacent spans, returning the covered word count and the merged spans of each text."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    rows = words.rows_of(starts)
    first_idx = run_starts(rows, np.cumsum(starts > np.roll(ends, 1)))
    rows, starts, lengths = (
        rows[first_idx],
        starts[first_idx],
        np.maximum.reduceat(ends, first_idx) - starts[first_idx],
    )
    spans = lists_by_row(
        rows,
        to_struct_array(start=starts - words.bounds[rows], length=lengths),
        len(words.counts),
    )
    return np.bincount(rows, lengths, len(words.counts)).astype(np.int64), spans


def _distinct_lists(rows: np.ndarray, ids: pa.Array, n_rows: int) -> pa.ListArray:
    rows = rows[ids.is_valid().to_numpy(zero_copy_only=False)]
    ids = ids.drop_null().to_numpy()
    order = np.lexsort((ids, rows))
    order = order[run_starts(rows[order], ids[order])]
    return lists_by_row(rows[order], ids[order], n_rows)


def _search(
    batches: Iterator[pa.RecordBatch], tables: list[_PatternTables], ids: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Search for one part of the benchmark and merge its matches with those from previous passes."""
    for batch in split_text_batches(batches, SLICE_BYTES):
        words = TokenizedTexts(batch["text"], NOT_ALPHANUMERIC, lower=True)
        prev_spans = batch["hit_spans"].flatten()
        starts = [
            words.bounds[batch["hit_spans"].value_parent_indices().to_numpy()]
            + prev_spans.field(0).to_numpy()
        ]
        lengths = [prev_spans.field(1).to_numpy()]
        rows = [batch["item_ids"].value_parent_indices().to_numpy()]
        item_ids = [batch["item_ids"].flatten()]
        for matcher in tables:
            positions, pattern_ids = matcher.occurrences(words)
            matched_rows, items = matcher.holders(words.rows_of(positions), pattern_ids)
            starts.append(positions)
            lengths.append(np.full(len(positions), matcher.length))
            rows.append(matched_rows)
            item_ids.append(ids.take(items))
        n_hit, spans = _merged_spans(
            words, np.concatenate(starts), np.concatenate(lengths)
        )
        items = _distinct_lists(
            np.concatenate(rows), pa.concat_arrays(item_ids), len(batch)
        )
        results = dict(zip(_RESULTS, (words.counts, n_hit, spans, items)))
        yield pa.record_batch(dict(zip(batch.column_names, batch.columns)) | results)


def _parts(benchmark: DataFrame, part_bytes: int) -> Iterator[list[Row]]:
    """Yield the items in one or more parts of at most ``part_bytes``. An oversized item gets its own part."""
    size = coalesce(octet_length("text"), lit(0)) + 1
    part, used_bytes = [], 0
    for item in benchmark.select(
        col("item_id").cast("long"), "text", size.alias("size")
    ).toLocalIterator():
        if part and used_bytes + item.size > part_bytes:
            yield part
            part, used_bytes = [], 0
        part.append(item)
        used_bytes += item.size
    yield part


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Search every ``text`` for the items of ``benchmark``, which has an integer ``item_id`` and a ``text``.

    All rows and columns are preserved, and these are added or replaced: ``n_words``; ``n_hit``, the number of words
    inside any match; ``hit_spans``, measured in words; and the sorted ``item_ids`` of the matched items. A null text
    has no words. An item without words is ignored, one with a null id counts towards the hits but isn't listed, and
    duplicate ids are listed once.

    Documents are never shuffled. Every task receives the tables for at most ``part_bytes`` of benchmark text, and a
    larger benchmark takes one pass over the documents per part.
    """
    if width < 1:
        raise ValueError("A window needs at least one word")
    defaults = {
        name: (array() if "array" in dtype else lit(0)).cast(dtype)
        for name, dtype in _RESULTS.items()
    }
    rows = alias_passthrough_columns(docs, "text").withColumns(defaults)
    checkpoint = None
    for part_index, part in enumerate(_parts(benchmark, part_bytes)):
        if part_index:
            rows = (checkpoint := replace_snapshot(checkpoint, rows)).df
        tables = _compile_patterns([item.text for item in part], width)
        ids = pa.array([item[0] for item in part], pa.int64())
        rows = rows.mapInArrow(
            partial(_search, tables=tables, ids=ids), rows.schema.toNullable()
        )
    return restore_passthrough_columns(rows, docs.columns, list(_RESULTS))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows whose text contains a benchmark n-gram, leaving the others unchanged."""
    return restore_passthrough_columns(
        mark_contamination(
            alias_passthrough_columns(docs, "text"), benchmark, width
        ).filter("n_hit = 0"),
        docs.columns,
        [],
    )
