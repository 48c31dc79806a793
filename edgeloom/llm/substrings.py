"""Deduplicate passages with relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

Each document is greedily factorized against a reference of all preceding text. The reference is far too large for
one task, but only passages that can yield a long factor are needed, and an index across all blocks finds them:

1. Each block computes a minimizer for every window of ``min_words`` words and checks which occur in other blocks.
2. Windows with a shared minimizer are indexed to find the block that holds their first occurrence.
3. That block sends the matching passages to the blocks that contain duplicates.
4. Each block parses its documents against the received passages and its own preceding text.

Hashes only identify candidate start positions. Factor lengths come from comparing the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from edgeloom.llm.arrays import (
    as_bytes,
    classify,
    lists_by_row,
    run_starts,
    sorted_distinct,
    to_struct_array,
)
from edgeloom.llm.blocks import BlockLayout
from edgeloom.llm.parcels import owner_blocks, pack, reply_totals, unpack
from edgeloom.llm.rows import (
    extend_schema,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from edgeloom.llm.words import TokenizedTexts, window_hashes

MIN_WORDS = 20

_INITIAL_STRIDE = 128
_PASSAGE_SCHEMA = "block int, doc_id bigint, start bigint, text binary"
_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, "
    "factors array<struct<start bigint, length bigint, source_id bigint, source_start bigint>>"
)


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("tiebreak", "ascending")])


def _compute_minimizers(words: TokenizedTexts, width: int) -> np.ndarray:
    """Return each window's minimizer: the smallest hash of its half-width n-grams. Adjacent windows usually share it."""
    span = (width + 1) // 2
    min_hashes = window_hashes(words.hashes, span)
    n_hashes = 1
    while step := min(n_hashes, width - span):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
        n_hashes = n_hashes + step
    # Swap bytes because minima are skewed towards zero, while their low bytes are uniformly distributed.
    return min_hashes[words.window_places(width)].byteswap()


def _emit_minimizers(block: int, docs: pa.Table, width: int, n_blocks: int) -> pa.Table:
    minimizers = _compute_minimizers(TokenizedTexts(docs["text"]), width)
    keys = sorted_distinct(minimizers[run_starts(minimizers)])
    return pack(block, owner_blocks(keys, n_blocks), keys, [np.ones_like(keys)])


def _index_windows(
    block: int, docs: pa.Table, totals: pa.Table, width: int, n_blocks: int
) -> pa.Table:
    """Emit the first document id and position of each window whose minimizer also occurs in another block."""
    docs = _sort_documents(docs)
    words = TokenizedTexts(docs["text"])
    minimizers = _compute_minimizers(words, width)
    run_offsets = run_starts(minimizers)
    is_shared = unpack(totals, 1).columns[0][classify(minimizers[run_offsets])[1]] > 1
    positions = words.window_places(width)[
        np.repeat(is_shared, np.diff(run_offsets, append=len(minimizers)))
    ]
    hashes = window_hashes(words.hashes, width)[positions]
    first_idx, _ = classify(hashes)
    doc_ids = pc.fill_null(
        docs["doc_id"].cast(pa.int64()), np.iinfo(np.int64).max
    ).to_numpy()
    keys = hashes[first_idx]
    positions = positions[first_idx]
    return pack(
        block,
        owner_blocks(keys, n_blocks),
        keys,
        [np.repeat(doc_ids, words.counts)[positions], positions],
    )


def _build_passage_requests(block: int, index: pa.Table) -> pa.Table:
    """Build requests to the block with each window's first occurrence, giving its position and the blocks that repeat it."""
    senders, keys, (doc_ids, positions) = unpack(index, 2)
    order = np.argsort(doc_ids, kind="stable")
    first_idx, group_ids = classify(keys[order])
    source_idx = order[first_idx[group_ids]]
    duplicate_idx = order[source_idx != order]
    source_idx = source_idx[source_idx != order]
    source_order = np.argsort(
        senders[source_idx].astype(np.int64) << 32 | positions[source_idx]
    )
    duplicate_idx = duplicate_idx[source_order]
    source_idx = source_idx[source_order]
    return pack(
        block,
        senders[source_idx],
        positions[source_idx],
        [senders[duplicate_idx].astype(np.int64)],
    )


def _fetch_requested_passages(
    block: int, docs: pa.Table, requests: pa.Table, width: int
) -> pa.Table:
    """Merge consecutive requested windows into passages and emit their text for each destination block."""
    docs = _sort_documents(docs)
    words = TokenizedTexts(docs["text"])
    records = unpack(requests, 1)
    request_keys = np.sort(records.columns[0] << 32 | records.keys.view(np.int64))
    positions = request_keys & 0xFFFFFFFF
    rows = words.rows_of(positions)
    run_offsets = run_starts(request_keys - np.arange(len(request_keys)), rows)
    first_word_idx = positions[run_offsets]
    last_word_idx = (
        first_word_idx + np.diff(run_offsets, append=len(request_keys)) + width - 2
    )
    texts = [
        words.content[start:end]
        for start, end in zip(words.starts[first_word_idx], words.ends[last_word_idx])
    ]
    return pa.table(
        {
            "block": (request_keys[run_offsets] >> 32).astype(np.int32),
            "doc_id": docs["doc_id"].cast(pa.int64()).take(rows[run_offsets]),
            "start": first_word_idx - words.bounds[rows[run_offsets]],
            "text": pa.array(texts, pa.binary()),
        }
    )


def _match_length(symbols: np.ndarray, source: int, start: int, limit: int) -> int:
    """Return the common prefix length at ``source`` and ``start``, up to ``limit``, comparing in doubling strides."""
    length, stride = 0, _INITIAL_STRIDE
    while length < limit:
        end = min(limit, length + stride)
        is_mismatch = (
            symbols[source + length : source + end]
            != symbols[start + length : start + end]
        )
        if is_mismatch[first_mismatch := is_mismatch.argmax()]:
            return length + first_mismatch
        length, stride = end, 2 * stride
    return limit


def _factorize_greedy(
    words: TokenizedTexts, start_position: int, width: int
) -> Iterator[tuple[int, int, int]]:
    """Factorize the words from ``start_position`` against all preceding words, yielding (start, length, source).

    Greedy parsing alone would miss a duplicate that starts inside one factor and ends shortly after it. Windows that
    span each factor boundary are therefore checked too, and a match among them continues from the boundary.
    """
    positions = words.window_places(width)
    first_idx, group_ids = classify(window_hashes(words.hashes, width)[positions])
    sources = positions[first_idx[group_ids]]
    is_duplicate = (sources < positions) & (positions >= start_position)
    starts = positions[is_duplicate]
    sources = sources[is_duplicate]
    text_ends = np.repeat(words.bounds[1:], words.counts)
    symbols = pc.dictionary_encode(
        words.spelled(np.arange(words.bounds[-1]))
    ).indices.to_numpy()
    boundary = candidate_idx = 0
    while candidate_idx < len(starts):
        start = starts[candidate_idx]
        source = sources[candidate_idx]
        length = _match_length(
            symbols,
            source,
            start,
            min(text_ends[start] - start, text_ends[source] - source),
        )
        candidate_idx += 1
        if length >= width:
            overlap = max(0, boundary - start)
            yield start + overlap, length - overlap, source + overlap
            boundary = start + length
            boundary_idx = starts.searchsorted(boundary, side="right") - 1
            candidate_idx = (
                boundary_idx
                if starts[boundary_idx] + width > boundary
                else boundary_idx + 1
            )


def _remove_word_spans(
    words: TokenizedTexts, row: int, starts: np.ndarray, ends: np.ndarray
) -> bytes:
    """Remove word spans and their trailing whitespace. If a span ends the text, also strip the whitespace before it."""
    text_end = words.text_bounds[row + 1]
    word_end = words.bounds[row + 1]
    segment_starts = [
        words.text_bounds[row] + 1,
        *[words.starts[end] if end < word_end else text_end for end in ends],
    ]
    cleaned_text = b"".join(
        words.content[start:end]
        for start, end in zip(segment_starts, [*words.starts[starts], text_end])
    )
    return cleaned_text.rstrip() if ends[-1] == word_end else cleaned_text


def _deduplicate_block(
    block: int, docs: pa.Table, passages: pa.Table, width: int
) -> pa.Table:
    docs = _sort_documents(docs).drop_columns(["block", "tiebreak"])
    passages = passages.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "text")]
    )
    n_passages = len(passages)
    words = TokenizedTexts(
        pa.concat_arrays([as_bytes(passages["text"]), as_bytes(docs["text"])])
    )
    matches = list(_factorize_greedy(words, words.bounds[n_passages], width))
    starts, lengths, sources = np.array(matches, np.int64).reshape(-1, 3).T
    rows = words.rows_of(starts)
    source_rows = words.rows_of(sources)
    doc_ids = pa.chunked_array(
        [*passages["doc_id"].chunks, *docs["doc_id"].cast(pa.int64()).chunks],
        pa.int64(),
    )
    base_offsets = np.concatenate(
        [passages["start"].to_numpy(), np.zeros(len(docs), np.int64)]
    )
    factors = to_struct_array(
        start=starts - words.bounds[rows],
        length=lengths,
        source_id=doc_ids.take(source_rows).combine_chunks(),
        source_start=sources - words.bounds[source_rows] + base_offsets[source_rows],
    )
    texts = docs["text"].cast(pa.large_binary()).to_pylist()
    run_offsets = run_starts(rows)
    for row, factor_idx in zip(
        rows[run_offsets], np.split(np.arange(len(rows)), run_offsets[1:])
    ):
        texts[row - n_passages] = _remove_word_spans(
            words, row, starts[factor_idx], starts[factor_idx] + lengths[factor_idx]
        )
    result_columns = {
        "text": pa.array(texts, pa.large_binary())
        .view(pa.large_string())
        .cast(docs["text"].type),
        "n_words": words.counts[n_passages:],
        "n_removed": np.bincount(rows - n_passages, lengths, len(docs)).astype(
            np.int64
        ),
        "factors": lists_by_row(rows - n_passages, factors, len(docs)),
    }
    return pa.table(dict(zip(docs.column_names, docs.columns)) | result_columns)


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove from each ``text`` every word in a window of ``min_words`` words that also starts at an earlier position.

    Earlier means in a document with a smaller id or earlier in the same text, based on the original input. Words are
    split on ASCII whitespace and compared without normalization. All rows and columns are preserved, and these
    columns are added or replaced: ``n_words``, ``n_removed`` and ``factors``. Each factor gives a removed span's
    ``start`` and ``length`` in words, and the ``source_id`` and ``source_start`` of an earlier occurrence.

    Null texts and texts without duplicates are unchanged. Null ids sort last. Rows with the same id are ordered
    deterministically, so only the first copy of a duplicate row keeps its passages.
    """
    if min_words < 1:
        raise ValueError("A passage needs at least one word")
    layout = BlockLayout.of(docs)
    aliased_df = alias_passthrough_columns(docs, "doc_id", "text")
    blocks_df = layout.deal(aliased_df)
    index_kwargs = {"width": min_words, "n_blocks": layout.n_blocks}
    minimizer_counts_df = layout.each(
        reply_totals, layout.each(partial(_emit_minimizers, **index_kwargs), blocks_df)
    )
    requests_df = layout.each(
        _build_passage_requests,
        layout.meet(
            partial(_index_windows, **index_kwargs), blocks_df, minimizer_counts_df
        ),
    )
    passages_df = layout.meet(
        partial(_fetch_requested_passages, width=min_words),
        blocks_df,
        requests_df,
        _PASSAGE_SCHEMA,
    )
    deduplicated_df = layout.meet(
        partial(_deduplicate_block, width=min_words),
        blocks_df,
        passages_df,
        extend_schema(aliased_df, _RESULT_SCHEMA),
    )
    return restore_passthrough_columns(
        deduplicated_df, docs.columns, ["n_words", "n_removed", "factors"]
    )
