"""Tokenize text with a ``tokenizers`` file and store the token ids as little-endian uint32 in a binary column."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from edgeloom.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    classify,
    split_bytes,
    find_sorted,
    expand_ranges,
    split_text_batches,
)
from edgeloom.llm.rows import (
    extend_schema,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from edgeloom.llm.words import TokenizedTexts
from edgeloom.storage import files

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 4 << 20

# A worker clears its word cache once it holds more than this many token ids.
MAX_REMEMBERED_IDS = 12 << 20

# A sentinel word that rarely occurs in text. Its token id marks the end of the preceding word.
_MARK = b" \x01 "

_ENCODED_AT_ONCE = 256
_PROBE = "It's  a probe,\n\t12 Words. "
_RESULTS = "piece int, start bigint, length bigint, ids binary"


class Encoder:
    """Caching text encoder whose output matches the tokenizer's, without special tokens.

    If the tokenizer discards whitespace, a word's token ids don't depend on its context, so they are cached by
    word hash. This avoids nearly all tokenizer calls. Other tokenizers are called on the full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids, per_word_ids = (
            self._call(as_bytes(pa.array(texts)))[0]
            for texts in ([_PROBE], _PROBE.split())
        )
        self._works_by_word = np.array_equal(full_text_ids, per_word_ids)
        self._mark_ids = self._call(pa.array([_MARK]))[0]
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, ID_TYPE)
        self._starts, self._lengths = np.empty(0, np.int32), np.empty(0, np.int32)

    def _call(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for batch in batched(
            (text.decode(errors="replace") for text in texts.to_pylist()),
            _ENCODED_AT_ONCE,
        ):
            ids += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
            map(len, ids), np.int64
        )

    def _call_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one sentinel-delimited text (twice as fast), or separately if the split is ambiguous."""
        if len(self._mark_ids) == 1:
            ids, _ = self._call(
                pa.array([_MARK.join([*words.to_pylist(), b""])], pa.large_binary())
            )
            sentinel_positions = np.flatnonzero(ids == self._mark_ids)
            if len(sentinel_positions) == len(words):
                return (
                    np.delete(ids, sentinel_positions),
                    np.diff(sentinel_positions, prepend=-1) - 1,
                )
        return self._call(words)

    def _remember(self, hashes: np.ndarray, words: pa.Array) -> None:
        batch_starts = range(0, max(1, len(words)), _ENCODED_AT_ONCE)
        encoded_batches = [
            self._call_joined(words.slice(start, _ENCODED_AT_ONCE))
            for start in batch_starts
        ]
        ids, lengths = map(np.concatenate, zip(*encoded_batches))
        insert_positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._starts = np.insert(
            self._starts,
            insert_positions,
            len(self._ids) + lengths_to_offsets(lengths)[:-1],
        )
        self._lengths = np.insert(self._lengths, insert_positions, lengths)
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._works_by_word:
            return self._call(as_bytes(texts))
        if len(self._ids) > MAX_REMEMBERED_IDS:
            self._forget()
        words = TokenizedTexts(texts)
        first_indices, inverse_indices = classify(words.hashes)
        cache_misses = first_indices[
            find_sorted(self._hashes, words.hashes[first_indices]) < 0
        ]
        self._remember(words.hashes[cache_misses], words.spelled(cache_misses))
        cache_indices = find_sorted(self._hashes, words.hashes[first_indices])
        starts = self._starts[cache_indices][inverse_indices]
        lengths = self._lengths[cache_indices][inverse_indices]
        return self._ids[expand_ranges(starts, lengths)], np.diff(
            lengths_to_offsets(lengths)[words.bounds]
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"])
    for batch in split_text_batches(batches, SLICE_BYTES):
        ids, counts = shared.value["encoder"].encode(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id)
        counts = counts + 1
        n_chunks = -(-counts // capacity)
        row_indices, chunk_indices = np.repeat(
            np.arange(len(batch)), n_chunks
        ), expand_ranges(np.zeros_like(n_chunks), n_chunks)
        lengths = np.minimum(counts[row_indices] - chunk_indices * capacity, capacity)
        results = {
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": lengths,
            "ids": split_bytes(
                ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize
            ).cast(pa.binary()),
        }
        yield pa.record_batch(
            {
                name: batch[name].take(row_indices)
                for name in batch.column_names
                if name != "text"
            }
            | results
        )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split sequences longer than ``capacity`` into chunks.

    Returns one row per chunk with the document's other columns, the zero-based chunk index ``piece``, the token
    offset ``start``, ``length`` and ``ids``. Null text is treated as empty and yields only ``end_id``.
    The tokenizer definition is broadcast, so executors don't need access to the file.
    """
    if capacity < 1:
        raise ValueError("A piece needs room for a token")
    spark = docs.sparkSession
    input_df = alias_passthrough_columns(docs, "text")
    shared = spark.sparkContext.broadcast(
        {"definition": files.read_text(spark, tokenizer_path)}
    )
    tokenize = partial(
        _tokenize_batches, shared=shared, capacity=capacity, end_id=end_id
    )
    chunks = input_df.mapInArrow(
        tokenize, extend_schema(input_df.drop("text"), _RESULTS)
    )
    return restore_passthrough_columns(
        chunks, docs.columns, ["piece", "start", "length", "ids"], without=["text"]
    )
