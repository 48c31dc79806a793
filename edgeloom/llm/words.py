"""Vectorized word splitting and hashing for batches of text, without creating a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from edgeloom.llm.arrays import (
    NUMBER_BYTES,
    lengths_to_offsets,
    split_bytes,
    concat_bytes,
    mix64,
    read_integers,
    expand_ranges,
)

# Word separators. Non-ASCII bytes are never separators, so UTF-8 sequences are never split.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes in O(log width) passes."""
    if width == 1:
        return hashes
    half_window_hashes = window_hashes(hashes, (width + 1) // 2)
    return mix64(half_window_hashes[: -(width // 2)]) + half_window_hashes[width // 2 :]


class TokenizedTexts:
    """A batch of texts as a flat word sequence; text ``i`` spans the word indices ``bounds[i]:bounds[i + 1]``.

    A null text has no words. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        separators: bytes = WHITESPACE,
        lower: bool = False,
    ):
        content, self.text_bounds = concat_bytes(texts, b" ")
        self.content = content.lower() if lower else content
        in_word = np.frombuffer(
            content.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._edges += 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(self._edges, self.text_bounds, side="right") // 2
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed from its length and its 8-byte blocks."""
        lengths = self.ends - self.starts
        hashes = mix64(
            read_integers(self.content, self.starts, np.minimum(lengths, NUMBER_BYTES))
        )
        hashes += lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > NUMBER_BYTES)
        n_extra_blocks = (lengths[long_words] - 1) // NUMBER_BYTES
        word_indices = np.repeat(long_words, n_extra_blocks)
        offsets = NUMBER_BYTES * expand_ranges(np.ones_like(long_words), n_extra_blocks)
        widths = np.minimum(lengths[word_indices] - offsets, NUMBER_BYTES)
        block_hashes = mix64(
            mix64(
                read_integers(self.content, self.starts[word_indices] + offsets, widths)
            )
            + offsets.view(np.uint64)
        )
        hashes[long_words] += np.add.reduceat(
            block_hashes, lengths_to_offsets(n_extra_blocks)[:-1]
        )
        return mix64(hashes)

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        return split_bytes(self.content, self._edges).take(2 * word_indices)

    def rows_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the row index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def window_counts(self, width: int) -> np.ndarray:
        return np.maximum(self.counts - width + 1, 0)

    def window_places(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within a single text."""
        return expand_ranges(self.bounds[:-1], self.window_counts(width))
