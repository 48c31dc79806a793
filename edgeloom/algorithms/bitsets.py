"""Bitmap-indexed sparse matrices: ``bits`` marks each row's populated columns, and ``values`` is in row-major order."""

from __future__ import annotations

import numpy as np

from edgeloom.algorithms.blocks import Arrays

WORD_BITS = 64

_BIT_MASKS = np.uint64(1) << np.arange(WORD_BITS, dtype=np.uint64)
_LOWER_BIT_MASKS = _BIT_MASKS - np.uint64(1)


def _set_bit_positions(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat word index and the offset within that word for each set bit."""
    word_indices = np.flatnonzero(bits)
    set_bits = np.flatnonzero(
        np.unpackbits(
            bits.ravel()[word_indices].view(np.uint8), bitorder="little"
        ).view(bool)
    )
    return word_indices[set_bits >> 6], set_bits & (WORD_BITS - 1)


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts, dtype=np.int64) - counts


def from_entries(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> Arrays:
    """Build a sparse matrix from coordinate (COO) entries. ``shape`` is (number of rows, words per row)."""
    bits = np.zeros(shape, np.uint64)
    np.bitwise_or.at(
        bits, (rows, columns // WORD_BITS), _BIT_MASKS[columns % WORD_BITS]
    )
    return {"bits": bits, "values": values[np.lexsort((columns, rows))]}


def entries(table: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the stored values."""
    word_indices, bit_offsets = _set_bit_positions(table["bits"])
    return np.divmod(
        word_indices * WORD_BITS + bit_offsets, table["bits"].shape[1] * WORD_BITS
    )


def take(table: Arrays, rows: np.ndarray) -> Arrays:
    """Select the given rows, caching row counts and offsets in ``table`` for later calls."""
    if "starts" not in table:
        table["counts"] = np.bitwise_count(table["bits"]).sum(axis=1, dtype=np.int64)
        table["starts"] = _starts(table["counts"])
    counts = table["counts"][rows]
    value_indices = np.repeat(
        table["starts"][rows] - _starts(counts), counts
    ) + np.arange(counts.sum())
    return {"bits": table["bits"][rows], "values": table["values"][value_indices]}


def scatter_add(
    table: Arrays,
    src: np.ndarray,
    dst: np.ndarray,
    allowed_bits: np.ndarray,
    fill: bool = False,
) -> Arrays:
    """Add each ``src`` row to its ``dst`` row in a new matrix, masked by the destination row's ``allowed_bits``.

    If ``fill`` is set, allowed columns that receive no values are stored as explicit zeros.
    """
    masks = table["bits"][src] & allowed_bits[dst]
    pair_indices, word_indices = np.nonzero(masks)
    masks = masks[pair_indices, word_indices]
    n_words = allowed_bits.shape[1]
    src = src[pair_indices] * np.int64(n_words) + word_indices
    dst = dst[pair_indices] * np.int64(n_words) + word_indices
    bits = allowed_bits.copy() if fill else np.zeros_like(allowed_bits)
    np.bitwise_or.at(bits.ravel(), dst, masks)
    pair_indices, bit_offsets = _set_bit_positions(masks)
    lower_masks = _LOWER_BIT_MASKS[bit_offsets]

    def rank_bits(words: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return _starts(np.bitwise_count(words))[indices][
            pair_indices
        ] + np.bitwise_count(words[indices][pair_indices] & lower_masks)

    src_values = table["values"][rank_bits(table["bits"].ravel(), src)]
    sums = np.bincount(
        rank_bits(bits.ravel(), dst), src_values, int(np.bitwise_count(bits).sum())
    )
    return {"bits": bits, "values": sums.astype(np.float64, copy=False)}
