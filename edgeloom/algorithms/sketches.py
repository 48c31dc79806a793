"""Bounded-memory sets of node indices, stored in batches as arrays.

A small set stores its ``members`` exactly. A larger one is a HyperLogLog sketch: a ``filled`` bitmap of the non-zero
registers, plus their ``ranks``. ``n_members`` and ``n_ranks`` give the length of each set's slice of those arrays.
"""

from __future__ import annotations

import numpy as np

from edgeloom.algorithms.blocks import Arrays, take, count_by_row_and_key
from edgeloom.functions import random

# 2 ** 9 registers give a standard error below 5%.
REGISTER_BITS = 9
REGISTERS = 1 << REGISTER_BITS
MAX_MEMBERS = 48
SETS_PER_CHUNK = 1 << 12


def singletons(indices: np.ndarray) -> Arrays:
    """Create a singleton set for each index."""
    sketches = {
        "filled": np.zeros((len(indices), REGISTERS // 8), np.uint8),
        "ranks": np.zeros(0, np.uint8),
    }
    return {
        "members": indices,
        "n_members": np.ones_like(indices),
        "n_ranks": np.zeros_like(indices),
        **sketches,
    }


def pick(sets: Arrays, positions: np.ndarray) -> Arrays:
    """Select the sets at ``positions``. Mutates ``sets`` to cache the end offsets for later calls."""
    selected = take(sets, positions, ["n_members", "n_ranks", "filled"])
    for name in ("members", "ranks"):
        if f"end_of_{name}" not in sets:
            sets[f"end_of_{name}"] = np.cumsum(sets[f"n_{name}"])
        sizes = selected[f"n_{name}"]
        offsets = np.repeat(sets[f"end_of_{name}"][positions] - np.cumsum(sizes), sizes)
        selected[name] = sets[name][offsets + np.arange(len(offsets))]
    return selected


def _union_chunk(sets: Arrays, rows: np.ndarray, indices: np.ndarray) -> Arrays:
    n_sets = len(indices)
    set_ids = np.append(np.repeat(rows, sets["n_members"]), np.arange(n_sets))
    set_ids, members, _ = count_by_row_and_key(
        set_ids, np.append(sets["members"], indices)
    )
    n_members = np.bincount(set_ids)
    is_sketch = (n_members > MAX_MEMBERS) | (
        np.bincount(rows, sets["n_ranks"], n_sets) > 0
    )

    registers = np.zeros(n_sets * REGISTERS, np.uint8)
    register_ids = np.flatnonzero(
        np.unpackbits(sets["filled"][sets["n_ranks"] > 0]).view(bool)
    ) & (REGISTERS - 1)
    np.maximum.at(
        registers,
        np.repeat(rows * REGISTERS, sets["n_ranks"]) + register_ids,
        sets["ranks"],
    )
    in_sketch = is_sketch[set_ids]
    fractions, register_ids = np.modf(
        random.uniform_array(members[in_sketch]) * REGISTERS
    )
    ranks = (1 - np.frexp(fractions)[1]).astype(np.uint8)
    np.maximum.at(
        registers, set_ids[in_sketch] * REGISTERS + register_ids.astype(np.int64), ranks
    )

    filled = (registers > 0).reshape(n_sets, REGISTERS)
    values = {
        "members": members[~in_sketch],
        "ranks": registers[np.flatnonzero(filled)],
    }
    return values | {
        "n_members": n_members * ~is_sketch,
        "n_ranks": filled.sum(1),
        "filled": np.packbits(filled, 1),
    }


def union_sets(
    sets: Arrays, columns: np.ndarray, rows: np.ndarray, indices: np.ndarray
) -> Arrays:
    """Union each of ``indices`` with the sets at its row's ``columns``. ``rows`` must be sorted in ascending order."""
    row_bounds = np.unique(
        [*rows[::SETS_PER_CHUNK], *range(0, len(indices), SETS_PER_CHUNK), len(indices)]
    )
    offsets = np.searchsorted(rows, row_bounds)
    chunks = [
        _union_chunk(
            pick(sets, columns[start:stop]),
            rows[start:stop] - row_start,
            indices[row_start:row_stop],
        )
        for row_start, row_stop, start, stop in zip(
            row_bounds, row_bounds[1:], offsets, offsets[1:]
        )
    ]
    return {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }


def mask_sets(sets: Arrays, mask: np.ndarray) -> Arrays:
    """Keep the sets where ``mask`` is true and replace the others with empty sets."""
    values = {
        name: sets[name][np.repeat(mask, sets[f"n_{name}"])]
        for name in ("members", "ranks")
    }
    sizes = {f"n_{name}": sets[f"n_{name}"] * mask for name in values}
    return values | sizes | {"filled": sets["filled"] * mask[:, None]}


def cardinalities(sets: Arrays) -> np.ndarray:
    """Return each set's size. Sketches use the estimator from Ertl, "New Cardinality Estimation Methods" (2017)."""
    empty_ratios = 1 - np.arange(REGISTERS + 1) / REGISTERS
    empty_terms = REGISTERS * (
        empty_ratios
        + sum(empty_ratios ** (2**power) * 2 ** (power - 1) for power in range(1, 20))
    )
    sizes = sets["n_members"].copy()
    is_sketch = sets["n_ranks"] > 0
    n_ranks = sets["n_ranks"][is_sketch]
    filled_terms = np.add.reduceat(
        (0.5 ** np.arange(64))[sets["ranks"]], np.cumsum(n_ranks) - n_ranks
    )
    sizes[is_sketch] = np.rint(
        REGISTERS**2 / (2 * np.log(2)) / (empty_terms[n_ranks] + filled_terms)
    ).clip(MAX_MEMBERS + 1)
    return sizes
