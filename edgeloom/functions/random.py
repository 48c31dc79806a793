"""Pseudorandom values hashed from row data, so they are deterministic across retries and repartitioning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, lit, pmod, shiftrightunsigned, xxhash64

_XXH64_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def shuffled(value: Column | str, *seed: int | Column) -> Column:
    """Return a seeded 64-bit hash. For a fixed seed it is a bijection on ``bigint``, so ids never collide."""
    return xxhash64(*[lit(part) for part in seed], value)


def uniform(value: Column | str, *seed: int | Column) -> Column:
    """Return a seeded uniform sample from [0, 1)."""
    return shiftrightunsigned(shuffled(value, *seed), 11) / float(1 << 53)


def uniform_int(
    bound: int | Column, value: Column | str, *seed: int | Column
) -> Column:
    """Return a seeded uniform integer from 0 to ``bound`` - 1."""
    return pmod(shuffled(value, *seed), lit(bound))


def array_seeds(spark: SparkSession, seeds: Iterable[Sequence[int]]) -> np.ndarray:
    """Convert :func:`uniform` seeds to the hashed form that :func:`uniform_array` expects."""
    hashes = array(*[xxhash64(*map(lit, seed)) for seed in seeds])
    return np.array(spark.range(0, 1, 1, 1).select(hashes).first()[0], np.int64).view(
        np.uint64
    )


def uniform_array(values: np.ndarray, seeds: np.ndarray | int = 0) -> np.ndarray:
    """Compute the same samples as :func:`uniform` for a NumPy array of ``bigint`` values inside a task."""
    p1, p2, p3, p4, p5 = _XXH64_PRIMES
    hashes = values.astype(np.uint64) * p2
    hashes = (hashes << 31 | hashes >> 33) * p1 ^ (
        np.array(seeds, np.uint64, ndmin=1) + p5 + 8
    )
    hashes = (hashes << 27 | hashes >> 37) * p1 + p4
    hashes = (hashes ^ hashes >> 33) * p2
    hashes = (hashes ^ hashes >> 29) * p3
    return ((hashes ^ hashes >> 32) >> 11) / float(1 << 53)
