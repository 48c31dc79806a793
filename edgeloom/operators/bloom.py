"""Semi and anti joins that use a Bloom filter on the join keys to shuffle only the rows that might match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from edgeloom.functions.columns import named
from edgeloom.operators.skew import HotKeys, fits_broadcast, skew_join
from edgeloom.storage.scratch import snapshot

KEYS_PER_WORD = 6
MAX_WORDS = 1 << 20


def bloom_filter_join(
    df: DataFrame, keys: DataFrame, n_keys: int, how: str, hot_keys: HotKeys
) -> DataFrame:
    """Semi or anti join ``df`` on all columns of ``keys``. Intended for joins where few rows match.

    The filter is broadcast, so its size is capped. Too many keys cause more false positives but never affect the result.
    """
    join_keys = keys.columns
    key_columns = [named(name) for name in keys.columns]
    is_integral = all(isinstance(field.dataType, IntegralType) for field in keys.schema)
    if (
        fits_broadcast(keys, n_keys)
        or not is_integral
        or df.select(*key_columns).dtypes != keys.dtypes
    ):
        return skew_join(df, keys, join_keys, how, hot_keys)
    key_hash = xxhash64(*key_columns)
    word_index = (
        shiftrightunsigned(key_hash, 18) % min(MAX_WORDS, 1 + n_keys // KEYS_PER_WORD)
    ).alias("_word")
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", lit(1).cast("long"), bit) for bit in bit_positions],
    )
    bloom_filter = snapshot(
        keys.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    ).df
    probed_df = df.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates, unmatched_df = (
        probed_df.filter(condition).select(*map(named, df.columns))
        for condition in (might_match, ~might_match)
    )
    joined_df = skew_join(candidates, keys, join_keys, how, hot_keys)
    return joined_df.unionByName(unmatched_df) if how == "anti" else joined_df
