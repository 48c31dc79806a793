"""Salted joins for skewed data, where one key, such as a hub node, accounts for much of a table.

Hot keys are detected by sampling. Each hot key's rows are spread over several salt buckets, and the matching
rows on the other side are replicated to every bucket. Sampling only affects partitioning, never the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from edgeloom.functions.columns import named, other_columns
from edgeloom.operators.packed import estimate_block_count, packed_join
from edgeloom.session import byte_setting, shuffle_partitions
from edgeloom.storage import files

# Hot key hashes, grouped by their number of salt buckets.
HotKeys = dict[int, list[int]]

SKEW_THRESHOLD_SETTING = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
FIELD_BYTES = 8
SHUFFLE_BYTES_PER_FILE_BYTE = 8
SAMPLE_BYTES_PER_PARTITION = 32 << 10
SAMPLE_SHARE_WITHOUT_FILES = 0.01
MIN_SAMPLE_HITS = 20
SALT_BUCKETS_PER_PARTITION = 4
FILE_SIZE_SAMPLE_COUNT = 16
SAMPLE_CACHE_SIZE = 16
MAX_HASHED_ROWS_PER_TASK = 1 << 21


def fits_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Return whether ``n_rows`` rows of these fixed-width columns fit within the session's broadcast threshold."""
    size_bytes = n_rows * FIELD_BYTES * (len(df.columns) + 1)
    return size_bytes <= byte_setting(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast ``df`` if it fits the threshold; otherwise leave it to be shuffled.

    Use this for a filtered table, whose size the planner overestimates.
    """
    return broadcast(df) if fits_broadcast(df, n_rows) else df


def hint_merge_if_large(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a sort-merge join if ``df`` exceeds the broadcast threshold, so that it is never broadcast.

    Use this for a narrow projection of a stored table, whose size the planner underestimates.
    """
    return df if fits_broadcast(df, n_rows) else df.hint("merge")


def hint_shuffle_hash_if_medium(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a shuffle hash join if ``df`` is too large to broadcast but each partition fits in a task's memory.

    Use this for a table of distinct keys, to avoid sorting the other side of the join.
    """
    is_medium = not fits_broadcast(
        df, n_rows
    ) and n_rows <= MAX_HASHED_ROWS_PER_TASK * shuffle_partitions(df.sparkSession)
    return df.hint("shuffle_hash") if is_medium else df


def _estimated_file_bytes(df: DataFrame) -> float:
    paths = files.get_input_paths(df)
    sampled = paths[:: max(1, len(paths) // FILE_SIZE_SAMPLE_COUNT)]
    return (
        sum(files.stat(df.sparkSession, path).size for path in sampled)
        * len(paths)
        / max(1, len(sampled))
    )


def _may_exceed_skew_threshold(spark: SparkSession, file_bytes: float) -> bool:
    return (
        not 0
        < file_bytes * SHUFFLE_BYTES_PER_FILE_BYTE
        <= byte_setting(spark, SKEW_THRESHOLD_SETTING)
    )


def may_overload_task(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` may be too large for a single task."""
    return _may_exceed_skew_threshold(df.sparkSession, _estimated_file_bytes(df))


def _allocate_salt_buckets(
    key_counts: dict[int, int], rows_per_partition: float
) -> HotKeys:
    hot = defaultdict(list)
    for key, count in key_counts.items():
        if count > rows_per_partition / 2:
            hot[
                2
                ** math.ceil(
                    math.log2(SALT_BUCKETS_PER_PARTITION * count / rows_per_partition)
                )
            ].append(key)
    return dict(hot)


def hot_keys_from_counts(counts: DataFrame, n_rows: int) -> HotKeys:
    """Find the hot keys of a table of ``n_rows`` rows from a precomputed ``count`` per hashed ``key``."""
    n_partitions = shuffle_partitions(counts.sparkSession)
    return _allocate_salt_buckets(
        dict(counts.orderBy(desc("count")).take(2 * n_partitions)),
        max(1, n_rows) / n_partitions,
    )


@dataclass(frozen=True)
class _Sample:
    """Cache key for a sample. Equivalent query plans compare equal regardless of column names."""

    hashes: DataFrame = field(compare=False)
    plan: int
    n_keys: int
    partitions: int


@lru_cache(maxsize=SAMPLE_CACHE_SIZE)
def _find_hot_keys_in_sample(sample: _Sample) -> HotKeys:
    counts = sample.hashes.rollup("key").count()
    frequent_keys = counts.filter(col("count") >= MIN_SAMPLE_HITS).orderBy(
        desc("count")
    )
    key_counts = dict(frequent_keys.take(2 * sample.partitions * sample.n_keys + 1))
    n_sampled_rows = key_counts.pop(None, 0) / sample.n_keys
    return _allocate_salt_buckets(key_counts, n_sampled_rows / sample.partitions)


def find_hot_keys(df: DataFrame, *keys: Sequence[str]) -> HotKeys:
    """Find, in one sampled pass, the values of any of ``keys`` that would fill over half a shuffle partition.

    Sampling is skipped for inputs too small to overload a task, and recent results are cached to avoid a rescan.
    """
    spark = df.sparkSession
    file_bytes = _estimated_file_bytes(df)
    if not _may_exceed_skew_threshold(spark, file_bytes):
        return {}
    n_partitions = shuffle_partitions(spark)
    fraction = (
        min(1.0, n_partitions * SAMPLE_BYTES_PER_PARTITION / file_bytes)
        if file_bytes
        else SAMPLE_SHARE_WITHOUT_FILES
    )
    first, *rest = [xxhash64(*map(named, key)) for key in keys]
    sampled = df.select((array(first, *rest) if rest else first).alias("key")).sample(
        fraction, seed=0
    )
    hashes = sampled.select(explode("key").alias("key")) if rest else sampled
    return _find_hot_keys_in_sample(
        _Sample(hashes, hashes.semanticHash(), len(keys), n_partitions)
    )


def _salt_bucket_count(key_cols: list[Column], hot: HotKeys) -> Column:
    key_hash = xxhash64(*key_cols)
    return coalesce(
        *[when(key_hash.isin(hashes), n_buckets) for n_buckets, hashes in hot.items()],
        lit(1),
    )


def is_hot_key(key_cols: Sequence[str], hot: HotKeys) -> Column:
    return _salt_bucket_count([named(name) for name in key_cols], hot) > 1


def add_salt_column(
    df: DataFrame, on: Sequence[str], hot: HotKeys, salt_col: str = "_lane"
) -> DataFrame:
    """Add the salt column that :func:`skew_join` joins on, if any key is hot.

    The salt is a hash of another column, such as an edge's other endpoint, and of the input partition ID, which
    spreads even identical rows. Unlike a random salt, it is deterministic across task retries.
    """
    if not hot or salt_col in df.columns:
        return df
    int_cols = [
        name
        for name in other_columns(df, *on)
        if isinstance(df.schema[name].dataType, IntegralType)
    ]
    salt_hash = xxhash64(spark_partition_id(), *map(named, int_cols[:1]))
    return df.withColumn(
        salt_col,
        pmod(salt_hash, _salt_bucket_count([named(name) for name in on], hot)).cast(
            "int"
        ),
    )


def _salt_join_sides(
    skewed: DataFrame, other: DataFrame, on: list[str], hot: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    n_buckets = _salt_bucket_count(
        [
            named(name).try_cast(skewed.schema.toNullable()[name].dataType)
            for name in on
        ],
        hot,
    )
    return add_salt_column(skewed, on, hot, salt_col), other.withColumn(
        salt_col, explode(sequence(lit(0), n_buckets - 1))
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    keys_repeat: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Join ``left`` to ``right``, salting the hot keys of ``left``; ``how`` is inner, left, semi or anti.

    Pass ``hot`` when ``left`` is expensive to sample or is joined many times. With ``keys_repeat``, an inner
    join also salts the hot keys of ``right``. With ``packed``, a large inner or semi join of numeric data is
    shuffled as compressed columns. This prevents filter pushdown, so use it when the whole result is needed.
    """
    on, salt_cols, n_blocks = list(on), [], 0
    if packed and how in ("inner", "semi") and len(on) == 1:
        right_bytes = _estimated_file_bytes(right)
        if right_bytes > byte_setting(
            right.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
        ):
            left_bytes = _estimated_file_bytes(left)
            n_blocks = (
                estimate_block_count(left, right, *on, left_bytes + right_bytes)
                if left_bytes > right_bytes
                else 0
            )
    hot = find_hot_keys(left, on) if hot is None else hot
    right_hot = find_hot_keys(right, on) if keys_repeat and how == "inner" else {}
    if hot:
        left, right = _salt_join_sides(left, right, on, hot, "_lane")
        salt_cols.append("_lane")
    if right_hot:
        right, left = _salt_join_sides(right, left, on, right_hot, "_band")
        salt_cols.append("_band")
    joined = (
        packed_join(left, right, on + salt_cols, how, n_blocks)
        if n_blocks
        else left.join(right, on + salt_cols, how)
    )
    return joined.drop(*salt_cols)


def find_hubs(edges: DataFrame, groups: Sequence[str] = ()) -> HotKeys:
    """Find the hot keys in the ``source`` and ``target`` columns of an edge table."""
    return find_hot_keys(edges, [*groups, "source"], [*groups, "target"])


def join_endpoints(
    edges: DataFrame,
    source_lookup: DataFrame,
    target_lookup: DataFrame,
    how: str = "inner",
    groups: Sequence[str] = (),
    hot: HotKeys | None = None,
    keys_repeat: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Join edges to ``source_lookup`` on ``source`` and to ``target_lookup`` on ``target``.

    The source join runs last, which leaves the result clustered for the degree counts that usually follow.
    """
    hot = find_hubs(edges, groups) if hot is None else hot
    with_target = skew_join(
        edges, target_lookup, [*groups, "target"], how, hot, keys_repeat, packed
    )
    return skew_join(
        with_target, source_lookup, [*groups, "source"], how, hot, keys_repeat, packed
    )
