"""Global row numbering and prefix sums that avoid shuffling a whole table or group to a single partition.

Both follow the two-level scan of Blelloch, "Prefix Sums and Their Applications" (1990): scan within
bounded blocks, then offset each block by the total of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    when,
)
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from edgeloom.functions.columns import (
    as_sort_key,
    int_div,
    long_array,
    named,
    other_columns,
)
from edgeloom.model import POSITION
from edgeloom.operators.skew import find_hot_keys, is_hot_key, skew_join
from edgeloom.session import shuffle_partitions
from edgeloom.storage.scratch import Snapshot, snapshot

MIN_BLOCK_ROWS = 1 << 14
MAX_BLOCK_ROWS = 1 << 24
GROUP_BLOCK_ROWS = 1 << 16
SPAN_CHUNK = 1 << 16
MAX_RANGES_ON_WHOLE_ROWS = 256
FIXED_WIDTH_TYPES = (BooleanType, DatetimeType, NumericType)

# monotonically_increasing_id() stores the row number in this many low bits and the partition id in the rest.
ROW_BITS = 33


def _sort_keys(df: DataFrame, keys: Sequence[Column | str]) -> list[Column]:
    return [
        as_sort_key(df, key).asc_nulls_last() if isinstance(key, str) else key
        for key in keys
    ]


def sort_partitions(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sort each partition by ``keys``, breaking ties on all other columns so the result is deterministic.

    Keys given as column names sort ascending with nulls last.
    """
    other_cols = other_columns(df, *[key for key in keys if isinstance(key, str)])
    return df.sortWithinPartitions(*_sort_keys(df, [*keys, *other_cols]))


def repartition_by_range(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows using the sort order of :func:`sort_partitions`.

    Boundaries may split a hot key, or even identical rows from different input partitions, so neither
    high-degree nodes nor duplicates cause skew. Spark collects a sample to pick the boundaries; when that
    sample would be large, non-key columns are included only for rows with hot keys.
    """
    key_names = [key for key in keys if isinstance(key, str)]
    other_cols = other_columns(df, *key_names)
    tiebreakers = [*[as_sort_key(df, name) for name in other_cols], F.col("_origin")]
    has_variable_width = any(
        not isinstance(df.schema[name].dataType, FIXED_WIDTH_TYPES)
        for name in other_cols
    )
    if (
        has_variable_width
        and len(key_names) == len(keys)
        and shuffle_partitions(df.sparkSession) > MAX_RANGES_ON_WHOLE_ROWS
    ):
        has_hot_key = is_hot_key(key_names, find_hot_keys(df, key_names))
        tiebreakers = [when(has_hot_key, col) for col in tiebreakers]
    tagged = df.withColumn("_origin", spark_partition_id())
    partitioned = tagged.repartitionByRange(
        *_sort_keys(df, keys), *[col.asc_nulls_last() for col in tiebreakers]
    )
    return partitioned.drop("_origin")


def sort_globally(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sort rows across all partitions."""
    return sort_partitions(repartition_by_range(df, keys), keys)


def compute_block_offsets(
    df: DataFrame, block: Column, total: Column, n_blocks: int
) -> list[int]:
    """Return each block's offset: the sum of the aggregate ``total`` over all preceding blocks."""
    if n_blocks <= 1:
        return [0]
    block_totals = dict(df.groupBy(block).agg(total).collect())
    return list(
        accumulate(
            (block_totals.get(block_id) or 0 for block_id in range(n_blocks - 1)),
            initial=0,
        )
    )


def number_rows(
    df: DataFrame, keys: Sequence[Column | str], name: str = POSITION
) -> Snapshot:
    """Add a zero-based row index in the order of :func:`sort_globally`.

    The sorted rows are materialized first: range boundaries are sampled, so recomputing the same
    sort could produce different partitions.
    """
    partition_id = shiftright("_slot", ROW_BITS).cast("int")
    sorted_df = sort_globally(df, keys).withColumn(
        "_slot", monotonically_increasing_id()
    )
    materialized = snapshot(sorted_df, last_part=F.max(partition_id))
    offsets = compute_block_offsets(
        materialized.df,
        partition_id,
        count("*"),
        (materialized.stats["last_part"] or 0) + 1,
    )
    position = long_array(offsets)[partition_id] + F.col("_slot") % (1 << ROW_BITS)
    return replace(
        materialized, df=materialized.df.withColumn(name, position).drop("_slot")
    )


def number_rows_per_group(
    df: DataFrame,
    groups: Sequence[str],
    keys: Sequence[Column | str],
    name: str = POSITION,
) -> DataFrame:
    """Add a zero-based row index within each group, for groups of any size. Group keys must not be null."""
    numbered = number_rows(df, [*groups, *keys], name).df
    if not groups:
        return numbered
    group_offsets = snapshot(
        numbered.groupBy(*groups).agg(F.min(name).alias("_first"))
    ).df
    # Select the position first so the skew join uses it to salt large groups.
    joined = skew_join(
        numbered.select(name, *map(named, df.columns)), group_offsets, groups
    )
    return joined.select(
        *map(named, df.columns), (F.col(name) - F.col("_first")).alias(name)
    )


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[Column | str],
    order: Sequence[Column | str],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group with their one-based rank.

    Spark applies a small rank limit before the shuffle, so a large group shuffles only ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(name, rank).filter(F.col(name) <= k)


def first_per_group(
    df: DataFrame, groups: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, groups, order, 1, "_rank").drop("_rank")


def block_layout(spark: SparkSession, rows: int) -> tuple[int, int]:
    """Return the size and number of the equal-sized blocks covering positions 0 to ``rows`` - 1."""
    block_size = min(
        MAX_BLOCK_ROWS, max(MIN_BLOCK_ROWS, -(-rows // shuffle_partitions(spark)))
    )
    return block_size, max(1, -(-rows // block_size))


def sort_by_position(df: DataFrame, position_col: str, rows: int) -> DataFrame:
    """Sort by a dense position column. Its range is known, so unlike a general sort this needs no sampling pass."""
    block_size, n_blocks = block_layout(df.sparkSession, rows)
    return df.repartitionById(
        n_blocks, int_div(position_col, block_size).cast("int")
    ).sortWithinPartitions(position_col)


def _exclusive_prefix_sum(
    value: str, partition_cols: Sequence[str], order: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window) - F.col(value)


def running_total(
    df: DataFrame,
    position_col: str,
    value: str,
    name: str,
    rows: int,
    summands: DataFrame | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` in position order. Positions must be unique and below ``rows``.

    ``summands`` is an optional, cheaper input for the block offsets, with the same ``value`` total per position.
    """
    block_size, n_blocks = block_layout(df.sparkSession, rows)
    block_id = int_div(position_col, block_size).cast("int")
    offsets = compute_block_offsets(
        df if summands is None else summands, block_id, F.sum(value), n_blocks
    )
    prefix_sum = long_array(offsets)[F.col("_block")] + _exclusive_prefix_sum(
        value, ["_block"], position_col
    )
    return (
        df.withColumn("_block", block_id)
        .repartitionById(n_blocks, "_block")
        .withColumn(name, prefix_sum)
        .drop("_block")
    )


def running_total_per_group(
    df: DataFrame, groups: Sequence[str], position_col: str, value: str, name: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` in position order within each group, for groups of any size."""
    block_keys = [*groups, "_block"]
    with_block = df.withColumn("_block", int_div(position_col, GROUP_BLOCK_ROWS))
    block_totals = with_block.groupBy(*block_keys).agg(F.sum(value).alias("_total"))
    offsets = block_totals.select(
        *block_keys, _exclusive_prefix_sum("_total", groups, "_block").alias("_offset")
    )
    local_sums = with_block.withColumn(
        name, _exclusive_prefix_sum(value, block_keys, position_col)
    )
    return (
        local_sums.join(offsets, block_keys)
        .withColumn(name, F.col(name) + F.col("_offset"))
        .drop("_block", "_offset")
    )


def explode_range(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    Ranges are split into chunks and repartitioned before being exploded, to spread long ranges across tasks.
    """
    chunk_starts = sequence(
        first.cast("long"),
        greatest(first, last).cast("long"),
        lit(SPAN_CHUNK).cast("long"),
    )
    chunks = df.filter(first <= last).withColumn("_chunk", explode(chunk_starts))
    chunk_values = sequence("_chunk", least(F.col("_chunk") + (SPAN_CHUNK - 1), last))
    return (
        chunks.repartition(shuffle_partitions(df.sparkSession))
        .withColumn(name, explode(chunk_values))
        .drop("_chunk")
    )
