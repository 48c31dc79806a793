"""Many-to-many joins, whose cost depends on output size rather than input size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from edgeloom.functions.columns import named, union_all
from edgeloom.operators.skew import skew_join
from edgeloom.session import shuffle_partitions
from edgeloom.storage.scratch import snapshot

TILE_SIDE = 1024


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two tables, splitting each key's output into tiles that are distributed across tasks.

    A tile has at most about ``TILE_SIDE`` squared rows. Both sides are read twice, first to count rows per key.
    """
    on, tile_area = list(on), float(TILE_SIDE**2)
    sides = [
        df.select(*on, lit(1).alias(name))
        for name, df in (("left", left), ("right", right))
    ]
    counts = (
        union_all(sides)
        .groupBy(*on)
        .agg(count("left").alias("left"), count("right").alias("right"))
    )

    def count_buckets(side: str, other_side: str) -> Column:
        return (
            ceil(col(side) * least(other_side, lit(TILE_SIDE)) / tile_area)
            .cast("int")
            .alias(f"_{side}_strips")
        )

    hot_keys = counts.filter(col("left") / tile_area * col("right") > 1)
    hot_keys = snapshot(
        hot_keys.select(
            *on, count_buckets("left", "right"), count_buckets("right", "left")
        )
    )
    if not hot_keys.rows:
        return left.join(right, on)
    tile_key = [*on, "_left_strip", "_right_strip"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        n_buckets, n_other_buckets = (
            coalesce(f"_{name}_strips", lit(1)) for name in (side, other_side)
        )
        bucket = (
            pmod(xxhash64(*map(named, df.columns)), n_buckets)
            .cast("int")
            .alias(f"_{side}_strip")
        )
        other_buckets = explode(sequence(lit(0), n_other_buckets - 1)).alias(
            f"_{other_side}_strip"
        )
        tiled = skew_join(df, hot_keys.df, on, "left").select(
            *map(named, df.columns), bucket, other_buckets
        )
        return tiled.repartition(shuffle_partitions(df.sparkSession), *tile_key)

    return (
        assign_tiles(left, "left", "right")
        .join(assign_tiles(right, "right", "left"), tile_key)
        .drop(*tile_key[len(on) :])
    )
