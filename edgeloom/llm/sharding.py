"""Assign rows to shards by jump consistent hashing (Lamping and Veach, 2014), using only native Spark expressions."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    lit,
    raise_error,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from edgeloom.functions.columns import named, union_all
from edgeloom.llm.rows import alias_passthrough_columns, restore_passthrough_columns
from edgeloom.operators.ordering import number_rows_per_group
from edgeloom.storage import files
from edgeloom.storage.publish import StagedCommit, resolve_published_paths
from edgeloom.storage.scratch import frees_scratch

# The multiplier of the paper's 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757

# A key needs about ln(n) jumps. Exceeding this limit has a probability below 1e-50 and raises an error.
MAX_JUMPS = 128

_PUBLICATION_NAME = "shards"
_LAYOUT_FILE = "shards.json"
_GENERATION_TEMPLATE = "shards-below-{}.parquet"


def _low_32_bits(value: Column) -> Column:
    return value.bitwiseAND(0xFFFFFFFF)


def _next_state(state: Column) -> Column:
    """Compute ``state * MULTIPLIER + 1`` modulo 2^64, using 32-bit halves to avoid overflow."""
    multiplier_low = (MULTIPLIER + 2**31) % 2**32 - 2**31
    multiplier_high = (MULTIPLIER - multiplier_low) >> 32
    high = shiftrightunsigned(state, 32)
    low = _low_32_bits(state)
    product_low = low * multiplier_low + 1
    product_high = (
        _low_32_bits(high * multiplier_low)
        + _low_32_bits(low * multiplier_high)
        + shiftright(product_low, 32)
    )
    return shiftleft(product_high, 32).bitwiseOR(_low_32_bits(product_low))


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the 0-based shard for a 64-bit key, matching the published algorithm."""
    if not 0 < n_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer")

    def advance_state(state: Column, shard: Column, target: Column) -> Column:
        return struct(
            _next_state(state).alias("state"),
            shard.alias("shard"),
            target.cast("long").alias("target"),
        )

    def jump(acc: Column, _: Column) -> Column:
        jump_factor = float(2**31) / (shiftrightunsigned(acc["state"], 33) + 1)
        next_acc = advance_state(
            acc["state"], acc["target"], (acc["target"] + 1) * jump_factor
        )
        return when(acc["target"] < n_shards, next_acc).otherwise(acc)

    def extract_shard(acc: Column) -> Column:
        return when(
            acc["target"] < n_shards, raise_error("A key did not settle")
        ).otherwise(acc["shard"].cast("int"))

    zero = lit(0).cast("long")
    return aggregate(
        array_repeat(zero, min(n_shards, MAX_JUMPS)),
        advance_state(key, zero, zero),
        jump,
        extract_shard,
    )


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard for a key of any type. Null is a valid key."""
    return jump_hash(xxhash64(key), n_shards)


@frees_scratch
def assign_shards(rows: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the consecutive 0-based row number within the shard in key hash order.

    The shard depends only on the key and the shard count. Rows with the same key, including null, get adjacent slots
    in the same shard. Row numbering is spread across many tasks even when there are few shards.
    """
    hashed_df = rows.select("*", xxhash64(named(key))).toDF(
        *alias_passthrough_columns(rows).columns, "draw"
    )
    numbered_df = number_rows_per_group(
        hashed_df.withColumn("shard", jump_hash(col("draw"), n_shards)),
        ["shard"],
        ["draw"],
        "slot",
    )
    return restore_passthrough_columns(numbered_df, rows.columns, ["shard", "slot"])


def rows_to_move(
    rows: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with their ``shard`` and ``new_shard``.

    New shards take an even share of rows from existing shards; no rows move between existing shards.
    """
    shard_columns = {
        "shard": shard_for_key(named(key), n_shards),
        "new_shard": shard_for_key(named(key), new_n_shards),
    }
    return rows.withColumns(shard_columns).filter("shard != new_shard")


@dataclass(frozen=True)
class ShardedTable:
    """A table partitioned by shard that supports adding shards without rewriting existing ones.

    ``sizes`` is the history of shard counts. Moved rows leave stale copies in their old files, which readers filter
    out by key hash. All rows are stored, including duplicates and rows with a null key.
    """

    spark: SparkSession
    folder: str
    key: str
    sizes: tuple[int, ...]
    schema: StructType

    @classmethod
    def write(
        cls, rows: DataFrame, folder: str, n_shards: int, key: str = "doc_id"
    ) -> ShardedTable:
        """Publish the rows with ``shard`` added or replaced, overwriting any existing table."""
        if key.lower() == "shard":
            raise ValueError("The column shard is replaced, so it can't be the key")
        sharded_df = rows.drop("shard").withColumn(
            "shard", shard_for_key(named(key), n_shards)
        )
        return cls(
            rows.sparkSession, str(folder), key, (n_shards,), sharded_df.schema
        )._published(sharded_df)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> ShardedTable:
        paths = resolve_published_paths(spark, str(folder), _PUBLICATION_NAME)
        if _LAYOUT_FILE not in paths:
            raise FileNotFoundError(f"{folder} holds no sharded table")
        layout = json.loads(files.read_text(spark, paths[_LAYOUT_FILE]))
        return cls(
            spark,
            str(folder),
            layout["key"],
            tuple(layout["sizes"]),
            StructType.fromJson(layout["schema"]),
        )

    def rows(self) -> DataFrame:
        """Return each row once with its current ``shard``. Filters on that column use partition pruning."""
        paths = resolve_published_paths(self.spark, self.folder, _PUBLICATION_NAME)
        reader = self.spark.read.schema(self.schema)
        *older_dfs, latest_df = (
            reader.parquet(paths[_GENERATION_TEMPLATE.format(n_shards)])
            for n_shards in self.sizes
        )
        is_current = col("shard") == shard_for_key(named(self.key), self.sizes[-1])
        return union_all([*[df.filter(is_current) for df in older_dfs], latest_df])

    def grow(self, n_shards: int) -> ShardedTable:
        """Increase the shard count to ``n_shards``, writing only the rows that move to the new shards."""
        current = self.open(self.spark, self.folder)
        if n_shards < current.sizes[-1]:
            raise ValueError(f"The table already has {current.sizes[-1]} shards")
        if n_shards == current.sizes[-1]:
            return current
        resharded_df = current.rows().withColumn(
            "shard", shard_for_key(named(current.key), n_shards)
        )
        updated = replace(current, sizes=(*current.sizes, n_shards))
        return updated._published(
            resharded_df.filter(col("shard") >= current.sizes[-1])
        )

    def _published(self, new_shards_df: DataFrame) -> ShardedTable:
        """Commit the new shards and the layout together. Rebalancing lets multiple tasks write a large shard."""
        staged_commit = StagedCommit(self.spark, self.folder, _PUBLICATION_NAME)
        generation_names = [*map(_GENERATION_TEMPLATE.format, self.sizes)]
        staged_commit.stage(
            generation_names[-1],
            new_shards_df.hint("rebalance", "shard").write.partitionBy("shard").parquet,
        )
        layout = {
            "key": self.key,
            "sizes": self.sizes,
            "schema": self.schema.jsonValue(),
        }
        staged_commit.stage_text(_LAYOUT_FILE, json.dumps(layout))
        staged_commit.commit(
            lambda entry: entry not in generation_names
            and re.fullmatch(_GENERATION_TEMPLATE.format("[0-9]+"), entry)
        )
        return self
