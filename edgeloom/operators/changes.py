"""Apply a change log to node and edge tables.

A change has a ``change_id``, an ``op``, a ``changed_at`` timestamp, a key and, for upserts, the new values. Only
the latest change per key is applied, so duplicate or out-of-order delivery doesn't affect the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    desc,
    isnull,
    lit,
    when,
)

from edgeloom.functions.columns import (
    ascending,
    first_match,
    unique_column_name,
    named,
    other_columns,
    union_all,
)
from edgeloom.operators.bloom import bloom_filter_join
from edgeloom.operators.edges import has_null_endpoint
from edgeloom.operators.ordering import first_per_group
from edgeloom.operators.skew import find_hot_keys, skew_join
from edgeloom.storage.scratch import snapshot


@dataclass(frozen=True)
class ChangeSpec:
    """A table's upsert (``put``) and delete (``drop``) ops, and the log column for each key and value column."""

    put: str
    drop: str
    key: dict[str, str]
    values: dict[str, str]

    def addressed(self) -> Column:
        return col("op").isin(self.put, self.drop)

    def valid(self, log: DataFrame) -> DataFrame:
        """Return the valid changes: key, ``live`` (true for upserts), ``change_id``, ``changed_at`` and values."""
        is_upsert = col("op") == self.put
        return (
            log.filter(self.addressed())
            .dropna(subset=[*self.key.values(), "changed_at"])
            .select(
                *[col(log_column).alias(name) for name, log_column in self.key.items()],
                is_upsert.alias("live"),
                "change_id",
                "changed_at",
                *[
                    when(is_upsert, col(log_column)).alias(name)
                    for name, log_column in self.values.items()
                ],
            )
        )

    def winners(self, log: DataFrame) -> DataFrame:
        """Return the latest valid change for each key."""
        return first_per_group(
            self.valid(log), list(self.key), [desc("changed_at"), desc("change_id")]
        )


def find_invalid_changes(
    log: DataFrame, kind: ChangeSpec, others: list[ChangeSpec]
) -> DataFrame:
    """Return changes with an unknown op and ``kind`` changes with a null key or timestamp, adding a ``reason``."""
    known_ops = [op for spec in (kind, *others) for op in (spec.put, spec.drop)]
    error_conditions = {
        "unknown_op": isnull("op") | ~col("op").isin(known_ops),
        "null_key": kind.addressed()
        & array_contains(array(*map(isnull, kind.key.values())), True),
        "null_changed_at": kind.addressed() & isnull("changed_at"),
    }
    reason_column = unique_column_name("reason", log.columns)
    return log.withColumn(
        reason_column, first_match(error_conditions, otherwise="none")
    ).filter(col(reason_column) != "none")


def apply_changes(
    table: DataFrame, log: DataFrame, kind: ChangeSpec, origin: str | None = None
) -> DataFrame:
    """Apply the latest change for each key: an upsert replaces the key's rows and a delete removes them.

    Columns that an upsert doesn't set keep their values from the key's first row. ``origin`` names a table column
    that tracks each row's status relative to the initial load. Rows start as ``kept``, and an upsert marks them
    ``updated`` or ``inserted``. Applying a log is idempotent.
    """
    key_columns = list(kind.key)
    latest_changes = snapshot(kind.winners(log))
    hot_keys = find_hot_keys(table, key_columns)
    unchanged_df = bloom_filter_join(
        table,
        latest_changes.df.select(*key_columns),
        latest_changes.rows,
        "anti",
        hot_keys,
    )
    upserts = latest_changes.df.filter("live").select(*key_columns, *kind.values)
    if preserved_columns := other_columns(table, *key_columns, *kind.values):
        existing_df = skew_join(
            table.select(*key_columns, *map(named, preserved_columns)),
            upserts.select(*key_columns),
            key_columns,
            "semi",
            hot_keys,
        )
        upserts = upserts.join(
            first_per_group(
                existing_df, key_columns, ascending(table, preserved_columns)
            ),
            key_columns,
            "left",
        )
    if origin:
        upserts = upserts.withColumn(
            origin, when(named(origin) != "inserted", "updated").otherwise("inserted")
        )
    return union_all([unchanged_df, upserts]).select(*map(named, table.columns))


def diff_edges(
    old_df: DataFrame, new_df: DataFrame, distinct: bool = False
) -> DataFrame:
    """Return edges whose (``source``, ``target``) is in only one version, with ``change`` set to added or removed.

    Set ``distinct`` if pairs are unique within each version. There are then no hot keys, so each version is read
    and shuffled only once.
    """
    key_columns = ["source", "target"]
    if distinct:
        combined_df = old_df.withColumn("change", lit("removed")).unionByName(
            new_df.withColumn("change", lit("added"))
        )
        is_unmatched = (
            count("*").over(Window.partitionBy(*key_columns)) == 1
        ) | has_null_endpoint()
        return (
            combined_df.withColumn("_alone", is_unmatched)
            .filter("_alone")
            .select(*key_columns, *map(named, other_columns(combined_df, *key_columns)))
        )
    removed_df = skew_join(
        old_df, new_df.select(*key_columns), key_columns, "anti"
    ).withColumn("change", lit("removed"))
    added_df = skew_join(
        new_df, old_df.select(*key_columns), key_columns, "anti"
    ).withColumn("change", lit("added"))
    return removed_df.unionByName(added_df)
