"""Helpers for the write and shuffle cost tests."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from edgeloom.plans.dataset import table_path


class Costs(NamedTuple):
    """The number of rows written and shuffled for each intermediate table."""

    written: list[int]
    shuffled: list[int]

    def clear(self) -> None:
        self.written.clear()
        self.shuffled.clear()


def measure_shuffle_rows(df: DataFrame) -> int:
    """Execute a non-adaptive plan and return the total rows written by its shuffle exchanges."""
    return _sum_exchange_metric(df, "shuffleRecordsWritten")


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute a non-adaptive plan and return the total compressed bytes written by its shuffle exchanges."""
    return _sum_exchange_metric(df, "shuffleBytesWritten")


def _sum_exchange_metric(df: DataFrame, metric: str) -> int:
    def sum_subtree(node) -> int:
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        children = node.children()
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    plan = df.select("*")._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return sum_subtree(plan)


def write_follows(spark, folder, n_users: int, n_follows: int) -> str:
    """Write a synthetic dataset of users with IDs starting at 0 and distinct follow edges between them."""
    users = spark.range(0, n_users, 1, 1).selectExpr(
        "id", "30L AS age", "'chess' AS club"
    )
    endpoint_exprs = (
        f"id % {n_users} AS source",
        f"(id + 1 + id div {n_users}) % {n_users} AS target",
    )
    users.write.parquet(table_path(str(folder), "nodes_user"))
    spark.range(0, n_follows, 1, 1).selectExpr(*endpoint_exprs).write.parquet(
        table_path(str(folder), "edges_follows")
    )
    return str(folder)
