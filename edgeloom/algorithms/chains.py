"""Shortcut arcs for graph searches that would otherwise need one iteration per node of a long chain."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from edgeloom.algorithms.topology import Topology
from edgeloom.functions.columns import union_all
from edgeloom.model import ENDS
from edgeloom.operators.skew import skew_join
from edgeloom.storage.scratch import snapshot

STEPS_BEFORE_SHORTCUTS = 24


def shortcuts_by_step(
    get_unexplored: Callable[[], Topology], patience: int | None = None
) -> Iterator[list[Topology]]:
    """Yield the shortcut arcs for each search step. Each shortcut represents a real path and carries its ``length``.

    The first ``patience`` steps get no shortcuts, and most searches finish within them. After that, each step adds
    shortcuts spanning twice as many arcs, built on the subgraph returned by a single call to ``get_unexplored``.
    """
    levels, shortcuts = [], []
    yield from repeat(shortcuts, patience or STEPS_BEFORE_SHORTCUTS)
    graph = get_unexplored()
    for level in _doubling_shortcuts(graph):
        levels.append(level)
        shortcuts = [graph.over(union_all(levels))]
        yield shortcuts
    yield from repeat(shortcuts)


def _doubling_shortcuts(graph: Topology) -> Iterator[DataFrame]:
    """Yield shortcuts spanning 2, 4, 8, ... arcs along chains that have only one non-backtracking continuation.

    Each path is keyed by its incoming arc (``before``, ``source``), so path doubling never increases the row count.
    """
    chain_nodes = snapshot(graph.degrees().filter(col("degree") <= 2).select("id")).df
    arcs = snapshot(graph.with_ends(chain_nodes).select(*ENDS, "length"))
    arc_pairs = skew_join(
        arcs.df.select(*ENDS).toDF("before", "source"),
        arcs.df,
        ["source"],
        hot=graph.hubs,
    )
    unique_successors = (
        arc_pairs.filter(col("target") != col("before"))
        .groupBy("before", "source")
        .agg(
            count("*").alias("ways"),
            F.min("target").alias("target"),
            F.min("length").alias("length"),
        )
        .filter(col("ways") == 1)
    )
    paths = snapshot(
        unique_successors.select(
            "before", "source", col("source").alias("last"), "target", "length"
        )
    )
    for _ in range(arcs.rows.bit_length()):
        next_paths = paths.df.toDF(
            "last", "target", "next_last", "next_target", "next_length"
        )
        doubled = skew_join(paths.df, next_paths, ["last", "target"]).select(
            "before",
            "source",
            "next_last",
            "next_target",
            col("length") + col("next_length"),
        )
        paths = snapshot(doubled.toDF(*paths.df.columns))
        if not paths.rows:
            return
        yield paths.df.select(*ENDS, "length")
