"""Validate stored CSR arrays against the format's invariants.

Every check takes tables that hold the arrays of many graphs, keyed by the ``groups`` columns, with
positions in ``_pos``. Rows are compared by joining on position, never with a window over a whole graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    when,
)

from edgeloom.functions.columns import first_match, union_all
from edgeloom.model import CSR_ENDS, POSITION
from edgeloom.operators.decode import indptr_to_slices
from edgeloom.operators.ordering import top_k_per_group
from edgeloom.operators.skew import skew_join


def align_keys_by_position(
    nodes: DataFrame, mapping: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Full outer join a node table to its mapping on position, flagging node rows whose ``node_id`` doesn't match."""
    join_key = [*groups, POSITION]
    left = nodes.select(
        *join_key, col("node_id").alias("stored_id"), lit(True).alias("is_stored")
    )
    right = mapping.select(
        *join_key, col("node_id").alias("mapped_id"), lit(True).alias("is_mapped")
    )
    ids_match = col("stored_id").eqNullSafe(col("mapped_id")) & isnotnull("is_mapped")
    return left.join(right, join_key, "full").withColumn(
        "is_violation", isnotnull("is_stored") & ~ids_match
    )


def count_violations(pairs: DataFrame, groups: Sequence[str]) -> DataFrame:
    return pairs.groupBy(*groups).agg(
        count("is_stored").alias("n_rows"),
        count("is_mapped").alias("n_mapped"),
        count_if("is_violation").alias("n_violations"),
    )


def add_offset_status(
    counts: DataFrame, groups: Sequence[str], has_mapping: Column
) -> DataFrame:
    """Add a ``status`` for each node table. Violations are reported only if its mapping has the same length."""
    same_length = col("n_rows") == col("n_mapped")
    errors = {
        "no_mapping": ~has_mapping,
        "length_mismatch": ~same_length,
        "violated": col("n_violations") > 0,
    }
    violations = when(has_mapping & same_length, col("n_violations")).alias(
        "n_violations"
    )
    return counts.select(
        *groups,
        first_match(errors, otherwise="ok").alias("status"),
        "n_rows",
        "n_mapped",
        violations,
    )


def first_violations(pairs: DataFrame, groups: Sequence[str], k: int = 5) -> DataFrame:
    """Return the first ``k`` mismatched rows of each node table, with a ``has_more`` flag.

    Node tables that differ in length from their mapping are skipped.
    """
    comparable = count_violations(pairs, groups).filter(
        col("n_rows") == col("n_mapped")
    )
    violations = top_k_per_group(pairs.filter("is_violation"), groups, [POSITION], k)
    has_more = (col("n_violations") > k).alias("has_more")
    return violations.join(comparable, list(groups)).select(
        *groups, POSITION, "stored_id", "mapped_id", has_more
    )


def check_pointers(indptr: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return ``n_pointers``, ``first_ptr``, ``last_ptr`` and ``n_falls`` for each pointer array.

    ``n_falls`` counts the pointers that are smaller than their predecessor.
    """
    decreases = indptr_to_slices(indptr, groups).filter(
        col("ptr_end") < col("ptr_start")
    )
    return (
        union_all([indptr, decreases.select(*groups, lit(True).alias("falls"))])
        .groupBy(*groups)
        .agg(
            count(POSITION).alias("n_pointers"),
            min_by("ptr", POSITION).alias("first_ptr"),
            max_by("ptr", POSITION).alias("last_ptr"),
            count("falls").alias("n_falls"),
        )
    )


def find_unsorted_entries(
    indptr: DataFrame, indices: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Return the entries whose target is smaller than the previous target in the same slice."""
    join_key = [*groups, POSITION]
    previous = indices.select(
        *groups, (col(POSITION) + 1).alias(POSITION), col("target").alias("previous")
    )
    decreases = indices.join(previous, join_key).filter(col("target") < col("previous"))
    slice_starts = indptr.select(*groups, col("ptr").alias(POSITION)).distinct()
    return decreases.join(slice_starts, join_key, "anti")


def check_arrays(
    indptr: DataFrame, indices: DataFrame, sizes: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Return one row of validation results per pointer array.

    ``sizes`` provides ``n_sources`` and ``n_targets`` per group; checks that depend on a missing size are null.
    """
    groups = list(groups)
    is_out_of_range = (col("target") < 0) | (col("target") >= col("n_targets"))
    range_checks = skew_join(indices, sizes, groups, "left").select(
        *groups, POSITION, is_out_of_range.alias("outside")
    )
    unsorted = find_unsorted_entries(indptr, indices, groups).select(
        *groups, lit(True).alias("unsorted")
    )
    entry_checks = (
        union_all([range_checks, unsorted])
        .groupBy(*groups)
        .agg(
            count(POSITION).alias("n_entries"),
            count("unsorted").alias("n_unsorted"),
            count_if("outside").alias("n_outside"),
        )
    )
    stats = (
        check_pointers(indptr, groups)
        .join(entry_checks, groups, "left")
        .join(sizes, groups, "left")
    )
    return stats.fillna(0, ["n_entries", "n_unsorted", "n_outside"]).select(
        *groups,
        "n_pointers",
        "n_entries",
        (col("first_ptr") == 0).alias("starts_at_zero"),
        (col("last_ptr") == col("n_entries")).alias("ends_at_entries"),
        "n_falls",
        "n_unsorted",
        (col("n_pointers") == col("n_sources") + 1).alias("length_ok"),
        when(isnotnull("n_targets"), col("n_outside")).alias("n_outside"),
    )


def check_symmetry(entries: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return ``n_arcs``, ``n_loops`` and ``n_unmatched`` for each array.

    ``n_unmatched`` counts the entries that can't be paired one-to-one with a reverse entry.
    """
    source, target = map(col, CSR_ENDS)
    pairs = entries.groupBy(
        *groups, least(source, target), greatest(source, target)
    ).agg(
        count("*").alias("arcs"),
        count_if(source == target).alias("loops"),
        F.abs(count_if(source < target) - count_if(source > target)).alias("unmatched"),
    )
    return pairs.groupBy(*groups).agg(
        *[F.sum(name).alias(f"n_{name}") for name in ("arcs", "loops", "unmatched")]
    )
