"""Decode CSR arrays into edge lists.

Array positions are stored in ``_pos``. With ``groups``, a table holds the arrays of multiple graphs, keyed
by those columns. Corrupt pointers are tolerated: a slice returns only the entries that exist in its range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from edgeloom.functions.columns import int_div, named, other_columns
from edgeloom.model import CSR_ENDS, ENDS, POSITION
from edgeloom.operators.encode import alias_mapping_for_endpoint
from edgeloom.operators.ordering import explode_range
from edgeloom.operators.skew import find_hot_keys, skew_join

CELL_ENTRIES = 32


def indptr_to_slices(indptr: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Pair consecutive row pointers into slices with columns ``csr_source``, ``ptr_start`` and ``ptr_end``."""
    starts = indptr.select(
        *groups, col(POSITION).alias("csr_source"), col("ptr").alias("ptr_start")
    )
    ends = indptr.select(
        *groups, (col(POSITION) - 1).alias("csr_source"), col("ptr").alias("ptr_end")
    )
    return starts.join(ends, [*groups, "csr_source"])


def _bounded_slices(
    indptr: DataFrame, indices: DataFrame, groups: Sequence[str], n_entries: int | None
) -> DataFrame:
    """Return slices with the ``_length`` of their index array, used to clamp out-of-range pointers."""
    slices = indptr_to_slices(indptr, groups).withColumnsRenamed(
        {"ptr_start": "_start", "ptr_end": "_end"}
    )
    if not groups:
        return slices.withColumn(
            "_length", lit(indices.count() if n_entries is None else n_entries)
        )
    lengths = indices.groupBy(*groups).agg((F.max(POSITION) + 1).alias("_length"))
    return skew_join(slices, lengths, groups, hot=find_hot_keys(indptr, groups))


def _join_slices(
    slices: DataFrame, indices: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Range-join entries to slices via an equi-join on small position bins, avoiding skew on high-degree nodes."""
    start = greatest("_start", lit(0))
    stop = least(greatest("_end", lit(0)), "_length")
    binned_slices = explode_range(
        slices.filter(start < stop),
        int_div(start, CELL_ENTRIES),
        int_div(stop - 1, CELL_ENTRIES),
        "_cell",
    )
    entries = indices.withColumnRenamed("target", "csr_target").withColumn(
        "_cell", int_div(POSITION, CELL_ENTRIES)
    )
    return entries.join(binned_slices, [*groups, "_cell"]).filter(
        f"_start <= {POSITION} AND {POSITION} < _end"
    )


def _entry_columns(indices: DataFrame, groups: Sequence[str]) -> list[Column | str]:
    return [
        *groups,
        POSITION,
        *CSR_ENDS,
        *map(named, other_columns(indices, *groups, POSITION, "target")),
    ]


def expand_indptr(
    indptr: DataFrame,
    indices: DataFrame,
    groups: Sequence[str] = (),
    n_entries: int | None = None,
) -> DataFrame:
    """Add ``csr_source`` and ``_slot``, the offset within that source's slice, to each row of ``indices``.

    Without groups, pass ``n_entries`` to avoid counting the rows of ``indices``.
    """
    joined = _join_slices(
        _bounded_slices(indptr, indices, groups, n_entries), indices, groups
    )
    return joined.select(
        *_entry_columns(indices, groups), (col(POSITION) - col("_start")).alias("_slot")
    )


def decode_edges(
    indptr: DataFrame,
    indices: DataFrame,
    source_mapping: DataFrame,
    target_mapping: DataFrame,
    groups: Sequence[str] = (),
    n_entries: int | None = None,
) -> DataFrame:
    """Return entries with their original ``source`` and ``target`` keys, dropping those with an unmapped index.

    Source keys are joined to the slices (one row per node) to avoid an extra shuffle of the entries.
    """
    slices = _bounded_slices(indptr, indices, groups, n_entries)
    keyed_slices = slices.join(
        alias_mapping_for_endpoint(source_mapping, "source", groups),
        [*groups, "csr_source"],
    )
    target_lookup = alias_mapping_for_endpoint(target_mapping, "target", groups)
    hot_keys = find_hot_keys(indices, [*groups, "target"])
    decoded = skew_join(
        _join_slices(keyed_slices, indices, groups),
        target_lookup,
        [*groups, "csr_target"],
        hot=hot_keys,
    )
    return decoded.select(*ENDS, *_entry_columns(indices, groups))


def summarize_slices(
    mapping: DataFrame,
    indptr: DataFrame,
    entries: DataFrame,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add each node's ``degree``, ``ptr_start`` and ``target_sum`` (a checksum of its slice) to a mapping."""
    source_col, target_col = CSR_ENDS
    join_keys = [*groups, "csr_index"]
    slices = indptr_to_slices(indptr, groups).select(
        *groups,
        col(source_col).alias("csr_index"),
        (col("ptr_end") - col("ptr_start")).alias("degree"),
        "ptr_start",
    )
    checksums = entries.groupBy(*groups, col(source_col).alias("csr_index")).agg(
        F.sum(target_col).alias("target_sum")
    )
    return (
        mapping.join(slices, join_keys)
        .join(checksums, join_keys, "left")
        .fillna(0, ["target_sum"])
    )
