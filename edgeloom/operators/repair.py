"""Repair an archive of corrupted bundles."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    format_string,
    greatest,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from edgeloom.functions import manifest
from edgeloom.functions.columns import first_match, named, union_all
from edgeloom.model import CSR_ENDS, POSITION
from edgeloom.operators import verify
from edgeloom.operators.archive import BUNDLE, EDGE_TABLE, NODE_TABLE, Archive
from edgeloom.operators.decode import expand_indptr
from edgeloom.operators.encode import entries_to_indices
from edgeloom.operators.ordering import number_rows_per_group
from edgeloom.operators.skew import skew_join
from edgeloom.storage.scratch import snapshot

USABLE = "usable"


class RepairResult(NamedTuple):
    """The repaired ``archive``, a per-bundle ``report``, and the quarantined data.

    ``quarantine`` lists each unusable edge type with its ``reason``. ``quarantined_indptr`` and
    ``quarantined_indices`` hold its original arrays.
    """

    archive: Archive
    report: DataFrame
    quarantine: DataFrame
    quarantined_indptr: DataFrame
    quarantined_indices: DataFrame


def _assess_node_types(archive: Archive) -> DataFrame:
    """Choose the ``file_kind`` to use as the source of truth for each node type.

    Entries reference the mapping, so it is preferred unless it is shorter than the node file.
    """
    counts = verify.count_violations(archive.key_pairs(), NODE_TABLE)
    is_mapping_short = col("n_mapped") < col("n_rows")
    has_mismatch = (col("n_rows") != col("n_mapped")) | (col("n_violations") > 0)
    return counts.select(
        *NODE_TABLE,
        when(is_mapping_short, "nodes").otherwise("mapping").alias("file_kind"),
        greatest("n_rows", "n_mapped").alias("n_keys"),
        is_mapping_short.alias("restored_mapping"),
        (has_mismatch & ~is_mapping_short).alias("restored_node_file"),
    )


def _assess_edge_types(archive: Archive, node_types: DataFrame) -> DataFrame:
    """Validate each edge type that has a file or a DDL statement.

    ``lacks_zero`` flags a missing leading pointer, and ``reason`` is the quarantine reason or ``USABLE``.
    """
    entry_stats = archive.indices.groupBy(*EDGE_TABLE).agg(
        count("*").alias("n_entries"),
        F.min("target").alias("lowest"),
        F.max("target").alias("highest"),
    )
    stats = verify.check_pointers(archive.indptr, EDGE_TABLE)
    for table in (entry_stats, archive.endpoints()):
        stats = stats.join(table, EDGE_TABLE, "full")
    for end, size in (("from_type", "n_sources"), ("to_type", "n_targets")):
        stats = stats.join(
            node_types.select(*NODE_TABLE, "n_keys").toDF(*BUNDLE, end, size),
            [*BUNDLE, end],
            "left",
        )
    lacks_zero = col("n_pointers") == col("n_sources")
    errors = {
        "no_statement": isnull("from_type"),
        "no_keys": isnull("n_sources") | isnull("n_targets"),
        "no_pointers": isnull("n_pointers"),
        "wrong_pointer_count": ~lacks_zero
        & (col("n_pointers") != col("n_sources") + 1),
        "no_leading_zero": ~lacks_zero & (col("first_ptr") != 0),
        "falling_pointer": (col("n_falls") > 0) | (col("first_ptr") < 0),
        "wrong_entry_count": col("last_ptr") != coalesce("n_entries", lit(0)),
        "target_out_of_range": (col("lowest") < 0)
        | (col("highest") >= col("n_targets")),
    }
    status_cols = lacks_zero.alias("lacks_zero"), first_match(
        errors, otherwise=USABLE
    ).alias("reason")
    return stats.select(*EDGE_TABLE, "from_type", "to_type", "n_entries", *status_cols)


def _restore_leading_pointers(indptr: DataFrame, usable_types: DataFrame) -> DataFrame:
    pointers = skew_join(
        indptr, usable_types.select(*EDGE_TABLE, "lacks_zero"), EDGE_TABLE
    )
    shifted = pointers.withColumn(
        POSITION, col(POSITION) + col("lacks_zero").cast("long")
    ).drop("lacks_zero")
    zeros = usable_types.filter("lacks_zero").select(
        *EDGE_TABLE, lit(0).alias(POSITION), lit(0).alias("ptr")
    )
    return shifted.unionByName(zeros)


def _sort_slices(
    indptr: DataFrame, indices: DataFrame, unsorted_types: DataFrame
) -> DataFrame:
    """Sort each slice of ``unsorted_types`` by target. Pointers and other edge types are unaffected."""
    entries = expand_indptr(
        indptr, skew_join(indices, unsorted_types, EDGE_TABLE, "semi"), EDGE_TABLE
    ).drop("_slot")
    numbered = number_rows_per_group(
        entries.withColumnRenamed(POSITION, "_before"),
        EDGE_TABLE,
        [*CSR_ENDS, "_before"],
    )
    already_sorted = skew_join(indices, unsorted_types, EDGE_TABLE, "anti")
    return already_sorted.unionByName(
        entries_to_indices(numbered).select(*map(named, indices.columns))
    )


def _build_ddl_statements(
    node_types: DataFrame, usable_types: DataFrame, indices: DataFrame
) -> list[DataFrame]:
    """Add a DDL ``statement`` column, without the storage clause, to the node types and the usable edge types."""
    node_type, edge_type, start, end = map(
        manifest.identifiers, ("node_type", "edge_type", "from_type", "to_type")
    )
    properties = manifest.typed_columns(
        indices.drop(*EDGE_TABLE, POSITION, "target").schema.fields
    )
    columns = lit("".join(f", {column}" for column in properties))
    node_ddl = format_string(
        "CREATE NODE TABLE %s(id INT64, PRIMARY KEY(id))", node_type
    )
    edge_ddl = format_string(
        "CREATE REL TABLE %s(FROM %s TO %s%s)", edge_type, start, end, columns
    )
    return [
        node_types.withColumn("statement", node_ddl),
        usable_types.withColumn("statement", edge_ddl),
    ]


def _build_manifest(statements: Column) -> Column:
    prefix = regexp_replace("prefix", r"['\\]", r"\\$0")
    storage_clause = format_string(" WITH (storage = './%s/%s');\n", prefix, prefix)
    return concat_ws(
        "", transform(statements, lambda statement: concat(statement, storage_clause))
    )


def repair_archive(archive: Archive) -> RepairResult:
    """Rebuild data that can be derived from the rest of each bundle, and quarantine unrecoverable edge types.

    Reconciles node files with their mappings, adds missing leading pointers, sorts slices, and regenerates the
    manifest and counts. A bundle of unknown direction defaults to directed, which makes no symmetry assumption.
    """
    node_types = snapshot(_assess_node_types(archive)).df
    edge_types = snapshot(_assess_edge_types(archive, node_types)).df
    usable_types = edge_types.filter(col("reason") == USABLE).drop("reason")
    quarantine = edge_types.filter(col("reason") != USABLE).select(
        *EDGE_TABLE, "reason"
    )

    trusted_keys = skew_join(
        archive.keys, node_types, [*NODE_TABLE, "file_kind"], "semi"
    )
    keys = trusted_keys.withColumn("file_kind", explode(lit(["nodes", "mapping"])))
    indptr = snapshot(_restore_leading_pointers(archive.indptr, usable_types)).df
    indices = snapshot(skew_join(archive.indices, usable_types, EDGE_TABLE, "semi")).df
    unsorted_types = snapshot(
        verify.find_unsorted_entries(indptr, indices, EDGE_TABLE)
        .select(*EDGE_TABLE)
        .distinct()
    ).df

    results = [
        *_build_ddl_statements(node_types, usable_types, indices),
        quarantine,
        unsorted_types.withColumn("sorted", lit(True)),
    ]
    totals = union_all([archive.bundles.select(*BUNDLE), *results]).groupBy(*BUNDLE)
    totals = totals.agg(
        coalesce(F.sum("n_keys"), lit(0)).alias("counted_nodes"),
        coalesce(F.sum("n_entries"), lit(0)).alias("counted_edges"),
        sort_array(collect_list("statement")).alias("statements"),
        struct(
            count_if("restored_mapping").alias("n_restored_mappings"),
            count_if("restored_node_file").alias("n_restored_node_files"),
            count_if("lacks_zero").alias("n_added_pointers"),
            count("sorted").alias("n_sorted_edge_types"),
            count("reason").alias("n_quarantined_edge_types"),
        ).alias("repairs"),
    )
    summary = snapshot(archive.bundles.join(totals, BUNDLE)).df
    counts = {"n_nodes": col("counted_nodes"), "n_edges": col("counted_edges")}
    metadata = counts | {
        "directed": coalesce("directed", lit(True)),
        "manifest": _build_manifest(col("statements")),
    }
    bundles = summary.withColumns(metadata).select(*archive.bundles.columns)
    counts_changed = expr(
        "NOT (n_nodes <=> counted_nodes AND n_edges <=> counted_edges) AS corrected_counts"
    )
    return RepairResult(
        replace(
            archive,
            bundles=bundles,
            keys=keys,
            indptr=indptr,
            indices=_sort_slices(indptr, indices, unsorted_types),
        ),
        summary.select(*BUNDLE, "repairs.*", counts_changed),
        quarantine,
        *[
            skew_join(table, quarantine, EDGE_TABLE, "semi")
            for table in (archive.indptr, archive.indices)
        ],
    )
