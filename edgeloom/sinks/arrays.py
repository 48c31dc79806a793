"""Write arrays derived from bundles: transposes, concatenations and equal-sized shards."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from edgeloom.functions.manifest import relationship_definition
from edgeloom.model import CSR_ENDS, MANIFEST_FILE, POSITION
from edgeloom.operators.archive import ConcatenatedBundles
from edgeloom.operators.encode import entries_to_indices, build_indptr, metadata_row
from edgeloom.operators.ordering import sort_by_position, sort_globally
from edgeloom.operators.reshape import shard_index, transpose, assign_shards
from edgeloom.session import run_concurrently
from edgeloom.sources.bundle import Bundle, read_csr
from edgeloom.storage import files
from edgeloom.storage.publish import StagedCommit, publish_tables
from edgeloom.storage.scratch import snapshot


def _to_ordered_array(df: DataFrame, n_rows: int) -> DataFrame:
    return sort_by_position(df, POSITION, n_rows).drop(POSITION)


def add_reverse_arrays(bundle: Bundle, edge_type: str) -> Bundle:
    """Add ``reverse_indptr_TYPE`` and ``reverse_indices_TYPE``. Both are removed when the bundle is overwritten."""
    entries = snapshot(transpose(bundle.entries(edge_type))).df
    n_targets = bundle.mapping(bundle.endpoints[edge_type][1]).count()
    arrays = {
        "indptr": _to_ordered_array(build_indptr(entries, n_targets), n_targets + 1),
        "indices": entries_to_indices(sort_globally(entries, CSR_ENDS)),
    }
    publish_tables(
        {
            f"{bundle.prefix}_reverse_{name}_{edge_type}": df
            for name, df in arrays.items()
        },
        bundle.folder,
    )
    return read_csr(bundle.spark, bundle.folder, bundle.prefix)


def write_concatenation(
    merged: ConcatenatedBundles, folder: str, prefix: str
) -> Bundle:
    """Publish concatenated bundles as one directed bundle with no node table, along with ``left_out_bundles``."""
    spark = merged.mapping.sparkSession
    tables = {
        f"{prefix}_mapping_nodes": sort_by_position(
            merged.mapping, "csr_index", merged.n_nodes
        ),
        f"{prefix}_indptr_edges": _to_ordered_array(merged.indptr, merged.n_nodes + 1),
        f"{prefix}_indices_edges": _to_ordered_array(merged.indices, merged.n_edges),
        f"{prefix}_metadata": metadata_row(
            spark, merged.n_nodes, merged.n_edges, directed=True
        ),
        "left_out_bundles": merged.left_out,
    }
    properties = merged.indices.drop(POSITION, "target").schema.fields
    staged_commit = StagedCommit(spark, folder, prefix)
    staged_commit.stage_tables(tables)
    staged_commit.stage_text(
        MANIFEST_FILE,
        relationship_definition("edges", "nodes", "nodes", properties) + ";\n",
    )
    staged_commit.commit()
    return read_csr(spark, folder, prefix)


def write_shards(
    entries: DataFrame, n_entries: int, n_shards: int, folder: str
) -> DataFrame:
    """Write numbered entries as ``shards.parquet/shard=N`` and return the ``shard_index`` stored beside them.

    Shard rows keep their position and source, so a reader needs neither the pointers nor another shard.
    """
    spark = entries.sparkSession
    sharded_df = assign_shards(entries, n_entries, n_shards)
    sorted_df = sort_by_position(sharded_df, POSITION, n_entries).sortWithinPartitions(
        "shard", POSITION
    )
    staged_commit = StagedCommit(spark, folder, "shards")
    writes = [
        partial(
            staged_commit.stage,
            "shards.parquet",
            sorted_df.write.partitionBy("shard").parquet,
        ),
        partial(
            staged_commit.stage_tables,
            {"shard_index": shard_index(sharded_df, n_shards)},
        ),
    ]
    run_concurrently(spark, writes)
    staged_commit.commit()
    return spark.read.parquet(files.join(folder, "shard_index.parquet"))
