"""Jobs that scan, verify and merge the archive of stored bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from edgeloom.model import CSR_ENDS, ENDS, POSITION
from edgeloom.operators.archive import EDGE_TABLE, Archive
from edgeloom.operators.repair import repair_archive
from edgeloom.operators.skew import skew_join
from edgeloom.plans.dataset import output_folder, read_table, rename_position_column
from edgeloom.sinks.arrays import write_concatenation
from edgeloom.storage import files
from edgeloom.storage.publish import publish_tables
from edgeloom.storage.scratch import frees_scratch


def _read_archive(spark: SparkSession, data_dir: str) -> Archive:
    tables = [
        read_table(spark, data_dir, f"stored_{name}")
        for name in ("bundles", "keys", "indptr", "indices")
    ]
    return Archive(*[table.withColumnRenamed("pos", POSITION) for table in tables])


@frees_scratch
def decode_stored_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the edges of every bundle with their original keys. Decoding is best-effort for corrupted bundles."""
    return rename_position_column(_read_archive(spark, data_dir).edges()).select(
        *EDGE_TABLE, "csr_source", "pos", *ENDS, "weight"
    )


@frees_scratch
def list_skipped_edge_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the endpoints of every edge type, and report which types can't be decoded and why."""
    return _read_archive(spark, data_dir).edge_type_status()


@frees_scratch
def verify_node_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for every node table that row i holds the key mapped to index i."""
    return _read_archive(spark, data_dir).verify_offsets()


@frees_scratch
def first_offset_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five mismatched rows of each node table, and whether there are more."""
    return rename_position_column(_read_archive(spark, data_dir).first_violations())


@frees_scratch
def verify_csr_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the pointers and targets of every edge type against the CSR invariants."""
    return _read_archive(spark, data_dir).verify_arrays()


@frees_scratch
def verify_bundle_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount every bundle's nodes and entries and compare them with its metadata."""
    return _read_archive(spark, data_dir).verify_metadata()


@frees_scratch
def verify_undirected_symmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that bundles marked undirected contain both directions of every edge and no self-loops."""
    return _read_archive(spark, data_dir).verify_symmetry()


@frees_scratch
def expand_stored_pointers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all CSR arrays to one coordinate (COO) list of row, column and weight for sparse matrix operations."""
    coordinates = rename_position_column(_read_archive(spark, data_dir).coordinates())
    return coordinates.select(
        *EDGE_TABLE,
        "csr_source",
        "pos",
        col("_slot").alias("slot"),
        "csr_target",
        "weight",
    )


@frees_scratch
def concat_stored_bundles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the valid single-type bundles into one graph, and return its entries with their original bundle ID."""
    merged = write_concatenation(
        _read_archive(spark, data_dir).concatenate(),
        output_folder(spark, out_dir),
        "merged",
    )
    bundle_ids = merged.mapping("nodes").select(
        col("csr_index").alias("csr_source"), "bundle_id"
    )
    entries = skew_join(
        rename_position_column(merged.entries("edges")),
        bundle_ids,
        ["csr_source"],
        hot=merged.hub_sources("edges"),
    )
    return entries.select("pos", "bundle_id", *CSR_ENDS, "weight")


@frees_scratch
def repair_stored_bundles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a repaired copy of the archive with report and quarantine tables, and return the repaired entries."""
    output_path = output_folder(spark, out_dir)
    if files.split(spark, output_path) == files.split(spark, data_dir):
        raise ValueError(
            "The repaired archive would replace the damaged one; choose another folder"
        )
    result = repair_archive(_read_archive(spark, data_dir))._asdict()
    repaired = {
        f"stored_{name}": table for name, table in vars(result.pop("archive")).items()
    }
    publish_tables(
        {
            name: rename_position_column(table)
            for name, table in (repaired | result).items()
        },
        output_path,
    )
    return rename_position_column(_read_archive(spark, output_path).edges()).select(
        *EDGE_TABLE, "pos", *CSR_ENDS, *ENDS, "weight"
    )
