"""Jobs that backfill the streaming tables from the dataset, restarting the stream between input batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from edgeloom.model import CSR_ENDS
from edgeloom.operators.encode import CsrGraph, build_adjacency, build_node_space
from edgeloom.operators.nodes import dense_ids
from edgeloom.plans.dataset import (
    FOLLOW_CHANGES,
    output_folder,
    read_table,
    rename_position_column,
)
from edgeloom.sinks.bundle import write_csr
from edgeloom.storage import files
from edgeloom.storage.scratch import frees_scratch
from edgeloom.streaming import jobs
from edgeloom.streaming.replay import replay


def _backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    out_dir: str | None,
    create_job: Callable,
) -> DataFrame:
    return replay(
        read_table(spark, data_dir, table), output_folder(spark, out_dir), create_job
    ).result()


@frees_scratch
def stream_encode_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode incoming follow edges exactly once using the user ID mapping, and return the staging table."""
    create_job = partial(
        jobs.EdgeEncoding,
        mapping=dense_ids(read_table(spark, data_dir, "nodes_user")).df,
    )
    return _backfill(spark, data_dir, "edges_follows", out_dir, create_job)


@frees_scratch
def stream_node_degrees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each user's degrees incrementally, so ``indptr`` can be rebuilt without rescanning the follow edges."""
    return _backfill(
        spark,
        data_dir,
        "edges_follows",
        out_dir,
        partial(jobs.NodeDegrees, time="created_at"),
    )


@frees_scratch
def stream_apply_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest state of each changed follow edge from a change log with late and duplicate records."""
    create_job = partial(jobs.LatestChanges, kind=FOLLOW_CHANGES)
    return _backfill(spark, data_dir, "graph_changes", out_dir, create_job).drop(
        "created_at"
    )


@frees_scratch
def stream_daily_new_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count follow edges per day, distinguishing new edges from duplicates."""
    return _backfill(
        spark,
        data_dir,
        "edges_follows",
        out_dir,
        partial(jobs.DailyGrowth, time="created_at"),
    )


@frees_scratch
def stream_assign_indices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign a dense, stable index to each ID when it first appears in the follow edges."""
    return _backfill(spark, data_dir, "edges_follows", out_dir, jobs.IndexAssignment)


@frees_scratch
def stream_segments_to_bundle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream follow edges to sorted segments, compact them into an undirected bundle, and return its entries."""
    folder = output_folder(spark, out_dir)
    users = build_node_space(read_table(spark, data_dir, "nodes_user"))
    create_job = partial(jobs.SortedSegments, mapping=users.mapping().df)
    follows = build_adjacency(
        _backfill(spark, data_dir, "edges_follows", folder, create_job),
        "user",
        "user",
        stored=True,
    )
    csr = CsrGraph(spark, {"user": users}, {"follows": follows}, directed=False)
    return rename_position_column(
        write_csr(csr, files.join(folder, "bundle")).entries("follows")
    ).select("pos", *CSR_ENDS, "since")
