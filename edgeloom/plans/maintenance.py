"""Jobs that apply the change log to stored tables and bundles."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from edgeloom.functions.columns import ascending
from edgeloom.model import CSR_ENDS, ENDS, Graph
from edgeloom.operators.changes import (
    ChangeSpec,
    apply_changes,
    diff_edges,
    find_invalid_changes,
)
from edgeloom.operators.encode import to_csr
from edgeloom.operators.nodes import append_indices, distinct_ids
from edgeloom.operators.ordering import first_per_group, number_rows
from edgeloom.plans.dataset import (
    FOLLOW_CHANGES,
    USER_CHANGES,
    build_follow_graph,
    read_follow_tables,
    output_folder,
    read_table,
    rename_position_column,
)
from edgeloom.session import run_concurrently
from edgeloom.sinks.bundle import write_csr
from edgeloom.storage import files
from edgeloom.storage.batch_log import BatchLog
from edgeloom.storage.publish import finish_commit, publish_table, publish_tables
from edgeloom.storage.scratch import frees_scratch, snapshot


def _load_or_init_table(initial: DataFrame, folder: str, name: str) -> DataFrame:
    """Load the table from a previous run, or initialize it from ``initial`` with ``origin`` set to "kept"."""
    spark = initial.sparkSession
    path = files.join(folder, f"{name}.parquet")
    finish_commit(spark, folder, name)
    if files.exists(spark, path):
        return spark.read.parquet(path)
    return publish_table(initial.withColumn("origin", lit("kept")), folder, name)


def _apply_graph_changes(
    graph: Graph, log: DataFrame, kinds: tuple[ChangeSpec, ChangeSpec]
) -> Graph:
    """Apply the change log to the graph's nodes and edges.

    Nodes are materialized because CSR conversion reads them repeatedly. Edges are merged lazily during conversion.
    """
    merge_nodes, merge_edges = [
        partial(apply_changes, df, log, spec)
        for df, spec in zip(graph.only_tables(), kinds)
    ]
    return build_follow_graph(
        *run_concurrently(
            graph.spark, [lambda: snapshot(merge_nodes()).df, merge_edges]
        ),
        directed=True,
    )


@frees_scratch
def merge_edge_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the stored follows, quarantine invalid changes, and return each row with its origin."""
    folder = output_folder(spark, out_dir)
    log = read_table(spark, data_dir, "graph_changes")
    follows = _load_or_init_table(
        read_table(spark, data_dir, "edges_follows"), folder, "edges_follows"
    )
    tables = {
        "edges_follows": apply_changes(follows, log, FOLLOW_CHANGES, "origin"),
        "quarantine": find_invalid_changes(log, FOLLOW_CHANGES, others=[USER_CHANGES]),
    }
    return publish_tables(tables, folder)["edges_follows"]


@frees_scratch
def upsert_user_nodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the stored users, deduplicated by id, and return each row with its origin."""
    folder = output_folder(spark, out_dir)
    raw_df = read_table(spark, data_dir, "nodes_user").dropna(subset=["id"])
    users = _load_or_init_table(
        first_per_group(raw_df, ["id"], ascending(raw_df, raw_df.columns)),
        folder,
        "nodes_user",
    )
    merged = apply_changes(
        users, read_table(spark, data_dir, "graph_changes"), USER_CHANGES, "origin"
    )
    return publish_table(merged, folder, "nodes_user").select(
        "id", *USER_CHANGES.values, "origin"
    )


@frees_scratch
def refresh_bundle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the follow bundle, overwrite it with one built from the updated tables, and return the new entries.

    The bundle is rebuilt from the tables rather than the old arrays because a new user shifts all later indices
    and restores edges that were previously dropped for having an unknown endpoint.
    """
    folder = output_folder(spark, out_dir)
    old_graph = build_follow_graph(*read_follow_tables(spark, data_dir), directed=True)
    apply_log = partial(
        _apply_graph_changes,
        old_graph,
        read_table(spark, data_dir, "graph_changes"),
        (USER_CHANGES, FOLLOW_CHANGES),
    )
    _, new_graph = run_concurrently(
        spark, [partial(write_csr, to_csr(old_graph), folder), apply_log]
    )
    entries = rename_position_column(
        write_csr(to_csr(new_graph), folder).keyed_entries("follows")
    )
    return entries.select("pos", *CSR_ENDS, *ENDS, "since", "weight")


@frees_scratch
def extend_node_mapping(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the change log's new users to the stored mapping, and return it with each user's full-rebuild index."""
    mapping = BatchLog(
        spark, output_folder(spark, out_dir, "mapping"), "id bigint, csr_index bigint"
    )
    if mapping.next_batch_id() == 0:
        mapping.append(
            append_indices(
                distinct_ids(read_table(spark, data_dir, "nodes_user")), ["id"], 0
            ),
            0,
        )
    upserts = read_table(spark, data_dir, "graph_changes").filter(
        col("op") == USER_CHANGES.put
    )
    upserted_ids = distinct_ids(
        upserts.select("source", "change_id"), first_change=F.min("change_id")
    )
    new_users = snapshot(upserted_ids.join(mapping.read(), "id", "anti"))
    if new_users.rows:
        indexed = append_indices(
            new_users.df, ["first_change", "id"], mapping.read().count()
        )
        mapping.append(indexed.drop("first_change"), mapping.next_batch_id())
    is_new = col("csr_index") >= mapping.read(before=1).count()
    return number_rows(
        mapping.read().withColumn("is_new", is_new), ["id"], "rebuilt_index"
    ).df


@frees_scratch
def diff_bundle_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write bundles before and after applying the change log, read them back, and return the added and removed arcs."""
    folder = output_folder(spark, out_dir)
    users, follows = read_follow_tables(spark, data_dir)
    dedup_tasks = [
        partial(snapshot, df)
        for df in (distinct_ids(users), follows.select(*ENDS).distinct())
    ]
    old_graph = build_follow_graph(
        *[result.df for result in run_concurrently(spark, dedup_tasks)], directed=True
    )
    key_only_specs = replace(USER_CHANGES, values={}), replace(
        FOLLOW_CHANGES, values={}
    )
    log = read_table(spark, data_dir, "graph_changes")

    def write_and_read_arcs(version: str) -> DataFrame:
        graph = (
            old_graph
            if version == "old"
            else _apply_graph_changes(old_graph, log, key_only_specs)
        )
        return write_csr(to_csr(graph), files.join(folder, version)).keyed_entries(
            "follows"
        )

    versions = run_concurrently(
        spark, [partial(write_and_read_arcs, version) for version in ("old", "new")]
    )
    return diff_edges(*versions, distinct=True).select(*ENDS, "change", *CSR_ENDS)
