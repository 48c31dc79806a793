"""Structured Streaming job definitions.

Each job stores its checkpoint and tables in one directory and resumes when recreated with that directory. No job
uses a watermark, because late edges must always be counted, so state grows with the graph. State is kept on disk in
Spark's state store, and each micro-batch accesses only the keys that it contains.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    desc,
    isnull,
    lit,
    spark_partition_id,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from edgeloom.functions.columns import unique_column_name, named, union_all
from edgeloom.model import CSR_ENDS, ENDS
from edgeloom.operators.changes import ChangeSpec
from edgeloom.operators.edges import (
    drop_self_loops,
    classify_edge,
    mentions,
    symmetrize,
)
from edgeloom.operators.encode import encode_edges
from edgeloom.operators.nodes import append_indices
from edgeloom.operators.ordering import first_per_group, sort_globally
from edgeloom.operators.skew import join_endpoints
from edgeloom.session import (
    ROCKSDB_STATE_SETTINGS,
    STATE_STORE_SETTING,
    literal_table,
    run_concurrently,
    with_settings,
)
from edgeloom.storage import files
from edgeloom.storage.batch_log import BATCH, BatchLog
from edgeloom.storage.scratch import scratch_scope, snapshot

# Salt duplicate rows with their input partition ID modulo this value so that they don't all shuffle to one task.
COPY_PARALLELISM = 64

_start_lock = threading.Lock()


class StreamJob(ABC):
    """Base class for jobs that process a stream in micro-batches and persist the result."""

    output_mode = "append"

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder

    def _log(self, name: str, schema: StructType | str, merge=None) -> BatchLog:
        return BatchLog(self.spark, files.join(self.folder, name), schema, merge)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because a batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the persisted result of the micro-batches processed so far."""

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="1 minute"``. Defaults to ``availableNow``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.process(batch_df, batch_id)

        writer = self.stream.writeStream.outputMode(self.output_mode).trigger(
            **(trigger or {"availableNow": True})
        )
        writer = writer.option(
            "checkpointLocation", files.join(self.folder, "checkpoint")
        ).foreachBatch(process_batch)
        with _start_lock:
            is_on_heap = "HDFSBacked" in self.spark.conf.get(STATE_STORE_SETTING)
            with with_settings(
                self.spark, ROCKSDB_STATE_SETTINGS if is_on_heap else {}
            ):
                return writer.start()


class _KeyedAggregate(StreamJob):
    """A streaming aggregation whose updated rows are upserted into a persisted table."""

    output_mode = "update"

    def __init__(
        self, aggregate_df: DataFrame, folder: str, table_name: str, key: list[str]
    ):
        super().__init__(aggregate_df, folder)
        self.table = self._log(
            table_name,
            aggregate_df.schema,
            lambda df: first_per_group(df, key, [desc(BATCH)]),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.append(batch_df, batch_id):
            # Spark commits a batch's state only when all its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.table.read()


class NodeDegrees(_KeyedAggregate):
    """Track each node's ``out_degree``, ``in_degree`` and latest edge timestamp, excluding self-loops."""

    def __init__(self, edges: DataFrame, folder: str, time: str):
        degrees = (
            mentions(drop_self_loops(edges), time)
            .groupBy("id")
            .agg(
                count_if("is_source").alias("out_degree"),
                count_if(~col("is_source")).alias("in_degree"),
                F.max(time).alias("last_edge_at"),
            )
        )
        super().__init__(degrees, folder, "degrees", ["id"])


class LatestChanges(_KeyedAggregate):
    """Track the latest change per key. Tombstones are kept so a late, older upsert can't restore a deleted key."""

    def __init__(self, change_log: DataFrame, folder: str, kind: ChangeSpec):
        changes = kind.valid(change_log)
        latest = F.max(struct("changed_at", "change_id", "live", *kind.values)).alias(
            "latest"
        )
        latest_changes = (
            changes.groupBy(*kind.key)
            .agg(latest)
            .select(*kind.key, "latest.*")
            .select(*changes.columns)
        )
        super().__init__(latest_changes, folder, "state", list(kind.key))


class DailyGrowth(StreamJob):
    """Count edge rows and first-seen pairs per ``day``. A late row with an earlier date backdates its pair."""

    output_mode = "update"

    def __init__(self, edges: DataFrame, folder: str, time: str):
        dated_edges = (
            drop_self_loops(edges).select(*ENDS, to_date(time).alias("day")).dropna()
        )
        # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across replays.
        batch_time = current_timestamp()
        deduplicated = dated_edges.withColumn(
            "lane", spark_partition_id() % COPY_PARALLELISM
        ).dropDuplicates()
        occurrences = collect_set(struct("day", "at")).alias("sightings")
        pairs = (
            deduplicated.withColumn("at", batch_time).groupBy(*ENDS).agg(occurrences)
        )
        prior = F.filter("sightings", lambda occurrence: occurrence["at"] != batch_time)
        first_seen = pairs.select(
            array_min("sightings.day").alias("now"),
            array_min(prior["day"]).alias("before"),
        )
        count_deltas = first_seen.selectExpr(
            "stack(2, now, 1L, before, -1L) AS (day, n_new_pairs)"
        ).dropna()
        super().__init__(
            union_all([dated_edges.selectExpr("day", "1L AS n_rows"), count_deltas]),
            folder,
        )
        self.days = self._log("daily_counts", self.stream.schema, self._add_up)

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        totals = [
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("n_rows", "n_new_pairs")
        ]
        return counts.groupBy("day").agg(*totals)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.append(snapshot(self._add_up(batch_df)).df, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


class IndexAssignment(_KeyedAggregate):
    """Assign each ``id`` a dense, stable ``csr_index`` in the micro-batch where it first appears."""

    def __init__(self, edges: DataFrame, folder: str):
        endpoints = (
            mentions(edges).dropna().withColumn("batch_time", current_timestamp())
        )
        is_new = F.min("batch_time") == F.max("batch_time")
        counts = endpoints.groupBy("id").agg(
            count("*").alias("n_mentions"), is_new.alias("is_new")
        )
        super().__init__(counts, folder, "mentions", ["id"])
        self.mapping = self._log(
            "mapping", f"{counts.select('id').schema.toDDL()}, csr_index bigint"
        )
        self.sizes = self._log(
            "sizes", "n_ids bigint", lambda df: df.agg(F.max("n_ids").alias("n_ids"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = snapshot(batch_df, new=count_if("is_new"))
        next_index = self.sizes.read(before=batch_id).first().n_ids or 0
        writes = {
            self.table: counts.df,
            self.mapping: append_indices(
                counts.df.filter("is_new").select("id"), ["id"], next_index
            ),
            self.sizes: literal_table(
                self.spark, [(next_index + counts.stats["new"],)], "n_ids bigint"
            ),
        }
        run_concurrently(
            self.spark,
            [partial(log.append, df, batch_id) for log, df in writes.items()],
        )

    def result(self) -> DataFrame:
        return self.mapping.read().join(self.table.read().drop("is_new"), "id")


def _entry_schema(edges: DataFrame) -> StructType:
    index_fields = StructType.fromDDL(
        ", ".join(f"{endpoint_col} bigint" for endpoint_col in CSR_ENDS)
    )
    return StructType([*index_fields, *edges.drop(*ENDS).schema])


class EdgeEncoding(StreamJob):
    """Encode edges using a static ID mapping. Rejected rows are written to ``quarantine`` with a ``reason``."""

    def __init__(self, edges: DataFrame, folder: str, mapping: DataFrame):
        super().__init__(edges, folder)
        self.mapping = mapping
        self.entries = self._log("entries", _entry_schema(edges))
        self._reason = unique_column_name("reason", edges.columns)
        self.quarantine = self._log(
            "quarantine", edges.withColumn(self._reason, lit("")).schema
        )

    def _unknown_keys(self, edges: DataFrame, key_col: str, flag_col: str) -> DataFrame:
        keys = self.mapping.select(col("original_node_id").alias(key_col))
        return snapshot(
            edges.select(key_col)
            .distinct()
            .join(keys, key_col, "anti")
            .withColumn(flag_col, lit(True))
        ).df

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        edges = snapshot(batch_df).df
        # Join against the small sets of unknown keys to avoid shuffling the edges two more times.
        unknown_keys = run_concurrently(
            self.spark,
            [partial(self._unknown_keys, edges, *cols) for cols in zip(ENDS, CSR_ENDS)],
        )
        flagged = join_endpoints(edges, *unknown_keys, "left")
        matched = flagged.withColumns(
            {flag_col: when(isnull(flag_col), True) for flag_col in CSR_ENDS}
        )
        status = classify_edge(edges, *CSR_ENDS, drop_loops=True)
        rejected = matched.filter(status != "kept").select(
            *map(named, edges.columns), status.alias(self._reason)
        )
        entries = encode_edges(drop_self_loops(edges), self.mapping, self.mapping)
        writes = [(self.entries, entries), (self.quarantine, rejected)]
        run_concurrently(
            self.spark, [partial(log.append, df, batch_id) for log, df in writes]
        )

    def result(self) -> DataFrame:
        return self.entries.read()


class SortedSegments(StreamJob):
    """Write each micro-batch as a segment of undirected edges, sorted by source for fast node lookups."""

    def __init__(self, edges: DataFrame, folder: str, mapping: DataFrame):
        super().__init__(drop_self_loops(edges), folder)
        self.mapping = mapping
        self.segments = self._log("segments", _entry_schema(edges))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        entries = symmetrize(
            encode_edges(batch_df, self.mapping, self.mapping), CSR_ENDS
        )
        self.segments.append(sort_globally(entries, CSR_ENDS), batch_id)

    def result(self) -> DataFrame:
        return self.segments.read()
