"""An append-only Parquet table of numbered batches with exactly-once writes."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from edgeloom.session import literal_table
from edgeloom.storage import files

BATCH = "_batch"
BATCHES_PER_COMPACTION = 32


class BatchLog:
    """A log with one directory per batch, committed by a single rename. Replaying a batch is idempotent.

    Each batch stores only its own rows and ``merge`` combines them on read, so append cost is independent of
    table size. Periodic compaction writes the merged table as a starting point for readers. Directories
    numbered below the second-newest ``merged-N`` are no longer read and may be pruned.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = spark
        self._folder = folder
        self._merge = merge
        self._schema = StructType([*fields, StructField(BATCH, LongType())])

    def _commit(self, name: str, rows: DataFrame) -> bool:
        path = files.join(self._folder, name)
        if files.exists(self._spark, path):
            return False
        staging_dir = files.ManagedDirectory(self._spark, self._folder, "_attempt")
        try:
            rows.write.parquet(staging_dir.path)
            files.move(self._spark, staging_dir.path, path)
        finally:
            staging_dir.delete()
        return True

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Write a batch. Return False if an earlier attempt already committed it."""
        written = self._commit(
            f"batch-{batch_id}", rows.withColumn(BATCH, lit(batch_id).cast("long"))
        )
        if self._merge and (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            compacted_df = self.read(before=batch_id + 1).withColumn(
                BATCH, lit(batch_id).cast("long")
            )
            self._commit(f"merged-{batch_id}", compacted_df)
        return written

    def _stored(self, kind: str, before: float) -> dict[int, str]:
        entries = {
            entry.name: entry.path
            for entry in files.list_dir(self._spark, self._folder)
        }
        paths = {
            int(name.partition("-")[2]): path
            for name, path in entries.items()
            if name.startswith(f"{kind}-")
        }
        return {batch_id: path for batch_id, path in paths.items() if batch_id < before}

    def next_batch_id(self) -> int:
        return max(self._stored("batch", math.inf), default=-1) + 1

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table, or its state as of the start of batch ``before``."""
        compacted = self._stored("merged", before)
        base_id = max(compacted, default=-1)
        paths = [
            path
            for batch_id, path in (self._stored("batch", before) | compacted).items()
            if batch_id >= base_id
        ]
        reader = self._spark.read.schema(self._schema)
        df = (
            reader.parquet(*paths)
            if paths
            else literal_table(self._spark, [], self._schema.toDDL())
        )
        return (self._merge(df) if self._merge else df).drop(BATCH)
