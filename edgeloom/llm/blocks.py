"""Hash-partition documents into blocks of a few megabytes that exchange :mod:`messages <edgeloom.llm.parcels>`.

A document's block depends only on its id and text. Blocks are therefore deterministic across passes and retries, and
both duplicate texts and rows from the same source are spread evenly. A block sends each distinct key once, regardless
of its frequency, which avoids hot keys. Only rows with the same id and text always share a block. Spark shuffles the
texts once and reuses the output for all passes of a job.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from edgeloom.llm.parcels import MESSAGE_DDL
from edgeloom.session import shuffle_partitions

# A worker needs about 50x the block size in memory. Larger blocks batch more keys per message on a very large corpus.
BLOCK_BYTES_SETTING = "spark.edgeloom.llm.blockBytes"
MAX_BLOCK_BYTES = 6 << 20
MIN_BLOCK_BYTES = 1 << 20
ROW_BYTES = 64


@dataclass(frozen=True)
class BlockLayout:
    """The number of blocks and the number of tasks that process them."""

    n_blocks: int
    n_tasks: int

    @classmethod
    def of(cls, docs: DataFrame) -> BlockLayout:
        """Choose a layout based on the total text size of ``docs``."""
        size = (
            docs.agg(
                F.sum(coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES)
            ).first()[0]
            or 1
        )
        n_tasks = min(
            shuffle_partitions(docs.sparkSession), math.ceil(size / MIN_BLOCK_BYTES)
        )
        block_bytes = int(
            docs.sparkSession.conf.get(BLOCK_BYTES_SETTING, None) or MAX_BLOCK_BYTES
        )
        return cls(n_tasks * math.ceil(size / block_bytes / n_tasks), n_tasks)

    def keeper(self, key: Column | str) -> Column:
        """Return the block that owns ``key``; the column equivalent of :func:`edgeloom.llm.parcels.owner_blocks`."""
        return shiftright(shiftrightunsigned(key, 32) * self.n_blocks, 32).cast("int")

    def deal(self, docs: DataFrame) -> DataFrame:
        """Assign each row a ``block`` and a ``tiebreak``, a global sort key that is consistent with block order."""
        row_hash = xxhash64("doc_id", "text")
        return docs.withColumns(
            {
                "block": self.keeper(row_hash),
                "tiebreak": shiftrightunsigned(row_hash, 1),
            }
        )

    def _by_block(self, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(self.n_tasks, "block").groupBy("block")

    def each(
        self,
        func: Callable[[int, pa.Table], pa.Table],
        rows: DataFrame,
        schema=MESSAGE_DDL,
    ) -> DataFrame:
        """Call ``func`` with the id and the rows of each block."""
        return self._by_block(rows).applyInArrow(
            lambda key, table: func(key[0].as_py(), table), schema
        )

    def meet(
        self,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        rows: DataFrame,
        inbox: DataFrame,
        schema=MESSAGE_DDL,
    ) -> DataFrame:
        """Cogroup ``rows`` and ``inbox`` by block, and call ``func`` with each block's id, rows and messages."""
        cogrouped = self._by_block(rows).cogroup(self._by_block(inbox))
        return cogrouped.applyInArrow(
            lambda key, table, messages: func(key[0].as_py(), table, messages), schema
        )
