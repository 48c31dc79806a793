"""Backfill a streaming job from a stored table."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from edgeloom.functions.columns import unique_column_name
from edgeloom.storage import files
from edgeloom.streaming.jobs import StreamJob

Job = TypeVar("Job", bound=StreamJob)


def read_inbox_stream(
    spark: SparkSession, inbox: str, schema: StructType | str
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet directories that are moved into ``inbox``."""
    return spark.readStream.schema(schema).parquet(files.join(inbox, "*"))


def replay(
    df: DataFrame,
    folder: str,
    create_job: Callable[[DataFrame, str], Job],
    n_batches: int = 3,
) -> Job:
    """Split a DataFrame into batches and replay all rows, unchanged, through a streaming job in ``folder``.

    The job stops after each batch and resumes from its checkpoint for the next. Calling this again with
    the same directory resumes an interrupted replay and is otherwise a no-op.
    """
    spark = df.sparkSession
    outbox = files.join(folder, "outbox")
    inbox = files.join(folder, "inbox")
    if not files.exists(spark, outbox):
        temp_dir = files.join(folder, files.unique_name("_outbox"))
        batch_col = unique_column_name("delivery", df.columns)
        df.withColumn(
            batch_col, monotonically_increasing_id() % n_batches
        ).write.partitionBy(batch_col).parquet(temp_dir)
        files.move(spark, temp_dir, outbox)
    job = create_job(read_inbox_stream(spark, inbox, df.schema), folder)
    for batch_dir in files.list_dir(spark, outbox) or [None]:
        if batch_dir:
            files.move(
                spark,
                batch_dir.path,
                files.join(inbox, batch_dir.name.replace("=", "-")),
            )
        job.start().awaitTermination()
    return job
