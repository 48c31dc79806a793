"""Read Parquet tables whose row order is significant."""

from __future__ import annotations

from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    map_from_arrays,
    raise_error,
    split,
)

from edgeloom.functions.columns import long_array, named
from edgeloom.model import POSITION
from edgeloom.session import literal_table
from edgeloom.storage import files

# Up to this many files, read row counts from Parquet footers on the driver; above it, count with a Spark job.
MAX_FOOTERS = 64


class OrderedTable(NamedTuple):
    df: DataFrame
    rows: int


def read_ordered(spark: SparkSession, path: str) -> OrderedTable:
    """Read a file or a directory of part files, adding each row's stored position as a leading ``_pos`` column.

    Spark may split and reorder files, so the position is computed as the row's index within its file
    plus the row count of all preceding files. Only one count per file is collected to the driver.
    """
    df = spark.read.parquet(path)
    metadata = df.metadataColumn("_metadata")
    indexed_df = df.select(
        "*", metadata["file_name"].alias("_file"), metadata["row_index"].alias(POSITION)
    )
    uris = df.inputFiles()
    if len(uris) <= MAX_FOOTERS:
        row_counts = {
            files.base_name(uri): files.count_parquet_rows(spark, unquote(uri))
            for uri in uris
        }
    else:
        row_counts = dict(indexed_df.groupBy("_file").count().collect())
    file_names = sorted(row_counts, key=files.part_order)
    start_offsets = list(
        accumulate((row_counts[name] for name in file_names[:-1]), initial=0)
    )
    if len(file_names) > MAX_FOOTERS:
        offset_lookup = literal_table(
            spark, zip(file_names, start_offsets), "_file string, _first bigint"
        )
        indexed_df = indexed_df.join(offset_lookup, "_file").withColumn(
            POSITION, col(POSITION) + col("_first")
        )
    elif len(file_names) > 1:
        offset_lookup = map_from_arrays(
            split(lit("/".join(file_names)), "/"), long_array(start_offsets)
        )
        offset = coalesce(
            offset_lookup[col("_file")],
            raise_error(concat(lit("Unlisted part "), "_file")),
        )
        indexed_df = indexed_df.withColumn(POSITION, col(POSITION) + offset)
    return OrderedTable(
        indexed_df.select(POSITION, *map(named, df.columns)), sum(row_counts.values())
    )
