"""Write a DataFrame as a single Parquet file, for tools that can't read a directory of part files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from edgeloom.storage import files, task_files


def write_one_file(table: DataFrame, path: str) -> None:
    """Write ``table`` to a single Parquet file, preserving partition order.

    The table is computed, sorted and written in parallel. Only the final merge is serial: a single executor
    copies the row groups into the output file, holding one in memory at a time.
    """
    spark = table.sparkSession
    temp_dir = files.ManagedDirectory(spark, files.split(spark, path)[0], "_parts")
    try:
        table.write.parquet(temp_dir.path)
        part_paths = [part.path for part in files.list_dir(spark, temp_dir.path)]
        if len(part_paths) > 1:
            schema = to_arrow_schema(table.schema.toNullable())
            stem = files.join(temp_dir.path, "joined")
            merge_parts = partial(
                task_files.copy_row_groups, parts=part_paths, schema=schema, stem=stem
            )
            part_paths = [
                row.path
                for row in spark.range(0, 1, 1, 1)
                .mapInArrow(merge_parts, "path string")
                .collect()
            ]
        files.move(spark, *part_paths, path)
    finally:
        temp_dir.delete()
