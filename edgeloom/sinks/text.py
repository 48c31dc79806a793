"""Export a graph as CSV or as a SNAP text edge list. Neither format requires a row order, so output is unsorted."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    concat_ws,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)

from edgeloom.functions.columns import named
from edgeloom.functions.text import csv_quote
from edgeloom.model import ENDS, Graph
from edgeloom.operators.edges import has_null_endpoint, project_edges
from edgeloom.operators.ordering import ROW_BITS
from edgeloom.session import literal_table, run_concurrently
from edgeloom.storage import files
from edgeloom.storage.publish import StagedCommit

CRLF = "\r\n"

# Sorts before the "part-" files that Spark writes.
HEADER_PART_FILE = "header.txt"


def csv_record(table: DataFrame) -> Column:
    """Serialize each row as a CSV record, without a line terminator."""
    record = concat_ws(
        ",", *[csv_quote(named(name).cast("string")) for name in table.columns]
    )
    return (
        when(record == "", '""').otherwise(record)
        if len(table.columns) == 1
        else record
    )


def _write_csv_parts(table: DataFrame, path: str, header_in_every_part: bool) -> None:
    # Build records manually because Spark's CSV writer replaces each LF inside a value with the record separator.
    header = concat_ws(",", *[csv_quote(lit(name)) for name in table.columns])
    # Spark writes the first part file even if it is empty. A null placeholder record makes it header-only instead.
    placeholder_df = literal_table(table.sparkSession, [(None,)], "record string")
    is_first_in_partition = monotonically_increasing_id() % (1 << ROW_BITS) == 0
    line = concat_ws(
        CRLF,
        when(
            is_first_in_partition if header_in_every_part else isnull("record"), header
        ),
        "record",
    )
    _write_lines(
        placeholder_df.union(table.select(csv_record(table))).select(line), path, CRLF
    )


def _write_lines(lines: DataFrame, path: str, line_end: str) -> int:
    observation = Observation()
    observed_df = lines.observe(observation, count("*").alias("lines"))
    observed_df.write.option("maxRecordsPerFile", 0).text(
        path, compression="none", lineSep=line_end
    )
    return observation.get["lines"]


def write_csv(graph: Graph, path_prefix: str, single_file: bool = False) -> None:
    """Write ``PREFIX_nodes.csv`` and ``PREFIX_edges.csv`` in UTF-8 with CRLF line endings, overwriting existing ones.

    Every part file starts with the header, so it can be read independently.
    """
    nodes, edges = graph.only_tables()
    folder, prefix = files.split(graph.spark, path_prefix)
    staged_commit = StagedCommit(graph.spark, folder, f"{prefix}.csv")

    def stage_table(kind: str, table: DataFrame) -> None:
        write_parts = partial(
            _write_csv_parts, table, header_in_every_part=not single_file
        )
        staged_commit.stage(f"{prefix}_{kind}.csv", write_parts, single_file)

    run_concurrently(
        graph.spark,
        [
            partial(stage_table, "nodes", nodes),
            partial(stage_table, "edges", project_edges(edges)),
        ],
    )
    staged_commit.commit()


def write_snap_text(graph: Graph, path: str, single_file: bool = False) -> None:
    """Write two header comments and one ``source target`` line per edge, overwriting any previous export.

    Concatenating the part files in filename order yields the full file, with a single header at the start.
    Attributes aren't written, and a null endpoint fails the export.
    """
    spark = graph.spark
    nodes, edges = graph.only_tables()
    folder, name = files.split(spark, path)
    line = when(
        has_null_endpoint(), raise_error("An edge has a null endpoint")
    ).otherwise(concat_ws(" ", *ENDS))

    def write_parts(staged_path: str) -> None:
        n_nodes, n_edges = run_concurrently(
            spark,
            [nodes.count, partial(_write_lines, edges.select(line), staged_path, "\n")],
        )
        header = (
            f"# {name.partition('.')[0]} graph\n# Nodes: {n_nodes} Edges: {n_edges}\n"
        )
        files.write_text(spark, files.join(staged_path, HEADER_PART_FILE), header)

    staged_commit = StagedCommit(spark, folder, name)
    staged_commit.stage(name, write_parts, single_file)
    staged_commit.commit()
