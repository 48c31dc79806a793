"""Read CSV files and SNAP text edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    posexplode,
    raise_error,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import StringType, StructType

from edgeloom.functions.text import split_on_whitespace, parse_id
from edgeloom.model import ENDS, Graph
from edgeloom.operators.edges import has_null_endpoint, mentions
from edgeloom.storage import files

MAX_HEADER_BYTES = 1 << 16

# Matches one CRLF-terminated record, including quoted line breaks. An escaped quote ("") joins two quoted spans.
CSV_RECORD_PATTERN = r'((?:"[^"]*+"|[^"\r]++)*+)\r\n'


def _detect_line_ending(spark: SparkSession, path: str) -> str:
    """Detect the line ending (CRLF or LF) from the header of the first non-empty file."""
    first_path = next(
        (part.path for part in files.list_dir(spark, path) if part.size), None
    )
    header = (
        files.read_bytes(spark, first_path, MAX_HEADER_BYTES).partition(b"\n")[0]
        if first_path
        else b""
    )
    return "\r\n" if header.endswith(b"\r") else "\n"


def read_csv(
    spark: SparkSession,
    path_prefix: str,
    node_schema: str = "id bigint",
    edge_schema: str = "source bigint, target bigint",
) -> Graph:
    """Read ``PREFIX_nodes.csv`` and ``PREFIX_edges.csv``, with either CRLF or LF line endings.

    Empty fields are read as null. Malformed records and headers that don't match the schema raise an error.
    Strings may contain line breaks, so files are splittable only if the table has no string columns.
    """

    def read_table(kind: str, schema: str) -> DataFrame:
        path = f"{path_prefix}_{kind}.csv"
        fields = StructType.fromDDL(schema)
        options = {
            "header": True,
            "enforceSchema": False,
            "escape": '"',
            "mode": "FAILFAST",
        }
        if any(isinstance(field.dataType, StringType) for field in fields):
            options |= {"multiLine": True, "lineSep": _detect_line_ending(spark, path)}
        return spark.read.option("columnPruning", False).csv(path, fields, **options)

    return Graph.of(read_table("nodes", node_schema), read_table("edges", edge_schema))


def read_csv_records(
    spark: SparkSession, path: str, header: str, may_quote: bool
) -> DataFrame:
    """Read each ``record`` of a CSV export as raw text, skipping headers. Files are read whole if ``may_quote``."""
    if not may_quote:
        return (
            spark.read.text(path, lineSep="\r\n")
            .toDF("record")
            .filter(col("record") != header)
        )
    records = regexp_extract_all("value", lit(CSV_RECORD_PATTERN), 1)
    indexed_df = spark.read.text(path, wholetext=True).select(
        posexplode(records).alias("number", "record")
    )
    return indexed_df.filter("number > 0").drop("number")


def _read_edge_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = (
        spark.read.text(path, lineSep="\n")
        .toDF("line")
        .withColumn("fields", split_on_whitespace(col("line")))
    )
    endpoint_cols = [
        parse_id(get("fields", index)).alias(end) for index, end in enumerate(ENDS)
    ]
    return lines.filter(~get("fields", 0).startswith("#")).select(
        "line", *endpoint_cols
    )


def find_malformed_snap_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``line`` of an edge list that is not blank, a comment or a valid edge."""
    return _read_edge_lines(spark, path).filter(has_null_endpoint()).select("line")


def read_snap_text(
    spark: SparkSession, path: str, skip_malformed: bool = False
) -> Graph:
    """Read a SNAP edge list, deriving the nodes from the distinct edge endpoints.

    Malformed lines (see :func:`find_malformed_snap_lines`) raise an error unless ``skip_malformed`` is set.
    """
    lines = _read_edge_lines(spark, path)
    error = raise_error(concat(lit("This line is no edge: "), "line"))
    validated_df = lines.select(
        *[
            when(has_null_endpoint(), error).otherwise(col(end)).alias(end)
            for end in ENDS
        ]
    )
    edges = lines.select(*ENDS).dropna() if skip_malformed else validated_df
    return Graph.of(mentions(edges).select("id").distinct(), edges)
