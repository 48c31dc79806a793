"""Parse text dumps of multiple graphs from a DataFrame with one row per line.

The input has the columns ``graph_id``, ``file_kind`` (``snap``, ``nodes_csv`` or ``edges_csv``),
``line_no`` and ``line``. Malformed lines keep their raw text and get a ``status`` other than ``ok``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    regexp_extract,
    size,
    when,
)

from edgeloom.functions.columns import first_match
from edgeloom.functions.text import (
    CSV_FIELD,
    split_on_whitespace,
    csv_unquote,
    parse_id,
    strip_trailing_cr,
)
from edgeloom.model import ENDS
from edgeloom.operators.edges import has_null_endpoint, mentions
from edgeloom.operators.skew import skew_join

SNAP_COUNTS_PATTERN = r"\A# Nodes: ([0-9]{1,18}) Edges: ([0-9]{1,18})\r?\z"
CSV_ONE_FIELD_PATTERN = rf"\A({CSV_FIELD})\z"
CSV_TWO_FIELDS_PATTERN = rf"\A({CSV_FIELD}),({CSV_FIELD})\z"


def _nullify_if_invalid(records: DataFrame, *names: str) -> DataFrame:
    return records.withColumns(
        {name: when(col("status") == "ok", col(name)) for name in names}
    )


def parse_snap_lines(lines: DataFrame) -> DataFrame:
    """Parse SNAP lines into ``status``, ``source`` and ``target``, skipping blank lines and comments.

    A line is a valid edge if its first two fields are ids; extra fields are ignored.
    """
    data_lines = lines.filter(col("file_kind") == "snap").filter(
        col("line").rlike(r"\A[ \t\r]*+[^#]")
    )
    endpoint_cols = {
        end: parse_id(get("fields", index)) for index, end in enumerate(ENDS)
    }
    parsed = data_lines.withColumn(
        "fields", split_on_whitespace(col("line"))
    ).withColumns(endpoint_cols)
    status = first_match(
        {"too_few_fields": size("fields") < 2, "bad_id": has_null_endpoint()},
        otherwise="ok",
    )
    return _nullify_if_invalid(
        parsed.select("graph_id", "line_no", status.alias("status"), *ENDS, "line"),
        *ENDS,
    )


def compare_snap_headers(lines: DataFrame) -> DataFrame:
    """Compare each SNAP file's header counts with its actual counts, returning both and a ``status``.

    Having fewer distinct endpoints than declared nodes is valid, because edge lists omit isolated nodes.
    """
    declared_counts = [
        regexp_extract("line", SNAP_COUNTS_PATTERN, group).try_cast("long")
        for group in (1, 2)
    ]
    header_line_no = when(col("line").rlike(SNAP_COUNTS_PATTERN), col("line_no"))
    headers = (
        lines.filter(col("file_kind") == "snap")
        .groupBy("graph_id")
        .agg(
            min_by(declared_counts[0], header_line_no).alias("declared_nodes"),
            min_by(declared_counts[1], header_line_no).alias("declared_edges"),
        )
    )
    actual_counts = (
        mentions(parse_snap_lines(lines), "graph_id")
        .filter(col("id").isNotNull())
        .groupBy("graph_id")
        .agg(
            count_distinct("id").alias("n_endpoints"),
            count_if("is_source").alias("n_edges"),
        )
    )
    errors = {
        "no_header": isnull("declared_nodes"),
        "edge_mismatch": col("n_edges") != col("declared_edges"),
        "too_many_nodes": col("n_endpoints") > col("declared_nodes"),
    }
    comparison = headers.join(actual_counts, "graph_id", "left").fillna(
        0, ["n_endpoints", "n_edges"]
    )
    return comparison.withColumn("status", first_match(errors, otherwise="ok"))


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV records into ``status``, ``first_id`` (node id or edge source), ``target`` and ``club``.

    Line 1 is the header, which determines whether a node file has the ``club`` field.
    """
    is_edge = col("file_kind") == "edges_csv"
    csv_df = lines.filter(is_edge | (col("file_kind") == "nodes_csv"))
    csv_df = csv_df.withColumn("text", strip_trailing_cr(col("line")))
    club_headers = csv_df.filter(
        ~is_edge & (col("line_no") == 1) & (col("text") == "id,club")
    )
    club_flags = club_headers.select("graph_id", lit(True).alias("has_club"))
    records = skew_join(
        csv_df.filter((col("line_no") != 1) & (col("text") != "")),
        club_flags,
        ["graph_id"],
        "left",
    )

    expects_pair = is_edge | isnotnull("has_club")
    fields = records.withColumns(
        {
            "is_shaped": when(
                expects_pair, col("text").rlike(CSV_TWO_FIELDS_PATTERN)
            ).otherwise(col("text").rlike(CSV_ONE_FIELD_PATTERN)),
            "first": when(
                expects_pair, regexp_extract("text", CSV_TWO_FIELDS_PATTERN, 1)
            ).otherwise(col("text")),
            "second": when(
                expects_pair, regexp_extract("text", CSV_TWO_FIELDS_PATTERN, 2)
            ),
        }
    )
    values = fields.withColumns(
        {name: csv_unquote(col(name)) for name in ("first", "second")}
    ).withColumns(
        {
            "first_id": parse_id(col("first")),
            "target": when(is_edge, parse_id(col("second"))),
            "club": when(~is_edge & (col("second") != ""), col("second")),
        }
    )
    errors = {
        "bad_shape": ~col("is_shaped"),
        "bad_id": isnull("first_id") | (is_edge & isnull("target")),
    }
    status = first_match(errors, otherwise="ok").alias("status")
    parsed = values.select(
        "graph_id", "file_kind", "line_no", status, "first_id", "target", "club", "line"
    )
    return _nullify_if_invalid(parsed, "first_id", "target", "club")
