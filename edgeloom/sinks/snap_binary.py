"""Export a graph in the SNAP binary format. See :mod:`edgeloom.functions.binary` for the byte layout."""

from __future__ import annotations

import struct
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    format_string,
    lit,
    raise_error,
    size,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
)

from edgeloom.functions import binary
from edgeloom.functions.columns import named, other_columns
from edgeloom.model import ENDS, Graph
from edgeloom.operators.ordering import sort_globally
from edgeloom.session import run_concurrently
from edgeloom.storage import files
from edgeloom.storage.publish import StagedCommit


def _is_valid_id(value: Column) -> Column:
    return value.isNotNull() & value.between(0, binary.MAX_UNSIGNED)


def _cast_id(name: str) -> Column:
    error_message = format_string(
        "%s holds the id %s, which doesn't fit 32 unsigned bits", lit(name), named(name)
    )
    return when(_is_valid_id(named(name)), named(name).cast("long")).otherwise(
        raise_error(error_message)
    )


def _overflows_int32(name: str) -> Column:
    return named(name).isNotNull() & named(name).try_cast("int").isNull()


def _cast_attribute(name: str, kind: DataType) -> Column:
    if isinstance(kind, (IntegralType, BooleanType)):
        error_message = format_string(
            "%s holds the value %s, which doesn't fit 32 bits", lit(name), named(name)
        )
        return when(_overflows_int32(name), raise_error(error_message)).otherwise(
            coalesce(named(name).cast("int"), lit(0))
        )
    if isinstance(kind, (FloatType, DoubleType)):
        return coalesce(named(name), lit(0.0)).cast("float")
    return coalesce(named(name).cast("string"), lit(""))


class _Sections:
    """Writes the ID section for nodes or edges, plus the name and value sections for any attributes."""

    def __init__(self, kind: str, df: DataFrame, keys: Sequence[str]):
        self.kind = kind
        self.attributes = sorted(other_columns(df, *keys))
        fields = [
            *map(_cast_id, keys),
            *[_cast_attribute(c, df.schema[c].dataType) for c in self.attributes],
        ]
        sorted_df = sort_globally(
            df.select(*map(named, [*keys, *self.attributes])), keys
        )
        self.rows = sorted_df.select(
            *[field.alias(f"field_{index}") for index, field in enumerate(fields)]
        )
        is_string = [
            isinstance(field.dataType, StringType) for field in self.rows.schema
        ]
        self.layouts = {kind: is_string[: len(keys)]}
        if self.attributes:
            self.layouts[f"{kind}_values"] = is_string[len(keys) :]

    def write(self, folder: str) -> int:
        """Write IDs and attribute values from the same sorted rows to keep them aligned, and return the row count."""
        counts_df = self.rows.mapInArrow(
            partial(binary.write_pieces, folder=folder, layouts=self.layouts),
            "rows bigint",
        )
        n_rows = sum(partition.rows for partition in counts_df.collect())
        if n_rows > binary.MAX_UNSIGNED:
            raise ValueError(
                f"The {self.kind} count {n_rows} doesn't fit the 32 bits of the header"
            )
        if self.attributes:
            path = files.join(folder, binary.part_file_name(f"{self.kind}_names"))
            files.write_bytes(
                self.rows.sparkSession, path, binary.pack_names(self.attributes)
            )
        return n_rows


def write_snap_binary(
    graph: Graph, path: str, single_file: bool = False
) -> dict[str, list[bool]]:
    """Write the graph as part files to be concatenated in filename order, overwriting any previous export.

    All columns except the key and endpoints are attributes. The export fails if an ID, integer or count overflows
    32 bits; use :func:`set_aside_oversized` to remove out-of-range values first. Returns flags marking the string
    fields of each section, since the format doesn't store field types.
    """
    spark = graph.spark
    nodes, edges = graph.only_tables()
    node_sections = _Sections("node", nodes, nodes.columns[:1])
    edge_sections = _Sections("edge", edges, ENDS)
    flags = (
        binary.DIRECTED * graph.directed
        + binary.HAS_NODE_VALUES * bool(node_sections.attributes)
        + binary.HAS_EDGE_VALUES * bool(edge_sections.attributes)
    )

    def write_parts(staged_path: str) -> None:
        counts = run_concurrently(
            spark,
            [
                partial(node_sections.write, staged_path),
                partial(edge_sections.write, staged_path),
            ],
        )
        header = struct.pack(
            binary.HEADER_FORMAT, binary.MAGIC_BYTES, binary.VERSION, *counts, flags
        )
        files.write_bytes(
            spark, files.join(staged_path, binary.part_file_name("header")), header
        )

    folder, name = files.split(spark, path)
    staged_commit = StagedCommit(spark, folder, name)
    staged_commit.stage(name, write_parts, single_file)
    staged_commit.commit()
    return node_sections.layouts | edge_sections.layouts


class NarrowingResult(NamedTuple):
    graph: Graph
    set_aside: dict[str, DataFrame]


def set_aside_oversized(graph: Graph) -> NarrowingResult:
    """Quarantine values that are out of range for the format instead of letting them wrap around.

    Rows whose ID isn't a valid uint32 are dropped, and integer attributes that overflow int32 are set to null.
    ``set_aside`` holds the original rows in both cases, with the offending columns listed in ``oversized_columns``.
    """

    def split_oversized(
        df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        integer_cols = [
            c
            for c in other_columns(df, *keys)
            if isinstance(df.schema[c].dataType, IntegralType)
        ]
        invalid_keys = array_compact(
            array(*[when(~_is_valid_id(named(key)), key) for key in keys])
        )
        overflow_cols = array_compact(
            array(
                lit(None),
                *[when(_overflows_int32(name), name) for name in integer_cols],
            )
        )
        valid_df = df.filter(size(invalid_keys) == 0).withColumns(
            {c: named(c).try_cast("int") for c in integer_cols}
        )
        flagged_df = df.withColumn(
            "oversized_columns", concat(invalid_keys, overflow_cols)
        )
        return valid_df, flagged_df.filter(size("oversized_columns") > 0)

    nodes, edges = graph.only_tables()
    (nodes, oversized_nodes), (edges, oversized_edges) = split_oversized(
        nodes, nodes.columns[:1]
    ), split_oversized(edges, ENDS)
    quarantined = {
        "oversized_nodes": oversized_nodes,
        "oversized_edges": oversized_edges,
    }
    return NarrowingResult(Graph.of(nodes, edges, graph.directed), quarantined)
