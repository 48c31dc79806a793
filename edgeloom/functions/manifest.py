"""Parse and generate the Cypher DDL statements that define a graph's tables."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField

from edgeloom.functions.columns import quote_identifier

# An identifier is either backtick-quoted, with embedded backticks doubled, or ends at whitespace or punctuation.
NAME = r"(`(?:[^`]|``)+`|[^\s`(),;]+)"


def _phrase_pattern(template: str) -> str:
    """Build a case-insensitive, whitespace-tolerant regex with a capture group for each NAME in the template."""
    clauses = [
        r"\s+".join(NAME if word == "NAME" else word for word in part.split())
        for part in template.split("(")
    ]
    return "(?i)" + r"\s*\(\s*".join(clauses)


RELATIONSHIP_HEADER_PATTERN = _phrase_pattern("CREATE REL TABLE NAME(FROM NAME TO NAME")

# Maps Spark types to manifest type labels. Unlisted types default to STRING.
TYPE_LABELS = {
    "tinyint": "INT8",
    "smallint": "INT16",
    "int": "INT32",
    "bigint": "INT64",
    "float": "FLOAT",
    "double": "DOUBLE",
    "boolean": "BOOL",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "binary": "BLOB",
}


def _unquote_identifier(name: str) -> str:
    return name[1:-1].replace("``", "`") if name.startswith("`") else name


def declared_endpoints(manifest: str) -> dict[str, tuple[str, str]]:
    """Map each edge type to its (from, to) node types, all lowercased. Later definitions override earlier ones."""
    headers = (
        map(_unquote_identifier, header)
        for header in re.findall(RELATIONSHIP_HEADER_PATTERN, manifest.lower())
    )
    return {
        edge_type: (from_type, to_type) for edge_type, from_type, to_type in headers
    }


def extract_relationship_headers(manifest: Column) -> Column:
    """Parse a manifest column into an array of (edge_type, from_type, to_type) structs in statement order."""
    pattern = "(?U)" + RELATIONSHIP_HEADER_PATTERN

    def extract_identifier(header: Column, group: int) -> Column:
        unquoted = regexp_replace(
            regexp_extract(header, pattern, group), r"\A`|`\z", ""
        )
        return lower(replace(unquoted, lit("``"), lit("`")))

    def parse_header(header: Column) -> Column:
        fields = enumerate(("edge_type", "from_type", "to_type"), start=1)
        return struct(
            *[extract_identifier(header, group).alias(field) for group, field in fields]
        )

    return transform(regexp_extract_all(manifest, lit(pattern), 0), parse_header)


def identifier(name: str) -> str:
    return name if name.isidentifier() else quote_identifier(name)


def identifiers(column: str) -> Column:
    """Quote the names in a column where needed; the column equivalent of :func:`identifier`."""
    quoted = concat(lit("`"), replace(column, lit("`"), lit("``")), lit("`"))
    return when(
        col(column).rlike(r"\A[A-Za-z_][A-Za-z0-9_]*\z"), col(column)
    ).otherwise(quoted)


def string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def typed_columns(
    fields: Iterable[StructField], type_overrides: dict[str, str] | None = None
) -> list[str]:
    def get_type_label(field: StructField) -> str:
        return (type_overrides or {}).get(field.name) or TYPE_LABELS.get(
            field.dataType.simpleString(), "STRING"
        )

    return [f"{identifier(field.name)} {get_type_label(field)}" for field in fields]


def node_definition(
    name: str, fields: list[StructField], type_overrides: dict[str, str] | None = None
) -> str:
    """Build the DDL for a node table keyed by its first column. ``type_overrides`` maps columns to type labels."""
    parts = [
        *typed_columns(fields, type_overrides),
        f"PRIMARY KEY({identifier(fields[0].name)})",
    ]
    return f"CREATE NODE TABLE {identifier(name)}({', '.join(parts)})"


def relationship_definition(
    name: str,
    from_type: str,
    to_type: str,
    fields: list[StructField],
    type_overrides: dict[str, str] | None = None,
) -> str:
    """Build the DDL for an edge table between two node types, with ``fields`` as its properties."""
    parts = [
        f"FROM {identifier(from_type)} TO {identifier(to_type)}",
        *typed_columns(fields, type_overrides),
    ]
    return f"CREATE REL TABLE {identifier(name)}({', '.join(parts)})"
