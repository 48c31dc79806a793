"""Column expressions for parsing and formatting fields in text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    when,
)

# Matches one quoted or unquoted CSV field. Possessive quantifiers avoid a regex stack overflow on long fields.
CSV_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'


def parse_id(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as ``bigint``. Return null on invalid input or overflow."""
    return when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast("long"))


def strip_trailing_cr(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_on_whitespace(line: Column) -> Column:
    """Split a line into non-empty tokens delimited by space, tab or CR."""
    return regexp_extract_all(line, lit(r"[^ \t\r]++"), 0)


def csv_unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed CSV field."""
    unquoted = field.substr(lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def csv_quote(value: Column) -> Column:
    """Format a CSV field, quoting it only if it contains a comma, quote, CR or LF. Null becomes an empty field."""
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(value.rlike('[",\r\n]'), quoted).otherwise(coalesce(value, lit("")))
