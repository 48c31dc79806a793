"""General-purpose column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, split, to_json, when


def quote_identifier(name: str) -> str:
    """Quote an identifier that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with exactly this name, treating special characters literally."""
    return col(quote_identifier(name))


def node_key_column(nodes: DataFrame) -> Column:
    """Return a node table's primary key, which is its first column."""
    return named(nodes.columns[0])


def other_columns(df: DataFrame, *excluded: str) -> list[str]:
    return [name for name in df.columns if name not in excluded]


def unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``name`` until it is non-empty and unique. Like Spark, compare case-insensitively."""
    reserved_names = {"", *map(str.lower, existing_names)}
    while name.lower() in reserved_names:
        name += "_"
    return name


def as_sort_key(df: DataFrame, name: str) -> Column:
    """Return a sort key for the column. Maps are not orderable, so they are compared as JSON."""
    return (
        to_json(named(name))
        if "map<" in df.schema[name].dataType.simpleString()
        else named(name)
    )


def ascending(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [as_sort_key(df, name).asc_nulls_last() for name in names]


def int_div(value: Column | str, divisor: int) -> Column:
    """Perform integer division that stays exact beyond the 53-bit precision of a double."""
    return call_function("div", value, lit(divisor).cast("long"))


def long_array(values: Iterable[int]) -> Column:
    """Build a constant ``array<bigint>`` from a single string to avoid one JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(name) < float("inf"), col(name))


def positive_or_null(name: str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return when(col(name) > 0, finite_or_null(name))


def first_match(cases: dict[str, Column], otherwise: str) -> Column:
    """Build a CASE WHEN expression that returns the name of the first matching condition."""
    (name, condition), *rest = cases.items()
    case_expr = reduce(
        lambda acc, case: acc.when(case[1], case[0]), rest, when(condition, name)
    )
    return case_expr.otherwise(otherwise)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
