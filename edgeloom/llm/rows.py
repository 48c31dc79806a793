"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from edgeloom.functions.columns import named


def alias_passthrough_columns(df: DataFrame, *used_columns: str) -> DataFrame:
    """Give all columns except ``used_columns`` positional aliases to avoid collisions with internal columns."""
    return df.toDF(
        *[
            name if name in used_columns else f"carried_{i}"
            for i, name in enumerate(df.columns)
        ]
    )


def restore_passthrough_columns(
    df: DataFrame,
    columns: Sequence[str],
    result_columns: Sequence[str],
    without: Sequence[str] = (),
) -> DataFrame:
    """Select ``columns`` under their original names, then ``result_columns``, which replace columns of the same name."""
    restored = [
        (col(f"carried_{i}") if f"carried_{i}" in df.columns else named(name)).alias(
            name
        )
        for i, name in enumerate(columns)
        if name.lower() not in (*result_columns, *without)
    ]
    return df.select(*restored, *result_columns)


def extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    """Return the schema of ``df``, made nullable, with the fields in ``extra_ddl`` appended."""
    return StructType([*df.schema.toNullable(), *StructType.fromDDL(extra_ddl)])
