"""Shared test helpers."""

from __future__ import annotations

import importlib.util
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from edgeloom.algorithms import similarity, two_hop
from edgeloom.model import POSITION, Graph
from edgeloom.operators import decode, ordering, reshape, skew, tiles
from edgeloom.plans.registry import JOBS
from edgeloom.session import literal_table
from edgeloom.sources import ordered

STRESS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    skew.SKEW_THRESHOLD_SETTING: "1k",
}

table = literal_table


class Stop(Exception):
    """Raised by tests to simulate a crash."""


@contextmanager
def tiny_blocks() -> Iterator[None]:
    """Lower block sizes and thresholds so that small test inputs span many blocks."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "MIN_BLOCK_ROWS", 2)
        patch.setattr(ordering, "GROUP_BLOCK_ROWS", 4)
        patch.setattr(ordering, "SPAN_CHUNK", 3)
        patch.setattr(ordering, "MAX_RANGES_ON_WHOLE_ROWS", 1)
        patch.setattr(decode, "CELL_ENTRIES", 4)
        patch.setattr(reshape, "TILE_MEMBERS", 4)
        patch.setattr(two_hop, "MAX_PATHS_PER_ARC", 2)
        patch.setattr(tiles, "TILE_SIDE", 4)
        patch.setattr(ordered, "MAX_FOOTERS", 2)
        patch.setattr(similarity, "PAIRS_PER_ENTRY", 0.5)
        yield


def create_graph(
    spark: SparkSession, ids: Iterable, pairs: Iterable, directed: bool = True
) -> Graph:
    nodes = table(spark, [(node,) for node in ids], "id bigint")
    return Graph.of(
        nodes, table(spark, pairs, "source bigint, target bigint"), directed
    )


def read_concatenated_bytes(path: Path) -> bytes:
    """Read a file, or concatenate a directory's non-hidden part files in name order."""
    part_files = sorted(path.glob("[!._]*")) if path.is_dir() else [path]
    return b"".join(part_file.read_bytes() for part_file in part_files)


def list_visible_names(folder: Path) -> list[str]:
    return sorted(path.name for path in folder.glob("[!._]*"))


def dataset(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample datasets",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def get_job_sql(job: str) -> str | None:
    """Return the query from a job's companion ``_sql`` module, or None if it has none."""
    module_name = f"{JOBS[job].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


def run_duckdb_query(data_dir: str, sql: str):
    """Run a DuckDB query against the Parquet tables in a dataset directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{pattern}'")
    return connection.sql(sql)


def _sort_key(row: tuple) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other and type(one) is type(other)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not all(map(_values_match, left, right))
    ]
    assert (
        len(actual) == len(expected) and not mismatches
    ), f"{len(actual)} vs {len(expected)} rows: {mismatches[:3]}"
    assert {len(row) for row in actual} == {len(row) for row in expected}


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_duckdb_query(data_dir, sql)
    assert result.columns == list(expected.columns)
    assert_same_rows(result, expected.fetchall())


def collect_by_position(
    df: DataFrame, column: str, position_col: str = POSITION
) -> list:
    """Collect a column's values in position order, asserting that positions are contiguous from 0."""
    rows = sorted(df.collect(), key=lambda row: row[position_col])
    assert [row[position_col] for row in rows] == list(range(len(rows)))
    return [row[column] for row in rows]
