"""Test that row numbering, prefix sums and skew joins match a global window or plain join while distributing work."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from edgeloom.algorithms.topology import Topology
from edgeloom.operators import ordering, skew
from edgeloom.operators.decode import expand_indptr
from edgeloom.sources.ordered import read_ordered
from edgeloom.storage.scratch import snapshot
from tests.support import STRESS_SETTINGS, assert_same_rows, collect_by_position, table


def max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row.part for row in df.withColumn("part", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def capture_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return a 24-partition DataFrame in which 80% of rows are identical and 10% have a null key.

    Adaptive query execution is disabled so that any skew mitigation comes from the library.
    """
    session = spark.newSession()
    partition_conf = {
        "spark.sql.files.minPartitionNum": "24",
        "spark.sql.shuffle.partitions": "12",
    }
    for name, value in (
        STRESS_SETTINGS | partition_conf | {"spark.sql.adaptive.enabled": "false"}
    ).items():
        session.conf.set(name, value)
    key_expr = (
        "CASE WHEN id % 10 = 0 THEN NULL WHEN id % 10 = 1 THEN id ELSE 7 END AS key"
    )
    return snapshot(
        session.range(0, 6000, numPartitions=24).selectExpr(key_expr, "'same' AS value")
    ).df


@pytest.mark.parametrize("parts", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, parts):
    values = random.Random(parts).choices([*range(40), None], k=300)
    df = table(spark, [(value,) for value in values], "value int").repartition(parts)
    numbered = ordering.number_rows(df, ["value"])
    assert numbered.rows == 300
    assert collect_by_position(numbered.df, "value") == sorted(
        values, key=lambda value: (value is None, value)
    )


@pytest.mark.parametrize("ranges_on_whole_rows", [1, 100])
def test_global_sort_distributes_duplicate_rows_across_partitions(
    skewed, monkeypatch, ranges_on_whole_rows
):
    monkeypatch.setattr(ordering, "MAX_RANGES_ON_WHOLE_ROWS", ranges_on_whole_rows)
    assert max_partition_fraction(skewed.orderBy("key")) >= 0.8
    assert max_partition_fraction(ordering.sort_globally(skewed, ["key"])) < 0.5


def test_per_group_row_numbers_and_running_totals_span_blocks(strained):
    groups = {"large": range(50), "small": range(3)}
    df = table(
        strained,
        [(name, value) for name in groups for value in groups[name]],
        "name string, value int",
    )
    numbered_df = ordering.number_rows_per_group(df, ["name"], ["value"], "place")
    totals_df = ordering.running_total_per_group(
        numbered_df, ["name"], "place", "value", "before"
    )
    expected = [
        (name, value, value, sum(range(value)))
        for name in groups
        for value in groups[name]
    ]
    assert_same_rows(totals_df.select("name", "value", "place", "before"), expected)


def test_running_total_avoids_single_partition_shuffle(strained, capsys):
    values = [2**40, 0, 0, 5, 1, 0, 9, 3]
    df = table(strained, enumerate(values), "_pos bigint, value bigint")
    totals_df = ordering.running_total(df, "_pos", "value", "before", len(values))
    assert collect_by_position(totals_df, "before") == list(
        accumulate(values[:-1], initial=0)
    )
    assert "SinglePartition" not in capture_query_plan(totals_df, capsys)


def test_top_k_applies_partial_limit_before_shuffle(skewed, capsys):
    assert ", 2, Partial" in capture_query_plan(
        ordering.top_k_per_group(skewed, ["key"], ["value"], 2), capsys
    )


def test_explode_range_distributes_large_ranges_and_skips_empty_ranges(strained):
    ranges_df = table(strained, [(0, 299), (5, 4), (7, None)], "first int, last int")
    exploded_df = ordering.explode_range(ranges_df, col("first"), col("last"), "_pos")
    assert collect_by_position(exploded_df, "last") == [299] * 300
    assert max_partition_fraction(exploded_df) < 0.5


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = table(
        skewed.sparkSession,
        [(7, "a"), (7, "b"), (11, "c"), (None, "d")],
        "key int, name string",
    )
    assert skew.find_hot_keys(skewed, ["key"])
    assert_same_rows(
        skew.skew_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_skew_join_distributes_hot_key_from_single_input_partition(skewed):
    session = skewed.sparkSession
    edges_df = snapshot(
        session.range(0, 6000, numPartitions=1).selectExpr(
            "id AS source", "7L AS target"
        )
    ).df
    assert (
        max_partition_fraction(
            skew.skew_join(edges_df, session.range(9).toDF("target"), ["target"])
        )
        < 0.3
    )


def test_skew_join_distributes_hot_key_across_partitions(skewed):
    skewed_df = skewed
    keys_df = skewed.sparkSession.range(6000).toDF("key")
    assert max_partition_fraction(skewed_df.join(keys_df, "key", "left")) >= 0.8
    assert (
        max_partition_fraction(skew.skew_join(skewed_df, keys_df, ["key"], "left"))
        < 0.3
    )


def test_skew_join_distributes_duplicate_right_side_keys(skewed):
    session = skewed.sparkSession
    right_df = snapshot(
        session.range(3000).selectExpr(
            "int(if(id < 2000, 11, id % 500)) AS key", "id AS copy"
        )
    ).df
    joined_df = skew.skew_join(skewed, right_df, ["key"], keys_repeat=True)
    assert_same_rows(joined_df, skewed.join(right_df, "key"))
    assert max_partition_fraction(joined_df.filter("key = 11")) < 0.3


def test_fits_broadcast_respects_size_threshold(spark, strained):
    assert skew.fits_broadcast(spark.range(1), 1000)
    assert not skew.fits_broadcast(spark.range(1), 10**9)
    assert not skew.fits_broadcast(strained.range(1), 0)


def test_pinned_arcs_are_not_reshuffled(strained, capsys):
    arcs_df = strained.range(1, 900, numPartitions=6).selectExpr(
        "if(id % 2 = 0, 0, id - 1) AS source", "id AS target"
    )
    graph = Topology.of(strained.range(900), arcs_df, directed=True)
    with graph.pinned() as pinned_graph:
        assert graph.hubs
        assert (
            capture_query_plan(pinned_graph.send(graph.nodes), capsys).count(
                "ENSURE_REQUIREMENTS"
            )
            == 1
        )
        assert_same_rows(pinned_graph.send(graph.nodes), arcs_df)


def test_expand_indptr_distributes_high_degree_node_across_partitions(strained):
    indptr_df = table(
        strained, enumerate([-(2**63), 2**63 - 1, 0]), "_pos bigint, ptr bigint"
    )
    entries_df = expand_indptr(
        indptr_df, strained.range(900).selectExpr("id AS _pos", "id AS target")
    ).drop("_slot")
    assert collect_by_position(entries_df, "csr_source") == [0] * 900
    assert max_partition_fraction(entries_df) < 0.5


def test_read_ordered_preserves_part_file_order_across_splits(spark, tmp_path):
    part_files = {
        "part-00002-x-c000": range(0, 5),
        "part-99999-x-c999": range(5, 3000),
        "part-99999-x-c1000": [3000],
    }
    for name, values in (
        part_files | {"part-100000-x-c000": [3001], "part-00003-x-c000": []}
    ).items():
        values = pa.array(values, pa.int64())
        pq.write_table(
            pa.table({"value": values}),
            tmp_path / f"{name}.parquet",
            row_group_size=100,
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    ordered = read_ordered(session, str(tmp_path))
    assert collect_by_position(ordered.df, "value") == list(range(3002))
    assert ordered.rows == 3002
