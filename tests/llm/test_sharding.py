from __future__ import annotations

import random
from collections import defaultdict
from zlib import crc32

import pytest
from pyspark.sql.functions import col

from edgeloom.llm import jobs
from edgeloom.llm.__main__ import main
from edgeloom.llm.sharding import (
    ShardedTable,
    assign_shards,
    jump_hash,
    rows_to_move,
    shard_for_key,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, dataset, table, list_visible_names


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(0)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    shard_counts = [1, 2, 8, 9, 1000, 2**31 - 1]
    result_df = table(spark, zip(keys), "key bigint").select(
        "key", *[jump_hash(col("key"), n_shards) for n_shards in shard_counts]
    )
    assert_same_rows(
        result_df,
        [
            (key, *[reference_jump_hash(key, n_shards) for n_shards in shard_counts])
            for key in keys
        ],
    )


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    moved_rows = rows_to_move(spark.range(20_000).toDF("doc_id"), 8, 10).collect()
    assert {row.new_shard for row in moved_rows} == {8, 9} and {
        row.shard for row in moved_rows
    } == set(range(8))
    assert len(moved_rows) == pytest.approx(4000, rel=0.05)


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(
    spark, strained
):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(3, "again")] * 40, (None, "a"), (None, "b")]
    default_df, strained_df = (
        assign_shards(
            with_conflicting_columns(
                documents(session, rows), "draw", "slot", "_slot", "_first"
            ),
            3,
        )
        for session in (spark, strained)
    )
    assert default_df.columns == [
        "doc_id",
        "text",
        "draw",
        "_slot",
        "_first",
        "shard",
        "slot",
    ]
    assert_same_rows(default_df, strained_df)
    assert_same_rows(
        default_df.select("doc_id", "text", "draw"), [(*row, "draw") for row in rows]
    )
    assert_contiguous_slots(default_df.collect())
    assert (
        default_df.select("doc_id", "shard").distinct().count()
        == len(EDGE_CASE_TEXTS) + 1
    )


def test_adding_shards_writes_only_moved_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(doc_id, "a") for doc_id in range(300)],
        *[(None, "b")] * 2,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "shard", "new_shard")
    sharded_table = ShardedTable.write(docs_df, tmp_path, 3)
    original_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("shards-below-3.parquet/*/part-*")
    }
    assert sharded_table.grow(4).sizes == (3, 4) and sharded_table.grow(
        6
    ).sizes == sharded_table.grow(6).sizes == (3, 4, 6)

    expected = (
        docs_df.drop("shard").withColumn("shard", shard_for_key("doc_id", 6)).collect()
    )
    assert_same_rows(ShardedTable.open(spark, tmp_path).rows(), expected)
    appended_df = spark.read.parquet(str(tmp_path / "shards-below-6.parquet"))
    assert_same_rows(appended_df, [row for row in expected if row.shard >= 4])
    assert original_files and all(
        path.read_bytes() == content for path, content in original_files.items()
    )
    with pytest.raises(ValueError, match="already has 6"):
        sharded_table.grow(5)

    compacted_table = ShardedTable.write(
        ShardedTable.open(spark, tmp_path).rows(), tmp_path, 6
    )
    assert_same_rows(compacted_table.rows(), expected)
    assert list_visible_names(tmp_path) == ["shards-below-6.parquet", "shards.json"]


def test_empty_table(spark, tmp_path):
    assert assign_shards(documents(spark, []), 4).collect() == []
    assert (
        ShardedTable.write(documents(spark, []), tmp_path, 4).grow(5).rows().collect()
        == []
    )


def test_shard_documents_on_sample(spark):
    actual = jobs.shard_documents(spark, dataset("sf0.001")).collect()
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    }
    expected = [
        (doc_id, len(text) + 1, crc32(text), "key") for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert_contiguous_slots(actual)
    assert {row.shard for row in actual} == set(range(8)) and all(
        row.grown_shard in (row.shard, 8) for row in actual
    )


def test_cli_writes_result_to_parquet(spark, tmp_path):
    main(["shard_documents", dataset("sf0.001"), str(tmp_path)])
    assert_contiguous_slots(
        spark.read.parquet(str(tmp_path / "shard_documents.parquet")).collect()
    )
