"""Test that streaming jobs recover from a mid-batch crash without losing or duplicating rows."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import StreamingQueryException

from edgeloom.plans import streams
from edgeloom.plans.registry import JOBS
from edgeloom.session import STATE_STORE_SETTING
from edgeloom.storage import batch_log
from tests import guarantees
from tests.datasets import generate_edge_case_tables, write_dataset
from tests.support import Stop, assert_matches_sql, run_duckdb_query, get_job_sql


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("stream"), generate_edge_case_tables(seed=2)
    )


@pytest.mark.parametrize(
    "job", [name for name in JOBS if JOBS[name].__module__ == streams.__name__]
)
def test_batch_replay_is_idempotent(spark, data_dir, tmp_path, monkeypatch, job):
    original_append = batch_log.BatchLog.append
    allow_append_once = iter([True])

    def append_once_then_crash(log, batch_df, batch_id):
        if batch_id == 0:
            return original_append(log, batch_df, batch_id)
        if next(allow_append_once, False):
            original_append(log, batch_df, batch_id)
        raise Stop

    monkeypatch.setattr(batch_log, "BATCHES_PER_COMPACTION", 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(batch_log.BatchLog, "append", append_once_then_crash)
        JOBS[job](spark, data_dir, str(tmp_path))
    assert (
        list(tmp_path.glob("*/batch-1"))
        and not (tmp_path / "checkpoint" / "commits" / "1").exists()
    )

    result_df = JOBS[job](spark, data_dir, str(tmp_path))
    if get_job_sql(job):
        assert_matches_sql(result_df, data_dir, get_job_sql(job))
    else:
        guarantees.VALIDITY_CHECKS[job](guarantees.Input(data_dir), result_df.collect())


def test_indices_are_dense_after_every_batch(spark, tmp_path):
    follows = [(1000 - i, i) for i in range(30)]
    streams.stream_assign_indices(
        spark, write_dataset(tmp_path / "in", {"edges_follows": follows}), str(tmp_path)
    )
    for last_batch_id in range(3):
        paths = [
            str(tmp_path / "mapping" / f"batch-{batch_id}")
            for batch_id in range(last_batch_id + 1)
        ]
        indices = sorted(row.csr_index for row in spark.read.parquet(*paths).collect())
        assert indices == list(range(len(indices)))
    assert len(indices) == 60


def test_dropped_edges_are_quarantined_with_a_reason(spark, tmp_path):
    follows = [(1, 2), (1, None), (1, 1), (9, 1), (1, 9)]
    data_dir = write_dataset(
        tmp_path / "in", {"nodes_user": [(1,), (2,)], "edges_follows": follows}
    )
    assert streams.stream_encode_edges(spark, data_dir, str(tmp_path)).count() == 1
    quarantined_rows = run_duckdb_query(
        data_dir,
        f"SELECT source, target, reason FROM '{tmp_path}/quarantine/*/*.parquet'",
    ).fetchall()
    expected_reasons = [
        "null_endpoint",
        "equal_ids",
        "unknown_source",
        "unknown_target",
    ]
    assert set(quarantined_rows) == {
        (*pair, reason) for pair, reason in zip(follows[1:], expected_reasons)
    }


@pytest.mark.parametrize("job", ["stream_daily_new_edges", "stream_assign_indices"])
def test_batches_use_rocksdb_state_instead_of_rereading_stored_keys(
    spark, data_dir, tmp_path, monkeypatch, job
):
    session = spark.newSession()
    original_read = batch_log.BatchLog.read
    row_counts = []
    session.conf.unset(STATE_STORE_SETTING)

    def read_and_record_count(log, before=math.inf):
        if before < math.inf:
            row_counts.append(original_read(log, before).count())
        return original_read(log, before)

    monkeypatch.setattr(batch_log.BatchLog, "read", read_and_record_count)
    JOBS[job](session, data_dir, str(tmp_path))
    assert max(row_counts, default=0) <= 1
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert "RocksDB" not in session.conf.get(STATE_STORE_SETTING)
