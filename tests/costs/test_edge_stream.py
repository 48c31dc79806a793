"""Test that quarantining rejected edges doesn't shuffle the micro-batch."""

from __future__ import annotations

from edgeloom.operators.nodes import dense_ids
from edgeloom.plans.dataset import read_follow_tables
from edgeloom.storage.batch_log import BatchLog
from edgeloom.streaming.jobs import EdgeEncoding
from tests.costs.support import measure_shuffle_rows, write_follows


def test_quarantines_rows_with_unknown_keys_without_shuffling(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    shuffle_rows = {}
    original_append = BatchLog.append
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")

    def append_and_record_rows(log, df, batch_id):
        shuffle_rows[log] = measure_shuffle_rows(df)
        return original_append(log, df, batch_id)

    monkeypatch.setattr(BatchLog, "append", append_and_record_rows)
    users, follows = read_follow_tables(
        session, write_follows(session, tmp_path, 5000, 10_000)
    )
    job = EdgeEncoding(
        follows, str(tmp_path / "job"), dense_ids(users.filter("id != 7")).df
    )
    job.process(follows, 0)
    assert dict(job.quarantine.read().groupBy("reason").count().collect()) == {
        "unknown_source": 2,
        "unknown_target": 2,
    }
    assert job.result().count() == 9996 and shuffle_rows[job.quarantine] == 0
