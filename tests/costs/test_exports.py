"""Test that exports use row count, not compressed file size, to decide whether to broadcast IDs."""

from __future__ import annotations

import pytest

from edgeloom.plans import exports
from tests.costs.support import write_follows
from tests.support import Stop

WRITERS = {
    "export_csv_files": "write_csv",
    "export_graph_tables": "save_tables",
    "export_snap_binary_attributes": "set_aside_oversized",
}


@pytest.mark.parametrize("job", WRITERS)
def test_many_ids_in_a_small_file_are_not_broadcast(spark, tmp_path, monkeypatch, job):
    def raise_with_plan(graph, *_):
        raise Stop(
            graph.only_tables()[1]._jdf.queryExecution().executedPlan().toString()
        )

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    monkeypatch.setattr(exports, WRITERS[job], raise_with_plan)
    with pytest.raises(Stop) as exc_info:
        getattr(exports, job)(
            session,
            write_follows(session, tmp_path, 20_000, 100),
            str(tmp_path / "out"),
        )
    assert "Join" in str(exc_info.value) and "Broadcast" not in str(exc_info.value)
