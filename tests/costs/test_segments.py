"""Compaction reads segments directly from their original location."""

from __future__ import annotations

from edgeloom.plans.streams import stream_segments_to_bundle
from tests.costs.support import write_follows


def test_compaction_does_not_copy_or_delete_segments(session, costs, tmp_path):
    entries = stream_segments_to_bundle(
        session, write_follows(session, tmp_path, 50, 600), str(tmp_path / "out")
    )
    assert (
        entries.count()
        == session.read.parquet(str(tmp_path / "out" / "segments" / "batch-*")).count()
        == 1200
    )
    assert max(costs.written) <= 50
