"""Fixtures that record a job's write and shuffle metrics."""

from __future__ import annotations

import pytest

from edgeloom.storage import scratch
from tests.costs.support import Costs, measure_shuffle_bytes, measure_shuffle_rows


@pytest.fixture(scope="package")
def session(spark):
    """Return a session with AQE and automatic broadcast joins disabled, to get static, large-table plans."""
    static_session = spark.newSession()
    static_session.conf.set("spark.sql.adaptive.enabled", "false")
    static_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return static_session


@pytest.fixture
def costs(monkeypatch) -> Costs:
    metrics = Costs([], [])
    original_write = scratch.write_measured

    def write_and_record_rows(df, path, **aggregates):
        stats = original_write(df, path, **aggregates)
        metrics.written.append(stats["rows"])
        metrics.shuffled.append(measure_shuffle_rows(df))
        return stats

    monkeypatch.setattr(scratch, "write_measured", write_and_record_rows)
    return metrics


@pytest.fixture
def traffic(monkeypatch) -> list[int]:
    """Record the bytes shuffled to compute each intermediate table."""
    shuffle_bytes = []
    original_write = scratch.write_measured

    def write_and_record_bytes(df, path, **aggregates):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        return original_write(df, path, **aggregates)

    monkeypatch.setattr(scratch, "write_measured", write_and_record_bytes)
    return shuffle_bytes
