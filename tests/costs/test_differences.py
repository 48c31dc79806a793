"""Test that diffing two versions of a deduplicated edge table takes a single shuffle."""

from __future__ import annotations

from edgeloom.operators.changes import diff_edges
from tests.costs.support import measure_shuffle_rows
from tests.support import assert_same_rows, table


def test_each_version_is_shuffled_once(session):
    versions = [
        [
            (None, 1, 0),
            *[(node, node + 1, offset) for node in range(offset, 100 + offset)],
        ]
        for offset in (0, 2)
    ]
    old_df, new_df = (
        table(session, rows, "source bigint, target bigint, since int")
        for rows in versions
    )
    diff_df = diff_edges(old_df, new_df, distinct=True)
    assert_same_rows(diff_df, diff_edges(old_df, new_df))
    assert diff_df.count() == 6 and measure_shuffle_rows(diff_df) == 202
