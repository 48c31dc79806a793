"""Test that large numeric joins shuffle data in a compressed columnar format."""

from __future__ import annotations

import pytest

from edgeloom.operators import packed
from edgeloom.operators.skew import skew_join
from edgeloom.storage.scratch import snapshot
from tests.support import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "semi"])
def test_packed_join_preserves_hot_keys_duplicates_and_special_values(
    strained, monkeypatch, how
):
    monkeypatch.setattr(packed, "BLOCK_FILE_BYTES", 8000)
    left_df = strained.range(0, 2000, 1, 2).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 != 1 THEN id % 400 - 20 END AS key",
        "array(double('nan'), -0.0D, NULL, double('inf'), 1.5D)[id % 5] AS weight",
        "if(id % 7 = 0, NULL, xxhash64(id)) AS wide",
        "CAST(timestamp_micros(id * 999999937) AS timestamp_ntz) AS seen",
        "timestamp_micros(-id) AS moment",
        "date_from_unix_date(int(id)) AS day",
        "tinyint(id % 100) AS tiny",
        "id % 2 = 0 AS even",
    )
    right_df = strained.range(0, 400, 1, 2).selectExpr(
        "CASE WHEN id > 300 THEN 5 WHEN id > 0 THEN id - 9 END AS key", "id"
    )
    left_df = snapshot(left_df).df
    right_df = snapshot(right_df).df
    joined_df = skew_join(
        left_df, right_df, ["key"], how, keys_repeat=True, packed=True
    )
    assert "MapInArrow" in joined_df._jdf.queryExecution().executedPlan().toString()
    assert joined_df.dtypes == left_df.join(right_df, "key", how).dtypes
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))
