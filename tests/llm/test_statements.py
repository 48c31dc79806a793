"""Check the exact (non-approximate) corpus jobs against their reference SQL queries."""

from __future__ import annotations

import pytest

from edgeloom.llm import jobs, jobs_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_near_duplicate_corpus,
    split_words,
)
from tests.support import assert_matches_sql, dataset, table

JOBS_WITH_SQL = [name for name in jobs.JOBS if hasattr(jobs_sql, name.upper())]


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, spark, tmp_path_factory) -> str:
    if request.param == "sample":
        return dataset("sf0.01")
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = generate_near_duplicate_corpus(5)
    excerpts = [
        " ".join(split_words(text)[3 : 5 + i]) for i, (_, text) in enumerate(rows[:16])
    ]
    benchmark_rows = [
        (i % 12 or None, text) for i, text in enumerate([*excerpts, *EDGE_CASE_TEXTS])
    ]
    documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    table(spark, benchmark_rows, "item_id bigint, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(
        jobs.JOBS[job](spark, data_dir), data_dir, getattr(jobs_sql, job.upper())
    )
