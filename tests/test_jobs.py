"""Validate each built-in job against its reference SQL or invariants on three datasets.

The edge-case ("awkward") dataset runs with broadcasts disabled and tiny blocks to exercise large-dataset code paths.
Each job must clean up any intermediate tables that its result does not read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from edgeloom.plans.registry import JOBS
from edgeloom.storage import files
from edgeloom.storage.scratch import scratch_scope
from tests import guarantees
from tests.datasets import generate_edge_case_tables, write_dataset
from tests.support import (
    assert_same_rows,
    dataset,
    run_duckdb_query,
    get_job_sql,
    tiny_blocks,
)

DATASET_JOBS = [name for name in JOBS if name != "import_snap_binary"]
CONCURRENT_JOBS = 8


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark, strained_session, tmp_path_factory):
    """Run the selected jobs concurrently, since scheduling overhead dominates the runtime of small jobs."""
    dataset_name = request.param
    if dataset_name == "sample":
        data_dir = dataset("sf0.001")
    else:
        data_dir = write_dataset(
            tmp_path_factory.mktemp(dataset_name),
            generate_edge_case_tables() if dataset_name == "awkward" else {},
        )

    def run_job(job: str) -> tuple[list[str], list]:
        with scratch_scope() as remaining_dirs:
            result_df = JOBS[job](
                strained_session if dataset_name == "awkward" else spark, data_dir
            )
            input_paths = "".join(result_df.inputFiles())
            assert all(
                files.base_name(scratch_dir.path) in input_paths
                for scratch_dir in remaining_dirs
            )
            return result_df.columns, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with tiny_blocks() if dataset_name == "awkward" else nullcontext():
        pool = ThreadPoolExecutor(CONCURRENT_JOBS)
        yield dataset_name, data_dir, {
            case["job"]: pool.submit(run_job, case["job"])
            for case in cases
            if case["runs"] == dataset_name
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", DATASET_JOBS)
def test_job_matches_reference_sql_or_invariants(runs, job):
    dataset_name, data_dir, futures = runs
    columns, rows = futures[job].result()
    if sql := get_job_sql(job):
        expected = run_duckdb_query(data_dir, sql)
        assert columns == list(expected.columns)
        assert_same_rows(rows, expected.fetchall())
        return
    guarantees.VALIDITY_CHECKS[job](guarantees.Input(data_dir), rows)
    if dataset_name == "sample" and job in guarantees.ACCURACY_CHECKS:
        guarantees.ACCURACY_CHECKS[job](guarantees.Input(data_dir), rows)
