"""Run a built-in corpus job: ``python -m edgeloom.llm JOB DATASET OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from edgeloom.llm.jobs import JOBS
from edgeloom.session import build_session
from edgeloom.storage.publish import publish_table
from edgeloom.storage.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    job_help = "\n".join(f"{name}\n    {job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        "edgeloom.llm", epilog=job_help, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("dataset", help="folder of the Parquet tables")
    parser.add_argument("output", help="folder for the result, JOB.parquet")
    args = parser.parse_args(argv)
    with scratch_scope():
        result = JOBS[args.job](
            SparkSession.getActiveSession() or build_session(), args.dataset
        )
        publish_table(result, args.output, args.job).show()


if __name__ == "__main__":
    main()
