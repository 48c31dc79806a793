"""Command-line interface. Run with ``python -m edgeloom``, or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from edgeloom.model import DEFAULT_PREFIX
from edgeloom.operators.encode import SELF_LOOP_POLICIES
from edgeloom.plans.registry import JOBS
from edgeloom.session import build_session
from edgeloom.sinks.all_formats import generate_and_export
from edgeloom.sinks.bundle import TypeOverrides, convert
from edgeloom.sources.bundle import Bundle, first_violations, scan, verify_arrays
from edgeloom.sources.generators import DEFAULT_SIZE, GENERATORS
from edgeloom.sources.tables import Database
from edgeloom.storage.publish import publish_table, publish_tables
from edgeloom.storage.scratch import scratch_scope


def _format_summary(bundle: Bundle) -> str:
    return f"{bundle.n_nodes} nodes, {bundle.n_edges} entries, {'directed' if bundle.directed else 'undirected'}"


def _convert(
    spark: SparkSession,
    source: str,
    from_database: bool,
    declare: list[list[str]],
    **options,
) -> int:
    type_overrides: TypeOverrides = {}
    for name, column, label in declare:
        type_overrides.setdefault(name, {})[column] = label
    bundle = convert(
        spark,
        Database(source) if from_database else source,
        type_overrides=type_overrides,
        **options,
    )
    print(f"Wrote {options['output']}: {_format_summary(bundle)}")
    return 0


def _scan(
    spark: SparkSession, folder: str, prefix: str | None, output: str | None, rows: int
) -> int:
    bundle, statuses, graph = scan(spark, folder, prefix)
    print(_format_summary(bundle))
    for node_type, status in statuses.items():
        print(f"Offsets of {node_type}: {status}")
    if "violated" in statuses.values():
        first_violations(bundle).show()
    failed_checks = [row for row in verify_arrays(bundle).collect() if not row.is_sound]
    for check in failed_checks:
        print(f"Damaged arrays: {check.asDict()}")
    for edge_type, reason in bundle.skipped.items():
        print(f"Skipped {edge_type}: {reason}")
    for name, table in graph.tables().items():
        print(name)
        table.show(rows)
    if output:
        publish_tables(graph.tables(), output)
    return int(
        bool(failed_checks or bundle.skipped)
        or any(status != "ok" for status in statuses.values())
    )


def _generate(spark: SparkSession, **options) -> int:
    print(f"Wrote {generate_and_export(spark, **options)} to {options['folder']}")
    return 0


def _run(spark: SparkSession, job: str, source: str, output: str, rows: int) -> int:
    writes_files = "out_dir" in inspect.signature(JOBS[job]).parameters
    result = JOBS[job](spark, source, **({"out_dir": output} if writes_files else {}))
    publish_table(result, output, job).show(rows)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="edgeloom", description="Prepare graphs in compressed sparse row form."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    single_file_kwargs = {
        "action": "store_true",
        "help": "write plain files instead of folders of parts (serial)",
    }
    rows_kwargs = {"type": int, "default": 20, "help": "rows to print per table"}

    command = subparsers.add_parser(
        "convert", help="convert node and edge tables to a bundle"
    )
    command.add_argument(
        "source", help="folder of Parquet tables named nodes* and edges*"
    )
    command.add_argument("output", help="folder of the bundle")
    command.add_argument(
        "--from-database",
        action="store_true",
        help="the source is a database, not a folder",
    )
    command.add_argument(
        "--target-database",
        help="also store the bundle as named tables in this database",
    )
    command.add_argument(
        "--declare",
        nargs=3,
        action="append",
        default=[],
        metavar=("TYPE", "COLUMN", "LABEL"),
        help="publish a column under a type that Spark lacks, as in: user id UINT64",
    )
    command.add_argument(
        "--manifest",
        dest="endpoints",
        help="schema.cypher that gives each edge type's node types",
    )
    command.add_argument(
        "--prefix", default=DEFAULT_PREFIX, help="start of the bundle's file names"
    )
    command.add_argument(
        "--directed",
        action="store_true",
        help="store each edge once instead of both ways",
    )
    command.add_argument("--node-table", help="use only this node table")
    command.add_argument("--edge-table", help="use only this edge table")
    command.add_argument("--limit", type=int, help="edge budget for a trial run")
    command.add_argument(
        "--self-loops",
        choices=SELF_LOOP_POLICIES,
        default="equal_ids",
        help="which loops to drop",
    )
    command.add_argument("--single-file", **single_file_kwargs)
    command.set_defaults(command=_convert)

    command = subparsers.add_parser(
        "scan",
        help="verify a bundle and rebuild its tables; exits with 1 if it is damaged",
    )
    command.add_argument("folder", help="folder of the bundle")
    command.add_argument(
        "--prefix", help="start of the bundle's file names (default: the folder's name)"
    )
    command.add_argument("--output", help="folder for the rebuilt tables")
    command.add_argument("--rows", **rows_kwargs)
    command.set_defaults(command=_scan)

    command = subparsers.add_parser(
        "generate", help="generate a graph and export it in five formats"
    )
    command.add_argument("kind", choices=GENERATORS)
    command.add_argument("folder", help="folder of the exports")
    command.add_argument(
        "--size", type=int, help=f"number of nodes (default: {DEFAULT_SIZE})"
    )
    command.add_argument(
        "--randomize-ids",
        dest="randomize",
        action="store_true",
        help="use sparse random ids",
    )
    command.add_argument("--single-file", **single_file_kwargs)
    command.set_defaults(command=_generate)

    job_summaries = [
        f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    ]
    command = subparsers.add_parser(
        "run",
        help="run a ready-made job",
        epilog="\n".join(job_summaries),
        formatter_class=argparse.RawTextHelpFormatter,
    )
    command.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    command.add_argument("source", help="dataset folder")
    command.add_argument(
        "output", help="folder for the job's files and its result, JOB.parquet"
    )
    command.add_argument("--rows", **rows_kwargs)
    command.set_defaults(command=_run)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    command = options.pop("command")
    with scratch_scope():
        return command(SparkSession.getActiveSession() or build_session(), **options)


if __name__ == "__main__":
    raise SystemExit(main())
