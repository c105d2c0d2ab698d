"""Run the ingestion job of a lakehouse and look after its tables."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tidelake.errors import TidelakeError
from tidelake.lakehouse import Lakehouse
from tidelake.plans.job import Job, Status
from tidelake.session import build_session
from tidelake.sources.definitions import LOYALTY, Definitions
from tidelake.tables import maintenance

Command = Callable[[Lakehouse, Job, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Carry out one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidelake").setLevel(logging.INFO)
    definitions = Definitions(args.definitions) if args.definitions else LOYALTY
    try:
        job = Job.from_definitions(definitions)
        spark = spark or build_session(args.master)
        lake = Lakehouse(spark, args.root, args.snapshots, args.changes, definitions)
        args.command(lake, job, args)
    except TidelakeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def run(lake: Lakehouse, job: Job, args: argparse.Namespace) -> None:
    """Ingest what has landed since the last run, and stop."""
    if args.replay:
        job = job.with_bronze_settings(replay=True)
    if args.task:
        job.task(args.task).run(lake)
        return
    results = job.run(lake)
    for result in results:
        print(result.task.name, result.status, result.error or "", sep="\t")
    if failed := [
        result.task.name for result in results if result.status == Status.FAILED
    ]:
        raise TidelakeError(
            f"{', '.join(failed)} failed; running again resumes where it stopped"
        )


def follow(lake: Lakehouse, job: Job, args: argparse.Namespace) -> None:
    """Keep ingesting until interrupted, or until a task fails."""
    with job.running(lake, args.every):
        lake.spark.streams.awaitAnyTermination()


def sql(lake: Lakehouse, _: Job, args: argparse.Namespace) -> None:
    """Show the first rows of a query over the stored tables."""
    lake.sql(args.statement).show(args.rows, truncate=False)


def publish(lake: Lakehouse, _: Job, args: argparse.Namespace) -> None:
    """Name the tables in the session's catalog, where later commits keep them current."""
    lake.publish()


def history(lake: Lakehouse, job: Job, args: argparse.Namespace) -> None:
    """List the versions of a table that can be read."""
    print("version", "committed_at", "operation", "files", "bytes", sep="\t")
    for one in job.task(args.table).target(lake).history():
        print(
            one.version,
            one.committed_at,
            one.operation,
            one.n_files,
            one.n_bytes,
            sep="\t",
        )


def restore(lake: Lakehouse, job: Job, args: argparse.Namespace) -> None:
    """Bring back an earlier version of a table as a new commit."""
    task = job.task(args.table)
    maintenance.restore(task.target(lake), args.version, task.key)


def compact(lake: Lakehouse, job: Job, args: argparse.Namespace) -> None:
    """Rewrite a table into few large files."""
    job.task(args.table).target(lake).compact()


def expire(lake: Lakehouse, job: Job, args: argparse.Namespace) -> None:
    """Give up a table's old versions, and list the folders that may now be deleted."""
    expiry = maintenance.expire_versions(job.task(args.table).target(lake), args.keep)
    print(*expiry.reclaimable, sep="\n")


def drop(lake: Lakehouse, job: Job, args: argparse.Namespace) -> None:
    """Make a table absent, so that the next run builds it anew."""
    job.task(args.table).target(lake).drop()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidelake", description=__doc__)
    parser.add_argument(
        "--root", required=True, help="folder of the tables and their progress"
    )
    parser.add_argument(
        "--snapshots", default=Lakehouse.snapshots, help="default: %(default)s"
    )
    parser.add_argument(
        "--changes", default=Lakehouse.changes, help="default: %(default)s"
    )
    parser.add_argument(
        "--definitions", type=Path, help="folder of job.json, schemas and queries"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, on_table: bool = False) -> argparse.ArgumentParser:
        subparser = commands.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        if on_table:
            subparser.add_argument("table", help="bronze_<table> or silver_<table>")
        return subparser

    once = add(run)
    once.add_argument(
        "--task", help="run this task alone: bronze_<table> or silver_<table>"
    )
    once.add_argument(
        "--replay", action="store_true", help="reread all files if progress is lost"
    )
    add(follow).add_argument(
        "--every", default="1 minute", help="how often to look for files"
    )
    query = add(sql)
    query.add_argument(
        "statement", help="Spark SQL over bronze.<table> and silver.<table>"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    add(publish)
    add(history, on_table=True)
    add(restore, on_table=True).add_argument("version", type=int)
    add(compact, on_table=True)
    add(expire, on_table=True).add_argument(
        "--keep", type=int, required=True, help="versions kept"
    )
    add(drop, on_table=True)
    return parser
