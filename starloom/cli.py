"""Run one job from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from starloom.jobs import JOBS
from starloom.session import build_session, configure_shuffle_partitions
from starloom.sources.warehouse import Warehouse

PREVIEW_ROWS = 40
OPTION_TYPES = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    int: int,
    Mapping[str, str]
    | None: lambda pairs: dict(pair.split("=") for pair in pairs.split(",")),
}
OPTION_HELP = {
    "target": "the warehouse folder that holds the job's tables",
    "run_id": "names the run, so that its restart skips the finished tables",
    "mapping": "the raw table of each file stem, as in sales=raw_orders,buyers=raw_customers",
    "hand_over": "the last landing time of the backfill, as in 2018-06-01T00:00Z",
}


def parse_arguments(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> argparse.Namespace:
    """Parse the job name, source path and the options derived from the job's signature."""
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(function=job)
        command.add_argument(
            "source", help="the folder of source tables or of CSV files"
        )
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        for option in _get_job_options(job):
            command.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=OPTION_TYPES.get(option.annotation, str),
                default=option.default,
                help=OPTION_HELP.get(option.name, "by default %(default)s"),
            )
            if option.name == "target":
                command.add_argument(
                    "--database", help="show the target's tables as views in it"
                )
    args = parser.parse_args(argv)
    if getattr(args, "database", None) and not args.target:
        parser.error("--database needs --target")
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job, then write its result to Parquet or show a preview."""
    configure_shuffle_partitions(spark, args.source)
    job = args.function
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result = job(spark, args.source, **options)
    if getattr(args, "database", None):
        Warehouse(spark, args.target).register_views(args.database)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(PREVIEW_ROWS, truncate=False)


def main(jobs: Mapping[str, Callable] = JOBS) -> None:
    """Run the `starloom` CLI."""
    args = parse_arguments(jobs=jobs)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters after the session and source."""
    return list(inspect.signature(job).parameters.values())[2:]
