"""Command-line interface for listing, describing and running jobs."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from reelstats.jobs import JOBS, SUBJECTS
from reelstats.session import build_session
from reelstats.sources.scratch import release_scratch
from reelstats.sources.store import StoredTable, TableStore
from reelstats.sources.tables import InputError, Tables
from reelstats.streaming import Pace


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except (InputError, argparse.ArgumentTypeError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelstats", description="Film-rental analytics on Spark"
    )
    commands = parser.add_subparsers(required=True)

    commands.add_parser("list", help="name every job").set_defaults(command=_list)

    describe = commands.add_parser("describe", help="explain a job and its parameters")
    describe.add_argument("job", choices=JOBS, metavar="job")
    describe.set_defaults(command=_describe)

    run = commands.add_parser("run", help="run a job and show or store its result")
    run.add_argument("job", choices=JOBS, metavar="job")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", metavar="FOLDER", help="folder of <table>.parquet")
    source.add_argument("--database", help="database in the Spark catalog")
    run.add_argument("--output", metavar="FOLDER", help="where to store the result")
    run.add_argument(
        "--views", metavar="DATABASE", help="show the stored tables in this database"
    )
    repeatable = {"action": "append", "default": [], "type": _assignment}
    run.add_argument(
        "--table", metavar="DECLARED=STORED", help="a table's name", **repeatable
    )
    run.add_argument(
        "--set", metavar="NAME=VALUE", help="a job parameter, in JSON", **repeatable
    )
    run.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    run.set_defaults(command=_run)

    superseded = commands.add_parser(
        "superseded", help="name an output's outdated paths"
    )
    superseded.add_argument("output", metavar="FOLDER")
    superseded.set_defaults(command=_superseded)
    return parser


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"'{text}' is not of the form NAME=VALUE")
    return name, value


def _list(arguments: argparse.Namespace) -> None:
    for subject in SUBJECTS:
        print(subject.__name__)
        for name, job in inspect.getmembers(subject, inspect.isfunction):
            print(f"  {name:34}{inspect.getdoc(job).splitlines()[0]}")


def _describe(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    print(inspect.getdoc(job))
    for name, default in _get_job_defaults(job).items():
        print(f"  --set {name}=...  (default: {default!r})")


def _superseded(arguments: argparse.Namespace) -> None:
    for path in TableStore(build_session(), arguments.output).superseded_paths():
        print(path)


def _run(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    parameters = {
        name: _parse_parameter(job, name, text) for name, text in arguments.set
    }
    writes_output = "output" in inspect.signature(job).parameters
    if (writes_output or arguments.views) and not arguments.output:
        raise argparse.ArgumentTypeError(
            f"{arguments.job} needs --output to store its tables"
        )
    if writes_output:
        parameters["output"] = arguments.output
    spark = build_session()
    try:
        result = job(spark, _load_tables(spark, arguments), **parameters)
        if arguments.output and not writes_output:
            store = TableStore(spark, arguments.output)
            with store.transaction():
                store.replace(StoredTable.like(arguments.job, result), result)
            result = store.read(arguments.job)
        if arguments.views:
            TableStore(spark, arguments.output).create_views(arguments.views)
        result.show(arguments.show, truncate=False)
    finally:
        release_scratch(spark)


def _load_tables(spark: SparkSession, arguments: argparse.Namespace) -> Tables:
    if arguments.database:
        return Tables.in_catalog(spark, arguments.database, dict(arguments.table))
    return Tables.in_folder(spark, arguments.input, dict(arguments.table))


def _get_job_defaults(job: Callable) -> dict:
    return job.__kwdefaults__ or {}


def _parse_parameter(job: Callable, name: str, text: str):
    """Parse a job parameter as JSON, or return it unchanged if its default is a string."""
    if name not in _get_job_defaults(job):
        raise argparse.ArgumentTypeError(f"{job.__name__} has no parameter '{name}'")
    default = _get_job_defaults(job)[name]
    if isinstance(default, str):
        return text
    try:
        value = json.loads(text)
        return Pace(**value) if isinstance(default, Pace) else value
    except (ValueError, TypeError) as error:
        raise argparse.ArgumentTypeError(f"bad value for '{name}': {error}") from error
