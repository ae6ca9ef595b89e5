"""Command-line interface for listing jobs, running them and inspecting their output."""

import argparse
import inspect
import json
from collections.abc import Sequence

from recordloom.catalog import Job, all_jobs
from recordloom.operators.filtering import find
from recordloom.session import build_session
from recordloom.sources.store import Store
from recordloom.sources.tables import read_table
from recordloom.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parsed = _build_parser().parse_args(argv)
    parsed.command(parsed)


def parse_job_options(job_fn: Job, settings: Sequence[str]) -> dict:
    """Parse `name=value` settings. Values are read as JSON unless the default is a string."""
    parameters = inspect.signature(job_fn).parameters
    options = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if (
            name not in parameters
            or parameters[name].kind != inspect.Parameter.KEYWORD_ONLY
        ):
            raise SystemExit(f"{job_fn.__name__} has no option {name}")
        is_string = isinstance(parameters[name].default, str) and raw_value != "null"
        try:
            options[name] = raw_value if is_string else json.loads(raw_value)
        except json.JSONDecodeError:
            options[name] = raw_value
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="recordloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)
    add_command("describe", _describe).add_argument("job")

    run_parser = add_command("run", _run)
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--source", required=True, help="where the input tables are"
    )
    run_parser.add_argument(
        "--output", help="the folder for the tables that the job writes"
    )
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="an option"
    )
    run_parser.add_argument(
        "--files-per-batch", type=int, help="for streams: the size of a batch"
    )
    run_parser.add_argument(
        "--every", help='for streams: keep running, e.g. "10 seconds"'
    )
    run_parser.add_argument(
        "--save", help="a new folder for the whole result, as Parquet"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )

    find_parser = add_command("find", _find)
    find_parser.add_argument("table")
    find_parser.add_argument(
        "--source", required=True, help="e.g. store:FOLDER for a job's output"
    )
    find_parser.add_argument(
        "--where", default="", help="column=value pairs joined by &"
    )
    find_parser.add_argument(
        "--fields", nargs="+", default=["*"], help="columns or dotted paths"
    )
    find_parser.add_argument(
        "--order", nargs="+", default=[], help="columns, as NAME or NAME:desc"
    )
    find_parser.add_argument(
        "--skip", type=int, default=0, help="how many rows to leave out"
    )
    find_parser.add_argument(
        "--after", nargs="+", help="start after these values of the order columns"
    )
    find_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    add_command("tables", _tables).add_argument("store")
    add_command("unused", _unused).add_argument("store")
    return parser


def _get_job(name: str) -> Job:
    jobs = all_jobs()
    if name not in jobs:
        raise SystemExit(f"there is no job {name}; see `recordloom list`")
    return jobs[name]


def _list(_: argparse.Namespace) -> None:
    """List all jobs."""
    for name, job_fn in all_jobs().items():
        print(f"{name:30}{inspect.getdoc(job_fn).splitlines()[0]}")


def _describe(parsed: argparse.Namespace) -> None:
    """Describe a job and its options."""
    job_fn = _get_job(parsed.job)
    print(inspect.getdoc(job_fn), end="\n\n")
    for name, default in (job_fn.__kwdefaults__ or {}).items():
        print(f"  {name} = {default!r}")


def _run(parsed: argparse.Namespace) -> None:
    """Run a job."""
    job_fn = _get_job(parsed.job)
    options = parse_job_options(job_fn, parsed.set)
    if parsed.output:
        options["output"] = parsed.output
    if parsed.files_per_batch or parsed.every:
        options["pace"] = Pace(parsed.files_per_batch, parsed.every)
    if unknown_options := options.keys() - (job_fn.__kwdefaults__ or {}).keys():
        raise SystemExit(
            f"{parsed.job} has no option {', '.join(sorted(unknown_options))}"
        )
    spark = build_session()
    result_df = job_fn(spark, parsed.source, **options)
    if parsed.save:
        result_df.write.parquet(parsed.save)
        result_df = spark.read.parquet(parsed.save)
    result_df.show(parsed.rows, truncate=60)


def _find(parsed: argparse.Namespace) -> None:
    """Query a table and print one page of results."""
    table_df = read_table(build_session(), parsed.source, parsed.table)
    pagination = {
        "skip": parsed.skip,
        "limit": parsed.rows,
        "start_after": parsed.after,
    }
    page_df = find(table_df, parsed.where, parsed.fields, parsed.order, **pagination)
    page_df.show(parsed.rows, truncate=60)


def _tables(parsed: argparse.Namespace) -> None:
    """List the tables in an output folder."""
    print(*Store(build_session(), parsed.store).tables(), sep="\n")


def _unused(parsed: argparse.Namespace) -> None:
    """List unused data folders in an output folder. Delete them only while no job is running."""
    print(*Store(build_session(), parsed.store).unused_folders(), sep="\n")
