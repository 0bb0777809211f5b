"""Command-line interface with one subcommand per job or report and one option per job parameter."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from daymark.catalog import Jobs, discover_jobs, get_table_commands
from daymark.session import build_session, scratch_scope

# Job parameters that default to the current time in the CLI.
_TIMESTAMP_PARAMETERS = ("run_time", "as_of")

_FOLDER_HELP = {
    "source": "the folder of the input tables",
    "output": "the folder that jobs have written to",
}


class _TablePath(str):
    """Path to a Parquet table that is loaded after the SparkSession is created."""


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation is DataFrame:
        return {"type": _TablePath, "metavar": "PARQUET"}
    if get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if type_args := get_args(annotation):
        return {
            **_get_argument_options(type_args[0]),
            "nargs": len(type_args) if get_origin(annotation) is tuple else "+",
        }
    return {"type": _parse_timestamp if annotation is datetime else annotation}


def _build_parser(jobs: Jobs, now: datetime) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daymark", description="Run a job or report.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _spark, dir_param, *params = inspect.signature(job).parameters.values()
        subparser.add_argument(dir_param.name, help=_FOLDER_HELP[dir_param.name])
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result there instead of showing a few rows",
        )
        for param in params:
            default = now if param.name in _TIMESTAMP_PARAMETERS else param.default
            is_required = default is param.empty
            kwargs = (
                {"required": True}
                if is_required
                else {"default": default, "help": "default: %(default)s"}
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                **kwargs,
                **_get_argument_options(param.annotation),
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Parse the arguments and run the selected job. ``jobs`` defaults to all jobs and table commands."""
    jobs = jobs or discover_jobs() | get_table_commands()
    options = vars(
        _build_parser(jobs, datetime.now(UTC).replace(microsecond=0)).parse_args(argv)
    )
    job = options.pop("job")
    save_path = options.pop("save")
    if options.get("output") and "run_time" in options:
        print(
            f"To resume this run, repeat it with --run-time {options['run_time'].isoformat()}"
        )
    spark = build_session()
    with scratch_scope(spark):
        tables = {
            name: spark.read.parquet(path)
            for name, path in options.items()
            if isinstance(path, _TablePath)
        }
        result_df = job(spark, **options | tables)
        if save_path:
            result_df.write.parquet(save_path)
        else:
            result_df.show(truncate=False)
