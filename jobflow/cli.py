"""Command-line interface. Each command's options are derived from its function signature."""

import argparse
import inspect
import logging
import re
import time
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from types import UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from jobflow.commands import COMMANDS
from jobflow.queries.catalog import all_queries
from jobflow.session import build_session

_MAX_DISPLAY_ROWS = 50
_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(argv: list[str] | None = None) -> None:
    execute(build_parser().parse_args(argv))


def execute(args: argparse.Namespace) -> None:
    """Run a command parsed by a ``build_command_parser`` parser, once or at the ``--every`` interval."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("jobflow").setLevel(logging.INFO)
    spark = build_session(args.master)
    _run_command(spark, args)
    while args.every:
        time.sleep(args.every.total_seconds())
        _run_command(spark, args)


def build_parser() -> argparse.ArgumentParser:
    return build_command_parser(
        "jobflow",
        "Schedule, monitor and analyse jobs on Spark.",
        COMMANDS,
        all_queries(),
    )


def build_command_parser(
    program: str,
    description: str,
    functions: Iterable[Callable],
    reports: Mapping[str, Callable],
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function and a ``query`` subcommand for ``reports``."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in functions:
        _add_command(
            subparsers.add_parser, function.__name__.replace("_", "-"), function
        )
    query_parser = subparsers.add_parser(
        "query", help="Run a report, or try a job out without changing anything."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in reports.items():
        _add_command(query_subparsers.add_parser, name, function)
    return parser


def duration(text: str) -> timedelta:
    """Parse a duration such as 10s, 30m, 12h or 7d."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser], name: str, function: Callable
) -> None:
    description = inspect.getdoc(function)
    parser = add_parser(name, help=description.splitlines()[0], description=description)
    for parameter in _get_command_parameters(function):
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", **_build_argument_kwargs(parameter)
        )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--output",
        help="write the result to this new folder as Parquet instead of showing it",
    )
    mode_group.add_argument(
        "--every",
        type=duration,
        help="run again and again with this pause, such as 10s",
    )
    parser.set_defaults(function=function)


def _get_command_parameters(
    function: Callable[..., DataFrame],
) -> list[inspect.Parameter]:
    """Return the function's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(function).parameters.values())[1:]


def _build_argument_kwargs(param: inspect.Parameter) -> dict:
    arg_type = (
        get_args(param.annotation)[0]
        if isinstance(param.annotation, UnionType)
        else param.annotation
    )
    converters = {
        datetime: datetime.fromisoformat,
        date: date.fromisoformat,
        timedelta: duration,
    }
    kwargs = (
        {"choices": get_args(arg_type)}
        if get_origin(arg_type) is Literal
        else {"type": converters.get(arg_type, arg_type)}
    )
    if param.default is not param.empty:
        return kwargs | {"default": param.default, "help": "default: %(default)s"}
    if param.name == "run_time":
        return kwargs | {
            "help": "ISO 8601, in UTC unless it has an offset; default: now"
        }
    return kwargs | {"required": True}


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    kwargs = {
        param.name: getattr(args, param.name)
        for param in _get_command_parameters(args.function)
    }
    if "run_time" in kwargs:
        kwargs["run_time"] = kwargs["run_time"] or datetime.now(UTC)
    result_df = args.function(spark, **kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=60)
