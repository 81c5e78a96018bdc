"""Run jobs from the command line and manage versioned outputs.

A job's options are derived from its parameters: `output_dir` becomes `--output-dir`.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from farelake.catalog import JOBS
from farelake.operators.frames import create_local_df
from farelake.plans.analyse import analyse_exports
from farelake.session import build_session
from farelake.sources.versioned import VersionedTable, VersionLog, save_table


def show(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame:
    """Read a versioned table, as it is now or as it was."""
    table = VersionedTable(spark, table_dir)
    return table.read(table.version(version) if version else None)


def versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """List the versions of an output, with the directory containing each version's newest files."""
    version_log = VersionLog(spark, table_dir)
    rows = [
        (entry.number, entry.label, entry.committed_at, version_log.location(entry))
        for entry in reversed(version_log.history())
    ]
    return create_local_df(
        spark, rows, "version int, label string, committed_at string, location string"
    )


def restore(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    """Restore an output to an earlier version, preserving its version history."""
    VersionLog(spark, table_dir).restore(version)
    return versions(spark, table_dir)


COMMANDS = JOBS | {
    command.__name__: command for command in (analyse_exports, show, versions, restore)
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in `COMMANDS`, using its docstring as help text."""
    parser = argparse.ArgumentParser(prog="farelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name,
            help=description.split("\n")[0].replace("%", "%%"),
            description=description,
        )
        _add_options(subparser, command)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save",
            metavar="TABLE_DIR",
            help="store the whole result as a versioned table",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)

    command = COMMANDS[args["command"]]
    result = command(build_session(args["master"]), **_resolve_arguments(command, args))
    if args["save"]:
        result = save_table(result, args["save"])
    result.show(args["rows"], truncate=120)


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(function).parameters.values()
        if parameter.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        param_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        flag = "--" + parameter.name.replace("_", "-")
        if is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=param_type)
        else:
            converter = date.fromisoformat if param_type is date else param_type
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def _resolve_arguments(function: Callable, args: dict) -> dict:
    kwargs = {}
    for parameter in _get_cli_parameters(function):
        param_type = parameter.annotation
        kwargs[parameter.name] = (
            param_type(**_resolve_arguments(param_type, args))
            if is_dataclass(param_type)
            else args[parameter.name]
        )
    return kwargs
