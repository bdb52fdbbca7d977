"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
import logging
import re
import time
from collections.abc import Sequence
from pathlib import Path
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from fleetlens.catalog import JOBS, Job
from fleetlens.functions.clock import lookback_seconds
from fleetlens.session import build_session
from fleetlens.sinks.csv_files import CSV_OPTIONS
from fleetlens.sources import (
    CheckedSource,
    DatabaseSource,
    SchemaError,
    Source,
    open_source,
)
from fleetlens.store.graph import Graph

# Parameters that have the same meaning across jobs.
SHARED_OPTIONS: dict[str, dict[str, Any]] = {
    "store": dict(required=True, help="folder of the store"),
    "output": dict(required=True, help="folder to write to"),
    "now": dict(type=int, help="epoch seconds (default: the present)"),
}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_source_options(
    parser: argparse.ArgumentParser, accepted_types: tuple[type, ...]
) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--source", help="folder of Parquet exports, landed snapshot or JDBC URL"
    )
    if Graph in accepted_types:
        group.add_argument(
            "--from-store", help="read the metrics collected in this store instead"
        )
    parser.add_argument(
        "--jdbc-options", type=Path, help="file of key=value lines, such as user"
    )
    parser.add_argument(
        "--jdbc-connections", type=int, default=8, help="parallel scans per table"
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_types = get_args(parameter.annotation) or (parameter.annotation,)
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.name == "source":
        _add_source_options(parser, param_types)
    elif parameter.name in SHARED_OPTIONS:
        parser.add_argument(flag, **SHARED_OPTIONS[parameter.name])
    elif parameter.default is inspect.Parameter.empty:
        parser.add_argument(flag, type=param_types[0], required=True)
    else:
        kwargs: dict[str, Any] = dict(
            default=parameter.default, help="default: %(default)s"
        )
        if parameter.name == "lookback":
            kwargs["help"] = (
                "seconds, or like '36 hours' or '3 months'; default: %(default)s"
            )
        elif param_types == (bool,):
            kwargs["action"] = argparse.BooleanOptionalAction
        else:
            is_sequence = get_origin(parameter.annotation) is Sequence
            kwargs.update(type=param_types[0], nargs="+" if is_sequence else None)
        parser.add_argument(flag, **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="fleetlens", description="Monitoring analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job).replace("``", "")
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=docstring
        )
        command.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(command, parameter)
        command.add_argument("--save", help="write the whole result to this new folder")
        command.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
        command.add_argument(
            "--show", type=int, default=40, help="rows to print if not saving"
        )
    return parser


def _open(spark: SparkSession, args: argparse.Namespace) -> Source | Graph:
    if getattr(args, "from_store", None):
        return Graph.existing(spark, args.from_store)
    if not args.source.startswith("jdbc:"):
        return open_source(spark, args.source)
    options_text = args.jdbc_options.read_text() if args.jdbc_options else ""
    jdbc_options = dict(re.findall(r"^([\w.]+)=(.*)$", options_text, re.MULTILINE))
    return CheckedSource(
        DatabaseSource(spark, args.source, jdbc_options, args.jdbc_connections)
    )


def _parse_lookback_seconds(lookback: int | str, now: int) -> int:
    amount, _, unit = str(lookback).partition(" ")
    return (
        lookback_seconds(now, int(amount), f"{unit.rstrip('s')}s")
        if unit
        else int(amount)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and print or save its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    kwargs = {p.name: getattr(args, p.name) for p in _get_job_parameters(args.job)}
    if "now" in kwargs and kwargs["now"] is None:
        kwargs["now"] = int(time.time())
    if "lookback" in kwargs:
        try:
            kwargs["lookback"] = _parse_lookback_seconds(
                kwargs["lookback"], kwargs["now"]
            )
        except ValueError as error:
            parser.error(f"--lookback: {error}")

    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("fleetlens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if "source" in kwargs:
            kwargs["source"] = _open(spark, args)
        result = args.job(spark, **kwargs)
    except (
        AnalysisException,
        SchemaError,
        FileNotFoundError,
        NotImplementedError,
    ) as error:
        parser.exit(1, f"fleetlens: {error}\n")
    except KeyboardInterrupt:
        parser.exit(130, "fleetlens: stopped; a new run resumes from the last commit\n")
    if args.save:
        write_options = CSV_OPTIONS if args.format == "csv" else {}
        result.write.save(args.save, args.format, **write_options)
    else:
        result.show(args.show, truncate=False)
