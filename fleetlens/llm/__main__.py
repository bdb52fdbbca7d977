"""Run one corpus job and save its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fleetlens.llm import queries
from fleetlens.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, which exposes each public function in ``queries`` as a subcommand."""
    parser = argparse.ArgumentParser(prog="fleetlens.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__ and not name.startswith("_"):
            command = commands.add_parser(
                name.replace("_", "-"), help=job.__doc__.replace("`", "")
            )
            command.set_defaults(job=job)
            command.add_argument(
                "corpus", help="the folder that holds documents.parquet"
            )
            command.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.job(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
