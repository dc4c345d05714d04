"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cdcflow.cli import receiving, reports, sending, sharing, upkeep
from cdcflow.cli.registry import COMMANDS, add_options
from cdcflow.errors import CdcFlowError
from cdcflow.session import build_session
from cdcflow.sources.opening import CATALOG_PREFIX, open_table

COMMAND_GROUPS = [
    module.__name__ for module in (sending, receiving, sharing, upkeep, reports)
]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with subcommands ordered by command group."""
    parser = argparse.ArgumentParser(
        "cdcflow", description="Publish and replicate tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name in sorted(
        COMMANDS, key=lambda name: COMMAND_GROUPS.index(COMMANDS[name].run.__module__)
    ):
        help_text = COMMANDS[name].run.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        add_options(subparser, COMMANDS[name])
        subparser.add_argument(
            "--output", help="new Parquet folder, or table:<name> to overwrite"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    options = vars(build_parser().parse_args(argv))
    handler = COMMANDS[options.pop("command")].run
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cdcflow").setLevel(logging.INFO)
    spark = spark or build_session()
    if isinstance(options.get("schema"), str):
        options["schema"] = StructType.fromDDL(options["schema"])
    try:
        result = handler(spark, **options)
    except CdcFlowError as error:
        print(f"cdcflow: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        _write_output(result, output)
    elif result is not None:
        print(result)
    return 0


def _write_output(df: DataFrame, output: str | None) -> None:
    if output is None:
        df.show(truncate=False)
    elif output.startswith(CATALOG_PREFIX):
        open_table(df.sparkSession, output).overwrite(df)
    else:
        df.write.parquet(output)
