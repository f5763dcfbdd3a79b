"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from txflow.cli import batch, inspection, sketches, streams
from txflow.session import get_session


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Parsed arguments expose the selected job as `run`."""
    parser = argparse.ArgumentParser(
        prog="txflow", description="Run a txflow job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for module in (batch, sketches, streams, inspection):
        module.command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("txflow").setLevel(logging.INFO)
    spark = get_session(args.job)
    try:
        args.run(spark, args)
    finally:
        spark.stop()
