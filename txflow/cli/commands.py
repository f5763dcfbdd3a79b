"""Decorator-based subcommand registration and shared CLI options."""

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, Namespace], None]
Option = tuple[str, dict[str, Any]]


def option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define a CLI option. Keyword arguments are passed to ``ArgumentParser.add_argument``."""
    if kwargs.get("default") is not None:
        help_text += " (default: %(default)s)"
    return flag, {"help": help_text, **kwargs}


INPUT_OPTION = option("--input", "file or folder to read", required=True)
OUTPUT_OPTION = option("--output", "folder to write to", required=True)
ROWS_OPTION = option("--rows", "most rows to show", type=int, default=50)
START_FROM_OPTION = option(
    "--start-from", "Parquet table of the rows that a new output starts with"
)
DATE_RANGE_OPTIONS = (
    option(
        "--first-date", "first date to rebuild, as yyyy-mm-dd", type=date.fromisoformat
    ),
    option(
        "--last-date", "last date to rebuild, as yyyy-mm-dd", type=date.fromisoformat
    ),
)


def max_error(default: float) -> Option:
    """Build the ``--max-error`` option, which determines the sketch size."""
    help_text = "allowed overcount as a share of all occurrences"
    return option("--max-error", help_text, type=float, default=default)


def name_and_value(text: str) -> tuple[str, str]:
    """Parse a ``name=value`` option argument."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected name=value, not {text}")
    return name, value


def show(df: DataFrame, args: Namespace) -> None:
    """Print up to ``--rows`` rows without truncating values."""
    df.show(args.rows, truncate=False)


class CommandRegistry:
    """Decorator that registers a function as a subcommand, using its name and docstring."""

    def __init__(self) -> None:
        self._jobs: list[tuple[Job, tuple[Option, ...]]] = []

    def __call__(self, *options: Option) -> Callable[[Job], Job]:
        def register(job: Job) -> Job:
            self._jobs.append((job, options))
            return job

        return register

    def add_to(self, subparsers: Any) -> None:
        """Add a parser for each subcommand."""
        for job, options in self._jobs:
            name = job.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            parser.set_defaults(run=job)
            for flag, kwargs in options:
                parser.add_argument(flag, **kwargs)
