"""Subcommands that inspect inputs and results without modifying them."""

import inspect
from argparse import Namespace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from txflow.catalog import Query, all_queries
from txflow.cli.commands import (
    INPUT_OPTION,
    ROWS_OPTION,
    CommandRegistry,
    name_and_value,
    option,
    show,
)
from txflow.plans.cards.history import LedgerHistory
from txflow.plans.files import reports as file_reports
from txflow.plans.registers import employees
from txflow.plans.retail import reports as retail_reports
from txflow.plans.retail.cohorts import cohort_retention
from txflow.plans.retail.loads import read_purchases
from txflow.plans.retail.segments import customer_segments
from txflow.plans.taxi import backfill
from txflow.sources.lines import read_lines
from txflow.storage.keyed import list_superseded_folders
from txflow.streaming import (
    card_account_totals,
    card_alerts,
    card_dedup,
    card_hot_keys,
    card_hourly_totals,
    card_ledger,
    card_sessions,
    card_velocity,
    taxi_busy_zones,
    taxi_closed_hours,
    taxi_hourly_totals,
    word_counts,
)

command = CommandRegistry()

# Readers for results stored across multiple versions. Each takes the job's output folder.
RESULT_READERS = {
    "card-account-totals": card_account_totals.read,
    "card-alerts": card_alerts.read,
    "card-dedup": card_dedup.read,
    "card-hot-keys": card_hot_keys.read,
    "card-hourly-totals": card_hourly_totals.read,
    "card-late-messages": card_hourly_totals.read_late,
    "card-ledger": card_ledger.read,
    "card-sessions": card_sessions.read,
    "card-velocity": card_velocity.read,
    "taxi-backfill": backfill.read,
    "taxi-busy-zones": taxi_busy_zones.read,
    "taxi-closed-hours": taxi_closed_hours.read,
    "taxi-hourly-totals": taxi_hourly_totals.read,
    "word-counts": word_counts.read,
}
RETAIL_REPORTS = {
    "average": retail_reports.average_amount,
    "average-by-month": retail_reports.average_by_month_text,
    "cohorts": cohort_retention,
    "customers": retail_reports.customer_summary,
    "high-value": retail_reports.high_value,
    "high-value-total": retail_reports.high_value_total,
    "median-by-month": retail_reports.median_by_month,
    "segments": customer_segments,
    "trend": retail_reports.monthly_trend,
}

JOB_FOLDER_OPTION = option("--input", "the output folder of the job", required=True)
RESULT_FOLDER_OPTION = option(
    "--output", "new Parquet folder; without it the rows are shown"
)

# Parsers for query parameters, keyed by the type of the parameter's default value.
_PARSERS_BY_TYPE = {
    date: date.fromisoformat,
    tuple: lambda text: tuple(map(int, text.split(","))),
    type(None): str,
}


@command(
    option(
        "name", "one of: %(choices)s", choices=sorted(all_queries()), metavar="NAME"
    ),
    option("--data-dir", "folder of Parquet tables", required=True),
    option(
        "--set",
        "parameter of the query",
        action="append",
        type=name_and_value,
        metavar="K=V",
    ),
    RESULT_FOLDER_OPTION,
    ROWS_OPTION,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder, and show or write its result."""
    query_fn = all_queries()[args.name]
    result_df = query_fn(
        spark, args.data_dir, **_parse_parameters(query_fn, dict(args.set or []))
    )
    _write_or_show(result_df, args)


@command(
    option("result", "one of: %(choices)s", choices=RESULT_READERS, metavar="RESULT"),
    JOB_FOLDER_OPTION,
    RESULT_FOLDER_OPTION,
    ROWS_OPTION,
)
def export(spark: SparkSession, args: Namespace) -> None:
    """Show the current result of a streaming or merge job, or export it as plain Parquet."""
    _write_or_show(RESULT_READERS[args.result](spark, args.input), args)


@command(
    option("report", "one of: %(choices)s", choices=RETAIL_REPORTS, metavar="REPORT"),
    JOB_FOLDER_OPTION,
    RESULT_FOLDER_OPTION,
    ROWS_OPTION,
)
def retail_report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on the purchases written by a retail load."""
    _write_or_show(RETAIL_REPORTS[args.report](read_purchases(spark, args.input)), args)


@command(
    option("time", "as yyyy-mm-ddThh:mm:ss", type=datetime.fromisoformat),
    JOB_FOLDER_OPTION,
    RESULT_FOLDER_OPTION,
    ROWS_OPTION,
)
def card_ledger_as_of(spark: SparkSession, args: Namespace) -> None:
    """Read a point-in-time snapshot of the ledger from its stored history."""
    _write_or_show(LedgerHistory(spark, args.input).as_of(args.time), args)


@command(option("table", "folder of a keyed table, such as OUTPUT/totals"))
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the version folders of a keyed table that are no longer needed."""
    for folder in list_superseded_folders(spark, args.table):
        print(folder)


@command(option("paths", "text files", nargs="+"))
def count_characters(spark: SparkSession, args: Namespace) -> None:
    """Count the lines and characters in text files and report any missing files."""
    file_reports.count_characters(spark, args.paths).show(
        len(args.paths), truncate=False
    )


@command(
    INPUT_OPTION, option("--lines", "lines per file", type=int, default=5), ROWS_OPTION
)
def preview(spark: SparkSession, args: Namespace) -> None:
    """Show the first lines of every file."""
    preview_df = file_reports.preview_files(read_lines(spark, args.input), args.lines)
    show(preview_df.orderBy("file_name", "place"), args)


@command(
    option("names", "names to greet", nargs="*"),
    option("--input", "Parquet table of employees to greet instead"),
    ROWS_OPTION,
)
def greet(spark: SparkSession, args: Namespace) -> None:
    """Show a greeting for each name, as a minimal cluster smoke test."""
    if args.input:
        employees_df = spark.read.parquet(args.input)
    else:
        employees_df = spark.createDataFrame(
            [(name,) for name in args.names], "employee_name string"
        )
    show(employees.add_greeting(employees_df), args)


def _write_or_show(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        show(result_df, args)


def _parse_parameters(query_fn: Query, texts: dict[str, str]) -> dict[str, object]:
    """Parse each parameter string according to the type of that parameter's default value."""
    parameters = inspect.signature(query_fn).parameters.values()
    types = {p.name: type(p.default) for p in parameters if p.default is not p.empty}
    if not texts.keys() <= types.keys():
        raise SystemExit(
            f"the parameters of {query_fn.__name__} are: {', '.join(types) or 'none'}"
        )
    return {
        name: _PARSERS_BY_TYPE.get(types[name], types[name])(text)
        for name, text in texts.items()
    }
